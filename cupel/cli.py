"""Run the stages, reports and live jobs of a transaction lake. Any failure ends with a non-zero exit code."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cupel.bronze import compaction, ingest
from cupel.discovery import find_queries
from cupel.gold import compatibility, serving
from cupel.plans import control_totals, jobs, stages
from cupel.session import build_session
from cupel.settings import Settings

# Maps each stage command to its help text and the stages it runs, in order.
_STAGE_COMMANDS = {
    "publish": (
        "validate the inbox, block repeated ids and publish the rest",
        ["publish"],
    ),
    "bronze": ("append the topic's new messages to bronze", ["bronze"]),
    "silver": ("decode bronze's new rows into silver", ["silver"]),
    "gold": ("recompute both gold tables from silver", ["gold"]),
    "daily": (
        "bronze, silver and gold, each after the one before",
        list(stages.DAILY_STAGES),
    ),
    "end-to-end": ("publish, then the daily run", list(stages.END_TO_END_STAGES)),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print or write its result, if any."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cupel").setLevel(logging.INFO)

    if args.command == "query":
        result = find_queries()[args.name](
            build_session(f"cupel {args.name}"), args.data_dir
        )
    else:
        try:
            settings = _build_settings(args)
        except (OSError, ValueError) as error:
            parser.error(str(error))
        result = _run_command(
            build_session(f"cupel {args.command}", table_format=settings.table_format),
            settings,
            args,
        )

    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=False)


def _run_command(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> DataFrame | None:
    match args.command:
        case "catalog":
            return serving.register_and_profile_tables(spark, settings)
        case "sql":
            serving.register_gold_tables(spark, settings)
            return serving.sql(spark, settings, args.text)
        case "reconcile":
            return control_totals.reconcile(
                spark, settings, with_topic=not args.without_topic
            )
        case "readable":
            return compatibility.audit_gold(spark, settings)
        case "report":
            return jobs.report(spark, settings, args.name)
        case "live":
            return jobs.run_streaming_job(spark, settings, args.name)
        case "compact":
            compaction.deduplicate_and_compact(
                ingest.table(settings).read(spark), args.path
            )
        case command:
            _, stage_names = _STAGE_COMMANDS[command]
            stages.run_stages(
                spark,
                settings,
                {name: stages.END_TO_END_STAGES[name] for name in stage_names},
            )
    return None


def _build_settings(args: argparse.Namespace) -> Settings:
    config = (
        tomllib.loads(Path(args.config).read_text(encoding="utf-8"))
        if args.config
        else {}
    )
    configured_root = config.pop("root", None)
    if not (root := args.root or configured_root):
        raise ValueError(
            "name the lake's root with --root, or as root in the --config file"
        )
    return Settings.under(root, **config)


def _build_parser() -> argparse.ArgumentParser:
    lake_opts = argparse.ArgumentParser(add_help=False)
    lake_opts.add_argument("--config", metavar="FILE", help="a TOML file of settings")
    lake_opts.add_argument(
        "--root",
        metavar="PATH",
        help="the folder that holds the lake; overrides the file's",
    )
    output_opts = argparse.ArgumentParser(add_help=False)
    output_opts.add_argument(
        "--output",
        metavar="PATH",
        help="write the whole result to this new Parquet folder",
    )
    output_opts.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="else print this many rows (default 20)",
    )

    parser = argparse.ArgumentParser(prog="cupel", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, help_text: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        formatter = argparse.RawDescriptionHelpFormatter
        return subparsers.add_parser(
            name,
            help=help_text,
            description=help_text,
            parents=parents,
            formatter_class=formatter,
        )

    for name, (help_text, _) in _STAGE_COMMANDS.items():
        add_command(name, help_text, lake_opts)
    add_command(
        "catalog",
        "register the gold tables and list their columns with statistics",
        lake_opts,
        output_opts,
    )
    add_command(
        "sql",
        "register the gold tables and answer SQL that names them",
        lake_opts,
        output_opts,
    ).add_argument("text")
    reconcile = add_command(
        "reconcile",
        "check that all layers hold the same messages and transactions",
        lake_opts,
        output_opts,
    )
    reconcile.add_argument(
        "--without-topic",
        action="store_true",
        help="for a topic whose oldest messages expired",
    )
    add_command(
        "readable",
        "check that older outside SQL engines can read the stored gold tables",
        lake_opts,
        output_opts,
    )
    add_command(
        "compact",
        "copy bronze into a new table, each message once and laid out by day",
        lake_opts,
    ).add_argument("path")
    report = add_command(
        "report", "compute a report on the lake's tables", lake_opts, output_opts
    )
    _add_function_choices(
        report, {name: job.function for name, job in jobs.REPORTS.items()}
    )
    live = add_command(
        "live",
        "carry a streaming job through what is new since its last run",
        lake_opts,
        output_opts,
    )
    _add_function_choices(
        live, {name: job.function for name, job in jobs.STREAMING_JOBS.items()}
    )
    query = add_command(
        "query",
        "run a query on a folder of input tables, without touching any lake",
        output_opts,
    )
    _add_function_choices(query, find_queries())
    query.add_argument("data_dir", help="the folder that holds <table>.parquet")
    return parser


def _add_function_choices(
    parser: argparse.ArgumentParser, functions: Mapping[str, Callable]
) -> None:
    """Add a ``name`` argument that selects a function, and list each choice's docstring summary in the help."""
    parser.add_argument(
        "name", choices=list(functions), metavar="name", help="one of those below"
    )
    summaries = {
        name: (inspect.getdoc(function) or "").partition("\n")[0]
        for name, function in functions.items()
    }
    parser.epilog = "\n".join(
        f"{name}\n    {summary}" for name, summary in summaries.items()
    )
