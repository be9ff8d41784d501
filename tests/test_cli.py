"""Test the CLI against a small shared data lake."""

import inspect
import tomllib
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from cupel import cli
from cupel.discovery import find_queries
from cupel.plans import jobs
from cupel.schemas.tables import SUBMISSION_SCHEMA
from cupel.settings import Settings
from tests.compare import assert_same_rows
from tests.rows import append_parquet_file, submission

PROJECT_ROOT = Path(__file__).parents[1]


@pytest.fixture(scope="module", autouse=True)
def use_the_test_session(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cli, "build_session", lambda *_, **__: spark)
        yield


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    """Return the root of a data lake loaded with one batch stage by stage and a second in an end-to-end run."""
    root = str(tmp_path_factory.mktemp("lake"))
    append_parquet_file(
        f"{root}/inbox",
        SUBMISSION_SCHEMA,
        [submission(1, 0, "a"), submission(2, 1, "a"), submission(3, 2, None)],
    )
    for stage in ("publish", "bronze", "silver", "gold"):
        cli.main([stage, "--root", root])
    append_parquet_file(
        f"{root}/inbox",
        SUBMISSION_SCHEMA,
        [submission(4, 3, "a"), submission(5, 4, "b", amount=2.0, currency="EUR")],
    )
    cli.main(["end-to-end", "--root", root])
    return root


def test_sql_command_queries_gold_using_config_file(spark, root, tmp_path):
    config = tmp_path / "lake.toml"
    config.write_text(f'root = "{root}"\ngold_database = "reporting"\n')
    cli.main(
        [
            "sql",
            "--config",
            str(config),
            "SELECT * FROM reporting.currency_stats",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"), [("USD", 1.5, 1), ("EUR", 2.0, 1)]
    )


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        (["reconcile"], "|gold_currency|2 "),
        (["catalog"], "|avg_transaction_value|4 "),
        (["readable"], "|currency_stats "),
        (["report", "currency-rollup"], "|EUR     |all "),
        (["live", "spending"], "|7          |EUR     |2.0 "),
    ],
)
def test_commands_print_results(root, capsys, command, shown):
    cli.main([*command, "--root", root])
    assert shown in capsys.readouterr().out


def test_compacts_bronze_into_new_table(spark, root, folder):
    cli.main(["compact", f"{folder}/new", "--root", root])
    assert_same_rows(
        spark.read.parquet(f"{folder}/new").select("copy_count"), [(1,), (1,)]
    )


def test_example_settings_are_valid():
    example = tomllib.loads(
        (PROJECT_ROOT / "examples" / "lake.toml").read_text(encoding="utf-8")
    )
    assert Settings.under(**example).retry_delay_seconds == 300


def test_query_command_reads_data_dir_and_never_overwrites_output(
    spark, hostile_dir, folder
):
    command = ["query", "bronze_run_log", hostile_dir, "--output", f"{folder}/out"]
    cli.main(command)
    assert spark.read.parquet(f"{folder}/out").first().status == "partial"
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(command)


@pytest.mark.parametrize(
    "command",
    [
        ["daily"],
        ["daily", "--config", "missing.toml"],
        ["report", "unknown", "--root", "lake"],
    ],
)
def test_invalid_arguments_exit_with_usage_error(command):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(command)
    assert exc_info.value.code == 2


def test_every_query_has_docstring_and_docs_entry():
    documentation = (PROJECT_ROOT / "docs" / "queries.md").read_text(encoding="utf-8")
    for name, query in find_queries().items():
        assert inspect.getdoc(query) and f"`{name}`" in documentation, name


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", jobs.REPORTS)
def test_every_report_runs(spark, root, name):
    jobs.report(spark, Settings.under(root), name).collect()


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", jobs.STREAMING_JOBS)
def test_every_streaming_job_runs_and_is_idempotent(spark, root, name):
    first, second = (
        jobs.run_streaming_job(spark, Settings.under(root), name).collect()
        for _ in range(2)
    )
    assert_same_rows(first, second)
