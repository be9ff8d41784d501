"""Run pipeline stages sequentially. Stages share data only through stored tables, so each can also run on its own."""

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cupel.bronze import ingest
from cupel.gold import rebuild
from cupel.producer import publish, source_lines
from cupel.settings import Settings
from cupel.silver import refine
from cupel.sources.scratch import new_scratch_path
from cupel.sources.table import input_table, load

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, Settings], object]

DAILY_STAGES: Mapping[str, Stage] = {
    "bronze": ingest.run,
    "silver": refine.run,
    "gold": rebuild.run,
}
END_TO_END_STAGES: Mapping[str, Stage] = {"publish": publish.run, **DAILY_STAGES}


@dataclass(frozen=True)
class Failure:
    """A failed stage attempt that was retried."""

    stage: str
    attempt: int
    error: Exception


def run_stages(
    spark: SparkSession, settings: Settings, stages: Mapping[str, Stage] = DAILY_STAGES
) -> list[Failure]:
    """Run the stages in order, retrying each up to ``settings.retries`` times, and return the failed attempts.

    If a stage exhausts its retries, its error is re-raised and no later stage runs.
    """
    failures = []
    for name, stage in stages.items():
        for attempt in range(1, settings.retries + 2):
            try:
                stage(spark, settings)
            except Exception as error:
                if attempt > settings.retries:
                    raise
                summary = str(error).partition("\n")[0]
                log.warning(
                    "%s failed on attempt %d and will be retried: %s",
                    name,
                    attempt,
                    summary,
                )
                failures.append(Failure(name, attempt, error))
                time.sleep(settings.retry_delay_seconds)
            else:
                log.info("%s finished", name)
                break
    return failures


def medallion_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline from the topic through bronze, silver and gold, and return the gold customer table."""
    settings = ingest.create_scratch_lake(spark, data_dir)
    run_stages(spark, settings)
    return rebuild.table(settings, rebuild.CUSTOMER_TABLE_NAME).read(spark)


def publish_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the inbox, run the daily pipeline, and return the gold customer table."""
    settings = Settings.under(
        new_scratch_path(spark, "lake"),
        inbox_table=input_table(data_dir, "producer_inbox").path,
    )
    run_stages(spark, settings, END_TO_END_STAGES)
    return rebuild.table(settings, rebuild.CUSTOMER_TABLE_NAME).read(spark)


def source_lines_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform and publish the source systems' JSON lines, run the daily pipeline, and return the gold currency table."""
    root = new_scratch_path(spark, "lake")
    source_lines.conform_lines(load(spark, data_dir, "source_lines"), f"{root}/lines")
    settings = Settings.under(
        root, inbox_table=source_lines.inbox_path(f"{root}/lines")
    )
    run_stages(spark, settings, END_TO_END_STAGES)
    return rebuild.table(settings, rebuild.CURRENCY_TABLE_NAME).read(spark)
