"""Crash recovery drill: fail each stage once mid-run to verify that restarts neither lose nor duplicate data.

Run it against a cluster's real storage before using that storage for the daily run.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cupel.bronze import ingest
from cupel.gold import rebuild
from cupel.plans.control_totals import reconcile
from cupel.plans.stages import Failure, run_stages
from cupel.settings import Settings
from cupel.silver import refine
from cupel.sources.replay import split_by_time
from cupel.sources.scratch import new_scratch_path
from cupel.sources.table import load


class PlannedStop(RuntimeError):
    """Raised deliberately by the drill to simulate a crash."""


def run_drill(spark: SparkSession, settings: Settings) -> list[Failure]:
    """Run the stages on an empty lake, failing each once, then reconcile control totals and return the failures.

    The topic must be a folder of at least two files, so that one batch can commit before the failure. Raises if
    a stage did not hit its injected failure, since its recovery was then not tested.
    """
    stages = {
        "bronze": _FailOnceStage(ingest.run, lambda: settings.topic.read(spark)),
        "silver": _FailOnceStage(
            refine.run, lambda: ingest.table(settings).read(spark)
        ),
        "gold": partial(rebuild.run, tap=_FailBeforeSecondTable()),
    }
    failures = run_stages(
        spark, replace(settings, retries=1, retry_delay_seconds=0), stages
    )
    failed_stages = {
        failure.stage
        for failure in failures
        if PlannedStop.__name__ in f"{failure.error!r} {failure.error}"
    }
    if untested_stages := [name for name in stages if name not in failed_stages]:
        raise RuntimeError(f"the drill did not stop {' and '.join(untested_stages)}")
    reconcile(spark, settings)
    return failures


def medallion_crash_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold currency table after a daily run in which bronze, silver and gold each fail once and restart."""
    settings = Settings.under(new_scratch_path(spark, "lake"))
    for batch_df in split_by_time(
        load(spark, data_dir, "topic_messages"), "msg_timestamp", count=2
    ):
        batch_df.write.parquet(settings.topic_folder, mode="append")
    run_drill(spark, settings)
    return rebuild.table(settings, rebuild.CURRENCY_TABLE_NAME).read(spark)


@dataclass
class _FailOnceStage:
    """A streaming stage whose first attempt commits half of its input files and fails while writing the rest."""

    stage: Callable[..., None]
    source: Callable[[], DataFrame]
    attempted: bool = False

    def __call__(self, spark: SparkSession, settings: Settings) -> None:
        if self.attempted:
            self.stage(spark, settings)
            return
        self.attempted = True
        files_per_batch = (len(self.source().inputFiles()) + 1) // 2
        self.stage(
            spark,
            replace(settings, max_files_per_batch=files_per_batch),
            tap=_die_in_second_batch,
        )


def _die_in_second_batch(stream: DataFrame) -> DataFrame:
    def yield_then_fail(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches
        if int(TaskContext.get().getLocalProperty("streaming.sql.batchId")) > 0:
            raise PlannedStop("stopped with a batch half written")

    return stream.mapInArrow(yield_then_fail, stream.schema)


@dataclass
class _FailBeforeSecondTable:
    tables_seen: int = 0

    def __call__(self, rows: DataFrame) -> DataFrame:
        self.tables_seen += 1
        if self.tables_seen == 2:
            raise PlannedStop("stopped between the two gold tables")
        return rows
