"""Time-to-live (TTL) deduplication across batches.

The state is a table of the keys accepted within the last TTL, checkpointed with each batch. A per-key stateful function
would send all of a hot key's rows through one task and call Python once per key. With a state table, each batch runs
the same plan as a backfill, with hot keys split across tasks.

An out-of-order batch cannot rely on that state because its keys may already have been evicted, which a single bad
timestamp can cause. Its state is instead rebuilt from previously accepted rows, as far back as they are retained.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType, TimestampType

from cupel.functions import clock
from cupel.operators.skew import lookup_join
from cupel.operators.ttl import TtlRule
from cupel.sources import files
from cupel.sources.batches import BatchTable
from cupel.sources.scratch import truncate_lineage
from cupel.sources.streams import checkpoint_path


@dataclass(frozen=True)
class BatchTtlDeduplicator:
    """Applies ``rule`` to batches with the given ``schema``, storing output and state in ``folder``."""

    rule: TtlRule
    folder: str
    schema: StructType

    @property
    def accepted(self) -> BatchTable:
        """The accepted rows of each batch."""
        return BatchTable(f"{self.folder}/accepted", self.schema)

    @property
    def late(self) -> BatchTable:
        """Rows that arrived after a newer row with the same key was accepted. They are neither accepted nor blocked."""
        return BatchTable(f"{self.folder}/late", self.schema)

    @property
    def live_keys(self) -> BatchTable:
        """The unexpired keys after each batch, with their ``expires_at`` timestamps."""
        state_schema = StructType(
            [self.schema[self.rule.key], StructField("expires_at", TimestampType())]
        )
        return BatchTable(f"{checkpoint_path(self.folder)}/live_keys", state_schema)

    def accept(
        self, batch_id: int, batch_df: DataFrame, time_range: clock.TimeRange
    ) -> DataFrame:
        """Idempotently write and return the accepted rows of a batch covering ``time_range``, evicting expired keys."""
        spark, (min_time, max_time) = batch_df.sparkSession, time_range
        state_df = self.live_keys.read_batch(spark, batch_id - 1)
        prev_watermark = self._time_reached(spark, batch_id - 1)
        if None not in (min_time, prev_watermark) and min_time < prev_watermark:
            state_df = self._recall(spark, batch_id, min_time)
            batch_df = self._without_late(batch_id, batch_df, state_df)
        self.accepted.write(batch_id, self.rule.accepted(batch_df, state_df))
        accepted_df = self.accepted.read_batch(spark, batch_id)
        watermark = max(
            (time for time in (max_time, prev_watermark) if time is not None),
            default=None,
        )
        self.live_keys.write(
            batch_id, self.rule.next_store(state_df, accepted_df, watermark)
        )
        if not files.exists(spark, self._clock_file(batch_id)):
            files.create_json(spark, self._clock_file(batch_id), watermark)
        return accepted_df

    def late_count(self, spark: SparkSession, batch_id: int) -> int:
        """Return the number of late rows in the batch."""
        return (
            self.late.read_batch(spark, batch_id).count()
            if self.late.has(spark, batch_id)
            else 0
        )

    def _clock_file(self, batch_id: int) -> str:
        return f"{checkpoint_path(self.folder)}/clock/{batch_id}.json"

    def _time_reached(self, spark: SparkSession, batch_id: int) -> int | None:
        path = self._clock_file(batch_id)
        return files.read_json(spark, path) if files.exists(spark, path) else None

    def _recall(
        self, spark: SparkSession, batch_id: int, since_micros: int
    ) -> DataFrame:
        """Rebuild state from earlier batches, keeping each key's latest entry if it expires after ``since_micros``."""
        time_col = self.rule.time
        ttl = self.rule.ttl_micros
        recent_df = self.accepted.read_before(spark, batch_id).where(
            col(time_col) > clock.from_micros(since_micros - ttl)
        )
        return truncate_lineage(
            recent_df.groupBy(self.rule.key).agg(
                clock.add_micros(F.max(time_col), ttl).alias("expires_at")
            )
        )

    def _without_late(
        self, batch_id: int, batch_df: DataFrame, state_df: DataFrame
    ) -> DataFrame:
        joined_df = lookup_join(batch_df, state_df, [self.rule.key], "left")
        is_late = (
            clock.add_micros(self.rule.time, self.rule.ttl_micros) < col("expires_at")
        ).eqNullSafe(True)
        self.late.write(batch_id, joined_df.where(is_late).select(*batch_df.columns))
        return joined_df.where(~is_late).select(*batch_df.columns)
