"""Find heavy-hitter customers in the message stream with a Misra-Gries summary merged batch by batch.

Agarwal et al., "Mergeable Summaries" (2012): with k counters, a count is underestimated by at most N / (k + 1),
regardless of batch boundaries.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    struct,
    transform,
    when,
)

from cupel.silver.decoding import transactions
from cupel.sources.batches import BatchTable
from cupel.sources.replay import backfill
from cupel.sources.scratch import cached
from cupel.sources.streams import checkpoint_path, for_each_batch
from cupel.sources.table import load

MAX_COUNTERS = 4_000
MIN_SHARE = 0.001

_SUMMARY_SCHEMA = (
    "decoded_count bigint, counters array<struct<customer_id: int, rows: bigint>>"
)


def summary_table(folder: str) -> BatchTable:
    """Return the state table: one row per batch, with the running row count and at most ``MAX_COUNTERS`` counters."""
    return BatchTable(f"{checkpoint_path(folder)}/summary", _SUMMARY_SCHEMA)


def count_per_partition(
    customers_df: DataFrame, max_counters: int = MAX_COUNTERS
) -> DataFrame:
    """Return up to ``max_counters`` counters per partition, plus the remaining ``rows`` under a null customer id."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ids = np.empty(0, np.int32)
        counts = np.empty(0, np.int64)
        total_rows = 0
        for batch in batches:
            total_rows += len(batch)
            ids, inverse_indices = np.unique(
                np.append(ids, batch["customer_id"]), return_inverse=True
            )
            counts = np.bincount(
                inverse_indices, np.append(counts, np.ones(len(batch)))
            ).astype(np.int64)
            counts -= np.sort(counts)[:-max_counters].max(initial=0)
            ids, counts = ids[counts > 0], counts[counts > 0]
        customer_ids = pa.array([*ids, None], pa.int32())
        yield pa.record_batch(
            {
                "customer_id": customer_ids,
                "rows": np.append(counts, total_rows - counts.sum()),
            }
        )

    return customers_df.select("customer_id").mapInArrow(
        summarize_partition, "customer_id int, rows bigint"
    )


def merge_counts(
    summary_df: DataFrame, counts_df: DataFrame, max_counters: int = MAX_COUNTERS
) -> DataFrame:
    """Merge a batch's ``rows`` per ``customer_id`` into a summary, and prune it to ``max_counters`` counters."""
    total_rows = (
        summary_df.select("decoded_count")
        .union(counts_df.select("rows"))
        .agg(F.sum("decoded_count"))
        .first()[0]
    )
    combined_df = summary_df.select(inline("counters")).unionByName(counts_df.dropna())
    merged_df = combined_df.groupBy("customer_id").agg(F.sum("rows").alias("rows"))
    top_df = merged_df.orderBy(desc("rows"), "customer_id").limit(max_counters + 1)
    packed_df = top_df.agg(
        collect_list(struct("customer_id", "rows")).alias("counters"),
        when(count("*") > max_counters, F.min("rows")).otherwise(0).alias("cut"),
    )
    retained = F.filter("counters", lambda counter: counter["rows"] > col("cut"))
    decremented = transform(
        retained,
        lambda counter: counter.withField("rows", counter["rows"] - col("cut")),
    )
    return packed_df.select(
        lit(total_rows or 0).cast("bigint").alias("decoded_count"),
        decremented.alias("counters"),
    )


def find_heavy_hitters(
    summary_df: DataFrame,
    max_counters: int = MAX_COUNTERS,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Return every customer who may account for ``min_share`` of the rows, allowing for the maximum undercount."""
    counters_df = summary_df.select(
        inline("counters"), "decoded_count"
    ).withColumnRenamed("rows", "row_estimate")
    return counters_df.where(
        col("row_estimate")
        >= col("decoded_count") * (min_share - 1 / (max_counters + 1))
    )


def track_heavy_customers(messages: DataFrame, folder: str) -> DataFrame:
    """Update a bounded-size summary with each new batch, and return the stream's heavy-hitter customers."""
    state_table = summary_table(folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(count_per_partition(batch_df)) as counts_df:
            state_table.write(
                batch_id,
                merge_counts(
                    state_table.read_batch(batch_df.sparkSession, batch_id - 1),
                    counts_df,
                ),
            )

    for_each_batch(
        transactions(messages, fields=["customer_id"]), folder, process_batch
    )
    return find_heavy_hitters(state_table.read_last(messages.sparkSession))


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which customers have at least 0.1% of the decodable messages, across several batches and restarts."""
    messages = load(spark, data_dir, "topic_messages").select(
        "msg_value", "msg_timestamp"
    )
    return backfill(track_heavy_customers, (messages, "msg_timestamp"))
