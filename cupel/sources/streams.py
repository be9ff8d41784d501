"""Run streaming queries with the ``availableNow`` trigger and wait for them to finish."""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cupel.session import scoped_conf
from cupel.sources import files

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def file_source_options(max_files: int | None) -> dict[str, str | int]:
    """Return options for a file stream source, with at most ``max_files`` files per batch.

    By default Spark silently skips a new file whose modification time is a week older than the newest file's.
    """
    return {
        "maxFileAge": "36500d",
        **({"maxFilesPerTrigger": max_files} if max_files else {}),
    }


def run_available_now(spark: SparkSession, *writers: DataStreamWriter) -> None:
    """Resume the queries concurrently from their checkpoints, and return once all available input is processed.

    Raises if a batch fails or drops late rows behind its watermark. No query is left running.
    """
    with ExitStack() as stack:
        queries = []
        for writer in writers:
            with scoped_conf(spark, _local_shuffle_conf(spark)):
                queries.append(writer.trigger(availableNow=True).start())
            stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()
            _raise_on_dropped_rows(query)


def checkpoint_path(folder: str) -> str:
    """Return the checkpoint location of the job in ``folder``, which holds Spark's progress and any job state."""
    return f"{folder}/checkpoint"


def for_each_batch(
    stream: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Run ``process_batch`` on every available micro-batch, for a job that writes to ``folder`` by batch id.

    A restart can replay the last batch, so ``process_batch`` must be idempotent. A new checkpoint would reuse
    existing batch ids, and is therefore rejected.
    """

    def claim_and_process(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            _claim_folder(batch_df.sparkSession, folder, query_id(batch_df))
        process_batch(batch_df, batch_id)

    writer = stream.writeStream.foreachBatch(claim_and_process)
    run_available_now(
        stream.sparkSession,
        writer.option("checkpointLocation", checkpoint_path(folder)),
    )


def query_id(batch_df: DataFrame) -> str:
    """Return the query id from inside ``foreachBatch``. Like batch ids, it resets only with a new checkpoint."""
    return batch_df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def read_aggregation_state(
    spark: SparkSession, checkpoint: str, value_fields: str
) -> DataFrame | None:
    """Read the groups still in a streaming aggregation's state store, as ``key`` and ``value`` structs.

    Returns None before the first batch commits. Spark names state fields after the aggregate functions;
    ``value_fields`` renames them by position.
    """
    if not files.list_names(spark, f"{checkpoint}/commits"):
        return None
    state_df = spark.read.format("statestore").load(checkpoint)
    return state_df.select(
        "key", state_df["value"].cast(f"struct<{value_fields}>").alias("value")
    )


def _local_shuffle_conf(spark: SparkSession) -> dict[str, str]:
    """Default to one shuffle partition per core in local mode, not 200, since state partitions are never coalesced."""
    context = spark.sparkContext
    if (
        context.master.startswith("local")
        and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None
    ):
        return {_SHUFFLE_PARTITIONS: str(context.defaultParallelism)}
    return {}


def _claim_folder(spark: SparkSession, folder: str, owner_id: str) -> None:
    marker_path = f"{folder}/_query.json"
    if not files.exists(spark, marker_path):
        files.create_json(spark, marker_path, owner_id)
    elif files.read_json(spark, marker_path) != owner_id:
        raise ValueError(
            f"{folder} was written with another checkpoint than {checkpoint_path(folder)}"
        )


def _raise_on_dropped_rows(query: StreamingQuery) -> None:
    dropped_count = sum(
        op.numRowsDroppedByWatermark
        for progress in query.recentProgress
        for op in progress.stateOperators
    )
    if dropped_count:
        raise RuntimeError(
            f"query {query.id} dropped {dropped_count} rows that came behind its watermark"
        )
