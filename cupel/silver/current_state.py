"""Current-state silver table holding the latest version of each transaction id, by record timestamp.

The table is partitioned by event date. Inserts and updates mostly affect recent dates, and a merge rewrites only the
partitions that gain or lose a row. In partitions with no matching ids, it scans only the id column.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    explode,
    lit,
    struct,
    timestamp_millis,
    when,
)

from cupel.functions import clock
from cupel.operators.bloom import BloomTable
from cupel.operators.skew import is_broadcastable
from cupel.schemas.tables import OFFSET_KEY
from cupel.silver.decoding import transactions
from cupel.sources.scratch import truncate_lineage, new_scratch_path, temporary_folder
from cupel.sources.table import load
from cupel.sources.versioned import VersionedTable

# Keep the version of each id that sorts highest by these columns, nulls lowest. Origin 'topic' sorts above 'history'.
_PRECEDENCE = ("timestamp", "origin", "message", "customer_id", "amount", "currency")
_MESSAGE_STRUCT = "struct<msg_timestamp: timestamp, topic: string, msg_partition: int, msg_offset: bigint>"

# Rows without a timestamp in the years 2000-2099 share one partition, so bad data cannot inflate the partition count.
_VALID_MILLIS_RANGE = (clock.YEAR_2000_MILLIS, 4_102_444_799_999)


def table(path: str) -> VersionedTable:
    """Return the table at ``path``. Rows keep their ``message`` metadata so batches can be merged in any order."""
    ddl = "transaction_id string, customer_id int, amount double, currency string, timestamp bigint"
    return VersionedTable(
        path,
        f"{ddl}, origin string, message {_MESSAGE_STRUCT}, event_date date",
        "event_date",
    )


def merge_history(target: VersionedTable, batch_id: str, history: DataFrame) -> None:
    """Upsert stored silver rows into ``target``. Idempotent per ``batch_id``."""
    columns = {
        "timestamp": col("timestamp_ms"),
        "origin": lit("history"),
        "message": lit(None).cast(_MESSAGE_STRUCT),
    }
    _merge(
        target,
        batch_id,
        history.where(col("transaction_id").isNotNull()).withColumns(columns),
    )


def merge_messages(target: VersionedTable, batch_id: str, messages: DataFrame) -> None:
    """Upsert successfully decoded messages into ``target``. Idempotent per ``batch_id``."""
    columns = [
        lit("topic").alias("origin"),
        struct("msg_timestamp", *OFFSET_KEY).alias("message"),
    ]
    _merge(target, batch_id, transactions(messages, *columns))


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic into the history and return the current version of each transaction."""
    target = table(new_scratch_path(spark, "current-silver"))
    merge_history(target, "history", load(spark, data_dir, "silver_history"))
    merge_messages(target, "topic", load(spark, data_dir, "topic_messages"))
    return target.read(spark).drop("message", "event_date")


def _merge(target: VersionedTable, batch_id: str, source: DataFrame) -> None:
    """Insert new ids and update superseded rows. Existing rows are shuffled only if the batch is large."""
    spark = source.sparkSession
    if batch_id in target.applied_batches(spark):
        return
    if not target.current_folders(spark):
        target.replace(batch_id, (), _get_latest_versions(source))
        return

    upserts = truncate_lineage(
        _compute_upserts(target, truncate_lineage(_get_latest_versions(source)))
    )
    dates = explode(array_compact(array("event_date", "rival_date")))
    partitions = target.partitions_of(upserts.select(dates.alias("event_date")))
    existing = target.read(spark, partitions)
    new_rows = upserts.drop("rival_date")
    stale_ids = upserts.where(col("rival_date").isNotNull()).select("transaction_id")
    if is_broadcastable(stale_ids):
        target.replace(
            batch_id,
            partitions,
            new_rows,
            existing.join(broadcast(stale_ids), "transaction_id", "left_anti"),
        )
    else:
        target.replace(
            batch_id,
            partitions,
            new_rows.unionByName(
                existing.join(stale_ids, "transaction_id", "left_anti")
            ),
        )


def _compute_upserts(target: VersionedTable, source: DataFrame) -> DataFrame:
    """Return source rows that are new or supersede an existing row, with that row's partition as ``rival_date``."""
    existing = _read_merge_candidates(target, source.select("transaction_id")).select(
        "transaction_id",
        struct(*_PRECEDENCE).alias("rival"),
        col("event_date").alias("rival_date"),
    )
    should_upsert = col("rival").isNull() | (struct(*_PRECEDENCE) > col("rival"))
    return (
        source.join(existing, "transaction_id", "left")
        .where(should_upsert)
        .drop("rival")
    )


def _read_merge_candidates(target: VersionedTable, ids: DataFrame) -> DataFrame:
    """Read a superset of the target rows matching ``ids``, pruning partitions that contain no match."""
    spark = ids.sparkSession
    id_partitions = target.read(spark).select("transaction_id", "event_date")
    if is_broadcastable(ids):
        partitions = target.partitions_of(
            id_partitions.join(broadcast(ids), "transaction_id", "left_semi")
        )
        return target.read(spark, partitions).join(
            broadcast(ids), "transaction_id", "left_semi"
        )
    with temporary_folder(spark, "offered-ids") as temp_dir:
        probed = BloomTable.build(ids, "transaction_id", temp_dir).screen(
            id_partitions, "transaction_id", "passes"
        )
        return target.read(
            spark,
            target.partitions_of(
                probed.where("passes").join(ids, "transaction_id", "left_semi")
            ),
        )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest row per id with its partition date. Map-side partial aggregation limits skew from hot ids."""
    latest = versions.groupBy("transaction_id").agg(
        F.max(struct(*_PRECEDENCE)).alias("winner")
    )
    millis = when(
        col("timestamp").between(*_VALID_MILLIS_RANGE), col("timestamp")
    ).otherwise(0)
    event_date = clock.utc_date(timestamp_millis(millis))
    return latest.select("transaction_id", "winner.*").withColumn(
        "event_date", event_date
    )
