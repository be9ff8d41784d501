"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from cupel.session import scoped_conf
from cupel.sources import files

_MERGE_SMALL_CACHED_PARTITIONS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    checkpoint_dir = context.getCheckpointDir()
    if not (root or checkpoint_dir or context.master.startswith("local")):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    root = files.qualify_path(
        spark, root or checkpoint_dir or tempfile.mkdtemp(prefix="cupel-")
    )
    if not (checkpoint_dir or "").startswith(root):
        context.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/cupel/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a folder under the scratch root and delete it when the ``with`` block exits."""
    path = new_scratch_path(spark, purpose)
    file_system, hadoop_path = files.resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` under the scratch root so that downstream steps can reuse them without recomputation."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table and read them back. Raises if ``path`` exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_splits(
    rows: DataFrame, target_table: Column, folder: str, **columns: Sequence[str]
) -> tuple[DataFrame, ...]:
    """Write ``rows`` partitioned by ``target_table`` in one pass and one commit, and read each split back as a table.

    Each keyword maps a table name to the columns to read. The table is stored at ``<folder>/table=<name>``.
    """
    spark = rows.sparkSession
    # One concurrent writer per table lets each task skip sorting its rows by the partition column.
    with scoped_conf(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(len(columns) + 1)}
    ):
        rows.withColumn("table", target_table).write.parquet(
            folder, partitionBy="table"
        )
    tables = []
    for table_name, column_names in columns.items():
        files.make_folder(spark, f"{folder}/table={table_name}")
        tables.append(
            spark.read.schema(rows.select(*column_names).schema).parquet(
                f"{folder}/table={table_name}"
            )
        )
    return tuple(tables)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across writes within the ``with`` block. Lost blocks are recomputed from lineage."""
    with scoped_conf(rows.sparkSession, _MERGE_SMALL_CACHED_PARTITIONS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
