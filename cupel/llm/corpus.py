"""Corpus table schemas, loaders and transformations shared by several operators."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, octet_length, struct, to_json

from cupel.operators.skew import lookup_join
from cupel.sources.scratch import truncate_lineage, materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def repartition_to_cores(docs: DataFrame) -> DataFrame:
    """Repartition a stored table to the cluster's core count if it has fewer partitions than cores."""
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    return (
        docs.repartition(num_cores) if docs.rdd.getNumPartitions() < num_cores else docs
    )


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all documents, partitioned for parallel text processing."""
    return repartition_to_cores(load(spark, data_dir, "documents"))


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by ``doc_id``, for operators that order or link them by that key.

    Rows with a null id are dropped. Among rows that share an id, the one whose text sorts last is kept.
    """
    docs_with_id = docs.where(col("doc_id").isNotNull())
    duplicate_ids = (
        docs_with_id.groupBy("doc_id").count().where(col("count") > 1).select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs_with_id
    duplicate_ids = truncate_lineage(duplicate_ids)
    max_text_row = max_by(struct("*"), struct("text", to_json(struct("*")))).alias(
        "row"
    )
    deduplicated_df = (
        lookup_join(docs_with_id, duplicate_ids, ["doc_id"], "left_semi")
        .groupBy("doc_id")
        .agg(max_text_row)
        .select("row.*")
    )
    return (
        lookup_join(docs_with_id, duplicate_ids, ["doc_id"], "left_anti")
        .unionByName(deduplicated_df)
        .select(*_quote_column_names(docs))
    )


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in UTF-8 bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def materialize_table(folder: str, df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a new table under ``folder``, so that it is computed only once."""
    return materialize(df, f"{folder}/{uuid.uuid4().hex}")


def _quote_column_names(df: DataFrame) -> list[str]:
    return ["`" + name.replace("`", "``") + "`" for name in df.columns]
