"""Detect duplicates far outside the producer's one-hour window, without storing or shuffling all historical ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from cupel.operators.bloom import BloomTable
from cupel.silver.decoding import transactions
from cupel.sources.scratch import new_scratch_path
from cupel.sources.table import load


def screen_messages(messages: DataFrame, bloom_path: str) -> DataFrame:
    """Return each decoded id with its message count and a ``maybe_seen`` flag, using only the stored Bloom filter."""
    decoded_df = transactions(messages, fields=["transaction_id"])
    id_counts_df = decoded_df.groupBy("transaction_id").agg(
        count("*").alias("message_count")
    )
    return BloomTable.load(messages.sparkSession, bloom_path).screen(
        id_counts_df, "transaction_id", "maybe_seen"
    )


def approx_seen_id_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the topic's ids against a Bloom filter of all historical ids. There are no false negatives."""
    bloom = BloomTable.build(
        load(spark, data_dir, "silver_history"),
        "transaction_id",
        new_scratch_path(spark, "seen-ids"),
    )
    return screen_messages(load(spark, data_dir, "topic_messages"), bloom.path)
