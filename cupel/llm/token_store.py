"""Store a corpus as bit-packed token files, sorted by ascending ``doc_id``.

A store is a folder containing ``shards/``, with one ``bit_packing`` file per id range, and ``manifest/``, a Parquet
table with one row per shard. Each task attempt writes to a unique file name, and readers only open files listed in
the committed manifest. A lost executor or a retried task therefore leaves at most an orphaned file.
"""

import math
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number

from cupel.llm.batches import (
    split_batches_by_bytes,
    limit_arrow_batch_size,
    sanitize_text,
)
from cupel.llm.bit_packing import TokenFile, get_bit_width, write_file
from cupel.llm.corpus import deduplicate_documents, count_text_bytes
from cupel.llm.ragged import Ragged
from cupel.llm.tokenizer import Tokenizer
from cupel.sources import files
from cupel.sources.files import arrow_location

SHARD_TEXT_BYTES = 48 << 20

_MANIFEST_SCHEMA = "file string, first_doc_id bigint, last_doc_id bigint, n_documents bigint, n_tokens bigint"


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    end_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Tokenize each document's ``text``, append ``end_id``, and write a new store. Raise if one already exists.

    A single shuffle range-partitions the texts into about ``shard_text_bytes`` each, and each task streams its
    partition to one shard. Null or empty texts encode to just ``end_id``, and long texts are never truncated.
    Rows with a null ``doc_id`` are dropped, and duplicate ids keep the maximum text. Other columns are ignored.
    Empty input produces a store with no shards.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    bit_width = get_bit_width(max(tokenizer.vocabulary_size, end_id + 1))

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is None:
            return
        file_name = f"{uuid.uuid4().hex}.tokens"
        file_system, path = arrow_location(f"{folder}/shards/{file_name}")
        with file_system.open_output_stream(path) as sink:
            doc_ids, n_tokens = write_file(
                sink,
                _encode_batches(chain([first], batches), tokenizer, end_id),
                bit_width,
            )
        id_range = {"first_doc_id": doc_ids[:1], "last_doc_id": doc_ids[-1:]}
        yield pa.record_batch(
            {
                "file": [file_name],
                **id_range,
                "n_documents": [len(doc_ids)],
                "n_tokens": [n_tokens],
            }
        )

    limit_arrow_batch_size(spark)
    docs = deduplicate_documents(docs.select(col("doc_id").cast("bigint"), "text"))
    num_shards = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(count_text_bytes(docs) / shard_text_bytes),
    )
    sorted_docs = docs.repartitionByRange(num_shards, "doc_id").sortWithinPartitions(
        "doc_id"
    )
    files.make_folder(spark, f"{folder}/shards")
    manifest = sorted_docs.withColumn("text", sanitize_text("text")).mapInArrow(
        write_shard, _MANIFEST_SCHEMA
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest (one row per shard) and add ``start``, the total token count of all preceding shards."""
    preceding_shards = Window.orderBy("first_doc_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return manifest.withColumn(
        "start", coalesce(F.sum("n_tokens").over(preceding_shards), lit(0))
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read a store's documents as doc_id, start (global token offset), n_tokens and ids (little-endian 32-bit)."""
    folder = files.qualify_path(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_shard(folder, shard["file"]) as source:
                for doc_ids, starts, tokens in TokenFile(source).blocks():
                    index_columns = {
                        "doc_id": doc_ids,
                        "start": starts + shard["start"],
                    }
                    yield pa.record_batch(
                        {
                            **index_columns,
                            "n_tokens": tokens.lengths,
                            "ids": tokens.to_binary(),
                        }
                    )

    manifest = read_manifest(spark, folder)
    shard_tasks = manifest.select(
        "file", "start", row_number().over(Window.orderBy("first_doc_id")).alias("task")
    )
    partitioned_shards = shard_tasks.repartitionById(max(1, manifest.count()), "task")
    return partitioned_shards.mapInArrow(
        read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def open_shard(folder: str, file_name: str) -> pa.NativeFile:
    """Open a shard listed in the manifest for reading with ``TokenFile``."""
    file_system, path = arrow_location(f"{folder}/shards/{file_name}")
    return file_system.open_input_file(path)


def _encode_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer, end_id: int
) -> Iterator[tuple[np.ndarray, Ragged]]:
    encoder = tokenizer.encoder()
    for batch in batches:
        for texts, doc_ids in split_batches_by_bytes(batch["text"], batch["doc_id"]):
            ids = encoder.ids(texts)
            ids_with_end = Ragged(
                np.insert(ids.values, ids.offsets[1:], end_id),
                ids.offsets + np.arange(len(ids) + 1),
            )
            yield doc_ids.to_numpy(), ids_with_end
