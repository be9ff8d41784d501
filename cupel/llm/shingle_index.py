"""Build an inverted index that maps each shingle to the documents containing it.

Two optimizations keep the index small enough to search. Single-document posting lists, which are the majority, cannot
contribute to an overlap and are dropped. Identical posting lists, such as those from a passage shared by two
documents, are merged into one list weighted by the number of shingles. Texts are read twice but never shuffled.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode

from cupel.llm.batches import (
    split_batches_by_bytes,
    map_texts,
    build_struct_array,
    sanitize_text,
)
from cupel.llm.ragged import Ragged, find_run_starts
from cupel.llm.words import mix64, hash_shingles
from cupel.operators.skew import get_hot_key_threshold

# Each task builds posting lists from one bucket of postings at a time.
_BUCKET_POSTINGS = 1_000_000
_MIN_BUCKETS = 256

# Expected sample count for a shingle at the hot-key threshold, and the maximum number of hot shingles sent to tasks
# (16 bytes each).
_PROBES = 100
_MAX_HOT_SHINGLES = 1_000_000


def summarize_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return the ``size``, 128-bit ``digest`` and a sample (``probes``) of the shingle set of each ``doc``."""
    sampling_interval = _get_sampling_interval(docs)

    def summarize_batch(texts: pa.Array, doc_ids: pa.Array) -> pa.Array:
        shingles = hash_shingles(texts, width).distinct()
        digests = pa.array(
            [xxhash.xxh3_128_digest(shingles[row]) for row in range(len(shingles))],
            pa.binary(),
        )
        is_sampled = (
            mix64(shingles.values ^ shingles.spread(mix64(doc_ids.to_numpy())))
            <= np.iinfo(np.uint64).max // sampling_interval
        )
        samples = shingles.with_values(shingles.values.view(np.int64)).where(is_sampled)
        return build_struct_array(
            size=shingles.lengths, digest=digests, probes=samples.to_lists()
        )

    summary = map_texts(
        summarize_batch,
        "struct<size bigint, digest binary, probes array<bigint>>",
        "text",
        col("doc"),
    )
    return docs.select("doc", summary.alias("summary")).select("doc", "summary.*")


def build_shared_postings(
    docs: DataFrame, summaries: DataFrame, width: int
) -> DataFrame:
    """Return one row per ``doc`` and shared posting ``list``, with the list's ``length`` and ``weight``.

    ``summaries`` is the materialized output of ``summarize_shingle_sets``. The overlap of two documents is the total
    weight of the lists they share. To avoid skew, a hot shingle's postings are partitioned by document instead of
    being gathered in one task, and its list length is an estimate.
    """
    n_buckets = max(
        _MIN_BUCKETS,
        math.ceil((summaries.agg(F.sum("size")).first()[0] or 0) / _BUCKET_POSTINGS),
    )
    hot_shingles, hot_lengths = _find_hot_shingles(summaries)

    def partition_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, doc_ids in split_batches_by_bytes(batch["text"], batch["doc"]):
                shingles = hash_shingles(texts, width).distinct()
                yield _pack_postings_by_bucket(
                    shingles.values,
                    shingles.spread(doc_ids.to_numpy()),
                    hot_shingles,
                    n_buckets,
                )

    texts = docs.select("doc", sanitize_text("text").alias("text"))
    packed_postings = texts.mapInArrow(
        partition_postings, "bucket bigint, shingles binary, docs binary"
    )
    postings = packed_postings.groupBy("bucket").applyInArrow(
        lambda bucket: _build_inverted_lists(bucket, hot_shingles, hot_lengths),
        "doc bigint, list bigint, length bigint, weight bigint",
    )
    return postings.groupBy("doc", "list", "length").agg(
        F.sum("weight").alias("weight")
    )


def _get_sampling_interval(df: DataFrame) -> int:
    return max(1, get_hot_key_threshold(df.sparkSession) // _PROBES)


def _find_hot_shingles(summaries: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted shingles whose posting lists are too long for one task, and their estimated list lengths.

    These only affect the execution plan, not the matches found.
    """
    samples = summaries.select(explode("probes").alias("shingle"))
    lengths = samples.groupBy("shingle").agg(
        (count("*") * _get_sampling_interval(summaries)).alias("length")
    )
    hot_keys = lengths.where(
        col("length") > get_hot_key_threshold(summaries.sparkSession)
    )
    top_hot_keys = hot_keys.orderBy(desc("length")).limit(_MAX_HOT_SHINGLES).toArrow()
    shingles = top_hot_keys["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], top_hot_keys["length"].to_numpy()[order]


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_values, values, side="right") > np.searchsorted(
        sorted_values, values
    )


def _pack_postings_by_bucket(
    shingles: np.ndarray, doc_ids: np.ndarray, hot_shingles: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Pack a batch's postings into one row per bucket, which is much cheaper to shuffle than one row per posting."""
    partition_keys = shingles.copy()
    is_hot = _isin_sorted(shingles, hot_shingles)
    partition_keys[is_hot] = mix64(doc_ids[is_hot])
    bucket_ids = (partition_keys % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    offsets = np.append(find_run_starts(bucket_ids[order]), len(order))
    packed = {
        "shingles": Ragged(shingles[order], offsets).to_binary(),
        "docs": Ragged(doc_ids[order], offsets).to_binary(),
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[offsets[:-1]]].astype(np.int64), **packed}
    )


def _build_inverted_lists(
    bucket: pa.Table, hot_shingles: np.ndarray, hot_lengths: np.ndarray
) -> pa.Table:
    shingles = Ragged.of_bytes(bucket["shingles"].combine_chunks()).values.view(
        np.uint64
    )
    doc_ids = Ragged.of_bytes(bucket["docs"].combine_chunks()).values.view(np.int64)
    order = np.argsort(shingles)
    starts = find_run_starts(shingles[order])
    shingles, postings = shingles[order[starts]], Ragged(
        doc_ids[order], np.append(starts, len(order))
    )
    is_hot = _isin_sorted(shingles, hot_shingles)
    shared_indices = np.flatnonzero(is_hot | (postings.lengths > 1))
    shingles, postings, is_hot = (
        shingles[shared_indices],
        postings.take(shared_indices),
        is_hot[shared_indices],
    )
    # Identify a complete posting list by a hash of its documents so that identical lists are deduplicated.
    # A hot shingle's list is only partial here, so it uses the shingle hash as its id.
    list_ids = np.where(
        is_hot, shingles, postings.with_values(mix64(postings.values)).sums()
    )
    lengths = postings.lengths
    lengths[is_hot] = hot_lengths[np.searchsorted(hot_shingles, shingles[is_hot])]
    list_ids, first_indices, weights = np.unique(
        list_ids.view(np.int64), return_index=True, return_counts=True
    )
    postings = postings.take(first_indices)
    columns = {"list": list_ids, "length": lengths[first_indices], "weight": weights}
    return pa.table(
        {
            "doc": postings.values,
            **{name: postings.spread(values) for name, values in columns.items()},
        }
    )
