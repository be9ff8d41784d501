"""Count the byte n-grams of a corpus and estimate an interpolated, modified Kneser-Ney model for each language.

Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998). A byte-level model works
for every script, has no out-of-vocabulary words, and grows far more slowly than its corpus. All texts are counted and
no n-gram is pruned. Each n-gram is encoded as an integer whose least significant byte is the one being predicted.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count_if,
    element_at,
    least,
    lit,
    log,
    log1p,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from cupel.llm.batches import (
    split_batches_by_bytes,
    limit_arrow_batch_size,
    sanitize_text,
)
from cupel.llm.corpus import materialize_table
from cupel.llm.ragged import Ragged, find_run_starts
from cupel.llm.words import read_uint64_windows
from cupel.operators.skew import lookup_join

MAX_ORDER = 7
UNIFORM_PROBABILITY = 1 / 256

# UTF-8 never uses these two bytes, so they can mark where a text starts and ends.
START, END = 0xFE, 0xFF

# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams for a valid estimate.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# A task flushes its partial counts to Spark once it has buffered more than this many.
_MAX_BUFFERED_COUNTS = 2_000_000


def language_key(lang: Column | str) -> Column:
    """Hash a language to a numeric key. Null is treated as a separate language."""
    return xxhash64(lang)


def ngrams_by_language(
    texts: pa.Array, languages: pa.Array, order: int
) -> Iterator[tuple[int, np.ndarray, Ragged]]:
    """Yield (key, row indices, n-grams) for each language in a batch, with one n-gram per byte and end marker."""
    keys = languages.to_numpy()
    for language in np.unique(keys).tolist():
        rows = np.flatnonzero(keys == language)
        content = texts.take(rows).cast(pa.binary())
        padded = Ragged.of_bytes(
            pc.binary_join_element_wise(
                bytes([START] * (order - 1)), content, bytes([END]), b""
            )
        )
        in_bounds = np.ones(len(padded.values), bool)
        in_bounds[(padded.offsets[1:, None] - np.arange(1, order)).ravel()] = False
        ngrams = (read_uint64_windows(padded.values, ">") >> 8 * (8 - order)).view(
            np.int64
        )
        yield language, rows, Ragged(
            ngrams[in_bounds], padded.offsets - (order - 1) * np.arange(len(rows) + 1)
        )


def estimate_model(docs: DataFrame, order: int, temp_dir: str) -> DataFrame:
    """Estimate a model from ``lang`` and ``text``, expressed as additive log weights.

    Returns the columns language, n, is_context, gram, weight and occurrences. A byte's natural log probability is
    log(``UNIFORM_PROBABILITY``) plus, for each order n, the weights of the n-gram ending in that byte and of the
    n-gram's context. Entries missing from the model contribute zero.
    """
    ngrams = materialize_table(
        temp_dir,
        _add_lower_orders(
            materialize_table(temp_dir, _count_ngrams(docs, order)), order
        ),
    )
    with_discounts = lookup_join(
        ngrams,
        materialize_table(temp_dir, _estimate_discounts(ngrams)),
        ["language", "n"],
    )
    probs = materialize_table(
        temp_dir, _compute_discounted_probabilities(with_discounts)
    )
    contexts = probs.where("heads_context").select(
        "language",
        "n",
        lit(True).alias("is_context"),
        shiftright("gram", 8).alias("gram"),
        log("backoff").alias("weight"),
        col("context_occurrences").alias("occurrences"),
    )
    return reduce(
        DataFrame.unionByName, _compute_interpolated_weights(probs, order), contexts
    )


def _count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """Count the highest-order n-grams. Map-side aggregation keeps frequent n-grams from becoming hot keys."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = defaultdict(list)
        for batch in batches:
            for texts, languages in split_batches_by_bytes(
                batch["text"], batch["language"]
            ):
                for language, _, ngrams in ngrams_by_language(texts, languages, order):
                    buffers[language].append(
                        np.stack(np.unique(ngrams.values, return_counts=True))
                    )
                if (
                    sum(part.shape[1] for parts in buffers.values() for part in parts)
                    > _MAX_BUFFERED_COUNTS
                ):
                    yield from _flush_counts(buffers)
        yield from _flush_counts(buffers)

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        sanitize_text("text").alias("text"), language_key("lang").alias("language")
    )
    partial_counts = texts.mapInArrow(
        count_partition, "language bigint, gram bigint, occurrences bigint"
    )
    return partial_counts.groupBy("language", "gram").agg(
        F.sum("occurrences").alias("occurrences")
    )


def _flush_counts(buffers: dict[int, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    while buffers:
        language, parts = buffers.popitem()
        ngrams, counts = np.concatenate(parts, axis=1)
        sort_order = np.argsort(ngrams, kind="stable")
        starts = find_run_starts(ngrams[sort_order])
        totals = {
            "gram": ngrams[sort_order[starts]],
            "occurrences": np.add.reduceat(counts[sort_order], starts),
        }
        yield pa.record_batch({"language": np.full(len(starts), language), **totals})


def _suffix(length: int) -> Column:
    return col("gram").bitwiseAND(lit((1 << 8 * length) - 1))


def _add_lower_orders(ngrams: DataFrame, order: int) -> DataFrame:
    """Add the lower-order n-grams.

    Their ``count`` is the continuation count (distinct preceding bytes), or the raw count at the start of a text.
    """
    levels = [ngrams.withColumns({"count": col("occurrences"), "n": lit(order)})]
    for n in range(order - 1, 0, -1):
        by_suffix = levels[-1].groupBy("language", _suffix(n).alias("gram"))
        suffix_counts = by_suffix.agg(
            F.sum("occurrences").alias("occurrences"), F.count("*").alias("count")
        )
        count = when(
            shiftright("gram", 8 * (n - 1)) == START, col("occurrences")
        ).otherwise(col("count"))
        levels.append(suffix_counts.withColumns({"count": count, "n": lit(n)}))
    return reduce(DataFrame.unionByName, levels)


def _estimate_discounts(ngrams: DataFrame) -> DataFrame:
    """Estimate three discounts per language and order from the number of n-grams with counts of 1 to 4."""
    count_freqs = {count: count_if(col("count") == count) for count in range(1, 5)}
    scale = try_divide(count_freqs[1], count_freqs[1] + 2 * count_freqs[2])
    estimates = array(
        *(
            k - (k + 1) * scale * try_divide(count_freqs[k + 1], count_freqs[k])
            for k in (1, 2, 3)
        )
    )
    is_valid = (least(*count_freqs.values()) > 0) & (array_min(estimates) > 0)
    discounts = when(is_valid, estimates).otherwise(lit(list(_FALLBACK_DISCOUNTS)))
    return ngrams.groupBy("language", "n").agg(discounts.alias("discounts"))


def _compute_discounted_probabilities(ngrams: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted conditional probability (``share``) and its context's ``backoff`` weight."""
    # A context has at most 256 n-grams, so the window partitions stay small.
    context_window = Window.partitionBy("language", "n", shiftright("gram", 8))
    discount = element_at("discounts", least(col("count"), lit(3)).cast("int"))
    total = F.sum("count").over(context_window)
    columns = {
        "share": (col("count") - discount) / total,
        "backoff": F.sum(discount).over(context_window) / total,
        "context_occurrences": F.sum("occurrences").over(context_window),
        "heads_context": col("gram") == F.min("gram").over(context_window),
    }
    return ngrams.withColumns(columns).drop("discounts", "count")


def _compute_interpolated_weights(probs: DataFrame, order: int) -> Iterator[DataFrame]:
    """Interpolate from lowest to highest order. Each weight is log(interpolated probability / backoff probability)."""
    level = probs.where("n = 1").withColumn("shorter", lit(UNIFORM_PROBABILITY))
    for n in range(1, order + 1):
        backoff_prob = col("backoff") * col("shorter")
        weight = log1p(col("share") / backoff_prob).alias("weight")
        yield level.select(
            "language",
            "n",
            lit(False).alias("is_context"),
            "gram",
            weight,
            "occurrences",
        )
        lower = level.select(
            "language",
            col("gram").alias("suffix"),
            (col("share") + backoff_prob).alias("shorter"),
        )
        level = (
            probs.where(col("n") == n + 1)
            .withColumn("suffix", _suffix(n))
            .join(lower, ["language", "suffix"])
        )
