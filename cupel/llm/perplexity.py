"""Perplexity scoring with a Kneser-Ney model stored as sorted hashes and their weights.

The model is a materialized table sorted by hash. A bounded number of its most frequent entries is sent to the tasks
as two arrays and looked up by binary search, which covers nearly every lookup and all hot n-grams. The few misses
are joined against the rest of the table, so scores do not depend on how much of the model fits in memory.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    length,
    monotonically_increasing_id,
    rint,
    struct,
    zeroifnull,
)

from cupel.llm import kneser_ney
from cupel.llm.batches import Kernel, map_texts, build_struct_array
from cupel.llm.corpus import materialize_table
from cupel.llm.ragged import Ragged, lengths_to_offsets
from cupel.llm.words import IS_LETTER, mix64
from cupel.operators.skew import lookup_join
from cupel.sources.scratch import new_scratch_path, materialize, temporary_folder

# Weights are stored as integer multiples of this unit (in nats), so sums do not depend on summation order.
_FIXED_POINT_UNIT = 2.0**-24

_SUMS_SCHEMA = (
    "struct<weight bigint, length bigint, letters bigint, missed array<bigint>>"
)


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model. ``entries`` has the columns hash, weight and popularity (bit length of the occurrence count)."""

    entries: DataFrame
    order: int

    @classmethod
    def fit(cls, docs: DataFrame, path: str, order: int = 5) -> "NgramModel":
        """Fit the model on ``text``, grouped by ``lang``, and write it to a new table at ``path``."""
        if not 1 <= order <= kneser_ney.MAX_ORDER:
            raise ValueError(f"the order must be from 1 to {kneser_ney.MAX_ORDER}")

        @arrow_udf("bigint")
        def entry_hash(
            language: pa.Array, n: pa.Array, is_context: pa.Array, ngram: pa.Array
        ) -> pa.Array:
            key_parts = (
                part.cast(pa.int64()).to_numpy()
                for part in (language, n, is_context, ngram)
            )
            return pa.array(_hash_entries(*key_parts))

        with temporary_folder(docs.sparkSession, "ngrams") as temp_dir:
            entries = kneser_ney.estimate_model(docs, order, temp_dir).select(
                entry_hash("language", "n", "is_context", "gram").alias("hash"),
                rint(col("weight") / _FIXED_POINT_UNIT).cast("int").alias("weight"),
                length(F.bin("occurrences")).alias("popularity"),
            )
            return cls(materialize(entries.sortWithinPartitions("hash"), path), order)

    def score(
        self,
        docs: DataFrame,
        *passthrough_cols: Column | str,
        array_entries: int = 3_000_000,
        **extra_cols: tuple[Kernel, str],
    ) -> DataFrame:
        """Return each row's ``passthrough_cols`` and the ``log_perplexity`` of its full ``text`` given its ``lang``.

        The score is the negative log-likelihood of all bytes in nats, divided by the number of letter bytes plus one
        for the end of the text. Predictable filler such as '###' or ' | ' would lower a per-byte score, but raises
        this one. Null is treated as empty text, and unseen languages fall back to the uniform model. Each task holds
        at most ``array_entries`` entries in memory, at 12 bytes each. ``extra_cols`` maps additional column names to
        (kernel, data type) pairs, which are computed from the texts in the same Python worker.
        """
        spark = docs.sparkSession
        min_popularity = self._least_popularity(array_entries)
        hot_entries = _HashArrays.of(
            self.entries.where(col("popularity") >= min_popularity),
            self.order,
            complete=min_popularity == 0,
        )

        def score_batch(texts: pa.Array, languages: pa.Array) -> pa.Array:
            extra_arrays = {
                name: kernel(texts) for name, (kernel, _) in extra_cols.items()
            }
            return build_struct_array(
                sums=hot_entries.sum_weights(texts, languages), **extra_arrays
            )

        fields = ", ".join(
            [
                f"sums {_SUMS_SCHEMA}",
                *(f"{name} {dtype}" for name, (_, dtype) in extra_cols.items()),
            ]
        )
        result_col = map_texts(
            score_batch, f"struct<{fields}>", "text", kneser_ney.language_key("lang")
        )
        with temporary_folder(spark, "scores") as temp_dir:
            partial_scores = docs.select(
                struct(*passthrough_cols).alias("carried"), result_col.alias("new")
            ).select("carried", "new.*")
            row_id = monotonically_increasing_id().alias("row")
            partial_scores = materialize_table(
                temp_dir,
                partial_scores.select("carried", *extra_cols, "sums.*", row_id),
            )
            misses = partial_scores.select("row", explode("missed").alias("hash"))
            cold_entries = self.entries.where(
                col("popularity") < min_popularity
            ).select("hash", "weight")
            cold_weights = (
                lookup_join(misses, cold_entries, ["hash"])
                .groupBy("row")
                .agg(F.sum("weight").alias("rest"))
            )
            nats = (
                -col("length") * math.log(kneser_ney.UNIFORM_PROBABILITY)
                - (col("weight") + zeroifnull("rest")) * _FIXED_POINT_UNIT
            )
            log_perplexity = (nats / (col("letters") + 1)).alias("log_perplexity")
            scored = partial_scores.join(cold_weights, "row", "left").select(
                "carried.*", *extra_cols, log_perplexity
            )
            return materialize(scored, new_scratch_path(spark, "scored"))

    def _least_popularity(self, capacity: int) -> int:
        """Return the lowest popularity cutoff that selects at most ``capacity`` entries."""
        for popularity, count in sorted(
            self.entries.groupBy("popularity").count().collect(), reverse=True
        ):
            if (capacity := capacity - count) < 0:
                return popularity + 1
        return 0


@dataclass(frozen=True)
class _HashArrays:
    """In-memory lookup table of sorted hashes and weights. Unless it is ``complete``, a miss may be a rarer entry."""

    hashes: np.ndarray
    weights: np.ndarray
    order: int
    complete: bool

    @classmethod
    def of(cls, entries: DataFrame, order: int, complete: bool) -> "_HashArrays":
        table = entries.select("hash", "weight").toArrow().sort_by("hash")
        # Append a max-value sentinel so that binary search results are always in bounds.
        hashes = np.append(table["hash"].to_numpy(), np.iinfo(np.int64).max)
        return cls(
            hashes, np.append(table["weight"].to_numpy(), np.int32(0)), order, complete
        )

    def sum_weights(self, texts: pa.Array, languages: pa.Array) -> pa.Array:
        """Return each text's sum of matched weights, predicted byte count, letter count and unresolved hashes."""
        results, positions = [], []
        for language, row_indices, ngrams in kneser_ney.ngrams_by_language(
            texts, languages, self.order
        ):
            encoded = pa.array(ngrams.values).dictionary_encode()
            indices = ngrams.with_values(encoded.indices.to_numpy())
            weights, misses = self._look_up(language, encoded.dictionary.to_numpy())
            totals = indices.with_values(weights[indices.values]).sums()
            n_letters = (
                ngrams.with_values(IS_LETTER[ngrams.values.astype(np.uint8)]).sums()
                - IS_LETTER[kneser_ney.END]
            )
            unresolved = misses.joined(
                indices.where((misses.lengths > 0)[indices.values])
            ).to_lists()
            results.append(
                build_struct_array(
                    weight=totals,
                    length=ngrams.lengths,
                    letters=n_letters,
                    missed=unresolved,
                )
            )
            positions.append(row_indices)
        return pa.concat_arrays(results).take(np.argsort(np.concatenate(positions)))

    def _look_up(self, language: int, ngrams: np.ndarray) -> tuple[np.ndarray, Ragged]:
        """Return, per n-gram, the total weight of its suffixes and their contexts, and any unresolved hashes."""
        n, is_context = np.divmod(np.arange(2, 2 * self.order + 2), 2)
        terms = (ngrams[:, None] & (1 << 8 * n) - 1) >> 8 * is_context
        hashes = _hash_entries(np.array([language]), n, is_context, terms).ravel()
        # Search in sorted order for better CPU cache locality.
        sort_order = np.argsort(hashes)
        positions = np.empty(len(hashes), np.int64)
        positions[sort_order] = np.searchsorted(self.hashes, hashes[sort_order])
        is_hit = self.hashes[positions] == hashes
        by_ngram = Ragged(hashes, lengths_to_offsets(np.full(len(ngrams), len(n))))
        return by_ngram.with_values(
            self.weights[positions] * is_hit
        ).sums(), by_ngram.where(~(is_hit | self.complete))


def _hash_entries(
    language: np.ndarray, n: np.ndarray, is_context: np.ndarray, ngram: np.ndarray
) -> np.ndarray:
    """Hash model entries to 64-bit keys that are collision-free within a language."""
    return mix64(language ^ (is_context << 60 | n << 56) ^ ngram).view(np.int64)
