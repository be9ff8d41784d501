"""Quality filtering based on heuristic text metrics and a per-language perplexity band.

Garbled text and markup score above the band. Boilerplate scores below it because it is highly predictable.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, percentile, rint

from cupel.llm.batches import build_struct_array
from cupel.llm.kneser_ney import language_key
from cupel.llm.perplexity import NgramModel
from cupel.llm.ragged import Ragged, find_run_starts
from cupel.llm.words import is_space, mix64, hash_spans, hash_windows, find_word_spans
from cupel.operators.skew import lookup_join
from cupel.sources.scratch import truncate_lineage, temporary_folder

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_REPEAT_WORDS = 3

# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The base rules require ``min_words`` words and at most ``max_repeat_percent`` repetition.

    Each language's band is centered on the median of the deduplicated log-perplexities of texts that pass the base
    rules, and extends ``below`` and ``above`` standard deviations from it. The standard deviation is estimated from
    the IQR for robustness to outliers, and floored at ``min_deviation`` so that small samples do not narrow the band.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    below: float = 6.0
    above: float = 5.0
    min_deviation: float = 0.03
    order: int = 5

    def judge(self, docs: DataFrame, model: NgramModel | None = None) -> DataFrame:
        """Return doc_id, ``MEASURES``, base_failed, kept, log_perplexity and the band bounds for each row.

        ``docs`` needs doc_id, text and lang; other columns are ignored. If ``model`` is omitted, one is fitted on all
        of ``docs``. Null and empty texts fail the base rules, a null language forms its own group, and texts are not
        truncated. Duplicate rows each get the same result, band bounds are inclusive, and empty input returns no rows.
        """
        with temporary_folder(docs.sparkSession, "quality") as temp_dir:
            model = model or NgramModel.fit(docs, f"{temp_dir}/model", self.order)
            measures = (
                measure_batch,
                f"struct<{', '.join(name + ' bigint' for name in MEASURES)}>",
            )
            scored = model.score(
                docs,
                "doc_id",
                language_key("lang").alias("language"),
                measures=measures,
            )
        n_words = col("n_words")
        base_failed = (n_words < self.min_words) | (
            100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        )
        scored = scored.select(
            "doc_id", "language", "measures.*", "log_perplexity"
        ).withColumn("base_failed", base_failed)
        with_bands = lookup_join(
            scored, truncate_lineage(self._bands(scored)), ["language"], "left"
        )
        is_kept = ~col("base_failed") & col("log_perplexity").between(
            col("band_low"), col("band_high")
        )
        result_cols = (
            "base_failed",
            is_kept.alias("kept"),
            "log_perplexity",
            "band_low",
            "band_high",
        )
        return with_bands.select("doc_id", *MEASURES, *result_cols)

    def _bands(self, scored: DataFrame) -> DataFrame:
        """Compute the perplexity band of each language.

        Rounding leaves a few thousand distinct values, so exact quartiles need only a small histogram per task.
        """
        distinct_scores = (
            scored.where("NOT base_failed")
            .select("language", "log_perplexity")
            .distinct()
        )
        quartiles = percentile(
            rint(1000 * col("log_perplexity")) / 1000, [0.25, 0.5, 0.75]
        )
        stddev = greatest(
            (quartiles[2] - quartiles[0]) / _NORMAL_IQR, lit(self.min_deviation)
        )
        return distinct_scores.groupBy("language").agg(
            (quartiles[1] - self.below * stddev).alias("band_low"),
            (quartiles[1] + self.above * stddev).alias("band_high"),
        )


def measure_batch(texts: pa.Array) -> pa.Array:
    """Compute a struct of ``MEASURES`` for each text. All fields are 0 for an empty text.

    ``word_chars`` counts the code points in words, and ``n_symbols`` counts the characters ``#*$%&|<>``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words covered
    by word trigrams that occur more than once in the text.
    """
    text_bytes = Ragged.of_bytes(texts)
    starts, ends = find_word_spans(text_bytes)
    return build_struct_array(
        n_words=starts.lengths,
        word_chars=pc.utf8_length(texts).to_numpy()
        - text_bytes.where(is_space(text_bytes.values)).lengths,
        n_symbols=text_bytes.where(_IS_SYMBOL[text_bytes.values]).lengths,
        n_dup_lines=_count_duplicate_lines(text_bytes, starts),
        n_repeat_words=_count_words_in_repeats(
            starts.with_values(hash_spans(text_bytes.values, starts.values, ends))
        ),
    )


def _count_duplicate_lines(text_bytes: Ragged, word_starts: Ragged) -> np.ndarray:
    newlines = np.flatnonzero(text_bytes.values == ord("\n"))
    line_starts = np.union1d(text_bytes.offsets, newlines + 1)
    line_ends = np.union1d(text_bytes.offsets, newlines)
    line_indices = np.searchsorted(line_starts, word_starts.values, side="right") - 1
    starts = line_starts[line_indices[find_run_starts(line_indices)]]
    hashes = hash_spans(
        text_bytes.values,
        starts,
        line_ends[np.searchsorted(line_ends, starts, side="right")],
    )
    line_hashes = Ragged(hashes, np.searchsorted(starts, text_bytes.offsets))
    return line_hashes.lengths - line_hashes.distinct().lengths


def _count_words_in_repeats(word_hashes: Ragged) -> np.ndarray:
    windows = hash_windows(word_hashes, _REPEAT_WORDS)
    keys = windows.values ^ windows.spread(mix64(np.arange(len(windows))))
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    repeat_starts = Ragged.of_ranges(word_hashes.offsets[:-1], windows.lengths).values[
        order[np.append(duplicates, duplicates + 1)]
    ]
    in_repeat = np.zeros(len(word_hashes.values), bool)
    in_repeat[(repeat_starts[:, None] + np.arange(_REPEAT_WORDS)).ravel()] = True
    return word_hashes.where(in_repeat).lengths
