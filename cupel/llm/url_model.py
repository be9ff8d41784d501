"""Character n-gram models of accepted and rejected URLs and their likelihood ratio, implemented in pure Spark SQL.

Each is a variable-order Markov model with Witten-Bell smoothing: a context is weighted according to its own counts,
and the remaining probability mass goes to the next shorter context.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    avg,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    left,
    lit,
    log,
    regexp_extract_all,
    right,
    sequence,
    struct,
    when,
)

from cupel.llm.corpus import materialize_table
from cupel.operators.skew import lookup_join

_CLASSES = ("accepted", "rejected")

# Control characters that mark the start and end of a text.
_START, _END = "\x02", "\x03"

# Base probability for a character not observed in any context.
_UNSEEN_PROBABILITY = 1 / 256


@dataclass(frozen=True)
class UrlModel:
    """Per-class counts of n-grams of up to ``order`` characters (``grams``) and totals per context (``contexts``)."""

    grams: DataFrame
    contexts: DataFrame
    order: int

    @classmethod
    def fit(cls, labeled_urls: DataFrame, folder: str, order: int = 5) -> "UrlModel":
        """Count n-grams over all (``address``, ``rejected``) rows and materialize the model tables in ``folder``."""
        rejected = col("rejected")
        windows = labeled_urls.select(rejected, _explode_char_windows(order)).groupBy(
            "window"
        )
        window_counts = windows.agg(
            count_if(~rejected).alias("accepted"), count_if(rejected).alias("rejected")
        )
        by_ngram = _with_suffixes(window_counts, order).groupBy("gram", "context")
        ngrams = materialize_table(
            folder, by_ngram.agg(*(F.sum(label).alias(label) for label in _CLASSES))
        )
        totals = [F.sum(label).alias(f"{label}_total") for label in _CLASSES]
        distinct_counts = [
            count_if(col(label) > 0).alias(f"{label}_kinds") for label in _CLASSES
        ]
        return cls(
            ngrams.drop("context"),
            materialize_table(
                folder, ngrams.groupBy("context").agg(*totals, *distinct_counts)
            ),
            order,
        )

    def log_ratios(self, addresses: DataFrame, folder: str) -> DataFrame:
        """Return ``log_ratio`` for each distinct ``address``: the mean per-character log P(rejected) - log P(accepted).

        Each distinct window is scored once, so frequent ones such as 'www.' only cost a lookup.
        """
        windows = addresses.select("address", _explode_char_windows(self.order))
        suffixes = _with_suffixes(
            materialize_table(folder, windows.select("window").distinct()), self.order
        )
        suffix_counts = lookup_join(
            lookup_join(suffixes, self.contexts, ["context"], "left"),
            self.grams,
            ["gram"],
            "left",
        )
        count_columns = [
            f"{label}{suffix}"
            for label in _CLASSES
            for suffix in ("", "_total", "_kinds")
        ]
        counts_by_order = array_sort(collect_list(struct("n", *count_columns)))
        log_ratio = log(
            _interpolate_probability(counts_by_order, "rejected")
            / _interpolate_probability(counts_by_order, "accepted")
        )
        window_ratios = materialize_table(
            folder,
            suffix_counts.fillna(0).groupBy("window").agg(log_ratio.alias("ratio")),
        )
        return (
            lookup_join(windows, window_ratios, ["window"])
            .groupBy("address")
            .agg(avg("ratio").alias("log_ratio"))
        )


def _explode_char_windows(order: int) -> Column:
    """Explode the address into sliding windows, one ending at each character and one at the end marker."""
    padded = concat(lit(_START * (order - 1)), "address", lit(_END))
    return explode(regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order}}}))."))).alias(
        "window"
    )


def _with_suffixes(windows: DataFrame, order: int) -> DataFrame:
    """Explode each window into one row per suffix: ``gram`` (its last ``n`` characters) and that gram's ``context``."""
    ngrams = windows.withColumn("n", explode(sequence(lit(1), lit(order))))
    return ngrams.withColumn("gram", right("window", "n")).withColumn(
        "context", left("gram", col("n") - 1)
    )


def _interpolate_probability(counts_by_order: Column, label: str) -> Column:
    """Apply Witten-Bell interpolation for one class, from the shortest context to the longest observed one."""

    def interpolate(lower_order_prob: Column, counts: Column) -> Column:
        total = counts[f"{label}_total"]
        num_distinct = counts[f"{label}_kinds"]
        return when(
            total > 0,
            (counts[label] + num_distinct * lower_order_prob) / (total + num_distinct),
        ).otherwise(lower_order_prob)

    return aggregate(counts_by_order, lit(_UNSEEN_PROBABILITY), interpolate)
