"""Allow or block URLs by rule, falling back to a classifier trained on the rule-labeled URLs when no rule matches."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    exp,
    lit,
    pmod,
    regexp_extract,
    struct,
    translate,
    var_pop,
    when,
    xxhash64,
)

from cupel.llm.corpus import materialize_table
from cupel.llm.url_model import UrlModel
from cupel.operators.skew import lookup_join
from cupel.sources.scratch import new_scratch_path, materialize, temporary_folder

# Rule-labeled URLs are hashed into this many folds. One fold is held out from training to calibrate the scores.
_CALIBRATION_FOLDS = 5

# Calibration adds one pseudo-observation with this variance to avoid overconfidence on small samples.
_PRIOR_VARIANCE = 0.1


@dataclass(frozen=True)
class Rule:
    """A rule that matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The concatenated host and path."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL's host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlFilter:
    """A URL filter that applies the longest matching rule, or the first one listed in case of a tie.

    Unmatched URLs are blocked if their block probability is at least ``block_from``.
    """

    rules: Sequence[Rule]
    block_from: float = 0.5
    order: int = 5

    def judge(self, pages: DataFrame) -> DataFrame:
        """Classify (page_id, url) rows, returning page_id, host, path, rule, verdict, log_ratio and block_probability.

        The models are trained on the distinct rule-labeled URLs, using everything from the host onward. A null URL, or
        one without '://', gets an empty host and path and is scored as is. If the calibration set lacks either class,
        the probability is null and unmatched URLs are allowed. Duplicate rows each get the same verdict, other columns
        are ignored, and empty input produces empty output.
        """
        spark = pages.sparkSession
        with temporary_folder(spark, "urls") as folder:
            urls_with_rule = self._with_rule(_parse_urls(pages))
            rejected = F.max(col("rule.verdict") == "block").alias("rejected")
            addresses = materialize_table(
                folder, urls_with_rule.groupBy("address").agg(rejected)
            )
            labeled_urls = addresses.where("rejected IS NOT NULL")
            is_holdout = pmod(xxhash64("address"), lit(_CALIBRATION_FOLDS)) == 0
            model = UrlModel.fit(labeled_urls.where(~is_holdout), folder, self.order)
            log_ratios = materialize_table(folder, model.log_ratios(addresses, folder))
            probability = _calibrate_block_probability(
                labeled_urls.where(is_holdout).join(log_ratios, "address")
            )
            predicted_verdict = when(probability >= self.block_from, "block").otherwise(
                "allow"
            )
            classified_urls = lookup_join(
                urls_with_rule, log_ratios, ["address"]
            ).select(
                "page_id",
                "host",
                "path",
                col("rule.name").alias("rule"),
                coalesce("rule.verdict", predicted_verdict).alias("verdict"),
                "log_ratio",
                probability.alias("block_probability"),
            )
            return materialize(classified_urls, new_scratch_path(spark, "verdicts"))

    def _with_rule(self, urls: DataFrame) -> DataFrame:
        rule_matches = [
            when(
                rule.fits(col("host"), col("path")),
                _build_verdict_struct(lit(rule.name), lit(rule.verdict)),
            )
            for rule in sorted(self.rules, key=lambda rule: -len(rule.name))
        ]
        return urls.withColumn(
            "rule",
            coalesce(
                *rule_matches, lit(None).cast("struct<name string, verdict string>")
            ),
        )


def _build_verdict_struct(name: Column, verdict: Column) -> Column:
    return struct(name.alias("name"), verdict.alias("verdict"))


def _parse_urls(pages: DataFrame) -> DataFrame:
    """Parse each URL into its ASCII-lowercased host, its path, and ``address`` (the host and everything after it)."""
    url = coalesce("url", lit(""))
    host, rest, path = (
        regexp_extract(url, "(?s)://([^/?#]*)(([^?#]*).*)", group)
        for group in (1, 2, 3)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    address = when(url.contains("://"), concat(host, rest)).otherwise(url)
    return pages.select(
        "page_id", host.alias("host"), path.alias("path"), address.alias("address")
    )


def _calibrate_block_probability(holdout: DataFrame) -> Column:
    """Map ``log_ratio`` to a block probability, modeling each class as a Gaussian with a pooled variance.

    Class priors are assumed equal, since the class balance of rule-labeled URLs says little about unmatched URLs.
    """
    moments = (
        count("*").alias("rows"),
        avg("log_ratio").alias("mean"),
        var_pop("log_ratio").alias("variance"),
    )
    class_stats = sorted(holdout.groupBy("rejected").agg(*moments).collect())
    if len(class_stats) < 2:
        return lit(None).cast("double")
    allowed, blocked = class_stats
    sum_of_squares = (
        _PRIOR_VARIANCE
        + allowed.rows * allowed.variance
        + blocked.rows * blocked.variance
    )
    slope = (
        (blocked.mean - allowed.mean)
        * (1 + allowed.rows + blocked.rows)
        / sum_of_squares
    )
    return 1 / (
        1 + exp(-slope * (col("log_ratio") - (allowed.mean + blocked.mean) / 2))
    )
