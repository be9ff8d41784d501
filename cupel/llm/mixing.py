"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Spark aggregates token counts into one cell per combination of categories. The cells are raked to the targets, and each
document is then sampled with its cell's probability. If the cell table is small enough to broadcast, it is raked in
memory and only aggregates are shuffled. Larger tables are raked and joined in Spark, with the same result.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    contains,
    from_json,
    greatest,
    lit,
    octet_length,
    shiftrightunsigned,
    when,
    xxhash64,
)

from cupel.llm.corpus import materialize_table
from cupel.llm.raking import rake, rake_table
from cupel.operators.skew import is_broadcastable, lookup_join
from cupel.sources.scratch import temporary_folder

# Phrases used to infer a topic for corpora without topic labels. The first matching topic is used.
TOPIC_PHRASES = {
    "legal": ("License", "Copyright", "rights reserved"),
    "technical": ("://", "_", "="),
    "contact": ("@",),
}


def classify_topic(
    text: Column | str, phrases: Mapping[str, Sequence[str]] = TOPIC_PHRASES
) -> Column:
    """Return the first topic with a phrase that occurs in the text, or 'general' if none matches."""
    matches = (
        when(contains(text, lit(phrase)), topic)
        for topic in phrases
        for phrase in phrases[topic]
    )
    return coalesce(*matches, lit("general"))


@dataclass(frozen=True)
class MixtureTarget:
    """The target token distribution over ``value``, a string column.

    If ``shares`` is given, the listed values get those shares and all others, including null, share the remainder.
    Otherwise every value, including null, gets a share proportional to its token count raised to ``exponent``:
    1 preserves the corpus distribution, and 0 makes it uniform.
    """

    value: Column | str
    shares: Mapping[str, float] | None = None
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if self.shares and (
            min(self.shares.values()) < 0 or sum(self.shares.values()) > 1 + 1e-9
        ):
            raise ValueError("shares must not be negative or add up to more than 1")

    def category(self) -> Column:
        """Return a non-null string key that groups the rows counting towards the same target share."""
        value = (col(self.value) if isinstance(self.value, str) else self.value).cast(
            "string"
        )
        if self.shares is not None:
            listed_values = from_json(
                lit(json.dumps(list(self.shares))), "array<string>"
            )
            value = when(array_contains(listed_values, value), value)
        # Length-prefix each category so that concatenated keys cannot collide.
        return coalesce(
            concat(octet_length(value).cast("string"), lit(":"), value), lit("-")
        )

    def wanted(self, cells: DataFrame, column: str) -> DataFrame:
        """Return each category in ``column`` with its unnormalised target ``share``."""
        totals = cells.groupBy(column).agg(F.sum("tokens").alias("tokens"))
        tokens = col("tokens")
        if self.shares is None:
            share = when(tokens > 0, tokens**self.exponent).otherwise(0.0)
        else:
            listed_shares = {
                f"{len(name.encode())}:{name}": float(share)
                for name, share in self.shares.items()
            }
            shares_json = json.dumps(
                listed_shares | {"-": round(1 - sum(listed_shares.values()), 9)}
            )
            share = from_json(lit(shares_json), "map<string, double>")[col(column)]
        return totals.select(column, share.alias("share"))


@dataclass(frozen=True)
class Mixture:
    """Per-cell sampling ``probabilities``, with the ``cell`` expression as their join key."""

    cell: Column
    probabilities: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        tokens: Column | str,
        targets: Sequence[MixtureTarget],
        keep_share: float,
    ) -> "Mixture":
        """Fit sampling probabilities that keep ``keep_share`` of all ``tokens``, distributed according to ``targets``.

        Documents are never upsampled; see ``rake`` for infeasible targets. Null or negative token counts are treated as
        zero. Duplicate rows are each counted, other columns are ignored, and empty input gives an empty mixture.
        """
        categories = [target.category() for target in targets]
        columns = [f"category_{i}" for i in range(len(targets))]
        token_counts = docs.select(*categories, tokens).toDF(*columns, "tokens")
        with temporary_folder(docs.sparkSession, "mixture") as temp_dir:
            total = F.sum(greatest("tokens", lit(0))).cast("double").alias("tokens")
            cells = materialize_table(
                temp_dir, token_counts.groupBy(*columns).agg(total)
            )
            margins = [
                (column, target.wanted(cells, column))
                for target, column in zip(targets, columns)
            ]
            budget = keep_share * (cells.agg(F.sum("tokens")).first()[0] or 0)
            raked = (_rake_in_memory if is_broadcastable(cells) else rake_table)(
                cells, margins, budget
            )
        return cls(
            concat(*categories),
            raked.select(concat(*columns).alias("cell"), "probability"),
        )

    def with_probability(
        self, docs: DataFrame, output_col: str = "probability"
    ) -> DataFrame:
        """Add each row's sampling probability as ``output_col``. Cells not seen during fitting get 0."""
        cell_col, probability_col = (
            f"{prefix}_{uuid.uuid4().hex}" for prefix in ("cell", "probability")
        )
        lookup = self.probabilities.toDF(cell_col, probability_col)
        joined = lookup_join(
            docs.withColumn(cell_col, self.cell), lookup, [cell_col], "left"
        )
        return joined.withColumn(output_col, coalesce(probability_col, lit(0.0))).drop(
            cell_col, probability_col
        )

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return the rows selected by ``is_sampled``, preserving the input columns."""
        probability_col = f"probability_{uuid.uuid4().hex}"
        return (
            self.with_probability(docs, probability_col)
            .where(is_sampled(probability_col, seed))
            .drop(probability_col)
        )


def is_sampled(probability_col: str, seed: int = 0) -> Column:
    """Return a sampling predicate based on a hash of ``doc_id``, so that task retries are deterministic.

    Rows with the same id get the same random value, as do all rows with a null id.
    """
    return shiftrightunsigned(
        xxhash64(lit(f"mixture {seed}"), "doc_id"), 11
    ) / 2.0**53 < col(probability_col)


def _rake_in_memory(
    cells: DataFrame, margins: Sequence[tuple[str, DataFrame]], budget: float
) -> DataFrame:
    """Compute the same result as ``rake_table`` on the driver, avoiding Spark jobs on every iteration."""
    table = cells.toArrow().sort_by([(column, "ascending") for column, _ in margins])
    encoded_margins = []
    for column, target_shares in margins:
        shares = target_shares.toArrow().sort_by(column)
        encoded_margins.append(
            (
                pc.index_in(table[column], shares[column]).to_numpy(),
                shares["share"].to_numpy(),
            )
        )
    probabilities = rake(table["tokens"].to_numpy(), encoded_margins, budget)
    return cells.sparkSession.createDataFrame(
        table.append_column("probability", pa.array(probabilities))
    )
