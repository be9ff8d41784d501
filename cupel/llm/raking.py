"""Iterative proportional fitting (raking) of sampling probabilities to the target margins of a table.

Deming and Stephan, "On a Least Squares Adjustment of a Sampled Frequency Table" (1940).
"""

from collections.abc import Sequence
from contextlib import ExitStack

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, try_divide, when

from cupel.llm.corpus import materialize_table
from cupel.sources.scratch import new_scratch_path, materialize, temporary_folder

# The category index of each cell, and the target share of each category.
Margin = tuple[np.ndarray, np.ndarray]

_MAX_ITERATIONS = 1_000
_TOLERANCE = 1e-10

# Cap the weights, which could otherwise diverge when targets conflict.
_MAX_WEIGHT = 1e9


def rake(
    token_counts: np.ndarray, margins: Sequence[Margin], budget: float
) -> np.ndarray:
    """Fit per-cell sampling probabilities that yield ``budget`` tokens in expectation, split by the target shares.

    A cell's weight is the product of one factor per margin. Probabilities are clipped to 1 inside the loop, so other
    cells compensate for a saturated one. A category with too few tokens is fully sampled, and its unused budget is
    redistributed to the others. When margins conflict, later ones are matched more closely.
    """
    weights = np.prod(
        [shares[categories] > 0 for categories, shares in margins],
        axis=0,
        dtype=np.float64,
    )
    targets = [
        _allocate_capped_budget(
            shares, np.bincount(categories, token_counts * weights, len(shares)), budget
        )
        for categories, shares in margins
    ]
    for _ in range(_MAX_ITERATIONS):
        prev_probabilities = np.minimum(weights, 1)
        for (categories, _), target in zip(margins, targets):
            expected_tokens = np.bincount(
                categories, token_counts * np.minimum(weights, 1), len(target)
            )
            factors = np.divide(
                target,
                expected_tokens,
                out=np.ones(len(target)),
                where=expected_tokens > 0,
            )
            weights = np.minimum(weights * factors[categories], _MAX_WEIGHT)
        if (
            np.abs(np.minimum(weights, 1) - prev_probabilities).max(initial=0)
            < _TOLERANCE
        ):
            break
    return np.minimum(weights, 1)


def rake_table(
    cells: DataFrame, margins: Sequence[tuple[str, DataFrame]], budget: float
) -> DataFrame:
    """Add a ``probability`` column to a materialized table of any size, using a distributed version of ``rake``.

    ``cells`` needs a ``tokens`` column and one non-null category column per margin. Each margin pairs that column's
    name with a DataFrame of its categories and their target ``share``. Only aggregates are collected to the driver.
    """
    spark = cells.sparkSession
    columns = cells.columns
    probability = least("weight", lit(1.0))
    expected_tokens = F.sum(col("tokens") * probability)
    with ExitStack() as stack:
        temp_dir, target_cols = (
            stack.enter_context(temporary_folder(spark, "raking")),
            {},
        )
        cells = cells.withColumn("weight", lit(1.0))
        for category, shares in margins:
            weight = when(col("share") > 0, col("weight")).otherwise(0.0)
            cells = (
                cells.join(shares, category).withColumn("weight", weight).drop("share")
            )
        for category, shares in margins:
            cells = materialize_table(temp_dir, cells)
            category_totals = materialize_table(
                temp_dir,
                cells.groupBy(category)
                .agg(expected_tokens.alias("supply"))
                .join(shares, category),
            )
            target_cols[category] = f"goal_of_{category}"
            target = _build_capped_allocation(category_totals, budget).alias(
                target_cols[category]
            )
            cells = cells.join(category_totals.select(category, target), category)
        cells = materialize_table(temp_dir, cells)
        for _ in range(_MAX_ITERATIONS):
            # Delete the previous iteration's tables only after this iteration's tables are written.
            with stack.pop_all():
                temp_dir = stack.enter_context(temporary_folder(spark, "raking"))
                cells = cells.withColumn("before", probability)
                for category, target in target_cols.items():
                    factor = coalesce(
                        try_divide(F.max(target), expected_tokens), lit(1.0)
                    )
                    with_factors = cells.join(
                        cells.groupBy(category).agg(factor.alias("factor")), category
                    )
                    weight = least(col("weight") * col("factor"), lit(_MAX_WEIGHT))
                    cells = materialize_table(
                        temp_dir,
                        with_factors.withColumn("weight", weight).drop("factor"),
                    )
            if cells.where(F.abs(probability - col("before")) >= _TOLERANCE).isEmpty():
                break
        return materialize(
            cells.select(*columns, probability.alias("probability")),
            new_scratch_path(spark, "raked"),
        )


def _build_capped_allocation(category_totals: DataFrame, budget: float) -> Column:
    """Build the column equivalent of ``_allocate_capped_budget`` for rows with ``share`` and ``supply``.

    Uses water-filling: raise the number of tokens per unit of share until no more categories become saturated.
    """
    eligible = category_totals.where(col("share") > 0)
    level = 0.0
    while True:
        is_saturated = col("supply") <= level * col("share")
        aggregates = F.sum(when(is_saturated, col("supply"))), F.sum(
            when(~is_saturated, col("share"))
        )
        allocated, remaining_share = eligible.agg(*aggregates).first()
        next_level = (
            (budget - (allocated or 0)) / remaining_share if remaining_share else level
        )
        if next_level <= level:
            return least("supply", level * col("share"))
        level = next_level


def _allocate_capped_budget(
    shares: np.ndarray, supply: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate ``budget`` in proportion to ``shares``, capping each category at its available ``supply``."""
    allocations = np.zeros(len(shares))
    eligible = np.flatnonzero(shares > 0)
    saturation_order = eligible[np.argsort(supply[eligible] / shares[eligible])]
    for category, remaining_share in zip(
        saturation_order, np.cumsum(shares[saturation_order][::-1])[::-1]
    ):
        allocations[category] = min(
            supply[category], budget * shares[category] / remaining_share
        )
        budget -= allocations[category]
    return allocations
