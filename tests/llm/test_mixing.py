"""Test raking against hand-computed tables, and sampled shares against their targets."""

from collections import Counter

import numpy as np
import pytest

from cupel.llm import queries
from cupel.llm.mixing import Mixture, MixtureTarget, classify_topic
from cupel.llm.raking import rake
from tests.llm.corpora import documents
from tests.rows import to_tuples

ROWS = np.array([0, 0, 1, 1])
COLUMNS = np.array([0, 1, 0, 1])
EQUAL_WEIGHTS = np.array([0.5, 0.5])
EXTRA_COLUMNS = "source string, lang string, n_tokens bigint"


def shares(rows, column: str, weight_fn) -> dict:
    totals = Counter()
    for row in rows:
        totals[row[column]] += weight_fn(row)
    return {value: total / totals.total() for value, total in totals.items()}


def test_raking_matches_margins_and_preserves_odds_ratio():
    tokens = np.array([400.0, 100, 100, 100])
    assert tokens * rake(
        tokens, [(ROWS, EQUAL_WEIGHTS), (COLUMNS, EQUAL_WEIGHTS)], 60
    ) == pytest.approx([20, 10, 10, 20])


def test_raking_redistributes_shortfall_of_capped_cell():
    tokens = np.array([10_000.0, 100, 100, 10])
    assert tokens * rake(
        tokens, [(ROWS, EQUAL_WEIGHTS), (COLUMNS, EQUAL_WEIGHTS)], 100
    ) == pytest.approx([10, 40, 40, 10])


def test_raking_fully_samples_rare_category_and_excludes_zero_weight_category():
    margin = np.arange(4), np.array([0.5, 0.25, 0.25, 0])
    assert rake(np.array([10.0, 100, 900, 50]), [margin], 100) == pytest.approx(
        [1, 0.45, 0.05, 0]
    )


def test_last_margin_takes_precedence_on_conflict():
    margins = [
        (np.arange(2), np.array([0.9, 0.1])),
        (np.arange(2), np.array([0.2, 0.8])),
    ]
    assert rake(np.array([100.0, 100]), margins, 50) == pytest.approx([0.1, 0.4])


def test_rejects_shares_summing_above_one():
    with pytest.raises(ValueError):
        MixtureTarget("source", {"a": 0.7, "b": 0.7})


def test_sample_matches_target_shares_and_preserves_columns(spark):
    rng = np.random.default_rng(0)
    sources = rng.choice(["hot", "books", "rare", None], 6_000, p=[0.6, 0.2, 0.1, 0.1])
    langs = rng.choice(["en", "fr", None], 6_000, p=[0.7, 0.25, 0.05])
    texts = rng.choice(["Copyright someone", "plain", "", None], 6_000)
    rows = [
        *zip(range(6_000), texts, sources, langs, rng.integers(50, 150, 6_000).tolist())
    ]
    docs = documents(
        spark, [*rows, rows[0], (None, "x" * 100_000, "hot", "en", None)], EXTRA_COLUMNS
    )
    targets = [
        MixtureTarget("source", {"hot": 0.3, "books": 0.4}),
        MixtureTarget("lang", {"en": 0.5, "fr": 0.5}),
    ]
    mixture = Mixture.fit(
        docs,
        "n_tokens",
        [*targets, MixtureTarget(classify_topic("text"), exponent=0)],
        keep_share=0.2,
    )

    weighted = (
        mixture.with_probability(docs)
        .withColumn("topic", classify_topic("text"))
        .fillna(0)
        .collect()
    )
    margins = "source", "lang", "topic"
    expected = {
        name: shares(weighted, name, lambda row: row.n_tokens * row.probability)
        for name in margins
    }
    assert (expected["source"]["hot"], expected["source"]["books"]) == pytest.approx(
        (0.3, 0.4)
    )
    assert expected["lang"] == pytest.approx({"en": 0.5, "fr": 0.5, None: 0})
    assert expected["topic"] == pytest.approx({"legal": 0.5, "general": 0.5})

    sample_df = mixture.sample(docs)
    sampled = sample_df.fillna(0).collect()
    assert sample_df.columns == docs.columns
    assert sum(row.n_tokens for row in sampled) == pytest.approx(
        0.2 * sum(row.n_tokens for row in weighted), rel=0.08
    )
    assert shares(sampled, "source", lambda row: row.n_tokens) == pytest.approx(
        expected["source"], abs=0.04
    )
    assert Counter(to_tuples(mixture.sample(docs.repartition(3)))) == Counter(
        to_tuples(sample_df)
    )


def test_high_cardinality_sources_each_get_target_share(spark, either_plan):
    sources = [None, "", "-", *(f"site{i}" for i in range(2_000))]
    sizes = np.where(np.arange(len(sources)) % 2, 100, 400)
    docs = documents(
        spark,
        [(0, "", source, "en", size) for source, size in zip(sources, sizes.tolist())],
        EXTRA_COLUMNS,
    )
    mixture = Mixture.fit(
        docs, "n_tokens", [MixtureTarget("source", exponent=0.5)], keep_share=0.5
    )
    actual = dict(
        to_tuples(mixture.with_probability(docs).select("source", "probability"))
    )
    expected = 0.5 * sizes.sum() * np.sqrt(sizes) / np.sqrt(sizes).sum() / sizes
    assert [actual[source] for source in sources] == pytest.approx(expected)
    assert mixture.sample(docs).columns == docs.columns


def test_rare_and_zero_weight_categories_get_same_probabilities_on_both_plans(
    spark, either_plan
):
    cells = [
        ("a", "en", 10),
        ("a", "fr", 10),
        ("b", "en", 500),
        ("b", "fr", 500),
        ("b", None, 980),
    ]
    docs = documents(spark, [(0, "", *cell) for cell in cells] * 30, EXTRA_COLUMNS)
    targets = [
        MixtureTarget("lang", {"en": 0.5, "fr": 0.5}),
        MixtureTarget("source", exponent=0),
    ]
    weighted_df = Mixture.fit(
        docs, "n_tokens", targets, keep_share=0.11
    ).with_probability(docs)
    actual = {
        row[:3]: row[3]
        for row in to_tuples(
            weighted_df.select("source", "lang", "n_tokens", "probability")
        )
    }
    assert [actual[cell] for cell in cells] == pytest.approx([1, 1, 0.2, 0.2, 0])


def test_empty_input_returns_empty_sample(spark):
    docs = documents(spark, [], EXTRA_COLUMNS)
    assert (
        Mixture.fit(
            docs,
            "n_tokens",
            [MixtureTarget("source"), MixtureTarget("lang", {"en": 1})],
            0.5,
        )
        .sample(docs)
        .isEmpty()
    )


def test_query_rebalances_languages(spark, sample_dir):
    rows = queries.training_mixture(spark, sample_dir).collect()
    tempered = {
        lang: share**0.7
        for lang, share in shares(rows, "lang", lambda row: row.n_tokens).items()
    }
    expected = {
        lang: weight / sum(tempered.values()) for lang, weight in tempered.items()
    }
    assert shares(
        rows, "lang", lambda row: row.n_tokens * row.probability
    ) == pytest.approx(expected)
    assert shares(rows, "sampled", lambda row: row.n_tokens)[True] == pytest.approx(
        0.5, abs=0.07
    )
