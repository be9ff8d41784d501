"""Test the toxicity model on held-out rows, misspellings and edge cases."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, split

from cupel.llm import queries
from cupel.llm.bag_softmax import (
    WEIGHT_DECAY,
    SparseBags,
    SparseRows,
    compute_gradients,
)
from cupel.llm.corpus import load
from cupel.llm.ragged import Ragged, lengths_to_offsets
from cupel.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.rows import make_df, to_tuples

# Placeholder insults for the synthetic test data.
INSULTS = ["blockhead", "nincompoop", "scoundrel"]


def scores(spark, model, texts) -> list[float]:
    docs = documents(spark, [(None, text) for text in texts]).coalesce(1)
    return [score for (score,) in to_tuples(docs.select(model.score("text")))]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 60)} {INSULTS[doc_id % 3] if doc_id < 60 else ''}",
        )
        for doc_id in range(200)
    ]
    rows += [rows[0], (None, "blockhead"), *enumerate(EDGE_CASE_TEXTS, start=200)]
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(300)] + [
        (0, 0),
        (100, None),
        (101, 7),
        (None, 1),
    ]
    labels_df = make_df(spark, "doc_id bigint, toxic int", labels)
    return ToxicityModel.fit(documents(spark, rows), labels_df, rows_per_class=120)


def test_detects_unseen_misspellings(spark, model):
    misspellings = [
        "blockheadd",
        "BLOKHEAD!!",
        "nincompoops,",
        "scoundrell",
        "sscoundrel",
    ]
    assert (
        min(
            scores(
                spark,
                model,
                [f"{generate_text(500, 25)} {word}" for word in misspellings],
            )
        )
        >= TOXICITY_THRESHOLD
    )
    assert (
        max(scores(spark, model, [generate_text(seed, 60) for seed in range(500, 520)]))
        < 0.3
    )


def test_detects_toxicity_at_end_of_long_text(spark, model):
    clean_score, toxic_score = scores(
        spark,
        model,
        [generate_text(1, 20_000), generate_text(1, 20_000) + " scoundrel" * 500],
    )
    assert clean_score < 0.3 and toxic_score >= TOXICITY_THRESHOLD


def test_edge_case_scores_are_low_and_deterministic(spark, model):
    actual = scores(spark, model, EDGE_CASE_TEXTS * 2)
    assert all(0 <= score < TOXICITY_THRESHOLD for score in actual)
    assert (
        actual[: len(EDGE_CASE_TEXTS)] == actual[len(EDGE_CASE_TEXTS) :]
        and len(set(actual[:4])) == 1
    )


@pytest.mark.parametrize("rows", [[], [(1, "one class only")]])
def test_scores_are_neutral_when_a_class_is_missing(spark, rows):
    model = ToxicityModel.fit(
        documents(spark, rows), make_df(spark, "doc_id bigint, toxic int", [(1, 1)])
    )
    assert scores(spark, model, [None, "one class only"]) == [0.5, 0.5]


def test_learns_insult_that_occasionally_appears_in_clean_texts(spark):
    def make_text(seed: int, insult_count: int) -> str:
        return generate_text(seed, 100) + f" {INSULTS[0]}" * insult_count

    rows = [
        (doc_id, make_text(doc_id, 8 if doc_id < 60 else doc_id % 4 == 0))
        for doc_id in range(200)
    ]
    labels_df = make_df(
        spark,
        "doc_id bigint, toxic int",
        [(doc_id, int(doc_id < 60)) for doc_id in range(200)],
    )
    model = ToxicityModel.fit(documents(spark, rows), labels_df)
    assert (
        min(scores(spark, model, [make_text(seed, 8) for seed in range(500, 510)]))
        >= TOXICITY_THRESHOLD
    )
    assert (
        max(
            scores(
                spark, model, [make_text(seed, seed % 2) for seed in range(500, 510)]
            )
        )
        < 0.3
    )
    padded_words = {f"<{word}>" for _, text in rows for word in text.split()}
    ngrams = {
        word[i : i + size]
        for word in padded_words
        for size in range(3, 7)
        for i in range(len(word) - size + 1)
    }
    # Allow for a few n-gram hash collisions.
    assert np.count_nonzero(model.embeddings.any(axis=1)) == pytest.approx(
        len(ngrams), rel=0.005
    )
    assert len(ngrams) > 2_000


def test_sparse_bags_matmul_matches_dense_matrix():
    rng = np.random.default_rng(0)
    factors = []
    dense = np.eye(300)
    for num_rows, num_cols in [(300, 40), (40, 25)]:
        lengths = rng.integers(0, 3, num_rows) * 1_000
        columns = Ragged(
            rng.integers(1, num_cols - 1, lengths.sum()), lengths_to_offsets(lengths)
        )
        factors.append(
            SparseRows(
                columns, num_cols, None if factors else rng.random(lengths.sum())
            )
        )
        matrix = np.zeros((num_rows, num_cols))
        weights = 1 if factors[-1].weights is None else factors[-1].weights
        np.add.at(
            matrix, (columns.spread(np.arange(num_rows)), columns.values), weights
        )
        dense = dense @ matrix
    scales = rng.random(25)
    subword_vector = rng.random(25)
    text_vector = rng.random(300)
    assert SparseBags(factors, scales) @ subword_vector == pytest.approx(
        (dense * scales) @ subword_vector, rel=1e-4
    )
    assert text_vector @ SparseBags(factors, scales) == pytest.approx(
        text_vector @ (dense * scales), rel=1e-4
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    bags = rng.random((5, 4))
    labels = np.array([0, 1, 0, 0, 1])
    params = [rng.normal(size=shape) for shape in [(4, 3), (3, 2), 2]]
    directions = [rng.normal(size=param.shape) for param in params]

    def loss(step: float) -> float:
        embeddings, output_weights, bias = (
            param + step * direction for param, direction in zip(params, directions)
        )
        exp_logits = np.exp(bags @ embeddings @ output_weights + bias)
        cross_entropy = -np.log(
            exp_logits[np.arange(5), labels] / exp_logits.sum(axis=1)
        )
        l2_penalty = WEIGHT_DECAY * ((embeddings**2).sum() + (output_weights**2).sum())
        return (
            cross_entropy[labels == 0].mean()
            + cross_entropy[labels == 1].mean()
            + l2_penalty
        ) / 2

    derivative = sum(
        (grad * direction).sum()
        for grad, direction in zip(compute_gradients(bags, labels, *params), directions)
    )
    assert derivative == pytest.approx((loss(1e-6) - loss(-1e-6)) / 2e-6, rel=1e-6)


def test_query_precision_and_recall_on_held_out_documents(spark, large_dir):
    labels = dict(
        to_tuples(
            pq.read_table(f"{large_dir}/labels.parquet", columns=["doc_id", "toxic"])
        )
    )
    rows = queries.toxicity_scores(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    y_true, y_pred = np.array(
        [
            (labels[r.doc_id], r.predicted)
            for r in rows
            if r.held_out and r.doc_id in labels
        ]
    ).T
    assert y_pred[y_true == 1].mean() > 0.85 and y_true[y_pred == 1].mean() > 0.95


def test_cross_validated_recall_per_language_and_on_long_texts(spark, large_dir):
    docs, labels_df, rows = (
        load(spark, large_dir, "documents"),
        load(spark, large_dir, "labels"),
        [],
    )
    for fold in range(3):
        held_out = crc32(col("doc_id").cast("string")) % 3 == fold
        predicted = (
            ToxicityModel.fit(docs, labels_df.where(~held_out)).score("text")
            >= TOXICITY_THRESHOLD
        )
        toxic_df = docs.join(labels_df.where(held_out & (col("toxic") == 1)), "doc_id")
        rows += to_tuples(
            toxic_df.select("lang", F.size(split("text", r"\s+")) > 1_000, predicted)
        )
    for language in {lang for lang, _, _ in rows}:
        assert (
            np.mean([predicted for lang, _, predicted in rows if lang == language])
            > 0.85
        ), language
    assert np.mean([predicted for _, is_long, predicted in rows if is_long]) > 0.85
