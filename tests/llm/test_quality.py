"""Test the Kneser-Ney model against a reference implementation, and the quality rules on labelled and edge-case rows."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from cupel.llm import queries
from cupel.llm.perplexity import NgramModel
from cupel.llm.quality import MEASURES, QualityRules
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, sample_texts
from tests.llm.test_text_arrays import plain_measures
from tests.rows import to_tuples

NGRAM_ORDER = 3


class ReferenceKneserNey:
    """Interpolated modified Kneser-Ney smoothing, implemented from its recursive definition."""

    def __init__(self, texts: list[str | None]) -> None:
        raw_counts = Counter(
            gram[-n:]
            for text in texts
            for gram in self.ngrams(text)
            for n in range(1, NGRAM_ORDER + 1)
        )
        continuation_counts = Counter(gram[1:] for gram in raw_counts)
        self.followers = defaultdict(dict)
        counts_of_counts = Counter()
        for gram, count in raw_counts.items():
            count = (
                count
                if len(gram) == NGRAM_ORDER or gram[0] == "<s>"
                else continuation_counts[gram]
            )
            self.followers[gram[:-1]][gram[-1]] = count
            counts_of_counts[len(gram), count] += 1
        self.discounts = defaultdict(lambda: [0, 0.5, 1, 1.5])
        for n in range(1, NGRAM_ORDER + 1):
            if all(counts_of_counts[n, count] for count in range(1, 5)):
                y = counts_of_counts[n, 1] / (
                    counts_of_counts[n, 1] + 2 * counts_of_counts[n, 2]
                )
                estimates = [
                    k
                    - (k + 1) * y * counts_of_counts[n, k + 1] / counts_of_counts[n, k]
                    for k in (1, 2, 3)
                ]
                if min(estimates) > 0:
                    self.discounts[n] = [0, *estimates]

    @staticmethod
    def ngrams(text: str | None) -> list[tuple]:
        symbols = ["<s>"] * (NGRAM_ORDER - 1) + list((text or "").encode()) + ["</s>"]
        return [
            tuple(symbols[i : i + NGRAM_ORDER])
            for i in range(len(symbols) - NGRAM_ORDER + 1)
        ]

    def probability(self, gram: tuple) -> float:
        lower_order_prob = self.probability(gram[1:]) if len(gram) > 1 else 1 / 256
        if not (counts := self.followers[gram[:-1]]):
            return lower_order_prob
        discounts = self.discounts[len(gram)]
        count = counts.get(gram[-1], 0)
        discounted_mass = sum(discounts[min(c, 3)] for c in counts.values())
        return (
            count - discounts[min(count, 3)] + discounted_mass * lower_order_prob
        ) / sum(counts.values())

    def log_perplexity(self, text: str | None) -> float:
        n_letter_bytes = sum(
            byte > 127 or chr(byte).isalpha() for byte in (text or "").encode()
        )
        return -sum(math.log(self.probability(gram)) for gram in self.ngrams(text)) / (
            n_letter_bytes + 1
        )


@pytest.fixture(scope="module")
def training(sample_dir) -> dict[str | None, list[str | None]]:
    return {
        "real": sample_texts(sample_dir, 6),
        "plain": [generate_text(seed, 100) for seed in range(40)],
        None: EDGE_CASE_TEXTS * 2,
    }


@pytest.fixture(scope="module")
def model(spark, training, tmp_path_factory) -> NgramModel:
    docs = documents(
        spark,
        [(1, text, lang) for lang, texts in training.items() for text in texts],
        "lang string",
    )
    return NgramModel.fit(
        docs, f"{tmp_path_factory.mktemp('model')}/entries", NGRAM_ORDER
    )


def test_perplexities_match_reference_with_full_or_partial_model_in_memory(
    spark, model, training
):
    reference = {
        lang: ReferenceKneserNey(texts)
        for lang, texts in {**training, "unseen": []}.items()
    }
    assert len(reference["real"].discounts) > 1
    cases = [
        (text, lang)
        for lang in reference
        for text in [*EDGE_CASE_TEXTS[:11], training["real"][1], generate_text(99, 30)]
    ]
    docs = documents(
        spark, [(doc_id, *case) for doc_id, case in enumerate(cases)], "lang string"
    )
    full, partial = (
        sorted(to_tuples(model.score(docs, "doc_id", array_entries=limit)))
        for limit in (1_000_000, 300)
    )
    assert full == partial
    expected = [reference[lang].log_perplexity(text) for text, lang in cases]
    assert [score for _, score in full] == pytest.approx(expected, 1e-5)


def test_rejects_high_and_low_perplexity_and_handles_edge_cases(spark, model):
    # Synthetic high- and low-perplexity texts. Neither contains a repeated word trigram.
    high_ppl_text = generate_text(1, 80, "xq zj wk qq jx")
    low_ppl_text = " ".join(
        generate_text(seed, 10).replace(" ", "") for seed in range(60)
    )
    typical_texts = [generate_text(seed, 100) for seed in range(200, 230)]
    rows = [
        (doc_id, text, "plain")
        for doc_id, text in enumerate(
            [high_ppl_text, low_ppl_text, *typical_texts, generate_text(7, 20_000)]
        )
    ]
    rows += [
        rows[2],
        *((None, text, None) for text in EDGE_CASE_TEXTS),
        (99, "over and over " * 30, "plain"),
    ]
    results = (
        QualityRules(min_deviation=0.01)
        .judge(documents(spark, rows, "lang string"), model)
        .collect()
    )
    assert Counter(
        (row.doc_id, *(row[name] for name in MEASURES)) for row in results
    ) == Counter((doc_id, *plain_measures(text).values()) for doc_id, text, _ in rows)
    assert all(row.base_failed == (row.doc_id in (None, 99)) for row in results)
    assert all(row.kept is (row.doc_id not in (None, 99, 0, 1)) for row in results)
    by_id = {row.doc_id: row for row in results}
    assert (
        by_id[1].log_perplexity
        < by_id[1].band_low
        < by_id[0].band_high
        < by_id[0].log_perplexity
    )


def test_empty_input_returns_no_rows(spark):
    assert QualityRules(order=2).judge(documents(spark, [], "lang string")).isEmpty()


def test_query_separates_high_and_low_quality_documents_that_pass_base_rules(
    spark, sample_dir
):
    labels = dict(
        to_tuples(
            pq.read_table(f"{sample_dir}/labels.parquet", columns=["doc_id", "quality"])
        )
    )
    rows = [
        row
        for row in queries.quality_verdicts(spark, sample_dir).collect()
        if not row.base_failed
    ]
    quality, passed = np.array(
        [(labels[row.doc_id], row.kept) for row in rows if row.doc_id in labels]
    ).T
    assert passed[quality == 1].mean() > 0.98 and passed[quality == 0].mean() < 0.2
