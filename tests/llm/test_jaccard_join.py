"""Test the Jaccard join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel import crosscheck
from cupel.llm import queries
from cupel.llm.divide_skip import divide_skip, merge_skip
from cupel.llm.jaccard_join import JaccardJoin
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.llm.test_text_arrays import plain_shingles

LISTS = st.lists(
    st.tuples(st.sets(st.integers(0, 25)).map(sorted), st.integers(1, 4)), max_size=12
)


def numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def apply_random_edits(text: str, rng: random.Random, max_edits: int) -> str:
    words = text.split()
    for _ in range(rng.randint(0, max_edits)):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 2)] = [f"new{rng.randrange(3)}"] * rng.randint(
            0, 2
        )
    return " ".join(words)


def corpus() -> dict[int, str | None]:
    """Generate near-duplicate clusters, a chain, pairs on both sides of the threshold, a shared passage and edge cases."""
    rng = random.Random(5)
    long_text = generate_text(9, 5_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE  two\nThree four",
        "É b",
        "é b",
        long_text,
        apply_random_edits(long_text, rng, 90),
    ]
    texts += [apply_random_edits(generate_text(1, 80), rng, 3) for _ in range(70)]
    texts += [
        apply_random_edits(generate_text(seed, 45), rng, 1)
        for seed in range(2, 8)
        for _ in range(5)
    ]
    texts += [numbered_words("chain", 4 * step, 4 * step + 50) for step in range(12)]
    texts += [
        numbered_words(prefix, 0, n)
        for prefix, n in [("at", 104), ("at", 84), ("under", 104), ("under", 83)]
    ]
    texts += [
        f"{generate_text(8, 60)} {generate_text(100 + seed, seed)}"
        for seed in range(1, 30)
    ]
    return dict(zip(rng.sample(range(-500, 2**40, 2**30), len(texts)), texts))


def reference_similar_pairs(
    texts: dict, min_percent: int
) -> dict[tuple[int, int], float]:
    sets = {doc_id: plain_shingles(text) for doc_id, text in sorted(texts.items())}
    sizes = {
        (a, b): (len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    }
    return {
        pair: overlap / union
        for pair, (overlap, union) in sizes.items()
        if overlap and 100 * overlap >= min_percent * union
    }


def reference_components(texts: dict) -> dict[int, int]:
    component_ids = {doc_id: doc_id for doc_id in texts}
    for pair in reference_similar_pairs(texts, 80):
        min_label, max_label = sorted(component_ids[doc_id] for doc_id in pair)
        component_ids = {
            doc_id: min_label if label == max_label else label
            for doc_id, label in component_ids.items()
        }
    return component_ids


@settings(deadline=None, max_examples=300)
@given(LISTS, st.integers(1, 15), st.integers(0, 5), st.integers(15, 30))
def test_merge_skip_and_divide_skip_match_brute_force_counts(
    posting_lists, threshold, start, stop
):
    counts = Counter(
        doc_id for doc_ids, weight in posting_lists for doc_id in doc_ids * weight
    )
    id_range = range(start, stop)
    frequent = [
        (doc_id, counts[doc_id]) for doc_id in id_range if counts[doc_id] >= threshold
    ]
    assert list(merge_skip(posting_lists, threshold, id_range)) == frequent
    actual = divide_skip(
        posting_lists, threshold, id_range, lambda doc_id: threshold + doc_id % 3
    )
    assert list(actual) == [
        (doc_id, count) for doc_id, count in frequent if count >= threshold + doc_id % 3
    ]


def test_components_match_reference_on_skewed_data(spark, at_scale):
    texts = corpus()
    duplicate_id = next(doc_id for doc_id, text in texts.items() if text == "a")
    docs = documents(
        spark,
        [
            *texts.items(),
            (duplicate_id, "a"),
            (duplicate_id, "A lesser text"),
            (None, "a"),
        ],
    )
    actual = JaccardJoin(shard_documents=4).components(docs).drop("class_id")
    component_ids = reference_components(texts)
    expected = [
        (doc_id, len(plain_shingles(text)), component_ids[doc_id])
        for doc_id, text in texts.items()
    ]
    assert_same_rows(actual, expected)


def test_links_contain_each_similar_class_pair_once(spark):
    texts = corpus()
    pairs, members = JaccardJoin(threshold=0.6, shard_documents=9).links(
        documents(spark, texts.items())
    )
    classes = {row.doc_id: row.class_id for row in members.collect()}
    links = reference_similar_pairs(texts, 60)
    assert all(
        (classes[a] == classes[b]) == (links.get((a, b)) == 1)
        for a, b in combinations(sorted(texts), 2)
    )
    assert_same_rows(
        pairs,
        [
            (a, b, jaccard)
            for (a, b), jaccard in links.items()
            if (classes[a], classes[b]) == (a, b)
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().components(documents(spark, [])).isEmpty()


def test_rejects_zero_threshold():
    with pytest.raises(ValueError):
        JaccardJoin(threshold=0)


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            crosscheck.sql("near_duplicate_components")
        ).to_arrow_table()
    assert_same_rows(queries.near_duplicate_components(spark, sample_dir), expected)
