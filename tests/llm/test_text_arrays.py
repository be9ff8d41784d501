"""Test batching, word splitting, shingling and text metrics against pure-Python reference implementations."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from cupel.llm.batches import split_batches_by_bytes
from cupel.llm.quality import measure_batch
from cupel.llm.words import hash_shingles
from tests.llm.corpora import EDGE_CASE_TEXTS

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0d]+")
PARTS = [
    "a",
    "A",
    "b",
    "é",
    "É",
    "longer-than-eight",
    " ",
    " ",
    " ",
    "\n",
    "\n",
    "\r",
    "\x00",
    "\u00a0",
    "#",
    "😀",
]
BATCHES = st.lists(
    st.lists(st.sampled_from(PARTS), max_size=40).map("".join), min_size=1, max_size=6
)


def plain_shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def plain_measures(text: str | None) -> dict[str, int]:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + k
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for k in range(3)
            }
        ),
    }


@settings(deadline=None)
@given(BATCHES)
@example(EDGE_CASE_TEXTS[1:])
def test_hash_overlap_matches_shingle_overlap(texts):
    hash_sets = hash_shingles(pa.array(["cut off", *texts])[1:], 3).distinct()
    for i, text in enumerate(texts):
        for j, other_text in enumerate(texts):
            shared = plain_shingles(text, 3) & plain_shingles(other_text, 3)
            assert len(np.intersect1d(hash_sets[i], hash_sets[j])) == len(shared)


@settings(deadline=None, max_examples=300)
@given(BATCHES)
@example(EDGE_CASE_TEXTS[1:])
def test_metrics_match_reference(texts):
    assert measure_batch(pa.array(texts)).to_pylist() == list(
        map(plain_measures, texts)
    )


def test_metrics_match_hand_computed_values():
    expected = {
        "n_words": 8,
        "word_chars": 9,
        "n_symbols": 2,
        "n_dup_lines": 1,
        "n_repeat_words": 6,
    }
    assert measure_batch(pa.array(["a b c\n\n#é |\n\na b c"])).to_pylist() == [expected]


def test_batches_are_balanced_by_bytes_and_preserve_all_rows_in_order():
    texts = pa.array(
        ["x" * 100] * 300 + ["y" * 5_000] * 40 + ["z" * 200_000] + [""] * 50
    )
    batches = list(
        split_batches_by_bytes(texts, pa.array(range(len(texts))), batch_bytes=50_000)
    )
    assert [row_id for _, row_ids in batches for row_id in row_ids.to_pylist()] == list(
        range(len(texts))
    )
    assert all(sum(map(len, batch.to_pylist()[:-1])) <= 50_000 for batch, _ in batches)
    assert len(batches) < 12
