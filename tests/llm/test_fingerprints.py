"""Test MinHash fingerprints against a reference implementation, and their estimates against exact Jaccard similarity."""

from itertools import count

import numpy as np
import pyarrow as pa
import pytest

from cupel.llm.fingerprints import MinHash, as_hex
from cupel.llm.words import mix64, hash_shingles
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.llm.test_text_arrays import plain_shingles
from tests.rows import to_tuples


def reference_fingerprint(min_hash: MinHash, text: str | None) -> str:
    """Take the minimum hash per bin, fill empty bins by probing for a non-empty one, and pack the low bits."""
    hashes = hash_shingles(pa.array([text or ""]))[0].tolist()
    minima = {value % min_hash.bins: value for value in sorted(hashes, reverse=True)}
    packed = 0
    for bin_id in range(min_hash.bins if minima else 0):
        probes = (
            bin_id if attempt == 0 else min_hash.probed_bins(attempt)[bin_id]
            for attempt in count()
        )
        value = minima[next(probed for probed in probes if probed in minima)]
        packed |= (
            int(mix64(np.uint64(value) ^ mix64(np.array([bin_id])))[0])
            % 2**min_hash.bits
            << bin_id * min_hash.bits
        )
    return "".join(
        f"{packed >> shift & 2**64 - 1:016x}"
        for shift in range(0, min_hash.bins * min_hash.bits, 64)
    )


def likeness(spark, min_hash: MinHash, pairs) -> np.ndarray:
    docs = documents(spark, [(None, *pair) for pair in pairs], "other string").coalesce(
        1
    )
    estimates = docs.select(
        min_hash.likeness(min_hash.fingerprint("text"), min_hash.fingerprint("other"))
    )
    return np.array(to_tuples(estimates)).ravel()


def test_fingerprints_match_reference_on_edge_cases(spark):
    min_hash = MinHash(bins=32, bits=4)
    texts = [*EDGE_CASE_TEXTS, "a", generate_text(1, 25), generate_text(2, 30_000)]
    docs = documents(spark, [(1, text) for text in texts]).coalesce(2)
    expected = [(reference_fingerprint(min_hash, text),) for text in texts]
    assert to_tuples(docs.select(as_hex(min_hash.fingerprint("text")))) == expected
    assert docs.limit(0).select(min_hash.fingerprint("text")).isEmpty()


@pytest.mark.parametrize(
    ("bits", "words", "spread"),
    [(1, 400, 0.07), (4, 400, 0.04), (4, 20, 0.05), (8, 2_000, 0.04)],
)
def test_similarity_estimates_are_unbiased_with_low_variance(
    spark, bits, words, spread
):
    pairs = [
        (
            generate_text(n, words),
            f"{generate_text(n, words * 3 // 4)} {generate_text(1_000 + n, words // 4)}",
        )
        for n in range(150)
    ]
    exact = [
        len(a & b) / len(a | b)
        for a, b in (map(plain_shingles, pair) for pair in pairs)
    ]
    errors = likeness(spark, MinHash(bits=bits), pairs) - exact
    assert abs(errors.mean()) < 0.012 and errors.std() < spread


def test_similarity_is_one_for_equal_sets_and_near_zero_for_disjoint_sets(spark):
    equal = [
        ("A b  C", "a\nb c"),
        (None, " "),
        (generate_text(1, 500), generate_text(1, 500)),
    ]
    disjoint = [(None, "text"), *((f"word{i}", f"other{i}") for i in range(100))]
    estimates = likeness(spark, MinHash(), equal + disjoint)
    assert (
        estimates[:3].tolist() == [1, 1, 1]
        and 0 == estimates[3:].min() <= estimates[3:].max() < 0.08
    )


def test_rejects_fingerprint_size_not_multiple_of_64_bits():
    with pytest.raises(ValueError):
        MinHash(bins=10, bits=4)
