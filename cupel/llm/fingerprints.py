"""Document fingerprints: densified, b-bit, one-permutation MinHash over word shingles.

Li, Owen and Zhang, "One Permutation Hashing" (2012); Shrivastava, "Optimal Densification for Fast and Accurate
Minwise Hashing" (2017); Li and König, "b-Bit Minwise Hashing" (2010).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    transform,
    when,
    zip_with,
)

from cupel.llm.batches import map_texts
from cupel.llm.ragged import Ragged
from cupel.llm.words import SHINGLE_WORDS, mix64, hash_shingles

_EMPTY_BIN = np.iinfo(np.uint64).max
_WORD_BITS = 64


@dataclass(frozen=True)
class MinHash:
    """MinHash fingerprints of ``bins`` * ``bits`` bits. The 128-byte default has an estimation error of about 0.03."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = SHINGLE_WORDS

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins <= 0
            or self.bins * self.bits % _WORD_BITS
        ):
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and the bins must fill whole 64-bit words"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of the full text, packed into an array of 64-bit integers.

        The result depends only on the text's shingle set, not on other rows or columns, ASCII case or the type of
        whitespace. A text shorter than one shingle is treated as a single shingle. Null texts and texts with no words
        produce all zeros.
        """
        first_probes = self._first_probes()

        def fingerprint_batch(texts: pa.Array) -> pa.Array:
            shingles = hash_shingles(texts, self.shingle_words)
            packed = self._packed(_densify(self._bin_minima(shingles), first_probes))
            packed[shingles.lengths == 0] = 0
            return Ragged(
                packed.ravel().view(np.int64),
                np.arange(len(texts) + 1) * packed.shape[1],
            ).to_lists()

        return map_texts(fingerprint_batch, "array<bigint>", text, batch_bytes=2 << 20)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) from two fingerprints.

        Returns 1 if they are equal and null if either is null. The estimate is corrected for random bin collisions,
        which occur with probability 2 ** -bits.
        """
        mismatches = aggregate(
            zip_with(left, right, self._unequal_bins), lit(0), lambda acc, x: acc + x
        )
        collision_rate = 2.0**-self.bits
        estimate = (1 - mismatches / self.bins - collision_rate) / (1 - collision_rate)
        return when(estimate < 0, 0.0).otherwise(estimate)

    def probed_bins(self, attempt: int) -> np.ndarray:
        """Return the bin that each bin probes on the given attempt. Probing stops at the first non-empty bin."""
        return (mix64(np.arange(self.bins) + attempt * self.bins) % self.bins).astype(
            np.int64
        )

    def _first_probes(self) -> np.ndarray:
        """Return the attempt on which each bin first probes every other. All documents use the same probe sequences."""
        first_probes = np.zeros((self.bins, self.bins), np.int32)
        bin_ids = np.arange(self.bins)
        attempt = 0
        remaining = first_probes.size
        while remaining:
            attempt += 1
            probed = self.probed_bins(attempt)
            is_new = first_probes[bin_ids, probed] == 0
            first_probes[bin_ids[is_new], probed[is_new]] = attempt
            remaining -= np.count_nonzero(is_new)
        return first_probes

    def _bin_minima(self, shingles: Ragged) -> np.ndarray:
        minima = np.full(len(shingles) * self.bins, _EMPTY_BIN)
        bin_ids = (shingles.values % self.bins).view(np.int64)
        np.minimum.at(
            minima,
            shingles.spread(np.arange(len(shingles)) * self.bins) + bin_ids,
            shingles.values,
        )
        return minima.reshape(-1, self.bins)

    def _packed(self, minima: np.ndarray) -> np.ndarray:
        # Salt with the bin index so that densified copies of the same minimum collide independently.
        low_bits = mix64(minima ^ mix64(np.arange(self.bins))) & ((1 << self.bits) - 1)
        shifts = np.arange(0, _WORD_BITS, self.bits, dtype=np.uint64)
        return np.bitwise_or.reduce(
            low_bits.reshape(len(minima), -1, len(shifts)) << shifts, axis=2
        )

    def _unequal_bins(self, left: Column, right: Column) -> Column:
        diff_bits = left.bitwiseXOR(right)
        for step in range(self.bits.bit_length() - 1):
            diff_bits = diff_bits.bitwiseOR(shiftrightunsigned(diff_bits, 1 << step))
        low_bit_mask = np.uint64(
            sum(1 << shift for shift in range(0, _WORD_BITS, self.bits))
        ).view(np.int64)
        return bit_count(diff_bits.bitwiseAND(lit(int(low_bit_mask)).cast("bigint")))


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return lower(
        array_join(transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0")), "")
    )


def _densify(minima: np.ndarray, first_probes: np.ndarray) -> np.ndarray:
    """Fill each empty bin with the minimum of the first non-empty bin in its probe sequence."""
    empty = minima == _EMPTY_BIN
    for row in np.flatnonzero(empty.any(axis=1) & ~empty.all(axis=1)):
        filled = np.flatnonzero(~empty[row])
        minima[row, empty[row]] = minima[
            row, filled[first_probes[empty[row]].take(filled, axis=1).argmin(axis=1)]
        ]
    return minima
