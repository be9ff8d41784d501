"""64-bit hashing of words and word shingles. Words are delimited by ASCII whitespace (space and U+0009 to U+000D)."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cupel.llm.ragged import Ragged, lengths_to_offsets

SHINGLE_WORDS = 5

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Lookup table of bytes treated as letters: A-Z, a-z and all non-ASCII bytes.
IS_LETTER = np.array(
    [byte >= 0x80 or chr(byte) in string.ascii_letters for byte in range(256)]
)

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN_RATIO
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def read_uint64_windows(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read a uint64 at every byte offset, zero-padding past the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]`` span in 8-byte chunks."""
    lengths = ends - starts
    chunks = Ragged.of_ranges(0, (lengths + 7) // 8)
    byte_offsets = 8 * chunks.values
    values = read_uint64_windows(data)[chunks.spread(starts) + byte_offsets]
    values &= _BYTE_PREFIX_MASKS[np.minimum(chunks.spread(lengths) - byte_offsets, 8)]
    values += byte_offsets.view(np.uint64) * GOLDEN_RATIO
    return mix64(chunks.with_values(mix64(values)).sums() + lengths.view(np.uint64))


def find_word_spans(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return word starts grouped by text and word ends as a flat array, both as byte offsets into the batch."""
    is_separator = np.concatenate([[True], is_space(texts.values), [True]])
    is_boundary = is_separator[:-1] != is_separator[1:]
    is_boundary[texts.offsets] = True
    starts = np.flatnonzero(is_boundary & ~is_separator[1:])
    ends = np.flatnonzero(is_boundary & ~is_separator[:-1])
    return Ragged(starts, np.searchsorted(starts, texts.offsets)), ends


def hash_windows(word_hashes: Ragged, width: int) -> Ragged:
    """Hash each sliding window of ``width`` word hashes within each row, in order."""
    num_windows = max(len(word_hashes.values) - width + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_RATIO
        hashes += word_hashes.values[offset : offset + num_windows]
    windows = Ragged.of_ranges(
        word_hashes.offsets[:-1], np.maximum(word_hashes.lengths - width + 1, 0)
    )
    return windows.with_values(mix64(hashes[windows.values]))


def hash_shingles(texts: pa.Array, width: int = SHINGLE_WORDS) -> Ragged:
    """Hash the ``width``-word shingles of each ASCII-lowercased text.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    text_bytes = Ragged.of_bytes(pc.ascii_lower(texts))
    starts, ends = find_word_spans(text_bytes)
    pad_lengths = np.where(starts.lengths > 0, np.maximum(width - starts.lengths, 0), 0)
    padded = np.insert(
        hash_spans(text_bytes.values, starts.values, ends),
        np.repeat(starts.offsets[1:], pad_lengths),
        0,
    )
    return hash_windows(
        Ragged(padded, lengths_to_offsets(starts.lengths + pad_lengths)), width
    )
