"""Split texts at guaranteed token boundaries and cache the encoding of each distinct piece.

Words repeat in natural language, so the distinct pieces are a small fraction of a task's input bytes. A span without
a safe boundary is never split, regardless of its length.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from cupel.llm.ragged import Ragged
from cupel.llm.words import is_space

# Takes texts as bytes. Returns all of their pieces and the index of each text's first piece.
TextSplitter = Callable[[Ragged], tuple[Ragged, np.ndarray]]

# A task clears its cache once the cached pieces exceed this size.
_CACHE_BYTES = 4 << 20


def find_byte_level_boundaries(text_bytes: np.ndarray) -> np.ndarray:
    """Return a mask of positions, including the end, where the standard byte-level BPE pattern always splits.

    Boundaries occur before whitespace that follows non-whitespace, and before a comma or period that follows an ASCII
    letter. They depend only on the adjacent characters, so pieces can also be safely concatenated at these positions.
    """
    is_whitespace = is_space(text_bytes)
    # Non-ASCII whitespace is a two-byte sequence starting with C2, or a three-byte one starting with E1, E2 or E3.
    may_end_space = is_whitespace.copy()
    may_end_space[1:] |= text_bytes[:-1] == 0xC2
    may_end_space[2:] |= (text_bytes[:-2] >= 0xE1) & (text_bytes[:-2] <= 0xE3)
    is_punctuation = (text_bytes == ord(",")) | (text_bytes == ord("."))
    is_boundary = np.ones(len(text_bytes) + 1, bool)
    is_boundary[1:-1] = (is_whitespace[1:] & ~may_end_space[:-1]) | (
        is_punctuation[1:] & _is_letter(text_bytes[:-1])
    )
    return is_boundary


def cut_byte_level(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Split texts at every position marked by ``find_byte_level_boundaries``."""
    return _cut(texts, find_byte_level_boundaries(texts.values))


def cut_out_spaces(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Split on and drop single spaces between ASCII letters, for tokenizers that add a prefix space to every input."""
    is_letter = _is_letter(texts.values)
    is_text_boundary = np.zeros(len(is_letter) + 1, bool)
    is_text_boundary[texts.offsets] = True
    is_separator = np.zeros_like(is_text_boundary)
    is_separator[1:-2] = (
        (texts.values[1:-1] == ord(" "))
        & is_letter[:-2]
        & is_letter[2:]
        & ~is_text_boundary[1:-2]
        & ~is_text_boundary[2:-1]
    )
    pieces, text_offsets = _cut(texts, is_separator)
    return pieces.where(~is_separator[:-1]), text_offsets


def cut_nowhere(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return each text as a single piece, for tokenizers with no known safe boundaries."""
    return texts, np.arange(len(texts) + 1)


class PieceEncoder:
    """Caching encoder for the batches of one task. Only uncached pieces are passed to ``encode_pieces``."""

    def __init__(
        self, splitter: TextSplitter, encode_pieces: Callable[[pa.Array], Ragged]
    ) -> None:
        self._cut = splitter
        self._encode_pieces = encode_pieces
        self._forget()

    def ids(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        piece_indices = self._piece_numbers(texts)
        return self._ids.joined(piece_indices)

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text without materializing its token ids."""
        piece_indices = self._piece_numbers(texts)
        return piece_indices.with_values(self._ids.lengths[piece_indices.values]).sums()

    def _forget(self) -> None:
        self._known, self._ids = pa.array([], pa.string()), Ragged.of_lists([])

    def _piece_numbers(self, texts: pa.Array) -> Ragged:
        if self._known.nbytes > _CACHE_BYTES:
            self._forget()
        pieces, text_offsets = self._cut(Ragged.of_bytes(texts))
        n_cached = len(self._known)
        # Arrow assigns dictionary indices in order of first appearance, so cached pieces keep their indices.
        encoded = pa.concat_arrays(
            [self._known, pieces.to_strings()]
        ).dictionary_encode()
        self._known = encoded.dictionary
        self._ids = self._ids.followed_by(self._encode_pieces(self._known[n_cached:]))
        return Ragged(encoded.indices[n_cached:].to_numpy(), text_offsets)


def _is_letter(text_bytes: np.ndarray) -> np.ndarray:
    lowercase = text_bytes | 0x20
    return (lowercase >= ord("a")) & (lowercase <= ord("z"))


def _cut(texts: Ragged, is_boundary: np.ndarray) -> tuple[Ragged, np.ndarray]:
    is_boundary = is_boundary.copy()
    is_boundary[texts.offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    return Ragged(texts.values, piece_offsets), np.searchsorted(
        piece_offsets, texts.offsets
    )
