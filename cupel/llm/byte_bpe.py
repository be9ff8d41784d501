"""Byte-level BPE encoding and decoding from a ranks file, matching tiktoken's ids for ordinary text.

Each task reduces its partition to distinct words and applies the merges to all of them at once, with no shuffle.
Rows are encoded independently, so duplicate rows and other columns do not affect the result. Null and empty texts
produce no tokens, special tokens are treated as ordinary text, and word length is unlimited.
"""

import base64
from collections.abc import Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from cupel.llm.batches import map_texts, build_struct_array
from cupel.llm.merge_replay import Merges
from cupel.llm.pieces import PieceEncoder, cut_byte_level, cut_nowhere
from cupel.llm.ragged import Ragged, lengths_to_offsets

# The standard byte-level BPE pre-tokenization pattern: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Pre-tokenizing, merging and decoding use about 25 times the batch size in memory.
_BATCH_BYTES = 3 << 20


class ByteBpe:
    """A byte-level BPE tokenizer with the vocabulary ``ranks``. No token spans two matches of ``pattern``."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        self._merges = Merges.from_ranks(ranks)
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern must not have capturing groups")
        tokens = {rank: token for token, rank in ranks.items()}
        self._token_bytes = Ragged.of_bytes(
            pa.array([tokens.get(rank, b"") for rank in range(max(tokens) + 1)])
        )

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Load a tokenizer from a local file with one Base64-encoded token and its rank per line."""
        lines = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, _, rank in lines}, pattern
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as an array of integer token ids."""
        encoder = self.encoder()
        return map_texts(
            lambda texts: encoder.ids(texts).to_lists(),
            "array<int>",
            text,
            batch_bytes=_BATCH_BYTES,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to bytes. Returns null if the array is null or has a null or unknown id."""

        @arrow_udf("binary")
        def decode_batch(id_lists: pa.Array) -> pa.Array:
            lengths = id_lists.value_lengths().fill_null(0).to_numpy()
            rows = Ragged(
                id_lists.flatten().fill_null(-1).to_numpy(), lengths_to_offsets(lengths)
            )
            is_known_id = np.isin(
                rows.values, np.flatnonzero(self._token_bytes.lengths)
            )
            is_invalid_row = id_lists.is_null().to_numpy(zero_copy_only=False) | (
                rows.with_values(~is_known_id).sums() > 0
            )
            return self._decode(rows.where(is_known_id)).take(
                pa.array(np.arange(len(rows)), mask=is_invalid_row)
            )

        return decode_batch(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one step, returning ``ids`` (little-endian 32-bit integers) and ``decoded`` bytes."""
        encoder = self.encoder()

        def round_trip_batch(texts: pa.Array) -> pa.Array:
            ids = encoder.ids(texts)
            return build_struct_array(
                ids=ids.with_values(ids.values.astype("<u4")).to_binary(),
                decoded=self._decode(ids),
            )

        return map_texts(
            round_trip_batch,
            "struct<ids binary, decoded binary>",
            text,
            batch_bytes=_BATCH_BYTES,
        )

    def encoder(self) -> PieceEncoder:
        """Return an encoder for Arrow string arrays, for use inside a task."""
        return PieceEncoder(
            cut_byte_level if self._pattern.pattern == SPLIT_PATTERN else cut_nowhere,
            self._encode,
        )

    def _encode(self, pieces: pa.Array) -> Ragged:
        matches = [self._pattern.findall(piece) for piece in pieces.to_pylist()]
        words = pa.array(
            list(chain.from_iterable(matches)), pa.string()
        ).dictionary_encode()
        piece_word_indices = Ragged(
            words.indices.to_numpy(), lengths_to_offsets(list(map(len, matches)))
        )
        return self._merges.replay(Ragged.of_bytes(words.dictionary)).joined(
            piece_word_indices
        )

    def _decode(self, ids: Ragged) -> pa.Array:
        return self._token_bytes.joined(ids).to_binary()
