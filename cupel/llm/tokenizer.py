"""Load pretrained tokenizers: ``.json`` files with the tokenizers library, ``.model`` files with sentencepiece.

The file is read once on the driver and shipped to the executors with the job. Encoding adds no BOS, EOS or other
special tokens and never truncates or pads. Special-token strings in the text get the library's default handling.
"""

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from cupel.llm.batches import split_batches_by_bytes
from cupel.llm.pieces import (
    TextSplitter,
    PieceEncoder,
    find_byte_level_boundaries,
    cut_byte_level,
    cut_nowhere,
    cut_out_spaces,
)
from cupel.llm.ragged import Ragged

# Limit the input per call, since the libraries use on the order of a hundred bytes of memory per input byte.
_CALL_BYTES = 256 << 10

# Each input string has a fixed overhead equivalent to several words, so byte-level pieces are concatenated into runs.
_RUN_PIECES = 64

_PROBE_TEXT = " A short text, cut  in pieces: it's 12 words\nand a naïve line "


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Tokenizer:
    """A library's encode function, paired with a text splitter that leaves the tokenization unchanged."""

    vocabulary_size: int
    cut: TextSplitter
    encode_pieces: Callable[[pa.Array], Ragged]

    @classmethod
    def load(cls, path: str) -> "Tokenizer":
        """Load a tokenizer from a local ``.json`` or ``.model`` file."""
        if path.endswith(".json"):
            return _from_json(Path(path).read_text(encoding="utf-8"))
        if path.endswith(".model"):
            return _from_sentencepiece(Path(path).read_bytes())
        raise ValueError(f"{path} is neither a .json nor a .model file")

    def encoder(self) -> PieceEncoder:
        """Create an encoder for full texts."""
        return PieceEncoder(self.cut, self.encode_pieces)


def _from_json(config_json: str) -> Tokenizer:
    backend = tokenizers.Tokenizer.from_str(config_json)
    backend.no_truncation()
    backend.no_padding()

    def encode_batch(texts: list[str]) -> list[list[int]]:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return [
            encoding.ids
            for encoding in backend.encode_batch_fast(texts, add_special_tokens=False)
        ]

    encode = partial(_encode_in_batches, encode_batch)
    vocab_size = max(backend.get_vocab().values()) + 1
    if _is_plain_byte_level(json.loads(config_json)):
        return Tokenizer(
            vocab_size,
            cut_byte_level,
            partial(_encode_concatenated, encode, _token_bytes(backend, vocab_size)),
        )
    splits_words = (
        backend.pre_tokenizer is not None
        and len(backend.pre_tokenizer.pre_tokenize_str("a b")) > 1
    )
    has_multiword_tokens = any(
        " " in token.content.strip()
        for token in backend.get_added_tokens_decoder().values()
    )
    return _build_word_split_tokenizer(
        vocab_size, encode, splits_words and not has_multiword_tokens
    )


def _from_sentencepiece(model_proto: bytes) -> Tokenizer:
    backend = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    vocab_size = backend.get_piece_size()
    has_multiword_tokens = any(
        re.search("[^▁]▁", piece)
        for piece in backend.id_to_piece(list(range(vocab_size)))
    )
    return _build_word_split_tokenizer(
        vocab_size,
        partial(_encode_in_batches, lambda texts: backend.encode(texts, num_threads=1)),
        not has_multiword_tokens,
    )


def _build_word_split_tokenizer(
    vocab_size: int,
    encode: Callable[[pa.Array], Ragged],
    respects_word_boundaries: bool,
) -> Tokenizer:
    """Build a tokenizer that splits on spaces if no token spans words and a probe text encodes the same when split."""
    probe = pa.array([_PROBE_TEXT])
    ids_match = np.array_equal(
        PieceEncoder(cut_out_spaces, encode).ids(probe).values, encode(probe).values
    )
    return Tokenizer(
        vocab_size,
        cut_out_spaces if respects_word_boundaries and ids_match else cut_nowhere,
        encode,
    )


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether tokens map exactly to the input bytes and stay within matches of the default split regex."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(
            char in model["vocab"]
            for char in tokenizers.pre_tokenizers.ByteLevel.alphabet()
        )
        and all(map(_is_never_split, config["added_tokens"]))
    )


def _is_never_split(added_token: dict) -> bool:
    boundaries = find_byte_level_boundaries(
        np.frombuffer(added_token["content"].encode(), np.uint8)
    )[1:-1]
    return not (
        boundaries.any()
        or added_token["lstrip"]
        or added_token["rstrip"]
        or added_token["single_word"]
    )


def _token_bytes(backend: tokenizers.Tokenizer, vocab_size: int) -> np.ndarray:
    """Return the byte length of each token, indexed by id. A byte-level vocabulary uses one character per byte."""
    lengths = np.zeros(vocab_size, np.int64)
    vocab = backend.get_vocab()
    lengths[list(vocab.values())] = list(map(len, vocab))
    for token_id, token in backend.get_added_tokens_decoder().items():
        lengths[token_id] = len(token.content.encode())
    return lengths


def _encode_in_batches(
    encode_batch: Callable[[list[str]], list[list[int]]], pieces: pa.Array
) -> Ragged:
    encoded_batches = (
        Ragged.of_lists(encode_batch(batch.to_pylist()))
        for (batch,) in split_batches_by_bytes(pieces, batch_bytes=_CALL_BYTES)
    )
    return reduce(Ragged.followed_by, encoded_batches, Ragged.of_lists([]))


def _encode_concatenated(
    encode: Callable[[pa.Array], Ragged], token_bytes: np.ndarray, pieces: pa.Array
) -> Ragged:
    """Concatenate adjacent pieces at safe boundaries, encode them, and map tokens back to pieces by byte offset."""
    piece_bytes = Ragged.of_bytes(pieces)
    merge_mask = find_byte_level_boundaries(piece_bytes.values)[piece_bytes.offsets]
    merge_mask[::_RUN_PIECES] = merge_mask[-1] = False
    ids = encode(
        Ragged(piece_bytes.values, piece_bytes.offsets[~merge_mask]).to_strings()
    ).values
    return Ragged(
        ids,
        np.searchsorted(np.cumsum(token_bytes[ids]), piece_bytes.offsets, side="right"),
    )
