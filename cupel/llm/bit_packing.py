"""A file format for token ids, bit-packed at the minimum width that the vocabulary needs.

All numbers are little-endian, and ids are packed least significant bit first. The sections of a file are, in order:

    blocks            packed token ids; each block holds whole documents and is padded to a byte boundary
    document ids      int64, one per document, ascending
    document starts   int64, the token offset of each document, followed by the total token count
    block documents   int64, the index of each block's first document, followed by the total document count
    block offsets     int64, the byte offset of each block, followed by the end offset of the last block
    footer            int64 each: document count, block count, bits per id; then the magic bytes "CUPELTK1"
"""

import math
import struct
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from cupel.llm.ragged import Ragged, lengths_to_offsets, find_run_starts

BLOCK_TOKENS = 1 << 18

_FOOTER_FORMAT = "<qqq8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_MAGIC = b"CUPELTK1"

# Eight ids of any width fill a whole number of bytes, so bit offsets repeat every eight ids.
_IDS_PER_GROUP = 8


def get_bit_width(vocabulary_size: int) -> int:
    """Return the minimum bit width that fits every id below ``vocabulary_size``."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids into ``bits`` bits each (at most 32). Raises ValueError if an id does not fit."""
    if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < 1 << bits:
        raise ValueError(f"an id does not fit into {bits} bits")
    groups = np.pad(ids, (0, -len(ids) % _IDS_PER_GROUP)).reshape(-1, _IDS_PER_GROUP)
    packed = np.zeros((len(groups), bits), np.uint8)
    for position, shift, byte_range in _iter_bit_positions(bits):
        shifted = groups[:, position].astype(np.uint64) << shift
        for i, byte_index in enumerate(byte_range):
            packed[:, byte_index] |= (shifted >> 8 * i).astype(np.uint8)
    return packed.tobytes()[: math.ceil(len(ids) * bits / 8)]


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` ids from bit-packed bytes."""
    packed = np.pad(np.frombuffer(data, np.uint8), (0, -len(data) % bits)).reshape(
        -1, bits
    )
    groups = np.empty((len(packed), _IDS_PER_GROUP), "<u4")
    for position, shift, byte_range in _iter_bit_positions(bits):
        shifted = sum(
            packed[:, byte_index].astype(np.uint64) << 8 * i
            for i, byte_index in enumerate(byte_range)
        )
        groups[:, position] = (shifted >> shift) & ((1 << bits) - 1)
    return groups.ravel()[:count]


def write_file(
    sink: pa.NativeFile,
    batches: Iterable[tuple[np.ndarray, Ragged]],
    bits: int,
    block_tokens: int = BLOCK_TOKENS,
) -> tuple[np.ndarray, int]:
    """Stream batches of document ids and their tokens into a file. Returns the document ids and the token count."""
    doc_ids = [np.empty(0, np.int64)]
    lengths = [np.empty(0, np.int64)]
    block_doc_counts = []
    block_sizes = []
    for ids, tokens in batches:
        doc_ids.append(ids.copy())
        lengths.append(tokens.lengths)
        for start, end in pairwise(
            [*find_run_starts(tokens.offsets[:-1] // block_tokens), len(tokens)]
        ):
            block_sizes.append(
                sink.write(
                    pack(
                        tokens.values[tokens.offsets[start] : tokens.offsets[end]], bits
                    )
                )
            )
            block_doc_counts.append(end - start)
    ids = np.concatenate(doc_ids)
    doc_offsets = lengths_to_offsets(np.concatenate(lengths))
    sink.write(
        np.concatenate(
            [
                ids,
                doc_offsets,
                lengths_to_offsets(block_doc_counts),
                lengths_to_offsets(block_sizes),
            ]
        ).astype("<i8")
    )
    sink.write(struct.pack(_FOOTER_FORMAT, len(ids), len(block_sizes), bits, _MAGIC))
    return ids, int(doc_offsets[-1])


class TokenFile:
    """Random-access reader for a token file. Reads only the index and requested bytes, and does not require Spark."""

    def __init__(self, source: pa.NativeFile) -> None:
        footer_offset = source.size() - _FOOTER_BYTES
        footer = (
            source.read_at(_FOOTER_BYTES, footer_offset) if footer_offset >= 0 else b""
        )
        if not footer.endswith(_MAGIC):
            raise ValueError("this is not a whole file of packed token ids")
        num_docs, num_blocks, self.bits, _ = struct.unpack(_FOOTER_FORMAT, footer)
        section_ends = np.cumsum(
            [num_docs, num_docs + 1, num_blocks + 1, num_blocks + 1]
        )
        index = np.frombuffer(
            source.read_at(8 * section_ends[-1], footer_offset - 8 * section_ends[-1]),
            "<i8",
        )
        self.doc_ids, self.starts, self._block_documents, self._block_offsets = (
            np.split(index, section_ends[:-1])
        )
        self._source, self._block_starts = source, self.starts[self._block_documents]

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions ``[start, stop)``, which may span documents and blocks."""
        if not 0 <= start <= stop <= self.starts[-1]:
            raise IndexError(f"the file has no ids from {start} to {stop}")
        chunks = [np.empty(0, "<u4")]
        while start < stop:
            block = np.searchsorted(self._block_starts, start, side="right") - 1
            group, skip_count = divmod(
                start - self._block_starts[block], _IDS_PER_GROUP
            )
            count = skip_count + min(stop, self._block_starts[block + 1]) - start
            offset = self._block_offsets[block] + group * self.bits
            data = self._source.read_at(math.ceil(count * self.bits / 8), offset)
            chunks.append(unpack(data, self.bits, count)[skip_count:])
            start += count - skip_count
        return np.concatenate(chunks)

    def document(self, doc_id: int) -> np.ndarray:
        """Read the token ids of one document. Raises KeyError if it is not in the file."""
        doc_index = np.searchsorted(self.doc_ids, doc_id)
        if doc_index == len(self.doc_ids) or self.doc_ids[doc_index] != doc_id:
            raise KeyError(doc_id)
        return self.tokens(self.starts[doc_index], self.starts[doc_index + 1])

    def blocks(self) -> Iterator[tuple[np.ndarray, np.ndarray, Ragged]]:
        """Yield each block's document ids, their token offsets in the file, and their tokens."""
        for start, end in pairwise(self._block_documents):
            offsets = self.starts[start : end + 1]
            yield self.doc_ids[start:end], offsets[:-1], Ragged(
                self.tokens(offsets[0], offsets[-1]), offsets - offsets[0]
            )


def _iter_bit_positions(bits: int) -> Iterator[tuple[int, int, range]]:
    """Yield each id's position in its group, its bit offset within its first byte, and the byte range it spans."""
    for position in range(_IDS_PER_GROUP):
        first_byte, shift = divmod(position * bits, 8)
        yield position, shift, range(first_byte, math.ceil((position + 1) * bits / 8))
