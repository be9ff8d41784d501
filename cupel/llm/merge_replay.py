"""Apply the merges of a BPE vocabulary to a batch of words, in the order in which they were learned.

All words are stored in one linked list of tokens. An inverted index maps each mergeable pair to the positions where it
occurs. Merges are applied in rank order; each updates all its positions in a few vectorised operations and indexes
only the pairs that the new tokens form with their neighbours.
"""

import heapq
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from cupel.llm.ragged import Ragged, find_run_starts

# Sentinel for a word boundary or a position consumed by a merge.
_NO_TOKEN = -1


@dataclass(frozen=True)
class Merges:
    """A BPE merge table: the token for each byte, the sorted pair keys, and the merged token for each pair."""

    byte_tokens: np.ndarray
    pair_keys: np.ndarray
    merged_tokens: np.ndarray

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> "Merges":
        """Recover the merges from token ranks. A token can only be formed from the pair that its own bytes reduce to.

        Raises ValueError if a byte has no token, or if a token is not the merge of two earlier tokens.
        """
        single_bytes = [bytes([value]) for value in range(256)]
        if not all(byte in ranks for byte in single_bytes):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        merges = [
            (_pair_key(*_find_merge_pair(token, ranks)), rank)
            for token, rank in ranks.items()
            if len(token) > 1
        ]
        keys, tokens = np.array(sorted(merges), np.int64).reshape(-1, 2).T
        return cls(
            np.array([ranks[byte] for byte in single_bytes], np.int32),
            keys.copy(),
            tokens.astype(np.int32),
        )

    def replay(self, words: Ragged) -> Ragged:
        """Encode each word's bytes into tokens."""
        offsets = words.offsets + np.arange(len(words.offsets))
        tokens = np.insert(self.byte_tokens[words.values], words.offsets, _NO_TOKEN)
        _MergeReplayer(self, tokens).run()
        return Ragged(tokens[:-1], offsets).where(tokens[:-1] != _NO_TOKEN)


class _MergeReplayer:
    """Merges ``tokens`` in place. The array must start and end with a word boundary."""

    def __init__(self, merges: Merges, tokens: np.ndarray) -> None:
        self._merges, self._tokens = merges, tokens
        self._after = np.arange(1, len(tokens) + 1)
        self._before = np.arange(-1, len(tokens) - 1)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._due: list[tuple[int, int]] = []

    def run(self) -> None:
        self._index(np.arange(len(self._tokens) - 1))
        while self._due:
            merged_token, key = heapq.heappop(self._due)
            positions = self._still_standing(
                np.concatenate(self._positions.pop(key)), *divmod(key, 1 << 32)
            )
            if len(positions):
                self._merge(positions, merged_token)

    def _index(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs that start at ``positions`` and enqueue their merges."""
        keys = _pair_key(
            self._tokens[positions].astype(np.int64),
            self._tokens[self._after[positions]],
        )
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        positions = positions[sort_order]
        offsets = np.append(find_run_starts(keys), len(keys))
        unique_keys = keys[offsets[:-1]]
        merge_keys = self._merges.pair_keys
        merge_indices = np.searchsorted(merge_keys, unique_keys)
        for i in np.flatnonzero(
            np.searchsorted(merge_keys, unique_keys, side="right") > merge_indices
        ).tolist():
            key = int(unique_keys[i])
            if key not in self._positions:
                heapq.heappush(
                    self._due, (int(self._merges.merged_tokens[merge_indices[i]]), key)
                )
            self._positions.setdefault(key, []).append(
                positions[offsets[i] : offsets[i + 1]]
            )

    def _still_standing(
        self, positions: np.ndarray, left: int, right: int
    ) -> np.ndarray:
        """Drop positions invalidated by earlier merges. Resolve overlapping pairs, as in 'aaa', from left to right."""
        positions = positions[
            (self._tokens[positions] == left)
            & (self._tokens[self._after[positions]] == right)
        ]
        if left != right:
            return positions
        positions.sort()
        indices = np.arange(len(positions))
        run_starts = np.where(
            self._before[positions] == np.roll(positions, 1), 0, indices
        )
        return positions[(indices - np.maximum.accumulate(run_starts)) % 2 == 0]

    def _merge(self, positions: np.ndarray, merged_token: int) -> None:
        right_positions = self._after[positions]
        self._tokens[positions], self._tokens[right_positions] = merged_token, _NO_TOKEN
        self._after[positions] = next_positions = self._after[right_positions]
        self._before[next_positions] = positions
        prev_positions = self._before[positions]
        self._index(
            np.concatenate(
                [
                    positions,
                    prev_positions[self._tokens[prev_positions] != merged_token],
                ]
            )
        )


def _pair_key(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    """Pack two tokens into one integer key, which is negative if either is ``_NO_TOKEN``."""
    return left << 32 | right


def _find_merge_pair(token: bytes, ranks: Mapping[bytes, int]) -> tuple[int, int]:
    """Return the two tokens that remain after applying earlier merges to the token's bytes."""
    token_rank = ranks[token]
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, i = min(
            (ranks.get(left + right, token_rank), i)
            for i, (left, right) in enumerate(pairwise(parts))
        )
        if rank >= token_rank:
            raise ValueError(
                f"the token {token!r} is not the merge of two earlier tokens"
            )
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return ranks[parts[0]], ranks[parts[1]]
