"""A suffix automaton over a byte string, packed into arrays for vectorized matching of thousands of texts.

The construction follows Blumer et al., "The Smallest Automaton Recognizing the Subwords of a Text" (1985).
"""

from dataclasses import dataclass

import numpy as np

# Symbols are the byte values 0 to 255, plus two sentinels: end-of-text padding and a missing edge.
END_SYMBOL = 256
_NO_EDGE = 257
_SYMBOL_BITS = 9

# A state and a symbol must pack into 31 bits.
MAX_SOURCE_BYTES = 1 << 19


@dataclass(frozen=True)
class SuffixAutomaton:
    """An automaton that accepts every substring of a source text of ``source_bytes`` bytes.

    Each state is a unique offset into ``edges``. ``edges[state + symbol]`` packs the target state and the symbol;
    if the stored symbol differs, the state has no transition on that symbol.
    ``openers`` maps the first symbol of a phrase to the resulting state. State 0 has no transitions.
    """

    edges: np.ndarray
    openers: np.ndarray
    source_bytes: int

    @classmethod
    def build(cls, source: bytes) -> "SuffixAutomaton":
        """Build the automaton for ``source`` in linear time."""
        if len(source) > MAX_SOURCE_BYTES:
            raise ValueError(f"an automaton holds at most {MAX_SOURCE_BYTES} bytes")
        transitions = _build_transitions(source)
        offsets = _assign_state_offsets(transitions)
        edges = [_NO_EDGE] * (offsets[-1] + _NO_EDGE)
        for offset, outgoing in zip(offsets, transitions):
            for symbol, target in outgoing.items():
                edges[offset + symbol] = offsets[target] << _SYMBOL_BITS | symbol
        initial_states = np.zeros(_NO_EDGE, np.int32)
        initial_states[list(transitions[0])] = [
            offsets[target] for target in transitions[0].values()
        ]
        return cls(np.array(edges, np.int32), initial_states, len(source))

    def count_phrases(self, symbols: np.ndarray) -> np.ndarray:
        """Count the phrases in a greedy longest-match parse of each column of ``symbols``, read top to bottom.

        Each ``END_SYMBOL`` and each symbol missing from the source counts as its own phrase.
        """
        states, phrase_counts = np.zeros((2, symbols.shape[1]), np.int32)
        for symbol in symbols:
            edge = self.edges.take(states + symbol, mode="clip")
            mismatch = (edge & ((1 << _SYMBOL_BITS) - 1)) != symbol
            phrase_counts += mismatch
            states = edge >> _SYMBOL_BITS
            states += mismatch * (self.openers.take(symbol, mode="clip") - states)
        return phrase_counts


def _build_transitions(source: bytes) -> list[dict[int, int]]:
    """Build the outgoing transitions of each state. State 0 is the initial state."""
    edges = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for symbol in source:
        state, last = last, len(edges)
        edges.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = edges[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(edges)
            edges.append(dict(edges[target]))
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and edges[state][symbol] == target:
                edges[state][symbol] = clone
                state = suffix_links[state]
    return edges


def _assign_state_offsets(transitions: list[dict[int, int]]) -> list[int]:
    """Assign increasing offsets to the states, taking the next offset at which a state's edges do not collide."""
    offsets, occupied, offset = [], set(), 0
    for outgoing in transitions:
        offset += 1
        while not occupied.isdisjoint(
            slots := [offset + symbol for symbol in outgoing]
        ):
            offset += 1
        occupied.update(slots)
        offsets.append(offset)
    return offsets
