"""A minimal acyclic transducer from words to token ids (Mihov and Maurel, 2001), stored as one flat array.

Words share prefixes as in a trie. Each id is emitted as soon as the input prefix determines it, and equivalent
states are deduplicated, so words share suffixes too. The array needs no deserialization, so all workers on a
machine can share one memory-mapped copy.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate, chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from tillflow.llm.batches import Ragged, encode_utf8

# This byte never occurs in valid UTF-8, so it is a safe word terminator.
END_MARKER = b"\xff"

_Ids = tuple[int, ...]
_Arc = tuple[int, _Ids, int]


def compile_transducer(ids_by_word: Mapping[str, Sequence[int]]) -> np.ndarray:
    """Build the ``Transducer`` array: start state, arc count, arc keys, arc targets, output offsets, outputs."""
    states: dict[tuple[_Arc, ...], int] = {(): 0}

    def build_state(entries: list[tuple[bytes, _Ids]], depth: int) -> tuple[int, _Ids]:
        """Return the state reached by the entries' shared ``depth``-byte prefix, and their common output prefix."""
        if len(entries[0][0]) == depth:
            return 0, entries[0][1]
        branches = groupby(entries, key=lambda entry: entry[0][depth])
        children = [
            (byte, *build_state(list(branch), depth + 1)) for byte, branch in branches
        ]
        output_prefix = (
            commonprefix([ids for _, _, ids in children])
            if len(children) > 1
            else children[0][2]
        )
        arcs = tuple(
            (byte, ids[len(output_prefix) :], target) for byte, target, ids in children
        )
        return states.setdefault(arcs, len(states)), output_prefix

    # Map the empty word to no ids so that the start state has an empty output prefix.
    entries = sorted(
        (word.encode() + END_MARKER, tuple(ids))
        for word, ids in {**ids_by_word, "": ()}.items()
    )
    start_state, _ = build_state(entries, 0)
    arcs = [
        (state << 8 | byte, target, ids)
        for out_arcs, state in states.items()
        for byte, ids, target in out_arcs
    ]
    keys, targets, outputs = zip(*arcs)
    offsets = accumulate(map(len, outputs), initial=0)
    return np.fromiter(
        chain((start_state, len(arcs)), keys, targets, offsets, *outputs), "<i4"
    )


class Transducer:
    """Vectorized word lookup that consumes one byte of every word per step."""

    def __init__(self, compiled: np.ndarray):
        self._start, num_arcs = compiled[:2].tolist()
        self._keys, self._targets, offsets, ids = np.split(
            compiled[2:], [num_arcs, 2 * num_arcs, 3 * num_arcs + 1]
        )
        self._outputs = Ragged(ids, offsets)

    @classmethod
    def mapped(cls, path: str) -> "Transducer":
        return cls(np.asarray(np.memmap(path, "<i4", mode="r")))

    def state_count(self) -> int:
        return self._start + 1

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, Ragged]:
        """Return a boolean mask of the words found, and each word's token ids (empty if not found)."""
        word_bytes = encode_utf8(words, END_MARKER)
        visited_arcs = np.zeros(len(word_bytes.values), np.int64)
        is_found = np.zeros(len(words), bool)
        active_indices = np.arange(len(words))
        positions = word_bytes.offsets[:-1]
        states = np.full(len(words), self._start, np.int32)
        while len(active_indices):
            keys = states << 8 | word_bytes.values[positions]
            visited_arcs[positions] = arcs = np.minimum(
                self._keys.searchsorted(keys), len(self._keys) - 1
            )
            has_arc = self._keys[arcs] == keys
            states = self._targets[arcs]
            is_found[active_indices[has_arc & (states == 0)]] = True
            is_active = has_arc & (states != 0)
            active_indices = active_indices[is_active]
            positions = positions[is_active] + 1
            states = states[is_active]
        paths = Ragged.of_sizes(
            visited_arcs[np.repeat(is_found, word_bytes.sizes())],
            word_bytes.sizes() * is_found,
        )
        outputs = self._outputs.take(paths.values)
        return is_found, Ragged(outputs.values, outputs.offsets[paths.offsets])
