"""A minimal acyclic finite-state transducer (FST) from words to token ids, memory-mapped by tasks.

Each arc consumes one byte. Ids are emitted on the earliest arc that determines them, and equivalent
states are merged, so words share suffixes as well as prefixes (Mihov and Maurel, "Direct
construction of minimal acyclic subsequential transducers", 2000).
"""

from array import array
from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix
from typing import NamedTuple, Self

import numpy as np

from cardledger.llm.arrays import lengths_to_offsets, take_rows

# This byte never occurs in UTF-8, so it is safe to use as a word terminator.
_END_OF_WORD = 0xFF
_MASKS_PER_STATE = 4
_ARRAY_TYPES = (np.uint64, np.int32, np.int32, np.int32, np.uint32)


class Lexicon(NamedTuple):
    """An FST stored as flat arrays. The last state is the start state, and arc 0 has no output."""

    byte_masks: (
        np.ndarray
    )  # Four bitmasks per state, with a bit set for each byte that has an arc
    first_arcs: (
        np.ndarray
    )  # Arc index of each mask's lowest set bit; its arcs are contiguous
    targets: np.ndarray
    output_offsets: np.ndarray
    outputs: np.ndarray

    @classmethod
    def compile(cls, ids_by_word: Mapping[bytes, Sequence[int]]) -> Self:
        """Build the minimal FST for UTF-8 words of at most a few hundred bytes each."""
        states: dict[tuple, int] = {(): 0}
        bit_indices, targets, output_ends, outputs = (array("q") for _ in range(4))

        def build_state(
            entries: list[tuple[bytes, tuple]], depth: int, num_emitted: int
        ) -> int:
            arcs = []
            for byte, group in groupby(entries, lambda entry: entry[0][depth]):
                group = list(group)
                prefix = (
                    commonprefix([ids for _, ids in group])
                    if group[1:]
                    else group[0][1]
                )
                target = (
                    0
                    if byte == _END_OF_WORD
                    else build_state(group, depth + 1, len(prefix))
                )
                arcs.append((byte, target, *prefix[num_emitted:]))
            if (signature := tuple(arcs)) not in states:
                for byte, target, *ids in arcs:
                    bit_indices.append(256 * len(states) + byte)
                    targets.append(target)
                    outputs.extend(ids)
                    output_ends.append(len(outputs))
                states[signature] = len(states)
            return states[signature]

        terminator = bytes([_END_OF_WORD])
        build_state(
            sorted(
                (word + terminator, tuple(ids)) for word, ids in ids_by_word.items()
            ),
            0,
            0,
        )
        masks = np.zeros(_MASKS_PER_STATE * len(states), np.uint64)
        bits = np.uint64(bit_indices)
        np.bitwise_or.at(masks, bits >> 6, 1 << (bits & 63))
        first_arcs = 1 + lengths_to_offsets(np.bitwise_count(masks))[:-1]
        arrays = (masks, first_arcs, [0, *targets], [0, 0, *output_ends], outputs)
        return cls(*map(np.array, arrays, _ARRAY_TYPES))

    @classmethod
    def open(cls, path: str) -> Self:
        """Memory-map a file in ``to_bytes`` format, so all processes on a host share one copy."""
        buffer = np.memmap(path, np.uint8, "r")
        arrays = []
        lengths = np.frombuffer(buffer, np.int64, len(_ARRAY_TYPES))
        for length, dtype in zip(lengths, _ARRAY_TYPES, strict=True):
            offset = lengths.nbytes + sum(arr.nbytes for arr in arrays)
            arrays.append(np.frombuffer(buffer, dtype, length, offset))
        return cls(*arrays)

    def to_bytes(self) -> bytes:
        """Serialise as a header of array lengths followed by the array data."""
        return b"".join(
            arr.tobytes() for arr in (np.int64([len(arr) for arr in self]), *self)
        )

    @property
    def state_count(self) -> int:
        """The number of states, including the final state."""
        return len(self.byte_masks) // _MASKS_PER_STATE

    def look_up(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets for a batch of words. Unknown words get no ids.

        The traversal is vectorised: all words advance one byte per step.
        """
        data = np.insert(data, offsets[1:], _END_OF_WORD)
        offsets = offsets + np.arange(len(offsets))
        path = np.zeros(len(data), np.int32)
        positions = offsets[:-1]
        state = np.full(len(offsets) - 1, self.state_count - 1)
        while len(positions):
            byte = data[positions]
            mask_index = _MASKS_PER_STATE * state + (byte >> 6)
            bit = np.uint64(1) << (byte & 63)
            mask = self.byte_masks[mask_index]
            arc = (self.first_arcs[mask_index] + np.bitwise_count(mask & (bit - 1))) * (
                mask & bit != 0
            )
            path[positions], state = arc, self.targets[arc]
            active = np.flatnonzero(state)
            positions = positions[active] + 1
            state = state[active]
        accepted = np.repeat(path[offsets[1:] - 1] > 0, np.diff(offsets))
        output_positions = np.flatnonzero(
            accepted & (np.diff(self.output_offsets) > 0)[path]
        )
        ids, arc_offsets = take_rows(
            self.outputs, self.output_offsets, path[output_positions]
        )
        return ids, arc_offsets[np.searchsorted(output_positions, offsets)]
