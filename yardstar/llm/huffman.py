"""Length-limited canonical Huffman coding with independently decodable blocks."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from yardstar.llm.arrays import sizes_to_offsets, changes

# A code must fit in a 32-bit read at any bit offset within the first byte.
MAX_CODE_LENGTH = 25
LENGTH_BITS = 5


def compute_code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_length` bits using package-merge (Larmore and Hirschberg, 1990).

    Unused symbols get length 0. If only one symbol is used, it gets length 1.
    """
    used_symbols = np.flatnonzero(counts)
    if not 1 <= max_length <= MAX_CODE_LENGTH or len(used_symbols) > 1 << max_length:
        raise ValueError(
            f"{len(used_symbols)} symbols cannot have codes of at most {max_length} bits"
        )
    used_symbols = used_symbols[np.argsort(counts[used_symbols], kind="stable")]
    weights = counts[used_symbols].astype(np.int64)
    items, levels = weights[:0], []
    for _ in range(max_length):
        merged = np.concatenate([weights, items[:-1:2] + items[1::2]])
        order = np.argsort(merged, kind="stable")
        items = merged[order]
        levels.append(order < len(used_symbols))

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(1, 2 * len(used_symbols) - 2)
    for is_symbol in reversed(levels):
        n_symbols = int(is_symbol[:n_selected].sum())
        lengths[used_symbols[:n_symbols]] += 1
        n_selected = 2 * (n_selected - n_symbols)
    return lengths


class CanonicalCode:
    """A canonical Huffman code built from code lengths. Codes are assigned in order of length, then symbol."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths.astype(np.uint8)
        self._longest = int(self.lengths.max(initial=1))
        used_symbols = np.flatnonzero(self.lengths)
        self._symbols = used_symbols[
            np.argsort(self.lengths[used_symbols], kind="stable")
        ]
        self._spans = 1 << (
            self._longest - self.lengths[self._symbols].astype(np.int64)
        )

    @cached_property
    def _codes(self) -> np.ndarray:
        """Each symbol's code, left-aligned in a 64-bit integer."""
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._symbols] = sizes_to_offsets(self._spans)[:-1].astype(np.uint64) << (
            64 - self._longest
        )
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table that maps each `_longest`-bit pattern to its first symbol and that symbol's code length."""
        entries = (self._symbols << LENGTH_BITS | self.lengths[self._symbols]).astype(
            np.uint32
        )
        return np.resize(np.repeat(entries, self._spans), 1 << self._longest)

    def encode(self, symbols: np.ndarray, block: int) -> tuple[bytes, np.ndarray]:
        """Return the encoded bitstream (MSB first) and the bit offset of each block of `block` symbols."""
        bit_offsets = sizes_to_offsets(self.lengths.take(symbols))
        starts = bit_offsets[:-1]
        shifted_codes = self._codes.take(symbols) >> (starts & 31).view(np.uint64)
        word_indices = starts >> 5
        # Each sum holds the codes that start in one 32-bit word, and may overflow into the next word.
        sums = np.add.reduceat(shifted_codes, np.flatnonzero(changes(word_indices)))
        words = np.zeros(len(sums) + 1, np.uint32)
        words[:-1] = sums >> 32
        words[1:] |= sums.astype(np.uint32)
        return (
            words.astype(">u4").tobytes()[: (bit_offsets[-1] + 7) // 8],
            starts[::block].copy(),
        )

    def decode(
        self, bitstream: bytes, block_offsets: np.ndarray, block: int
    ) -> np.ndarray:
        """Decode `block` symbols from each bit offset, vectorized across blocks with one table lookup per step.

        The last block of a stream may be partial, so the caller must truncate the extra symbols.
        """
        padded = bitstream + bytes(block * self._longest // 8 + 8)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        bit_offsets = block_offsets.astype(np.int64)
        entries = np.empty((block, len(block_offsets)), np.uint32)
        for step_entries in entries:
            lookahead = windows.take(bit_offsets >> 3) >> (
                32 - self._longest - (bit_offsets & 7)
            )
            step_entries[:] = self._table.take(lookahead & (len(self._table) - 1))
            bit_offsets += step_entries & ((1 << LENGTH_BITS) - 1)
        return (entries >> LENGTH_BITS).T.ravel()
