"""Views of Arrow text as NumPy arrays, and hashes of its words, for use inside tasks."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A task works on this much text at a time, or on one document if that is longer.
SLICE_BYTES = 2 << 20
PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…–—"
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where items of these sizes start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first does."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def chunk_by_size(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Cut a sequence into stretches whose sizes add up to `most` or less, or that hold one item."""
    bounds, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + most, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `SLICE_BYTES` of `text`, which bounds a task's working arrays."""
    for batch in batches:
        for rows in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy() + 1, SLICE_BYTES
        ):
            yield batch[rows]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings or binaries end to end, without copying them, and the bounds of each."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for the items of `data` between each two bounds."""
    offsets = pa.array(bounds * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """One list of the values between each two bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def hash_words(texts: pa.Array, trim: str = "") -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of the texts in lower case, and the bounds of each text's words.

    The characters `trim` are taken off both ends of a word; if nothing is left, it is no word.
    """
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten().dictionary_encode()
    data, bounds = flatten_bytes(pc.utf8_trim(pc.utf8_lower(words.dictionary), trim))
    sizes = np.diff(bounds)
    forms = words.indices.to_numpy()
    places = concat_ranges(np.ones_like(sizes), sizes).view(np.uint64)
    sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(splitmix64_mix(places << 8 | data))]
    )
    present = (sizes > 0)[forms]
    return (
        np.diff(sums[bounds])[forms[present]],
        sizes_to_offsets(present)[sizes_to_offsets(split.value_lengths().to_numpy())],
    )


def hash_words_per_text(texts: pa.Array) -> list[np.ndarray]:
    """The hashes of each text's words."""
    hashes, bounds = hash_words(texts)
    return np.split(hashes, bounds[1:-1])
