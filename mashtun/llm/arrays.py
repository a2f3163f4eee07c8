"""Vectorized operations on text batches stored as flat arrays, so tasks avoid per-word Python loops.

Per-text lists are stored as flat values plus `offsets`: text `i` has the values `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 << 20


def balanced_slices(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split rows into slices of roughly equal total size. A slice may exceed `target_size` by less than its last row."""
    offsets = sizes_to_offsets(sizes)
    slice_size = max(1, offsets[-1] / max(1, -(-offsets[-1] // target_size)))
    split_points = np.flatnonzero(np.diff(offsets[:-1] // slice_size)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(sizes)])
        if start < end
    ]


def rebatch_by_bytes(
    batches: Iterable[pa.Array], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Split text batches into batches of roughly `target_bytes`, regardless of row count."""
    for texts in batches:
        for row_slice in balanced_slices(byte_lengths(texts), target_bytes):
            yield texts[row_slice]
        # Arrow retains freed memory for reuse, which accumulates in workers that are reused across many stages.
        pa.default_memory_pool().release_unused()


def rebatch_by_rows(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of exactly `batch_size` rows. The last batch may be smaller."""
    pending, remaining = [], batch_size
    for batch in batches:
        while len(batch) >= remaining:
            yield pa.concat_batches([*pending, batch[:remaining]])
            batch = batch[remaining:]
            pending = []
            remaining = batch_size
        pending.append(batch)
        remaining -= len(batch)
    if remaining < batch_size:
        yield pa.concat_batches(pending)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes. Texts must not be null."""
    return pc.binary_length(texts).to_numpy()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to offsets, starting at zero."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or zero for an empty list."""
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = offsets[:-1] < offsets[1:]
    if non_empty.any():
        totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return totals


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of all texts, along with their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap flat UTF-8 bytes in an Arrow string array without copying them."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode `values`, returning the distinct values and each input's index into them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the components of each node pair. Every node points directly to the smallest node in its component."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def utf8_char_offsets(data: np.ndarray) -> np.ndarray:
    """Map each UTF-8 byte offset, including the end, to the number of characters that start before it."""
    return sizes_to_offsets((data & 0xC0) != 0x80)


class Words(NamedTuple):
    """The words in a batch of texts, with each word's byte offsets within the batch."""

    values: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def build_translation_table(separators: Iterable[int], lower: bool) -> bytes:
    """Build a table for `split_words` that maps ASCII separators to zero and optionally lowercases A-Z."""
    table = bytearray(bytes(range(256)).lower() if lower else range(256))
    for separator in separators:
        table[separator] = 0
    return bytes(table)


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Apply `translation_table` to the texts and split them into words on bytes that map to zero."""
    data, offsets = flat_bytes(texts)
    translated = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    in_word = translated != 0
    mid_word = np.zeros(len(data) + 1, bool)
    mid_word[1:-1] = in_word[:-1] & in_word[1:]
    mid_word[offsets] = False
    starts = np.flatnonzero(in_word & ~mid_word[:-1])
    ends = np.flatnonzero(in_word & ~mid_word[1:]) + 1
    return Words(
        to_string_array(translated[in_word], sizes_to_offsets(ends - starts)),
        np.searchsorted(starts, offsets),
        starts,
        ends,
    )
