"""NumPy views and vectorised hash functions for Arrow batches of text."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 17

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
_MIX_A = 0xBF58476D1CE4E5B9
_MIX_B = 0x94D049BB133111EB


class Words(NamedTuple):
    """Word boundaries for a batch of texts. Text ``i`` contains the words ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts, and their start offsets followed by the final end offset."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``byte_view``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per pair of adjacent offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given run lengths, return each element's run index and its position within that run."""
    run_idx = np.repeat(np.arange(len(counts)), counts)
    return run_idx, np.arange(len(run_idx)) - counts_to_offsets(counts)[run_idx]


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def slice_runs(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Group consecutive runs into slices of at most ``limit`` elements. A longer run gets its own slice, unsplit."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Slice an array of texts by byte size, so intermediate arrays with one element per byte stay small."""
    return (texts[row_slice] for row_slice in slice_runs(byte_view(texts)[1], limit))


def batch_slices(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice record batches by the byte size of a text column, as ``text_slices`` does for arrays."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slice_runs(byte_view(batch[column])[1], limit)
        )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by ``key`` so that all rows with the same key are in one batch."""
    buffered = []
    for batch in batches:
        keys = batch[key].to_numpy()
        if last_group_start := int(np.searchsorted(keys, keys[-1])):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        elif buffered and buffered[-1][key][-1].as_py() != keys[0]:
            yield pa.concat_batches(buffered)
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters A-Z in UTF-8 bytes."""
    return data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) << 5)


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find words delimited by ASCII whitespace. Words never cross text boundaries."""
    is_word_byte = np.concatenate(
        [[False], (data != 0x20) & (data - np.uint8(0x09) > 4), [False]]
    )
    continues_word = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte[1:] & ~continues_word)
    return Words(
        starts,
        np.flatnonzero(is_word_byte[:-1] & ~continues_word),
        np.searchsorted(starts, offsets),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_A)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_B)
    return values ^ (values >> 31)


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word, in eight-byte blocks."""
    lengths = words.stops - words.starts
    word_idx, block_idx = enumerate_runs((lengths + 7) >> 3)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data), "<u8", padded, strides=(1,))[
        words.starts[word_idx] + 8 * block_idx
    ]
    remaining = (lengths[word_idx] - 8 * block_idx).astype(np.uint64)
    blocks <<= 64 - 8 * np.minimum(remaining, 8)
    return np.add.reduceat(
        mix64(mix64(blocks) + remaining * np.uint64(GOLDEN)),
        np.flatnonzero(block_idx == 0),
    )


def ngram_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial hash of each n-gram of ``length`` 64-bit symbols by repeated doubling."""
    if len(symbols) < length:
        return symbols[:0]
    hashes, width = symbols, 1
    for bit in f"{length:b}"[1:]:
        hashes = hashes[:-width] * np.uint64(pow(GOLDEN, width, 2**64)) + hashes[width:]
        width *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(GOLDEN) + symbols[width:]
            width += 1
    return hashes


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def within_text_mask(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the ``length``-element windows over the concatenated texts that lie within a single text."""
    sizes = np.diff(offsets)
    n_windows = np.maximum(sizes - length + 1, 0)
    mask = np.repeat(
        np.tile([True, False], len(sizes)),
        np.column_stack([n_windows, sizes - n_windows]).ravel(),
    )
    return mask[: max(len(mask) - length + 1, 0)]


def merge_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges and return them in sorted order."""
    starts, stops = np.sort(starts), np.sort(stops)
    gap_idx = np.flatnonzero(starts[1:] > stops[:-1])
    return np.concatenate([starts[:1], starts[gap_idx + 1]]), np.concatenate(
        [stops[gap_idx], stops[-1:]]
    )
