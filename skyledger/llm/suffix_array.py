"""Two-stage suffix sorting (Itoh and Tanaka, SPIRE 1999) of a task-local byte array."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from skyledger.llm.arrays import counts_to_offsets

_COMPARE_BATCH_SIZE = 4096


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by their first ``depth`` bytes.

    Only S-type suffixes (those smaller than their successor) are sorted by comparison. They fill the end
    of their first byte's bucket. L-type suffixes are placed by induced sorting: each is larger than its
    successor, so an ascending scan of the buckets reaches the successor first and can then place the suffix.
    """
    order = np.empty(len(data), np.int64)
    if not len(data):
        return order
    is_s_type = _s_type_mask(data)
    bucket_offsets = counts_to_offsets(np.bincount(data, minlength=256))
    write_pos = bucket_offsets[:-1].copy()
    prefixes = _prefix_view(data, depth)

    s_suffixes = np.flatnonzero(is_s_type)
    s_suffixes = s_suffixes[np.argsort(data[s_suffixes], kind="stable")]
    s_offsets = counts_to_offsets(np.bincount(data[s_suffixes], minlength=256))

    def induce_l_suffixes(successors: np.ndarray) -> None:
        l_suffixes = successors[(successors > 0) & ~is_s_type[successors - 1]] - 1
        l_suffixes = l_suffixes[np.argsort(data[l_suffixes], kind="stable")]
        counts = np.bincount(data[l_suffixes], minlength=256)
        order[
            np.repeat(write_pos - (np.cumsum(counts) - counts), counts)
            + np.arange(len(l_suffixes))
        ] = l_suffixes
        write_pos[:] += counts

    induce_l_suffixes(np.array([len(data)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        scan_pos = bucket_offsets[byte]
        while scan_pos < write_pos[byte]:
            successors, scan_pos = order[scan_pos : write_pos[byte]], write_pos[byte]
            induce_l_suffixes(successors)
        s_bucket = s_suffixes[s_offsets[byte] : s_offsets[byte + 1]]
        s_bucket = s_bucket[
            np.argsort(prefixes[s_bucket].view(f"V{depth}").ravel(), kind="stable")
        ]
        order[scan_pos : bucket_offsets[byte + 1]] = s_bucket
        induce_l_suffixes(s_bucket)
    return order


def common_prefix_lengths(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each pair of adjacent suffixes, capped at ``depth`` bytes."""
    prefixes = _prefix_view(data, depth)
    lengths = np.empty(max(len(suffixes) - 1, 0), np.int64)
    for start in range(0, len(lengths), _COMPARE_BATCH_SIZE):
        rows = prefixes[suffixes[start : start + _COMPARE_BATCH_SIZE + 1]]
        mismatches = rows[:-1] != rows[1:]
        first = mismatches.argmax(axis=1)
        lengths[start : start + len(first)] = np.where(
            mismatches[np.arange(len(first)), first], first, depth
        )
    return np.minimum(lengths, len(data) - np.maximum(suffixes[:-1], suffixes[1:]))


def _prefix_view(data: np.ndarray, depth: int) -> np.ndarray:
    """Return a view whose row ``i`` is the first ``depth`` bytes of suffix ``i``, padded with zeros."""
    return sliding_window_view(np.pad(data, (0, depth)), depth)


def _s_type_mask(data: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes, whose leading run of equal bytes is followed by a larger byte. End of data sorts first."""
    run_ends = np.flatnonzero(data[:-1] != data[1:])
    is_s_run = np.append(data[run_ends] < data[run_ends + 1], False)
    return np.repeat(is_s_run, np.diff(run_ends, prepend=-1, append=len(data) - 1))
