"""Task-local steps of the Jaccard similarity join: shingle hashing, signature generation and pair verification."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from skyledger.llm.arrays import (
    byte_view,
    differs_from_previous,
    enumerate_runs,
    find_words,
    ngram_hashes,
    lower_ascii,
    mix64,
    counts_to_offsets,
    word_hashes,
)

BANDS = 32
_FULL_PART = 63


@dataclass(frozen=True)
class Similarity:
    """Two texts match if their ``shingle_words``-word shingle sets have Jaccard similarity of at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs at least one word, and percent must be from 1 to 100"
            )

    def links(self, overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        """Return whether sets with this overlap and combined size meet the threshold, using exact arithmetic."""
        return 100 * overlap >= self.percent * (size_sums - overlap)

    def most_differing(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference, in shingles, between a set of this size and a matching set."""
        return size * (100 - self.percent) // self.percent

    def spare_signatures(self, band: np.ndarray) -> np.ndarray:
        """Return how many of its most frequent signatures a set can skip. Matching sets always share more."""
        return 1 + self.most_differing(1 << band) // 6

    def sets_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with per-text offsets."""
        data, offsets = byte_view(texts)
        words = find_words(data, offsets)
        symbols = word_hashes(lower_ascii(data), words)
        ngrams = mix64(ngram_hashes(symbols, self.shingle_words))
        shingle_sets = []
        for start, stop in pairwise(words.offsets.tolist()):
            if stop - start < self.shingle_words:
                shingle_sets.append(
                    mix64(ngram_hashes(symbols[start:stop], stop - start))
                )
            else:
                hashes = np.sort(ngrams[start : stop - self.shingle_words + 1])
                shingle_sets.append(hashes[differs_from_previous(hashes)])
        return np.concatenate(shingle_sets), counts_to_offsets(
            [len(hashes) for hashes in shingle_sets]
        )

    def signatures_of(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return signature keys that matching sets are guaranteed to share, with per-set offsets.

        A key modulo ``BANDS`` is its band. Band ``b`` covers set sizes with bit length ``b``, and a set is assigned
        to every band that could contain a smaller match. Within a band, its shingles are hashed into more partitions
        than matching sets can differ in, so some partitions must be equal (Arasu, Ganti and Kaushik, VLDB 2006).
        Signatures come from the largest partitions because they are the most selective.
        """
        sizes = np.diff(offsets)
        min_band = _bit_length(-(-sizes * self.percent // 100))
        max_band = _bit_length(sizes)
        n_bands = np.where(sizes > 0, max_band - min_band + 1, 0)
        set_idx, band_offset = enumerate_runs(n_bands)
        band = min_band[set_idx] + band_offset
        min_shared = self.spare_signatures(band) + 1
        n_parts = (self.most_differing(1 << band) + min_shared) * 9 // 8
        n_keys = np.minimum(self.most_differing(sizes[set_idx]) + min_shared, n_parts)

        entry, position = enumerate_runs(sizes[set_idx])
        hashes = shingles[offsets[set_idx][entry] + position]
        slot = counts_to_offsets(n_parts)[entry] + (
            (hashes >> 33).astype(np.int64) * n_parts[entry] >> 31
        )
        entry, part = enumerate_runs(n_parts)
        counts = np.bincount(slot, minlength=len(part))
        sums = np.diff(np.cumsum(np.insert(hashes, 0, 0))[counts_to_offsets(counts)])
        keys = (
            mix64(sums + mix64(part.astype(np.uint64))).view(np.int64) & -BANDS
            | band[entry]
        )
        largest_first = np.argsort(
            entry * (_FULL_PART + 1) - np.minimum(counts, _FULL_PART), kind="stable"
        )
        return (
            keys[largest_first[part < n_keys[entry]]],
            counts_to_offsets(n_keys)[counts_to_offsets(n_bands)],
        )

    def linked_pairs(
        self,
        shingles: np.ndarray,
        offsets: np.ndarray,
        sides: np.ndarray,
        groups: np.ndarray,
        spanning: bool,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield a set's index with the indices of the later sets it matches. Sets must be sorted by size.

        Sets on the same side or in the same group are not compared. With ``spanning``, a match merges two
        groups, so the search only looks for edges between groups that are not yet connected.
        """
        sizes, groups = np.diff(offsets), groups.copy()
        bitmaps = _bitmaps(shingles, sizes)
        candidate_stops = np.searchsorted(sizes, sizes * 100 // self.percent, "right")
        for i, stop in enumerate(candidate_stops[:-1]):
            later = slice(i + 1, stop)
            candidates = (
                i
                + 1
                + np.flatnonzero(
                    (groups[later] != groups[i]) & (sides[later] != sides[i])
                )
            )
            size_sums = sizes[i] + sizes[candidates]
            hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(
                axis=1, dtype=np.int64
            )
            candidates = candidates[
                self.links((size_sums - hamming_distances) // 2, size_sums)
            ]
            if not len(candidates):
                continue
            candidates = candidates[
                self.links(
                    _intersection_sizes(shingles, offsets, i, candidates),
                    sizes[i] + sizes[candidates],
                )
            ]
            if spanning:
                matched_groups, first_indices = np.unique(
                    groups[candidates], return_index=True
                )
                groups[np.isin(groups, matched_groups)] = groups[i]
                candidates = candidates[first_indices]
            yield i, candidates


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)


def _bitmaps(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one bitmap per set by flipping one bit per shingle.

    The Hamming distance between two bitmaps is a lower bound on the size of their sets' symmetric difference.
    This is the bitmap filter of Sandes, Teodoro and Melo (Information Systems 88, 2020).
    """
    n_words = int(sizes.max()) // 32 + 1
    bitmaps = np.zeros(len(sizes) * n_words, np.uint64)
    word_idx = np.repeat(np.arange(len(sizes)) * n_words, sizes) + (
        (shingles >> 6) % n_words
    ).astype(np.int64)
    np.bitwise_xor.at(bitmaps, word_idx, np.uint64(1) << (shingles & 63))
    return bitmaps.reshape(len(sizes), n_words)


def _intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray, probe: int, candidates: np.ndarray
) -> np.ndarray:
    """Return the exact intersection size of the sorted ``probe`` set with each candidate set."""
    probe_shingles = shingles[offsets[probe] : offsets[probe + 1]]
    candidate_shingles = np.concatenate(
        [shingles[offsets[i] : offsets[i + 1]] for i in candidates]
    )
    found = (
        probe_shingles.take(
            np.searchsorted(probe_shingles, candidate_shingles), mode="clip"
        )
        == candidate_shingles
    )
    return np.add.reduceat(
        found,
        counts_to_offsets(offsets[candidates + 1] - offsets[candidates])[:-1],
        dtype=np.int64,
    )
