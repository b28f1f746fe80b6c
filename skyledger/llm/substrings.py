"""Removes passages that already appear in an earlier document, using seed-and-extend matching.

Documents are matched on winnowed anchors (see ``anchors``). From each shared anchor, the match against
the earliest document is extended in both directions and accepted if it reaches the minimum length.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.anchors import Chunks, hash_ranges, with_repeats
from skyledger.llm.arrays import (
    byte_view,
    differs_from_previous,
    find_words,
    within_text_mask,
    ngram_hashes,
    merge_ranges,
    mix64,
    sliding_minimum,
    word_hashes,
)
from skyledger.llm.frames import unnest_row

_POSITION_MASK = np.uint64(2**32 - 1)
_RESULT_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<start: long, stop: long>>, kept_text binary"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, task_pieces: int = 4096
) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that also appears in a document with a smaller id.

    Words are delimited by ASCII whitespace and compared without normalization, always against the original
    input. Adds ``n_words``, ``n_removed``, ``removed_spans`` (maximal duplicate spans, as half-open ranges
    of word positions) and ``kept_text`` (the remaining words, joined by single spaces).

    NULL or empty text has no words. Rows with the same id, including duplicate rows, are not deduplicated
    against each other. NULL ids sort last. ``task_pieces`` limits memory use and does not affect the result.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    annotated = with_repeats(docs, [_SeedAndExtend(min_words)], task_pieces)
    deduped = annotated.select(
        "row",
        F.arrow_udf(_remove_word_spans_batch, _RESULT_SCHEMA)(
            "content", "repeats"
        ).alias("cut"),
    )
    kept_text = F.col("cut.kept_text").cast("string").alias("kept_text")
    return unnest_row(
        deduped, "cut.n_words", "cut.n_removed", "cut.removed_spans", kept_text
    )


def chunk_by_words(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_length: int
) -> Chunks:
    """Split texts into chunks, assigning each run of ``window`` consecutive words to exactly one chunk."""
    words = find_words(data, offsets)
    symbols = word_hashes(data, words)
    ngrams = ngram_hashes(symbols, anchor_length)
    # Pack the position into the low bits so that the minimum identifies the leftmost of the smallest n-grams.
    packed = (ngrams & ~_POSITION_MASK) | np.arange(len(ngrams), dtype=np.uint64)
    windows = np.flatnonzero(within_text_mask(words.offsets, window))
    minimizer_pos = (
        sliding_minimum(packed, window - anchor_length + 1)[windows] & _POSITION_MASK
    ).astype(np.int64)
    is_start = differs_from_previous(minimizer_pos)
    seeds = minimizer_pos[is_start]
    begin = windows[is_start]
    end = windows[np.roll(is_start, -1)] + window
    starts = words.starts[begin]
    stops = words.stops[end - 1]
    # Duplicate chunks reuse byte ranges, so their whitespace must match too. A single-window chunk is only
    # ever removed in full, so hashing its words is enough.
    digests = (
        hash_ranges(data, starts, stops)
        if anchor_length < window
        else hash_ranges(symbols, begin, end)
    )
    return Chunks(starts, stops, seeds - begin, ngrams[seeds], digests)


@dataclass(frozen=True)
class _SeedAndExtend:
    window: int

    def cut(self, data: np.ndarray, offsets: np.ndarray, anchor_length: int) -> Chunks:
        return chunk_by_words(data, offsets, self.window, anchor_length)

    def is_repeated_copy(
        self, doc_id: Column, first_id: Column, n_copies: Column
    ) -> Column:
        return doc_id > first_id

    def repeats(self, chunks: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Find duplicate byte ranges by extending each chunk against only the earliest chunk with the same seed.

        A window not covered by that match contains the word where the extension stopped. Any other chunk
        containing that window mismatches at the same word, so the seed is extended to that word and those
        chunks are compared in the next pass. Seeds only grow, so the search ends within ``window`` passes.
        """
        data, offsets = byte_view(chunks["content"])
        words = find_words(data, offsets)
        symbols = word_hashes(data, words)
        ahead = sliding_window_view(np.pad(symbols, (0, self.window)), self.window)
        behind = sliding_window_view(np.pad(symbols, (self.window, 0)), self.window)[
            :, ::-1
        ]

        begin, end = words.offsets[:-1], words.offsets[1:]
        pos = begin + chunks["seed"].to_numpy()
        pending = np.stack(
            [chunks["anchor"].to_numpy(), chunks["id"].to_numpy(), pos, begin, end]
        )
        matches = []
        while pending.size:
            pending = pending[:, np.lexsort((pending[1], pending[0]))]
            is_reference = differs_from_previous(pending[0])
            ref_idx = np.flatnonzero(is_reference)[np.cumsum(is_reference) - 1]
            seed, doc_id, pos, begin, end = pending[:, ~is_reference]
            _, ref_doc_id, ref_pos, ref_begin, ref_end = pending[
                :, ref_idx[~is_reference]
            ]

            left = _common_prefix_lengths(
                behind[pos],
                behind[ref_pos],
                np.minimum(pos - begin, ref_pos - ref_begin),
            )
            right = _common_prefix_lengths(
                ahead[pos], ahead[ref_pos], np.minimum(end - pos, ref_end - ref_pos)
            )
            start, stop = pos - left, pos + right
            matches.append(
                np.stack([start, stop])[
                    :, (stop - start >= self.window) & (doc_id > ref_doc_id)
                ]
            )

            left_seed = _extend_seed(seed, -left - 1, behind[start, 0])
            right_seed = _extend_seed(seed, right, ahead[stop, 0])
            left_pending = np.stack(
                [
                    left_seed,
                    doc_id,
                    pos,
                    begin,
                    np.minimum(end, start - 1 + self.window),
                ]
            )
            right_pending = np.stack(
                [
                    right_seed,
                    doc_id,
                    pos,
                    np.maximum(start, stop + 1 - self.window),
                    end,
                ]
            )
            pending = np.hstack([left_pending, right_pending])
            pending = pending[:, pending[4] - pending[3] >= self.window]
        start, stop = np.hstack(matches)
        return words.starts[start], words.stops[stop - 1]


def _common_prefix_lengths(
    left: np.ndarray, right: np.ndarray, limit: np.ndarray
) -> np.ndarray:
    """Return the common prefix length, in words, of each pair of rows, capped at ``limit``."""
    return np.minimum(
        np.logical_and.accumulate(left == right, axis=1).sum(axis=1), limit
    )


def _extend_seed(
    seed: np.ndarray, offset: np.ndarray, word_hash: np.ndarray
) -> np.ndarray:
    """Return the hash of a seed extended to the word at the given relative offset."""
    return mix64(
        mix64(mix64(seed.view(np.uint64)) + offset.view(np.uint64)) + word_hash
    ).view(np.int64)


def _remove_word_spans_batch(contents: pa.Array, repeats: pa.Array) -> pa.Array:
    span = pa.struct({"start": pa.int64(), "stop": pa.int64()})
    fields = {
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": pa.list_(span),
        "kept_text": pa.binary(),
    }
    return pa.array(
        map(_remove_word_spans, contents, repeats),
        pa.struct(fields),
        size=len(contents),
    )


def _remove_word_spans(
    content: pa.Scalar, repeats: pa.ListScalar
) -> tuple[int, int, list[tuple[int, int]], bytes]:
    text = content.as_py()
    words = text.split()
    if not repeats.is_valid:
        return len(words), 0, [], b" ".join(words)
    word_starts = find_words(
        np.frombuffer(text, np.uint8), np.array([0, len(text)])
    ).starts
    ranges = (
        np.searchsorted(word_starts, positions.to_numpy())
        for positions in repeats.values.flatten()
    )
    starts, stops = (positions.tolist() for positions in merge_ranges(*ranges))
    kept_words = [
        word
        for start, stop in zip([0, *stops], [*starts, len(words)])
        for word in words[start:stop]
    ]
    return (
        len(words),
        len(words) - len(kept_words),
        list(zip(starts, stops)),
        b" ".join(kept_words),
    )
