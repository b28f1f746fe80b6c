"""Removes every long byte substring that occurs more than once in a corpus, using suffix arrays.

A suffix array of the whole corpus would not fit on one machine, so suffixes are partitioned across tasks by
the anchor of their first ``min_bytes`` bytes (see ``anchors``), which co-locates all potential matches.
Each task runs a two-stage suffix sort and finds duplicates from the common prefixes of adjacent suffixes.
Word-level duplicates are found the same way, with words as the symbols instead of bytes.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.anchors import Chunks, hash_ranges, with_repeats
from skyledger.llm.arrays import (
    byte_view,
    differs_from_previous,
    enumerate_runs,
    find_words,
    within_text_mask,
    ngram_hashes,
    merge_ranges,
    mix64,
    sliding_minimum,
    word_hashes,
)
from skyledger.llm.frames import unnest_row
from skyledger.llm.substrings import chunk_by_words
from skyledger.llm.suffix_array import common_prefix_lengths, sort_suffixes

_BYTE_SYMBOLS = mix64(np.arange(1, 257, dtype=np.uint64))
_RESULT_SCHEMA = (
    "removed_spans array<struct<start: long, stop: long>>, kept_bytes binary"
)


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 400,
    task_pieces: int = 512,
    min_words: int | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once in the corpus.

    Matching runs on the original UTF-8 bytes. A match never crosses a document boundary, but its occurrences
    may be in the same document and may overlap. All occurrences are removed, including the first. Adds
    ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal half-open byte ranges) and ``kept_bytes``.

    A long passage of short words can fall below ``min_bytes``. Setting ``min_words`` adds a stricter result
    that also removes every repeated passage of that many words, in ``strict_n_removed``,
    ``strict_removed_spans`` and ``strict_kept_bytes``. The other columns are unaffected.

    NULL or empty text has no bytes. Ids are ignored, so they may be NULL or non-unique, and a duplicate row
    counts as another occurrence. ``task_pieces`` limits memory use and does not affect the result.
    """
    annotated = _find_repeats(docs, min_bytes, task_pieces, min_words)
    dedup_cols = {
        "cut": _remove_ranges(F.col("repeats_by_search")[0], whole_characters=False)
    }
    output_cols = [
        F.length("content").cast("long").alias("n_bytes"),
        *_removal_columns(),
    ]
    if min_words:
        dedup_cols["strict_cut"] = _remove_ranges(
            F.col("repeats"), whole_characters=False
        )
        output_cols += _removal_columns("strict_")
    return unnest_row(annotated.withColumns(dedup_cols), *output_cols)


def remove_repeated_text(
    docs: DataFrame,
    min_bytes: int = 400,
    task_pieces: int = 512,
    min_words: int | None = None,
) -> DataFrame:
    """Remove duplicate substrings from ``text`` as in ``remove_repeated_bytes``, preserving the input columns.

    With ``min_words``, repeated passages of that many words are also removed, regardless of their byte length
    or the ASCII whitespace between their words. Both rules are evaluated against the original text.

    A character split by a span boundary is removed entirely, so the text stays valid UTF-8. Documents reduced to
    whitespace are dropped. Documents without duplicates are unchanged, even if their text is NULL or empty.
    """
    annotated = _find_repeats(docs, min_bytes, task_pieces, min_words)
    deduped = annotated.withColumn(
        "cut", _remove_ranges(F.col("repeats"), whole_characters=True)
    )
    is_unchanged = F.size("cut.removed_spans") == 0
    kept_text = F.col("cut.kept_bytes").cast("string")
    row = F.when(is_unchanged, F.col("row")).when(
        kept_text.rlike(r"\S"), F.col("row").withField("text", kept_text)
    )
    return deduped.select(F.inline(F.array_compact(F.array(row))))


def _find_repeats(
    docs: DataFrame, min_bytes: int, task_pieces: int, min_words: int | None
) -> DataFrame:
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    if min_words is not None and min_words < 1:
        raise ValueError("min_words must be at least 1")
    word_searches = [_WordSuffixSearch(min_words)] if min_words else []
    return with_repeats(docs, [_SuffixSearch(min_bytes), *word_searches], task_pieces)


def _remove_ranges(ranges: Column, whole_characters: bool) -> Column:
    def remove_ranges_batch(contents: pa.Array, repeats: pa.Array) -> pa.Array:
        span = pa.struct({"start": pa.int64(), "stop": pa.int64()})
        schema = pa.struct({"removed_spans": pa.list_(span), "kept_bytes": pa.binary()})
        return pa.array(
            map(partial(_remove_byte_spans, whole_characters), contents, repeats),
            schema,
            size=len(contents),
        )

    return F.arrow_udf(remove_ranges_batch, _RESULT_SCHEMA)("content", ranges)


def _removal_columns(prefix: str = "") -> list[Column]:
    result = F.col(f"{prefix}cut")
    n_removed = F.length("content").cast("long") - F.length(result["kept_bytes"])
    columns = {
        "n_removed": n_removed,
        "removed_spans": result["removed_spans"],
        "kept_bytes": result["kept_bytes"],
    }
    return [column.alias(prefix + name) for name, column in columns.items()]


@dataclass(frozen=True)
class _SuffixSearch:
    window: int

    def cut(self, data: np.ndarray, offsets: np.ndarray, anchor_length: int) -> Chunks:
        ngrams = ngram_hashes(_BYTE_SYMBOLS.take(data), anchor_length)
        anchors = sliding_minimum(ngrams, self.window - anchor_length + 1)
        in_text = within_text_mask(offsets, self.window)
        is_start = differs_from_previous(anchors) | differs_from_previous(in_text)
        is_start[offsets[offsets < len(is_start)]] = True
        # Periodic text has the same anchor throughout. Split such a run where its anchor first recurs so
        # that the anchor counts as shared. Any further splits only limit the chunk length.
        recurrences = (
            np.flatnonzero((ngrams[: len(anchors)] == anchors)[:-1] & ~is_start[1:]) + 1
        )
        is_start[
            recurrences[
                differs_from_previous(
                    np.searchsorted(np.flatnonzero(is_start), recurrences)
                )
            ]
        ] = True
        run_starts = np.flatnonzero(is_start & in_text)
        run_stops = np.flatnonzero(np.roll(is_start, -1) & in_text) + 1
        run_idx, chunk_idx = enumerate_runs(-(-(run_stops - run_starts) // self.window))
        starts = run_starts[run_idx] + chunk_idx * self.window
        stops = np.minimum(starts + self.window, run_stops[run_idx]) + self.window - 1
        return Chunks(
            starts,
            stops,
            np.zeros_like(starts),
            anchors[starts],
            hash_ranges(data, starts, stops),
        )

    def is_repeated_copy(
        self, doc_id: Column, first_id: Column, n_copies: Column
    ) -> Column:
        return n_copies > 1

    def repeats(self, chunks: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return _find_repeated_windows(*byte_view(chunks["content"]), self.window)


class _WordSuffixSearch(_SuffixSearch):
    def cut(self, data: np.ndarray, offsets: np.ndarray, anchor_length: int) -> Chunks:
        return chunk_by_words(data, offsets, self.window, anchor_length)

    def repeats(self, chunks: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = byte_view(chunks["content"])
        words = find_words(data, offsets)
        vocabulary, ranks = np.unique(word_hashes(data, words), return_inverse=True)
        starts, stops = _find_repeated_windows(
            ranks.astype(np.min_scalar_type(len(vocabulary))),
            words.offsets,
            self.window,
        )
        return words.starts[starts], words.stops[stops - 1]


def _find_repeated_windows(
    symbols: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ranges covered by repeated windows in the concatenated texts. Symbols may be several bytes wide."""
    data = symbols.view(np.uint8)
    width = symbols.itemsize
    depth = window * width
    suffixes = sort_suffixes(data, depth)
    is_window_start = np.zeros(len(data), bool)
    is_window_start[::width] = np.pad(
        within_text_mask(offsets, window), (0, window - 1)
    )
    suffixes = suffixes[is_window_start[suffixes]]
    match_indices = np.flatnonzero(
        common_prefix_lengths(data, suffixes, depth) == depth
    )
    is_repeated = np.zeros(len(data), bool)
    is_repeated[suffixes[match_indices]] = is_repeated[suffixes[match_indices + 1]] = (
        True
    )
    repeat_starts = np.flatnonzero(is_repeated[::width])
    is_run_start = differs_from_previous(
        repeat_starts - np.arange(len(repeat_starts))
    ) | np.isin(repeat_starts, offsets)
    return (
        repeat_starts[is_run_start],
        repeat_starts[np.roll(is_run_start, -1)] + window,
    )


def _remove_byte_spans(
    whole_characters: bool, content: pa.Scalar, repeats: pa.ListScalar
) -> tuple[list[tuple[int, int]], bytes]:
    text = content.as_py()
    if not repeats.is_valid:
        return [], text
    ranges = (positions.to_numpy() for positions in repeats.values.flatten())
    starts, stops = (positions.tolist() for positions in merge_ranges(*ranges))
    kept_segments = [
        text[start:stop] for start, stop in zip([0, *stops], [*starts, len(text)])
    ]
    if whole_characters:
        kept_segments = [
            segment.decode(errors="ignore").encode() for segment in kept_segments
        ]
    return list(zip(starts, stops)), b"".join(kept_segments)
