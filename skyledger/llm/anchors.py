"""Co-locate identical substrings from across a corpus in the same task.

Every window (a substring of the minimum repeat length) is keyed by its *anchor*: the n-gram in it
with the smallest hash. This is winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003). Identical
windows have identical anchors, so each anchor can be processed independently without missing repeats.
Adjacent windows with the same anchor are shuffled together as a *chunk*, and text is fetched only
for chunks whose anchor occurs more than once.

Two steps prevent skew when a passage is common across the corpus. First, identical chunks are counted
by an aggregation; only the first is shuffled with its text, and its results are propagated to the
duplicates. Second, if an anchor still has too many distinct chunks, they are re-chunked with longer
anchors, up to the full window length, at which point all chunks of an anchor are identical.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import batch_slices, byte_view, list_array, rebatch_by_key
from skyledger.llm.frames import (
    ROW_KEY,
    nest_row,
    let,
    row_key,
    checkpoint_and_cleanup,
    text_or_empty,
)
from skyledger.operators.joins import lookup_join
from skyledger.workspace import pinned

_FRAGMENT_KEY = [*ROW_KEY, "origin"]
_VARIANT_KEY = ["anchor", "digest"]
_CHUNK_COLUMNS = ("start", "stop", "seed", "anchor", "digest")
_CHUNK_SCHEMA = (
    "id long, text_hash long, origin int, "
    "start array<int>, stop array<int>, seed array<int>, anchor array<long>, digest array<long>"
)
_SEARCH_RESULT_SCHEMA = (
    "id long, text_hash long, origin int, piece_start int, start int, stop int"
)


class Chunks(NamedTuple):
    """Ordered byte ranges of concatenated texts, each with an anchor offset (seed), anchor and content hash."""

    starts: np.ndarray
    stops: np.ndarray
    seeds: np.ndarray
    anchors: np.ndarray
    digests: np.ndarray


class RepeatSearch(Protocol):
    """Strategy that defines a window and finds repeats among chunks with the same anchor."""

    window: int

    def cut(self, data: np.ndarray, offsets: np.ndarray, anchor_length: int) -> Chunks:
        """Split the texts into chunks, assigning every window to exactly one chunk.

        Unless the anchor spans the whole window, chunks with the same digest must be byte-identical.
        """

    def is_repeated_copy(
        self, doc_id: Column, first_id: Column, copy_count: Column
    ) -> Column:
        """Return whether a chunk counts as a repeat based on its exact duplicates."""

    def repeats(self, chunks: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Find repeated ranges in the chunks' concatenated ``content``. Input is sorted by ``anchor`` and ``id``."""


def hash_ranges(
    symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Hash each range. 64 bits suffice because the hash only distinguishes chunks with the same anchor."""
    view = memoryview(symbols)
    ranges = zip(starts.tolist(), stops.tolist())
    return np.array(
        [xxhash.xxh3_64_intdigest(view[start:stop]) for start, stop in ranges],
        np.uint64,
    )


def with_repeats(
    docs: DataFrame, searches: Sequence[RepeatSearch], max_chunks: int
) -> DataFrame:
    """Return each document as a ``row`` struct, with its bytes as ``content`` and the ``repeats`` from all searches.

    ``repeats`` holds possibly overlapping byte ranges (``start``, ``stop``), or NULL; ``repeats_by_search`` holds
    them as one array per search. At most ``max_chunks`` chunks per anchor are searched together; this limit
    bounds memory use and does not affect the result.
    """
    texts_df = docs.select(
        *row_key(),
        F.lit(0).alias("origin"),
        text_or_empty().cast("binary").alias("content")
    )
    spans = (
        F.collect_set(F.when(F.col("search") == i, F.struct("start", "stop")))
        for i in range(len(searches))
    )
    doc_repeats_df = (
        _union_searches(_find_repeated_ranges(texts_df, searches, max_chunks))
        .groupBy(*ROW_KEY)
        .agg(F.array(*map(_merge_spans, spans)).alias("repeats_by_search"))
    )
    joined_df = lookup_join(nest_row(docs, *row_key()), doc_repeats_df, ROW_KEY, "left")
    content = text_or_empty("row.text").cast("binary").alias("content")
    return joined_df.select(
        "row",
        content,
        F.flatten("repeats_by_search").alias("repeats"),
        "repeats_by_search",
    )


def _find_repeated_ranges(
    fragments: DataFrame,
    searches: Sequence[RepeatSearch],
    max_chunks: int,
    level: int = 0,
) -> list[DataFrame]:
    """Find each search's repeats in whole documents (level 0) or in the previous level's skewed chunks.

    Fetching chunk content shuffles all the text, so it is done once for all searches.
    """
    anchor_lengths = [
        list(_anchor_lengths(search.window))[level] for search in searches
    ]
    duplicates, candidates = zip(
        *map(
            partial(_find_duplicates_and_candidates, fragments),
            searches,
            anchor_lengths,
        )
    )
    # Whole documents have a constant origin. Spark would optimise it out of the join keys but not the
    # grouping keys, shuffling the text once for the join and once for the aggregation.
    join_keys = _FRAGMENT_KEY if level else list(ROW_KEY)
    content_df = checkpoint_and_cleanup(
        _with_content(_union_searches(candidates), fragments, join_keys)
    )

    results = []
    for i, search in enumerate(searches):
        chunks_df = content_df.filter(F.col("search") == i).drop("search")
        is_skewed = (F.col("rivals") > max_chunks) & F.lit(
            anchor_lengths[i] < search.window
        )
        repeats_df = checkpoint_and_cleanup(
            _search_chunks(chunks_df.filter(~is_skewed), search)
        )
        skewed_df = chunks_df.filter(is_skewed).select(
            *ROW_KEY, F.col("start").alias("origin"), "content"
        )
        positions_df = duplicates[i]
        rechunked_repeats_df = None
        if not skewed_df.isEmpty():
            positions_df = positions_df.unionByName(
                checkpoint_and_cleanup(
                    _with_self_as_source(chunks_df.filter(is_skewed))
                )
            )
            (rechunked_repeats_df,) = _find_repeated_ranges(
                skewed_df, [search], max_chunks, level + 1
            )
        results.append(
            _propagate_repeats(positions_df, repeats_df, rechunked_repeats_df)
        )
    return results


def _union_searches(search_dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the per-search DataFrames, tagging each row with its ``search`` index."""
    return reduce(
        DataFrame.unionByName,
        (df.withColumn("search", F.lit(i)) for i, df in enumerate(search_dfs)),
    )


def _merge_spans(spans: Column) -> Column:
    """Merge an array column of spans like ``merge_ranges``. A long repeat is found as many overlapping spans."""

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, stops = bounds["start"], bounds["stop"]
        new_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(stops, i - 1))
        )
        new_stops = F.filter(
            stops,
            lambda stop, i: (i == F.size(stops) - 1) | (stop < F.get(starts, i + 1)),
        )
        return F.zip_with(
            new_starts,
            new_stops,
            lambda start, stop: F.struct(start.alias("start"), stop.alias("stop")),
        )

    return let(
        F.struct(
            *(F.sort_array(spans[bound]).alias(bound) for bound in ("start", "stop"))
        ),
        merge_sorted_bounds,
    )


def _anchor_lengths(window: int) -> Iterator[int]:
    """Yield anchor lengths from a quarter of the window up to all of it, dividing the slack by 8 at each step."""
    slack = window * 3 // 4
    while slack:
        yield window - slack
        slack //= 8
    yield window


def _find_duplicates_and_candidates(
    fragments: DataFrame, search: RepeatSearch, anchor_length: int
) -> tuple[DataFrame, DataFrame]:
    """Return the positions of duplicate chunks, and of distinct chunks sharing an anchor (counted in ``rivals``)."""
    chunks_df = _find_shared_anchor_chunks(fragments, search, anchor_length)
    variants_df = checkpoint_and_cleanup(
        chunks_df.groupBy(*_VARIANT_KEY).agg(
            F.count("*").alias("copies"),
            F.min(F.struct(*_FRAGMENT_KEY, "start", "stop", "seed")).alias("first"),
        )
    )
    variant_counts_df = (
        variants_df.groupBy("anchor")
        .agg(F.count("*").alias("rivals"))
        .filter("rivals > 1")
    )
    candidates_df = lookup_join(
        variants_df.select("anchor", "first.*"), variant_counts_df, ["anchor"]
    )
    return (
        checkpoint_and_cleanup(_find_duplicate_chunks(chunks_df, variants_df, search)),
        candidates_df,
    )


def _find_shared_anchor_chunks(
    fragments: DataFrame, search: RepeatSearch, anchor_length: int
) -> DataFrame:
    """Return the positions and hashes of chunks whose anchor occurs more than once."""
    chunked_df = pinned(
        fragments.mapInArrow(
            partial(_chunk_batches, search, anchor_length), _CHUNK_SCHEMA
        )
    )
    repeated_df = (
        chunked_df.select(F.explode("anchor").alias("anchor"))
        .groupBy("anchor")
        .count()
        .filter("count > 1")
    )
    chunks_df = chunked_df.select(
        *_FRAGMENT_KEY, F.inline(F.arrays_zip(*_CHUNK_COLUMNS))
    )
    return checkpoint_and_cleanup(
        lookup_join(chunks_df, repeated_df, ["anchor"], "left_semi")
    )


def _source(start_col: str, prefix: str = "") -> Column:
    """Build a struct that identifies a source chunk by its document key and starting byte offset."""
    return F.struct(
        *(F.col(prefix + name).alias(name) for name in ROW_KEY),
        F.col(prefix + start_col).alias("start")
    )


def _find_duplicate_chunks(
    chunks_df: DataFrame, variants_df: DataFrame, search: RepeatSearch
) -> DataFrame:
    """Return the positions of duplicate chunks. Each is a full repeat or inherits the repeats of its ``source``."""
    duplicates_df = variants_df.filter("copies > 1").select(
        *_VARIANT_KEY, "copies", _source("start", "first.").alias("first")
    )
    is_repeat = search.is_repeated_copy(F.col("id"), F.col("first.id"), F.col("copies"))
    positions_df = lookup_join(chunks_df, duplicates_df, _VARIANT_KEY).filter(
        is_repeat | (_source("start") != F.col("first"))
    )
    return positions_df.select(
        *_FRAGMENT_KEY,
        "start",
        "stop",
        F.when(~is_repeat, F.col("first")).alias("source")
    )


def _with_self_as_source(chunks_df: DataFrame) -> DataFrame:
    """Make each chunk its own ``source``, so repeats found after re-chunking propagate back to it."""
    return chunks_df.select(
        *_FRAGMENT_KEY, "start", "stop", _source("start").alias("source")
    )


def _propagate_repeats(
    duplicates_df: DataFrame,
    repeats_df: DataFrame,
    rechunked_repeats_df: DataFrame | None,
) -> DataFrame:
    """Return each fragment's repeats, propagating results from searched and re-chunked chunks to their duplicates."""
    ranges_df = repeats_df.select(
        _source("piece_start").alias("source"), "start", "stop"
    )
    if rechunked_repeats_df is not None:
        ranges_df = ranges_df.unionByName(
            rechunked_repeats_df.select(
                _source("origin").alias("source"), "start", "stop"
            )
        )
    shift = (F.col("start") - F.col("source.start")).alias("shift")
    unresolved_df = duplicates_df.filter("source IS NOT NULL").select(
        *_FRAGMENT_KEY, "source", shift
    )
    shifted_bounds = {
        bound: F.col(bound) + F.col("shift") for bound in ("start", "stop")
    }
    inherited_df = (
        lookup_join(unresolved_df, ranges_df, ["source"])
        .withColumns(shifted_bounds)
        .drop("source", "shift")
    )
    full_repeats_df = duplicates_df.filter("source IS NULL").drop("source")
    return full_repeats_df.unionByName(repeats_df.drop("piece_start")).unionByName(
        inherited_df
    )


def _with_content(
    positions_df: DataFrame, fragments: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Attach the content bytes to each chunk position. ``join_keys`` must identify a fragment."""
    position = F.struct("search", "anchor", "rivals", "start", "stop", "seed")
    grouped_df = positions_df.groupBy(*join_keys).agg(
        F.collect_list(position).alias("wanted")
    )

    def add_content(content: Column, chunk: Column) -> Column:
        start, stop = chunk["start"], chunk["stop"]
        return chunk.withField(
            "content", content.substr(start - F.col("origin") + 1, stop - start)
        )

    chunks = let(
        F.col("content"),
        lambda content: F.transform(
            "wanted", lambda chunk: add_content(content, chunk)
        ),
    )
    return (
        fragments.dropDuplicates(join_keys)
        .join(grouped_df, join_keys)
        .select(*_FRAGMENT_KEY, F.inline(chunks))
    )


def _search_chunks(chunks_df: DataFrame, search: RepeatSearch) -> DataFrame:
    partitioned_df = chunks_df.repartition("anchor").sortWithinPartitions(
        "anchor", "id"
    )
    return partitioned_df.mapInArrow(
        partial(_search_batches, search), _SEARCH_RESULT_SCHEMA
    )


def _chunk_batches(
    search: RepeatSearch, anchor_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batch_slices(batches, "content"):
        data, offsets = byte_view(batch["content"])
        chunks = search.cut(data, offsets, anchor_length)
        list_offsets = np.searchsorted(chunks.starts, offsets)
        shift = np.repeat(
            batch["origin"].to_numpy() - offsets[:-1], np.diff(list_offsets)
        )
        positions = [
            values.astype(np.int32)
            for values in (chunks.starts + shift, chunks.stops + shift, chunks.seeds)
        ]
        hashes = [values.view(np.int64) for values in (chunks.anchors, chunks.digests)]
        list_cols = {
            name: list_array(values, list_offsets)
            for name, values in zip(_CHUNK_COLUMNS, positions + hashes)
        }
        yield pa.record_batch({name: batch[name] for name in _FRAGMENT_KEY} | list_cols)


def _search_batches(
    search: RepeatSearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunks in rebatch_by_key(batch_slices(batches, "content"), "anchor"):
        starts, stops = search.repeats(chunks)
        offsets = byte_view(chunks["content"])[1]
        chunk_idx = np.searchsorted(offsets, starts, "right") - 1
        shift = chunks["start"].to_numpy()[chunk_idx] - offsets[chunk_idx]
        positions = {
            "start": (starts + shift).astype(np.int32),
            "stop": (stops + shift).astype(np.int32),
        }
        keys = {name: chunks[name].take(chunk_idx) for name in _FRAGMENT_KEY}
        yield pa.record_batch(
            keys | {"piece_start": chunks["start"].take(chunk_idx)} | positions
        )
