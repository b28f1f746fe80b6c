"""Test word-level and byte-level substring deduplication against brute-force references."""

import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.substrings import remove_repeated_passages
from skyledger.llm.suffix_array import common_prefix_lengths, sort_suffixes
from skyledger.llm.suffix_dedup import (
    _find_repeats,
    remove_repeated_bytes,
    remove_repeated_text,
)
from tests.builders import setting
from tests.llm.corpora import (
    edge_case_rows,
    documents,
    keeps_clashing_columns,
    random_text,
    with_clashing_columns,
    words,
)
from tests.executed import count_shuffled_bytes


def sliding_windows(sequence, length):
    return [
        sequence[start : start + length] for start in range(len(sequence) - length + 1)
    ]


def cut(sequence, length, is_repeat):
    """Remove windows matching `is_repeat` and return the removed spans and remaining elements."""
    removed = [False] * len(sequence)
    for start, window in enumerate(sliding_windows(sequence, length)):
        if is_repeat(window):
            removed[start : start + length] = [True] * length
    runs = [
        list(run)
        for is_removed, run in groupby(range(len(sequence)), removed.__getitem__)
        if is_removed
    ]
    return tuple((run[0], run[-1] + 1) for run in runs), [
        item for item, is_removed in zip(sequence, removed) if not is_removed
    ]


def passages_by_brute_force(rows, length):
    ranked = [
        (float("inf") if doc_id is None else doc_id, doc_id, tuple(words(text)))
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, _, sequence in ranked:
        for window in sliding_windows(sequence, length):
            min_rank_by_window[window] = min(rank, min_rank_by_window.get(window, rank))
    for rank, doc_id, sequence in ranked:
        spans, remaining = cut(
            sequence,
            length,
            lambda window, rank=rank: min_rank_by_window[window] < rank,
        )
        yield doc_id, len(sequence), len(sequence) - len(remaining), spans, " ".join(
            remaining
        )


def bytes_by_brute_force(rows, length):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        window for _, data in encoded for window in sliding_windows(data, length)
    )
    for doc_id, data in encoded:
        spans, remaining = cut(data, length, lambda window: counts[window] > 1)
        yield doc_id, len(data), len(data) - len(remaining), spans, bytes(remaining)


def texts_by_brute_force(rows, n_bytes, n_words):
    counts = Counter(
        window
        for _, text in rows
        for window in sliding_windows(tuple(words(text)), n_words)
    )
    for (doc_id, text), (*_, byte_spans, _) in zip(
        rows, bytes_by_brute_force(rows, n_bytes)
    ):
        data = (text or "").encode()
        word_spans = [word.span() for word in re.finditer(rb"\S+", data)]
        repeat_starts = (
            n
            for n, window in enumerate(sliding_windows(tuple(words(text)), n_words))
            if counts[window] > 1
        )
        spans = [
            *byte_spans,
            *(
                (word_spans[n][0], word_spans[n + n_words - 1][1])
                for n in repeat_starts
            ),
        ]
        removed_offsets = {offset for span in spans for offset in range(*span)}
        runs = (
            run
            for is_removed, run in groupby(
                range(len(data)), removed_offsets.__contains__
            )
            if not is_removed
        )
        remaining_text = "".join(
            bytes(data[offset] for offset in run).decode(errors="ignore")
            for run in runs
        )
        if not removed_offsets or words(remaining_text):
            yield doc_id, remaining_text if removed_offsets else text


def both_cuts_by_brute_force(rows, n_bytes, n_words):
    counts = Counter(
        window
        for _, text in rows
        for window in sliding_windows(tuple(words(text)), n_words)
    )
    for (_, text), byte_result in zip(rows, bytes_by_brute_force(rows, n_bytes)):
        data = (text or "").encode()
        word_spans = [word.span() for word in re.finditer(rb"\S+", data)]
        repeat_starts = (
            n
            for n, window in enumerate(sliding_windows(tuple(words(text)), n_words))
            if counts[window] > 1
        )
        spans = [
            *byte_result[3],
            *(
                (word_spans[n][0], word_spans[n + n_words - 1][1])
                for n in repeat_starts
            ),
        ]
        removed_offsets = {offset for span in spans for offset in range(*span)}
        merged_spans, remaining_offsets = cut(
            range(len(data)), 1, removed_offsets.issuperset
        )
        yield *byte_result, len(removed_offsets), merged_spans, bytes(
            data[offset] for offset in remaining_offsets
        )


def collect_result_counts(df):
    rows = df.drop("text").collect()
    return Counter(
        (doc_id, n, n_removed, tuple(map(tuple, spans)), remaining)
        for doc_id, n, n_removed, spans, remaining in rows
    )


def two_letter_rows(separator):
    """Generate rows from a two-letter alphabet to produce a wide variety of short matches."""
    rng = random.Random(5)
    return [
        (rng.randrange(60), separator.join(rng.choices("ab", k=rng.randrange(70))))
        for _ in range(90)
    ]


@pytest.mark.parametrize("task_pieces", [4096, 3])
def test_passage_dedup_matches_brute_force(spark, task_pieces):
    rows = edge_case_rows(random.Random(1))
    result_df = remove_repeated_passages(
        documents(spark, rows), task_pieces=task_pieces
    )
    assert collect_result_counts(result_df) == Counter(
        passages_by_brute_force(rows, 50)
    )


@pytest.mark.parametrize("length", [1, 12])
def test_detects_passages_from_any_earlier_document(spark, length):
    rows = two_letter_rows(" ")
    result_df = remove_repeated_passages(documents(spark, rows), min_words=length)
    assert collect_result_counts(result_df) == Counter(
        passages_by_brute_force(rows, length)
    )


def test_removes_every_occurrence_of_passage_in_later_document(spark):
    passage = random_text(random.Random(6), 55)
    rows = [(1, f"a {passage} b"), (2, " ".join([passage] * 13))]
    actual = collect_result_counts(remove_repeated_passages(documents(spark, rows)))
    assert actual == Counter(passages_by_brute_force(rows, 50))
    assert (2, 715, 715, ((0, 715),), "") in actual


@pytest.mark.parametrize("task_pieces", [4096, 2, 1])
def test_removes_repeats_in_rows_with_same_id_regardless_of_spacing(spark, task_pieces):
    rng = random.Random(7)
    rows = []
    for earlier_id, later_id in [(1, 11), (2, 12), (3, 13), (4, None)]:
        passage = random_text(rng, 55)
        block = f"{random_text(rng, 40)} {passage} {random_text(rng, 40)} "
        respaced = "".join(
            word + rng.choice([" ", "  ", "\n\t "]) for word in words(block * 3)
        )
        rows += [
            (earlier_id, f"a {passage} b"),
            (later_id, block * 3),
            (later_id, block * 3),
        ]
        rows += [(later_id, f"shifted {block}"), (later_id, respaced)]
    result_df = remove_repeated_passages(
        documents(spark, rows), task_pieces=task_pieces
    )
    assert collect_result_counts(result_df) == Counter(
        passages_by_brute_force(rows, 50)
    )


@pytest.mark.parametrize("task_pieces", [512, 3])
def test_byte_dedup_matches_brute_force(spark, task_pieces):
    rows = edge_case_rows(random.Random(2))
    result_df = remove_repeated_bytes(documents(spark, rows), task_pieces=task_pieces)
    assert collect_result_counts(result_df) == Counter(bytes_by_brute_force(rows, 400))


@pytest.mark.parametrize("length", [1, 14])
def test_short_byte_repeats_do_not_cross_document_boundaries(spark, length):
    rows = two_letter_rows("")
    result_df = remove_repeated_bytes(documents(spark, rows), min_bytes=length)
    assert collect_result_counts(result_df) == Counter(
        bytes_by_brute_force(rows, length)
    )


def test_strict_dedup_matches_brute_force_and_preserves_byte_level_results(spark):
    # Synthetic passage: 50 words in 199 bytes.
    short_words = [f"w{n:02}" for n in range(50)]
    rows = edge_case_rows(random.Random(8))
    rows += [
        (-60, " ".join(short_words)),
        (-61, "\n".join(short_words)),
        (-62, " ".join(short_words[1:])),
    ]
    result_df = remove_repeated_bytes(documents(spark, rows), min_words=50).drop("text")
    assert result_df.columns[5:] == [
        "strict_n_removed",
        "strict_removed_spans",
        "strict_kept_bytes",
    ]
    actual = [
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in result_df.collect()
    ]
    assert Counter(actual) == Counter(both_cuts_by_brute_force(rows, 400, 50))


def test_texts_are_shuffled_once_for_both_searches_and_once_for_removal(spark):
    rng = random.Random(9)
    passage = random_text(rng, 100)
    # These texts are too short to produce windows, so they add only their own bytes to the shuffles.
    rows = [
        (-1, f"a {passage} b"),
        (-2, f"c {passage} d"),
        *((n, rng.randbytes(1900).hex()) for n in range(200)),
    ]
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        shuffled_bytes = count_shuffled_bytes(
            lambda: remove_repeated_bytes(
                documents(spark, rows), min_bytes=4000, min_words=50
            )
        )
    assert shuffled_bytes < 2.5 * sum(len(text) for _, text in rows)


def test_long_repeat_is_returned_as_one_span_per_search(spark):
    text = random_text(random.Random(10), 600)
    rows = [(1, text), (1, text), (None, text), (1, "short"), (2, ""), (None, None)]
    results = _find_repeats(documents(spark, rows), 400, 512, 50).collect()
    full_spans = [(0, len(text.encode()))]
    assert Counter(tuple(result.row) for result in results) == Counter(rows)
    assert all(
        result.repeats_by_search
        == ([full_spans, full_spans] if result.row.text == text else None)
        for result in results
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), max_size=60).map(bytes),
    st.integers(1, 70),
)
def test_suffixes_are_sorted_to_the_given_depth(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = sort_suffixes(data, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert sorted(suffix_array) == list(range(len(text)))
    assert padded == sorted(padded)
    expected_lcp = [
        max(n for n in range(len(a) + 1) if a[:n] == b[:n])
        for a, b in zip(prefixes, prefixes[1:])
    ]
    assert common_prefix_lengths(data, suffix_array, depth).tolist() == expected_lcp


def test_text_dedup_preserves_valid_utf8_and_drops_emptied_documents(spark):
    passage = random_text(random.Random(3), 100)
    # "é" and "ü" share their first byte, so the repeat ends inside a character.
    rows = [
        (1, f"A{passage}é!"),
        (2, f"B{passage}ü?"),
        (3, passage),
        (4, None),
        (5, ""),
        (6, "clean"),
    ]
    deduplicated = remove_repeated_text(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    assert {row.doc_id: row.text for row in deduplicated} == {
        1: "A!",
        2: "B?",
        4: None,
        5: "",
        6: "clean",
    }
    assert keeps_clashing_columns(deduplicated)


@pytest.mark.parametrize(
    ("rows", "n_bytes", "n_words", "task_pieces"),
    [
        (edge_case_rows(random.Random(4)), 400, 50, 20),
        (two_letter_rows(" ") + two_letter_rows("\n")[:9], 30, 12, 512),
    ],
)
def test_combined_byte_and_word_dedup_matches_brute_force(
    spark, rows, n_bytes, n_words, task_pieces
):
    deduplicated_df = remove_repeated_text(
        documents(spark, rows), n_bytes, task_pieces, min_words=n_words
    )
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(
        texts_by_brute_force(rows, n_bytes, n_words)
    )


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_bytes])
def test_handles_empty_input_and_column_name_collisions(spark, operator):
    assert operator(documents(spark, [])).count() == 0
    actual = operator(
        with_clashing_columns(documents(spark, [(1, "a b")]), "n_removed")
    ).collect()
    assert keeps_clashing_columns(actual)
    assert actual[0].n_removed == 0
