"""Test quality metrics against a pure Python reference, and host filtering on synthetic hosts."""

import random
from collections import Counter

import pytest

from skyledger.llm import frames
from skyledger.llm.quality import (
    METRIC_COLUMNS,
    drop_low_quality,
    evaluate_documents,
    evaluate_hosts,
    compute_text_metrics,
)
from tests.llm.corpora import (
    edge_case_rows,
    documents,
    keeps_clashing_columns,
    random_text,
    with_clashing_columns,
    words,
)

SCHEMA = "doc_id long, text string, source string"


def compute_expected_metrics(text):
    sequence = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(sequence, sequence[1:], sequence[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(sequence),
        len("".join(sequence)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
    )


def make_host_documents(spark):
    """Build documents from host specs of the form (name, clean document count, symbol-heavy document count)."""
    rng = random.Random(1)
    hosts = [(f"fair{n}", 20 - n % 5, n % 5) for n in range(30)] + [
        ("spam", 4, 56),
        ("tiny", 0, 1),
        (None, 1, 9),
    ]
    rows = [
        (random_text(rng, 60) + " $$$" * 9 * (n >= n_clean), host)
        for host, n_clean, n_noisy in hosts
        for n in range(n_clean + n_noisy)
    ]
    return spark.createDataFrame(
        [(n, *row) for n, row in enumerate([*rows, ("too short", "fair0")])], SCHEMA
    )


def test_metrics_match_python_reference(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "x\n \nx\n \nx\r\nx \n",
        "😀 <b> 5% & more|",
        "a b\nc a\tb c",
    ]
    rows = edge_case_rows(random.Random(2)) + list(enumerate(texts))
    actual = (
        compute_text_metrics(documents(spark, rows))
        .select("doc_id", *METRIC_COLUMNS)
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in rows
    )


def test_base_rules_at_boundary_values(spark):
    def make_text(n_repeated, n_unique):
        return " ".join(["la"] * n_repeated + [f"word{n}" for n in range(n_unique)])

    rows = [
        (1, make_text(0, 49), None),
        (2, make_text(0, 50), None),
        (3, make_text(30, 30), None),
        (4, make_text(31, 30), None),
    ]
    evaluated = evaluate_documents(
        compute_text_metrics(spark.createDataFrame([*rows, (5, None, None)], SCHEMA))
    ).collect()
    assert {row.doc_id for row in evaluated if row.base_failed} == {1, 4, 5}
    assert {row.doc_id for row in evaluated if row.kept} == {2, 3}


def test_rejects_spam_host_but_not_host_with_single_failure(spark):
    hosts = {
        row.host: row
        for row in evaluate_hosts(
            compute_text_metrics(make_host_documents(spark))
        ).collect()
    }
    assert [host for host, row in hosts.items() if not row.host_kept] == ["spam"]
    assert hosts["fair5"].host_failure_rate > 0
    assert (
        hosts["tiny"].host_failure_rate
        < 0.5
        < hosts["spam"].host_failure_rate
        < 56 / 60
    )


@pytest.mark.parametrize("broadcast_bytes", [0, frames.BROADCAST_BYTES])
def test_drop_low_quality_returns_passing_rows_unchanged(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    docs_df = with_clashing_columns(
        make_host_documents(spark), "kept", "host", "n_words"
    )
    actual = drop_low_quality(docs_df).collect()
    assert keeps_clashing_columns(actual)
    assert sorted(actual) == [
        row
        for row in docs_df.collect()
        if row.source != "spam" and row.text != "too short"
    ]


def test_drop_low_quality_handles_single_host_and_empty_input(spark):
    row = (1, random_text(random.Random(3), 60), "only")
    assert drop_low_quality(spark.createDataFrame([row, row], SCHEMA)).count() == 2
    assert drop_low_quality(spark.createDataFrame([], SCHEMA)).count() == 0
