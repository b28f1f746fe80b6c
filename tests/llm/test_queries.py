"""Test the queries on the sample tables."""

import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.llm import queries
from skyledger.llm.shingles import Similarity
from tests.llm.test_jaccard import components_by_brute_force
from tests.llm.test_quality import compute_expected_metrics
from tests.llm.test_repeats import bytes_by_brute_force, passages_by_brute_force


@pytest.fixture(scope="module")
def folder(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="module")
def docs(folder):
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    ]


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def collect_sorted(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def test_substring_dedup(spark, folder, docs):
    actual = collect_sorted(
        queries.substring_dedup(spark, folder),
        "doc_id",
        "n_words",
        "n_removed",
        "kept_sha256",
    )
    assert actual == sorted(
        (*row[:3], sha256(row[4].encode())) for row in passages_by_brute_force(docs, 50)
    )


def test_suffix_array_dedup(spark, folder, docs):
    columns = "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
    expected = sorted(
        (*row[:3], len(row[3]), sha256(row[4]))
        for row in bytes_by_brute_force(docs, 400)
    )
    assert (
        collect_sorted(queries.suffix_array_dedup(spark, folder), *columns) == expected
    )


def test_suffix_array_dedup_removes_passage_below_byte_threshold_only_in_strict_columns(
    spark, tmp_path
):
    # Synthetic texts: the passage has 60 words but only 239 bytes.
    passage = " ".join(f"w{n:02}" for n in range(60))
    texts = [f"a {passage} b", f"c {passage} d", "clean"]
    pq.write_table(
        pa.table({"doc_id": [1, 2, 3], "text": texts}), tmp_path / "documents.parquet"
    )
    original_hashes = [sha256(text.encode()) for text in texts]
    assert collect_sorted(queries.suffix_array_dedup(spark, str(tmp_path)), "*") == [
        (1, 243, 0, 0, original_hashes[0], 239, 1, sha256(b"a  b")),
        (2, 243, 0, 0, original_hashes[1], 239, 1, sha256(b"c  d")),
        (3, 5, 0, 0, original_hashes[2], 0, 0, original_hashes[2]),
    ]


def test_jaccard_components(spark, folder, docs):
    actual = collect_sorted(
        queries.jaccard_components(spark, folder),
        "doc_id",
        "n_shingles",
        "component_id",
    )
    assert actual == sorted(components_by_brute_force(docs, Similarity(3, 90)))


def test_bpe_round_trip(spark, folder, docs):
    actual = collect_sorted(
        queries.bpe_round_trip(spark, folder), "doc_id", "decoded_sha256"
    )
    assert actual == sorted((doc_id, sha256(text.encode())) for doc_id, text in docs)


def test_host_quality(spark, folder, docs):
    evaluated_df = queries.host_quality(spark, folder)
    actual = collect_sorted(
        evaluated_df,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert actual == sorted(
        (doc_id, *compute_expected_metrics(text)[:5]) for doc_id, text in docs
    )
    assert set(collect_sorted(evaluated_df, "base_failed", "kept")) == {
        (False, True),
        (True, False),
    }


def test_url_verdicts(spark, folder):
    actual = collect_sorted(
        queries.url_verdicts(spark, folder), "page_id", "rule", "verdict"
    )
    assert [row[0] for row in actual] == sorted(
        pq.read_table(f"{folder}/pages.parquet")["page_id"].to_pylist()
    )
    assert {row[1:] for row in actual} <= {*queries.URL_RULES.items(), (None, "allow")}
