"""Tests for MinHash fingerprints, using exact Jaccard similarity as the reference."""

import random
from statistics import mean

import pytest
from pyspark.sql import functions as F

from skyledger.llm.fingerprints import MinHash, fingerprint_documents
from tests.llm.corpora import (
    edge_case_rows,
    documents,
    keeps_clashing_columns,
    random_text,
    with_clashing_columns,
    words,
)


def estimate_similarities(spark, pairs, minhash):
    df = spark.createDataFrame(pairs, "a string, b string")
    return [
        row[0]
        for row in df.select(
            minhash.likeness(*map(minhash.fingerprint, (df.a, df.b)))
        ).collect()
    ]


def jaccard(a, b):
    shingles_a, shingles_b = (
        set(zip(*(words(text.lower())[offset:] for offset in range(5))))
        for text in (a, b)
    )
    return len(shingles_a & shingles_b) / len(shingles_a | shingles_b)


@pytest.mark.parametrize(
    "minhash", [MinHash(), MinHash(bins=256, bits=1), MinHash(bins=64, bits=16)]
)
@pytest.mark.parametrize("n_words", [12, 1000])
def test_estimates_are_unbiased_for_sparse_and_dense_bins(spark, minhash, n_words):
    rng = random.Random(n_words)
    prefixes = [random_text(rng, n_words) for _ in range(150)]
    pairs = [
        tuple(
            f"{prefix} {random_text(rng, rng.randint(1, n_words // 2))}" for _ in "ab"
        )
        for prefix in prefixes
    ]
    errors = [
        estimate - jaccard(*pair)
        for estimate, pair in zip(estimate_similarities(spark, pairs, minhash), pairs)
    ]
    assert abs(mean(errors)) < 0.02
    assert max(map(abs, errors)) < 0.25


def test_distinct_short_texts_have_low_similarity(spark):
    assert 0 <= min(
        similarities := estimate_similarities(
            spark, [(f"a{n}", f"b{n}") for n in range(200)], MinHash()
        )
    )
    assert max(similarities) < 0.15


def test_equal_word_sequences_have_similarity_one(spark):
    assert estimate_similarities(
        spark, [(None, ""), ("", " \n"), ("One  two", "one\ttwo")], MinHash()
    ) == [1, 1, 1]
    null_similarity = MinHash().likeness(
        F.lit(None).cast("binary"), MinHash().fingerprint(F.lit("a"))
    )
    assert spark.range(1).select(null_similarity).first()[0] is None


def test_every_row_has_fixed_size_fingerprint(spark):
    rows = edge_case_rows(random.Random(1))
    actual = fingerprint_documents(
        with_clashing_columns(documents(spark, rows), "fingerprint")
    ).collect()
    assert [len(row.fingerprint) for row in actual] == [64] * len(rows)
    assert keeps_clashing_columns(actual)
    assert fingerprint_documents(documents(spark, [])).collect() == []
