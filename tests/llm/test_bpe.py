"""Tests for byte-pair encoding: parity with tiktoken and encode/decode round trips."""

import random

import numpy as np
import pytest
import tiktoken
from pyspark.errors import PythonException

from skyledger.llm.bpe import (
    SPLIT_PATTERN,
    TOKEN_ID,
    Vocabulary,
    count_tokens,
    decode,
    encode,
)
from tests.llm.corpora import (
    edge_case_rows,
    documents,
    keeps_clashing_columns,
    with_clashing_columns,
)

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def assert_matches_tiktoken(spark, rows, vocabulary):
    reference = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    actual = decode(encode(documents(spark, rows), vocabulary), vocabulary).collect()
    assert len(actual) == len(rows)
    token_counts = count_tokens(documents(spark, rows), vocabulary).collect()
    assert [row.n_tokens for row in token_counts] == [row.n_tokens for row in actual]
    for row in actual:
        expected_ids = reference.encode_ordinary(row.text or "")
        assert (np.frombuffer(row.token_ids, TOKEN_ID).tolist(), row.n_tokens) == (
            expected_ids,
            len(expected_ids),
        )
        assert row.decoded == (row.text or "").encode()


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_texts_match_tiktoken(spark, name):
    rng = random.Random(1)
    fragments = [*" \n\t\r\x0b\x1c\x85\xa0\u2028\u3000\x00.!-é7٣漢😀\u0301"]
    fragments += ["  ", "'s", "'ll", "'", "a", "The", "<|endoftext|>"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)
    ]
    assert_matches_tiktoken(
        spark,
        edge_case_rows(rng) + list(enumerate(random_texts)),
        Vocabulary.load(name),
    )


def test_counts_tokens_across_slices_and_for_text_exceeding_slice_size(
    spark, vocabulary
):
    texts = [
        "rain and more rain. " * 150_000,
        None,
        "b" * 4096,
        "b" * 4097,
        *["dry spell\n" * 90_000] * 3,
    ]
    reference = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    counts_df = count_tokens(
        documents(spark, list(enumerate(texts))).coalesce(1), vocabulary
    )
    counts = dict(counts_df.select("doc_id", "n_tokens").collect())
    assert counts == {
        doc_id: len(reference.encode_ordinary(text or ""))
        for doc_id, text in enumerate(texts)
    }


def test_very_long_words_match_tiktoken(spark, vocabulary):
    rng = random.Random(2)
    texts = [
        "a" * 20_000,
        " " + "a" * 5000,
        "x " + "=" * 3001,
        " " * 4000,
        "0" * 2999,
        "-" * 257,
        "ÃÂ" * 700,
    ]
    texts += [
        "".join(rng.choices(alphabet, k=8000))
        for alphabet in ("ab", "etaoinshr", "0123456789", "漢字かな")
    ]
    assert_matches_tiktoken(spark, list(enumerate(texts)), vocabulary)


def test_prefers_rank_over_position_and_whole_word_match_over_merges(spark):
    ranks = SINGLE_BYTES | {b"bc": 256, b"ab": 257, b"aa": 258, b"xyz": 259}
    actual = encode(
        documents(spark, [(1, "abc"), (2, "aaa"), (3, "xyz"), (4, "xyzx")]),
        Vocabulary(ranks),
    ).collect()
    token_ids = {
        row.doc_id: np.frombuffer(row.token_ids, TOKEN_ID).tolist() for row in actual
    }
    assert token_ids == {1: [97, 256], 2: [258, 97], 3: [259], 4: [120, 121, 122, 120]}


def test_null_ids_decode_to_empty_bytes_and_unknown_ids_raise(spark):
    def decode_ids(token_ids):
        return (
            decode(
                spark.createDataFrame([(token_ids,)], "token_ids binary"),
                Vocabulary(SINGLE_BYTES),
            )
            .first()
            .decoded
        )

    assert decode_ids(None) == b""
    with pytest.raises(PythonException, match="not in the vocabulary"):
        decode_ids(np.array([65, 256], TOKEN_ID).tobytes())


def test_handles_empty_input_and_column_name_collisions(spark, vocabulary):
    assert decode(encode(documents(spark, []), vocabulary), vocabulary).collect() == []
    actual = encode(
        with_clashing_columns(documents(spark, [(1, None)]), "n_tokens"), vocabulary
    ).collect()
    assert keeps_clashing_columns(actual)
    assert actual[0].n_tokens == 0
