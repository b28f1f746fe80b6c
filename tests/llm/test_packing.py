"""Test bucket boundaries against an exhaustive search and check batch plan invariants."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.bpe import TOKEN_ID
from skyledger.llm.packing import optimal_boundaries, build_padded_batches, plan_batches
from tests.llm.corpora import keeps_clashing_columns, with_clashing_columns

SCHEMA = "doc_id long, n_tokens long"
SETTINGS = {"max_length": 100, "n_buckets": 4, "token_budget": 350}


def count_padded_tokens(histogram, boundaries):
    return sum(
        count * min(bound for bound in boundaries if bound >= length)
        for length, count in histogram.items()
    )


def lengths():
    rng = random.Random(1)
    rows = [(n, int(rng.lognormvariate(3.5, 1))) for n in range(600)]
    return rows + [(700, 100), (701, 101), (702, 25_000), (None, 7)] + [(703, 40)] * 300


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 1000), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(n_buckets - 1, len(shorter_lengths)))
    boundaries = optimal_boundaries(histogram, n_buckets)
    assert len(boundaries) <= n_buckets
    assert count_padded_tokens(histogram, boundaries) == min(
        count_padded_tokens(histogram, [*candidate, max_length])
        for candidate in candidates
    )


def test_plan_assigns_each_token_once_and_fills_batches(spark):
    rows = [row for row in lengths() if row[1]]
    plan = plan_batches(spark.createDataFrame(rows, SCHEMA), **SETTINGS).collect()
    expected = (
        (doc_id, offset // 100, offset, min(100, n - offset))
        for doc_id, n in rows
        for offset in range(0, n, 100)
    )
    assert Counter(
        (row.doc_id, row.part, row.token_offset, row.length) for row in plan
    ) == Counter(expected)

    histogram = Counter(row.length for row in plan)
    assert sum(row.padded_length for row in plan) == count_padded_tokens(
        histogram, optimal_boundaries(histogram, 4)
    )
    batches = defaultdict(list)
    for row in plan:
        assert row.length <= row.padded_length
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    assert all(sorted(slots) == list(range(len(slots))) for slots in batches.values())
    assert all(len(slots) * width <= 350 for (_, width), slots in batches.items())
    partial_batch_widths = [
        width for (_, width), slots in batches.items() if len(slots) < 350 // width
    ]
    assert len(partial_batch_widths) == len(set(partial_batch_widths))


def test_padded_batches_preserve_all_tokens_in_order(spark):
    tokens_by_doc = {1: [1, 2, 3, 4, 5, 6], 2: [7], 3: [], 4: [8, 9, 10, 11]}
    rows = [
        (doc_id, len(tokens), np.array(tokens, TOKEN_ID).tobytes())
        for doc_id, tokens in tokens_by_doc.items()
    ]
    plan_df = plan_batches(
        spark.createDataFrame(rows, f"{SCHEMA}, token_ids binary"),
        4,
        n_buckets=2,
        token_budget=8,
    )
    actual = []
    for batch in (
        build_padded_batches(plan_df, pad_id=999).orderBy("batch_id").collect()
    ):
        matrix = (
            np.frombuffer(batch.token_ids, TOKEN_ID)
            .reshape(-1, batch.padded_length)
            .tolist()
        )
        actual.append(sorted(zip(batch.doc_ids, batch.lengths, matrix)))
    assert actual == [
        [(1, 2, [5, 6]), (2, 1, [7, 999])],
        [(1, 4, [1, 2, 3, 4]), (4, 4, [8, 9, 10, 11])],
    ]


def test_plan_is_independent_of_partitioning(spark):
    docs_df = spark.createDataFrame(lengths()[:600], SCHEMA)
    assert set(plan_batches(docs_df, **SETTINGS).collect()) == set(
        plan_batches(docs_df.repartition(5), **SETTINGS).collect()
    )


def test_rows_without_tokens_are_not_batched(spark):
    docs_df = with_clashing_columns(
        spark.createDataFrame([(1, 0), (2, None), (3, -4)], SCHEMA), "bucket", "rank"
    )
    plan = plan_batches(docs_df).collect()
    assert sorted(
        (row.doc_id, row.length, row.bucket, row.batch_id) for row in plan
    ) == [(doc_id, 0, None, None) for doc_id in (1, 2, 3)]
    assert keeps_clashing_columns(plan)
    assert plan_batches(spark.createDataFrame([], SCHEMA)).collect() == []
