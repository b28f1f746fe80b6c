"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from skyledger.llm.jaccard import (
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)
from skyledger.llm.shingles import BANDS, Similarity
from tests.llm.corpora import (
    edge_case_rows,
    documents,
    replace_random_words,
    keeps_clashing_columns,
    random_text,
    with_clashing_columns,
    words,
)


def shingles(text, length):
    sequence = tuple(word.encode().lower() for word in words(text))
    return {
        sequence[start : start + length]
        for start in range(max(len(sequence) - length + 1, bool(sequence)))
    }


def linked_texts(texts, similarity):
    shingle_sets = {
        text: shingles(text, similarity.shingle_words) for text in texts if words(text)
    }
    return [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= similarity.percent * len(shingle_sets[a] | shingle_sets[b])
    ]


def components_by_brute_force(rows, similarity):
    components = {text: {text} for _, text in rows}
    for a, b in linked_texts(components, similarity):
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    for doc_id, text in rows:
        ids = [
            other_id
            for other_id, other_text in rows
            if other_text in components[text] and other_id is not None
        ]
        yield doc_id, len(shingles(text, similarity.shingle_words)), (
            min(ids, default=None) if words(text) else doc_id
        )


def borderline_rows(seed):
    """Repeatedly edit and extend texts of varying size so pairs straddle the threshold and band boundaries."""
    rng = random.Random(seed)
    texts = ["A b", "a B", "a b c", "É", "é"]
    for size in (8, 12, 30, 62, 125, 250):
        text = random_text(rng, size)
        for _ in range(14):
            extended = f"{text} {random_text(rng, 1 + size // rng.randint(5, 14))}"
            texts.append(
                text := (
                    extended
                    if rng.random() < 0.5
                    else replace_random_words(
                        rng, text, 1 + size // rng.randint(30, 90)
                    )
                )
            )
    return list(zip(rng.sample(range(30_000, 40_000), len(texts)), texts))


@pytest.mark.parametrize(
    ("similarity", "block"), [(Similarity(3, 90), 1 << 18), (Similarity(5, 80), 1200)]
)
def test_components_match_brute_force(spark, similarity, block):
    rows = edge_case_rows(random.Random(1)) + borderline_rows(2)
    actual = (
        group_near_duplicates(documents(spark, rows), similarity, block)
        .drop("text")
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        components_by_brute_force(rows, similarity)
    )


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    rows = borderline_rows(3)
    similarity = Similarity(3, 70)
    ids = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    pairs_df, membership_df = find_similar_pairs(
        documents(spark, [*rows, (99_999, rows[9][1])]), similarity, block_shingles=900
    )
    expected = sorted(
        tuple(sorted((ids[a], ids[b]))) for a, b in linked_texts(ids, similarity)
    )
    assert len(expected) > 50
    assert sorted(map(tuple, pairs_df.collect())) == expected
    assert dict(membership_df.collect())[99_999] == rows[9][0]


@pytest.mark.parametrize(
    "similarity",
    [Similarity(3, 90), Similarity(5, 80), Similarity(1, 30), Similarity(2, 100)],
)
def test_similar_pairs_share_more_signatures_than_spare_count(similarity):
    texts = sorted({text for seed in range(4) for _, text in borderline_rows(seed)})
    keys, offsets = similarity.signatures_of(*similarity.sets_of(pa.array(texts)))
    signatures = {
        text: set(keys[start:stop].tolist())
        for text, (start, stop) in zip(texts, pairwise(offsets))
    }
    for a, b in linked_texts(texts, similarity):
        shared_by_band = Counter(key % BANDS for key in signatures[a] & signatures[b])
        assert any(
            n_shared > similarity.spare_signatures(band)
            for band, n_shared in shared_by_band.items()
        )


def test_similarity_threshold_is_inclusive(spark):
    ten_words, nine_words, eight_words = (
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in (("a", 10), ("a", 9), ("b", 8))
    )
    rows = [(1, ten_words), (2, nine_words), (3, eight_words), (4, f"{eight_words} b8")]
    result_df = group_near_duplicates(documents(spark, rows), Similarity(1, 90))
    assert dict(result_df.select("doc_id", "component_id").collect()) == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
    }


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    rng = random.Random(4)
    base = random_text(rng, 300)
    other = random_text(rng, 300)
    null_id_text = random_text(rng, 60)
    rows = [
        (5, base),
        (3, replace_random_words(rng, base, 2)),
        (None, base),
        (7, other),
        (7, other),
        (8, None),
        (9, None),
    ]
    deduplicated = drop_near_duplicates(
        with_clashing_columns(documents(spark, [*rows, (None, null_id_text)]))
    ).collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter([3, 7, 8, 9, None])
    assert keeps_clashing_columns(deduplicated)


def test_empty_input_returns_no_components(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0
