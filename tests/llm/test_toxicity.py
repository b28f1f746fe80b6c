"""Test the toxicity classifier on held-out documents."""

import random

import pytest

from skyledger.llm.frames import read_table
from skyledger.llm.queries import toxicity_scores
from skyledger.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.corpora import (
    edge_case_rows,
    documents,
    keeps_clashing_columns,
    random_text,
    with_clashing_columns,
)

# Nonsense words used as placeholders for insults.
INSULTS = ("blarghwit", "snorfhead", "quuxface")


def make_text(rng, toxic):
    return " ".join(
        [
            random_text(rng, rng.randint(20, 150)),
            *rng.sample(INSULTS, 2 * toxic),
            random_text(rng, 10),
        ]
    )


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    labels = [(n, int(n % 6 == 0)) for n in range(300)]
    docs_df = documents(
        spark,
        [(n, make_text(rng, toxic)) for n, toxic in labels]
        + [(300, None), (None, "a")],
    )
    edge_case_labels = [
        (300, 0),
        (None, 1),
        (1, None),
        (2, 7),
        (0, 0),
        (6, 1),
        (999, 1),
    ]
    return train_toxicity(
        with_clashing_columns(docs_df, "toxic"),
        make_labels(spark, labels + edge_case_labels),
    )


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(2)
    rows = [(n, make_text(rng, n % 2)) for n in range(100)]
    rows += [
        (101, random_text(rng, 30_000) + "\nBLARGHWIT, Snorfhead" * 300),
        (102, f"{random_text(rng, 30_000)} quuxface"),
    ]
    assert all(
        row.predicted == row.doc_id % 2
        for row in score_toxicity(documents(spark, rows), model).collect()
    )
    assert sorted(
        row.doc_id for row in drop_toxic(documents(spark, rows), model).collect()
    ) == [*range(0, 100, 2), 102]


def test_scores_every_row_using_only_its_text(spark, model):
    rows = edge_case_rows(random.Random(3))
    scored = score_toxicity(
        with_clashing_columns(documents(spark, rows), "score"), model
    ).collect()
    assert len(scored) == len(rows)
    assert all(0 <= row.score < 0.5 for row in scored)
    assert len({(row.text or "", row.score) for row in scored}) == len(
        {text or "" for _, text in rows}
    )
    assert keeps_clashing_columns(scored)
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(1, 0), (2, 0)], 0), ([(1, 1), (2, 1)], 1)]
)
def test_falls_back_to_class_prior_with_fewer_than_two_classes(
    spark, labels, predicted
):
    docs_df = documents(spark, [(1, "some text"), (2, "")])
    scored = score_toxicity(
        docs_df, train_toxicity(docs_df, make_labels(spark, labels))
    ).collect()
    assert [row.predicted for row in scored] == [predicted] * 2


def test_held_out_accuracy_on_the_sample_documents(spark, samples):
    folder = str(samples / "sf0.1")
    held_out_df = (
        toxicity_scores(spark, folder)
        .filter("held_out")
        .join(read_table(spark, folder, "labels"), "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").avg("predicted").collect()
    )
    # About 5% of the sample documents labelled toxic show no sign of toxicity.
    assert positive_rate_by_label[1] > 0.9
    assert positive_rate_by_label[0] < 0.01
