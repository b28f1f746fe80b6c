"""Test the corpus pipeline on a synthetic corpus with a targeted case for each stage."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpora import replace_random_words, random_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, folder, texts, labels):
    rows = [
        (doc_id, text, None, (None, "a", "b")[n % 3], len(text or ""))
        for n, (doc_id, text) in enumerate(texts)
    ]
    spark.createDataFrame(rows, SCHEMA).coalesce(2).write.parquet(
        str(folder / "documents.parquet")
    )
    spark.createDataFrame(labels, "doc_id long, toxic int").coalesce(1).write.parquet(
        str(folder / "labels.parquet")
    )
    return str(folder)


def test_each_stage_removes_only_its_target_cases(spark, tmp_path):
    rng = random.Random(1)
    clean = {n: random_text(rng, 200) for n in range(120)}
    # Nonsense words are placeholders for insults.
    toxic = {n: f"{random_text(rng, 90)} blarghwit snorfhead" for n in range(200, 230)}
    passage, (prefix_a, prefix_b) = random_text(rng, 100), (
        random_text(rng, 150),
        random_text(rng, 150),
    )
    stage_cases = {
        300: "too short",
        301: None,
        302: "la " * 80,
        400: clean[1],
        401: replace_random_words(rng, clean[2], 1),
    }
    stage_cases |= {
        500: f"{prefix_a}!{passage}",
        501: f"{prefix_b}?{passage}",
        None: random_text(rng, 80),
    }
    texts = [*(clean | toxic | stage_cases).items(), (3, clean[3])]
    folder = write_corpus(
        spark, tmp_path, texts, [(n, int(n in toxic)) for n in clean | toxic]
    )

    docs_df = source_df = spark.read.parquet(f"{folder}/documents.parquet")
    input_ids, removed_by_stage = set(dict(texts)), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.schema == source_df.schema
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        output_ids = {row.doc_id for row in docs_df.collect()}
        removed_by_stage[name], input_ids = input_ids - output_ids, output_ids
    assert list(removed_by_stage.values()) == [
        set(toxic),
        {300, 301, 302},
        {400, 401},
        set(),
        set(),
    ]

    deduplicated = spark.read.parquet(f"{folder}/suffix_array_dedup").collect()
    assert {row.doc_id: row.text for row in deduplicated} == clean | {
        500: f"{prefix_a}!",
        501: f"{prefix_b}?",
        None: stage_cases[None],
    }
    assert all(row.n_chars == len(row.text) for row in deduplicated)
    assert (
        docs_df.count()
        == docs_df.select("batch_id", "slot").dropna().distinct().count()
        == len(deduplicated)
    )


def test_removes_repeated_fifty_word_passage_below_byte_threshold(spark, tmp_path):
    rng = random.Random(2)
    passage = random_text(rng, 50)
    short_passage = random_text(rng, 49)
    assert len(passage.encode()) < 400
    texts = {
        1: f"a {passage} b",
        2: f"c {passage} d",
        3: f"e {short_passage} f",
        4: f"g {short_passage} h",
    }
    folder = write_corpus(
        spark, tmp_path, [*texts.items(), (5, passage.replace(" ", "\n"))], []
    )
    deduplicated_df = corpus_pipeline.suffix_array_dedup(
        spark, spark.read.parquet(f"{folder}/documents.parquet"), folder
    )
    assert {row.doc_id: row.text for row in deduplicated_df.collect()} == texts | {
        1: "a  b",
        2: "c  d",
    }


@pytest.mark.parametrize("texts", [[], [(1, None), (None, "")]])
def test_empty_or_fully_filtered_corpus_returns_no_batches(spark, tmp_path, texts):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts, [])).collect()
        == []
    )
