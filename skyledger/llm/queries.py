"""Queries that run each operator on its full input table in a data directory. Large outputs are returned as digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.bpe import Vocabulary, count_tokens, decode, encode
from skyledger.llm.frames import read_table
from skyledger.llm.jaccard import group_near_duplicates
from skyledger.llm.packing import plan_batches
from skyledger.llm.quality import evaluate_documents, compute_text_metrics
from skyledger.llm.shingles import Similarity
from skyledger.llm.substrings import remove_repeated_passages
from skyledger.llm.suffix_dedup import remove_repeated_bytes
from skyledger.llm.toxicity import is_held_out, score_toxicity, train_toxicity
from skyledger.llm.urls import ALLOW, BLOCK, is_junk_page, classify_urls

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word passages that appear in an earlier document."""
    deduped = remove_repeated_passages(_read_texts(spark, data_dir), min_words=50)
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all 400-byte substrings that occur more than once.

    The ``strict_`` columns give the result of also removing repeated 50-word passages, regardless of byte length.
    """
    deduped = remove_repeated_bytes(
        _read_texts(spark, data_dir), min_bytes=400, min_words=50
    )

    def build_summary_columns(prefix: str) -> list[Column]:
        n_spans = (
            F.size(f"{prefix}removed_spans").cast("long").alias(f"{prefix}n_spans")
        )
        return [
            F.col(f"{prefix}n_removed"),
            n_spans,
            F.sha2(f"{prefix}kept_bytes", 256).alias(f"{prefix}kept_sha256"),
        ]

    return deduped.select(
        "doc_id",
        "n_bytes",
        *build_summary_columns(""),
        *build_summary_columns("strict_"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at 90% Jaccard similarity of their three-word shingles."""
    return group_near_duplicates(
        _read_texts(spark, data_dir), Similarity(shingle_words=3, percent=90)
    ).drop("text")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with the 50k vocabulary in ``$TOKENIZER_DIR``, and hash both results."""
    vocabulary = Vocabulary.load()
    tokens = decode(encode(_read_texts(spark, data_dir), vocabulary), vocabulary)
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return tokens.select("doc_id", "n_tokens", *digests)


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    evaluated = evaluate_documents(
        compute_text_metrics(docs).drop("text"), host="source"
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "host_failure_rate"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by ``URL_RULES``, falling back to the junk rate of its path template."""
    pages = read_table(spark, data_dir, "pages")
    labelled = pages.select("url", is_junk_page(F.col("html")).alias("bad"))
    return classify_urls(pages.select("page_id", "url"), URL_RULES, labelled)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = _read_texts(spark, data_dir)
    scored = score_toxicity(
        docs, train_toxicity(docs, training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"
    )


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into sequences of up to 4,096 tokens (50k vocabulary) and assign each to a batch."""
    return plan_batches(
        count_tokens(_read_texts(spark, data_dir), Vocabulary.load()).select(
            "doc_id", "n_tokens"
        )
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels that are not held out."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out(F.col("doc_id")))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
