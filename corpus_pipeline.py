"""Corpus pipeline that filters, deduplicates, tokenises and buckets raw documents into a training batch plan.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the last
preserve the ``documents`` schema. Stages that run Python set a small default Arrow batch size to limit
executor memory overhead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.bpe import Vocabulary, count_tokens
from skyledger.llm.frames import set_default_arrow_batch_size, read_table
from skyledger.llm.jaccard import drop_near_duplicates
from skyledger.llm.packing import plan_batches
from skyledger.llm.quality import drop_low_quality
from skyledger.llm.queries import training_labels
from skyledger.llm.shingles import Similarity
from skyledger.llm.suffix_dedup import remove_repeated_text
from skyledger.llm.toxicity import drop_toxic, train_toxicity
from skyledger.workspace import new_workspace_path


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the ``labels`` table and drop toxic documents. Drops nothing if there are no labels."""
    set_default_arrow_batch_size(spark)
    return drop_toxic(docs, train_toxicity(docs, training_labels(spark, sf_dir)))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop NULL, empty, short and repetitive documents, and sources whose documents mostly fail the rules."""
    return drop_low_quality(docs, host="source")


def ngram_jaccard_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% Jaccard similarity on five-word shingles), keeping the lowest id per cluster."""
    set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs, Similarity(shingle_words=5, percent=80))


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated spans of at least 400 bytes or 50 words, drop emptied documents and recompute ``n_chars``."""
    set_default_arrow_batch_size(spark)
    deduplicated_df = remove_repeated_text(docs, min_bytes=400, min_words=50)
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Count tokens with the 50k vocabulary in ``$TOKENIZER_DIR`` and assign each sequence a batch and slot."""
    set_default_arrow_batch_size(spark)
    return plan_batches(
        count_tokens(docs, Vocabulary.load()).select("doc_id", "n_tokens")
    )


STAGES = [
    ("toxicity", toxicity),
    ("quality_rules", quality_rules),
    ("ngram_jaccard_join", ngram_jaccard_join),
    ("suffix_array_dedup", suffix_array_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's ``documents``. Each result is written under ``spark.checkpoint.dir``."""
    workspace_dir = new_workspace_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{workspace_dir}/{name}.parquet")
        docs = read_table(spark, workspace_dir, name)
    return docs
