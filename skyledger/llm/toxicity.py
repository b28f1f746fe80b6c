"""A toxicity classifier over character n-grams, scaled by naive Bayes log-count ratios.

Follows Wang and Manning (ACL 2012), with a logistic loss. Each n-gram stays within a single word and its
surrounding spaces. A feature's value is the square root of its length-normalised frequency, so an isolated
word in a long text has little effect.
Counting and fitting both run on Spark over all labelled texts; only the model is collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegerType, StructField, StructType

from skyledger.llm.arrays import GOLDEN, batch_slices, list_array, text_slices
from skyledger.llm.frames import (
    adaptive_join,
    nest_row,
    checkpoint_and_cleanup,
    text_or_empty,
    unnest_row,
)

NGRAM_LENGTHS = range(4, 9)
HASH_BITS = 23

# Sentinel key just outside the hash range, used to count the documents in each class.
_DOC_COUNT_KEY = 1 << HASH_BITS
# Critical value of the G-test at p = 0.001.
_G_TEST_THRESHOLD = 10.83
# In a large corpus, common n-grams are significant even if they barely differ between classes. Below this
# absolute log ratio they would contribute almost nothing, yet account for most vector entries.
_MIN_LOG_RATIO = 1.0
# Every training iteration aggregates a gradient from each task, so use a few large partitions.
_VECTORS_PER_TASK = 25_000
# Frequencies are per _RATE_CHARS characters. Adding _EXTRA_CHARS to each length avoids huge values for short texts.
_RATE_CHARS, _EXTRA_CHARS = 1000, 200
# Translation table that maps ASCII punctuation and control characters to spaces.
_SEPARATORS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model over the n-gram hashes in ``features``: log-odds are ``bias`` plus the weighted feature values."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that the whole text is toxic. Rows are scored independently; NULL counts as empty."""

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            feature_index = _build_feature_index(self.features)
            for batch in batches:
                log_odds = []
                for texts in text_slices(batch):
                    rows, columns, values = _feature_values(texts, feature_index)
                    log_odds.append(
                        self.bias
                        + np.bincount(rows, values * self.weights[columns], len(texts))
                    )
                yield pa.array(np.exp(-np.logaddexp(0, -np.concatenate(log_odds))))

        return F.arrow_udf(score_batches, "double")(
            F.coalesce(text, F.lit("")).cast("binary")
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_features: int = 16_384,
    smoothing: float = 1.0,
    penalty: float = 10.0,
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Other labels, including NULL, are ignored. Documents are deduplicated by text, keeping the lowest id, and
    conflicting labels resolve to 1. The minority class is upweighted by the square root of the class ratio.
    The model keeps the top ``max_features`` n-grams by G statistic. If no n-gram qualifies, for example with
    no labels or a single class, every text is scored as the smoothed fraction of toxic labels.
    """
    valid_labels = (
        labels.where(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
    )
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("content"))
    texts = texts.withColumn("text_hash", F.xxhash64("content"))
    grouped_by_text = adaptive_join(
        texts.drop("content"), valid_labels, ["doc_id"]
    ).groupBy("text_hash")
    examples = checkpoint_and_cleanup(
        grouped_by_text.agg(
            F.min("doc_id").alias("doc_id"), F.max("label").alias("label")
        )
    )
    labelled = adaptive_join(texts, examples, ["doc_id", "text_hash"]).select(
        "label", "content"
    )

    partial_counts = labelled.mapInArrow(
        _count_batches, "feature long, clean long, toxic long"
    )
    counts = checkpoint_and_cleanup(
        partial_counts.groupBy("feature").agg(
            *(F.sum(name).alias(name) for name in ("clean", "toxic"))
        )
    )
    _, n_clean, n_toxic = counts.where(F.col("feature") == _DOC_COUNT_KEY).first() or (
        None,
        0,
        0,
    )
    significant_features = counts.select(
        "feature",
        _log_ratio(n_clean, n_toxic, smoothing).alias("ratio"),
        _g_statistic(n_clean, n_toxic).alias("g"),
    ).where((F.col("g") >= _G_TEST_THRESHOLD) & (F.abs("ratio") >= _MIN_LOG_RATIO))
    top_features = (
        significant_features.orderBy(F.desc("g"), "feature")
        .limit(max_features)
        .collect()
    )
    if not top_features:
        return ToxicityModel(
            np.empty(0, np.int64),
            np.empty(0),
            math.log((n_toxic + 0.5) / (n_clean + 1)),
        )

    features, ratios, _ = map(np.array, zip(*top_features))
    schema = StructType(
        [StructField("label", IntegerType()), StructField("features", VectorUDT())]
    )
    vectors = checkpoint_and_cleanup(
        labelled.mapInArrow(partial(_vector_batches, features, ratios), schema)
    )
    vectors = vectors.coalesce(math.ceil((n_clean + n_toxic) / _VECTORS_PER_TASK))
    weighted = vectors.withColumn(
        "weight",
        F.when(F.col("label") == 1, math.sqrt(n_clean / n_toxic)).otherwise(1.0),
    )
    estimator = LogisticRegression(
        weightCol="weight", standardization=False, maxIter=40, tol=1e-4
    )
    model = estimator.setRegParam(
        penalty / (n_clean + math.sqrt(n_clean * n_toxic))
    ).fit(weighted)
    return ToxicityModel(
        features, model.coefficients.toArray() * ratios, model.intercept
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, else 0) to every row."""
    scored = nest_row(docs, model.score(F.col("text")).alias("score"))
    return unnest_row(
        scored, "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``."""
    return docs.where(model.score(F.col("text")) < threshold)


def is_held_out(doc_id: Column) -> Column:
    """Return whether the id is in the deterministic 20% holdout set used for evaluation. False for NULL."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def _log_ratio(n_clean: int, n_toxic: int, smoothing: float) -> Column:
    """Return the log ratio of an n-gram's rate in toxic versus clean documents. Smoothing gives unseen n-grams 0."""
    pseudo_rate = smoothing / max(n_clean + n_toxic, 1)
    return F.log(
        (F.col("toxic") / max(n_toxic, 1) + pseudo_rate)
        / (F.col("clean") / max(n_clean, 1) + pseudo_rate)
    )


def _g_statistic(n_clean: int, n_toxic: int) -> Column:
    """Return the G-test (likelihood-ratio) statistic for independence of n-gram presence and label."""

    def n_log_n(count: Column) -> Column:
        return count * F.log(F.greatest(count, F.lit(1)))

    def log_likelihood(clean: Column, toxic: Column) -> Column:
        return n_log_n(clean) + n_log_n(toxic) - n_log_n(clean + toxic)

    clean, toxic = F.col("clean"), F.col("toxic")
    split_log_likelihood = log_likelihood(clean, toxic) + log_likelihood(
        n_clean - clean, n_toxic - toxic
    )
    return 2 * (
        split_log_likelihood
        - log_likelihood(F.lit(n_clean).cast("long"), F.lit(n_toxic).cast("long"))
    )


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of every n-gram in the lowercased texts, and each text's padded length."""
    padded = [
        f" {text.translate(_SEPARATORS).decode(errors='replace').lower()} "
        for text in texts.to_pylist()
    ]
    lengths = np.array([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    is_word_char = code_points != ord(" ")
    hashes = code_points * np.uint64(GOLDEN)
    in_word = np.ones(len(code_points) - 1, bool)
    ngrams = []
    for length in range(2, max(NGRAM_LENGTHS) + 1):
        hashes = (hashes[:-1] + code_points[length - 1 :]) * np.uint64(GOLDEN)
        if length in NGRAM_LENGTHS:
            starts = np.flatnonzero(in_word)
            ngrams.append((starts, hashes[starts] >> (64 - HASH_BITS)))
        in_word = in_word[:-1] & is_word_char[length - 1 : -1]
    starts, features = map(np.concatenate, zip(*ngrams))
    return (
        np.repeat(np.arange(len(padded)), lengths)[starts],
        features.view(np.int64),
        lengths,
    )


def _count_pairs(
    rows: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row, key) pairs and their counts. Keys must fit in ``HASH_BITS`` bits."""
    packed, counts = np.unique(rows << HASH_BITS | keys, return_counts=True)
    return packed >> HASH_BITS, packed & (_DOC_COUNT_KEY - 1), counts


def _build_feature_index(features: np.ndarray) -> np.ndarray:
    """Build a lookup array that maps each hash to its index in ``features``, or to -1 if absent."""
    feature_index = np.full(_DOC_COUNT_KEY, -1, np.min_scalar_type(-1 - len(features)))
    feature_index[features] = np.arange(len(features))
    return feature_index


def _feature_values(
    texts: pa.Array, feature_index: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse feature matrix of the texts as row indices, column indices and values."""
    rows, hashes, lengths = _hash_ngrams(texts)
    matched = np.flatnonzero(feature_index[hashes] >= 0)
    rows, columns, counts = _count_pairs(rows[matched], feature_index[hashes[matched]])
    return rows, columns, np.sqrt(counts * _RATE_CHARS / (lengths[rows] + _EXTRA_CHARS))


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the per-class document frequency of each n-gram hash within a partition."""
    counts = np.zeros((_DOC_COUNT_KEY + 1) * 2, np.int32)
    for batch in batch_slices(batches, "content"):
        labels = batch["label"].to_numpy()
        rows, hashes, _ = _count_pairs(*_hash_ngrams(batch["content"])[:2])
        np.add.at(
            counts,
            np.concatenate([hashes * 2 + labels[rows], _DOC_COUNT_KEY * 2 + labels]),
            np.int32(1),
        )
    clean, toxic = counts[::2], counts[1::2]
    seen = np.flatnonzero(np.logical_or(clean, toxic))
    yield pa.record_batch(
        {
            "feature": seen,
            "clean": np.int64(clean[seen]),
            "toxic": np.int64(toxic[seen]),
        }
    )


def _vector_batches(
    features: np.ndarray, ratios: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of labels and Spark ML sparse vectors, with each feature scaled by its log-count ratio."""
    feature_index = _build_feature_index(features)
    vector_type = to_arrow_type(VectorUDT.sqlType())
    for batch in batch_slices(batches, "content"):
        rows, columns, values = _feature_values(batch["content"], feature_index)
        offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        sparse_tag = np.zeros(len(batch), np.int8)
        size = np.full(len(batch), len(features), np.int32)
        fields = [
            sparse_tag,
            size,
            list_array(np.int32(columns), offsets),
            list_array(values * ratios[columns], offsets),
        ]
        vectors = pa.StructArray.from_arrays(fields, vector_type.names).cast(
            vector_type
        )
        yield pa.record_batch({"label": batch["label"], "features": vectors})
