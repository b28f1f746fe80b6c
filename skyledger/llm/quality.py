"""Document-level and host-level quality filters, implemented with built-in Spark functions only.

A host is scored by the fraction of its documents that fail a rule. Each rate is shrunk towards the mean of all
hosts using a fitted beta prior, so a small host is not rejected because of a few bad pages.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import (
    WORD_PATTERN,
    adaptive_join,
    nest_row,
    let,
    text_or_empty,
    unnest_row,
    split_words,
)
from skyledger.workspace import pinned

SYMBOL_PATTERN = "[#*$%&|<>]"
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

_WINDOW_WORDS = 3
# Minimum and maximum prior strength, as a pseudo-count of documents.
_PRIOR_STRENGTH = (2.0, 10_000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two reject a document outright; any failure counts against its host."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_dup_line_percent: int = 30
    mean_word_length: tuple[int, int] = (3, 10)
    max_host_failure_rate: float = 0.5

    def fails_base(self) -> Column:
        """Return whether a document's metrics show it is too short or too repetitive."""
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )

    def fails_any(self) -> Column:
        """Return whether a document's metrics fail any rule."""
        n_words, (min_mean_length, max_mean_length) = (
            F.col("n_words"),
            self.mean_word_length,
        )
        return (
            self.fails_base()
            | (100 * F.col("n_symbols") > self.max_symbols_per_100_words * n_words)
            | (
                100 * F.col("n_dup_lines")
                > self.max_dup_line_percent * F.col("n_lines")
            )
            | ~F.col("word_chars").between(
                min_mean_length * n_words, max_mean_length * n_words
            )
        )


DEFAULT_RULES = QualityRules()


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Add the metric columns used by the quality rules. All are 0 for NULL or empty text.

    ``n_words`` counts words delimited by ASCII whitespace and ``word_chars`` counts their code points.
    ``n_symbols`` counts ``#*$%&|<>``. ``n_lines`` counts non-blank lines and ``n_dup_lines`` counts those that
    duplicate an earlier line. ``n_repeat_words`` counts words covered by a trigram that repeats in the text.
    """
    return unnest_row(_with_metrics(docs), *METRIC_COLUMNS)


def evaluate_hosts(
    metrics: DataFrame, host: str = "source", rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per non-NULL ``host`` with ``n_docs``, ``n_failed``, ``host_failure_rate`` and ``host_kept``."""
    host_stats = pinned(
        metrics.filter(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("host"))
        .agg(
            F.count("*").alias("n_docs"),
            F.count_if(rules.fails_any()).alias("n_failed"),
        )
    )
    prior_mean, prior_strength = _fit_beta_prior(host_stats)
    rate = (F.col("n_failed") + prior_mean * prior_strength) / (
        F.col("n_docs") + prior_strength
    )
    return host_stats.withColumns(
        {"host_failure_rate": rate, "host_kept": rate <= rules.max_host_failure_rate}
    )


def evaluate_documents(
    metrics: DataFrame, host: str = "source", rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``host_failure_rate`` to the output of ``compute_text_metrics``.

    A document is kept if it passes the base rules and its host is kept. If the host is NULL, only the base rules
    apply. Duplicate rows are counted separately. Rows are checkpointed, so drop ``text`` first if it is not needed.
    """
    rows = pinned(nest_row(metrics, *METRIC_COLUMNS)).withColumn(
        "host", F.col("row").getField(host)
    )
    host_results = evaluate_hosts(rows, "host", rules).select(
        "host", "host_failure_rate", "host_kept"
    )
    is_kept = ~rules.fails_base() & F.coalesce("host_kept", F.lit(True))
    joined = adaptive_join(rows, host_results, ["host"], "left")
    return unnest_row(
        joined,
        rules.fails_base().alias("base_failed"),
        is_kept.alias("kept"),
        "host_failure_rate",
    )


def drop_low_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Drop rows rejected by ``evaluate_documents``, preserving the schema. Text is checkpointed only as a digest."""
    # Wrapping the join key in a struct makes the join null-safe on host.
    join_key = F.struct(
        F.unhex(F.sha2(text_or_empty(), 256)).alias("text"), F.col(host).alias("host")
    ).alias("key")
    metrics = compute_text_metrics(
        docs.select(join_key, F.col(host).alias("host"), "text")
    ).drop("text")
    rejected_keys = pinned(
        evaluate_documents(metrics, "host", rules)
        .filter("NOT kept")
        .select("key")
        .distinct()
    )
    return unnest_row(
        adaptive_join(nest_row(docs, join_key), rejected_keys, ["key"], "left_anti")
    )


def _fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean and strength (in documents) by the method of moments, net of sampling noise."""
    rate = F.col("n_failed") / F.col("n_docs")
    mean, variance, noise = host_stats.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n_docs"))
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH
    if not variance or noise == 1:
        return mean or 0.0, max_strength
    correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
    return mean, max(min_strength, 1 / max(correlation, 1 / (max_strength + 1)) - 1)


def _with_metrics(docs: DataFrame) -> DataFrame:
    text = text_or_empty()

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            F.size(lines) - F.size(F.array_distinct(lines)),
            _count_repeated_words(words),
            F.size(lines),
        )
        return F.struct(
            *(
                count.cast("long").alias(name)
                for name, count in zip(METRIC_COLUMNS, counts)
            )
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return nest_row(
        docs,
        F.inline(F.zip_with(F.array(split_words(text)), F.array(lines), build_metrics)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the distinct word positions covered by repeated n-grams, sorting to make duplicates adjacent."""

    def build_ngram(start: Column) -> Column:
        ngram = F.concat_ws(
            " ", *(F.get(words, start + offset) for offset in range(_WINDOW_WORDS))
        )
        return F.struct(ngram.alias("words"), start.alias("start"))

    def find_repeated_positions(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = F.get(ngrams, index - 1)
            next_ngram = F.get(ngrams, index + 1)
            return (ngram["words"] == prev_ngram["words"]) | (
                ngram["words"] == next_ngram["words"]
            )

        starts = F.filter(ngrams, is_duplicate)["start"]
        return F.flatten(
            F.transform(
                starts, lambda start: F.sequence(start, start + _WINDOW_WORDS - 1)
            )
        )

    ngrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS), build_ngram)
    )
    return F.when(
        F.size(words) > _WINDOW_WORDS,
        F.size(F.array_distinct(let(ngrams, find_repeated_positions))),
    ).otherwise(0)
