"""Allow or block URLs by explicit rules and learned path templates, using only built-in Spark functions.

Each host's paths form a tree. Numbers and identifiers become wildcards, as do branches that are rare or
whose label distribution resembles their siblings'. A template is blocked if almost all of its labelled URLs
are bad, after smoothing its bad-URL rate towards the host's rate and the host's towards the global rate.
"""

import string
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import WORD_PATTERN, nest_row, let, text_or_empty, unnest_row
from skyledger.operators.joins import lookup_join
from skyledger.workspace import pinned

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_IDENTIFIER_PATTERN = (
    r"\b(?=[-a-f]{0,32}[0-9])(?=[-0-9]{0,32}[a-f])[0-9a-f][-0-9a-f]{15,}"
)
_NUMBER_PATTERN = r"[0-9]+"
_COUNT_COLUMNS = ("labelled", "bad")


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds for merging branches and blocking templates.

    At any depth, a branch keeps its literal segment if it has at least ``min_support`` labels and its bad-URL
    rate differs from that of its labelled siblings, if any, by more than ``min_z`` standard errors.
    ``smoothing`` is the weight of the prior, as a pseudo-count of labels.
    """

    min_support: int = 5
    min_z: float = 3.0
    smoothing: float = 4.0
    min_purity: float = 0.8


DEFAULT_SETTINGS = TreeSettings()


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    labelled_urls: DataFrame,
    settings: TreeSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` based on each row's ``url``.

    ``rules`` maps a host and path prefix, such as ``example.org/es/``, to ``allow`` or ``block``. A rule matches
    its host and all subdomains. The longest match takes precedence, with ties resolved to ``block``. If no rule
    matches, the URL's template determines the verdict. Templates are learned from ``labelled_urls``, which has
    ``url`` and a boolean ``bad``; each row counts as one label and NULL labels are ignored. With no labels,
    all templates are allowed.

    The host follows the first ``://``, with A-Z lowercased. The path runs from the end of the host to ``?`` or ``#``.
    Both are empty for a NULL URL or one without ``://``.
    """
    if any(
        "/" not in rule or verdict not in (ALLOW, BLOCK)
        for rule, verdict in rules.items()
    ):
        raise ValueError("a rule maps 'host/path' to 'allow' or 'block'")
    urls = nest_row(pages, *_host_and_path()).withColumn("shape", _path_pattern())
    labels = labelled_urls.select(*_host_and_path(), "bad").select(
        "host", _path_pattern().alias("shape"), "bad"
    )
    patterns = (
        labels.unionByName(urls.select("host", "shape"), allowMissingColumns=True)
        .groupBy("host", "shape")
        .agg(F.count("bad").alias("labelled"), F.count_if("bad").alias("bad"))
    )
    scored = lookup_join(
        urls,
        _with_purity(_with_templates(patterns, settings), settings),
        ["host", "shape"],
    )

    template_verdict = F.when(F.col("purity") >= settings.min_purity, BLOCK).otherwise(
        ALLOW
    )
    verdict = F.coalesce("fitting.verdict", template_verdict).alias("verdict")
    scored = scored.withColumn("fitting", _longest_matching_rule(rules))
    return unnest_row(
        scored, "host", "path", "fitting.rule", verdict, "template", "purity"
    )


def is_junk_page(
    html: Column, min_words: int = 20, max_symbols_per_100_words: int = 10
) -> Column:
    """Flag pages with too few visible words or a high symbol-to-word ratio, as a weak label for unlabelled crawls."""
    markup_pattern = r"(?is)<(?:script\b.*?(?:</script>|\z)|style\b.*?(?:</style>|\z)|!--.*?(?:-->|\z)|[^<>]*>)"
    text = F.regexp_replace(html, markup_pattern, " ")

    def is_junk(visible_text: Column) -> Column:
        n_symbols = F.regexp_count(visible_text, F.lit("[#*$%|]"))
        return let(
            F.regexp_count(visible_text, F.lit(WORD_PATTERN)),
            lambda n_words: (n_words < min_words)
            | (100.0 * n_symbols > float(max_symbols_per_100_words) * n_words),
        )

    return let(text, is_junk)


def _host_and_path() -> list[Column]:
    host, path = (
        F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return [
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
    ]


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    def match_rule(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        host_matches = F.concat(F.lit("."), "host").endswith(f".{host.lower()}")
        rule_struct = F.struct(
            F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict")
        )
        return F.when(
            host_matches & F.col("path").startswith(slash + path), rule_struct
        )

    by_precedence = sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != BLOCK, rule)
    )
    return F.coalesce(
        *map(match_rule, by_precedence),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )


def _path_pattern() -> Column:
    """Split the lowercased ``path`` into segments, with identifiers and numbers replaced by wildcards."""
    normalised = F.regexp_replace(
        F.regexp_replace(F.lower("path"), _IDENTIFIER_PATTERN, "<id>"),
        _NUMBER_PATTERN,
        "<n>",
    )
    return F.array_remove(F.split(normalised, "/"), "")


def _sum_counts(df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS)
    )


def _with_templates(patterns: DataFrame, settings: TreeSettings) -> DataFrame:
    """Build each path pattern's ``template`` top-down, so that merging branches also merges their subtrees."""
    initial = patterns.withColumns(
        {
            "leaf": _hash_path("host", "shape"),
            "template": F.lit(""),
            "rest": F.col("shape"),
        }
    )
    iterations = [pinned(initial)]
    while not (pending := iterations[-1].filter("size(rest) > 0")).isEmpty():
        iterations.append(pinned(_advance_to_next_fork(pending, settings)))
    completed = reduce(DataFrame.unionByName, iterations).filter("size(rest) = 0")
    return completed.drop("leaf", "rest").replace("", "/", "template")


def _advance_to_next_fork(patterns: DataFrame, settings: TreeSettings) -> DataFrame:
    """Move segments from ``rest`` to ``template``, up to and including the first where a pattern branches off.

    A subtree's label counts are unchanged until that fork, so all its levels are tested at once. Each path
    therefore needs one iteration per fork rather than one per segment.
    """
    level_keys = ["node", "depth"]
    branch_keys = ["node", "depth", "segment"]
    segments = patterns.withColumn("node", _hash_path("host", "template"))
    segments = segments.select(
        "leaf", "node", *_COUNT_COLUMNS, F.posexplode("rest").alias("depth", "segment")
    )
    branch_counts = _sum_counts(segments.filter("labelled > 0"), branch_keys, "")
    branch_stats = lookup_join(
        branch_counts, _sum_counts(branch_counts, level_keys, "family_"), level_keys
    )
    literal_branches = pinned(
        branch_stats.filter(
            _differs_from_siblings(settings) & (F.col("segment") != "*")
        )
    )
    fork_flags = literal_branches.groupBy(*level_keys).agg(
        F.bool_or(F.col("labelled") < F.col("family_labelled")).alias("forks")
    )
    segments = lookup_join(
        segments,
        literal_branches.select(*branch_keys, F.col("segment").alias("name")),
        branch_keys,
        "left",
    )
    segments = lookup_join(segments, fork_flags, level_keys, "left")

    # An unlabelled pattern can diverge even when all labelled URLs follow the same literal branch.
    diverges = F.col("forks") | (F.col("forks").isNotNull() & F.col("name").isNull())
    names = F.sort_array(
        F.collect_list(F.struct("depth", F.coalesce("name", F.lit("*")).alias("name")))
    )["name"]
    n_consumed = F.coalesce(F.min(F.when(diverges, F.col("depth"))), F.max("depth")) + 1
    joined = patterns.join(
        segments.groupBy("leaf").agg(names.alias("names"), n_consumed.alias("taken")),
        "leaf",
    )
    template = F.concat_ws("/", "template", F.slice("names", 1, F.col("taken")))
    remaining = F.slice("rest", F.col("taken") + 1, F.size("rest"))
    return joined.withColumns({"template": template, "rest": remaining}).select(
        *patterns.columns
    )


def _hash_path(*columns: str) -> Column:
    """Hash a path to a fixed-size key, to avoid shuffling the full path with each of its segments."""
    return F.unhex(F.sha2(F.concat_ws("/", *columns), 256))


def _differs_from_siblings(settings: TreeSettings) -> Column:
    """Compare a branch with its siblings using a two-proportion z-test, in squared and cross-multiplied form."""
    n, bad, total_n, total_bad = (
        F.col(prefix + name).cast("double")
        for prefix in ("", "family_")
        for name in _COUNT_COLUMNS
    )
    scaled_squared_diff = (bad * total_n - total_bad * n) ** 2 * total_n
    scaled_variance = n * (total_n - n) * total_bad * (total_n - total_bad)
    return (n >= settings.min_support) & (
        (n == total_n) | (scaled_squared_diff > settings.min_z**2 * scaled_variance)
    )


def _with_purity(patterns: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return each host and path pattern with its template and ``purity``, the template's smoothed bad-URL rate."""

    def smoothed_rate(prefix: str, prior: Column) -> Column:
        return (F.col(f"{prefix}bad") + settings.smoothing * prior) / (
            F.col(f"{prefix}labelled") + settings.smoothing
        )

    n_labelled, n_bad = _sum_counts(patterns, [], "").first()
    global_rate = F.lit((n_bad or 0) / ((n_labelled or 0) + settings.smoothing))
    templates = lookup_join(
        _sum_counts(patterns, ["host", "template"], ""),
        _sum_counts(patterns, ["host"], "host_"),
        ["host"],
    )
    purities = templates.select(
        "host",
        "template",
        smoothed_rate("", smoothed_rate("host_", global_rate)).alias("purity"),
    )
    return lookup_join(
        patterns.select("host", "shape", "template"), purities, ["host", "template"]
    )
