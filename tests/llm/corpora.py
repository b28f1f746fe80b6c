"""Small synthetic test corpora generated from random syllables."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "sa", "té", "vü", "zo", "Pe", "do", "gi")
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "id",
    "row",
    "content",
    "anchor",
    "start",
    "route",
    "count",
    "cut",
    "node",
    "label",
    "a.b",
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = random_text(rng, 1)
    return " ".join(tokens)


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in (*INTERNAL_COLUMN_NAMES, *extra_columns)}
    )


def keeps_clashing_columns(rows: list) -> bool:
    return bool(rows) and all(
        row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES
    )


def edge_case_rows(rng: random.Random) -> list[tuple[int | None, str | None]]:
    """Generate exact and near duplicates, shared passages, repetitive text, and NULL, empty, long and repeated rows."""
    base = random_text(rng, 400)
    passage = random_text(rng, 90)
    repeated_text = random_text(rng, 120)
    texts = [
        base,
        base,
        base.replace(" ", "\n\t "),
        None,
        "",
        " \n",
        "one",
        random_text(rng, 49),
    ]
    texts += [f"{random_text(rng, 30_000)} {base}"]
    texts += [replace_random_words(rng, base, rng.randint(1, 12)) for _ in range(25)]
    texts += [
        f"{random_text(rng, rng.randint(0, 60))} {passage} {random_text(rng, rng.randint(0, 60))}"
        for _ in range(30)
    ]
    texts += [
        f"{repeated_text} and {repeated_text}",
        "la " * 300,
        "la " * 70 + "end",
        "é" * 900,
        "x\u00a0y\x1cz\x00 " * 60,
    ]
    texts += [random_text(rng, rng.randint(50, 300)) for _ in range(15)]
    rows = list(zip(rng.sample(range(-50, 10_000), len(texts)), texts))
    duplicate_row = (20_000, random_text(rng, 100))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (20_000, random_text(rng, 80)),
        (None, passage),
        (None, random_text(rng, 70)),
        (None, None),
    ]
