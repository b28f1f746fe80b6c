"""DataFrame and column helpers shared by the text operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup_join
from skyledger.workspace import pinned

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_ID = 2**63 - 1
ROW_KEY = ("id", "text_hash")
BROADCAST_BYTES = 16 << 20
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def set_default_arrow_batch_size(
    spark: SparkSession, batch_bytes: int = 2_000_000
) -> None:
    """Set the session's approximate Arrow batch size in bytes, unless it is already configured.

    A task holds several copies of its batch outside the JVM heap, and Spark's default suits short rows rather
    than documents. A row larger than the limit is still sent intact, so results are unaffected.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, str(batch_bytes))


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame and delete its upstream shuffle files, which are no longer needed for recovery."""
    checkpointed_df = pinned(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return checkpointed_df


def adaptive_join(
    df: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table with few rows per key.

    Broadcast the table if its size as JSON is at most ``BROADCAST_BYTES``; otherwise split hot keys to handle skew.
    """
    if (
        table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    ) <= BROADCAST_BYTES:
        return df.join(F.broadcast(table), list(join_keys), how)
    return lookup_join(df, table, join_keys, how)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` references it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def text_or_empty(name: str = "text") -> Column:
    """Return the named string column with NULL replaced by an empty string."""
    return F.coalesce(F.col(name), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def nulls_last_id() -> Column:
    """Return ``doc_id`` as ``id``, replacing NULL with ``MAX_ID`` so that it sorts last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID)).alias("id")


def row_key() -> list[Column]:
    """Return a composite key of id and text hash to distinguish documents with duplicate or NULL ids."""
    return [nulls_last_id(), F.xxhash64(text_or_empty()).alias("text_hash")]


def nest_row(df: DataFrame, *temp_cols: Column | str) -> DataFrame:
    """Nest the input columns in a ``row`` struct so that ``temp_cols`` can be added without name collisions."""
    return df.select(F.struct("*").alias("row"), *temp_cols)


def unnest_row(df: DataFrame, *result_cols: Column | str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, which replace any columns with the same names."""
    result_names = {name.lower() for name in df.select(*result_cols).columns}
    passthrough_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_names
    ]
    return df.select(
        *(F.col("row").getField(name).alias(name) for name in passthrough_names),
        *result_cols,
    )
