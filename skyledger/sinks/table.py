"""Parquet tables with one row per key."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.times import utc_date
from skyledger.operators.revisions import RUN_ORDER, latest_per_key, deduplicate_by_key
from skyledger.schema import DAY_KEY, HOUR_KEY, WEATHER_SCHEMA
from skyledger.sinks.files import literal
from skyledger.sinks.versions import (
    EDIT,
    LOAD,
    PARTITION_COLUMN,
    Version,
    VersionedFolder,
)
from skyledger.workspace import pinned

ConflictResolver = Callable[[DataFrame], DataFrame]

_NULL_PARTITION = "none"


class KeyViolation(ValueError):
    """Raised when a batch contains a NULL or duplicate key."""


def validate_keys(batch_df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``KeyViolation`` unless every key is non-null and unique."""
    violation_condition = " OR ".join(
        ["count > 1", *(f"{key} IS NULL" for key in keys)]
    )
    if (
        violation := batch_df.groupBy(*keys)
        .count()
        .filter(violation_condition)
        .drop("count")
        .first()
    ):
        raise KeyViolation(
            f"the batch has a NULL or repeated key: {violation.asDict()}"
        )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can prune joins and unions with it."""
    null_columns = ", ".join(
        f"cast(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.sql(f"SELECT {null_columns} WHERE false")


class KeyedTable:
    """A partitioned Parquet table with atomic, idempotent writes.

    ``partition_expr`` must evaluate to a date or a number, and to the same value for all rows of a key.
    Upserts are merge-on-read: the batch is written as a new folder in each affected partition, and reads
    select the row with the highest ``precedence`` values per key, with ties going to the latest write.
    A partition is compacted once it exceeds ``max_pieces`` folders. The first write creates the table.
    """

    max_pieces = 32
    # A merge uses hash partitioning as long as each task would write at most this many files.
    max_task_files = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition_expr: Column,
        precedence: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self._partition = partition_expr
        self._part = F.coalesce(partition_expr.cast("string"), F.lit(_NULL_PARTITION))
        self._precedence = precedence

    def exists(self) -> bool:
        """Return whether the table has any commit, even of an empty batch."""
        return self.folder.latest().number > 0

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of all or the given partitions. It stays valid for the next few commits."""
        return self._read(self.folder.latest(), partitions)

    def read_near(self, lookup_df: DataFrame) -> DataFrame:
        """Read a superset of the stored rows that match ``lookup_df`` on their shared key columns.

        Other partitions are pruned, and files outside the lookup's ID range are skipped using their statistics.
        """
        id_columns = [
            name
            for name, dtype in lookup_df.dtypes
            if name in self.keys and dtype == "bigint"
        ]
        range_exprs = (
            F.expr(f"array(coalesce(min({name}), 0), coalesce(max({name}), 0))")
            for name in id_columns
        )
        partitions, *bounds = lookup_df.agg(
            F.collect_set(self._part), *range_exprs
        ).first()
        stored_df = self._read(self.folder.latest(), partitions)
        for name, (low, high) in zip(id_columns, bounds):
            stored_df = stored_df.filter(F.col(name).between(low, high))
        return stored_df

    def create_if_absent(self, df: DataFrame | None = None) -> None:
        """Create the table if it does not exist, optionally seeded with rows that have unique keys."""
        base = self.folder.latest()
        if base.number == 0:
            self.folder.publish(
                base, self._writer(self._read(base) if df is None else df)
            )

    def upsert(self, batch_df: DataFrame) -> DataFrame:
        """Insert new keys, overwrite existing rows in full (NULLs included), and return the materialized batch.

        Raises ``KeyViolation`` without writing anything if the batch has a NULL or duplicate key.
        """
        materialized_df = pinned(self._conform(batch_df))
        validate_keys(materialized_df, self.keys)
        self.put(materialized_df)
        return materialized_df

    def put(self, df: DataFrame) -> None:
        """Upsert without key validation, for rows known to have unique keys, such as aggregation output."""
        self._append(self.folder.latest(), df, kind=EDIT)

    def merge(self, batch_df: DataFrame, resolver: ConflictResolver) -> None:
        """Merge a batch, using ``resolver`` to reduce stored and new rows to one per key with all columns kept.

        The rows include ``part`` and are already repartitioned for the write. If ``resolver`` groups them by
        ``grouping``, it shares one shuffle and one sort with the write. Keys with many versions in the batch
        are first deduplicated with ``resolver`` to reduce shuffle size and avoid skew.
        """
        base = self.folder.latest()
        df = self._conform(batch_df)
        partitions, hot_key_filter = self._parts_and_crowds(df)
        if hot_key_filter is not None:
            df = df.filter(~hot_key_filter).unionByName(
                resolver(df.filter(hot_key_filter))
            )
        # Dates and numbers sort faster than strings, and produce the same folder names unless they are NULL.
        partition_expr = (
            self._part if _NULL_PARTITION in partitions else self._partition
        )
        df = df.unionByName(self._read(base, partitions)).withColumn(
            PARTITION_COLUMN, partition_expr
        )
        # Range partitioning keeps each table partition in few tasks, but sampling costs an extra scan.
        repartition = (
            df.repartition
            if len(partitions) <= self.max_task_files
            else df.repartitionByRange
        )
        merged_df = resolver(repartition(PARTITION_COLUMN, self.keys[0])).to(
            StructType([*self.schema, df.schema[PARTITION_COLUMN]])
        )
        self.folder.publish(
            base,
            merged_df.sortWithinPartitions(PARTITION_COLUMN, *self.keys).write.format(
                "parquet"
            ),
        )

    def grouping(self, df: DataFrame) -> list[str]:
        """Return the key columns, preceded by ``part`` if present. This gives the same groups, in write order."""
        return (
            [PARTITION_COLUMN, *self.keys]
            if PARTITION_COLUMN in df.columns
            else self.keys
        )

    def insert_new(self, batch_df: DataFrame) -> None:
        """Insert one row for each key that is not already in the table."""
        base = self.folder.latest()
        new_df = deduplicate_by_key(batch_df, self.keys)
        if base.parts:
            new_df = new_df.join(
                self.read_near(batch_df).select(*self.keys), self.keys, "left_anti"
            )
        self._append(base, new_df)

    def append_versions(self, batch_df: DataFrame, resolver: ConflictResolver) -> None:
        """Append a resolved batch. Cheaper than ``merge``, but old versions remain, so readers must resolve too."""
        self._append(self.folder.latest(), resolver(self._conform(batch_df)), resolver)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``, which must have unique keys."""
        base = self.folder.latest()
        self.folder.publish(base, self._writer(df), replacing=base.parts)

    def _read(
        self, version: Version, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a version. Only partitions upserted since their last compaction need a shuffle to deduplicate."""
        selected = (
            set(version.parts)
            if partitions is None
            else version.parts.keys() & set(partitions)
        )
        upserted = {
            partition
            for partition in selected
            if any(folder.startswith(EDIT) for folder in version.parts[partition][1:])
        }
        unmodified_df = self._scan(version, selected - upserted)
        if not upserted:
            return unmodified_df
        commit_number = F.expr(
            "bigint(split_part(substring_index(_metadata.file_path, '/', -3), '-', 2))"
        )
        upserted_df = self._scan(version, upserted).withColumn("written", commit_number)
        return unmodified_df.union(
            latest_per_key(upserted_df, self.keys, [*self._precedence, "written"]).drop(
                "written"
            )
        )

    def _scan(self, version: Version, partitions: Collection[str]) -> DataFrame:
        paths = list(map(literal, self.folder.paths(version, partitions)))
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, self.schema)
        )

    def _parts_and_crowds(self, batch_df: DataFrame) -> tuple[set[str], Column | None]:
        """Return the affected partitions and a filter for the rows worth deduplicating early, or None.

        Early deduplication shuffles a key twice, so only rows beyond two per key count as surplus. It also
        rescans the batch, which is only worthwhile if the surplus exceeds one task's share of the rows.
        """
        num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        bucket = F.pmod(F.xxhash64(self.keys[0]), num_buckets)
        n_keys = F.approx_count_distinct(F.xxhash64(*self.keys)).alias("n_keys")
        bucket_stats = (
            batch_df.groupBy(self._partition, bucket.alias("bucket"))
            .agg(self._part.alias(PARTITION_COLUMN), F.count("*").alias("n"), n_keys)
            .groupBy("bucket")
            .agg(
                F.collect_list(PARTITION_COLUMN).alias("parts"),
                F.expr("sum(n) AS n"),
                F.expr("sum(n - 2 * n_keys) AS surplus"),
            )
            .collect()
        )
        hot_buckets = {
            row.bucket: row.surplus for row in bucket_stats if row.surplus > 0
        }
        should_deduplicate = (
            sum(hot_buckets.values()) > sum(row.n for row in bucket_stats) / num_buckets
        )
        return {partition for row in bucket_stats for partition in row.parts}, (
            bucket.isin(*hot_buckets) if should_deduplicate else None
        )

    def _append(
        self,
        base: Version,
        df: DataFrame,
        resolver: ConflictResolver = lambda df: df,
        kind: str = LOAD,
    ) -> None:
        """Append rows, then compact any partition that exceeds ``max_pieces`` folders."""
        new_version = self.folder.publish(
            base, self._writer(df), append=True, kind=kind
        )
        if fragmented := [
            partition
            for partition, folders in new_version.parts.items()
            if len(folders) > self.max_pieces
        ]:
            self.folder.publish(
                new_version, self._writer(resolver(self._read(new_version, fragmented)))
            )

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self.schema.names).to(self.schema)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Rebalancing splits a large partition across tasks and coalesces a small one into a single file.
        rebalanced_df = (
            self._conform(df)
            .withColumn(PARTITION_COLUMN, self._part)
            .hint("rebalance", PARTITION_COLUMN)
        )
        return rebalanced_df.sortWithinPartitions(
            PARTITION_COLUMN, *self.keys
        ).write.format("parquet")


class WeatherDays(KeyedTable):
    """The daily weather table, partitioned by month.

    Each row also stores the ``fetched_at`` and ``response_id`` of its run, so a late-arriving run never
    overwrites a newer one, regardless of which job loads it. Any run takes precedence over the seed rows.
    Upserted rows without run columns use the current timestamp as ``fetched_at``.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{WEATHER_SCHEMA}, fetched_at timestamp, response_id bigint"
        super().__init__(
            spark, path, schema, DAY_KEY, F.trunc("date", "month"), RUN_ORDER
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        return super().read(partitions).drop(*RUN_ORDER)

    def read_with_runs(self) -> DataFrame:
        """Read the daily rows, including the columns that identify their source run."""
        return super().read()

    def create_if_absent(self, df: DataFrame | None = None) -> None:
        super().create_if_absent(
            None if df is None else _with_run_columns(df, F.lit(None))
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        return super()._conform(_with_run_columns(df, F.current_timestamp()))


def _with_run_columns(daily_df: DataFrame, fetched_at: Column) -> DataFrame:
    run_columns = {
        "fetched_at": fetched_at.cast("timestamp"),
        "response_id": F.lit(None).cast("bigint"),
    }
    return daily_df.withColumns(
        {
            name: value
            for name, value in run_columns.items()
            if name not in daily_df.columns
        }
    )


def id_range_partition(column: str) -> Column:
    """Map IDs to at most 1024 range partitions for tables without dates, as nearby IDs tend to change together."""
    return F.expr(f"shiftright({column}, 16) & 1023")


def day_table(spark: SparkSession, path: str, schema: str | None = None) -> KeyedTable:
    """Return a table keyed by location and date and partitioned by month. Defaults to the weather table."""
    return (
        KeyedTable(spark, path, schema, DAY_KEY, F.trunc("date", "month"))
        if schema
        else WeatherDays(spark, path)
    )


def hour_table(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str] = HOUR_KEY
) -> KeyedTable:
    """Return a table partitioned by the week of its epoch ``time`` column, since a poll spans about a week."""
    return KeyedTable(spark, path, schema, keys, F.trunc(utc_date("time"), "week"))
