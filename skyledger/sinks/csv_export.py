"""CSV exports with a header in every file, missing values as empty fields and a fixed row order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.missing import nan_to_null
from skyledger.sinks.files import literal
from skyledger.sinks.stable import StableFolder
from skyledger.sinks.table import KeyedTable, create_empty_df
from skyledger.sinks.versions import PARTITION_COLUMN

DEFAULT_NAME = "weather.csv"


class CsvExport:
    """An optionally partitioned CSV export at a fixed path. Read in file name order, each partition is sorted by ``order_by``.

    Files may be split wherever a ``split_by`` column changes; ``split_by`` defaults to ``order_by``.
    An empty ``split_by`` writes one file per partition, which is only suitable for small exports.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        order_by: Sequence[str],
        split_by: Sequence[str] | None = None,
        part_prefix: str = f"{PARTITION_COLUMN}=",
    ):
        self.folder = StableFolder(spark, path, part_prefix)
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._order = order_by
        self._split_by = order_by if split_by is None else split_by

    def write(
        self,
        df: DataFrame,
        partition: Column | None = None,
        keep_other_parts: bool = False,
    ) -> None:
        """Overwrite the export, or only the partitions present in ``df`` if ``keep_other_parts`` is set."""
        with_partition = df.withColumn(
            PARTITION_COLUMN,
            F.lit("") if partition is None else partition.cast("string"),
        )
        # Range partitioning keeps files ordered and evenly sized, even when a partition or location is skewed.
        sorted_df = (
            nan_to_null(
                with_partition.selectExpr(PARTITION_COLUMN, *self._schema.names)
            )
            .repartitionByRange(PARTITION_COLUMN, *self._split_by)
            .sortWithinPartitions(PARTITION_COLUMN, *self._order)
        )
        writer = (
            sorted_df.drop(PARTITION_COLUMN).write
            if partition is None
            else sorted_df.write.partitionBy(PARTITION_COLUMN)
        )
        self.folder.write(
            writer.format("csv").option("header", True),
            replacing=() if keep_other_parts else None,
        )

    def paths(self) -> list[str]:
        """Return the directories that contain the exported files."""
        return [self.folder.path(partition) for partition in self.folder.files()]

    def read(self) -> DataFrame:
        """Read the exported rows with their ``part`` column. Fails if a file does not match the schema."""
        paths = list(map(literal, self.paths()))
        if not paths:
            return create_empty_df(self._spark, self._schema).withColumn(
                PARTITION_COLUMN, F.expr("string(NULL)")
            )
        df = self._spark.read.csv(
            paths, self._schema, header=True, enforceSchema=False, mode="FAILFAST"
        )
        return df.withColumn(
            PARTITION_COLUMN,
            F.regexp_extract(
                "_metadata.file_path", f"/{self.folder.prefix}([^/]+)/[^/]+$", 1
            ),
        )


class NamedExports:
    """Multiple CSV exports whose names come from the data, written in one pass.

    A path-safe name, like ``july.csv``, is used as the subdirectory name. Other names are never used
    directly as paths: the directory is labelled with a sanitized name and a hash, and a small lookup
    table maps labels back to names.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, order_by: Sequence[str]
    ):
        self.files = CsvExport(spark, path, schema, order_by, part_prefix="")
        names_path = f"{self.files.folder.work_folder}/names"
        self._names = KeyedTable(
            spark, names_path, "label string, target string", ["label"], F.lit("all")
        )

    def write(self, df: DataFrame) -> None:
        """Write each row to the export named in its ``target`` column, overwriting existing exports with those names."""
        is_path_safe = F.col("target").rlike(r"\A[A-Za-z0-9][A-Za-z0-9._-]{0,99}\z")
        slug_sql = "left(regexp_replace(target, '[^A-Za-z0-9]+', '-'), 60)"
        label = F.when(is_path_safe, F.col("target")).otherwise(
            F.expr(f"{slug_sql} || '~' || sha2(target, 224)")
        )
        labelled = df.withColumn("label", label)
        self._names.insert_new(labelled.select("label", "target").distinct())
        self.files.write(labelled, F.col("label"), keep_other_parts=True)

    def read(self) -> DataFrame:
        """Read all exports, with each row's export name in the ``target`` column."""
        return (
            self.files.read()
            .withColumnRenamed(PARTITION_COLUMN, "label")
            .join(self._names.read(), "label")
            .drop("label")
        )
