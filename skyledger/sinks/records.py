"""Small JSON records, such as commits and progress markers, on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from skyledger.sinks.files import list_folder, literal, resolve_hadoop_path, move


class RecordFolder:
    """A directory of named, immutable records, each written atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._spark = spark

    def path(self, name: str) -> str:
        """Return the file path of a record."""
        return f"{self.folder}/{name}.json"

    def names(self) -> list[str]:
        """Return all record names in sorted order."""
        files = list_folder(self._spark, self.folder)
        return [name.removesuffix(".json") for name in files if name.endswith(".json")]

    def read(self, name: str) -> dict:
        """Read and parse a record."""
        file_system, path = resolve_hadoop_path(self._spark, self.path(name))
        stream = file_system.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def frame(self, names: Iterable[str], schema: str) -> DataFrame:
        """Read the named records into a DataFrame."""
        return self._spark.read.json(
            [literal(self.path(name)) for name in names], schema
        )

    def add(self, name: str, content: dict) -> None:
        """Write a new record. Raises ``FileExistsError`` if the name already exists."""
        temp_path = f"{self.folder}/_draft-{uuid.uuid4().hex}"
        file_system, path = resolve_hadoop_path(self._spark, temp_path)
        stream = file_system.create(path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        move(self._spark, temp_path, self.path(name))
