"""Output at a fixed path, where any tool that reads all data files sees exactly the current rows.

Writes are staged next to the output directory and swapped in only once complete, so a failed job leaves
the previous output readable. Replaced files are deleted if the current run wrote them. Those from
earlier runs are archived outside the output directory, in ``_<name>.skyledger/replaced-*``.
"""

import re
import uuid
from collections.abc import Collection
from contextlib import ExitStack

from pyspark.sql import DataFrameWriter, SparkSession

from skyledger.sinks.files import list_folder, resolve_hadoop_path, move, remove_own
from skyledger.sinks.versions import PARTITION_COLUMN

_MANAGED_FILE_PATTERN = re.compile(r"skyledger-[0-9]{6,}-[0-9a-f]{32}\.\w+")
_WRITTEN_IN_THIS_RUN: set[str] = set()


class StableFolder:
    """A directory of data files, optionally in ``<prefix><partition>`` subdirectories. Not safe for concurrent writers."""

    def __init__(
        self, spark: SparkSession, root: str, prefix: str = f"{PARTITION_COLUMN}="
    ):
        self.root = root.rstrip("/")
        file_system, path = resolve_hadoop_path(spark, self.root)
        parent, _, name = file_system.makeQualified(path).toString().rpartition("/")
        self.work_folder = f"{parent}/_{name}.skyledger"
        self.prefix = prefix
        self._spark = spark

    def files(self) -> dict[str, list[str]]:
        """List data files by partition, relative to the root. Unpartitioned output uses the key ``""``.

        Raises ``FileExistsError`` if any file visible to readers was not written by this library.
        """
        files_by_partition = self._by_part(self.root, self.prefix)
        names = (
            name
            for partition_files in files_by_partition.values()
            for name in partition_files
        )
        if unmanaged := [
            name
            for name in names
            if not _MANAGED_FILE_PATTERN.fullmatch(name.rpartition("/")[2])
        ]:
            raise FileExistsError(
                f"{self.root} holds {unmanaged[0]}, which is not Skyledger's; choose another folder"
            )
        return files_by_partition

    def write(
        self, writer: DataFrameWriter, replacing: Collection[str] | None = None
    ) -> None:
        """Overwrite the existing output using ``writer``, which is either partitioned by ``part`` or unpartitioned.

        If ``replacing`` is given, only those partitions and the ones written are replaced; all others are left untouched.
        """
        existing = self.files()
        write_id = uuid.uuid4().hex
        staging_dir = f"{self.work_folder}/staged-{write_id}"
        with ExitStack() as cleanup, ExitStack() as rollback:
            cleanup.callback(remove_own, self._spark, staging_dir)
            writer.save(staging_dir)
            staged = self._by_part(staging_dir, f"{PARTITION_COLUMN}=")
            replaced_partitions = (
                existing
                if replacing is None
                else existing.keys() & {*staged, *replacing}
            )
            replaced_files = [
                name
                for partition in replaced_partitions
                for name in existing[partition]
            ]
            paths_to_delete = _WRITTEN_IN_THIS_RUN.intersection(
                f"{self.root}/{name}" for name in replaced_files
            )
            archive_moves = {
                f"{self.root}/{name}": f"{self.work_folder}/replaced-{write_id}/{name}"
                for name in replaced_files
            }
            publish_moves = {
                f"{staging_dir}/{name}": f"{self.path(partition)}/skyledger-{index:06d}-{write_id}.{name.rpartition('.')[2]}"
                for partition, names in staged.items()
                for index, name in enumerate(names)
            }
            for source, target in (publish_moves | archive_moves).items():
                if source not in paths_to_delete:
                    move(self._spark, source, target)
                    rollback.callback(move, self._spark, target, source)
            rollback.pop_all()
        _WRITTEN_IN_THIS_RUN.update(publish_moves.values())
        for path in paths_to_delete:
            remove_own(self._spark, path)
            _WRITTEN_IN_THIS_RUN.remove(path)

    def path(self, partition: str) -> str:
        """Return the directory of a partition."""
        return f"{self.root}/{self.prefix}{partition}" if partition else self.root

    def _by_part(self, folder: str, prefix: str) -> dict[str, list[str]]:
        files_by_partition = {}
        for entry in self._visible(folder):
            file_system, path = resolve_hadoop_path(self._spark, f"{folder}/{entry}")
            if not file_system.isDirectory(path):
                files_by_partition.setdefault("", []).append(entry)
            elif names := self._visible(f"{folder}/{entry}"):
                files_by_partition.setdefault(entry.removeprefix(prefix), []).extend(
                    f"{entry}/{name}" for name in names
                )
        return files_by_partition

    def _visible(self, folder: str) -> list[str]:
        return [
            name
            for name in list_folder(self._spark, folder)
            if not name.startswith(("_", "."))
        ]
