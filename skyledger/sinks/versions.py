"""Atomic commits to a folder of Spark output.

Spark's overwrite mode deletes the old files before the new ones are in place, so a job that fails
mid-write loses data. Here each write goes to a new folder and only becomes visible once a commit
record references it::

    weather/_commits/0000000002.json        {"2024-11-01": [...], "2024-12-01": [...]}
    weather/load-1-5f0c.../part=2024-11-01/
    weather/edit-2-91ab.../part=2024-12-01/

A writer deletes its own folders and commit records several versions after they are superseded. This
bounds a stream's file count while giving active readers time to finish. Output from earlier runs is
never deleted; use ``superseded`` to list the obsolete folders.
"""

import logging
import uuid
from collections import deque
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrameWriter, SparkSession

from skyledger.sinks.files import list_folder, remove_own
from skyledger.sinks.records import RecordFolder

PARTITION_COLUMN = "part"
LOAD, EDIT = "load", "edit"

_LOG = logging.getLogger(__name__)


class Version(NamedTuple):
    """A snapshot that maps each partition to its folders as of one commit. Version 0 means no commits yet."""

    number: int
    parts: dict[str, list[str]]


class VersionedFolder:
    """A folder of Spark output whose partitions are replaced atomically. Supports one writer at a time."""

    kept_versions = 8

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._spark = spark
        self._commits = RecordFolder(spark, f"{self.root}/_commits")
        self._own_versions: deque[Version] = deque()
        self._own_folders: set[str] = set()

    def latest(self) -> Version:
        """Return the latest committed version."""
        commit = max(self._commits.names(), default=None)
        return (
            Version(int(commit), self._commits.read(commit))
            if commit
            else Version(0, {})
        )

    def paths(
        self, version: Version, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the folder paths of a version, optionally limited to the given partitions."""
        selected = version.parts if partitions is None else partitions
        return [
            f"{self.root}/{folder}"
            for partition in sorted(selected)
            for folder in version.parts.get(partition, [])
        ]

    def publish(
        self,
        base: Version,
        writer: DataFrameWriter,
        replacing: Collection[str] = (),
        append: bool = False,
        kind: str = LOAD,
    ) -> Version:
        """Write to a new folder prefixed with ``kind`` and commit it on top of ``base``.

        Rows are partitioned by the ``part`` column, whose values must not need escaping in a path. Written
        partitions are overwritten unless ``append`` is set. Partitions in ``replacing`` are dropped even if no
        rows are written to them. Raises ``FileExistsError`` if another writer has committed since ``base``.
        """
        version_number = base.number + 1
        output_folder = f"{kind}-{version_number}-{uuid.uuid4().hex}"
        self._own_folders.add(output_folder)
        writer.partitionBy(PARTITION_COLUMN).save(f"{self.root}/{output_folder}")
        partitions = {
            partition: folders
            for partition, folders in base.parts.items()
            if partition not in replacing
        }
        written_folders = self._part_folders(output_folder)
        for folder in written_folders:
            partition = folder.partition("=")[2]
            partitions[partition] = (
                [*partitions.get(partition, []), folder] if append else [folder]
            )
        if any(int(commit) >= version_number for commit in self._commits.names()):
            raise FileExistsError(
                f"another writer has changed {self.root} since version {base.number}"
            )
        self._commits.add(f"{version_number:010d}", partitions)
        _LOG.info(
            "committed version %d of %s with %d new part(s)",
            version_number,
            self.root,
            len(written_folders),
        )
        self._own_folders.update(written_folders)
        self._own_versions.append(version := Version(version_number, partitions))
        self._retire()
        return version

    def superseded(self) -> list[str]:
        """List the folders of replaced partitions and failed writes, excluding any write in progress."""
        version = self.latest()
        output_folders = [
            name
            for name in list_folder(self._spark, self.root)
            if name.startswith((f"{LOAD}-", f"{EDIT}-"))
        ]
        finished_folders = [
            name for name in output_folders if int(name.split("-")[1]) <= version.number
        ]
        written_paths = {
            f"{self.root}/{folder}"
            for name in finished_folders
            for folder in self._part_folders(name)
        }
        return sorted(written_paths - set(self.paths(version)))

    def _retire(self) -> None:
        while len(self._own_versions) > self.kept_versions:
            remove_own(
                self._spark,
                self._commits.path(f"{self._own_versions.popleft().number:010d}"),
            )
        referenced = {
            folder
            for version in self._own_versions
            for folders in version.parts.values()
            for folder in folders
        }
        for folder in (
            self._own_folders
            - referenced
            - {folder.partition("/")[0] for folder in referenced}
        ):
            remove_own(self._spark, f"{self.root}/{folder}")
            self._own_folders.remove(folder)

    def _part_folders(self, output_folder: str) -> list[str]:
        names = list_folder(self._spark, f"{self.root}/{output_folder}")
        return [
            f"{output_folder}/{name}"
            for name in names
            if name.startswith(f"{PARTITION_COLUMN}=")
        ]
