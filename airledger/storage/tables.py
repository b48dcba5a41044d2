"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode empties a folder before it knows that the write will succeed. Here every
write goes to a new folder, which becomes visible only once a commit file references it. Nothing is
deleted, so in-flight reads of older versions are unaffected. Each path supports one writer at a
time.

Appended folders are compacted incrementally, so n appends leave about 3 log4(n) active folders.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airledger.storage.files import FileSystemClient, escape_glob_path

# Compact the most recent folders into one when this many hold the same number of appends.
FOLDERS_PER_MERGE = 4

_REVISION = "_revision"


@dataclass(frozen=True)
class Version:
    """A committed snapshot: its data folders and the writer's metadata labels."""

    number: int
    folders: list[str]
    labels: dict[str, Any]


class VersionLog:
    """The commit log for the dataset stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._files = FileSystemClient(spark, path)
        self._commits = f"{path}/_commits"

    @staticmethod
    def new_folder() -> str:
        """Return a unique, partition-style folder name, so Spark can read several in one scan."""
        return f"load=v{uuid.uuid4().hex}"

    def latest(self) -> Version | None:
        name = self._files.last_name(self._commits, "*.json")
        if name is None:
            return None
        with self._files.lines(f"{self._commits}/{name}") as lines:
            return Version(**json.loads(next(lines)))

    def current(self) -> Version:
        """Return the latest version, or raise ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"Nothing has been committed at {self.path}")
        return version

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted folders, which are safe to delete while no job runs."""
        version = self.latest()
        active_folders = version.folders if version else []
        all_folders = self._files.names(self.path, "load=*")
        return [
            f"{self.path}/{folder}"
            for folder in all_folders
            if folder not in active_folders
        ]

    def commit(
        self, parent: Version | None, folders: list[str], labels: dict[str, Any]
    ) -> Version:
        """Commit ``folders`` as the version after ``parent``; fail if that version exists."""
        version = Version(parent.number + 1 if parent else 1, folders, labels)
        commit_file = f"{self._commits}/{version.number:012d}.json"
        self._files.create(commit_file, json.dumps(asdict(version)))
        return version


class VersionedTable:
    """A versioned Parquet table.

    Labels are committed atomically with the rows, so a job can record its progress in them and
    rely on them for crash recovery.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.partition_by = tuple(partition_by)
        self.versions = VersionLog(spark, path)

    def exists(self) -> bool:
        return self.versions.latest() is not None

    def labels(self) -> dict[str, Any]:
        """Return the current version's labels, or an empty dict if the table was never written."""
        version = self.versions.latest()
        return version.labels if version else {}

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version, by default the current one. Later writes do not affect the result."""
        version = version or self.versions.current()
        return self._scan(version, version.folders).drop(_REVISION)

    def last_written(self) -> DataFrame:
        """Read only the rows written by the latest ``replace``, ``append`` or ``upsert``."""
        version = self.versions.current()
        return self._scan(version, version.folders[-1:]).drop(_REVISION)

    def replace(self, rows: DataFrame, **labels: Any) -> DataFrame:
        """Overwrite the table with ``rows`` and return the committed table."""
        return self._write(rows, labels, keep_existing=False)

    def append(self, rows: DataFrame, **labels: Any) -> DataFrame:
        """Append ``rows`` and return the full committed table."""
        return self._write(rows, labels, keep_existing=True)

    def upsert(self, rows: DataFrame, key: Sequence[str], **labels: Any) -> DataFrame:
        """Upsert ``rows``, which must be unique on ``key``, using merge-on-read."""
        previous = self.versions.latest()
        revision = F.lit(previous.number if previous else 0).cast("bigint")
        return self.append(
            rows.withColumn(_REVISION, revision), key=list(key), **labels
        )

    def _write(
        self, rows: DataFrame, labels: dict[str, Any], keep_existing: bool
    ) -> DataFrame:
        previous = self.versions.latest()
        append_counts = {}
        if previous and keep_existing:
            if _get_schema(previous).simpleString() != rows.schema.simpleString():
                raise ValueError(
                    f"The rows to append do not have the columns of {self.path}"
                )
            append_counts = self._compacted(previous)
        append_counts[self._write_folder(rows)] = 1
        labels = {
            **labels,
            "schema": rows.schema.jsonValue(),
            "appends": list(append_counts.values()),
        }
        return self.read(self.versions.commit(previous, list(append_counts), labels))

    def _compacted(self, version: Version) -> dict[str, int]:
        """Compact ``version`` if needed and return the append count of each resulting folder."""
        folders = version.folders
        counts = version.labels.get("appends", [1] * len(version.folders))
        merge_start = len(folders)
        while counts[-FOLDERS_PER_MERGE:] == counts[-1:] * FOLDERS_PER_MERGE:
            counts = [*counts[:-FOLDERS_PER_MERGE], counts[-1] * FOLDERS_PER_MERGE]
            merge_start = len(counts) - 1
        if folders[merge_start:]:
            merged = self._scan(version, folders[merge_start:]).hint(
                "rebalance", *self.partition_by
            )
            folders = [*folders[:merge_start], self._write_folder(merged)]
        return dict(zip(folders, counts))

    def _write_folder(self, rows: DataFrame) -> str:
        folder = self.versions.new_folder()
        rows.write.partitionBy(*self.partition_by).parquet(f"{self.path}/{folder}")
        return folder

    def _scan(self, version: Version, folders: list[str]) -> DataFrame:
        schema = _get_schema(version)
        key = version.labels.get("key")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        rows = reader.parquet(
            *(escape_glob_path(f"{self.path}/{folder}") for folder in folders)
        )
        if key and len(folders) > 1:
            latest_record = F.max_by(F.struct(*schema.names), _REVISION).alias("newest")
            rows = rows.groupBy(*key).agg(latest_record).select("newest.*")
        return rows.to(schema.toNullable())


def _get_schema(version: Version) -> StructType:
    return StructType.fromJson(version.labels["schema"])
