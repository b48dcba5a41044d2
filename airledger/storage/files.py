"""File system operations not covered by the DataFrame API.

Operations use the session's Hadoop file systems, so they can access the same paths as Spark with
the same credentials. Copying is the exception: it runs on executors, so it uses PyArrow.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import Row, SparkSession


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystemClient:
    """Client for the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        if self._system.getUri().getScheme() == "file":
            # Bypass the local checksum layer, which fails on file names containing a colon.
            self._system = self._system.getRawFileSystem()

    def qualified(self, path: str) -> str:
        """Qualify ``path`` with its scheme and host so it resolves identically on every node."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def names(self, directory: str, pattern: str = "*") -> list[str]:
        """List the names in ``directory`` that match ``pattern``, in ascending order."""
        return [
            status.getPath().getName() for status in self._matches(directory, pattern)
        ]

    def last_name(self, directory: str, pattern: str) -> str | None:
        """Return the last matching name in sort order, or None, without fetching the others."""
        matches = self._matches(directory, pattern)
        return matches[-1].getPath().getName() if len(matches) else None

    @contextmanager
    def lines(self, path: str) -> Iterator[Iterator[str]]:
        """Yield a lazy iterator over the lines of a UTF-8 file, without line terminators."""
        stream = self._system.open(self._path(path))
        decoder = getattr(self._jvm, "java.io.InputStreamReader")(stream, "UTF-8")
        with closing(getattr(self._jvm, "java.io.BufferedReader")(decoder)) as reader:
            yield iter(reader.readLine, None)

    def make_folder(self, path: str) -> str:
        """Create a directory and return a qualified URI that resolves identically on every node."""
        directory = self._system.makeQualified(self._path(path))
        self._system.mkdirs(directory)
        return directory.toUri().toString()

    def create(self, path: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        with closing(self._system.create(self._path(temp_path), False)) as stream:
            stream.write(text.encode())
        self.rename(temp_path, path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, raising ``FileExistsError`` if ``target`` exists."""
        target_path = self._path(target)
        if self._system.exists(target_path):
            raise FileExistsError(target)
        self._system.mkdirs(target_path.getParent())
        if not self._system.rename(self._path(source), target_path):
            raise OSError(f"Could not rename {source} to {target}")

    @contextmanager
    def draft_folder(self, parent_dir: str) -> Iterator[str]:
        """Yield a unique staging path under ``parent_dir``, deleting it on exit unless renamed."""
        staging_dir = f"{parent_dir}/draft-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._system.delete(self._path(staging_dir), True)

    def _matches(self, directory: str, pattern: str):
        return self._system.globStatus(
            self._path(f"{escape_glob_path(directory)}/{pattern}")
        )


def copy_files(
    spark: SparkSession, source: str, file_names: Sequence[str], target: str
) -> None:
    """Copy the named files between directories, streaming them on the executors.

    Each copy is staged and then renamed into place, so failed or duplicate task attempts leave no
    partial files.
    """
    fs_client = FileSystemClient(spark, target)
    with fs_client.draft_folder(target) as staging:
        fs_client.make_folder(staging)
        uris = [
            FileSystemClient(spark, path).qualified(path)
            for path in (source, staging, target)
        ]

        def copy_file(row: Row) -> None:
            (source_fs, source_dir), (target_fs, staging_dir), (_, target_dir) = (
                fs.FileSystem.from_uri(quote(uri, safe=":/@")) for uri in uris
            )
            source_path = f"{source_dir}/{row.name}"
            temp_path = f"{staging_dir}/{uuid.uuid4().hex}"
            fs.copy_files(
                source_path,
                temp_path,
                source_filesystem=source_fs,
                destination_filesystem=target_fs,
            )
            target_fs.move(temp_path, f"{target_dir}/{row.name}")

        spark.createDataFrame([(name,) for name in file_names], "name string").foreach(
            copy_file
        )
