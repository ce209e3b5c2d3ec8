"""Path and file utilities that work across the cluster's file systems."""

import io
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import BinaryIO

from pyarrow import ArrowInvalid
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# Maps Arrow S3FileSystem arguments to the equivalent Hadoop S3A config keys.
S3_SETTINGS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
}


def get_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects that Spark uses to access ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that it resolves the same way on every node."""
    file_system, hadoop_path = get_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = get_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of the direct children of ``directory``, or an empty list if it doesn't exist."""
    file_system, hadoop_path = get_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)]


def get_s3_options(spark: SparkSession, bucket: str) -> dict[str, str]:
    """Return the session's ``S3_SETTINGS`` values for ``bucket``, keyed by Arrow argument name."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    options = {
        argument: hadoop_conf.get(f"fs.s3a.bucket.{bucket}.{name}")
        or hadoop_conf.get(f"fs.s3a.{name}")
        for argument, name in S3_SETTINGS.items()
    }
    return {argument: value for argument, value in options.items() if value}


@dataclass(frozen=True)
class TaskFolder:
    """A directory accessible from Python tasks, defined by an Arrow file system and a base path.

    Construct it directly for storage backends or credentials that ``at`` doesn't support.
    """

    file_system: arrow_fs.FileSystem
    base: str

    @classmethod
    def at(cls, spark: SparkSession, path: "str | TaskFolder") -> "TaskFolder":
        """Resolve a Spark path to a ``TaskFolder``. S3 paths use the session's credentials and endpoint."""
        if isinstance(path, TaskFolder):
            return path
        uri = qualify_path(spark, path)
        if uri.startswith("viewfs:"):
            file_system, hadoop_path = get_hadoop_path(spark, uri)
            uri = file_system.resolvePath(hadoop_path).toString()
        scheme, location = re.fullmatch(r"(\w+):/*(.*)", uri, re.DOTALL).groups()
        if scheme == "file":
            return cls(arrow_fs.LocalFileSystem(), f"/{location}")
        if scheme in ("s3", "s3a", "s3n"):
            return cls(
                arrow_fs.S3FileSystem(
                    **get_s3_options(spark, location.partition("/")[0])
                ),
                location,
            )
        return cls(*arrow_fs.FileSystem.from_uri(uri))

    def open(self, path: str) -> BinaryIO:
        """Open a file for reading. ``path`` is relative to the base directory."""
        return _TaskFile(self.file_system.open_input_file(self._prefix + path))

    @contextmanager
    def create(self, path: str) -> Iterator[BinaryIO]:
        """Write to a temporary file and rename it to ``path`` on success, so task retries are safe."""
        target_path = self._prefix + path
        parent_dir = target_path.rpartition("/")[0]
        self.file_system.create_dir(parent_dir)
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.part"
        with self.file_system.open_output_stream(temp_path) as stream:
            yield stream
        self.file_system.move(temp_path, target_path)

    def entries(self, path: str, recursive: bool) -> list[tuple[str, int | None, bool]]:
        """List the entries in the subdirectory ``path`` as ``(relative_path, size, is_directory)`` tuples."""
        selector = arrow_fs.FileSelector(
            (self._prefix + path).rstrip("/"), recursive=recursive
        )
        return [
            (entry.path.removeprefix(self._prefix), entry.size, not entry.is_file)
            for entry in self.file_system.get_file_info(selector)
            if entry.type in (arrow_fs.FileType.File, arrow_fs.FileType.Directory)
        ]

    @property
    def _prefix(self) -> str:
        return f"{self.base.rstrip('/')}/" if self.base else ""


class _TaskFile(io.BufferedReader):
    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        """Raise ``OSError`` on a negative position, like a regular file. ``zipfile`` needs this for empty archives."""
        try:
            return super().seek(offset, whence)
        except ArrowInvalid as error:
            raise OSError(str(error)) from error
