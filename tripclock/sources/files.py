"""Hadoop file system paths, staged directory replacement and a small JSON state store."""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tripclock.errors import ConcurrentWriteError, TripclockError

# Included in the names of files and directories that this process created and may therefore delete.
_RUN_ID = uuid.uuid4().hex


def unique_run_name() -> str:
    """Return a unique file or directory name prefixed with the current run ID."""
    return f"{_RUN_ID}-{uuid.uuid4().hex[:12]}"


class HadoopPath:
    """A path on any Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including scheme and authority."""
        return self._files.makeQualified(self._path).toString()

    @property
    def is_own(self) -> bool:
        """Whether this run created the path with a name from ``unique_run_name``."""
        return _RUN_ID in self._path.getName()

    def exists(self) -> bool:
        """Return whether the path exists or, for a glob, has any matches."""
        return bool(self._files.globStatus(self._path))

    def is_file(self) -> bool:
        """Return whether the path is a single file."""
        return self._files.isFile(self._path)

    def matches(self) -> list[str]:
        """Expand the path as a glob and return the full matching paths in ascending order."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._path) or ()
        ]

    def read(self) -> bytes:
        """Read a small file into memory."""
        stream = self._without_side_files().open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, content: bytes) -> None:
        """Write ``content`` to a small file, overwriting it if it exists."""
        stream = self._without_side_files().create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, path: str) -> None:
        """Rename the file or directory to ``path``, which must not already exist."""
        target = HadoopPath(self._spark, path)._path
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(self._path, target):
            raise TripclockError(f"Could not move {self.uri} to {path}")

    def discard(self) -> None:
        """Delete a file or directory created by this run; raise an error for any other path."""
        if not self.is_own:
            raise TripclockError(f"{self.uri} was not made by this run")
        self._files.delete(self._path, True)

    def _without_side_files(self):
        """Use the raw file system locally, as checksum sidecar files can be out of sync on read."""
        return (
            self._files.getRawFileSystem()
            if self.uri.startswith("file:")
            else self._files
        )


def maintenance_dir(path: str) -> str:
    """Return the sibling directory of ``path`` for its ``staged`` writes and ``retired`` data."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}_{name}.upkeep"


@contextmanager
def staging(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a unique staging directory for a write to ``path``, deleting it on failure."""
    staging_dir = f"{maintenance_dir(path)}/staged/{unique_run_name()}"
    try:
        yield staging_dir
    except Exception:
        HadoopPath(spark, staging_dir).discard()
        raise


def archive_path(obsolete_path: HadoopPath, path: str) -> None:
    """Archive obsolete data from ``path``. Retention is the storage owner's responsibility."""
    obsolete_path.move_to(
        f"{maintenance_dir(path)}/retired/{uuid.uuid4().hex}-{obsolete_path.uri.rpartition('/')[2]}"
    )


def replace_folder(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Call ``write`` on a staging directory, then rename it to replace ``path`` once complete."""
    recover_pending_swap(spark, path)
    with staging(spark, path) as staging_dir:
        write(staging_dir)
    HadoopPath(spark, staging_dir).move_to(f"{maintenance_dir(path)}/next")
    recover_pending_swap(spark, path)


def recover_pending_swap(spark: SparkSession, path: str) -> None:
    """Swap in any fully written replacement for ``path``, e.g. one left by an interrupted run."""
    pending = HadoopPath(spark, f"{maintenance_dir(path)}/next")
    current = HadoopPath(spark, path)
    if pending.exists():
        if current.exists():
            archive_path(current, path)
        pending.move_to(path)


class StoredState:
    """A small JSON ``state``, loaded on open and updated on commit; ``number`` counts commits.

    Commits alternate between two files, so an interrupted write leaves the previous one readable.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path
        self.number, self.state = self._newest()

    def commit(self, state: dict) -> None:
        """Persist ``state``, or raise if another writer has committed since it was loaded."""
        if self._newest()[0] != self.number:
            raise ConcurrentWriteError(f"{self.path} was changed by another writer")
        version = self.number + 1
        record = json.dumps([version, state], indent=1).encode()
        HadoopPath(self._spark, f"{self.path}/{version % 2}.json").write(record)
        self.number, self.state = version, state

    def _newest(self) -> list:
        records = [[0, {}]]
        for file in HadoopPath(self._spark, f"{self.path}/[01].json").matches():
            try:
                records.append(json.loads(HadoopPath(self._spark, file).read()))
            except ValueError:
                continue
        return max(records, key=lambda record: record[0])
