"""Versioned overwrites that never expose partial output or lose a previous version.

An output `name` has a sibling `_versions` directory, which readers of the parent directory ignore:

    _versions/name.draft-*   staging directory for a write in progress; never read
    _versions/name.next      committed version waiting to be moved to the output path
    _versions/name.v1, .v2   previous versions, retained until their owner deletes them

The rename from draft to next is the commit point. A crash before it leaves the old version in
place. After it, readers find a complete version even while the output path is missing, and the next
write finishes the move. Renames are atomic on HDFS and POSIX file systems, but object stores copy
the files. Concurrent writers to the same path are not supported.
"""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

VERSIONS_DIR = "_versions"
MARKER_PREFIX = "_MODELMILL_"

log = logging.getLogger(__name__)


@contextmanager
def replacing(spark: SparkSession, path: str, kind: str) -> Iterator[str]:
    """Yield a unique staging path whose contents replace `path` if the block succeeds.

    Only an empty directory or previous output of the same `kind` can be replaced. Anything else at
    `path` raises FileExistsError before the block runs.
    """
    versioned_path = _VersionedPath(spark, path)
    versioned_path.require_replaceable(kind)
    versioned_path.finish_commit()
    staging_dir = versioned_path.beside(f"draft-{uuid.uuid4().hex}")
    try:
        yield staging_dir.toString()
        versioned_path.storage.create(versioned_path.marker(staging_dir, kind)).close()
        versioned_path.require_replaceable(kind)
    except BaseException:
        log.warning("a write to %s failed, and has left it as it was", path)
        versioned_path.storage.delete(staging_dir, True)
        raise
    versioned_path.rename(staging_dir, versioned_path.beside("next"))
    versioned_path.finish_commit()


def is_committed(spark: SparkSession, path: str, kind: str) -> bool:
    """Return whether a write of this `kind` to `path` has been committed."""
    versioned_path = _VersionedPath(spark, resolve_current_version(spark, path))
    return versioned_path.storage.exists(
        versioned_path.marker(versioned_path.path, kind)
    )


def resolve_current_version(spark: SparkSession, path: str) -> str:
    """Return `path`, or its committed `next` version if an interrupted move left `path` missing."""
    versioned_path = _VersionedPath(spark, path)
    if versioned_path.storage.exists(
        versioned_path.path
    ) or not versioned_path.storage.exists(versioned_path.beside("next")):
        return str(path)
    return versioned_path.beside("next").toString()


def list_previous_versions(spark: SparkSession, path: str) -> list[str]:
    """Return the paths of retained versions of `path`, oldest first. Any loader can read them."""
    versioned_path = _VersionedPath(spark, path)
    return [
        versioned_path.beside(f"v{version}").toString()
        for version in versioned_path.kept_numbers()
    ]


class _VersionedPath:
    """An output path and its versions, accessed through the Hadoop FileSystem that Spark uses."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._join = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._join(str(path))
        self.storage = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self.storage.makeQualified(hadoop_path)

    def beside(self, suffix: str):
        versions_dir = self._join(self.path.getParent(), VERSIONS_DIR)
        return self._join(f"{versions_dir.toString()}/{self.path.getName()}.{suffix}")

    def marker(self, directory, kind: str):
        return self._join(directory, MARKER_PREFIX + kind.upper())

    def require_replaceable(self, kind: str) -> None:
        exists = self.storage.exists(self.path)
        is_unmarked = exists and not self.storage.exists(self.marker(self.path, kind))
        if is_unmarked and self.storage.listStatusIterator(self.path).hasNext():
            raise FileExistsError(
                f"{self.path} is not an earlier {kind} result, so it is kept"
            )

    def kept_numbers(self) -> list[int]:
        prefix_path = self.beside("v")
        if not self.storage.exists(prefix_path.getParent()):
            return []
        prefix = prefix_path.getName()
        entries = self.storage.listStatus(prefix_path.getParent())
        names = [entry.getPath().getName() for entry in entries]
        suffixes = (
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )
        return sorted(map(int, filter(str.isdecimal, suffixes)))

    def finish_commit(self) -> None:
        """Promote any pending committed version, archiving the current one. Safe to retry."""
        pending_path = self.beside("next")
        if not self.storage.exists(pending_path):
            return
        if self.storage.exists(self.path):
            archive_path = self.beside(f"v{max(self.kept_numbers(), default=0) + 1}")
            self.rename(self.path, archive_path)
            log.info("the earlier %s is kept as %s", self.path, archive_path)
        self.rename(pending_path, self.path)
        self._spark.catalog.refreshByPath(self.path.toString())

    def rename(self, source, target) -> None:
        if self.storage.exists(target) or not self.storage.rename(source, target):
            raise OSError(f"{source} could not be renamed to {target}")
