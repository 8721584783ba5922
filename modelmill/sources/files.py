"""I/O for individual files in Spark's storage, such as manifests and training state."""

import io
import json
import posixpath
import re
import string
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote

from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession

from modelmill.sources.versions import resolve_current_version, replacing

MODEL_MANIFEST = "model.json"
BUFFER_BYTES = 1 << 20


@dataclass(frozen=True)
class Folder:
    """A directory on local disk, HDFS or an object store. Serializable for use in tasks."""

    filesystem: fs.FileSystem
    path: str

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "Folder":
        """Resolve `location` the same way as Spark's readers and writers."""
        path = spark._jvm.org.apache.hadoop.fs.Path(location)
        uri = (
            path.getFileSystem(spark._jsc.hadoopConfiguration())
            .makeQualified(path)
            .toUri()
        )
        return cls(*_resolve_filesystem(uri.toASCIIString()))

    def read(self, name: str) -> bytes | None:
        """Return the file's contents, or None if it does not exist."""
        try:
            with self.filesystem.open_input_stream(f"{self.path}/{name}") as stream:
                return stream.read()
        except FileNotFoundError:
            return None

    def write(self, name: str, content: bytes) -> None:
        """Write `content` to a file atomically."""
        with self.writing(name) as stream:
            stream.write(content)

    @contextmanager
    def writing(self, name: str) -> Iterator[NativeFile]:
        """Yield a stream to a temp file, renamed on success so a partial write is never visible."""
        target_path = f"{self.path}/{name}"
        temp_path = f"{posixpath.dirname(target_path)}/.draft-{uuid.uuid4().hex}"
        self.filesystem.create_dir(posixpath.dirname(target_path))
        with self.filesystem.open_output_stream(
            temp_path, buffer_size=BUFFER_BYTES
        ) as stream:
            yield stream
        self.filesystem.move(temp_path, target_path)

    def names(self, subdir: str = "") -> list[str]:
        """List the sorted entry names of this directory or `subdir`. Empty if it does not exist."""
        selector = fs.FileSelector(
            posixpath.join(self.path, subdir), allow_not_found=True
        )
        return sorted(
            entry.base_name for entry in self.filesystem.get_file_info(selector)
        )


def open_uri(uri: str) -> io.BufferedReader:
    """Open a file listed by Spark as a buffered binary stream. Safe to call on executors."""
    filesystem, path = _resolve_filesystem(quote(uri, string.punctuation))
    return io.BufferedReader(
        filesystem.open_input_stream(path, compression=None), BUFFER_BYTES
    )


@contextmanager
def saving(spark: SparkSession, location: str, kind: str) -> Iterator[tuple[str, dict]]:
    """Yield a staging directory for a model's tables and a manifest dict to populate.

    On success, both replace the model at `location`. The previous model stays loadable until then.
    """
    manifest = {"kind": kind}
    with replacing(spark, location, "model") as staging_dir:
        yield staging_dir, manifest
        Folder.at(spark, staging_dir).write(
            MODEL_MANIFEST, json.dumps(manifest, indent=1).encode()
        )


def read_model_manifest(
    spark: SparkSession, location: str, kinds: Collection[str]
) -> tuple[str, dict]:
    """Return a model's directory and manifest. It must be fully saved and one of `kinds`."""
    model_dir = resolve_current_version(spark, location)
    manifest = json.loads(Folder.at(spark, model_dir).read(MODEL_MANIFEST) or "{}")
    if not manifest:
        raise FileNotFoundError(f"{location} holds no completely saved model")
    if manifest.get("kind") not in kinds:
        raise ValueError(
            f"unknown kind of model {manifest.get('kind')!r} in {location}"
        )
    return model_dir, manifest


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
