"""Directory operations on any file system accessible through the cluster's Hadoop configuration."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Entry:
    """A file or directory in a listing."""

    name: str
    n_bytes: int
    is_file: bool


class Location:
    """A file or directory identified by a path or a URI such as ``hdfs://...`` or ``s3a://...``."""

    def __init__(self, spark: SparkSession, uri: str):
        if not uri:
            raise ValueError("A storage location is required")
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(uri))
        self.spark = spark
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self.uri: str = self._path.toString()

    @staticmethod
    def from_encoded(spark: SparkSession, uri: str) -> "Location":
        """Create a location from a percent-encoded URI, the format in which Spark reports input files."""
        return Location(spark, unquote(uri))

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    def __repr__(self) -> str:
        return self.uri

    def s3_setting(self, name: str) -> str | None:
        """Return the Hadoop setting ``fs.s3a.NAME``, preferring the override for this location's bucket."""
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        bucket = self._path.toUri().getAuthority()
        return hadoop_conf.get(f"fs.s3a.bucket.{bucket}.{name}") or hadoop_conf.get(
            f"fs.s3a.{name}"
        )

    def exists(self) -> bool:
        """Return whether the path exists. Storage errors other than not-found are raised."""
        return self._files.exists(self._path)

    def entries(self) -> list[Entry]:
        """List direct children, including zero-byte files. Return an empty list if the directory is missing."""
        if not self.exists():
            return []
        listing = self._files.listStatus(self._path)
        return [
            Entry(status.getPath().getName(), status.getLen(), status.isFile())
            for status in listing
        ]

    def partition_values(self, column: str) -> list[str]:
        """Return the partition values of the ``column=value`` subdirectories."""
        prefix = f"{column}="
        return [
            entry.name.removeprefix(prefix)
            for entry in self.entries()
            if entry.name.startswith(prefix)
        ]

    def n_bytes(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def starts_with(self, signature: bytes) -> bool:
        """Return whether this file starts with the given bytes."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readNBytes(len(signature))) == signature
        finally:
            stream.close()

    def create_folder(self) -> "Location":
        """Create this directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)
        return self

    def create_empty_file(self) -> None:
        """Create an empty file at this path if none exists."""
        self._files.createNewFile(self._path)


class VersionedDirectory:
    """A directory of full snapshots, each written to a new ``version=N`` subdirectory.

    Readers use the latest committed version, so partial writes are never visible and a new version can
    be computed from the current one. Cleanup of old versions is left to the storage retention policy.
    """

    def __init__(self, location: Location):
        self.location = location

    def current(self) -> Location | None:
        """Return the directory of the latest committed version, or None if there is none."""
        version_dirs = (
            self.location / f"version={version}"
            for version in sorted(self._numbers(), reverse=True)
        )
        return next(
            (
                version_dir
                for version_dir in version_dirs
                if (version_dir / "_SUCCESS").exists()
            ),
            None,
        )

    def require_current(self) -> Location:
        """Like ``current``, but raise ``FileNotFoundError`` if no version has been committed."""
        if version_dir := self.current():
            return version_dir
        raise FileNotFoundError(f"No version of {self.location} has been written")

    @contextmanager
    def new_version(self) -> Iterator[Location]:
        """Yield the next version's directory and commit it if the block exits without an error."""
        version_dir = self.location / f"version={max(self._numbers(), default=0) + 1}"
        yield version_dir
        (version_dir / "_SUCCESS").create_empty_file()

    def _numbers(self) -> list[int]:
        return [int(version) for version in self.location.partition_values("version")]
