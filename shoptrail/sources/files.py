"""Folder operations on any file system that Spark is configured to use (HDFS, S3, local)."""

import re
from collections.abc import Iterator, Sequence
from contextlib import closing
from itertools import combinations

from pyspark.sql import SparkSession

_CHUNK_BYTES = 1 << 18


class Folder:
    """A Hadoop file system path that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._to_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._path = self._system.makeQualified(self._to_path(path))
        self._temporary = False

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._path.toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def holds(self, pattern: str) -> bool:
        """Return True if any entry matches the glob pattern."""
        return len(self._glob(pattern)) > 0

    def find(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match the glob pattern."""
        return sorted(match.getPath().getName() for match in self._glob(pattern))

    def lines(self) -> Iterator[str]:
        """Lazily yield the lines of the text file at this path."""
        partial_line = b""
        with closing(self._system.open(self._path)) as stream:
            while chunk := stream.readNBytes(_CHUNK_BYTES):
                *complete_lines, partial_line = (partial_line + chunk).split(b"\n")
                yield from (line.decode() for line in complete_lines)
        if partial_line:
            yield partial_line.decode()

    def read_text(self) -> str:
        """Read the entire text file at this path. Intended for small files."""
        with closing(self._system.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small text file at this path."""
        with closing(self._system.create(self._path, True)) as stream:
            stream.write(text.encode())

    def overlaps(self, other: "Folder") -> bool:
        """Return True if the two folders are the same or one contains the other."""
        prefix = f"{self.uri.rstrip('/')}/"
        other_prefix = f"{other.uri.rstrip('/')}/"
        return prefix.startswith(other_prefix) or other_prefix.startswith(prefix)

    def move_to(self, destination: str) -> None:
        if not self._system.rename(self._path, self._to_path(destination)):
            raise OSError(f"could not move {self.uri} to {destination}")

    def create_temporary(self) -> None:
        """Create this folder for the lifetime of the application. It must not exist yet."""
        if self.exists():
            raise FileExistsError(self.uri)
        self.create()
        self._system.deleteOnExit(self._path)
        self._temporary = True

    def remove_temporary(self) -> None:
        """Delete this temporary folder early. Only the instance that created it may do so."""
        if not self._temporary:
            raise PermissionError(f"{self.uri} was not created as a temporary folder")
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
        self._temporary = False

    def _glob(self, pattern: str) -> Sequence:
        escaped_root = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.uri)
        return self._system.globStatus(self._to_path(f"{escaped_root}/{pattern}")) or ()


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise if any two paths overlap, since overwriting one would damage the other."""
    for path, other_path in combinations(paths, 2):
        if Folder(spark, path).overlaps(Folder(spark, other_path)):
            raise ValueError(f"{other_path} overlaps {path}")
