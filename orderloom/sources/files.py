"""File operations used by commits, for any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The folder's normalized, fully qualified URI."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path exists and is a file."""
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return (
            self._fs.getContentSummary(self._path).getLength() if self.exists() else 0
        )

    def fingerprint(self) -> str | None:
        """Return a fingerprint to detect added, removed or replaced data files; None if absent."""
        if not self.exists():
            return None
        if self.is_file():
            status = self._fs.getFileStatus(self._path)
            return f"{self.uri} {status.getLen()} {status.getModificationTime()}"
        files = self._spark.read.load(self.uri, "binaryFile", recursiveFileLookup=True)
        return str(
            files.selectExpr(
                "bit_xor(xxhash64(path, length, modificationTime))"
            ).first()[0]
        )

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        file_util = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
        array_seq = getattr(self._jvm, "scala.collection.immutable.ArraySeq")
        paths = array_seq.unsafeWrapArray(
            file_util.stat2Paths(self._fs.listStatus(self._path))
        )
        # Concatenate the paths in the JVM to avoid several Py4J round trips per entry.
        names = (
            path.rpartition("/")[2] for path in paths.mkString("\0").split("\0") if path
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a temporary subfolder and delete it on exit. Nothing else is ever deleted."""
        temp_path = self._new_path(self._path, f"temporary-{uuid4().hex}")
        self._fs.mkdirs(temp_path)
        try:
            yield temp_path.toString()
        finally:
            self._fs.delete(temp_path, True)

    def has(self, pattern: str) -> bool:
        """Return whether any entry in the folder matches a glob pattern."""
        return bool(self._fs.globStatus(self._new_path(self._path, pattern)))

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_path = self._new_path(self._path, f"_{uuid4().hex}")
        target_path = self._new_path(self._path, name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())
