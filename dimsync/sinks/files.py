"""Read and write small metadata files on Spark's configured file system."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Paths are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._java = spark._jvm
        self._make_path = self._java.org.apache.hadoop.fs.Path
        root = self._make_path(location)
        self._system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = self._system.makeQualified(root).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._system.exists(self._resolve(path))

    def names(self, path: str) -> list[str]:
        """List the entry names in a subdirectory."""
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._resolve(path))
        ]

    def make_folder(self, path: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._system.mkdirs(self._resolve(path))

    def move(self, source: str, target: str) -> None:
        """Move a fully written subdirectory to ``target``, which must not exist."""
        paths = self._resolve(source), self._resolve(target)
        if self.exists(target) or not self._system.rename(*paths):
            raise OSError(f"cannot move {source} to {target} in {self.location}")

    def read_text(self, path: str) -> str:
        """Read a UTF-8 file."""
        stream = self._system.open(self._resolve(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a UTF-8 file."""
        stream = self._system.create(self._resolve(path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _resolve(self, path: str):
        return self._make_path(f"{self.location}/{path}")
