"""File system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper around the Hadoop FileSystem API that uses the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._hadoop.Path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def require(self, paths: Iterable[str]) -> None:
        """Raise ``FileNotFoundError`` listing the missing paths, if there are any."""
        missing = [path for path in paths if not self.exists(path)]
        if missing:
            raise FileNotFoundError(f"Input not found: {', '.join(missing)}")

    def names(self, directory: str, prefix: str) -> list[str]:
        """Return the sorted entry names that start with ``prefix``, or an empty list if the directory is missing."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        # Concatenate the paths in the JVM so that a long listing takes a single Py4J call to fetch.
        paths = self._hadoop.FileUtil.stat2Paths(fs.listStatus(hadoop_path))
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(name for name in names if name.startswith(prefix))

    def total_size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def modified(self, path: str) -> int:
        """Return a file's modification time in whole seconds since the Unix epoch."""
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).getModificationTime() // 1000

    def set_modified(self, path: str, epoch_seconds: int) -> bool:
        """Set a file's modification time and return whether it took effect; object stores ignore the call."""
        fs, hadoop_path = self._locate(path)
        fs.setTimes(hadoop_path, epoch_seconds * 1000, -1)
        return self.modified(path) == epoch_seconds

    def write(self, path: str, content: bytes) -> None:
        """Create a small file, failing if it already exists."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory, creating the target's parent directory if needed."""
        fs, target_path = self._locate(target)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(self._hadoop.Path(source), target_path):
            raise OSError(f"Could not rename {source} to {target}")
