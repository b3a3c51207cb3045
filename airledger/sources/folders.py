"""List paths and read or write small metadata files on any file system that Spark supports."""

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Its path determines the file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def uri(self) -> str:
        """Return the fully qualified URI, using the cluster's default file system if the path has no scheme."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def make(self) -> None:
        """Create the folder if it doesn't exist."""
        self._files.mkdirs(self._hadoop_path(self.path))

    def holds(self, name: str) -> bool:
        """Check whether the named file or subfolder exists, without listing the folder."""
        return self._files.exists(self._hadoop_path(f"{self.path}/{name}"))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = (
            self._files.globStatus(
                self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def create(self, name: str, content: str) -> None:
        """Write a new text file. Fails without overwriting if the file already exists."""
        stream = self._files.create(self._hadoop_path(f"{self.path}/{name}"), False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()

    def read(self, name: str) -> str:
        """Return the contents of a text file."""
        stream = self._files.open(self._hadoop_path(f"{self.path}/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
