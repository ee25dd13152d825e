"""File system operations that Spark's readers and writers don't provide."""

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, such as ``hdfs://host/data``."""
        return self._fs.makeQualified(self._path(path)).toString()

    def file_stamp(self, path: str) -> str | None:
        """Return a fingerprint built from the file's modification time and size, or None for a directory."""
        status = self._fs.getFileStatus(self._path(path))
        return (
            f"{status.getModificationTime()}-{status.getLen()}"
            if status.isFile()
            else None
        )

    def total_bytes(self, path: str) -> int:
        return self._fs.getContentSummary(self._path(path)).getLength()

    def total_files(self, directory: str) -> int:
        return self._fs.getContentSummary(self._path(directory)).getFileCount()

    def make_folder(self, directory: str) -> None:
        self._fs.mkdirs(self._path(directory))

    def make_temporary_folder(self, directory: str) -> None:
        """Create a directory that is deleted on application exit. Raises ``FileExistsError`` if it already exists."""
        if self.exists(directory):
            raise FileExistsError(directory)
        self.make_folder(directory)
        self._fs.deleteOnExit(self._path(directory))

    def remove_folder(self, directory: str) -> None:
        self._fs.delete(self._path(directory), True)

    def names(self, directory: str) -> list[str]:
        """Return sorted entry names, excluding hidden and marker files. A missing directory yields an empty list."""
        statuses = (
            self._fs.listStatus(self._path(directory)) if self.exists(directory) else []
        )
        names = (status.getPath().getName() for status in statuses)
        return sorted(
            name for name in names if "=" in name or not name.startswith((".", "_"))
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the basename of the last glob match in sorted order, or None if nothing matches."""
        statuses = self._fs.globStatus(self._path(pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        self.make_folder(target.rsplit("/", 1)[0])
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise (
                FileExistsError(target)
                if self.exists(target)
                else OSError(f"could not move {source} to {target}")
            )

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
