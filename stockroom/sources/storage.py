"""File operations that Spark's readers and writers don't provide, for any file system that Spark supports."""

from pyspark.sql import SparkSession


class Storage:
    """Wraps the Hadoop ``FileSystem`` for ``root``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._files.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under ``path``."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def stamps(self, path: str) -> set[tuple[str, int, int]]:
        """Recursively list each file's path, size and modification time. Not intended for large directories."""
        iterator = self._files.listFiles(self._path(path), True)
        file_stats = set()
        while iterator.hasNext():
            status = iterator.next()
            file_stats.add(
                (
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
        return file_stats

    def read(self, path: str) -> bytes:
        """Read a small file fully into memory."""
        stream = self._files.open(self._path(path))
        try:
            return stream.readAllBytes()
        finally:
            stream.close()

    def read_range(self, path: str, offset: int, length: int) -> bytes:
        """Read up to ``length`` bytes from ``offset``, stopping at the end of the file."""
        if offset >= self._files.getFileStatus(self._path(path)).getLen():
            return b""
        stream = self._files.open(self._path(path))
        try:
            stream.seek(offset)
            return bytes(stream.readNBytes(length))
        finally:
            stream.close()

    def write_new(self, path: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename a directory. If ``target`` already exists, its files are not overwritten."""
        self._files.rename(self._path(source), self._path(target))
