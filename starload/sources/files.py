"""Basic file operations on any Hadoop-compatible file system."""

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API that uses the session's config and credentials."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, as required by the catalog."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at `path`."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def last_name(self, folder: str) -> str | None:
        """Return the entry name that sorts last, without fetching the full listing into Python."""
        fs, pattern = self._locate(f"{folder}/*")
        sorted_statuses = fs.globStatus(pattern)
        return sorted_statuses[-1].getPath().getName() if sorted_statuses else None

    def listing(self, path: str) -> list[tuple[str, int, int]]:
        """Recursively list files at `path` as (URI, size in bytes, modification time in ms)."""
        fs, hadoop_path = self._locate(path)
        files = []
        statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        for status in statuses:
            if status.isDirectory():
                files += self.listing(status.getPath().toString())
            else:
                uri = status.getPath().toUri().toString()
                files.append((uri, status.getLen(), status.getModificationTime()))
        return sorted(files)

    def parquet_size(self, folder: str) -> tuple[int, int]:
        """Return the number of Parquet files in a folder and the folder's total size in bytes."""
        fs, hadoop_path = self._locate(folder)
        part_files = fs.globStatus(self._path(f"{folder}/*.parquet"))
        return len(part_files), fs.getContentSummary(hadoop_path).getLength()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write `text` to a new UTF-8 file. Fails if the file already exists."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write `content` to a new file. Fails if the file already exists."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_if_absent(self, folder: str, destination: str) -> bool:
        """Rename a folder unless `destination` exists, and return whether this call renamed it.

        If two callers race, Hadoop nests the second caller's folder inside the destination. The
        first caller's files are unaffected, and the second detects the conflict by checking for
        the nested folder.
        """
        fs, source = self._locate(folder)
        target = self._path(destination)
        if fs.exists(target):
            return False
        fs.mkdirs(target.getParent())
        cause = None
        try:
            if fs.rename(source, target):
                return not fs.exists(self._path(target, source.getName()))
        except Py4JJavaError as error:
            cause = error
        if not fs.exists(target):
            raise OSError(f"could not move {folder} to {destination}") from cause
        return False

    def remove(self, folder: str) -> None:
        """Recursively delete a folder. Callers should only delete folders they created."""
        fs, hadoop_path = self._locate(folder)
        fs.delete(hadoop_path, True)
