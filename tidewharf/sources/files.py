"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def has_content(spark: SparkSession, path: str) -> bool:
    """Return whether a non-empty file exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).getLen() > 0
    )


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted paths directly inside ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = [entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)]
    return [f"{folder}/{name}" for name in sorted(names)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


class OwnedFolder:
    """A folder created and owned by this object. The library only deletes folders it owns."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._file_system, self._location = _resolve_hadoop_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Remove the folder recursively."""
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Remove the folder when the application exits."""
        self._file_system.deleteOnExit(self._location)
