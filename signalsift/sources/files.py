"""Helpers for small files, such as records and markers, on any Hadoop file system configured for the cluster."""

import uuid

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    # Bypass the local file system's checksum sidecar files, which would make a truncated or edited record unreadable.
    if is_instance_of(
        spark.sparkContext._gateway,
        file_system,
        "org.apache.hadoop.fs.ChecksumFileSystem",
    ):
        file_system = file_system.getRawFileSystem()
    return file_system, hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the files and directories matching a path or glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def require_path(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if the path or glob pattern matches nothing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.globStatus(hadoop_path):
        raise FileNotFoundError(f"nothing found at {path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Check whether the path is a single file rather than a directory or glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def get_size_and_mtime(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return a file's size in bytes and modification time in epoch milliseconds."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    return status.getLen(), status.getModificationTime()


def depth(spark: SparkSession, folder: str) -> int:
    """Return a directory's depth below the file system root."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.makeQualified(hadoop_path).depth()


def delete_scratch_folder(spark: SparkSession, scratch_folder: str) -> None:
    """Recursively delete a scratch directory created by the current job."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, scratch_folder)
    file_system.delete(hadoop_path, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting it if it exists.

    New files are written to a temporary path and renamed when complete, because a stream watching the
    directory reads each path only once.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    is_new = not file_system.exists(hadoop_path)
    write_path = (
        hadoop_path.getParent().suffix(f"/_draft-{uuid.uuid4().hex}")
        if is_new
        else hadoop_path
    )
    stream = file_system.create(write_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if is_new and not file_system.rename(write_path, hadoop_path):
        raise OSError(f"could not write {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, returning ``None`` if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
