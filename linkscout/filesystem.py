"""Helpers for small files on any Hadoop file system that Spark is configured for."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.getContentSummary(jvm_path).getLength()


def require_replaceable(spark: SparkSession, path: str, extension: str) -> None:
    """Raise if overwriting ``path`` would delete anything other than previous Spark output."""
    fs, jvm_path = hadoop_path(spark, path)
    if not fs.exists(jvm_path):
        return
    _, output_glob = hadoop_path(
        spark, f"{path}/{{part-*.{extension},_SUCCESS,_temporary,.*.crc}}"
    )
    if len(fs.listStatus(jvm_path)) > len(fs.globStatus(output_glob) or []):
        raise FileExistsError(
            f"{path} holds other files than an earlier {extension} output"
        )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, jvm_path = hadoop_path(spark, path)
    stream = fs.open(jvm_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file; raise ``FileExistsError`` if it already exists."""
    fs, jvm_path = hadoop_path(spark, path)
    temp_path = jvm_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(jvm_path) or not fs.rename(temp_path, jvm_path):
        raise FileExistsError(path)
