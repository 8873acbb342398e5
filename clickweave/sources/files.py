"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory. The path must exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the working directory and default file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, returning None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a small JSON file, returning None if it is missing, truncated or otherwise invalid JSON."""
    try:
        return json.loads(read_text(spark, path) or "")
    except json.JSONDecodeError:
        return None


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the path, size and modification time of every file at or under ``path``, without opening any of them."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    hashes = xxhash64("path", "length", "modificationTime").cast("decimal(20, 0)")
    return "{} files, {}".format(*files_df.agg(count("*"), F.sum(hashes)).first())


def read_parquet_schemas(
    spark: SparkSession, paths: Iterable[str]
) -> Iterator[tuple[str, str]]:
    """Yield the Parquet schema string and path of each data file at or directly under ``paths``."""
    parquet = spark._jvm.org.apache.parquet
    hadoop_conf = spark._jsc.hadoopConfiguration()
    read_footer = parquet.hadoop.ParquetFileReader.readFooter
    schema_only = parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS
    for path in paths:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        for status in fs.listStatus(hadoop_path):
            file_path = status.getPath().toString()
            if status.isFile() and not file_path.rpartition("/")[2].startswith(
                ("_", ".")
            ):
                yield read_footer(
                    hadoop_conf, status, schema_only
                ).getFileMetaData().getSchema().toString(), file_path


def from_uri(uri: str) -> str:
    """Decode a percent-encoded file URI reported by Spark into a path."""
    return unquote(uri)


def make_temporary_folder(spark: SparkSession, path: str) -> Callable[[], None]:
    """Create a new temporary directory and return a cleanup callback. It is also deleted on application exit."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    return cleanup


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
