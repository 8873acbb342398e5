"""Read and write Parquet tables, with full or incremental daily refreshes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickweave.functions.columns import named
from clickweave.sources import files
from clickweave.sources.schemas import SchemaError

SCHEMA_FILE = "_SCHEMA.json"
_OUTDATED_MARKER = "_OUTDATED"
_EMPTY_MARKER = "_EMPTY"
_MAX_WRITERS_OPTION = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_CONCURRENT_WRITERS = 16


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), arranged: bool = False
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return the stored table.

    Unless already ``arranged`` by partition, rows are rebalanced so small partitions get one file and large ones many.
    The schema file is written last. It acts as the commit marker and keeps a table with no partitions readable.
    """
    _create_writer(rows, partition_by, "static", arranged).parquet(path)
    return commit_table(rows.sparkSession, path, rows.schema)


def write_parts(dfs: Sequence[DataFrame], path: str) -> DataFrame:
    """Like ``write_table``, but compute and write ``dfs`` sequentially into a single table."""
    for index, df in enumerate(dfs):
        df.write.mode("append" if index else "overwrite").parquet(path)
    return commit_table(dfs[0].sparkSession, path, dfs[0].schema)


def commit_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Commit the table at ``path`` by writing its schema file, and return the table."""
    files.write_text(spark, f"{path}/{SCHEMA_FILE}", schema.json())
    return _read_parquet(spark, path, schema)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a committed table, even an empty one, preserving the types and positions of its partition columns."""
    schema = _read_stored_schema(spark, path)
    if schema is None:
        raise FileNotFoundError(f"there is no complete table at {path}")
    return _read_parquet(spark, path, schema)


def open_parent(
    spark: SparkSession, folder: str, name: str, required: Sequence[str]
) -> DataFrame:
    """Read a model's upstream table. Raise ``SchemaError`` if it is missing, uncommitted or lacks a required column."""
    if not is_committed(spark, f"{folder}/{name}"):
        raise SchemaError(f"{name} is missing: build it in {folder} first")
    df = read_table(spark, f"{folder}/{name}")
    if missing := [column for column in required if column not in df.columns]:
        raise SchemaError(f"{name} lacks the columns {missing}")
    return df


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether ``write_table`` completed at ``path``."""
    return _read_stored_schema(spark, path) is not None


def overwrite_day_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    days: Collection[dt.date],
    arranged: bool = False,
) -> DataFrame:
    """Overwrite the partitions for ``days`` and return the full table. The first partition column must be the day."""
    spark = rows.sparkSession
    day_column = partition_by[0]
    require_columns(path, rows)
    if days:
        outdated = [
            partition_dir
            for partition_dir, day in list_day_partitions(
                spark, path, partition_by
            ).items()
            if day in days
        ]
        overwrite_partitions(
            rows.where(col(day_column).isin(list(days))),
            path,
            partition_by,
            outdated,
            arranged,
        )
    return _read_parquet(spark, path, rows.schema)


def require_columns(path: str, rows: DataFrame) -> None:
    """Raise ``SchemaError`` unless ``path`` holds a committed table with the same schema as ``rows``."""
    schema = _read_stored_schema(rows.sparkSession, path)
    if schema is None or schema.simpleString() != rows.schema.simpleString():
        raise SchemaError(
            f"{path} holds no complete table with the columns of this run, so it needs full_refresh"
        )


def overwrite_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    outdated: Sequence[str] = (),
    arranged: bool = False,
) -> None:
    """Overwrite the partitions present in ``rows`` and truncate any ``outdated`` directories that receive no rows.

    Existing partitions stay in place until their new files are complete, and an interrupted call is safe to retry.
    """
    spark = rows.sparkSession
    for partition_dir in outdated:
        files.write_text(spark, f"{partition_dir}/{_OUTDATED_MARKER}", "")
    _create_writer(rows, partition_by, "dynamic", arranged).parquet(path)
    # Dynamic overwrite skips partitions that received no rows, so they still hold their marker and stale data.
    for partition_dir in outdated:
        if files.exists(spark, f"{partition_dir}/{_OUTDATED_MARKER}"):
            _create_writer(
                empty_table(spark, rows.drop(*partition_by).schema), (), "static"
            ).parquet(partition_dir)
            files.write_text(spark, f"{partition_dir}/{_EMPTY_MARKER}", "")


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers, so a task sorts only the rows left once it hits the writer limit.

    Otherwise Spark sorts all rows by partition, and a Parquet input split holds more events than fit in memory.
    """
    previous_max_writers = spark.conf.get(_MAX_WRITERS_OPTION)
    spark.conf.set(
        _MAX_WRITERS_OPTION, max(int(previous_max_writers), _MAX_CONCURRENT_WRITERS)
    )
    try:
        yield
    finally:
        spark.conf.set(_MAX_WRITERS_OPTION, previous_max_writers)


def list_day_partitions(
    spark: SparkSession, path: str, partition_by: Sequence[str]
) -> dict[str, dt.date]:
    """Map each non-empty partition directory to its date, without reading any data."""
    pattern = f"{path}/{partition_by[0]}=????-??-??" + "".join(
        f"/{column}=*" for column in partition_by[1:]
    )
    empty_markers = set(files.glob_paths(spark, f"{pattern}/{_EMPTY_MARKER}"))
    return {
        partition_dir: dt.date.fromisoformat(
            partition_dir.split("/")[-len(partition_by)][-10:]
        )
        for partition_dir in files.glob_paths(spark, pattern)
        if f"{partition_dir}/{_EMPTY_MARKER}" not in empty_markers
    }


def read_days(
    spark: SparkSession,
    path: str,
    schema: StructType,
    day_column: str,
    days: Collection[dt.date],
) -> DataFrame:
    """Read the partitions for ``days`` without listing any other partition directories."""
    partition_dirs = [
        partition_dir
        for day in days
        if files.exists(spark, partition_dir := f"{path}/{day_column}={day}")
    ]
    if not partition_dirs:
        return empty_table(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*partition_dirs)
        .select(*map(named, schema.names))
    )


def distinct_days(rows: DataFrame, day_column: str) -> set[dt.date]:
    """Return the distinct dates in ``day_column``. Dates have low cardinality, so they are safe to collect."""
    return {day for (day,) in rows.select(day_column).distinct().collect()}


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer knows to be empty."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).where(lit(False))


def small_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, which avoids starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _create_writer(
    rows: DataFrame,
    partition_by: Sequence[str],
    overwrite_mode: str,
    arranged: bool = False,
) -> DataFrameWriter:
    if partition_by and not arranged:
        rows = rows.hint("rebalance", *partition_by)
    return (
        rows.write.mode("overwrite")
        .partitionBy(*partition_by)
        .option("partitionOverwriteMode", overwrite_mode)
    )


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*map(named, schema.names))


def _read_stored_schema(spark: SparkSession, path: str) -> StructType | None:
    schema_json = files.read_json(spark, f"{path}/{SCHEMA_FILE}")
    return None if schema_json is None else StructType.fromJson(schema_json)
