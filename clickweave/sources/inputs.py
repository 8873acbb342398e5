"""Readers for the input directory, which holds one ``<table>.parquet`` file or directory per table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickweave.sources import files
from clickweave.sources.schemas import SCHEMAS, SchemaError, check_schema
from clickweave.sources.tables import is_committed, read_table


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with exactly the columns in its declared schema."""
    return read_checked(spark, input_path(data_dir, table), table, SCHEMAS[table])


def read_checked(
    spark: SparkSession, path: str, table: str, schema: StructType
) -> DataFrame:
    """Read Parquet with the expected schema, rejecting files that would silently produce null columns."""
    if not files.exists(spark, path):
        raise SchemaError(f"{table} is missing: there is nothing at {path}")
    df = (
        read_table(spark, path)
        if is_committed(spark, path)
        else spark.read.parquet(path)
    )
    check_schema(table, df.schema, schema)
    df = df.select(*schema.names)
    has_extra_nested_fields = df.schema != schema
    return (
        spark.read.schema(schema).parquet(path).select(*schema.names)
        if has_extra_nested_fields
        else df
    )


def check_files(spark: SparkSession, paths: Iterable[str], schema: StructType) -> None:
    """Validate the Parquet files at or directly under ``paths`` against the expected schema."""
    for file_path in dict(files.read_parquet_schemas(spark, paths)).values():
        check_schema(file_path, spark.read.parquet(file_path).schema, schema)
