"""CSV import and export for the manually maintained source category lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.sources.schemas import SCHEMAS, SchemaError

_SCHEMA = SCHEMAS["source_categories"]

# RFC 4180, preserving whitespace. An unquoted empty field is null; a quoted one is an empty string.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads any string equal to nullValue as null. A Unicode noncharacter sentinel avoids matching real data.
_NULL_SENTINEL = "\uffff\uffff"


def write_category_file(categories: DataFrame, path: str) -> None:
    """Export the source categories for editing, as a directory of CSV files with headers."""
    categories.select(*_SCHEMA.names).write.options(**_CSV_OPTIONS).csv(path)


def read_category_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the source categories from a CSV file or directory, failing on mismatched headers or malformed rows."""

    def create_reader():
        return spark.read.options(
            **_CSV_OPTIONS, multiLine=True, nullValue=_NULL_SENTINEL, mode="FAILFAST"
        )

    header = create_reader().csv(path).columns
    if header != _SCHEMA.names:
        raise SchemaError(f"the header of {path} must be {_SCHEMA.names}, not {header}")
    return create_reader().schema(_SCHEMA).option("enforceSchema", False).csv(path)
