"""Read exports from multiple properties, each stored in a directory named after its property."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from clickweave.sources.inputs import read_checked
from clickweave.sources.schemas import WEB_EVENTS
from clickweave.sources.tables import empty_table

_PROPERTY_EXPORT_SCHEMA = StructType(
    [field for field in WEB_EVENTS if field.name != "property_id"]
)


def property_path(export_dir: str, property_id: str) -> str:
    """Return the path of a property's export."""
    return f"{export_dir}/property_{quote(property_id, safe='')}"


def property_of_partition(partition_dir: str) -> str:
    """Extract the property ID from a partition path of the combined table."""
    partition_value = unquote(partition_dir.rpartition("/property_id=")[2])
    return "" if partition_value == "__HIVE_DEFAULT_PARTITION__" else partition_value


def read_properties(
    spark: SparkSession, export_dir: str, property_ids: Sequence[str]
) -> DataFrame:
    """Union the given properties' exports, adding ``property_id`` to each row. Duplicates are kept."""
    exports = [
        read_checked(
            spark,
            property_path(export_dir, property_id),
            f"property {property_id}",
            _PROPERTY_EXPORT_SCHEMA,
        ).withColumn("property_id", lit(property_id))
        for property_id in property_ids
    ]
    return reduce(DataFrame.unionByName, exports, empty_table(spark, WEB_EVENTS))
