"""Read the raw export from daily shards named ``events_YYYYMMDD``."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, left, lit, substring_index, to_date
from pyspark.sql.types import StructType

from clickweave.sources import files
from clickweave.sources.inputs import check_files
from clickweave.sources.schemas import WEB_EVENTS
from clickweave.sources.tables import empty_table

_SHARD_NAME_PATTERN = r"/events_(\d{8})(?:\.parquet)?"


def find_shards(
    spark: SparkSession, shard_dir: str, start_date: dt.date | None = None
) -> dict[str, dt.date]:
    """Map shard paths to their dates, from ``start_date`` onward. No data is read; non-shard entries are ignored."""
    shards = {}
    for path in files.glob_paths(spark, f"{shard_dir}/events_*"):
        if match := re.search(_SHARD_NAME_PATTERN + "$", path):
            shards[path] = dt.datetime.strptime(match[1], "%Y%m%d").date()
    return {
        path: day
        for path, day in shards.items()
        if start_date is None or day >= start_date
    }


def read_shards(
    spark: SparkSession, paths: Sequence[str], property_id: str | None = None
) -> DataFrame:
    """Read events from the given shards, validating each shard's schema.

    A shard may omit ``event_date``, which is then derived from its name, and ``property_id`` if one is passed in.
    """
    if not paths:
        return empty_table(spark, WEB_EVENTS)
    optional_columns = (
        {"event_date"} if property_id is None else {"event_date", "property_id"}
    )
    check_files(
        spark,
        paths,
        StructType(
            [field for field in WEB_EVENTS if field.name not in optional_columns]
        ),
    )

    shard_suffix = substring_index("_metadata.file_path", "/events_", -1)
    shard_date = to_date(left(shard_suffix, lit(8)), "yyyyMMdd")
    events = (
        spark.read.schema(WEB_EVENTS)
        .parquet(*paths)
        .withColumn("event_date", coalesce("event_date", shard_date))
    )
    return (
        events
        if property_id is None
        else events.withColumn("property_id", lit(property_id))
    )
