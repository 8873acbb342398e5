"""Read and aggregate the conversions reported by ad platforms."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from clickweave.settings import Settings
from clickweave.sources.inputs import read_input


def get_conversion_table_names(level: str, settings: Settings) -> list[str]:
    """Return the enabled platform report tables for the ``ad`` or ``campaign`` level, in order of precedence."""
    platforms = {
        "google": True,
        "facebook": settings.facebook_conversions,
        "microsoft": settings.microsoft_conversions and level == "campaign",
    }
    return [
        f"{platform}_ads_{level}_report"
        for platform, enabled in platforms.items()
        if enabled
    ]


def read_platform_conversions(
    spark: SparkSession, data_dir: str, level: str, settings: Settings
) -> DataFrame:
    """Read the platform reports in ``data_dir`` and combine them with ``aggregate_daily_conversions``."""
    return aggregate_daily_conversions(
        [
            read_input(spark, data_dir, table)
            for table in get_conversion_table_names(level, settings)
        ],
        f"{level}_id",
    )


def aggregate_daily_conversions(
    reports: Sequence[DataFrame], id_column: str
) -> DataFrame:
    """Aggregate platform conversions to one row per day and id, with the id cast to string.

    Each measure comes from the first report with a non-null total. Measures are never summed across platforms,
    since the same id on two platforms refers to different entities. The reports are unioned and aggregated once
    to avoid a join per platform.
    """
    ranked_reports = [
        report.withColumn("rank", lit(rank)) for rank, report in enumerate(reports)
    ]

    def coalesce_totals(measure: str) -> Column:
        return coalesce(
            *(
                F.sum(when(col("rank") == rank, col(measure)))
                for rank in range(len(reports))
            )
        )

    return (
        reduce(DataFrame.unionByName, ranked_reports)
        .filter(isnotnull(id_column))
        .groupBy("date_day", col(id_column).cast("string").alias(id_column))
        .agg(
            coalesce_totals("conversions").alias("platform_conversions"),
            coalesce_totals("conversions_value").alias("platform_conversions_value"),
            sum(
                F.max((col("rank") == rank).cast("long"))
                for rank in range(len(reports))
            ).alias("platforms"),
        )
    )
