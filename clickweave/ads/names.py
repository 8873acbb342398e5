"""Campaign, ad group and ad name lookups, all derived from the ad-level cost report."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from clickweave.functions.ordering import last_row
from clickweave.operators.lookups import salted_null_key_join
from clickweave.settings import DEFAULTS, Settings
from clickweave.sources.inputs import read_input

# Maps each level of the ad account hierarchy to the URL parameter that holds its id.
ID_PARAMETERS = {"campaign": "utm_id", "ad_group": "ad_group_id", "ad": "ad_id"}


@dataclass(frozen=True)
class AdNames:
    """Id-to-name lookups, one per level, with the columns ``<level>_id`` and ``<level>_name``."""

    lookups: Mapping[str, DataFrame]

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> AdNames:
        """Build the lookups from the ad report in ``data_dir``."""
        return cls.from_report(
            read_input(spark, data_dir, "ad_report"), settings.latest_names_only
        )

    @classmethod
    def from_report(cls, ad_report: DataFrame, latest_only: bool = False) -> AdNames:
        """Build lookups of every distinct name per id, including null, or just the latest name if ``latest_only``."""
        build_lookup = _get_latest_names if latest_only else _get_distinct_names
        return cls(
            {
                level: build_lookup(ad_report, f"{level}_id", f"{level}_name")
                for level in ID_PARAMETERS
            }
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> AdNames:
        """Split the output of ``as_table`` back into per-level lookups."""
        lookups = {
            level: table.filter(col("level") == level).select("id", "name")
            for level in ID_PARAMETERS
        }
        return cls(
            {
                level: df.toDF(f"{level}_id", f"{level}_name")
                for level, df in lookups.items()
            }
        )

    def as_table(self) -> DataFrame:
        """Union all lookups into one DataFrame with the columns ``level``, ``id`` and ``name``."""
        level_dfs = [
            df.select(lit(level), "*").toDF("level", "id", "name")
            for level, df in self.lookups.items()
        ]
        return reduce(DataFrame.union, level_dfs)

    def attach(
        self, df: DataFrame, row_key: Sequence[str], **id_columns: str
    ) -> DataFrame:
        """Add ``<level>_name`` for each level in ``id_columns``. Ids with several names fan out to one row per name."""
        for level, column in id_columns.items():
            lookup = self.lookups[level].withColumnRenamed(f"{level}_id", column)
            df = salted_null_key_join(df, lookup, column, spread_by=row_key)
        return df

    def attach_to_wide(
        self, df: DataFrame, row_key: Sequence[str], **id_columns: str
    ) -> DataFrame:
        """Add names like ``attach``, but join ``df`` only once.

        Names are first looked up for the distinct id combinations, so ``df`` is read twice.
        """
        ids = list(id_columns.values())
        join_key = when(coalesce(*ids).isNotNull(), struct(*ids))
        lookup = (
            self.attach(df.select(*ids).distinct(), ids, **id_columns)
            .withColumn("_ids", join_key)
            .drop(*ids)
        )
        return salted_null_key_join(
            df.withColumn("_ids", join_key), lookup, "_ids", spread_by=row_key
        ).drop("_ids")


def build_name_history(ad_report: DataFrame) -> DataFrame:
    """Build an SCD Type 2 name history with one row per level, platform, id and name version."""
    level_structs = [
        struct(
            lit(level).alias("level"),
            col(f"{level}_id").alias("id"),
            col(f"{level}_name").alias("name"),
        )
        for level in ID_PARAMETERS
    ]
    entity_key = ("level", "platform", "id")
    daily = (
        ad_report.select("platform", "date_day", inline(array(*level_structs)))
        .dropna(subset=["id", "name"])
        .groupBy(*entity_key, "date_day")
        .agg(F.max("name").alias("name"))
    )

    # After aggregation there is one row per id and day, so window partition size is bounded by the date range.
    date_window = Window.partitionBy(*entity_key).orderBy("date_day")
    version_window = Window.partitionBy(*entity_key).orderBy("version")
    return (
        daily.withColumn(
            "renamed", ~col("name").eqNullSafe(lag("name").over(date_window))
        )
        .withColumn("version", count_if("renamed").over(date_window).cast("int"))
        .groupBy(*entity_key, "version", "name")
        .agg(
            F.min("date_day").alias("valid_from"), F.max("date_day").alias("last_seen")
        )
        .withColumn("valid_to", lead("valid_from").over(version_window))
    )


def _get_distinct_names(
    ad_report: DataFrame, id_column: str, name_column: str
) -> DataFrame:
    return ad_report.select(id_column, name_column).distinct()


def _get_latest_names(
    ad_report: DataFrame, id_column: str, name_column: str
) -> DataFrame:
    latest = last_row(order=("date_day", name_column))[name_column]
    return (
        ad_report.filter(isnotnull(name_column))
        .groupBy(id_column)
        .agg(latest.alias(name_column))
    )
