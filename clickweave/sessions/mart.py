"""Session mart: metrics, attributes, the decoded source and ad IDs from the landing URL."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, when
from pyspark.sql.types import NumericType

from clickweave.ads.names import ID_PARAMETERS, AdNames
from clickweave.functions.columns import named
from clickweave.functions.traffic import decoded_source
from clickweave.functions.urls import query_parameter
from clickweave.keys import SESSION_KEY
from clickweave.sessions.tables import START_COLUMNS, attribute_columns, fact_columns
from clickweave.settings import DEFAULTS, Settings, SettingsError
from clickweave.sources.scratch import materialize


def session_mart(
    sessions: DataFrame, settings: Settings = DEFAULTS, ad_names: AdNames | None = None
) -> DataFrame:
    """Build the mart from session aggregates. With ``ad_names``, a session has one row per name combination."""
    attributes = [
        column for column in attribute_columns(settings) if column in sessions.columns
    ]
    # session_number is part of the logical join key between facts and attributes, so attributes are null without it.
    masked_attributes = {
        column: when(isnotnull("session_number"), named(column))
        for column in attributes
    }
    mart = sessions.withColumns(masked_attributes).select(
        *SESSION_KEY,
        *START_COLUMNS,
        *map(named, fact_columns(settings)),
        lit(1).cast("long").alias("sessions"),
        *(named(column) for column in attributes if column != "session_source"),
        decoded_source(col("session_source")).alias("session_source"),
        lit(None).alias("conversions"),
        "landing_page_location",
    )
    mart = _with_conversions(mart, settings.conversions_field)
    if not settings.landing_url_parameters:
        return mart

    url_param_columns = {
        f"session_{name}": query_parameter(
            landing_url(), name, settings.anchored_url_parameters
        )
        for name in settings.landing_url_parameters
    }
    mart = mart.withColumns(url_param_columns)
    return mart if ad_names is None else with_names(materialize(mart, "mart"), ad_names)


def with_names(
    mart: DataFrame, ad_names: AdNames, stays_wide: bool = True
) -> DataFrame:
    """Join campaign, ad group and ad names. Unmatched campaigns fall back to the tracked campaign name.

    Pass ``stays_wide=False`` if few columns are used downstream: three joins are then cheaper than rescanning the mart.
    """
    join_names = ad_names.attach_to_wide if stays_wide else ad_names.attach
    enriched = join_names(
        mart,
        SESSION_KEY,
        **{level: f"session_{name}" for level, name in ID_PARAMETERS.items()},
    )
    return enriched.select(
        *(named(column) for column in mart.columns if column != "session_campaign"),
        col("ad_name").alias("session_ad_name"),
        col("ad_group_name").alias("session_ad_group"),
        coalesce("campaign_name", "session_campaign").alias("session_campaign"),
    )


def landing_url() -> Column:
    """Return the landing URL from which a mart row's ad IDs are extracted."""
    return coalesce("landing_page_location", "landing_page")


def _with_conversions(mart: DataFrame, field: str) -> DataFrame:
    try:
        mart = mart.withColumn(
            "conversions", named(field) if field in mart.columns else expr(field)
        )
    except AnalysisException as error:
        raise SettingsError(
            f"conversions_field {field!r} is no column of the session table"
        ) from error
    if not isinstance(mart.schema["conversions"].dataType, NumericType):
        raise SettingsError(f"conversions_field {field!r} is not a number")
    return mart
