"""Input table schemas and schema validation."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


class SchemaError(ValueError):
    """Raised when a table or required column is missing, or a column has the wrong type."""


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_TEXT = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE = DateType()
_VALUE_STRUCT = _struct(
    string_value=_TEXT, int_value=_LONG, float_value=FloatType(), double_value=_DOUBLE
)
_CAMPAIGN_DAY_FIELDS = dict(
    date_day=_DATE,
    platform=_TEXT,
    account_name=_TEXT,
    campaign_id=_TEXT,
    campaign_name=_TEXT,
)
_AD_FIELDS = dict(ad_group_id=_TEXT, ad_group_name=_TEXT, ad_id=_TEXT, ad_name=_TEXT)
_COST_FIELDS = dict(clicks=_LONG, impressions=_LONG, spend=_DOUBLE)
_CONVERSION_FIELDS = dict(conversions=_DOUBLE, conversions_value=_DOUBLE)

WEB_EVENTS = _struct(
    event_id=_LONG,
    exported_at=TimestampType(),
    event_date=_DATE,
    event_timestamp=_LONG,
    event_name=_TEXT,
    property_id=_TEXT,
    stream_id=_TEXT,
    user_pseudo_id=_TEXT,
    user_id=_TEXT,
    event_value_in_usd=_DOUBLE,
    event_params=ArrayType(_struct(key=_TEXT, value=_VALUE_STRUCT)),
    user_properties=ArrayType(
        _struct(key=_TEXT, value=_VALUE_STRUCT, set_timestamp_micros=_LONG)
    ),
    items=ArrayType(
        _struct(
            item_id=_TEXT,
            item_name=_TEXT,
            item_category=_TEXT,
            price=_DOUBLE,
            quantity=_LONG,
        )
    ),
    device=_struct(category=_TEXT, operating_system=_TEXT, browser=_TEXT),
    geo=_struct(country=_TEXT, region=_TEXT, city=_TEXT),
)

SCHEMAS = {
    "web_events": WEB_EVENTS,
    "ad_report": _struct(**_CAMPAIGN_DAY_FIELDS, **_AD_FIELDS, **_COST_FIELDS),
    "campaign_report": _struct(**_CAMPAIGN_DAY_FIELDS, **_COST_FIELDS),
    "google_ads_ad_report": _struct(date_day=_DATE, ad_id=_LONG, **_CONVERSION_FIELDS),
    "facebook_ads_ad_report": _struct(
        date_day=_DATE, ad_id=_LONG, **_CONVERSION_FIELDS
    ),
    "google_ads_campaign_report": _struct(
        date_day=_DATE, campaign_id=_LONG, **_CONVERSION_FIELDS
    ),
    "facebook_ads_campaign_report": _struct(
        date_day=_DATE, campaign_id=_LONG, **_CONVERSION_FIELDS
    ),
    "microsoft_ads_campaign_report": _struct(
        date_day=_DATE, campaign_id=_LONG, **_CONVERSION_FIELDS
    ),
    "source_categories": _struct(source=_TEXT, source_category=_TEXT),
    "channel_rules": _struct(
        rule_order=_LONG,
        channel=_TEXT,
        source=_TEXT,
        medium=_TEXT,
        source_category=_TEXT,
    ),
    "erasure_requests": _struct(user_id=_TEXT),
    "market_spend": _struct(
        market_id=_LONG, date_day=_DATE, platform=_TEXT, spend=_DOUBLE
    ),
    "market_sales": _struct(market_id=_LONG, date_day=_DATE, revenue=_DOUBLE),
    "spend_pauses": _struct(
        market_id=_LONG, platform=_TEXT, first_day=_DATE, last_day=_DATE
    ),
}


def check_schema(table_name: str, actual: StructType, expected: StructType) -> None:
    """Raise ``SchemaError`` if a field at any depth is missing or has the wrong type. Extra fields are allowed."""
    mismatches = list(_find_mismatches(table_name, actual, expected))
    if mismatches:
        raise SchemaError("; ".join(mismatches))


def _find_mismatches(path: str, actual: DataType, expected: DataType) -> Iterator[str]:
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        for field in expected:
            if field.name in actual.names:
                yield from _find_mismatches(
                    f"{path}.{field.name}", actual[field.name].dataType, field.dataType
                )
            else:
                yield f"{path}.{field.name} is missing"
    elif isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        yield from _find_mismatches(path, actual.elementType, expected.elementType)
    elif actual != expected:
        yield f"{path} is {actual.simpleString()}, not {expected.simpleString()}"
