"""Normalize traffic source and ad platform names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, regexp_replace, when

DIRECT_SOURCE = "(direct)"
DIRECT_MEDIUM = "(none)"

# Short source codes populated by ad platform URL templates, keyed by network.
SOURCE_CODES = {
    "google": ("g", "s", "d", "vp"),
    "youtube": ("ytv",),
    "instagram": ("ig",),
    "facebook": ("an", "msg", "fb"),
}


def decoded_source(source: Column) -> Column:
    """Map a short source code to its network, leaving other sources unchanged. Matching is case-sensitive."""
    return coalesce(
        *(
            when(source.isin(*codes), network)
            for network, codes in SOURCE_CODES.items()
        ),
        source,
    )


def normalize_source(source: Column) -> Column:
    """Normalize a source name to match the campaign report."""
    return when(source == "facebook", "meta").otherwise(source)


def report_platform(platform: Column) -> Column:
    """Normalize a platform name to match the campaign report, e.g. ``Facebook_Ads`` becomes ``meta_Ads``."""
    return regexp_replace(platform, "(?i)facebook", "meta")
