"""Parse raw tracker URLs, which are often incomplete. Values are never URL-decoded."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    right,
    substr,
    substring_index,
    when,
)

# A parameter value ends at the first of these delimiters.
_VALUE_PATTERN = r"([^&|?#]*)"

# Possessive quantifiers skip whitespace, scheme and user info, so backtracking never captures them as the host.
_HOST_PATTERN = (
    r"^\s*+"
    r"(?:[A-Za-z][A-Za-z0-9+.\-]*://|//)?+"
    r"(?:[^/?#\s@]*@)?+"
    r"(\[[^\]/?#\s]*\]|[^/?#\s:]*)"
)


def query_parameter(url: Column, name: str, anchored: bool = False) -> Column:
    """Extract the possibly empty value after the first ``name=``, or null if there is no match.

    The name can match the suffix of a longer one, so ``lead_id=9`` returns 9 for ``ad_id``. With ``anchored`` it must
    directly follow ``?``, ``&`` or ``#``.
    """
    has_parameter = (
        url.rlike(_parameter_pattern(name, anchored))
        if anchored
        else url.contains(f"{name}=")
    )
    return when(has_parameter, query_parameter_or_empty(url, name, anchored))


def query_parameter_or_empty(url: Column, name: str, anchored: bool = False) -> Column:
    """Extract a value like ``query_parameter``, but return an empty string if the parameter is missing.

    The URL is evaluated only once, which makes this suitable for filters.
    """
    return regexp_extract(url, _parameter_pattern(name, anchored), 1)


def is_parameter_suffix_match(url: Column, name: str) -> Column:
    """Check whether the first ``name=`` in the URL is only the suffix of a longer parameter name."""
    preceding_char = right(substring_index(url, f"{name}=", 1), lit(1))
    return url.contains(f"{name}=") & ~preceding_char.isin("?", "&", "#")


def strip_query_and_fragment(url: Column) -> Column:
    """Remove the query string and fragment from a URL."""
    return substring_index(_strip_fragment(url), "?", 1)


def query_string(url: Column) -> Column:
    """Extract the text between the first ``?`` and the fragment, or an empty string if the URL has no query."""
    return substr(_strip_fragment(url), length(strip_query_and_fragment(url)) + 2)


def remove_query_parameters(url: Column, names: Sequence[str]) -> Column:
    """Remove the named query parameters. A URL that contains none of them is returned unchanged."""
    if not names:
        return url
    names_pattern = "(?:" + "|".join(re.escape(name) for name in names) + ")"
    has_excluded_parameter = url.rlike(
        rf"^[^?#]*+\?(?:[^#]*&)?{names_pattern}(?:[=&#]|\z)"
    )
    excluded_or_empty_pattern = rf"&(?:{names_pattern}(?:=[^&]*)?)?(?=&|\z)"
    filtered_query = regexp_replace(
        concat(lit("&"), query_string(url)), excluded_or_empty_pattern, ""
    )
    fragment = substr(url, length(_strip_fragment(url)) + 1)
    cleaned_url = concat(
        strip_query_and_fragment(url),
        regexp_replace(filtered_query, "^&", "?"),
        fragment,
    )
    return when(has_excluded_parameter, cleaned_url).otherwise(url)


def host_of(url: Column) -> Column:
    """Extract the host in its original case, without user info or port, or null if absent. The scheme is optional."""
    return nullif(regexp_extract(url, _HOST_PATTERN, 1), lit(""))


def has_allowed_host(url: Column, excluded_hosts: Sequence[str]) -> Column:
    """Check that a landing URL's host is not in ``excluded_hosts``.

    An empty list allows every URL. Otherwise null URLs are allowed and URLs without a host are rejected.
    """
    if not excluded_hosts:
        return lit(True)
    return url.isNull() | ~regexp_extract(url, _HOST_PATTERN, 1).isin(
        "", *excluded_hosts
    )


def _parameter_pattern(name: str, anchored: bool) -> str:
    return ("[?&#]" if anchored else "") + re.escape(name) + "=" + _VALUE_PATTERN


def _strip_fragment(url: Column) -> Column:
    return substring_index(url, "#", 1)
