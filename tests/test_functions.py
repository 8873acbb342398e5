"""Edge-case tests for column expressions."""

import datetime as dt
import random

import pytest
from pyspark.sql.functions import col

from clickweave.functions import times, traffic, urls
from clickweave.functions.measures import to_cents
from clickweave.functions.parameters import amount, parameter
from clickweave.sources.tables import small_table
from tests.building import event, make_input_df


@pytest.fixture
def results(spark):
    """Return a helper that applies a column function and maps each input value to its result."""

    def evaluate(column_fn, values, data_type="string"):
        df = small_table(spark, [(value,) for value in values], f"value {data_type}")
        return dict(df.select("value", column_fn(col("value"))).collect())

    return evaluate


def test_query_parameter_returns_first_match_without_decoding(results):
    expected = {
        "/?ad_id=7&x": "7",
        "/?lead_id=9&ad_id=7": "9",
        "/?ad_id=&x=1": "",
        "/#ad_id=3|4": "3",
        "/?ad_id=a%20b+c?d": "a%20b+c",
        "/?AD_ID=7": None,
        "/?ad_group_id=7": None,
        None: None,
    }
    assert results(lambda url: urls.query_parameter(url, "ad_id"), expected) == expected


def test_anchored_query_parameter_ignores_suffix_matches(results):
    expected = {"/?lead_id=9&ad_id=7": "7", "/?lead_id=9": None, "ad_id=1": None}
    assert (
        results(lambda url: urls.query_parameter(url, "ad_id", anchored=True), expected)
        == expected
    )


def test_query_parameter_escapes_regex_characters_in_name(results):
    expected = {"/?a.b[]=1": "1", "/?axb[]=1": None}
    assert results(lambda url: urls.query_parameter(url, "a.b[]"), expected) == expected


def test_extracts_host_from_url(results):
    # The username and password are dummy test values.
    expected = {
        "https://www.Shop.example/x": "www.Shop.example",
        "shop.example?x=@y": "shop.example",
        " \t//user:pw@a.example:80/p": "a.example",
        "http://[::1]:80/": "[::1]",
        "not a url": "not",
        "https://": None,
        "https://user@": None,
        "/path": None,
        "": None,
        None: None,
    }
    assert results(urls.host_of, expected) == expected


def test_host_exclusion_drops_hostless_urls_but_keeps_nulls(results):
    expected = {
        "https://test.example/": False,
        "https://Test.example/": True,
        "/path": False,
        "": False,
        None: True,
    }
    assert (
        results(lambda url: urls.has_allowed_host(url, ["test.example"]), expected)
        == expected
    )
    assert all(results(lambda url: urls.has_allowed_host(url, []), expected).values())


def _remove_query_params(url, excluded_names):
    url_without_fragment, hash_sign, fragment = url.partition("#")
    base_url, question_mark, query = url_without_fragment.partition("?")
    params = query.split("&") if question_mark else []
    retained_params = [
        param for param in params if param.partition("=")[0] not in excluded_names
    ]
    if retained_params == params:
        return url
    query = "&".join(filter(None, retained_params))
    return base_url + ("?" + query if query else "") + hash_sign + fragment


def test_remove_query_parameters_matches_python_reference(results):
    rng = random.Random(1)
    excluded_names = ("gclid", "_ga")
    tokens = (
        "?",
        "?",
        "&",
        "&",
        "&",
        "=",
        "#",
        "gclid",
        "gclid",
        "_ga",
        "c",
        "\n",
        "ü\U0001f600",
    )
    raw_urls = {"".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(5000)}
    cleaned_urls = results(
        lambda url: urls.remove_query_parameters(url, excluded_names), raw_urls
    )
    assert cleaned_urls == {
        raw_url: _remove_query_params(raw_url, excluded_names) for raw_url in raw_urls
    }


def test_source_codes_are_decoded_by_exact_match(results):
    expected = {
        "g": "google",
        "vp": "google",
        "ytv": "youtube",
        "ig": "instagram",
        "msg": "facebook",
    }
    expected |= {"G": "G", "fb ": "fb ", "": "", None: None}
    assert results(traffic.decoded_source, expected) == expected


def test_report_platform_replaces_facebook_with_meta_case_insensitively(results):
    expected = {
        "Facebook_Ads": "meta_Ads",
        "facebook/FACEBOOK": "meta/meta",
        "google_ads": "google_ads",
    }
    assert results(traffic.report_platform, expected) == expected


def test_to_cents_rounds_half_away_from_zero(results):
    expected = {0.125: 13, -0.125: -13, 1.005: 101, 0.004: 0, None: None}
    assert results(lambda _: to_cents("value"), expected, "double") == expected


def test_utc_hour_and_date_handle_timestamps_before_and_after_epoch(results):
    assert results(times.utc_hour, [0, times.MICROS_PER_HOUR - 1, -1], "bigint") == {
        0: 0,
        times.MICROS_PER_HOUR - 1: 0,
        -1: 23,
    }
    assert results(times.utc_date, [0, -1], "bigint") == {
        0: dt.date(1970, 1, 1),
        -1: dt.date(1969, 12, 31),
    }


@pytest.mark.parametrize(
    "listed, number, money",
    [
        (None, None, None),
        ([None, {}, {"key": "n", "value": {"int_value": 1}}], 1, 1.0),
        (
            [
                {"key": "n", "value": {"string_value": "1"}},
                {"key": "n", "value": {"int_value": 2}},
            ],
            None,
            None,
        ),
        ([{"key": "n"}, {"key": "N", "value": {"int_value": 2}}], None, None),
        ([{"key": "n", "value": {"int_value": 1, "float_value": 0.5}}], 1, 0.5),
    ],
)
def test_parameter_lookup_uses_only_first_entry_for_key(spark, listed, number, money):
    events_df = make_input_df(spark, "web_events", [event(event_params=listed)])
    assert events_df.select(parameter("n", "int_value"), amount("n")).first() == (
        number,
        money,
    )
