"""Tests for settings parsing and validation, which run before any data is read."""

import datetime as dt
import tomllib

import pytest

from clickweave import Amount, Parameter, Settings, SettingsError


@pytest.mark.parametrize(
    "options",
    [
        {"map_names": True, "landing_url_parameters": ["utm_id", "ad_id"]},
        {"excluded_hosts": "test.example"},
        {"conversion_events": ["purchase", "purchase"]},
        {"lookback_days": -1},
        {"lookback_days": "30"},
        {"incremental_days": 0},
        {"map_names": "false"},
        {"start_date": "yesterday"},
        {"export_batch_ends": ["2024-02-01", "2024-01-01"]},
        {"default_parameters": [{"key": "a", "value_type": "bool_value"}]},
        {"default_parameters": [{"key": "a", "rename": "b"}]},
        {"look_back_days": 7},
    ],
)
def test_rejects_invalid_settings(options):
    with pytest.raises(SettingsError):
        Settings().updated(options)


def test_disabling_url_extraction_disables_name_mapping():
    assert (
        not Settings(map_names=True)
        .updated({"landing_url_parameters": False})
        .maps_names
    )


def test_parses_settings_from_toml():
    toml_text = """
        start_date = "20240108"
        property_ids = ["1", "2"]
        user_properties = [{key = "level", value_type = "int_value"}]
        [event_parameters]
        refund = [{key = "reason", name = "why"}, {amount = "value"}]
    """
    assert Settings().updated(tomllib.loads(toml_text)) == Settings(
        start_date=dt.date(2024, 1, 8),
        property_ids=("1", "2"),
        user_properties=(Parameter("level", "int_value", origin="user_properties"),),
        event_parameters={"refund": (Parameter("reason", name="why"), Amount("value"))},
    )
