"""Site configuration, validated before any data is read."""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any

VALUE_TYPES = ("string_value", "int_value", "float_value", "double_value")
ORIGINS = ("event_params", "user_properties")

# Query parameters that carry ad IDs in landing page URLs.
AD_ID_PARAMETERS = ("ad_group_id", "ad_id", "utm_id")

_NAME_LIST_OPTIONS = (
    "property_ids",
    "excluded_url_parameters",
    "event_url_parameters",
    "listed_events",
    "conversion_events",
    "landing_url_parameters",
    "excluded_hosts",
    "models",
)
_PARAMETER_LIST_OPTIONS = (
    "default_parameters",
    "user_properties",
    "derived_user_properties",
    "derived_session_properties",
)


class SettingsError(ValueError):
    """Raised when settings are invalid or conflict with each other or with the tables they apply to."""


@dataclass(frozen=True)
class Parameter:
    """An event parameter or user property to extract into a column.

    ``value_type`` selects the single value field to read, and ``name`` overrides the column name.
    """

    key: str
    value_type: str = "string_value"
    name: str | None = None
    origin: str = "event_params"

    def __post_init__(self) -> None:
        if self.value_type not in VALUE_TYPES:
            raise SettingsError(
                f"value type of {self.key!r} must be one of {VALUE_TYPES}, not {self.value_type!r}"
            )
        if self.origin not in ORIGINS:
            raise SettingsError(
                f"origin of {self.key!r} must be one of {ORIGINS}, not {self.origin!r}"
            )

    @property
    def column(self) -> str:
        return self.name or self.key


@dataclass(frozen=True)
class Amount:
    """A monetary event parameter, which trackers may send in any of the numeric value fields."""

    key: str
    name: str | None = None

    @property
    def column(self) -> str:
        return self.name or self.key


@dataclass(frozen=True)
class ChannelRule:
    """A channel and its Spark SQL predicate (``when``) over ``source``, ``medium`` and ``source_category``.

    Before evaluation, source and medium are lowercased and trimmed, and a null medium becomes an empty string.
    """

    channel: str
    when: str


@dataclass(frozen=True)
class Settings:
    """Configuration for all jobs. See the README for a description of each option."""

    # Loading
    start_date: dt.date | None = None
    incremental_days: int | None = 3
    catch_up: bool = True
    full_refresh: bool = False
    backfill_days: int = 50
    models: tuple[str, ...] = ()
    property_ids: tuple[str, ...] = ()
    export_batch_ends: tuple[dt.date, ...] = ()

    # Streaming
    files_per_batch: int = 1000
    trigger_seconds: int | None = None

    # Events
    excluded_url_parameters: tuple[str, ...] = ()
    event_url_parameters: tuple[str, ...] = ()
    anchored_url_parameters: bool = False
    default_parameters: tuple[Parameter | Amount, ...] = ()
    event_parameters: Mapping[str, tuple[Parameter | Amount, ...]] = field(
        default_factory=dict
    )
    custom_event: str | None = None
    listed_events: tuple[str, ...] = ()

    # Clients and sessions
    user_properties: tuple[Parameter, ...] = ()
    derived_user_properties: tuple[Parameter, ...] = ()
    derived_session_properties: tuple[Parameter, ...] = ()
    conversion_events: tuple[str, ...] = ("purchase", "download")
    lookback_days: int = 30
    channel_rules: tuple[ChannelRule, ...] = ()

    # Session mart and paid reports
    conversions_field: str = "count_pageviews"
    landing_url_parameters: tuple[str, ...] | None = AD_ID_PARAMETERS
    map_names: bool = False
    latest_names_only: bool = False
    excluded_hosts: tuple[str, ...] = ()
    facebook_conversions: bool = False
    microsoft_conversions: bool = False
    keep_site_only_campaign_days: bool = False
    media_prior_share: float = 0.5

    def __post_init__(self) -> None:
        for option in _NAME_LIST_OPTIONS:
            names = getattr(self, option) or ()
            if isinstance(names, str) or not all(
                isinstance(name, str) for name in names
            ):
                raise SettingsError(f"{option} must be a list of texts, not {names!r}")
            if len(set(names)) != len(names):
                raise SettingsError(f"{option} lists a name twice: {names!r}")
        for option in dataclasses.fields(self):
            if isinstance(option.default, bool) and not isinstance(
                getattr(self, option.name), bool
            ):
                raise SettingsError(f"{option.name} must be true or false")
        _check_number("lookback_days", self.lookback_days, least=0)
        for option in ("backfill_days", "files_per_batch"):
            _check_number(option, getattr(self, option), least=1)
        for option in ("incremental_days", "trigger_seconds"):
            if getattr(self, option) is not None:
                _check_number(option, getattr(self, option), least=1)
        if (
            not isinstance(self.media_prior_share, int | float)
            or not self.media_prior_share > 0
        ):
            raise SettingsError(
                f"media_prior_share must be a positive number, not {self.media_prior_share!r}"
            )
        if list(self.export_batch_ends) != sorted(set(self.export_batch_ends)):
            raise SettingsError("export_batch_ends must be rising dates")
        if self.maps_names:
            missing = [
                name
                for name in AD_ID_PARAMETERS
                if name not in self.landing_url_parameters
            ]
            if missing:
                raise SettingsError(
                    f"map_names needs {missing} in landing_url_parameters"
                )

    @property
    def maps_names(self) -> bool:
        """Whether ad name lookup is enabled. It depends on URL parameter extraction, which supplies the IDs."""
        return self.map_names and self.landing_url_parameters is not None

    def with_purchases_and_ad_ids(self) -> Settings:
        """Return a copy with purchases and ad IDs enabled, for reports that need them regardless of site config."""
        return dataclasses.replace(
            self,
            conversion_events=tuple(
                dict.fromkeys(("purchase", *self.conversion_events))
            ),
            landing_url_parameters=tuple(
                dict.fromkeys((*AD_ID_PARAMETERS, *(self.landing_url_parameters or ())))
            ),
        )

    def require_names(self) -> None:
        """Raise ``SettingsError`` unless ad name lookup is enabled, as required by the paid reports."""
        if not self.maps_names:
            raise SettingsError(
                "the paid reports need map_names and landing_url_parameters"
            )

    def describe(self, options: Iterable[str]) -> str:
        """Serialize the given options to a string, used to detect config changes since a table was built."""
        return repr({option: getattr(self, option) for option in options})

    def required_property_ids(self) -> tuple[str, ...]:
        """Return ``property_ids``, raising ``SettingsError`` if it is empty."""
        if not self.property_ids:
            raise SettingsError("this job needs property_ids")
        return self.property_ids

    def required_incremental_days(self) -> int:
        """Return ``incremental_days``, raising ``SettingsError`` if it is None."""
        if self.incremental_days is None:
            raise SettingsError("this job needs incremental_days")
        return self.incremental_days

    def updated(self, overrides: Mapping[str, Any]) -> Settings:
        """Return a copy with ``overrides`` applied, parsing raw values such as those loaded from a TOML file."""
        unknown = sorted(
            set(overrides) - {option.name for option in dataclasses.fields(self)}
        )
        if unknown:
            raise SettingsError(f"unknown settings: {unknown}")
        return dataclasses.replace(
            self,
            **{name: _parse_option(name, value) for name, value in overrides.items()},
        )


def _check_number(option: str, value: Any, least: int) -> None:
    if not isinstance(value, int) or value < least:
        raise SettingsError(
            f"{option} must be a whole number from {least} on, not {value!r}"
        )


def _parse_option(name: str, value: Any) -> Any:
    if name == "user_properties":
        return _parse_parameters(
            [{**entry, "origin": "user_properties"} for entry in value]
        )
    if name in _PARAMETER_LIST_OPTIONS:
        return _parse_parameters(value)
    if name == "event_parameters":
        return {
            event_name: _parse_parameters(entries)
            for event_name, entries in value.items()
        }
    if name == "channel_rules":
        return _parse_channel_rules(value)
    if name == "landing_url_parameters" and value is False:
        return None
    if name == "start_date":
        return _parse_date(value)
    if name == "export_batch_ends":
        return tuple(map(_parse_date, value))
    return tuple(value) if isinstance(value, list) else value


def _parse_date(value: dt.date | str) -> dt.date:
    try:
        return dt.date.fromisoformat(str(value))
    except ValueError as error:
        raise SettingsError(f"{value!r} is no date") from error


def _parse_channel_rules(entries: list[Mapping[str, str]]) -> tuple[ChannelRule, ...]:
    try:
        return tuple(ChannelRule(**entry) for entry in entries)
    except TypeError as error:
        raise SettingsError(
            f"cannot read the channel rules {entries!r}: {error}"
        ) from error


def _parse_parameters(
    entries: list[Mapping[str, str]],
) -> tuple[Parameter | Amount, ...]:
    try:
        return tuple(
            (
                Amount(entry["amount"], entry.get("name"))
                if "amount" in entry
                else Parameter(**entry)
            )
            for entry in entries
        )
    except TypeError as error:
        raise SettingsError(
            f"cannot read the parameters {entries!r}: {error}"
        ) from error


DEFAULTS = Settings()
