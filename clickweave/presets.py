"""Default job settings, matching the shops' tracking plan."""

from __future__ import annotations

import dataclasses

from clickweave.settings import Amount, ChannelRule, Parameter, Settings

# The staging site and the payment provider, whose sessions are not ad-driven traffic.
INTERNAL_HOSTS = ("staging.fernmoor.example", "pay.cardlantern.example")

_MEMBERSHIP_LEVEL = Parameter("membership_level", "int_value", origin="user_properties")
_LATEST_PAGE = Parameter("page_location", name="most_recent_page_location")
_LATEST_SEARCH = Parameter("search_term", name="most_recent_search_term")
_MONETARY_PARAMETERS = (Parameter("currency"), Amount("value"))
_RECOMMENDED_PARAMETERS = {
    "login": (Parameter("method"),),
    "sign_up": (Parameter("method"),),
    "search": (Parameter("search_term"),),
    "refund": (Parameter("transaction_id"), *_MONETARY_PARAMETERS),
    "generate_lead": _MONETARY_PARAMETERS,
    "add_to_cart": _MONETARY_PARAMETERS,
    "begin_checkout": _MONETARY_PARAMETERS,
    "add_payment_info": _MONETARY_PARAMETERS,
}
_ENGAGEMENT_TIME = Parameter("engagement_time_msec", "int_value")
_AUTOMATIC_PARAMETERS = {
    "first_visit": (Parameter("page_referrer"),),
    "session_start": (
        Parameter("page_referrer"),
        Parameter("session_number", "int_value"),
    ),
    "scroll": (_ENGAGEMENT_TIME,),
    "user_engagement": (_ENGAGEMENT_TIME,),
    "download": (Parameter("file_name"),),
}

WITHOUT_CLICK_IDS = Settings(excluded_url_parameters=("gclid", "fbclid", "_ga"))

CLICK_ID_COLUMNS = Settings(event_url_parameters=("gclid", "fbclid", "keyword"))

PAGE_VIEW_PARAMETERS = Settings(
    event_parameters={
        "page_view": (
            Parameter("clean_event"),
            Parameter("country_code", "int_value", name="country"),
        )
    }
)

SIZE_GUIDE_EVENT = Settings(
    custom_event="size_guide_open",
    default_parameters=(Parameter("country_code", "int_value"),),
    event_parameters={
        "size_guide_open": (
            Parameter("guide_name"),
            Parameter("fit_score", "float_value"),
        )
    },
)

RECOMMENDED_EVENTS = Settings(
    listed_events=tuple(_RECOMMENDED_PARAMETERS),
    event_parameters=_RECOMMENDED_PARAMETERS,
)

AUTOMATIC_EVENTS = Settings(
    listed_events=tuple(_AUTOMATIC_PARAMETERS),
    default_parameters=(Parameter("page_location"),),
    event_parameters=_AUTOMATIC_PARAMETERS,
)

SESSION_PROPERTIES = Settings(
    derived_session_properties=(
        _LATEST_PAGE,
        _LATEST_SEARCH,
        Parameter("first_open_time", "int_value", origin="user_properties"),
        _MEMBERSHIP_LEVEL,
    )
)

PURCHASES = Settings(conversion_events=("purchase",))

CLIENT_PROPERTIES = Settings(
    conversion_events=("purchase",),
    user_properties=(
        _MEMBERSHIP_LEVEL,
        Parameter("account_status", origin="user_properties"),
    ),
    derived_user_properties=(
        _LATEST_PAGE,
        _LATEST_SEARCH,
        Parameter("country_code", "int_value", name="most_recent_country_code"),
    ),
)

ALL_CONVERSIONS = dataclasses.replace(
    CLIENT_PROPERTIES, conversion_events=("purchase", "download")
)

STORED_MODELS = Settings(
    models=("session_facts", "session_dim", "client_dim", "sessions_mart")
)

_PAID_CONDITION = "(medium LIKE '%cp%' OR medium LIKE 'paid%' OR medium = 'ppc')"
_SOCIAL_CONDITION = "(source_category = 'social' OR source RLIKE 'facebook|instagram')"

CHANNEL_PATTERNS = Settings(
    channel_rules=(
        ChannelRule(
            "Direct", "source = '(direct)' AND medium IN ('(none)', '(not set)')"
        ),
        ChannelRule("Paid Social", f"{_PAID_CONDITION} AND {_SOCIAL_CONDITION}"),
        ChannelRule(
            "Paid Search",
            f"{_PAID_CONDITION} AND (source_category = 'search' OR source IN ('g', 's'))",
        ),
        ChannelRule("Paid Other", _PAID_CONDITION),
        ChannelRule("Display", "medium = 'banner'"),
        ChannelRule("Email", "source LIKE 'newsletter%' OR medium LIKE '%mail'"),
        ChannelRule("Organic Social", _SOCIAL_CONDITION),
        ChannelRule(
            "Organic Search", "source_category = 'search' OR medium = 'organic'"
        ),
        ChannelRule(
            "Referral",
            "medium IN ('referral', 'affiliate') AND source NOT LIKE '%.cardlantern.example'",
        ),
    )
)

UNTAGGED_SITE = Settings(
    landing_url_parameters=None, conversions_field="purchase_count"
)

WITHOUT_INTERNAL_HOSTS = Settings(excluded_hosts=INTERNAL_HOSTS)

MAPPED_NAMES = Settings(map_names=True)

LATEST_NAMES = Settings(map_names=True, latest_names_only=True)

ALL_PLATFORMS = Settings(facebook_conversions=True, microsoft_conversions=True)

ALL_TRAFFIC = Settings(map_names=True, keep_site_only_campaign_days=True)

ALL_REPORT_OPTIONS = Settings(
    map_names=True,
    conversions_field="purchase_count",
    excluded_hosts=INTERNAL_HOSTS,
    facebook_conversions=True,
    microsoft_conversions=True,
)
