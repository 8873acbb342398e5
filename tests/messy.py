"""Generate small synthetic tables with frequent ties, nulls, duplicates and malformed strings."""

from __future__ import annotations

import datetime as dt
import random

from clickweave.commerce.funnel import PURCHASE_STEPS
from clickweave.functions.times import MICROS_PER_DAY, MICROS_PER_MINUTE
from tests.building import cost_row, day, entries, event

_IDS = ("1", "2", "3", "12a", "90071992547409931", "", None)
_NAMES = ("Spring", "spring", "Spring ", "Früh", "\U0001f600", "Ａ", "", None)
_SOURCES = (
    "(direct)",
    "(direct)",
    "(Direct)",
    "g",
    "fb",
    "facebook",
    "ytv",
    'news, "weekly"',
    "",
    None,
    None,
    None,
)
_MEDIUMS = ("cpc", "CPC", "banner", "paid_ſocial", "(none)", "email", "", None)
_EVENT_NAMES = (
    *("page_view",) * 6,
    *PURCHASE_STEPS * 2,
    *(
        "refund",
        "download",
        "session_start",
        "first_visit",
        "login",
        "search",
        "size_guide_open",
        "Purchase",
        "",
        None,
    ),
)
_PAGES = (
    "https://shop.example/",
    "https://shop.example/ü\n\U0001f600",
    "https://staging.fernmoor.example/a",
    "Staging.Fernmoor.Example",
    " \thttps://user:pw@pay.cardlantern.example:8443/b",
    "//a@b@[::1]:80",
    "http://[::1]:80/",
    "http://[oops/",
    "https://",
    "/path",
    "",
)
_QUERY_PIECES = "gclid=x&my_gclid=1&_ga&fbclid=&keyword=a+b|c&lead_id=2&prev_utm_id=3&=v&a=b=?&".split(
    "&"
)
_OFFSETS = (
    0,
    0,
    1,
    30 * MICROS_PER_MINUTE,
    30 * MICROS_PER_MINUTE + 1,
    60 * MICROS_PER_MINUTE + 1,
    90 * MICROS_PER_MINUTE + 2,
    MICROS_PER_DAY - 1,
)
_DAYS = (0, 0, 1, 7, 8, 30, 31, 37, 38, 58, 59, 60, 61, 62)


def generate_messy_tables(seed: int, num_events: int = 900) -> dict[str, list[dict]]:
    """Generate random rows for every input table, skewed so that about a third of the events belong to one client."""
    rng = random.Random(seed)
    event_ids = rng.sample(range(-(1 << 20), 1 << 20), num_events)
    tables = {
        "web_events": [_random_event(rng, event_id) for event_id in event_ids],
        "ad_report": [
            _random_cost_row(rng, "campaign", "ad_group", "ad") for _ in range(25)
        ],
        "campaign_report": [_random_cost_row(rng, "campaign") for _ in range(600)],
        "source_categories": [
            {
                "source": source,
                "source_category": rng.choice(
                    ("search", "social", ' a,\r\n"b"\\', "", None)
                ),
            }
            for source in rng.choices(
                [source for source in _SOURCES if source is not None], k=12
            )
        ],
    }
    for table in (
        "google_ads_ad",
        "facebook_ads_ad",
        "google_ads_campaign",
        "facebook_ads_campaign",
    ):
        tables[f"{table}_report"] = [_random_conversion_row(rng) for _ in range(120)]
    tables["microsoft_ads_campaign_report"] = [
        _random_conversion_row(rng) for _ in range(120)
    ]
    for rows in tables.values():
        rows.extend(rng.choices(rows, k=len(rows) // 5))
        rng.shuffle(rows)
    return tables | {
        "channel_rules": [
            _random_channel_rule(rng, rule_order)
            for rule_order in rng.sample(range(-50, 50), 8)
        ]
    }


def _random_event(rng: random.Random, event_id: int) -> dict:
    choice = rng.choice
    day_offset = choice(_DAYS)
    event_params = {
        "session_id": choice((1, 2, 2, day_offset, day_offset, -5, "1", None)),
        "session_number": choice((1, 1, 2, None, None)),
        "page_location": _random_url(rng),
        "page_referrer": _random_url(rng),
        "source": choice(_SOURCES),
        "medium": choice(_MEDIUMS),
        "entrances": choice((1, 0, "1", None)),
        "country_code": choice((7, 8, None, None)),
        "transaction_id": choice(_IDS),
        "value": choice((12, 3.25, "9", None)),
        **{
            key: choice(_NAMES)
            for key in (
                "campaign",
                "content",
                "term",
                "method",
                "search_term",
                "currency",
            )
        },
    }
    user_properties = {
        "membership_level": choice((1, 2, "3", None, None)),
        "account_status": choice(("on", "", 4, None, None)),
    }
    row = event(
        choice(_EVENT_NAMES),
        at=day_offset * MICROS_PER_DAY + choice(_OFFSETS),
        client=choice(
            (
                "kiosk",
                f"c{rng.randrange(25)}",
                choice(("", "m1", "1:s", f"c{rng.randrange(25)}", None)),
            )
        ),
        event_id=event_id,
        event_date=day(min(day_offset + choice((0, 0, 0, 0, 1, -1, 40)), max(_DAYS))),
        property_id=choice(("007", "a/b=c", "")),
        stream_id=choice(("s", "s", "s:1")),
        user_id=choice((f"m{rng.randrange(90)}", "", *(None,) * 8)),
        event_value_in_usd=choice((10.5, 0.0, -2.25, None, None, None)),
        event_params=_corrupt_entries(rng, entries(event_params)),
        user_properties=_corrupt_entries(rng, entries(user_properties)),
        items=_corrupt_entries(
            rng, [_random_item(rng) for _ in range(choice((0, 1, 2)))]
        ),
        device=choice(
            ({"category": "mobile", "browser": "b"}, {"category": "desktop"}, {}, None)
        ),
        geo=choice(({"country": "A", "city": "a"}, {"country": "B"}, {}, None)),
    )
    return row | {
        "exported_at": row["exported_at"] + dt.timedelta(days=choice((0, 0, 0, 3, 30)))
    }


def _corrupt_entries(
    rng: random.Random, records: list[dict]
) -> list[dict | None] | None:
    duplicates = [
        entry | {"value": rng.choice(({"float_value": 0.5}, {}, None))}
        for entry in records
    ]
    records = records + [
        entry for entry in (*duplicates, {}, None) if rng.random() < 0.08
    ]
    rng.shuffle(records)
    return None if rng.random() < 0.03 else records


def _random_url(rng: random.Random) -> str | None:
    if rng.random() < 0.2:
        return None
    tracking_params = [
        f"{name}={rng.choice(_IDS) or ''}"
        for name in ("utm_id", "ad_group_id", "ad_id")
    ]
    query_params = [
        *rng.sample(tracking_params, rng.randrange(4)),
        *rng.choices(_QUERY_PIECES, k=rng.randrange(3)),
    ]
    rng.shuffle(query_params)
    query = rng.choice("???#") + "&".join(query_params) if query_params else ""
    return rng.choice(_PAGES) + query + rng.choice(("", "", "", "#top?gclid=1", "\n"))


def _random_item(rng: random.Random) -> dict:
    return {
        "item_id": rng.choice((*_NAMES, *map(str, range(30)))),
        "item_name": rng.choice(_NAMES),
        "item_category": rng.choice(("toys", "", None, None)),
        "price": rng.choice((2.5, 4.0, 0.0, None)),
        "quantity": rng.choice((1, 3, -1, None)),
    }


def _random_cost_row(rng: random.Random, *levels: str) -> dict:
    return cost_row(
        rng.choice((*_DAYS, *range(16))),
        rng.choice(("google_ads", "facebook_ads", "FaceBook_facebook")),
        account_name=rng.choice(_NAMES),
        **{f"{level}_id": rng.choice(_IDS) for level in levels},
        **{f"{level}_name": rng.choice(_NAMES) for level in levels},
        clicks=rng.choice((0, 3, 40, None)),
        impressions=rng.choice((0, 100, None)),
        spend=rng.choice((0.0, 0.125, -0.375, 7.5, 90.25, None)),
    )


def _random_conversion_row(rng: random.Random) -> dict:
    entity_id = rng.choice((1, 2, 12, 90071992547409931))
    metrics = {
        name: rng.choice((0.0, 1.5, 20.0, None))
        for name in ("conversions", "conversions_value")
    }
    return {
        "date_day": day(rng.choice(_DAYS)),
        "ad_id": entity_id,
        "campaign_id": entity_id,
        **metrics,
    }


def _random_channel_rule(rng: random.Random, rule_order: int) -> dict:
    condition_values = {
        "source": _SOURCES[:-3],
        "medium": _MEDIUMS[:-1],
        "source_category": ("search", "social", ""),
    }
    fields = rng.sample(list(condition_values), rng.choice((1, 1, 2)))
    channel = rng.choice(("Paid", "Social", "Direct", "converted", "A > B", ""))
    return {
        "rule_order": rule_order,
        "channel": channel,
        **{field: rng.choice(condition_values[field]) for field in fields},
    }
