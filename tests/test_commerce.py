"""Tests for items and transactions on hand-computed cases, and for funnels and baskets that split large groups."""

import itertools
import random
from collections import Counter

from clickweave.commerce import jobs
from clickweave.commerce.baskets import compute_item_pair_lift
from clickweave.commerce.funnel import PURCHASE_STEPS, compute_session_progress
from tests.building import day, event, flat, write_inputs
from tests.comparing import assert_rows_equal


def _steps_reached(names):
    step_count = 0
    for name in names:
        step_count += PURCHASE_STEPS[step_count : step_count + 1] == (name,)
    return step_count


def test_funnel_progress_is_exact_for_sessions_spanning_slices(spark):
    rng = random.Random(4)
    view, cart, checkout, payment, purchase = PURCHASE_STEPS
    sessions = [
        [name for name in PURCHASE_STEPS for _ in range(300)],
        [
            name
            for name in (purchase, cart, view, checkout, cart, payment)
            for _ in range(250)
        ],
        *(
            rng.choices((*PURCHASE_STEPS, "scroll", None), k=rng.randrange(1, 40))
            for _ in range(60)
        ),
    ]
    events = [
        event(name, position // 2, session=session_id)
        for session_id, names in enumerate(sessions)
        for position, name in enumerate(names)
    ]
    progress_df = compute_session_progress(
        flat(spark, rng.sample(events * 2, 2 * len(events))), PURCHASE_STEPS
    )
    assert_rows_equal(
        progress_df.select("session_id", "reached"),
        enumerate(map(_steps_reached, sessions)),
    )


def test_item_pair_lift_counts_all_pairs_in_large_baskets(spark):
    rng = random.Random(6)
    catalogue = [f"item {i}" for i in range(40)]
    baskets = [sorted(rng.sample(catalogue, size)) for size in (40, 23, 9, 5, 4, 2, 1)]
    events = [
        event(
            "purchase",
            transaction_id=str(i),
            items=[{"item_id": item} for item in basket_half * 2],
        )
        for i, basket in enumerate(baskets)
        for basket_half in (basket[::2], basket[1::2])
    ]
    item_counts = Counter(itertools.chain(*baskets))
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )
    expected = [
        (
            a,
            b,
            count,
            item_counts[a],
            item_counts[b],
            count * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), count in pair_counts.items()
    ]
    assert_rows_equal(
        compute_item_pair_lift(flat(spark, events), part_size=4), expected
    )


def _item(item_id, price=2.0, quantity=1, **extra_fields):
    return {"item_id": item_id, "price": price, "quantity": quantity, **extra_fields}


def test_item_is_abandoned_unless_purchased_after_last_add_to_cart(spark, tmp_path):
    events = [
        event("purchase", client="bought before", event_id=1, items=[_item("x")]),
        event(
            "add_to_cart",
            client="bought before",
            event_id=2,
            items=[_item("x", quantity=3)],
        ),
        event(
            "add_to_cart",
            client="bought after",
            event_id=3,
            items=[_item("x"), _item("y", price=None)],
        ),
        event("purchase", client="bought after", event_id=4, items=[_item("x")]),
        event("add_to_cart", client=None, event_id=5, items=[_item("x")]),
    ]
    abandoned_df = jobs.abandoned_cart_items(
        spark, write_inputs(tmp_path, web_events=events * 2)
    )
    assert_rows_equal(abandoned_df, [("x", 2, 1, 6.0), ("y", 1, 1, 0.0)])


def test_transaction_ledger_subtracts_all_refunds_from_first_purchase(spark, tmp_path):
    events = [
        event("purchase", event_id=2, transaction_id="t", value=99),
        event("purchase", event_id=1, client=None, transaction_id="t", value=10),
        event("refund", at=-1, event_id=3, transaction_id="t", value=12.5),
        event("refund", event_id=4, transaction_id="t"),
        event("purchase", event_id=5, transaction_id="T"),
        event("refund", event_id=6, transaction_id="never bought", value=1),
        event("purchase", event_id=7, transaction_id="", value=1),
    ]
    ledger_df = jobs.transaction_ledger(
        spark, write_inputs(tmp_path, web_events=events * 2)
    ).drop("stream_id")
    assert_rows_equal(
        ledger_df,
        [
            ("t", 1, day(0), None, 10.0, 2, 2, 12.5, -2.5),
            ("T", 5, day(0), "c", None, 1, 0, 0.0, None),
        ],
    )


def test_item_listed_twice_counts_as_one_purchase_and_keeps_latest_name(
    spark, tmp_path
):
    events = [
        event(
            "purchase",
            items=[
                _item("x", item_name="old"),
                _item("x", quantity=2, item_name="new"),
                _item("y"),
            ],
        ),
        event(
            "view_item",
            at=1,
            items=[_item("x"), _item("z", item_category="unsold"), _item(None)],
        ),
        event("refund", items=[_item("y"), _item("y", quantity=None)]),
    ]
    expected = [
        ("x", "new", None, 1, 0, 1, 3, 6.0, 0, 0.75),
        ("y", None, None, 0, 0, 1, 1, 2.0, 1, 0.25),
        ("z", None, "unsold", 1, 0, 0, 0, 0.0, 0, None),
    ]
    assert_rows_equal(
        jobs.item_performance(spark, write_inputs(tmp_path, web_events=events * 2)),
        expected,
    )
