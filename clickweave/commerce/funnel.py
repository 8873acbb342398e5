"""Funnel analysis: session progress through an ordered sequence of steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    col,
    collect_list,
    count_if,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from clickweave.events.staging import session_events
from clickweave.functions.ordering import EVENT_ORDER, first_row
from clickweave.keys import SESSION_KEY
from clickweave.operators.summaries import first_event, summarize
from clickweave.operators.timelines import SLICE, Timelines

PURCHASE_STEPS = (
    "view_item",
    "add_to_cart",
    "begin_checkout",
    "add_payment_info",
    "purchase",
)


def build_funnel(events: DataFrame, steps: Sequence[str] = PURCHASE_STEPS) -> DataFrame:
    """Compute the session count and conversion rate from the previous step, per device category and funnel step."""
    step_counts = array(
        *(count_if(col("reached") >= step) for step in range(len(steps) + 1))
    )
    per_device = (
        compute_session_progress(events, steps)
        .groupBy("device_category")
        .agg(step_counts.alias("reaching"))
    )
    per_step = per_device.select(
        "*", posexplode(lit(list(steps))).alias("before", "step_name")
    )
    step = col("before") + 1
    session_count = get("reaching", step)
    rate = try_divide(session_count, get("reaching", "before"))
    return per_step.select(
        "device_category",
        step.alias("step"),
        "step_name",
        session_count.alias("sessions"),
        rate.alias("step_rate"),
    )


def compute_session_progress(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Return each session with its ``device_category`` and the number of steps it ``reached``.

    Session slices are processed independently, without the progress of earlier slices. For each step, a slice records
    the lowest starting step from which its own events reach that step. These transitions are then applied in slice
    order to get the session's overall progress.
    """
    if len(set(steps)) != len(steps):
        raise ValueError(f"the steps of a funnel must differ: {steps}")
    timelines = Timelines.cut(
        _select_funnel_events(events, steps), SESSION_KEY, EVENT_ORDER
    )
    step_numbers = range(1, len(steps) + 1)

    preceding_window = timelines.window.rowsBetween(Window.unboundedPreceding, -1)
    event_origins = timelines.rows.withColumn("origin_1", when(col("step") == 1, 1))
    for step in step_numbers[1:]:
        origin = least(lit(step), F.min(f"origin_{step - 1}").over(preceding_window))
        event_origins = event_origins.withColumn(
            f"origin_{step}", when(col("step") == step, origin)
        )
    slices = event_origins.groupBy(*timelines.slice_keys).agg(
        first_row("device_category").alias("opening"),
        array(*(F.min(f"origin_{step}") for step in step_numbers)).alias("origins"),
    )

    def advance_progress(reached: Column, origins: Column) -> Column:
        return greatest(
            reached,
            *(when(origins[step - 1] <= reached + 1, step) for step in step_numbers),
        )

    slice_origins = sort_array(collect_list(struct(SLICE, "origins")))["origins"]
    return slices.groupBy(*reversed(SESSION_KEY)).agg(
        F.min("opening")["device_category"].alias("device_category"),
        aggregate(slice_origins, lit(0), advance_progress).alias("reached"),
    )


def _select_funnel_events(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Return the deduplicated funnel events, plus the first non-funnel event of each session."""
    step = array_position(lit(list(steps)), col("event_name")).cast("int")
    events_with_step = session_events(events).withColumns(
        {"step": step, "step_id": when(step > 0, col("event_id"))}
    )
    fields = {column: column for column in (*EVENT_ORDER, "step")} | {
        "device_category": "device.category"
    }
    return summarize(
        events_with_step, [*SESSION_KEY, "step_id"], [first_event(fields)]
    ).drop("step_id")
