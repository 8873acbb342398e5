"""Active client counts and cohort retention.

Each client is first aggregated to a set of active days or weeks, whose size is bounded by the date range regardless
of the client's event volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_set,
    count,
    date_add,
    datediff,
    explode,
    inline,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from clickweave.functions.measures import safe_divide
from clickweave.functions.ordering import first_row
from clickweave.functions.times import week_start
from clickweave.keys import CLIENT_KEY
from clickweave.sessions import measures
from clickweave.sessions.channels import Channels


def build_retention_cohorts(events: DataFrame, channels: Channels) -> DataFrame:
    """Compute the share of clients that start a session each week, by the week and channel of their first session."""
    sessions = measures.aggregate_by_session(
        events, *measures.start(), measures.traffic_source()
    )
    order = ("session_start_date", "session_start_timestamp", "session_id")
    clients = sessions.groupBy(*CLIENT_KEY).agg(
        first_row("session_source", "session_medium", order=order).alias("first"),
        collect_set(week_start("session_start_date")).alias("weeks"),
    )
    cohort_activity = (
        channels.assign(clients.select("first.*", "weeks"))
        .select(
            week_start("session_start_date").alias("cohort_week"),
            "channel",
            explode("weeks").alias("week"),
        )
        .groupBy(
            "cohort_week",
            "channel",
            (datediff("week", "cohort_week") / 7).cast("int").alias("week_number"),
        )
        .agg(count("*").alias("active_clients"))
    )
    # Every client in a cohort is active in its first week, so the maximum weekly count is the cohort size.
    cohort_clients = F.max("active_clients").over(
        Window.partitionBy("cohort_week", "channel")
    )
    return cohort_activity.withColumn("cohort_clients", cohort_clients).withColumn(
        "retention", col("active_clients") / col("cohort_clients")
    )


def count_rolling_active_clients(
    events: DataFrame, window_sizes: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Compute exact active client counts over rolling windows of ``window_sizes`` days, per site and day with events.

    Each active day emits a +1 delta, then a -1 when it leaves the window or the client is next active, whichever is
    earlier. The counts are running sums of these deltas, which avoids exploding each client to every day of a window.
    """
    clients = events.groupBy(*CLIENT_KEY).agg(
        sort_array(collect_set("event_date")).alias("days")
    )
    next_days = F.slice("days", 2, F.size("days")).alias("next_days")
    gap = least(datediff("next_day", "day"), lit(max(window_sizes))).alias("gap")
    intervals = (
        clients.select(
            *CLIENT_KEY, inline(arrays_zip("days", next_days)).alias("day", "next_day")
        )
        .groupBy("stream_id", "day", gap)
        .agg(count("user_pseudo_id").alias("clients"))
    )

    def build_delta(window_size: int, day: Column, sign: int) -> Column:
        return struct(
            day.alias("event_date"),
            lit(window_size).alias("span"),
            lit(sign).alias("sign"),
        )

    increments = [build_delta(size, col("day"), 1) for size in window_sizes]
    decrements = [
        build_delta(size, date_add("day", least("gap", lit(size))), -1)
        for size in window_sizes
    ]
    columns = {size: f"active_{size}d" for size in window_sizes}
    client_delta = col("sign") * col("clients")
    daily_deltas = (
        intervals.select(
            "stream_id", "clients", inline(array(*increments, *decrements))
        )
        .groupBy("stream_id", "event_date")
        .agg(
            (F.max("sign") > 0).alias("has_events"),
            *(
                F.sum(when(col("span") == size, client_delta)).alias(column)
                for size, column in columns.items()
            ),
        )
    )
    cumulative_window = Window.partitionBy("stream_id").orderBy("event_date")
    return (
        daily_deltas.withColumns(
            {
                column: F.sum(column).over(cumulative_window)
                for column in columns.values()
            }
        )
        .filter("has_events")
        .drop("has_events")
        .withColumn(
            "stickiness",
            safe_divide(columns[min(window_sizes)], columns[max(window_sizes)]),
        )
    )
