"""Forecast daily sessions per site and channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    get,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
)

from clickweave.functions.measures import zero_if_null, total
from clickweave.sessions import measures
from clickweave.sessions.channels import Channels
from clickweave.sources.scratch import materialize

_SERIES_KEY = ("stream_id", "channel")

# Session count at which a site's day-of-week effect is shrunk by half.
_SEASONALITY_PRIOR_STRENGTH = 500


def daily_sessions(events: DataFrame, channels: Channels) -> DataFrame:
    """Count sessions by site, channel and start ``day``. Days without sessions have no row."""
    sessions = channels.assign(
        measures.aggregate_by_session(
            events, *measures.start(), measures.traffic_source()
        )
    )
    return sessions.groupBy(*_SERIES_KEY, col("session_start_date").alias("day")).agg(
        count("*").alias("sessions")
    )


def backtest(
    daily_counts: DataFrame, horizon_days: int = 14, half_life_days: float = 14.0
) -> DataFrame:
    """Forecast the last ``horizon_days`` from the preceding history and return forecasts alongside actuals.

    Each forecast is the exponentially weighted level of its series times a day-of-week factor. Most series are
    too sparse to show weekly seasonality, so the factor is pooled across all channels of the site.
    """
    daily_counts = materialize(daily_counts, "daily-sessions")
    first_day, last_day = daily_counts.agg(F.min("day"), F.max("day")).first()
    training_days = (
        max((last_day - first_day).days + 1 - horizon_days, 0) if last_day else 0
    )
    forecast_origin = date_sub(lit(last_day), horizon_days)

    # A day's weekly phase is its age modulo 7. Missing days count as zero, so denominators cover every calendar day.
    decay = 0.5 ** (1 / half_life_days)
    total_weight = sum(decay**age for age in range(training_days))
    days_in_phase = lit([len(range(phase, training_days, 7)) for phase in range(7)])
    age = datediff(forecast_origin, "day")
    site_window = Window.partitionBy("stream_id")
    sessions_by_phase = (
        total(when(age % 7 == phase, col("sessions"))) for phase in range(7)
    )
    series = (
        daily_counts.filter(age >= 0)
        .groupBy(*_SERIES_KEY)
        .agg(
            (F.sum(col("sessions") * F.pow(decay, age)) / total_weight).alias("level"),
            F.sum(F.sum("sessions")).over(site_window).alias("site_sessions"),
            array(
                *(F.sum(sessions).over(site_window) for sessions in sessions_by_phase)
            ).alias("site_sessions_by_phase"),
        )
    )

    phase = pmod(-col("ahead"), lit(7))
    site_sessions = col("site_sessions")
    phase_mean = try_divide(
        get("site_sessions_by_phase", phase), get(days_in_phase, phase)
    )
    deviation = zero_if_null(phase_mean * training_days / site_sessions - 1)
    seasonal_factor = 1 + deviation * site_sessions / (
        site_sessions + _SEASONALITY_PRIOR_STRENGTH
    )
    forecasts = series.withColumn(
        "ahead", explode(sequence(lit(1), lit(horizon_days)))
    ).select(
        *_SERIES_KEY,
        date_add(forecast_origin, "ahead").alias("day"),
        (col("level") * seasonal_factor).alias("forecast_sessions"),
    )
    return forecasts.join(daily_counts, [*_SERIES_KEY, "day"], "left").select(
        *_SERIES_KEY,
        col("day").alias("forecast_date"),
        zero_if_null("sessions").alias("actual_sessions"),
        "forecast_sessions",
    )
