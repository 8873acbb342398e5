"""Client segmentation by recency, activity and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from clickweave.functions.measures import total
from clickweave.keys import CLIENT_KEY
from clickweave.operators.k_means import k_means, nearest_centre
from clickweave.sessions import measures
from clickweave.sources.scratch import materialize

MEASURES = ("sessions", "page_views", "purchases", "revenue", "recency_days")


def compute_client_measures(events: DataFrame) -> DataFrame:
    """Compute ``MEASURES`` for each client with a session. Recency is relative to the dataset's latest session date."""
    sessions = measures.aggregate_by_session(
        events, *measures.start(), measures.page_views(), *measures.sales()
    )
    clients = sessions.groupBy(*CLIENT_KEY).agg(
        count("*").alias("sessions"),
        F.sum("count_pageviews").alias("page_views"),
        F.sum("purchase_count").alias("purchases"),
        total("sum_event_value_in_usd").alias("revenue"),
        F.max("session_start_date").alias("last_day"),
    )
    clients = materialize(clients, "clients")
    as_of_date = lit(clients.agg(F.max("last_day")).first()[0])
    return clients.withColumn("recency_days", datediff(as_of_date, "last_day")).drop(
        "last_day"
    )


def with_segments(clients: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add a ``segment`` column by running k-means on the log-transformed, standardised measures.

    Segments are numbered in ascending order of revenue so that labels are comparable across runs.
    """
    # Round so that floating-point noise in revenue sums cannot change a client's segment between runs.
    log_measures = [
        log1p(greatest(F.round(measure, 6), lit(0))) for measure in MEASURES
    ]
    stats = clients.agg(
        *(struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in log_measures)
    ).first()
    features = {
        f"standard_{measure}": (value - mean) / stddev
        for measure, value, (mean, stddev, has_variance) in zip(
            MEASURES, log_measures, stats
        )
        if has_variance
    }
    if not features:
        return clients.withColumn("segment", lit(0))

    scaled = clients.withColumns(features)
    centres = k_means(materialize(scaled.select(*features), "points"), num_segments)
    if "standard_revenue" in features:
        revenue = centres[:, list(features).index("standard_revenue")]
        centres = centres[revenue.round(6).argsort(kind="stable")]
    return scaled.select(
        *clients.columns, nearest_centre(list(features), centres).alias("segment")
    )
