"""Approximate campaign reach and audience overlap between channels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    posexplode,
    size,
    sort_array,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

from clickweave.functions.columns import is_non_empty
from clickweave.functions.times import week_start
from clickweave.functions.urls import query_parameter
from clickweave.keys import CLIENT_KEY
from clickweave.sessions import measures
from clickweave.sessions.channels import Channels
from clickweave.settings import DEFAULTS, Settings

# Sketches have 2 ** 13 buckets or entries, for a standard error of about 1.1%.
_SKETCH_BITS = 13


def build_reach_sketches(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count session days and build a HyperLogLog sketch of their clients, per landing page campaign ID and week."""
    campaign_id = query_parameter(
        col("first_page_location"), "utm_id", settings.anchored_url_parameters
    )
    return (
        measures.aggregate_by_session_day(events, measures.first_location())
        .withColumn("campaign_id", campaign_id)
        .filter(is_non_empty("campaign_id"))
        .groupBy(
            "campaign_id", week_start("session_partition_date").alias("week_start")
        )
        .agg(
            count("*").alias("session_days"),
            hll_sketch_agg(xxhash64(*CLIENT_KEY), _SKETCH_BITS).alias("clients"),
        )
    )


def reach(sketches: DataFrame) -> DataFrame:
    """Estimate reach by campaign and week, by each dimension alone, and overall.

    Merges the output of ``build_reach_sketches`` without rescanning the events.
    """
    return sketches.cube("campaign_id", "week_start").agg(
        F.sum("session_days").alias("session_days"),
        hll_sketch_estimate(hll_union_agg("clients")).alias("approx_clients"),
    )


def estimate_channel_overlap(events: DataFrame, channels: Channels) -> DataFrame:
    """Estimate audience sizes and shared clients for each pair of channels, using theta sketches."""
    sessions = channels.assign(
        measures.aggregate_by_session(events, measures.traffic_source())
    )
    sketches = sessions.groupBy("channel").agg(
        theta_sketch_agg(xxhash64(*CLIENT_KEY), _SKETCH_BITS).alias("sketch")
    )

    # Safe to collect into one row: there is one sketch per channel, and the channel rules bound the channel count.
    audience = struct(
        "channel", theta_sketch_estimate("sketch").alias("clients"), "sketch"
    )
    audiences = sketches.agg(sort_array(collect_list(audience)).alias("audiences"))
    later_audiences = F.slice("audiences", col("place") + 2, size("audiences"))
    pairs = audiences.select("*", posexplode("audiences").alias("place", "a")).select(
        "a", explode(later_audiences).alias("b")
    )
    overlap = theta_sketch_estimate(theta_intersection("a.sketch", "b.sketch"))
    return pairs.select(
        col("a.channel").alias("channel_a"),
        col("b.channel").alias("channel_b"),
        col("a.clients").alias("approx_clients_a"),
        col("b.clients").alias("approx_clients_b"),
        least(overlap, "a.clients", "b.clients").alias("approx_shared"),
    )
