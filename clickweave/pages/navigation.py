"""Page-to-page transitions. A page is identified by its URL without the query string and fragment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, try_divide

from clickweave.events.staging import session_events
from clickweave.functions.columns import is_event
from clickweave.functions.measures import total
from clickweave.functions.ordering import EVENT_ORDER
from clickweave.functions.urls import strip_query_and_fragment
from clickweave.keys import SESSION_KEY
from clickweave.operators.lookups import with_group_totals
from clickweave.operators.random_walk import page_rank
from clickweave.operators.repeats import distinct_events
from clickweave.operators.timelines import Timelines


def build_page_transitions(events: DataFrame) -> DataFrame:
    """Return one row per page view in a session, with its page (``from_page``) and the next, if any (``to_page``)."""
    view_events = session_events(events.filter(is_event("page_view"))).dropna(
        subset=["page_location"]
    )
    views = distinct_events(
        view_events,
        *SESSION_KEY,
        "event_timestamp",
        strip_query_and_fragment(col("page_location")).alias("from_page"),
    )
    return Timelines.cut(views, SESSION_KEY, EVENT_ORDER).with_neighbours(
        following={"to_page": "from_page"}
    )


def aggregate_transitions(transitions: DataFrame) -> DataFrame:
    """Count transitions and sessions per page pair, and add each pair's share of transitions from its source page."""
    pairs = transitions.groupBy("from_page", "to_page")
    pairs = pairs.agg(
        count("*").alias("moves"), count_distinct(*SESSION_KEY).alias("sessions")
    )
    return _with_transition_share(pairs)


def rank_pages(transitions: DataFrame) -> DataFrame:
    """Compute each page's PageRank and its inbound and outbound transition counts."""
    pairs = transitions.groupBy("from_page", "to_page").agg(
        count("to_page").alias("moves")
    )
    pairs = _with_transition_share(pairs)
    links = pairs.filter(isnotnull("to_page"))
    scores = page_rank(
        pairs.select(col("from_page").alias("node")).distinct(),
        links.select(
            col("from_page").alias("source"), col("to_page").alias("target"), "share"
        ),
    )
    inbound = links.select(col("to_page").alias("node"), col("moves").alias("moves_in"))
    outbound = links.select(
        col("from_page").alias("node"), col("moves").alias("moves_out")
    )
    return (
        scores.unionByName(inbound, allowMissingColumns=True)
        .unionByName(outbound, allowMissingColumns=True)
        .groupBy(col("node").alias("page"))
        .agg(
            total("moves_in").alias("moves_in"),
            total("moves_out").alias("moves_out"),
            F.max("score").alias("score"),
        )
    )


def _with_transition_share(pairs: DataFrame) -> DataFrame:
    pairs = with_group_totals(pairs, ["from_page"], F.sum("moves").alias("all_moves"))
    return pairs.withColumn("share", try_divide("moves", "all_moves")).drop("all_moves")
