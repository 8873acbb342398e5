"""Identity resolution: group clients linked by signed-in user IDs into persons or households."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif, when

from clickweave.events.staging import has_client
from clickweave.keys import CLIENT_KEY
from clickweave.operators.components import connected_components
from clickweave.operators.lookups import null_safe_join, salted_null_key_join
from clickweave.sources.scratch import materialize


def stitch_identities(events: DataFrame) -> DataFrame:
    """Return each client with its identity group's minimum user ID, client count and member count.

    A member is a signed-in user, and each client is represented by its minimum member ID (the anchor). Only clients
    shared by several members add edges, from the anchor to each other member, so the iterative connected components
    step runs on a graph much smaller than the client table.
    """
    member = nullif("user_id", lit("")).alias("member")
    sign_ins = materialize(
        events.filter(has_client()).select(*CLIENT_KEY, member).distinct(), "sign-ins"
    )
    clients = sign_ins.groupBy(*CLIENT_KEY).agg(F.min("member").alias("anchor"))
    edges = null_safe_join(sign_ins.dropna(), clients.dropna(), CLIENT_KEY, "inner")
    edges = materialize(
        edges.groupBy("member", "anchor").agg(count("*").alias("clients")), "links"
    )

    components = connected_components(
        edges.select(col("member").alias("a"), col("anchor").alias("b"))
    )
    anchored_clients = F.sum(
        when(col("member") == col("anchor"), col("clients"))
    ).alias("anchored_clients")
    members = (
        edges.groupBy("member")
        .agg(anchored_clients)
        .join(components.toDF("member", "group"), "member", "left")
    )
    members = materialize(
        members.withColumn("group", coalesce("group", "member")), "members"
    )
    groups = members.groupBy("group").agg(
        F.min("member").alias("group_user_id"),
        F.sum("anchored_clients").alias("group_clients"),
        count("*").alias("group_members"),
    )
    anchor_groups = null_safe_join(
        members.select(col("member").alias("anchor"), "group"), groups, ["group"]
    )
    stitched_clients = salted_null_key_join(
        clients, anchor_groups, "anchor", spread_by=CLIENT_KEY
    ).drop("anchor", "group")
    return stitched_clients.fillna({"group_clients": 1, "group_members": 0})
