"""Distributed connected components, computed without collecting the graph on one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridedesk.llm.frames import stored, materialize_with_metric
from ridedesk.operators.joins import lookup_join
from ridedesk.runtime.scratch import release


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``component_id`` (the minimum reachable id) for a two-column edge list.

    Each component's root (its minimum node) is omitted. Every iteration hooks each node to its
    smallest neighbor as its parent, shortcuts that edge to the grandparent (pointer jumping), and
    rewires all other edges to their endpoints' parents. Path lengths halve until only stars remain.
    """
    endpoints = edges_df.columns
    edges_df = edges_df.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("other")
    )
    edges_df = edges_df.where("node != other")
    to_release = []
    while True:
        parents_df = stored(edges_df.groupBy("node").agg(F.min("other").alias("hook")))
        joined_df = lookup_join(edges_df, parents_df, "node")
        joined_df = lookup_join(
            joined_df,
            parents_df.toDF("other", "other_hook"),
            "other",
            keys_like=edges_df,
        )
        src = F.when(F.col("other") == F.col("hook"), F.col("node")).otherwise(
            F.col("hook")
        )
        dst = F.coalesce("other_hook", "other")
        rewired_df = joined_df.select(
            F.greatest(src, dst).alias("node"),
            F.least(src, dst).alias("other"),
            ((src != F.col("node")) | (dst != F.col("other"))).alias("moved"),
        )
        grouped_edges = rewired_df.where("node != other").groupBy("node", "other")
        edges_df, num_changed = materialize_with_metric(
            grouped_edges.agg(F.min("moved").alias("moved")), F.count_if("moved")
        )
        release(*to_release)
        if not num_changed:
            return parents_df.toDF("node", "component_id")
        to_release = [parents_df, edges_df]
