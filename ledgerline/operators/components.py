"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and a chain of n nodes takes about log n iterations. Neighbourhoods are aggregated and
joined back, so the edges of a high-degree node are not collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.plans.joins import join_lookup
from ledgerline.plans.scratch import materialize, release_materialized


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to the smallest node in its component, the `root`.

    Roots and isolated nodes have no row of their own in the result.
    """
    src, dst = map(F.col, edge_list.columns)
    edges = edge_list.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = materialize(edges.distinct(), "links")
    while not _is_star_forest(edges):
        previous = edges
        edges = materialize(_small_star(_large_star(edges)).distinct(), "links")
        release_materialized(previous)
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    parents = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_lookup(edges, parents, ["root"])
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    child = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_lookup(edges, _get_min_neighbours(edges), ["node"])
    return joined.select(child.alias("node"), F.col("smallest").alias("root"))


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("root", "node")).alias("hangs", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.max("hangs").alias("hangs"), F.count("*").alias("links")
    )
    return degrees.filter("hangs = 1 AND links > 1").isEmpty()
