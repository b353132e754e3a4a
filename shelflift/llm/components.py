"""Connected components via the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflift.operators.joins import lookup_join
from shelflift.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges between ``node`` and ``root``, map each node to the smallest in its component.

    The smallest node itself has no output row. The number of iterations is logarithmic in component
    size. Neighbours are only processed by aggregations or salted joins, so no task holds all the
    neighbours of a high-degree node.
    """
    endpoints = "node", "root"
    oriented = input_edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    edges = materialize(oriented.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_large_star(materialize(_small_star(edges))).distinct())
    return edges


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return lookup_join(edges, min_neighbours, "node", "inner", spread_by="root").select(
        source_node.alias("node"), F.col("lowest").alias("root")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    return lookup_join(edges, min_neighbours, "root", spread_by="node").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that points to a root has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.filter("points = 1 AND edges > 1").count() == 0
