"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step needs only every node's minimum neighbour, which is partially aggregated before the
shuffle, so a component or a node's neighbourhood can be arbitrarily large.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from quintal.llm.skew import join_totals
from quintal.scratch import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, its component's minimum node.

    Roots themselves are not listed.
    """
    src_col, dst_col = edges.columns
    directed_edges = edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    directed_edges = materialize(
        directed_edges.filter(col("node") != col("root")).distinct()
    )
    while not _has_converged(directed_edges):
        directed_edges = materialize(_small_star(_large_star(directed_edges)))
    return directed_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("via")).agg(
        F.min("root").alias("least")
    )
    joined = join_totals(
        edges.withColumnRenamed("root", "via"), min_neighbours, ["via"], "left"
    )
    return joined.select("node", coalesce("least", "via").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = join_totals(edges, min_neighbours, ["node"])
    return joined.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("links"), F.min("side").alias("side")
    )
    return degrees.filter((col("side") == 0) & (col("links") > 1)).count() == 0
