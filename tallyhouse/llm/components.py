"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import salted_join
from tallyhouse.sources.scratch import materialise


def find_connected_components(edges: DataFrame, scratch_dir: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Edges run from ``high`` to ``low``, and roots get no output row of their own. The edge count
    never grows, and the number of iterations is logarithmic in component size. Each step is
    materialised in ``scratch_dir``.
    """
    while not _is_star_forest(edges):
        # Connect each node's larger neighbours (large-star), then its smaller ones (small-star),
        # to the minimum of its neighbourhood.
        edges_with_min = salted_join(
            edges, _find_min_neighbours(edges, "low"), "low", "left", "high"
        )
        edges = edges_with_min.select("high", F.coalesce("least", "low").alias("low"))
        edges = materialise(edges.distinct(), scratch_dir)
        edges_with_min = salted_join(
            edges, _find_min_neighbours(edges, "high"), "high", spread_by="low"
        )
        edges = edges_with_min.selectExpr(
            "if(low = least, high, low) AS high", "least AS low"
        )
        edges = materialise(edges.distinct(), scratch_dir)
    return edges.selectExpr("high AS node", "low AS root")


def _find_min_neighbours(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(key_alias)).agg(
        F.min("low").alias("least")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    node_flags = endpoints.groupBy("node").agg(
        (F.max("is_high") & (F.count("*") > 1)).alias("is_tangled")
    )
    return node_flags.filter("is_tangled").count() == 0
