"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and long paths shrink geometrically. An edge is a row ``(high, low)`` with
``high > low``. Neighbourhoods are only aggregated to their minimum, never collected into arrays.
"""

from pyspark.sql import DataFrame

from stockroom.operators.frames import lookup_join, summarize
from stockroom.session import checkpoint


def link_to_min_node(df: DataFrame, group: str, member: str) -> DataFrame:
    """Return distinct edges connecting each group's minimum member to its other members."""
    min_nodes = summarize(df, [group], low=f"min({member})")
    joined = lookup_join(
        df.selectExpr(group, f"{member} AS high"), min_nodes, [group], "inner"
    )
    return joined.where("high > low").select("high", "low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one edge from each node to its component's root (minimum node). Roots have no row of their own."""
    edges = checkpoint(edges)
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum lower neighbour, if it has one."""
    min_neighbours = summarize(edges, ["high"], onward="min(low)").withColumnRenamed(
        "high", "low"
    )
    return (
        lookup_join(edges, min_neighbours, ["low"])
        .selectExpr("high", "coalesce(onward, low) AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum of those neighbours."""
    min_neighbours = summarize(edges, ["high"], lowest="min(low)")
    joined = lookup_join(edges, min_neighbours, ["high"], "inner")
    return joined.selectExpr(
        "CASE WHEN low = lowest THEN high ELSE low END AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a lower neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        summarize(endpoints, ["node"], unsettled="any(is_high) AND count(*) > 1")
        .where("unsettled")
        .isEmpty()
    )
