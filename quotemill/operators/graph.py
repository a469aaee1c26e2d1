"""Group names by connected component in an undirected graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from quotemill.operators.joins import prepare_lookup
from quotemill.workspace import pin


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node in the undirected edge list (a, b).

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020): each node merges into the neighbour with the lowest hash until no edges remain. Each iteration
    removes a constant fraction of the nodes on average, so the iteration count grows only logarithmically
    with path length. The edges of high-degree nodes are aggregated map-side before the shuffle.
    """
    mappings = []
    edges = pin(_deduplicate_edges(edges))
    while not edges.isEmpty():
        # Use each seed for two iterations so that all of a hub's neighbours merge into the one with the lowest hash.
        seed = len(mappings) // 2
        min_sort_key = least(_hashed_sort_key("a", seed), _hashed_sort_key("b", seed))
        endpoints = edges.select(
            explode(array("a", "b")).alias("node"), min_sort_key.alias("lowest")
        )
        mapping = prepare_lookup(
            endpoints.groupBy("node").agg(F.min("lowest")["node"].alias("component"))
        )
        mappings.append(mapping)
        edges = pin(
            _deduplicate_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
            )
        )
    if not mappings:
        return edges.toDF("node", "component")
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = prepare_lookup(_relabel_nodes(mapping, "component", components))
    return components


def with_component_aggregates(
    nodes: DataFrame, edges: DataFrame, *aggs: Column
) -> DataFrame:
    """Add the `aggs` and `group_size` of each node's connected component.

    `nodes` must have one row per name. An isolated node forms its own component.
    """
    members = pin(
        _relabel_nodes(
            nodes.withColumn("group", col("name")), "group", connected_components(edges)
        )
    )
    component_stats = members.groupBy("group").agg(
        *aggs, count("*").cast("int").alias("group_size")
    )
    return members.join(prepare_lookup(component_stats), "group").drop("group")


def _hashed_sort_key(node_col: str, seed: int) -> Column:
    return struct(
        xxhash64(lit(seed), node_col).alias("place"), col(node_col).alias("node")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(col("a") != col("b"))
    return without_self_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _relabel_nodes(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its component label, leaving unmatched nodes unchanged."""
    joined = df.join(components.toDF(node_col, "_label"), node_col, "left")
    return joined.withColumn(node_col, coalesce("_label", node_col)).select(*df.columns)
