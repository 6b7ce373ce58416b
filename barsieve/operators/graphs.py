"""Graph algorithms as iterative joins. Each step is written out, so executor loss costs one step."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from barsieve.functions.picks import min_struct
from barsieve.operators.joins import lookup_join
from barsieve.sources.scratch import spill

# Maximum number of BFS levels to read as separate tables before compacting them into one.
LEVELS_PER_MERGE = 8


def find_shortest_routes(edges: DataFrame, target: str) -> DataFrame:
    """Price symbols in `target` by following directed edges of `symbol`, `quote` and `price`.

    Returns `hops`, the first hop `via` and the product of the prices as `rate` for every symbol
    that has a route. Ties between shortest routes are broken alphabetically by first hop. Uses
    breadth-first search (BFS) backwards from the target, with no depth limit.
    """
    edges = edges.filter(col("symbol") != target)
    frontier = edges.filter(col("quote") == target).select(
        "symbol",
        lit(1).alias("hops"),
        col("quote").alias("via"),
        col("price").alias("rate"),
    )
    levels = [frontier]
    # Most symbols have a direct market, so few edges remain for the loop.
    pending = spill(edges.join(frontier, "symbol", "left_anti"))
    route = min_struct(
        col("quote").alias("via"), (col("price") * col("rate")).alias("rate")
    )
    visited = []
    for hops in count(2):
        candidates = pending.join(
            frontier.select(col("symbol").alias("quote"), "rate"), "quote"
        )
        if visited:
            candidates = candidates.join(_union_all(visited), "symbol", "left_anti")
        best_routes = candidates.groupBy("symbol").agg(route.alias("route"))
        frontier = spill(
            best_routes.select("symbol", lit(hops).alias("hops"), "route.*")
        )
        if frontier.isEmpty():
            return _union_all(levels + visited)
        visited.append(frontier)
        if len(visited) > LEVELS_PER_MERGE:
            visited = [spill(_union_all(visited))]


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` of a two-column undirected edge list to its component's minimum, `root`.

    Root nodes have no row of their own. Uses the alternating large-star/small-star algorithm of
    Kiveris et al. (2014), which never adds edges and collapses long chains in O(log n) iterations.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
    )
    edges = spill(edges.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = spill(_small_star(spill(_large_star(edges))))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour."""
    root_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, root_neighbours, ["root"], "left")
    return joined.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    child = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = lookup_join(edges, _min_neighbours(edges), ["node"])
    return joined.select(child.alias("node"), col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    nodes = edges.select(posexplode(array("root", "node")).alias("has_root", "node"))
    degrees = nodes.groupBy("node").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("n")
    )
    return degrees.filter((col("has_root") == 1) & (col("n") > 1)).isEmpty()


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
