"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, xxhash64

from yardstar.operators.frames import (
    spill,
    spill_and_aggregate,
    with_accurate_size_stats,
)
from yardstar.operators.lookup import Lookup, join_lookups

# Stars and cliques, the common cases, contract immediately when each node picks its minimum neighbour.
UNRANDOMIZED_PASSES = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected `node` in the undirected edges (`a`, `b`) to its component's representative, `leader`.

    Each pass contracts every node into its minimum neighbour, by value in the first passes and by hash
    afterwards. Hashing removes a steady fraction of the nodes regardless of the graph's topology, so
    long paths need only a logarithmic number of passes, each on a smaller graph.
    """
    leaders_by_pass = []
    edges, edge_count = _deduplicate_edges(edges)
    while edge_count:
        leaders = with_accurate_size_stats(
            _select_leaders(edges, seed=len(leaders_by_pass))
        )
        leaders_by_pass.append(leaders)
        lookups = [
            Lookup(leaders.toDF(endpoint, f"leader_{endpoint}"), [endpoint])
            for endpoint in ("a", "b")
        ]
        contracted = join_lookups(edges, *lookups, spread_by=["a", "b"]).selectExpr(
            "leader_a AS a", "leader_b AS b"
        )
        edges, edge_count = _deduplicate_edges(contracted)

    components = (
        leaders_by_pass.pop() if leaders_by_pass else edges.toDF("node", "leader")
    )
    for leaders in reversed(leaders_by_pass):
        resolved = join_lookups(
            leaders,
            Lookup(components.toDF("leader", "final"), ["leader"]),
            spread_by=["node"],
        )
        components = resolved.select(
            "node", coalesce("final", "leader").alias("leader")
        )
    return spill(components)


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    distinct_edges = (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    return spill_and_aggregate(distinct_edges, count("*"))


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, choice)")
    sort_key = (
        col("choice")
        if seed < UNRANDOMIZED_PASSES
        else struct(xxhash64("choice", lit(seed)), "choice")
    )
    return candidates.groupBy("node").agg(min_by("choice", sort_key).alias("leader"))
