"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskloom.operators.lookup import skew_aware_join
from deskloom.sources.workspace import (
    materialize_with_count,
    materialize_with_metrics,
    materialize_and_clean_up,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node` in the edge list (`a`, `b`), ignoring self-loops.

    A component is identified by one of its nodes. Each iteration merges every node into the minimum
    of itself and its neighbours. Nodes are ordered by ID at first, which resolves most small
    components, and later by a reseeded hash. The graph then shrinks by a constant factor regardless
    of its shape, so even a long chain needs only O(log n) iterations. Each ordering is used twice:
    a high-degree node takes the minimum ID in its neighbourhood in one iteration, so all of its
    neighbours merge into it in the next.
    """
    return materialize_and_clean_up(edges.sparkSession, lambda: _contract_graph(edges))


def _contract_graph(edges: DataFrame) -> DataFrame:
    mappings = []
    edges, num_edges = materialize_with_count(_normalize_links(edges))
    while num_edges or not mappings:
        targets = _choose_merge_targets(edges, seed=len(mappings) // 2)
        contracted = _normalize_links(
            _relabel_endpoint(_relabel_endpoint(edges, targets, "a"), targets, "b")
        )
        combined = contracted.withColumn("open", F.lit(True)).union(
            targets.select("*", F.lit(False))
        )
        materialized, counts = materialize_with_metrics(
            combined, open=F.count_if("open")
        )
        mappings.append(
            materialized.filter("NOT open").selectExpr("a AS node", "b AS component")
        )
        edges = materialized.filter("open").select("a", "b")
        num_edges = counts["open"]

    components = mappings.pop()
    for mapping in reversed(mappings):
        next_mapping = components.toDF("component", "merged_into")
        components = mapping.join(next_mapping, "component", "left").select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return components


def _normalize_links(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    sort_keys = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint) if seed else F.lit(0),
            F.col(endpoint).alias("name"),
        )
        for endpoint in "ab"
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*sort_keys).alias("draw")
    )
    # Apply the joins' inferred null filters here, so all uses of the targets reuse one shuffle.
    non_null = candidates.filter(
        F.isnotnull("node") & F.isnotnull(F.least("node", "node"))
    )
    return non_null.groupBy("node").agg(F.min("draw")["name"].alias("component"))


def _relabel_endpoint(edges: DataFrame, targets: DataFrame, endpoint: str) -> DataFrame:
    joined = skew_aware_join(
        edges, targets.toDF(endpoint, "target"), [endpoint], "inner"
    )
    return joined.withColumn(endpoint, F.col("target")).drop("target")
