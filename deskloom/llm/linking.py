"""Link group members that satisfy a pairwise predicate, without materializing all pairs.

Each task runs a breadth-first search over a block of members and emits one link from each member
to the root of its spanning tree. A group too large for one block is hash-partitioned into several,
with a few anchor members replicated to all of them. Members connected to the anchors are
transitively connected to each other, which resolves a large group of duplicates in linear time.
Only the remaining unmatched members (flagged `stray`) are compared with the whole group, two
blocks per task, so no link is missed.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskloom.operators.lookup import skew_aware_join
from deskloom.sources.workspace import materialize_with_metrics

Test = Callable[[int, int], bool]
# Takes a block's payloads and returns a predicate for whether two members, by index, are linked.
Comparison = Callable[[Sequence[bytes]], Test]

BLOCK_BYTES = 1 << 20
# A minimum weight per member bounds the number of pairs in a block as well as its size in bytes.
MIN_MEMBER_WEIGHT = 2048
_MEMBERS_PER_ANCHOR = 16
_TREE_SCHEMA = "group binary, node binary, root binary, split boolean, stray boolean, payload binary"
_LINK_SCHEMA = "a binary, b binary, circle binary"


def drop_singleton_groups(members: DataFrame, weight: Column) -> DataFrame:
    """Drop single-member groups and add each remaining group's total weight as `load`."""
    groups = members.groupBy("group").agg(
        F.count("*").alias("size"), F.sum(weight).alias("load")
    )
    return skew_aware_join(
        members, groups.where("size > 1").drop("size"), ["group"], "inner"
    )


def payload_weight() -> Column:
    """Return a member's weight in a block: its `payload` length, at least `MIN_MEMBER_WEIGHT`."""
    return F.greatest(F.length("payload"), F.lit(MIN_MEMBER_WEIGHT))


def find_spanning_links(
    members: DataFrame, comparison: Comparison, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return links (`a`, `b`) with the same connectivity as all matching pairs within groups.

    `members` must have a `group` with its `load`, and binary `node` and `payload` columns. Each
    link also has a cluster id, `circle`: the root of its spanning tree or, for a multi-block group,
    the group itself. Both nodes of any matching pair are among the link endpoints of one cluster.
    """
    num_blocks = F.ceil(F.col("load") / block_bytes)
    node_hash = F.xxhash64("node")
    is_anchor = (num_blocks > 1) & (
        F.pmod(node_hash, num_blocks * _MEMBERS_PER_ANCHOR) == 0
    )
    block_ids = F.when(is_anchor, F.sequence(F.lit(0), num_blocks - 1)).otherwise(
        F.array(F.pmod(node_hash, num_blocks))
    )
    partitioned = members.select(
        F.col("group").cast("string").cast("binary"),
        F.explode(block_ids).alias("tile"),
        "node",
        "payload",
        is_anchor.alias("anchor"),
        (num_blocks > 1).alias("split"),
    )
    tree_rows = _apply_per_tile(
        partitioned, lambda rows: _build_spanning_trees(rows, comparison), _TREE_SCHEMA
    )
    trees, metrics = materialize_with_metrics(tree_rows, strays=F.count_if("stray"))
    links = trees.selectExpr(
        "node AS a", "root AS b", "if(split, group, root) AS circle"
    )
    links = links.where("a <> b")
    if not metrics["strays"]:
        return links
    tiles = _tile_unmatched_members(trees.where(F.isnotnull("payload")), block_bytes)
    return links.union(
        _apply_per_tile(
            tiles, lambda rows: _link_tile_blocks(rows, comparison), _LINK_SCHEMA
        )
    )


def _tile_unmatched_members(members: DataFrame, block_bytes: int) -> DataFrame:
    """Build tiles that pair each block of unmatched members with every block in its group.

    Unmatched and matched members are hash-partitioned into separate blocks.
    """
    is_unmatched = F.col("stray")

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, payload_weight()).otherwise(0)) / block_bytes
        )

    block_counts = members.groupBy("group").agg(
        count_blocks(is_unmatched).alias("loose"),
        count_blocks(~is_unmatched).alias("firm"),
    )
    unmatched_blocks = F.col("loose")
    matched_blocks = F.col("firm")
    node_hash = F.xxhash64("node")
    block_id = F.when(is_unmatched, F.pmod(node_hash, unmatched_blocks)).otherwise(
        unmatched_blocks + F.pmod(node_hash, matched_blocks)
    )
    paired_ids = F.sequence(
        F.lit(0),
        F.when(is_unmatched, unmatched_blocks + matched_blocks).otherwise(
            unmatched_blocks
        )
        - 1,
    )
    tile_ids = F.transform(
        paired_ids,
        lambda p: F.greatest(p, block_id) * unmatched_blocks + F.least(p, block_id),
    )
    return skew_aware_join(
        members, block_counts.where(unmatched_blocks > 0), ["group"], "inner"
    ).select(
        "group",
        F.explode(tile_ids).alias("tile"),
        "node",
        "payload",
        block_id.alias("block"),
    )


def _apply_per_tile(
    df: DataFrame, func: Callable[[list[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply `func` to the rows of each (`group`, `tile`), streaming many small tiles per batch."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        members = (row for batch in batches for row in batch.to_pylist())
        tiles = groupby(members, itemgetter("group", "tile"))
        results = (result for _, tile in tiles for result in func(list(tile)))
        while chunk := list(islice(results, 1024)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    ordered = df.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", "node"
    )
    return ordered.mapInArrow(process_partition, schema)


def _build_spanning_trees(rows: list[dict], comparison: Comparison) -> Iterator[dict]:
    """Link each member to its tree's root. For multi-block groups, also emit each payload once."""
    is_linked = comparison([row["payload"] for row in rows])
    anchors = [index for index, row in enumerate(rows) if row["anchor"]]
    main_anchor = max(_find_components(anchors, is_linked), key=len, default=[None])[0]
    for tree in _find_components(range(len(rows)), is_linked):
        root = rows[tree[0]]["node"]
        is_matched = main_anchor in tree
        for row in map(rows.__getitem__, tree):
            if row["split"] and not (row["anchor"] and row["tile"]):
                yield {**row, "root": root, "stray": not is_matched}
            elif row["node"] != root:
                yield {**row, "root": root, "payload": None}


def _link_tile_blocks(rows: list[dict], comparison: Comparison) -> Iterator[dict]:
    """Yield links between a tile's two blocks, or within the block if there is only one."""
    is_linked = comparison([row["payload"] for row in rows])
    block_ids = [row["block"] for row in rows]
    if len(set(block_ids)) == 1:
        block_ids = range(len(rows))
    nodes = [row["node"] for row in rows]
    cluster_id = rows[0]["group"]
    for root, *rest in _find_components(
        range(len(rows)), lambda a, b: block_ids[a] != block_ids[b] and is_linked(a, b)
    ):
        yield from (
            {"a": nodes[other], "b": nodes[root], "circle": cluster_id}
            for other in rest
        )


def _find_components(indices: Iterable[int], is_linked: Test) -> Iterator[list[int]]:
    """Yield the connected components of `indices`, root first. Visited nodes are not retested."""
    unvisited = list(indices)
    while unvisited:
        component = [unvisited.pop(0)]
        for member in component:
            if neighbors := {other for other in unvisited if is_linked(member, other)}:
                component.extend(neighbors)
                unvisited = [other for other in unvisited if other not in neighbors]
        yield component
