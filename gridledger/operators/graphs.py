"""Connected components and link traversal over many independent graphs, one per group.

Most groups are too small to justify iterative joins, so groups are first split by row count. A small
group is processed within a single task, and a large one with joins that double the distance covered
on every iteration. Both strategies produce the same result.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.operators.groups import apply_per_group
from gridledger.operators.keys import salted_join
from gridledger.session import register_pickle_by_value
from gridledger.sources.storage import ScratchTables, materialize, scratch_tables

register_pickle_by_value(__name__)

MAX_ROWS_IN_TASK = 200_000


def connected_components(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(node, other)`` with the minimum node of its ``component``."""
    with scratch_tables(edges.sparkSession) as scratch:
        small, large = _split_by_size(
            edges.select(*group_cols, "node", "other").filter("node <> other"),
            group_cols,
            scratch,
        )
        components = apply_per_group(small, group_cols, _local_components, small.schema)
        if large is not None:
            components = components.unionByName(
                _distributed_components(large, group_cols, scratch)
            )
        return materialize(components.withColumnRenamed("other", "component"))


def follow_links(nodes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Traverse each group from its ``is_start`` row, following each ``link`` to the ``node`` it references.

    Returns the visited rows with a 1-based ``step``. The last row of a path has an ``ending``: ``no_link``,
    ``dead_link`` or ``loop``. Nodes must be unique within a group.
    """
    with scratch_tables(nodes.sparkSession) as scratch:
        small, large = _split_by_size(nodes, group_cols, scratch)
        output_template = small.withColumns(
            {"step": F.lit(None).cast("int"), "ending": F.lit(None).cast("string")}
        )
        paths = apply_per_group(
            small, group_cols, _traverse_local, output_template.schema
        )
        return materialize(
            paths
            if large is None
            else paths.unionByName(_traverse_distributed(large, group_cols, scratch))
        )


def _split_by_size(
    df: DataFrame, group_cols: Sequence[str], scratch: ScratchTables
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and larger groups (``None`` if there are none)."""
    df = scratch.store(df)
    large_groups = (
        df.groupBy(*group_cols).count().filter(F.col("count") > MAX_ROWS_IN_TASK)
    )
    if large_groups.isEmpty():
        return df, None
    large_groups = scratch.store(large_groups)
    return df.join(large_groups, list(group_cols), "left_anti"), scratch.store(
        df.join(large_groups, list(group_cols), "left_semi")
    )


def _local_components(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Run union-find on one group, keeping the smaller root on each union."""
    parents = {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for endpoints in zip(edges["node"].to_pylist(), edges["other"].to_pylist()):
        min_root, max_root = sorted(map(find_root, endpoints))
        parents[max_root] = min_root
    node_type = edges["node"].type
    result = edges.drop_columns(["node", "other"]).take([0] * len(parents))
    result = result.append_column("node", pa.array(list(parents), node_type))
    return result.append_column(
        "other", pa.array([find_root(node) for node in parents], node_type)
    )


def _distributed_components(
    edges: DataFrame, group_cols: Sequence[str], scratch: ScratchTables
) -> DataFrame:
    """Alternate large-star and small-star steps (Kiveris et al., 2014) until each component is a star graph."""
    node_key = [*group_cols, "node"]

    def select_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
        return df.select(
            *group_cols, F.col(src_col).alias("node"), F.col(dst_col).alias("other")
        )

    def with_min_neighbour(df: DataFrame) -> DataFrame:
        min_neighbours = df.groupBy(*node_key).agg(
            F.min(F.least("node", "other")).alias("lowest")
        )
        return salted_join(df, min_neighbours, node_key, "other")

    while True:
        bidirectional = with_min_neighbour(
            edges.unionByName(select_edges(edges, "other", "node"))
        )
        large_star_edges = scratch.store(
            select_edges(
                bidirectional.filter("other > node"), "other", "lowest"
            ).distinct()
        )
        scratch.release(edges)
        endpoints = with_min_neighbour(large_star_edges).withColumn(
            "end", F.explode(F.array("node", "other"))
        )
        edges = scratch.store(
            select_edges(endpoints, "end", "lowest").filter("node <> other").distinct()
        )
        scratch.release(large_star_edges)
        components = edges.unionByName(select_edges(edges, "other", "other").distinct())
        if components.groupBy(*node_key).count().filter("count > 1").isEmpty():
            return components


def _traverse_local(nodes: pa.RecordBatch) -> pa.RecordBatch:
    index_by_node = {node: i for i, node in enumerate(nodes["node"].to_pylist())}
    links = nodes["link"].to_pylist()
    index = next(
        (i for i, is_start in enumerate(nodes["is_start"].to_pylist()) if is_start),
        None,
    )
    steps, link = {}, None
    while index is not None and index not in steps:
        steps[index], link = len(steps) + 1, links[index]
        index = index_by_node.get(link)
    ending = "no_link" if link is None else "dead_link" if index is None else "loop"
    endings = [ending if step == len(steps) else None for step in steps.values()]
    visited = nodes.take(pa.array(list(steps), pa.int64()))
    visited = visited.append_column("step", pa.array(steps.values(), pa.int32()))
    return visited.append_column("ending", pa.array(endings, pa.string()))


def _traverse_distributed(
    nodes: DataFrame, group_cols: Sequence[str], scratch: ScratchTables
) -> DataFrame:
    """Use pointer doubling: ``jumps`` points ``stride`` links ahead; ``reached`` holds the first ``stride`` steps."""
    node_key = [*group_cols, "node"]
    link_key = [*group_cols, "link"]

    def replace_scratch_table(previous: DataFrame, updated: DataFrame) -> DataFrame:
        stored = scratch.store(updated)
        scratch.release(previous)
        return stored

    reached, jumps = scratch.store_all(
        nodes.filter("is_start").select(*node_key, F.lit(1).alias("step")),
        nodes.filter("link IS NOT NULL").select(*node_key, "link"),
    )
    stride = 1
    while True:
        next_nodes = reached.join(jumps, node_key).select(
            *link_key, F.col("step") + stride
        )
        reached = replace_scratch_table(
            reached,
            reached.union(next_nodes)
            .groupBy(*node_key)
            .agg(F.min("step").alias("step")),
        )
        stride *= 2
        if reached.filter(F.col("step") == stride).isEmpty():
            break
        # Many nodes may link to the same target, so salt the join to avoid skew.
        doubled = salted_join(jumps, jumps.toDF(*link_key, "onward"), link_key, "node")
        jumps = replace_scratch_table(
            jumps, doubled.select(*node_key, F.col("onward").alias("link"))
        )
    visited = nodes.join(reached, node_key)
    next_steps = visited.select(*node_key, "step").toDF(*link_key, "next_step")
    ending = (
        F.when(F.col("link").isNull(), "no_link")
        .when(F.col("next_step").isNull(), "dead_link")
        .when(F.col("next_step") <= F.col("step"), "loop")
    )
    return (
        salted_join(visited, next_steps, link_key, "node", "left")
        .withColumn("ending", ending)
        .drop("next_step")
    )
