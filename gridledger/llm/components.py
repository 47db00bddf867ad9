"""Connected components of a graph given as edges between integer ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.tasks import Columns, map_chunks, map_groups
from gridledger.sources.storage import ScratchTables

_FOREST_SCHEMA = "node bigint, parent bigint, is_main boolean"


def find_components(links: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the smallest id in its ``component``, omitting that root node.

    Each task contracts its edges into star graphs. Pointer jumping and contraction then repeat until the stars are
    disjoint. Rows are grouped by child node, so a large star is never shuffled to a single task.
    """
    local_stars = map_chunks(
        links.toDF("node", "parent"), _contract_to_stars, _FOREST_SCHEMA
    )
    forest = scratch.store(local_stars.withColumn("is_main", F.lit(False)))
    while _has_overlapping_stars(forest):
        grandparents = forest.filter("is_main").select(
            F.col("node").alias("parent"), F.col("parent").alias("grandparent")
        )
        reparented = forest.join(grandparents, "parent", "left").select(
            "node", F.coalesce("grandparent", "parent")
        )
        contracted = scratch.store(
            map_groups(
                reparented.toDF("node", "parent"),
                ["node"],
                _contract_to_stars,
                _FOREST_SCHEMA,
                16 << 20,
            )
        )
        scratch.release(forest)
        forest = contracted
    return forest.select("node", F.col("parent").alias("component"))


def label_components(left: np.ndarray, right: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest id in its component, given edges ``(left, right)``."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots


def _contract_to_stars(links: pa.RecordBatch) -> Iterator[Columns]:
    """Emit one edge from each non-root node to the smallest id connected to it within the batch.

    ``is_main`` marks the edge produced from the node's own group.
    """
    ids, endpoint_indices = np.unique(
        np.concatenate([column.to_numpy() for column in links.columns]),
        return_inverse=True,
    )
    roots = ids[label_components(*endpoint_indices.reshape(2, -1), len(ids))]
    is_main = np.zeros(len(ids), bool)
    is_main[endpoint_indices[: len(links)]] = True
    is_child = roots != ids
    yield {
        "node": ids[is_child],
        "parent": roots[is_child],
        "is_main": is_main[is_child],
    }


def _has_overlapping_stars(forest: DataFrame) -> bool:
    roles = forest.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (id, as_child, as_parent)"
    )
    membership_counts = roles.groupBy("id").agg(
        (F.sum("as_child") + F.max("as_parent")).alias("uses")
    )
    return not membership_counts.filter("uses > 1").isEmpty()
