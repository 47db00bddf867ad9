"""Incrementally maintain exact token counts by re-encoding only the edited regions of a document.

Each document has a segment tree whose leaves are short runs of whole pre-tokens. Each node stores the character and
token counts of its subtree. An edit locates the affected leaves, re-encodes them and updates their ancestors' sums.
Trees are stored as ordinary columns, so they can be persisted between cleaning passes.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.arrays import (
    lengths_to_bounds,
    lists,
    parent_indices,
    concat_ranges,
    flatten_lists,
)
from gridledger.llm.documents import deduplicate_by_id, sanitize_text
from gridledger.llm.encoding import ENCODING_CHUNK_BYTES, Encoder, broadcast_encoder
from gridledger.llm.tasks import Columns, map_chunks

FRAGMENTS_PER_LEAF = 16

_TREES_SCHEMA = """
    doc_id bigint, text string, n_tokens bigint, encoded_chars bigint, char_sums array<int>, token_sums array<int>"""


def build_count_trees(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode each document and return ``doc_id``, ``text``, ``n_tokens``, ``encoded_chars`` and the two tree arrays.

    Null or empty text yields an empty string with zero tokens. Rows are deduplicated by id; rows with a null id and
    all other columns are dropped. Empty input returns no rows.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def build_chunk_trees(chunk: pa.RecordBatch) -> Iterator[Columns]:
        trees = [
            CountTree.over(leaves) for leaves in _build_leaves(encoder(), chunk["text"])
        ]
        encoded_chars = [tree.n_chars for tree in trees]
        yield {
            "doc_id": chunk["doc_id"],
            "text": chunk["text"],
            "encoded_chars": encoded_chars,
            **_serialize_trees(trees),
        }

    texts = deduplicate_by_id(
        docs.select("doc_id", sanitize_text(F.col("text")).alias("text"))
    )
    return map_chunks(texts, build_chunk_trees, _TREES_SCHEMA, ENCODING_CHUNK_BYTES)


def with_edits(trees: DataFrame, edit_log: DataFrame) -> DataFrame:
    """Add an ``edits`` column from a log of ``doc_id``, ``edit_no``, ``start``, ``length`` and ``replacement``.

    Edits are sorted by ``edit_no``, with ties broken by the remaining fields. Duplicate log rows are removed, and
    edits for unknown documents are ignored.
    """
    edit = F.struct("edit_no", "start", "length", "replacement")
    edits = edit_log.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(edit)).alias("edits")
    )
    return trees.drop("edits").join(edits, "doc_id", "left")


def apply_edits(trees: DataFrame, tokenizer_file: str) -> DataFrame:
    """Apply each row's ``edits`` and return the updated trees with a ``token_change`` column. Requires no shuffle.

    An edit replaces ``length`` characters at ``start`` with ``replacement``. Offsets are zero-based and refer to the
    text after all preceding edits. Ranges are clipped to the text. A null length or replacement is treated as empty,
    and a null list, edit or start is a no-op. ``encoded_chars`` is the number of characters re-encoded.
    """
    encoder = broadcast_encoder(trees.sparkSession, tokenizer_file)

    def apply_chunk_edits(chunk: pa.RecordBatch) -> Iterator[Columns]:
        texts = chunk["text"].to_pylist()
        edits = chunk["edits"].to_pylist()
        chunk_trees = _deserialize_trees(chunk)
        tokens_before = np.array([tree.n_tokens for tree in chunk_trees])
        encoded_chars = np.zeros(len(chunk), np.int64)
        # Batch the n-th edit of every document into one encoder call.
        rows, edit_index = range(len(chunk)), 0
        while rows := [row for row in rows if len(edits[row] or ()) > edit_index]:
            slot_ranges, regions = [], []
            for row in rows:
                texts[row], slots, region = _splice(
                    texts[row], chunk_trees[row], **edits[row][edit_index]
                )
                slot_ranges.append(slots)
                regions.append(region)
                encoded_chars[row] += len(region)
            for row, slots, leaves in zip(
                rows,
                slot_ranges,
                _build_leaves(encoder(), pa.array(regions, pa.large_string())),
            ):
                chunk_trees[row].replace(slots, leaves)
            edit_index += 1
        columns = _serialize_trees(chunk_trees)
        delta = columns["n_tokens"] - tokens_before
        yield {
            "doc_id": chunk["doc_id"],
            "text": texts,
            "encoded_chars": encoded_chars,
            "token_change": delta,
            **columns,
        }

    edits = F.transform(
        F.filter("edits", lambda edit: edit["start"].isNotNull()),
        lambda edit: F.struct(
            edit["start"].cast("bigint").alias("start"),
            F.greatest(edit["length"].cast("bigint"), F.lit(0)).alias("length"),
            sanitize_text(edit["replacement"]).alias("replacement"),
        ),
    )
    trees_with_edits = trees.select(
        "doc_id", "text", "char_sums", "token_sums", edits.alias("edits")
    )
    return map_chunks(
        trees_with_edits,
        apply_chunk_edits,
        f"{_TREES_SCHEMA}, token_change bigint",
        4 * ENCODING_CHUNK_BYTES,
    )


class CountTree:
    """Segment tree of (character, token) counts. Node 1 is the root; node ``i`` sums nodes ``2i`` and ``2i + 1``."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes

    @classmethod
    def over(cls, leaves: np.ndarray) -> "CountTree":
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls(np.zeros((2 * capacity, 2), np.int32))
        tree.replace(range(capacity), leaves)
        return tree

    @property
    def n_chars(self) -> int:
        return int(self.nodes[1, 0])

    @property
    def n_tokens(self) -> int:
        return int(self.nodes[1, 1])

    def locate(self, offset: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf containing character ``offset``, clamped to the text."""
        char_sums = self.nodes[:, 0]
        capacity = len(self.nodes) // 2
        offset = min(max(offset, 0), self.n_chars - 1)
        node, start = 1, 0
        while node < capacity:
            node *= 2
            if offset >= start + char_sums.item(node):
                start += char_sums.item(node)
                node += 1
        return node - capacity, start, start + char_sums.item(node)

    def replace(self, slots: range, leaves: np.ndarray) -> None:
        """Replace the leaves in ``slots`` and update ancestor sums. Rebuild the tree if the new leaves do not fit."""
        nodes, capacity = self.nodes, len(self.nodes) // 2
        low = capacity + slots.start
        high = capacity + slots.stop
        if len(leaves) > len(slots):
            spliced = np.concatenate([nodes[capacity:low], leaves, nodes[high:]])
            self.nodes = CountTree.over(spliced[spliced[:, 0] > 0]).nodes
            return
        nodes[low:high] = 0
        nodes[low : low + len(leaves)] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            nodes[low:high] = (
                nodes[2 * low : 2 * high : 2] + nodes[2 * low + 1 : 2 * high : 2]
            )


def _splice(
    text: str, tree: CountTree, start: int, length: int, replacement: str
) -> tuple[str, range, str]:
    """Return the edited text, the range of leaves to replace, and the text region to re-encode.

    A leaf boundary depends on the character on either side of it, so the range is extended by one character each way.
    """
    start, end = (min(max(offset, 0), len(text)) for offset in (start, start + length))
    first_leaf, region_start, _ = tree.locate(start - 1)
    last_leaf, _, region_end = tree.locate(end)
    region = text[region_start:start] + replacement + text[end:region_end]
    return (
        text[:start] + replacement + text[end:],
        range(first_leaf, last_leaf + 1),
        region,
    )


def _build_leaves(encoder: Encoder, texts: pa.Array) -> list[np.ndarray]:
    """Return the (character, token) counts of each text's leaves.

    The last leaf includes the remainder, so a leaf only splits once it reaches twice ``FRAGMENTS_PER_LEAF``.
    """
    fragments = encoder.fragments(texts)
    n_fragments = np.diff(fragments.bounds)
    n_leaves = np.maximum(n_fragments // FRAGMENTS_PER_LEAF, n_fragments > 0)
    bounds = lengths_to_bounds(n_leaves)
    splits = np.append(
        fragments.bounds[parent_indices(bounds)]
        + FRAGMENTS_PER_LEAF * concat_ranges(0, n_leaves),
        fragments.bounds[-1],
    )
    byte_offsets = fragments.texts.bounds[splits]
    continuation_bytes = np.flatnonzero(fragments.texts.data & 0xC0 == 0x80)
    char_offsets = byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
    leaves = np.diff(
        np.column_stack([char_offsets, flatten_lists(fragments.ids)[1][splits]]), axis=0
    ).astype(np.int32)
    return [leaves[start:end] for start, end in pairwise(bounds)]


def _deserialize_trees(chunk: pa.RecordBatch) -> list[CountTree]:
    (char_sums, bounds), (token_sums, _) = flatten_lists(
        chunk["char_sums"]
    ), flatten_lists(chunk["token_sums"])
    nodes = np.column_stack([char_sums.to_numpy(), token_sums.to_numpy()])
    return [CountTree(nodes[start:end]) for start, end in pairwise(bounds)]


def _serialize_trees(trees: list[CountTree]) -> Columns:
    bounds = lengths_to_bounds(np.array([len(tree.nodes) for tree in trees]))
    char_sums, token_sums = np.concatenate([tree.nodes for tree in trees]).T
    return {
        "n_tokens": token_sums[bounds[:-1] + 1],
        "char_sums": lists(char_sums, bounds),
        "token_sums": lists(token_sums, bounds),
    }
