"""Near-duplicate document detection using MinHash LSH with tensored banding (Andoni and Indyk, 2006).

Each document gets two collections of m *half keys*, each built from three minhashes. Every (left, right) pair of half
keys is the bucket key of one hash table, so m^2 tables need only 6m minhashes instead of 6m^2 with standard banding.

Documents that share a bucket are candidates, and every edge is verified against the full shingle sets. Connected
components only need a spanning set of edges, so pairs are checked in an order that keeps large buckets cheap:

1. Deduplicate identical shingle sets.
2. Compare each document with at most two hubs, the members of its buckets whose half keys are most common. This
   resolves most duplicates.
3. Prune documents that share too few shingles with other components to match them. This handles shared boilerplate.
4. Compare all candidates still in different components in tiles of bounded size, which return only the edges that
   merge components. These candidate pairs are never materialized as rows.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.arrays import (
    lengths_to_bounds,
    lists,
    splitmix64,
    is_run_start,
    concat_ranges,
    segment_sums,
    flatten_lists,
)
from gridledger.llm.components import find_components
from gridledger.llm.documents import deduplicate_by_id, text_bytes
from gridledger.llm.tasks import Columns, map_chunks, map_groups
from gridledger.llm.texts import Texts, split_words, window_hashes
from gridledger.sources.storage import ScratchTables, materialize, scratch_tables

MINHASHES_PER_HALF = 3

_SIGNATURES_SCHEMA = "doc_id bigint, n_shingles bigint, set_key bigint, set_check bigint, halves array<bigint>"
_LINKS_SCHEMA = "doc_id bigint, other bigint"
_SET_KEY_COLUMNS = ["n_shingles", "set_key", "set_check"]
_SIDES = ["lefts", "rights"]


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    false_negative_rate: float = 1e-5,
    block_shingles: int = 250_000,
    seed: int = 0,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``kept``,
    which is true only for the document with that id. A pair exactly at the threshold is missed with probability at
    most ``false_negative_rate``, and more similar pairs are missed far less often.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle. Null and blank texts have no shingles and never match. Rows with a null id are dropped,
    rows are deduplicated by id, and other columns are ignored. A tile is a pair of blocks of about ``block_shingles``
    shingles each; the block size does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = deduplicate_by_id(docs.select("doc_id", text_bytes()))
    halves = halves_per_collection(threshold, false_negative_rate)
    with scratch_tables(docs.sparkSession) as scratch:
        signatures = scratch.store(
            map_chunks(
                texts,
                partial(_compute_signatures, shingle_words, halves, seed),
                _SIGNATURES_SCHEMA,
            )
        )
        by_set = signatures.filter("n_shingles > 0").groupBy(*_SET_KEY_COLUMNS)
        distinct_sets = scratch.store(
            by_set.agg(
                F.min("doc_id").alias("doc_id"), F.first("halves").alias("halves")
            )
        )
        side_cols = [
            F.slice("halves", 1, halves).alias("lefts"),
            F.slice("halves", halves + 1, halves).alias("rights"),
        ]
        search = _LshSearch(
            scratch,
            Fraction(threshold).limit_denominator(1_000_000),
            shingle_words,
            block_shingles,
        )
        components = search.groups(
            distinct_sets.select("doc_id", "n_shingles", *side_cols), texts
        )
        set_components = _with_component(distinct_sets, components).select(
            *_SET_KEY_COLUMNS, "component"
        )
        result = signatures.join(set_components, _SET_KEY_COLUMNS, "left")
        result = result.select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "doc_id").alias("component_id"),
        )
        return materialize(
            result.withColumn("kept", F.col("doc_id") == F.col("component_id"))
        )


def halves_per_collection(threshold: float, false_negative_rate: float) -> int:
    """Return m, the number of half keys per side needed to meet the false negative rate at the threshold."""
    mismatch_prob = 1 - threshold**MINHASHES_PER_HALF
    return (
        math.ceil(math.log(false_negative_rate / 2, mismatch_prob))
        if mismatch_prob
        else 1
    )


class _LshSearch:
    """Finds connected components of near-duplicates from their half keys.

    A ``signatures`` DataFrame has the columns ``doc_id``, ``n_shingles``, ``lefts`` and ``rights``. Aggregates are
    materialized before they are joined back, which lets Spark split skewed partitions.
    """

    def __init__(
        self,
        scratch: ScratchTables,
        threshold: Fraction,
        shingle_words: int,
        block_shingles: int,
    ):
        self._scratch = scratch
        self._store = scratch.store
        self._threshold = threshold
        self._shingle_words = shingle_words
        self._block_shingles = block_shingles

    def groups(self, signatures: DataFrame, texts: DataFrame) -> DataFrame:
        signatures = self._contested(
            signatures.withColumn("component", F.col("doc_id"))
        )
        candidates = self._store(
            texts.join(self._store(self._with_hubs(signatures)), "doc_id")
        )
        texts = candidates.select("doc_id", "text")
        components = find_components(self._hub_links(candidates), self._scratch)

        signatures = _with_component(
            candidates.drop("text", "nearest_hub", "typicality"), components
        )
        signatures = self._contested(
            _with_component(signatures, components, "top_hub", "home").drop("top_hub")
        )
        if signatures.isEmpty():
            return components
        tiles = self._tiles(self._within_reach(signatures, texts)).join(texts, "doc_id")
        compare = partial(_compare_tile, self._shingle_words, self._threshold)
        edges = self._store(map_groups(tiles, ["low", "high"], compare, _LINKS_SCHEMA))
        return (
            components
            if edges.isEmpty()
            else find_components(components.union(edges), self._scratch)
        )

    def _contested(self, signatures: DataFrame) -> DataFrame:
        """Filter to half keys shared across components, and to documents that have such keys on both sides."""
        half_keys = _explode_half_keys(signatures)
        key_stats = half_keys.groupBy("half").agg(
            F.count("*").alias("holders"),
            _has_multiple_values("component").alias("is_contested"),
        )
        shared_keys = half_keys.join(
            self._store(key_stats.filter("is_contested").drop("is_contested")), "half"
        )
        side_cols = [
            F.collect_list(F.when(F.col("side") == i, F.col("half"))).alias(side)
            for i, side in enumerate(_SIDES)
        ]
        filtered = shared_keys.groupBy(signatures.drop(*_SIDES).columns).agg(
            *side_cols, F.sum("holders").alias("typicality")
        )
        return self._store(filtered.filter("size(lefts) > 0 AND size(rights) > 0"))

    def _with_hubs(self, signatures: DataFrame) -> DataFrame:
        """Return documents that share a bucket, each with its most frequent hub and its highest-typicality hub."""
        key_pairs = signatures.withColumn("left", F.explode("lefts")).withColumn(
            "right", F.explode("rights")
        )
        members = key_pairs.select(
            "doc_id", "typicality", F.xxhash64("left", "right").alias("bucket")
        )
        hubs = members.groupBy("bucket").agg(
            F.max(F.struct("typicality", "doc_id")).alias("hub"),
            F.count("*").alias("members"),
        )
        collisions = members.join(
            self._store(hubs.filter("members > 1").drop("members")), "bucket"
        )
        selected_hubs = (
            collisions.groupBy("doc_id", "hub")
            .count()
            .groupBy("doc_id")
            .agg(
                F.expr("max(struct(count, hub)) FILTER (WHERE hub.doc_id <> doc_id)")[
                    "hub"
                ]["doc_id"].alias("nearest_hub"),
                F.max("hub")["doc_id"].alias("top_hub"),
            )
        )
        return signatures.join(selected_hubs, "doc_id")

    def _hub_links(self, candidates: DataFrame) -> DataFrame:
        hubs = F.explode(F.array_distinct(F.array("nearest_hub", "top_hub"))).alias(
            "other"
        )
        pairs = candidates.select("doc_id", "text", hubs).filter("doc_id <> other")
        text_pairs = pairs.join(
            candidates.selectExpr("doc_id AS other", "text AS other_text"), "other"
        )
        return self._store(
            map_chunks(
                text_pairs,
                partial(_verify_candidates, self._shingle_words, self._threshold),
                _LINKS_SCHEMA,
            )
        )

    def _within_reach(self, signatures: DataFrame, texts: DataFrame) -> DataFrame:
        """Count shingles shared with other components as ``n_foreign``, and prune documents with too few to match."""
        docs = texts.join(signatures.select("doc_id", "component"), "doc_id")
        schema = "doc_id bigint, component bigint, shingles array<bigint>"
        shingle_sets = self._store(
            map_chunks(docs, partial(_list_shingles, self._shingle_words), schema)
        )
        shingles = shingle_sets.select(
            "doc_id", "component", F.explode("shingles").alias("shingle")
        )
        shingle_stats = shingles.groupBy("shingle").agg(
            _has_multiple_values("component").alias("is_contested")
        )
        shared_shingles = shingles.join(
            self._store(shingle_stats.filter("is_contested").select("shingle")),
            "shingle",
            "left_semi",
        )
        with_counts = signatures.join(
            shared_shingles.groupBy("doc_id").agg(F.count("*").alias("n_foreign")),
            "doc_id",
        )
        return self._store(
            with_counts.filter(
                _meets_threshold(
                    self._threshold, F.col("n_foreign"), F.col("n_shingles")
                )
            )
        )

    def _tiles(self, signatures: DataFrame) -> DataFrame:
        """Replicate each document to the tiles that may contain a candidate from another component.

        Documents with the same ``home`` (the component of their top hub) are split into two ``party`` groups: those
        inside that component, which need not be compared with each other, and those outside it. A document is paired
        with every block of each party with which it shares both a left and a right half key.
        """
        is_outside_hub_component = F.col("component") != F.col("home")
        members = signatures.withColumn(
            "party", F.xxhash64("home", is_outside_hub_component)
        )
        # Add an overhead of 100 shingles per document so that blocks of short documents are bounded too.
        num_blocks = F.ceil(
            F.sum(F.col("n_shingles") + 100) / self._block_shingles
        ).alias("blocks")
        members = self._store(
            members.join(self._store(members.groupBy("party").agg(num_blocks)), "party")
        )
        target_keys = self._store(
            _explode_half_keys(members)
            .selectExpr("half", "party AS host", "blocks AS host_blocks")
            .distinct()
        )
        collisions = (
            _explode_half_keys(members)
            .join(target_keys, "half")
            .filter(is_outside_hub_component | (F.col("party") != F.col("host")))
        )
        targets = collisions.groupBy("doc_id", "host", "host_blocks").agg(
            _has_multiple_values("side").alias("has_both")
        )
        tiles = members.join(targets.filter("has_both"), "doc_id").selectExpr(
            "*",
            "xxhash64(party, pmod(xxhash64(doc_id), blocks)) AS block",
            "explode(sequence(0L, host_blocks - 1)) AS host_block",
        )
        block_pair = F.col("block"), F.xxhash64("host", "host_block")
        passthrough_cols = ["doc_id", "component", "n_foreign", *_SIDES, "block"]
        return tiles.select(
            *passthrough_cols,
            F.least(*block_pair).alias("low"),
            F.greatest(*block_pair).alias("high"),
        )


def _explode_half_keys(signatures: DataFrame) -> DataFrame:
    sides = signatures.select(
        *signatures.drop(*_SIDES).columns,
        F.posexplode(F.array(*_SIDES)).alias("side", "half"),
    )
    return sides.withColumn("half", F.explode("half"))


def _has_multiple_values(col_name: str) -> Column:
    return F.min(col_name) < F.max(col_name)


def _with_component(
    df: DataFrame,
    components: DataFrame,
    join_key: str = "doc_id",
    output_col: str = "component",
) -> DataFrame:
    return (
        df.drop(output_col)
        .join(components.toDF(join_key, output_col), join_key, "left")
        .withColumn(output_col, F.coalesce(output_col, join_key))
    )


def _meets_threshold[Count: (Column, np.ndarray, int)](
    threshold: Fraction, intersection: Count, union: Count
) -> Count:
    return threshold.denominator * intersection >= threshold.numerator * union


def _shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    words = split_words(Texts.of(column).ascii_lower())
    hashes = words.hashes()
    shingles = window_hashes(hashes, width)
    shingle_sets = []
    for start, count in zip(words.bounds.tolist(), np.diff(words.bounds).tolist()):
        if count >= width:
            sorted_shingles = np.sort(shingles[start : start + count - width + 1])
            shingle_sets.append(sorted_shingles[is_run_start(sorted_shingles)])
        else:
            shingle_sets.append(
                window_hashes(hashes[start : start + count], max(count, 1))
            )
    return shingle_sets


def _flat_shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    shingle_sets = _shingle_sets(column, width)
    return np.concatenate(shingle_sets), lengths_to_bounds(
        np.array([len(shingles) for shingles in shingle_sets])
    )


def _compute_signatures(
    width: int, halves: int, seed: int, chunk: pa.RecordBatch
) -> Iterator[Columns]:
    shingles, bounds = _flat_shingles(chunk["text"], width)
    nonempty_rows = np.flatnonzero(np.diff(bounds))
    multipliers = np.random.default_rng(seed).integers(
        1 << 64, size=(2 * halves, MINHASHES_PER_HALF), dtype=np.uint64
    )
    keys = np.zeros((len(chunk), 2 * halves), np.uint64)
    for key_index, permutations in enumerate(multipliers | np.uint64(1)):
        half_key = np.full(len(nonempty_rows), key_index, np.uint64)
        for multiplier in permutations:
            half_key = splitmix64(half_key) + np.minimum.reduceat(
                shingles * multiplier, bounds[nonempty_rows]
            )
        keys[nonempty_rows, key_index] = half_key
    yield {
        "doc_id": chunk["doc_id"],
        "n_shingles": np.diff(bounds),
        "set_key": segment_sums(shingles, bounds).view(np.int64),
        "set_check": segment_sums(splitmix64(shingles), bounds).view(np.int64),
        "halves": lists(
            keys.view(np.int64).ravel(), 2 * halves * np.arange(len(chunk) + 1)
        ),
    }


def _list_shingles(width: int, chunk: pa.RecordBatch) -> Iterator[Columns]:
    shingles, bounds = _flat_shingles(chunk["text"], width)
    shingle_sets = lists(shingles.view(np.int64), bounds)
    yield {
        "doc_id": chunk["doc_id"],
        "component": chunk["component"],
        "shingles": shingle_sets,
    }


def _verify_candidates(
    width: int, threshold: Fraction, pairs: pa.RecordBatch
) -> Iterator[Columns]:
    is_match = []
    for left, right in zip(
        _shingle_sets(pairs["text"], width), _shingle_sets(pairs["other_text"], width)
    ):
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        is_match.append(
            _meets_threshold(threshold, overlap, len(left) + len(right) - overlap)
        )
    yield {name: pairs[name].filter(is_match) for name in ("doc_id", "other")}


def _compare_tile(
    width: int, threshold: Fraction, tile: pa.RecordBatch
) -> Iterator[Columns]:
    """Compare documents across a tile's two blocks if they share a bucket and are still in different components."""
    shingles = _SetIndex(*_flat_shingles(tile["text"], width))
    sides = [_SetIndex(*flatten_lists(tile[side])) for side in _SIDES]
    sizes = shingles.sizes
    n_foreign = tile["n_foreign"].to_numpy()
    components = tile["component"].to_numpy().copy()
    low_rows, high_rows = (
        np.flatnonzero(tile["block"].to_numpy() == tile[block_col][0].as_py())
        for block_col in ("low", "high")
    )
    for row in low_rows:
        max_overlap = np.minimum(n_foreign[row], n_foreign[high_rows])
        can_match = _meets_threshold(
            threshold, max_overlap, sizes[row] + sizes[high_rows] - max_overlap
        )
        candidates = high_rows[can_match & (components[high_rows] != components[row])]
        for side in sides:
            candidates = candidates[side.shared(row, candidates) > 0]
        overlap = shingles.shared(row, candidates)
        matches = candidates[
            _meets_threshold(
                threshold, overlap, sizes[row] + sizes[candidates] - overlap
            )
        ]
        components[np.isin(components, components[matches])] = components[row]
    edges = np.unique([tile["component"].to_numpy(), components], axis=1)
    yield dict(zip(("doc_id", "other"), edges[:, edges[0] != edges[1]]))


class _SetIndex:
    """Dictionary-encoded sets for computing one-to-many intersection sizes."""

    def __init__(self, values: np.ndarray | pa.Array, bounds: np.ndarray):
        distinct, self._members = np.unique(values, return_inverse=True)
        self._bounds, self.sizes = bounds, np.diff(bounds)
        self._last_holder = np.full(len(distinct), -1)

    def shared(self, row: int, candidates: np.ndarray) -> np.ndarray:
        self._last_holder[self._members[self._bounds[row] : self._bounds[row + 1]]] = (
            row
        )
        members = self._members[
            concat_ranges(self._bounds[candidates], self.sizes[candidates])
        ]
        return segment_sums(
            self._last_holder[members] == row, lengths_to_bounds(self.sizes[candidates])
        )
