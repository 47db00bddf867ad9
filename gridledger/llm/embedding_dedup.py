"""Near-duplicate embedding detection using Euclidean p-stable locality-sensitive hashing (Datar et al., 2004).

For unit vectors, high cosine similarity means small Euclidean distance. Each hash table projects the vectors onto a
few Gaussian directions, quantizes each projection into intervals, and buckets the vectors that agree on all of them.
Within a bucket, exact similarities are computed by matrix multiplication. Shuffling a vector costs as much as a
thousand dot products, so tables are tuned for buckets of about that size, which needs far fewer tables than
single-vector buckets.

Pairs are never materialized as rows, and identical vectors are deduplicated before comparison. In an oversized bucket,
the vectors within half the threshold angle of one member form a *clique*: they are all linked by the triangle
inequality, so their links are counted without comparison. The remaining pairs are split into tiles of bounded size,
each of which emits one row per vector that has links in that tile.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.arrays import lists, splitmix64
from gridledger.llm.components import find_components, label_components
from gridledger.llm.documents import deduplicate_by_id
from gridledger.llm.tasks import ChunkFunction, Columns, map_chunks, map_groups
from gridledger.llm.texts import Texts
from gridledger.sources.storage import ScratchTables, materialize, scratch_tables

_INTERVAL_IN_RADII = 4
_FEWEST_PROJECTIONS = 4
_ROUNDING = 1e-9
_BUCKET = ["table", "key"]
_TILE = [*_BUCKET, "low", "high"]


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    bucket_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Link (``vec_id``, ``embedding``) rows whose double-precision cosine similarity is at least ``threshold``.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the connected component) and ``kept``, which
    is true only for the vector with that id. A pair exactly at the threshold is found with probability ``recall``
    regardless of input size, and more similar pairs with higher probability. Pairs below it are never linked.

    Null, empty and zero vectors, and those with a null or non-finite element, have no links. Vectors of different
    dimensions are never linked, and identical ones always are. Rows with a null id are dropped, the greatest vector
    is used for duplicate ids, and other columns are ignored.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    embedding = F.col("embedding").cast(
        "array<float>" if is_float32 else "array<double>"
    )
    embeddings = deduplicate_by_id(
        vectors.select("vec_id", embedding.alias("embedding")), "vec_id", "embedding"
    )
    is_valid = F.forall("embedding", lambda x: F.abs(x) < math.inf) & F.exists(
        "embedding", lambda x: x != 0
    )
    with scratch_tables(vectors.sparkSession) as scratch:
        by_embedding = embeddings.filter(is_valid).groupBy("embedding")
        distinct_vectors = scratch.store(
            by_embedding.agg(
                F.min("vec_id").alias("node"), F.count("*").alias("copies")
            )
        )
        family = HashFamily.tuned(
            distinct_vectors.count() / bucket_rows, threshold, recall, seed
        )
        schema = "node bigint, copies bigint, vector binary, keys array<bigint>"
        hashed = scratch.store(
            map_chunks(distinct_vectors, partial(_hash_vectors, family), schema)
        )
        dtype = np.float32 if is_float32 else np.float64
        cliques = scratch.store(
            _assign_cliques(
                hashed,
                partial(_match_to_centres, threshold, dtype),
                bucket_rows,
                scratch,
            )
        )
        tiles = _tiles(
            hashed.join(cliques.drop("copies"), "node", "left"), bucket_rows, scratch
        )
        compare = partial(_compare_tile, threshold, dtype)
        tile_links = map_groups(
            tiles, _TILE, compare, "node bigint, root bigint, links bigint"
        )
        clique_sizes = scratch.store(
            cliques.groupBy("clique").agg(F.sum("copies").alias("size"))
        )
        clique_links = cliques.join(clique_sizes, "clique").selectExpr(
            "node", "clique AS root", "size - copies AS links"
        )
        all_links = scratch.store(tile_links.union(clique_links))
        components = find_components(
            all_links.filter("node <> root").select("node", "root"), scratch
        )
        degrees = all_links.groupBy("node").agg(F.sum("links").alias("links"))
        node_stats = distinct_vectors.join(degrees, "node", "left").join(
            components, "node", "left"
        )
        result = embeddings.join(node_stats, "embedding", "left").selectExpr(
            "vec_id",
            "coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links",
            "coalesce(component, node, vec_id) AS component_id",
        )
        return materialize(
            result.withColumn("kept", F.col("vec_id") == F.col("component_id"))
        )


class HashFamily(NamedTuple):
    tables: int
    projections: int
    interval: float
    seed: int

    @classmethod
    def tuned(
        cls, buckets: float, threshold: float, recall: float, seed: int
    ) -> "HashFamily":
        """Choose enough projections to spread unrelated vectors over ``buckets``, and enough tables for ``recall``."""
        radius = math.sqrt(2 - 2 * threshold)
        interval = _INTERVAL_IN_RADII * radius
        p_near = _collision_probability(interval / radius)
        p_far = _collision_probability(interval / math.sqrt(2))
        projections = max(
            math.ceil(math.log(max(buckets, 1), 1 / p_far)), _FEWEST_PROJECTIONS
        )
        return cls(
            math.ceil(math.log(1 - recall, 1 - p_near**projections)),
            projections,
            interval,
            seed,
        )

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each hash table."""
        num_vectors, dimensions = unit_vectors.shape
        rng = np.random.default_rng([self.seed, dimensions])
        directions = rng.standard_normal((dimensions, self.projections * self.tables))
        cells = np.floor(
            unit_vectors @ directions / self.interval + rng.random(directions.shape[1])
        )
        keys = np.full((num_vectors, self.tables), dimensions, np.uint64)
        for cell in np.split(
            cells.astype(np.int64).view(np.uint64), self.projections, axis=1
        ):
            keys = splitmix64(keys) + cell
        return keys.view(np.int64)


def _collision_probability(ratio: float) -> float:
    """Return the probability that two points hash to the same interval, of width ``ratio`` times their distance."""
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (
        1 - math.exp(-(ratio**2) / 2)
    )


def _members(hashed: DataFrame) -> DataFrame:
    """Explode the bucket keys into one row per vector and hash table."""
    members = hashed.select("*", F.posexplode("keys").alias(*_BUCKET))
    return members.withColumn("earlier_keys", F.slice("keys", 1, F.col("table"))).drop(
        "keys"
    )


def _assign_cliques(
    hashed: DataFrame,
    match_centres: ChunkFunction,
    block_rows: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Pick the lowest-hash member of each oversized bucket as its centre and assign vectors to the first in range."""
    sampled_centre = F.min(
        F.struct(F.xxhash64("node").alias("draw"), F.col("node").alias("clique"))
    ).alias("drawn")
    buckets = (
        _members(hashed)
        .groupBy(_BUCKET)
        .agg(sampled_centre, F.count("*").alias("size"))
    )
    centres = scratch.store(
        buckets.filter(F.col("size") >= 2 * block_rows).select(*_BUCKET, "drawn.*")
    )
    candidates = (
        _members(hashed)
        .join(centres, _BUCKET)
        .select("node", "draw", "clique")
        .distinct()
    )
    pairs = candidates.join(hashed.drop("keys"), "node")
    pairs = pairs.join(
        hashed.selectExpr("node AS clique", "vector AS centre"), "clique"
    )
    matches = map_chunks(
        pairs, match_centres, "node bigint, copies bigint, draw bigint, clique bigint"
    )
    return matches.groupBy("node", "copies").agg(
        F.min_by("clique", "draw").alias("clique")
    )


def _tiles(hashed: DataFrame, block_rows: int, scratch: ScratchTables) -> DataFrame:
    """Assign vectors to tiles, splitting oversized buckets into blocks with one tile per pair of blocks.

    A bucket's largest clique, the ``core``, occupies the blocks after the ``outer`` ones. Core blocks do not need to
    be compared with each other.
    """
    members = _members(hashed)
    largest = F.max(
        F.when(F.col("clique").isNotNull(), F.struct("count", "clique"))
    ).alias("largest")
    buckets = (
        members.groupBy(*_BUCKET, "clique")
        .count()
        .groupBy(_BUCKET)
        .agg(largest, F.sum("count").alias("size"))
    )
    oversized_buckets = buckets.filter(F.col("size") >= 2 * block_rows).selectExpr(
        *_BUCKET,
        "largest.clique AS core",
        f"int(ceil((size - zeroifnull(largest.count)) / {block_rows})) AS outer",
        f"int(ceil(zeroifnull(largest.count) / {block_rows})) AS inner",
    )
    members = members.join(scratch.store(oversized_buckets), _BUCKET, "left").fillna(
        {"outer": 1, "inner": 0}
    )
    in_core = F.col("clique") == F.col("core")
    num_outer = F.col("outer")
    node_hash = F.hash("node")
    block = F.when(in_core, num_outer + F.pmod(node_hash, "inner")).otherwise(
        F.pmod(node_hash, "outer")
    )
    num_partners = F.when(in_core, num_outer).otherwise(num_outer + F.col("inner"))
    tiles = members.filter(num_partners > 0).withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_partners - 1))
    )
    block_cols = {
        "block": block,
        "low": F.least(block, "partner"),
        "high": F.greatest(block, "partner"),
    }
    return tiles.withColumns(block_cols).drop("core", "outer", "inner", "partner")


def _scale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors and their squared norms, scaled losslessly so squaring cannot overflow or underflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    vectors = np.ldexp(vectors.astype(np.float64), -exponents)
    return vectors, np.einsum("ij,ij->i", vectors, vectors)


def _to_scaled_matrix(column: pa.Array, element: type) -> tuple[np.ndarray, np.ndarray]:
    return _scale_vectors(Texts.of(column).data.view(element).reshape(len(column), -1))


def _hash_vectors(family: HashFamily, chunk: pa.RecordBatch) -> Iterator[Columns]:
    dimensions = chunk["embedding"].value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        rows = chunk.filter(dimensions == dimension)
        values = rows["embedding"].flatten().to_numpy()
        vectors, sq_norms = _scale_vectors(values.reshape(-1, dimension))
        keys = family.keys(vectors / np.sqrt(sq_norms)[:, None])
        row_offsets = np.arange(len(rows) + 1)
        yield {
            "node": rows["node"],
            "copies": rows["copies"],
            "vector": Texts(
                values.view(np.uint8), row_offsets * dimension * values.itemsize
            ).column(),
            "keys": lists(keys.ravel(), row_offsets * family.tables),
        }


def _match_to_centres(
    threshold: float, element: type, chunk: pa.RecordBatch
) -> Iterator[Columns]:
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING
    sizes = np.diff(Texts.of(chunk["vector"]).bounds)
    for size in np.unique(sizes):
        rows = chunk.filter(sizes == size)
        (vectors, sq_norms), (centres, centre_sq_norms) = (
            _to_scaled_matrix(rows[name], element) for name in ("vector", "centre")
        )
        cosines = np.einsum("ij,ij->i", vectors, centres) / np.sqrt(
            sq_norms * centre_sq_norms
        )
        yield rows.filter(cosines >= half_angle_cosine)


def _compare_tile(
    threshold: float, element: type, tile: pa.RecordBatch
) -> Iterator[Columns]:
    """Count each vector's links within a tile and assign one ``root`` per connected component."""
    size = len(tile)
    if size < 2:
        return
    vectors, sq_norms = _to_scaled_matrix(tile["vector"], element)
    blocks = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left_rows = np.flatnonzero(blocks == low)
    right_rows = np.flatnonzero(blocks == high)
    dots = vectors[left_rows] @ vectors[right_rows].T
    min_dots = np.outer(
        (threshold - _ROUNDING) * np.sqrt(sq_norms[left_rows]),
        np.sqrt(sq_norms[right_rows]),
    )
    candidates = np.flatnonzero(dots >= min_dots)
    left = left_rows[candidates // max(len(right_rows), 1)]
    right = right_rows[candidates % max(len(right_rows), 1)]
    is_link = (
        dots.ravel()[candidates] / np.sqrt(sq_norms[left] * sq_norms[right])
        >= threshold
    )
    if low == high:
        is_link &= left < right
    cliques = tile["clique"].dictionary_encode().indices.fill_null(-1).to_numpy()
    is_link &= (cliques[left] != cliques[right]) | (cliques[left] < 0)
    left, right = left[is_link], right[is_link]
    # Count each pair only in the first hash table where it collides.
    for keys in tile["earlier_keys"].flatten().to_numpy().reshape(size, -1).T:
        is_new = keys[left] != keys[right]
        left, right = left[is_new], right[is_new]
    if len(left):
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        degrees = (
            np.bincount(left, copies[right], size)
            + np.bincount(right, copies[left], size)
        ).astype(np.int64)
        roots = nodes[label_components(left, right, size)]
        yield {
            "node": nodes[degrees > 0],
            "root": roots[degrees > 0],
            "links": degrees[degrees > 0],
        }
