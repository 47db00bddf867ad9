"""Sequence packing for training data, using sum-of-squares bin packing (Csirik et al., 2006).

Let N(g) be the number of open sequences with a gap (remaining capacity) of g tokens. Each piece is placed to minimize
the sum of N(g)^2, which keeps gap sizes diverse and makes exact fits likely. Pieces are placed in descending order of
length, and a new sequence is opened only when no existing one has room.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.arrays import lengths_to_bounds, parent_indices, concat_ranges
from gridledger.llm.documents import deduplicate_by_id, sanitize_text
from gridledger.llm.encoding import ENCODING_CHUNK_BYTES, broadcast_encoder
from gridledger.llm.tasks import Columns, limit_arrow_batch_size, map_chunks
from gridledger.llm.texts import Texts
from gridledger.sources.storage import materialize

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_NO_FIT = np.iinfo(np.int32).max


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it is longer than ``capacity``.

    Returns ``doc_id``, a zero-based ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit integers). Only
    a document's first piece can be shorter than ``capacity``. A null or empty text yields just ``end_id``. Rows with a
    null id are dropped, rows are deduplicated by id, and other columns are dropped.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def tokenize_chunk(chunk: pa.RecordBatch) -> Iterator[Columns]:
        ids, bounds = encoder().encode_terminated(chunk["text"], end_id)
        piece_counts = -(-np.diff(bounds) // capacity)
        doc_indices = parent_indices(lengths_to_bounds(piece_counts))
        piece_indices = concat_ranges(0, piece_counts)
        piece_bounds = np.append(
            0,
            bounds[doc_indices + 1]
            - (piece_counts[doc_indices] - 1 - piece_indices) * capacity,
        )
        yield {
            "doc_id": chunk["doc_id"].take(doc_indices),
            "piece": piece_indices,
            "start": piece_bounds[:-1] - bounds[doc_indices],
            "length": np.diff(piece_bounds),
            "ids": Texts(
                ids.astype("<u4", copy=False).view(np.uint8), 4 * piece_bounds
            ).column(),
        }

    texts = deduplicate_by_id(
        docs.select("doc_id", sanitize_text(F.col("text")).alias("text"))
    )
    return map_chunks(texts, tokenize_chunk, _PIECES_SCHEMA, ENCODING_CHUNK_BYTES)


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, pool_size: int = 32_768
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence. Other columns are preserved.

    Pieces are hash-partitioned into pools of about ``pool_size``, which are packed independently. Each pool has a
    representative length distribution regardless of source, so the overhead is little more than one sequence per pool.
    Ties in length are broken by ``doc_id`` and ``piece``. A length outside 1 to ``capacity`` raises an error. Empty
    input returns no rows.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    num_pools = max(math.ceil(pieces.count() / pool_size), 1)
    pooled = pieces.select(
        F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_pools)).alias("pool"),
        F.struct("*").alias("row"),
    )
    sorted_pieces = pooled.repartitionById(
        num_pools, F.col("pool").cast("int")
    ).sortWithinPartitions("pool", F.desc("row.length"), "row.doc_id", "row.piece")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_pool, packer = None, None
        for batch in batches:
            assignments = np.empty((2, len(batch)), np.int64)
            lengths = batch["row"].field("length").to_pylist()
            for row, (pool, length) in enumerate(
                zip(batch["pool"].to_pylist(), lengths)
            ):
                if pool != current_pool:
                    current_pool = pool
                    packer = SumOfSquaresPacker(capacity)
                sequence, offset = packer.place(length)
                assignments[:, row] = sequence * num_pools + pool, offset
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "sequence_id": assignments[0],
                    "offset": assignments[1],
                }
            )

    if "ids" in pieces.columns:
        limit_arrow_batch_size(pieces.sparkSession)
    schema = pooled.selectExpr("row", "pool AS sequence_id", "pool AS offset").schema
    return sorted_pieces.mapInArrow(pack_partition, schema).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus ``doc_ids`` and ``offsets`` for building attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )


class SumOfSquaresPacker:
    """Bin packer for a single pool, which indexes open sequences by remaining capacity."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._counts = np.zeros(capacity + 1, np.int32)
        self._sequences = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece and return its sequence and offset. Ties go to the smallest gap."""
        if not 0 < (length or 0) <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens cannot go into sequences of {self._capacity}"
            )
        # Moving one sequence from gap g to gap g - length changes the sum by 2 N(g - length) - 2 N(g) + 2.
        # A full sequence is excluded from the sum, so an exact fit costs 1 less.
        source_counts = self._counts[length:]
        target_counts = self._counts[:-length]
        cost_delta = 2 * (target_counts - source_counts) + 2
        cost_delta[0] -= 1
        gap = length + int(np.where(source_counts > 0, cost_delta, _NO_FIT).argmin())
        if self._counts[gap]:
            self._counts[gap] -= 1
            sequence = self._sequences[gap].pop()
        else:
            gap, sequence = self._capacity, self._opened
            self._opened += 1
        if gap > length:
            self._counts[gap - length] += 1
            self._sequences[gap - length].append(sequence)
        return sequence, self._capacity - gap
