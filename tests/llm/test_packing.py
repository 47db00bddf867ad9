"""Test that sequence packing preserves all tokens, follows the sum-of-squares heuristic and is near-optimal."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from gridledger.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from tests.llm.brute_force import encode_text
from tests.llm.corpus import generate_edge_case_texts, create_dirty_documents
from tests.support import create_dataframe, collect_sorted_rows


def test_documents_round_trip_through_packed_sequences(spark, byte_tokenizer):
    texts = generate_edge_case_texts() | {20: " a" * 63, 21: " a" * 64}
    pieces_df = tokenize_and_split(
        create_dirty_documents(spark, texts), byte_tokenizer, end_id=0, capacity=64
    )
    packed_df = pack_pieces(pieces_df, capacity=64, pool_size=2000)
    sequences = {
        seq_id: np.frombuffer(ids, "<u4")
        for seq_id, ids in collect_sorted_rows(
            assemble_sequences(packed_df), "sequence_id", "ids"
        )
    }
    reconstructed = defaultdict(list)
    for doc_id, piece, start, length, seq_id, offset in collect_sorted_rows(
        packed_df.drop("ids")
    ):
        assert start == len(reconstructed[doc_id]) and (length == 64 or piece == 0)
        reconstructed[doc_id] += sequences[seq_id][offset : offset + length].tolist()
    assert reconstructed == {
        doc_id: [*encode_text(byte_tokenizer, text), 0]
        for doc_id, text in texts.items()
    }
    assert max(map(len, sequences.values())) == 64
    assert sum(map(len, sequences.values())) == sum(map(len, reconstructed.values()))


def test_placement_minimises_sum_of_squares():
    def placement_cost(seq_id: int, length: int) -> int:
        counts = Counter((gaps | {seq_id: gaps[seq_id] - length}).values())
        return sum(count**2 for gap, count in counts.items() if gap)

    rng = random.Random(0)
    packer = SumOfSquaresPacker(20)
    gaps = {}
    for length in rng.choices(range(1, 21), k=400):
        candidates = [
            (placement_cost(seq_id, length), gap)
            for seq_id, gap in gaps.items()
            if gap >= length
        ]
        seq_id, offset = packer.place(length)
        assert (
            (placement_cost(seq_id, length), gaps[seq_id]) == min(candidates)
            if candidates
            else seq_id not in gaps
        )
        assert offset == 20 - gaps.get(seq_id, 20)
        gaps[seq_id] = 20 - offset - length


def test_pooled_packing_is_near_optimal_and_independent_of_partitioning(
    spark, many_partitions
):
    rng = random.Random(1)
    rows = [
        (doc_id, 0, int(rng.lognormvariate(6.3, 0.9)) % 2048 + 1, "x", "y")
        for doc_id in range(12_000)
    ]
    pieces_df = create_dataframe(
        spark,
        "doc_id bigint, piece int, length bigint, pool string, offset string",
        rows,
    )
    packed_df = pack_pieces(pieces_df, pool_size=4000)
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "length",
        "pool",
        "sequence_id",
        "offset",
    ]
    assert (
        packed_df.select("sequence_id").distinct().count()
        <= 1.003 * sum(row[2] for row in rows) / 2048
    )
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack_pieces(pieces_df.repartition(5), pool_size=4000)
    )


@pytest.mark.parametrize("length", [None, 0, 21])
def test_rejects_invalid_lengths(length):
    with pytest.raises(ValueError, match="cannot go into"):
        SumOfSquaresPacker(20).place(length)
