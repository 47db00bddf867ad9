"""Test that the difference-cover sort orders suffixes correctly and that deduplication matches brute force."""

import random

import numpy as np
import pytest

from gridledger.llm.suffix_array import DIFFERENCE_COVER, COVER_PERIOD, SuffixSorter
from gridledger.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.brute_force import deduplicate_byte_spans
from tests.llm.corpus import (
    documents,
    generate_edge_case_texts,
    generate_prose,
    create_dirty_documents,
)
from tests.support import collect_sorted_rows


def assert_matches_brute_force(result, texts, min_length):
    rows = collect_sorted_rows(result, "doc_id", "kept", "spans")
    actual = {
        doc_id: (retained, [(span["start"], span["end"]) for span in spans])
        for doc_id, retained, spans in rows
    }
    assert len(rows) == len(texts) and actual == deduplicate_byte_spans(
        texts, min_length
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % COVER_PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(COVER_PERIOD))


@pytest.mark.parametrize("depth", [1, 5, 56, 112, 113, 170, 400, 1000])
def test_buckets_form_the_suffix_array(depth):
    rng = random.Random(depth)
    block = bytes(rng.choices(b"\0a\xff", k=700))
    data = bytearray(block * 3 + b"ab" * 400 + block[100:] + bytes(600) + block)
    for offset in rng.sample(range(len(data)), 8):
        data[offset] ^= 1
    positions = np.arange(len(data) - depth + 1)
    buckets = list(
        SuffixSorter(np.frombuffer(data, np.uint8), depth).buckets(
            positions, bucket_size=300
        )
    )
    suffix_array, is_group_start = (
        np.concatenate(parts).tolist() for parts in zip(*buckets)
    )
    prefixes = [data[start : start + depth] for start in suffix_array]
    assert (
        len(buckets) > 2
        and sorted(suffix_array) == positions.tolist()
        and prefixes == sorted(prefixes)
    )
    assert is_group_start == [
        previous != current for previous, current in zip([None, *prefixes], prefixes)
    ]


def test_handles_edge_case_rows_and_min_length_boundary(spark):
    texts = generate_edge_case_texts()
    exact_text, short_text, split_text = (
        generate_prose(200, seed).encode("ascii", "ignore").decode()[:400]
        for seed in (21, 22, 23)
    )
    texts |= {
        12: texts[10][65_000:-67_000],
        13: f"<{exact_text}>",
        14: f"[{exact_text}]",
    }
    texts |= {
        15: f"<{short_text[1:]}>",
        16: f"[{short_text[1:]}]",
        17: split_text[:200],
        18: split_text[200:],
        19: split_text,
    }
    result = remove_repeated_bytes(create_dirty_documents(spark, texts)).toArrow()
    assert_matches_brute_force(result, texts, 400)
    assert set(collect_sorted_rows(result, "copies", "length", "a.b")) == {
        ("extra",) * 3
    }


def test_deduplicates_random_texts(spark, many_partitions):
    rng = random.Random(0)
    texts = {
        doc_id: "".join(rng.choices("abé", k=rng.randrange(300)))
        for doc_id in range(60)
    }
    assert_matches_brute_force(
        remove_repeated_bytes(documents(spark, texts), min_length=14), texts, 14
    )


def test_common_passage_is_repartitioned_by_longer_anchors(spark):
    passage = generate_prose(12, 0)
    texts = {
        doc_id: f"{generate_prose(15, doc_id)} {passage[doc_id % 20 :]} {generate_prose(15, -doc_id)}"
        for doc_id in range(1, 120)
    } | {0: "z" * 2500}
    assert_matches_brute_force(
        remove_repeated_bytes(documents(spark, texts), min_length=60, shard_bytes=1000),
        texts,
        60,
    )
