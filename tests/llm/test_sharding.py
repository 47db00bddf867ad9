"""Test that shards are evenly sized, have contiguous slots and preserve the source distribution."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from gridledger.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import with_conflicting_columns
from tests.support import create_dataframe, collect_sorted_rows

SCHEMA = "doc_id bigint, source string"
MIXTURE = {"web": 2000, "books": 700, "code": 283, None: 100, "": 50, "rare": 9}


@pytest.fixture(scope="module")
def mixed(spark):
    sources = list(Counter(MIXTURE).elements())
    random.Random(0).shuffle(sources)
    return create_dataframe(spark, SCHEMA, enumerate(sources))


def test_each_shard_and_its_first_half_match_source_distribution(
    mixed, many_partitions
):
    rows = collect_sorted_rows(assign_shards(mixed, 7), "shard", "slot", "source")
    total = sum(MIXTURE.values())
    assert len(rows) == total
    for shard in range(7):
        slots, sources = zip(*[row[1:] for row in rows if row[0] == shard])
        assert slots == tuple(range(len(slots))) and len(slots) in (
            total // 7,
            total // 7 + 1,
        )
        for sample in (sources, sources[: len(sources) // 2]):
            assert all(
                abs(sample.count(source) - count * len(sample) / total) <= 2
                for source, count in MIXTURE.items()
            )


def test_order_depends_only_on_seed(mixed):
    baseline = collect_sorted_rows(assign_shards(mixed, 4, seed=1))
    assert (
        baseline
        == collect_sorted_rows(assign_shards(mixed.repartition(5), 4, seed=1))
        != collect_sorted_rows(assign_shards(mixed, 4, seed=2))
    )


def test_single_row_sources_do_not_skew_other_sources(spark):
    rows = [
        (doc_id, "web" if doc_id % 2 else f"site {doc_id}") for doc_id in range(4000)
    ]
    web_counts = Counter(
        collect_sorted_rows(
            assign_shards(create_dataframe(spark, SCHEMA, rows), 4).filter(
                "source = 'web'"
            ),
            "shard",
        )
    )
    assert len(web_counts) == 4 and all(
        460 < count < 540 for count in web_counts.values()
    )


def test_handles_edge_case_rows_and_more_shards_than_rows(spark):
    rows = [(1, "a"), (1, "a"), (2, None), (2, "b"), (None, "a"), (3, None)]
    sharded = assign_shards(
        with_conflicting_columns(create_dataframe(spark, SCHEMA, rows)), 16
    ).toArrow()
    assert collect_sorted_rows(sharded, "doc_id", "source", "slot", "rank") == [
        (1, "a", 0, "extra"),
        (2, "b", 0, "extra"),
        (3, None, 0, "extra"),
    ]
    assert collect_sorted_rows(sharded, "shard") == [(0,), (5,), (10,)]


def test_shards_are_written_in_slot_order(mixed, tmp_path, many_partitions):
    write_shards(assign_shards(mixed, 2), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("part-*"))
    slots = [slot for path in files for slot in pq.read_table(path)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(sum(MIXTURE.values()) // 2))
