"""Tests for scratch folders, versioned tables and CSV datasets."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridledger.operators.keys import latest_per_key
from gridledger.sources import versioned
from gridledger.sources.csv_files import read_csv, write_csv
from gridledger.sources.storage import create_scratch_folder, scratch_tables
from gridledger.sources.versioned import VersionedTable, by_bucket, by_month
from tests.support import day, create_dataframe, collect_sorted_rows


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = create_scratch_folder(spark, "test")
    second = create_scratch_folder(spark, "test")
    assert first != second and first.startswith(
        f"file:{spark.conf.get('spark.checkpoint.dir')}/"
    )


def test_scratch_tables_are_deleted_on_release_or_context_exit(spark):
    def get_table_folder(rows) -> Path:
        return Path(rows.inputFiles()[0].removeprefix("file:")).parents[1]

    with pytest.raises(InterruptedError), scratch_tables(spark) as scratch:
        released_df = scratch.store(spark.range(1))
        retained_df = scratch.store(spark.range(2))
        scratch.release(released_df)
        assert not get_table_folder(released_df).exists() and retained_df.count() == 2
        raise InterruptedError
    assert (
        not get_table_folder(retained_df).exists()
        and get_table_folder(retained_df).parent.exists()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")


@pytest.fixture
def readings(spark):
    return lambda *rows: create_dataframe(
        spark, "day date, value int", [(day(offset), value) for offset, value in rows]
    )


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda name="table": VersionedTable(
        spark, str(tmp_path / name), by_month("day")
    )


def highest(rows):
    return latest_per_key(rows, ["day"], "value")


def test_merge_rewrites_only_affected_month_partitions(open_table, readings):
    open_table().replace_partitions(readings((0, 1), (40, 1), (41, 1)))
    open_table().merge(readings((40, 2), (70, 2)), highest)
    assert collect_sorted_rows(open_table().read()) == [
        (day(0), 1),
        (day(40), 2),
        (day(41), 1),
        (day(70), 2),
    ]
    assert sorted(open_table().partitions(changed_after=1)) == [
        "2018-02-01",
        "2018-03-01",
    ]


def test_failure_before_manifest_commit_leaves_table_unchanged(
    open_table, readings, monkeypatch
):
    def simulate_failure(*_):
        raise InterruptedError

    open_table().replace_partitions(readings((0, 1), (40, 1)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(versioned, "publish", simulate_failure)
        open_table().merge(readings((0, 2), (40, 2)), highest)
    assert collect_sorted_rows(open_table().read(), "value") == [(1,), (1,)]
    open_table().merge(readings((0, 2), (40, 2)), highest)
    assert collect_sorted_rows(open_table().read(), "value") == [(2,), (2,)]
    superseded = open_table().superseded_folders()
    live_files = open_table().read().inputFiles()
    assert len(superseded) == 2 and not any(
        folder in file for folder in superseded for file in live_files
    )


def test_append_with_same_tag_is_idempotent(spark, tmp_path, readings):
    for tag in ("first", "first", "second"):
        VersionedTable(spark, str(tmp_path)).append(readings((0, 1)), tag)
    assert VersionedTable(spark, str(tmp_path)).read().count() == 2


def test_appends_are_compacted_without_losing_rows(
    spark, tmp_path, readings, monkeypatch
):
    monkeypatch.setattr(versioned, "APPENDS_PER_MERGE", 2)
    for number in range(1, 14):
        VersionedTable(spark, str(tmp_path)).append(readings((0, number)))
        assert (
            len(VersionedTable(spark, str(tmp_path)).partitions()) == number.bit_count()
        )
    assert collect_sorted_rows(
        VersionedTable(spark, str(tmp_path)).read(), "value"
    ) == [(number,) for number in range(1, 14)]


def test_merge_rejects_bucket_count_mismatch(spark, tmp_path, readings):
    VersionedTable(spark, str(tmp_path), by_bucket("day", 4)).merge(
        readings((0, 1)), highest
    )
    with pytest.raises(ValueError, match="another number of buckets"):
        VersionedTable(spark, str(tmp_path), by_bucket("day", 8)).merge(
            readings((0, 2)), highest
        )
    assert collect_sorted_rows(
        VersionedTable(spark, str(tmp_path)).read(), "value"
    ) == [(1,)]


def test_concurrent_writer_is_rejected(open_table, readings):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.replace_partitions(readings((0, 1)))
    with pytest.raises(FileExistsError):
        second_writer.replace_partitions(readings((0, 2)))


def test_summary_table_refreshes_across_multiple_source_commits(open_table, readings):
    for batch in ([(0, 1), (70, 1)], [(0, 2)], [(40, 3)]):
        open_table().merge(readings(*batch), lambda rows: rows)
        if len(batch) == 2:
            open_table("summary").follow(open_table(), highest)
    open_table("summary").follow(open_table(), highest)
    assert collect_sorted_rows(open_table("summary").read()) == [
        (day(0), 2),
        (day(40), 3),
        (day(70), 1),
    ]


_EDGE_CASE_TEXT_STRATEGY = st.none() | st.text(
    st.sampled_from(list(" \t\r\n\"',\\#0NAé\x00\xa0"))
)
_FINITE_FLOAT_STRATEGY = st.floats(allow_nan=False, allow_infinity=False)


@given(
    st.lists(
        st.tuples(
            _EDGE_CASE_TEXT_STRATEGY, _FINITE_FLOAT_STRATEGY, _EDGE_CASE_TEXT_STRATEGY
        ),
        min_size=100,
    )
)
def test_csv_round_trip_is_lossless_except_for_empty_strings(spark, tmp_path, values):
    df = create_dataframe(
        spark,
        "id int, first string, figure double, last string",
        [(n, *row) for n, row in enumerate(values)],
    )
    write_csv(df, str(tmp_path / "rows.csv"))
    expected = [
        (n, first or None, number, last or None)
        for n, (first, number, last) in enumerate(values)
    ]
    assert (
        collect_sorted_rows(read_csv(spark, str(tmp_path / "rows.csv"), df.schema))
        == expected
    )


def test_read_csv_accepts_lf_and_crlf_and_validates_header(spark, tmp_path):
    (tmp_path / "unix.csv").write_bytes(b"id,name\n1,a \n")
    (tmp_path / "windows.csv").write_bytes(b'id,name\r\n2,"b,\nc"\r\n3,\r\n')
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path), "id int, name string")
    ) == [(1, "a "), (2, "b,\nc"), (3, None)]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), "id int, title string").collect()
