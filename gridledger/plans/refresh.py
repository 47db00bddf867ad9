"""Idempotent end-to-end job: normalize file names, check coverage, extract all datasets and summarize.

Each output is committed by a rename once complete, with a fingerprint of the inputs and settings that produced it.
A rerun into the same folder skips outputs whose fingerprint still matches, so an interrupted run can resume. Stale
outputs are moved to ``_superseded`` and replaced, and only new or changed workbooks are decoded.
"""

import hashlib
import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.layout import STANDARD, ReportLayout
from gridledger.operators import catalog, coverage, extraction, validation
from gridledger.operators.keys import union_by_name
from gridledger.operators.outlines import build_sheet_outlines
from gridledger.operators.registry import first_seen
from gridledger.plans import datasets
from gridledger.session import run_concurrently
from gridledger.sources.archive import (
    Archive,
    content_version,
    list_archive,
    open_archive,
    open_files,
    with_folder_paths,
)
from gridledger.sources.storage import SharedPath, materialize, publish, scratch_tables
from gridledger.sources.workbooks import (
    select_cells,
    decode_workbooks,
    select_sheet_statuses,
)

# Target rows per task when comparing published outputs, counting both runs.
ROWS_PER_TASK = 400_000

# Maps each dataset to its output table name and key columns.
_PUBLISHED_DATASETS = {
    "names": ("name_catalog", ["file_id", "file_name"]),
    "missing_days": ("missing_days", ["missing_date"]),
    "area": (datasets.AREAS.name, ["file_id", "row_idx"]),
    "generation": (datasets.GENERATION.name, ["file_id", "col_idx"]),
    "registry": (datasets.REGISTRY.name, ["file_id", "row_idx"]),
}
_CELLS_SCHEMA = "file_id bigint, version bigint, sheet string, row_idx int, col_idx int, kind string, value string"


def refresh_archive(
    spark: SparkSession,
    archive: Archive,
    output: str,
    start_date: date = validation.DEFAULT_START_DATE,
    overrides: DataFrame | None = None,
    files: DataFrame | None = None,
    folders: DataFrame | None = None,
    area_from_below: bool = False,
    layout: ReportLayout = STANDARD,
) -> DataFrame:
    """Catalog, validate and extract an archive, and return summary counts per folder.

    ``files`` is the full listing if ``archive`` contains only a subset of the workbooks.
    ``folders`` lists the folders to summarize, including empty ones.
    """
    specs = validation.all_input_specs(start_date, layout)
    sheets = sorted({spec.sheet for spec in specs})
    workbooks = list_archive(spark, archive)
    listing = (workbooks if files is None else files).drop(
        "content", "size_bytes", "modified_at"
    )
    workbooks = workbooks.withColumn(
        "version", F.xxhash64(content_version(workbooks), F.lit(sheets))
    )

    with scratch_tables(spark) as scratch:

        def prepare_run() -> tuple[_RefreshRun, DataFrame, DataFrame]:
            versions = scratch.store(workbooks.select("file_id", "version"))
            inputs = (
                [listing, versions]
                if overrides is None
                else [listing, versions, overrides]
            )
            run = _RefreshRun(
                spark,
                output,
                _fingerprint(inputs, (start_date, area_from_below, layout)),
            )
            names = run.table("name_catalog", catalog.name_catalog(listing, overrides))
            return run, versions, catalog.apply_name_catalog(names)

        decode = partial(_decode_new_versions, sheets, output)
        if "content" in workbooks.columns:
            # Filtering a workbook table by canonical name would shuffle the file contents, so decode every file.
            (run, versions, retained_files), decoded = run_concurrently(
                spark, prepare_run, partial(decode, workbooks)
            )
        else:
            run, versions, retained_files = prepare_run()
            candidate_files = retained_files.filter(
                reduce(or_, [spec.considers() for spec in specs])
            )
            decoded = decode(workbooks.join(candidate_files, "file_id", "left_semi"))
        # Key cells by version, since a changed file has several versions. File names are joined after extraction.
        decoded = decoded.withColumn("file_id", F.col("version")).drop("version")
        file_metadata = versions.join(
            retained_files.select("file_id", "folder_id", "grid_id", "file_name"),
            "file_id",
        )

        def with_metadata(
            df: DataFrame, spec: validation.InputSpec | None = None
        ) -> DataFrame:
            selected_files = (
                file_metadata if spec is None else file_metadata.filter(spec.opens())
            )
            return selected_files.join(
                df.withColumnRenamed("file_id", "version"), "version"
            ).drop("version")

        def extract_areas() -> DataFrame:
            rows = with_metadata(
                extraction.area_rows(select_cells(decoded), layout.areas), specs[0]
            )
            return run.table(datasets.AREAS.name, rows, datasets.AREAS)

        def extract_plants() -> DataFrame:
            records = with_metadata(
                extraction.plant_records(select_cells(decoded), layout.plants), specs[1]
            )
            return run.table(datasets.GENERATION.name, records, datasets.GENERATION)

        def extract_stations() -> DataFrame:
            rows = with_metadata(
                extraction.station_rows(select_cells(decoded), layout.stations),
                specs[2],
            )
            rows = run.table("station_rows", rows)
            registry = first_seen(rows, area_from_below)
            run.table(
                datasets.REGISTRY.name,
                registry,
                datasets.REGISTRY,
                datasets.NEW_STATIONS,
            )
            return rows.select("folder_id", "power_station").distinct()

        def log_skips() -> DataFrame:
            return run.table(
                "skipped_files",
                validation.build_skip_log(
                    with_metadata(build_sheet_outlines(decoded, layout)), specs
                ),
            )

        def find_gaps() -> DataFrame:
            return run.table("missing_days", coverage.missing_days(retained_files))

        *results, _ = run_concurrently(
            spark, find_gaps, extract_areas, extract_plants, extract_stations, log_skips
        )
    tables = dict(
        zip(
            ["kept_files", "missing_days", "area_rows", "plant_records", "stations"],
            [retained_files, *results],
        )
    )
    return with_folder_paths(
        _count_per_folder(listing if folders is None else folders, tables), listing
    )


def catch_up_archive(
    spark: SparkSession, archive: Archive, output: str, **options
) -> DataFrame:
    """Run ``refresh_archive`` and return ``kept``, ``added`` and ``removed`` row counts per folder and dataset."""
    with scratch_tables(spark) as scratch:
        before = {
            dataset: scratch.store(df)
            for dataset, df in _read_published_keys(spark, output).items()
        }
        refresh_archive(spark, archive, output, **options)
        changes = [
            _count_changes(dataset, before.get(dataset, after.limit(0)), after)
            for dataset, after in _read_published_keys(spark, output).items()
        ]
        return materialize(union_by_name(*changes))


class _RefreshRun:
    """Publishes the outputs for one input fingerprint, writing each at most once."""

    def __init__(self, spark: SparkSession, folder: str, fingerprint: str):
        self._spark = spark
        self._folder = folder
        self._fingerprint = fingerprint

    def table(self, name: str, df: DataFrame, *csvs: datasets.CsvDataset) -> DataFrame:
        """Publish a table and any CSV datasets derived from it, and return the stored table."""
        stored = self._spark.read.schema(df.schema).parquet(
            self._once(name, df.write.parquet)
        )
        for csv in csvs:
            self._once(f"{csv.name}.csv", partial(csv.write, stored))
        return stored

    def _once(self, name: str, write: Callable[[str], object]) -> str:
        path = f"{self._folder}/{name}"
        target = SharedPath(self._spark, path)
        fingerprint_file = SharedPath(self._spark, f"{path}/_fingerprint")

        def stage_replacement(staging_path: str) -> None:
            write(staging_path)
            SharedPath(self._spark, f"{staging_path}/_fingerprint").create_text(
                self._fingerprint
            )
            if target.exists():
                target.rename(f"{self._folder}/_superseded/{name}-{uuid.uuid4().hex}")

        if (
            not fingerprint_file.exists()
            or fingerprint_file.read_text() != self._fingerprint
        ):
            publish(self._spark, path, stage_replacement)
        return path


def _fingerprint(tables: Sequence[DataFrame], settings: tuple) -> str:
    """Return a hash of the settings and table contents that is independent of row order."""
    hashes = [
        df.select(F.xxhash64(F.lit(index), "*").alias("hash"))
        for index, df in enumerate(tables)
    ]
    (hash_sum,) = (
        union_by_name(*hashes).agg(F.sum(F.col("hash").cast("decimal(38, 0)"))).first()
    )
    return hashlib.sha256(f"{hash_sum} {settings}".encode()).hexdigest()


def _decode_new_versions(
    sheets: Sequence[str], output: str, workbooks: DataFrame
) -> DataFrame:
    """Decode workbook versions missing from ``cells`` into a new batch, and return the cells of all batches."""
    spark = workbooks.sparkSession
    path = f"{output}/cells"
    if num_batches := len(SharedPath(spark, f"{path}/batch=*").matches()):
        existing = select_sheet_statuses(spark.read.schema(_CELLS_SCHEMA).parquet(path))
        new_versions = materialize(
            workbooks.select("file_id", "version").join(
                existing, "version", "left_anti"
            )
        )
        to_decode = (
            None if new_versions.isEmpty() else open_files(workbooks, new_versions)
        )
    else:
        to_decode = open_archive(spark, workbooks)
    if to_decode is not None:
        decoded = decode_workbooks(
            to_decode.select("file_id", "version", "content"), sheets
        )
        publish(spark, f"{path}/batch={num_batches}", decoded.write.parquet)
    return spark.read.schema(_CELLS_SCHEMA).parquet(path).drop("batch")


def _read_published_keys(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """Read ``folder_id`` and the key columns of each dataset published in the output folder."""
    published = {}
    for dataset, (table_name, key_cols) in _PUBLISHED_DATASETS.items():
        if SharedPath(spark, f"{output}/{table_name}").exists():
            df = spark.read.parquet(f"{output}/{table_name}")
            df = catalog.apply_name_catalog(df) if dataset == "names" else df
            published[dataset] = df.select("folder_id", *key_cols)
    return published


def _count_changes(dataset: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Count a dataset's distinct ``kept``, ``added`` and ``removed`` rows per folder."""
    tagged = before.withColumn("run", F.lit(1)).union(after.withColumn("run", F.lit(2)))
    # Matching rows are in different runs' files, so map-side aggregation would buffer a whole input split without
    # reducing it. Size partitions by row count, as these keys compress too well for byte size to be a good estimate.
    num_partitions = max(math.ceil(tagged.count() / ROWS_PER_TASK), 1)
    rows = (
        tagged.repartition(num_partitions, *after.columns)
        .groupBy(*after.columns)
        .agg(F.bit_or("run").alias("runs"))
    )
    change_masks = {"kept": 1 | 2, "added": 2, "removed": 1}
    counts = [
        F.count_if(F.col("runs") == mask).alias(name)
        for name, mask in change_masks.items()
    ]
    return (
        rows.groupBy("folder_id")
        .agg(*counts)
        .select("folder_id", F.lit(dataset).alias("dataset"), *change_masks)
    )


def _count_per_folder(folders: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's rows per folder, using a single aggregation instead of one join per table."""
    sources = {"folder": folders, **tables}
    tagged = union_by_name(
        *[
            df.select("folder_id", F.lit(name).alias("source"))
            for name, df in sources.items()
        ]
    )
    counts = tagged.groupBy("folder_id").agg(
        *[F.count_if(F.col("source") == name).alias(name) for name in sources]
    )
    return counts.filter("folder > 0").drop("folder")
