"""Archive listing jobs: cataloguing, naming, coverage and downloads. Report files are never modified."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.operators import catalog, coverage, downloads, listings
from gridledger.operators.validation import (
    DEFAULT_START_DATE,
    all_input_specs,
    build_job_flags,
)
from gridledger.session import run_concurrently
from gridledger.sources.archive import (
    Archive,
    list_archive,
    open_archive,
    scan_folders,
    with_folder_paths,
)
from gridledger.sources.storage import write_table


def catalog_files(
    spark: SparkSession,
    path: str,
    output: str,
    folders: DataFrame | None = None,
    start_date: date = DEFAULT_START_DATE,
) -> DataFrame:
    """List non-empty files in ``file_catalog``, flagging which extraction jobs would read each one."""
    files = scan_folders(spark, path, folders).filter("size_bytes > 0")
    return write_table(
        files.withColumns(build_job_flags(all_input_specs(start_date))),
        f"{output}/file_catalog",
    )


def audit_downloads(
    spark: SparkSession,
    path: str,
    pages: DataFrame,
    output: str,
    folders: DataFrame | None = None,
) -> DataFrame:
    """Audit every file, writing all results to ``download_audit`` and downloads to retry to ``failed_downloads``.

    ``folders`` maps each ``folder_path`` to the ``folder_id`` of its listing pages.
    """
    files = open_archive(spark, scan_folders(spark, path, folders, hidden=True))
    audit = write_table(downloads.audit_files(files, pages), f"{output}/download_audit")
    write_table(
        audit.filter(F.col("status").isin(*downloads.FAILED_STATUSES)),
        f"{output}/failed_downloads",
    )
    return audit


def catalog_names(
    spark: SparkSession,
    archive: Archive,
    output: str,
    overrides: DataFrame | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write each file's canonical date-based name, or the reason it has none, to ``name_catalog``."""
    files = list_archive(spark, archive).drop(
        "grid_id", "content", "size_bytes", "modified_at"
    )
    names = catalog.name_catalog(files, overrides, strict).select(
        *files.columns, "target", "status"
    )
    return write_table(names, f"{output}/name_catalog")


def report_coverage(spark: SparkSession, archive: Archive, output: str) -> DataFrame:
    """Write each folder's date range and missing days to ``coverage``, and invalid dates to ``impossible_names``."""
    files = list_archive(spark, archive).drop("content")
    coverage_df = with_folder_paths(coverage.coverage(files), files)
    sort_cols = ["folder_id", "missing_date"]
    report, _ = run_concurrently(
        spark,
        lambda: write_table(coverage_df.orderBy(sort_cols), f"{output}/coverage"),
        lambda: write_table(
            coverage.impossible_names(files), f"{output}/impossible_names"
        ),
    )
    return report.orderBy(sort_cols)


def sort_archive(spark: SparkSession, archive: Archive, output: str) -> DataFrame:
    """Write the dated files to ``sorted_reports``, globally sorted by date across part files."""
    ranked = coverage.rank_by_date(list_archive(spark, archive))
    return write_table(ranked.orderBy("position"), f"{output}/sorted_reports")


def plan_daily_downloads(
    spark: SparkSession,
    pages: DataFrame,
    archive: Archive,
    output: str,
    last_page: int = listings.LAST_DAILY_PAGE,
) -> DataFrame:
    """Write the linked daily reports that are missing from the archive to ``daily_manifest``."""
    manifest = listings.daily_manifest(pages, list_archive(spark, archive), last_page)
    return write_table(manifest, f"{output}/daily_manifest")


def plan_monthly_downloads(
    pages: DataFrame, output: str, last_page: int = listings.LAST_MONTHLY_PAGE
) -> DataFrame:
    """Write every linked monthly report to ``monthly_manifest``."""
    return write_table(
        listings.monthly_manifest(pages, last_page), f"{output}/monthly_manifest"
    )
