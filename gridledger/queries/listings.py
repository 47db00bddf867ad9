"""Queries on the fetched web listings."""

from pyspark.sql import DataFrame, SparkSession

from gridledger.operators import listings
from gridledger.plans import archive
from gridledger.sources.storage import create_scratch_folder
from gridledger.sources.tables import read_table, read_tables


def daily_download_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the linked daily reports that have not been downloaded yet."""
    pages, files = read_tables(spark, data_dir, "listing_pages", "report_files")
    return archive.plan_daily_downloads(
        spark, pages, files, create_scratch_folder(spark, "daily")
    )


def monthly_download_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all linked monthly reports."""
    pages = read_table(spark, data_dir, "listing_pages")
    return archive.plan_monthly_downloads(
        pages, create_scratch_folder(spark, "monthly")
    )


def listing_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each fetched page's links and count those added or removed since its previous fetch."""
    return listings.count_link_changes(read_table(spark, data_dir, "listing_pages"))


def gap_recovery_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a download link for each date missing from a folder."""
    return listings.find_recovery_links(
        *read_tables(spark, data_dir, "listing_pages", "report_files")
    )


def listing_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each listing's pagination links and return the pages visited and the reason the crawl stopped."""
    return listings.crawl_listings(
        *read_tables(spark, data_dir, "report_folders", "listing_pages")
    )
