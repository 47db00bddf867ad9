"""Extract links from fetched listing pages and identify reports that still need to be downloaded.

Pages are parsed map-side, so only their links are shuffled. This module does not fetch anything.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.columns import ColumnOrName, evaluate_once
from gridledger.functions.dates import date_from_messy_name, date_from_name
from gridledger.functions.html import (
    extract_anchor_tags,
    extract_attribute,
    decode_entities,
)
from gridledger.functions.text import stripped
from gridledger.functions.urls import resolve_urls, url_file_name
from gridledger.operators.graphs import follow_links
from gridledger.operators.keys import first_per_key, latest_per_key
from gridledger.operators.ordering import assign_range_partitions, with_previous_value
from gridledger.sources.storage import materialize

DAILY, MONTHLY = "daily", "monthly"
# The last page of each feed that a download run visits.
LAST_DAILY_PAGE, LAST_MONTHLY_PAGE = 131, 132
# Markers that identify download links and the "next" pagination link.
DOWNLOAD_MARKER = "download"
NEXT_CLASS, NEXT_REL = "page-link", "next"

_LISTING_KEY = ["folder_id", "feed"]
_FILE_KEY = ["folder_id", "file_name"]


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Replace each page's ``html`` with its ``download_urls``, in page order, and its ``next_url``."""

    def extract_urls(tags: ColumnOrName) -> Column:
        hrefs = F.array_compact(
            F.transform(tags, lambda tag: extract_attribute(tag, "href"))
        )
        return resolve_urls(
            "url", F.transform(hrefs, lambda href: stripped(decode_entities(href)))
        )

    def is_next_link(tag: Column) -> Column:
        return (
            tag.contains(NEXT_CLASS)
            & (extract_attribute(tag, "rel") == NEXT_REL)
            & (extract_attribute(tag, "class") == NEXT_CLASS)
        )

    with_tags = pages.withColumn("tags", extract_anchor_tags("html"))
    link_cols = {
        "download_urls": F.filter(
            extract_urls("tags"), lambda url: url.contains(DOWNLOAD_MARKER)
        ),
        "next_url": F.get(extract_urls(F.filter("tags", is_next_link)), 0),
    }
    return with_tags.withColumns(link_cols).drop("html", "tags")


def current_pages(pages: DataFrame, feed: str | None = None) -> DataFrame:
    """Return the links from the latest fetch of each page, even if that fetch failed."""
    feed_pages = pages if feed is None else pages.filter(F.col("feed") == feed)
    return latest_per_key(
        extract_page_links(feed_pages),
        [*_LISTING_KEY, "page_no"],
        "fetched_at",
        "page_id",
    )


def visited_pages(pages: DataFrame, feed: str, last_page: int) -> DataFrame:
    """Return a feed's current pages from 1 to ``last_page``, stopping after the first page with no next link."""
    current = current_pages(pages.filter(F.col("page_no").between(1, last_page)), feed)
    stop_page = F.min(F.when(F.col("next_url").isNull(), F.col("page_no"))).over(
        Window.partitionBy(*_LISTING_KEY)
    )
    return (
        current.withColumn("stop", stop_page)
        .filter("stop IS NULL OR page_no <= stop")
        .drop("stop")
    )


def explode_download_links(page_links: DataFrame) -> DataFrame:
    """Return one row per download link, with its 0-based ``pos`` on the page, ``url`` and ``file_name``."""
    # An inner explode would make Spark parse each page a second time, to filter out those without links.
    links = page_links.drop("url").select(
        "*", F.posexplode_outer("download_urls").alias("pos", "url")
    )
    return (
        links.filter("pos IS NOT NULL")
        .drop("download_urls")
        .withColumn("file_name", url_file_name("url"))
    )


def find_pending_downloads(links: DataFrame, files: DataFrame) -> DataFrame:
    """Return the first link for each file name that is missing from its folder."""
    first_links = first_per_key(links, _FILE_KEY, "page_no", "pos", "page_id")
    return first_links.join(files, _FILE_KEY, "left_anti")


def daily_manifest(
    pages: DataFrame, files: DataFrame, last_page: int = LAST_DAILY_PAGE
) -> DataFrame:
    """List the daily reports linked on visited pages and not yet downloaded, deduplicated by folder and file name."""
    links = explode_download_links(visited_pages(pages, DAILY, last_page))
    return find_pending_downloads(links, files).select(
        "folder_id", "file_name", "page_no", "pos", "url"
    )


def monthly_manifest(pages: DataFrame, last_page: int = LAST_MONTHLY_PAGE) -> DataFrame:
    """List the monthly reports to fetch: every download link on a visited page, including duplicates."""
    links = explode_download_links(visited_pages(pages, MONTHLY, last_page))
    return links.select("folder_id", "page_no", "pos", "url", "file_name")


def count_link_changes(pages: DataFrame) -> DataFrame:
    """Return each fetch's links, with the number ``added`` and ``removed`` since that page's previous fetch."""
    page_key = [*_LISTING_KEY, "page_no"]
    order_cols = ["fetched_at", "page_id"]
    # Range partitioning reads its input twice, so materialize the links to parse each page only once.
    partitioned = assign_range_partitions(
        materialize(extract_page_links(pages).drop("url")), *page_key, *order_cols
    )
    return with_previous_value(
        partitioned, page_key, order_cols, "download_urls", "previous_urls"
    ).select(
        "page_id",
        "download_urls",
        "next_url",
        F.array_size(F.array_except("download_urls", "previous_urls")).alias("added"),
        F.array_size(F.array_except("previous_urls", "download_urls")).alias("removed"),
    )


def find_recovery_links(pages: DataFrame, files: DataFrame) -> DataFrame:
    """Return one link for each listed date that has no file in the folder under any file name format."""
    report_date = evaluate_once(
        F.coalesce(date_from_name("file_name"), date_from_messy_name("file_name"))
    ).alias("missing_date")
    links = explode_download_links(current_pages(pages, DAILY))
    links = links.withColumn(
        "file_name", F.replace("file_name", F.lit("%20"), F.lit(" "))
    )
    dated_links = links.select(
        "folder_id", report_date, F.struct("page_no", "pos", "url").alias("link")
    )
    # Union existing files as rows with a null link, so a single aggregation replaces an anti join.
    dates = dated_links.unionByName(
        files.select("folder_id", report_date), allowMissingColumns=True
    )
    dates = dates.groupBy("folder_id", "missing_date").agg(
        F.min("link").alias("link"),
        F.count("link").alias("links"),
        F.count("*").alias("sightings"),
    )
    missing_dates = dates.filter("missing_date IS NOT NULL AND links = sightings")
    return missing_dates.select(
        "folder_id", "missing_date", "link.url", "link.page_no", "links"
    )


def crawl_listings(folders: DataFrame, pages: DataFrame) -> DataFrame:
    """Follow each listing's next links from its first page, recording the termination reason on the last page."""
    pages_by_url = first_per_key(
        current_pages(pages).drop("download_urls"), [*_LISTING_KEY, "url"], "page_no"
    )
    start_urls = F.create_map(F.lit(DAILY), "daily_url", F.lit(MONTHLY), "monthly_url")
    start_pages = folders.select(
        "folder_id",
        F.explode(start_urls).alias("feed", "url"),
        F.lit(True).alias("is_start"),
    )
    nodes = pages_by_url.join(
        start_pages, [*_LISTING_KEY, "url"], "left"
    ).withColumnsRenamed({"url": "node", "next_url": "link"})
    paths = follow_links(nodes.drop("fetched_at"), _LISTING_KEY)
    paths = paths.replace(
        {"no_link": "last_page", "dead_link": "not_fetched"}, subset="ending"
    )
    return paths.select(*_LISTING_KEY, "step", "page_id", "page_no", "ending")
