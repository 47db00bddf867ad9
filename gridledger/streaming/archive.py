"""Jobs on streams of listed files and fetched pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.operators import coverage, listings
from gridledger.operators.runs import merge_spans
from gridledger.sources.storage import scratch_tables
from gridledger.sources.versioned import DEFAULT_BUCKETS, VersionedTable, by_bucket
from gridledger.streaming.runner import process_available_batches


def maintain_coverage(
    files: DataFrame, checkpoint: str, output: str, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Keep ``folder_coverage`` current. Its state, ``held_spans``, is one row per unbroken run of days."""
    spans = VersionedTable(
        files.sparkSession, f"{output}/held_spans", by_bucket("folder_id", buckets)
    )
    summary = VersionedTable(
        files.sparkSession, f"{output}/folder_coverage", by_bucket("folder_id", buckets)
    )

    def apply(batch: DataFrame, tag: str | None) -> None:
        spans.merge(
            coverage.held_days(batch),
            lambda rows: merge_spans(rows, ["folder_id"]),
            tag,
        )
        summary.follow(spans, coverage.coverage_summary)

    return process_available_batches(
        files.select("folder_id", "file_name"), checkpoint, apply, summary
    )


def maintain_download_queue(
    pages: DataFrame, files: DataFrame, checkpoint: str, output: str
) -> DataFrame:
    """Append each linked daily report that is neither held nor queued yet to ``download_queue``."""
    queue = VersionedTable(pages.sparkSession, f"{output}/download_queue")
    name = ["folder_id", "file_name"]

    def apply(batch: DataFrame, tag: str | None) -> None:
        settled = (
            files.select(name).union(queue.read().select(name))
            if queue.version
            else files
        )
        with scratch_tables(batch.sparkSession) as scratch:
            # Only the batch's own folders matter. Once stored, they are known to be few, and can be broadcast.
            settled = settled.join(
                scratch.store(batch.select("folder_id").distinct()),
                "folder_id",
                "left_semi",
            )
            links = listings.explode_download_links(listings.extract_page_links(batch))
            queue.append(
                listings.find_pending_downloads(links, settled).select(
                    *name, "url", "page_id"
                ),
                tag,
            )

    return process_available_batches(
        pages.filter(F.col("feed") == listings.DAILY), checkpoint, apply, queue
    )
