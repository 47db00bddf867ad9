"""Helpers that run streaming queries and write their output to tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from gridledger.sources.versioned import VersionedTable


def process_available_batches(
    stream_df: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, str | None], None],
    result_table: VersionedTable,
) -> DataFrame:
    """Call ``handler`` on each available micro-batch with a tag stable across replays, then read ``result_table``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint, so include the query ID to keep tags unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"{query_id}/{batch_id}")

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    if not result_table.version:
        handler(stream_df.sparkSession.createDataFrame([], stream_df.schema), None)
    return result_table.read()


def append_available_rows(
    stream_df: DataFrame, checkpoint: str, path: str
) -> DataFrame:
    """Append available rows exactly once to a Parquet table using Spark's built-in file sink, and return the table."""
    writer = stream_df.writeStream.format("parquet").option(
        "checkpointLocation", checkpoint
    )
    writer.trigger(availableNow=True).start(path).awaitTermination()
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(path)
