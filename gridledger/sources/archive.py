"""Read folders of report files as the ``report_files`` and ``workbooks`` tables.

File content is never shuffled. Files are filtered on listing metadata before they are opened.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridledger.session import register_pickle_by_value
from gridledger.sources.storage import SharedPath, materialize
from gridledger.sources.tables import SCHEMAS, file_stream
from gridledger.sources.task_files import resolve_filesystem

register_pickle_by_value(__name__)

# A DataFrame, or a path to a Parquet table, a folder, a folder glob or a single file.
Archive = DataFrame | str

IDS_PER_BROADCAST = 4_000_000
BYTES_PER_TASK = 32 << 20

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILE_LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)


def list_archive(spark: SparkSession, archive: Archive) -> DataFrame:
    """Return one row per report file in the archive. Paths ending in ``.parquet`` are read as tables.

    Tables keep their ``content`` column, while folder listings have ``path`` instead. Both are valid ``Archive`` inputs.
    """
    if isinstance(archive, DataFrame):
        return archive
    return (
        spark.read.parquet(archive)
        if _is_table(archive)
        else scan_folders(spark, archive)
    )


def open_archive(spark: SparkSession, archive: Archive) -> DataFrame:
    """Return every file with its ``content``. Filters on other columns prune files before they are opened."""
    files_df = list_archive(spark, archive)
    if "content" in files_df.columns:
        return files_df
    file_count, total_bytes = files_df.agg(
        F.count("*"), F.zeroifnull(F.sum("size_bytes"))
    ).first()
    num_partitions = max(
        math.ceil(total_bytes / BYTES_PER_TASK),
        min(file_count, spark.sparkContext.defaultParallelism),
        1,
    )
    return files_df.repartition(num_partitions, "file_id").withColumn(
        "content", F.arrow_udf(_read_files, "binary")("path")
    )


def open_files(files_df: DataFrame, requested_df: DataFrame) -> DataFrame:
    """Return the listed files whose ``file_id`` is in ``requested_df``, with their ``content``.

    Tables are scanned once per ``IDS_PER_BROADCAST`` ids to limit the broadcast size.
    """
    ids_df = materialize(requested_df.select("file_id"))
    if "content" not in files_df.columns:
        return open_archive(
            files_df.sparkSession, files_df.join(ids_df, "file_id", "left_semi")
        )
    num_buckets = math.ceil(ids_df.count() / IDS_PER_BROADCAST)
    matched_df = files_df.limit(0)
    for bucket in range(num_buckets):
        bucket_ids_df = ids_df.where(
            F.pmod(F.xxhash64("file_id"), F.lit(num_buckets)) == bucket
        )
        matched_df = matched_df.unionByName(
            files_df.join(F.broadcast(bucket_ids_df), "file_id", "left_semi")
        )
    return matched_df


def content_version(files_df: DataFrame) -> Column:
    """Return a per-file change detection hash, based on ``content`` if present, otherwise on size and modification time."""
    return F.xxhash64(
        "file_id",
        *(
            ["content"]
            if "content" in files_df.columns
            else ["size_bytes", "modified_at"]
        ),
    )


def stream_archive(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream workbooks from a report folder, a folder glob or a Parquet table folder.

    Spark's file source skips empty files in a folder.
    """
    if _is_table(path):
        return file_stream(spark, SCHEMAS["workbooks"], files_per_batch).parquet(path)
    # recursiveFileLookup is only set to disable partition discovery; the depth filter excludes nested files.
    reader = file_stream(spark, _BINARY_FILE_SCHEMA, files_per_batch).format(
        "binaryFile"
    )
    stream_df = reader.option("recursiveFileLookup", True).load(path)
    is_direct_child = (
        F.regexp_count(_strip_scheme("path"), F.lit("/"))
        <= SharedPath(spark, path).depth() + 1
    )
    files_df = stream_df.where(is_direct_child).withColumnsRenamed(
        {"length": "size_bytes", "modificationTime": "modified_at"}
    )
    return _with_path_based_ids(_select_file_metadata(files_df).where(~_is_hidden()))


def scan_folders(
    spark: SparkSession,
    path: str,
    folders_df: DataFrame | None = None,
    hidden: bool = False,
) -> DataFrame:
    """List the files at ``path``, which may be a folder, a glob such as ``/archive/*/*``, or a single file.

    Executors list the folders non-recursively, and the result is materialized so a job sees a stable snapshot.
    Empty files are included. Names starting with ``.`` or ``_`` are excluded unless ``hidden`` is set.

    ``file_id`` is a hash of the path. ``folders_df`` maps each ``folder_path`` to its ``folder_id`` and
    ``grid_id``; if omitted, each folder is treated as its own grid, with its path hash as both ids.
    """
    if not (matches := SharedPath(spark, path).matches()):
        raise FileNotFoundError(path)
    num_partitions = min(len(matches), 4 * spark.sparkContext.defaultParallelism)
    paths_df = spark.createDataFrame(pa.table({"path": matches})).repartition(
        num_partitions, "path"
    )
    files_df = materialize(
        _select_file_metadata(
            paths_df.mapInArrow(_list_files, from_arrow_schema(_FILE_LISTING_SCHEMA))
        )
    )
    files_df = files_df if hidden else files_df.where(~_is_hidden())
    if folders_df is None:
        return _with_path_based_ids(files_df)
    folder_path = F.rtrim(_strip_scheme("folder_path"), F.lit("/")).alias("folder_path")
    return files_df.join(
        folders_df.select(folder_path, "folder_id", "grid_id"), "folder_path"
    )


def with_folder_paths(df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Add ``folder_path`` from the file listing, if available, since hashed folder ids are not human-readable."""
    if "folder_path" not in files_df.columns:
        return df
    return df.join(
        files_df.select("folder_id", "folder_path").distinct(), "folder_id", "left"
    )


def _is_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            fs, fs_path = resolve_filesystem(path)
            if (path_info := fs.get_file_info(fs_path)).is_file:
                entries = {path: path_info}
            else:
                entries = {
                    f"{path}/{entry.base_name}": entry
                    for entry in fs.get_file_info(FileSelector(fs_path))
                }
            rows = [
                (entry_path, entry.size, entry.mtime)
                for entry_path, entry in entries.items()
                if entry.is_file
            ]
            yield from pa.Table.from_pylist(
                [dict(zip(_FILE_LISTING_SCHEMA.names, row)) for row in rows],
                _FILE_LISTING_SCHEMA,
            ).to_batches(10_000)


def _read_files(paths: pa.Array) -> pa.Array:
    contents, fs_cache = [], {}
    for path in paths.to_pylist():
        folder, _, name = path.rpartition("/")
        if folder not in fs_cache:
            fs_cache[folder] = resolve_filesystem(folder)
        fs, fs_path = fs_cache[folder]
        with fs.open_input_stream(f"{fs_path}/{name}", compression=None) as stream:
            contents.append(stream.read())
    return pa.array(contents, pa.binary())


def _select_file_metadata(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        F.xxhash64("path").alias("file_id"),
        F.regexp_replace(_strip_scheme("path"), r"/[^/]*\z", "").alias("folder_path"),
        F.substring_index("path", "/", -1).alias("file_name"),
        "*",
    ).withColumn("modified_at", F.col("modified_at").cast("timestamp_ntz"))


def _is_hidden() -> Column:
    return F.col("file_name").rlike("^[._]")


def _with_path_based_ids(files_df: DataFrame) -> DataFrame:
    return files_df.withColumns(
        dict.fromkeys(["folder_id", "grid_id"], F.xxhash64("folder_path"))
    )


def _strip_scheme(uri_col: str) -> Column:
    return F.regexp_replace(uri_col, r"^[\w+.-]+:(//[^/]*)?", "")
