"""Shared storage utilities for scratch folders, intermediate tables and atomic writes."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridledger.session import configured, run_concurrently

# Without this, shuffle files stay on the executors until the JVM garbage-collects their shuffle dependency.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class SharedPath:
    """A path on any Hadoop-compatible filesystem, accessed with the Spark session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def qualified(self) -> str:
        """Return the absolute path with its scheme, so it resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._files.makeQualified(self._path).depth()

    def children(self) -> list[str]:
        """Return the names of this folder's direct children."""
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def matches(self) -> list[str]:
        """Return the fully qualified paths that match this glob pattern."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._path) or ()
        ]

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, path: str) -> None:
        """Move this file or folder to ``path``, which must not already exist."""
        target = SharedPath(self._spark, path)
        if target.exists():
            raise FileExistsError(path)
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self._text} to {path}")


class _TemporaryFolder(SharedPath):
    """A new, uniquely named folder under ``spark.checkpoint.dir``. It goes away when the application ends.

    Only a local session may leave the setting out; it then works in the machine's temporary folder.
    """

    def __init__(self, spark: SparkSession, label: str):
        root = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        if not root:
            if spark.sparkContext.master.partition("[")[0] != "local":
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            root = f"file://{tempfile.gettempdir()}"
        super().__init__(
            spark, f"{root.rstrip('/')}/gridledger-{label}-{uuid.uuid4().hex}"
        )
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


class ScratchTables:
    """Manages the intermediate tables for one unit of work; see ``scratch_tables``."""

    def __init__(self) -> None:
        self._folders: list[_TemporaryFolder] = []
        self._homes: dict[DataFrame, _TemporaryFolder] = {}

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame to shared storage, truncating its lineage and protecting it from executor loss."""
        folder = _TemporaryFolder(rows.sparkSession, "stage")
        self._folders.append(folder)
        materialized_df = write_table(rows, f"{folder.qualified()}/rows")
        self._homes[materialized_df] = folder
        return materialized_df

    def store_all(self, *dfs: DataFrame) -> list[DataFrame]:
        """Run ``store`` on several independent DataFrames concurrently."""
        return run_concurrently(
            dfs[0].sparkSession, *[partial(self.store, df) for df in dfs]
        )

    def release(self, *dfs: DataFrame) -> None:
        """Delete scratch tables early. Call this only after all reads of them have finished."""
        for df in dfs:
            folder = self._homes.pop(df)
            folder.remove()
            self._folders.remove(folder)

    def release_all(self) -> None:
        while self._folders:
            self._folders.pop().remove()


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[ScratchTables]:
    """Provide scratch tables that are deleted on exit, and clean up shuffle files after each action.

    Results needed after the block must be written out or saved with ``materialize``.
    """
    scratch = ScratchTables()
    try:
        with configured(spark, _SHUFFLE_CLEANUP_CONF):
            yield scratch
    finally:
        scratch.release_all()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder in shared storage that is deleted when the application exits."""
    return _TemporaryFolder(spark, label).qualified()


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write or overwrite a Parquet table and return a DataFrame that reads from it."""
    rows.write.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def append_new_rows(rows: DataFrame, path: str, key_cols: Sequence[str]) -> None:
    """Append the rows whose key is not already in the Parquet table, so redelivery is idempotent."""
    if SharedPath(rows.sparkSession, path).exists():
        rows = rows.join(
            rows.sparkSession.read.schema(rows.schema).parquet(path),
            list(key_cols),
            "left_anti",
        )
    rows.write.parquet(path, mode="append")


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage for the lifetime of the application."""
    return write_table(
        rows, f"{create_scratch_folder(rows.sparkSession, 'stage')}/rows"
    )


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run ``materialize`` on several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *[partial(materialize, df) for df in dfs]
    )


def publish(spark: SparkSession, path: str, write: Callable[[str], object]) -> None:
    """Call ``write`` on a hidden staging path, then rename it to ``path`` so readers never see partial output."""
    staging_path = f"{path.rpartition('/')[0]}/_staging-{uuid.uuid4().hex}"
    write(staging_path)
    SharedPath(spark, staging_path).rename(path)
