"""A versioned Parquet table with atomic commits, so readers always see a consistent snapshot.

Each commit writes new folders for the affected partitions and then publishes a small manifest,
``versions/<n>.json``, listing the active folders. A failure before that leaves the table unchanged.
Files are never overwritten or deleted. Concurrent writers are not supported.
"""

import json
import uuid
from bisect import bisect
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridledger.functions.columns import ColumnOrName
from gridledger.functions.dates import truncate_to_month
from gridledger.sources.storage import SharedPath, publish

DEFAULT_BUCKETS = 1024
# Compact into one folder after this many appends; compacted folders are in turn compacted the same way.
APPENDS_PER_MERGE = 8

_PARTITION = "partition"
_OUT_OF = "-of-"


def by_month(day: ColumnOrName) -> Column:
    """Partition by calendar month, so a daily load rewrites only one month. ``day`` must not be null."""
    return truncate_to_month(day).cast("string")


def by_bucket(key: str, buckets: int) -> Column:
    """Partition by a hash of the key. A table's bucket count is fixed; writes with a different count are rejected."""
    return F.concat_ws(_OUT_OF, F.pmod(F.xxhash64(key), F.lit(buckets)), F.lit(buckets))


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    tag: str | None = None
    schema: dict | None = None
    folders: dict[str, str] = field(default_factory=dict)
    changed_in: dict[str, int] = field(default_factory=dict)


class VersionedTable:
    """A versioned table at ``path``, partitioned by the ``partition`` expression.

    A commit may have a ``tag``, such as a streaming batch id. A commit with the same tag as the latest one
    is a no-op, which makes replaying a batch after a restart idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, partition: Column | None = None):
        self._spark = spark
        self._path = path
        self._partition = partition
        self._manifest = self._latest_manifest()

    @property
    def version(self) -> int:
        """The number of commits so far; 0 for a table that has never been written."""
        return self._manifest.version

    @property
    def tag(self) -> str | None:
        """The tag of the latest commit."""
        return self._manifest.tag

    def partitions(self, changed_after: int = 0) -> list[str]:
        """List the partitions that contain data, optionally only those written after a given version."""
        return [
            name
            for name, version in self._manifest.changed_in.items()
            if version > changed_after
        ]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        if not self.version:
            raise FileNotFoundError(f"no table has been written at {self._path}")
        active = self._manifest.folders
        folders = (
            active.values()
            if partitions is None
            else [active[name] for name in partitions if name in active]
        )
        reader = self._spark.read.schema(StructType.fromJson(self._manifest.schema))
        return reader.parquet(*[f"{self._path}/{folder}" for folder in folders])

    def superseded_folders(self) -> list[str]:
        """List folders from earlier writes that no longer contain an active partition, for a retention job to delete."""
        active = {folder.split("/")[1] for folder in self._manifest.folders.values()}
        data_folders = (
            SharedPath(self._spark, f"{self._path}/data").children()
            if self.version
            else []
        )
        candidates = [
            name for name in data_folders if int(name.partition("-")[0]) <= self.version
        ]
        return sorted(
            f"{self._path}/data/{name}" for name in candidates if name not in active
        )

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Append to an unpartitioned table. Compaction keeps the active folder count logarithmic in the append count."""
        if self._partition is not None:
            raise ValueError("a partitioned table takes new rows through merge")
        version, compaction_span = self.version + 1, 1
        while version % (compaction_span * APPENDS_PER_MERGE) == 0:
            compaction_span *= APPENDS_PER_MERGE
        to_compact = self.partitions(changed_after=version - compaction_span)
        self._commit(
            df.unionByName(self.read(to_compact)) if to_compact else df,
            tag,
            f"append-{version}",
            to_compact,
        )

    def replace_partitions(self, df: DataFrame, tag: str | None = None) -> None:
        """Overwrite the partitions present in ``df``, leaving all others unchanged."""
        self._commit(df, tag, "all")

    def merge(
        self,
        incoming_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        tag: str | None = None,
    ) -> None:
        """Rewrite the affected partitions by applying ``merge_fn`` to the union of their existing and incoming rows.

        ``incoming_df`` is scanned twice; the first scan reads only the columns used for partitioning.
        """
        if self.partitions():
            # Collects only one value per month or bucket, regardless of the input size.
            affected_partitions = [
                name
                for (name,) in incoming_df.select(self._partition).distinct().collect()
            ]
            incoming_df = self.read(affected_partitions).unionByName(incoming_df)
        self.replace_partitions(merge_fn(incoming_df), tag)

    def follow(
        self, source: "VersionedTable", transform_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Refresh this table by applying ``transform_fn`` to the source partitions changed since the last call.

        Both tables must use the same partitioning.
        """
        changes_df = transform_fn(
            source.read(source.partitions(changed_after=int(self.tag or 0)))
        )
        self.replace_partitions(changes_df, str(source.version))

    def _manifest_path(self, version: int) -> str:
        return f"{self._path}/versions/{version:012d}.json"

    def _latest_manifest(self) -> _Manifest:
        """Load the latest manifest. Versions are contiguous, so an exponential search avoids listing them all."""

        def is_missing(version: int) -> bool:
            return not SharedPath(self._spark, self._manifest_path(version)).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if not (
            version := bisect(
                range(1, upper_bound), False, lo=upper_bound // 2, key=is_missing
            )
        ):
            return _Manifest()
        return _Manifest(
            **json.loads(
                SharedPath(self._spark, self._manifest_path(version)).read_text()
            )
        )

    def _commit(
        self,
        df: DataFrame,
        tag: str | None,
        default_partition: str,
        compacted: Collection[str] = (),
    ) -> None:
        if tag is not None and tag == self.tag:
            return
        version = self.version + 1
        new_folders = self._write(
            df, f"data/{version}-{uuid.uuid4().hex}", default_partition
        )
        if (
            len(
                {
                    name.partition(_OUT_OF)[2]
                    for name in [*self.partitions(), *new_folders]
                }
            )
            > 1
        ):
            raise ValueError(f"{self._path} was created with another number of buckets")
        folders = self._manifest.folders | new_folders
        changed_in = self._manifest.changed_in | dict.fromkeys(new_folders, version)
        for name in compacted:
            del folders[name], changed_in[name]
        manifest = _Manifest(version, tag, df.schema.jsonValue(), folders, changed_in)
        manifest_json = json.dumps(asdict(manifest))
        publish(
            self._spark,
            self._manifest_path(version),
            lambda path: SharedPath(self._spark, path).create_text(manifest_json),
        )
        self._manifest = manifest

    def _write(
        self, df: DataFrame, folder: str, default_partition: str
    ) -> dict[str, str]:
        """Write ``df`` to a new folder and return a mapping of partition names to relative paths."""
        path = f"{self._path}/{folder}"
        if self._partition is None:
            df.write.parquet(path)
            return {default_partition: folder}
        # Rebalance so that small partitions are written as one file and large ones are split across tasks.
        partitioned_df = df.withColumn(_PARTITION, self._partition).hint(
            "rebalance", _PARTITION
        )
        partitioned_df.write.partitionBy(_PARTITION).parquet(path)
        prefix = f"{_PARTITION}="
        children = SharedPath(self._spark, path).children()
        return {
            name.removeprefix(prefix): f"{folder}/{name}"
            for name in children
            if name.startswith(prefix)
        }
