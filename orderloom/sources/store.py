"""A Parquet table store with atomic multi-table commits."""

import json
import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.concurrency import run_concurrently
from orderloom.sources.files import HadoopDirectory
from orderloom.sources.scratch import new_scratch_path

Tables = Mapping[str, DataFrame]

MAX_FOLDERS_PER_TABLE = 64
# A table of n * n times this many bytes gets n buckets, so bucket size and count grow equally.
BUCKET_UNIT_BYTES = 64 << 10
MAX_BUCKETS = 4096
# Raw JSON bodies are retained indefinitely, and compress far better than with Spark's default.
COMPRESSION = "zstd"

_BUCKET_COLUMN = "bucket"


@dataclass(frozen=True)
class BucketedTable:
    """A full table to write in hash buckets, so later changes rewrite only affected buckets.

    Attributes:
        rows: The table data.
        key: The SQL expression hashed to assign a row's bucket.
        expected_bytes: The estimated table size, which determines the bucket count.
        ids: Columns whose high-water marks the commit records, so later runs avoid a scan.
        source: Identifies the data the rows were derived from; see ``TableStore.source``.
    """

    rows: DataFrame
    key: str
    expected_bytes: int = 0
    ids: Sequence[str] = ()
    source: str | None = None


@dataclass(frozen=True)
class BucketPatch:
    """An update to a table at commit ``base`` that drops ``replaced`` buckets and adds ``rows``.

    ``copied`` holds additional rows read directly from those buckets, so they need no shuffle.
    """

    rows: DataFrame
    base: str
    replaced: Collection[int] = ()
    source: str | None = None
    copied: DataFrame | None = None


class TableStore:
    """Parquet tables under one root folder, published in named commits.

    Every write goes to a new folder, ``<root>/<table>/<id>``, so data being read is never
    overwritten. A commit ends by creating a manifest, ``<root>/commits/<number>-<name>.json``,
    which lists each table's schema and folders and, for bucketed tables, each folder's active
    ``bucket=<n>`` partitions. Readers rely only on the manifest and never see uncommitted data
    from an interrupted writer. A store supports one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            HadoopDirectory(spark, root).uri
            if root
            else new_scratch_path(spark, "output")
        )
        self._commits = HadoopDirectory(spark, f"{self.root}/commits")
        self._files = {
            file.removesuffix(".json").split("-", 1)[1]: file
            for file in self._commits.names()
        }
        self._last_manifest: tuple[str | None, dict] = None, {}
        self._committing = Lock()

    @property
    def commits(self) -> list[str]:
        """The names of the commits, oldest first."""
        return list(self._files)

    @property
    def last_commit(self) -> str | None:
        """The name of the latest commit, if there is one."""
        return next(reversed(self._files), None)

    def folders(self, table: str, commit: str | None = None) -> list[str]:
        """List a table's folders at a commit (default: latest). Empty if the table is absent."""
        return [
            f"{self.root}/{folder}" for folder in self._entry(table, commit)["folders"]
        ]

    def read(
        self,
        table: str,
        commit: str | None = None,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        """Read a table, or selected buckets, as of a commit, using the committed schema."""
        entry = self._entry(table, commit)
        return self._scan(entry, entry["folders"], buckets)

    def read_appended(self, table: str, *commits: str) -> DataFrame:
        """Read only the rows that the given commits appended to a table."""
        entries = [self._entry(table, commit) for commit in commits]
        return self._scan(entries[-1], [entry["folders"][-1] for entry in entries])

    def get(self, table: str, default: DataFrame | None = None) -> DataFrame | None:
        """Return a table's latest version, or ``default`` if it was never committed."""
        return self.read(table) if self.folders(table) else default

    def bucket_count(self, table: str, commit: str | None = None) -> int:
        """Return a table's bucket count, or 0 if it is absent or not bucketed."""
        return self._entry(table, commit).get("bucket_count", 0)

    def buckets_of(
        self, table: str, keys: DataFrame, commit: str | None = None
    ) -> set[int]:
        """Collect the bucket ids for a single-column DataFrame of keys; at most ``MAX_BUCKETS``."""
        bucket_id = _compute_bucket_id(
            F.col(keys.columns[0]), self.bucket_count(table, commit)
        )
        return set(keys.agg(F.collect_set(bucket_id)).first()[0])

    def around(
        self, table: str, keys: DataFrame, commit: str | None = None
    ) -> DataFrame:
        """Read the buckets that ``keys`` hash to, or the full table if it has at most one."""
        can_prune = self.bucket_count(table, commit) > 1
        return self.read(
            table, commit, self.buckets_of(table, keys, commit) if can_prune else None
        )

    def highest_ids(self, table: str, commit: str | None = None) -> dict[str, int]:
        """Return the high-water mark of each of a bucketed table's ``ids``, or 0 if it has none."""
        return self._entry(table, commit)["highest"]

    def source(self, table: str) -> str | None:
        """Return the most recently committed ``source`` for a table."""
        return self._entry(table).get("source")

    def size(self, table: str, commit: str | None = None) -> int:
        """Estimate a table's size in bytes."""
        return sum(self._sizes(self._entry(table, commit)))

    def unused_folders(self, keep_commits: int = 2) -> list[str]:
        """List table folders and journals that recent commits do not need, for a retention job.

        Call only when no writer is active: folders still being written are not yet in a manifest.
        """
        retained_commits = self.commits[-max(1, keep_commits) :]
        unused = []
        for table in self._manifest():
            used = {
                folder
                for commit in retained_commits
                for folder in self.folders(table, commit)
            }
            names = HadoopDirectory(self.spark, f"{self.root}/{table}").names()
            unused += sorted({f"{self.root}/{table}/{name}" for name in names} - used)
        expired_commits = set(self.commits) - set(retained_commits)
        journals = HadoopDirectory(self.spark, f"{self.root}/runs").names()
        expired_journals = (
            name
            for name in journals
            if f"{name.rpartition('-')[0]}.done" in expired_commits
        )
        return unused + [f"{self.root}/runs/{name}" for name in expired_journals]

    def stage(self, table: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` to a new folder that is invisible to readers until it is committed."""
        folder = f"{table}/{uuid4().hex}"
        writer = df.write.partitionBy(*partition_by)
        # Bucket counts are based on table size under the default codec.
        codec = None if _BUCKET_COLUMN in partition_by else COMPRESSION
        writer.parquet(f"{self.root}/{folder}", compression=codec)
        return folder

    def commit(
        self,
        name: str,
        replace: Mapping[str, DataFrame | BucketedTable | BucketPatch] | None = None,
        append: Tables | None = None,
        partition_by: Mapping[str, Sequence[str]] | None = None,
    ) -> None:
        """Atomically replace some tables and append to others. Reusing a commit name is a no-op.

        Appends preserve schema and bucketing. ``partition_by`` applies to DataFrame replacements.
        """
        if name in self._files:
            return
        writes = {
            table: partial(
                self._replaced, table, version, (partition_by or {}).get(table, ())
            )
            for table, version in (replace or {}).items()
        }
        for table, df in (append or {}).items():
            writes[table] = partial(self._extended, table, self._entry(table), df)
        entries = run_concurrently(self.spark, *writes.values())
        with self._committing:
            self._record(name, self._manifest() | dict(zip(writes, entries)))

    def _replaced(
        self,
        table: str,
        version: DataFrame | BucketedTable | BucketPatch,
        partition_by: Sequence[str],
    ) -> dict:
        """Write a table's next version and return its manifest entry."""
        if isinstance(version, DataFrame):
            folder = self.stage(table, version, partition_by)
            return {"schema": version.schema.jsonValue(), "folders": [folder]}
        if isinstance(version, BucketPatch):
            entry, replaced_buckets = self._entry(table, version.base), set(
                version.replaced
            )
            remaining = {
                folder: set(buckets) - replaced_buckets
                for folder, buckets in entry["buckets"].items()
            }
            active_buckets = {
                folder: sorted(buckets)
                for folder, buckets in remaining.items()
                if buckets
            }
            entry = entry | {"folders": list(active_buckets), "buckets": active_buckets}
        else:
            layout = {"key": version.key, "highest": dict.fromkeys(version.ids, 0)}
            entry = layout | _create_empty_bucket_layout(version.expected_bytes)
        source = version.source or self.source(table)
        copied_df = version.copied if isinstance(version, BucketPatch) else None
        return self._extended(
            table, entry | {"source": source}, version.rows, copied_df
        )

    def _extended(
        self, table: str, entry: dict, df: DataFrame, copied_df: DataFrame | None = None
    ) -> dict:
        """Write an additional folder for a table and return the updated manifest entry."""
        if len(entry["folders"]) >= MAX_FOLDERS_PER_TABLE:
            entry = self._compacted(table, entry)
        entry = {"schema": df.schema.jsonValue()} | entry
        if "key" not in entry:
            return entry | {"folders": [*entry["folders"], self.stage(table, df)]}
        bucket_id = _compute_bucket_id(F.expr(entry["key"]), entry["bucket_count"])
        # Rebalance to write few files per bucket while still splitting a bucket with a hot key.
        bucketed_df = df.withColumn(_BUCKET_COLUMN, bucket_id).hint(
            "rebalance", _BUCKET_COLUMN
        )
        if copied_df is not None:
            bucketed_df = bucketed_df.unionByName(
                copied_df.withColumn(_BUCKET_COLUMN, bucket_id)
            )
        folder = self.stage(table, bucketed_df, [_BUCKET_COLUMN])
        partition_names = HadoopDirectory(self.spark, f"{self.root}/{folder}").names()
        buckets = {name: entry["buckets"][name] for name in entry["folders"]}
        buckets[folder] = sorted(
            int(name.partition("=")[2]) for name in partition_names
        )
        entry = entry | {"folders": list(buckets), "buckets": buckets}
        if partition_names and (max_ids := entry["highest"]):
            max_exprs = (
                F.greatest(F.max(name), F.lit(max_ids[name])).alias(name)
                for name in max_ids
            )
            entry["highest"] = (
                self._scan(entry, [folder]).agg(*max_exprs).first().asDict()
            )
        return entry

    def _compacted(self, table: str, entry: dict) -> dict:
        """Compact a table's trailing folders and return the updated manifest entry.

        Merging starts at the first folder no larger than all later ones combined, or else covers
        the last two. This limits write amplification: older folders are rewritten only once at
        least as much data has been appended after them.
        """
        folders = entry["folders"]
        sizes = self._sizes(entry)
        start_candidates = (
            i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
        )
        start = next(start_candidates, len(folders) - 2)
        base_entry = entry | {"folders": folders[:start]}
        if start == 0 and "key" in entry:
            base_entry |= _create_empty_bucket_layout(sum(sizes))
        return self._extended(table, base_entry, self._scan(entry, folders[start:]))

    def _sizes(self, entry: dict) -> list[int]:
        """Return each folder's size in bytes, scaled by its fraction of active buckets."""
        sizes = []
        for name in entry["folders"]:
            folder = HadoopDirectory(self.spark, f"{self.root}/{name}")
            size = folder.size()
            if "key" in entry:
                size = size * len(entry["buckets"][name]) // max(1, len(folder.names()))
            sizes.append(size)
        return sizes

    def _scan(
        self,
        entry: dict,
        folders: Sequence[str],
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        if "key" in entry:
            folders = [
                f"{folder}/{_BUCKET_COLUMN}={bucket_id}"
                for folder in folders
                for bucket_id in entry["buckets"][folder]
                if buckets is None or bucket_id in buckets
            ]
        schema = StructType.fromJson(entry["schema"])
        if not folders:
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(0).limit(0).select(*null_columns)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{folder}" for folder in folders)
        )

    def _record(self, name: str, manifest: dict) -> None:
        commit_number = f"{len(self._files):010d}"
        if self._commits.has(f"{commit_number}-*"):
            raise FileExistsError(f"Another writer has committed to {self.root}")
        file = f"{commit_number}-{name}.json"
        self._commits.create_text(file, json.dumps(manifest))
        self._files = self._files | {name: file}
        self._last_manifest = name, manifest

    def _entry(self, table: str, commit: str | None = None) -> dict:
        return self._manifest(commit).get(table, {"folders": []})

    def _manifest(self, commit: str | None = None) -> dict:
        name = commit or self.last_commit
        cached_name, manifest = self._last_manifest
        if name is None:
            return {}
        if name != cached_name:
            manifest = json.loads(self._commits.read_text(self._files[name]))
            self._last_manifest = name, manifest
        return manifest


def _compute_bucket_id(key: Column, bucket_count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(bucket_count))


def compute_bucket_count(size_bytes: int) -> int:
    """Return the bucket count for a table of the given size."""
    return min(MAX_BUCKETS, max(1, math.isqrt(size_bytes // BUCKET_UNIT_BYTES)))


def _create_empty_bucket_layout(expected_bytes: int) -> dict:
    return {
        "folders": [],
        "buckets": {},
        "bucket_count": compute_bucket_count(expected_bytes),
    }


def write_tables(
    out_dir: str | None,
    tables: Tables,
    partition_by: Mapping[str, Sequence[str]] | None = None,
) -> TableStore:
    """Publish a new version of each table in one commit, and return the store to read from."""
    store = TableStore(next(iter(tables.values())).sparkSession, out_dir)
    store.commit(uuid4().hex, replace=tables, partition_by=partition_by)
    return store


def write_table(
    out_dir: str | None, table: str, df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish a new version of one table and read it back."""
    return write_tables(out_dir, {table: df}, {table: partition_by}).read(table)
