"""Track uncommitted changes to a keyed table during a run or micro-batch."""

from collections.abc import Callable
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.ids import get_max_id
from orderloom.operators.joins import union_all
from orderloom.operators.screening import KeyPrefilter
from orderloom.schemas import BUCKET_KEYS, HEADERS, ID_COLUMNS, LINE_FOREIGN_KEYS, LINES
from orderloom.sources.store import (
    BucketedTable,
    BucketPatch,
    TableStore,
    compute_bucket_count,
)

# Takes any subset of a table and returns that subset with updates applied, plus all inserted rows.
Transform = Callable[[DataFrame], DataFrame]

# Shuffling fewer buckets than this is cheaper than building a key prefilter for them.
MIN_BUCKETS_FOR_PRUNING = 4
# Each copy of a bucket may add a file to it. Above this limit, a shuffle compacts the files.
MAX_FILES_PER_BUCKET = 16


class PendingTable:
    """The next version of a table, held as changes to a base version until it is published.

    Once a table is published in buckets, key lookups and commits touch only the buckets of the
    affected keys. Large document tables are also prefiltered, so only rows that may match those
    keys are shuffled.

    Attributes:
        name: The table name.
        written: The rows written by each upsert, including all rows with newly allocated ids.
    """

    def __init__(
        self,
        name: str,
        store: TableStore,
        commit: str | None,
        load_initial_table: Callable[[], BucketedTable],
    ):
        """Start from the table as of ``commit``, falling back to ``load_initial_table``."""
        self.name = name
        self._store = store
        self._commit = commit
        self._first = (
            None if commit and store.folders(name, commit) else load_initial_table()
        )
        self._buckets = 0 if self._first else store.bucket_count(name, commit)
        self.written: list[DataFrame] = []
        self._changes: list[Transform] = []
        self._revisited: list[DataFrame] | None = []
        self._published_in: str | None = None

    @cached_property
    def before(self) -> DataFrame:
        """The full base table, without pending changes."""
        return (
            self._first.rows
            if self._first
            else self._store.read(self.name, self._commit)
        )

    @property
    def rows(self) -> DataFrame:
        """The full table with all changes so far applied."""
        if self._published_in:
            return self._store.read(self.name, self._published_in)
        return self._changed(self.before)

    @property
    def is_long_history(self) -> bool:
        """Whether this is a header or line table large enough to benefit from prefiltering."""
        bucket_count = (
            compute_bucket_count(self._first.expected_bytes)
            if self._first
            else self._buckets
        )
        return self.name in (HEADERS, LINES) and bucket_count >= MIN_BUCKETS_FOR_PRUNING

    def around(self, keys: DataFrame) -> DataFrame:
        """Return a subset of ``rows`` that includes all matches for the single-column ``keys``."""
        prefilter = (
            self._screen(keys).passing if self.is_long_history else lambda df: df
        )
        if self._published_in:
            return prefilter(self._store.around(self.name, keys, self._published_in))
        base_df = (
            self.before
            if self._first
            else self._store.around(self.name, keys, self._commit)
        )
        return prefilter(
            self._changed(prefilter(base_df)) if self._changes else base_df
        )

    def upsert(
        self,
        transform: Transform,
        revisited: DataFrame,
        written: DataFrame | None = None,
    ) -> None:
        """Queue a transform that modifies existing rows only for the keys in ``revisited``."""
        self._changes.append(transform)
        self._published_in = None
        self.written += [] if written is None else [written]
        if self._revisited is not None:
            self._revisited.append(revisited.toDF("key"))

    def rewrite(self, df: DataFrame) -> None:
        """Use ``df`` as the next version. It may update any row but must not add new ones."""
        self._changes, self._revisited, self._published_in = [lambda _: df], None, None

    @cached_property
    def highest(self) -> dict[str, int]:
        """The high-water mark of each id column in the base table, or 0 if it has none."""
        if self._buckets:
            return self._store.highest_ids(self.name, self._commit)
        max_exprs = (
            F.coalesce(F.max(name), F.lit(0)).alias(name)
            for name in ID_COLUMNS[self.name]
        )
        return self.before.agg(*max_exprs).first().asDict()

    def last_id(self, last_stored_id: int) -> int:
        """Return the highest id allocated so far, including ids of deleted rows."""
        if not self.written:
            return last_stored_id
        return max(
            last_stored_id, get_max_id(*(df.select("id") for df in self.written))
        )

    @property
    def has_changed(self) -> bool:
        """Whether any upsert or rewrite has been recorded."""
        return bool(self._changes)

    @property
    def needs_publishing(self) -> bool:
        """Whether the table has changes or its base version is not in the store."""
        return self.has_changed or self._first is not None

    def next_version(self) -> BucketedTable | BucketPatch:
        """Build the version to commit: the affected buckets plus new rows, or the full table."""
        if self._buckets and self._revisited:
            affected_buckets = self._store.buckets_of(
                self.name, union_all(self._revisited), self._commit
            )
            if len(affected_buckets) < self._buckets or self._keeps_its_buckets():
                return self._patch(affected_buckets)
        if self._first:
            return build_bucketed_table(
                self.name, self.rows, self._first.expected_bytes, self._first.source
            )
        return build_bucketed_table(
            self.name, self.rows, self._store.size(self.name, self._commit)
        )

    def mark_published(self, commit: str) -> None:
        """Serve subsequent reads from ``commit`` instead of recomputing the changes."""
        self._published_in = commit

    def _keeps_its_buckets(self) -> bool:
        """Whether to skip rebucketing, as large document tables do until buckets would double."""
        target_bucket_count = compute_bucket_count(
            self._store.size(self.name, self._commit)
        )
        return self.is_long_history and target_bucket_count < 2 * self._buckets

    def _patch(self, affected_buckets: set[int]) -> BucketPatch:
        base_df = self._store.read(self.name, self._commit, affected_buckets)
        bucket_count = len(affected_buckets)
        if not self.is_long_history or bucket_count < MIN_BUCKETS_FOR_PRUNING:
            return BucketPatch(self._applied(base_df), self._commit, affected_buckets)
        changed_df, unchanged_df = self._changed_and_untouched(base_df)
        if len(base_df.inputFiles()) > MAX_FILES_PER_BUCKET * bucket_count:
            return BucketPatch(
                changed_df.unionByName(unchanged_df), self._commit, affected_buckets
            )
        return BucketPatch(
            changed_df, self._commit, affected_buckets, copied=unchanged_df
        )

    def _screen(self, keys: DataFrame) -> KeyPrefilter:
        return KeyPrefilter(keys, BUCKET_KEYS[self.name])

    def _changed(self, df: DataFrame) -> DataFrame:
        if self.is_long_history and self._revisited:
            return union_all(self._changed_and_untouched(df))
        return self._applied(df)

    def _changed_and_untouched(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        prefilter = self._screen(union_all(self._revisited))
        return self._applied(prefilter.passing(df)), prefilter.failing(df)

    def _applied(self, df: DataFrame) -> DataFrame:
        return reduce(lambda acc, transform: transform(acc), self._changes, df)


def build_bucketed_table(
    name: str, df: DataFrame, expected_bytes: int = 0, source: str | None = None
) -> BucketedTable:
    """Build a ``BucketedTable`` using the table's declared bucket key and id columns."""
    return BucketedTable(
        df, BUCKET_KEYS[name], expected_bytes, ID_COLUMNS.get(name, ()), source
    )


def last_used_ids(max_ids_by_table: dict[str, dict[str, int]]) -> dict[str, int]:
    """Return each table's highest used id, including ids referenced by line foreign keys.

    A line may have a dangling foreign key, and that id must not be allocated to a new row.
    """
    max_referenced_ids = max_ids_by_table.get(LINES, {})
    return {
        table: max(
            max_ids["id"],
            max_referenced_ids.get(LINE_FOREIGN_KEYS.get(table), max_ids["id"]),
        )
        for table, max_ids in max_ids_by_table.items()
    }
