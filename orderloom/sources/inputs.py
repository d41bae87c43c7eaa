"""Read warehouse tables and landed ERP responses from the input folder."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.common import timestamp_ntz_literal
from orderloom.operators.joins import union_all
from orderloom.operators.payloads import parse_all, parse_latest, valid
from orderloom.operators.responses import with_call_key
from orderloom.resources import RESOURCES, Resource
from orderloom.schemas import (
    HEADERS,
    ITEMS,
    LINES,
    PAYLOAD_LOG,
    RESPONSE_SCHEMA,
    TABLE_SCHEMAS,
    WAREHOUSE_TABLES,
    conform_to_schema,
    to_ddl,
)
from orderloom.session import configure
from orderloom.sources.files import HadoopDirectory
from orderloom.sources.pending import (
    MIN_BUCKETS_FOR_PRUNING,
    PendingTable,
    build_bucketed_table,
)
from orderloom.sources.store import BucketedTable, TableStore, compute_bucket_count

_RESOURCE_NAMES = {resource.table: resource.name for resource in RESOURCES}


class InputTables:
    """Reads the tables of an input folder with their declared schemas.

    Each table is a file or folder at ``<data_dir>/<table>.parquet``. Response tables missing from
    that path fall back to the data that ``load_response_files`` loaded into the folder. If
    ``response_store`` is set, responses are read only from it. Jobs may publish to the input folder:
    published data replaces a warehouse table, but is appended to the log and response tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        *,
        response_store: str | None = None,
        fetched_before: datetime | None = None,
    ):
        self.spark = configure(spark)
        self.store = TableStore(spark, data_dir)
        self._response_store = response_store
        self._fetched_before = fetched_before

    def table(self, name: str) -> DataFrame:
        """Read the latest version of a table."""
        published = self.store.get(name)
        if published is None or self._response_store and name in _RESOURCE_NAMES:
            return self.delivered(name)
        columns = list(TABLE_SCHEMAS.get(name, RESPONSE_SCHEMA))
        if name in WAREHOUSE_TABLES or not self._folder(name).exists():
            return published.select(columns)
        # Log entries with a null resource are duplicates of the delivered entries.
        appended = (
            published.filter("resource IS NOT NULL")
            if name == PAYLOAD_LOG
            else published
        )
        return self.delivered(name).unionByName(appended.select(columns))

    def has(self, name: str) -> bool:
        """Return whether a table has been delivered or published."""
        return bool(self.store.folders(name)) or self._folder(name).exists()

    def delivered(self, name: str) -> DataFrame:
        """Read a table from its delivered source files, ignoring published versions."""
        schema = TABLE_SCHEMAS.get(name, RESPONSE_SCHEMA)
        path = self.path(name)
        if (
            not path.endswith(".parquet")
            and not HadoopDirectory(self.spark, path).exists()
        ):
            return conform_to_schema(self.spark.range(0).limit(0), schema)
        return self.spark.read.schema(to_ddl(schema)).parquet(path).select(*schema)

    def delivery(self, name: str) -> str | None:
        """Return the fingerprint of a table's source files, or None if it was never delivered."""
        return self._folder(name).fingerprint()

    def path(self, name: str) -> str:
        """Return a table's source path. In a response store, this is the resource's partition."""
        path = f"{self.store.root}/{name}.parquet"
        if name not in _RESOURCE_NAMES:
            return path
        responses_path = f"{self._response_store or self.store.root}/responses"
        use_response_store = self._response_store or (
            not HadoopDirectory(self.spark, path).exists()
            and HadoopDirectory(self.spark, responses_path).exists()
        )
        return (
            f"{responses_path}/resource={_RESOURCE_NAMES[name]}"
            if use_response_store
            else path
        )

    def size(self, name: str) -> int:
        """Return the approximate size in bytes of a table's latest version."""
        return self.store.size(name) or self._folder(name).size()

    def is_large(self, name: str) -> bool:
        """Return whether a table is large enough to benefit from prefiltering before a shuffle."""
        return compute_bucket_count(self.size(name)) >= MIN_BUCKETS_FOR_PRUNING

    def _folder(self, name: str) -> HadoopDirectory:
        return HadoopDirectory(self.spark, self.path(name))

    def starting_table(self, name: str, store: TableStore) -> DataFrame:
        """Return a table's initial state, before it is first published to ``store``."""
        return (
            self.delivered(name) if store.root == self.store.root else self.table(name)
        )

    def pending(self, name: str, store: TableStore, commit: str | None) -> PendingTable:
        """Open a warehouse table for updates, based on its state in ``store`` as of ``commit``."""

        def load_initial_table() -> BucketedTable:
            df = self.starting_table(name, store)
            return build_bucketed_table(name, df, self.size(name), self.delivery(name))

        return PendingTable(name, store, commit, load_initial_table)

    def around(self, name: str, keys: DataFrame) -> DataFrame:
        """Read a warehouse table, pruned to the buckets containing ``keys`` where possible."""
        return (
            self.store.around(name, keys)
            if self.store.folders(name)
            else self.delivered(name)
        )

    @property
    def items(self) -> DataFrame:
        """The item master."""
        return self.table(ITEMS)

    @property
    def headers(self) -> DataFrame:
        """The headers of sales orders and work orders."""
        return self.table(HEADERS)

    @property
    def lines(self) -> DataFrame:
        """The lines of sales orders and work orders."""
        return self.table(LINES)

    def responses(self, resource: Resource) -> DataFrame:
        """Return a resource's landed responses, including duplicates, with their ``call_key``."""
        df = with_call_key(self.table(resource.table))
        cutoff = self._fetched_before
        return (
            df.filter(F.col("fetched_at") < timestamp_ntz_literal(cutoff))
            if cutoff
            else df
        )

    def pooled_responses(self, resources: Iterable[Resource]) -> DataFrame:
        """Union the landed responses of several resources, adding a ``resource`` column."""
        return union_all(
            self.responses(resource).withColumn("resource", F.lit(resource.name))
            for resource in resources
        )

    def versions(self, resource: Resource) -> DataFrame:
        """Return all valid payloads of a resource, including superseded versions."""
        return valid(parse_all(self.responses(resource), resource))

    def current(self, resource: Resource) -> DataFrame:
        """Return each key's latest successful payload if valid, with no fallback to older ones."""
        return valid(parse_latest(self.responses(resource), resource))
