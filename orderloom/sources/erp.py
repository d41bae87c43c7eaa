"""Call a live ERP from the executors through a caller-supplied transport."""

import math
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.operators.ids import get_max_id
from orderloom.operators.ordered import number_rows
from orderloom.operators.requests import deduplicate_requests, request_path
from orderloom.operators.responses import with_call_key
from orderloom.resources import RESOURCES, Resource
from orderloom.schemas import RESPONSE_SCHEMA, conform_to_schema
from orderloom.sources.inputs import InputTables
from orderloom.sources.scratch import materialize, temporary_scratch
from orderloom.sources.store import TableStore

ErpResponse = tuple[int | None, str | None, str | None]
Transport = Callable[[str, str, str | None], ErpResponse]

_ATTEMPT_SCHEMA = pa.schema(
    {
        "request_key": pa.string(),
        "attempt": pa.int32(),
        "http_status": pa.int32(),
        "status_text": pa.string(),
        "body": pa.string(),
        "fetched_at": pa.timestamp("us"),
    }
)
# Response bodies can be large, so each task yields small record batches.
_RESPONSES_PER_BATCH = 200


@dataclass(frozen=True)
class LiveErp:
    """An ERP client with rate limiting and retries.

    Attributes:
        transport: Takes a request's method, path and body, and returns the status, status text
            and response body. It handles the host, credentials and timeout, and must be picklable.
            If it raises any exception, the attempt is recorded with a null status, like a timeout.
        calls_per_second: The cluster-wide rate limit, including retries.
        connections: The number of concurrent tasks. Each gets an equal share of the rate limit.
        attempts: The maximum attempts for a call that times out or returns status 429 or 5xx.
        backoff_seconds: The delay before the first retry. It doubles with each further retry.
        resources: The resources that a sync calls live. Others are read from landed responses.
        seconds_per_commit: Responses are committed after about as many calls as the rate limit
            allows in this interval, which bounds how many calls a restart can repeat.
    """

    transport: Transport
    calls_per_second: float = 50.0
    connections: int = 8
    attempts: int = 3
    backoff_seconds: float = 1.0
    resources: tuple[Resource, ...] = RESOURCES
    seconds_per_commit: float = 120.0

    def __post_init__(self):
        limits = (
            self.calls_per_second,
            self.connections,
            self.attempts,
            self.seconds_per_commit,
        )
        if min(limits) <= 0:
            raise ValueError(
                "The rate, connections, attempts and commit time must be positive"
            )

    def land(
        self,
        resource: Resource,
        requests: DataFrame,
        inputs: InputTables,
        store: TableStore,
        commit_prefix: str,
        journal: TableStore,
    ) -> DataFrame:
        """Send each distinct request, append all attempts to the resource's table and return them.

        Calls are partitioned into slices and persisted in ``journal``. Each slice's responses are
        committed as ``<commit_prefix>-<slice>``, and a restart skips committed slices. Delivery is
        at-least-once: only a lost task or an unfinished slice repeats calls. ``seq`` continues
        from its maximum across the input folder and the store.
        """
        table = f"{resource.name}_calls"
        if table not in journal.commits:
            sliced_calls = self._sliced(resource, requests)
            journal.commit(
                table, replace={table: sliced_calls}, partition_by={table: ["slice"]}
            )
        calls = journal.read(table)
        commits = [
            f"{commit_prefix}-{slice_id}"
            for slice_id in range(get_max_id(calls.select("slice")) + 1)
        ]
        input_responses = (
            inputs.table(resource.table) if inputs.has(resource.table) else None
        )
        existing_dfs = [
            df for df in (input_responses, store.get(resource.table)) if df is not None
        ]
        last_seq = (
            get_max_id(*(df.select("seq") for df in existing_dfs))
            if existing_dfs
            else 0
        )
        for slice_id, commit in enumerate(commits):
            if commit not in store.commits:
                pending_calls = calls.where(F.col("slice") == slice_id).drop("slice")
                with temporary_scratch(store.spark):
                    responses = self._answers(resource, pending_calls, last_seq)
                    store.commit(commit, append={resource.table: responses})
                    last_seq += responses.count()
        return with_call_key(store.read_appended(resource.table, *commits))

    def _sliced(self, resource: Resource, requests: DataFrame) -> DataFrame:
        if resource.http_method == "GET":
            calls = deduplicate_requests(requests).withColumn(
                "body", F.lit(None).cast("string")
            )
        else:
            calls = requests.select("request_key", "body").distinct()
        path = request_path(resource).alias("path")
        calls = materialize(calls.select("request_key", path, "body"))
        num_slices = max(
            1,
            math.ceil(calls.count() / self.calls_per_second / self.seconds_per_commit),
        )
        sliced_calls = calls.withColumn(
            "slice", F.pmod(F.xxhash64("path", "body"), F.lit(num_slices))
        )
        return sliced_calls.hint("rebalance", "slice")

    def _answers(
        self, resource: Resource, calls: DataFrame, last_seq: int
    ) -> DataFrame:
        """Run the calls eagerly and materialize the responses so later actions never resend."""
        schema = from_arrow_schema(_ATTEMPT_SCHEMA, prefer_timestamp_ntz=True)
        partitioned_calls = calls.repartition(self.connections, "path", "body")
        attempts = materialize(
            partitioned_calls.mapInArrow(self._caller(resource), schema)
        )
        numbered = number_rows(
            attempts, ["fetched_at", "request_key", "attempt"], "seq"
        )
        return conform_to_schema(
            numbered.withColumn("seq", F.col("seq") + last_seq), RESPONSE_SCHEMA
        )

    def _caller(self, resource: Resource) -> Callable:
        """Build the task function as a closure, so executors need not import this package."""
        transport = self.transport
        max_attempts = self.attempts
        backoff = self.backoff_seconds
        method = resource.http_method
        interval = self.connections / self.calls_per_second

        def call_with_rate_limit(path: str, body: str | None) -> ErpResponse:
            next_call_at = time.monotonic() + interval
            try:
                return transport(method, path, body)
            except Exception as error:
                # Omit the message, which may contain a URL with credentials.
                return None, type(error).__name__, None
            finally:
                time.sleep(max(0.0, next_call_at - time.monotonic()))

        def call_with_retries(
            request_key: str, path: str, body: str | None
        ) -> Iterator[tuple]:
            for attempt in range(max_attempts):
                if attempt:
                    time.sleep(backoff * 2 ** (attempt - 1))
                response = call_with_rate_limit(path, body)
                yield request_key, attempt, *response, datetime.now(UTC).replace(
                    tzinfo=None
                )
                status = response[0]
                if status is not None and status != 429 and status < 500:
                    return

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            requests = (request for batch in batches for request in batch.to_pylist())
            responses = (
                row for request in requests for row in call_with_retries(**request)
            )
            while rows := list(islice(responses, _RESPONSES_PER_BATCH)):
                yield pa.record_batch(
                    list(map(list, zip(*rows))), schema=_ATTEMPT_SCHEMA
                )

        return process_partition
