"""Ingest raw response files into a store partitioned by resource and fetch date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.rules import is_successful
from orderloom.operators.joins import anti_join
from orderloom.operators.screening import build_duplicate_key_prefilter
from orderloom.resources import RESOURCES
from orderloom.schemas import RESPONSE_SCHEMA, Schema, conform_to_schema, to_ddl
from orderloom.sources.files import HadoopDirectory
from orderloom.sources.scratch import materialize
from orderloom.sources.store import COMPRESSION

# Spark's default format would truncate timestamps to milliseconds.
LANDING_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}

_LANDING_SCHEMA: Schema = RESPONSE_SCHEMA | {"resource": "string"}
_RESPONSE_STORE_SCHEMA: Schema = _LANDING_SCHEMA | {"fetch_date": "date"}
_CORRUPT_RECORD_SCHEMA: Schema = {"file": "string", "line": "string"}
_PARTITION_COLUMNS = ["resource", "fetch_date"]
_DEDUP_KEY = [*_PARTITION_COLUMNS, "seq"]


def load_response_files(
    spark: SparkSession, landing_dir: str, store_dir: str
) -> DataFrame:
    """Load a directory of JSON Lines responses into the store, skipping duplicates.

    Responses are written to ``<store_dir>/responses/resource=<name>/fetch_date=<day>``. Lines that
    are not valid JSON, or lack a known resource, ``seq`` or ``fetched_at``, are quarantined in
    ``<store_dir>/unreadable``. The load is idempotent: only new records are appended, so it is safe
    to rerun after an interruption. Compressed files such as ``.gz`` are supported.

    Returns input row counts and current store statistics per resource and fetch date.
    """
    landing_df = materialize(_read_landing_files(spark, landing_dir))
    valid_df = landing_df.filter("line IS NULL")
    responses_path = f"{store_dir}/responses"
    quarantine_path = f"{store_dir}/unreadable"
    responses = _deduplicate_new_responses(
        valid_df.select(*_RESPONSE_STORE_SCHEMA),
        _read_parquet(spark, responses_path, _RESPONSE_STORE_SCHEMA),
    )
    _append_parquet(responses, responses_path, _PARTITION_COLUMNS)
    corrupt_df = landing_df.filter("line IS NOT NULL").select(*_CORRUPT_RECORD_SCHEMA)
    quarantined_df = _read_parquet(spark, quarantine_path, _CORRUPT_RECORD_SCHEMA)
    _append_parquet(
        anti_join(corrupt_df, quarantined_df, list(_CORRUPT_RECORD_SCHEMA)),
        quarantine_path,
        [],
    )

    landing_counts = valid_df.groupBy(_PARTITION_COLUMNS).agg(
        F.count("*").alias("landed_rows")
    )
    store_stats = (
        read_response_store(spark, store_dir)
        .groupBy(_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("responses"),
            F.count_if(is_successful()).alias("successful"),
            F.count_if(F.isnull("body")).alias("null_bodies"),
            F.sum(F.length("body")).alias("body_chars"),
        )
    )
    return landing_counts.join(store_stats, _PARTITION_COLUMNS, "full").fillna(0)


def read_response_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read all stored responses. Filters on ``resource`` and ``fetch_date`` prune partitions."""
    return spark.read.schema(to_ddl(_RESPONSE_STORE_SCHEMA)).parquet(
        f"{store_dir}/responses"
    )


def _read_landing_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Parse the landing files, keeping the raw ``line`` and source ``file`` of corrupt records."""
    options = LANDING_OPTIONS | {"columnNameOfCorruptRecord": "unparsed"}
    record = F.from_json(
        "value", to_ddl(_LANDING_SCHEMA | {"unparsed": "string"}), options
    )
    lines = spark.read.text(landing_dir).select(
        "value", "_metadata.file_path", F.inline(F.array(record))
    )
    is_known_resource = F.col("resource").isin(
        [resource.name for resource in RESOURCES]
    )
    is_complete = F.isnull("unparsed") & F.isnotnull("seq") & F.isnotnull("fetched_at")
    is_corrupt = ~F.coalesce(is_known_resource & is_complete, F.lit(False))
    return lines.select(
        *_LANDING_SCHEMA,
        F.to_date("fetched_at").alias("fetch_date"),
        F.when(is_corrupt, F.col("file_path")).alias("file"),
        F.when(is_corrupt, F.col("value")).alias("line"),
    )


def _deduplicate_new_responses(
    incoming_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Return deduplicated responses not yet stored, shuffling only possible duplicates' bodies."""
    prefilter = build_duplicate_key_prefilter(
        incoming_df.unionByName(stored_df).select(_DEDUP_KEY)
    )
    candidates_df = prefilter.passing(incoming_df).dropDuplicates(_DEDUP_KEY)
    return prefilter.failing(incoming_df).unionByName(
        anti_join(candidates_df, stored_df, _DEDUP_KEY)
    )


def _read_parquet(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    if not HadoopDirectory(spark, path).names():
        return conform_to_schema(spark.range(0).limit(0), schema)
    return spark.read.schema(to_ddl(schema)).parquet(path)


def _append_parquet(df: DataFrame, path: str, partition_by: list[str]) -> None:
    # Rebalance so that a small partition is written as one file and a large one is still split.
    rebalanced_df = df.hint("rebalance", *partition_by)
    rebalanced_df.write.mode("append").partitionBy(*partition_by).parquet(
        path, compression=COMPRESSION
    )
