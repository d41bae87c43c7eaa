"""Build ERP API requests. Paths are relative, so hosts and credentials are never stored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import ColumnOrName, percent_encode
from orderloom.operators.responses import with_call_key
from orderloom.resources import Resource


def build_requests(df: DataFrame, key: ColumnOrName, *columns: str) -> DataFrame:
    """Build a request with ``request_key`` and ``call_key`` for each non-null ``key``."""
    requests = df.select(key, *columns).toDF("request_key", *columns)
    return with_call_key(requests.filter("request_key IS NOT NULL"))


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``call_key``, keeping the minimum ``request_key`` without trailing spaces."""
    return requests.groupBy("call_key").agg(
        F.rtrim(F.min("request_key")).alias("request_key")
    )


def request_path(resource: Resource) -> Column:
    """Build the request's URL path from ``request_key``."""
    return F.concat(F.lit(resource.path), percent_encode(F.rtrim("request_key")))


def build_request_table(requests: DataFrame, resource: Resource) -> DataFrame:
    """Return one request per distinct key, with its HTTP method and path."""
    return deduplicate_requests(requests).select(
        F.lit(resource.name).alias("resource"),
        "call_key",
        F.lit(resource.http_method).alias("http_method"),
        request_path(resource).alias("path"),
    )
