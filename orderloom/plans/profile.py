"""Detect schema drift in ERP payloads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.rules import is_successful
from orderloom.operators.joins import union_all
from orderloom.operators.payloads import is_valid_json
from orderloom.operators.responses import deduplicate_responses
from orderloom.resources import ITEM, JOB, ORDER, RECIPE, Resource
from orderloom.sources.inputs import InputTables

_OBJECT_TYPE = "map<string, variant>"
# Maps Spark variant type name prefixes to JSON types. Any other type is treated as a number.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in ERP payloads, with counts and first and last seen times.

    Covers the root object and lines of every successful response with well-formed JSON, even if it
    fails validation. ``declared`` is false for fields that are not in the resource's schema.
    """
    inputs = InputTables(spark, data_dir)
    return union_all(
        _profile_responses(inputs.responses(resource), resource)
        for resource in (ORDER, ITEM, JOB, RECIPE)
    )


def _profile_responses(responses: DataFrame, resource: Resource) -> DataFrame:
    declared_paths = [
        *resource.fields,
        *(f"{resource.array}.{name}" for name in resource.line_fields),
    ]
    if resource.array:
        declared_paths.append(resource.array)
    summary_columns = ("shape", "responses", "first_seen", "last_seen")
    return (
        _count_payload_schemas(responses, resource)
        .select(
            *summary_columns, F.explode(F.try_variant_get("example", "$", _OBJECT_TYPE))
        )
        .select(*summary_columns, F.inline(_field_and_line_fields(resource)))
        .groupBy(
            *summary_columns, "field_path", _infer_json_type("value").alias("json_type")
        )
        .count()
        .groupBy(F.lit(resource.name).alias("resource"), "field_path", "json_type")
        .agg(
            F.sum(F.col("count") * F.col("responses")).alias("occurrences"),
            F.sum("responses").alias("responses"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("declared", F.col("field_path").isin(declared_paths))
    )


def _count_payload_schemas(responses: DataFrame, resource: Resource) -> DataFrame:
    """Count responses grouped by their root and per-line schemas, keeping one example per group.

    There are far fewer distinct schemas than responses, and only the examples need to be exploded.
    """
    body = F.when(is_valid_json(), F.try_parse_json("body"))
    schemas = [F.schema_of_variant("root")]
    if resource.array:
        lines = F.try_variant_get("root", f"$.{resource.array}", "array<variant>")
        schemas.append(F.transform(lines, lambda line: F.schema_of_variant(line)))
    return (
        deduplicate_responses(responses.filter(is_successful()))
        .withColumn("root", F.try_variant_get(body, f"$.{resource.root}", "variant"))
        .groupBy(F.sha2(F.concat_ws("\n", *schemas), 256).alias("shape"))
        .agg(
            F.first("root").alias("example"),
            F.count("*").alias("responses"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def _field_and_line_fields(resource: Resource) -> Column:
    """Build (path, value) structs for the root field in ``key``/``value`` and any nested line fields."""

    def build_field_struct(path: Column, value: Column) -> Column:
        return F.struct(path.alias("field_path"), value.alias("value"))

    root_field = F.array(build_field_struct(F.col("key"), F.col("value")))
    if not resource.array:
        return root_field
    lines = F.array_compact(F.try_variant_get("value", "$", f"array<{_OBJECT_TYPE}>"))
    line_fields = F.transform(
        F.flatten(F.transform(lines, lambda line: F.map_entries(line))),
        lambda field: build_field_struct(
            F.concat(F.lit(f"{resource.array}."), field["key"]), field["value"]
        ),
    )
    return F.coalesce(
        F.when(F.col("key") == resource.array, F.concat(root_field, line_fields)),
        root_field,
    )


def _infer_json_type(column_name: str) -> Column:
    type_mapping = F.map_from_arrays(
        F.lit(list(_JSON_TYPES)), F.lit(list(_JSON_TYPES.values()))
    )
    spark_type = F.substring_index(F.schema_of_variant(column_name), "<", 1)
    return F.coalesce(F.try_element_at(type_mapping, spark_type), F.lit("number"))
