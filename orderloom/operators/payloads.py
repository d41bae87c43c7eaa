"""Parse and validate response bodies using only built-in Spark expressions.

A parsed response has its resource's fields as columns, its array as ``lines``, and a rejection
``reason`` that is null for valid responses. The reason is the first of these that applies:

* ``no_key``: the request key is null (reports do not require one);
* ``malformed``: the body is not exactly one well-formed JSON value;
* ``bad_shape``: the root object is missing, or the lines are not an array of objects;
* ``bad_value``: a declared field cannot be converted to its type;
* ``too_long``: text exceeds the width of a field that cannot be truncated;
* the name of a failed resource-specific validation rule.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.common import any_of, first_true_name
from orderloom.functions.fields import Field, TextField
from orderloom.functions.rules import is_successful
from orderloom.operators.responses import get_latest_per_key, deduplicate_responses
from orderloom.operators.screening import build_duplicate_key_prefilter
from orderloom.resources import Resource

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unparsed",
}
_MARKER_FIELD = "_orderloom_mark"
# Prefix and suffix that encode a hash as a JSON value of each body type.
_HASH_DELIMITERS = {
    "struct": (f'{{"{_MARKER_FIELD}":"', '"}'),
    "map": ('{"', '":null}'),
    "string": ('"', '"'),
}
# Matches unquoted numbers that the JSON parser would convert via a double or reject as too long.
_INEXACT_NUMBER_PATTERN = r"[:,\[]\s*+-?+(?:[0-9.]{38}|[0-9.]++[eE])"
# Matches the parser's output for an object, array or float literal in a string field.
_POSSIBLE_NON_STRING_PATTERN = r"\A(?:[{\[]|-?[0-9]++[.eE][-+0-9eE]++\z)"


def parse_responses(responses: DataFrame, resource: Resource) -> DataFrame:
    """Add the typed payload and rejection ``reason``. Invalid bodies never fail the job."""
    staged = responses
    for name, column in _build_parse_steps(resource).items():
        staged = staged.withColumn(name, column)
    # The generator blocks predicate pushdown, so downstream filters cannot repeat the parse.
    return staged.select(*responses.columns, F.inline(F.array("_checked")))


def parse_all(responses: DataFrame, resource: Resource) -> DataFrame:
    """Parse and deduplicate all successful responses, dropping bodies before deduplication."""
    parsed = parse_responses(
        repartition_for_parsing(responses.filter(is_successful())), resource
    )
    return deduplicate_responses(parsed.drop("body", "http_status", "status_text"))


def parse_latest(responses: DataFrame, resource: Resource) -> DataFrame:
    """Parse the latest successful response for each key.

    Superseded bodies are never parsed. All responses with a null key are kept for rejection.
    """
    null_key_seq = F.when(F.isnull("call_key"), F.col("seq"))
    latest = get_latest_per_key(
        responses.filter(is_successful()), "call_key", null_key_seq
    )
    return parse_responses(latest, resource).drop("body", "http_status", "status_text")


def parse_for_sync(
    responses: DataFrame, resource: Resource, use_prefilter: bool = False
) -> DataFrame:
    """Return a sync's parsed payloads and log entries in one pass over the response bodies.

    Rows with ``for_log`` are deduplicated log entries with their ``logged_body``. The other rows
    match ``parse_latest``, or ``parse_all`` for the report, where every page is needed.

    ``use_prefilter`` adds scans to avoid shuffling log entries that have no duplicates.
    """
    is_logged = F.lit(resource.always_logged) | ~is_successful()
    log_flags = F.array_compact(
        F.array(F.when(is_successful(), False), F.when(is_logged, True))
    )
    for_log, body = F.col("for_log"), F.col("body")
    seq_key = F.when(
        for_log | F.isnull("call_key") | F.lit(resource.root is None), F.col("seq")
    )
    body_columns = {
        "logged_body": F.when(for_log, body),
        "body": F.when(~for_log, body),
    }

    def deduplicate_and_parse(df: DataFrame) -> DataFrame:
        return parse_responses(
            get_latest_per_key(df, "call_key", for_log, seq_key).withColumns(
                body_columns
            ),
            resource,
        )

    tagged = responses.withColumn("for_log", F.explode(log_flags))
    if use_prefilter and resource.always_logged:
        prefilter = build_duplicate_key_prefilter(responses.select("seq"))
        log_entries = tagged.filter(for_log)
        result = deduplicate_and_parse(
            tagged.filter(~for_log).unionByName(prefilter.passing(log_entries))
        ).unionByName(
            prefilter.failing(log_entries).withColumns(body_columns),
            allowMissingColumns=True,
        )
    else:
        result = deduplicate_and_parse(tagged)
    return result.drop("body", "http_status", "status_text")


def valid(parsed: DataFrame) -> DataFrame:
    """Return the parsed responses that passed validation."""
    return parsed.filter("reason IS NULL").drop("reason")


def has_lines() -> Column:
    """Check whether a payload has at least one line."""
    return F.array_size("lines") > 0


def explode_lines(payloads: DataFrame) -> DataFrame:
    """Return one row per line, with a 0-based ``pos``, the line fields and the payload columns."""
    exploded = payloads.select("*", F.posexplode("lines").alias("pos", "_line"))
    return exploded.select("*", "_line.*").drop("lines", "_line")


def repartition_for_parsing(responses: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if there are too few partitions to use every core."""
    cores = responses.sparkSession.sparkContext.defaultParallelism
    return (
        responses
        if responses.rdd.getNumPartitions() >= cores
        else responses.repartition(cores)
    )


def is_valid_json() -> Column:
    """Check whether ``body`` is exactly one JSON value."""
    return F.exists(
        F.array(_envelope("string")),
        lambda envelope: _is_fully_parsed(envelope, "string"),
    )


def _envelope(body_type: str, body: Column | None = None) -> Column:
    """Parse the body between two markers, since Spark ignores trailing content after a JSON value.

    The markers contain the body's hash, so a body cannot close the envelope early and forge them.
    """
    body = F.col("body") if body is None else body
    quoted_body = _replace_numbers(body, '"$2"', kept_digits="{1,37}")
    lossless_body = F.when(body.rlike(_INEXACT_NUMBER_PATTERN), quoted_body).otherwise(
        body
    )
    prefix, suffix = _HASH_DELIMITERS[_kind(body_type)]
    marker = F.concat(F.lit(prefix), _body_hash(), F.lit(suffix))
    wrapped = F.concat(
        F.lit('{"values":['),
        marker,
        F.lit(","),
        lossless_body,
        F.lit(","),
        marker,
        F.lit("]}"),
    )
    return F.from_json(
        wrapped, f"values array<{body_type}>, _unparsed string", _STRICT_JSON_OPTIONS
    )


def _is_fully_parsed(envelope: Column, body_type: str) -> Column:
    def is_marker(index: int) -> Column:
        value = F.get(envelope["values"], index)
        kind = _kind(body_type)
        if kind == "map":
            return F.map_contains_key(value, _body_hash())
        return (value[_MARKER_FIELD] if kind == "struct" else value) == _body_hash()

    is_enclosed = (F.array_size(envelope["values"]) == 3) & is_marker(0) & is_marker(2)
    return F.coalesce(envelope["_unparsed"].isNull() & is_enclosed, F.lit(False))


def _kind(data_type: str) -> str:
    return data_type.partition("<")[0]


def _body_hash() -> Column:
    return F.xxhash64("body").cast("string")


def _replace_numbers(body: Column, replacement: str, kept_digits: str) -> Column:
    """Replace unquoted JSON numbers, which ``replacement`` can reference as ``$2``.

    Skips strings, and integers whose digit count matches the regex quantifier ``kept_digits``.
    """
    skip_pattern = rf'[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-?[0-9]{kept_digits}+(?![0-9.eE])'
    number_pattern = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+"
    pattern = rf"\G((?:{skip_pattern})*+)({number_pattern})(?=\s*+[,}}\]])"
    return F.regexp_replace(body, pattern, f"$1{replacement}")


def _build_body_schema(resource: Resource, leaf_type: str | None = None) -> str:
    def format_fields(fields: dict[str, Field]) -> list[str]:
        return [
            f"`{name}`: {leaf_type or field.raw_type}" for name, field in fields.items()
        ]

    lines_type = f"array<struct<{', '.join(format_fields(resource.line_fields))}>>"
    if resource.root is None:
        return f"map<string, {lines_type}>"
    root_fields = format_fields(resource.fields) + (
        [f"`{resource.array}`: {lines_type}"] if resource.array else []
    )
    return f"struct<`{resource.root}`: struct<{', '.join(root_fields)}>, {_MARKER_FIELD}: string>"


def _root(resource: Resource, envelope: Column) -> Column:
    """Extract the raw root object.

    A report's root is built from its single top-level field, and is null if it has other fields.
    """
    body = F.get(envelope["values"], 1)
    if resource.root is not None:
        return body[resource.root]
    name = F.get(F.map_keys(body), 0)
    rows = F.get(F.map_values(body), 0)
    report = F.struct(name.alias("wrapper_name"), rows.alias(resource.array))
    return F.when((F.size(body) == 1) & rows.isNotNull(), report)


def _cast_payload(resource: Resource, root: Column) -> Column:
    def cast_fields(fields: dict[str, Field], raw: Column) -> list[Column]:
        return [field.read(raw[name]).alias(name) for name, field in fields.items()]

    columns = cast_fields(resource.fields, root)
    if resource.root is None:
        columns.append(root["wrapper_name"].alias("wrapper_name"))
    if resource.array:
        lines = F.transform(
            root[resource.array],
            lambda line: F.struct(*cast_fields(resource.line_fields, line)),
        )
        columns.append(F.coalesce(lines, F.array()).alias("lines"))
    return F.struct(*columns)


def _get_text_fields(fields: dict[str, Field]) -> dict[str, TextField]:
    return {
        name: field for name, field in fields.items() if isinstance(field, TextField)
    }


def _faults(resource: Resource, root: Column, payload: Column) -> Column:
    """Return an array of validation error flags: one struct for the root and one per line."""

    def build_flags(fields: dict[str, Field], raw: Column, typed: Column) -> Column:
        text_fields = _get_text_fields(fields)
        non_text_names = [name for name in fields if name not in text_fields]
        cast_failures = (
            fields[name].is_given(raw[name]) & typed[name].isNull()
            for name in non_text_names
        )
        too_long = (
            field.is_too_long(raw[name])
            for name, field in text_fields.items()
            if field.must_fit
        )
        return F.struct(
            raw.isNull().alias("no_object"),
            any_of(cast_failures).alias("unreadable"),
            any_of(
                raw[name].rlike(_POSSIBLE_NON_STRING_PATTERN) for name in text_fields
            ).alias("doubtful"),
            any_of(too_long).alias("too_long"),
        )

    root_flags = F.array(build_flags(resource.fields, root, payload))
    if not resource.array:
        return root_flags
    line_flags = F.zip_with(
        root[resource.array],
        payload["lines"],
        lambda raw, typed: build_flags(resource.line_fields, raw, typed),
    )
    return F.concat(root_flags, F.coalesce(line_flags, F.array()))


def _has_non_string_value(resource: Resource) -> Column:
    """Check text fields for objects, arrays or float literals by reparsing ``body`` with variants.

    The first parse returns these values as JSON text, so this check only runs on the rare body
    with a text value that resembles one of them.
    """

    def has_nested_value(fields: dict[str, Field], raw: Column) -> Column:
        json_types = (
            F.schema_of_variant(raw[name]) for name in _get_text_fields(fields)
        )
        return any_of(json_type.rlike("^(OBJECT|ARRAY)") for json_type in json_types)

    def body_has_nested_value(envelope: Column) -> Column:
        root = _root(resource, envelope)
        found = has_nested_value(resource.fields, root)
        if resource.array:
            found |= F.exists(
                root[resource.array],
                lambda line: has_nested_value(resource.line_fields, line),
            )
        return found

    floats_as_arrays = _replace_numbers(F.col("body"), "[]", kept_digits="+")
    variant_envelope = _envelope(
        _build_body_schema(resource, "variant"), floats_as_arrays
    )
    return F.exists(F.array(variant_envelope), body_has_nested_value)


def _rejection_reason(
    resource: Resource, envelope: Column, payload: Column, errors: Column
) -> Column:
    def has_flag(name: str) -> Column:
        return F.array_contains(errors[name], True)

    parse_failed = ~_is_fully_parsed(envelope, _build_body_schema(resource))
    too_long = has_flag("too_long")
    has_non_string = F.when(has_flag("doubtful"), _has_non_string_value(resource))
    if resource.key_width:
        too_long |= TextField(resource.key_width).is_too_long(F.col("request_key"))
    return first_true_name(
        no_key=F.isnull("request_key") if resource.root else F.lit(False),
        malformed=F.when(parse_failed, ~is_valid_json()),
        bad_shape=parse_failed | has_flag("no_object"),
        bad_value=has_flag("unreadable") | has_non_string,
        too_long=too_long,
        **{name: is_violated(payload) for name, is_violated in resource.rules.items()},
    )


@cache
def _build_parse_steps(resource: Resource) -> dict[str, Column]:
    """Return the columns that ``parse_responses`` adds, in dependency order."""
    envelope, root, payload, errors = map(
        F.col, ("_envelope", "_root", "_payload", "_faults")
    )
    return {
        "_envelope": _envelope(_build_body_schema(resource)),
        "_root": _root(resource, envelope),
        "_payload": _cast_payload(resource, root),
        "_faults": _faults(resource, root, payload),
        "_checked": payload.withField(
            "reason", _rejection_reason(resource, envelope, payload, errors)
        ),
    }
