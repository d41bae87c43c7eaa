"""Test payload parsing and validation. All bodies, including corrupted ones, are synthetic."""

import json
import random
from datetime import date
from decimal import Decimal

import pytest

from orderloom.operators.payloads import parse_responses
from orderloom.operators.responses import with_call_key
from orderloom.resources import JOB, ORDER, PARSED_RESOURCES, RECIPE, REPORT
from orderloom.sources.inputs import InputTables
from tests.support import payload_model
from tests.support.rows import collect_rows, values
from tests.support.world import START_TIME, World, make_order_line


def parsed(spark, resource, responses):
    responses_df = spark.createDataFrame(responses, "request_key string, body string")
    return collect_rows(parse_responses(with_call_key(responses_df), resource))


def make_order_body_with_line(fields_json):
    return '{"order": {"order_lines": [{"line_no": 1}, {' + fields_json + "}]}}"


ORDER_BODIES = {
    None: [
        '{"order": {}}',
        ' \n{"order": {"order_lines": null}, "extra": [1]}\n',
        '{"order": {"status": "Open", "status": "Complete"}}',
        '{"order": {"Due_Date": "soon", "due_date": ""}}',
        '{"order": {"customer_name": "[Closed] {Ltd}", "warehouse_code": "CPTM   "}}',
        '{"order": {"customer_name": "{}"}, "_unparsed": "x"}',
        make_order_body_with_line(f'"description": "{"🛏" * 60}"'),
        make_order_body_with_line(
            '"stock_code": "12E3", "description": 12345678901234567890123, "other": 1.5'
        ),
        make_order_body_with_line(f'"unlisted": [{"9" * 2000}, 0.{"9" * 2000}]'),
    ],
    "malformed": [
        None,
        "",
        "  ",
        "<html></html>",
        '{"order": {}',
        '{"order": {}} trailing',
        '{"order": {}}{"order": {}}',
        '{"order": {}}, {"order": {}}',
        '{"order": {}}]}',
        '{"order":{}}],"x":[1',
        '{"order": {}}, {}]}',
        '{}], "values": [{}, {"order": {}}',
        '{"order": {"a": 1e5, 2e5: 1}}',
        make_order_body_with_line('"ordered": 01.5e1'),
        make_order_body_with_line('"ordered": 1.e1'),
        "{'order': {}}",
        '{"order": {"unlisted": NaN}}',
        '{"order": {"status": "Open",}}',
        '{"order": {"order_lines": "not an array"}, "and then": ',
    ],
    "bad_shape": [
        "null",
        "7",
        '"text"',
        '[{"order": {}}]',
        '{"message": "locked"}',
        '{"Order": {}}',
        '{"order": null}',
        '{"order": []}',
        '{"order": ""}',
        '{"order": {"order_lines": ""}}',
        '{"order": {"order_lines": {}}}',
        '{"order": {"order_lines": [1]}}',
        '{"order": {"order_lines": [null], "due_date": "soon"}}',
    ],
    "bad_value": [
        '{"order": {"due_date": "2025-02-30"}}',
        '{"order": {"due_date": "2025-3-1"}}',
        '{"order": {"due_date": "0000-01-01"}}',
        '{"order": {"document_date": 20250301, "warehouse_code": "TOO LONG"}}',
        '{"order": {"customer_name": {"first": "A"}}}',
        make_order_body_with_line('"stock_code": []'),
        make_order_body_with_line('"line_no": "3b"'),
        make_order_body_with_line('"line_no": 1.5'),
        make_order_body_with_line('"line_no": 2147483648'),
        make_order_body_with_line('"ordered": ""'),
        make_order_body_with_line('"ordered": true'),
        make_order_body_with_line('"ordered": "1,000"'),
        make_order_body_with_line('"ordered": 9999999999999.999995'),
        make_order_body_with_line('"ordered": 1e999'),
        make_order_body_with_line('"ordered": "1e999999999999999999999"'),
        make_order_body_with_line('"stock_code": 12E3'),
        make_order_body_with_line('"stock_code": 12.0'),
        make_order_body_with_line('"description": "1.5", "stock_code": -0.0000001'),
    ],
    "too_long": [
        '{"order": {"warehouse_code": " CPTM"}}',
        make_order_body_with_line(f'"description": "{"x" * 61}"'),
    ],
}


@pytest.mark.parametrize("reason", ORDER_BODIES)
def test_order_rejection_reasons(spark, reason):
    rows = parsed(spark, ORDER, [("SO1", body) for body in ORDER_BODIES[reason]])
    reason_by_body = {row["body"]: row["reason"] for row in rows}
    assert reason_by_body == dict.fromkeys(ORDER_BODIES[reason], reason)


@pytest.mark.parametrize(
    ("resource", "key", "body", "reason"),
    [
        (ORDER, None, "", "no_key"),
        (ORDER, "S" * 15 + "  ", '{"order": {}}', None),
        (ORDER, "S" * 16, '{"order": {}}', "too_long"),
        (JOB, "so1_1 ", '{"job": {"job_no": "SO1_1", "active": "0"}}', None),
        (JOB, "SO1_1", '{"job": {"job_no": "SO1_2"}}', "wrong_job"),
        (JOB, "SO1_1", '{"job": {}}', "wrong_job"),
        (JOB, "J", '{"job": {"date_created": "2025-01-01 10:00:00"}}', "bad_value"),
        (RECIPE, "BED", '{"stock_recipe": {"recipe_yield": 0.0004}}', "zero_yield"),
        (RECIPE, "BED", '{"stock_recipe": {"recipe_yield": null}}', None),
        (REPORT, None, '{"any name": []}', None),
        (REPORT, "page", '{"rows": [], "warnings": []}', "bad_shape"),
        (REPORT, "page", '{"rows": null}', "bad_shape"),
        (REPORT, "page", "{}", "bad_shape"),
        (REPORT, "page", '{"rows": []}],"x":[1', "malformed"),
    ],
)
def test_resource_validation_rules(spark, resource, key, body, reason):
    assert parsed(spark, resource, [(key, body)])[0]["reason"] == reason


def test_values_are_cast_without_precision_loss(spark):
    body = (
        '{"order": {"due_date": "2025-03-15T10:00:00", "customer_account_code": 42, "order_lines":'
        ' [{"line_no": "3", "ordered": 1234567890123.123455, "stock_code": true}]}}'
    )
    (order,) = parsed(spark, ORDER, [("SO1", body)])
    (line,) = order["lines"]
    assert (order["due_date"], order["customer_account_code"]) == (
        date(2025, 3, 15),
        "42",
    )
    assert (line["line_no"], line["stock_code"]) == (3, "true")
    assert line["ordered"] == Decimal("1234567890123.12346")


def test_numbers_are_rounded_from_full_precision_for_any_exponent(spark):
    expected_by_literal = {
        "1234567890123.123455e0": "1234567890123.12346",
        "0.000004" + "9" * 37: "0",
        '"1e0002"': "100",
        '"1e-1000"': "0",
        '"1e-999999999"': "0",
        "1e-99999999": "0",
        "0e999999": "0",
        "-5E-6": "-0.00001",
        f"0.{'0' * 1500}25e1501": "2.5",
    }
    prefix = '"description": "a \\": 1e5, b", "ordered": '
    for row in parsed(
        spark,
        ORDER,
        [
            ("SO1", make_order_body_with_line(prefix + literal))
            for literal in expected_by_literal
        ],
    ):
        literal, line = row["body"].rpartition(" ")[2].rstrip("}]"), row["lines"][1]
        assert (row["reason"], line["ordered"]) == (
            None,
            Decimal(expected_by_literal[literal]),
        )
        assert line["description"] == 'a ": 1e5, b'


def random_body(rng, resource):
    root, fields, array_field, line_fields = payload_model.PAYLOAD_SCHEMAS[
        resource.name
    ]
    fuzz_values = [
        None,
        "K",
        "k ",
        "",
        "[x]",
        "x" * 61,
        0,
        1,
        -7,
        "12",
        "2.5",
        True,
        [],
        {"a": 1},
    ]
    fuzz_values += [
        "2025-01-31",
        "2025-01-31T10:00:00",
        "2025-01-31T10:00:00.25",
        "2025-13-01",
        2**31,
    ]
    fuzz_values += [2.5, 1e-7, 1e22]

    def sample_fields(names):
        return {name: rng.choice(fuzz_values) for name in names if rng.random() < 0.25}

    payload = {"job_no": "K"} | sample_fields(fields)
    if array_field:
        lines = [sample_fields(line_fields) for _ in range(rng.randrange(3))]
        payload[array_field] = rng.choice(
            [lines] * 8 + [[rng.choice(fuzz_values)], *fuzz_values[:3]]
        )
    body = json.dumps({root: payload} if root else {"wrapper": payload[array_field]})
    offset = rng.randrange(len(body))
    extra_char = rng.choice('{}[],:"')
    corrupted = [
        body[:offset],
        body[:offset] + body[offset + 1 :],
        body[:offset] + extra_char + body[offset:],
    ]
    return rng.choice([body] * 9 + corrupted)


@pytest.mark.parametrize(
    "resource", PARSED_RESOURCES, ids=lambda resource: resource.name
)
def test_fuzzed_bodies_match_reference_parser(spark, resource):
    rng = random.Random(resource.name)
    for row in parsed(
        spark, resource, [("K", random_body(rng, resource)) for _ in range(4000)]
    ):
        reason, payload = payload_model.parse(resource.name, "K", row["body"])
        assert row["reason"] == reason, row["body"]
        assert payload is None or payload == {
            name: row.get(name, []) for name in payload
        }


def test_invalid_payload_does_not_fall_back_to_older_version(spark, tmp_path):
    scenario = World()
    for order_number in ("BROKEN", "FAILED", "LATE"):
        scenario.order(order_number, make_order_line(1, "BED"))
    scenario.response("order_responses", "broken ", "<html></html>")
    scenario.response("order_responses", "FAILED", '{"order": {}}', http_status=201)
    scenario.order("LATE", at=START_TIME)
    current_df = InputTables(spark, scenario.write(tmp_path)).current(ORDER)
    assert values(current_df, "call_key", "seq") == [("failed", 2), ("late", 3)]
