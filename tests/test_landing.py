"""Tests for response file ingestion. The corrupt records are synthetic."""

import json
from datetime import date, datetime

from orderloom.sources.landing import load_response_files, read_response_store
from tests.support.rows import assert_same_rows, values

BODIES = [None, "", "  ", 'a "quote"\r\nand\\ lines ', "寝具 🛏", '{"order": {}}']
CORRUPT_RECORDS = [
    '{"resource": "order", "seq": 90, "fetched_at": "2025-01-0',
    '{"resource": "order", "fetched_at": "2025-01-01T00:00:00"}',
    '{"resource": "order", "seq": 91, "fetched_at": "yesterday"}',
    '{"resource": "../order", "seq": 92, "fetched_at": "2025-01-01T00:00:00"}',
    "",
]


def response(resource, seq, body):
    return {
        "resource": resource,
        "seq": seq,
        "request_key": body,
        "http_status": 200 if seq % 2 else None,
        "status_text": None,
        "body": body,
        "fetched_at": datetime(2024, 9, 8, 0, 30, 0, seq * 123457),
    }


def land(path, responses, raw_lines=()):
    lines = [
        json.dumps(record, default=datetime.isoformat, ensure_ascii=False)
        for record in responses
    ]
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join([*raw_lines, *lines]), encoding="utf-8")


def test_load_preserves_responses_and_is_idempotent(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    store_dir = str(tmp_path / "store")
    orders = [response("order", seq, body) for seq, body in enumerate(BODIES)]
    land(tmp_path / "landing/first.jsonl", orders + orders[:2], CORRUPT_RECORDS)
    load_response_files(spark, landing_dir, store_dir)
    items = [response("item", 1, "{}")]
    land(tmp_path / "landing/second.jsonl", orders[:1] + items)

    for _ in range(2):
        summary_df = load_response_files(spark, landing_dir, store_dir)
        assert values(summary_df, *summary_df.columns) == [
            ("item", date(2024, 9, 8), 1, 1, 1, 0, 2),
            ("order", date(2024, 9, 8), 9, 6, 3, 1, sum(map(len, BODIES[1:]))),
        ]
        assert_same_rows(
            read_response_store(spark, store_dir).drop("fetch_date"), orders + items
        )
        quarantined_df = spark.read.parquet(f"{store_dir}/unreadable")
        assert values(quarantined_df, "line") == sorted(
            (line,) for line in CORRUPT_RECORDS
        )
    assert (tmp_path / "store/responses/resource=item/fetch_date=2024-09-08").is_dir()
