"""Check that sketch estimates stay within their documented error bounds."""

from collections import Counter

from pyspark.sql import functions as F

from orderloom import TableStore
from orderloom.operators.bloom import build_bloom_filter, probe_bloom_filter
from orderloom.plans import sketches
from orderloom.sources.store import write_table
from tests.support.payload_model import fold
from tests.support.rows import group_rows, read_rows, collect_rows, values
from tests.support.sync_model import SyncModel
from tests.support.world import World


def test_customers_and_orders_per_item(spark, data_dir, tmp_path):
    headers = {
        header["id"]: header for header in read_rows(data_dir, "document_header")
    }
    orders_by_item_period = group_rows(
        [
            header | {"group": (line["item_id"], period)}
            for line in read_rows(data_dir, "document_detail")
            if line["item_id"] is not None
            and (header := headers.get(line["document_id"]))
            and fold(header["doc_type"]) == "order"
            and header["create_date"]
            for period in (f"{header['create_date']:%Y-%m}", "all")
        ],
        "group",
    )
    result_df = sketches.approx_customers_per_item(spark, data_dir, str(tmp_path))
    assert values(result_df, "item_id", "period") == sorted(orders_by_item_period)
    for row in collect_rows(result_df):
        orders = orders_by_item_period[row["item_id"], row["period"]]
        customers = {fold(order["trading_partner_code"]) for order in orders} - {None}
        assert row["line_count"] == len(orders)
        for column, exact in (
            ("customers", len(customers)),
            ("orders", len(group_rows(orders, "id"))),
        ):
            assert abs(row[column] - exact) <= (max(1, exact * 0.05) if exact else 0)

    sketches_df = TableStore(spark, str(tmp_path)).read("item_reach_sketches")
    merged_twice_df = sketches.estimate_item_reach(sketches_df.unionByName(sketches_df))
    estimate_columns = ("item_id", "period", "customers", "orders")
    assert values(merged_twice_df, *estimate_columns) == values(
        result_df, *estimate_columns
    )


def test_merging_large_sketches_is_idempotent(spark, sample_root, tmp_path):
    test_customers_and_orders_per_item(spark, str(sample_root / "sf0.1"), tmp_path)


def assert_quantiles_hold(spark, data_dir):
    def get_group_key(line):
        line_type = fold(line["line_type"])
        return line["item_id"], (
            line_type.upper() if line_type in ("input", "output") else "ORDER"
        )

    lines = read_rows(data_dir, "document_detail")
    valid_lines = [
        line for line in lines if line["item_id"] is not None and (line["qty"] or 0) > 0
    ]
    groups = group_rows(valid_lines, get_group_key)
    result_df = sketches.approx_line_quantity_quantiles(spark, data_dir)
    assert values(result_df, "item_id", "line_kind") == sorted(groups)
    for row in collect_rows(result_df):
        quantities = [line["qty"] for line in groups[row["item_id"], row["line_kind"]]]
        assert row["line_count"] == len(quantities)
        assert (row["min_qty"], row["max_qty"]) == (min(quantities), max(quantities))
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert row[column] in quantities
            assert sum(qty < row[column] for qty in quantities) <= (
                quantile + 0.005
            ) * len(quantities)
            assert sum(qty <= row[column] for qty in quantities) >= (
                quantile - 0.005
            ) * len(quantities)


def test_quantiles_within_error_bounds(spark, data_dir):
    assert_quantiles_hold(spark, data_dir)


def test_quantiles_with_varied_group_sizes_and_large_quantities(spark, tmp_path):
    scenario = World()
    for group_size in [*range(1, 130), 199, 200, 201, 499, 500, 501, 999, 1001, 60_000]:
        for index in range(group_size):
            scenario.line(
                None, None, group_size, qty=f"{index * 7919 % group_size}.00001"
            )
    for last_digit in range(10):
        scenario.line(None, None, 0, qty=f"99999999999999.9999{last_digit}")
    assert_quantiles_hold(spark, scenario.write(tmp_path))


def assert_hot_keys_hold(spark, data_dir):
    rows_by_resource = group_rows(
        collect_rows(sketches.approx_hot_request_keys(spark, data_dir)), "resource"
    )
    for resource in ("item", "recipe"):
        responses = read_rows(data_dir, f"{resource}_responses")
        keys_by_seq = {row["seq"]: row["request_key"] for row in responses}
        call_counts = Counter(
            fold(key) for key in keys_by_seq.values() if key is not None
        )
        hot_keys = {
            key
            for key, count in call_counts.items()
            if count * 100 >= call_counts.total()
        }
        assert hot_keys <= {row["call_key"] for row in rows_by_resource[resource]}
        for row in rows_by_resource[resource]:
            assert (
                row["total_calls"]
                == call_counts.total()
                <= call_counts[row["call_key"]] * 200
            )
            assert (
                abs(row["estimated_calls"] - call_counts[row["call_key"]]) * 200
                <= call_counts.total()
            )


def test_detects_hot_keys(spark, data_dir):
    assert_hot_keys_hold(spark, data_dir)


def test_detects_early_hot_keys_followed_by_long_tail(spark, tmp_path):
    scenario = World()
    for key in [f"HOT{index % 40}" for index in range(8000)] + list(
        map(str, range(12_000))
    ):
        scenario.response("item_responses", key, None)
    assert_hot_keys_hold(spark, scenario.write(tmp_path))


def test_known_order_screen_within_error_bounds(spark, data_dir):
    model = SyncModel(data_dir)
    screened_df = sketches.approx_known_order_screen(spark, data_dir)
    assert values(screened_df, "order_key") == sorted(
        (key,) for key in model.reported()
    )
    detected_new_keys = {
        key for (key,) in values(screened_df.filter("NOT maybe_known"), "order_key")
    }
    new_keys = model.discover()
    assert (
        detected_new_keys <= new_keys
        and len(new_keys - detected_new_keys) <= len(new_keys) * 0.02 + 3
    )


def test_large_bloom_filter_within_size_and_error_bounds(spark, tmp_path):
    keys_df = spark.range(400_000).withColumn("key", F.concat(F.lit("so"), "id"))
    bloom_df = write_table(
        str(tmp_path),
        "filter",
        build_bloom_filter(keys_df.filter("id < 200000"), "key"),
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) <= 4 * 200_000
    )
    hits_df = probe_bloom_filter(keys_df, "key", bloom_df, "hit").filter("hit")
    assert hits_df.filter("id < 200000").count() == 200_000
    assert hits_df.filter("id >= 200000").count() < 200
