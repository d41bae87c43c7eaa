"""Test that the models beat their baselines on the test set without data leakage."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from orderloom import TableStore
from orderloom.plans.learning.cancellation import predict_order_cancellation
from orderloom.plans.learning.forecast import forecast_manufactured_demand
from orderloom.plans.learning.item_category import predict_item_category
from tests.support.rows import group_rows, collect_rows, values
from tests.support.world import World


@pytest.fixture
def large_dir(sample_root):
    return str(sample_root / "sf0.1")


def reported(spark, out_dir, table):
    (row,) = collect_rows(TableStore(spark, str(out_dir)).read(table))
    return row


def test_category_accuracy(spark, large_dir, tmp_path):
    splits = group_rows(
        collect_rows(predict_item_category(spark, large_dir, str(tmp_path))), "split"
    )
    majority_class = Counter(
        row["category_key"] for row in splits["train"]
    ).most_common(1)[0][0]
    test_rows = splits["test"]
    accuracy = sum(
        row["predicted_key"] == row["category_key"] for row in test_rows
    ) / len(test_rows)
    baseline = sum(majority_class == row["category_key"] for row in test_rows) / len(
        test_rows
    )
    assert accuracy >= 0.85
    assert reported(spark, tmp_path, "category_accuracy") == pytest.approx(
        {
            "test_items": len(test_rows),
            "accuracy": accuracy,
            "baseline_accuracy": baseline,
        }
    )


def test_held_out_categories_do_not_leak_into_training(spark, tmp_path):
    scenario = World()
    for index in range(1, 41):
        word, category = ("mattress", "Matt ") if index % 2 else ("pillow", "ACC")
        scenario.item(
            None, category if index % 5 else "SECRET", id=index, description=word
        )
    scenario.item(None, " ", id=50, description="MATTRESS")
    result = predict_item_category(spark, scenario.write(tmp_path))
    columns = ("split", "category_key", "predicted_key", "predicted_manufactured")
    assert set(values(result, *columns)) == {
        ("train", "matt", "matt", True),
        ("train", "acc", "acc", False),
        ("test", "secret", "matt", True),
        ("test", "secret", "acc", False),
        ("unlabelled", None, "matt", True),
    }
    assert all(0.5 <= confidence <= 1 for (confidence,) in values(result, "confidence"))


@pytest.mark.parametrize(
    ("category", "prediction"), [(None, (None, None)), ("RAW", ("raw", 1.0))]
)
def test_category_model_handles_empty_or_single_row_training_set(
    spark, tmp_path, category, prediction
):
    scenario = World()
    scenario.item(None, category)
    result = predict_item_category(spark, scenario.write(tmp_path))
    assert values(result, "predicted_key", "confidence") == [prediction]


def test_large_vocabulary_is_not_truncated(spark, tmp_path):
    scenario = World()
    for pair in range(70_000):
        for item_id in (5 * pair, 5 * pair + 1):
            scenario.item(None, "AB"[pair % 2], id=item_id, description=f"word{pair}")
    predict_item_category(spark, scenario.write(tmp_path / "in"), str(tmp_path / "out"))
    assert reported(spark, tmp_path / "out", "category_accuracy")["accuracy"] == 1


def test_cancellation_auc(spark, large_dir, tmp_path):
    scores = collect_rows(predict_order_cancellation(spark, large_dir, str(tmp_path)))
    assert all(0 <= row["risk"] <= 1 for row in scores)
    rows_by_label = group_rows(group_rows(scores, "split")["test"], "cancelled")
    u_statistic = sum(
        (positive["risk"] > negative["risk"])
        + (positive["risk"] == negative["risk"]) / 2
        for positive in rows_by_label[True]
        for negative in rows_by_label[False]
    )
    auc = u_statistic / len(rows_by_label[True]) / len(rows_by_label[False])
    assert auc >= 0.68
    assert reported(spark, tmp_path, "cancellation_auc")[
        "area_under_roc"
    ] == pytest.approx(auc)


def test_future_labels_do_not_leak_into_cancellation_model(spark, tmp_path):
    def predict_risks(future_status):
        scenario, rng = World(), random.Random(7)
        for index in range(60):
            status = (
                rng.choice(["cancelled ", "COMPLETE"]) if index < 40 else future_status
            )
            created_at = datetime(2024, 9, 22) + timedelta(days=index)
            customer = rng.choice(["A", "B", None])
            scenario.header(
                None,
                status=status,
                create_date=created_at,
                trading_partner_code=customer,
            )
        result = predict_order_cancellation(
            spark, scenario.write(tmp_path / future_status)
        )
        return [risk for _, risk in values(result, "document_id", "risk")]

    assert predict_risks("CANCELLED") == pytest.approx(predict_risks("RELEASED"))


def test_forecast_beats_last_week_baseline(spark, large_dir, tmp_path):
    rows = collect_rows(forecast_manufactured_demand(spark, large_dir, str(tmp_path)))
    error = sum(abs(row["forecast_qty"] - float(row["actual_qty"])) for row in rows)
    assert error <= sum(abs(row["last_week_qty"] - row["actual_qty"]) for row in rows)
    actual = float(sum(row["actual_qty"] for row in rows))
    assert sum(row["forecast_qty"] for row in rows) == pytest.approx(actual, rel=0.3)
    assert reported(spark, tmp_path, "forecast_error")[
        "absolute_error"
    ] == pytest.approx(error)


def test_forecast_trains_on_history_only(spark, tmp_path):
    scenario = World()
    bed = scenario.item("BED", "MATT")
    pillow = scenario.item("PILLOW")
    new_item = scenario.item("NEW", "BASE")
    for created_at, item, qty in [
        (datetime(2024, 12, 16), bed, 4),
        (datetime(2024, 12, 29, 23, 59), bed, 4),
        (datetime(2024, 12, 29), bed, -9),
        (datetime(2024, 12, 29), pillow, 9),
        (None, bed, 9),
        (datetime(2024, 12, 30), bed, 1000),
        (datetime(2024, 12, 30), new_item, 9),
        (datetime(2025, 1, 26, 23, 59), bed, 7),
        (datetime(2025, 1, 27), bed, 9),
    ]:
        scenario.line(scenario.header(None, create_date=created_at), "1", item, qty)
    result = forecast_manufactured_demand(spark, scenario.write(tmp_path))
    assert values(result, *result.columns) == [
        (bed, date(2024, 12, 30) + timedelta(weeks=week), actual, 4, 4.0)
        for week, actual in enumerate([1000, 0, 0, 7])
    ]


def test_forecast_is_robust_to_quantity_and_date_outliers(spark, tmp_path):
    scenario = World()
    bed = scenario.item("BED", "MATT")
    weekly_orders = [
        (datetime(2024, 12, 23) - timedelta(weeks=week), 10) for week in range(16)
    ]
    for created_at, qty in [
        *weekly_orders,
        (datetime(2024, 11, 5), 10**9),
        (datetime(1900, 1, 1), 10),
    ]:
        scenario.line(scenario.header(None, create_date=created_at), "1", bed, qty)
    result = forecast_manufactured_demand(spark, scenario.write(tmp_path))
    assert values(result, "forecast_qty") == [(pytest.approx(10, rel=0.05),)] * 4
