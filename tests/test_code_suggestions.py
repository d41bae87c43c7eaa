"""Tests for item code suggestions against a brute-force pairwise comparison."""

import random
from collections import Counter

from orderloom.plans.audits import suggest_item_codes
from tests.support.payload_model import fold
from tests.support.rows import assert_same_rows
from tests.support.sync_model import SyncModel
from tests.support.world import World, make_order_line


def is_one_edit_apart(first, second):
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(left != right for left, right in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def assert_all_neighbours_are_found(spark, data_dir):
    model = SyncModel(data_dir)
    stored_keys = sorted(set(model.items) - {None})
    lines = [
        line for order in model.current("order").values() for line in order["lines"]
    ]
    expected = []
    for key, count in Counter(fold(line["stock_code"]) for line in lines).items():
        if key is not None and key not in stored_keys:
            candidates = [code for code in stored_keys if is_one_edit_apart(key, code)]
            expected.append(
                {
                    "item_key": key,
                    "line_count": count,
                    "candidates": len(candidates),
                    "suggested_key": candidates[0] if candidates else None,
                    "suggested_id": (
                        model.item(candidates[0])["id"] if candidates else None
                    ),
                }
            )
    assert_same_rows(suggest_item_codes(spark, data_dir), expected)


def test_suggestions_match_brute_force(spark, data_dir):
    assert_all_neighbours_are_found(spark, data_dir)


def test_similar_codes_with_repeated_and_multibyte_characters(spark, tmp_path):
    scenario, rng = World(), random.Random(5)

    def generate_code(min_length):
        return "".join(rng.choices("AÉ 🛏", k=rng.randrange(min_length, 6)))

    for stored_code in ["A", *(generate_code(3).rjust(2, "A") for _ in range(150))]:
        if stored_code.strip():
            scenario.item(stored_code)
    scenario.order(
        "SO1", *(make_order_line(index, generate_code(0)) for index in range(400))
    )
    assert_all_neighbours_are_found(spark, scenario.write(tmp_path))
