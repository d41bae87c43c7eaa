"""Test the recipe graph jobs against brute-force reference implementations."""

import random
from collections import Counter
from decimal import Decimal
from functools import cache

import pytest

from orderloom import plain_sql
from orderloom.plans import recipes
from orderloom.plans.net_requirements import plan_net_requirements
from orderloom.plans.production import job_component_demand
from tests.support.payload_model import fold
from tests.support.rows import (
    assert_equals_sql,
    assert_same_rows,
    group_rows,
    collect_rows,
    run_sql,
    values,
)
from tests.support.sync_model import SyncModel, demand
from tests.support.world import World


@pytest.fixture(scope="module")
def tangled_dir(tmp_path_factory):
    """Write many small random graphs and a long chain connecting a long cycle to a short one."""
    scenario, rng = World(), random.Random(3)
    for graph in range(60):
        codes = [f"G{graph}-{index}" for index in range(9)]
        for index, code in enumerate(codes[:7]):
            candidates = codes if graph % 2 else codes[index + 1 :]
            components = rng.choices([*candidates, None], k=rng.randrange(4))
            quantities = [1, 2, 0.25, 0, None]
            lines = [
                (name and name.lower(), rng.choice(quantities)) for name in components
            ]
            scenario.recipe(code, *lines, recipe_yield=rng.choice([1, 1, 3, None]))
            scenario.item(code, is_active=rng.choice([True, False, None]))
            scenario.job(
                f"J{code}", code, rng.choice([2.5, None]), active=rng.random() < 0.7
            )
    chain = rng.sample([f"C{index}" for index in range(22)], 22)
    for index, code in enumerate(chain[:-1]):
        scenario.recipe(
            code, (chain[index + 1], 2), *([(chain[0], 1)] if index == 12 else [])
        )
    scenario.recipe(chain[-1], (chain[-2], 1))
    scenario.item(chain[-1], is_active=False)
    return scenario.write(tmp_path_factory.mktemp("tangled"))


@pytest.fixture(params=["tangled_dir", "sample_dir"])
def graph_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("job", [recipes.recipe_levels, recipes.recipe_cycles])
def test_job_matches_reference_sql_on_cyclic_graphs(spark, tangled_dir, job):
    assert_equals_sql(
        job(spark, tangled_dir), tangled_dir, plain_sql.load_job_sql(job.__name__)
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_skewed_product_with_large_recipe_is_expanded_across_partitions(
    spark, tmp_path
):
    scenario = World()
    scenario.recipe("BED", *((f"PART{number}", 1) for number in range(300)))
    for number in range(200):
        scenario.job(f"J{number}", "BED")
    demand_df = job_component_demand(spark, scenario.write(tmp_path))
    rows = values(
        demand_df.selectExpr("*", "spark_partition_id() AS task"),
        "task",
        "job_key",
        "pos",
    )
    assert len(rows) == len({row[1:] for row in rows}) == 60_000
    assert max(Counter(partition_id for partition_id, *_ in rows).values()) < 30_000


def test_explosion_matches_path_enumeration(spark, graph_dir):
    adjacency = {
        key: [
            (
                fold(line["stock_code"]),
                float(line["quantity_required"] / recipe["recipe_yield"]),
            )
            for line in recipe["lines"]
            if line["stock_code"] is not None
            and min(line["quantity_required"] or 0, recipe["recipe_yield"] or 0) > 0
        ]
        for key, recipe in SyncModel(graph_dir).current("recipe").items()
    }

    def enumerate_paths(path, factor):
        for component, weight in adjacency[path[-1]]:
            if component in path:
                yield None, 0, 0
            elif adjacency.get(component):
                yield from enumerate_paths([*path, component], factor * weight)
            else:
                yield component, factor * weight, len(path)

    expected = {}
    for product in adjacency:
        paths_by_material = group_rows(enumerate_paths([product], 1.0), 0)
        for material, paths in (
            paths_by_material.items() if None not in paths_by_material else []
        ):
            _, factors, depths = zip(*paths)
            expected[product, material] = (
                pytest.approx(sum(factors)),
                len(paths),
                max(depths),
            )
    result = recipes.explode_recipes(spark, graph_dir)
    rows = values(
        result, "product_key", "material_key", "qty_per_unit", "paths", "max_depth"
    )
    assert rows == [(*pair, *expected[pair]) for pair in sorted(expected)]


def test_paths_are_counted_without_enumeration(spark, tmp_path):
    scenario = World()
    for level in range(12):
        scenario.recipe(f"L{level}", *[(f"L{level + 1}", 1)] * 10, recipe_yield=10)
    root_df = recipes.explode_recipes(spark, scenario.write(tmp_path)).filter(
        "product_key = 'l0'"
    )
    (row,) = collect_rows(root_df)
    assert (row["qty_per_unit"], row["paths"], row["max_depth"]) == (
        pytest.approx(1),
        10**12,
        12,
    )


def test_inactive_component_impact_matches_breadth_first_search(spark, graph_dir):
    model = SyncModel(graph_dir)
    adjacency = {
        key: {fold(line["stock_code"]) for line in recipe["lines"]} - {None}
        for key, recipe in model.current("recipe").items()
    }
    active_jobs = [job for job in model.current("job").values() if job["active"]]
    jobs_by_product = group_rows(active_jobs, lambda job: fold(job["stock_code"]))
    expected = []
    for product in adjacency:
        job_totals = {
            "product_key": product,
            "active_jobs": len(jobs_by_product[product]),
            "job_quantity": sum(
                job["quantity"] or Decimal(0) for job in jobs_by_product[product]
            ),
        }
        visited, frontier, depth = {product}, {product}, 0
        while frontier:
            frontier = {
                code for parent in frontier for code in adjacency.get(parent, ())
            } - visited
            visited, depth = visited | frontier, depth + 1
            items = {code: model.item(code) or {} for code in frontier}
            inactive = [
                code for code, item in items.items() if item.get("is_active") is False
            ]
            expected += [
                job_totals | {"component_key": code, "depth": depth}
                for code in inactive
            ]
    assert_same_rows(recipes.inactive_component_impact(spark, graph_dir), expected)


def test_net_requirements_match_recursive_reference(spark, data_dir):
    model = SyncModel(data_dir)
    current_recipes = model.current("recipe")
    cyclic_keys = run_sql(data_dir, plain_sql.load_job_sql("recipe_cycles"))[
        "item_key"
    ].to_pylist()
    states = dict.fromkeys(current_recipes, "usable") | dict.fromkeys(
        cyclic_keys, "loop"
    )
    lines = [
        (recipe, line)
        for recipe in current_recipes.values()
        for line in recipe["lines"]
    ]
    where_used = group_rows(lines, lambda pair: fold(pair[1]["stock_code"]))
    direct_demand, supply = Counter(), Counter()
    for header in model.tables()[1]:
        for line in (
            model.lines[header["id"]] if fold(header["status"]) == "released" else []
        ):
            code = fold(model.item_by_id.get(line["item_id"], {}).get("code"))
            open_qty = (
                0
                if line["qty"] is None
                else max(0, line["qty"] - (line["action_qty"] or 0))
            )
            type_pair = fold(header["doc_type"]), fold(line["line_type"])
            if type_pair == ("workorder", "output"):
                supply[code, fold(line["to_location"] or "")] += open_qty
            elif type_pair[0] == "order" or type_pair == ("workorder", "input"):
                direct_demand[code, fold(line["from_location"] or "")] += open_qty

    @cache
    def compute_requirements(code, warehouse):
        dependent_qty = 0
        for recipe, line in where_used[code]:
            net_qty = (
                0
                if recipe["key"] in cyclic_keys
                else compute_requirements(recipe["key"], warehouse)[-1]
            )
            required_qty = net_qty < 10**14 and demand(
                line["quantity_required"], recipe["recipe_yield"], net_qty
            )
            dependent_qty += max(0, required_qty or 0)
        direct_qty = direct_demand[code, warehouse]
        supply_qty = supply[code, warehouse]
        return (
            direct_qty,
            dependent_qty,
            supply_qty,
            max(0, direct_qty + dependent_qty - supply_qty),
        )

    codes, warehouses = map(set, zip(*direct_demand, *supply))
    expected = [
        (
            code,
            warehouse,
            states.get(code, "none"),
            *compute_requirements(code, warehouse),
        )
        for code in (codes | set(where_used)) - {None}
        for warehouse in warehouses
        if any(compute_requirements(code, warehouse))
    ]
    assert values(plan_net_requirements(spark, data_dir), "*") == sorted(expected)
