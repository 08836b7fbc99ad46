"""Test geometric medians and warehouse planning against brute-force implementations."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pytest import approx

from lanecost.operators.siting.medians import compute_geometric_medians
from lanecost.operators.siting.network import (
    NetworkStudy,
    compute_network_savings,
    build_stock_plan,
)
from lanecost.operators.siting.sites import propose_warehouse_sites
from lanecost.plans.workspaces import open_workspace
from lanecost.plans.siting import queries
from lanecost.sources.schemas import INPUT_SCHEMAS
from lanecost.sources.tables import create_small_dataframe
from tests.builders import facts, table
from tests.compare import assert_same_rows, collect_plan_metrics


def grid_search_min_mean_distance(points):
    """Minimize the mean distance by coarse-to-fine grid search, which converges because the objective is convex."""
    best = points.mean()
    radius = np.abs(points - points.mean()).max()
    steps = np.linspace(-1, 1, 13)
    for _ in range(40):
        grid = (best + radius * (steps[:, None] + 1j * steps)).ravel()
        best = grid[np.abs(grid[:, None] - points).mean(axis=1).argmin()]
        radius = radius * 0.6
    return np.abs(points - best).mean()


def test_median_spread_is_within_one_percent_of_optimum(spark):
    rng = np.random.default_rng(9)

    def sample_cluster(count, centre, stddev):
        return list(
            centre + stddev * (rng.normal(size=count) + 1j * rng.normal(size=count))
        )

    points_by_prefix = [
        [-46.6 - 23.1j] * 7,
        [0j, 3 + 4j],
        [0j, 0j, 0j, 1 + 0j, 1j],
        [0j, 10 + 1j, 1 + 10j],
        sample_cluster(12, -46 - 23j, 0.01) + [0j, 46 + 23j],
        sample_cluster(50, 0j, 0.001)
        + sample_cluster(49, 100 + 50j, 0.001)
        + sample_cluster(30, 100j / 2, 0.001),
        sample_cluster(4000, -40 - 10j, 0.05) + sample_cluster(100, 0j, 10),
    ]
    invalid_rows = [
        (0, 91.0, 0.0),
        (0, 0.0, -181.0),
        (0, None, 0.0),
        (None, 0.0, 0.0),
        (99, 95.0, 0.0),
    ]
    rows = [
        (prefix, point.imag, point.real)
        for prefix, points in enumerate(points_by_prefix)
        for point in points
    ]
    medians = sorted(
        compute_geometric_medians(
            create_small_dataframe(
                spark, rows + invalid_rows, INPUT_SCHEMAS["geolocation"]
            )
        ).collect()
    )
    assert medians[0] == (0, 7, -23.1, -46.6, 0, 0)
    for median, points in zip(medians, map(np.array, points_by_prefix), strict=True):
        assert median.point_count == len(points)
        assert median.median_spread == approx(
            np.abs(points - complex(median.lng, median.lat)).mean()
        )
        assert median.centroid_spread == approx(np.abs(points - points.mean()).mean())
        assert median.median_spread <= 1.01 * grid_search_min_mean_distance(points)


def test_medians_converge_for_two_equal_sized_clusters(spark):
    """Aggregating the distant cluster into one point biases a coarse estimate towards it, for any grid centre."""
    rng = np.random.default_rng(12)
    points_by_prefix = np.array([0, 0, 1, 1]) * (1 + 0.7j) + 0.03 * (
        rng.normal(size=(300, 4, 2)) @ [1, 1j]
    )
    rows = [
        (prefix, point.imag, point.real)
        for prefix, points in enumerate(points_by_prefix)
        for point in points
    ]
    medians = sorted(
        compute_geometric_medians(
            create_small_dataframe(spark, rows, INPUT_SCHEMAS["geolocation"])
        ).collect()
    )
    for median, points in zip(medians, points_by_prefix, strict=True):
        assert median.median_spread <= 1.01 * grid_search_min_mean_distance(points)


@pytest.mark.parametrize("rounds", [1, 50])
def test_sites_match_item_level_k_means(spark, tiny_dir, rounds):
    facts_df = open_workspace(spark, tiny_dir).facts()
    items = facts_df.select(
        "customer_lat", "customer_lng", "customer_state", "distance_km"
    ).toPandas()
    lat = np.radians(items.customer_lat)
    lng = np.radians(items.customer_lng)
    points = np.column_stack(
        [np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)]
    )

    def compute_centroid(mask):
        return points[mask].sum(axis=0) / np.linalg.norm(points[mask].sum(axis=0))

    top_states = sorted(
        items.customer_state.value_counts().items(),
        key=lambda pair: (-pair[1], pair[0]),
    )[:8]
    sites = np.array(
        [compute_centroid(items.customer_state == state) for state, _ in top_states]
    )
    for _ in range(rounds):
        nearest = (points @ sites.T).argmax(axis=1)
        sites = np.array(
            [
                compute_centroid(nearest == n) if (nearest == n).any() else site
                for n, site in enumerate(sites)
            ]
        )
    nearest = (points @ sites.T).argmax(axis=1)

    for n, row in enumerate(
        sorted(propose_warehouse_sites(facts_df, max_rounds=rounds).collect())
    ):
        x, y, z = sites[n]
        site_km = 6371 * np.arccos((points[nearest == n] @ sites[n]).clip(-1, 1))
        position = np.degrees([np.arcsin(z), np.arctan2(y, x)])
        current_km = items.distance_km[nearest == n]
        assert row == approx(
            (n + 1, *position, len(site_km), site_km.mean(), current_km.mean()),
            abs=1e-3,
        )


def test_null_customer_state_yields_no_sites(spark):
    assert (
        propose_warehouse_sites(facts(spark, {"customer_state": None})).collect() == []
    )


def test_recommended_network_is_optimal_and_stocks_profitable_products(spark):
    rng = np.random.default_rng(5)
    # Customers lie along the equator. No quote matches CC exactly, and the first rate band starts above 0 km.
    state_lngs = {"AA": 0.0, "BB": 10.0, "CC": 13.0}
    item_counts = {"AA": 90, "BB": 60, "CC": 30}
    quotes = {"AA": (900.0, 4.0), "BB": (40.0, 60.0), "cc": (1.0, 1.0)}
    rates = [(100, 5.0, 1.0, 0.5), (800, 9.0, 2.0, 0.7), (1500, 20.0, 1.0, 0.2)]
    weights_g = {"p0": 500, "p1": 3000, "p2": 1000, "p3": 200, "p4": 0, "p5": None}
    rows = []
    for state in (state for state, count in item_counts.items() for _ in range(count)):
        product, seller_lng = rng.choice(
            list(weights_g), p=[0.4, 0.3, 0.1, 0.05, 0.1, 0.05]
        ), rng.uniform(-8, 4)
        route = dict(
            customer_lng=state_lngs[state],
            seller_lng=seller_lng,
            distance_km=abs(state_lngs[state] - seller_lng) * 111,
        )
        rows.append(dict(route, customer_state=state, product_id=str(product)))

    def compute_leg_costs(km, kg):
        _, base, per_kg, bulk_per_kg = max(
            (band for band in rates if band[0] <= km), default=(0, 0, 0, 0)
        )
        return base + per_kg * kg, bulk_per_kg * kg

    def evaluate_network(open_states):
        costs = {state: quotes.get(state, (900.0, 60.0)) for state in open_states}
        totals = defaultdict(lambda: np.zeros(3))
        for customer_lng, seller_lng, km, _, product in (
            row.values() for row in rows if weights_g[row["product_id"]]
        ):
            site, kg = (
                min(
                    open_states, key=lambda state: abs(state_lngs[state] - customer_lng)
                ),
                weights_g[product] / 1000,
            )
            outbound_km, inbound_km = (
                np.radians(abs(state_lngs[site] - lng)) * 6371
                for lng in (customer_lng, seller_lng)
            )
            totals[site, product] += (
                1,
                compute_leg_costs(km, kg)[0] - compute_leg_costs(outbound_km, kg)[0],
                compute_leg_costs(inbound_km, kg)[1],
            )
        stock_plan = [
            (
                list(state_lngs).index(site) + 1,
                product,
                int(item_count),
                gross_saving,
                haul_cost,
                costs[site][1],
                net,
            )
            for (site, product), (item_count, gross_saving, haul_cost) in totals.items()
            if (net := gross_saving - haul_cost - costs[site][1]) > 0
        ]
        return (
            sum(entry[-1] for entry in stock_plan)
            - sum(running_cost for running_cost, _ in costs.values()),
            stock_plan,
        )

    plans = {
        size: max(map(evaluate_network, combinations(state_lngs, size)))
        for size in (1, 2, 3)
    }
    study = NetworkStudy.prepare(
        facts(spark, *rows),
        table(
            spark,
            "products",
            *(
                dict(product_id=key, product_weight_g=weight)
                for key, weight in weights_g.items()
            ),
        ),
        create_small_dataframe(
            spark,
            [(state, *quote) for state, quote in quotes.items()],
            INPUT_SCHEMAS["warehouse_costs"],
        ),
        create_small_dataframe(spark, rates, INPUT_SCHEMAS["haul_rates"]),
    )
    networks_df = compute_network_savings(study, facts(spark, *rows))
    best_size = max(plans, key=plans.get)
    expected = [
        (size, net, size == best_size, net > 0)
        for size, (net, _) in plans.items()
        for _ in range(size)
    ]
    actual_df = networks_df.select(
        "warehouse_count", "network_net_monthly", "is_recommended", "beats_threshold"
    )
    assert_same_rows(actual_df.collect(), expected)
    assert 0 < len(plans[best_size][1]) < 4 * best_size
    assert_same_rows(build_stock_plan(study).collect(), plans[best_size][1])


def test_network_search_avoids_cross_join_of_networks_and_products(spark):
    site_costs_df = spark.range(1, 9).selectExpr(
        "int(id) AS site_no", "1D AS monthly_running_cost"
    )
    demand_df = spark.range(3000).selectExpr(
        "string(id div 3) AS product_id",
        "transform(sequence(0, 7), n -> int((id + 3 * n) % 8 + 1)) AS preference",
        "id % 4 + 1 AS items",
        "transform(sequence(0, 7), n -> double(pmod(hash(id, n), 9))) AS saved",
        "array_repeat(2D, 8) AS hauled",
    )
    study = NetworkStudy(site_costs_df, demand_df, 1.0, [3.0] * 8)
    assert max(collect_plan_metrics(study.best_networks(), "numOutputRows")) < 10 * 3000
    grouped_stock = study.stock(range(1, 256)).groupBy("network", "site_no")
    totals = {
        row[:2]: row[2:]
        for row in grouped_stock.sum(
            "stocking_cost", "item_count", "net_saving"
        ).collect()
    }
    best_network_sites = study.best_networks().collect()
    assert len(best_network_sites) == 36
    for site in best_network_sites:
        assert (
            3 * site.stocked_products,
            site.items_served,
            site.saving_monthly,
        ) == totals[site.network, site.site_no]


def test_stock_plan_generates_rows_only_for_recommended_network(spark):
    site_costs_df = spark.range(1, 9).selectExpr(
        "int(id) AS site_no", "1D AS monthly_running_cost"
    )
    demand_df = spark.range(1000).selectExpr(
        *("string(id) AS product_id", "sequence(1, 8) AS preference", "1L AS items"),
        *("array_repeat(9D, 8) AS saved", "array_repeat(2D, 8) AS hauled"),
    )
    stock_plan_df = build_stock_plan(
        NetworkStudy(site_costs_df, demand_df, 1.0, [3.0] * 8)
    )
    assert max(collect_plan_metrics(stock_plan_df, "numOutputRows")) == 1000
    assert stock_plan_df.groupBy("site_no", "net_saving").count().collect() == [
        (1, 4.0, 1000)
    ]


def test_network_results_are_empty_without_sites(spark):
    null_state_df = facts(spark, {"customer_state": None})
    empty_tables = (
        table(spark, name) for name in ("products", "warehouse_costs", "haul_rates")
    )
    study = NetworkStudy.prepare(null_state_df, *empty_tables)
    assert (
        compute_network_savings(study, null_state_df).collect()
        == build_stock_plan(study).collect()
        == []
    )


def test_stock_plan_prunes_price_and_outcome_columns(spark, tmp_path, monkeypatch):
    def raise_with_requested_columns(spark, data_dir, *columns, reread):
        raise InterruptedError(set(columns))

    monkeypatch.setattr(queries, "fact_columns", raise_with_requested_columns)
    with pytest.raises(InterruptedError) as exc_info:
        queries.warehouse_stock_plan(spark, str(tmp_path))
    assert exc_info.value.args[0].isdisjoint(
        {"price", "freight_value", "is_problem_order"}
    )
