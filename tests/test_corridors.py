"""Test corridor rankings against known results and sketch estimates against exact values."""

import math

import pytest
from pytest import approx

from lanecost.operators import corridor_detail, corridors
from lanecost.plans.workspaces import open_workspace
from lanecost.sources.reports import CORRIDOR_SCHEMA
from lanecost.sources.schemas import CORRIDOR_KEY
from lanecost.sources.tables import create_small_dataframe
from tests.builders import facts


def make_corridor_report(spark, ratios, item_counts=None):
    rows = [
        (f"c{n:02d}", "AA", item_counts[n] if item_counts else 5, 1.0, ratio, 0.0)
        for n, ratio in enumerate(ratios)
    ]
    return create_small_dataframe(spark, rows, CORRIDOR_SCHEMA)


def test_corridor_requires_non_null_keys_and_at_least_five_items(spark):
    rows = [
        *(
            {"order_id": "one", "order_item_id": n, "cost_pct_of_order": None}
            for n in range(5)
        ),
        *[{"customer_state": "aa"}] * 4,
        *[{"product_category_name": None}] * 5,
    ]
    assert corridors.corridor_summary(facts(spark, *rows)).collect() == [
        ("lamps", "AA", 5, 10.0, None, 0.0)
    ]


def test_ranks_are_consecutive_with_nulls_last_and_ties_broken_by_name(spark):
    ratios = [None, *(float(n % 7) for n in range(40))]
    expected = sorted(
        range(41), key=lambda n: (ratios[n] is None, -(ratios[n] or 0), n)
    )
    ranked = corridors.rank_corridors(make_corridor_report(spark, ratios)).collect()
    assert [
        (row.cost_rank, int(row.product_category_name[1:])) for row in ranked
    ] == list(enumerate(expected, 1))
    assert (
        corridors.get_top_corridors(make_corridor_report(spark, ratios)).collect()
        == ranked[:10]
    )


def test_state_summary_weights_corridors_equally(spark):
    assert corridors.summarize_states(
        make_corridor_report(spark, [1.0, 0.2], [5, 95])
    ).collect() == [("AA", 2, 100, 0.6)]


@pytest.mark.parametrize(
    "ratios, cutoff, worst",
    [([*range(1, 11), None], 9.1, 1), ([0.1] * 10, 0.1, 10), ([None], None, 0)],
)
def test_worst_corridors_are_at_or_above_interpolated_cutoff(
    spark, ratios, cutoff, worst
):
    assert corridors.count_corridors(make_corridor_report(spark, ratios)).first() == (
        approx(cutoff),
        len(ratios),
        worst,
    )
    assert (
        corridors.get_worst_corridors(make_corridor_report(spark, ratios)).count()
        == worst
    )


def test_approx_quantiles_have_rank_error_within_half_a_percent(spark, odd_dir):
    large_corridor_df = spark.range(60_000).selectExpr(
        "'large'", "'AA'", "exp(sin(id) * 5)"
    )
    df = (
        open_workspace(spark, odd_dir)
        .facts()
        .select(*CORRIDOR_KEY, "cost_pct_of_order")
        .union(large_corridor_df)
    )
    groups = {
        key: group.cost_pct_of_order
        for key, group in df.toPandas().groupby(CORRIDOR_KEY)
        if len(group) >= 5
    }
    estimates = corridor_detail.approx_ratio_quantiles(df).collect()
    assert {row[:2] for row in estimates} == set(groups)
    for row in estimates:
        ratios = sorted(groups[row[:2]].dropna())
        assert row.value_count == len(ratios)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            low = math.floor((quantile - 0.005) * len(ratios))
            high = math.ceil((quantile + 0.005) * len(ratios))
            assert ratios[max(low, 1) - 1] <= estimate <= ratios[high - 1]


def test_approx_distinct_counts_deduplicate_ids_across_corridors(spark, odd_dir):
    id_columns = ["order_id", "customer_id", "seller_id"]
    facts_df = open_workspace(spark, odd_dir).facts()
    facts_pdf = (
        facts_df.select(*CORRIDOR_KEY, *id_columns)
        .toPandas()
        .dropna(subset=CORRIDOR_KEY)
    )
    groups = {
        **{("corridor", *key): group for key, group in facts_pdf.groupby(CORRIDOR_KEY)},
        **{
            ("state", None, state): group
            for state, group in facts_pdf.groupby("customer_state")
        },
        ("total", None, None): facts_pdf,
    }
    estimates = corridor_detail.approx_distinct_counts(facts_df).collect()
    assert {row[:3] for row in estimates} == set(groups)
    for row in estimates:
        assert row.item_count == len(groups[row[:3]])
        assert list(row[4:]) == approx(
            list(groups[row[:3]][id_columns].nunique()), rel=0.05, abs=2
        )
