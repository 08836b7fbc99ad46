"""Warehouse network optimization: which regional sites to open and which products to stock in each.

A network is a subset of the candidate sites, and each item is assigned to the open site nearest its
customer. Stocking a product there replaces the direct parcel from the seller with a bulk haul to the
site and a shorter parcel delivery, at the carrier's rates. A site stocks the products whose savings
exceed the stocking cost. The search is exhaustive and runs on product-region aggregates, not items.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr

from lanecost.functions.columns import (
    Sql,
    with_derived_columns,
    double,
    comma_separated,
    named_columns,
)
from lanecost.functions.geodesy import great_circle_km, squared_chord, unit_vector
from lanecost.operators.facts import CUSTOMER_POINT, SELLER_POINT
from lanecost.operators.partitioning import repartition_for_compute
from lanecost.operators.policy.baseline import compute_dataset_span
from lanecost.operators.policy.thresholds import Scenario, scenario_impact
from lanecost.operators.scalars import with_scalars
from lanecost.operators.siting import network_trials, sites
from lanecost.sources.scratch import materialize

_AMOUNT_COLUMNS = [
    "item_count",
    "parcel_saved",
    "haul_cost",
    "stocking_cost",
    "net_saving",
]

# Pickle ``network_trials`` by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(network_trials)


@dataclass(frozen=True)
class NetworkStudy:
    """Costs and savings of each candidate site. A ``network`` is a bitmask with bit ``n - 1`` set if site ``n`` is open.

    ``sites`` has one row per site with its cost quotes. ``demand`` has one row per product and region
    (customers with the same ranking of sites by distance), with per-site arrays of savings and haul costs.
    """

    sites: DataFrame
    demand: DataFrame
    months: float
    stocking_costs: list[float]

    @classmethod
    def prepare(
        cls,
        facts: DataFrame,
        products: DataFrame,
        quotes: DataFrame,
        rates: DataFrame,
        site_count: int = sites.SITE_COUNT,
    ) -> "NetworkStudy":
        """Locate the candidate sites and compute shipping costs from each for all items with a known weight."""
        locations = sites.aggregate_demand_by_location(facts)
        initial_sites = sites.choose_initial_sites(locations, site_count)
        positions = sites.settle(locations, [initial_sites])[0] if initial_sites else []
        site_quotes = materialize(
            _join_site_quotes(locations, positions, quotes), "sites"
        )
        months = compute_dataset_span(facts).first().dataset_months
        stocking_costs = [
            site.monthly_stocking_cost * months
            for site in site_quotes.orderBy("site_no").collect()
        ]
        return cls(
            site_quotes,
            materialize(_aggregate_demand(facts, products, rates, positions), "demand"),
            months,
            stocking_costs,
        )

    def stock(self, networks: range) -> DataFrame:
        """Return one row per given network, open site and product with a positive net saving."""
        ranked_sites = (
            f"preference[{rank}]" for rank in range(len(self.stocking_costs))
        )
        nearest_open = comma_separated(
            [
                *(f"if({_is_site_open(site)}, {site}, NULL)" for site in ranked_sites),
                "int(NULL)",
            ]
        )
        assigned = with_derived_columns(
            self.demand.withColumn("network", _explode_networks(networks)),
            site_no=f"coalesce({nearest_open})",
        )
        site_products = assigned.groupBy("network", "site_no", "product_id").agg(
            *named_columns(
                item_count="sum(items)",
                parcel_saved="sum(saved[site_no - 1])",
                haul_cost="sum(hauled[site_no - 1])",
            )
        )
        stocking_cost = (
            f"{_double_array_sql(map(double, self.stocking_costs))}[site_no - 1]"
        )
        savings = with_derived_columns(
            site_products,
            stocking_cost=stocking_cost,
            net_saving="parcel_saved - haul_cost - stocking_cost",
        )
        return savings.filter("round(net_saving, 4) > 0")

    def best_networks(self) -> DataFrame:
        """Return the sites of the network with the highest monthly net saving for each warehouse count.

        The best network overall is recommended if its net saving is positive. Ties go to the smallest.
        """
        networks = range(1, 2 ** len(self.stocking_costs))
        months = double(self.months)
        site_savings = (
            self._trials()
            .groupBy("network", "site_no")
            .agg(
                *named_columns(
                    stocked_products="sum(products)",
                    items_served="sum(items)",
                    saving_monthly=f"sum(net_saving) / {months}",
                )
            )
        )
        open_sites = self.sites.withColumn(
            "network", _explode_networks(networks)
        ).filter(_is_site_open("site_no"))
        # From here on there is one row per network and site, about a thousand for eight sites.
        candidates = with_derived_columns(
            open_sites.join(site_savings, ["network", "site_no"], "left").fillna(
                0, site_savings.columns
            ),
            warehouse_count="bit_count(network)",
            network_net_monthly="sum(saving_monthly - monthly_running_cost) OVER (PARTITION BY network)",
        )
        sort_order = "round(network_net_monthly, 4) DESC, warehouse_count, network"
        ranked = with_derived_columns(
            candidates,
            place=f"rank() OVER (PARTITION BY warehouse_count ORDER BY {sort_order})",
            is_recommended=f"network_net_monthly > 0 AND rank() OVER (ORDER BY {sort_order}) = 1",
        )
        return ranked.filter("place = 1").drop("place")

    def _trials(self) -> DataFrame:
        """Compute partial aggregates of ``stock`` for all networks, without a row per network and product.

        Each product has one entry per region, and the number of regions depends only on the sites.
        """
        gains = "zip_with(saved, hauled, (s, h) -> s - h) AS gains"
        regions = repartition_for_compute(
            self.demand.selectExpr("product_id", "preference", "items", gains),
            "product_id",
        )
        products = regions.groupBy("product_id").agg(
            *named_columns(
                regions="collect_list(struct(preference, items, gains))",
                best_case="sum(greatest(array_max(gains), 0))",
            )
        )
        # Prune products that would be unprofitable even if every region used its best site.
        candidates = products.filter(
            f"best_case > {double(min(self.stocking_costs, default=0))}"
        ).select("regions")
        compute_site_totals = partial(
            network_trials.site_totals, stocking_costs=self.stocking_costs
        )
        return candidates.mapInArrow(compute_site_totals, network_trials.TOTALS_SCHEMA)


def compute_network_savings(
    study: NetworkStudy, facts: DataFrame, scenario: Scenario = Scenario()
) -> DataFrame:
    """Compare the best network of each size with the net gain from restricting free shipping, one row per site."""
    threshold_impact = scenario_impact(facts, scenario).selectExpr(
        "net_monthly AS threshold_net_monthly"
    )
    comparison = with_scalars(study.best_networks().drop("network"), threshold_impact)
    other_columns = [name for name in comparison.columns if name != "warehouse_count"]
    beats_threshold = "network_net_monthly > threshold_net_monthly AS beats_threshold"
    return comparison.selectExpr("warehouse_count", *other_columns, beats_threshold)


def build_stock_plan(study: NetworkStudy) -> DataFrame:
    """Return the products to stock at each recommended site, with amounts totalled over the dataset's period."""
    recommended = study.best_networks().filter("is_recommended").first()
    networks = (
        range(recommended.network, recommended.network + 1) if recommended else range(0)
    )
    return study.stock(networks).select("site_no", "product_id", *_AMOUNT_COLUMNS)


def _join_site_quotes(
    locations: DataFrame, positions: sites.Network, quotes: DataFrame
) -> DataFrame:
    """Join each site to the quote for its top state by item count, falling back to the highest quoted costs."""
    assigned = sites.with_nearest_site(locations, [positions]).filter(
        "customer_state IS NOT NULL"
    )
    states = (
        assigned.groupBy("site_no", "customer_state")
        .agg(*named_columns(items="sum(items)"))
        .groupBy("site_no")
    )
    states = states.agg(
        *named_columns(
            warehouse_state="min_by(customer_state, struct(-items, customer_state))"
        )
    )
    site_locations = (
        sites.build_site_table(locations, [positions])
        .drop("network")
        .join(states, "site_no", "left")
    )
    cost_columns = ["monthly_running_cost", "monthly_stocking_cost"]
    max_costs = quotes.selectExpr(
        *(f"max({cost}) AS highest_{cost}" for cost in cost_columns)
    )
    return with_scalars(
        site_locations.join(quotes, "warehouse_state", "left"), max_costs
    ).selectExpr(
        *site_locations.columns,
        *(f"coalesce({cost}, highest_{cost}, 0D) AS {cost}" for cost in cost_columns),
    )


def _aggregate_demand(
    facts: DataFrame, products: DataFrame, rates: DataFrame, positions: sites.Network
) -> DataFrame:
    # Safe to collect: the rate table has one row per distance band regardless of data volume.
    bands = rates.orderBy("from_km").collect()
    band_starts = [band.from_km for band in bands]
    parcel_charges = [
        "0D",
        *(
            f"{double(band.parcel_base)} + {double(band.parcel_per_kg)} * kg"
            for band in bands
        ),
    ]
    bulk_charges = ["0D", *(f"{double(band.bulk_per_kg)} * kg" for band in bands)]

    def build_site_distances_sql(point: tuple[str, str]) -> Sql:
        distance = great_circle_km(squared_chord("site", "place"))
        site_distances = (
            f"transform({sites.networks_to_sql([positions])}[0], site -> {distance})"
        )
        return f"transform(array({unit_vector(*point)}), place -> {site_distances})[0]"

    weights = products.filter("product_weight_g > 0").selectExpr(
        "product_id", "product_weight_g / 1000 AS kg"
    )
    items = with_derived_columns(
        facts.join(weights, "product_id"),
        today=_lookup_band_charge("distance_km", band_starts, parcel_charges),
        deliveries=build_site_distances_sql(CUSTOMER_POINT),
        hauls=build_site_distances_sql(SELLER_POINT),
    )
    item_costs = with_derived_columns(
        items,
        preference="sort_array(transform(deliveries, (km, n) -> struct(km, n + 1 AS site_no))).site_no",
        saved=f"transform(deliveries, km -> today - {_lookup_band_charge('km', band_starts, parcel_charges)})",
        hauled=f"transform(hauls, km -> {_lookup_band_charge('km', band_starts, bulk_charges)})",
    )
    sum_exprs = {
        name: _double_array_sql(f"sum({name}[{n}])" for n in range(len(positions)))
        for name in ("saved", "hauled")
    }
    return item_costs.groupBy("product_id", "preference").agg(
        *named_columns(items="count(*)", **sum_exprs)
    )


def _lookup_band_charge(km: Sql, band_starts: list[int], charges: list[Sql]) -> Sql:
    """Build a SQL binary search for the charge of a distance's band. ``charges[0]`` applies below the first band."""
    if not band_starts:
        return f"({charges[0]})"
    middle = len(band_starts) // 2 + 1
    left_branch = _lookup_band_charge(km, band_starts[: middle - 1], charges[:middle])
    return f"if({km} < {band_starts[middle - 1]}, {left_branch}, {_lookup_band_charge(km, band_starts[middle:], charges[middle:])})"


def _explode_networks(networks: range) -> Column:
    return explode(
        expr(f"cast(array({comma_separated(list(map(str, networks)))}) AS array<int>)")
    )


def _is_site_open(site_no: Sql) -> Sql:
    return f"getbit(network, {site_no} - 1) = 1"


def _double_array_sql(values: Iterable[Sql]) -> Sql:
    return f"cast(array({comma_separated(list(values))}) AS array<double>)"
