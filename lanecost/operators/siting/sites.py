"""Warehouse site selection using spherical k-means.

Items delivered to the same location always share a cluster, so they are pre-aggregated by location.
Each iteration scans the locations and collects only the per-site vector sums to the driver.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from lanecost.functions.columns import (
    Sql,
    with_derived_columns,
    double,
    comma_separated,
    named_columns,
)
from lanecost.functions.geodesy import great_circle_km, squared_chord, unit_vector
from lanecost.operators.facts import CUSTOMER_POINT
from lanecost.sources.scratch import materialize
from lanecost.sources.tables import create_small_dataframe

SITE_COUNT = 8
MAX_ITERATIONS = 50

Vector = tuple[float, float, float]
# The unit vectors of one set of sites, ordered by site number.
Network = list[Vector]

_VECTOR_SUM = (
    "array(sum(items * place[0]), sum(items * place[1]), sum(items * place[2]))"
)
# A centroid shift below this (a few micrometres) means the cluster assignments are unchanged.
_CONVERGENCE_TOLERANCE = 1e-12


def aggregate_demand_by_location(facts: DataFrame) -> DataFrame:
    """Aggregate item count and current distance by customer location and state, and add the ``place`` unit vector."""
    locations = facts.groupBy(*CUSTOMER_POINT, "customer_state").agg(
        *named_columns(items="count(*)", current_km="sum(distance_km)")
    )
    return materialize(
        with_derived_columns(locations, place=unit_vector(*CUSTOMER_POINT)), "demand"
    )


def choose_initial_sites(demand: DataFrame, site_count: int) -> Network:
    """Return the demand-weighted centroids of the top states by item count, largest first."""
    states = demand.filter("customer_state IS NOT NULL").groupBy("customer_state")
    ranked_states = states.agg(
        *named_columns(size="sum(items)", pull=_VECTOR_SUM)
    ).orderBy(desc("size"), "customer_state")
    return [
        _normalize_vector(state.pull) or (1.0, 0.0, 0.0)
        for state in ranked_states.take(site_count)
    ]


def with_nearest_site(places: DataFrame, networks: Sequence[Network]) -> DataFrame:
    """Return the nearest ``site_no`` and ``site_km`` per location and ``network``. Ties go to the lowest site number."""
    candidates = places.selectExpr(
        "*", f"posexplode({networks_to_sql(networks)}) AS (network, sites)"
    )
    return with_derived_columns(
        with_derived_columns(
            candidates,
            chords=f"transform(sites, site -> {squared_chord('site', 'place')})",
        ),
        site_no="int(array_position(chords, array_min(chords)))",
        site_km=great_circle_km("array_min(chords)"),
    ).drop("sites", "chords")


def settle(
    demand: DataFrame, networks: Sequence[Network], max_rounds: int = MAX_ITERATIONS
) -> list[Network]:
    """Run k-means until convergence or ``max_rounds``. Each iteration updates all networks in a single pass."""
    networks = [list(network) for network in networks]
    for _ in range(max_rounds):
        vector_sums = (
            with_nearest_site(demand, networks)
            .groupBy("network", "site_no")
            .agg(*named_columns(pull=_VECTOR_SUM))
        )
        max_shift = 0.0
        for network, site_no, vector_sum in vector_sums.collect():
            old_centroid = networks[network][site_no - 1]
            networks[network][site_no - 1] = new_centroid = (
                _normalize_vector(vector_sum) or old_centroid
            )
            max_shift = max(max_shift, math.dist(old_centroid, new_centroid))
        if max_shift < _CONVERGENCE_TOLERANCE:
            break
    return networks


def build_site_table(demand: DataFrame, networks: Sequence[Network]) -> DataFrame:
    """Return one row per ``network`` and ``site_no``, with latitude and longitude in degrees."""
    rows = [
        (
            index,
            site_no,
            math.degrees(math.atan2(z, math.hypot(x, y))),
            math.degrees(math.atan2(y, x)),
        )
        for index, network in enumerate(networks)
        for site_no, (x, y, z) in enumerate(network, 1)
    ]
    return create_small_dataframe(
        demand.sparkSession, rows, "network int, site_no int, lat double, lng double"
    )


def propose_warehouse_sites(
    facts: DataFrame, site_count: int = SITE_COUNT, max_rounds: int = MAX_ITERATIONS
) -> DataFrame:
    """Return candidate sites with their item count, mean distance to customers and mean current shipping distance."""
    demand = aggregate_demand_by_location(facts)
    initial_sites = choose_initial_sites(demand, site_count)
    networks = settle(demand, [initial_sites], max_rounds) if initial_sites else []
    site_stats = (
        with_nearest_site(demand, networks)
        .groupBy("site_no")
        .agg(
            *named_columns(
                item_count="sum(items)",
                avg_site_km="sum(items * site_km) / sum(items)",
                avg_current_km="sum(current_km) / sum(items)",
            )
        )
    )
    return (
        build_site_table(demand, networks)
        .drop("network")
        .join(site_stats, "site_no", "left")
        .fillna(0, ["item_count"])
    )


def _normalize_vector(pull: Sequence[float]) -> Vector | None:
    norm = math.hypot(*pull)
    return tuple(component / norm for component in pull) if norm else None


def networks_to_sql(networks: Sequence[Network]) -> Sql:
    """Render the networks as a nested SQL array literal."""

    def to_literal(value) -> Sql:
        return (
            double(value)
            if isinstance(value, float)
            else f"array({comma_separated([to_literal(element) for element in value])})"
        )

    return f"cast({to_literal(networks)} AS array<array<array<double>>>)"
