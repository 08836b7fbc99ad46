"""Test formulas against known values and independent reference computations."""

import math
from datetime import datetime
from fractions import Fraction

import numpy as np
import pytest
from pytest import approx

from lanecost.functions import exact_sums, formatting, numeric, timestamps
from lanecost.functions.columns import with_derived_columns
from lanecost.functions.draws import (
    RandomStream,
    unnormalized_poisson_cdf,
    unit_poisson_quantile,
)
from lanecost.functions.geodesy import (
    EQUATORIAL_RADIUS_KM,
    FLATTENING,
    with_geodesic_km,
)
from lanecost.sources.tables import create_small_dataframe
from tests.builders import values

# The unparseable strings are intentionally malformed.
TIMESTAMP_PARSE_CASES = {
    "2018-01-01": datetime(2018, 1, 1),
    "2018-01-01 10:20": datetime(2018, 1, 1, 10, 20),
    "2018-01-01T10:20:30.9999999999Z  ": datetime(2018, 1, 1, 10, 20, 30),
    "2018-01-01T22:00:00-03:00": datetime(2018, 1, 2, 1),
    "2018-01-01 02:00+05:30 ": datetime(2017, 12, 31, 20, 30),
    "2018-01-01 10:00:00-00:30": datetime(2018, 1, 1, 10, 30),
    "2018-01-02 00:00+14:59": datetime(2018, 1, 1, 9, 1),
    "2018-01-02 00:00+15:00": None,
    "2017-10-15 00:30:00": datetime(2017, 10, 15, 0, 30),
    "2016-02-29            ": datetime(2016, 2, 29),
    **dict.fromkeys(
        [
            "2018-02-29",
            "2018-01",
            "2018-1-1",
            " 2018-01-01",
            "2018-01-01\n",
            "2018-01-01Z",
            "",
            "x",
            None,
        ]
    ),
    **dict.fromkeys(
        [
            "2018-01-01 24:00",
            "2018-01-01 10",
            "2018-01-01 10:00:60",
            "0000-00-00 00:00:00",
            "01/02/2018",
        ]
    ),
}


def test_timestamp_parsing_is_strict(spark):
    df = create_small_dataframe(spark, zip(TIMESTAMP_PARSE_CASES), "text string")
    assert values(df, timestamps.parse_timestamp("text")) == list(
        TIMESTAMP_PARSE_CASES.values()
    )


def test_floor_days_uses_24_hour_days_across_dst_transition(spark):
    start = datetime(2017, 10, 15)
    ends = [
        datetime(2017, 10, 14, 23),
        datetime(2017, 10, 15, 23, 59, 59),
        datetime(2017, 10, 16),
        None,
    ]
    df = create_small_dataframe(
        spark, [(start, end) for end in ends], "due timestamp_ntz, done timestamp_ntz"
    )
    assert values(df, timestamps.floor_days("due", "done")) == [-1, 0, 1, None]


def test_amounts_round_half_away_from_zero(spark):
    amounts_df = create_small_dataframe(
        spark, zip([1.005, -0.125, 12345678.9, -0.001, None]), "x double"
    )
    expected = ["BRL 1.01", "BRL -0.13", "BRL 12345678.90", "BRL 0.00", None]
    assert values(amounts_df, formatting.format_money("x")) == expected
    assert values(amounts_df, formatting.format_percent("x"))[:2] == [
        "100.50%",
        "-12.50%",
    ]
    assert values(amounts_df, numeric.to_cents("x"))[1:] == [-13, 1234567890, 0, None]


def test_exact_means_do_not_depend_on_partitioning(spark):
    numbers = (np.random.default_rng(1).normal(size=3000) * 50).tolist()
    parts_df = with_derived_columns(
        create_small_dataframe(spark, zip(numbers), "x double"),
        parts=exact_sums.split_exactly("x"),
    )
    mean_expr = exact_sums.mean_of_parts(exact_sums.sum_parts("parts"), "count(x)")
    (result,) = {
        values(parts_df.repartition(num_partitions), mean_expr)[0]
        for num_partitions in (1, 2, 7)
    }
    assert result == approx(
        float(sum(map(Fraction, numbers)) / len(numbers)), rel=1e-15
    )


def compute_distances(spark, pairs):
    points_df = create_small_dataframe(
        spark, pairs, "a double, b double, c double, d double"
    )
    return values(with_geodesic_km(points_df, "km", ("a", "b"), ("c", "d")), "km")


def test_geodesic_matches_known_arc_lengths(spark):
    endpoints = [(0, 1), (1, 0), (90, 0), (0, 361), (0, 180)]
    expected = [111.319491, 110.574389, 10001.965729, 111.319491, 20003.931459]
    assert compute_distances(
        spark, [(0, 0, *endpoint) for endpoint in endpoints]
    ) == approx(expected, abs=1e-6)


def test_geodesic_is_zero_for_coincident_points_and_null_for_invalid_coordinates(spark):
    pairs = [
        (-23.5, -46.6, -23.5, -46.6),
        (5, -180, 5, 180),
        (90, 0, 90, 77),
        (0, 0, 90.1, 0),
        (0, None, 1, 1),
    ]
    assert compute_distances(spark, pairs) == [0, 0, 0, None, None]


def test_geodesic_matches_numerical_integration_and_is_symmetric(spark):
    rng = np.random.default_rng(2)
    lengths = np.concatenate(
        [10 ** rng.uniform(-1, 4.25, 150), rng.uniform(19_500, 19_900, 150)]
    )
    start = np.radians(
        [
            rng.uniform(-55, 55, 300),
            rng.uniform(-180, 180, 300),
            rng.uniform(25, 155, 300),
        ]
    )
    squared_eccentricity = FLATTENING * (2 - FLATTENING)

    def compute_increment(state):
        lat, _, azimuth = state
        w = 1 - squared_eccentricity * np.sin(lat) ** 2
        d_lng = np.sin(azimuth) * np.sqrt(w) / (EQUATORIAL_RADIUS_KM * np.cos(lat))
        d_lat = (
            np.cos(azimuth)
            * w**1.5
            / (EQUATORIAL_RADIUS_KM * (1 - squared_eccentricity))
        )
        return np.array([d_lat, d_lng, d_lng * np.sin(lat)]) * lengths / 2000

    end = start
    for _ in range(2000):
        k1 = compute_increment(end)
        k2 = compute_increment(end + k1 / 2)
        k3 = compute_increment(end + k2 / 2)
        end = end + (k1 + 2 * k2 + 2 * k3 + compute_increment(end + k3)) / 6
    forward_distances = compute_distances(
        spark, np.degrees([*start[:2], *end[:2]]).T.tolist()
    )
    assert forward_distances == approx(lengths, rel=5e-8)
    assert (
        compute_distances(spark, np.degrees([*end[:2], *start[:2]]).T.tolist())
        == forward_distances
    )


@pytest.mark.parametrize("mean", [0.2, 1.0, 29.0, 31.0, 90.0, 5000.0, 1e6])
def test_poisson_draws_match_theoretical_cdf(spark, mean):
    stream = RandomStream("test")
    cdf_df = with_derived_columns(
        spark.range(1), table=unnormalized_poisson_cdf(f"{mean}D")
    )
    draw_expr = (
        unit_poisson_quantile(stream.uniform("n"))
        if mean == 1
        else stream.poisson(f"{mean}D", "table", "n")
    )
    observed = (
        np.bincount(
            values(cdf_df, f"explode(transform(sequence(1, 50000), n -> {draw_expr}))")
        )
        / 50_000
    )
    expected = [
        math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        for k in range(len(observed))
    ]
    assert np.abs(np.cumsum(observed - expected)).max() < 0.008


def test_normal_draws_are_standard_and_streams_are_independent(spark):
    draws_a, draws_b = (
        values(spark.range(50_000), RandomStream(stream_name).normal("id"))
        for stream_name in "ab"
    )
    assert np.quantile(draws_a, [0.025, 0.5, 0.8413]) == approx([-1.96, 0, 1], abs=0.04)
    assert abs(np.corrcoef(draws_a, draws_b)[0, 1]) < 0.02
