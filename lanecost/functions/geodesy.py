"""Great-circle and geodesic distance calculations."""

from pyspark.sql import DataFrame

from lanecost.functions.columns import Sql, with_derived_columns, double
from lanecost.functions.numeric import safe_divide

# The WGS-84 ellipsoid.
EQUATORIAL_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563
POLE_TO_POLE_KM = 20003.931458625

MEAN_RADIUS_KM = 6371.0

_RADIUS = double(EQUATORIAL_RADIUS_KM)
_F = double(FLATTENING)
_E2 = double(FLATTENING * (2 - FLATTENING))
_SECOND_HARMONIC = "_gap_cos * (2 * _mid * _mid - 1)"

Point = tuple[Sql, Sql]
# Intermediate columns computed in one projection for use in later projections.
Stage = dict[str, Sql]


def is_valid_coordinate(lat: Sql, lng: Sql) -> Sql:
    """Check that both values are non-null and latitude is in [-90, 90]. Longitude wraps, so it is unbounded."""
    return f"({lat} IS NOT NULL AND {lng} IS NOT NULL AND {lat} >= -90 AND {lat} <= 90)"


def unit_vector(lat: Sql, lng: Sql) -> Sql:
    """Convert a coordinate to an ``[x, y, z]`` array on the unit sphere."""
    lat, lng = f"radians({lat})", f"radians({lng})"
    return f"array(cos({lat}) * cos({lng}), cos({lat}) * sin({lng}), sin({lat}))"


def squared_chord(a: Sql, b: Sql) -> Sql:
    """Return the squared Euclidean distance between unit vectors, which increases with great-circle distance."""
    return (
        "("
        + " + ".join(f"pow({a}[{axis}] - {b}[{axis}], 2)" for axis in range(3))
        + ")"
    )


def great_circle_km(chord_squared: Sql) -> Sql:
    """Convert a ``squared_chord`` value to great-circle distance using the Earth's mean radius."""
    return (
        f"(2 * {double(MEAN_RADIUS_KM)} * asin(least(sqrt({chord_squared}) / 2, 1D)))"
    )


def with_geodesic_km(
    df: DataFrame, output_col: str, start: Point, end: Point
) -> DataFrame:
    """Add the geodesic distance on the WGS-84 ellipsoid, or null if either coordinate is invalid.

    Uses Vincenty's series (1975), with Newton's method in place of the unbounded iteration. One
    step plus a second-order correction gives twelve digits of accuracy (eight at 19,900 km), so the
    solution is a fixed expression in generated code. This is cheaper than shuffling items to join a
    table of distinct routes. Every term is symmetric, so swapping the points gives an identical result.
    """
    columns = df.columns
    for stage in (
        *_latitude_stages(start, end),
        *_newton_stages(),
        *_ellipsoid_stages(),
    ):
        df = with_derived_columns(df, **stage)
    distance = f"if({is_valid_coordinate(*start)} AND {is_valid_coordinate(*end)}, {_length_km()}, NULL)"
    # The explode blocks predicate pushdown on the distance. Otherwise, a downstream filter would
    # inline every intermediate column at each reference, and the expression would grow exponentially.
    return df.selectExpr(
        *(f"`{column}`" for column in columns),
        f"explode(array({distance})) AS {output_col}",
    )


def _latitude_stages(start: Point, end: Point) -> list[Stage]:
    """Compute the reduced latitudes, the longitude difference and its initial estimate on the auxiliary sphere."""
    (lat1, lng1), (lat2, lng2) = start, end
    lng_diff_deg = f"abs({lng1} % 360 - {lng2} % 360) % 360"
    cos_product = (
        f"cos(_beta1) * cos(_beta2) * int(abs({lat1}) < 90 AND abs({lat2}) < 90)"
    )
    return [
        {
            "_beta1": f"atan((1 - {_F}) * tan(radians({lat1})))",
            "_beta2": f"atan((1 - {_F}) * tan(radians({lat2})))",
            "_lng_gap": f"radians(least({lng_diff_deg}, 360 - {lng_diff_deg}))",
        },
        {
            "_sines": "sin(_beta1) * sin(_beta2)",
            "_cosines": cos_product,
            "_hav_latitude": "pow(sin((_beta1 - _beta2) * 0.5D), 2)",
            "_guess": f"least(_lng_gap / sqrt(1 - {_E2} * ({cos_product})), pi())",
        },
    ]


def _great_circle(lng_diff: str) -> Stage:
    """Compute the arc and equatorial azimuth for a longitude difference on the auxiliary sphere."""
    haversine = f"least(_hav_latitude + _cosines * pow(sin({lng_diff} * 0.5D), 2), 1D)"
    sin_arc = f"2 * sqrt({haversine} * (1 - {haversine}))"
    return {
        f"{lng_diff}_arc": f"2 * asin(sqrt({haversine}))",
        f"{lng_diff}_sin": sin_arc,
        f"{lng_diff}_cos": f"1 - 2 * {haversine}",
        f"{lng_diff}_azimuth_sin": f"least({safe_divide(f'_cosines * sin({lng_diff})', sin_arc)}, 1D)",
    }


def _turn(lng_diff: str) -> Sql:
    """Return the derivative of the azimuth's sine with respect to the longitude difference."""
    return safe_divide(
        f"_cosines * cos({lng_diff}) - pow({lng_diff}_azimuth_sin, 2) * {lng_diff}_cos",
        f"{lng_diff}_sin",
    )


def _longitude_derivative(lng_diff: str, azimuth_sin_derivative: Sql) -> Sql:
    """Return the derivative of the ellipsoidal longitude with respect to the auxiliary longitude difference."""
    return f"1 - {_F} * (pow({lng_diff}_azimuth_sin, 2) + {lng_diff}_arc * {azimuth_sin_derivative})"


def _newton_stages() -> list[Stage]:
    residual = f"_lng_gap - _guess + {_F} * _guess_azimuth_sin * _guess_arc"
    refined = f"least(_guess + {safe_divide(residual, _longitude_derivative('_guess', _turn('_guess')))}, pi())"
    return [_great_circle("_guess"), {"_gap": refined}, _great_circle("_gap")]


def _ellipsoid_stages() -> list[Stage]:
    """Compute Vincenty's series terms and the longitude residual after the Newton step."""
    azimuth_cos2 = "(1 - pow(_gap_azimuth_sin, 2))"
    arc_series = f"_gap_arc + _c * _gap_sin * (_mid + _c * {_SECOND_HARMONIC})"
    return [
        {
            "_mid": f"_gap_cos - {safe_divide('2 * _sines', azimuth_cos2)}",
            "_k": f"1 - 2 / (1 + sqrt(1 + {azimuth_cos2} * ({_E2} / (1 - {_E2}))))",
            "_c": f"{_F} / 16 * {azimuth_cos2} * (4 + {_F} * (4 - 3 * {azimuth_cos2}))",
            "_turn": _turn("_gap"),
        },
        {
            "_b": "_k * (1 - 0.375D * _k * _k)",
            "_miss": f"_lng_gap - _gap + (1 - _c) * {_F} * _gap_azimuth_sin * ({arc_series})",
        },
    ]


def _length_km() -> Sql:
    """Return the refined geodesic length, with a second-order correction for the longitude residual."""
    third_harmonic = "_mid * (4 * _gap_sin * _gap_sin - 3) * (4 * _mid * _mid - 3)"
    delta_sigma = f"_b * _gap_sin * (_mid + _b / 4 * ({_SECOND_HARMONIC} - _b / 6 * {third_harmonic}))"
    length = f"(1 - {_F}) * (1 + _k * _k / 4) / (1 - _k) * (_gap_arc - {delta_sigma})"
    correction = f"_miss * (_gap_azimuth_sin + _turn / 2 * {safe_divide('_miss', _longitude_derivative('_gap', '_turn'))})"
    return f"least({_RADIUS} * ({length} + {correction}), {double(POLE_TO_POLE_KM)})"
