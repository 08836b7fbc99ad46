"""Geometric median of each postal prefix: the point that minimizes the mean distance to its observations.

A prefix may have any number of points, so they are first aggregated into the cell centroids of a
polar grid around an initial centre. Rings widen geometrically, which limits the summary to a few
thousand rows. Aggregation can only reduce the mean distance, so the summary also gives a lower
bound on the true minimum, against which the solution is validated on all points. A prefix that
fails validation is retried with a finer grid centred on its current solution.
"""

from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from lanecost.errors import NotConvergedError
from lanecost.functions.columns import with_derived_columns, double, named_columns
from lanecost.operators.siting import weiszfeld
from lanecost.sources.scratch import materialize

# Maximum relative gap between the returned point's mean distance and the optimum.
TOLERANCE = 0.01

_SECTORS = 64
_RING_GROWTH = 1.15
# Rings stop below a millionth of the mean distance; closer points share the innermost one.
_INNERMOST_RING = -100
_SOLVER_STEPS = 2_000
_MAX_ATTEMPTS = 5

# Pickle the solver by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(weiszfeld)


def compute_geometric_medians(geolocation: DataFrame) -> DataFrame:
    """Return each prefix's geometric median and its points' mean distances, in degrees, to the median and centroid."""
    points = geolocation.selectExpr(
        "geolocation_zip_code_prefix AS zip_prefix",
        "geolocation_lat AS y",
        "geolocation_lng AS x",
    ).filter("zip_prefix IS NOT NULL AND abs(y) <= 90 AND abs(x) <= 180")
    centres = materialize(_estimate_initial_centres(points), "centres")
    converged = []
    for attempt in range(_MAX_ATTEMPTS):
        medians = materialize(
            _refine_centres(points, centres, fineness=3**attempt), "medians"
        )
        mean_distances = materialize(
            _compute_mean_distances(points, medians), "spreads"
        )
        is_converged = f"median_spread <= floor * {double(1 + TOLERANCE)} + 1e-13"
        converged.append(mean_distances.filter(is_converged))
        centres = mean_distances.filter(f"NOT {is_converged}").select(*centres.columns)
        if centres.isEmpty():
            columns = [
                "zip_prefix",
                "point_count",
                "lat",
                "lng",
                "median_spread",
                "centroid_spread",
            ]
            return reduce(DataFrame.union, converged).select(*columns)
    raise NotConvergedError(
        f"Some prefixes' medians were not proven within {_MAX_ATTEMPTS} attempts."
    )


def _estimate_initial_centres(points: DataFrame) -> DataFrame:
    return points.groupBy("zip_prefix").agg(
        *named_columns(
            lat="percentile_approx(y, 0.5, 100)",
            lng="percentile_approx(x, 0.5, 100)",
            mean_y="if(min(y) = max(y), min(y), avg(y))",
            mean_x="if(min(x) = max(x), min(x), avg(x))",
            scale="sqrt((var_pop(y) + var_pop(x)) / count(*))",
        )
    )


def _refine_centres(points: DataFrame, centres: DataFrame, fineness: int) -> DataFrame:
    """Update each centre to the geometric median of its prefix's grid summary and add the lower bound ``floor``."""
    ring = f"greatest(log({double(_RING_GROWTH)}, try_divide(hypot(dx, dy), scale)), {_INNERMOST_RING})"
    binned = with_derived_columns(
        points.join(centres, "zip_prefix"),
        dy="y - lat",
        dx="x - lng",
        ring=f"floor({ring} * {fineness})",
        sector=f"floor(atan2(dy, dx) / (2 * pi()) * {_SECTORS * fineness})",
    )
    cells = binned.groupBy("zip_prefix", "ring", "sector").agg(
        *named_columns(cell="struct(avg(dx) AS x, avg(dy) AS y, count(*) AS weight)")
    )
    summaries = cells.groupBy("zip_prefix").agg(
        *named_columns(cells="collect_list(cell)")
    )

    @arrow_udf("struct<x: double, y: double, floor: double>")
    def solve(batch: pa.Array) -> pa.Array:
        return weiszfeld.compute_median_offsets(batch, _SOLVER_STEPS * fineness)

    solutions = summaries.select("zip_prefix", solve("cells").alias("best")).join(
        centres, "zip_prefix"
    )
    return solutions.selectExpr(
        "zip_prefix",
        "lat + best.y AS lat",
        "lng + best.x AS lng",
        "mean_y",
        "mean_x",
        "scale",
        "best.floor",
    )


def _compute_mean_distances(points: DataFrame, medians: DataFrame) -> DataFrame:
    return (
        points.join(medians, "zip_prefix")
        .groupBy(*medians.columns)
        .agg(
            *named_columns(
                point_count="count(*)",
                median_spread="avg(hypot(x - lng, y - lat))",
                centroid_spread="avg(hypot(x - mean_x, y - mean_y))",
            )
        )
    )
