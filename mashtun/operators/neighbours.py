"""Exact geospatial k-nearest-neighbour search for listings, without a cross join.

Positions are converted to 3D Cartesian coordinates, so the poles and the antimeridian need no special handling.
Adjacent points on a Z-order curve give each position an upper bound on its search radius. Each position then
searches the grid level that matches its radius, covering at most eight cells in both dense and sparse areas. Only
a few positions in any area have a large radius, so the number of candidate pairs is proportional to the row count.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asin,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    cos,
    explode,
    floor,
    get,
    getbit,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    radians,
    row_number,
    sequence,
    sin,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    when,
)

from mashtun.operators.coordinates import typed_coordinates
from mashtun.operators.joins import join_null_safe
from mashtun.sources.scratch import Scratch

EARTH_RADIUS_M = 6_371_000

_POINT = ["lon", "lat"]
_AXES = ["x", "y", "z"]
_MAX_DISTANCE_M = math.ceil(math.pi * EARTH_RADIUS_M)
# A coordinate in metres takes 24 bits; the upper 21 bits of all three axes fit in one long.
_CURVE_BITS = list(range(23, 2, -1))


def nearest_neighbours(listings: DataFrame, neighbours: int = 3) -> DataFrame:
    """Return `neighbour_rank`, `neighbour_id` and `distance_m` for the nearest neighbours of each `id`.

    Ids must be unique, and listings without valid coordinates are skipped. Great-circle distances are rounded to
    the metre, with ties broken by id. There is no maximum distance. Ids that share a position are neighbours at
    distance 0, and each distinct position is searched only once.
    """
    # Fetch one extra candidate, since a position's results may include the listing itself.
    num_candidates = neighbours + 1
    points = typed_coordinates(listings).filter(col("status") == "ok")
    points = points.select(
        "id", when(F.abs("lat") < 90, col("lon")).otherwise(0.0).alias("lon"), "lat"
    )

    scratch = Scratch(listings.sparkSession, "neighbours")
    candidates = scratch.stage(
        _with_cartesian_coordinates(_top_n_per_position(points, ["id"], num_candidates))
    )
    bounds, metrics = scratch.stage_and_measure(
        _search_bounds(candidates, num_candidates), collect_set("grid").alias("grids")
    )
    closest = _top_n_per_position(
        _candidates_within_bound(bounds, candidates, metrics["grids"]),
        ["distance_m", "neighbour_id"],
        num_candidates,
    )
    neighbour_lists = closest.groupBy(*_POINT).agg(
        sort_array(collect_list(struct("distance_m", "neighbour_id"))).alias("closest")
    )
    excluding_self = F.slice(
        F.filter("closest", lambda candidate: candidate["neighbour_id"] != col("id")),
        1,
        neighbours,
    )
    ranked = join_null_safe(points, neighbour_lists, _POINT).select(
        "id", posexplode(excluding_self).alias("index", "other")
    )
    return ranked.select(
        "id",
        (col("index") + 1).alias("neighbour_rank"),
        "other.neighbour_id",
        "other.distance_m",
    )


def metres_between(point_a: Column, point_b: Column) -> Column:
    """Return the haversine distance, to the nearest metre, between two structs of `lon` and `lat` in degrees."""
    lon_term, lat_term = (
        F.pow(sin(radians(point_a[name] - point_b[name]) / 2), 2) for name in _POINT
    )
    haversine = (
        lat_term
        + cos(radians(point_a["lat"])) * cos(radians(point_b["lat"])) * lon_term
    )
    return floor(2 * EARTH_RADIUS_M * asin(sqrt(least(haversine, lit(1.0)))) + 0.5)


def _top_n_per_position(df: DataFrame, order_by: list[str], n: int) -> DataFrame:
    """Return the top `n` rows per position with their `rank`. Each task keeps its local top `n` before the shuffle."""
    rank = row_number().over(Window.partitionBy(*_POINT).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def _with_cartesian_coordinates(points: DataFrame) -> DataFrame:
    """Add `x`, `y` and `z` in whole metres, measured from a corner of the Earth's bounding cube."""
    lon, lat = radians("lon"), radians("lat")
    unit_vector = cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)
    return points.withColumns(
        {
            axis: floor(EARTH_RADIUS_M * (1 + component))
            for axis, component in zip(_AXES, unit_vector)
        }
    )


def _search_bounds(candidates: DataFrame, num_candidates: int) -> DataFrame:
    """Return each position with a search radius covering `num_candidates` candidates and the `grid` level to search.

    Grid cells are 2 ** grid metres wide. Only even levels are used, which halves candidate replication.
    """

    def interleave_bits(code: Column, bit: Column) -> Column:
        return code * 8 + sum(
            getbit(axis, bit) * (1 << offset) for offset, axis in enumerate(_AXES)
        )

    z_encoded = candidates.withColumn(
        "code", aggregate(lit(_CURVE_BITS), lit(0).cast("long"), interleave_bits)
    )
    # Any set of candidates gives a valid upper bound, so the curve can be range-partitioned at arbitrary boundaries.
    partitioned = z_encoded.repartitionByRange("code", "id").withColumn(
        "stretch", spark_partition_id()
    )
    curve_window = (
        Window.partitionBy("stretch")
        .orderBy("code", *_POINT)
        .rowsBetween(-2 * num_candidates, 2 * num_candidates)
    )
    point = struct(*_POINT)
    distances = sort_array(
        transform("beside", lambda candidate: metres_between(point, candidate))
    )
    return (
        partitioned.withColumn("beside", collect_list(point).over(curve_window))
        .filter(col("rank") == 1)
        .select(
            *_POINT,
            *_AXES,
            coalesce(get(distances, num_candidates - 1), lit(_MAX_DISTANCE_M)).alias(
                "bound"
            ),
        )
        .withColumn("grid", (2 * ceil(log2(2 * _reach()) / 2)).cast("int"))
    )


def _reach() -> Column:
    """Return the search radius per axis: the bound plus a margin for rounded coordinates and distances."""
    return col("bound") + 2


def _candidates_within_bound(
    bounds: DataFrame, candidates: DataFrame, grid_levels: list[int]
) -> DataFrame:
    """Join each position to all candidates within its bound. Adaptive query execution splits skewed cells."""

    def cell_index(metres: Column) -> Column:
        return call_function("shiftright", metres, col("grid"))

    for axis in _AXES:
        first_cell = cell_index(greatest(col(axis) - _reach(), lit(0)))
        last_cell = cell_index(col(axis) + _reach())
        bounds = bounds.withColumn(axis, explode(sequence(first_cell, last_cell)))
    candidate_cells = candidates.withColumn(
        "grid", explode(lit(sorted(grid_levels)).cast("array<int>"))
    ).select(
        "grid",
        *(cell_index(col(axis)).alias(axis) for axis in _AXES),
        col("id").alias("neighbour_id"),
        struct(*_POINT).alias("there"),
    )
    # Force a sort-merge join: Spark's size estimates ignore the exploded rows, so neither side is safe to broadcast.
    return (
        bounds.join(candidate_cells.hint("merge"), ["grid", *_AXES])
        .withColumn("distance_m", metres_between(struct(*_POINT), col("there")))
        .filter(col("distance_m") <= col("bound"))
        .select(*_POINT, "neighbour_id", "distance_m")
    )
