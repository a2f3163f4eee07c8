"""Parse, validate and repair coordinates, which the feeds send as strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, struct, when

from mashtun.fields import LOCATION_FIELDS
from mashtun.functions.text import (
    normalize_text,
    is_filled,
    parse_decimal_lenient,
    parse_decimal,
)
from mashtun.operators.joins import join_null_safe

# Maximum offset from the center of a state's densest grid cell, on either axis, before a listing is an outlier.
NEAR_DEGREES = 15


def is_valid_coordinate(lon: Column, lat: Column) -> Column:
    """Check that a coordinate pair is in range and is not the (0, 0) placeholder."""
    return (F.abs(lon) <= 180) & (F.abs(lat) <= 90) & ((lon != 0) | (lat != 0))


def typed_coordinates(listings: DataFrame) -> DataFrame:
    """Parse each listing's coordinates into numbers, with a status giving the reason a pair is invalid."""
    lon, lat = col("lon"), col("lat")
    status = (
        when(~is_filled("longitude") | ~is_filled("latitude"), "missing")
        .when(lon.isNull() | lat.isNull(), "malformed")
        .when((lon == 0) & (lat == 0), "zero")
        .when(~is_valid_coordinate(lon, lat), "out_of_range")
        .otherwise("ok")
    )
    is_valid = col("status") == "ok"
    return (
        listings.withColumns(
            {"lon": parse_decimal("longitude"), "lat": parse_decimal("latitude")}
        )
        .withColumn("status", status)
        .select(
            "id",
            "status",
            when(is_valid, lon).alias("lon"),
            when(is_valid, lat).alias("lat"),
        )
    )


def repair_coordinates(
    listings: DataFrame, max_offset_degrees: float = NEAR_DEGREES
) -> DataFrame:
    """Parse each listing's coordinates, accepting decimal commas and correcting swapped pairs.

    A pair is 'swapped' if it is near its state's center only with longitude and latitude exchanged. A valid pair
    that is far in both orders is left unchanged and marked 'far'. The rest are 'ok' or 'unusable'.
    """
    x, y = col("x"), col("y")
    points = listings.select(
        "id",
        *(normalize_text(name).alias(name) for name in LOCATION_FIELDS),
        parse_decimal_lenient("longitude").alias("x"),
        parse_decimal_lenient("latitude").alias("y"),
    )

    def is_near_center(lon: Column, lat: Column) -> Column:
        offset = greatest(F.abs(lon - col("heart_x")), F.abs(lat - col("heart_y")))
        return is_valid_coordinate(lon, lat) & (offset <= max_offset_degrees)

    status = (
        when(is_near_center(x, y), "ok")
        .when(is_near_center(y, x), "swapped")
        .when(is_valid_coordinate(x, y), "far")
    )

    def select_coordinate(original: Column, swapped: Column) -> Column:
        return when(col("status") == "swapped", swapped).when(
            col("status") != "unusable", original
        )

    return (
        join_null_safe(
            points,
            _densest_cell_centers(points.filter(is_valid_coordinate(x, y))),
            LOCATION_FIELDS,
            "left",
        )
        .withColumn("status", status.otherwise("unusable"))
        .select(
            "id",
            "status",
            select_coordinate(x, y).alias("lon"),
            select_coordinate(y, x).alias("lat"),
        )
    )


def _densest_cell_centers(points: DataFrame) -> DataFrame:
    """Return the center of each location's densest one-degree grid cell. Unlike a mean, it is robust to outliers."""
    cells = points.groupBy(
        *LOCATION_FIELDS, floor("x").alias("x"), floor("y").alias("y")
    ).count()
    densest = F.max(struct("count", "x", "y"))
    return cells.groupBy(*LOCATION_FIELDS).agg(
        (densest["x"] + 0.5).alias("heart_x"), (densest["y"] + 0.5).alias("heart_y")
    )
