"""Profile bronze files for the data quality gate.

A shape summarises a page: its `file`, `path` and `written_at`, its count of `records`, their distinct field `names`
and a `corrupt` flag. Shapes are computed per page, so there are far fewer shapes than records.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    flatten,
    inline,
    isnotnull,
    isnull,
    json_object_keys,
    least,
    lit,
    map_keys,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from mashtun.fields import VERSION
from mashtun.functions.json_values import members
from mashtun.functions.numbers import total
from mashtun.operators.joins import union_by_name
from mashtun.operators.pages import raw_records, run_timestamp

SHAPE = "shape"


def page_shapes(pages: DataFrame) -> DataFrame:
    """Compute the shapes of `pages`, which must have a `file` column."""
    return aggregated_shapes(
        pages.groupBy(_shape_struct().alias(SHAPE)).agg(count("*").alias("copies"))
    )


def records_and_shapes(pages: DataFrame) -> DataFrame:
    """Return the `raw_records` of the pages, plus one row per page containing only its SHAPE.

    Adding that column to the grouping keys of a record aggregation yields the shapes without a second scan.
    """
    data_row = struct("origin", "records", lit(None).alias(SHAPE))
    shape_row = struct(
        lit(None).alias("origin"),
        array(lit(None)).alias("records"),
        _shape_struct().alias(SHAPE),
    )
    return raw_records(pages.select(inline(array(data_row, shape_row))), SHAPE)


def aggregated_shapes(counts: DataFrame) -> DataFrame:
    """Extract the shapes from rows grouped by SHAPE, multiplying each record count by the group's `copies`."""
    shapes = counts.filter(isnotnull(SHAPE)).select(f"{SHAPE}.*", "copies")
    return shapes.withColumn("records", col("records") * col("copies")).drop("copies")


def profile_shapes(shapes: DataFrame) -> DataFrame:
    """Return one row with total `records` and `columns` (distinct field names, plus one if any file is corrupt)."""
    # There are few distinct shapes, so aggregate them before exploding the field names.
    shape_counts = shapes.groupBy("names", "corrupt").agg(
        F.sum("records").alias("records")
    )
    field_names = shape_counts.select(
        "corrupt", "records", posexplode_outer("names").alias("place", "name")
    )
    return field_names.agg(
        total(when(coalesce("place", lit(0)) == 0, col("records"))).alias("records"),
        (count_distinct("name") + least(count_if("corrupt"), lit(1))).alias("columns"),
    )


def profile_runs(shapes: DataFrame) -> DataFrame:
    """Count `records`, `corrupt_files`, distinct `fields` and `new_fields` for each non-empty run.

    A field is new if it appears in no earlier run. Runs are identified by `run_timestamp`.
    """
    origin = struct(
        isnull("path").alias("landed"), col("written_at").alias("at"), "path"
    )
    non_empty = shapes.filter(col("records") > 0).withColumn(VERSION, origin)
    runs = non_empty.groupBy(
        run_timestamp(non_empty).alias("run_ts"), "names", "corrupt"
    ).agg(F.sum("records").alias("records"))
    # Each window partition has at most one row per run.
    is_new = col("run_ts") == F.min("run_ts").over(Window.partitionBy("name"))
    field_names = (
        runs.select("run_ts", explode("names").alias("name"))
        .distinct()
        .withColumn("is_new", is_new)
    )
    return (
        union_by_name(runs.drop("names"), field_names)
        .groupBy("run_ts")
        .agg(
            total("records").alias("records"),
            total(when(col("corrupt"), col("records"))).alias("corrupt_files"),
            count("name").alias("fields"),
            count_if("is_new").alias("new_fields"),
        )
    )


def _shape_struct() -> Column:
    # json_object_keys is the fast path, but returns null for very long keys and very long or deeply nested values.
    extract_keys = lambda record: coalesce(
        json_object_keys(record), map_keys(members(record))
    )
    field_names = flatten(transform(array_compact("records"), extract_keys))
    return struct(
        "file",
        col("origin.path").alias("path"),
        col("origin.at").alias("written_at"),
        sort_array(array_distinct(field_names)).alias("names"),
        exists("records", isnull).alias("corrupt"),
        array_size("records").alias("records"),
    )
