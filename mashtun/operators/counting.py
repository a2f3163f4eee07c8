"""Gold aggregates and the analytical views derived from them.

Each view aggregates silver once, with partial aggregation before the shuffle, and is then computed from those counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    struct,
)

from mashtun.fields import GOLD_DIMENSIONS, LOCATION_FIELDS
from mashtun.functions.numbers import total
from mashtun.functions.text import normalize_text, is_filled, null_if_empty
from mashtun.operators.joins import join_null_safe, union_by_name

# The brewery types that get a column of their own in the pivot.
MAIN_TYPES = ("micro", "brewpub", "planning", "closed", "regional")

_ROLLUP_LEVELS = {
    "detail": ("country", "state", "brewery_type"),
    "state": ("country", "state"),
    "country": ("country",),
    "type": ("brewery_type",),
    "total": (),
}


def count_by(df: DataFrame, dimensions: Sequence[str] = GOLD_DIMENSIONS) -> DataFrame:
    """Return the number of rows per group as `count`. Null is treated as a regular grouping value."""
    return df.groupBy(*dimensions).count()


def row_count(df: DataFrame, output_col: str = "records") -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.agg(F.count("*").alias(output_col))


def distinct_count(
    df: DataFrame, columns: Sequence[str], output_col: str = "distinct_values"
) -> DataFrame:
    """Return the exact distinct count as a single-row DataFrame. Unlike `count_distinct`, this counts null."""
    return row_count(df.select(*columns).distinct(), output_col)


def normalized_counts(silver: DataFrame) -> DataFrame:
    """Return gold counts after normalizing case, padding and Unicode form, with the number of groups merged per row."""
    return (
        count_by(silver)
        .withColumns({name: normalize_text(name) for name in GOLD_DIMENSIONS})
        .withColumn("brewery_type", null_if_empty(col("brewery_type")))
        .groupBy(*GOLD_DIMENSIONS)
        .agg(F.sum("count").alias("count"), F.count("*").alias("merged_groups"))
    )


def rollup(silver: DataFrame) -> DataFrame:
    """Return counts at every `level`, from type within state to the grand total, which is included even if it is 0."""
    columns = _ROLLUP_LEVELS["detail"]

    def build_grouping_key(level: str) -> Column:
        key_values = (
            col(name) if name in _ROLLUP_LEVELS[level] else lit(None).cast("string")
            for name in columns
        )
        return struct(
            lit(level).alias("level"),
            *(value.alias(name) for value, name in zip(key_values, columns)),
        )

    level_counts = count_by(silver).select(
        inline(array(*map(build_grouping_key, _ROLLUP_LEVELS))), "count"
    )
    empty_total = silver.sparkSession.range(0, 1, numPartitions=1).select(
        lit("total").alias("level")
    )
    return (
        union_by_name(level_counts, empty_total)
        .groupBy("level", *columns)
        .agg(total("count").alias("count"))
    )


def type_pivot(silver: DataFrame, types: Sequence[str] = MAIN_TYPES) -> DataFrame:
    """Pivot counts to one row per location and one column per main type. Variants such as 'Micro' go in `n_other`."""
    brewery_type = col("brewery_type")
    return silver.groupBy(*LOCATION_FIELDS).agg(
        *(count_if(brewery_type == name).alias(f"n_{name}") for name in types),
        count_if(~is_filled(brewery_type)).alias("n_untyped"),
        count_if(is_filled(brewery_type) & ~brewery_type.isin(*types)).alias("n_other"),
        F.count("*").alias("total"),
    )


def type_shares(silver: DataFrame) -> DataFrame:
    """Compute each type's share of its state and country, their ratio (`lift`), and its rank within the state."""
    gold = count_by(silver)
    count, num_types = col("count"), col("types")
    # Each window partition holds a location's distinct counts, and n rows produce at most sqrt(2n) of those.
    state_window = Window.partitionBy(*LOCATION_FIELDS)
    state_stats = (
        gold.groupBy(*LOCATION_FIELDS, "count")
        .agg(F.count("*").alias("types"))
        .select(
            *LOCATION_FIELDS,
            "count",
            (count / F.sum(count * num_types).over(state_window)).alias("state_share"),
            (F.sum(num_types).over(state_window.orderBy(count.desc())) - num_types + 1)
            .cast("int")
            .alias("type_rank"),
        )
    )
    shares = join_null_safe(gold, state_stats, [*LOCATION_FIELDS, "count"])
    for name, keys in (
        ("of_type", ["country", "brewery_type"]),
        ("in_country", ["country"]),
    ):
        shares = join_null_safe(
            shares, gold.groupBy(*keys).agg(F.sum(count).alias(name)), keys
        )
    country_share = col("of_type") / col("in_country")
    return shares.select(
        *GOLD_DIMENSIONS,
        "count",
        "state_share",
        country_share.alias("country_share"),
        (col("state_share") / country_share).alias("lift"),
        "type_rank",
    )


def top_cities(silver: DataFrame, cities: int = 3) -> DataFrame:
    """Return the cities with the most breweries in each location, breaking ties by ascending city name."""
    city_counts = silver.groupBy(*LOCATION_FIELDS, "city").agg(
        F.count("*").alias("breweries")
    )
    state_counts = city_counts.groupBy(*LOCATION_FIELDS).agg(
        F.sum("breweries").alias("state_breweries")
    )
    # Filtering on the row number lets each task keep only its local top N before the shuffle.
    rank = row_number().over(
        Window.partitionBy(*LOCATION_FIELDS).orderBy(desc("breweries"), "city")
    )
    top_ranked = city_counts.withColumn("city_rank", rank).filter(
        col("city_rank") <= cities
    )
    return join_null_safe(top_ranked, state_counts, LOCATION_FIELDS).select(
        *LOCATION_FIELDS, "city_rank", "city", "breweries", "state_breweries"
    )
