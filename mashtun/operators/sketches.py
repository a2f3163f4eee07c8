"""Approximate aggregations using fixed-size sketches, for metrics that do not justify shuffling every id."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from mashtun.fields import LOCATION, LOCATION_FIELDS
from mashtun.functions.dates import utc_date
from mashtun.functions.text import is_filled, location_key
from mashtun.operators.cleaning import filter_valid_records
from mashtun.operators.feed_health import REQUEST_KEY

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_PRECISION = 14

# A frequent-items sketch of this size has a per-key count error of at most 0.2% of all rows.
TRACKED_LOCATIONS = 1024
_MERGE_TASKS = 256

# A sketch of this size has a per-id count error of at most a third of a partition's rows, up to 4,096 partitions.
_TRACKED_IDS_PER_PARTITION = 8
_MAX_TRACKED_IDS = 1 << 15

# Percentiles have a rank error of at most 0.01%.
PERCENTILE_ACCURACY = 10_000


def distinct_ids_by_place(records: DataFrame) -> DataFrame:
    """Return the exact `valid_rows` count and the approximate all-time distinct id count per location."""
    return (
        filter_valid_records(records)
        .groupBy(*LOCATION_FIELDS)
        .agg(
            count("*").alias("valid_rows"),
            hll_sketch_estimate(hll_sketch_agg("id", HLL_PRECISION)).alias(
                "approx_ids"
            ),
        )
    )


def daily_id_sketches(records: DataFrame) -> DataFrame:
    """Build one mergeable HyperLogLog `sketch` of the valid ids per run date."""
    by_date = filter_valid_records(records).groupBy(
        utc_date("run_ts").alias("run_date")
    )
    return by_date.agg(hll_sketch_agg("id", HLL_PRECISION).alias("sketch"))


def running_distinct_ids(sketches: DataFrame) -> DataFrame:
    """Estimate each day's distinct id count and silver's cumulative count, using only the daily sketches."""
    # The unpartitioned window holds only one sketch per day.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("run_date"))
    return sketches.select(
        "run_date",
        hll_sketch_estimate("sketch").alias("approx_day_ids"),
        hll_sketch_estimate(cumulative_sketch).alias("approx_total_ids"),
    )


def hot_locations(records: DataFrame, min_fraction: float = 0.015) -> DataFrame:
    """Find location keys with roughly `min_fraction` or more of the valid records, in one fixed-memory pass."""
    return _approx_frequent_values(
        filter_valid_records(records).select(location_key().alias(LOCATION)),
        LOCATION,
        min_fraction,
        TRACKED_LOCATIONS,
    )


def hot_ids(records: DataFrame, num_partitions: int) -> list[str]:
    """Return skewed ids with enough records to fill a partition each. There are at most about `num_partitions`."""
    max_tracked = min(_TRACKED_IDS_PER_PARTITION * num_partitions, _MAX_TRACKED_IDS)
    return [
        row.id
        for row in _approx_frequent_values(
            records.filter(is_filled("id")), "id", 1 / num_partitions, max_tracked
        ).collect()
    ]


def _approx_frequent_values(
    df: DataFrame, column: str, min_fraction: float, max_tracked: int
) -> DataFrame:
    """Return values found in roughly `min_fraction` or more of the rows, with `approx_rows` and `total_rows`."""
    sketch_size = lit(max_tracked)
    # Merge the per-task sketches in two stages so that no single task has to read all of them.
    partial_sketches = (
        df.select(column, (spark_partition_id() % _MERGE_TASKS).alias("merger"))
        .groupBy("merger")
        .agg(
            call_function("approx_top_k_accumulate", col(column), sketch_size).alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
    )
    # Group by a constant so that empty input yields no rows. Merging zero sketches would raise an error.
    merged = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), sketch_size).alias(
            "sketch"
        ),
        F.sum("rows").alias("total_rows"),
    )
    return (
        merged.select(
            inline(call_function("approx_top_k_estimate", col("sketch"), sketch_size)),
            "total_rows",
        )
        .filter(col("count") >= min_fraction * col("total_rows"))
        .select(
            col("item").alias(column), col("count").alias("approx_rows"), "total_rows"
        )
    )


def request_latency(responses: DataFrame) -> DataFrame:
    """Compute daily p50, p95, p99 and maximum latency for requests that did not time out."""
    requests = (
        responses.filter(~col("timed_out"))
        .select(
            *REQUEST_KEY, utc_date("requested_at").alias("request_date"), "elapsed_ms"
        )
        .distinct()
    )
    percentiles = (50, 95, 99)
    estimates = percentile_approx(
        "elapsed_ms",
        [percentile / 100 for percentile in percentiles],
        PERCENTILE_ACCURACY,
    )
    return requests.groupBy("request_date").agg(
        count("*").alias("requests"),
        *(
            estimates[index].alias(f"p{percentile}_ms")
            for index, percentile in enumerate(percentiles)
        ),
        F.max("elapsed_ms").alias("max_ms"),
    )
