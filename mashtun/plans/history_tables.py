"""History tables that preserve the state overwritten by the daily rebuild."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mashtun.functions.dates import utc_date
from mashtun.operators.history import daily_gold, repartition_by_id, version_history
from mashtun.operators.sketches import daily_id_sketches, running_distinct_ids
from mashtun.sources import tables


def write_version_history(records: DataFrame, path: str) -> DataFrame:
    """Overwrite the brewery version history table and return the stored result."""
    history = version_history(repartition_by_id(records))
    tables.replace_table(history, path)
    return tables.read_table(records.sparkSession, path, history.schema)


def backfill_gold(
    records: DataFrame, path: str, dates: Collection[date] | None = None
) -> DataFrame:
    """Rebuild the gold snapshots for only the given dates (default: all) and return the full stored history."""
    if dates is None:
        counts = daily_gold(records)
    else:
        records_to_date = records.filter(
            utc_date("run_ts") <= max(dates, default=date.min)
        )
        counts = daily_gold(records_to_date).filter(col("as_of_date").isin(*dates))
    tables.replace_partitions(counts, path, ["as_of_date"])
    return tables.read_table(records.sparkSession, path, counts.schema).select(
        *counts.columns
    )


def store_id_sketches(records: DataFrame, path: str) -> None:
    """Write an id sketch for each run date in `records`, overwriting those dates' partitions."""
    tables.replace_partitions(
        daily_id_sketches(records), path, ["run_date"], cluster=False
    )


def estimate_silver_growth(spark: SparkSession, sketch_path: str) -> DataFrame:
    """Estimate each day's distinct id count and silver's cumulative count, using only the stored sketches."""
    return running_distinct_ids(
        tables.read_table(spark, sketch_path, "sketch binary, run_date date")
    )
