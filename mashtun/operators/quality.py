"""Audits of what the filter and the deduplication do to the records, and the quality gate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    length,
    lit,
    max_by,
    struct,
    trim,
    when,
    xxhash64,
)

from mashtun.fields import (
    GOLD_DIMENSIONS,
    LOCATION,
    LOCATION_FIELDS,
    REQUIRED_FIELDS,
    RUN_ORDER,
    SOURCE_FIELDS,
)
from mashtun.functions.dates import utc_date
from mashtun.functions.numbers import percentage, total
from mashtun.functions.text import is_filled, location_key
from mashtun.operators.cleaning import is_valid, filter_valid_records
from mashtun.operators.counting import count_by
from mashtun.operators.dedup import latest_valid_records, deduplicate_with_counts
from mashtun.operators.joins import union_by_name


def with_validation_result(counts: DataFrame) -> DataFrame:
    """Add `retention_pct` and `validation_passed` to rows of bronze, silver and gold record counts.

    The gate asks only that every layer has rows. Retention falls with every snapshot, so it is not tested.
    """
    bronze, silver, gold = (
        col(f"{layer}_records") for layer in ("bronze", "silver", "gold")
    )
    return counts.withColumns(
        {
            "retention_pct": percentage(silver, bronze),
            "validation_passed": (bronze > 0) & (silver > 0) & (gold > 0),
        }
    )


def layer_sizes(
    records: DataFrame, order: Sequence[str] = RUN_ORDER, within: Sequence[str] = ()
) -> DataFrame:
    """The rows that bronze, silver and gold would hold if each group of records were loaded alone."""
    survivor = col("id").isNotNull()
    return (
        deduplicate_with_counts(records, GOLD_DIMENSIONS, order, within)
        .groupBy(*within, *GOLD_DIMENSIONS)
        .agg(F.sum("copies").alias("copies"), count_if(survivor).alias("ids"))
        .groupBy(*within)
        .agg(
            total("copies").alias("bronze_records"),
            total("ids").alias("silver_records"),
            count_if(col("ids") > 0).alias("gold_records"),
        )
    )


def filter_audit(
    records: DataFrame, required: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """One row: the records before and after the filter, and how many each required field fails."""
    return records.agg(
        F.count("*").alias("initial_count"),
        count_if(is_valid(required)).alias("final_count"),
        count_if(~is_valid(required)).alias("dropped"),
        *(count_if(~is_filled(name)).alias(f"bad_{name}") for name in required),
    )


def content_hash(fields: Sequence[str] = SOURCE_FIELDS) -> Column:
    """A 64-bit hash of a row's values, so that rows can be compared without being shuffled."""
    # The hash function passes over nulls, so each value is followed by whether it is one.
    return xxhash64(*(part for name in fields for part in (col(name), isnull(name))))


def dedup_audit(records: DataFrame) -> DataFrame:
    """One row: the valid records before and after deduplication, and the ids whose copies disagree."""
    ids = (
        filter_valid_records(records)
        .select("id", content_hash().alias("content"))
        .groupBy("id")
        .agg(
            F.count("*").alias("copies"),
            (F.min("content") != F.max("content")).alias("conflicts"),
        )
    )
    return ids.agg(
        total("copies").alias("before_count"),
        F.count("*").alias("after_count"),
        total(col("copies") - 1).alias("duplicates_removed"),
        count_if(col("copies") > 1).alias("repeated_ids"),
        count_if("conflicts").alias("conflicting_ids"),
        coalesce(F.max("copies"), lit(0)).alias("max_copies"),
    )


def count_bounds(records: DataFrame) -> DataFrame:
    """The least and the most that each gold count can be if deduplication keeps any version of an id."""
    memberships = (
        filter_valid_records(records)
        .groupBy("id", struct(*GOLD_DIMENSIONS).alias("group"))
        .agg(F.max(struct(*RUN_ORDER)).alias("version"))
    )
    ids = memberships.groupBy("id").agg(
        F.count("*").alias("groups"), max_by("group", "version").alias("group")
    )
    certain = ids.select(
        "group",
        (col("groups") == 1).cast("int").alias("min_count"),
        lit(1).alias("newest_count"),
    )
    # Mentioning the version keeps both uses of `memberships` alike, so that they share one shuffle.
    possible = memberships.select(
        "group", col("version").isNotNull().cast("int").alias("max_count")
    )
    counts = ("min_count", "newest_count", "max_count")
    by_group = (
        union_by_name(certain, possible)
        .groupBy("group")
        .agg(*(total(name).alias(name) for name in counts))
    )
    return by_group.select("group.*", *counts)


def layer_reconciliation(records: DataFrame) -> DataFrame:
    """Per place, the rows in bronze, those that pass the filter, those in silver, and what gold makes of them."""
    bronze = records.groupBy(*LOCATION_FIELDS).agg(
        F.count("*").alias("bronze_rows"), count_if(is_valid()).alias("valid_rows")
    )
    gold = count_by(latest_valid_records(records, GOLD_DIMENSIONS))
    return (
        union_by_name(bronze, gold)
        .groupBy(*LOCATION_FIELDS)
        .agg(
            total("bronze_rows").alias("bronze_rows"),
            total("valid_rows").alias("valid_rows"),
            total("count").alias("silver_rows"),
            F.count("count").alias("gold_rows"),
            total("count").alias("gold_total"),
        )
    )


def column_profile(
    records: DataFrame, fields: Sequence[str] = SOURCE_FIELDS
) -> DataFrame:
    """Per run date and field: nulls, blanks, padded values, exact distinct values and the greatest length."""
    value, count = col("value"), col("count")
    values = (
        records.select(utc_date("run_ts").alias("run_date"), *fields)
        .unpivot("run_date", list(fields), "field", "value")
        .groupBy("run_date", "field", "value")
        .count()
    )
    return values.groupBy("run_date", "field").agg(
        total(count).alias("records"),
        total(when(value.isNull(), count)).alias("nulls"),
        total(when(trim(value) == "", count)).alias("blanks"),
        total(when(is_filled(value) & (trim(value) != value), count)).alias("padded"),
        F.count(value).alias("distinct_values"),
        F.max(length(value)).alias("max_length"),
    )


def partition_sizes(silver: DataFrame) -> DataFrame:
    """Each location's rows and share of silver, and whether several places have come to share its key."""
    sizes = (
        count_by(silver, LOCATION_FIELDS)
        .groupBy(location_key().alias(LOCATION))
        .agg(F.sum("count").alias("records"), F.count("*").alias("places"))
    )
    share = col("records") / sizes.agg(F.sum("records")).scalar()
    return sizes.select(
        LOCATION,
        "records",
        share.alias("share"),
        "places",
        (col("places") > 1).alias("collides"),
    )
