"""Derive change history from successive bronze snapshots.

Records are first deduplicated to one row per id and run (or day) by an aggregation. Window functions run
afterwards, so each window partition has at most one row per run, however many duplicates an id has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from mashtun.fields import GOLD_DIMENSIONS, REQUIRED_FIELDS, RUN_ORDER, SOURCE_FIELDS
from mashtun.functions.dates import utc_date
from mashtun.functions.numbers import total
from mashtun.functions.text import is_filled, location_key
from mashtun.operators.cleaning import failed_fields, is_valid, filter_valid_records
from mashtun.operators.dedup import keep_latest
from mashtun.operators.joins import join_null_safe, union_by_name
from mashtun.operators.quality import with_validation_result
from mashtun.operators.sketches import hot_ids

_ATTRIBUTE_FIELDS = [name for name in SOURCE_FIELDS if name != "id"]


def with_run_date(records: DataFrame) -> DataFrame:
    """Add `run_date`, the UTC date of each record's run."""
    return records.withColumn("run_date", utc_date("run_ts"))


def _snapshots(records: DataFrame, period: str, fields: Sequence[str]) -> DataFrame:
    """Return `fields` of the latest valid record per id and `period`, which is `run_ts` or `run_date`."""
    projected = filter_valid_records(with_run_date(records)).select(
        *dict.fromkeys(["id", period, *RUN_ORDER, *fields])
    )
    return keep_latest(
        projected,
        keys=["id", period],
        order=[name for name in RUN_ORDER if name != period],
    )


def _calendar(records: DataFrame) -> DataFrame:
    """Return each distinct `run_date` with its index (`day`) and the previous and next run dates.

    The result is bounded in size because dates end at year 9999.
    """
    date_window = Window.orderBy("run_date")
    return (
        with_run_date(records)
        .select("run_date")
        .distinct()
        .withColumns(
            {
                "day": row_number().over(date_window),
                "previous_date": lag("run_date").over(date_window),
                "next_date": lead("run_date").over(date_window),
                "days": count("*").over(
                    date_window.rowsBetween(
                        Window.unboundedPreceding, Window.unboundedFollowing
                    )
                ),
            }
        )
    )


def repartition_by_id(records: DataFrame) -> DataFrame:
    """Repartition the valid records by id, so `version_history` can skip both of its shuffles.

    Hot ids are first deduplicated to one record per run to avoid skew. Detecting them takes an extra scan of the
    id column, so this pays off for columnar storage but not for records that are parsed on read.
    """
    valid_records = filter_valid_records(records).select(*RUN_ORDER, *SOURCE_FIELDS)
    if hot_keys := hot_ids(
        records, int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ):
        is_hot = col("id").isin(hot_keys)
        valid_records = valid_records.filter(~is_hot).unionByName(
            _snapshots(valid_records.filter(is_hot), "run_ts", _ATTRIBUTE_FIELDS)
        )
    return valid_records.repartition("id")


def version_history(records: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each id. Being absent from a run does not close an id's current version."""
    id_window = Window.partitionBy("id").orderBy("run_ts")
    attributes = struct(*_ATTRIBUTE_FIELDS)
    valid_to = lead("run_ts").over(id_window)
    return (
        _snapshots(records, "run_ts", _ATTRIBUTE_FIELDS)
        .withColumn(
            "starts_version", ~attributes.eqNullSafe(lag(attributes).over(id_window))
        )
        .filter("starts_version")
        .select(
            *SOURCE_FIELDS,
            row_number().over(id_window).alias("version"),
            col("run_ts").alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )


def snapshot_diff(records: DataFrame) -> DataFrame:
    """Return the ids 'added', 'removed' or 'changed' between consecutive run dates, with the changed fields."""
    id_window = Window.partitionBy("id").orderBy("run_date")
    run_date = col("run_date")
    previous_date = col("previous_date")
    next_date = col("next_date")
    adjacent_snapshots = (
        _snapshots(records, "run_date", _ATTRIBUTE_FIELDS)
        .select("id", "run_date", struct(*_ATTRIBUTE_FIELDS).alias("now"))
        .withColumns(
            {
                "earlier": lag("now").over(id_window),
                "last_listed": lag(run_date).over(id_window),
                "next_listed": lead(run_date).over(id_window),
            }
        )
        .join(broadcast(_calendar(records)), "run_date")
    )
    changed_fields = array_compact(
        array(
            *(
                when(~col("now")[name].eqNullSafe(col("earlier")[name]), name)
                for name in sorted(_ATTRIBUTE_FIELDS)
            )
        )
    )

    def build_event(
        condition: Column,
        change_type: str,
        event_date: Column,
        prior_date: Column,
        fields: Column,
    ) -> Column:
        details = lit(change_type).alias("change"), fields.alias("changed_fields")
        return when(
            condition,
            struct(
                event_date.alias("run_date"),
                prior_date.alias("previous_date"),
                *details,
            ),
        )

    no_fields = array().cast("array<string>")
    in_previous_snapshot = col("last_listed").eqNullSafe(previous_date)
    events = array(
        build_event(~in_previous_snapshot, "added", run_date, previous_date, no_fields),
        build_event(
            in_previous_snapshot & (col("now") != col("earlier")),
            "changed",
            run_date,
            previous_date,
            changed_fields,
        ),
        build_event(
            ~col("next_listed").eqNullSafe(next_date),
            "removed",
            next_date,
            run_date,
            no_fields,
        ),
    )
    return adjacent_snapshots.select("id", inline(array_compact(events))).select(
        "run_date", "id", "previous_date", "change", "changed_fields"
    )


def type_transitions(records: DataFrame) -> DataFrame:
    """Count transitions between each pair of brewery types, and the distinct breweries involved, per country."""
    id_window = Window.partitionBy("id").orderBy("run_ts")
    return (
        _snapshots(records, "run_ts", ["brewery_type", "country"])
        .withColumns(
            {
                "from_type": lag("brewery_type").over(id_window),
                "place": row_number().over(id_window),
            }
        )
        .filter((col("place") > 1) & ~col("from_type").eqNullSafe(col("brewery_type")))
        .groupBy("country", "from_type", col("brewery_type").alias("to_type"))
        .agg(count("*").alias("transitions"), count_distinct("id").alias("breweries"))
    )


def vanished_breweries(records: DataFrame) -> DataFrame:
    """Return the silver rows whose id is entirely absent from the latest run, with the last run that contained it."""
    output_fields = ["name", "brewery_type", "state", "country"]
    latest_by_id = records.groupBy("id").agg(
        F.max("run_ts").alias("last_seen"),
        F.max(when(is_valid(), struct(*RUN_ORDER, *output_fields))).alias("kept"),
    )
    # This unpartitioned window holds only one timestamp per run.
    runs_missed = row_number().over(Window.orderBy(desc("last_seen"))).cast("long") - 1
    runs = (
        records.select(col("run_ts").alias("last_seen"))
        .distinct()
        .withColumn("runs_missed", runs_missed)
    )
    latest_run = records.agg(F.max("run_ts")).scalar()
    missing_records = latest_by_id.filter(
        col("kept").isNotNull() & (col("last_seen") < latest_run)
    )
    return join_null_safe(missing_records, runs, ["last_seen"]).select(
        "id",
        *(col("kept")[name].alias(name) for name in output_fields),
        "last_seen",
        "runs_missed",
    )


def stale_survivors(records: DataFrame) -> DataFrame:
    """Return the silver rows that are stale because every newer record for their id is invalid."""
    version = struct(*RUN_ORDER)
    latest_valid = (
        filter_valid_records(records).groupBy("id").agg(F.max(version).alias("kept"))
    )
    invalid_records = (
        records.filter(is_filled("id") & ~is_valid())
        .select(
            "id",
            version.alias("version"),
            failed_fields(REQUIRED_FIELDS).alias("failed_fields"),
        )
        .distinct()
    )
    return (
        join_null_safe(invalid_records, latest_valid, ["id"])
        .filter(col("version") > col("kept"))
        .groupBy("id", "kept")
        .agg(
            count("*").alias("newer_rejects"),
            F.max(struct("version", "failed_fields")).alias("newest"),
        )
        .select(
            "id",
            col("kept.seq").alias("kept_seq"),
            col("kept.run_ts").alias("kept_run_ts"),
            col("newest.version.run_ts").alias("newest_run_ts"),
            "newer_rejects",
            "newest.failed_fields",
        )
    )


def _group_deltas(records: DataFrame, period: str) -> DataFrame:
    """Emit a `delta` of +1 for the gold group an id enters in a period, and -1 for the group it leaves.

    A running sum of the deltas reconstructs gold for all periods at once, instead of deduplicating once per period.
    """
    group_key = struct(*GOLD_DIMENSIONS)
    transitions = (
        _snapshots(records, period, GOLD_DIMENSIONS)
        .select(
            period,
            group_key.alias("to"),
            lag(group_key).over(Window.partitionBy("id").orderBy(period)).alias("from"),
        )
        .filter(~col("to").eqNullSafe(col("from")))
    )
    deltas = {"to": 1, "from": -1}
    delta_structs = (
        struct(col(side).alias("group"), lit(delta).alias("delta"))
        for side, delta in deltas.items()
    )
    return (
        transitions.select(period, inline(array(*delta_structs)))
        .filter(col("group").isNotNull())
        .select(period, "group.*", "delta")
    )


def daily_gold(records: DataFrame) -> DataFrame:
    """Reconstruct gold as of the end of each run date (`as_of_date`). Ids can change group but are never deleted."""
    calendar = broadcast(_calendar(records))
    group_window = Window.partitionBy(*GOLD_DIMENSIONS).orderBy("day")
    last_day = coalesce(lead("day").over(group_window) - 1, col("days").cast("int"))
    return (
        _group_deltas(records, "run_date")
        .groupBy(*GOLD_DIMENSIONS, "run_date")
        .agg(F.sum("delta").alias("delta"))
        .join(calendar, "run_date")
        .select(
            *GOLD_DIMENSIONS,
            F.sum("delta").over(group_window).alias("count"),
            "day",
            last_day.alias("last_day"),
        )
        .filter(col("count") > 0)
        .withColumn("day", explode(sequence("day", "last_day")))
        .join(calendar, "day")
        .select(col("run_date").alias("as_of_date"), *GOLD_DIMENSIONS, "count")
    )


def quality_report_history(records: DataFrame) -> DataFrame:
    """Reconstruct the quality report as of the end of each run."""
    groupings = array(
        struct(lit("gold").alias("kind"), array(*GOLD_DIMENSIONS).alias("key")),
        struct(lit("location").alias("kind"), array(location_key()).alias("key")),
    )
    group_size = F.sum("delta").over(
        Window.partitionBy("kind", "key").orderBy("run_ts")
    )
    is_gold = col("kind") == "gold"
    group_count_delta = (group_size > 0).cast("long") - (
        group_size - col("delta") > 0
    ).cast("long")
    silver_deltas = (
        _group_deltas(records, "run_ts")
        .select("run_ts", "delta", inline(groupings))
        .groupBy("kind", "key", "run_ts")
        .agg(F.sum("delta").alias("delta"))
        .select(
            "run_ts",
            when(is_gold, col("delta")).alias("silver_records"),
            when(~is_gold, group_count_delta).alias("silver_partitions"),
            when(is_gold, group_count_delta).alias("gold_records"),
        )
    )
    bronze_deltas = records.groupBy("run_ts").agg(count("*").alias("bronze_records"))
    metrics = ("bronze_records", "silver_records", "silver_partitions", "gold_records")
    # This unpartitioned window holds only one row of totals per run.
    cumulative_window = Window.orderBy("run_ts")
    return with_validation_result(
        union_by_name(bronze_deltas, silver_deltas)
        .groupBy("run_ts")
        .agg(*(total(name).alias(name) for name in metrics))
        .select(
            "run_ts",
            *(F.sum(name).over(cumulative_window).alias(name) for name in metrics),
        )
    )


def volume_alerts(
    records: DataFrame, baseline_days: int = 3, threshold_percent: int = 80
) -> DataFrame:
    """Return each calendar day's volume with an alert status.

    A day is 'missing' if it has no run, and 'low' if its valid id count is below `threshold_percent` percent
    of the maximum over the preceding `baseline_days`.
    """
    runs = with_run_date(records.groupBy("run_ts").agg(count("*").alias("records")))
    id_counts = (
        with_run_date(filter_valid_records(records))
        .groupBy("run_date")
        .agg(count_distinct("id").alias("valid_ids"))
    )
    date_range = runs.agg(sequence(F.min("run_date"), F.max("run_date")).alias("days"))
    # This unpartitioned window holds only one row per calendar day.
    baseline = F.max("valid_ids").over(
        Window.orderBy("run_date").rowsBetween(-baseline_days, -1)
    )
    status = (
        when(col("runs") == 0, "missing")
        .when(100 * col("valid_ids") < threshold_percent * col("baseline"), "low")
        .otherwise("ok")
    )
    return (
        union_by_name(
            runs, id_counts, date_range.select(explode("days").alias("run_date"))
        )
        .groupBy("run_date")
        .agg(
            count("run_ts").alias("runs"),
            total("records").alias("records"),
            total("valid_ids").alias("valid_ids"),
        )
        .withColumn("baseline", baseline)
        .withColumn("status", status)
    )
