"""Streaming monitors for newly seen breweries and the data quality of incoming records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from mashtun.fields import RUN_ORDER, SUMMARY_FIELDS
from mashtun.functions.dates import MICROS_PER_MINUTE, period_stamp, window_start
from mashtun.operators.cleaning import is_valid, filter_valid_records
from mashtun.operators.dedup import keep_latest
from mashtun.operators.joins import with_ids_in
from mashtun.sources import tables
from mashtun.sources.scratch import Scratch
from mashtun.streaming.batches import IdState, Ledger, start, stream_name

WINDOW_MINUTES = 15
LATE_AFTER_MINUTES = 60

_ANNOUNCEMENT_SCHEMA = ", ".join(
    [*(f"{name} string" for name in SUMMARY_FIELDS), "seq long", "load string"]
)
_WINDOW_SCHEMA = (
    "window_start timestamp, deliveries long, records long, valid_records long, late_records long, "
    "valid_share double, period string"
)


def start_announcing(
    records: DataFrame,
    known_df: DataFrame,
    announcements_path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Write one announcement per id missing from `known_df`, in the first micro-batch with a valid record for it.

    Each batch writes only its own partition, so replays are idempotent. The first batch initialises the state
    with all known and announced ids; later batches append only the ids they announce.
    """
    spark = records.sparkSession
    stream_id = stream_name(spark, checkpoint)
    state = IdState(spark, checkpoint)

    def write_announcements(batch_df: DataFrame, batch_id: int) -> None:
        if state.has_committed(batch_id):
            return
        load_id = f"{stream_id}-{batch_id}"
        with Scratch(spark, "announcing") as scratch:
            incoming_df, seen_ids = state.look_up(
                keep_latest(batch_df), batch_df.select("id").schema, scratch
            )
            if batch_id == 0:
                announced_df = tables.read_table(
                    spark, announcements_path, _ANNOUNCEMENT_SCHEMA
                )
                seen_ids = known_df.select("id").union(
                    announced_df.filter(col("load") != load_id).select("id")
                )
            new_df = incoming_df.join(
                with_ids_in(seen_ids, incoming_df), "id", "left_anti"
            )
            announcements_df = new_df.select(
                *SUMMARY_FIELDS, "seq", lit(load_id).alias("load")
            )
            tables.replace_partitions(
                announcements_df, announcements_path, ["load"], cluster=False
            )
            new_ids = tables.read_partitions(
                spark, announcements_path, _ANNOUNCEMENT_SCHEMA, "load", [load_id]
            ).select("id")
            state.table.commit(
                {
                    "ids": state.appended(
                        new_ids.union(seen_ids) if batch_id == 0 else new_ids
                    )
                }
            )

    return start(
        filter_valid_records(records).select(*SUMMARY_FIELDS, *RUN_ORDER),
        write_announcements,
        checkpoint,
        every,
    )


def read_announcements(spark: SparkSession, announcements_path: str) -> DataFrame:
    """Read all announcements written by `start_announcing`."""
    return tables.read_table(spark, announcements_path, _ANNOUNCEMENT_SCHEMA).drop(
        "load"
    )


def start_quality_windows(
    records: DataFrame,
    figures_path: str,
    checkpoint: str,
    every: str | None = None,
    period_hours: int = 1,
) -> StreamingQuery:
    """Maintain counts of deliveries and of distinct, valid and late records per 15-minute arrival window.

    Duplicates can arrive arbitrarily late, so all sequence numbers are retained, in partitions of `period_hours`.
    Each batch reads and rewrites only the partitions it has rows for. Use a longer period if batches span days,
    and do not change it for the lifetime of the checkpoint.
    """
    delay_micros = unix_micros("landed_at") - unix_micros("run_ts")
    arrivals_df = records.select(
        period_stamp("landed_at", period_hours).alias("period"),
        window_start("landed_at", WINDOW_MINUTES).alias("window_start"),
        "seq",
        is_valid().alias("valid"),
        (delay_micros > LATE_AFTER_MINUTES * MICROS_PER_MINUTE).alias("late"),
    )
    ledger = Ledger(checkpoint, "period")

    def update_metrics(batch_df: DataFrame, batch_id: int) -> None:
        deliveries_df = batch_df.groupBy(*arrivals_df.columns).agg(
            count("*").alias("deliveries")
        )
        affected_periods = ledger.record(deliveries_df, batch_id)
        metrics_df = (
            ledger.read(deliveries_df, affected_periods)
            .groupBy(*arrivals_df.columns)
            .agg(F.sum("deliveries").alias("deliveries"))
            .groupBy("period", "window_start")
            .agg(
                F.sum("deliveries").alias("deliveries"),
                count("*").alias("records"),
                count_if("valid").alias("valid_records"),
                count_if("late").alias("late_records"),
            )
            .withColumn("valid_share", col("valid_records") / col("records"))
        )
        tables.replace_partitions(metrics_df, figures_path, ["period"])

    return start(arrivals_df, update_metrics, checkpoint, every)


def read_quality_windows(spark: SparkSession, figures_path: str) -> DataFrame:
    """Read the metrics table maintained by `start_quality_windows`."""
    return tables.read_table(spark, figures_path, _WINDOW_SCHEMA).drop("period")
