"""Streaming ingestion of responses into bronze, and progress tracking for each run."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit
from pyspark.sql.streaming import StreamingQuery

from mashtun.functions.dates import date_stamp
from mashtun.functions.evaluation import prevent_filter_pushdown
from mashtun.operators import paging
from mashtun.operators.dedup import deduplicate
from mashtun.operators.feed_health import REQUEST_KEY
from mashtun.operators.joins import join_null_safe
from mashtun.sources import bronze, tables
from mashtun.sources.client import FetchPolicy
from mashtun.sources.listing import arrow_uri
from mashtun.sources.page_files import register_new_files
from mashtun.sources.paged import derive_run_id
from mashtun.sources.paged_format import PagedJsonFormat
from mashtun.streaming.batches import Ledger, assign_bucket, has_run, start, stream_name

_PROGRESS_SCHEMA = "run_id long, planned_pages long, good_pages long, first_gap long, complete boolean, part string"


def start_landing(
    responses_df: DataFrame, bronze_root: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Write each response that contains records to bronze exactly once, dated and ordered by its request time."""
    load_prefix = stream_name(responses_df.sparkSession, checkpoint)
    ledger = Ledger(checkpoint, "day")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        keys_df = batch_df.select(*REQUEST_KEY, "day").distinct()
        # Duplicate responses share a request time, so only this batch's day partitions need to be checked.
        days = ledger.record(keys_df, batch_id)
        seen_keys_df = ledger.read(keys_df, days).filter(col("batch") < batch_id)
        new_responses_df = deduplicate(batch_df, REQUEST_KEY).join(
            seen_keys_df, REQUEST_KEY, "left_anti"
        )
        non_empty_df = new_responses_df.withColumn(
            "objects", prevent_filter_pushdown(paging.response_record_count())
        ).filter(col("objects") > 0)
        bronze.land_pages(non_empty_df, bronze_root, load=f"{load_prefix}-{batch_id}")

    received_df = responses_df.filter(~col("timed_out")).select(
        *REQUEST_KEY,
        col("requested_at").alias("run_ts"),
        date_stamp("requested_at").alias("day"),
        "http_status",
        "body",
    )
    return start(received_df, write_batch, checkpoint, every)


def start_feed_landing(
    spark: SparkSession,
    url: str,
    run_ts: datetime,
    bronze_root: str,
    checkpoint: str,
    **options: object,
) -> StreamingQuery:
    """Ingest one run of a live feed, one page range per batch. `processAllAvailable` returns when the run ends.

    `options` are passed to `PagedJsonFormat`. After a failure, only the in-flight range is refetched.
    """
    load_prefix = stream_name(spark, checkpoint)
    spark.dataSource.register(PagedJsonFormat)
    reader = spark.readStream.format(PagedJsonFormat.name())
    responses_df = reader.load(
        url=url, progress=arrow_uri(spark, checkpoint), **options
    )
    run_columns = {
        "run_ts": lit(run_ts),
        "run_id": derive_run_id(lit(url), lit(run_ts)),
        "attempt": col("attempts"),
    }
    pages_df = responses_df.withColumns(run_columns).withColumn(
        "objects", prevent_filter_pushdown(paging.response_record_count())
    )
    write_batch = lambda batch_df, batch_id: bronze.land_pages(
        batch_df, bronze_root, load=f"{load_prefix}-{batch_id}"
    )
    return start(
        pages_df.filter(col("objects") > 0), write_batch, checkpoint, every="0 seconds"
    )


def start_file_watcher(
    spark: SparkSession,
    bronze_root: str,
    arrivals_path: str,
    checkpoint: str,
    every: str,
) -> StreamingQuery:
    """Poll for new page files and register them, so that a running `bronze.stream_file_records` picks them up."""
    ticks_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return start(
        ticks_df,
        lambda *_: register_new_files(spark, bronze_root, arrivals_path),
        checkpoint,
        every,
    )


def start_run_progress(
    responses_df: DataFrame,
    runs_df: DataFrame,
    progress_path: str,
    checkpoint: str,
    every: str | None = None,
    policy: FetchPolicy = FetchPolicy(),
    parts_per_day: int = 4,
) -> StreamingQuery:
    """Maintain a table of each run's non-empty page count and first missing page.

    A page's outcome can change when an earlier attempt arrives late, so the state stores attempts rather than counts.
    Each day's runs are hashed into partitions, and a batch rereads and rewrites only the partitions of its own runs.
    Set `parts_per_day` to the number of runs per day to get about one run per partition.
    """
    partition_key = concat_ws(
        "-",
        date_stamp("run_ts"),
        assign_bucket(runs_df.sparkSession, checkpoint, "run_id", parts_per_day),
    )
    planned_df = paging.plan_runs(runs_df).select(
        "run_id", "total_pages", partition_key.alias("part")
    )
    attempts_df = paging.usable_attempts(responses_df, policy.max_attempts).select(
        *REQUEST_KEY, "objects"
    )
    ledger = Ledger(checkpoint, "part")

    def write_progress(
        affected_runs_df: DataFrame, recorded_attempts_df: DataFrame
    ) -> None:
        progress_df = paging.run_progress(
            affected_runs_df, paging.first_responses(recorded_attempts_df)
        )
        tables.replace_partitions(progress_df, progress_path, ["part"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partitioned_df = join_null_safe(
            batch_df.distinct(), planned_df.select("run_id", "part"), ["run_id"]
        )
        partitions = ledger.record(partitioned_df, batch_id)
        write_progress(
            planned_df.filter(col("part").isin(partitions)),
            ledger.read(partitioned_df, partitions),
        )

    if not has_run(runs_df.sparkSession, checkpoint):
        write_progress(
            planned_df, tables.empty_table(runs_df.sparkSession, attempts_df.schema)
        )
    return start(attempts_df, process_batch, checkpoint, every)


def read_run_progress(spark: SparkSession, progress_path: str) -> DataFrame:
    """Read the progress table maintained by `start_run_progress`."""
    return tables.read_table(spark, progress_path, _PROGRESS_SCHEMA).drop("part")
