"""Feed health metrics: request error rates, freshness and reconciliation of the delivered data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    regexp_extract,
    try_divide,
    when,
)

from mashtun.functions.numbers import total
from mashtun.functions.text import is_filled
from mashtun.operators.joins import join_null_safe
from mashtun.operators.pages import PAGE_FILE_NAME, inspect_files, is_corrupt
from mashtun.operators.quality import layer_sizes, with_validation_result

REQUEST_KEY = ["run_id", "page", "attempt"]


def join_run_counts(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """Left join `counts` onto `runs`, filling missing counts with 0."""
    return runs.join(counts, "run_id", "left").fillna(
        0, [name for name in counts.columns if name != "run_id"]
    )


def error_rates(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute each feed's error rate and its counts of timeouts, dropped and throttled requests, and other HTTP errors."""
    status = col("http_status")
    not_timed_out = ~col("timed_out")
    error_conditions = {
        "timeouts": col("timed_out"),
        "dropped": not_timed_out & status.isNull(),
        "throttled": not_timed_out & (status == 429),
        "http_errors": not_timed_out & (status >= 400) & (status != 429),
    }
    counts = (
        responses.select(*REQUEST_KEY, "timed_out", "http_status")
        .distinct()
        .groupBy("run_id")
        .agg(
            count("*").alias("requests"),
            *(
                count_if(condition).alias(name)
                for name, condition in error_conditions.items()
            ),
        )
    )
    return (
        join_run_counts(runs.select("run_id", "feed"), counts)
        .groupBy("feed")
        .agg(
            count("*").alias("runs"),
            *(total(name).alias(name) for name in ("requests", *error_conditions)),
        )
        .withColumn(
            "error_rate", try_divide(sum(map(col, error_conditions)), col("requests"))
        )
    )


def freshness(run_progress: DataFrame) -> DataFrame:
    """Return the time of each feed's last complete snapshot and the number of incomplete runs since."""
    last_complete = (
        run_progress.filter("complete")
        .groupBy("feed")
        .agg(F.max("run_ts").alias("last_complete"))
    )
    is_after_last_complete = coalesce(col("run_ts") > col("last_complete"), lit(True))
    return (
        join_null_safe(run_progress, last_complete, ["feed"], "left")
        .groupBy("feed")
        .agg(
            count("*").alias("runs"),
            count_if("complete").alias("complete_runs"),
            F.max("run_ts").alias("last_run"),
            F.max("last_complete").alias("last_complete_run"),
            count_if(is_after_last_complete).alias("short_runs_since"),
        )
    )


def reconcile_runs(runs: DataFrame, records: DataFrame) -> DataFrame:
    """Reconcile each run's reported total against the distinct ids it delivered.

    Duplicates suggest that pagination shifted during the run. A shortfall suggests an early stop or a wrong total.
    """
    id_counts = records.groupBy(
        "run_id", when(is_filled("id"), col("id")).alias("id")
    ).count()
    run_counts = id_counts.groupBy("run_id").agg(
        total("count").alias("landed"),
        total(when(col("id").isNull(), col("count"))).alias("without_id"),
        count("id").alias("distinct_ids"),
    )
    deduplicated_count = col("without_id") + col("distinct_ids")
    return join_run_counts(
        runs.select("run_id", col("total").alias("expected")), run_counts
    ).withColumns(
        {
            "repeats": col("landed") - deduplicated_count,
            "shortfall": col("expected") - deduplicated_count,
        }
    )


def check_quality_per_run(runs: DataFrame, records: DataFrame) -> DataFrame:
    """Apply the data quality checks to each run separately, so historical data cannot mask an empty load."""
    return with_validation_result(
        join_run_counts(
            runs.select("run_id"),
            layer_sizes(records, ["page", "position"], ["run_id"]),
        )
    )


def audit_page_files(files: DataFrame) -> DataFrame:
    """Count empty files, invalid files, and pages with zero or multiple valid files, per feed and ingest date."""
    pattern = rf"(?s)\A(.+)/{PAGE_FILE_NAME}\z"
    feed, date, page = (regexp_extract("path", pattern, group) for group in (1, 2, 4))
    page_files = files.select(
        feed.alias("feed"),
        date.alias("ingest_date"),
        page.try_cast("int").alias("page"),
        "content",
    )
    is_valid_file = (col("kind") == "array") & (col("objects") > 0)
    is_invalid_file = is_corrupt() | (col("kind") == "object")
    page_stats = (
        inspect_files(page_files.filter(col("page") >= 1))
        .groupBy("feed", "ingest_date", "page")
        .agg(
            count("*").alias("files"),
            count_if(is_valid_file).alias("good_files"),
            count_if(is_invalid_file).alias("bad_files"),
            total(when(is_valid_file, col("objects"))).alias("records"),
        )
    )
    valid_file_count = col("good_files")
    return (
        page_stats.groupBy("feed", "ingest_date")
        .agg(
            total("files").alias("files"),
            total(col("files") - valid_file_count - col("bad_files")).alias(
                "empty_files"
            ),
            total("bad_files").alias("bad_files"),
            total("records").alias("records"),
            F.max("page").alias("last_page"),
            (F.max("page") - count_if(valid_file_count > 0)).alias("missing_pages"),
            count_if(valid_file_count > 1).alias("repeated_pages"),
        )
        .withColumn("sound", col("missing_pages") == 0)
    )
