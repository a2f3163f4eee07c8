"""Bronze maintenance jobs. They write a verified copy and leave deleting the original to its owner."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    lit,
    posexplode,
)

from mashtun.errors import VerificationError
from mashtun.fields import RUN_ORDER
from mashtun.functions.dates import utc_date
from mashtun.functions.json_text import split_objects
from mashtun.functions.numbers import total
from mashtun.operators.cleaning import rejected_records, filter_valid_records
from mashtun.operators.dedup import keep_latest
from mashtun.operators.history import with_run_date
from mashtun.operators.joins import union_by_name
from mashtun.operators.pages import (
    array_text,
    ingest_date,
    inspect_files,
    is_corrupt,
    with_text_fields,
)
from mashtun.operators.quality import content_hash
from mashtun.sources import bronze, filesystem, tables
from mashtun.sources.page_files import FILE_KEY, read_page_files
from mashtun.sources.scratch import Scratch


def compact_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Compact a bronze root's page files and return a per-date report. Later jobs read the compacted copy instead."""
    return compact_page_files(
        read_page_files(spark, root), *bronze.compaction_folders(root)
    )


def compact_page_files(
    files: DataFrame, compacted_path: str, corrupt_path: str
) -> DataFrame:
    """Compact page files into large Parquet files partitioned by ingest date, and return a per-date report.

    Each record keeps its JSON text, its source file's path and timestamp, and its position. Corrupt files are written
    to `corrupt_path` unchanged. Each date in the input is fully overwritten; other dates are untouched. Raises if that
    would drop the compacted copy of a file not in `files`, or if the record count read back differs from the source.
    """
    spark = files.sparkSession
    with Scratch(spark, "compaction") as scratch:
        # Opening small files is the bottleneck, so stage the result to read them only once.
        inspected = scratch.stage(
            inspect_files(files.withColumn("ingest_date", ingest_date()))
        )
        # Collect one value per ingest date to prune the partitions of other dates.
        dates = [
            row.ingest_date
            for row in inspected.select("ingest_date").distinct().collect()
        ]
        if (
            not _copies(spark, compacted_path, dates)
            .join(inspected, FILE_KEY, "left_anti")
            .isEmpty()
        ):
            raise VerificationError(
                f"{compacted_path} holds the only copy of other files of the same dates"
            )
        # Rebalance whole files before exploding them, so output files can never outnumber the page files.
        non_empty_files = inspected.filter(col("objects") > 0).hint(
            "rebalance", "ingest_date"
        )
        exploded_records = posexplode(
            split_objects(array_text(), col("objects"))
        ).alias("index", "record")
        records = non_empty_files.select(
            "path", "written_at", "ingest_date", exploded_records
        ).select(
            "path",
            "written_at",
            (col("index") + 1).alias("position"),
            "record",
            "ingest_date",
        )
        tables.replace_partitions(
            records, compacted_path, ["ingest_date"], cluster=False
        )
        corrupt_files = inspected.filter(is_corrupt()).select(
            "path", "written_at", "content", "ingest_date"
        )
        tables.replace_partitions(corrupt_files, corrupt_path, ["ingest_date"])

        report, metrics = Scratch(spark, "report").stage_and_measure(
            _compaction_report(inspected, _copies(spark, compacted_path, dates)),
            count_if(col("records") != col("expected")).alias("wrong_dates"),
        )
    if metrics["wrong_dates"]:
        raise VerificationError(
            f"{metrics['wrong_dates']} dates in {compacted_path} differ from their page files"
        )
    return report.drop("expected")


def _copies(
    spark: SparkSession, compacted_path: str, dates: list[str | None]
) -> DataFrame:
    """Read the compacted records for the given ingest dates. None selects files with no date."""
    date = col("ingest_date")
    date_filter = date.isin(dates) | (date.isNull() & lit(None in dates))
    return bronze.read_compacted(spark, compacted_path).filter(date_filter)


def _compaction_report(inspected: DataFrame, compacted: DataFrame) -> DataFrame:
    source_counts = inspected.groupBy("ingest_date").agg(
        count("*").alias("source_files"),
        count_if(is_corrupt()).alias("corrupt_files"),
        total("objects").alias("expected"),
    )
    output_counts = (
        with_text_fields(
            compacted.withColumn("file", col("_metadata.file_path")), ["id"]
        )
        .groupBy("ingest_date")
        .agg(
            count("*").alias("records"),
            count_distinct("id").alias("distinct_ids"),
            count_distinct("file").alias("output_files"),
        )
    )
    metric_names = (
        "source_files",
        "corrupt_files",
        "records",
        "distinct_ids",
        "output_files",
        "expected",
    )
    return (
        union_by_name(source_counts, output_counts)
        .groupBy("ingest_date")
        .agg(*(total(name).alias(name) for name in metric_names))
    )


def expire_history(
    records: DataFrame, trimmed_path: str, retention_days: int = 3
) -> DataFrame:
    """Write the last `retention_days` days of records plus older ones still in silver, and report counts per run date.

    The trimmed layer is a copy, which is read back to verify that it produces the same silver as the full history.
    Drop the full history only if this returns without raising.
    """
    spark = records.sparkSession
    _check_not_overwriting_input(records, trimmed_path)
    dated_records = with_run_date(records)
    is_recent = col("run_date") > date_sub(
        records.agg(utc_date(F.max("run_ts"))).scalar(), retention_days
    )
    with Scratch(spark, "expiry") as scratch:
        latest_records = scratch.stage(keep_latest(filter_valid_records(dated_records)))
        tables.replace_table(
            union_by_name(
                dated_records.filter(is_recent), latest_records.filter(~is_recent)
            ),
            trimmed_path,
            ["run_date"],
        )
        trimmed = tables.read_table(spark, trimmed_path, dated_records.schema)
        _verify_silver_unchanged(latest_records, trimmed)

    original_counts = dated_records.groupBy("run_date").agg(
        count("*").alias("rows_before")
    )
    retained_counts = trimmed.groupBy("run_date").agg(count("*").alias("rows_kept"))
    return (
        original_counts.join(retained_counts, "run_date", "left")
        .fillna(0, ["rows_kept"])
        .withColumn("rows_expired", col("rows_before") - col("rows_kept"))
    )


def _verify_silver_unchanged(latest_records: DataFrame, trimmed: DataFrame) -> None:
    def hash_rows(df: DataFrame) -> DataFrame:
        return df.select("id", *RUN_ORDER, content_hash().alias("content"))

    combined = hash_rows(latest_records).unionByName(
        keep_latest(hash_rows(filter_valid_records(trimmed)))
    )
    if (
        not combined.groupBy(*combined.columns)
        .count()
        .filter(col("count") != 2)
        .isEmpty()
    ):
        raise VerificationError(
            "silver built from the trimmed layer would differ; keep the full history"
        )


def quarantine(records: DataFrame, valid_path: str, quarantine_path: str) -> None:
    """Write valid records to one table, and rejected records, intact and with their rejection reasons, to another."""
    for path in (valid_path, quarantine_path):
        _check_not_overwriting_input(records, path)
    tables.replace_table(filter_valid_records(records), valid_path)
    tables.replace_table(rejected_records(records), quarantine_path)


def _check_not_overwriting_input(df: DataFrame, path: str) -> None:
    if filesystem.contains_any_file(df.sparkSession, path, df.inputFiles()):
        raise ValueError(f"{path} holds the job's own input")
