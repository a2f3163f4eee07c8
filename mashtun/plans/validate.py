"""Profile the stored layers and enforce the quality gate, which requires every layer to be non-empty."""

import logging
import re
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from mashtun.errors import IncompleteTableError, QualityGateError, VerificationError
from mashtun.fields import LOCATION
from mashtun.functions.numbers import total
from mashtun.functions.text import location_key
from mashtun.lake import Lake
from mashtun.operators.counting import count_by, row_count
from mashtun.operators.quality import partition_sizes, with_validation_result
from mashtun.operators.shapes import page_shapes, profile_shapes
from mashtun.sources import bronze, filesystem, gold, silver
from mashtun.sources.page_files import FILE_KEY
from mashtun.sources.profiled import FileProfileLedger
from mashtun.sources.scratch import Scratch
from mashtun.sources.tables import constant_table

log = logging.getLogger(__name__)

_PROFILE_SCHEMA = (
    "layer string, records long, columns long, partitions long, passed boolean"
)

# Spark, Parquet and Hadoop errors that indicate missing or corrupt table files, as opposed to other job failures.
_UNREADABLE = re.compile(
    "PATH_NOT_FOUND|FILE_NOT_EXIST|UNABLE_TO_INFER_SCHEMA|CANNOT_READ_FILE_FOOTER|PARQUET_COLUMN_DATA_TYPE_MISMATCH"
    "|is not a Parquet file|ParquetDecodingException|ChecksumException"
)


def profile_layers(
    spark: SparkSession, lake: Lake, count_bronze: Callable[[], DataFrame] | None = None
) -> DataFrame:
    """Return one row per layer with `records`, `columns` (bronze only), `partitions` (silver only) and `passed`.

    A missing, partially written or corrupt layer reports 0 records; any other failure raises. For an external
    bronze table, pass a `count_bronze` that returns one row with `records` and `columns`.
    """

    def measure_bronze() -> DataFrame:
        return count_bronze() if count_bronze else profile_bronze(spark, lake, scratch)

    def measure_silver() -> DataFrame:
        partition_counts = count_by(
            silver.read_silver(spark, lake.silver, silver.BASE_SCHEMA), [LOCATION]
        )
        return partition_counts.agg(
            total("count").alias("records"), F.count("*").alias("partitions")
        )

    def measure_gold() -> DataFrame:
        return row_count(gold.read_gold(spark, lake.gold))

    with Scratch(spark, "profile") as scratch:
        layers = [
            _profile_layer("bronze", measure_bronze, columns=0),
            _profile_layer("silver", measure_silver, partitions=0),
            _profile_layer("gold", measure_gold),
        ]
    return constant_table(spark, layers, _PROFILE_SCHEMA)


def profile_bronze(spark: SparkSession, lake: Lake, scratch: Scratch) -> DataFrame:
    """Return one row with bronze's `records` and `columns` counts."""
    return profile_shapes(bronze_shapes(spark, lake, scratch))


def bronze_shapes(spark: SparkSession, lake: Lake, scratch: Scratch) -> DataFrame:
    """Return the shapes (counts and field names) of all bronze data, reading only files not yet profiled.

    Each file's profile is persisted in the lake. Files removed from bronze are excluded, and a compacted page file
    is counted only through its compacted copy.
    """
    ledger = FileProfileLedger(spark, lake)
    files = bronze.list_bronze(spark, lake.bronze, scratch)
    is_first_scan = ledger.is_empty()
    if batch := bronze.read_batch(ledger.unseen(files), lake.bronze, scratch):
        ledger.note(batch.files, page_shapes(batch.pages))
    shapes = (
        ledger.shapes()
        if is_first_scan
        else ledger.shapes().join(files, "key", "left_semi")
    )
    if filesystem.exists(spark, bronze.compaction_folders(lake.bronze)[0]):
        compacted = shapes.filter(bronze.is_compacted_file())
        shapes = shapes.join(
            compacted.select(FILE_KEY), FILE_KEY, "left_anti"
        ).unionByName(compacted)
    return shapes


def table_size(records: DataFrame) -> DataFrame:
    """Return the `records` and `columns` counts of an external bronze table."""
    return row_count(records).withColumn("columns", lit(len(records.columns)))


def _profile_layer(
    layer: str, measure: Callable[[], DataFrame], **fallback_metrics: int
) -> dict:
    try:
        (row,) = measure().collect()
        metrics = row.asDict()
    except (IncompleteTableError, PySparkException, Py4JJavaError) as error:
        if not isinstance(error, IncompleteTableError) and not _UNREADABLE.search(
            str(error)
        ):
            raise
        log.warning("the %s layer cannot be read and counts as empty: %s", layer, error)
        metrics = {"records": 0, **fallback_metrics}
    passed = metrics["records"] > 0
    log.log(
        logging.INFO if passed else logging.ERROR,
        "%s %s: %s",
        layer,
        "passed" if passed else "failed",
        metrics,
    )
    return {"layer": layer, **metrics, "passed": passed}


def quality_report(profile: DataFrame) -> DataFrame:
    """Pivot a layer profile into one row, adding the bronze-to-silver retention rate and the quality gate result."""

    def layer_metric(layer: str, name: str) -> Column:
        return F.max(when(col("layer") == layer, col(name))).alias(f"{layer}_{name}")

    return with_validation_result(
        profile.agg(
            layer_metric("bronze", "records"),
            layer_metric("bronze", "columns"),
            layer_metric("silver", "records"),
            layer_metric("silver", "partitions"),
            layer_metric("gold", "records"),
        )
    )


def enforce_gate(profile: DataFrame) -> None:
    """Raise if any layer in the profile is empty."""
    failed = [row.layer for row in profile.collect() if not row.passed]
    if failed:
        raise QualityGateError(f"no rows in {', '.join(failed)}")


def check_partitions(spark: SparkSession, silver_path: str) -> DataFrame:
    """Verify that each silver row is in the partition for its location key, and return the partition sizes.

    Raises if a row is in the wrong partition or a partition directory is empty.
    """
    silver_df = silver.read_silver(spark, silver_path, silver.BASE_SCHEMA)
    # Count misplaced rows instead of listing them, so only one row per partition is collected.
    partitions = silver_df.groupBy(LOCATION).agg(
        count_if(~col(LOCATION).eqNullSafe(location_key())).alias("strays")
    )
    misplaced_counts = {row[LOCATION]: row.strays for row in partitions.collect()}
    valid_dirs = (
        silver.folder_name(key) for key, count in misplaced_counts.items() if count == 0
    )
    invalid_dirs = (
        silver.SilverTable(spark, silver_path).folder_names().difference(valid_dirs)
    )
    if invalid_dirs or any(misplaced_counts.values()):
        raise VerificationError(
            f"folders of {silver_path} are empty or hold rows of other places: {sorted(invalid_dirs)}"
        )
    return partition_sizes(silver_df)
