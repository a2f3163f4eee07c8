"""Full rebuilds from bronze to silver and from silver to gold. Runs retracted from a table remain excluded."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from mashtun.errors import EmptySilverError
from mashtun.fields import (
    ADDED_FIELDS,
    GOLD_DIMENSIONS,
    REQUIRED_FIELDS,
    RUN_ORDER,
    SOURCE_FIELDS,
)
from mashtun.functions.numbers import total
from mashtun.lake import Lake
from mashtun.operators.counting import count_by
from mashtun.operators.dedup import deduplicate_with_counts
from mashtun.operators.joins import union_by_name
from mashtun.operators.pages import parsed_version
from mashtun.operators.schemas import (
    OTHER_FIELDS,
    added_fields_of,
    infer_added_fields,
    silver_rows,
    deduplicate_raw_with_counts,
)
from mashtun.operators.shapes import SHAPE, records_and_shapes, aggregated_shapes
from mashtun.sources import bronze, gold, silver
from mashtun.sources.profiled import FileProfileLedger
from mashtun.sources.retracted import exclude_retracted
from mashtun.sources.scratch import Scratch

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SilverCounts:
    """Record counts at each step of a rebuild."""

    bronze_records: int
    valid_records: int
    silver_records: int

    @property
    def duplicates_removed(self) -> int:
        """The number of valid records superseded by a newer record with the same id."""
        return self.valid_records - self.silver_records


class BronzeScan(NamedTuple):
    """The scanned bronze `files`, their staged, deduplicated raw records (`survivors`), and the per-step `counts`."""

    files: DataFrame
    survivors: DataFrame
    counts: SilverCounts


def build_silver(
    raw_records: DataFrame,
    silver_path: str,
    added: StructType = ADDED_FIELDS,
    required: Sequence[str] = REQUIRED_FIELDS,
    allow_empty: bool = False,
    infer: int = 0,
) -> SilverCounts:
    """Overwrite silver with the latest valid raw record per id, reading bronze once.

    Fields in `added` get typed columns alongside the twelve source fields. All others share one column, so records
    cannot change the schema. The `infer` most frequent of those also get their own columns, with inferred types.
    """

    def to_silver_rows(df: DataFrame) -> DataFrame:
        return silver_rows(df, infer_added_fields(df, infer, added) if infer else added)

    deduplicated = deduplicate_raw_with_counts(
        exclude_retracted(raw_records, silver_path), required
    )
    return _replace_silver(deduplicated, to_silver_rows, silver_path, allow_empty)


def build_silver_from_records(
    records: DataFrame,
    silver_path: str,
    required: Sequence[str] = REQUIRED_FIELDS,
    allow_empty: bool = False,
) -> SilverCounts:
    """Like `build_silver`, but for already parsed records with `run_ts` and `seq` columns."""
    value_columns = [name for name in SOURCE_FIELDS if name != "id"]
    deduplicated = deduplicate_with_counts(
        exclude_retracted(records, silver_path),
        value_columns,
        RUN_ORDER,
        required=required,
    )
    to_silver_rows = lambda df: df.select(*SOURCE_FIELDS, parsed_version())
    return _replace_silver(deduplicated, to_silver_rows, silver_path, allow_empty)


def rebuild_silver(spark: SparkSession, lake: Lake) -> SilverCounts:
    """Rebuild silver from all of bronze, using `scan_bronze` so that the quality gate needs no separate scan."""
    added = declared_fields(spark, lake.silver)
    with Scratch(spark, "silver") as scratch:
        files = bronze.exclude_compacted(
            bronze.list_bronze(spark, lake.bronze, scratch), lake.bronze
        )
        if scan := scan_bronze(files, lake, scratch):
            return _write_silver(
                silver_rows(scan.survivors, added),
                scan.counts,
                lake.silver,
                allow_empty=False,
            )
    return build_silver(bronze.read_records(spark, lake.bronze), lake.silver, added)


def declared_fields(spark: SparkSession, silver_path: str) -> StructType:
    """The usual added fields, and any others that have columns in a silver table made from raw records."""
    table = silver.SilverTable(spark, silver_path)
    existing = (
        added_fields_of(table.schema)
        if table.exists and OTHER_FIELDS in table.schema.names
        else []
    )
    return StructType(
        [
            *ADDED_FIELDS,
            *(
                field
                for field in existing
                if field.name.lower() not in ADDED_FIELDS.names
            ),
        ]
    )


def scan_bronze(files: DataFrame, lake: Lake, scratch: Scratch) -> BronzeScan | None:
    """Scan the listed files once for the latest valid record per id. Return None if there are no files.

    The same pass profiles new page files and loads for the quality gate, including retracted runs. Files that are
    already profiled are not profiled again, so the scan can be retried after a failure.
    """
    ledger = FileProfileLedger(files.sparkSession, lake)
    is_new = ~col("seen") & ~bronze.is_compacted_file()
    new_batch, seen_batch = bronze.read_batches(
        ledger.with_seen(files), lake.bronze, scratch, is_new, ~is_new
    )
    record_dfs = [seen_batch.records] if seen_batch else []
    if new_batch:
        record_dfs.append(records_and_shapes(new_batch.pages))
    if not record_dfs:
        return None
    records = exclude_retracted(union_by_name(*record_dfs), lake.silver)
    deduplicated, counts = _stage_and_count(
        deduplicate_raw_with_counts(records, within=[SHAPE] if new_batch else []),
        scratch,
    )
    if new_batch:
        ledger.note(new_batch.files, aggregated_shapes(deduplicated))
    return BronzeScan(
        union_by_name(*(batch.files for batch in (new_batch, seen_batch) if batch)),
        deduplicated.filter(isnotnull("id")),
        counts,
    )


def _replace_silver(
    deduplicated: DataFrame,
    to_silver_rows: Callable[[DataFrame], DataFrame],
    path: str,
    allow_empty: bool,
) -> SilverCounts:
    with Scratch(deduplicated.sparkSession, "silver") as scratch:
        staged, counts = _stage_and_count(deduplicated, scratch)
        return _write_silver(
            to_silver_rows(staged.filter(isnotnull("id"))), counts, path, allow_empty
        )


def _stage_and_count(
    deduplicated: DataFrame, scratch: Scratch
) -> tuple[DataFrame, SilverCounts]:
    """Stage and count the deduplicated records, so that an empty result is detected before silver is overwritten."""
    is_valid = isnotnull("id")
    is_record = isnull(SHAPE) if SHAPE in deduplicated.columns else lit(True)
    staged, metrics = scratch.stage_and_measure(
        deduplicated,
        total(when(is_record, col("copies"))).alias("bronze_records"),
        total(when(is_valid, col("copies"))).alias("valid_records"),
        count_if(is_valid).alias("silver_records"),
    )
    return staged, SilverCounts(**metrics)


def _write_silver(
    rows: DataFrame, counts: SilverCounts, path: str, allow_empty: bool
) -> SilverCounts:
    log.info("%s, %d duplicates removed", counts, counts.duplicates_removed)
    if (
        counts.silver_records == 0
        and not allow_empty
        and silver.SilverTable(rows.sparkSession, path).parts("rows")
    ):
        raise EmptySilverError(
            f"none of {counts.bronze_records} records is valid; {path} is left as it was"
        )
    silver.write_silver(rows, path)
    return counts


def build_gold(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    dimensions: Sequence[str] = GOLD_DIMENSIONS,
) -> None:
    """Overwrite gold with the stored silver table's row counts, grouped by the given string columns."""
    schema = StructType([StructField(name, StringType()) for name in dimensions])
    gold.write_gold(
        count_by(silver.read_silver(spark, silver_path, schema), dimensions), gold_path
    )


def build_silver_and_gold(spark: SparkSession, lake: Lake) -> SilverCounts:
    """Rebuild silver and gold from all of bronze. If the silver build fails, gold is left unchanged."""
    counts = build_silver(
        bronze.read_records(spark, lake.bronze),
        lake.silver,
        declared_fields(spark, lake.silver),
    )
    build_gold(spark, lake.silver, lake.gold)
    return counts
