from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, isnotnull, isnull

from mashtun.errors import VerificationError
from mashtun.operators.dedup import latest_valid_records
from mashtun.operators.pages import files_as_pages, raw_records
from mashtun.plans import history_tables, housekeeping
from mashtun.plans.incremental import merge_new_files
from mashtun.queries import inputs, page_files
from mashtun.queries.page_files_sql import COMPACTION_COUNTS
from mashtun.sources import bronze, tables
from mashtun.sources.page_files import restore_page_files
from mashtun.sources.silver import read_silver
from tests.support import (
    assert_matches_sql,
    to_multiset,
    data_files,
    day,
    listing,
    page_file,
    record,
    table,
)


def test_compaction_counts_match_sql(spark, data_dir):
    report = page_files.bronze_compact_files(spark, data_dir)
    assert_matches_sql(report.drop("output_files"), data_dir, COMPACTION_COUNTS)
    assert all(
        (row.records > 0) <= row.output_files <= row.source_files
        for row in report.collect()
    )


def test_compaction_preserves_each_record_and_corrupt_file_exactly_once(
    spark, awkward_dir, tmp_path
):
    files = inputs.bronze_files(spark, awkward_dir)
    compacted_path, corrupt_path = bronze.compaction_folders(str(tmp_path))
    for _ in range(2):
        housekeeping.compact_page_files(files, compacted_path, corrupt_path)
    original_df = raw_records(files_as_pages(files))
    assert to_multiset(bronze.read_records(spark, str(tmp_path))) == to_multiset(
        original_df.filter(isnotnull("record"))
    )
    corrupt_source_paths = [
        row[0]
        for row in original_df.filter(isnull("record"))
        .select("_version.path")
        .collect()
    ]
    quarantined_df = spark.read.parquet(corrupt_path).select(*files.columns)
    assert to_multiset(quarantined_df) == to_multiset(
        files.filter(col("path").isin(corrupt_source_paths))
    )


def test_compacting_one_date_preserves_other_partitions(spark, tmp_path):
    compacted_path = str(tmp_path / "compacted")
    corrupt_path = str(tmp_path / "corrupt")
    for day_number in (11, 12):
        files = [
            page_file(
                f"ingested_at_202510{day_number}/000000-1.json",
                day(day_number),
                [listing(str(day_number))],
            )
        ]
        report = housekeeping.compact_page_files(
            table(spark, "bronze_files", files), compacted_path, corrupt_path
        )
    assert to_multiset(report) == to_multiset([("20251012", 1, 0, 1, 1, 1)])
    assert bronze.read_compacted(spark, compacted_path).count() == 2


def test_bronze_records_are_unchanged_after_deleting_compacted_page_files(spark, lake):
    def write_page(page: int) -> None:
        file = page_file(
            f"ingested_at_20251011/000000-{page}.json",
            day(11),
            [listing(str(page)), listing(None)],
        )
        restore_page_files(table(spark, "bronze_files", [file]), lake.bronze)

    write_page(1)
    before = to_multiset(bronze.read_records(spark, lake.bronze))
    housekeeping.compact_bronze(spark, lake.bronze)
    assert to_multiset(bronze.read_records(spark, lake.bronze)) == before
    for name in data_files(lake.bronze):
        Path(lake.bronze, name).unlink()
    assert to_multiset(bronze.read_records(spark, lake.bronze)) == before

    write_page(2)
    with pytest.raises(VerificationError, match="only copy"):
        housekeeping.compact_bronze(spark, lake.bronze)
    assert bronze.read_records(spark, lake.bronze).count() == 4
    merge_new_files(spark, lake)
    assert to_multiset(read_silver(spark, lake.silver).select("id")) == to_multiset(
        [["1"], ["2"]]
    )


def test_compaction_detects_data_loss(spark, awkward_dir, tmp_path, monkeypatch):
    write = tables.replace_partitions
    monkeypatch.setattr(
        tables,
        "replace_partitions",
        lambda df, *args, **kwargs: write(df.limit(3), *args, **kwargs),
    )
    with pytest.raises(VerificationError):
        housekeeping.compact_page_files(
            inputs.bronze_files(spark, awkward_dir), f"{tmp_path}/a", f"{tmp_path}/b"
        )


def test_history_expiry_preserves_latest_valid_records(spark, awkward_dir, tmp_path):
    records = inputs.bronze_records(spark, awkward_dir)
    trimmed_path = str(tmp_path / "trimmed")
    housekeeping.expire_history(records, trimmed_path)
    assert spark.read.parquet(trimmed_path).count() < records.count()
    assert to_multiset(
        latest_valid_records(spark.read.parquet(trimmed_path))
    ) == to_multiset(latest_valid_records(records))
    with pytest.raises(ValueError, match="own input"):
        housekeeping.expire_history(spark.read.parquet(trimmed_path), trimmed_path)


def test_history_expiry_detects_loss_of_latest_valid_record(
    spark, awkward_dir, tmp_path, monkeypatch
):
    write = tables.replace_table
    monkeypatch.setattr(
        tables,
        "replace_table",
        lambda df, *args: write(df.filter("id <> 'gone'"), *args),
    )
    with pytest.raises(VerificationError):
        housekeeping.expire_history(
            inputs.bronze_records(spark, awkward_dir), str(tmp_path / "trimmed")
        )


def test_union_of_valid_and_quarantined_rows_equals_input(spark, awkward_dir, tmp_path):
    records = inputs.bronze_records(spark, awkward_dir)
    housekeeping.quarantine(
        records, str(tmp_path / "valid"), str(tmp_path / "rejected")
    )
    valid_df, rejected_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("valid", "rejected")
    )
    assert to_multiset(valid_df) + to_multiset(
        rejected_df.drop("failed_fields")
    ) == to_multiset(records)


def test_backfilling_one_date_overwrites_only_that_partition(spark, tmp_path):
    path = str(tmp_path / "history")
    rows = [record(number, day(number), str(number)) for number in (1, 2, 3)]
    history_tables.backfill_gold(table(spark, "bronze_records", rows), path)
    before = data_files(path)
    with_late_record_df = table(
        spark, "bronze_records", [*rows, record(4, day(1), "late")]
    )
    history = history_tables.backfill_gold(
        with_late_record_df, path, [date(2025, 10, 2)]
    )
    assert {row.as_of_date.day: row["count"] for row in history.collect()} == {
        1: 1,
        2: 3,
        3: 3,
    }
    assert {
        name.split("/")[0] for name, _ in before.items() - data_files(path).items()
    } == {"as_of_date=2025-10-02"}
