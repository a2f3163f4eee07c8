"""Tests that promoting undeclared fields to columns matches a rebuild with those fields in the schema."""

import pytest
from pyspark.sql.types import StructType

from mashtun import cli
from mashtun.errors import MashtunError
from mashtun.fields import ADDED_FIELDS
from mashtun.plans.incremental import merge_raw_records
from mashtun.plans.promotion import promote_fields
from mashtun.plans.transform import build_silver, rebuild_silver
from mashtun.sources.page_files import restore_page_files
from mashtun.sources.silver import SilverTable, read_silver, write_silver
from tests.support import to_multiset, day, make_raw_records, listing, page_file, table

SNAPSHOT = [
    listing("fits", seats=40, owner={"since": 1999}, note="é"),
    listing(
        "misfit", seats="many", owner={"since": 2001, "until": 2005}, rating="high"
    ),
    listing("null", seats=None, state="y" * 300),
    *(listing(str(i)) for i in range(20)),
]


def test_promoted_silver_matches_rebuild_and_preserves_deltas_and_versions(
    spark, lake, tmp_path
):
    fields = StructType.fromDDL(
        "seats long, owner struct<since:long>, `never.seen` string"
    )
    day1_df = make_raw_records(spark, 1, *SNAPSHOT)
    day3_df = make_raw_records(spark, 3, listing("0", seats=7), listing("1"))
    build_silver(day1_df, lake.silver)
    merge_raw_records(day3_df, lake.silver)
    assert SilverTable(spark, lake.silver).parts("deltas")
    assert promote_fields(spark, lake.silver, fields) == fields
    merge_raw_records(
        late_df := make_raw_records(
            spark, 2, listing("1", seats=2), listing("new", seats=3)
        ),
        lake.silver,
    )
    build_silver(
        day1_df.union(late_df).union(day3_df),
        rebuilt_path := str(tmp_path / "all"),
        StructType([*ADDED_FIELDS, *fields]),
    )
    promoted_df = read_silver(spark, lake.silver)
    assert to_multiset(promoted_df) == to_multiset(read_silver(spark, rebuilt_path))
    assert to_multiset(promoted_df.select("id", "seats").dropna()) == to_multiset(
        [("fits", 40), ("0", 7), ("new", 3)]
    )


def test_promotion_skips_existing_columns_and_rejects_conflicts(spark, lake):
    build_silver(make_raw_records(spark, 1, listing("1")), lake.silver)
    assert promote_fields(spark, lake.silver, ADDED_FIELDS, infer=3) == StructType()
    for conflicting_ddl in ("rating string", "Name string", "seats long, Seats long"):
        with pytest.raises(MashtunError, match="cannot add"):
            promote_fields(spark, lake.silver, StructType.fromDDL(conflicting_ddl))
    assert SilverTable(spark, lake.silver).commits == 1
    write_silver(table(spark, "silver_stored", [listing("1")]), lake.silver)
    with pytest.raises(MashtunError, match="not made from raw records"):
        promote_fields(spark, lake.silver, infer=1)


def test_daily_rebuild_preserves_inferred_column(spark, lake, tmp_path):
    page = [listing("1", seats=4, note="x"), listing("2", seats=2.5)]
    restore_page_files(
        table(spark, "bronze_files", [page_file("1.json", day(1), page)]), lake.bronze
    )
    rebuild_silver(spark, lake)
    remaining_fields_path = str(tmp_path / "remaining")
    assert (
        cli.main(
            [
                "promote",
                "--lake",
                str(tmp_path / "lake"),
                "--infer",
                "1",
                "--output",
                remaining_fields_path,
            ]
        )
        == 0
    )
    assert to_multiset(spark.read.parquet(remaining_fields_path)) == to_multiset(
        [("note", "string", 1)]
    )
    promoted_rows = to_multiset(read_silver(spark, lake.silver))
    rebuild_silver(spark, lake)
    assert to_multiset(read_silver(spark, lake.silver)) == promoted_rows
    assert to_multiset(read_silver(spark, lake.silver).select("seats")) == to_multiset(
        [[4.0], [2.5]]
    )
