"""Tests that writing the version history table shuffles the records once, regardless of key skew."""

import re

import pytest
from pyspark.sql.functions import col

from mashtun.operators.history import repartition_by_id, version_history
from mashtun.operators.sketches import hot_ids
from mashtun.plans.history_tables import write_version_history
from mashtun.sources import tables
from tests.support import to_multiset, day, executed_plan, record, table

# Synthetic listings: 300 ids in each of three runs, and one placeholder id shared by 240 distinct records.
UNIFORM_RECORDS = [
    record(seq, day(1 + seq // 300), str(seq % 300), phone=str(seq // 450))
    for seq in range(900)
]
HOT_KEY_RECORDS = [
    record(1000 + i, day(1 + i % 3), "unknown", name=str(i)) for i in range(240)
]
EDGE_CASE_RECORDS = [
    record(2000, day(1), None),
    record(2001, day(1), " "),
    record(2002, day(3), "unknown", city=None),
    record(2003, day(2), "1", name=" "),
    record(2004, day(2), "2", brewery_type=None),
    record(2005, day(2), "3", phone="tied"),
    record(2005, day(2), "3", phone=None),
    record(2006, day(1), "4", phone=None) | {"run_ts": None},
    record(2007, day(1), "unknown") | {"run_ts": None},
]


def test_write_version_history_shuffles_records_once(spark, tmp_path, monkeypatch):
    plans = []
    monkeypatch.setattr(
        tables, "replace_table", lambda df, _: plans.append(executed_plan(df))
    )
    write_version_history(
        table(spark, "bronze_records", UNIFORM_RECORDS), str(tmp_path / "versions")
    )
    assert [len(re.findall(r"\bExchange ", plan)) for plan in plans] == [1]


def test_repartition_by_id_reduces_hot_key_to_one_record_per_run(spark):
    bronze_df = table(spark, "bronze_records", UNIFORM_RECORDS + HOT_KEY_RECORDS)
    assert hot_ids(bronze_df, 8) == ["unknown"]
    assert to_multiset(
        repartition_by_id(bronze_df).filter(col("id") == "unknown").select("seq")
    ) == to_multiset(zip(range(1237, 1240)))


@pytest.mark.parametrize(
    "rows",
    [
        UNIFORM_RECORDS + EDGE_CASE_RECORDS * 2,
        UNIFORM_RECORDS + (HOT_KEY_RECORDS + EDGE_CASE_RECORDS) * 2,
        EDGE_CASE_RECORDS[:2],
        [],
    ],
    ids=len,
)
def test_written_table_matches_version_history_with_nulls_duplicates_and_ties(
    spark, tmp_path, rows
):
    bronze_df = table(spark, "bronze_records", rows)
    assert to_multiset(
        write_version_history(bronze_df, str(tmp_path / "versions"))
    ) == to_multiset(version_history(bronze_df))
