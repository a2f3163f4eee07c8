from pathlib import Path

from mashtun.operators.counting import count_by
from mashtun.plans import housekeeping, transform
from mashtun.plans.readmission import readmit
from mashtun.sources.gold import read_gold
from mashtun.sources.silver import read_silver
from tests.support import to_multiset, data_files, day, record, table

RECORDS = [
    record(1, day(1), "closed", city="Austin"),
    record(900_000, day(1), "closed"),
    record(3, day(2), "closed", city=None, brewery_type="closed"),
    record(3, day(2), "closed", city=None, brewery_type="closed"),
    record(4, day(1), "moved"),
    record(5, day(2), "moved", city="", state="Ohio"),
    record(6, day(1), "too early", name=" "),
    record(7, day(1), "too early"),
    record(8, day(1), "overtaken"),
    record(9, day(1), "overtaken", name=None, phone="1"),
    record(10, day(3), "overtaken", phone="2"),
    record(11, day(3), None),
]


def test_readmit_merges_repaired_records_once_and_keeps_others_quarantined(spark, lake):
    records_df = table(spark, "bronze_records", RECORDS)
    quarantine_path = f"{lake.state}/quarantine"
    readmitted_path = f"{lake.state}/readmitted"
    housekeeping.quarantine(records_df, f"{lake.state}/valid", quarantine_path)
    transform.build_silver_from_records(records_df, lake.silver)
    transform.build_gold(spark, lake.silver, lake.gold)
    unrepairable_rows = to_multiset(
        spark.read.parquet(quarantine_path).filter("seq IN (5, 6, 11)")
    )
    repaired_rows = to_multiset(
        readmit(records_df, quarantine_path, readmitted_path, lake).select(
            "seq", "donor_seq", "city"
        )
    )
    assert repaired_rows == to_multiset([(3, 900_000, "Waco"), (9, 8, "Waco")])
    assert to_multiset(spark.read.parquet(quarantine_path)) == unrepairable_rows
    silver_df = read_silver(spark, lake.silver)
    affected_df = silver_df.filter("id IN ('closed', 'overtaken')").select(
        "brewery_type", "phone"
    )
    assert to_multiset(affected_df) == to_multiset([("closed", None), ("micro", "2")])
    assert to_multiset(read_gold(spark, lake.gold)) == to_multiset(count_by(silver_df))
    files_before = data_files(str(Path(lake.silver).parent))
    assert (
        to_multiset(
            readmit(records_df, quarantine_path, readmitted_path, lake).select(
                "seq", "donor_seq", "city"
            )
        )
        == repaired_rows
    )
    assert data_files(str(Path(lake.silver).parent)) == files_before
