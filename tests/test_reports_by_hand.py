"""Tests for the history and report operators, using synthetic listings and hand-computed expected rows."""

from datetime import date

import pytest

from mashtun.operators import counting, history, spelling
from tests.support import to_multiset, day, listing, record, table

# There are runs on the 1st, 2nd and 4th. `a` closes and reopens, `b` moves and is then listed without a name,
# `c` is listed on the first day only, and `d` is new on the last.
RECORDS = [
    record(1, day(1), "a"),
    record(2, day(1), "b"),
    record(3, day(1), "c", state="Ohio"),
    record(4, day(1), None),
    record(5, day(2), "a", brewery_type="closed"),
    record(6, day(2), "b", state="Ohio", city="Kent"),
    record(7, day(4), "a"),
    record(8, day(4), "b", name=" "),
    record(9, day(4), "d", brewery_type=None),
    record(9, day(4), "d", brewery_type=None),
]
FIRST, SECOND, THIRD, FOURTH = (
    date(2025, 10, day_number) for day_number in (1, 2, 3, 4)
)

SILVER = [
    listing("1"),
    listing("2"),
    listing("3", brewery_type="Micro ", city="Austin"),
    listing("4", brewery_type=None, city="Dallas"),
    listing("x", state="texas", brewery_type=""),
    listing(" X", state="Ohio", name="ALPHA"),
]


@pytest.fixture
def records(spark):
    return table(spark, "bronze_records", RECORDS)


@pytest.fixture
def silver(spark):
    return table(spark, "silver_stored", SILVER)


def test_version_history_tracks_validity_intervals(records):
    versions_df = history.version_history(records)
    assert to_multiset(
        versions_df.select(
            "id", "version", "brewery_type", "valid_from", "valid_to", "is_current"
        )
    ) == to_multiset(
        [
            ("a", 1, "micro", day(1), day(2), False),
            ("a", 2, "closed", day(2), day(4), False),
            ("a", 3, "micro", day(4), None, True),
            ("b", 1, "micro", day(1), day(2), False),
            ("b", 2, "micro", day(2), None, True),
            ("c", 1, "micro", day(1), None, True),
            ("d", 1, None, day(4), None, True),
        ]
    )


def test_snapshot_diff_compares_consecutive_snapshots(records):
    assert to_multiset(history.snapshot_diff(records)) == to_multiset(
        [
            (SECOND, "a", FIRST, "changed", ["brewery_type"]),
            (SECOND, "b", FIRST, "changed", ["city", "state"]),
            (SECOND, "c", FIRST, "removed", []),
            (FOURTH, "a", SECOND, "changed", ["brewery_type"]),
            (FOURTH, "b", SECOND, "removed", []),
            (FOURTH, "d", SECOND, "added", []),
        ]
    )


def test_detects_type_transitions_and_vanished_and_stale_breweries(records):
    expected_transitions = [
        ("US", "micro", "closed", 1, 1),
        ("US", "closed", "micro", 1, 1),
    ]
    assert to_multiset(history.type_transitions(records)) == to_multiset(
        expected_transitions
    )
    assert to_multiset(history.vanished_breweries(records)) == to_multiset(
        [("c", "Alpha", "micro", "Ohio", "US", day(1), 2)]
    )
    assert to_multiset(history.stale_survivors(records)) == to_multiset(
        [("b", 6, day(2), day(4), 1, ["name"])]
    )


def test_daily_gold_reports_counts_as_of_each_run_date(records):
    assert to_multiset(history.daily_gold(records).drop("country")) == to_multiset(
        [
            (FIRST, "micro", "Texas", 2),
            (FIRST, "micro", "Ohio", 1),
            (SECOND, "closed", "Texas", 1),
            (SECOND, "micro", "Ohio", 2),
            (FOURTH, "micro", "Texas", 1),
            (FOURTH, None, "Texas", 1),
            (FOURTH, "micro", "Ohio", 2),
        ]
    )


def test_quality_report_history_has_metrics_as_of_each_run(records):
    columns = (
        "run_ts",
        "bronze_records",
        "silver_records",
        "silver_partitions",
        "gold_records",
        "retention_pct",
    )
    assert to_multiset(
        history.quality_report_history(records).select(*columns)
    ) == to_multiset(
        [
            (day(1), 4, 3, 2, 2, 75.0),
            (day(2), 6, 3, 2, 2, 50.0),
            (day(4), 10, 4, 2, 3, 40.0),
        ]
    )


def test_volume_alerts(records):
    assert to_multiset(history.volume_alerts(records)) == to_multiset(
        [
            (FIRST, 1, 4, 3, None, "ok"),
            (SECOND, 1, 2, 2, 3, "low"),
            (THIRD, 0, 0, 0, 3, "missing"),
            (FOURTH, 1, 4, 2, 3, "low"),
        ]
    )


def test_normalized_counts_merge_spelling_variants(silver):
    assert to_multiset(counting.normalized_counts(silver)) == to_multiset(
        [
            ("micro", "texas", "us", 3, 2),
            (None, "texas", "us", 2, 2),
            ("micro", "ohio", "us", 1, 1),
        ]
    )


def test_rollup_computes_subtotals_and_grand_total(silver):
    assert to_multiset(
        counting.rollup(silver).filter("level != 'detail'")
    ) == to_multiset(
        [
            *(
                ("state", "US", state, None, count)
                for state, count in [("Texas", 4), ("texas", 1), ("Ohio", 1)]
            ),
            ("country", "US", None, None, 6),
            *(
                ("type", None, None, brewery_type, count)
                for brewery_type, count in [
                    ("micro", 3),
                    ("Micro ", 1),
                    (None, 1),
                    ("", 1),
                ]
            ),
            ("total", None, None, None, 6),
        ]
    )


def test_type_pivot_type_shares_and_top_cities(silver):
    pivot_df = counting.type_pivot(silver).select(
        "state", "n_micro", "n_untyped", "n_other", "total"
    )
    assert to_multiset(pivot_df) == to_multiset(
        [("Texas", 2, 1, 1, 4), ("texas", 0, 1, 0, 1), ("Ohio", 1, 0, 0, 1)]
    )
    assert to_multiset(
        counting.type_shares(silver).filter("state = 'Texas'").drop("state", "country")
    ) == to_multiset(
        [
            ("micro", 2, 0.5, 0.5, 1.0, 1),
            ("Micro ", 1, 0.25, 1 / 6, 1.5, 2),
            (None, 1, 0.25, 1 / 6, 1.5, 2),
        ]
    )
    top_cities_df = (
        counting.top_cities(silver, cities=2)
        .filter("state = 'Texas'")
        .drop("state", "country")
    )
    assert to_multiset(top_cities_df) == to_multiset(
        [(1, "Waco", 2, 4), (2, "Austin", 1, 4)]
    )


def test_detects_location_variants_and_id_collisions(silver):
    variants_df = spelling.location_variants(silver).select(
        "state", "records", "place_records", "usual_state"
    )
    assert to_multiset(variants_df) == to_multiset(
        [("Texas", 4, 5, "Texas"), ("texas", 1, 5, "Texas")]
    )
    collisions_df = spelling.id_collisions(silver).select(
        "id", "folded_id", "spellings", "same_name"
    )
    assert to_multiset(collisions_df) == to_multiset(
        [("x", "x", 2, True), (" X", "x", 2, True)]
    )
