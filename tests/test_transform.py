import json
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from mashtun.errors import EmptySilverError, QualityGateError
from mashtun.fields import SOURCE_FIELDS
from mashtun.operators import schemas
from mashtun.operators.cleaning import filter_valid_records
from mashtun.operators.dedup import keep_latest
from mashtun.operators.pages import files_as_pages, raw_records
from mashtun.plans import transform, validate
from mashtun.plans.transform import SilverCounts
from mashtun.queries import inputs, records
from mashtun.sources.gold import read_gold
from mashtun.sources.page_files import restore_page_files
from mashtun.sources.silver import read_silver
from tests.support import (
    to_multiset,
    data_files,
    day,
    collect_dicts,
    listing,
    page_file,
    record,
    table,
)

FIRST_DAY_LISTINGS = [
    listing("1", city="Austin", note="replaced on the second day"),
    listing("2", note="outlives its invalid update"),
    listing("3", brewery_type=None),
    listing(None),
    listing("5", name=""),
    listing("6", city="  "),
    {"id": "7", "name": "Eta", "city": "Waco", "country": "US"},
    listing("8", country=None),
    listing("9", city="\t"),
    listing(" 1"),
    listing("10", state=" Texas"),
    listing("11", state="C", country="A_B"),
    listing("12", state="B_C", country="A"),
    listing("13", state="Kärnten/Süd", country="Österreich"),
]
SECOND_DAY_LISTINGS = [
    listing("1", brewery_type="closed", note="newest"),
    listing("2", name=None, brewery_type="closed"),
]


def write_bronze_pages(spark, lake, *pages, date: int = 1) -> None:
    prefix = f"ingested_at_202510{date:02}/000000"
    files = (
        page_file(f"{prefix}-{page_number}.json", day(date), page)
        for page_number, page in enumerate(pages, start=1)
    )
    restore_page_files(table(spark, "bronze_files", files), lake.bronze)


def parse_raw_records(spark, page):
    return raw_records(
        files_as_pages(
            table(spark, "bronze_files", [page_file("page.json", day(1), page)])
        )
    )


def get_quality_report(spark, lake) -> tuple:
    return tuple(validate.quality_report(validate.profile_layers(spark, lake)).first())


def test_two_daily_loads_from_bronze_files_to_quality_gate(spark, lake):
    write_bronze_pages(spark, lake, FIRST_DAY_LISTINGS)
    write_bronze_pages(spark, lake, SECOND_DAY_LISTINGS, date=2)
    counts = transform.build_silver_and_gold(spark, lake)
    assert (counts, counts.duplicates_removed) == (SilverCounts(16, 10, 9), 1)
    note_col = schemas.other_values()["note"].cast("string").alias("note")
    notes_df = read_silver(spark, lake.silver).select("id", note_col).dropna()
    assert to_multiset(notes_df) == to_multiset(
        [("1", "newest"), ("2", "outlives its invalid update")]
    )
    assert to_multiset(read_gold(spark, lake.gold)) == to_multiset(
        [
            ("closed", "Texas", "US", 1),
            ("micro", "Texas", "US", 3),
            (None, "Texas", "US", 1),
            ("micro", " Texas", "US", 1),
            ("micro", "C", "A_B", 1),
            ("micro", "B_C", "A", 1),
            ("micro", "Kärnten/Süd", "Österreich", 1),
        ]
    )
    assert get_quality_report(spark, lake) == (16, 7, 9, 4, 7, 56.25, True)


def test_reingesting_snapshot_halves_retention_and_leaves_silver_unchanged(spark, lake):
    write_bronze_pages(spark, lake, FIRST_DAY_LISTINGS)
    transform.build_silver_and_gold(spark, lake)
    rows_before = to_multiset(read_silver(spark, lake.silver).select(*SOURCE_FIELDS))
    write_bronze_pages(spark, lake, FIRST_DAY_LISTINGS, date=2)
    transform.build_silver_and_gold(spark, lake)
    assert (
        to_multiset(read_silver(spark, lake.silver).select(*SOURCE_FIELDS))
        == rows_before
    )
    assert get_quality_report(spark, lake)[-2:] == (32.14, True)


def test_silver_preserves_json_number_formatting(spark, lake):
    base_fields_json = json.dumps(listing("x"))[len('{"id": "x"') : -1]
    page = (
        "["
        + ",".join(
            f'{{"id": {id_json}{base_fields_json}, "longitude": 5e-05}}'
            for id_json in ("1.10", "1.1", '"1.1"')
        )
        + "]"
    )
    transform.build_silver(parse_raw_records(spark, page), lake.silver)
    assert to_multiset(
        read_silver(spark, lake.silver).select("id", "longitude")
    ) == to_multiset([("1.10", "5e-05"), ("1.1", "5e-05")])


def test_schema_inference_adds_typed_columns_for_undeclared_fields(spark, lake):
    first_fields = {
        "size": 1,
        "open": True,
        "mixed": 1,
        "unset": None,
        "owner": {"OBJECT": 1, "a.b `c`": ["x"]},
        "void": {},
    }
    second_fields = {
        "size": 1.5,
        "mixed": "one",
        "owner": {"since": 1.5},
        "twins": {"a": 1, "A": 2},
        "a.b c": 7,
    }
    conflicting_fields = {"ID": "upper", "Size": 3, "location_partition": "mine", "": 0}
    page = [
        listing("1", **first_fields),
        listing("2", **second_fields),
        listing("3", **conflicting_fields),
    ]
    transform.build_silver(parse_raw_records(spark, page), lake.silver, infer=20)
    silver_df = read_silver(spark, lake.silver)
    assert {
        name: dtype
        for name, dtype in silver_df.dtypes
        if name in first_fields | second_fields
    } == {
        "size": "double",
        "open": "boolean",
        "mixed": "string",
        "unset": "string",
        "owner": "struct<OBJECT:bigint,a.b `c`:array<string>,since:double>",
        "void": "string",
        "twins": "string",
        "a.b c": "bigint",
    }
    row1, row2, row3 = sorted(collect_dicts(silver_df), key=lambda row: row["id"])
    assert (
        row1["size"],
        row1["mixed"],
        row1["owner"]["a.b `c`"],
        row1["other_fields"],
    ) == (1.0, "1", ["x"], None)
    assert (row2["mixed"], json.loads(row2["twins"]), row2["a.b c"]) == (
        "one",
        {"a": 1, "A": 2},
        7,
    )
    assert json.loads(row3["other_fields"]) == conflicting_fields


def test_undeclared_fields_are_preserved_as_json(spark, lake):
    page = [listing("1", common=1, rare=[2]), listing("2", common=3)]
    transform.build_silver(
        parse_raw_records(spark, page), lake.silver, added=StructType()
    )
    other_fields_df = read_silver(spark, lake.silver).select("other_fields")
    assert to_multiset(other_fields_df) == to_multiset(
        [['{"common":1,"rare":[2]}'], ['{"common":3}']]
    )


def test_schema_inference_includes_rare_field_when_limit_allows(spark):
    common_fields = {f"field_{i:03}": i for i in range(500)}
    wide_df = parse_raw_records(spark, [common_fields, common_fields | {"rare": [2]}])
    assert schemas.infer_added_fields(wide_df, 500, known=StructType()).names == list(
        common_fields
    )
    inferred_schema = schemas.infer_added_fields(wide_df, 1000, known=StructType())
    assert (
        inferred_schema.names == [*common_fields, "rare"]
        and inferred_schema["rare"].dataType.simpleString() == "array<bigint>"
    )


@pytest.mark.parametrize("infer", [0, 5])
def test_deeply_nested_values_are_preserved_without_affecting_ids_or_other_rows(
    spark, lake, infer
):
    base_fields_json = json.dumps(listing("x"))[len('{"id": "x"') : -1]
    nested_json_by_id = {
        f"1.1{'0' * i}": '{"a":' * depth + "7.0" + "}" * depth
        for i, depth in enumerate([33, 129, 990, 3000], 1)
    }
    extra_json_by_id = {
        record_id: f'"h":{nested_json},"hours":{{"days":5,"a":{nested_json}}}'
        for record_id, nested_json in nested_json_by_id.items()
    }
    json_records = (
        f'{{"id":{record_id}{base_fields_json},{extra_json}}}'
        for record_id, extra_json in (extra_json_by_id | {"1.1": '"h":{"b":1}'}).items()
    )
    transform.build_silver(
        parse_raw_records(spark, f"[{','.join(json_records)}]"),
        lake.silver,
        infer=infer,
    )
    silver_df = read_silver(spark, lake.silver)
    shallow_row = ("1.1", None, None if infer else '{"h":{"b":1}}')
    expected = [
        shallow_row,
        *(
            (record_id, 5, f"{{{extra_json}}}")
            for record_id, extra_json in extra_json_by_id.items()
        ),
    ]
    assert to_multiset(
        silver_df.select("id", "hours.days", "other_fields")
    ) == to_multiset(expected)
    assert dict(silver_df.dtypes).get("h") == ("struct<b:bigint>" if infer else None)


def test_many_or_long_field_names_do_not_change_silver_schema(spark, lake, tmp_path):
    extra_fields = [
        {f"field {row} {column}": column for column in range(500)} for row in range(200)
    ]
    extra_fields += [{"n" * length: [1]} for length in (49_000, 60_000)]
    write_bronze_pages(
        spark,
        lake,
        [listing(str(i), **fields) for i, fields in enumerate(extra_fields)],
    )
    transform.build_silver_and_gold(spark, lake)
    transform.build_silver(
        parse_raw_records(spark, [listing("1")]), str(tmp_path / "narrow")
    )
    silver_df = read_silver(spark, lake.silver)
    assert silver_df.schema == read_silver(spark, str(tmp_path / "narrow")).schema
    assert {
        int(row["id"]): json.loads(row["other_fields"])
        for row in collect_dicts(silver_df)
    } == dict(enumerate(extra_fields))
    assert get_quality_report(spark, lake)[:3] == (202, 100_008, 202)


def test_required_fields_and_dimensions_are_configurable(spark, lake):
    page = [
        listing("1", city=None, phone="1"),
        listing("2", city="Waco", phone="2"),
        listing("3"),
    ]
    transform.build_silver(
        parse_raw_records(spark, page),
        lake.silver,
        required=["id", "phone", "state", "country"],
    )
    transform.build_gold(spark, lake.silver, lake.gold, ["city"])
    assert to_multiset(read_gold(spark, lake.gold, schema=None)) == to_multiset(
        [(None, 1), ("Waco", 1)]
    )


def test_bronze_without_valid_records_raises_and_leaves_silver_and_gold_unchanged(
    spark, lake
):
    transform.build_silver(parse_raw_records(spark, [listing("1")]), lake.silver)
    transform.build_gold(spark, lake.silver, lake.gold)
    files_before = data_files(lake.silver), data_files(lake.gold)
    write_bronze_pages(spark, lake, [listing(None)])
    with pytest.raises(EmptySilverError):
        transform.build_silver_and_gold(spark, lake)
    assert (data_files(lake.silver), data_files(lake.gold)) == files_before


def test_quality_gate_reports_missing_or_unreadable_layers(spark, lake):
    assert get_quality_report(spark, lake) == (0, 0, 0, 0, 0, None, False)
    transform.build_silver(parse_raw_records(spark, [listing("1")]), lake.silver)
    transform.build_gold(spark, lake.silver, lake.gold)
    for file_name in data_files(lake.gold):
        Path(lake.gold, file_name).write_text("made-up damage")
    profile = validate.profile_layers(spark, lake)
    assert tuple(validate.quality_report(profile).first()) == (
        0,
        0,
        1,
        1,
        0,
        None,
        False,
    )
    with pytest.raises(QualityGateError, match="bronze, gold"):
        validate.enforce_gate(profile)


def test_keep_latest_breaks_ties_deterministically_across_partition_counts(spark):
    tied_df = table(
        spark, "bronze_records", (record(1, day(1), "1", name=name) for name in "bdac")
    )
    assert {
        keep_latest(tied_df.repartition(num_partitions)).first().name
        for num_partitions in (1, 2, 4)
    } == {"d"}


def test_dedup_any_version_returns_one_intact_valid_row_per_id(spark, data_dir):
    deduplicated_df = records.dedup_any_version(spark, data_dir)
    valid_rows = to_multiset(
        filter_valid_records(inputs.bronze_records(spark, data_dir)).select(
            *deduplicated_df.columns
        )
    )
    rows = list(to_multiset(deduplicated_df).elements())
    assert set(rows) <= set(valid_rows)
    assert sorted(row[0] for row in rows) == sorted({row[0] for row in valid_rows})


def test_preview_returns_up_to_five_valid_rows(spark, data_dir):
    preview_rows = to_multiset(records.preview_valid_records(spark, data_dir))
    valid_rows = to_multiset(records.require_fields(spark, data_dir))
    assert preview_rows <= valid_rows and preview_rows.total() == min(
        5, valid_rows.total()
    )
