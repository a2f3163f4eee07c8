"""Tests for JSON parsing, checked against Python's parser. All inputs, including malformed ones, are synthetic."""

import json
import random
import time

import pytest
from pyspark.sql.functions import (
    col,
    expr,
    get,
    lit,
    map_keys,
    size,
    struct,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import DataType

from mashtun.functions.json_text import (
    count_objects,
    leading_objects,
    split_objects,
    text_fields,
    text_fields_of_each,
    truncate_field_names,
)
from mashtun.functions.json_values import (
    as_variant,
    fits_whole,
    json_kind,
    members,
    object_of,
    value_if_kind,
)
from tests.support import collect_dicts, make_text_df

FIELDS = ("id", "name", "city")
NUMBERS = (
    "0",
    "-0",
    "7",
    "1.10",
    "-0.0",
    "1e5",
    "2E-03",
    "0.0005",
    "5e-05",
    "12345678.9",
    "1" * 30,
    "0.1" + "0" * 25,
)
NUMBERS += ("9" * 1200, "0." + "5" * 1200)
STRINGS = (
    "",
    " ",
    "1.10",
    'a"b',
    "\\",
    "}],[{",
    "}, {",
    '"id": 1.50',
    ": [",
    "line\nbreak",
    "é🍺",
    "\x01",
    "$1",
)


def _random_whitespace(rng: random.Random) -> str:
    return rng.choice(["", "", " ", "\n  ", "\t"])


def _random_value(rng: random.Random, depth: int) -> str:
    if rng.random() < 0.03:
        opening, closing = rng.choice([("[", "]"), ('{"id":', "}"), ("[{}, ", ",{}]")])
        return opening * 100 + _random_value(rng, 0) + closing * 100
    kind = rng.randrange(5 if depth else 3)
    if kind == 3:
        return _format_array(
            rng, [_random_value(rng, depth - 1) for _ in range(rng.randrange(3))]
        )
    if kind == 4:
        return _random_object(rng, depth - 1)[0]
    string = json.dumps(rng.choice(STRINGS), ensure_ascii=rng.random() < 0.5)
    return (string, rng.choice(NUMBERS), rng.choice(["true", "false", "null"]))[kind]


def _format_array(rng: random.Random, items: list[str]) -> str:
    return f"[{_random_whitespace(rng)}{f'{_random_whitespace(rng)},{_random_whitespace(rng)}'.join(items)}{_random_whitespace(rng)}]"


def _randomly_escape(rng: random.Random, name: str) -> str:
    return "".join(
        f"\\u{ord(char):04x}" if rng.random() < 0.05 else char for char in name
    )


def _random_object(rng: random.Random, depth: int) -> tuple[str, dict[str, str]]:
    """Return a random JSON object string and a mapping of its keys to their raw JSON values."""
    values = {
        name: _random_value(rng, depth)
        for name in rng.sample([*FIELDS, "ID", "other"], rng.randrange(5))
    }
    pairs = (
        f'{_random_whitespace(rng)}"{_randomly_escape(rng, name)}"{_random_whitespace(rng)}:{_random_whitespace(rng)}{value}'
        for name, value in values.items()
    )
    return "{" + ",".join(pairs) + _random_whitespace(rng) + "}", values


def _as_text(raw_json: str) -> str | None:
    return (
        json.loads(raw_json)
        if raw_json == "null" or raw_json.startswith('"')
        else raw_json
    )


def _kinds(record):
    return transform_values(members(record), lambda _, value: json_kind(value))


def _random_pages(count: int) -> list[tuple[str, list[tuple[str, dict]]]]:
    rng = random.Random(1)
    pages = [
        [_random_object(rng, 3) for _ in range(rng.randrange(4))] for _ in range(count)
    ]
    return [
        (
            _random_whitespace(rng)
            + _format_array(rng, [text for text, _ in objects])
            + _random_whitespace(rng),
            objects,
        )
        for objects in pages
    ]


def test_records_and_fields_are_extracted_verbatim(spark):
    pages = _random_pages(500)
    text = col("text")
    records = split_objects(text, count_objects(text))
    result_df = make_text_df(spark, (page for page, _ in pages)).select(
        records.alias("records"),
        text_fields_of_each(text, FIELDS).alias("at_once"),
        transform(records, lambda record: text_fields(record, FIELDS)).alias(
            "one_by_one"
        ),
        transform(records, members).alias("members"),
    )
    for row, (_, objects) in zip(collect_dicts(result_df), pages, strict=True):
        expected = [
            {name: _as_text(values.get(name, "null")) for name in FIELDS}
            for _, values in objects
        ]
        assert row.pop("members") == [list(values.items()) for _, values in objects]
        assert row == {
            "records": [raw_json for raw_json, _ in objects],
            "at_once": expected,
            "one_by_one": expected,
        }


def _strict_count(text: str) -> int | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        items = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return (
        len(items)
        if isinstance(items, list) and all(isinstance(item, dict) for item in items)
        else None
    )


def test_only_valid_arrays_of_objects_are_counted(spark):
    rng = random.Random(2)
    cases = [
        "",
        "null",
        "{}",
        "[[]]",
        '["{}"]',
        "[null]",
        "[{}][{}]",
        "[{}],[{}]",
        "[{}]]",
        "[{},]",
        "[{'a':1}]",
    ]
    cases += [
        '[{"a":NaN}]',
        '[{"a":01}]',
        '[{"a":"\t"}]',
        '[{"a":"\\q"}]',
        '[{"_end_of_text":"x"}]',
    ]
    cases += [
        '[{}],[{"_end_of_text":true}]] junk',
        "[{}] junk",
        f'[{{"a":{"9" * 1200}}}]',
    ]
    for page, _ in _random_pages(1500):
        offset = rng.randrange(len(page))
        cases += [
            page[:offset],
            page[:offset] + page[offset + 1 :],
            page[:offset] + rng.choice('[]{}",:x0') + page[offset:],
        ]
    counts_df = make_text_df(spark, cases).select(
        "text", count_objects(col("text")).alias("count")
    )
    assert [
        row
        for row in collect_dicts(counts_df)
        if row["count"] != _strict_count(row["text"])
    ] == []


@pytest.mark.parametrize("depth", [30, 5000])
def test_deeply_nested_records_are_extracted_verbatim(spark, depth):
    nested_json = '{"a":[' * depth + "{}, {}" + "]}" * depth
    records = [
        '{"id":1.10,"x":[{},{}],"id":1.10,"name":' + nested_json + ',"z":1,"y":true}',
        '{"\\u0069d": 1.10}',
        "{}",
    ]
    text = col("text")
    count = count_objects(col("text"))
    complete_row, truncated_row = collect_dicts(
        make_text_df(
            spark, [f"[{', '.join(records)}]", f'[{",".join(records)},{{"id":"cut']
        ).select(
            when(count > 0, split_objects(text, count)).alias("records"),
            when(count > 0, text_fields_of_each(text, ["id", "name"])).alias("fields"),
            when(count > 0, _kinds(split_objects(text, count)[0])).alias("kinds"),
            leading_objects(text).alias("leading"),
        )
    )
    assert (
        complete_row["records"] == truncated_row["leading"] == records
        and truncated_row["records"] is None
    )
    assert complete_row["fields"][:2] == [
        {"id": "1.10", "name": nested_json},
        {"id": "1.10", "name": None},
    ]
    assert dict(complete_row["kinds"]) == {
        "id": "number",
        "x": "array",
        "name": "object",
        "z": "number",
        "y": "boolean",
    }


def test_complete_records_are_recovered_from_truncated_pages(spark):
    rng, cases = random.Random(3), []
    for page, objects in _random_pages(400):
        cutoff, end, expected = rng.randrange(len(page)), 0, []
        for raw_json, _ in objects:
            end = page.index(raw_json, end) + len(raw_json)
            expected += [raw_json] * (end <= cutoff)
        cases.append((page[:cutoff], expected))
    cases += [
        ('[{"a":1} junk, {}', ['{"a":1}']),
        ("[{},,{}", ["{}"]),
        ('[{},{"a":01},{}', ["{}"]),
        ("[1,{}", []),
    ]
    result_df = make_text_df(spark, (text for text, _ in cases)).select(
        leading_objects(col("text")).alias("records")
    )
    assert [row["records"] for row in collect_dicts(result_df)] == [
        expected for _, expected in cases
    ]


def test_long_values_are_not_truncated(spark):
    name = 'a "long" \\ name ' * 100_000
    page_df = make_text_df(
        spark, [json.dumps([{"id": 1.5, "name": name, "tags": ["x"] * 100_000}])]
    )
    record = get(split_objects(col("text"), lit(1)), 0)
    assert tuple(page_df.select(text_fields(record, ["id", "name"])).first()[0]) == (
        "1.5",
        name,
    )


def test_duplicate_key_keeps_last_value(spark):
    record = col("text")
    result_df = make_text_df(
        spark, ['{"id": "first", "x": 1, "id": 2.50, "x": "two"}']
    ).select(text_fields(record, ["id"])["id"], object_of(members(record)))
    assert tuple(result_df.first()) == ("2.50", '{"id":2.50,"x":"two"}')


def test_nested_duplicate_key_does_not_affect_other_values(spark):
    page_df = make_text_df(
        spark,
        [
            '[{"n": -1e3, "odd": {"a": 1, "a": 2}, "s": "1", "none": null}, {}, {"list": [{"b": true}]}]'
        ],
    )
    records = split_objects(col("text"), lit(3))
    parsed, kinds = page_df.select(
        transform(records, members), transform(records, _kinds)
    ).first()
    expected_first = {
        "n": "-1e3",
        "odd": '{"a": 1, "a": 2}',
        "s": '"1"',
        "none": "null",
    }
    assert parsed == [expected_first, {}, {"list": '[{"b": true}]'}]
    assert kinds == [
        {"n": "number", "odd": "object", "s": "string", "none": "null"},
        {},
        {"list": "array"},
    ]


def test_parse_time_with_duplicate_key_is_roughly_linear_in_record_width(spark):
    def measure_parse_time(num_records: int, width: int) -> float:
        record = (
            json.dumps({f"name {number}": number for number in range(width)})[:-1]
            + ', "name 7": "last"}'
        )
        values = members(col("text"))
        result_df = (
            make_text_df(spark, [record] * num_records)
            .coalesce(1)
            .select(size(values), values["name 7"])
            .distinct()
        )
        start = time.perf_counter()
        assert list(map(tuple, result_df.collect())) == [(width, '"last"')]
        return time.perf_counter() - start

    assert 10 * measure_parse_time(1000, 50) > measure_parse_time(1, 50_000)


@pytest.mark.parametrize("unit", ["n", "é🍺", '\\"\\u0041,'])
def test_field_name_length_does_not_affect_page_validity(spark, unit):
    names = [unit * length for length in (4096, 49_000, 60_000)]
    pages = [
        f'[{{"{name}": {{"{name}" :1}}, "id": 1.10, "name": "{name}"}}, {{"id": "2"}}]'
        for name in names
    ]
    malformed_pages = [
        f'[{{"{names[2]}{invalid_suffix}": 1}}]'
        for invalid_suffix in ("\t", "\\q", "\\", '"')
    ]
    text = col("text")
    count = count_objects(text)
    parsed = struct(
        text_fields_of_each(text, ["id", "name"]),
        map_keys(members(split_objects(text, count)[0])),
    )
    rows = (
        make_text_df(spark, pages + malformed_pages)
        .select(when(count == 2, parsed), count)
        .collect()
    )
    for name, ((fields, keys), _) in zip(
        (json.loads(f'"{name}"') for name in names), rows
    ):
        assert list(map(tuple, fields)) == [("1.10", name), ("2", None)] and keys == [
            name,
            "id",
            "name",
        ]
    assert [row[1] for row in rows] == [2] * len(pages) + [None] * len(malformed_pages)


@pytest.mark.parametrize(
    ("ddl", "outcomes"),
    [
        (
            "long",
            {
                "-7": (-7, True),
                "1.0": (None, False),
                '"1"': (None, False),
                "9" * 19: (None, False),
            },
        ),
        (
            "double",
            {
                "1e3": (1000.0, True),
                "null": (None, True),
                None: (None, True),
                '"NaN"': (None, False),
            },
        ),
        (
            "string",
            {'"a\\"\\u00e9"': ('a"é', True), '""': ("", True), "1": (None, False)},
        ),
        (
            "array<boolean>",
            {
                "[ ]": ([], True),
                "[true , null]": ([True, None], True),
                "[true, 1]": (None, False),
            },
        ),
        (
            "array<array<long>>",
            {
                "[[1], [], [2,3]]": ([[1], [], [2, 3]], True),
                "[[[[1]]], [2]]": ([None, [2]], False),
            },
        ),
        (
            "struct<a:long>",
            {
                "{}": ({"a": None}, True),
                '{"a": 1, "b": 2}': ({"a": 1}, False),
                "[]": (None, False),
            },
        ),
    ],
)
def test_cast_accepts_matching_json_types_and_flags_lossy_conversions(
    spark, ddl, outcomes
):
    variant = as_variant(col("text"))
    data_type = DataType.fromDDL(ddl)
    result_df = make_text_df(spark, outcomes).select(
        value_if_kind(variant, data_type), fits_whole(variant, data_type, False)
    )
    assert [tuple(row.values()) for row in collect_dicts(result_df)] == list(
        outcomes.values()
    )


@pytest.mark.parametrize("comma", [",", ", ", ",\n\t"])
def test_large_page_skips_long_field_name_scan_regardless_of_whitespace(spark, comma):
    # The scan would truncate this field name, although the parser accepts it at full length.
    page = json.dumps(
        [{"n" * 5000: 1}, *[{"id": "1", "name": "x"}] * 3000], separators=(comma, ": ")
    )
    assert (
        make_text_df(spark, [page])
        .select(expr(truncate_field_names("text")))
        .first()[0]
        == page
    )


def test_single_field_extraction_matches_multi_field_extraction(spark):
    rng = random.Random(7)
    objects = [_random_object(rng, 2)[0] for _ in range(1500)] + [
        None,
        '{"id": "a", "id": "b"}',
        '{"id": "a", "\\u0069d": "b"}',
        '{"x": "id", "id": "a"}',
        '{"x": {"id": "a"}}',
        '{"id": "a", "x": [{"id": "b"}]}',
        '{"x\\"id": "a"}',
        '{"x": "{", "id" : "é", "y": "\\n"}',
        '{"id": ""}',
    ]
    single_field_id, multi_field_id = (
        text_fields(col("text"), fields)["id"] for fields in (["id"], FIELDS)
    )
    assert (
        make_text_df(spark, objects)
        .filter(~single_field_id.eqNullSafe(multi_field_id))
        .collect()
        == []
    )
