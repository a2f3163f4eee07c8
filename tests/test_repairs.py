"""Tests for recovering corrupt data. All corruption in this module is synthetic."""

import json

from mashtun.operators.coordinates import repair_coordinates
from mashtun.operators.pages import raw_records, salvage_pages
from mashtun.operators.venues import combine_listings
from mashtun.queries import inputs, page_files
from tests.support import to_multiset, day, listing, page_file, table


def salvage_with_python_decoder(content: str) -> list[dict]:
    """Return the objects that Python's JSON decoder parses from a corrupt file before the first error."""
    try:
        parsed = json.loads(content)
        if isinstance(parsed, dict) or all(isinstance(item, dict) for item in parsed):
            return []
    except (ValueError, TypeError):
        pass
    salvaged = []
    remaining = content.lstrip()
    separator = "["
    while remaining.startswith(separator):
        remaining = remaining[1:].lstrip()
        try:
            item, end = json.JSONDecoder(parse_int=str).raw_decode(remaining)
        except ValueError:
            break
        if not isinstance(item, dict):
            break
        salvaged.append(item)
        remaining = remaining[end:].lstrip()
        separator = ","
    return salvaged


def test_salvage_matches_python_decoder(spark, data_dir):
    expected = [
        (file.path, position, item.get("id"), item.get("name"))
        for file in inputs.bronze_files(spark, data_dir).collect()
        for position, item in enumerate(
            salvage_with_python_decoder(file.content), start=1
        )
    ]
    salvaged_df = page_files.salvage_corrupt_files(spark, data_dir).select(
        "path", "position", "id", "name"
    )
    assert to_multiset(salvaged_df) == to_multiset(expected)


def test_salvage_handles_truncation_or_corruption_at_any_offset(spark):
    items = [
        {"id": "a", "name": 'Say "}, {" \\'},
        {},
        {"id": "c", "hours": {"days": ["x", {"y": "]"}]}},
    ]
    page = json.dumps(items, indent=1)
    contents = [
        corrupt
        for offset in range(len(page))
        for corrupt in (page[:offset], f"{page[:offset]}'{page[offset:]}")
    ]
    files_df = table(
        spark,
        "bronze_files",
        [page_file(str(i), day(1), text) for i, text in enumerate(contents)],
    )
    actual = (
        raw_records(salvage_pages(files_df)).select("_version.path", "record").collect()
    )
    expected = [
        (str(i), item)
        for i, text in enumerate(contents)
        for item in salvage_with_python_decoder(text)
    ]
    assert len(expected) > len(page)
    assert to_multiset(
        (path, json.loads(record)) for path, record in actual
    ) == to_multiset(expected)


def test_coordinates_are_repaired_only_when_consistent_with_state(spark):
    raw_coordinates = {
        "plain": ("-97.1", "31.5"),
        "neighbour": ("-97.2", "31.6"),
        "comma": ("-98,5", " 30,25"),
        "swapped": ("31.5", "-97.5"),
        "abroad": ("10", "50"),
        "zero": ("0", "0"),
        "half": (None, "31"),
    }
    rows = [
        listing(key, longitude=lon, latitude=lat)
        for key, (lon, lat) in raw_coordinates.items()
    ]
    rows.append(
        listing("other spelling", state=" TEXAS", longitude="32", latitude="-96")
    )
    rows.append(listing("alone", state="Ohio", longitude="40", latitude="-100"))
    assert to_multiset(
        repair_coordinates(table(spark, "silver_stored", rows))
    ) == to_multiset(
        [
            ("plain", "ok", -97.1, 31.5),
            ("neighbour", "ok", -97.2, 31.6),
            ("comma", "ok", -98.5, 30.25),
            ("swapped", "swapped", -97.5, 31.5),
            ("other spelling", "swapped", -96.0, 32.0),
            ("abroad", "far", 10.0, 50.0),
            *((key, "unusable", None, None) for key in ("zero", "half", "alone")),
        ]
    )


def test_venue_coordinates_come_from_single_listing(spark):
    rows = [
        listing("1", phone="5550100", brewery_type=" ", longitude="1"),
        listing("2", phone="555-0100", name="Beta", longitude="2", latitude="3"),
    ]
    venues_df = combine_listings(table(spark, "silver_stored", rows))
    actual_df = venues_df.select(
        "venue_id", "name", "brewery_type", "longitude", "latitude", "listings"
    )
    assert to_multiset(actual_df) == to_multiset([("1", "Alpha", "micro", "2", "3", 2)])
