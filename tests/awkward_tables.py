"""Six small input tables covering edge cases. All data, including the malformed text, is synthetic."""

import json

from tests.support import day, listing, page_file, record, response, run, timeout

EDGE_CASE_LOCATIONS = [
    {"country": "A_B", "state": "C"},
    {"country": "A", "state": "B_C"},
    {"country": "Ardu", "state": "Vel_Kesh"},
    {"country": "Ardu_Vel", "state": "Kesh"},
    {"country": "Ühlenmark", "state": "Höllwach/Süd"},
    {"country": "U\u0308hlenmark", "state": "Ho\u0308llwach/Su\u0308d"},
    {"country": "ÜHLENMARK ", "state": " höllwach/süd"},
    {"country": "Sant Ivrel", "state": "Zone=3"},
    {"country": "01", "state": "02"},
    {"country": "US", "state": "100% {Moor}: [a*?]\\+#'\""},
    {"country": "US", "state": "\t"},
    {"country": "US", "state": "far too long for a folder " * 20},
    {"country": "US", "state": "霧樽州\n🍺"},
]

_FIRST_RUN = [
    record(1, day(1), "1"),
    record(2, day(1), "2", name="Beta", city="Dallas"),
    record(3, day(1), "3", brewery_type=None),
    record(4, day(1), None),
    record(5, day(1), "5", name=""),
    record(6, day(1), "6", city="  "),
    record(7, day(1), "7", state=None, country=" "),
    record(8, day(1), "  "),
    record(9, day(1), "9", city="\t", brewery_type=""),
    record(10, day(1), " 1", name="\u00a0"),
    record(11, day(1), "gone", state="Ohio"),
    record(12, day(1), "back", street="Main"),
    record(13, day(1), "shift", street="x", phone=None),
    *(
        record(20 + i, day(1), f"odd{i}", **location)
        for i, location in enumerate(EDGE_CASE_LOCATIONS)
    ),
]

BRONZE_RECORDS = [
    *_FIRST_RUN,
    *_FIRST_RUN[:5],
    # A run with no valid records.
    record(40, day(1, hours=-30), "1", name=None),
    # Two runs on one day, the second a microsecond before midnight, and a duplicate id within a run.
    record(50, day(2), "1", brewery_type="closed"),
    record(51, day(2), "1", brewery_type="planning"),
    record(52, day(2), "2", name=None, brewery_type="closed"),
    record(53, day(2), "back", street=""),
    record(54, day(2), "shift", street=None, phone="x"),
    record(55, day(3, microseconds=-1), "1", brewery_type=None, state="Utah"),
    record(56, day(3, microseconds=-1), "3", brewery_type=None),
    # Runs after a multi-day gap. Late-arriving records have higher sequence numbers than records from later runs.
    record(60, day(6), "1", state="Utah", country="us"),
    record(61, day(6), "back", street="Main"),
    record(62, day(6), "new", brewery_type="nano"),
    record(70, day(7), "1"),
    record(71, day(7), "2", name=" ", country=None),
    record(71, day(7), "2", name=" ", country=None),
    record(72, day(7), "new", brewery_type="nano"),
    record(73, day(7), "new", city=None),
    record(74, day(7), "listed only", name=None),
    record(75, day(7), "same"),
    record(76, day(7), "stored, now invalid", city=""),
    record(77, day(7), " "),
    record(80, day(2), "1", brewery_type="large") | {"landed_at": day(7, minutes=15)},
    record(81, day(6), "9", city="\t") | {"landed_at": day(6, hours=1)},
    record(82, day(6), "10") | {"landed_at": day(6, hours=1, microseconds=1)},
    {"seq": 90, "run_ts": day(7), "landed_at": day(7, minutes=15, microseconds=-1)},
]

SILVER_STORED = [
    listing("1", brewery_type="planning", state="Maine"),
    listing("same"),
    listing("stored, now invalid"),
    listing("gone", state="Ohio", name="Old name"),
    listing("never again", state="Nevada", brewery_type=None),
    listing(" ", name="", state="", country="", city=""),
    listing("SAME ", name=" ALPHA", brewery_type="Micro"),
    listing("same\t", brewery_type=" "),
    listing("É", name="One", brewery_type="micro "),
    listing("e\u0301", name="Two", brewery_type=""),
    listing("calvessa", country="Veldmoria", state="Calvessa", brewery_type="brewpub"),
    *(
        listing(f"odd{i}", brewery_type="closed", **location)
        for i, location in enumerate(EDGE_CASE_LOCATIONS)
    ),
    *(
        listing(
            f"at{i}",
            longitude=lon,
            latitude=lat,
            city=f"Town {i % 4}",
            brewery_type="regional",
        )
        for i, (lon, lat) in enumerate(
            [
                (" -180 ", "+90.0"),
                ("180.0001", "0"),
                ("0", "-0.0"),
                ("0", "1"),
                ("1,5", "2"),
                ("1e1", "2"),
                ("NaN", None),
                (" ", "x"),
                (".5", "1"),
                ("5.", "1"),
                ("1\n", "1"),
                ("١", "1"),
                ("9" * 400, "1"),
                ("45", "100"),
            ]
        )
    ),
    # Records linked transitively by alternating phone and website matches, and match keys that must not link records.
    listing("c4", phone="(555) 010-0001"),
    listing("c2", phone="5550100001", website_url="HTTP://a.example "),
    listing(
        "c5", phone="555 010 0002", website_url="http://a.example", brewery_type="nano"
    ),
    listing("c1", phone="+5550100002", brewery_type=None),
    listing("other city", phone="5550100002", city="Austin"),
    listing("site like a phone", website_url="5550100001"),
    listing("short1", phone="123456", website_url=" "),
    listing("short2", phone="123456", website_url=" "),
    *(
        listing(f"eleven{i}", phone="0000000000", city=f"Town {i % 6}")
        for i in range(11)
    ),
    *(
        listing(f"ten{i}", website_url="http://ten.example", city="Ten")
        for i in range(10)
    ),
]


def _page_path(feed: str, day_of_month: int, time: str, page) -> str:
    return f"{feed}/ingested_at_202510{day_of_month}/{time}-{page}.json"


BRONZE_FILES = [
    page_file(
        _page_path("a", 11, "000001", 1),
        day(11),
        [listing("1"), listing("2"), listing("1", name="Later in file")],
    ),
    page_file(
        _page_path("a", 11, "000002", 3),
        day(11),
        [listing("2", name="Greater path"), listing("3", name=None), {}],
    ),
    page_file(
        _page_path("a", 11, "000003", 3),
        day(11, microseconds=1),
        [listing("4", name="A microsecond later")],
    ),
    page_file(_page_path("a", 11, "000004", 4), day(11), [listing("4")]),
    page_file(_page_path("a", 11, "000005", 5), day(11), "[]"),
    page_file(_page_path("a", 11, "000006", 6), day(11), ""),
    page_file(_page_path("a", 11, "000007", 7), day(11), " \n\t"),
    page_file(
        _page_path("a", 11, "000008", 8), day(11), json.dumps([listing("cut off")])[:-9]
    ),
    page_file(
        _page_path("a", 11, "000009", 9), day(11), {"message": "Please slow down"}
    ),
    page_file(_page_path("a", 11, "000010", 0), day(11), [listing("page zero")]),
    page_file(
        _page_path("b/c", 12, "235959", "01"),
        day(12),
        json.dumps([listing("pretty", tags=["x"])], indent=2),
    ),
    page_file(_page_path("b/c", 12, "000000", 2), day(13), listing("lone")),
    page_file(
        _page_path("b/c", 12, "000001", 3), day(13), [listing("among numbers"), 2]
    ),
    page_file(
        _page_path("b/c", 12, "000002", 4), day(13), [listing("among nulls"), None]
    ),
    page_file(
        _page_path("b/c", 12, "000003", 5),
        day(13),
        json.dumps([listing("before garbage")]) + " x",
    ),
    page_file(_page_path("b/c", 12, "000004", 6), day(13), "{}, {}"),
    page_file(_page_path("b/c", 12, "000005", 7), day(13), "null"),
    page_file(_page_path("b/c", 12, "000006", 8), day(13), "<html></html>"),
    page_file(
        _page_path("_hidden +%41:[x]", 13, "120000", 1),
        day(13),
        [
            listing(f"odd{i}", **location)
            for i, location in enumerate(EDGE_CASE_LOCATIONS)
        ],
    ),
    page_file(
        _page_path("a", 14, "000001", 1),
        day(14),
        [
            listing(
                7,
                longitude=-1.5,
                latitude=0,
                has_taproom=True,
                founded=1988,
                rating=4,
                tags=["b", "a"],
            ),
            listing(
                "1",
                name=True,
                rating=3.5,
                tags=[],
                hours={"open": "10:00", "days": 7},
                ID="upper case",
            ),
            listing(
                "wrong kinds",
                has_taproom="true",
                founded=1.5,
                rating="4",
                tags="x",
                hours=[1],
            ),
            listing(
                "wrong inside",
                founded="1988",
                tags=["a", 1],
                hours={"open": 10, "days": "7"},
            ),
            listing("2", city=" ", founded=2001),
            listing(
                'quote " and },{ inside',
                nested={"id": 5, "list": [{"name": "inner"}]},
                huge=2**70,
                unset=None,
            ),
        ],
    ),
    page_file(
        _page_path("ingested_at_20251001/x", 15, "000001", 1234567890),
        day(15),
        [listing("long page number")],
    ),
    page_file(
        "not_ingested_at_20251015/000001-1.json", day(15), [listing("odd folder")]
    ),
    page_file("stray.txt", day(15), [listing("stray", only_here=1)]),
    page_file("../outside//.x.gz", day(15), "["),
    page_file(
        _page_path("d", 16, "000001", 1),
        day(30),
        [listing(key, state="Old") for key in ("in a run too", "r1a")],
    ),
    page_file(_page_path("d", 17, "000001", 1), day(17), "["),
]


def _page(id_prefix: str) -> list[dict]:
    return [listing(f"{id_prefix}a"), listing(f"{id_prefix}b", brewery_type=None)]


API_RUNS = [
    run(1, 5),
    run(2, '{"total": "4"}', run_ts=day(17, microseconds=-1)),
    run(3, 0),
    run(4, None, feed="silent"),
    run(5, "<html>"),
    run(6, '{"total": 4.0}'),
    run(7, '{"total": -4}'),
    run(8, 10**18 - 1, per_page=1, run_ts=day(17), feed="Feed"),
    run(9, 10**18),
    run(10, 6, run_ts=day(17)),
    run(11, 6),
    run(12, 6),
    run(13, 4),
    run(14, 2),
    run(15, '[{"total": 2}]'),
    run(16, '{"total": 2} x'),
    run(17, '{"meta": {"total": 2}}'),
    run(18, 2),
    run(19, 32, per_page=32),
    run(20, 4, per_page=0),
]

API_RESPONSES = [
    # Timeouts, a short page, a duplicate response, a retry after success and a page beyond the planned range.
    timeout(1, 1, 1),
    response(1, 1, _page("r1"), attempt=3),
    response(1, 1, _page("r1"), attempt=3),
    response(1, 1, _page("never asked"), attempt=4),
    response(
        1, 2, json.dumps([listing("r1a", state="Later page")], indent=1), status=304
    ),
    response(
        1,
        3,
        [
            listing(77),
            {},
            listing(" "),
            listing("r1b", name=None),
            listing("in a run too"),
        ],
    ),
    response(1, 4, _page("beyond")),
    response(2, 1, _page("r1"), requested_at=day(17, microseconds=-1)),
    response(2, 2, "[]", requested_at=day(17)),
    *(
        response(run_id, 1, _page("unplanned"))
        for run_id in (3, 5, 6, 7, 9, 15, 16, 17, 99)
    ),
    response(8, 1, _page("r8")),
    response(8, 2, _page("r8")),
    response(8, 4, _page("after a gap")),
    response(8, 2**31 - 1, _page("last page there is")),
    response(10, 0, _page("page zero")),
    response(10, 1, _page("r10")),
    response(10, 2, _page("throttled"), status=429),
    response(10, 2, _page("retried in vain"), attempt=2),
    response(10, 3, _page("after a failure")),
    *(timeout(11, 1, attempt) for attempt in range(1, 6)),
    response(11, 1, _page("sixth attempt"), attempt=6),
    response(11, 1, _page("attempt zero"), attempt=0),
    response(12, 1, [listing("invalid", city=None)], attempt=5),
    response(12, 2, _page("dropped"), status=None),
    response(13, 1, json.dumps(_page("cut off"))[:-1]),
    response(13, 2, None, status=500),
    response(14, 1, listing("lone object")),
    # One valid record in 32 is 3.125%, which is a rounding tie.
    response(19, 1, [listing("only one")] * 32),
]

REVIEWED_PAIRS = [
    {"pair_id": 1, "left_id": "1", "right_id": " 1", "same_venue": True},
    {"pair_id": 2, "left_id": "1", "right_id": "2", "same_venue": False},
    {"pair_id": 3, "left_id": "2", "right_id": "1", "same_venue": True},
    {"pair_id": 4, "left_id": "1", "right_id": "nobody", "same_venue": None},
    {"pair_id": -5, "left_id": "  ", "right_id": "5", "same_venue": False},
    {"pair_id": 10, "left_id": "1", "right_id": "1", "same_venue": None},
]

TABLES = {
    "bronze_records": BRONZE_RECORDS,
    "bronze_files": BRONZE_FILES,
    "api_runs": API_RUNS,
    "api_responses": API_RESPONSES,
    "silver_stored": SILVER_STORED,
    "reviewed_pairs": REVIEWED_PAIRS,
}
