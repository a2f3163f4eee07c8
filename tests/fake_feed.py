"""A fake feed that executors can call without network access, configured through URL query parameters.

`fake:<log file>?total=7&fail=3` serves seven records and returns status 500 for page 3. `listed` sets the actual
record count independently of the reported total. `crash` fails the first task that requests the given page, and
`extreme` serves pages that exceed standard parser limits. Every page request is appended to the log file.
"""

import json
import sys
from pathlib import Path
from urllib.parse import parse_qsl, urlsplit

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The second-to-last page is malformed at its deepest nesting level.
EXTREME_PAGES = [
    f'[{{"id": {"9" * 5000}}}]',
    f'[{{"a": {"[" * 30_000}{"]" * 30_000}}}, {{}}]',
    f'[{{"{"n" * 60_000}": 1}}]',
    f'[{{"a": {"[" * 30_000}1,{"]" * 30_000}}}]',
    "[{}]",
]


def fake_feed_url(log_path: Path, **params: int) -> str:
    return f"fake:{log_path}?" + "&".join(
        f"{name}={value}" for name, value in params.items()
    )


def requested_pages(log_path: Path) -> list[int]:
    return sorted(map(int, log_path.read_text().split())) if log_path.exists() else []


def transport(url: str, timeout: float) -> tuple[int, str | None]:
    url_parts = urlsplit(url)
    params = {name: int(value) for name, value in parse_qsl(url_parts.query)}
    if url_parts.path.endswith("/meta"):
        return 200, json.dumps({"total": params["total"]})
    with open(url_parts.path, "a") as log_file:
        log_file.write(f"{params['page']}\n")
    if params["page"] == params.get("fail"):
        return 500, None
    if (
        params["page"] == params.get("crash")
        and requested_pages(Path(url_parts.path)).count(params["page"]) == 1
    ):
        raise RuntimeError("made-up crash")
    if "extreme" in params:
        return 200, EXTREME_PAGES[params["page"] - 1]
    offset = (params["page"] - 1) * params["per_page"]
    record_ids = range(
        offset, min(offset + params["per_page"], params.get("listed", params["total"]))
    )
    location = {"city": "Waco", "state": "Texas", "country": "US"}
    return 200, json.dumps(
        [
            {"id": i, "name": "Alpha", "brewery_type": "micro", **location}
            for i in record_ids
        ]
    )


def no_wait(seconds: float) -> None:
    pass
