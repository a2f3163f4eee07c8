"""Executor-side HTTP client for live feeds: requests, retries and pagination."""

import http.client
import json
import re
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_PAGE_SIZE = 200

# A valid total has only digits and fits in a 64-bit integer.
TOTAL_PATTERN = "[0-9]{1,18}"

# Matches a bracket, or everything up to the next bracket outside a string literal.
_TOKEN = re.compile(r'[\[\]{}]|(?:"(?:[^"\\]++|\\.)*+"?|[^"\[\]{}]++)++')

# Takes a URL and a timeout in seconds; returns status and body, both None if the connection was lost.
# Raises TimeoutError if the request times out.
Transport = Callable[[str, float], tuple[int | None, str | None]]


@dataclass(frozen=True)
class FetchPolicy:
    """Retry, timeout and rate limit settings for a feed. Only timeouts are retried."""

    max_attempts: int = 5
    timeout_seconds: float = 30
    first_wait_seconds: int = 5
    pages_per_second: float = 1
    # Number of parallel tasks that share a feed's pages and rate limit.
    connections: int = 1
    # Pages fetched per run before they are landed, which bounds the work lost on failure.
    pages_per_range: int = 300

    def __post_init__(self):
        counts = self.max_attempts, self.connections, self.pages_per_range
        if min(counts) < 1 or min(self.timeout_seconds, self.pages_per_second) <= 0:
            raise ValueError(
                f"attempts, connections, range, timeout and rate must be positive: {self}"
            )

    def waits(self) -> list[int]:
        """Return the exponential backoff delays between attempts, in seconds."""
        return [
            self.first_wait_seconds * 2**retry for retry in range(self.max_attempts - 1)
        ]


class FetchResult(NamedTuple):
    """The outcome of a request after any retries."""

    attempts: int
    http_status: int | None
    body: str | None

    def is_success(self) -> bool:
        """Return whether the server responded with a non-error status."""
        return self.http_status is not None and self.http_status < 400

    def has_records(self) -> bool:
        """Return whether the request succeeded with a non-empty array of objects, so pagination can continue."""
        items = parse_shallow_json(self.body) if self.is_success() else None
        return (
            isinstance(items, list)
            and bool(items)
            and all(isinstance(item, dict) for item in items)
        )


def parse_shallow_json(text: str | None) -> object:
    """Parse JSON of any size with integers as strings; None if invalid. Only the top two levels are reliable."""
    try:
        try:
            return _parse(text or "")
        except RecursionError:
            return _parse(_collapse_nested_json(text))
    except ValueError:
        return None


def _parse(text: str) -> object:
    # `int` rejects NaN and Infinity, which are not valid JSON.
    return json.loads(text, parse_int=str, parse_constant=int)


def _collapse_nested_json(text: str) -> str:
    """Replace each array or object below the second level with `[]`. Raises if any of them is invalid."""
    stack: list[list[str]] = [[]]
    for token in (match[0] for match in _TOKEN.finditer(text)):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 1:
            fragment = "".join(stack.pop())
            _parse(fragment)
            stack[-1].append("[]" if len(stack) > 2 else fragment)
    return "".join(stack[0]) if len(stack) == 1 else ""


def http_get(url: str, timeout: float) -> tuple[int | None, str | None]:
    """Send a GET request and return its status and body. This is the default transport."""
    if not url.startswith(("http://", "https://")):
        raise ValueError(f"not an HTTP address: {url}")
    request = urllib.request.Request(
        url, headers={"Accept": "application/json", "User-Agent": "mashtun"}
    )
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode(
                "utf-8-sig", errors="replace"
            )
    except urllib.error.HTTPError as error:
        return error.code, None
    except (OSError, http.client.HTTPException) as error:
        if isinstance(getattr(error, "reason", error), TimeoutError):
            raise TimeoutError(url) from error
        return None, None


@dataclass(frozen=True)
class FeedClient:
    """Client for feeds that serve their total at `<url>/meta` and pages at `<url>?per_page=N&page=P`."""

    policy: FetchPolicy = FetchPolicy()
    transport: Transport = http_get
    sleep: Callable[[float], None] = time.sleep

    def metadata(self, url: str) -> str | None:
        """Fetch the feed's metadata body, or return None if the request fails."""
        base_url, separator, query = url.partition("?")
        response = self._request(f"{base_url.rstrip('/')}/meta{separator}{query}")
        return response.body if response.is_success() else None

    def total(self, url: str) -> int:
        """Return the record count reported by the feed, quoted or not, or 0 if it is missing or invalid."""
        try:
            raw_total = parse_shallow_json(self.metadata(url))["total"]
            return int(raw_total) if re.fullmatch(TOTAL_PATTERN, raw_total) else 0
        except (KeyError, TypeError):
            return 0

    def walk(
        self, url: str, per_page: int, pages: Iterable[int], past_gaps: bool = False
    ) -> Iterator[tuple[int, FetchResult]]:
        """Fetch pages in order at the per-connection rate. Stop after a page without records unless `past_gaps`."""
        for page in pages:
            response = self._request(
                f"{url}{'&' if '?' in url else '?'}per_page={per_page}&page={page}"
            )
            yield page, response
            self.sleep(self.policy.connections / self.policy.pages_per_second)
            if not (past_gaps or response.has_records()):
                return

    def share(self, connection: int, first_page: int, last_page: int) -> range:
        """Return one connection's pages in a range, assigned round-robin to balance the load."""
        step = self.policy.connections
        return range(
            first_page + (connection + 1 - first_page) % step, last_page + 1, step
        )

    def _request(self, url: str) -> FetchResult:
        for attempt, delay in enumerate([*self.policy.waits(), None], start=1):
            try:
                return FetchResult(
                    attempt, *self.transport(url, self.policy.timeout_seconds)
                )
            except TimeoutError:
                if delay is not None:
                    self.sleep(delay)
        return FetchResult(self.policy.max_attempts, None, None)
