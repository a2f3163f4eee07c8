"""Tests for client retries and rate limiting, using a scripted transport and a fake sleep that records delays."""

import io
import urllib.error
import urllib.request

import pytest
from hypothesis import given
from hypothesis import strategies as st

from mashtun.sources.client import FetchResult, FeedClient, FetchPolicy, http_get

URL = "https://feed.example/listings"
PAGE = (200, '[{"id": "1"}]')


def make_scripted_client(*replies, **policy) -> tuple[FeedClient, list, list]:
    """Return a client that receives the given replies in order, plus lists recording its requests and delays."""
    requests = []
    delays = []
    reply_iter = iter(replies)

    def transport(url: str, timeout: float):
        requests.append((url, timeout))
        reply = next(reply_iter)
        if reply is TimeoutError:
            raise TimeoutError
        return reply

    return FeedClient(FetchPolicy(**policy), transport, delays.append), requests, delays


def test_defaults_to_one_page_per_second_and_30_second_timeout():
    client, requests, delays = make_scripted_client(PAGE, PAGE)
    assert list(client.walk(URL, 50, [1, 2])) == [
        (1, FetchResult(1, *PAGE)),
        (2, FetchResult(1, *PAGE)),
    ]
    assert requests == [
        (f"{URL}?per_page=50&page=1", 30),
        (f"{URL}?per_page=50&page=2", 30),
    ]
    assert delays == [1, 1]


def test_timeouts_are_retried_with_exponential_backoff():
    client, _, delays = make_scripted_client(TimeoutError, TimeoutError, PAGE)
    assert list(client.walk(URL, 200, [1])) == [(1, FetchResult(3, *PAGE))]
    assert delays == [5, 10, 1]


def test_pagination_stops_after_fifth_timeout():
    client, requests, delays = make_scripted_client(*[TimeoutError] * 5)
    assert list(client.walk(URL, 200, [1, 2])) == [(1, FetchResult(5, None, None))]
    assert (len(requests), delays) == (5, [5, 10, 20, 40, 1])


@pytest.mark.parametrize(
    "reply",
    [(500, None), (429, PAGE[1]), (None, None), (200, "[{"), (200, "[]"), (200, "{}")],
)
def test_pagination_stops_without_retry_on_non_timeout_error_or_empty_page(reply):
    client, _, _ = make_scripted_client(PAGE, reply)
    assert list(client.walk(URL, 200, [1, 2, 3])) == [
        (1, FetchResult(1, *PAGE)),
        (2, FetchResult(1, *reply)),
    ]


@pytest.mark.parametrize(
    ("reply", "total"),
    [
        ((200, '{"total": 8000}'), 8000),
        ((200, '{"total": "8000"}'), 8000),
        ((200, '{"total": null}'), 0),
        ((200, '{"total": 8.5}'), 0),
        ((200, "{}"), 0),
        ((200, "[]"), 0),
        ((200, "<html>"), 0),
        ((503, '{"total": 8000}'), 0),
    ],
)
def test_total(reply, total):
    client, requests, _ = make_scripted_client(reply)
    assert client.total(URL) == total
    assert requests == [(f"{URL}/meta", 30)]


def test_url_query_string_is_preserved():
    client, requests, _ = make_scripted_client((200, "{}"), PAGE)
    client.metadata(f"{URL}?by_state=ohio")
    list(client.walk(f"{URL}?by_state=ohio", 10, [1]))
    assert [url for url, _ in requests] == [
        f"{URL}/meta?by_state=ohio",
        f"{URL}?by_state=ohio&per_page=10&page=1",
    ]


def test_rate_limit_is_shared_across_connections():
    client, _, delays = make_scripted_client(PAGE, connections=4, pages_per_second=2)
    list(client.walk(URL, 200, [1]))
    assert delays == [2]


@given(st.integers(1, 7), st.integers(1, 30), st.integers(0, 40))
def test_page_range_is_split_across_connections_without_gaps_or_overlap(
    connections, first, last
):
    client = FeedClient(FetchPolicy(connections=connections))
    pages = [
        page
        for connection in range(connections)
        for page in client.share(connection, first, last)
    ]
    assert sorted(pages) == list(range(first, last + 1))


def test_fetch_policy_rejects_zero_rate():
    with pytest.raises(ValueError):
        FetchPolicy(pages_per_second=0)


class FakeResponse(io.BytesIO):
    status = 200


def _patch_urlopen(monkeypatch, outcome) -> None:
    def urlopen(request, timeout):
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)


@pytest.mark.parametrize(
    ("outcome", "expected"),
    [
        (FakeResponse('\ufeff["é"]'.encode()), (200, '["é"]')),
        (urllib.error.HTTPError(URL, 429, "slow down", None, None), (429, None)),
        (urllib.error.URLError(ConnectionRefusedError()), (None, None)),
        (ConnectionResetError(), (None, None)),
    ],
)
def test_http_get_returns_status_and_body(monkeypatch, outcome, expected):
    _patch_urlopen(monkeypatch, outcome)
    assert http_get(URL, 30) == expected


@pytest.mark.parametrize(
    "outcome", [TimeoutError(), urllib.error.URLError(TimeoutError())]
)
def test_http_get_raises_on_connect_and_read_timeouts(monkeypatch, outcome):
    _patch_urlopen(monkeypatch, outcome)
    with pytest.raises(TimeoutError):
        http_get(URL, 30)


def test_http_get_rejects_non_http_urls():
    with pytest.raises(ValueError):
        http_get("file:///etc/hostname", 30)


@pytest.mark.parametrize("depth", [1, 50_000])
@pytest.mark.parametrize(
    ("core", "is_valid"),
    [
        ("9" * 5000, True),
        ('"]}\\"["', True),
        ("NaN", False),
        ("1{}", False),
        ("[}", False),
        ("[", False),
        ('"', False),
    ],
    ids=lambda value: str(value)[:9],
)
def test_page_and_metadata_validation_agree_at_any_nesting_depth(depth, core, is_valid):
    value = '{"a": [' * depth + core + "]}" * depth
    assert FetchResult(1, 200, f"[{value}]").has_records() == is_valid
    assert not FetchResult(1, 200, f"[[{value}]]").has_records()
    assert (
        make_scripted_client((200, f'{{"x": {value}, "total": 7}}'))[0].total(URL)
        == 7 * is_valid
    )
