"""Test retries, rate limiting and authentication against mock responses. Hosts and tokens are fake."""

from __future__ import annotations

import gzip
import io
import threading
from types import SimpleNamespace

import pytest

from tideweir.sources import http
from tideweir.sources.http import Client, Fetcher, KeepAliveTransport, fetch_all, links

URL = "https://api.example/items"
OK_RESPONSE = (200, {}, "[]")


class FakeClock:
    """Fake time module whose ``sleep`` advances the clock without blocking."""

    def __init__(self):
        self.now = 0.0

    def sleep(self, seconds):
        self.now += seconds

    def monotonic(self):
        return self.now

    time = monotonic


@pytest.fixture
def run(monkeypatch):
    clock = FakeClock()
    monkeypatch.setattr(http, "time", clock)

    def run_fetcher(*responses, urls=(URL,), **client_options):
        pending_responses, requests = list(responses), []

        def transport(url, headers):
            requests.append(
                SimpleNamespace(
                    url=url, token=headers.get("Authorization"), at=clock.now
                )
            )
            if isinstance(response := pending_responses.pop(0), Exception):
                raise response
            return response

        fetcher = Fetcher(Client(**client_options), transport)
        return [
            row for url in urls for row in fetcher.pages(url, 1, follow=True)
        ], requests

    return run_fetcher


def build_link_response(**urls_by_rel):
    return (
        200,
        {"Link": ", ".join(f"<{url}>; rel={rel}" for rel, url in urls_by_rel.items())},
        "[]",
    )


def test_parses_link_headers():
    header = (
        '<https://a.example/?q=1,2>; title="x"; rel="next last", </first>; rel=first'
    )
    assert links(header) == {
        "next": "https://a.example/?q=1,2",
        "last": "https://a.example/?q=1,2",
        "first": "/first",
    }


def test_retries_with_exponential_backoff_and_logs_every_attempt(run):
    log, requests = run(
        TimeoutError(),
        (502, {}, "down"),
        (200, {}, '[{"id":'),
        (200, {}, '[{"labels":[]'),
        OK_RESPONSE,
    )
    assert [row["http_status"] for row in log] == [None, 502, 200, 200, 200]
    assert [request.at for request in requests] == [0, 1, 3, 7, 15]


def test_pagination_stops_when_retries_are_exhausted(run):
    log, _ = run(
        build_link_response(next="?page=2"),
        *[(500, {"Link": "<?page=3>; rel=next"}, "[]")] * 2,
        max_attempts=2,
    )
    assert [(row["page_no"], row["http_status"]) for row in log] == [
        (1, 200),
        (2, 500),
        (2, 500),
    ]


@pytest.mark.parametrize("status", [401, 403, 404])
def test_client_errors_are_not_retried(run, status):
    assert len(run((status, {}, ""))[1]) == 1


@pytest.mark.parametrize(
    "headers",
    [
        {"Retry-After": "30"},
        {"retry-after": "Thu, 01 Jan 1970 00:00:30 GMT"},
        {"X-RateLimit-Remaining": "0", "X-RateLimit-Reset": "30"},
    ],
)
def test_respects_retry_after_and_rate_limit_headers(run, headers):
    assert [request.at for request in run((403, headers, ""), OK_RESPONSE)[1]] == [
        0,
        30,
    ]


def test_skips_host_when_retry_after_exceeds_max_wait(run):
    urls = [URL, URL + "/2", "https://other.example/"]
    log, requests = run((429, {"Retry-After": "7200"}, ""), OK_RESPONSE, urls=urls)
    assert [row["http_status"] for row in log] == [429, None, 200]
    assert [(request.url, request.at) for request in requests] == [
        (URL, 0),
        (urls[2], 0),
    ]


def test_slow_host_does_not_block_other_hosts():
    other_host_called = threading.Event()

    def transport(url, headers):
        if url == URL:
            return OK_RESPONSE if other_host_called.wait(timeout=10) else (404, {}, "")
        other_host_called.set()
        return OK_RESPONSE

    requests = [
        {"url": url, "page_no": 1, "follow": True, "seen_as": None}
        for url in (URL, "https://other.example/")
    ]
    assert [
        row["http_status"] for row in fetch_all(Client(transport=transport), requests)
    ] == [200, 200]


def test_rate_limit_is_shared_across_connections(run):
    _, requests = run(
        OK_RESPONSE,
        OK_RESPONSE,
        OK_RESPONSE,
        urls=[URL] * 3,
        max_connections=4,
        requests_per_second=2,
    )
    assert [request.at for request in requests] == [0, 2, 4]


def test_token_is_sent_only_to_same_origin(run):
    redirect_response = (301, {"Location": "/moved"}, "")
    downgrade_response = build_link_response(next="http://api.example/3")
    log, requests = run(
        redirect_response,
        build_link_response(next="https://other.example/2"),
        downgrade_response,
        OK_RESPONSE,
        token="secret",
    )
    assert [request.token for request in requests] == [
        "Bearer secret",
        "Bearer secret",
        None,
        None,
    ]
    assert "secret" not in repr(log) + repr(Client(token="secret"))


def test_tokens_are_scoped_per_host(run):
    _, requests = run(
        OK_RESPONSE,
        OK_RESPONSE,
        urls=[URL, "https://other.example/"],
        token={"api.example": "secret"},
    )
    assert [request.token for request in requests] == ["Bearer secret", None]


def test_pagination_cycle_leaves_listing_incomplete(run):
    log, _ = run(build_link_response(next="/two"), build_link_response(next=URL))
    assert len(log) == 2 and 'rel="next"' in log[-1]["link_header"]


def test_keep_alive_transport_reuses_connection_and_reconnects_after_error(monkeypatch):
    compressed_body = gzip.compress('["ü"]'.encode())
    responses = [
        b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\nContent-Length: %d\r\n\r\n%s"
        % (len(compressed_body), compressed_body),
        b"HTTP/1.1 200 OK\r\nContent-Length: 99\r\n\r\n[",
        b"HTTP/1.1 404 No\r\nLink: <a>; rel=prev\r\nLink: <b>; rel=next\r\nContent-Length: 0\r\n\r\n",
    ]
    connections, raw_requests = [], []

    def connect(address, *_):
        connections.append(address)
        return SimpleNamespace(
            sendall=raw_requests.append,
            makefile=lambda _: io.BytesIO(responses.pop(0)),
            setsockopt=lambda *_: None,
            close=lambda: None,
        )

    monkeypatch.setattr("socket.create_connection", connect)
    transport = KeepAliveTransport(timeout_seconds=1)
    assert (
        transport("http://api.example:81/ä?b=%3A", {"Authorization": "Bearer secret"})[
            2
        ]
        == '["ü"]'
    )
    assert (
        raw_requests[0].startswith(b"GET /%C3%A4?b=%3A HTTP/1.1")
        and b"Authorization: Bearer secret" in raw_requests[0]
    )
    with pytest.raises(OSError):
        transport("http://api.example:81/a", {})
    assert connections == [("api.example", 81)]
    status, headers, _ = transport("http://api.example:81/a", {})
    assert (status, links(headers["Link"]), len(connections)) == (
        404,
        {"prev": "a", "next": "b"},
        2,
    )
