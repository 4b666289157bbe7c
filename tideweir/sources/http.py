"""HTTP client for fetch tasks: authentication, rate limiting, retries and pagination.

This module uses only the standard library because it is pickled by value and sent to the executors.
"""

from __future__ import annotations

import gzip
import hashlib
import http.client
import json
import math
import re
import string
import time
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor
from concurrent.futures import wait as wait_for
from contextlib import closing
from dataclasses import dataclass, field
from datetime import datetime, timezone
from email.utils import parsedate_to_datetime
from typing import Any
from urllib.parse import parse_qs, quote, urljoin, urlsplit, urlunsplit

# Takes a URL and request headers; returns status, response headers and body, or raises OSError.
Transport = Callable[[str, Mapping[str, str]], tuple[int, Mapping[str, str], str]]

DEFAULT_CONNECTIONS = 8

# Maximum number of hosts that one task fetches from concurrently.
_MAX_CONCURRENT_HOSTS = 16

_MAX_INT32 = 2**31 - 1
_REDIRECT_STATUSES = (301, 302, 307, 308)
_RETRYABLE_STATUSES = (None, 408, 429, 500, 502, 503, 504)
_LINK_HEADER_PATTERN = re.compile(r'<([^>]*)>[^<]*?\brel="?([^",;]+)')


@dataclass(frozen=True)
class Client:
    """HTTP client configuration.

    Attributes:
        token: Bearer token, or a mapping from host to token. Sent only to the origin of a listing's
            initial URL, and never written to a URL or a column.
        transport: Overrides the built-in HTTP transport. Must be picklable.
        max_connections: Number of concurrent fetch tasks. Each uses one connection per host.
        requests_per_task: Approximate number of requests per task, all of which are resent if the task is lost.
        requests_per_second: Optional per-host rate limit across all tasks.
        max_attempts: Maximum attempts per page before it is recorded as failed.
        backoff_seconds: Initial backoff when the server specifies no delay. Doubles on each retry.
        max_wait_seconds: Maximum time to wait for a host. A page that needs longer is recorded as failed.
        page_param: Query parameter that holds the page number.
    """

    token: str | Mapping[str, str] | None = field(default=None, repr=False)
    transport: Transport | None = None
    max_connections: int = DEFAULT_CONNECTIONS
    requests_per_task: int = 10_000
    requests_per_second: float | None = None
    max_attempts: int = 5
    backoff_seconds: float = 1.0
    max_wait_seconds: float = 3600.0
    timeout_seconds: float = 30.0
    page_param: str = "page"


def links(link_header: str | None) -> dict[str, str]:
    """Parse a ``Link`` header into a mapping from relation to URL."""
    return {
        relation: url
        for url, relations in _LINK_HEADER_PATTERN.findall(link_header or "")
        for relation in relations.split()
    }


class KeepAliveTransport:
    """Sends GET requests over one persistent connection per host."""

    def __init__(self, timeout_seconds: float):
        self._timeout = timeout_seconds
        self._connections: dict[tuple[str, str], http.client.HTTPConnection] = {}

    def __call__(
        self, url: str, headers: Mapping[str, str]
    ) -> tuple[int, Mapping[str, str], str]:
        parts, origin = urlsplit(url), _origin(url)
        try:
            if origin not in self._connections:
                connection_cls = (
                    http.client.HTTPConnection
                    if parts.scheme == "http"
                    else http.client.HTTPSConnection
                )
                self._connections[origin] = connection_cls(
                    parts.netloc, timeout=self._timeout
                )
            target = quote(
                urlunsplit(("", "", parts.path or "/", parts.query, "")),
                safe=string.punctuation,
            )
            self._connections[origin].request(
                "GET", target, headers={**headers, "Accept-Encoding": "gzip"}
            )
            response = self._connections[origin].getresponse()
            body = response.read()
            body = (
                gzip.decompress(body)
                if response.getheader("Content-Encoding") == "gzip"
                else body
            )
        except (
            OSError,
            EOFError,
            ValueError,
            zlib.error,
            http.client.HTTPException,
        ) as error:
            if origin in self._connections:
                self._connections.pop(origin).close()
            raise OSError(f"request to {parts.netloc} failed") from error
        response_headers = {
            name: response.getheader(name) for name, _ in response.getheaders()
        }
        return response.status, response_headers, body.decode(errors="replace")

    def close(self) -> None:
        for connection in self._connections.values():
            connection.close()


def fetch_all(
    client: Client, requests: Iterable[dict[str, Any]]
) -> Iterator[dict[str, Any]]:
    """Yield one row per request attempt. Hosts are fetched concurrently, so a throttled host does not block others."""
    requests_by_host: dict[tuple[str, str], list[dict[str, Any]]] = {}
    for request in requests:
        requests_by_host.setdefault(_origin(request["url"]), []).append(request)

    def fetch_from_host(
        host_requests: list[dict[str, Any]],
    ) -> Iterator[dict[str, Any]]:
        with closing(KeepAliveTransport(client.timeout_seconds)) as default_transport:
            fetcher = Fetcher(client, client.transport or default_transport)
            for request in host_requests:
                attempts = fetcher.pages(
                    request["url"],
                    request["page_no"],
                    request["follow"],
                    request["seen_as"],
                )
                yield from ({**request, **attempt} for attempt in attempts)

    pending = [
        fetch_from_host(host_requests) for host_requests in requests_by_host.values()
    ]
    with ThreadPoolExecutor(_MAX_CONCURRENT_HOSTS) as pool:
        running = {}
        while pending or running:
            while pending and len(running) < _MAX_CONCURRENT_HOSTS:
                host_iterator = pending.pop()
                running[pool.submit(next, host_iterator, None)] = host_iterator
            for future in wait_for(running, return_when=FIRST_COMPLETED).done:
                host_iterator = running.pop(future)
                if future.result() is not None:
                    yield future.result()
                    pending.append(host_iterator)


class Fetcher:
    """Sends requests sequentially and produces a response log row for each attempt."""

    def __init__(self, client: Client, transport: Transport):
        self._client = client
        self._transport = transport
        self._spacing = (
            client.max_connections / client.requests_per_second
            if client.requests_per_second
            else 0.0
        )
        self._not_before: dict[tuple[str, str], float] = {}

    def pages(
        self, url: str, page_no: int, follow: bool, seen_as: str | None = None
    ) -> Iterator[dict[str, Any]]:
        """Fetch the page at ``url`` and, if ``follow`` is set, paginate through its next links.

        If the first page gives the last page number, pagination stops with ``last_page`` set so that the
        remaining pages can be distributed across tasks. ``seen_as`` is the SHA-256 of a previously fetched
        first page: pagination stops if the hash still matches, and otherwise fetches all pages in order.
        """
        listing_origin, visited = _origin(url), set()
        while url not in visited:
            visited.add(url)
            attempts = list(self._attempts(url, listing_origin))
            last_attempt = attempts[-1]
            link_urls = (
                links(last_attempt["link_header"])
                if last_attempt["http_status"] == 200
                else {}
            )
            link_urls = {
                relation: urljoin(last_attempt["url"], target)
                for relation, target in link_urls.items()
            }
            if page_no == 1 and seen_as:
                follow = (
                    hashlib.sha256((last_attempt["body"] or "").encode()).hexdigest()
                    != seen_as
                )
            elif page_no == 1 and self._page_number(link_urls.get("next")) == 2:
                last_page = self._page_number(link_urls.get("last")) or 0
                # Require the same origin: other tasks will trust these URLs and send the token to them.
                if (
                    last_page > 2
                    and _origin(link_urls["next"])
                    == _origin(last_attempt["url"])
                    == listing_origin
                ):
                    last_attempt.update(
                        last_page=last_page, second_url=link_urls["next"]
                    )
            yield from ({**attempt, "page_no": page_no} for attempt in attempts)
            if not follow or "next" not in link_urls or "last_page" in last_attempt:
                return
            url, page_no = link_urls["next"], page_no + 1

    def _attempts(
        self, url: str, listing_origin: tuple[str, str]
    ) -> Iterator[dict[str, Any]]:
        for attempt_no in range(1, self._client.max_attempts + 1):
            attempt, headers = self._send(url, authorize=_origin(url) == listing_origin)
            yield attempt
            status = attempt["http_status"]
            retry_after = attempt["retry_after"]
            is_truncated = status == 200 and not _is_json(attempt["body"])
            if status in _REDIRECT_STATUSES and "location" in headers:
                url = urljoin(url, headers["location"])
            elif not (
                status in _RETRYABLE_STATUSES
                or is_truncated
                or (status == 403 and retry_after is not None)
            ):
                return
            elif (
                retry_after is not None and retry_after > self._client.max_wait_seconds
            ):
                return
            elif retry_after is None and attempt_no < self._client.max_attempts:
                time.sleep(self._client.backoff_seconds * 2 ** (attempt_no - 1))

    def _send(self, url: str, authorize: bool) -> tuple[dict[str, Any], dict[str, str]]:
        """Make one attempt. The status is null on a timeout or if the required delay exceeds ``max_wait_seconds``."""
        origin = _origin(url)
        delay = max(0.0, self._not_before.get(origin, 0.0) - time.monotonic())
        if delay > self._client.max_wait_seconds:
            return (
                _build_log_row(
                    url, datetime.now(timezone.utc), retry_after=math.ceil(delay)
                ),
                {},
            )
        time.sleep(delay)

        requested_at = datetime.now(timezone.utc)
        start_time = time.monotonic()
        try:
            status, headers, body = self._transport(url, self._headers(url, authorize))
        except OSError:
            status, headers, body = None, {}, None
        end_time = time.monotonic()
        headers = {name.lower(): value for name, value in headers.items()}
        retry_after = _get_retry_delay_seconds(headers)
        self._not_before[origin] = max(
            start_time + self._spacing, end_time + (retry_after or 0)
        )
        link_header = ", ".join(
            f'<{target}>; rel="{name}"'
            for name, target in links(headers.get("link")).items()
        )
        elapsed_ms = int((end_time - start_time) * 1000)
        return (
            _build_log_row(
                url,
                requested_at,
                elapsed_ms,
                status,
                retry_after,
                link_header or None,
                body,
            ),
            headers,
        )

    def _headers(self, url: str, authorize: bool) -> dict[str, str]:
        token = self._client.token
        token = token.get(urlsplit(url).netloc) if isinstance(token, Mapping) else token
        headers = {"Accept": "application/json", "User-Agent": "tideweir"}
        return (
            {**headers, "Authorization": f"Bearer {token}"}
            if token and authorize
            else headers
        )

    def _page_number(self, url: str | None) -> int | None:
        number = parse_qs(urlsplit(url or "").query).get(self._client.page_param, [""])[
            0
        ]
        return int(number) if number.isdecimal() else None


def _build_log_row(
    url: str,
    requested_at: datetime,
    elapsed_ms: int = 0,
    http_status: int | None = None,
    retry_after: int | None = None,
    link_header: str | None = None,
    body: str | None = None,
) -> dict[str, Any]:
    return {
        "url": url,
        "requested_at": requested_at.replace(tzinfo=None),
        "elapsed_ms": elapsed_ms,
        "http_status": http_status,
        "retry_after": retry_after and min(retry_after, _MAX_INT32),
        "link_header": link_header,
        "body": body,
    }


def _is_json(body: str) -> bool:
    try:
        json.loads(body)
    except ValueError:
        return False
    return True


def _origin(url: str) -> tuple[str, str]:
    parts = urlsplit(url)
    return parts.scheme, parts.netloc.lower()


def _get_retry_delay_seconds(headers: Mapping[str, str]) -> int | None:
    """Return the delay required by ``Retry-After`` or an exhausted ``X-RateLimit`` quota, if any."""
    try:
        if "retry-after" in headers:
            value = headers["retry-after"].strip()
            if value.isdecimal():
                return int(value)
            retry_at = parsedate_to_datetime(value).timestamp()
        elif headers.get("x-ratelimit-remaining") == "0":
            retry_at = float(headers["x-ratelimit-reset"])
        else:
            return None
    except (KeyError, ValueError):
        return None
    return max(0, math.ceil(retry_at - time.time()))
