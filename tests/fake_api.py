"""Fake HTTP transport backed by a dictionary. The URLs and token are dummy test values."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from urllib.parse import parse_qsl, urlencode

TOKEN = "made-up-token"


@dataclass
class FakeApi:
    """Serve paginated collections, return 500 for URLs containing a ``broken`` substring, and log requests to a file."""

    collections: Mapping[str, list]
    log: Path
    names_last_page: bool = True
    broken: list[str] = field(default_factory=list)

    def __call__(
        self, url: str, headers: Mapping[str, str]
    ) -> tuple[int, dict[str, str], str]:
        with self.log.open("a") as log_file:
            log_file.write(url + "\n")
        endpoint, _, query = url.partition("?")
        if headers.get("Authorization") != f"Bearer {TOKEN}":
            return 401, {}, "{}"
        if any(substring in url for substring in self.broken):
            return 500, {}, "[]"
        params = dict(parse_qsl(query))
        records = self.collections.get(endpoint, [])
        page_size = int(params["per_page"])
        page = int(params.get("page", 1))
        pages_by_rel = {"next": page + 1} if page * page_size < len(records) else {}
        if pages_by_rel and self.names_last_page:
            pages_by_rel["last"] = math.ceil(len(records) / page_size)
        link = ", ".join(
            f'<{endpoint}?{urlencode({**params, "page": n})}>; rel="{rel}"'
            for rel, n in pages_by_rel.items()
        )
        return (
            200,
            {"Link": link},
            json.dumps(records[(page - 1) * page_size : page * page_size]),
        )

    def requests(self) -> list[str]:
        return self.log.read_text().split()
