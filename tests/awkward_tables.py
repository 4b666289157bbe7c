"""Small edge-case input tables with frequent ties, key collisions and malformed values.

All data is synthetic, including the corrupted JSON. Values are sampled from small pools so that
ids repeat across repositories and runs, timestamps tie, and every field is exercised with every type.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tideweir.tracker.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

BIG = 2**40
REPOS = [BIG + n for n in range(6)]
RUNS = [0, 2, 3]
TIMESTAMPS = [
    start + timedelta(microseconds=micros)
    for start in (
        datetime(2024, 2, 29, 23),
        datetime(2024, 6, 1),
        datetime(2024, 6, 8),
        datetime(2024, 7, 15),
    )
    for micros in (-1, 0, 500_000, 3600 * 10**6, 86_400 * 10**6, 86_400 * 10**6 + 1)
]
TEXTS = [
    "fix it",
    "Fix it",
    " fix it ",
    "",
    "12",
    "true",
    "null",
    "[draft] x",
    '{"a":1}',
    'ü😀\n"\\',
    "long " * 30,
]
LABELS = [
    "bug",
    "Bug ",
    "question",
    "ÄRGER",
    "ärger",
    "a,b",
    "🔥",
    "\uffee",
    " ",
    "\tbug",
]
BODY_TEMPLATES = [
    "see #{}",
    "#{} #{}",
    "#{}#{}",
    "a#{}",
    "#{}x",
    "é#{}é",
    "#00{}",
    "#{}_",
    "Duplicate of #{}",
    "DUPLICATE OF #{}.",
]
MISMATCHED_TYPE_VALUES = [
    None,
    7,
    -0.5,
    5.0,
    2**70,
    "7",
    "",
    True,
    [],
    {},
    [1, "a", None],
    {"id": 1, "login": {"x": [[2]]}},
]
INVALID_TIMESTAMPS = [
    "2024-02-30T00:00:00Z",
    "2024-07-08",
    "2024-07-08T06:00:00",
    "2024-07-08 06:00:00Z",
    "2024-07-08T24:00:00Z",
]
EDGE_CASE_FIELD_NAMES = [
    "Title",
    "ID",
    "repo_id",
    "payload",
    "a.b",
    "a b",
    "it's",
    'say "x"',
    "`",
    "${env:HOME}",
    "deep",
]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "[]",
    "7",
    '"text"',
    "<html>",
    '{"message":"no"}',
    "{'id':1}",
    '[{"id":1}]',
]


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    """Write an input table to Parquet, filling missing columns with nulls."""
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, SCHEMAS[table].split(","))
        ]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write all input tables. Tables missing from ``rows_by_table`` are written empty."""
    for table in SCHEMAS:
        write_table(data_dir / f"{table}.parquet", table, rows_by_table.get(table, []))
    return str(data_dir)


class EdgeCaseTableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def rows(self) -> dict[str, list[dict]]:
        issue_keys = self.random.sample(
            [(repo_id, number) for repo_id in REPOS for number in range(1, 9)], 36
        )
        tables = {
            "repositories": [
                self.repository(repo_id) for repo_id in [*REPOS[1:], BIG + 99]
            ],
            "saved_cursors": [
                {
                    "save_id": n,
                    "repo_id": self.pick(REPOS[:4]),
                    "cursor_at": self.maybe(TIMESTAMPS[:15]),
                    "saved_at": TIMESTAMPS[n],
                }
                for n in range(6)
            ],
            "api_pages": self.with_copies(self.responses()),
            "issue_payloads": self.landed(self.issue, 400),
            "comment_payloads": self.landed(self.comment, 400),
            "pull_payloads": self.landed(self.pull, 120),
            "issues": [
                self.stored_issue(BIG + n, *issue_key)
                for n, issue_key in enumerate(issue_keys)
            ],
            "issues__labels": self.children(
                lambda: {"id": self.maybe(range(3)), "name": self.maybe(LABELS)}
            ),
            "issues__assignees": self.children(
                lambda: {"id": self.maybe(range(5)), "login": self.maybe(TEXTS)}
            ),
            "issue_comments": [self.stored_comment(BIG + n) for n in range(230)],
        }
        recorded_responses = self.recording(
            tables["repositories"], tables["saved_cursors"]
        )
        return {**tables, "recorded_responses": self.with_copies(recorded_responses)}

    def pick(self, values):
        return self.random.choice(values)

    def maybe(self, values):
        return None if self.chance(0.15) else self.pick(values)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.sample(rows, len(rows) // 8)
        return self.random.sample(rows, len(rows))

    def repository(self, repo_id: int) -> dict:
        base_url = f"https://{self.pick(['a.example', 'B.example'])}/repos/{repo_id}{self.pick(['', '/'])}"
        owner = self.maybe(["one", "One", "all", "(unknown)"])
        return {
            "repo_id": repo_id,
            "owner_login": owner,
            "repo_name": self.pick(TEXTS),
            "base_url": base_url,
        }

    def stored_post(self) -> dict:
        return {
            "user__id": self.maybe(range(9)),
            "user__login": self.maybe(LABELS),
            "user__type": self.maybe(["User", "User", "bot", "Bot"]),
            "author_association": self.maybe(["MEMBER", "member", "NONE"]),
            "reactions__total_count": self.maybe(range(3)),
            "created_at": self.maybe(TIMESTAMPS),
        }

    def stored_issue(self, issue_id: int, repo_id: int, number: int) -> dict:
        return self.stored_post() | {
            "id": issue_id,
            "repo_id": repo_id,
            "number": number,
            "title": self.maybe(TEXTS),
            "body": self.maybe(TEXTS),
            "state": self.maybe(["open", "open", "closed", "closed", "OPEN"]),
            "milestone__id": self.maybe(range(4)),
            "milestone__title": self.maybe(TEXTS),
            "milestone__due_on": self.maybe(TIMESTAMPS),
            "pull_request__url": self.pick([None, None, ""]),
            "comments": self.maybe(range(8)),
            "updated_at": self.pick(TIMESTAMPS),
            "closed_at": self.maybe(TIMESTAMPS),
        }

    def stored_comment(self, comment_id: int) -> dict:
        body = self.pick(BODY_TEMPLATES).format(
            self.pick(range(10)), self.pick(range(10))
        )
        return self.stored_post() | {
            "id": comment_id,
            "_issues_id": BIG + self.pick(range(40)),
            "repo_id": self.pick(REPOS),
            "body": body if self.chance(0.5) else self.maybe(TEXTS),
            "updated_at": self.maybe(TIMESTAMPS),
        }

    def children(self, make_element) -> list[dict]:
        child_keys = [
            (BIG + offset, pos)
            for offset in range(45)
            for pos in range(self.pick(range(5)))
        ]
        return [
            {"_parent_id": parent_id, "_pos": pos, **make_element()}
            for parent_id, pos in child_keys
        ]

    def time_text(self) -> str:
        if self.chance(0.05):
            return self.pick(INVALID_TIMESTAMPS)
        tz = timezone(timedelta(minutes=self.pick([0, 0, 120, -30, -570, 1380])))
        return (
            self.pick(TIMESTAMPS)
            .replace(tzinfo=timezone.utc)
            .astimezone(tz)
            .isoformat()
            .replace("+00:00", "Z")
        )

    def record(self, **fields) -> dict:
        """Build a record with shuffled fields, randomly dropping some or giving them mismatched types."""
        items = [
            (name, self.pick(MISMATCHED_TYPE_VALUES) if self.chance(0.04) else value)
            for name, value in fields.items()
        ]
        return {
            name: value
            for name, value in self.random.sample(items, len(items))
            if not self.chance(0.03)
        }

    def several(self, make_element) -> list:
        return [
            self.pick(MISMATCHED_TYPE_VALUES) if self.chance(0.05) else make_element()
            for _ in range(self.pick(range(4)))
        ]

    def user(self) -> dict:
        return self.record(
            id=self.pick(range(9)), login=self.pick(TEXTS), site_admin=self.chance(0.5)
        )

    def label(self) -> dict:
        return self.record(id=self.pick(range(3)), name=self.pick(LABELS))

    def issue(self) -> dict:
        extra_field = {
            self.pick(EDGE_CASE_FIELD_NAMES): self.pick(
                [1, "x", {"a": {"b": [{"c": [[{"d": 1}, 2]]}]}}]
            )
        }
        return (extra_field if self.chance(0.03) else {}) | self.record(
            id=BIG + self.pick(range(20, 60)),
            number=self.pick(range(1, 5)),
            state=self.pick(["open", "open", "open", "closed", "OPEN"]),
            title=self.pick(TEXTS),
            body=self.pick(TEXTS),
            user=self.user(),
            locked=self.chance(0.5),
            comments=self.pick(range(3)),
            milestone=self.record(
                title=self.pick(TEXTS), due_on=self.time_text(), creator=self.user()
            ),
            labels=self.several(self.label),
            assignees=self.several(self.user),
            reactions=self.record(
                **{"total_count": self.pick(range(3)), "+1": 1, "-1": 2}
            ),
            sub_issues_summary=self.record(percent_completed=self.pick([0, 12.5])),
            created_at=self.time_text(),
            updated_at=self.time_text(),
            closed_at=self.time_text(),
        )

    def comment(self) -> dict:
        return self.record(
            id=BIG + self.pick(range(150, 300)),
            user=self.user(),
            body=self.pick(TEXTS),
            created_at=self.time_text(),
            updated_at=self.time_text(),
        )

    def pull(self) -> dict:
        """Generate a pull request with scalar type drift. Nested fields may be null but keep their schema."""

        def make_user() -> dict | None:
            return self.maybe(
                [{"id": n, "login": text} for n, text in enumerate(TEXTS)]
            )

        teams = [
            {"id": 1, "slug": "core", "members": [make_user(), make_user()]},
            {"members": []},
            {"members": None},
            None,
        ]
        return {
            "id": self.pick([None, "7", 7.0, *range(BIG, BIG + 30)]),
            "number": self.maybe([1, 2**53 + 1, 5.0, "7", True]),
            "title": self.maybe([*TEXTS, 5, 0.5, False]),
            "user": make_user(),
            "head": self.maybe([{"repo": None}, {"repo": {"owner": make_user()}}]),
            "labels": self.maybe([[], [None], [{"id": 1, "name": "bug"}] * 2]),
            "requested_teams": self.random.sample(teams, self.pick(range(4))),
            "merged_at": self.time_text(),
            "review_score": self.maybe([1, 2.5, "3"]),
            "build_ref": self.maybe([12345678, 1.5, "b-1"]),
        }

    def spoil(self, text: str) -> str | None:
        return self.pick(
            [
                self.pick(MALFORMED_PAYLOADS),
                text[:-1],
                text[: len(text) // 2],
                text + "x",
                text + text,
                text + "]}",
            ]
        )

    def landed(self, make_record, n_rows: int) -> list[dict]:
        rows = []
        for fetch_seq in self.random.sample(range(BIG, BIG + 5000), n_rows):
            payload = json.dumps(
                make_record(),
                ensure_ascii=self.chance(0.5),
                indent=self.pick([None, None, 1]),
            )
            rows.append(
                {
                    "fetch_seq": fetch_seq,
                    "run_no": self.pick(RUNS),
                    "repo_id": self.pick(REPOS),
                    "issue_number": self.pick(range(1, 7)),
                    "fetched_at": self.pick(TIMESTAMPS),
                    "payload": self.spoil(payload) if self.chance(0.05) else payload,
                }
            )
        return self.with_copies(rows)

    def recording(
        self, repositories: list[dict], saved_cursors: list[dict]
    ) -> list[dict]:
        """Generate paginated responses with failures and repeat requests. The last repository's pagination is cyclic."""
        rows = []
        for repository in repositories:
            cursors = [
                s["cursor_at"]
                for s in saved_cursors
                if s["repo_id"] == repository["repo_id"] and s["cursor_at"]
            ]
            since = max(cursors, default=datetime(2024, 6, 8)).strftime(
                "%Y-%m-%dT%H%%3A%M%%3A%SZ"
            )
            issues_url = repository["base_url"].rstrip("/") + "/issues"
            endpoints = {
                f"{issues_url}/{number}/comments?per_page=100": self.comment
                for number in (1, 2, 3, 4, 7)
            }
            endpoints[
                f"{issues_url}?per_page=100&sort=updated&direction=desc&state=open&since={since}"
            ] = self.issue
            for first_url, make_record in endpoints.items():
                urls = [
                    first_url,
                    *(f"{first_url}&after={n}" for n in range(self.pick(range(6)))),
                ]
                for url, next_url in zip(
                    urls,
                    [*urls[1:], first_url if repository is repositories[-1] else None],
                ):
                    link = (
                        next_url
                        and f'<{first_url}>; rel="prev", <{next_url}>; rel="next"'
                    )
                    failure = (
                        self.pick([None, 200, 500]),
                        self.pick(["[{", "{}", None]),
                    )
                    attempts = [
                        failure,
                        *(
                            (200, json.dumps(self.several(make_record)))
                            for _ in range(2)
                        ),
                    ]
                    rows += [
                        {
                            "url": url,
                            "http_status": s,
                            "link_header": link,
                            "body": body,
                        }
                        for s, body in attempts
                    ]
        return [
            {**row, "response_id": BIG * n}
            for n, row in enumerate(self.random.sample(rows, len(rows)))
        ]

    def responses(self) -> list[dict]:
        endpoints = [
            ("issues", None),
            ("issues", 1),
            ("issue_comments", None),
            *(("issue_comments", n) for n in range(1, 5)),
        ]
        rows = []
        for repo_id, (resource, number) in (
            (BIG + n, endpoint) for n in range(16) for endpoint in endpoints
        ):
            n_pages = self.pick([1, 1, 2, 3])
            for page_no in [*range(1, n_pages + 1), self.pick(range(-1, 6))]:
                body = json.dumps(
                    self.several(self.issue if resource == "issues" else self.comment)
                )
                rows.append(
                    {
                        "repo_id": repo_id,
                        "resource_name": resource,
                        "issue_number": number,
                        "page_no": page_no,
                        "url": self.pick(
                            [
                                "https://a.example/x",
                                "https://a.example",
                                "https://A.example/x://y",
                                "x",
                            ]
                        ),
                        "requested_at": self.pick(TIMESTAMPS),
                        "elapsed_ms": self.pick([0, 500]),
                        "http_status": (
                            self.pick([None, 403, 429, 500])
                            if self.chance(0.03)
                            else 200
                        ),
                        "link_header": (
                            '<x>; rel="next"'
                            if page_no < n_pages
                            else self.maybe(['<next>; rel="prev"'])
                        ),
                        "retry_after": self.maybe([0, 3600]),
                        "body": self.spoil(body) if self.chance(0.02) else body,
                    }
                )
        sampled_rows = self.random.sample(rows, len(rows) - 6)
        return [
            {**row, "response_id": BIG + 5000 * n} for n, row in enumerate(sampled_rows)
        ]
