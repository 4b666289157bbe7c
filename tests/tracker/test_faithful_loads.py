"""Check that loads preserve values and tolerate edge-case records. All test records are synthetic."""

from __future__ import annotations

import json
from datetime import datetime

from tests.awkward_tables import write_tables
from tests.comparison import collect_sorted_rows
from tideweir import Dataset
from tideweir.tracker.loading import loads, upkeep
from tideweir.tracker.records import schemas, shaping

OFFSET_TIMESTAMP = "2024-07-01T10:00:00+02:00"


def landed(*runs: list[dict]) -> list[dict]:
    records = [
        (run_no, record) for run_no, run in enumerate(runs, start=1) for record in run
    ]
    return [
        {
            "fetch_seq": fetch_seq,
            "run_no": run_no,
            "repo_id": 1,
            "payload": json.dumps(record),
        }
        for fetch_seq, (run_no, record) in enumerate(records)
    ]


def issue(issue_id: int, **fields) -> dict:
    return {
        "id": issue_id,
        "number": issue_id,
        "state": "open",
        "updated_at": "2024-07-01T00:00:00Z",
        **fields,
    }


def page(repo_id: int, issue_number: int | None, *records: dict) -> dict:
    resource = "issues" if issue_number is None else "issue_comments"
    page_key = {
        "repo_id": repo_id,
        "resource_name": resource,
        "issue_number": issue_number,
        "page_no": 1,
    }
    return {
        **page_key,
        "response_id": 1,
        "http_status": 200,
        "body": json.dumps(records),
    }


def test_load_pulls_does_not_coerce_values(spark, tmp_path):
    first_run = [{"id": 1, "title": OFFSET_TIMESTAMP, "number": 2**53 + 1}]
    second_run = [
        {"id": 2, "number": 1.5, "requested_teams": {"members": [{"id": 1}, {"id": 2}]}}
    ]
    third_run = [
        {"id": 3, "state": True, "title": 5, "number": "7"},
        {"id": 4, "title": "5", "number": 8},
    ]
    pulls_df = loads.load_pulls(
        spark,
        write_tables(
            tmp_path, {"pull_payloads": landed(first_run, second_run, third_run)}
        ),
    )
    assert collect_sorted_rows(
        pulls_df, "id", "number", "state", "title", "n_teams", "n_members"
    ) == [
        (1, 2**53 + 1, None, OFFSET_TIMESTAMP, 0, 0),
        (2, None, None, None, 0, 0),
        (3, None, None, None, 0, 0),
        (4, 8, None, "5", 0, 0),
    ]


def test_type_widening_preserves_existing_values(spark, tmp_path):
    runs = [
        [{"id": 1, "build_ref": 12345678, "mergeable": True, "review_score": 3}],
        [{"id": 2, "build_ref": 1.5, "mergeable": "no", "review_score": "4"}],
        [{"id": 3, "build_ref": OFFSET_TIMESTAMP, "mergeable": 1, "review_score": 0.5}],
    ]
    stored_df = schemas.evolve_schema(
        spark, write_tables(tmp_path, {"pull_payloads": landed(*runs)})
    )
    assert collect_sorted_rows(
        stored_df, "id", "build_ref", "mergeable", "review_score"
    ) == [
        (1, "12345678", True, 3.0),
        (2, "1.5", None, None),
        (3, OFFSET_TIMESTAMP, None, 0.5),
    ]


def test_load_handles_reserved_and_colliding_field_names(spark, tmp_path):
    conflicting_fields = {
        "_step": 1,
        "_added_by": 2,
        "_metadata": 3,
        "user__id": 4,
        "Repo_ID": 5,
        "title_as_given": "x",
    }
    labels = [{"name": "bug", "_pos": 9, "_parent_id": 9, "Value": 1}, 7]
    runs = [
        [
            issue(
                1,
                ETag="a",
                title="one",
                user={"id": 6, "login": "u"},
                **conflicting_fields,
            ),
            issue(3),
        ],
        [issue(2, etag="b", ETag="c", labels=labels), issue(3, title="three")],
    ]
    data_dir = write_tables(tmp_path, {"issue_payloads": landed(*runs)})
    loaded_df = loads.incremental_load(spark, data_dir, location=data_dir)
    assert collect_sorted_rows(loaded_df, "id", "title", "user__login") == [
        (1, "one", "u"),
        (2, None, None),
        (3, "three", None),
    ]

    dataset = Dataset(spark, data_dir)
    columns = [
        "ETag",
        "etag_d174b6bc",
        "_step",
        "_added_by",
        "_metadata",
        "user__id",
        "user_id_8d57a4bb",
        "repo_id",
    ]
    assert collect_sorted_rows(dataset.read("issues").where("id < 3"), *columns) == [
        ("a", None, 1, 2, 3, 6, 4, 1),
        ("c", "b", None, None, None, None, None, 1),
    ]
    assert collect_sorted_rows(
        dataset.read("issues__labels"), "_parent_id", "_pos", "Value", "_value"
    ) == [
        (2, 0, 1, None),
        (2, 1, None, 7),
    ]


def test_record_with_20k_keys_loads_alongside_normal_records(spark, tmp_path):
    wide_record = issue(
        2, title="huge", user={"login": "b", **{f"key_{n}": n for n in range(20_001)}}
    )
    rows = landed([issue(1, title="plain", user={"login": "a"}, rare=1), wide_record])
    data_dir = write_tables(tmp_path, {"issue_payloads": rows})
    loaded_df = loads.incremental_load(spark, data_dir, location=data_dir)
    assert collect_sorted_rows(loaded_df, "id", "title", "user__login") == [
        (1, "plain", "a"),
        (2, "huge", "b"),
    ]
    stored_df = Dataset(spark, data_dir).read("issues")
    assert collect_sorted_rows(stored_df, "id", "rare", "_whole_record") == [
        (1, 1, None),
        (2, None, rows[1]["payload"]),
    ]
    assert len(stored_df.columns) < 30
    assert collect_sorted_rows(
        shaping.flatten_structs(spark, data_dir), "user__login"
    ) == [("a",), ("b",)]


def test_wide_record_does_not_affect_load_results(spark, tmp_path):
    wide_record = {
        "id": 2,
        "state": "open",
        "user": {"login": "b"},
        **{f"key_{n}": n for n in range(20_001)},
    }
    data_dir = write_tables(
        tmp_path,
        {
            "pull_payloads": landed(
                [{"id": 1, "title": "plain", "labels": [{}]}, wide_record]
            )
        },
    )
    assert collect_sorted_rows(
        loads.load_pulls(spark, data_dir),
        "id",
        "title",
        "state",
        "user__login",
        "n_labels",
    ) == [
        (1, "plain", None, None, 1),
        (2, None, "open", "b", 0),
    ]


def test_load_preserves_values_of_fields_with_special_spark_names(spark, tmp_path):
    names = [
        "",
        "\0",
        "a\nb",
        "s",
        "ſ",
        "i",
        "İ",
        "ı",
        "_corrupt_record",
        "_tmp_metadata_row_index",
    ]
    names += ["*", "file_name", "file_name[]", "_record", "_whole_record"]
    fields = {name: 100 + n for n, name in enumerate(names)}
    runs = [[{"id": 1, **fields}, {"id": 2}], [{"id": 2}]]
    loads.load_pulls(
        spark,
        write_tables(tmp_path, {"pull_payloads": landed(*runs)}),
        location=str(tmp_path),
    )
    assert set(
        Dataset(spark, str(tmp_path)).read("pulls").where("id = 1").first()
    ) >= set(fields.values())


def test_first_load_deduplicates_by_id_and_counts_comments_per_listing(spark, tmp_path):
    pages = [
        page(1, None, issue(1), issue(2), issue(3)),
        *(
            page(1, number, {"id": 7}, {"id": 7}, {"id": 10 + number})
            for number in (1, 2, 3)
        ),
        page(2, None, issue(3)),
        page(2, 3),
    ]
    data_dir = write_tables(tmp_path, {"api_pages": pages})
    loaded_df = loads.first_load(spark, data_dir, location=data_dir)
    assert collect_sorted_rows(loaded_df, "id", "repo_id", "n_comments") == [
        (1, 1, 2),
        (2, 1, 2),
        (3, 2, 0),
    ]
    comments_df = Dataset(spark, data_dir).read("issue_comments")
    assert sorted(collect_sorted_rows(comments_df, "id", "_issues_id")) == [
        (7, 3),
        (11, 1),
        (12, 2),
        (13, 3),
    ]


def test_incremental_load_resumes_from_rewound_cursor(spark, tmp_path):
    stored_issue = {
        "id": 9,
        "repo_id": 1,
        "number": 9,
        "updated_at": datetime(2024, 6, 20),
    }
    tables = {
        "repositories": [{"repo_id": 1}],
        "saved_cursors": [{"repo_id": 1, "cursor_at": datetime(2025, 1, 1)}],
        "issues": [stored_issue],
        "issue_payloads": landed([issue(1)]),
    }
    data_dir = write_tables(tmp_path, tables)
    for expected_action in ("rewound", "kept"):
        cursors_df = upkeep.recover_cursors(spark, data_dir, location=data_dir)
        assert collect_sorted_rows(cursors_df, "cursor_at", "cursor_action") == [
            (stored_issue["updated_at"], expected_action)
        ]
    assert collect_sorted_rows(
        loads.incremental_load(spark, data_dir, location=data_dir), "id"
    ) == [(1,), (9,)]
