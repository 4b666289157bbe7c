"""Tests repeatedly land a file and process it with a new streaming job, so every step also exercises a restart."""

from __future__ import annotations

import json
import uuid
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_tables import write_table
from tests.comparison import collect_sorted_rows
from tideweir import Dataset
from tideweir.operators import merge
from tideweir.plans.loader import QUARANTINE_TABLE
from tideweir.streaming.loads import BAD_RESPONSES_TABLE, dedup_stream
from tideweir.streaming.runner import StreamJob
from tideweir.tracker import streams


@pytest.fixture
def deliver(spark, tmp_path):
    def land_and_process(job_factory, **rows_by_table):
        for table, rows in rows_by_table.items():
            (tmp_path / table).mkdir(exist_ok=True)
            write_table(tmp_path / table / f"{uuid.uuid4().hex}.parquet", table, rows)
        job_factory(
            Dataset(spark, str(tmp_path)),
            *(str(tmp_path / table) for table in rows_by_table),
        ).catch_up()
        return Dataset(spark, str(tmp_path))

    return land_and_process


def payload(fetch_seq, run_no=1, day=1, **fields):
    record = {
        "id": 1,
        "number": 1,
        "state": "open",
        "updated_at": f"2024-01-{day:02}T00:00:00Z",
        **fields,
    }
    return {
        "fetch_seq": fetch_seq,
        "run_no": run_no,
        "repo_id": 1,
        "issue_number": 1,
        "payload": json.dumps(record),
    }


def comment(day, microsecond=0, **fields):
    return {
        "repo_id": 1,
        "_issues_id": 1,
        "created_at": datetime(2024, 1, day, microsecond=microsecond),
        **fields,
    }


def test_record_from_earlier_run_does_not_overwrite_later_run(deliver):
    deliver(
        streams.merge_issues,
        issue_payloads=[
            payload(5, run_no=2, labels=[{"name": "kept"}]),
            payload(6, id=2),
        ],
    )
    late_payloads = [
        payload(7, run_no=1, day=9, labels=[]),
        payload(4, id=2, day=2),
        payload(8, id="x"),
    ]
    dataset = deliver(streams.merge_issues, issue_payloads=late_payloads)
    assert collect_sorted_rows(dataset.read("issues"), "id", "_fetch_seq") == [
        (1, 5),
        (2, 4),
    ]
    assert collect_sorted_rows(dataset.read("issues__labels"), "name") == [("kept",)]
    assert collect_sorted_rows(
        dataset.read(QUARANTINE_TABLE), "fetch_seq", "reason"
    ) == [(8, "bad_key")]


def test_handles_field_name_collisions_across_batches(deliver):
    deliver(
        streams.merge_issues,
        issue_payloads=[payload(1, ETag="a", _step=1, _added_by=2)],
    )
    dataset = deliver(
        streams.merge_issues,
        issue_payloads=[payload(2, id=2, etag="b", user__id=3, user={"id": 4})],
    )
    assert collect_sorted_rows(
        dataset.read("issues"), "id", "ETag", "_step", "user__id"
    ) == [(1, "a", 1, None), (2, None, None, 4)]


def test_small_batch_scans_only_matching_key_ranges_and_cleans_up_intermediate_files(
    spark, dataset, tmp_path, monkeypatch
):
    monkeypatch.setattr(merge, "NARROW_FROM_BYTES", 1)
    with dataset.transaction() as transaction:
        transaction.append("seen", spark.range(0, 100_000, 2, numPartitions=10), ["id"])
    # Corrupt the column data in all files except the first and last, so scanning any of them would fail.
    for file in sorted(tmp_path.rglob("part-*.parquet"))[1:-1]:
        with file.open("r+b") as handle:
            handle.seek(4)
            handle.write(
                bytes(
                    pq.read_metadata(file).row_group(0).column(0).total_compressed_size
                )
            )
        file.with_name(f".{file.name}.crc").unlink()

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    batch_df = spark.createDataFrame([(2,), (3,), (99_997,), (99_998,)], "id bigint")
    dedup_stream(dataset, "seen", None, ["id"]).store_batch(batch_df, 0)
    assert collect_sorted_rows(dataset.load_report(), "table_name", "n_rows") == [
        ("seen", 2)
    ]
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_responses_are_deduplicated_and_routed_by_resource(deliver):
    valid_response = {
        "response_id": 1,
        "resource_name": "issues",
        "http_status": 200,
        "body": '[{"id":1},null]',
    }
    # Simulate a truncated response body.
    truncated_response = {**valid_response, "response_id": 2, "body": '[{"id":1}'}
    deliver(
        streams.land_pages,
        api_pages=[valid_response, valid_response, truncated_response],
    )
    dataset = deliver(
        streams.land_pages,
        api_pages=[
            valid_response,
            truncated_response,
            {**valid_response, "response_id": 3, "resource_name": "pulls"},
        ],
    )
    assert collect_sorted_rows(dataset.read("landed_issues"), "pos", "payload") == [
        (0, '{"id":1}'),
        (1, "null"),
    ]
    assert collect_sorted_rows(dataset.read("landed_pulls"), "response_id") == [
        (3,),
        (3,),
    ]
    assert collect_sorted_rows(
        dataset.read(BAD_RESPONSES_TABLE), "response_id", "body"
    ) == [(2, truncated_response["body"])]


def test_deduplicates_versions_regardless_of_timezone_offset(deliver):
    deliver(
        streams.dedup_comments,
        comment_payloads=[payload(1, body="a"), payload(2, body="a")],
    )
    second_batch = [
        payload(3, updated_at="2024-01-01T02:00:00+02:00"),
        payload(4, day=2, body="edited"),
    ]
    assert collect_sorted_rows(
        deliver(streams.dedup_comments, comment_payloads=second_batch).read(
            "comment_versions"
        ),
        "body",
    ) == [
        ("a",),
        ("edited",),
    ]


def test_comments_join_to_parent_regardless_of_arrival_order(deliver):
    deliver(
        streams.attach_parent,
        comment_payloads=[payload(1), payload(2, run_no=2)],
        issue_payloads=[],
    )
    deliver(
        streams.attach_parent,
        comment_payloads=[payload(3)],
        issue_payloads=[payload(1, id=70)],
    )
    dataset = deliver(
        streams.attach_parent,
        comment_payloads=[payload(1), payload(4)],
        issue_payloads=[payload(2, id=70)],
    )
    assert collect_sorted_rows(
        dataset.read("attached_comments"), "fetch_seq", "_issues_id"
    ) == [(1, 70), (3, 70), (4, 70)]


def test_late_versions_are_ordered_by_event_time(deliver):
    deliver(
        streams.track_state_changes,
        issue_payloads=[payload(1, day=1), payload(5, day=3), payload(2, id=2)],
    )
    late_payloads = [
        payload(3, day=2, state="closed"),
        payload(4, day=3, state="closed"),
    ]
    assert collect_sorted_rows(
        deliver(streams.track_state_changes, issue_payloads=late_payloads).read(
            "state_changes"
        )
    ) == [
        (1, "open", 3, 1, 1, datetime(2024, 1, 3)),
        (2, "open", 1, 0, 0, None),
    ]


def test_late_comment_merges_adjacent_bursts(deliver):
    first_batch = [
        comment(1),
        comment(3),
        comment(4, microsecond=1),
        comment(1, _issues_id=2),
    ]
    assert (
        deliver(streams.group_bursts, issue_comments=first_batch)
        .read("discussion_bursts")
        .count()
        == 4
    )
    dataset = deliver(
        streams.group_bursts, issue_comments=[comment(2, author_association="MEMBER")]
    )
    assert collect_sorted_rows(
        dataset.read("discussion_bursts"), "issue_id", "n_comments", "n_member_comments"
    ) == [
        (1, 1, 0),
        (1, 3, 1),
        (2, 1, 0),
    ]


@pytest.mark.parametrize("stored_first", [False, True])
def test_failure_before_or_after_commit_does_not_double_count(
    deliver, monkeypatch, stored_first
):
    original_store_batch = StreamJob.store_batch

    def failing_store_batch(job, batch_df, batch_id):
        if stored_first:
            original_store_batch(job, batch_df, batch_id)
        raise ConnectionError("planned")

    deliver(streams.count_daily_comments, issue_comments=[comment(9)])
    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="planned"
    ):
        patcher.setattr(StreamJob, "store_batch", failing_store_batch)
        deliver(streams.count_daily_comments, issue_comments=[comment(9), comment(1)])
    dataset = deliver(streams.count_daily_comments, issue_comments=[comment(1)])
    assert collect_sorted_rows(
        dataset.read("daily_comments"), "activity_date", "n_comments"
    ) == [
        (date(2024, 1, 1), 2),
        (date(2024, 1, 9), 2),
    ]


def test_skips_replayed_batch_and_rejects_stale_checkpoint(spark, dataset):
    job = StreamJob(
        "numbers",
        None,
        dataset,
        lambda transaction, batch_df: transaction.append("numbers", batch_df),
    )
    for batch_id in (0, 1, 1):
        job.store_batch(spark.range(1), batch_id)
    assert dataset.read("numbers").count() == 2
    with pytest.raises(RuntimeError, match="checkpoint"):
        job.store_batch(spark.range(1), 0)
