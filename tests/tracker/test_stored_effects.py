"""Check the data that jobs persist in addition to the rows they return."""

from __future__ import annotations

import json

import pytest

from tests.awkward_tables import write_tables
from tests.comparison import fetch, sort_rows, collect_sorted_rows
from tideweir import Dataset, SchemaConflict
from tideweir.plans.api_load import UNLOADED_TABLE
from tideweir.plans.loader import QUARANTINE_TABLE
from tideweir.tracker.audits.loads import load_summary
from tideweir.tracker.expected import expand_sql
from tideweir.tracker.loading import loads, merges
from tideweir.tracker.marts.models import REPOSITORY_SUMMARY, incremental_model_refresh
from tideweir.tracker.records import landing, shaping
from tideweir.tracker.tables import InputTables


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    """Provide a function that runs a job on the edge-case tables and returns its result and output dataset."""
    return lambda job: (
        job(spark, awkward_dir, location=str(tmp_path)),
        Dataset(spark, str(tmp_path)),
    )


@pytest.fixture
def expected(awkward_dir):
    return lambda sql: sort_rows(fetch(expand_sql(sql), awkward_dir))


def test_first_load_saves_cursors_only_for_loaded_repositories(run):
    loaded_df, dataset = run(loads.first_load)
    unloaded_df = dataset.read(UNLOADED_TABLE)
    assert (
        not unloaded_df.isEmpty() and loaded_df.join(unloaded_df, "repo_id").isEmpty()
    )
    assert collect_sorted_rows(dataset.read("_cursors_issues")) == collect_sorted_rows(
        loaded_df.groupBy("repo_id").agg({"updated_at": "max"})
    )


def test_sync_reports_failed_fetches_and_quarantines_invalid_records(spark, tmp_path):
    since = "2024-06-08T00%3A00%3A00Z"
    issues_url = f"https://a.example/issues?per_page=100&sort=updated&direction=desc&state=open&since={since}"
    tables = {
        "repositories": [
            {"repo_id": n, "base_url": f"https://{host}.example"}
            for n, host in enumerate("ab")
        ],
        "recorded_responses": [
            {
                "response_id": 1,
                "url": issues_url,
                "http_status": 200,
                "body": '[{"id":"x"}]',
            }
        ],
    }
    loads.sync_and_publish(
        spark, write_tables(tmp_path, tables), location=str(tmp_path)
    )
    dataset = Dataset(spark, str(tmp_path))
    assert collect_sorted_rows(dataset.read(UNLOADED_TABLE), "repo_id", "outcome") == [
        (1, "failed_page")
    ]
    assert collect_sorted_rows(dataset.read(QUARANTINE_TABLE), "repo_id", "reason") == [
        (0, "bad_key")
    ]


def test_deleted_comments_are_not_stored(run):
    actions_df, dataset = run(merges.merge_comments_with_deletes)
    assert not actions_df.where("merge_action = 'deleted'").isEmpty()
    assert collect_sorted_rows(
        dataset.read("issue_comments"), "id"
    ) == collect_sorted_rows(actions_df.where("merge_action != 'deleted'"), "id")


def test_upsert_populates_previously_inferred_columns_and_is_idempotent(run):
    run(merges.backfill_reload)
    _, dataset = run(merges.merge_upsert)
    merged_df = dataset.read("issues")
    assert not merged_df.where(
        "state = 'closed' AND milestone__creator__login IS NOT NULL"
    ).isEmpty()
    assert collect_sorted_rows(
        run(merges.merge_upsert)[1].read("issues")
    ) == collect_sorted_rows(merged_df)


def test_incremental_model_refresh_matches_full_rebuild(run):
    _, dataset = run(incremental_model_refresh)
    rebuilt_df = REPOSITORY_SUMMARY.build(dataset.read("_summarized_issues"))
    assert collect_sorted_rows(
        dataset.read("repository_summary").where("n_issues > 0"), *rebuilt_df.columns
    ) == collect_sorted_rows(rebuilt_df)


def test_union_of_accepted_and_quarantined_records_matches_input(
    spark, awkward_dir, tmp_path
):
    landing.validate_records(spark, awkward_dir, location=f"{tmp_path}/out")
    landed_df = InputTables(spark, awkward_dir).all_landed().distinct()
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out"), *landed_df.columns
    ) == collect_sorted_rows(landed_df)


def test_only_valid_batches_are_staged_for_loading(spark, data_root, tmp_path):
    validation_df = landing.validate_issue_batches(
        spark, str(data_root / "sf0.01"), location=str(tmp_path)
    )
    staged_counts_df = (
        Dataset(spark, str(tmp_path))
        .read("passed_issue_payloads")
        .groupBy("repo_id", "run_no")
        .count()
    )
    assert collect_sorted_rows(staged_counts_df) == collect_sorted_rows(
        validation_df.where("verdict = 'passed'"), "repo_id", "run_no", "n_records"
    )


def test_flatten_structs_raises_on_column_name_collision(spark, tmp_path):
    record = {
        "fetch_seq": 1,
        "payload": json.dumps({"id": 1, "user": {"id": 2}, "user__id": 3}),
    }
    with pytest.raises(SchemaConflict, match="user__id"):
        shaping.flatten_structs(
            spark, write_tables(tmp_path, {"issue_payloads": [record]})
        )
