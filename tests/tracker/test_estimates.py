"""Check that approximate aggregates stay within their error bounds of the exact results."""

from __future__ import annotations

import pytest

from tests.awkward_tables import write_tables
from tests.comparison import fetch
from tideweir import Dataset
from tideweir.tracker.marts.estimates import (
    approx_active_users,
    approx_hot_keys,
    approx_load_lag,
)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, data_root, awkward_dir, empty_dir) -> str:
    return {
        "sample": str(data_root / "sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[request.param]


def test_approx_active_users_within_error_bounds(spark, data_dir, tmp_path):
    exact_rows = fetch(
        """SELECT coalesce(CAST(repo_id AS VARCHAR), 'all'), coalesce(period, 'all'), count(*), count(DISTINCT user__id)
           FROM (SELECT *, strftime(created_at, '%Y-%m') AS period FROM issue_comments)
           WHERE user__id IS NOT NULL AND created_at IS NOT NULL
           GROUP BY CUBE (repo_id, period) HAVING count(*) > 0""",
        data_dir,
    )
    estimates = {
        row[:2]: row
        for row in approx_active_users(
            spark, data_dir, location=str(tmp_path)
        ).collect()
    }
    assert set(estimates) == {row[:2] for row in exact_rows}
    for repo, month, n_comments, n_users in exact_rows:
        assert estimates[repo, month].n_comments == n_comments
        assert estimates[repo, month].approx_users == pytest.approx(
            n_users, rel=0.05, abs=2
        )
    sketches_df = Dataset(spark, str(tmp_path)).read("commenter_sketches")
    assert sketches_df.count() == sum("all" not in key for key in estimates)
    assert sketches_df.where("length(users) > 17000").isEmpty()


def assert_heavy_hitters_found(spark, data_dir):
    [(n_rows,)] = fetch("SELECT count(*) FROM issue_comments", data_dir)
    counts_sql = """
        SELECT key_name, key_value, count(*)
        FROM issue_comments UNPIVOT (key_value FOR key_name IN (repo_id, _issues_id, user__id)) GROUP BY ALL"""
    exact_counts = {row[:2]: row[2] for row in fetch(counts_sql, data_dir)}
    estimates = {
        row[:2]: row.approx_count for row in approx_hot_keys(spark, data_dir).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * n_rows
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.004 * n_rows
        assert abs(estimate - exact_counts[key]) <= 0.001 * n_rows


def test_finds_heavy_hitters(spark, data_dir):
    assert_heavy_hitters_found(spark, data_dir)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    comments = [
        {
            "id": n,
            "repo_id": -1 if n < 500 else n,
            "_issues_id": -1 if n % 251 == 0 else n,
        }
        for n in range(100_000)
    ]
    assert_heavy_hitters_found(
        spark, write_tables(tmp_path, {"issue_comments": comments})
    )
