from __future__ import annotations

from tests.awkward_tables import write_tables
from tests.comparison import assert_job_equals_sql, collect_sorted_rows
from tideweir.tracker.marts.links import duplicate_roots


def test_duplicate_reference_resolves_to_max_issue_id_including_self(spark, tmp_path):
    issues = [{"id": n, "repo_id": 1, "number": 5} for n in (1, 2)]
    comments = [
        {"id": n, "_issues_id": n, "repo_id": 1, "body": "Duplicate of #5"}
        for n in (1, 2)
    ]
    data_dir = write_tables(tmp_path, {"issues": issues, "issue_comments": comments})
    assert collect_sorted_rows(duplicate_roots(spark, data_dir)) == [(1, 2, 2, 1)]
    assert_job_equals_sql(duplicate_roots, spark, data_dir)
