"""Evaluate the models on a time-based holdout: issues created after those in the training set."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pandas as pd
import pytest

from tests.awkward_tables import write_tables
from tests.comparison import collect_sorted_rows
from tideweir.tracker.marts.learning import (
    ISSUE_KINDS,
    predict_issue_closure,
    suggest_issue_label,
)

EARLY = datetime(2024, 1, 1)
LATE = datetime(2024, 5, 2)


def issue(issue_id, created_at, **fields):
    return {
        "id": issue_id,
        "repo_id": 1,
        "number": issue_id,
        "updated_at": LATE,
        "created_at": created_at,
        **fields,
    }


def label(issue_id, name, pos=0):
    return {"_parent_id": issue_id, "_pos": pos, "name": name}


def test_suggestions_outperform_majority_class_baseline(spark, data_root):
    predictions = suggest_issue_label(spark, str(data_root / "sf0.1")).collect()
    labeled_rows = [row for row in predictions if row.known_kind]
    accuracy = sum(row.suggested_kind == row.known_kind for row in labeled_rows) / len(
        labeled_rows
    )
    assert len(labeled_rows) >= 1000
    assert (
        accuracy
        >= max(Counter(row.known_kind for row in labeled_rows).values())
        / len(labeled_rows)
        + 0.2
    )
    assert all(
        row.suggested_kind in ISSUE_KINDS and 0 <= row.confidence <= 1
        for row in predictions
    )


def test_suggestions_ignore_holdout_labels(spark, tmp_path):
    issues = [
        issue(1, EARLY, title="crash"),
        issue(2, EARLY, body="typo"),
        issue(3, None, title="crash"),
    ]
    issues += [
        issue(4, LATE, title="Crash!"),
        issue(5, LATE, title="crash"),
        issue(6, LATE, body="typo"),
    ]
    labels = [
        label(1, "bug"),
        label(2, " Documentation"),
        label(4, "QUESTION "),
        label(4, "question", 1),
    ]
    labels += [label(5, "question"), label(6, "bug"), label(6, "question", 1)]
    suggestions_df = suggest_issue_label(
        spark, write_tables(tmp_path, {"issues": issues, "issues__labels": labels})
    )
    assert collect_sorted_rows(
        suggestions_df, "id", "known_kind", "suggested_kind"
    ) == [
        (4, "question", "bug"),
        (5, "question", "bug"),
        (6, None, "documentation"),
    ]


def test_suggestions_use_rare_terms_in_large_vocabulary(spark, tmp_path):
    shared_body = " ".join(f"w{n}" for n in range(70_000))
    issues = [
        issue(1, EARLY, title="rare", body=shared_body),
        issue(2, EARLY, title="scarce", body=shared_body),
    ]
    issues += [issue(3, LATE, title="rare"), issue(4, LATE, title="scarce")]
    data_dir = write_tables(
        tmp_path,
        {"issues": issues, "issues__labels": [label(1, "bug"), label(2, "question")]},
    )
    assert collect_sorted_rows(
        suggest_issue_label(spark, data_dir), "id", "suggested_kind"
    ) == [(3, "bug"), (4, "question")]


def test_closure_model_meets_auc_and_calibration_thresholds(spark, data_root):
    predictions = pd.DataFrame(
        row.asDict()
        for row in predict_issue_closure(spark, str(data_root / "sf0.1")).collect()
    )
    is_closed = predictions.closed_in_30_days
    area_under_roc = (
        predictions.probability.rank()[is_closed].mean() - (is_closed.sum() + 1) / 2
    ) / (~is_closed).sum()
    assert len(predictions) >= 1000
    assert area_under_roc >= 0.62
    assert predictions.probability.mean() == pytest.approx(is_closed.mean(), abs=0.05)


def test_closure_model_has_no_target_leakage(spark, tmp_path):
    issues = [
        issue(1, EARLY, title="quick", closed_at=EARLY),
        issue(2, EARLY, title="slow"),
    ]
    issues += [
        issue(3, LATE, closed_at=datetime(2024, 6, 1), state="closed", comments=9),
        issue(4, LATE, closed_at=datetime(2024, 6, 1, 0, 0, 0, 1)),
        issue(5, LATE, closed_at=EARLY),
    ]
    predictions = collect_sorted_rows(
        predict_issue_closure(spark, write_tables(tmp_path, {"issues": issues}))
    )
    assert [row[:2] for row in predictions] == [(3, True), (4, False), (5, False)]
    assert len({row[2] for row in predictions}) == 1 and 0 < predictions[0][2] < 1


def test_models_return_uniform_probabilities_without_training_data(spark, tmp_path):
    data_dir = write_tables(tmp_path, {"issues": [issue(1, LATE)]})
    assert collect_sorted_rows(suggest_issue_label(spark, data_dir)) == [
        (1, None, "bug", 0.25)
    ]
    assert collect_sorted_rows(predict_issue_closure(spark, data_dir)) == [
        (1, False, 0.5)
    ]
