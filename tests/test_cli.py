from __future__ import annotations

from datetime import datetime
from functools import partial
from pathlib import Path

import pytest

from tests.awkward_tables import write_table
from tests.fake_api import TOKEN, FakeApi
from tideweir import Client, Dataset, cli

SOURCE_CONFIG_PATH = str(Path(__file__).parents[1] / "examples" / "tracker.toml")
BASE_URL = "https://api.example/repos/a/b"


@pytest.fixture
def api(spark, tmp_path, monkeypatch):
    issue = {
        "id": 1,
        "number": 5,
        "state": "open",
        "updated_at": "2024-07-01T00:00:00Z",
        "labels": [{"name": "bug"}],
    }
    api = FakeApi(
        {
            f"{BASE_URL}/issues": [issue],
            f"{BASE_URL}/issues/5/comments": [{"id": 2, "body": "hello"}],
        },
        tmp_path / "log",
    )
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    monkeypatch.setattr(cli, "Client", partial(Client, transport=api))
    return api


def load(location):
    return cli.main(
        [
            "load",
            str(location),
            "--source",
            SOURCE_CONFIG_PATH,
            "--base-url",
            BASE_URL,
            "--run-date",
            "2024-07-08",
        ]
    )


def test_load_model_compact_export_and_show(api, tmp_path, monkeypatch, capsys):
    monkeypatch.setenv(cli.TOKEN_ENV_VAR, TOKEN)
    (tmp_path / "1_loud.table.sql").write_text(
        "SELECT upper(body) AS text FROM issue_comments"
    )
    location = str(tmp_path)
    assert load(location) == 0
    assert cli.main(["models", location, location]) == 0
    assert cli.main(["compact", location, "--table", "issues"]) == 0
    assert cli.main(["export", location, "--to", f"{location}/out"]) == 0
    assert cli.main(["show", location]) == 0
    assert cli.main(["show", location, "--sql", "SELECT * FROM loud"]) == 0
    stdout = capsys.readouterr().out
    assert "issues__labels: 1 rows, 0 missing, 0 extra" in stdout and "HELLO" in stdout


def test_sync_fetches_loads_runs_models_and_publishes(
    api, spark, tmp_path, monkeypatch
):
    monkeypatch.setenv(cli.TOKEN_ENV_VAR, TOKEN)
    (tmp_path / "1_loud.table.sql").write_text(
        "SELECT _issues_id, upper(body) AS text FROM issue_comments"
    )
    options = [
        "--source",
        SOURCE_CONFIG_PATH,
        "--base-url",
        BASE_URL,
        "--run-date",
        "2024-07-08",
        "--models",
        str(tmp_path),
    ]
    assert (
        cli.main(
            [
                "sync",
                str(tmp_path),
                *options,
                "--to",
                f"{tmp_path}/out",
                "--no-tls",
                "--path-style",
            ]
        )
        == 0
    )
    assert spark.read.parquet(
        f"{tmp_path}/out/rest_api_data/loud.parquet"
    ).collect() == [(1, "HELLO")]


def test_load_without_token_returns_nonzero_exit_code(api, tmp_path, monkeypatch):
    monkeypatch.delenv(cli.TOKEN_ENV_VAR, raising=False)
    assert load(tmp_path) == 1


def test_runs_job_by_name(api, spark, awkward_dir, tmp_path):
    assert (
        cli.main(
            [
                "job",
                "audits.stored.dataset_checks",
                awkward_dir,
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 9


def test_runs_stream_by_name(api, spark, tmp_path):
    (tmp_path / "landing").mkdir()
    write_table(
        tmp_path / "landing" / "1.parquet",
        "issue_comments",
        [{"repo_id": 1, "created_at": datetime(2024, 1, 1)}],
    )
    assert (
        cli.main(
            ["stream", str(tmp_path), "count_daily_comments", f"{tmp_path}/landing"]
        )
        == 0
    )
    assert Dataset(spark, str(tmp_path)).read("daily_comments").count() == 1


def test_export_fails_when_location_has_no_dataset(api, tmp_path):
    with pytest.raises(SystemExit, match="nothing has been loaded"):
        cli.main(["export", str(tmp_path), "--to", f"{tmp_path}/out"])
