from __future__ import annotations

from pathlib import Path

from tests.llm.corpus import documents
from tideweir.llm import __main__ as command_line


def test_job_writes_output_and_cleans_up_intermediate_data(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    documents(spark, ["one two", None]).write.parquet(f"{tmp_path}/documents.parquet")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    command_line.main(["token_lengths", str(tmp_path), f"{tmp_path}/out"])
    assert sorted(
        spark.read.parquet(f"{tmp_path}/out").select("n_tokens", "n_docs").collect()
    ) == [(0, 1), (2, 1)]
    assert set(checkpoint_dir.iterdir()) == paths_before
