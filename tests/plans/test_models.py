from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from tests.comparison import collect_sorted_rows
from tideweir import Dataset, Model, query, read_models, run_models

EVEN_MODEL = Model("even", "SELECT id FROM raw WHERE id % 2 = 0")
TOTAL_MODEL = Model("total", "SELECT sum(id) AS total FROM even", "table")


def test_views_reflect_current_data_and_tables_refresh_on_next_run(
    spark, dataset, tmp_path
):
    dataset.replace("raw", spark.range(5))
    run_models(dataset, [EVEN_MODEL, TOTAL_MODEL])
    dataset.replace("raw", spark.range(7))
    reopened = Dataset(spark, str(tmp_path))
    assert collect_sorted_rows(
        query(reopened, "SELECT max(id), (SELECT total FROM total) FROM even")
    ) == [(6, 6)]
    run_models(reopened, [TOTAL_MODEL])
    assert collect_sorted_rows(reopened.read("total")) == [(12,)]
    assert not spark.catalog.tableExists("even")


def test_redefining_view_updates_downstream_views(spark, dataset):
    dataset.replace("raw", spark.range(5))
    run_models(
        dataset, [EVEN_MODEL, Model("largest", "SELECT max(id) AS id FROM even")]
    )
    run_models(
        dataset,
        [
            Model("small", "SELECT id FROM raw WHERE id < 4"),
            Model("even", EVEN_MODEL.sql.replace("raw", "small")),
        ],
    )
    assert collect_sorted_rows(query(dataset, "SELECT * FROM largest")) == [(2,)]


def test_failed_model_leaves_dataset_unchanged(spark, dataset):
    dataset.replace("raw", spark.range(5))
    with pytest.raises(AnalysisException):
        run_models(
            dataset,
            [EVEN_MODEL, TOTAL_MODEL, Model("broken", "SELECT nothing FROM total")],
        )
    with pytest.raises(ValueError, match="raw table"):
        run_models(dataset, [Model("RAW", "SELECT 1 AS id", "table")])
    assert (dataset.tables, dataset.views) == (["raw"], {})


def test_view_broken_by_schema_change_can_be_redefined(spark, dataset):
    dataset.replace("raw", spark.range(5))
    run_models(dataset, [EVEN_MODEL])
    dataset.replace("raw", spark.range(3).toDF("n"))
    run_models(
        dataset, [Model("even", "SELECT n AS id FROM raw WHERE n % 2 = 0"), TOTAL_MODEL]
    )
    assert collect_sorted_rows(dataset.read("total")) == [(2,)]


def test_model_files_are_sorted_by_numeric_prefix(tmp_path):
    (tmp_path / "10_total.table.sql").write_text(TOTAL_MODEL.sql)
    (tmp_path / "9_even.view.sql").write_text(EVEN_MODEL.sql)
    assert read_models(tmp_path) == [EVEN_MODEL, TOTAL_MODEL]
    (tmp_path / "forgotten.sql").write_text("SELECT 1")
    with pytest.raises(ValueError, match="forgotten.sql"):
        read_models(tmp_path)
