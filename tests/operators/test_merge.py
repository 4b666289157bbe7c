from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from tests.comparison import collect_sorted_rows
from tideweir import SchemaConflict
from tideweir.operators.evolution import (
    merge_schemas,
    evolve_schema,
    select_with_schema,
)
from tideweir.operators.filters import filter_by_lookback
from tideweir.operators.merge import get_latest_per_key, merge_upsert, plan_merge
from tideweir.operators.projections import as_schema
from tideweir.operators.summaries import SummarySpec

SCHEMA = "id bigint, day int, text string"


def test_upsert_replaces_entire_row_even_if_batch_is_older(spark):
    target_df = spark.createDataFrame([(1, 1, "kept"), (2, 5, "old")], SCHEMA)
    batch_df = spark.createDataFrame([(2, 4, None), (3, 4, "new")], SCHEMA)
    merged_df = merge_upsert(target_df, batch_df, ["id"])
    assert collect_sorted_rows(merged_df) == [
        (1, 1, "kept"),
        (2, 4, None),
        (3, 4, "new"),
    ]
    assert collect_sorted_rows(
        merge_upsert(merged_df, batch_df, ["id"])
    ) == collect_sorted_rows(merged_df)


def test_upsert_rejects_null_key(spark):
    batch_df = spark.createDataFrame([(None, 1, "x")], SCHEMA)
    with pytest.raises(SparkRuntimeException, match="null in key column id"):
        merge_upsert(batch_df.limit(0), batch_df, ["id"]).collect()


def test_get_latest_per_key_preserves_nulls(spark):
    df = spark.createDataFrame(
        [(1, 1, "a"), (1, 2, None), (1, None, "b"), (2, None, "c")], SCHEMA
    )
    assert collect_sorted_rows(get_latest_per_key(df, ["id"], ["day"])) == [
        (1, 2, None),
        (2, None, "c"),
    ]


def test_merge_skips_older_rows_only_when_versioned(spark):
    target_df = spark.createDataFrame([(1, 2, ""), (2, 2, ""), (3, None, "")], SCHEMA)
    batch_df = spark.createDataFrame(
        [(1, 1, ""), (2, 2, ""), (3, 0, ""), (4, 0, "")], SCHEMA
    )

    def get_merge_actions(version_cols):
        return [
            action
            for _, action in collect_sorted_rows(
                plan_merge(target_df, batch_df, ["id"], version_cols),
                "id",
                "merge_action",
            )
        ]

    assert get_merge_actions(["day"]) == ["skipped", "replaced", "replaced", "inserted"]
    assert get_merge_actions([]) == ["replaced", "replaced", "replaced", "inserted"]


def test_schema_evolution_adds_and_widens_columns_without_data_loss(spark):
    target_df = spark.createDataFrame(
        [(1, 8645, True, datetime(2024, 1, 1, 0, 0, 0, 500), [(1,)])],
        "score int, ref bigint, gone boolean, at timestamp_ntz, items array<struct<a: int>>",
    )
    batch_df = spark.createDataFrame(
        [("b-1", 2.5, "soon", [("x", 2.5)], "new")],
        "ref string, score double, at string, items array<struct<b: string, a: double>>, added string",
    )
    evolved_df = evolve_schema(target_df, batch_df)
    assert collect_sorted_rows(evolved_df, "score_as_given", "ref_as_given") == [
        ("1", "8645"),
        (None, None),
    ]
    assert collect_sorted_rows(evolved_df.drop("score_as_given", "ref_as_given")) == [
        (1.0, "8645", True, "2024-01-01T00:00:00.0005Z", [(1.0, None)], None),
        (2.5, "b-1", None, "soon", [(2.5, "x")], "new"),
    ]


def test_schema_evolution_preserves_timezone_aware_timestamp_type(spark):
    target_df = spark.sql("SELECT TIMESTAMP '2024-01-01 02:00:00+02:00' AS at")
    batch_df = spark.sql("SELECT TIMESTAMP_NTZ '2024-01-01' AS at")
    assert (
        collect_sorted_rows(evolve_schema(target_df, batch_df))
        == [(datetime(2024, 1, 1),)] * 2
    )


@pytest.mark.parametrize(
    "incoming", ["id string", "day struct<a: int>", "day array<int>", "TEXT string"]
)
def test_merge_schemas_rejects_key_type_nesting_and_name_case_changes(spark, incoming):
    with pytest.raises(SchemaConflict):
        merge_schemas(as_schema(SCHEMA), as_schema(incoming), key=["id"])


def test_select_with_schema_reads_widened_values_by_original_type(spark):
    target_df = spark.createDataFrame(
        [(2**53 + 1, 7, datetime(2024, 1, 1))], "a bigint, b bigint, c timestamp_ntz"
    )
    evolved_df = evolve_schema(
        target_df,
        spark.createDataFrame([(1.0, "8", "soon")], "a double, b string, c string"),
    )
    assert collect_sorted_rows(
        select_with_schema(evolved_df, "a bigint, b bigint, c timestamp_ntz, d boolean")
    ) == [
        (2**53 + 1, 7, datetime(2024, 1, 1), None),
        (None, None, None, None),
    ]
    assert collect_sorted_rows(
        select_with_schema(evolved_df, "a string, b string", as_text=["a"])
    ) == [("1.0", "8"), (str(2**53 + 1), None)]


def test_lookback_window_starts_at_midnight_inclusive(spark):
    timestamps = [datetime(2024, 6, 7, 23, 59, 59, 999999), datetime(2024, 6, 8), None]
    df = spark.createDataFrame(zip(timestamps), "at timestamp_ntz")
    assert collect_sorted_rows(filter_by_lookback(df, "at", date(2024, 7, 8))) == [
        (timestamps[1],)
    ]


def test_summary_refresh_returns_only_affected_groups_including_empty_ones(spark):
    summary_spec = SummarySpec(["text"], {"n": "1", "days": "day"})
    original_df = spark.createDataFrame(
        [(1, 1, "emptied"), (2, 2, "grown"), (3, 3, "untouched")], SCHEMA
    )
    updates_df = spark.createDataFrame([(1, None, "grown")], SCHEMA)
    assert collect_sorted_rows(
        summary_spec.refresh(
            summary_spec.build(original_df), original_df.where("id = 1"), updates_df
        )
    ) == [
        ("emptied", 0, 0),
        ("grown", 2, 2),
    ]
