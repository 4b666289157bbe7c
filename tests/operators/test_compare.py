from __future__ import annotations

import pytest

from tests.comparison import collect_sorted_rows
from tideweir import SchemaConflict
from tideweir.operators.compare import compare_multisets
from tideweir.operators.quality import profile_columns

LONG_TEXT = "x" * 5000


def test_comparison_counts_duplicates_and_is_null_safe(spark):
    expected_df = spark.createDataFrame(
        [
            (None, "a"),
            (None, "a"),
            ("", None),
            (LONG_TEXT + "1", None),
            (LONG_TEXT, ""),
        ],
        "a string, b string",
    )
    actual_df = spark.createDataFrame(
        [
            ("a", None),
            (None, None),
            (None, LONG_TEXT + "2"),
            ("", LONG_TEXT),
            ("", LONG_TEXT),
        ],
        "b string, a string",
    )
    assert compare_multisets(expected_df, actual_df).first().asDict() == {
        "n_expected": 5,
        "n_actual": 5,
        "n_missing": 3,
        "n_extra": 3,
    }


def test_maps_and_variants_compare_by_content(spark):
    def create_nested_df(map_entries, json_text):
        return spark.sql(
            f"SELECT array(named_struct('m', map({map_entries}))) AS nested, parse_json('{json_text}') AS v"
        )

    expected_df = create_nested_df("'a', 1, 'b', 2", '{"x":1,"y":2}')
    assert collect_sorted_rows(
        compare_multisets(
            expected_df, create_nested_df("'b', 2, 'a', 1", '{"y":2,"x":1}')
        )
    ) == [(1, 1, 0, 0)]
    assert collect_sorted_rows(
        compare_multisets(
            expected_df, create_nested_df("'b', 1, 'a', 2", '{"y":2,"x":1}')
        )
    ) == [(1, 1, 1, 1)]


def test_column_type_mismatch_raises_schema_conflict(spark):
    with pytest.raises(SchemaConflict):
        compare_multisets(spark.range(1), spark.range(1).selectExpr("int(id) AS id"))


def test_profile_counts_code_points_and_compares_full_strings(spark):
    rows = [
        ("😀😀", LONG_TEXT + "1", None),
        ("", LONG_TEXT + "2", None),
        (None, LONG_TEXT + "2", None),
    ]
    assert collect_sorted_rows(
        profile_columns(
            spark.createDataFrame(rows, "`a.b` string, long string, nothing int")
        )
    ) == [
        ("a.b", 3, 1, 2, 1, 2),
        ("long", 3, 0, 2, 0, 5001),
        ("nothing", 3, 3, 0, None, None),
    ]
