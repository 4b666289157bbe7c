from __future__ import annotations

import json
from collections import Counter
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import collect_sorted_rows
from tideweir import SchemaConflict
from tideweir.operators import inference
from tideweir.operators.normalize import (
    flatten_structs,
    json_to_rows,
    normalized,
    unnest_arrays,
)
from tideweir.operators.parsing import with_variant
from tideweir.operators.profiling import profile_fields

FIELD_NAMES = st.sampled_from("abc")
VALUES = st.recursive(
    st.none() | st.integers(0, 99) | st.sampled_from(["x", "y"]),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(FIELD_NAMES, children, max_size=2),
    max_leaves=5,
)
RECORDS = st.lists(
    st.dictionaries(FIELD_NAMES, VALUES, min_size=1), min_size=4, max_size=8
)

EDGE_CASE_FIELD_NAMES = st.sampled_from(
    "a A a__a a_ _a n N record _pos _parent_n value Value _value a[] a_as_given".split()
)
EDGE_CASE_VALUES = st.recursive(
    st.just("x"),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(EDGE_CASE_FIELD_NAMES, children, max_size=3),
    max_leaves=5,
)


def landed(spark, records):
    return spark.createDataFrame(
        [(n, json.dumps(record)) for n, record in enumerate(records)],
        "n bigint, payload string",
    )


def collect_normalized_tables(spark, records, declared_schema=""):
    """Normalize the records and return each table as a list of dicts, omitting null values."""
    with normalized(landed(spark, records), "t", ["n"], declared_schema) as tables:
        return {
            name: [
                {
                    column: value
                    for column, value in zip(df.columns, row)
                    if value is not None
                }
                for row in collect_sorted_rows(df)
            ]
            for name, df in tables.items()
        }


def walk_nested_values(value, path=()):
    """Recursively yield ``(path, nested_value)`` pairs, where a path holds field names and array indices."""
    children = (
        value.items()
        if isinstance(value, dict)
        else enumerate(value) if isinstance(value, list) else ()
    )
    for segment, child in children:
        yield (*path, segment), child
        yield from walk_nested_values(child, (*path, segment))


@given(RECORDS)
def test_each_scalar_is_stored_once_at_its_path(spark, records):
    expected = Counter(
        (
            n,
            "__".join(["t", *(s for s in path if isinstance(s, str))]),
            *(s for s in path if isinstance(s, int)),
            str(value),
        )
        for n, record in enumerate(records)
        for path, value in walk_nested_values(record)
        if isinstance(value, int | str)
    )
    actual = Counter()
    for table, rows in collect_normalized_tables(spark, records).items():
        for row in rows:
            n = row.pop("n" if table == "t" else "_parent_n")
            positions = [
                row.pop(column) for column in sorted(row) if column.startswith("_pos")
            ]
            actual.update(
                (
                    n,
                    f"{table}__{column}".replace("__value", ""),
                    *positions,
                    str(row[column]),
                )
                for column in row
                if not column.endswith("_as_given")
            )
    assert actual == expected


@given(RECORDS)
def test_profile_counts_values_by_path_and_type(spark, records):
    records = [
        *records,
        {"a": [[{"b": {"c": [[[{"a": [{"b": {"c": [1, 2.0, True]}}, {}]}]], []]}}]]},
    ]
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        int: "integer",
        float: "decimal",
        bool: "boolean",
    }
    expected = Counter(
        (
            "".join("[]" if isinstance(s, int) else f".{s}" for s in path)[1:],
            type_names.get(type(value), "null"),
        )
        for record in records
        for path, value in walk_nested_values(record)
    )
    assert {
        row[:2]: row.n_values
        for row in profile_fields(with_variant(landed(spark, records))).collect()
    } == expected


def test_infers_schema_from_all_records(spark):
    timestamp = "2024-01-02T03:00:00+02:00"
    records = [
        {
            "whole": 1,
            "mixed": 1,
            "text": 1,
            "at": timestamp,
            "not_at": timestamp,
            "never": None,
            "flag": True,
        },
        {
            "whole": 2**62,
            "mixed": 2.5,
            "text": "a",
            "at": None,
            "not_at": "2024-02-30T00:00:00Z",
        },
        ["no object"],
    ]
    df = json_to_rows(landed(spark, records))
    raw_value_columns = ["at_as_given", "mixed_as_given", "text_as_given"]
    assert collect_sorted_rows(df, *raw_value_columns) == [
        (timestamp, "1", "1"),
        (None, None, None),
    ]
    assert df.drop(*raw_value_columns).schema.simpleString() == (
        "struct<n:bigint,at:timestamp_ntz,flag:boolean,mixed:double,not_at:string,text:string,whole:bigint>"
    )
    assert collect_sorted_rows(df, "at", "text") == [
        (None, "a"),
        (datetime(2024, 1, 2, 1), "1"),
    ]


def test_arrays_become_child_tables_with_one_position_column_per_level(spark):
    records = [
        {
            "teams": [None, {"slug": "x", "members": [{"user": {"id": 7}}] * 2}],
            "grid": [[], [5]],
            "none": [],
        }
    ]
    assert collect_normalized_tables(spark, records) == {
        "t": [{"n": 0}],
        "t__none": [],
        "t__grid": [{"_parent_n": 0, "_pos": 0}, {"_parent_n": 0, "_pos": 1}],
        "t__grid__value": [{"_parent_n": 0, "_pos": 1, "_pos_2": 0, "value": 5}],
        "t__teams": [
            {"_parent_n": 0, "_pos": 0},
            {"_parent_n": 0, "_pos": 1, "slug": "x"},
        ],
        "t__teams__members": [
            {"_parent_n": 0, "_pos": 1, "_pos_2": pos, "user__id": 7} for pos in (0, 1)
        ],
    }


def test_flattens_and_profiles_deeply_nested_records(spark):
    record = 7
    for _ in range(40):
        record = {"a": record}
    assert collect_normalized_tables(spark, [record]) == {
        "t": [{"n": 0, "__".join("a" * 40): 7}]
    }
    assert profile_fields(with_variant(landed(spark, [record]))).count() == 40


def test_preserves_special_characters_in_field_names(spark):
    names = [
        "+1",
        "-1",
        "a.b",
        "a b",
        "it's",
        'say "x"',
        "`",
        "\\",
        "${system:user.home}",
        "OBJECT<",
        "😀",
        "",
    ]
    fields = {name: n for n, name in enumerate(names)}
    [row, _] = collect_normalized_tables(
        spark, [{**fields, "typed": fields, "mixed": fields}, {"mixed": 1}]
    )["t"]
    assert row == {
        "n": 0,
        **{
            prefix + name: n
            for name, n in fields.items()
            for prefix in ("", "typed__", "mixed__")
        },
    }


def test_renames_fields_that_collide_by_case_or_with_input_columns(spark):
    rows = collect_normalized_tables(spark, [{"a": 1, "n": 8}, {"A": 2, "n": 9}])["t"]
    assert rows == [
        {"n": 0, "a": 1, "record__n": 8},
        {"n": 1, "A_d3d99e8b": 2, "record__n": 9},
    ]


def test_enforces_declared_types_and_stores_mismatches_in_separate_columns(spark):
    records = [
        {"count": 1, "at": "soon", "name": 5},
        {"count": {"a": [1]}, "name": "x"},
    ]
    assert collect_normalized_tables(
        spark,
        records,
        "count bigint, at timestamp_ntz, name string, tags array<string>",
    ) == {
        "t": [
            {"n": 0, "count": 1, "_unreadable_at": "soon", "_unreadable_name": "5"},
            {"n": 1, "_unreadable_count": '{"a":[1]}', "name": "x"},
        ],
        "t__tags": [],
    }


def test_flattened_name_collision_raises_schema_conflict(spark):
    with pytest.raises(SchemaConflict, match="a__b"):
        flatten_structs(json_to_rows(landed(spark, [{"a": {"b": 1}}, {"a__b": 2}])))
    with pytest.raises(SchemaConflict, match="t__a__b__c"):
        unnest_arrays(
            json_to_rows(landed(spark, [{"a": [{"b__c": [1]}], "a__b": [{"c": [2]}]}])),
            "t",
            ["n"],
        )


def test_records_exceeding_max_columns_keep_raw_json_and_common_fields(
    spark, monkeypatch
):
    monkeypatch.setattr(inference, "MAX_COLUMNS", 10)
    records = [
        {"a": 0, "list": [{"b": 1}]},
        *({"a": n, "list": [{f"user_{n}": {"x": 1}}]} for n in range(1, 12)),
    ]
    records.append({"a": "text", "list": [{"b": 2}]})
    tables = collect_normalized_tables(spark, records)
    assert sorted(
        row["n"] for row in tables["t"] if row["a"] == str(records[row["n"]]["a"])
    ) == list(range(13))
    assert {
        row["n"]: json.loads(row["_whole_record"])
        for row in tables["t"]
        if "_whole_record" in row
    } == dict(enumerate(records[1:12], start=1))
    assert sorted(row["b"] for row in tables["t__list"] if "b" in row) == [1, 2]


def test_record_exceeding_max_depth_is_stored_as_raw_json(spark, monkeypatch):
    monkeypatch.setattr(inference, "MAX_DEPTH", 10)
    record = json.loads('{"a":' * 500 + "1" + "}" * 500)
    nested_row, flat_row = collect_normalized_tables(spark, [record, {"b": 1}])["t"]
    assert (nested_row, flat_row) == (
        {"n": 0, "_whole_record": json.dumps(record)},
        {"n": 1, "b": 1},
    )


@given(
    st.lists(
        st.dictionaries(EDGE_CASE_FIELD_NAMES, EDGE_CASE_VALUES, min_size=2),
        min_size=4,
        max_size=8,
    )
)
def test_edge_case_field_names_cause_no_data_loss(spark, records):
    cells = (
        cell
        for rows in collect_normalized_tables(spark, records).values()
        for row in rows
        for cell in row.values()
    )
    assert sum(cell == "x" for cell in cells) == sum(
        value == "x" for record in records for _, value in walk_nested_values(record)
    )
