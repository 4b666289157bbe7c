"""Test strict JSON parsing against Python's json module. The corrupt payloads are synthetic."""

from __future__ import annotations

import json

from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import collect_sorted_rows
from tideweir.operators.parsing import with_parsed_fields
from tideweir.operators.validation import validate_records, validate_batches

SCALARS = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(2**64), 2**64),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text(max_size=5),
    st.sampled_from(["7", "true", "NaN", "[1]", "{}", "-", 2**63, -(2**63), 5.0]),
)
FIELD_NAMES = st.sampled_from(["n", "s", "b", "o", "a", "N"])
VALUES = st.recursive(
    SCALARS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(FIELD_NAMES, children),
    max_leaves=6,
)


def landed(spark, payloads):
    return spark.createDataFrame(
        list(enumerate(payloads)), "fetch_seq bigint, payload string"
    )


def integer(value):
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def null_if_wrong_type(expected_type, value):
    return value if type(value) is expected_type else None


@given(st.lists(st.dictionaries(FIELD_NAMES, VALUES, min_size=3), min_size=25))
def test_parses_fields_without_type_coercion(spark, records):
    schema = (
        "n bigint, s string, b boolean, o struct<n: bigint, s: string>, a array<bigint>"
    )
    rows = with_parsed_fields(landed(spark, map(json.dumps, records)), schema).collect()
    for record, row in zip(records, rows, strict=True):
        struct, items = null_if_wrong_type(dict, record.get("o")), null_if_wrong_type(
            list, record.get("a")
        )
        assert row.is_object
        assert (row.n, row.s, row.b) == (
            integer(record.get("n")),
            null_if_wrong_type(str, record.get("s")),
            null_if_wrong_type(bool, record.get("b")),
        )
        assert row.o == (
            None
            if struct is None
            else (integer(struct.get("n")), null_if_wrong_type(str, struct.get("s")))
        )
        assert row.a == (None if items is None else [integer(item) for item in items])


def test_reports_first_validation_failure_per_record(spark):
    payloads_by_reason = {
        "not_json": [
            *(
                None,
                "",
                " ",
                '{"id":1',
                '{"id":1}x',
                '{"id":1}{"id":2}',
                '{"id":1},{"id":2}',
                '{"id":1}]}',
            ),
            *(
                '{"id":1,}',
                "{'id':1}",
                '{"id":01}',
                '{"id":1,"x":NaN}',
                '{"id":1,"x":"\\q"}',
                '{"id":1,"x":"\n"}',
            ),
            *(
                '{"id":1,"x":[1,}',
                '{"id":1}],"x":[0',
                '{"id":1},{}],"x":[0',
                '{"id":1},"s"]}',
                '{"id":1},',
            ),
        ],
        "not_object": ["null", "[]", "7", '"x"', '[{"id":1}]', '"{\\"id\\":1}"'],
        "bad_key": [
            "{}",
            '{"id":null}',
            '{"id":"1"}',
            '{"id":1.0}',
            '{"id":1e2}',
            '{"ID":1}',
            '{"id":9223372036854775808}',
        ],
        "bad_cursor": [
            '{"id":1}',
            '{"id":1,"at":20240101}',
            '{"id":1,"user":{"at":"2024-01-01T00:00:00Z"}}',
        ],
        None: [
            ' {"at":"2024-01-01T00:00:00Z","\\u0069d":-0}\n',
            '{"id":1,"id":2,"at":"2024-01-01T00:00:00Z"}',
        ],
    }
    expected = {
        payload: reason
        for reason, payloads in payloads_by_reason.items()
        for payload in payloads
    }
    validated_df = validate_records(
        landed(spark, expected),
        "id bigint, at timestamp_ntz",
        {"id": "bad_key", "at": "bad_cursor"},
    )
    assert {row.payload: row.reason for row in validated_df.collect()} == expected


def test_filters_do_not_duplicate_from_json_calls(spark):
    parsed_df = with_parsed_fields(
        landed(spark, ["{}"]), "a bigint, b bigint, c bigint"
    )

    def count_from_json_calls(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("from_json(")

    assert count_from_json_calls(
        parsed_df.where("is_object AND a > 0 AND b > a AND c IS NULL")
    ) == count_from_json_calls(parsed_df)


def test_rejected_batch_blocks_later_batches_in_same_scope(spark):
    rows = [
        (1, 1, 1, None),
        (1, 2, 2, "bad_key"),
        (1, 2, 2, "bad_key"),
        (1, 2, 3, None),
        (1, 3, 4, None),
        (2, 3, 5, None),
    ]
    validated_df = spark.createDataFrame(
        rows, "scope int, run_no int, fetch_seq int, reason string"
    )
    assert collect_sorted_rows(validate_batches(validated_df, ["scope"])) == [
        (1, 1, 1, 0, None, "passed"),
        (1, 2, 2, 1, 2, "refused"),
        (1, 3, 1, 0, None, "held"),
        (2, 3, 1, 0, None, "passed"),
    ]
