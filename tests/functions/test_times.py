from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tideweir.functions.times import seconds_between, utc_timestamp_literal
from tideweir.operators.cursors import parse_iso8601_cursor

VALID_TIMESTAMPS = {
    "2024-01-02T03:00:00+02:00": datetime(2024, 1, 2, 1),
    "2024-01-01T00:00:00-00:30": datetime(2024, 1, 1, 0, 30),
    "2024-01-01T00:00:00+23:59": datetime(2023, 12, 31, 0, 1),
    "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
    "2024-02-29T23:59:59.999999999Z": datetime(2024, 2, 29, 23, 59, 59, 999999),
    "1969-12-31T23:59:59.5Z": datetime(1969, 12, 31, 23, 59, 59, 500000),
}
INVALID_TIMESTAMPS = [
    "",
    "last week",
    "2024-07-08",
    "2023-02-29T00:00:00Z",
    "2024-13-41T00:00:00Z",
    "2024-07-08T24:00:00Z",
    "2024-07-08T06:00:00",
    "2024-07-08 06:00:00Z",
    "2024-07-08T06:00:00+0200",
    "2024-07-08T06:00:00.Z",
    "2024-07-08T06:00:00Z\n",
    " 2024-07-08T06:00:00Z",
    None,
]


def parse_cursors(spark, texts):
    return {
        row.text: row
        for row in parse_iso8601_cursor(
            spark.createDataFrame(zip(texts), "text string"), "text"
        ).collect()
    }


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_parses_only_rfc_3339_regardless_of_session_timezone(spark, set_conf, zone):
    set_conf({"spark.sql.session.timeZone": zone})
    rows = parse_cursors(spark, [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS])
    assert {
        text: row.parsed_at for text, row in rows.items()
    } == VALID_TIMESTAMPS | dict.fromkeys(INVALID_TIMESTAMPS)
    assert rows["1969-12-31T23:59:59.5Z"].since_text == "1969-12-31T23:59:59Z"
    assert rows["last week"].since_text is None


@given(
    st.lists(
        st.tuples(
            st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)),
            st.integers(-1439, 1439),
        ),
        min_size=20,
    )
)
def test_timestamp_round_trips_with_any_utc_offset(spark, timestamps_with_offsets):
    expected = {
        timestamp.replace(tzinfo=timezone.utc)
        .astimezone(timezone(timedelta(minutes=offset)))
        .isoformat(): timestamp
        for timestamp, offset in timestamps_with_offsets
    }
    for text, row in parse_cursors(spark, expected).items():
        assert (row.parsed_at, row.since_text) == (
            expected[text],
            f"{expected[text]:%Y-%m-%dT%H:%M:%S}Z",
        )


def test_seconds_between_floors_positive_and_negative_intervals(spark):
    start = datetime(2024, 1, 1)
    intervals = [
        (start, start + timedelta(seconds=seconds))
        for seconds in (-1.5, -1, -0.000001, 0, 1.999999)
    ]
    result_df = spark.createDataFrame(
        intervals, "a timestamp_ntz, b timestamp_ntz"
    ).select(seconds_between("a", "b"))
    assert [seconds for (seconds,) in result_df.collect()] == [-2, -1, -1, 0, 1]


def test_timezone_aware_literal_is_converted_to_utc(spark):
    timestamp = datetime(2024, 1, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    assert spark.range(1).select(utc_timestamp_literal(timestamp)).first()[
        0
    ] == datetime(2024, 1, 1)
