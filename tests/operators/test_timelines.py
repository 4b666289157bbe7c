"""Test that operators computed over slices match a plain Python loop over each key's sorted rows."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import asc, col, shiftright

from tests.comparison import sort_rows, collect_sorted_rows
from tideweir.operators import ordering
from tideweir.operators.quantiles import exact_percentiles
from tideweir.operators.sessions import merge_sessions
from tideweir.operators.timelines import RunningAggregate, Timeline, as_of_join

KEYS = st.sampled_from([1, 1, 1, 2, None])
TIMESTAMPS = st.integers(0, 40).map(
    lambda n: datetime(1969, 12, 31, 20) + timedelta(minutes=20 * n)
)


@given(
    st.dictionaries(
        st.tuples(KEYS, st.integers(-30, 30)),
        st.none() | st.integers(-5, 5),
        min_size=40,
    )
)
def test_lag_and_running_aggregates_span_slice_boundaries(spark, values):
    df = spark.createDataFrame(
        [(*key_and_step, value) for key_and_step, value in values.items()],
        "key int, step int, value int",
    )
    timeline = Timeline(["key"], ["step"], shiftright("step", 3))
    aggregates = {
        "total": RunningAggregate("sum", col("value")),
        "peak": RunningAggregate("max", col("value")),
        "low": RunningAggregate("min", col("value"), over="later"),
    }
    actual_rows = timeline.with_running(
        timeline.with_previous(df, "value"), **aggregates
    ).collect()
    assert len(actual_rows) == len(values)
    for row in actual_rows:
        group_rows = sorted(
            (step, value) for (key, step), value in values.items() if key == row.key
        )
        preceding_values = [value for step, value in group_rows if step < row.step]
        non_null_values = [value for value in preceding_values if value is not None]
        assert row.previous == ((preceding_values[-1],) if preceding_values else None)
        assert (row.total, row.peak) == (
            sum(non_null_values),
            max(non_null_values, default=None),
        )
        assert row.low == min(
            (
                value
                for step, value in group_rows
                if step > row.step and value is not None
            ),
            default=None,
        )


@given(
    st.lists(st.tuples(KEYS, st.none() | TIMESTAMPS), min_size=30),
    st.lists(st.tuples(KEYS, TIMESTAMPS), min_size=10),
)
def test_as_of_join_matches_latest_version_at_or_before_event(spark, events, changes):
    changes = [(*change, n) for n, change in enumerate(changes)]
    joined_rows = as_of_join(
        spark.createDataFrame(events, "key int, at timestamp_ntz"),
        spark.createDataFrame(changes, "key int, since timestamp_ntz, n int"),
        ["key"],
        "at",
        ["since", "n"],
    ).collect()
    assert sort_rows(row[:2] for row in joined_rows) == sort_rows(events)
    for key, event_time, version in joined_rows:
        assert version == max(
            (
                c[1:]
                for c in changes
                if event_time and c[0] == key and c[1] <= event_time
            ),
            default=None,
        )


@given(
    st.lists(
        st.tuples(KEYS, st.sampled_from([0, 7, 7]) | st.integers(-(10**6), 10**6)),
        min_size=30,
    )
)
def test_percentiles_are_exact(spark, rows):
    percentiles_df = exact_percentiles(
        spark.createDataFrame(rows, "key int, value bigint"),
        ["key"],
        "value",
        {"a": 50, "b": 90},
    )
    for key, n_values, mean, *percentiles in percentiles_df.collect():
        group_values = sorted(value for row_key, value in rows if row_key == key)
        assert (n_values, mean) == (
            len(group_values),
            pytest.approx(sum(group_values) / len(group_values)),
        )
        assert percentiles == [
            group_values[(len(group_values) * percent + 99) // 100 - 1]
            for percent in (50, 90)
        ]


@given(st.lists(TIMESTAMPS, min_size=12, max_size=20))
def test_incremental_sessionization_matches_single_pass(spark, timestamps):
    gap, expected = timedelta(hours=1), []
    for timestamp in sorted(timestamps):
        if expected and timestamp - expected[-1][2] <= gap:
            expected[-1] = (1, expected[-1][1], timestamp, expected[-1][3] + 1)
        else:
            expected.append((1, timestamp, timestamp, 1))

    def create_intervals_df(event_times):
        schema = "key int, starts_at timestamp_ntz, ends_at timestamp_ntz, n bigint"
        return spark.createDataFrame(
            [(1, timestamp, timestamp, 1) for timestamp in event_times], schema
        )

    sessions_df = merge_sessions(create_intervals_df(timestamps[::2]), ["key"], gap)
    assert collect_sorted_rows(
        merge_sessions(
            sessions_df.union(create_intervals_df(timestamps[1::2])), ["key"], gap
        )
    ) == sort_rows(expected)


def test_row_numbers_are_contiguous_across_partitions_with_skewed_cursor(
    spark, set_conf
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (n, None if n % 50 == 0 else n % 7 if n % 3 == 0 else 3) for n in range(1000)
    ]
    sorted_df = ordering.sort_by_cursor(
        spark.createDataFrame(rows, "id int, at int"), "at", "id"
    )
    expected = sorted(rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[0]))
    assert collect_sorted_rows(sorted_df) == sort_rows(
        (*row, n + 1, n // 100 + 1) for n, row in enumerate(expected)
    )


def test_shallow_and_deep_pagination_has_no_overlaps_or_gaps(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_TOP_ROWS", 200)
    pages = [
        sorted(
            collect_sorted_rows(ordering.get_page(spark.range(250), [asc("id")], page))
        )
        for page in range(1, 5)
    ]
    assert [len(page) for page in pages] == [100, 100, 50, 0]
    assert [row for page in pages for row in page] == [
        (n, n % 100 + 1) for n in range(250)
    ]
