"""Test the loader's semantics. The corrupt payloads are synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.comparison import collect_sorted_rows
from tests.landing import ORDERS_SOURCE, RUN_DATE, SHOP_SOURCE, landed, order
from tideweir import (
    Dataset,
    Loader,
    Parent,
    Resource,
    SchemaConflict,
    Source,
    land_rows,
)
from tideweir.plans.loader import QUARANTINE_TABLE


def load_orders(dataset, *records, source=ORDERS_SOURCE):
    loader = Loader(source, dataset, RUN_DATE)
    loader.load(loader.next_run_no, {"orders": landed(dataset.spark, *records)})
    return loader


def get_cursor_days(loader):
    return {
        shop_id: cursor.day
        for shop_id, cursor in sorted(loader.saved_cursors("orders").collect())
    }


def collect_tables(dataset):
    return {table: collect_sorted_rows(dataset.read(table)) for table in dataset}


def test_cursor_is_inclusive_and_late_or_closed_records_are_skipped(dataset):
    load_orders(
        dataset,
        order(9, 1),
        order(1, 2),
        order(2, 5, text="first"),
        order(2, 4, text="older"),
    )
    assert collect_sorted_rows(dataset.read("orders"), "id", "text") == [
        (1, None),
        (2, "first"),
    ]
    loader = load_orders(
        dataset, order(1, 9, state="closed"), order(2, 6), order(3, 5), order(4, 4)
    )
    assert collect_sorted_rows(
        dataset.read("orders"), "id", "state", "text", "_run_no"
    ) == [
        (1, "open", None, 1),
        (2, "open", None, 2),
        (3, "open", None, 2),
    ]
    assert get_cursor_days(loader) == {1: 6}


def test_empty_and_repeated_runs_are_no_ops(spark, dataset):
    loader = load_orders(dataset, order(1, 2, tags=["a"]))
    snapshot = collect_tables(dataset), dataset.folders_in_use
    load_orders(dataset)
    loader.load(1, {"orders": landed(spark, order(2, 3))})
    assert (collect_tables(dataset), dataset.folders_in_use) == snapshot


def test_empty_or_missing_array_deletes_child_rows_at_every_depth(dataset):
    lines = [{"parts": [1, 2]}]
    load_orders(dataset, *(order(n, 2, lines=lines) for n in (1, 2, 3)))
    load_orders(dataset, order(1, 3, lines=[]))
    load_orders(dataset, order(2, 3))
    assert collect_sorted_rows(dataset.read("orders__lines")) == [(3, 0)]
    assert collect_sorted_rows(dataset.read("orders__lines__parts")) == [
        (3, 0, 0, 1),
        (3, 0, 1, 2),
    ]


def test_skips_orphans_and_quarantines_invalid_records(spark, dataset):
    orders_df = landed(
        spark,
        order(1, 2),
        order(2, 1),
        '{"id":3',
        order(4, 2, number=None),
        order(5, 2, changed_at="soon"),
    )
    notes_df = landed(spark, {"id": 7}, {"id": "8"}, order_no=10).union(
        landed(spark, {"id": 9}, order_no=20)
    )
    Loader(SHOP_SOURCE, dataset, RUN_DATE).load(
        1, {"orders": orders_df.union(orders_df), "notes": notes_df}
    )
    assert collect_sorted_rows(dataset.read("notes"), "id", "_orders_id") == [(7, 1)]
    assert collect_sorted_rows(
        dataset.read(QUARANTINE_TABLE), "resource_name", "reason"
    ) == [
        ("notes", "bad_key"),
        ("orders", "bad_cursor"),
        ("orders", "bad_path_field"),
        ("orders", "not_json"),
    ]
    assert collect_sorted_rows(
        dataset.load_report(), "run_no", "table_name", "n_rows"
    ) == [
        (1, "_cursors_orders", 1),
        (1, QUARANTINE_TABLE, 4),
        (1, "notes", 1),
        (1, "orders", 1),
    ]


@pytest.mark.parametrize("stop_after", ["orders", "notes"])
def test_interrupted_run_commits_nothing_and_can_be_retried(
    spark, dataset, tmp_path, stop_after
):
    def fail_after_write(run_no, resource):
        if resource == stop_after:
            raise ConnectionError

    load_orders(dataset, order(1, 2))
    snapshot = collect_tables(dataset)
    run_inputs = {
        "orders": landed(spark, order(1, 3), order(2, 4)),
        "notes": landed(spark, {"id": 7}, order_no=10),
    }
    with pytest.raises(ConnectionError):
        Loader(SHOP_SOURCE, dataset, RUN_DATE, on_written=fail_after_write).load(
            2, run_inputs
        )
    assert list((tmp_path / dataset.name / "orders").glob("0000000002-*/*.parquet"))

    restarted_loader = Loader(SHOP_SOURCE, Dataset(spark, str(tmp_path)), RUN_DATE)
    assert collect_tables(restarted_loader.dataset) == snapshot
    restarted_loader.load(2, run_inputs)
    assert collect_sorted_rows(
        restarted_loader.dataset.read("orders"), "id", "_run_no"
    ) == [(1, 2), (2, 2)]
    assert collect_sorted_rows(restarted_loader.dataset.read("notes"), "id") == [(7,)]
    assert get_cursor_days(restarted_loader) == {1: 4}


@pytest.mark.parametrize("nested", [{"a": 1}, [1]])
def test_nested_data_in_scalar_column_requires_allow_reshaping(dataset, nested):
    load_orders(dataset, order(1, 2, extra=1))
    with pytest.raises(SchemaConflict, match="orders__extra"):
        load_orders(dataset, order(2, 3, extra=nested))
    assert dataset.progress("shop") == 1
    load_orders(
        dataset,
        order(2, 3, extra=nested),
        source=ORDERS_SOURCE.changed("orders", allow_reshaping=True),
    )
    assert collect_sorted_rows(dataset.read("orders"), "id", "extra") == [
        (1, 1),
        (2, None),
    ]


@pytest.mark.parametrize(
    ("write_mode", "ids", "n_tags"), [("append", [1, 1, 2, 2], 2), ("replace", [2], 0)]
)
def test_append_and_replace_write_modes(dataset, write_mode, ids, n_tags):
    source = ORDERS_SOURCE.changed("orders", write_mode=write_mode, cursor=None)
    load_orders(
        dataset,
        order(1, 2, tags=["a"]),
        order(1, 2, tags=["a"]),
        order(2, 2),
        source=source,
    )
    load_orders(dataset, order(2, 3), source=source)
    assert [row[0] for row in collect_sorted_rows(dataset.read("orders"), "id")] == ids
    assert dataset.read_as("orders__tags", "value string").count() == n_tags


def test_string_column_preserves_raw_values_when_batch_has_only_timestamps(dataset):
    timestamp = "2024-01-02T03:00:00+02:00"
    load_orders(
        dataset, order(1, 2, text="plain", tags=["plain"], lines=[{"note": "plain"}])
    )
    load_orders(
        dataset,
        order(1, 3, text=timestamp, tags=[timestamp], lines=[{"note": timestamp}]),
    )
    for table, column in [
        ("orders", "text"),
        ("orders__tags", "value"),
        ("orders__lines", "note"),
    ]:
        assert collect_sorted_rows(dataset.read(table), column) == [(timestamp,)]


def test_string_exceeding_default_json_parser_limit_is_not_truncated(dataset):
    load_orders(dataset, order(1, 2, text="x" * 21_000_000 + "end"))
    assert collect_sorted_rows(
        dataset.read("orders").selectExpr("length(text)", "right(text, 3)")
    ) == [(21_000_003, "end")]


def test_loads_string_keys_and_grandchild_resources(spark, dataset):
    source = Source(
        "shop",
        scope="shop_id",
        resources=[
            Resource("teams", key="slug", columns="slug string"),
            Resource(
                "boards",
                path="teams/{team}",
                parent=Parent("teams", {"team": "slug"}, include=["slug"]),
            ),
            Resource(
                "cards", path="boards/{board}", parent=Parent("boards", {"board": "id"})
            ),
        ],
    )
    tables = {
        "teams": (
            [(1, "core", datetime(2024, 1, 1, 0, 0, 0, 5))],
            "shop_id bigint, slug string, at timestamp_ntz",
        ),
        "boards": (
            [(1, "core", 5), (1, "gone", 6)],
            "shop_id bigint, team string, id bigint",
        ),
        "cards": ([(1, 5, 50), (1, 6, 60)], "shop_id bigint, board bigint, id bigint"),
    }
    run_inputs = {
        name: land_rows(spark.createDataFrame(*table), source.listing_columns(name))
        for name, table in tables.items()
    }
    Loader(source, dataset, RUN_DATE).load(1, run_inputs)
    assert (
        collect_sorted_rows(dataset.read("teams"), "shop_id", "slug", "at")
        == tables["teams"][0]
    )
    assert collect_sorted_rows(dataset.read("boards"), "id", "_teams_slug") == [
        (5, "core")
    ]
    assert collect_sorted_rows(dataset.read("cards"), "id", "_boards_id") == [(50, 5)]


def test_backfill_does_not_overwrite_newer_records_or_advance_cursor(spark, dataset):
    loader = load_orders(dataset, order(1, 9, tags=["new"]), order(2, 3))
    backfill_df = landed(
        spark,
        order(1, 5, tags=["old"]),
        order(2, 3, tags=["found"]),
        order(3, 19),
        order(4, 20),
        order(5, 2),
    )
    actions_df = loader.backfill(
        "orders",
        backfill_df.selectExpr("*", "0 AS run_no"),
        datetime(2024, 1, 3),
        datetime(2024, 1, 20),
    )
    assert collect_sorted_rows(actions_df) == [
        (1, "skipped"),
        (2, "replaced"),
        (3, "inserted"),
    ]
    assert collect_sorted_rows(dataset.read("orders__tags")) == [
        (1, 0, "new"),
        (2, 0, "found"),
    ]
    assert get_cursor_days(loader) == {1: 9}
