"""Test loading a backlog of runs in shared passes over the data. The corrupt payload is synthetic."""

from __future__ import annotations

from functools import partial

import pytest

from tests.comparison import collect_sorted_rows
from tests.landing import ORDERS_SOURCE, RUN_DATE, SHOP_SOURCE, landed, order
from tideweir import Dataset, Loader, SchemaConflict
from tideweir.operators import inference
from tideweir.operators.projections import with_literals, union_all
from tideweir.session import run_concurrently
from tideweir.storage import dataset as dataset_module
from tideweir.storage.dataset import Transaction

ORDER_RUNS = [
    [
        order(1, 3, tags=["a"], size=1),
        order(2, 3, tags=["b"]),
        order(3, 3, tags=["c"]),
        order(8, 3),
    ],
    [order(1, 5, tags=["d", "e"], ETag="x"), order(4, 4), order(5, 2), '{"id":'],
    [order(2, 6, size=1.5, etag="y"), order(4, 4), order(6, 7, lines=[{"n": 1}])],
    [order(1, 8, size="big"), order(3, 7, tags=[]), order(6, 9), order(7, 6)],
]


def create_runs_df(spark, runs, **listing_values):
    return union_all(
        with_literals(landed(spark, *run, **listing_values), run_no=n)
        for n, run in enumerate(runs, start=1)
    )


@pytest.fixture
def backlog(spark):
    note_runs = [
        [{"id": 7}],
        [{"id": 7, "text": "new"}, {"id": 8}],
        [{"id": 9}],
        [{"id": 8, "text": 5}],
    ]
    return {
        "orders": create_runs_df(spark, ORDER_RUNS),
        "notes": create_runs_df(spark, note_runs, order_no=10),
    }


def load_first_run(loader, backlog):
    loader.load(1, {name: df.where("run_no = 1") for name, df in backlog.items()})


def test_batched_and_sequential_runs_produce_identical_commits(
    spark, backlog, tmp_path, monkeypatch
):
    monkeypatch.setattr(dataset_module, "FOLD_AFTER", 3)
    commits = {"together": [], "alone": []}
    record_progress = Transaction.record_progress

    def capture_commit(transaction, *progress):
        tables = {table: transaction.read(table) for table in transaction.state.tables}
        snapshot = {
            table: (df.dtypes, collect_sorted_rows(df)) for table, df in tables.items()
        }
        commits[transaction.dataset.name].append(
            (progress, snapshot, transaction.state.rows_added)
        )
        record_progress(transaction, *progress)

    def load_backlog(dataset_name, runs_at_once):
        loader = Loader(
            SHOP_SOURCE,
            Dataset(spark, str(tmp_path), dataset_name),
            RUN_DATE,
            runs_at_once=runs_at_once,
        )
        load_first_run(loader, backlog)
        loader.load_runs(backlog)

    monkeypatch.setattr(Transaction, "record_progress", capture_commit)
    run_concurrently(
        spark, [partial(load_backlog, "together", 3), partial(load_backlog, "alone", 1)]
    )
    assert len(commits["together"]) == 4 and commits["together"] == commits["alone"]


def test_writes_each_version_once_and_rewrites_existing_file_once(
    spark, dataset, backlog
):
    loader = Loader(ORDERS_SOURCE, dataset, RUN_DATE)
    load_first_run(loader, backlog)
    loader.load_runs(backlog)
    assert collect_sorted_rows(dataset.read("orders"), "id", "_run_no") == [
        (1, 4),
        (2, 3),
        (3, 4),
        (4, 2),
        (6, 4),
        (8, 1),
    ]
    written_df = spark.read.schema("id bigint, _run_no int").parquet(
        f"{dataset.folder}/orders", recursiveFileLookup=True
    )
    assert collect_sorted_rows(written_df.groupBy("_run_no").count()) == [
        (1, 4 + 3),
        (2, 2),
        (3, 2),
        (4, 3),
    ]


def test_resumes_without_data_loss_after_failure_between_commits(
    spark, dataset, backlog, tmp_path, monkeypatch
):
    record_progress = Transaction.record_progress

    def fail_on_third_run(transaction, writer, run_no):
        if run_no == 3:
            raise ConnectionError
        record_progress(transaction, writer, run_no)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Transaction, "record_progress", fail_on_third_run)
        Loader(ORDERS_SOURCE, dataset, RUN_DATE).load_runs(backlog)
    reopened = Dataset(spark, str(tmp_path))
    assert collect_sorted_rows(reopened.read("orders"), "id", "_run_no") == [
        (1, 2),
        (2, 1),
        (3, 1),
        (4, 2),
        (8, 1),
    ]
    assert collect_sorted_rows(reopened.read("orders__tags"), "value") == [
        ("b",),
        ("c",),
        ("d",),
        ("e",),
    ]
    Loader(ORDERS_SOURCE, reopened, RUN_DATE).load_runs(backlog)
    assert collect_sorted_rows(reopened.read("orders"), "id", "_run_no") == [
        (1, 4),
        (2, 3),
        (3, 4),
        (4, 2),
        (6, 4),
        (8, 1),
    ]
    assert reopened.read("orders__tags").isEmpty()


def test_runs_before_schema_conflict_are_committed(spark, dataset):
    runs = [[order(1, 2, extra=1)], [order(2, 3, extra={"a": 1})], [order(3, 4)]]
    with pytest.raises(SchemaConflict, match="orders__extra"):
        Loader(ORDERS_SOURCE, dataset, RUN_DATE).load_runs(
            {"orders": create_runs_df(spark, runs)}
        )
    assert dataset.progress("shop") == 1 and collect_sorted_rows(
        dataset.read("orders"), "id"
    ) == [(1,)]


def test_run_exceeding_max_columns_does_not_drop_columns_from_other_runs(
    spark, dataset, monkeypatch
):
    monkeypatch.setattr(inference, "MAX_COLUMNS", 10)
    runs = [
        [order(1, 2, wide={f"k{n}": n for n in range(300)})],
        [order(2, 3, rare=True)],
    ]
    Loader(ORDERS_SOURCE, dataset, RUN_DATE).load_runs(
        {"orders": create_runs_df(spark, runs)}
    )
    assert collect_sorted_rows(dataset.read("orders"), "id", "rare") == [
        (1, None),
        (2, True),
    ]
