from __future__ import annotations

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import sort_rows, collect_sorted_rows
from tideweir import Dataset, SchemaConflict
from tideweir.storage import dataset as dataset_module
from tideweir.storage.dataset import CompactionMismatch, Transaction


def merge(dataset, rows, schema="id bigint, value bigint"):
    with dataset.transaction() as transaction:
        return transaction.merge(
            "t", dataset.spark.createDataFrame(rows, schema).coalesce(1), ["id"]
        )


@given(
    st.lists(
        st.tuples(st.booleans(), st.sets(st.integers(0, 5))), min_size=3, max_size=5
    )
)
def test_merges_and_deletes_match_dict_semantics(spark, tmp_path_factory, changes):
    location = str(tmp_path_factory.mktemp("dataset"))
    expected = {0: 0}
    merge(Dataset(spark, location), [(0, 0)])
    for step, (is_delete, keys) in enumerate(changes):
        dataset = Dataset(spark, location)
        if is_delete:
            with dataset.transaction() as transaction:
                transaction.delete(
                    "t", spark.createDataFrame(list(zip(keys)), "id bigint")
                )
            expected = {
                key: value for key, value in expected.items() if key not in keys
            }
        else:
            merge(dataset, [(key, step) for key in keys])
            expected |= dict.fromkeys(keys, step)
    assert collect_sorted_rows(Dataset(spark, location).read("t")) == sort_rows(
        expected.items()
    )


def test_merge_rewrites_only_matching_files_and_preserves_snapshot_isolation(
    spark, dataset, tmp_path
):
    (tmp_path / "given").mkdir()
    for n in range(4):
        ids = list(range(100 * n, 100 * n + 100))
        pq.write_table(
            pa.table({"id": ids, "value": ids}),
            tmp_path / "given" / f"it's 100% [{n}].parquet",
        )
    with dataset.transaction() as transaction:
        transaction.adopt("t", str(tmp_path / "given"))
    snapshot_df = dataset.read("t")
    merge(dataset, [(1, "one"), (400, "new")], "id bigint, value string")
    assert (
        spark.read.schema("id bigint").parquet(f"{dataset.folder}/t/*").count() == 101
    )
    assert collect_sorted_rows(dataset.read("t").where("id < 3"), "id", "value") == [
        (0, "0"),
        (1, "one"),
        (2, "2"),
    ]
    assert collect_sorted_rows(snapshot_df.where("id = 1")) == [(1, 1)]

    merge(dataset, [(100, 0), (200, 0), (300, 0)])
    assert str(tmp_path / "given") not in dataset.folders_in_use
    assert sorted(
        collect_sorted_rows(Dataset(spark, str(tmp_path)).read("t"), "id")
    ) == [(n,) for n in range(401)]


def test_failed_transaction_leaves_tables_unchanged(spark, dataset, tmp_path):
    merge(dataset, [(1, 1)])
    with pytest.raises(
        Exception, match="null in key column"
    ), dataset.transaction() as transaction:
        transaction.append("other", spark.range(1))
        transaction.merge(
            "t",
            spark.createDataFrame([(1, 2), (None, 2)], "id bigint, value bigint"),
            ["id"],
        )
    with pytest.raises(SchemaConflict, match="key id"):
        merge(dataset, [("1", 3)], "id string, value bigint")
    for reader in (dataset, Dataset(spark, str(tmp_path))):
        assert reader.tables == ["t"] and collect_sorted_rows(reader.read("t")) == [
            (1, 1)
        ]


def test_concurrent_writer_cannot_overwrite_commit(spark, dataset, tmp_path):
    concurrent_writer = Dataset(spark, str(tmp_path))
    merge(dataset, [(1, 1)])
    with pytest.raises(FileExistsError):
        merge(concurrent_writer, [(2, 2)])
    assert collect_sorted_rows(Dataset(spark, str(tmp_path)).read("t")) == [(1, 1)]


def test_small_parts_are_compacted_without_rewriting_large_part(
    spark, dataset, monkeypatch
):
    monkeypatch.setattr(dataset_module, "FOLD_AFTER", 3)
    monkeypatch.setattr(dataset_module, "SMALL_PART_ROWS", 50)
    large_part = merge(dataset, [(n, -1) for n in range(100)])
    for n in range(100, 103):
        merge(dataset, [(n, -1)])
    expected = sort_rows((n, -1) for n in range(103))
    assert (
        len(dataset.folders_in_use) == 2 and large_part.path in dataset.folders_in_use
    )
    assert collect_sorted_rows(dataset.read("t")) == expected

    with dataset.transaction() as transaction:
        transaction.compact("t")
    [folder] = dataset.folders_in_use
    assert collect_sorted_rows(spark.read.parquet(folder)) == expected


@pytest.mark.parametrize("fold_after", [2, 99])
def test_widened_values_match_with_and_without_compaction(
    dataset, monkeypatch, fold_after
):
    monkeypatch.setattr(dataset_module, "FOLD_AFTER", fold_after)
    values_by_type = {
        "bigint": 12345678,
        "double": 1.5,
        "string": "7",
        "boolean": True,
        "timestamp_ntz": datetime(2024, 1, 1),
    }
    for n, (data_type, value) in enumerate(values_by_type.items()):
        merge(dataset, [(n, value)], f"id bigint, value {data_type}")
    expected_strings = ["12345678", "1.5", "7", "true", "2024-01-01T00:00:00Z"]
    assert collect_sorted_rows(dataset.read("t"), "id", "value") == list(
        enumerate(expected_strings)
    )
    assert collect_sorted_rows(
        dataset.read_as("t", "id bigint, value bigint").dropna()
    ) == [(0, 12345678)]


def test_compaction_mismatch_leaves_table_unchanged(dataset, monkeypatch):
    part = merge(dataset, [(1, 1), (2, 2)])
    write = Transaction.write
    monkeypatch.setattr(
        Transaction,
        "write",
        lambda self, table, df, *_: write(self, table, df.where("id > 1")),
    )
    with pytest.raises(
        CompactionMismatch, match="lacks 1 rows"
    ), dataset.transaction() as transaction:
        transaction.compact("t")
    assert dataset.folders_in_use == [part.path]


def test_repeated_appends_trigger_compaction(spark, dataset, monkeypatch):
    monkeypatch.setattr(dataset_module, "FOLD_AFTER", 3)
    for n in range(7):
        with dataset.transaction() as transaction:
            transaction.append("log", spark.range(n, n + 1, 1, 1))
        assert len(dataset.folders_in_use) < 3
    assert collect_sorted_rows(dataset.read("log")) == [(n,) for n in range(7)]


def test_dataset_opens_at_latest_commit(spark, dataset, tmp_path):
    assert dataset.load_report().isEmpty()
    for position in range(20):
        with dataset.transaction() as transaction:
            transaction.record_progress("writer", position)
        assert Dataset(spark, str(tmp_path)).progress("writer") == position


def test_table_name_is_sanitized_to_prevent_path_traversal(spark, dataset):
    assert collect_sorted_rows(dataset.replace("t__../../*", spark.range(1))) == [(0,)]
    assert dataset.folders_in_use[0].startswith(f"{dataset.folder}/t___")
