"""The endpoint and credentials in this module are dummy test values."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.comparison import collect_sorted_rows
from tideweir import ExportMismatch, ObjectStore
from tideweir.storage import exports
from tideweir.storage.catalog import replace_table
from tideweir.storage.object_store import resolve_uri
from tideweir.tracker.exporting import exports as export_jobs
from tideweir.tracker.loading import loads


@pytest.fixture
def bucket(tmp_path) -> ObjectStore:
    """A store whose ``s3://bucket/exports`` is the test's folder."""

    class MountedBucket(ObjectStore):
        """Serves s3a:// through ViewFS. Without these options, no file system would handle the scheme."""

        def options(self, bucket):
            return {
                "fs.s3a.impl": "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme",
                "fs.s3a.impl.disable.cache": "true",
                f"fs.viewfs.mounttable.{bucket}.link./exports": tmp_path.as_uri(),
            }

    return MountedBucket()


def test_round_trip_matches_source_and_reports_extra_rows(spark, tmp_path):
    df = replace_table(
        spark.sql("SELECT 42 AS value"), "trip", "answer", str(tmp_path / "namespace")
    )
    exports.export_parquet(df, f"{tmp_path}/answer.parquet")
    assert collect_sorted_rows(
        exports.verify_round_trip(df, f"{tmp_path}/*.parquet")
    ) == [(1, 1, 0, 0)]
    exports.export_parquet(df, f"{tmp_path}/stray.parquet")
    assert collect_sorted_rows(
        exports.verify_round_trip(df, f"{tmp_path}/*.parquet")
    ) == [(1, 2, 0, 1)]


def test_replace_table_supports_self_overwrite_and_preserves_data_on_failure(
    spark, tmp_path
):
    original_df = replace_table(spark.range(4), "queue", "work", str(tmp_path))
    updated_df = replace_table(
        original_df.where("id > 1").selectExpr("id * 2 AS doubled"), "queue", "work"
    )
    with pytest.raises(Exception, match="planned"):
        replace_table(
            updated_df.selectExpr("int(raise_error('planned')) AS doubled"),
            "queue",
            "work",
        )
    assert collect_sorted_rows(spark.table("queue.work")) == [(4,), (6,)]
    assert [
        table.name
        for table in spark.catalog.listTables("queue")
        if not table.isTemporary
    ] == ["work"]
    assert all(str(tmp_path) in file for file in updated_df.inputFiles())


def test_replace_table_rolls_back_interrupted_replacement(spark, tmp_path):
    replace_table(spark.range(4), "stopped", "work", str(tmp_path))
    spark.sql("ALTER TABLE stopped.work RENAME TO stopped.work_being_replaced")
    with pytest.raises(Exception, match="planned"):
        replace_table(
            spark.sql("SELECT int(raise_error('planned')) AS id"), "stopped", "work"
        )
    assert spark.table("stopped.work").count() == 4


def test_replace_table_renames_managed_table_instead_of_dropping_it(spark, tmp_path):
    spark.sql(f"CREATE SCHEMA owned LOCATION '{tmp_path}'")
    spark.range(5).write.saveAsTable("owned.work")
    assert replace_table(spark.range(1), "owned", "work").count() == 1
    [backup_table] = spark.catalog.listTables("owned", "work_replaced_*")
    assert spark.table(f"owned.{backup_table.name}").count() == 5


def test_export_is_preserved_on_failure_and_archived_on_overwrite(spark, tmp_path):
    uri = f"{tmp_path}/t.parquet"
    exports.export_parquet(spark.range(5), uri)
    with pytest.raises(Exception, match="planned"):
        exports.export_parquet(
            spark.range(1).selectExpr("bigint(raise_error('planned')) AS id"), uri
        )
    with pytest.raises(ValueError):
        exports.export_parquet(spark.range(1), str(tmp_path))
    exports.export_parquet(spark.read.parquet(uri).where("id = 4"), uri)
    assert collect_sorted_rows(
        exports.parquet_glob_scan(spark, f"{tmp_path}/*.parquet")
    ) == [(4,)]
    assert spark.read.parquet(f"{tmp_path}/_replaced/*/t.parquet").count() == 5


def test_export_with_missing_row_is_not_published(spark, tmp_path, monkeypatch):
    uri = exports.export_path(str(tmp_path), "d", "t")
    exports.export_verified(spark.range(5), uri)
    # Simulate a write that drops a row.
    monkeypatch.setattr(
        type(spark.range(0)),
        "write",
        property(lambda df: DataFrameWriter(drop_zero_ids(df))),
    )
    with pytest.raises(ExportMismatch, match="lacks 1 rows"):
        exports.export_verified(spark.range(3), uri)
    with pytest.raises(ExportMismatch, match="lacks 1 rows"):
        exports.export_tables({"t": spark.range(3)}, str(tmp_path), "d")
    assert spark.read.parquet(uri).count() == 5


def drop_zero_ids(df):
    return df.where("id > 0") if "id" in df.columns else df


@pytest.mark.parametrize("is_on_store", [False, True])
def test_export_partitions_overwrites_only_requested_partitions(
    spark, tmp_path, bucket, is_on_store
):
    uri = f"{'s3://bucket/exports' if is_on_store else tmp_path}/changes.parquet"
    schema = "run_no int, text string"
    original_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (2, "c"), (3, "withdrawn")], schema
    )
    exports.export_partitions(original_df, uri, "run_no", [1, 2, 3], bucket)
    updated_df = spark.createDataFrame([(1, "x"), (2, "d")], schema)
    assert collect_sorted_rows(
        exports.export_partitions(updated_df, uri, "run_no", [2, 3], bucket)
    ) == [(1, "a"), (2, "d")]


def test_glob_scan_matches_files_and_directories(spark, tmp_path):
    pq.write_table(pa.table({"text": ["x"]}), tmp_path / "a b+c.parquet")
    pq.write_table(pa.table({"text": ["y"]}), tmp_path / "old.bak")
    exports.export_parquet(spark.range(1), f"{tmp_path}/folder.parquet")
    scanned_df = exports.parquet_glob_scan(
        spark, f"{tmp_path}/*.parquet", name_column="name"
    )
    assert collect_sorted_rows(scanned_df, "name", "id", "text") == [
        ("a b+c.parquet", None, "x"),
        ("folder.parquet", 0, None),
    ]


def test_export_path_prevents_path_traversal():
    assert (
        exports.export_path("s3://b/", "d", "t__+1/..")
        == "s3://b/d/t__+1~2f~~2e~~2e~.parquet"
    )


def test_store_settings_map_to_per_bucket_s3a_options():
    environment = {
        "AWS_ENDPOINT_URL": "store.example:9000",
        "AWS_ACCESS_KEY_ID": "id",
        "AWS_SECRET_ACCESS_KEY": "hush",
    }
    store = ObjectStore.from_environment(
        environment, region="eu-west-1", use_tls=False, path_style=True
    )
    assert resolve_uri("s3://out/a/*.parquet", store) == (
        "s3a://out/a/*.parquet",
        {
            "fs.s3a.bucket.out.endpoint": "store.example:9000",
            "fs.s3a.bucket.out.endpoint.region": "eu-west-1",
            "fs.s3a.bucket.out.access.key": "id",
            "fs.s3a.bucket.out.secret.key": "hush",
            "fs.s3a.bucket.out.connection.ssl.enabled": "false",
            "fs.s3a.bucket.out.path.style.access": "true",
        },
    )
    assert resolve_uri("/data/a.parquet", store) == ("/data/a.parquet", {})
    assert "hush" not in repr(store)


def test_overwriting_object_store_export_does_not_move_data_files(
    spark, tmp_path, bucket
):
    exports.export_tables({"t": spark.range(5)}, "s3://bucket/exports", "d", bucket)
    original_files = set(tmp_path.rglob("part-*"))
    tables = {"t": spark.range(3)}
    exports.export_tables(tables, "s3://bucket/exports", "d", bucket)
    assert collect_sorted_rows(
        exports.audit_exports(tables, "s3://bucket/exports", "d", bucket)
    ) == [("t", 3, 1, 0, 0, 0)]
    assert (
        original_files
        < set(tmp_path.glob("d/t.parquet/_versions/*/part-*"))
        == set(tmp_path.rglob("part-*"))
    )
    scanned_df = exports.parquet_glob_scan(
        spark, "s3://bucket/exports/d/*.parquet", bucket, name_column="name"
    )
    assert collect_sorted_rows(scanned_df) == [(n, "t.parquet") for n in range(3)]


@pytest.mark.parametrize(
    ("job", "option"),
    [
        (export_jobs.export_parquet, "location"),
        (export_jobs.export_dataset, "location"),
        (export_jobs.export_changes, "location"),
        (export_jobs.object_store_export, "location"),
        (loads.load_model_export, "export_location"),
        (loads.sync_and_publish, "export_location"),
    ],
)
def test_export_jobs_propagate_store_settings(
    spark, awkward_dir, tmp_path, bucket, job, option
):
    assert not job(
        spark, awkward_dir, store=bucket, **{option: "s3://bucket/exports"}
    ).isEmpty()
    assert list(tmp_path.rglob("part-*"))
