"""Check the physical plan properties that jobs need to scale to large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col

from tideweir.operators.joins import lookup_join
from tideweir.operators.merge import get_latest_per_key
from tideweir.streaming.runner import StreamJob, read_landing_stream
from tideweir.tracker.audits import loads, stored
from tideweir.tracker.fetching import cursors, requests, selection
from tideweir.tracker.loading.loads import load_dataset
from tideweir.tracker.marts import history, issues, people
from tideweir.tracker.records import shaping


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df) -> str:
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


@pytest.fixture
def hot_rows(spark, set_conf):
    """Return a skewed DataFrame with a third of its rows on one key, and lower the AQE size thresholds to 8 KB."""
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )
    return spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_splits_skewed_partitions_unlike_plain_join(hot_rows, how):
    counts_df = hot_rows.groupBy("key").count()
    assert "skew=true" not in get_final_plan(hot_rows.join(counts_df, "key", how))
    assert "skew=true" in get_final_plan(lookup_join(hot_rows, counts_df, "key", how))


def test_merged_table_read_uses_single_scan_with_pushdown(spark, dataset, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with dataset.transaction() as transaction:
        for n_rows in (1000, 5, 6, 7):
            transaction.merge(
                "t",
                spark.range(n_rows).selectExpr("id", "id AS wanted", "id AS unused"),
                ["id"],
            )
    plan = get_physical_plan(dataset.read("t").where("wanted = 3").select("id"))
    assert plan.count("FileScan") == plan.count("EqualTo(wanted,3)") == 1
    assert not re.search("Exchange|Join|unused", plan)


def test_weekly_load_tables_are_read_without_shuffle(spark, awkward_dir, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.search(
        "Exchange|Join", get_physical_plan(load_dataset(spark, awkward_dir))
    )


def test_deduplication_uses_partial_aggregation_before_single_shuffle(hot_rows):
    _, map_side_plan = get_physical_plan(
        get_latest_per_key(hot_rows, ["key"], ["value"])
    ).split("Exchange")
    assert "partial_max_by" in map_side_plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    assert "EqualTo(state,open)" in get_physical_plan(
        selection.param_filter(spark, awkward_dir)
    )
    assert "GreaterThanOrEqual(updated_at" in get_physical_plan(
        selection.lookback_filter(spark, awkward_dir)
    )
    assert "EqualTo(repo_id,5)" in get_physical_plan(
        shaping.json_to_rows(spark, awkward_dir).where(col("repo_id") == 5)
    )
    assert "body" not in get_physical_plan(issues.issue_overview(spark, awkward_dir))


def test_rankings_apply_top_k_limit_per_task(spark, awkward_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        selection.page_slice(spark, awkward_dir)
    )
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_physical_plan(people.top_commenters(spark, awkward_dir)),
    )


@pytest.mark.parametrize(
    "job",
    [
        cursors.cursor_high_water,
        history.comment_state_as_of,
        issues.first_response_time,
        issues.label_pairs,
        loads.load_summary,
        people.rolling_active_users,
        requests.render_requests,
        stored.dataset_checks,
    ],
)
def test_jobs_avoid_cartesian_products_and_python_udfs(spark, awkward_dir, job):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow",
        get_physical_plan(job(spark, awkward_dir)),
    )


def test_lookup_join_splits_skewed_partitions_in_micro_batch(
    spark, hot_rows, dataset, tmp_path
):
    plans = []

    def capture_plan(transaction, batch_df):
        plans.append(
            get_final_plan(
                lookup_join(batch_df, batch_df.groupBy("key").count(), "key")
            )
        )

    hot_rows.write.parquet(f"{tmp_path}/landing")
    StreamJob(
        "hot",
        read_landing_stream(spark, f"{tmp_path}/landing", hot_rows.schema),
        dataset,
        capture_plan,
    ).catch_up()
    assert "skew=true" in plans[0]
