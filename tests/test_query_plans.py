"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.records import make_event, collect_rows
from tests.trials import parametrize_jobs, to_multiset
from tillflow.jobs import JOBS, STREAMING_JOBS
from tillflow.models.anomalies import traffic_anomaly_model
from tillflow.models.propensity import conversion_propensity_model
from tillflow.operators.lookup import lookup
from tillflow.plans.attribution import conversion_window_sweep, conversions_backfill
from tillflow.plans.consumer_groups import commit_latency_report, consumer_group_lag
from tillflow.plans.curation import decode_events
from tillflow.plans.dead_letters import dlq_readback
from tillflow.plans.sales import payment_reconciliation, revenue_rollup
from tillflow.plans.topics import (
    conversions_readback,
    offset_gaps,
    partition_hot_keys,
    partition_offset_report,
)
from tillflow.schemas import ORDER, VIEW
from tillflow.storage import materialize
from tillflow.streaming.intake import validate_quarantine_stream
from tillflow.streaming.routing import route_all_stream, route_orders_stream
from tillflow.streaming.runtime import AVAILABLE_NOW, Run

EXPENSIVE_NODE_PATTERN = "CartesianProduct|NestedLoopJoin|EvalPython|BroadcastExchange"


@parametrize_jobs(*JOBS.values(), shops=["awkward"])
def test_result_plan_has_no_cross_join_python_udf_or_forced_broadcast(outcome):
    assert not re.search(EXPENSIVE_NODE_PATTERN, outcome.plan)


@parametrize_jobs(
    *STREAMING_JOBS,
    conversion_propensity_model,
    traffic_anomaly_model,
    shops=["awkward"]
)
def test_streaming_plans_have_no_cross_join_python_udf_or_forced_broadcast(outcome):
    assert any("FileScan" in plan for plan in outcome.stream_plans)
    assert not re.search(EXPENSIVE_NODE_PATTERN, "".join(outcome.stream_plans))


@parametrize_jobs(
    route_orders_stream, route_all_stream, validate_quarantine_stream, shops=["sample"]
)
def test_streaming_router_parses_once_without_shuffle(outcome):
    (plan,) = outcome.stream_plans
    assert plan.count("from_json(") == 1 and "Exchange" not in plan


@parametrize_jobs(
    decode_events,
    conversion_window_sweep,
    payment_reconciliation,
    revenue_rollup,
    shops=["sample"],
)
def test_payloads_are_parsed_once(outcome):
    assert outcome.plan.count("from_json(") == 1


@parametrize_jobs(
    partition_offset_report,
    offset_gaps,
    consumer_group_lag,
    commit_latency_report,
    shops=["sample"],
)
def test_offset_reports_prune_payload_column(outcome):
    assert "ReadSchema" in outcome.plan and "record_value" not in outcome.plan


@parametrize_jobs(dlq_readback, conversions_readback, shops=["sample"])
def test_topic_filter_is_pushed_down(outcome):
    assert re.search(r"PushedFilters: .*EqualTo\(topic,", outcome.plan)


@parametrize_jobs(partition_hot_keys, shops=["sample"])
def test_ranking_applies_partial_limit_before_shuffle(outcome):
    assert re.search(r"row_number\(\), 5, Partial", outcome.plan)


@pytest.fixture
def burst_of_views(spark, topic):
    """Write four files of duplicate view events, with Spark set to treat them as skewed and read one per task."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    for _ in range(4):
        topic.send(*[make_event(VIEW, 0)] * 500)


def test_aqe_splits_skewed_partition_in_batch_conversion_join(
    spark, topic, burst_of_views
):
    topic.send(make_event(ORDER, 30))
    conversions_df = conversions_backfill(spark, topic.data_dir).withColumn(
        "task", spark_partition_id()
    )
    assert (
        list(to_multiset(collect_rows(conversions_df), ["task"]).values()) == [500] * 4
    )


def test_aqe_splits_skewed_partition_in_streaming_lookup(
    spark, topic, folder, burst_of_views
):
    joined_df = lookup(
        topic.source.stream(spark),
        materialize(spark.range(9).toDF("partition_no")),
        ["partition_no"],
    )
    Run((folder / "checkpoint").path, AVAILABLE_NOW).to_table(
        joined_df, folder / "joined"
    ).awaitTermination()

    rows_per_task_df = (
        spark.read.parquet((folder / "joined").path)
        .groupBy("_metadata.file_name")
        .count()
    )
    assert [row["count"] for row in rows_per_task_df.collect()] == [500] * 4
