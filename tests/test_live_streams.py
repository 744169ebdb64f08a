"""Test what the streaming jobs emit, and when, using handcrafted records. Each call restarts from the checkpoint."""

import json
import logging
from dataclasses import replace
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import input_file_name

from tests.records import (
    to_arrow_table,
    at,
    make_event,
    make_heartbeat,
    record,
    collect_rows,
    collect_sorted_values,
)
from tillflow.functions.times import DAY, HOUR
from tillflow.operators.intervals import HotCells
from tillflow.schemas import ORDER, PAYMENT, POISON, SHIPMENT, TABLE_SCHEMAS, VIEW
from tillflow.streaming.catalog import product_catalog_merge
from tillflow.streaming.consumers import views_tail_stream
from tillflow.streaming.conversions import abandoned_views_stream, conversions_stream
from tillflow.streaming.dead_letters import poison_dlq_stream
from tillflow.streaming.intake import bad_record_alerts_stream, dedup_events_stream
from tillflow.streaming.job import Setup, StreamJob
from tillflow.streaming.order_flow import (
    order_fulfilment_stream,
    order_payments,
    payment_shipments,
    unpaid_orders_stream,
)
from tillflow.streaming.routing import (
    route_counts_stream,
    route_orders_stream,
    route_views_stream,
)
from tillflow.streaming.runtime import AVAILABLE_NOW, COUNT_STATE_ROWS, Run
from tillflow.streaming.state_monitor import conversion_state_monitor
from tillflow.streaming.visits import browse_sessions_stream


@pytest.fixture
def places(topic):
    for name in ("stores", "warehouses"):
        pq.write_table(
            to_arrow_table([], TABLE_SCHEMAS[name]), f"{topic.data_dir}/{name}.parquet"
        )


@pytest.fixture
def after(spark, topic):
    """Provide a helper that sends records, runs a job until it catches up, and returns its cumulative output."""

    def send_and_run(job, *records, **job_kwargs):
        topic.send(*records)
        return job(spark, topic.data_dir, topic.catch_up, **job_kwargs)

    return send_and_run


def test_conversion_join_has_inclusive_bounds_and_emits_once_per_pair(after):
    views = [
        make_event(VIEW, 0),
        make_event(VIEW, 5),
        make_event(VIEW, 5, product_id="P2"),
        make_event(VIEW, 5, product_id=None),
    ]
    assert after(conversions_stream, *views, make_event(ORDER, -0.000001)).isEmpty()

    orders = [make_event(ORDER, seconds) for seconds in (0, 30, 30.000001, 35.000001)]
    messages = after(conversions_stream, *orders, make_event(ORDER, 6, product_id=None))
    value_template = '{{"customer_id":"C1","product_id":"P1","event_time":"2026-03-05T12:00:{:02}.000Z"}}'
    assert collect_sorted_values(messages, "record_key", "record_value") == [
        ('{"customer_id":"C1"}', value_template.format(seconds))
        for seconds in (0, 30, 30, 30)
    ]


def test_conversion_join_evicts_expired_state_and_drops_late_records(after):
    after(
        conversion_state_monitor,
        make_event(VIEW, 40),
        make_event(VIEW, 45),
        make_event(ORDER, 50),
    )
    after(
        conversion_state_monitor,
        make_event(VIEW, 600, customer_id="C2"),
        make_event(ORDER, 600, customer_id="C3"),
    )
    metrics = after(conversion_state_monitor, make_event(ORDER, 55))
    assert sum(collect_sorted_values(metrics, "conversions")) == 2
    assert sum(collect_sorted_values(metrics, "released_entries")) == 3
    assert sum(collect_sorted_values(metrics, "late_entries")) == 1
    state_counts = collect_sorted_values(
        metrics, "batch_id", "held_views", "held_orders"
    )
    assert (state_counts[0][1:], state_counts[-1][1:]) == ((2, 1), (1, 1))
    totals = (
        metrics.groupBy()
        .sum("released_views", "released_orders", "late_views", "late_orders")
        .first()
    )
    assert tuple(totals) == (2, 1, 0, 1)


def test_monitor_batch_counts_match_state_store_regardless_of_salting(
    spark, topic, tmp_path
):
    rng = Random(0)
    jitters = (-0.001, -0.000001, 0, 0, 0.000001)
    delays = [delay + jitter for delay in (0, 0, 0, 15, 20, 25) for jitter in jitters]
    arrival_times = [*range(0, 140, 5)] * 12
    topic.send(
        *(
            make_event(rng.choice([VIEW, ORDER]), time - rng.choice(delays), time)
            for time in arrival_times
        )
    )
    count_columns = [
        f"{metric}_{side}"
        for metric in ("held", "arrived", "released", "late")
        for side in ("views", "orders")
    ]
    results = {}
    for name, hot_cells in {
        "plain": HotCells(),
        "salted": HotCells(first_ids=("C1",), salts=4),
    }.items():
        metrics = conversion_state_monitor(
            spark,
            topic.data_dir,
            Setup(str(tmp_path / name), batches=14, crowds=hot_cells),
        )
        results[name] = collect_sorted_values(
            metrics, "batch_id", *count_columns, "conversions"
        )
        assert (
            collect_sorted_values(
                metrics.filter("(late_entries > 0) <> (late_views + late_orders > 0)"),
                "batch_id",
            )
            == []
        )
    assert (
        results["plain"] == results["salted"]
        and len(results["plain"]) == 14
        and all(map(sum, zip(*results["plain"])))
    )

    state_reader = spark.read.format("statestore").option(
        "path", str(tmp_path / "salted/checkpoints/job")
    )
    for batch_id, *state_counts in (row[:3] for row in results["salted"][::3]):
        for side, prefix, count in zip(
            ("left", "right"), ("view", "order"), state_counts
        ):
            entries = state_reader.options(joinSide=side, batchId=batch_id).load()
            assert entries.select(f"value.{prefix}_offset").distinct().count() == count


def test_far_future_view_does_not_make_conversions_late(after):
    after(
        conversions_stream, make_event(VIEW, 400 * DAY, arrives=0), make_event(ORDER, 0)
    )
    assert (
        after(conversions_stream, make_event(VIEW, 10), make_event(ORDER, 20)).count()
        == 1
    )


def test_backfill_salts_duplicate_views_and_joins_them_across_restart(
    spark, topic, tmp_path
):
    topic.send(*[make_event(VIEW, 0)] * 300, make_event(ORDER, 10))
    assert conversions_stream(
        spark, topic.data_dir, Setup(str(tmp_path), stop_after=1, crowd_rows=100)
    ).isEmpty()
    messages = conversions_stream(spark, topic.data_dir, Setup(str(tmp_path)))
    assert messages.count() == 300
    assert messages.select(input_file_name()).distinct().count() == 3


def test_hot_key_is_salted_even_when_small_fraction_of_table(spark, topic):
    topic.send(
        *[make_event(VIEW, 0)] * 40, make_event(ORDER, 10), *[record(None)] * 200_000
    )
    messages = conversions_stream(spark, topic.data_dir, Setup(crowd_rows=40))
    assert (
        messages.count() == 40
        and messages.select(input_file_name()).distinct().count() == 3
    )


def test_live_join_uses_configured_salting_and_rejects_changes_on_restart(spark, topic):
    salted_config = replace(
        topic.catch_up, crowds=HotCells(first_ids=("C1",), salts=16)
    )
    for records in ([make_event(VIEW, 0)] * 100, [make_event(ORDER, 10)]):
        topic.send(*records)
        messages = conversions_stream(spark, topic.data_dir, salted_config)
    assert (
        messages.count() == 100
        and messages.select(input_file_name()).distinct().count() == 3
    )
    with pytest.raises(ValueError, match="began with other crowds"):
        conversions_stream(spark, topic.data_dir, topic.catch_up)


def test_view_is_abandoned_only_once_no_order_can_match(after):
    views = [
        make_event(VIEW, 0, customer_id=customer) for customer in ("buys", "leaves")
    ]
    # These two events are timestamped an hour ahead and the order below arrives an hour late: the maximum allowed skew.
    future_events = [
        make_event(event_type, 2 * HOUR + 30, arrives=HOUR + 30, customer_id="early")
        for event_type in (VIEW, ORDER)
    ]
    assert after(abandoned_views_stream, *views, *future_events).isEmpty()

    late_order = make_event(ORDER, 30, arrives=HOUR + 30, customer_id="buys")
    assert collect_sorted_values(
        after(abandoned_views_stream, late_order, make_heartbeat(DAY)), "customer_id"
    ) == ["leaves"]


def test_backfill_detects_abandoned_views_with_salted_hot_keys(spark, topic):
    skewed_views = [
        make_event(VIEW, 119, customer_id=customer) for customer in ("buys", "leaves")
    ] * 200
    topic.send(*skewed_views, make_event(ORDER, 149, customer_id="buys"))
    abandoned = abandoned_views_stream(spark, topic.data_dir, Setup(crowd_rows=100))
    assert collect_sorted_values(abandoned, "customer_id") == ["leaves"] * 200
    assert abandoned.select(input_file_name()).distinct().count() == 3


def test_spark_session_can_override_state_store_provider(spark, after):
    hdfs_provider = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", hdfs_provider)
    assert (
        after(conversions_stream, make_event(VIEW, 0), make_event(ORDER, 1)).count()
        == 1
    )


def test_order_is_reported_unpaid_only_once_no_payment_can_match(after):
    assert after(
        unpaid_orders_stream,
        *(make_event(ORDER, 0, order_id=order_id) for order_id in "ABCD"),
    ).isEmpty()
    payments = [
        make_event(PAYMENT, 900, arrives=900 + HOUR, order_id="A", status="SUCCESS"),
        make_event(PAYMENT, 900.000001, order_id="B", status="SUCCESS"),
        make_event(PAYMENT, 10, order_id="C", status="FAILED"),
    ]
    duplicate_order = make_event(ORDER, 0, arrives=60, order_id="D")
    assert collect_sorted_values(
        after(unpaid_orders_stream, *payments, duplicate_order, make_heartbeat(DAY)),
        "order_id",
    ) == ["B", "C", "D"]


@pytest.mark.parametrize("join", [order_payments, payment_shipments])
def test_order_joins_evict_all_state_after_watermark_advances(
    spark, topic, folder, join
):
    topic.send(
        *(
            make_event(event_type, 0, order_id="A")
            for event_type in (ORDER, PAYMENT, SHIPMENT)
        ),
        make_heartbeat(2 * DAY),
    )
    query_config = Run(
        (folder / "checkpoint").path, AVAILABLE_NOW, settings={COUNT_STATE_ROWS: "true"}
    )
    query = query_config.to_table(join(topic.source.stream(spark)), folder / "pairs")
    query.awaitTermination()
    state_counts = [
        progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
    ]
    assert state_counts[0] >= 2 and state_counts[-1] == 0
    assert spark.read.parquet((folder / "pairs").path).count() == 1


def test_both_fulfilment_stages_resume_from_checkpoint(after, places):
    order = make_event(ORDER, 0, order_id="A")
    payment = make_event(PAYMENT, 900, order_id="A", status="SUCCESS")
    assert after(order_fulfilment_stream, order, payment).isEmpty()
    shipments = [
        make_event(SHIPMENT, 900 + DAY + delay, order_id="A", shipment_id=f"S{delay}")
        for delay in (0, 1)
    ]
    assert collect_sorted_values(
        after(order_fulfilment_stream, payment, *shipments), "order_id", "shipment_id"
    ) == [("A", "S0")]


def test_late_event_merges_two_sessions(after):
    assert (
        after(
            browse_sessions_stream, make_event(VIEW, 0), make_event(VIEW, HOUR)
        ).count()
        == 2
    )
    (session,) = collect_rows(
        after(
            browse_sessions_stream,
            make_event(ORDER, HOUR / 2, arrives=HOUR + 1, product_id="P2"),
        )
    )
    assert tuple(session.values()) == ("C1", at(0), at(HOUR), 2, 1, 2)


def test_dedup_keeps_first_arrival_per_id_regardless_of_duplicate_delay(after):
    second = make_event(VIEW, 0, arrives=9, event_id="E")
    first = make_event(ORDER, 0, arrives=1, event_id="E")
    after(dedup_events_stream, second, first, make_event(VIEW, 0), record(None))
    deduplicated = after(
        dedup_events_stream,
        make_event(VIEW, 900 * DAY, event_id="E"),
        make_event(VIEW, 0, arrives=900 * DAY),
    )
    assert collect_sorted_values(deduplicated, "record_offset", "event_id") == [
        (1, "E"),
        (2, None),
        (5, None),
    ]


def test_dedup_drops_earlier_duplicate_from_lagging_partition(after):
    after(dedup_events_stream, make_event(VIEW, 0, arrives=9, event_id="E"))
    assert collect_sorted_values(
        after(dedup_events_stream, make_event(VIEW, 0, arrives=1, event_id="E")),
        "record_offset",
    ) == [0]


def test_catalog_merge_applies_cdc_records(after, topic):
    pq.write_table(
        to_arrow_table([{"product_id": "P1"}], TABLE_SCHEMAS["products"]),
        f"{topic.data_dir}/products.parquet",
    )

    def make_change(change_no, product_id, **columns):
        row = {
            "change_no": change_no,
            "product_id": product_id,
            "changed_at": at(change_no).isoformat(),
            "is_delete": False,
        }
        return record(json.dumps(row | columns).encode())

    after(product_catalog_merge, make_change(2, "P2", list_price=1.5))
    catalog = after(
        product_catalog_merge,
        make_change(1, "P2", list_price=9),
        make_change(3, "P1", is_delete=True),
    )
    assert collect_sorted_values(catalog, "product_id", "list_price", "changed_at") == [
        ("P2", Decimal("1.50"), at(2))
    ]
    with pytest.raises(
        StreamingQueryException, match="not a catalog change: record 0_3"
    ):
        after(product_catalog_merge, record(b"{}"))


def test_dlq_logs_count_per_batch_and_skips_empty_writes(after, topic, caplog):
    caplog.set_level(logging.INFO, "tillflow")
    assert after(poison_dlq_stream, make_event(VIEW, 0)).isEmpty()
    assert not list(Path(topic.catch_up.work_dir, "events-dlq").iterdir())
    assert collect_sorted_values(
        after(poison_dlq_stream, make_event(POISON, 0), make_event(POISON, 0)),
        "source_offset",
    ) == [1, 2]
    assert caplog.messages == [
        "batch 0 holds 0 poison records",
        "batch 1 holds 2 poison records",
    ]


def test_alert_is_raised_and_cleared_as_window_counts_update(after):
    bad_records = [make_event(POISON, 0), make_event(POISON, 1), record(None, 2)]
    assert collect_sorted_values(
        after(bad_record_alerts_stream, *bad_records), "records", "alert"
    ) == [(3, True)]
    valid_records = [make_event(VIEW, 599.999999)] * 12
    windows = after(bad_record_alerts_stream, make_event(VIEW, 600), *valid_records)
    assert collect_sorted_values(windows, "window_start", "records", "alert") == [
        (at(0), 15, False),
        (at(600), 1, False),
    ]
    after(bad_record_alerts_stream, make_event(VIEW, 30 * DAY))
    assert collect_sorted_values(
        after(bad_record_alerts_stream, make_event(POISON, 3)), "records", "alert"
    )[-1] == (16, True)


def test_route_counts_accumulate_across_restarts(after):
    after(route_counts_stream, make_event(VIEW, 0), make_event(POISON, 0))
    counts = after(
        route_counts_stream,
        make_event(VIEW, 0),
        make_event("order_created", 0),
        record(None),
    )
    assert collect_sorted_values(counts, "topic", "records") == [
        ("events-dlq", 1),
        ("unrouted", 2),
        ("views", 2),
    ]


def test_job_rejects_resume_with_different_input_type(spark, topic, after):
    after(route_counts_stream, make_event(VIEW, 0))
    with pytest.raises(
        ValueError, match="began on a source and cannot resume on a replay"
    ):
        route_counts_stream(
            spark, topic.data_dir, Setup(topic.catch_up.work_dir, batches=2)
        )


def test_backfill_retains_staged_input_only_when_work_dir_is_set(
    spark, topic, tmp_path
):
    topic.send(make_event(VIEW, 0))
    for work_dir in (None, str(tmp_path / "work")):
        with StreamJob(spark, topic.data_dir, Setup(work_dir)) as job:
            staged_path = Path(job.replay().source().path)
            assert staged_path.exists()
        assert staged_path.exists() == bool(work_dir)


@pytest.mark.parametrize(
    "route, interval_ms", [(route_orders_stream, 5000), (route_views_stream, 0)]
)
def test_live_trigger_interval_is_five_seconds_for_orders_and_zero_otherwise(
    spark, topic, monkeypatch, route, interval_ms
):
    intervals = []

    def capture_trigger_interval(job, query):
        query.processAllAvailable()
        intervals.append(query._jsq.streamingQuery().trigger().intervalMs())

    monkeypatch.setattr(StreamJob, "feed", capture_trigger_interval)
    topic.send(make_event(VIEW, 0), make_event(ORDER, 0))
    assert (
        route(spark, topic.data_dir, replace(topic.catch_up, trigger=None)).count() == 1
    )
    assert intervals == [interval_ms]


@pytest.mark.parametrize(
    "policy, expected",
    [("latest", [(1, 1), (2, 1)]), ("earliest", [(0, 0), (1, 0), (2, 0)])],
)
def test_restart_preserves_subscription_start_offset(after, topic, policy, expected):
    Path(topic.data_dir, "downstream_records.parquet").symlink_to(topic.source.path)
    old_record, new_record = (
        record(b"{}", arrival_time, topic="views") for arrival_time in (0, 20)
    )
    after(views_tail_stream, old_record, new_record, policy=policy, moment=at(10))
    tail = after(views_tail_stream, new_record, policy=policy, moment=at(30))
    assert collect_sorted_values(tail, "record_offset", "start_offset") == expected
