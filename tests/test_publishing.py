"""Tests for publishing records to Kafka, file-backed topics consumed by other jobs, and a JDBC database."""

import json
import os
import shutil
import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import pyspark
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamWriter

from tests.awkward_shop import write_tables
from tests.records import at, make_event, record, collect_rows, collect_sorted_values
from tests.trials import to_multiset
from tillflow.jobs import JOBS
from tillflow.plans.archive import Archive
from tillflow.schemas import (
    ORDER,
    PAYMENT,
    POISON,
    POSITION_COLUMNS,
    RECORD_SCHEMA,
    REKEYED_TOPIC,
    SHIPMENT,
    VIEW,
)
from tillflow.sinks.topics import OrderedTopic, TopicSink
from tillflow.sources.topics import TopicSource
from tillflow.streaming.job import Setup
from tillflow.streaming.runtime import AVAILABLE_NOW

# The broker address and the database credentials below are dummy test values.
KAFKA_OPTIONS = {"kafka.bootstrap.servers": "broker.invalid:9092"}
KAFKA_SINK = TopicSink("kafka", options=KAFKA_OPTIONS)

# A stub JDBC driver that checks the password and then delegates to embedded Derby.
STUB_DRIVER_SOURCE = """
public class StubDriver extends org.apache.derby.jdbc.EmbeddedDriver {
    public boolean acceptsURL(String url) { return url.startsWith("jdbc:stub:"); }
    public java.sql.Connection connect(String url, java.util.Properties info) throws java.sql.SQLException {
        if (!acceptsURL(url)) return null;
        if (!"made-up".equals(info.getProperty("password"))) throw new java.sql.SQLException("wrong password");
        return super.connect("jdbc:derby:memory:stub;create=true", new java.util.Properties());
    }
}
"""
STUB_CONNECTION_CONFIG = """
url = "jdbc:stub:shop"
driver = "StubDriver"
writers = 1
properties = { user = "loader", password = "${DATABASE_PASSWORD}" }
"""
STUB_LOAD_SCRIPT = """
from tillflow.session import get_session
from tillflow.sinks.database import TotalsTable
from tillflow.streaming.config import load_database

spark = get_session(settings={"spark.master": "local[1]", "spark.jars": "stub.jar"})
rows = spark.range(1).selectExpr("id", "21L AS total")
totals = TotalsTable(spark, load_database("database.toml"), "totals", rows.schema, ["id"])
totals.prepare("checkpoint")
for batch_id in (0, 1, 1):
    totals.add(rows, batch_id)
print(totals.read().first().total)
"""


@pytest.fixture
def sent_to_kafka(spark, monkeypatch, tmp_path):
    """Redirect Kafka writes to Parquet and return a function that checks the writer options and reads the rows."""
    options_by_writer, output_dirs = {}, {}

    def patch_writer(writer_cls: type, write_method: str) -> None:
        original_format = writer_cls.format
        original_options = writer_cls.options
        original_write = getattr(writer_cls, write_method)

        def patched_format(writer, name):
            if name == "kafka":
                options_by_writer[writer], name = {}, "parquet"
            return original_format(writer, name)

        def patched_options(writer, **options):
            options_by_writer.get(writer, {}).update(options)
            return original_options(writer, **options)

        def patched_write(writer, *args, **options):
            if writer in options_by_writer:
                output_key = options.get("checkpointLocation", writer)
                writer.option(
                    "path",
                    output_dirs.setdefault(
                        output_key, str(tmp_path / f"kafka-{len(output_dirs)}")
                    ),
                )
            return original_write(writer, *args, **options)

        for name, patched in {
            "format": patched_format,
            "options": patched_options,
            write_method: patched_write,
        }.items():
            monkeypatch.setattr(writer_cls, name, patched)

    patch_writer(DataFrameWriter, "save")
    patch_writer(DataStreamWriter, "start")

    def read_sent_rows() -> list[dict]:
        assert all(
            options.items() >= KAFKA_OPTIONS.items()
            for options in options_by_writer.values()
        )
        sent_rows = [
            row
            for output_dir in output_dirs.values()
            for row in collect_rows(spark.read.parquet(output_dir))
        ]
        assert all(
            row.keys() - {"partition"} == {"topic", "key", "value"} for row in sent_rows
        )
        return sent_rows

    return read_sent_rows


@pytest.mark.parametrize(
    "name, topics",
    [
        ("route_orders_stream", ["orders"]),
        ("route_all_stream", ["events-dlq", "orders", "unrouted", "views"]),
        ("conversions_stream", ["conversions"]),
        ("poison_dlq_stream", ["events-dlq"]),
        ("rekey_events_stream", [REKEYED_TOPIC] * 4),
        ("event_streaming_app", ["conversions", "events-dlq", "orders", "views"]),
    ],
)
def test_job_publishes_to_kafka(spark, topic, sent_to_kafka, name, topics):
    topic.send(
        make_event(VIEW, 0),
        make_event(ORDER, 1),
        make_event(POISON, 2),
        record(b"junk", 3),
    )
    assert JOBS[name](spark, topic.data_dir, Setup(sink=KAFKA_SINK)).isEmpty()
    assert sorted(row["topic"] for row in sent_to_kafka()) == topics


def test_job_rejects_unsupported_sink(spark, topic):
    topic.send(make_event(ORDER, 0))
    for name, expected_error in {
        "order_payment_stream": "writes no records",
        "orders_readback_stream": "write back",
    }.items():
        with pytest.raises(ValueError, match=expected_error):
            JOBS[name](spark, topic.data_dir, replace(topic.catch_up, sink=KAFKA_SINK))


def write_outbox_events(data_dir: Path, outbox_numbers) -> None:
    rows = [
        {"outbox_no": n, "event_id": f"E{n}", "event_type": VIEW, "event_time": at(0)}
        for n in outbox_numbers
    ]
    write_tables(
        data_dir, {"outbox_events": [row | {"customer_id": "C1"} for row in rows]}
    )


def test_outbox_publishes_to_kafka_in_order_and_retries_failed_batch(
    spark, tmp_path, sent_to_kafka, monkeypatch
):
    def publish():
        return JOBS["publish_outbox_events"](
            spark, str(tmp_path), str(tmp_path / "work"), sink=KAFKA_SINK
        )

    def raise_broker_error(*args):
        raise OSError("no broker")

    write_outbox_events(tmp_path, (3, 1, 2, 1))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="no broker"):
        patch.setattr(OrderedTopic, "append", raise_broker_error)
        publish()
    write_outbox_events(tmp_path, (3, 1, 2, 5, 4))
    assert publish().count() == publish().count() == 5
    sent_rows = sent_to_kafka()
    assert [json.loads(row["value"])["event_id"] for row in sent_rows] == [
        "E1",
        "E2",
        "E3",
        "E4",
        "E5",
    ]
    assert (
        list(to_multiset(sent_rows, ["topic", "key"])) == [("events", b'"C1"')]
        and len(to_multiset(sent_rows, ["partition"])) == 1
    )


def test_kafka_sink_as_source_reuses_connection_options():
    options = KAFKA_SINK.for_query("routed").as_source("orders").stream_options()
    assert options == {
        "subscribe": "orders",
        "startingOffsets": "earliest",
        **KAFKA_OPTIONS,
    }


def test_consumer_groups_read_source_incrementally(spark, topic):
    for topic_name, event_type in (
        ("orders", ORDER),
        ("orders", ORDER),
        ("shipments", SHIPMENT),
    ):
        topic.send({**make_event(event_type, 0), "topic": topic_name})
        received_df = JOBS["consumer_group_fanout_stream"](
            spark, topic.data_dir, topic.catch_up
        )
    assert dict(collect_sorted_values(received_df, "group_id", "records")) == {
        "CG-A": 2,
        "CG-B": 2,
        "CG-E": 1,
        "CG-F": 1,
    }


def test_rekeyed_topic_has_contiguous_offsets_and_same_join_results_as_source(
    spark, shops, tmp_path
):
    data_dir = str(shops["sample"])
    JOBS["rekey_events_stream"](
        spark, data_dir, Setup(str(tmp_path / "rekey"), batches=3)
    )
    rekeyed_source = TopicSource(path=str(tmp_path / "rekey" / REKEYED_TOPIC))
    positions = collect_sorted_values(
        rekeyed_source.read(spark), *POSITION_COLUMNS, "broker_time"
    )
    for partition in {row[0] for row in positions}:
        _, offsets, timestamps = map(
            list, zip(*(row for row in positions if row[0] == partition))
        )
        assert offsets == list(range(len(offsets))) and timestamps == sorted(timestamps)

    rekeyed_config = Setup(
        str(tmp_path / "join"), source=rekeyed_source, trigger=AVAILABLE_NOW
    )
    actual_df, expected_df = (
        JOBS["order_payment_stream"](spark, data_dir, config)
        for config in (rekeyed_config, Setup())
    )
    value_columns = expected_df.columns[4:]
    assert (
        collect_sorted_values(actual_df, *value_columns)
        == collect_sorted_values(expected_df, *value_columns)
        != []
    )


def test_rekeying_preserves_source_partition_count(spark, topic):
    topic.send(
        *(
            {**make_event(VIEW, 0, customer_id=f"C{i}"), "partition_no": i % 7}
            for i in range(70)
        )
    )
    rekeyed_df = JOBS["rekey_events_stream"](spark, topic.data_dir, topic.catch_up)
    assert set(collect_sorted_values(rekeyed_df, "partition_no")) == set(range(7))
    with pytest.raises(ValueError, match="has 7 partitions"):
        JOBS["rekey_events_stream"](spark, topic.data_dir, topic.catch_up, partitions=3)


def test_repaired_records_are_replayed_to_router_exactly_once(spark, topic, tmp_path):
    invalid_payload = b'{"event_type":" payment_completed ","event_id":"E2","note":{"event_type":[1,"}"]},"amount":1.50,'
    invalid_payload += b'"order_id":"O1","customer_id":"","event_t\\u0069me":"junk","event_type":"again"} trailing'
    unrepairable_record = make_event("order_created", 2)
    topic.send(
        make_event(ORDER, 0, event_id="E1", order_id="O1", amount=1, quantity=1),
        record(invalid_payload, 1.5),
        unrepairable_record,
    )
    for _ in range(2):
        result_df = JOBS["quarantine_repair"](
            spark, topic.data_dir, Setup(str(tmp_path / "work"))
        )
        assert collect_sorted_values(
            result_df, "record_offset", "remaining_reason"
        ) == [(1, None), (2, "MISSING_ID")]
    assert collect_sorted_values(
        spark.read.parquet(str(tmp_path / "work/parked")), "record_value"
    ) == [unrepairable_record["record_value"]]

    replay_config = replace(
        topic.catch_up, source=TopicSource(path=str(tmp_path / "work/replay"))
    )
    (routed_row,) = collect_sorted_values(
        JOBS["route_payments_stream"](spark, topic.data_dir, replay_config),
        "source_offset",
        "record_value",
    )
    repaired_fields = f'"event_type":"{PAYMENT}","event_time":"{at(1.5).isoformat()}","customer_id":"C1"'
    assert routed_row == (
        1,
        "{"
        + repaired_fields
        + ',"event_id":"E2","note":{"event_type":[1,"}"]},"amount":1.50,"order_id":"O1"}',
    )


def test_compaction_meets_target_size_preserves_records_and_is_idempotent(
    spark, topic, folder
):
    topic.send(*(record(os.urandom(100), minute * 60) for minute in range(3000)))
    archive = Archive(folder / "archive")
    records_df = topic.source.read(spark)
    archive.add(records_df)
    assert len(archive.read().inputFiles()) == 50
    archive.compact(target_bytes=50_000)
    *closed_partitions, latest_partition = collect_sorted_values(
        archive.sizes(), "arrival_date", "files", "stored_bytes"
    )
    assert (
        all(
            1 < file_count <= 1 + 2 * size / 50_000
            for _, file_count, size in closed_partitions
        )
        and latest_partition[1] == 14
    )

    compacted_df = spark.read.parquet((folder / "archive").path)
    archive.add(records_df)
    archive.compact(target_bytes=50_000)
    assert set(archive.read().inputFiles()) == set(compacted_df.inputFiles())
    assert collect_sorted_values(
        compacted_df, *RECORD_SCHEMA.names
    ) == collect_sorted_values(records_df, *RECORD_SCHEMA.names)


def test_compaction_keeps_original_files_if_verification_fails(
    spark, topic, folder, monkeypatch
):
    topic.send(*(record(b"x", hour * 3600) for hour in range(20)))
    archive = Archive(folder / "archive")
    archive.add(topic.source.read(spark))
    monkeypatch.setattr(
        "tillflow.plans.archive.lookup",
        lambda df, plan_df, keys: df.limit(5).join(plan_df, keys),
    )
    with pytest.raises(OSError, match="differ"):
        archive.compact()
    assert len(archive.read().inputFiles()) == archive.read().count() == 20


@pytest.mark.skipif(
    not shutil.which("javac"), reason="building the stub needs a Java compiler"
)
def test_jdbc_driver_loads_from_spark_jars_and_receives_credentials(tmp_path):
    (tmp_path / "StubDriver.java").write_text(STUB_DRIVER_SOURCE)
    (tmp_path / "database.toml").write_text(STUB_CONNECTION_CONFIG)
    env = os.environ | {
        "PYTHONPATH": str(Path(__file__).parents[1]),
        "DATABASE_PASSWORD": "made-up",
    }
    for command in (
        [
            "javac",
            "-proc:none",
            "-cp",
            f"{Path(pyspark.__file__).parent}/jars/*",
            "-d",
            "classes",
            "StubDriver.java",
        ],
        ["jar", "cf", "stub.jar", "-C", "classes", "."],
        [sys.executable, "-c", STUB_LOAD_SCRIPT],
    ):
        stdout = subprocess.check_output(
            command, cwd=tmp_path, env=env, text=True, timeout=300
        )
    assert stdout.split()[-1] == "42"
