"""Route the raw event stream to one topic per event type, preserving each record's key, value and partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, when
from pyspark.sql.streaming import StreamingQuery

from tillflow.events import filter_events, with_payload_fields
from tillflow.functions.keys import key_customer, build_partition_and_key
from tillflow.functions.payloads import decode_utf8
from tillflow.schemas import (
    DEAD_LETTER_TOPIC,
    LONG,
    POISON,
    RECORD_SCHEMA,
    REKEYED_TOPIC,
    ROUTES,
    TEXT,
    TOPIC_PARTITIONS,
    UNROUTED_TOPIC,
    build_schema,
)
from tillflow.sinks.tables import VersionedTable
from tillflow.sinks.topics import OrderedTopic, TopicSink
from tillflow.streaming.job import BACKFILL, Setup, StreamJob
from tillflow.streaming.runtime import ZERO_INTERVAL_TRIGGER, Run

# Processing-time trigger interval for each route when it runs continuously.
ROUTE_TRIGGERS = {
    "orders": "5 seconds",
    "payments": ZERO_INTERVAL_TRIGGER,
    "shipments": ZERO_INTERVAL_TRIGGER,
    "views": ZERO_INTERVAL_TRIGGER,
}

COUNTS_SCHEMA = build_schema(topic=TEXT, records=LONG)


def _resolve_destination_topic(routes: Mapping[str, str]) -> Column:
    matches = (
        when(col("event_type") == event_type, topic)
        for topic, event_type in routes.items()
    )
    return coalesce(*matches, lit(UNROUTED_TOPIC))


def route(records: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Select the records routed to the given topics and set their ``topic`` column, in a single pass."""
    routes = {topic: ROUTES[topic] for topic in topics}
    return (
        filter_events(records, routes.values())
        .withColumn("topic", _resolve_destination_topic(routes))
        .select(*RECORD_SCHEMA.names)
    )


def route_all_records(records: DataFrame) -> DataFrame:
    """Add event_type and assign each record one destination: its route, the dead-letter topic, or ``unrouted``."""
    routed = with_payload_fields(records, "event_type").withColumn(
        "topic", _resolve_destination_topic({**ROUTES, DEAD_LETTER_TOPIC: POISON})
    )
    return routed.select("event_type", *RECORD_SCHEMA.names)


def start_counting_router(
    records: DataFrame, sink: TopicSink, counts_table: VersionedTable, query_config: Run
) -> StreamingQuery:
    """Start a query that routes every record and maintains running counts per topic in ``counts_table``.

    File output is counted after the write, which reads only the file footers. For other sinks the batch is cached.
    """
    routed = route_all_records(records)

    def write_and_count(batch: DataFrame, batch_id: int) -> None:
        sink.write_batch(batch, batch_id)
        written = (
            sink.read_back(records.sparkSession, routed.schema, batch_id)
            if sink.writes_files()
            else batch
        )
        combined_counts = counts_table.read_batch(batch_id - 1).unionByName(
            written.select("topic", lit(1).alias("records"))
        )
        counts_table.commit(
            combined_counts.groupBy("topic").agg(F.sum("records").alias("records")),
            batch_id,
        )

    return (
        query_config.write_batches(routed, write_and_count)
        if sink.writes_files()
        else query_config.each_batch(routed, write_and_count)
    )


def _run_route(job: StreamJob, topic: str) -> DataFrame:
    routed = route(job.in_any_order(), [topic])
    job.finish(job.run(pace=ROUTE_TRIGGERS[topic]).to_topics(routed, job.sink(topic)))
    return job.output(topic, RECORD_SCHEMA).select(
        "topic",
        "partition_no",
        col("record_offset").alias("source_offset"),
        decode_utf8("record_key").alias("record_key"),
        decode_utf8("record_value").alias("record_value"),
    )


def route_orders_stream(
    spark: SparkSession, data_dir: str, setup: Setup = BACKFILL
) -> DataFrame:
    """Route order events to the orders topic and return the topic's contents."""
    with StreamJob(spark, data_dir, setup, writes_records=True) as job:
        return _run_route(job, "orders")


def route_payments_stream(
    spark: SparkSession, data_dir: str, setup: Setup = BACKFILL
) -> DataFrame:
    """Route payment events to the payments topic and return the topic's contents."""
    with StreamJob(spark, data_dir, setup, writes_records=True) as job:
        return _run_route(job, "payments")


def route_shipments_stream(
    spark: SparkSession, data_dir: str, setup: Setup = BACKFILL
) -> DataFrame:
    """Route shipment events to the shipments topic and return the topic's contents."""
    with StreamJob(spark, data_dir, setup, writes_records=True) as job:
        return _run_route(job, "shipments")


def route_views_stream(
    spark: SparkSession, data_dir: str, setup: Setup = BACKFILL
) -> DataFrame:
    """Route product view events to the views topic and return the topic's contents."""
    with StreamJob(spark, data_dir, setup, writes_records=True) as job:
        return _run_route(job, "views")


def _route_and_count(job: StreamJob) -> tuple[DataFrame, DataFrame]:
    records = job.in_any_order()
    counts_table = VersionedTable(job.folder / "counts", COUNTS_SCHEMA)
    job.finish(
        start_counting_router(records, job.sink("routed"), counts_table, job.run())
    )
    return (
        job.output("routed", route_all_records(records).schema),
        counts_table.current(),
    )


def route_all_stream(
    spark: SparkSession, data_dir: str, setup: Setup = BACKFILL
) -> DataFrame:
    """Route every record to exactly one of six topics, dropping none, and return each record's destination."""
    with StreamJob(spark, data_dir, setup, writes_records=True) as job:
        routed, _ = _route_and_count(job)
    return routed.select(
        "partition_no",
        col("record_offset").alias("source_offset"),
        "topic",
        "event_type",
        octet_length("record_value").cast("long").alias("value_bytes"),
    )


def route_counts_stream(
    spark: SparkSession, data_dir: str, setup: Setup = BACKFILL
) -> DataFrame:
    """Route every record and return the router's running count per topic, for reconciliation with the source."""
    with StreamJob(spark, data_dir, setup, writes_records=True) as job:
        _, counts = _route_and_count(job)
    return counts


def rekey(records: DataFrame, topic: str, partitions: int) -> DataFrame:
    """Rekey records for ``topic`` with a normalized customer key, taken from the payload or else the original key."""
    passthrough_columns = ("record_value", "broker_time", "timestamp_type")
    with_customer = with_payload_fields(records, "customer_id").select(
        col("partition_no").alias("source_partition"),
        col("record_offset").alias("source_offset"),
        coalesce("customer_id", key_customer("record_key")).alias("customer"),
        *passthrough_columns,
    )
    partition_and_key = build_partition_and_key(
        col("customer"), col("source_offset"), partitions
    )
    return with_customer.select(
        "source_partition",
        "source_offset",
        *partition_and_key,
        *passthrough_columns,
        lit(topic).alias("topic"),
    )


def _infer_partition_count(records: DataFrame) -> int:
    return records.agg(F.max("partition_no") + 1).first()[0] or TOPIC_PARTITIONS


def rekey_events_stream(
    spark: SparkSession,
    data_dir: str,
    setup: Setup = BACKFILL,
    partitions: int | None = None,
) -> DataFrame:
    """Rekey the raw stream so that each customer maps to one partition, and return the rekeyed records.

    Any job can consume the output topic: offsets increase in arrival order, and file output preserves arrival times.
    The partition count is fixed on the first run, to ``partitions`` if given and otherwise to that of the source.
    """
    with StreamJob(spark, data_dir, setup, writes_records=True) as job:
        pinned_partitions = (job.folder / "partitions").remember(
            lambda: partitions or _infer_partition_count(job.stored())
        )
        if partitions not in (None, pinned_partitions):
            raise ValueError(
                f"the copy has {pinned_partitions} partitions; another number would split its customers"
            )
        records = rekey(
            job.in_arrival_order(strict=False), REKEYED_TOPIC, pinned_partitions
        )
        sort_columns = ("broker_time", "source_partition", "source_offset")
        rekeyed_topic = OrderedTopic(
            job.sink(REKEYED_TOPIC), job.folder / "lengths", sort_columns
        )
        job.finish(job.run().write_batches(records, rekeyed_topic.append))
        return job.output(REKEYED_TOPIC, records.schema).select(
            "source_partition",
            "source_offset",
            "partition_no",
            decode_utf8("record_key").alias("record_key"),
            octet_length("record_value").cast("long").alias("value_bytes"),
        )
