"""Topic consumers: independent consumer groups, starting offset policies and rate limiting."""

import math
from contextlib import ExitStack
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length, when
from pyspark.sql.streaming import StreamingQuery

from tillflow.events import with_payload_fields
from tillflow.functions.totals import sum_counts
from tillflow.operators.lookup import lookup
from tillflow.schemas import LONG, POSITION_COLUMNS, RECORD_SCHEMA, build_schema
from tillflow.sinks.tables import BatchTable
from tillflow.sinks.topics import TopicSink
from tillflow.sources.backlog import CappedSlicing
from tillflow.sources.topics import START_POLICIES
from tillflow.storage import Location
from tillflow.streaming.job import BACKFILL, Setup, StreamJob
from tillflow.streaming.runtime import Run, stopping

# Maps each consumer group to the topic it subscribes to.
CONSUMER_GROUPS = {
    "CG-A": "orders",
    "CG-B": "orders",
    "CG-C": "payments",
    "CG-D": "payments",
    "CG-E": "shipments",
    "CG-F": "shipments",
}

START_OFFSETS_SCHEMA = build_schema(partition_no=LONG, start_offset=LONG)


def start_consumer(
    records: DataFrame, topic: str, sink: TopicSink, query_config: Run
) -> StreamingQuery:
    """Append one topic's undecoded records to ``sink``. The query's checkpoint tracks this consumer's own offsets."""
    if sink.format == "kafka":
        raise ValueError(
            f"a consumer of {topic} would write back into that topic; give it files or the console"
        )
    return query_config.to_topics(records.filter(col("topic") == topic), sink)


def orders_readback_stream(
    spark: SparkSession, data_dir: str, setup: Setup = BACKFILL
) -> DataFrame:
    """Read the orders topic from the earliest offsets, and return each record with its key and value hex-encoded."""
    with StreamJob(spark, data_dir, setup, writes_records=True) as job:
        job.finish(
            start_consumer(
                job.in_any_order("downstream_records"),
                "orders",
                job.sink("readback"),
                job.run(),
            )
        )
        return job.output("readback", RECORD_SCHEMA).select(
            "topic",
            *POSITION_COLUMNS,
            "broker_time",
            "timestamp_type",
            F.hex("record_key").alias("key_hex"),
            F.hex("record_value").alias("value_hex"),
        )


def consumer_group_fanout_stream(
    spark: SparkSession,
    data_dir: str,
    setup: Setup = BACKFILL,
    paused_group: str = "CG-B",
) -> DataFrame:
    """Consume orders, payments and shipments with two independent groups each, and summarize what each group read.

    In a backfill, ``paused_group`` is stopped after the first batch and restarted only when the others have
    finished. With a live source, all groups keep consuming until the job is stopped.
    """
    with StreamJob(
        spark, data_dir, setup, writes_records=True
    ) as job, ExitStack() as stack:
        records = job.in_arrival_order("downstream_records", strict=False)

        def start_group(group: str) -> StreamingQuery:
            query = start_consumer(
                records, CONSUMER_GROUPS[group], job.sink(group), job.run(group)
            )
            return stack.enter_context(stopping(query))

        consumers = {group: start_group(group) for group in CONSUMER_GROUPS}
        job.feed(*consumers.values(), batches=1)
        consumers.pop(paused_group).stop()
        job.feed(*consumers.values())
        job.feed(start_group(paused_group))
        outputs = [
            job.output(group, RECORD_SCHEMA).withColumn("group_id", lit(group))
            for group in CONSUMER_GROUPS
        ]

    consumed_records = reduce(DataFrame.union, outputs)
    return consumed_records.groupBy("group_id", "partition_no", "topic").agg(
        count("*").alias("records"),
        sum_counts(octet_length("record_value")).alias("value_bytes"),
        F.min("record_offset").alias("first_offset"),
        (F.max("record_offset") + 1).alias("next_offset"),
    )


def resolve_start_offsets(
    stored_records: DataFrame, policy: str, moment: datetime
) -> DataFrame:
    """Return the starting offset in each partition of one topic for a consumer that subscribes at ``moment``."""
    if policy not in START_POLICIES:
        raise ValueError(f"policy must be one of {START_POLICIES}, not {policy!r}")
    start_offset = F.min("record_offset")
    if policy == "latest":
        start_offset = coalesce(
            F.max(when(col("broker_time") < moment, col("record_offset"))) + 1,
            start_offset,
        )
    return stored_records.groupBy("partition_no").agg(
        start_offset.alias("start_offset")
    )


def subscribe(
    stream: DataFrame,
    stored_records: DataFrame,
    offsets_dir: Location,
    policy: str,
    moment: datetime,
) -> DataFrame:
    """Filter one topic's stream to records at or after the starting offsets, adding a ``start_offset`` column.

    The offsets are resolved from ``stored_records`` on the first call and persisted in ``offsets_dir``, so they
    stay fixed across restarts. Partitions that appear later are read from the beginning.
    """
    offsets_dir.create_once(
        resolve_start_offsets(stored_records, policy, moment).write.parquet
    )
    offsets_df = stream.sparkSession.read.schema(START_OFFSETS_SCHEMA).parquet(
        offsets_dir.path
    )
    start_offset = col("start_offset")
    return lookup(stream, offsets_df, ["partition_no"]).filter(
        start_offset.isNull() | (col("record_offset") >= start_offset)
    )


def views_tail_stream(
    spark: SparkSession,
    data_dir: str,
    setup: Setup = BACKFILL,
    policy: str = "latest",
    moment: datetime = datetime(2026, 2, 27, tzinfo=UTC),
) -> DataFrame:
    """Subscribe to the views topic at ``moment`` and, by default, return only the records appended from then on."""
    with StreamJob(spark, data_dir, setup) as job:
        is_views_topic = col("topic") == "views"
        stream = job.in_any_order("downstream_records")
        stored_records = job.table("downstream_records")
        views = subscribe(
            stream.filter(is_views_topic),
            stored_records.filter(is_views_topic),
            job.folder / "start_positions",
            policy,
            moment,
        )
        fields = ("customer_id", "product_id", "session_id", "device", "event_time")
        return job.append_all(
            with_payload_fields(views, *fields).select(
                *POSITION_COLUMNS, "start_offset", *fields
            ),
            "views_tail",
        )


def rate_limited_catchup_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch_cap: int | None = None,
) -> DataFrame:
    """Consume the raw topic's backlog in rate-limited batches, and return each record's batch number.

    ``batch_cap`` limits the records per batch. It defaults to an eighth of the backlog, with a minimum of 5.
    """
    with StreamJob(spark, data_dir, Setup(work_dir)) as job:
        if batch_cap is None:
            batch_cap = max(5, math.ceil(job.table("event_records").count() / 8))
        events = with_payload_fields(
            job.replay_by(CappedSlicing(batch_cap)).stream(), "event_type"
        ).select(*POSITION_COLUMNS, "event_type")
        output_table = BatchTable(job.folder / "delivered", events.schema)
        job.finish(job.run().write_batches(events, output_table.commit))
    return output_table.read().withColumnRenamed("batch_id", "batch_no")
