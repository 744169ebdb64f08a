"""Stream topics for inspection, showing each record in full, decoded and pretty-printed under its partition and offset."""

import logging
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    try_validate_utf8,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillflow.events import with_payload_fields
from tillflow.functions.json_text import pretty_print_json
from tillflow.functions.keys import format_partition_offset
from tillflow.functions.payloads import decode_utf8
from tillflow.operators.lookup import lookup
from tillflow.plans.topics import get_offset_ranges
from tillflow.schemas import DEAD_LETTER_TOPIC, PARTITION_COLUMNS, POSITION_COLUMNS
from tillflow.sinks.tables import publish
from tillflow.sinks.topics import TopicSink
from tillflow.streaming.consumers import resolve_start_offsets
from tillflow.streaming.job import BACKFILL, Setup, StreamJob
from tillflow.streaming.runtime import Run

logger = logging.getLogger(__name__)


def format_records(records: DataFrame) -> DataFrame:
    """Format each record as a ``heading`` and a ``body`` of pretty-printed JSON, falling back to text and then hex."""
    value = col("record_value")
    default_heading = format_string("partition=%d offset=%d", *POSITION_COLUMNS)
    heading = when(
        col("topic") == DEAD_LETTER_TOPIC, format_partition_offset(*POSITION_COLUMNS)
    ).otherwise(default_heading)
    fallback_body = coalesce(try_validate_utf8(value.cast("string")), F.hex(value))
    body = when(col("readable"), pretty_print_json(decode_utf8(value))).otherwise(
        fallback_body
    )
    return with_payload_fields(records).select(
        "topic",
        *POSITION_COLUMNS,
        heading.alias("heading"),
        "readable",
        body.alias("body"),
    )


def start_inspector(
    records: DataFrame, sink: TopicSink, query_config: Run
) -> StreamingQuery:
    """Append the formatted records to files, or print them. Unlike Spark's console sink, this prints every row."""

    def print_batch(batch: DataFrame, batch_id: int) -> None:
        for record in batch.orderBy("topic", *POSITION_COLUMNS).toLocalIterator():
            print(f"{record.topic} {record.heading}\n{record.body or ''}\n", flush=True)

    if sink.format == "kafka":
        raise ValueError("records are shown on the console or in files, not in a topic")
    formatted = format_records(records)
    return (
        query_config.to_topics(formatted, sink)
        if sink.writes_files()
        else query_config.each_batch(formatted, print_batch)
    )


def _read_from_start_offsets(
    job: StreamJob, policies: Mapping[str, str], moment: datetime
) -> DataFrame:
    """Stream each topic from its start offsets, which are persisted so that they stay the same across restarts."""

    def get_start_offsets(topic: str) -> DataFrame:
        location = job.folder / f"start_positions/{topic}"
        snapshot = job.stored("downstream_records")
        location.create_once(
            resolve_start_offsets(
                snapshot.filter(col("topic") == topic), policies[topic], moment
            ).write.parquet
        )
        return job.spark.read.parquet(location.path).withColumn("topic", lit(topic))

    records = job.in_any_order("downstream_records").filter(
        col("topic").isin(*policies)
    )
    joined = lookup(
        records,
        reduce(DataFrame.union, map(get_start_offsets, policies)),
        PARTITION_COLUMNS,
    )
    return joined.filter(
        col("start_offset").isNull() | (col("record_offset") >= col("start_offset"))
    )


def topic_inspector_stream(
    spark: SparkSession,
    data_dir: str,
    setup: Setup = BACKFILL,
    topics: str = f"orders:earliest,views:latest,{DEAD_LETTER_TOPIC}:latest",
    moment: datetime = datetime(2026, 2, 27, tzinfo=UTC),
) -> DataFrame:
    """Stream topics, show each decoded record under its partition and offset, and report offset ranges on shutdown.

    ``topics`` lists each topic with its start offset policy; "latest" starts after the records that arrived before
    ``moment``. The report is logged and written to the ``offsets`` table in work_dir. Consumer group offsets are unaffected.
    """
    policies = {
        name: policy or "earliest"
        for name, _, policy in (spec.partition(":") for spec in topics.split(","))
    }
    with StreamJob(spark, data_dir, setup, writes_records=True) as job:
        records = _read_from_start_offsets(job, policies, moment)
        query = start_inspector(records, job.sink("shown"), job.run())
        try:
            job.finish(query)
        finally:
            offsets = get_offset_ranges(
                job.stored("downstream_records").filter(col("topic").isin(*policies))
            )
            for partition in (
                publish(offsets, job.folder / "offsets")
                .orderBy(*PARTITION_COLUMNS)
                .toLocalIterator()
            ):
                logger.info(
                    "%s partition %s: oldest offset %s, next offset %s, %s messages",
                    *partition[:5],
                )
        return job.output("shown", format_records(records).schema)
