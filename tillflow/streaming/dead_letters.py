"""Route poison records to the dead-letter topic, recording the source partition and offset of each."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from tillflow.events import filter_events, with_payload_fields
from tillflow.functions.json_text import TIMESTAMP_FORMAT_MILLIS, to_compact_json
from tillflow.functions.payloads import decode_utf8
from tillflow.schemas import DEAD_LETTER_TOPIC, MESSAGE_SCHEMA, POISON
from tillflow.sinks.topics import TopicSink
from tillflow.streaming.job import BACKFILL, Setup, StreamJob
from tillflow.streaming.runtime import Run

logger = logging.getLogger(__name__)


def build_dead_letters(
    records: DataFrame, time_format: str = TIMESTAMP_FORMAT_MILLIS
) -> DataFrame:
    """Build one dead-letter message per poison record, keyed by the raw customer ID."""
    topic = lit(DEAD_LETTER_TOPIC).alias("topic")
    payload = to_compact_json(
        "event_type",
        "event_time",
        "customer_id",
        current_timestamp().alias("processing_time"),
        topic,
        col("partition_no").alias("partition"),
        col("record_offset").alias("offset"),
        time_format=time_format,
    )
    return filter_events(records, [POISON], "event_time", "customer_id").select(
        col("customer_id").cast("binary").alias("record_key"),
        payload.cast("binary").alias("record_value"),
        topic,
    )


def start_dead_letters(
    records: DataFrame, sink: TopicSink, query_config: Run
) -> StreamingQuery:
    """Start a query that logs each batch's poison record count and writes any dead-letter messages to ``sink``."""

    def write_dead_letters(messages: DataFrame, batch_id: int) -> None:
        poison_count = messages.count()
        logger.info("batch %d holds %d poison records", batch_id, poison_count)
        if poison_count:
            sink.write_batch(messages, batch_id)

    return query_config.each_batch(build_dead_letters(records), write_dead_letters)


def poison_dlq_stream(
    spark: SparkSession, data_dir: str, setup: Setup = BACKFILL
) -> DataFrame:
    """Write a dead-letter message per poison record, and return each message's raw text and parsed fields."""
    with StreamJob(spark, data_dir, setup, writes_records=True) as job:
        job.finish(
            start_dead_letters(
                job.in_any_order(), job.sink(DEAD_LETTER_TOPIC), job.run()
            )
        )
        fields = ("topic", "event_type", "customer_id", "event_time", "processing_time")
        messages = job.output(DEAD_LETTER_TOPIC, MESSAGE_SCHEMA).drop("topic")
    return with_payload_fields(messages, "partition", "offset", *fields).select(
        col("partition").alias("source_partition"),
        col("offset").alias("source_offset"),
        decode_utf8("record_key").alias("record_key"),
        decode_utf8("record_value").alias("record_value"),
        *fields,
    )
