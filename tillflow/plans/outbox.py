"""Publish typed events from the shop's outbox table to the raw topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, when

from tillflow.functions.json_text import to_ascii_json_object
from tillflow.functions.keys import build_partition_and_key
from tillflow.functions.times import format_iso_timestamp
from tillflow.schemas import (
    BYTES,
    EVENTS_TOPIC,
    LONG,
    TEXT,
    TOPIC_PARTITIONS,
    build_schema,
)
from tillflow.sinks.tables import BatchTable
from tillflow.sinks.topics import OrderedTopic, TopicSink
from tillflow.sources.tables import read_table
from tillflow.storage import Location, resolve_work_folder

SENT_SCHEMA = build_schema(
    outbox_no=LONG, partition_no=LONG, record_key=BYTES, record_value=BYTES, topic=TEXT
)


def encode_events(outbox: DataFrame, partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """Encode each distinct outbox row as a JSON record keyed by customer, omitting null columns."""
    amount = col("amount")
    events = outbox.distinct().withColumns(
        {
            "event_time": format_iso_timestamp("event_time"),
            "amount": when(F.abs(amount) < float("inf"), amount),
        }
    )
    return events.select(
        "outbox_no",
        *build_partition_and_key(col("customer_id"), col("outbox_no"), partitions),
        to_ascii_json_object(*events.drop("outbox_no").columns)
        .cast("binary")
        .alias("record_value"),
        lit(EVENTS_TOPIC).alias("topic"),
    )


class OutboxProducer:
    """Publishes each outbox row once to a sink's raw topic, ordered by ``outbox_no`` within each partition.

    Each batch is persisted to ``sent`` before it is written to the sink, so a retry resends exactly the same batch.
    Delivery is exactly-once for file sinks and at-least-once for Kafka. Without a sink, ``sent`` acts as the topic.
    """

    def __init__(
        self,
        folder: Location,
        sink: TopicSink | None,
        partitions: int = TOPIC_PARTITIONS,
    ):
        self.sent = BatchTable(folder / EVENTS_TOPIC, SENT_SCHEMA)
        self._topic = (
            OrderedTopic(sink, folder / "lengths", ["outbox_no"]) if sink else None
        )
        self._confirmed = folder / "confirmed"
        self._partitions = partitions

    def unsent(self, outbox: DataFrame) -> DataFrame:
        return outbox.join(self.sent.read(), "outbox_no", "left_anti")

    def send(self, outbox: DataFrame) -> None:
        """Send the rows that have not been sent before."""
        last_batch_id = self.sent.append(
            encode_events(self.unsent(outbox), self._partitions)
        )
        if self._topic:
            timestamp_columns = {
                "broker_time": current_timestamp(),
                "timestamp_type": lit(0),
            }
            for batch_id in range(len(self._confirmed.names()), last_batch_id + 1):
                self._topic.append(
                    self.sent.read_batch(batch_id).withColumns(timestamp_columns),
                    batch_id,
                )
                (self._confirmed / str(batch_id)).make_folder()


def publish_outbox_events(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    partitions: int = TOPIC_PARTITIONS,
    sink: TopicSink | None = None,
) -> DataFrame:
    """Publish the outbox to the raw events topic as keyed JSON and return all sent records with string keys and values.

    Later runs with the same ``work_dir`` publish only newly queued rows.
    """
    producer = OutboxProducer(resolve_work_folder(spark, work_dir), sink, partitions)
    producer.send(read_table(spark, data_dir, "outbox_events"))
    return producer.sent.read().select(
        "outbox_no",
        "topic",
        "partition_no",
        col("record_key").cast("string"),
        col("record_value").cast("string"),
    )
