"""End-to-end event pipeline that runs the outbox producer, router and consumers concurrently."""

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillflow.events import with_payload_fields
from tillflow.functions.payloads import decode_utf8
from tillflow.plans.outbox import OutboxProducer
from tillflow.schemas import EVENTS_TOPIC, POSITION_COLUMNS, RECORD_SCHEMA
from tillflow.sinks.topics import TopicSink
from tillflow.sources.replay import catch_up
from tillflow.sources.tables import read_table
from tillflow.storage import Location, resolve_work_folder
from tillflow.streaming.consumers import CONSUMER_GROUPS, start_consumer
from tillflow.streaming.routing import route_all_records
from tillflow.streaming.runtime import Run, stopping


def outbox_to_consumers_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    instalments: int = 2,
    paused_group: str = "CG-B",
    sink: TopicSink | None = None,
) -> DataFrame:
    """Publish the outbox in batches while the router and six consumer groups run, and return the consumed records.

    ``sink`` holds the raw and routed topics; by default, folders in work_dir are used instead of broker topics.
    ``paused_group`` stops after the first of the ``instalments`` batches and restarts after the last. Rerunning with
    the same ``work_dir`` resumes with the rows queued since the previous run.
    """
    if instalments < 1:
        raise ValueError("instalments must be at least 1")
    outbox = read_table(spark, data_dir, "outbox_events")
    folder = resolve_work_folder(spark, work_dir)
    topic_sink = sink or TopicSink(path=(folder / "topics").path)
    raw_sink = topic_sink.for_query(EVENTS_TOPIC)
    routed_sink = topic_sink.for_query("routed")
    group_sinks = {
        group: TopicSink(path=(folder / "received" / group).path)
        for group in CONSUMER_GROUPS
    }
    if raw_sink.writes_files():
        Location(spark, raw_sink.path).make_folder()

    producer = OutboxProducer(folder / "producer", raw_sink)
    probabilities = [(i + 1) / instalments for i in range(instalments - 1)]
    upper_bounds = (
        producer.unsent(outbox).approxQuantile("outbox_no", probabilities, 0.01)
        if probabilities
        else []
    )
    first_batch, *remaining_batches = [
        *(outbox.filter(col("outbox_no") <= bound) for bound in upper_bounds),
        outbox,
    ]

    with ExitStack() as stack:

        def build_query_config(name: str) -> Run:
            return Run((folder / "checkpoints" / name).path)

        def start_group(group: str) -> StreamingQuery:
            topic = CONSUMER_GROUPS[group]
            query = start_consumer(
                routed_sink.as_source(topic).stream(spark),
                topic,
                group_sinks[group],
                build_query_config(group),
            )
            return stack.enter_context(stopping(query))

        routed_records = route_all_records(
            raw_sink.as_source(EVENTS_TOPIC).stream(spark)
        ).drop("event_type")
        router_query = stack.enter_context(
            stopping(
                build_query_config("router").to_topics(routed_records, routed_sink)
            )
        )
        group_queries = {group: start_group(group) for group in CONSUMER_GROUPS}
        producer.send(first_batch)
        catch_up([router_query, *group_queries.values()])
        group_queries.pop(paused_group).stop()
        for batch in remaining_batches:
            producer.send(batch)
            catch_up([router_query, *group_queries.values()])
        catch_up([start_group(paused_group)])

    consumed_dfs = (
        group_sinks[group]
        .read_back(spark, RECORD_SCHEMA)
        .withColumn("group_id", lit(group))
        for group in group_sinks
    )
    fields = ("event_id", "event_time", "order_id", "customer_id")
    decoded = with_payload_fields(reduce(DataFrame.union, consumed_dfs), *fields)
    return decoded.select(
        "group_id",
        "topic",
        *POSITION_COLUMNS,
        decode_utf8("record_key").alias("record_key"),
        *fields
    )
