"""Detect conversions: orders placed within 30 seconds of the same customer viewing the same product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, window

from tillflow.events import filter_events
from tillflow.functions.json_text import TIMESTAMP_FORMAT_MILLIS, to_compact_json
from tillflow.operators.intervals import (
    NO_HOT_CELLS,
    HotCells,
    IntervalJoin,
    with_followed_flag,
)
from tillflow.schemas import (
    CONVERSION_KEY,
    CONVERSION_SECONDS,
    CONVERSIONS_TOPIC,
    MESSAGE_SCHEMA,
    ORDER,
    POSITION_COLUMNS,
    VIEW,
)
from tillflow.sinks.tables import BatchTable
from tillflow.storage import cached
from tillflow.streaming.job import BACKFILL, Setup, StreamJob
from tillflow.streaming.timely import select_on_time_events

LATENESS_SECONDS = 5
PAIR_KEY = ("view_partition", "view_offset", "order_partition", "order_offset")


def conversion_join(
    records: DataFrame,
    window_seconds: int = CONVERSION_SECONDS,
    lateness_seconds: int = LATENESS_SECONDS,
) -> IntervalJoin:
    """Build the interval join of views and orders on customer, product and event time."""

    def build_join_side(event_type: str, prefix: str, time_column: str) -> DataFrame:
        events = filter_events(
            records, [event_type], *CONVERSION_KEY, "event_time"
        ).select(
            col("partition_no").alias(f"{prefix}_partition"),
            col("record_offset").alias(f"{prefix}_offset"),
            *CONVERSION_KEY,
            col("event_time").alias(time_column),
        )
        return events.withWatermark(time_column, f"{lateness_seconds} seconds")

    views = build_join_side(VIEW, "view", "view_time")
    orders = build_join_side(ORDER, "order", "event_time")
    return IntervalJoin(
        views, orders, CONVERSION_KEY, ("view_time", "event_time"), window_seconds
    )


def join_conversion_pairs(
    records: DataFrame,
    window_seconds: int = CONVERSION_SECONDS,
    lateness_seconds: int = LATENESS_SECONDS,
    crowds: HotCells = NO_HOT_CELLS,
) -> DataFrame:
    """Return one row per matching view-order pair, with the partition and offset of both records.

    A batch query returns every pair. A stream may miss the pairs of a late record: one that arrives after both a view
    and an order at least ``lateness_seconds`` newer in event time. This watermark lets the stream evict old state.
    """
    pairs = conversion_join(records, window_seconds, lateness_seconds).pairs(crowds)
    return pairs.select(*PAIR_KEY, *CONVERSION_KEY, "event_time", "view_time")


def build_conversion_messages(
    pairs: DataFrame, time_format: str = TIMESTAMP_FORMAT_MILLIS
) -> DataFrame:
    """Build one message per pair for the conversions topic, keyed by a JSON object containing the customer ID."""
    return pairs.select(
        to_compact_json("customer_id").cast("binary").alias("record_key"),
        to_compact_json(*CONVERSION_KEY, "event_time", time_format=time_format)
        .cast("binary")
        .alias("record_value"),
        lit(CONVERSIONS_TOPIC).alias("topic"),
    )


def conversions_stream(
    spark: SparkSession, data_dir: str, setup: Setup = BACKFILL
) -> DataFrame:
    """Detect conversions in the stream, and return the key and value of each published message."""
    with StreamJob(spark, data_dir, setup, writes_records=True) as job:
        records = job.in_arrival_order(event_types=[VIEW, ORDER])
        pairs = join_conversion_pairs(records, crowds=job.crowds(conversion_join))
        job.finish(
            job.run().to_topics(
                build_conversion_messages(pairs), job.sink(CONVERSIONS_TOPIC)
            )
        )
        messages = job.output(CONVERSIONS_TOPIC, MESSAGE_SCHEMA)
    return messages.select(
        col("record_key").cast("string"), col("record_value").cast("string")
    )


def backfill_conversions(
    historical_records: DataFrame, streamed_pairs: DataFrame, backfill_table: BatchTable
) -> DataFrame:
    """Append to ``backfill_table`` the historical pairs that the stream and earlier backfills missed.

    Return all streamed and backfilled pairs, distinguished by the ``repaired`` flag. A backfill can run ahead of
    the stream; a pair that the stream finds later counts as streamed only.
    """
    existing_keys = streamed_pairs.select(*PAIR_KEY).union(
        backfill_table.read().select(*PAIR_KEY)
    )
    with cached(
        join_conversion_pairs(historical_records).join(
            existing_keys, list(PAIR_KEY), "left_anti"
        )
    ) as missing_pairs:
        if missing_pairs.count():
            backfill_table.append(missing_pairs)
    backfilled_pairs = (
        backfill_table.read()
        .drop("batch_id")
        .join(streamed_pairs, list(PAIR_KEY), "left_anti")
    )
    return streamed_pairs.withColumn("repaired", lit(False)).unionByName(
        backfilled_pairs.withColumn("repaired", lit(True))
    )


def conversions_late_repair(
    spark: SparkSession, data_dir: str, setup: Setup = BACKFILL
) -> DataFrame:
    """Stream conversions into a table, backfill the pairs missed due to late data, and count both kinds.

    The backfill reads only records already delivered to the stream, not those still waiting to be replayed.
    """
    with StreamJob(spark, data_dir, setup) as job:
        records = job.in_arrival_order(event_types=[VIEW, ORDER], slices=4)
        streamed_pairs = job.append_all(
            join_conversion_pairs(records, crowds=job.crowds(conversion_join)),
            "conversions/streamed",
        )
        backfill_table = BatchTable(
            job.folder / "conversions/repaired", streamed_pairs.schema
        )
        conversions = backfill_conversions(
            job.delivered(), streamed_pairs, backfill_table
        )
    return conversions.groupBy(*CONVERSION_KEY, "event_time").agg(
        count("*").alias("pairs"),
        count_if(~col("repaired")).alias("streamed_pairs"),
        count_if("repaired").alias("repaired_pairs"),
    )


def _get_finalized_views(
    records: DataFrame, *fields: str, once: bool, crowds: HotCells = NO_HOT_CELLS
) -> DataFrame:
    """Return on-time views with a ``followed`` flag, emitting each when no further order can convert it."""
    views = select_on_time_events(
        records, [VIEW], *CONVERSION_KEY, *fields, once=once
    ).drop("event_type")
    orders = select_on_time_events(records, [ORDER], *CONVERSION_KEY)
    return with_followed_flag(views, orders, CONVERSION_KEY, CONVERSION_SECONDS, crowds)


def find_abandoned_views(
    records: DataFrame, crowds: HotCells = NO_HOT_CELLS
) -> DataFrame:
    """Return on-time views that have non-null customer and product IDs but no matching order."""
    views = _get_finalized_views(
        records, "session_id", "device", once=False, crowds=crowds
    )
    abandoned_views = views.dropna(subset=list(CONVERSION_KEY)).filter(~col("followed"))
    return abandoned_views.select(
        *POSITION_COLUMNS, *CONVERSION_KEY, "session_id", "device", "event_time"
    )


def abandoned_views_stream(
    spark: SparkSession, data_dir: str, setup: Setup = BACKFILL
) -> DataFrame:
    """Emit each product view with no matching order in the next 30 seconds, as soon as that result is final."""
    with StreamJob(spark, data_dir, setup) as job:
        records = job.in_arrival_order(event_types=[VIEW, ORDER], close=True)
        return job.append_all(
            find_abandoned_views(records, job.crowds(conversion_join)),
            "abandoned_views",
        )


def compute_hourly_conversion_rate(records: DataFrame) -> DataFrame:
    """Count deduplicated on-time views and compute their conversion rate per hour and device."""
    hourly_counts = (
        _get_finalized_views(records, "device", once=True)
        .groupBy(window("event_time", "1 hour"), "device")
        .agg(
            count("*").alias("view_count"),
            count_if("followed").alias("converted_views"),
        )
    )
    return hourly_counts.select(
        col("window.start").alias("hour_start"),
        "device",
        "view_count",
        "converted_views",
        (col("converted_views") / col("view_count")).alias("conversion_rate"),
    )


def conversion_rate_hourly_stream(
    spark: SparkSession, data_dir: str, setup: Setup = BACKFILL
) -> DataFrame:
    """Stream the conversion rate per hour and device, appending each window once all its views are finalized."""
    with StreamJob(spark, data_dir, setup) as job:
        records = job.in_arrival_order(event_types=[VIEW, ORDER], close=True)
        return job.append_all(
            compute_hourly_conversion_rate(records), "conversion_rate"
        )
