"""Sessionize each customer's views and orders into visits that end after 30 minutes of inactivity.

A session window would collect a visit's products in one state row and its events in one task, and the shared
guest account's visit never closes. Instead, open visits are carried between batches as regular rows, one per
visit and product, and visit boundaries are computed from 30-minute aggregates rather than individual events.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from tillflow.events import is_event_type
from tillflow.functions.times import MICROS_PER_SECOND, micros_between, time_bucket
from tillflow.operators.lookup import lookup
from tillflow.schemas import FLAG, LONG, ORDER, TEXT, TIME, VIEW, build_schema
from tillflow.sinks.tables import BatchTable
from tillflow.storage import Location, cached
from tillflow.streaming.job import BACKFILL, Setup, StreamJob
from tillflow.streaming.runtime import Run
from tillflow.streaming.timely import ON_TIME_TOLERANCE_SECONDS, select_on_time_events

IDLE_TIMEOUT_SECONDS = 30 * 60

_VISIT_FIELDS = {"customer_id": TEXT, "visit_start": TIME, "visit_end": TIME}
_COUNT_FIELDS = {"view_count": LONG, "order_count": LONG}


def compute_visit_boundaries(segments: DataFrame, idle_seconds: int) -> DataFrame:
    """Return the enclosing visit's start and end for each customer and time bucket in which a segment starts.

    A segment is part of one visit: a single event or a partially aggregated visit. Segments that start in the same
    bucket always share a visit, so the window functions process one row per bucket, however active the customer is.
    """
    buckets = segments.groupBy(
        "customer_id", time_bucket("visit_start", idle_seconds).alias("slot")
    ).agg(F.min("visit_start").alias("first"), F.max("visit_end").alias("last"))
    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    gap_micros = micros_between(
        F.max("last").over(customer_window.rowsBetween(Window.unboundedPreceding, -1)),
        "first",
    )
    new_visit_start = when(
        gap_micros.isNull() | (gap_micros > idle_seconds * MICROS_PER_SECOND),
        col("first"),
    )
    with_visit_start = buckets.withColumn("opens", new_visit_start).withColumn(
        "visit_start", F.max("opens").over(customer_window)
    )
    visit_end = F.max("last").over(Window.partitionBy("customer_id", "visit_start"))
    return with_visit_start.select(
        "customer_id", "slot", "visit_start", visit_end.alias("visit_end")
    )


class VisitTable:
    """Incrementally maintained table of visits. Each batch processes only its own events and the open visits."""

    def __init__(self, base_dir: Location, idle_seconds: int = IDLE_TIMEOUT_SECONDS):
        visit_schema = build_schema(
            **_VISIT_FIELDS, **_COUNT_FIELDS, distinct_products=LONG, is_open=FLAG
        )
        self._idle_seconds = idle_seconds
        self._borders = BatchTable(
            base_dir / "borders", build_schema(**_VISIT_FIELDS, slot=LONG)
        )
        self._open = BatchTable(
            base_dir / "open",
            build_schema(**_VISIT_FIELDS, product_id=TEXT, **_COUNT_FIELDS),
        )
        self._visits = BatchTable(base_dir / "visits", visit_schema)

    def add(self, events: DataFrame, batch_id: int) -> None:
        """Merge the next batch of on-time events. Batch IDs are sequential from 0. Idempotent on replay."""
        segments = events.select(
            "customer_id",
            col("event_time").alias("visit_start"),
            col("event_time").alias("visit_end"),
            "product_id",
            is_event_type(VIEW).cast("long").alias("view_count"),
            is_event_type(ORDER).cast("long").alias("order_count"),
        ).unionByName(self._open.read_batch(batch_id - 1))
        self._borders.commit(
            compute_visit_boundaries(segments, self._idle_seconds), batch_id
        )
        boundaries = self._borders.read_batch(batch_id)

        # Events in later batches can lag the maximum event time by at most twice the on-time tolerance.
        max_event_micros = (
            boundaries.agg(F.max(unix_micros("visit_end"))).first()[0] or 0
        )
        is_open = (
            unix_micros("visit_end")
            >= max_event_micros
            - (2 * ON_TIME_TOLERANCE_SECONDS + self._idle_seconds) * MICROS_PER_SECOND
        )
        count_exprs = [F.sum(name).alias(name) for name in _COUNT_FIELDS]
        bucketed_segments = segments.withColumn(
            "slot", time_bucket("visit_start", self._idle_seconds)
        ).drop("visit_start", "visit_end")
        product_counts = (
            lookup(bucketed_segments, boundaries, ["customer_id", "slot"])
            .groupBy(*_VISIT_FIELDS, "product_id")
            .agg(*count_exprs)
        )
        with cached(product_counts):
            visits = product_counts.groupBy(*_VISIT_FIELDS).agg(
                *count_exprs, count("product_id").alias("distinct_products")
            )
            self._open.commit(product_counts.filter(is_open), batch_id)
            self._visits.commit(visits.withColumn("is_open", is_open), batch_id)

    def read(self) -> DataFrame:
        """Return closed visits from all batches and open visits from the latest batch."""
        batch_ids = self._visits.batch_ids()
        is_current = ~col("is_open") | (col("batch_id") == max(batch_ids, default=0))
        return (
            self._visits.read(batch_ids).filter(is_current).drop("is_open", "batch_id")
        )


def start_sessionization(
    records: DataFrame, visit_table: VisitTable, query_config: Run
) -> StreamingQuery:
    """Start a query that updates ``visit_table`` from a stream's deduplicated, on-time views and orders."""
    events = select_on_time_events(
        records, [VIEW, ORDER], "customer_id", "product_id", once=True
    )
    return query_config.each_batch(
        events.dropna(subset=["customer_id"]), visit_table.add
    )


def browse_sessions_stream(
    spark: SparkSession, data_dir: str, setup: Setup = BACKFILL
) -> DataFrame:
    """Sessionize the stream of views and orders into per-customer visits with a 30-minute inactivity gap."""
    with StreamJob(spark, data_dir, setup) as job:
        visit_table = VisitTable(job.folder / "visits")
        job.finish(
            start_sessionization(
                job.in_arrival_order(event_types=[VIEW, ORDER]), visit_table, job.run()
            )
        )
    return visit_table.read()
