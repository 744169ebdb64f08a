"""Monitor the streaming conversion join to verify that its state stays bounded and measure the impact of late data.

Spark reports only state entries, combined across both sides and including rows replicated by time bucketing and
salting. The monitor therefore tracks its own counts of buffered views and orders per millisecond, and applies each
batch's watermarks to them the same way the join does to its state.
"""

import json
from collections.abc import Mapping
from contextlib import closing
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_millis, unix_micros, when

from tillflow.events import filter_events, is_event_type
from tillflow.functions.times import floor_div
from tillflow.functions.totals import sum_counts
from tillflow.schemas import (
    CONVERSION_KEY,
    CONVERSION_SECONDS,
    LONG,
    ORDER,
    TEXT,
    TIME,
    VIEW,
    build_schema,
)
from tillflow.sinks.tables import BatchTable
from tillflow.storage import Location
from tillflow.streaming.conversions import conversion_join, join_conversion_pairs
from tillflow.streaming.job import BACKFILL, Setup, StreamJob
from tillflow.streaming.progress import ProgressLog
from tillflow.streaming.runtime import COUNT_STATE_ROWS, stopping

FLUSH_SECONDS = 5

JOIN_SIDES = {"views": VIEW, "orders": ORDER}
ROW_STATUSES = ("held", "released", "late")
COUNTS_SCHEMA = build_schema(
    watermark=TIME,
    conversions=LONG,
    **{
        f"{status}_{side}": LONG
        for status in ("arrived", *ROW_STATUSES)
        for side in JOIN_SIDES
    },
)

# Maps each output column to Spark's state operator metric name.
_STATE_STORE_METRICS = {
    "added_entries": "numRowsUpdated",
    "released_entries": "numRowsRemoved",
    "late_entries": "numRowsDroppedByWatermark",
    "held_entries": "numRowsTotal",
    "state_bytes": "memoryUsedBytes",
}
STATE_METRICS_SCHEMA = build_schema(
    batch_id=LONG, **dict.fromkeys(_STATE_STORE_METRICS, LONG)
)


def store_figures(progress: Mapping) -> list[dict]:
    """Extract state store metrics from one batch's progress report for a ``join_conversion_pairs`` query."""
    (join_operator,) = progress["stateOperators"]
    return [
        {
            "batch_id": progress["batchId"],
            **{
                name: join_operator[metric]
                for name, metric in _STATE_STORE_METRICS.items()
            },
        }
    ]


class JoinStateMonitor:
    """Tracks buffered, evicted and late views and orders per batch for the conversion join at the given checkpoint."""

    def __init__(self, base_dir: Location, checkpoint: Location):
        self.log = BatchTable(base_dir / "state_log", COUNTS_SCHEMA)
        self._held = BatchTable(
            base_dir / "held", build_schema(event_type=TEXT, millis=LONG, records=LONG)
        )
        self._checkpoint = checkpoint

    def book(
        self, input_events: DataFrame, conversion_count: int, batch_id: int
    ) -> None:
        """Record a batch's counts from its views and orders (event_type, event_time). Idempotent on replay."""
        millis, is_new = col("millis"), col("is_new")
        ceil_millis = floor_div(unix_micros("event_time") + 999, 1000).alias("millis")
        new_entries = input_events.select(
            "event_type",
            ceil_millis,
            lit(1).alias("records"),
            lit(True).alias("is_new"),
        )
        # Late rows are dropped using the previous batch's watermark; state is evicted using the current batch's.
        late_watermark = self._watermark(batch_id - 1)
        eviction_watermark = self._watermark(batch_id)
        expiry_millis = millis + when(
            is_event_type(VIEW), CONVERSION_SECONDS * 1000
        ).otherwise(0)
        row_status = (
            when(is_new & (millis <= late_watermark), "late")
            .when(expiry_millis < eviction_watermark, "released")
            .otherwise("held")
        )
        entries = new_entries.unionByName(
            self._held.read_batch(batch_id - 1), allowMissingColumns=True
        )

        buffered_counts = (
            entries.filter(row_status == "held")
            .groupBy("event_type", "millis")
            .agg(F.sum("records").alias("records"))
        )
        self._held.commit(buffered_counts, batch_id)
        conditions = {
            "arrived": is_new,
            **{status: row_status == status for status in ROW_STATUSES},
        }
        count_exprs = (
            sum_counts(
                when(condition & is_event_type(event_type), col("records"))
            ).alias(f"{status}_{side}")
            for status, condition in conditions.items()
            for side, event_type in JOIN_SIDES.items()
        )
        batch_columns = {
            "watermark": timestamp_millis(lit(eviction_watermark)),
            "conversions": lit(conversion_count).cast(LONG),
        }
        self.log.commit(entries.agg(*count_exprs).withColumns(batch_columns), batch_id)

    def _watermark(self, batch_id: int) -> int:
        """Return the watermark in milliseconds. Spark writes it to line 2 of the offset log before the batch runs."""
        if batch_id < 0:
            return 0
        return json.loads(
            (self._checkpoint / f"offsets/{batch_id}").read_bytes().splitlines()[1]
        )["batchWatermarkMs"]


def conversion_state_monitor(
    spark: SparkSession, data_dir: str, setup: Setup = BACKFILL
) -> DataFrame:
    """Log how many views and orders the conversion join buffers, evicts and drops as late in each batch.

    The view and order columns count records with both join keys and a valid event time, regardless of salting.
    The ``_entries`` columns and ``state_bytes`` report state store usage, including replicated rows.
    """
    with StreamJob(spark, data_dir, setup) as job:
        records = job.in_arrival_order(event_types=[VIEW, ORDER], slices=4)
        pairs = join_conversion_pairs(records, crowds=job.crowds(conversion_join))
        required_fields = [*CONVERSION_KEY, "event_time"]
        input_events = (
            filter_events(records, JOIN_SIDES.values(), *required_fields)
            .dropna(subset=required_fields)
            .select("event_type", "event_time")
        )
        query_config = replace(
            job.run(), settings={**job.run().settings, COUNT_STATE_ROWS: "true"}
        )
        conversions_table = BatchTable(job.folder / "conversions", pairs.schema)
        monitor = JoinStateMonitor(job.folder, Location(spark, query_config.checkpoint))

        def write_conversions_and_counts(batch: DataFrame, batch_id: int) -> None:
            is_pair = col("event_type").isNull()
            conversions_table.commit(batch.filter(is_pair), batch_id)
            monitor.book(
                batch.filter(~is_pair),
                conversions_table.read_batch(batch_id).count(),
                batch_id,
            )

        with (
            closing(
                ProgressLog(job.folder / "store_log", STATE_METRICS_SCHEMA)
            ) as progress_log,
            stopping(
                query_config.each_batch(
                    pairs.unionByName(input_events, allowMissingColumns=True),
                    write_conversions_and_counts,
                )
            ) as query,
        ):
            progress_log.watch(query, store_figures)
            # A live query may never terminate, so flush the log periodically.
            while setup.source and not query.awaitTermination(FLUSH_SECONDS):
                progress_log.flush()
            job.feed(query)
        return monitor.log.read().join(
            job.output("store_log", STATE_METRICS_SCHEMA), "batch_id", "left"
        )
