"""Deduplication diagnostics: duplicate arrival delays and event ID collisions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from tillflow.events import with_payload_fields
from tillflow.functions.payloads import hash_payload
from tillflow.functions.times import DAY, HOUR, MICROS_PER_SECOND, micros_between
from tillflow.functions.totals import sum_counts
from tillflow.operators.copies import deduplicate_with_counts
from tillflow.operators.lookup import lookup
from tillflow.schemas import ARRIVAL_ORDER
from tillflow.sources.tables import read_table
from tillflow.storage import materialize

DEDUP_WINDOWS_SECONDS = (60, HOUR, 6 * HOUR, DAY, 7 * DAY)


def compare_dedup_windows(
    records: DataFrame, windows_seconds: Sequence[int] = DEDUP_WINDOWS_SECONDS
) -> DataFrame:
    """Count the duplicates of parseable payloads that each window catches and misses, measured from the first arrival."""
    parseable_records = with_payload_fields(records).filter("readable")
    arrivals = materialize(
        parseable_records.select(
            hash_payload("record_value").alias("digest"), "broker_time"
        )
    )
    payloads = arrivals.groupBy("digest").agg(
        F.min("broker_time").alias("first_time"), count("*").alias("records")
    )
    duplicated = lookup(
        arrivals, materialize(payloads.filter(col("records") > 1)), ["digest"], "inner"
    )
    delays = deduplicate_with_counts(
        duplicated.select(
            "digest", micros_between("first_time", "broker_time").alias("delay")
        )
    )
    # One zero-delay record per payload is the original, so exclude it from the duplicate count.
    duplicate_count = col("copies") - (col("delay") == 0).cast("int")

    def build_metrics(seconds: int) -> Column:
        is_within_window = col("delay") <= seconds * MICROS_PER_SECOND
        return struct(
            lit(seconds).alias("horizon_seconds"),
            sum_counts(duplicate_count).alias("resends"),
            sum_counts(when(is_within_window, duplicate_count)).alias("caught_resends"),
            sum_counts(when(~is_within_window, duplicate_count)).alias(
                "missed_resends"
            ),
        )

    return delays.agg(array(*map(build_metrics, windows_seconds)).alias("rows")).select(
        inline("rows")
    )


def resend_horizon_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many duplicates would be missed if deduplication state expired after a minute, an hour or longer."""
    return compare_dedup_windows(read_table(spark, data_dir, "event_records"))


def find_event_id_conflicts(records: DataFrame) -> DataFrame:
    """Return event IDs shared by distinct payloads, with the first arrival of both the earliest and the latest payload."""
    events = with_payload_fields(records, "event_id", "event_type").dropna(
        subset=["event_id"]
    )
    payloads = events.groupBy("event_id", hash_payload("record_value")).agg(
        count("*").alias("records"),
        F.min(struct(*ARRIVAL_ORDER, "event_type")).alias("arrival"),
    )
    event_id_stats = payloads.groupBy("event_id").agg(
        count("*").alias("payloads"),
        F.sum("records").alias("records"),
        F.min("arrival").alias("kept"),
        F.max("arrival").alias("lost"),
    )
    arrival_fields = {
        "partition": "partition_no",
        "offset": "record_offset",
        "type": "event_type",
    }
    return event_id_stats.filter(col("payloads") > 1).select(
        "event_id",
        "payloads",
        "records",
        *(
            col(prefix)[field].alias(f"{prefix}_{suffix}")
            for prefix in ("kept", "lost")
            for suffix, field in arrival_fields.items()
        ),
    )


def event_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List event IDs shared by different events, since deduplicating by ID keeps only the first event."""
    return find_event_id_conflicts(read_table(spark, data_dir, "event_records"))
