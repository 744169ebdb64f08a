"""Ingestion jobs for the raw stream: archiving, validation, deduplication and data quality monitoring."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    sha2,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tillflow.events import HEADER_FIELDS, is_event_type, with_payload_fields
from tillflow.functions.times import to_utc_date
from tillflow.schemas import (
    ARRIVAL_ORDER,
    EVENT_FIELDS,
    ORDER,
    PAYMENT,
    POISON,
    POSITION_COLUMNS,
    SHIPMENT,
    VIEW,
)
from tillflow.sinks.tables import BatchTable
from tillflow.storage import materialize
from tillflow.streaming.job import BACKFILL, Setup, StreamJob
from tillflow.streaming.runtime import Run, stopping

# Map each id field and numeric field to the event types that require it.
REQUIRED_ID_FIELDS = {
    "event_id": tuple(EVENT_FIELDS),
    "customer_id": tuple(EVENT_FIELDS),
    "product_id": (VIEW, ORDER),
    "order_id": (ORDER, PAYMENT, SHIPMENT),
}
REQUIRED_NUMERIC_FIELDS = {"amount": (ORDER, PAYMENT), "quantity": (ORDER,)}


def build_archive_rows(records: DataFrame) -> DataFrame:
    """Add the header fields and UTC arrival date to every record, preserving its raw bytes."""
    return (
        with_payload_fields(records, *HEADER_FIELDS)
        .drop("readable")
        .withColumn("arrival_date", to_utc_date("broker_time"))
    )


def event_archive_stream(
    spark: SparkSession, data_dir: str, setup: Setup = BACKFILL
) -> DataFrame:
    """Archive the raw stream by arrival date, restarting the query once, and return the archive with checksums."""
    with StreamJob(spark, data_dir, setup) as job:
        archive_rows = build_archive_rows(job.in_arrival_order(strict=False))
        for max_batches in (1, None):
            with stopping(
                job.run().to_table(
                    archive_rows, job.folder / "archive", partition_by=["arrival_date"]
                )
            ) as query:
                job.feed(query, batches=max_batches)
        return job.output("archive", archive_rows.schema).select(
            *POSITION_COLUMNS,
            "broker_time",
            "arrival_date",
            *HEADER_FIELDS,
            sha2("record_key", 256).alias("key_sha256"),
            sha2("record_value", 256).alias("value_sha256"),
        )


def _rejection_reason() -> Column:
    missing_id = (
        is_event_type(*types) & (coalesce(name, lit("")) == "")
        for name, types in REQUIRED_ID_FIELDS.items()
    )
    missing_number = (
        is_event_type(*types) & col(name).isNull()
        for name, types in REQUIRED_NUMERIC_FIELDS.items()
    )
    return (
        when(~col("readable"), "UNREADABLE")
        .when(is_event_type(POISON), "POISON")
        .when(
            col("event_type").isNull() | ~is_event_type(*EVENT_FIELDS), "UNKNOWN_TYPE"
        )
        .when(col("event_time").isNull(), "BAD_TIME")
        .when(reduce(or_, missing_id), "MISSING_ID")
        .when(reduce(or_, missing_number), "BAD_NUMBER")
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Add ``event_type``, the first matching rejection ``reason`` and the resulting ``verdict`` to every record."""
    parsed = with_payload_fields(
        records,
        "event_type",
        "event_time",
        *REQUIRED_ID_FIELDS,
        *REQUIRED_NUMERIC_FIELDS,
    )
    validated = parsed.select(
        *records.columns, "event_type", _rejection_reason().alias("reason")
    )
    return validated.withColumn(
        "verdict", when(col("reason").isNull(), "accepted").otherwise("quarantined")
    )


def validate_quarantine_stream(
    spark: SparkSession, data_dir: str, setup: Setup = BACKFILL
) -> DataFrame:
    """Split the raw stream into accepted and quarantined records, and return the latter with rejection reasons.

    The output is partitioned into ``verdict=accepted`` and ``verdict=quarantined``. Both partitions are written in
    a single commit, so every record ends up in exactly one of them.
    """
    with StreamJob(spark, data_dir, setup) as job:
        validated = job.append_all(
            validate_records(job.in_any_order()), "validated", partition_by=["verdict"]
        )
    quarantined = validated.filter(col("verdict") == "quarantined")
    return quarantined.select(
        *POSITION_COLUMNS,
        "reason",
        "event_type",
        F.hex("record_value").alias("value_hex"),
    )


def extract_event_identity(records: DataFrame) -> DataFrame:
    """Return the readable records with the payload fields that identify each event."""
    events = with_payload_fields(
        records, "event_id", "event_type", "customer_id", "event_time"
    )
    return events.filter("readable").drop("readable")


def start_deduplication(
    records: DataFrame, output: BatchTable, query_config: Run
) -> StreamingQuery:
    """Append the first arrival of each event id, and every readable record without an id, to ``output``.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch. Instead, the first arrival and the count of
    each id are kept in state indefinitely. Duplicates are partially aggregated before the shuffle, and the cost of a
    batch does not grow with the number of ids seen. Only the few duplicated ids are joined back to the records, so
    no payloads are shuffled as long as those ids can be broadcast.
    """
    events = extract_event_identity(records)
    # Order by batch time first, so that an id that was already emitted is not emitted again from a lagging partition.
    arrival_key = struct("batch_time", struct(*ARRIVAL_ORDER).alias("place"))
    by_event_id = (
        events.dropna(subset=["event_id"])
        .withColumn("batch_time", current_timestamp())
        .groupBy("event_id")
    )
    duplicate_ids = by_event_id.agg(
        F.min(arrival_key)["place"].alias("first"), count("*").alias("copies")
    ).filter("copies > 1")

    def deduplicate_batch(batch: DataFrame, batch_id: int) -> None:
        first_arrivals = materialize(
            batch.filter(col("first").isNotNull()).select("event_id", "first")
        )
        joined = (
            batch.filter(col("first").isNull())
            .drop("first")
            .join(first_arrivals, "event_id", "left")
        )
        output.commit(
            joined.filter(
                col("first").isNull() | (col("first") == struct(*ARRIVAL_ORDER))
            ),
            batch_id,
        )

    return query_config.each_batch(
        events.unionByName(duplicate_ids.drop("copies"), allowMissingColumns=True),
        deduplicate_batch,
        "update",
    )


def dedup_events_stream(
    spark: SparkSession, data_dir: str, setup: Setup = BACKFILL
) -> DataFrame:
    """Deduplicate the raw stream, no matter how late duplicates arrive, and return the retained records."""
    with StreamJob(spark, data_dir, setup) as job:
        records = job.in_arrival_order()
        output = BatchTable(
            job.folder / "first_arrivals", extract_event_identity(records).schema
        )
        job.finish(start_deduplication(records, output, job.run()))
    return output.read().select(
        *POSITION_COLUMNS,
        "broker_time",
        "event_id",
        "event_type",
        "customer_id",
        "event_time",
    )


def count_bad_records_by_window(
    records: DataFrame, min_bad_records: int = 3, threshold_denominator: int = 5
) -> DataFrame:
    """Count poison and unreadable records in ten-minute tumbling windows of arrival time.

    ``alert`` is set if there are at least ``min_bad_records`` and their share exceeds ``1 / threshold_denominator``.
    A stream keeps every window in state (144 per day), so records are counted no matter how far their partition lags.
    """
    window_counts = (
        with_payload_fields(records, "event_type")
        .groupBy(window("broker_time", "10 minutes"))
        .agg(
            count("*").alias("records"),
            count_if(is_event_type(POISON)).alias("poison_records"),
            count_if(~col("readable")).alias("unreadable_records"),
        )
    )
    bad_count = col("poison_records") + col("unreadable_records")
    return window_counts.select(
        col("window.start").alias("window_start"),
        "records",
        "poison_records",
        "unreadable_records",
        (bad_count / col("records")).alias("bad_share"),
        (
            (bad_count >= min_bad_records)
            & (bad_count * threshold_denominator > col("records"))
        ).alias("alert"),
    )


def bad_record_alerts_stream(
    spark: SparkSession, data_dir: str, setup: Setup = BACKFILL
) -> DataFrame:
    """Upsert the share of poison and unreadable records per ten-minute window into a table, and flag spikes."""
    with StreamJob(spark, data_dir, setup) as job:
        return job.upsert_all(
            count_bad_records_by_window(job.in_any_order()),
            "bad_record_windows",
            ["window_start"],
        )
