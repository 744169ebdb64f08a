"""Reprocess quarantined records: repair and replay them where possible, and dead-letter the rest."""

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    struct,
    translate,
    trim,
    when,
)

from tillflow.events import is_event_type, with_payload_fields
from tillflow.functions.json_text import upsert_json_fields
from tillflow.functions.payloads import decode_utf8
from tillflow.functions.times import format_iso_timestamp
from tillflow.operators.lookup import lookup
from tillflow.schemas import ARRIVAL_ORDER, ORDER, POSITION_COLUMNS, RECORD_SCHEMA
from tillflow.sinks.tables import BatchTable
from tillflow.sources.replay import RECORD_ID_COLUMNS
from tillflow.storage import Location, materialize, own_scratch
from tillflow.streaming.intake import validate_records
from tillflow.streaming.job import BACKFILL, Setup, StreamJob

UNREPAIRABLE_REASONS = ("UNREADABLE", "POISON")
DISPLAY_FIELDS = ("event_id", "event_type", "event_time", "customer_id")


def repair_payloads(quarantined: DataFrame, accepted: DataFrame) -> DataFrame:
    """Repair the payloads of quarantined records, keeping the unmodified bytes in ``original``.

    The event type is trimmed and upper-cased, a missing or invalid event time is replaced with the arrival time, and a
    missing customer id is filled from the first accepted order with the same order id. Other fields are unchanged.
    """
    orders = with_payload_fields(
        accepted.filter(is_event_type(ORDER)), "order_id", "customer_id"
    )
    order_customers = orders.groupBy("order_id").agg(
        min_by("customer_id", struct(*ARRIVAL_ORDER)).alias("buyer")
    )
    parsed = with_payload_fields(quarantined, "event_time", "customer_id", "order_id")
    records = lookup(parsed, materialize(order_customers), ["order_id"])
    repaired_json = upsert_json_fields(
        decode_utf8("record_value"),
        event_type=translate(
            trim("event_type"), string.ascii_lowercase, string.ascii_uppercase
        ),
        event_time=when(
            col("event_time").isNull(), format_iso_timestamp("broker_time")
        ),
        customer_id=when(coalesce("customer_id", lit("")) == "", col("buyer")),
    )
    original_value = col("record_value")
    new_value = when(
        col("reason").isin(*UNREPAIRABLE_REASONS), original_value
    ).otherwise(repaired_json.cast("binary"))
    repaired = records.withColumns(
        {"record_value": new_value, "original": original_value}
    )
    return repaired.select(*RECORD_SCHEMA.names, "original", "reason")


def process_quarantine(validated: DataFrame, folder: Location) -> DataFrame:
    """Write each quarantined record in ``validated`` exactly once to the ``replay`` or ``parked`` table under ``folder``.

    ``replay`` holds complete records with their source partitions and offsets, so it can be consumed like any topic.
    Returns the rows of both tables, with the original ``reason``, the ``remaining_reason`` and the repaired DISPLAY_FIELDS.
    """
    quarantined, accepted = (
        validated.filter(col("verdict") == verdict)
        for verdict in ("quarantined", "accepted")
    )
    columns = [*RECORD_SCHEMA.names, "reason", col("reason").alias("remaining_reason")]
    schema = (
        with_payload_fields(quarantined.select(*columns), *DISPLAY_FIELDS)
        .drop("readable")
        .schema
    )
    replay_table = BatchTable(folder / "replay", schema)
    parked_table = BatchTable(folder / "parked", schema)
    with own_scratch():
        pending = quarantined.join(
            replay_table.read().union(parked_table.read()),
            list(RECORD_ID_COLUMNS),
            "left_anti",
        )
        revalidated = validate_records(
            repair_payloads(pending, accepted).withColumnRenamed(
                "reason", "first_reason"
            )
        ).drop("event_type")
        reason_columns = {
            "reason": col("first_reason"),
            "remaining_reason": col("reason"),
        }
        results = materialize(
            with_payload_fields(
                revalidated.withColumns(reason_columns), *DISPLAY_FIELDS
            )
        )
        if not results.isEmpty():
            is_valid = col("remaining_reason").isNull()
            replay_table.append(results.filter(is_valid))
            parked_table.append(
                results.filter(~is_valid).withColumn("record_value", col("original"))
            )
    return replay_table.read().union(parked_table.read())


def quarantine_repair(
    spark: SparkSession, data_dir: str, setup: Setup = BACKFILL
) -> DataFrame:
    """Repair quarantined records, replay those that pass validation, dead-letter the rest, and return each outcome.

    The job updates the validated table first, so it can share its work_dir with validate_quarantine_stream.
    """
    with StreamJob(spark, data_dir, setup) as job:
        validated = job.append_all(
            validate_records(job.in_any_order()), "validated", partition_by=["verdict"]
        )
    return process_quarantine(validated, job.folder).select(
        *POSITION_COLUMNS, "reason", "remaining_reason", *DISPLAY_FIELDS
    )
