"""Parse raw records into typed events. Both batch and streaming DataFrames are supported."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    inline,
    struct,
    transform,
    when,
)

from tillflow.functions.payloads import (
    hash_payload,
    field,
    may_contain_any,
    member_text,
    parse_json_object,
)
from tillflow.operators.copies import deduplicate_within_arrow_batches
from tillflow.schemas import ORDER, PAYMENT, RECORD_SCHEMA, SHIPMENT, validate_schema

HEADER_FIELDS = ("event_type", "customer_id", "product_id", "event_time")


def is_event_type(*event_types: str) -> Column:
    return col("event_type").isin(*event_types)


def is_successful_payment() -> Column:
    return is_event_type(PAYMENT) & (col("status") == "SUCCESS")


def with_payload_fields(
    records: DataFrame, *field_names: str, typed: bool = True
) -> DataFrame:
    """Add the given payload fields and a ``readable`` flag, true if the payload is a complete JSON object.

    With ``typed=False``, timestamps and numbers are returned as raw strings.
    """
    get_field = field if typed else member_text

    def extract_fields(members: Column) -> Column:
        fields = (
            get_field(col("record_value"), members, name).alias(name)
            for name in field_names
        )
        return struct(members.isNotNull().alias("readable"), *fields)

    # Catalyst duplicates a projected expression into every filter that references it, but does not do so for
    # generators. Using inline therefore parses each payload exactly once.
    return records.select(
        "*",
        inline(
            transform(array(parse_json_object(col("record_value"))), extract_fields)
        ),
    )


def filter_events(
    records: DataFrame, event_types: Iterable[str], *field_names: str
) -> DataFrame:
    """Filter records to the given event types, adding event_type and the given fields.

    A substring prefilter avoids parsing most records of other types.
    """
    selected_types = list(event_types)
    candidates = records.filter(may_contain_any(col("record_value"), selected_types))
    return (
        with_payload_fields(candidates, "event_type", *field_names)
        .filter(is_event_type(*selected_types))
        .drop("readable")
    )


def deduplicate_events(
    records: DataFrame, event_types: Iterable[str], *field_names: str
) -> DataFrame:
    """Deduplicate events of the given types by payload hash, returning ``digest``, event_type and the given fields.

    Streams have no watermark, so duplicates are dropped however late they arrive, but Spark keeps one digest per
    event in state indefinitely.
    """
    events = filter_events(records, event_types, *field_names)
    events = events.select(
        hash_payload("record_value").alias("digest"), "event_type", *field_names
    )
    return (
        deduplicate_within_arrow_batches(events, "digest").dropDuplicates(["digest"])
        if events.isStreaming
        else events.distinct()
    )


def get_order_milestones(records: DataFrame, *field_names: str) -> DataFrame:
    """Return order creation, successful payment and shipment events that have an order_id and a valid event_time."""
    events = filter_events(
        records,
        [ORDER, PAYMENT, SHIPMENT],
        "order_id",
        "event_time",
        "status",
        *field_names
    )
    return events.filter(~is_event_type(PAYMENT) | is_successful_payment()).dropna(
        subset=["order_id", "event_time"]
    )


def milestone_time_aggregates() -> list[Column]:
    """Return aggregate expressions for the earliest ordered_at, paid_at and shipped_at among an order's milestones."""
    event_type_by_alias = {
        "ordered_at": ORDER,
        "paid_at": PAYMENT,
        "shipped_at": SHIPMENT,
    }
    return [
        F.min(when(is_event_type(event_type), col("event_time"))).alias(name)
        for name, event_type in event_type_by_alias.items()
    ]


def decode(records: DataFrame) -> DataFrame:
    """Add the four header fields and the processing time to every record, keeping its other columns."""
    decoded = with_payload_fields(
        validate_schema(records, RECORD_SCHEMA, "records"), *HEADER_FIELDS
    )
    return decoded.drop("readable").withColumn("processing_time", current_timestamp())
