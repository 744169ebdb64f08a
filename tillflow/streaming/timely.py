"""On-time event streams with a watermark that never drops an event.

Some events have clock skew or arrive days late, and a single far-future timestamp would advance the watermark past
all other events. Jobs that need exact results therefore use only on-time events: those whose event time is within an
hour of their arrival time. These can be at most two hours out of order, so a watermark delay of just over two hours
is safe, and results do not depend on micro-batch boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from tillflow.events import is_event_type, with_payload_fields
from tillflow.functions.payloads import hash_payload, may_contain_any
from tillflow.functions.times import HOUR, MICROS_PER_SECOND, micros_between
from tillflow.operators.copies import deduplicate_within_arrow_batches
from tillflow.schemas import HEARTBEAT_TOPIC, POSITION_COLUMNS

ON_TIME_TOLERANCE_SECONDS = HOUR
WATERMARK_DELAY = f"{2 * ON_TIME_TOLERANCE_SECONDS + 60} seconds"


def select_on_time_events(
    records: DataFrame,
    event_types: Sequence[str],
    *field_names: str,
    once: bool = False,
) -> DataFrame:
    """Select position columns, event_type, event_time and ``field_names`` from on-time events of the given types.

    With ``once``, events are deduplicated by payload and the position columns are omitted. Heartbeat records produce
    no rows, but their broker_time advances the watermark so that results are still emitted while the source is idle.
    """
    is_heartbeat = col("topic") == HEARTBEAT_TOPIC
    is_on_time = (
        F.abs(micros_between("event_time", "broker_time"))
        <= ON_TIME_TOLERANCE_SECONDS * MICROS_PER_SECOND
    )
    id_columns = (
        [hash_payload("record_value").alias("digest")] if once else POSITION_COLUMNS
    )

    candidates = records.filter(
        may_contain_any(col("record_value"), event_types) | is_heartbeat
    )
    events = (
        with_payload_fields(candidates, "event_type", "event_time", *field_names)
        .filter((is_event_type(*event_types) & is_on_time) | is_heartbeat)
        .select(
            *id_columns,
            "event_type",
            when(is_heartbeat, col("broker_time"))
            .otherwise(col("event_time"))
            .alias("event_time"),
            *field_names,
            is_heartbeat.alias("is_heartbeat"),
        )
    )
    if once:
        events = deduplicate_within_arrow_batches(events, "digest")
    events = (
        events.withWatermark("event_time", WATERMARK_DELAY)
        # observe() blocks Catalyst's predicate pushdown, so heartbeats still reach the watermark operator.
        .observe(
            "timely " + " ".join(event_types),
            count_if(~col("is_heartbeat")).alias("events"),
        )
        .filter(~col("is_heartbeat"))
        .drop("is_heartbeat")
    )
    # Duplicate payloads share an event_time; including it in the deduplication key lets the watermark evict old state.
    return (
        events.dropDuplicates(["digest", "event_time"]).drop("digest")
        if once
        else events
    )
