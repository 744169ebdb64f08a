"""Curate the raw log into analytics tables: decoded records, typed tables, a daily summary and a schema profile."""

from datetime import UTC, date, datetime, time
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from tillflow.events import (
    HEADER_FIELDS,
    decode,
    filter_events,
    is_event_type,
    with_payload_fields,
)
from tillflow.functions.payloads import (
    hash_payload,
    infer_field_types,
    extract_json_shape,
)
from tillflow.functions.times import to_utc_date
from tillflow.operators.lookup import lookup
from tillflow.schemas import (
    BYTES,
    DATE,
    EVENT_FIELDS,
    LONG,
    POSITION_COLUMNS,
    ROUTES,
    TEXT,
    build_schema,
)
from tillflow.sinks.tables import (
    BatchTable,
    DatePartitionedTable,
    collect_distinct_dates,
    publish,
)
from tillflow.sources.tables import read_table
from tillflow.storage import (
    Location,
    materialize,
    own_scratch,
    create_scratch_folder,
    scratch_tables,
    resolve_work_folder,
)

ALL_FIELDS = tuple(
    dict.fromkeys(name for fields in EVENT_FIELDS.values() for name in fields)
)
SUMMARY_KEY = {"event_date": DATE, "event_type": TEXT}


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each raw record's event type, customer, product and event time, and include its processing time."""
    decoded = decode(read_table(spark, data_dir, "event_records"))
    return decoded.select(
        "topic", *POSITION_COLUMNS, "broker_time", *HEADER_FIELDS, "processing_time"
    )


def write_typed_tables(records: DataFrame, folder: Location) -> dict[str, DataFrame]:
    """Publish the orders, payments, shipments and views tables, each with the fields of its event type.

    The log is parsed once into scratch files partitioned by event type. Each table is a projection of one partition.
    """
    events = filter_events(records, ROUTES.values(), *ALL_FIELDS).select(
        *POSITION_COLUMNS, *ALL_FIELDS, "event_type"
    )
    with own_scratch():
        staging_folder = create_scratch_folder(folder.spark) / "events"
        events.write.partitionBy("event_type").parquet(staging_folder.path)
        parsed = folder.spark.read.schema(events.schema).parquet(staging_folder.path)
        return {
            name: publish(
                parsed.filter(is_event_type(event_type)).select(
                    *POSITION_COLUMNS, *EVENT_FIELDS[event_type]
                ),
                folder / name,
            )
            for name, event_type in ROUTES.items()
        }


def typed_event_tables(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse raw JSON into one typed table per event type and return the union of all four."""
    tables = write_typed_tables(
        read_table(spark, data_dir, "event_records"),
        resolve_work_folder(spark, work_dir),
    )
    labelled_tables = (
        table.withColumn("table_name", lit(name)) for name, table in tables.items()
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_tables
    )
    return combined.select(*POSITION_COLUMNS, "table_name", *ALL_FIELDS)


class DailySummary:
    """Incrementally maintained counts of distinct events, customers and late arrivals per event date and type.

    Distinct counts are not additive, so a narrow event-level table is stored alongside the summary. Both are
    partitioned by event date. A load reads only its events' partitions and overwrites summary dates with new events.
    """

    def __init__(self, folder: Location):
        events_schema = build_schema(
            **SUMMARY_KEY, customer_id=TEXT, digest=BYTES, arrival_date=DATE
        )
        summary_schema = build_schema(
            **SUMMARY_KEY, event_count=LONG, customers=LONG, late_events=LONG
        )
        self._events = BatchTable(
            folder / "events", events_schema, partition_by=["event_date"]
        )
        self._summary = DatePartitionedTable(
            folder / "summary", summary_schema, "event_date"
        )

    def load(self, records: DataFrame) -> None:
        """Load a batch of raw records. Loads are idempotent, so a failed load can be retried."""
        events = with_payload_fields(
            records, "event_type", "event_time", "customer_id"
        ).dropna(subset=["event_time"])
        derived_columns = {
            "event_date": to_utc_date("event_time"),
            "arrival_date": to_utc_date("broker_time"),
            "digest": hash_payload("record_value"),
        }
        with scratch_tables(records.sparkSession) as write_scratch:
            incoming = write_scratch(
                _get_first_arrivals(events.withColumns(derived_columns))
            )
            existing = self._events_on(collect_distinct_dates(incoming, "event_date"))
            is_duplicate = (existing["digest"] == incoming["digest"]) & (
                existing["arrival_date"] <= incoming["arrival_date"]
            )
            new_events = write_scratch(
                incoming.join(existing, is_duplicate, "left_anti")
            )
            if affected_dates := collect_distinct_dates(new_events, "event_date"):
                grouped = _get_first_arrivals(
                    self._events_on(affected_dates).unionByName(new_events)
                ).groupBy(*SUMMARY_KEY)
                updated_summary = grouped.agg(
                    count("*").alias("event_count"),
                    count_distinct("customer_id").alias("customers"),
                    count_if(col("arrival_date") > col("event_date")).alias(
                        "late_events"
                    ),
                )
                self._summary.replace_dates(updated_summary)
                # Append last, so that a retry after a partial failure still treats these events as new.
                self._events.append(new_events)

    def last_arrival(self) -> date | None:
        """Return the latest arrival date in the last loaded batch, or None before the first load."""
        last_batch_ids = self._events.batch_ids()[-1:]
        return (
            self._events.read(last_batch_ids).agg(F.max("arrival_date")).first()[0]
            if last_batch_ids
            else None
        )

    def read(self) -> DataFrame:
        return self._summary.read()

    def _events_on(self, dates: list[str]) -> DataFrame:
        return (
            self._events.read()
            .filter(col("event_date").cast("string").isin(dates))
            .drop("batch_id")
        )


def _get_first_arrivals(events: DataFrame) -> DataFrame:
    return events.groupBy(*SUMMARY_KEY, "customer_id", "digest").agg(
        F.min("arrival_date").alias("arrival_date")
    )


def _arrived_since(start_date: date) -> Column:
    return col("broker_time") >= datetime.combine(start_date, time.min, UTC)


def daily_summary_incremental(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update the daily summary incrementally, recomputing earlier days when late events arrive.

    The first run backfills the history and then loads the latest day. Later runs with the same ``work_dir`` load
    only the records that arrived on or after the last loaded arrival date.
    """
    records = read_table(spark, data_dir, "event_records")
    summary = DailySummary(resolve_work_folder(spark, work_dir))
    start_date = summary.last_arrival()
    if start_date is None:
        start_date = records.agg(to_utc_date(F.max("broker_time"))).first()[0]
        if start_date is None:
            return summary.read()
        summary.load(records.filter(~_arrived_since(start_date)))
    summary.load(records.filter(_arrived_since(start_date)))
    return summary.read()


def profile_payload_schema(records: DataFrame) -> DataFrame:
    """Return the frequency and the first and last arrival times per event type, payload field and JSON type."""
    events = with_payload_fields(records, "event_type").filter("readable")
    shapes = events.groupBy(
        "event_type", extract_json_shape(col("record_value")).alias("shape")
    ).agg(
        count("*").alias("records"),
        F.min("broker_time").alias("first"),
        F.max("broker_time").alias("last"),
    )
    # The extra null entry counts the payload itself, giving the total per event type in the same pass.
    entries = concat(infer_field_types(col("shape")), array(lit(None)))
    fields = shapes.select("*", inline(entries))
    counts = fields.groupBy("event_type", "member_name", "json_type").agg(
        F.sum("records").alias("records"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )
    # Wrap the event type in a struct to make the join key null-safe.
    counts = materialize(counts).withColumn("type_key", struct("event_type"))
    is_total = col("json_type").isNull()
    totals = counts.filter(is_total).select("type_key", col("records").alias("total"))
    return lookup(counts.filter(~is_total), totals, ["type_key"]).select(
        "event_type",
        "member_name",
        "json_type",
        "records",
        (col("records") / col("total")).alias("record_share"),
        "first_seen",
        "last_seen",
    )


def payload_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the observed schema of each event type to detect schema drift, such as new fields or changed types."""
    return profile_payload_schema(read_table(spark, data_dir, "event_records"))
