"""Inspect the dead-letter queue (DLQ) and recover the source records it references."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillflow.events import with_payload_fields
from tillflow.functions.json_text import pretty_print_json
from tillflow.functions.keys import format_partition_offset
from tillflow.functions.payloads import decode_utf8
from tillflow.operators.lookup import lookup
from tillflow.schemas import DEAD_LETTER_TOPIC, POSITION_COLUMNS, RECORD_SCHEMA
from tillflow.sinks.tables import BatchTable
from tillflow.sources.tables import read_table
from tillflow.storage import Location, materialize, resolve_work_folder
from tillflow.streaming.dead_letters import build_dead_letters


def _read_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "downstream_records").filter(
        col("topic") == DEAD_LETTER_TOPIC
    )


def decode_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Label, decode and pretty-print each dead letter. Unparseable records keep only their partition and offset."""
    fields = ("event_type", "event_time", "customer_id", "processing_time")
    return with_payload_fields(dead_letters, *fields, "partition", "offset").select(
        *POSITION_COLUMNS,
        format_partition_offset(*POSITION_COLUMNS).alias("label"),
        "readable",
        *fields,
        col("partition").alias("source_partition"),
        col("offset").alias("source_offset"),
        pretty_print_json(when(col("readable"), decode_utf8("record_value"))).alias(
            "pretty"
        ),
    )


def dlq_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode the dead-letter topic for manual inspection."""
    return decode_dead_letters(_read_dead_letters(spark, data_dir))


def recover_source_records(
    dead_letters: DataFrame, records: DataFrame, replay_output: Location
) -> DataFrame:
    """Append the raw records referenced by dead letters to ``replay_output``, skipping those already recovered.

    Return an outcome per source position: FOUND, EXPIRED if it precedes the partition's earliest offset, or MISSING.
    """
    positions = (
        with_payload_fields(dead_letters, "partition", "offset")
        .select("partition", "offset")
        .toDF(*POSITION_COLUMNS)
        .dropna()
    )
    positions = materialize(
        positions.groupBy(*POSITION_COLUMNS).agg(count("*").alias("letters"))
    )
    replay_table = BatchTable(replay_output, RECORD_SCHEMA)
    new_positions = positions.join(
        replay_table.read(), list(POSITION_COLUMNS), "left_anti"
    )
    replay_table.append(
        records.join(new_positions, list(POSITION_COLUMNS), "left_semi")
    )
    recovered = replay_table.read()

    min_offsets = materialize(
        records.groupBy("partition_no").agg(
            F.min("record_offset").alias("oldest_offset")
        )
    )
    joined = lookup(positions, min_offsets, ["partition_no"]).join(
        with_payload_fields(recovered, "event_id"), list(POSITION_COLUMNS), "left"
    )
    outcome = (
        when(col("broker_time").isNotNull(), "FOUND")
        .when(col("record_offset") < col("oldest_offset"), "EXPIRED")
        .otherwise("MISSING")
    )
    return joined.select(
        col("partition_no").alias("source_partition"),
        col("record_offset").alias("source_offset"),
        "letters",
        outcome.alias("outcome"),
        "broker_time",
        "event_id",
        decode_utf8("record_value").alias("record_value"),
    )


def dlq_source_recovery(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Look up current and historical dead letters in the raw log to recover the original payloads, which they omit."""
    records = read_table(spark, data_dir, "event_records")
    dead_letters = build_dead_letters(records).unionByName(
        _read_dead_letters(spark, data_dir), allowMissingColumns=True
    )
    return recover_source_records(
        dead_letters, records, resolve_work_folder(spark, work_dir) / "replay"
    )
