"""Topic diagnostics: offset ranges and gaps, key formats and skew, customer tracing and text logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    greatest,
    length,
    lit,
    lpad,
    octet_length,
    rpad,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    upper,
)

from tillflow.events import HEADER_FIELDS, with_payload_fields
from tillflow.functions.json_text import to_ascii_json_string
from tillflow.functions.keys import (
    key_customer,
    classify_key_format,
    normalize_id,
    format_partition_offset,
)
from tillflow.functions.payloads import decode_utf8
from tillflow.functions.totals import sum_counts
from tillflow.operators.ranking import get_top_n_per_group
from tillflow.operators.running import (
    get_block_id,
    running_max,
    with_row_number,
    with_running_aggregates,
)
from tillflow.schemas import (
    ARRIVAL_ORDER,
    CONVERSIONS_TOPIC,
    CONVERSION_TIME_KEY,
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
)
from tillflow.sources.tables import read_all_topics, read_table


def get_offset_ranges(records: DataFrame) -> DataFrame:
    """Return each partition's offset range. Its size exceeds the stored record count when offsets have gaps."""
    oldest_offset = F.min("record_offset")
    next_offset = F.max("record_offset") + 1
    return records.groupBy(*PARTITION_COLUMNS).agg(
        oldest_offset.alias("oldest_offset"),
        next_offset.alias("next_offset"),
        (next_offset - oldest_offset).alias("total_messages"),
        count("*").alias("stored_records"),
    )


def partition_offset_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the oldest offset, next offset and message total of every partition of every topic."""
    return get_offset_ranges(read_all_topics(spark, data_dir))


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return each partition's missing offset ranges, with the broker times of the records before and after each gap."""
    offset = col("record_offset")
    positions = records.select(*PARTITION_COLUMNS, offset, "broker_time")
    # For duplicate offsets, use the earliest broker time on both sides of a gap.
    aggregates = {
        "previous": running_max(
            struct(offset, (-unix_micros("broker_time")).alias("earliness"))
        )
    }
    with_previous = with_running_aggregates(
        positions,
        PARTITION_COLUMNS,
        [offset, "broker_time"],
        aggregates,
        include_current=False,
        block=get_block_id(offset),
    )
    previous_offset = col("previous.record_offset")
    return with_previous.filter(offset - 1 > previous_offset).select(
        *PARTITION_COLUMNS,
        (previous_offset + 1).alias("gap_start"),
        (offset - 1).alias("gap_end"),
        (offset - previous_offset - 1).alias("missing_offsets"),
        timestamp_micros(-col("previous.earliness")).alias("time_before"),
        col("broker_time").alias("time_after"),
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the missing offset ranges that make a partition's message total exceed its stored records."""
    return find_offset_gaps(read_all_topics(spark, data_dir))


def find_top_keys(records: DataFrame, top: int = 5) -> DataFrame:
    """Return the most frequent keys in each partition of a single topic, with their share of its records."""
    key_stats = records.groupBy("partition_no", "record_key").agg(
        count("*").alias("records"),
        sum_counts(octet_length("record_value")).alias("value_bytes"),
    )
    top_keys = get_top_n_per_group(
        key_stats, ["partition_no"], [desc("records"), "record_key"], top, "key_rank"
    )
    partition_totals = records.groupBy("partition_no").agg(
        count("*").alias("partition_records")
    )
    return top_keys.join(partition_totals, "partition_no").select(
        "partition_no",
        "key_rank",
        decode_utf8("record_key").alias("record_key"),
        "records",
        "value_bytes",
        "partition_records",
        (col("records") / col("partition_records")).alias("record_share"),
    )


def partition_hot_keys(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Report skew in the raw topic: the ``top`` hot keys of each partition and their share of its records."""
    return find_top_keys(read_table(spark, data_dir, "event_records"), top)


def profile_key_encodings(records: DataFrame) -> DataFrame:
    """Count records, key/payload mismatches and keys spanning multiple partitions, per topic and key format."""
    payload_customer_id = col("customer_id")
    # Nearly every key is the payload's customer ID in quotes and does not need parsing.
    needs_parsing = col("record_key").cast("string") != to_ascii_json_string(
        payload_customer_id
    )
    is_mismatch = needs_parsing & (key_customer("record_key") != payload_customer_id)
    key_stats = (
        with_payload_fields(records, "customer_id")
        .groupBy("topic", "record_key")
        .agg(
            count("*").alias("records"),
            count_if(is_mismatch).alias("mismatches"),
            (F.min("partition_no") < F.max("partition_no")).alias("is_split"),
        )
    )
    return key_stats.groupBy(
        "topic", classify_key_format("record_key").alias("key_form")
    ).agg(
        F.sum("records").alias("records"),
        F.sum("mismatches").alias("mismatches"),
        count("record_key").alias("distinct_keys"),
        count_if(col("is_split") & col("record_key").isNotNull()).alias("split_keys"),
    )


def key_encoding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the record keys of all topics, since inconsistent encodings split a customer across partitions."""
    return profile_key_encodings(read_all_topics(spark, data_dir))


def find_customer_records(records: DataFrame, customer_id: str) -> DataFrame:
    """Return the position of each record whose payload matches ``customer_id``, ignoring case and padding."""
    target_id = normalize_id(lit(customer_id))
    payload = col("record_value").cast("string")
    # Prefilter before parsing: only payloads containing the literal ID or an escape sequence can match.
    candidates = records.filter(
        upper(payload).contains(target_id) | payload.contains("\\")
    )
    matches = with_payload_fields(candidates, "customer_id").filter(
        normalize_id("customer_id") == target_id
    )
    return matches.select(
        "topic",
        *POSITION_COLUMNS,
        format_partition_offset(*POSITION_COLUMNS).alias("label"),
    )


def customer_trace(
    spark: SparkSession, data_dir: str, customer_id: str = "CUST-0012"
) -> DataFrame:
    """Locate a customer's records, returning one row with a list of positions per topic and partition.

    The list is a single string. For a shared account with millions of records, use ``find_customer_records``.
    """
    matches = find_customer_records(read_all_topics(spark, data_dir), customer_id)
    labels = transform(
        sort_array(collect_list("record_offset")),
        lambda offset: format_partition_offset("partition_no", offset),
    )
    return matches.groupBy(*PARTITION_COLUMNS).agg(
        count("*").alias("records"),
        F.min("record_offset").alias("first_offset"),
        F.max("record_offset").alias("last_offset"),
        array_join(labels, ",").alias("labels"),
    )


def format_log_lines(records: DataFrame) -> DataFrame:
    """Format parseable records as log lines, numbered in arrival order."""
    events = (
        with_payload_fields(records, *HEADER_FIELDS, typed=False)
        .filter("readable")
        .select(*ARRIVAL_ORDER, *HEADER_FIELDS)
    )
    numbered = with_row_number(events.fillna(""), [], ARRIVAL_ORDER, "line_no")
    line_no = col("line_no").cast("string")
    line = concat_ws(
        " | ",
        lpad(line_no, greatest(length(line_no), lit(6)), "0"),
        rpad("event_type", greatest(length("event_type"), lit(20)), " "),
        "customer_id",
        "product_id",
        "event_time",
    )
    return numbered.select("line_no", *POSITION_COLUMNS, line.alias("line"))


def event_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the raw topic as a numbered, fixed-width text log."""
    return format_log_lines(read_table(spark, data_dir, "event_records"))


def decode_conversions(records: DataFrame) -> DataFrame:
    """Parse conversions topic records into typed rows and check each key's customer ID against the payload."""
    conversions = with_payload_fields(
        records.filter(col("topic") == CONVERSIONS_TOPIC), *CONVERSION_TIME_KEY
    )
    decoded = conversions.select(
        *POSITION_COLUMNS,
        *CONVERSION_TIME_KEY,
        key_customer("record_key").alias("key_customer"),
    )
    return decoded.withColumn(
        "key_matches", coalesce(col("key_customer") == col("customer_id"), lit(False))
    )


def conversions_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversions topic into typed rows, whether the records were produced by a job or manually."""
    return decode_conversions(read_table(spark, data_dir, "downstream_records"))
