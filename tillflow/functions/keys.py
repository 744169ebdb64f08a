"""Record key expressions. Producers encode a customer id as a JSON string, in a JSON object, or as plain text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    get_json_object,
    lit,
    pmod,
    regexp_replace,
    upper,
    when,
    xxhash64,
)

from tillflow.functions.json_text import to_ascii_json_string
from tillflow.functions.payloads import decode_utf8, parse_json_object

# Patterns matching exactly one JSON string, and the start of a JSON object.
_JSON_STRING = (
    r'^[ \t\r\n]*"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"[ \t\r\n]*\z'
)
_OBJECT_START = r"^[ \t\r\n]*\{"


def _is_json_object(text: Column) -> Column:
    return text.rlike(_OBJECT_START) & parse_json_object(text).isNotNull()


def classify_key_format(key: Column | str) -> Column:
    """Classify a record key as MISSING, QUOTED, OBJECT or BARE."""
    text = decode_utf8(key)
    return (
        when(text.isNull(), "MISSING")
        .when(text.rlike(_JSON_STRING), "QUOTED")
        .when(_is_json_object(text), "OBJECT")
        .otherwise("BARE")
    )


def key_customer(key: Column | str) -> Column:
    """Extract the customer id from a record key in any format."""
    text = decode_utf8(key)
    return (
        when(text.rlike(_JSON_STRING), get_json_object(text, "$"))
        .when(_is_json_object(text), parse_json_object(text)["customer_id"])
        .otherwise(text)
    )


def build_partition_and_key(
    customer_id: Column, sequence_number: Column, num_partitions: int
) -> list[Column]:
    """Build partition_no and record_key in the raw topic's format, where the key is the customer id as a JSON string.

    Records are hash-partitioned by customer id, falling back to the sequence number when the id is null.
    """
    partition_key = coalesce(customer_id, sequence_number.cast("string"))
    return [
        pmod(xxhash64(partition_key), lit(num_partitions)).alias("partition_no"),
        to_ascii_json_string(customer_id).cast("binary").alias("record_key"),
    ]


def normalize_id(raw_id: Column | str) -> Column:
    """Trim and upper-case an id so that lookups ignore case and surrounding whitespace."""
    return upper(regexp_replace(raw_id, r"(?U)^\s+|(?<!\s)\s++\z", ""))


def format_partition_offset(partition: Column | str, offset: Column | str) -> Column:
    """Format a record's partition and offset as a string, e.g. ``1_57``."""
    return concat_ws("_", partition, offset)
