"""Tests for payload field parsing. All corrupted payloads are synthetic test data."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, inline, lit

from tests.records import create_records_df, record, collect_rows, collect_sorted_values
from tillflow.events import decode, filter_events, with_payload_fields
from tillflow.functions.payloads import (
    decode_utf8,
    infer_field_types,
    extract_json_shape,
)
from tillflow.schemas import ORDER


def read_field(spark, field_name: str, payloads) -> dict:
    records_df = with_payload_fields(
        create_records_df(spark, map(record, payloads)), *{field_name} - {"readable"}
    )
    return {row["record_value"]: row[field_name] for row in collect_rows(records_df)}


def parse_field_values(spark, field_name: str, json_literals) -> dict:
    """Map each JSON literal to its parsed value for the given field."""
    literal_by_payload = {
        f'{{"{field_name}": {literal}}}'.encode(): literal for literal in json_literals
    }
    return {
        literal_by_payload[payload]: value
        for payload, value in read_field(spark, field_name, literal_by_payload).items()
    }


def test_only_complete_json_objects_are_readable(spark):
    readable = [
        b"{}",
        b' \n{"a": 1}',
        b'{"a": 1} and more',
        b'{"a": 1}{"a"',
        b'{"a": "\xff"}',
    ]
    unreadable = [
        None,
        b"",
        b" ",
        b"null",
        b"7",
        b'"a"',
        b"[]",
        b'[{"a": 1}]',
        b"\xff\xfe",
        b"plain text",
    ]
    unreadable += [
        b'{"a": 1',
        b'{"a": 1,}',
        b'{"a": {"b": 1}',
        b"{'a': 1}",
        b'{"a": NaN}',
        b'{"a": "\n"}',
    ]
    expected = dict.fromkeys(readable, True) | dict.fromkeys(unreadable, False)
    assert read_field(spark, "readable", expected) == expected


def test_field_extraction_uses_first_exact_top_level_key_match(spark):
    expected = {
        b'{"device": "first", "device": "second"}': "first",
        b'{"device": null, "device": "second"}': None,
        b'{"inner": {"device": "nested"}}': None,
        b'{"Device": "other case"}': None,
        b'{"d\\u0065vice": "escaped name"}': "escaped name",
        b'{"device": "cut off", "page": "': None,
        b'{"note": "'
        + b"x" * 300_000
        + b'", "device": "after a long note"}': "after a long note",
    }
    assert read_field(spark, "device", expected) == expected


def test_string_fields_are_not_trimmed_or_cast(spark):
    expected = {
        "100": "100",
        '" a\\t"': " a\t",
        '""': "",
        "true": "true",
        "null": None,
        '"\\u00dc"': "Ü",
        "[1]": "[1]",
    }
    assert parse_field_values(spark, "customer_id", expected) == expected


def test_unquoted_decimals_preserve_precision(spark):
    expected = {
        literal: literal
        for literal in ("12345678.0", "1.50", "-1e3", "0.1234567890123456789012")
    }
    assert parse_field_values(
        spark, "customer_id", expected | {'"1.50"': "1.50"}
    ) == expected | {'"1.50"': "1.50"}
    amounts = {
        "1.0049999999999999999": Decimal("1.00"),
        "99999999.00499999999": Decimal("99999999.00"),
    }
    assert parse_field_values(spark, "amount", amounts) == amounts


def test_timestamps_preserve_microseconds_and_default_to_utc(spark):
    expected = {
        '"2026-09-01T10:05:23.743186+00:00"': datetime(
            2026, 9, 1, 10, 5, 23, 743186, UTC
        ),
        '"2026-09-01T10:05:23.4Z"': datetime(2026, 9, 1, 10, 5, 23, 400000, UTC),
        '"2026-09-01T10:05:23+05:30"': datetime(2026, 9, 1, 4, 35, 23, 0, UTC),
        '"2026-09-01 10:05:23"': datetime(2026, 9, 1, 10, 5, 23, 0, UTC),
        '"2026-09-01"': datetime(2026, 9, 1, tzinfo=UTC),
    }
    invalid = [
        "junk",
        "now",
        "2026",
        "2026-9-1",
        "2026-02-30",
        "2026-09-01Z",
        "2026-09-01T10:05",
        " 2026-09-01",
    ]
    invalid += [
        "2026-09-01T24:00:00",
        "2026-09-01T10:05:23.1234567",
        "2026-09-01\\n",
        "2026-09-01T10:05:23+0530",
    ]
    expected |= {f'"{text}"': None for text in invalid} | {"1788257123": None}
    assert parse_field_values(spark, "event_time", expected) == expected


def test_amounts_round_half_up_and_are_null_if_invalid_or_out_of_range(spark):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        '"12.5"': "12.50",
        "2e3": "2000.00",
        "9999999999.99": "9999999999.99",
    }
    expected = {literal: Decimal(amount) for literal, amount in valid.items()}
    expected |= dict.fromkeys(
        ["9999999999.995", "1e30", "1e999", '"NaN"', '" 1"', '"1,5"', '""', "true"]
    )
    assert parse_field_values(spark, "amount", expected) == expected


def test_quantities_must_be_32_bit_integers(spark):
    expected = {
        "3": 3,
        '"-2"': -2,
        "2147483647": 2**31 - 1,
        "2147483648": None,
        "2.5": None,
        '"two"': None,
    }
    assert parse_field_values(spark, "quantity", expected) == expected


def test_payload_prefilter_keeps_escaped_event_types(spark):
    payloads = [
        b'{"event_type": "ORDER\\u005fCREATED"}',
        b'{"note": "ORDER_CREATED"}',
        b'{"event_type": "ORDER"}',
    ]
    assert collect_sorted_values(
        filter_events(create_records_df(spark, map(record, payloads)), [ORDER]),
        "record_offset",
    ) == [0]


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    records_df = create_records_df(spark, [record(b"a\xffb")])
    assert collect_sorted_values(
        records_df.select(decode_utf8("record_value").alias("text")), "text"
    ) == ["a�b"]


def test_field_types_are_inferred_from_json_syntax(spark):
    payload = rb'{"a1": "1", "b\"": -1.5e3, "c": ["x", ":"], "d": {"e": "{"}, "t": true, "n": null, "a1": 2, "s" : ""}'
    field_types_df = create_records_df(spark, [record(payload)]).select(
        inline(infer_field_types(extract_json_shape(col("record_value"))))
    )
    assert dict(collect_sorted_values(field_types_df, "member_name", "json_type")) == {
        "a1": "string",
        'b"': "number",
        "c": "array",
        "d": "object",
        "t": "boolean",
        "n": "null",
        "s": "string",
    }


def test_decode_rejects_schema_mismatch(spark):
    records_df = (
        create_records_df(spark, [])
        .drop("topic")
        .withColumn("record_value", lit("text"))
    )
    with pytest.raises(
        ValueError,
        match="record_value should be binary but is string; topic should be string",
    ):
        decode(records_df)
