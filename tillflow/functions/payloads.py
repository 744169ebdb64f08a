"""Extract typed fields from JSON payloads without failing on malformed input."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    from_json,
    get_json_object,
    make_valid_utf8,
    map_keys,
    regexp_replace,
    sha2,
    struct,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import DataType, IntegralType

from tillflow.functions.times import parse_timestamp
from tillflow.schemas import INT, LONG, MONEY

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# JSON number formats, and the fields that have non-string types.
_INTEGER_PATTERN = r"^-?(0|[1-9]\d*)\z"
_NUMBER_PATTERN = r"^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d{1,3})?\z"
_NUMBER_FIELDS = {"amount": MONEY, "quantity": INT, "partition": LONG, "offset": LONG}
_TIME_FIELDS = ("event_time", "processing_time")

# Java's string format for doubles, and doubles that may round to two decimals differently from the source value.
_DOUBLE_PATTERN = r"^-?\d+\.\d+(E-?\d+)?\z"
_HIGH_PRECISION_DOUBLE_PATTERN = r"\.\d{3}|E"


def decode_utf8(raw: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8((col(raw) if isinstance(raw, str) else raw).cast("string"))


def parse_json_object(payload: Column) -> Column:
    """Parse a JSON object's top-level fields into a string map, or null if the payload is not a complete object.

    A single parse covers all fields. The map preserves field order, so a duplicate key resolves to its first value.
    """
    return from_json(payload.cast("string"), "map<string,string>", _STRICT_JSON_OPTIONS)


def field(payload: Column, members: Column, name: str) -> Column:
    """Extract a payload field and cast it to the type defined for its name. Missing or invalid values become null."""
    if name in _TIME_FIELDS:
        return parse_timestamp(members[name])
    if name not in _NUMBER_FIELDS:
        return member_text(payload, members, name)
    data_type = _NUMBER_FIELDS[name]
    is_integral = isinstance(data_type, IntegralType)
    return _parse_number(
        (
            members[name]
            if is_integral
            else member_text(payload, members, name, _HIGH_PRECISION_DOUBLE_PATTERN)
        ),
        data_type,
    )


def member_text(
    payload: Column, members: Column, name: str, doubtful: str = _DOUBLE_PATTERN
) -> Column:
    """Extract a payload field as a string, preserving its original number formatting.

    Spark parses unquoted decimals as doubles, which can lose precision. The rare values that match the ``doubtful``
    regex are therefore re-extracted from a copy of the payload with all numbers quoted.
    """
    text = members[name]
    quoted = regexp_replace(
        payload.cast("string"), r'"((?:[^"\\]++|\\.)*+)"|(-?\d[\d.eE+-]*+)', '"$1$2"'
    )
    return when(
        text.contains(".") & text.rlike(doubtful), get_json_object(quoted, f"$.{name}")
    ).otherwise(text)


def _parse_number(text: Column, data_type: DataType) -> Column:
    pattern = (
        _INTEGER_PATTERN if isinstance(data_type, IntegralType) else _NUMBER_PATTERN
    )
    return when(text.rlike(pattern), text.try_cast(data_type))


def may_contain_any(payload: Column, keywords: Iterable[str]) -> Column:
    """Build a cheap prefilter that is false only if no JSON string in the payload can equal any of the keywords.

    A keyword made of letters and underscores either appears verbatim or contains a ``\\u`` escape.
    """
    text = payload.cast("string")
    return reduce(or_, (text.contains(substring) for substring in (*keywords, "\\u")))


def hash_payload(payload: Column | str) -> Column:
    """Return the payload's 32-byte SHA-256 digest, so duplicates can be matched without shuffling full payloads."""
    return unhex(sha2(payload, 256))


def extract_json_shape(payload: Column) -> Column:
    """Reduce JSON to its shape by emptying string values and truncating numbers to one digit.

    Most payloads share a small number of shapes.
    """
    string_body = r'(?:[^"\\]++|\\.)*+'
    key_regex = rf'("{string_body}"\s*+:)'
    string_regex = rf'("){string_body}("?)'
    number_regex = r"-?(\d)[\d.eE+-]*+"
    return regexp_replace(
        payload.cast("string"), f"{key_regex}|{string_regex}|{number_regex}", "$1$2$3$4"
    )


def infer_field_types(shape: Column) -> Column:
    """Return an array of (member_name, json_type) for the top-level fields of an ``extract_json_shape`` result.

    Only the first occurrence of a duplicate key is used.
    """
    return transform(array(parse_json_object(shape)), _describe_fields)[0]


def _describe_fields(members: Column) -> Column:
    return transform(
        array_distinct(map_keys(members)),
        lambda name: struct(
            name.alias("member_name"),
            _infer_json_type(members[name]).alias("json_type"),
        ),
    )


def _infer_json_type(value: Column) -> Column:
    first_char = F.substring(value, 1, 1)
    return (
        when(first_char == "", "string")
        .when(first_char.isNull(), "null")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
