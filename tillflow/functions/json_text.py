"""JSON serialisation: compact for derived topics, ASCII-only for the raw topic, pretty-printed for display."""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    btrim,
    concat,
    concat_ws,
    from_json,
    get,
    json_object_keys,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    split,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from tillflow.functions.arrays import let, prefix_sums

# Payload timestamp formats, e.g. 2030-01-02T03:04:05.670Z.
TIMESTAMP_FORMAT_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
TIMESTAMP_FORMAT_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Matches a string, an empty object or array, a structural character, or a number or literal.
_TOKEN = r'"(?:[^"\\]++|\\.)*+"|\{\s*+\}|\[\s*+\]|[{}\[\],:]|[^\s{}\[\],:]++'
_SURROGATE = r"\\u[dD][89a-fA-F][0-9a-fA-F]{2}"


def to_compact_json(
    *fields: Column | str, time_format: str = TIMESTAMP_FORMAT_MILLIS
) -> Column:
    """Serialise the non-null fields as a JSON object, with timestamps in UTC."""
    options = {
        "timeZone": "UTC",
        "timestampFormat": time_format,
        "ignoreNullFields": "true",
    }
    return to_json(struct(*fields), options)


def to_ascii_json_object(*fields: Column | str) -> Column:
    """Serialise the non-null fields as a JSON object in printable ASCII, with lower-case ``\\uxxxx`` escapes."""
    return _to_ascii_json(struct(*fields))


def to_ascii_json_string(text: Column) -> Column:
    """Serialise ``text`` as a quoted JSON string, escaped as in ``to_ascii_json_object``. Nulls are preserved."""
    quoted = concat(lit('"'), text, lit('"'))
    escaped = btrim(_to_ascii_json(array(text)), lit("[]"))
    return when(text.rlike(r"^[\w-]*\z"), quoted).when(text.isNotNull(), escaped)


def _to_ascii_json(value: Column) -> Column:
    text = to_json(
        value, {"writeNonAsciiCharacterAsCodePoint": "true", "ignoreNullFields": "true"}
    )
    return replace(let(text, _lowercase_unicode_escapes), lit("\x7f"), lit("\\u007f"))


def _lowercase_unicode_escapes(text: Column) -> Column:
    # Split at every escape so that an escaped backslash followed by "u" is not mistaken for a \u escape.
    parts = regexp_extract_all(text, lit(r"\\u[0-9A-F]{4}|\\.|[^\\]+"), 0)
    lowercased = transform(
        parts, lambda part: when(part.startswith("\\u"), lower(part)).otherwise(part)
    )
    return when(text.contains("\\u"), array_join(lowercased, "")).otherwise(text)


def pretty_print_json(json_object: Column) -> Column:
    """Pretty-print a valid JSON object in ASCII, preserving field order, duplicate keys and number formatting.

    Spark's built-in pretty printer needs a schema and reformats numbers, so this tokenizes the text instead.
    """
    return _transform_tokens(json_object, _format_token)


def upsert_json_fields(json_object: Column, **updates: Column) -> Column:
    """Upsert the non-null string values into a valid JSON object, replacing all top-level fields of the same name."""

    def delimit_members(token: Column, depth: Column) -> Column:
        # Valid JSON never contains an unescaped NUL, so it is a safe delimiter.
        return when(
            (depth == 0) | ((depth == 1) & token.isin("{", ",")), "\0"
        ).otherwise(token)

    def should_retain(member: Column) -> Column:
        name = get(json_object_keys(concat(lit("{"), member, lit("}"))), 0)
        return reduce(
            and_,
            ((name != key) | value.isNull() for key, value in updates.items()),
            member != "",
        )

    retained = F.filter(
        split(_transform_tokens(json_object, delimit_members), "\0"), should_retain
    )
    upserted = btrim(
        to_compact_json(*(value.alias(name) for name, value in updates.items())),
        lit("{}"),
    )
    return concat(
        lit("{"), concat_ws(",", nullif(upserted, lit("")), retained), lit("}")
    )


def _transform_tokens(
    json_object: Column, formatter: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``formatter(token, depth)`` to each token of a JSON object and concatenate the results.

    ``depth`` is the nesting depth after the token. Trailing text after the object is dropped.
    """

    def join_tokens(tokens: Column) -> Column:
        def format_object_tokens(depths: Column) -> Column:
            length = array_position(depths, 0).cast("int")
            return zip_with(
                F.slice(tokens, 1, length), F.slice(depths, 1, length), formatter
            )

        depth_deltas = transform(
            tokens,
            lambda token: token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int"),
        )
        return array_join(let(prefix_sums(depth_deltas), format_object_tokens), "")

    return when(
        json_object.isNotNull(),
        let(regexp_extract_all(json_object, lit(_TOKEN), 0), join_tokens),
    )


def _format_token(token: Column, depth: Column) -> Column:
    newline_indent = concat(lit("\n"), repeat(lit("  "), depth))
    return (
        when(token.isin("{", "[", ","), concat(token, newline_indent))
        .when(token.isin("}", "]"), concat(newline_indent, token))
        .when(token == ":", ": ")
        .when(~token.startswith('"'), regexp_replace(token, r"\s+", ""))
        .when(token.rlike(r"[^ -~]|\\"), _reescape_string(token))
        .otherwise(token)
    )


def _reescape_string(json_string: Column) -> Column:
    """Re-escape a JSON string to match ``to_ascii_json_string``.

    Surrogate escapes are not decoded, because a Spark string cannot hold an unpaired surrogate.
    """

    def escape_part(part: Column) -> Column:
        decoded = from_json(concat(lit('["'), part, lit('"]')), "array<string>")
        escaped = regexp_replace(_to_ascii_json(decoded), r'^\["|"\]\z', "")
        return when(part.rlike(f"^{_SURROGATE}"), lower(part)).otherwise(escaped)

    parts = regexp_extract_all(
        json_string, lit(rf'{_SURROGATE}|(?:[^"\\]++|(?!{_SURROGATE})\\.)++'), 0
    )
    return concat(lit('"'), array_join(transform(parts, escape_part), ""), lit('"'))
