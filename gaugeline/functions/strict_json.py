"""Strict JSON object parsing with Spark's built-in parser.

``from_json`` alone is too lenient for validation: it ignores trailing content after the first object,
and ``"1.5"`` is indistinguishable from ``1.5`` once read as a string. Two preprocessing steps fix this
using a single regex. First, a marker is inserted after the opening quote of every string, including
keys, so the first character of a field's *token* (its value read as a string) identifies its JSON type.
Second, an end sentinel is appended, which is parsed as the second value only if the payload is
exactly one value. The sentinel's key has no marker, so a payload can't forge it.

Most payloads are *plain*: they contain only the expected keys, in order, with no escapes or
exponents. These take a fast path where a single regex match validates the payload and extracts its values.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeline.functions.clock import epoch_millis
from gaugeline.functions.validity import is_finite

STRING_MARKER = "s"
JSON_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
SHORT_INTEGER = r"0|-?[1-9][0-9]{0,17}+"
JSON_WHITESPACE = r"[ \t\r\n]*+"
ISO_INSTANT = (
    r"\A([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{3})?)Z\z"
)

UNLIMITED = str(2**31 - 1)
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    "maxNestingDepth": UNLIMITED,
    "maxNumLen": UNLIMITED,
    "maxStringLen": UNLIMITED,
}


class JsonType(NamedTuple):
    """A field's expected type. ``read`` converts any token; the ``plain`` regex captures directly castable literals."""

    name: str
    sql_type: str
    read: Callable[[Column], Column]
    plain: str


def plain_values(payload: Column, fields: Mapping[str, JsonType]) -> Column:
    """Extract a plain payload's values into a string array, starting at index 1. Check the result with ``is_plain``."""
    members_pattern = ",".join(
        JSON_WHITESPACE.join(["", f'"{re.escape(key)}"', ":", json_type.plain, ""])
        for key, json_type in fields.items()
    )
    payload_pattern = (
        rf"(?s)\A(?:{JSON_WHITESPACE}(\{{){members_pattern}\}}{JSON_WHITESPACE}\z|.*+)"
    )
    replacement = '"'.join(f"${index + 1}" for index in range(len(fields) + 1))
    return F.split(F.regexp_replace(payload, payload_pattern, replacement), '"')


def is_plain(values: Column) -> Column:
    return values[0].eqNullSafe("{")


def parse_field_tokens(payload: Column, fields: Iterable[str]) -> Column:
    """Parse ``fields`` into a struct of tokens, accessed with ``token``; null unless ``payload`` is one JSON object.

    Only top-level keys are read. For duplicate keys, the last value is used.
    """
    return _parse_single_object(
        payload,
        f"struct<{', '.join(f'`{STRING_MARKER}{field}`: string' for field in fields)}, end: string>",
    )


def token(tokens: Column, field: str) -> Column:
    """Return the token for ``field``, or null if the field is missing or a JSON null."""
    return tokens[STRING_MARKER + field]


def parse_members(payload: Column) -> Column:
    """Return an array of ``(field, json_type)`` for all top-level keys in order, including duplicates; null if invalid."""
    return F.transform(
        F.map_entries(_parse_single_object(payload, "map<string, string>")),
        lambda entry: F.struct(
            as_string(entry["key"]).alias("field"),
            _type_name(entry["value"]).alias("json_type"),
        ),
    )


def deduplicate_members(members: Column) -> Column:
    """Deduplicate ``members`` by key, keeping the last occurrence."""
    fields = members["field"]
    deduplicated = F.filter(
        members,
        lambda entry, index: ~F.array_contains(
            F.slice(fields, index + 2, F.size(fields)), entry["field"]
        ),
    )
    return F.when(
        F.size(F.array_distinct(fields)) == F.size(fields), members
    ).otherwise(deduplicated)


def as_string(token: Column) -> Column:
    """Return the content of a JSON string. Like all ``as_`` functions, returns null on a type mismatch."""
    return F.when(
        token.startswith(STRING_MARKER), F.substr(token, F.lit(len(STRING_MARKER) + 1))
    )


def as_text(token: Column) -> Column:
    """Return the content of a JSON string, or the decimal representation of an integer of any size."""
    return F.coalesce(as_string(token), F.when(token.rlike(r"\A-?[0-9]+\z"), token))


def as_long(token: Column) -> Column:
    """Parse a 64-bit integer written without a fraction or exponent."""
    return token.try_cast("bigint")


def as_finite_double(token: Column) -> Column:
    number = token.try_cast("double")
    return F.when(is_finite(number), number)


def as_boolean(token: Column) -> Column:
    return F.when(token.isin("true", "false"), token == "true")


def as_quoted_double(token: Column) -> Column:
    """Parse a string whose entire content is a finite JSON number."""
    content = as_string(token)
    return F.when(content.rlike(rf"\A{JSON_NUMBER}\z"), as_finite_double(content))


def as_instant_millis(token: Column) -> Column:
    """Parse a valid UTC timestamp string, such as ``2025-03-01T08:15:00.250Z``, into epoch milliseconds."""
    return epoch_millis(
        F.regexp_extract(as_string(token), ISO_INSTANT, 1).try_cast("timestamp_ntz")
    )


TEXT = JsonType("string", "string", as_text, r'"([^"\\\x00-\x1f]*+)"')
LONG = JsonType("number", "bigint", as_long, f"({SHORT_INTEGER})")
DOUBLE = JsonType(
    "number",
    "double",
    as_finite_double,
    rf"((?:{SHORT_INTEGER}|-0(?=\.))(?:\.[0-9]++)?+)",
)
BOOLEAN = JsonType("boolean", "boolean", as_boolean, "(true|false)")


def _type_name(token: Column) -> Column:
    return (
        F.when(token.isNull(), "null")
        .when(token.startswith(STRING_MARKER), "string")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def _parse_single_object(payload: Column, object_type: str) -> Column:
    marked = F.regexp_replace(payload, JSON_STRING, f'"{STRING_MARKER}$1')
    wrapped = F.concat(F.lit('{"values":['), marked, F.lit(',{"end":true}]}'))
    parsed = F.from_json(
        wrapped, f"values array<{object_type}>, corrupt string", STRICT_JSON_OPTIONS
    )

    def unwrap(result: Column) -> Column:
        is_single_value = F.get(result["values"], 1)["end"].isNotNull()
        return F.when(
            result["corrupt"].isNull() & is_single_value, F.get(result["values"], 0)
        )

    return F.transform(F.array(parsed), unwrap)[0]
