"""Parse plain values from the Extended JSON exported by document stores.

Exports wrap types that JSON lacks: ``{"$oid": s}``, ``{"$date": {"$numberLong": ms}}``,
``{"$numberInt": s}`` and ``{"$numberDouble": s}``. Every function takes a typed value from
``json_text.typed_fields``, plain or wrapped, and returns null for anything it cannot parse.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    from_json,
    json_object_keys,
    regexp_extract,
    struct,
    transform,
    when,
)

from newsloom.functions.columns import is_finite, let
from newsloom.functions.dates import iso_text
from newsloom.functions.json_text import elements, members, text_if_type

OID = "$oid"
DATE = "$date"
LONG = "$numberLong"
INT = "$numberInt"
DOUBLE = "$numberDouble"

_INTEGER = r"\A[+-]?\d+\z"
_REAL = r"\A(?:[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|-?Infinity|NaN)\z"


def parse_id(value: Column) -> Column:
    """Parse an id from a plain string or an ``$oid`` wrapper."""
    return coalesce(
        text_if_type(value, "string"), text_if_type(members(value)[OID], "string")
    )


def parse_plain_integer(value: Column) -> Column:
    """Parse a plain 32-bit JSON integer."""
    return _cast_if_matches(text_if_type(value, "number"), _INTEGER, "int")


def parse_integer(value: Column) -> Column:
    """Parse a 32-bit integer, plain or wrapped in ``$numberInt``."""
    return _cast_if_matches(
        coalesce(text_if_type(value, "number"), _unwrap(value, INT)), _INTEGER, "int"
    )


def parse_finite_number(value: Column) -> Column:
    """A finite number, plain or in a ``$numberInt`` or ``$numberDouble``."""
    number = coalesce(
        text_if_type(value, "number").try_cast("double"),
        _cast_if_matches(_unwrap(value, INT), _INTEGER, "double"),
        _cast_if_matches(_unwrap(value, DOUBLE), _REAL, "double"),
    )
    return let(number, lambda parsed: when(is_finite(parsed), parsed))


def parse_date_string(value: Column) -> Column:
    """Return a plain string unchanged, or format a ``$date`` as a UTC timestamp string."""
    millis = _cast_if_matches(_unwrap(value, DATE, LONG), _INTEGER, "long")
    return coalesce(text_if_type(value, "string"), let(millis, iso_text))


def parse_string_array(value: Column) -> Column:
    """Return the elements of a JSON array as strings."""
    return transform(elements(value), lambda element: element["text"])


def normalise_value(value: Column) -> Column:
    """Convert any value to a struct of its ``kind`` and the corresponding value field.

    ``text_value`` holds 'oid', 'date' and 'string'; ``number_value`` holds 'int', 'double' and
    'number'; ``json_value`` holds 'other'; 'null' sets no field. Nested wrappers are not unwrapped.
    """
    keys = json_object_keys(text_if_type(value, "object"))
    inferred_kind = let(
        keys,
        lambda names: when(array_contains(names, OID), "oid")
        .when(array_contains(names, DATE), "date")
        .when(array_contains(names, INT), "int")
        .when(array_contains(names, DOUBLE), "double")
        .when(value["type"].isin("string", "number", "null"), value["type"])
        .otherwise("other"),
    )

    def build_struct(kind: Column) -> Column:
        text = when(kind.isin("oid", "string"), parse_id(value)).when(
            kind == "date", parse_date_string(value)
        )
        number = (
            when(
                kind == "int", _cast_if_matches(_unwrap(value, INT), _INTEGER, "double")
            )
            .when(
                kind == "double",
                _cast_if_matches(_unwrap(value, DOUBLE), _REAL, "double"),
            )
            .when(kind == "number", value["text"].try_cast("double"))
        )
        return struct(
            kind.alias("kind"),
            text.alias("text_value"),
            number.alias("number_value"),
            when(kind == "other", value["text"]).alias("json_value"),
        )

    return let(inferred_kind, build_struct)


def _unwrap(value: Column, *wrappers: str) -> Column:
    text = text_if_type(value, "object")
    for wrapper in wrappers:
        text = from_json(text, f"struct<`{wrapper}`: string>")[wrapper]
    return text


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast only strings that match the pattern; a plain cast also accepts '1f' or '0x1p3'."""
    return regexp_extract(text, pattern, 0).try_cast(data_type)
