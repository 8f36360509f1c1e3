"""Strict parsing of unvalidated, schemaless JSON, and lossless JSON serialization.

``from_json`` with a struct schema cannot distinguish a missing key from a null value, or a
malformed document from an empty one, and it ignores trailing content. These parsers return maps
instead, which are null unless the input is exactly one standard JSON object. Keys are
case-sensitive, and the last occurrence of a duplicate key is kept.

``fields`` maps each key to a string: strings are unchanged, JSON null becomes null, and anything
else is its JSON text, with decimals preserved exactly as written. ``typed_fields`` maps each key to
a *typed value*, a struct of its ``text`` and its JSON ``type``, at the cost of a second parse; it
parses decimals as doubles.
"""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    get,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    to_json,
    transform,
    transform_values,
    try_validate_utf8,
    when,
    xxhash64,
    zip_with,
)

from newsloom.functions.columns import let

_OBJECT_SCHEMA = "map<string,string>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches a double serialized by Spark, alone or inside an array or object. Most strings fail fast.
_SERIALIZED_DOUBLE_PATTERN = (
    r'(?s)\A(?:[\[{].*?(?<=[:,\[]))?(?:-?\d++\.\d|"-?Infinity")'
)

# In valid JSON, captures the text before the next number with a fraction or exponent, then that number.
_NEXT_DECIMAL_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE]))*+)([\d.eE+-]++)'
)

# Prefix that marks a string as a quoted number. Unicode reserves U+FDD0 for internal use.
_NUMBER_MARKER = chr(0xFDD0) + "number:"


def utf8_text(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(data.cast("string"))


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one standard JSON value of any type."""
    sentinel = xxhash64(text).cast("string")
    wrapped_json = concat(lit("["), text, lit(","), sentinel, lit("]"))
    parsed = from_json(wrapped_json, "array<string>", _STRICT_JSON_OPTIONS)
    return F.slice(parsed, 2, 2).eqNullSafe(array(sentinel))


def fields(text: Column) -> Column:
    """Parse a JSON object into a map of top-level keys to strings."""

    def preserve_decimals(parsed: Column) -> Column:
        reparsed = _parse_and_unquote_fields(_quote_decimals(text))
        return when(_may_contain_doubles(parsed), reparsed).otherwise(parsed)

    return let(
        let(_parse_strict(text, _OBJECT_SCHEMA), preserve_decimals), _deduplicate_keys
    )


def typed_fields(text: Column) -> Column:
    """Parse a JSON object into a map of top-level keys to typed values."""
    return _with_types(_parse_strict(text, _OBJECT_SCHEMA), text)


@cache
def typed_fields_of(column: str) -> Column:
    """Return ``typed_fields`` for the named column. Cached because the expression is large."""
    return typed_fields(col(column))


def members(value: Column) -> Column:
    """Return an object's members as a map of typed values, or null for other types."""
    raw_members = from_json(value["text"], _OBJECT_SCHEMA)
    return when(value["type"] == "object", _with_types(raw_members, value["text"]))


def elements(value: Column) -> Column:
    """Return an array's elements as typed values, or null for other types."""
    raw_elements = from_json(value["text"], "array<string>")
    marked = from_json(_mark_strings(value["text"]), "array<string>")
    return when(
        value["type"] == "array", zip_with(raw_elements, marked, _build_typed_value)
    )


def text_if_type(value: Column, json_type: str) -> Column:
    """Return a typed value's text if it has the given JSON type, otherwise null."""
    return when(value["type"] == json_type, value["text"])


def parse_object_array(text: Column, key: str) -> Column:
    """Parse the array under a top-level key, converting each object to a ``fields`` map.

    Non-object elements become null and keep their position. The result is null unless the text is
    a JSON object with such an array. Arrays containing only objects without decimals need just a
    single parse.
    """

    def preserve_decimals(objects: Column) -> Column:
        quoted_json = from_json(_quote_decimals(text), f"`{key}` string")[key]
        reparsed = zip_with(
            objects,
            from_json(quoted_json, "array<string>"),
            lambda parsed, element: when(
                parsed.isNotNull(), _parse_and_unquote_fields(element)
            ),
        )
        return when(exists(objects, _may_contain_doubles), reparsed).otherwise(objects)

    object_array = _parse_strict(
        text, f"struct<`{key}`: array<{_OBJECT_SCHEMA}>, seal: string>"
    )[key]
    mixed_array = transform(
        let(typed_fields(text)[key], elements),
        lambda element: from_json(text_if_type(element, "object"), _OBJECT_SCHEMA),
    )
    return transform(
        let(coalesce(object_array, mixed_array), preserve_decimals), _deduplicate_keys
    )


def encode(columns: Mapping[str, Column | str], keep_nulls: bool = True) -> Column:
    """Serialize a mapping of keys to columns or column names as single-line JSON, keeping order."""
    aliased_cols = [
        (col(value) if isinstance(value, str) else value).alias(key)
        for key, value in columns.items()
    ]
    return to_json(
        struct(*aliased_cols), {"ignoreNullFields": str(not keep_nulls).lower()}
    )


def _parse_strict(text: Column, schema: str) -> Column:
    """Parse exactly one JSON object, rejecting trailing content.

    The input is wrapped as ``[text, {"seal": hash of text}]``. The sentinel object is the second
    element only if there is no trailing content.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped_json = concat(lit("["), text, lit(',{"seal":'), sentinel, lit("}]"))
    return let(
        from_json(wrapped_json, f"array<{schema}>", _STRICT_JSON_OPTIONS),
        lambda parsed: when(
            (size(parsed) == 2) & (get(parsed, 1)["seal"] == sentinel), get(parsed, 0)
        ),
    )


def _may_contain_doubles(parsed: Column) -> Column:
    """Check whether an object needs reparsing, since Spark rewrites 12345678.5 as 1.23456785E7."""
    return exists(
        map_values(parsed), lambda text: text.rlike(_SERIALIZED_DOUBLE_PATTERN)
    )


def _quote_decimals(text: Column) -> Column:
    """Quote each decimal as a marker-prefixed string so the parser does not reformat it."""
    return regexp_replace(text, _NEXT_DECIMAL_PATTERN, f'$1"{_NUMBER_MARKER}$2"')


def _parse_and_unquote_fields(quoted_json: Column) -> Column:
    marker_pattern = f'"?{_NUMBER_MARKER}([^"]++)"?'
    return transform_values(
        from_json(quoted_json, _OBJECT_SCHEMA),
        lambda _, text: regexp_replace(text, marker_pattern, "$1"),
    )


def _mark_strings(text: Column) -> Column:
    """Add a space after every quote so that only strings start with one. The JSON stays valid."""
    return array_join(split(text, '"'), '" ')


def _build_typed_value(text: Column, marked: Column) -> Column:
    json_type = (
        when(marked.isNull(), "null")
        .when(marked.startswith(" "), "string")
        .when(marked.startswith("{"), "object")
        .when(marked.startswith("["), "array")
        .when(marked.isin("true", "false"), "boolean")
        .otherwise("number")
    )
    return struct(json_type.alias("type"), text.alias("text"))


def _with_types(parsed: Column, text: Column) -> Column:
    entries = zip_with(
        map_entries(parsed),
        map_values(from_json(_mark_strings(text), _OBJECT_SCHEMA)),
        lambda entry, marked: struct(
            entry["key"].alias("key"),
            _build_typed_value(entry["value"], marked).alias("value"),
        ),
    )
    return let(entries, _keep_last_per_key)


def _deduplicate_keys(parsed: Column) -> Column:
    has_duplicates = size(array_distinct(map_keys(parsed))) < size(parsed)
    return when(has_duplicates, let(map_entries(parsed), _keep_last_per_key)).otherwise(
        parsed
    )


def _keep_last_per_key(entries: Column) -> Column:
    def keep_last(reversed_keys: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, i: array_position(reversed_keys, entry["key"])
            == size(entries) - i,
        )

    return map_from_entries(let(reverse(entries["key"]), keep_last))
