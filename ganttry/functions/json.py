"""Strict, lossless JSON parsing and typed accessors for variant values.

Spark's parsers convert numbers to a double or a 38-digit decimal. When JSON is only split or copied,
numbers that could lose precision are masked as sentinel-delimited strings and restored afterwards.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    from_json,
    get,
    length,
    lit,
    lower,
    ltrim,
    map_concat,
    map_filter,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    rtrim,
    schema_of_variant,
    size,
    split,
    substring_index,
    to_json,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
)

from ganttry.functions.core import ColumnLike, column, let
from ganttry.functions.parsing import parse_id, parse_number

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Randomly generated per process and never persisted, so it cannot collide with input data.
_NUMBER_SENTINEL = f"m{uuid.uuid4().hex}"

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+"
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:{_STRING_PATTERN}|[^"\d-]++)*+)({_NUMBER_PATTERN})(?!\s*+:)'
)

# A double preserves any number with up to 15 digits and an exponent of up to two digits.
_LOSSY_NUMBER_PATTERN = r"\d(?:[\d.]{15}|[eE][-+]?\d{3})"


def parse_object(text: ColumnLike, schema: str) -> Column:
    """Parse `text` with a map or struct `schema`. Returns null unless it is exactly one JSON object.

    Spark ignores anything after the first value and returns partial results for truncated input.
    To detect both, the text is wrapped in an array and followed by an unguessable sentinel object,
    which parses as the second element only if the text is one complete, valid object.
    """
    is_struct = schema.startswith("struct<")
    element_schema = (
        schema.replace("<", f"<{_NUMBER_SENTINEL}:string,", 1) if is_struct else schema
    )
    wrapped = concat(lit("["), column(text), lit(f',{{"{_NUMBER_SENTINEL}":"end"}}]'))

    def unwrap(items: Column) -> Column:
        is_valid = (size(items) == 2) & get(items, 1)[_NUMBER_SENTINEL].isNotNull()
        return when(
            is_valid,
            get(items, 0).dropFields(_NUMBER_SENTINEL) if is_struct else get(items, 0),
        )

    return let(
        from_json(wrapped, f"array<{element_schema}>", STRICT_JSON_OPTIONS), unwrap
    )


def members(text: ColumnLike) -> Column:
    """Like `record_cells`, for untrusted text: null unless it is exactly one valid JSON object."""
    return _parse_lossless(
        text,
        lambda json_text: parse_object(json_text, "map<string,string>"),
        _unmask_map_values,
    )


def record_cells(record: ColumnLike) -> Column:
    """Parse a JSON object into a map in source order: strings unescaped, other values as JSON text."""
    return _parse_lossless(
        record,
        lambda json_text: from_json(
            json_text, "map<string,string>", STRICT_JSON_OPTIONS
        ),
        _unmask_map_values,
    )


def elements(text: ColumnLike, key: str | None = None) -> Column:
    """Return a JSON array's elements as strings.

    If `key` is given, `text` must be exactly one valid JSON object with the array under that key.
    """

    def parse(json_text: Column) -> Column:
        if key is None:
            return from_json(json_text, "array<string>")
        return parse_object(json_text, f"struct<{key}:array<string>>")[key]

    return _parse_lossless(text, parse, lambda texts: transform(texts, _unmask_numbers))


def to_raw_json_map(document: ColumnLike) -> Column:
    """Parse a JSON object into a map from each key to the JSON text of its value."""

    def parse(json_text: Column) -> Column:
        return transform_values(
            _parse_variant_map(json_text), lambda _, value: to_json(value)
        )

    return _parse_lossless(document, parse, _unmask_map_values)


def set_json_fields(document: ColumnLike, updates: Mapping[str, ColumnLike]) -> Column:
    """Add or overwrite fields in a JSON object string, preserving all other values."""
    values = (column(value).cast("variant") for value in updates.values())
    updated_fields = map_from_arrays(lit(list(updates)), array(*values))

    def apply_updates(json_text: Column) -> Column:
        unchanged_fields = map_filter(
            _parse_variant_map(json_text), lambda key, _: ~key.isin(*updates)
        )
        return to_json(map_concat(unchanged_fields, updated_fields))

    return _parse_lossless(document, apply_updates, _unmask_numbers)


def field(document: ColumnLike, key: str) -> Column:
    """Return the value for the literal `key` in a variant object, or null if it is missing."""
    quote = "'" if '"' in key else '"'
    return try_variant_get(column(document), f"$[{quote}{key}{quote}]", "variant")


def json_type(value: ColumnLike) -> Column:
    """Return a variant's JSON type: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    return let(
        lower(substring_index(schema_of_variant(column(value)), "<", 1)),
        lambda type_name: when(type_name.isNull() | (type_name == "void"), "null")
        .when(type_name.isin("string", "boolean", "array", "object"), type_name)
        .otherwise("number"),
    )


def as_string(value: ColumnLike) -> Column:
    """Return a variant's value if it is a JSON string, else null."""
    value = column(value)
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_number(value: ColumnLike) -> Column:
    """Return a variant's value if it is a JSON number, else null. Quoted numbers count as strings."""
    return parse_number(to_json(column(value)))


def as_whole_number(value: ColumnLike) -> Column:
    """Return a variant's value if it is an integral JSON number that fits in 64 bits, else null."""
    return parse_id(regexp_replace(to_json(column(value)), r"\.0\z", ""))


def canonical(text: ColumnLike) -> Column:
    """Canonicalize JSON text by normalizing key order, whitespace, escapes and number formats."""
    parts = split(
        to_json(try_parse_json(_mask_numbers(column(text)))),
        f'"{_NUMBER_SENTINEL}|{_NUMBER_SENTINEL}"',
    )
    normalized_parts = transform(
        parts,
        lambda part, index: when(index % 2 == 0, part).otherwise(
            _normalize_number(part)
        ),
    )
    return array_join(normalized_parts, "")


def _normalize_number(number: Column) -> Column:
    """Rewrite a number as significant digits and an exponent: 1000, 1e3 and 10.0e2 all become 1e3."""
    mantissa = regexp_extract(number, r"[\d.]+", 0)
    digits = regexp_replace(mantissa, r"\.", "")
    trimmed = rtrim(digits, lit("0"))
    raw_exponent = regexp_extract(number, r"[eE](.+)", 1)
    shift = length(substring_index(mantissa, ".", 1)) - length(trimmed)
    exponent = when(raw_exponent == "", shift).otherwise(
        raw_exponent.try_cast("decimal(36)") + shift
    )
    sign = when(number.startswith("-"), "-").otherwise("")
    normalized = concat(
        sign, ltrim(trimmed, lit("0")), lit("e"), exponent.cast("string")
    )
    return when(trimmed == "", "0").otherwise(coalesce(normalized, number))


def _parse_lossless(
    text: ColumnLike,
    parse: Callable[[Column], Column],
    unmask: Callable[[Column], Column],
) -> Column:
    """Apply `parse` to `text`, masking its numbers during parsing if any could lose precision."""
    text = column(text)
    return when(
        text.rlike(_LOSSY_NUMBER_PATTERN), unmask(parse(_mask_numbers(text)))
    ).otherwise(parse(text))


def _mask_numbers(text: Column) -> Column:
    return regexp_replace(
        text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_SENTINEL}$2{_NUMBER_SENTINEL}"'
    )


def _unmask_numbers(text: Column) -> Column:
    return regexp_replace(
        text, f'"?{_NUMBER_SENTINEL}([^m]++){_NUMBER_SENTINEL}"?', "$1"
    )


def _unmask_map_values(texts: Column) -> Column:
    return transform_values(texts, lambda _, text: _unmask_numbers(text))


def _parse_variant_map(document: Column) -> Column:
    return from_json(document, "map<string,variant>")
