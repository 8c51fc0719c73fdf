"""Validate JSON against a declared schema and cast validated values to the declared types.

Spark's readers are lenient: they accept a number as a string and ``"12"`` as a number. These checks
inspect the JSON types in a parsed VARIANT instead, which avoids implicit coercion. Dates and
timestamps may be declared in objects, but not inside arrays or maps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from kiosklens.functions.text import literal
from kiosklens.functions.times import parse_date, parse_timestamp

# Parsers for the types that JSON encodes as strings.
_STRING_PARSERS = {TimestampType: parse_timestamp, DateType: parse_date}

# Patterns for ``schema_of_variant`` output. A match guarantees the value has the declared type.
_NUMERIC_TYPE_PATTERN = r"BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)"
_SCALAR_TYPE_PATTERNS = {
    StringType: "STRING",
    TimestampType: "STRING",
    DateType: "STRING",
    BooleanType: "BOOLEAN",
    LongType: "BIGINT",
    DoubleType: _NUMERIC_TYPE_PATTERN,
}
_SHALLOW_TYPE_PATTERN = r"\w++(?:\(\d+,\d+\)|<(?:[^<>`]++|<[^<>`]*+>)*+>)?"


def is_object(variant: str, path: str) -> str:
    """Check whether the value at ``path`` is a JSON object."""
    return f"({_try_variant_get(variant, path, 'struct<>')} IS NOT NULL)"


def has_unknown_field(variant: str, path: str, schema: StructType) -> str:
    """Check whether the object at ``path`` has a field not in ``schema`` (case-sensitive)."""
    expected_keys = ", ".join(literal(name) for name in schema.names)
    actual_keys = f"map_keys({_try_variant_get(variant, path, 'map<string,struct<>>')})"
    return f"exists({actual_keys}, name -> name NOT IN ({expected_keys}))"


def has_types(variant: str, path: str, data_type: DataType) -> str:
    """Recursively check whether the value at ``path`` is missing, null or of ``data_type``.

    Any whole number counts as a bigint, so ``35000.0`` is accepted and ``27500.5`` is not.
    """
    is_null = f"{_try_variant_get(variant, path, 'string')} IS NULL"
    match data_type:
        case StructType():
            checks = [
                has_types(variant, f"{path}.{field.name}", field.dataType)
                for field in data_type
            ]
            return f"IF({is_object(variant, path)}, {' AND '.join(checks)}, {is_null})"
        case ArrayType(elementType=item_type):
            items = _try_variant_get(variant, path, "array<variant>")
        case MapType(valueType=item_type):
            items = (
                f"map_values({_try_variant_get(variant, path, 'map<string,variant>')})"
            )
        case _:
            return f"(({_is_scalar(variant, path, data_type)}) IS NOT FALSE)"
    return f"coalesce(forall({items}, item -> {has_types('item', '$', item_type)}), {is_null})"


def has_types_fast_path(variant: str, data_type: DataType) -> str:
    """Build a conservative type check that is several times cheaper than ``has_types``.

    It matches the merged schema of the whole value, and a match implies ``has_types``. Edge cases
    evaluate to false, such as a whole number with a decimal point or a deeply nested unknown field.
    """
    return f"schema_of_variant({variant}) RLIKE r'^{_build_type_pattern(data_type)}$'"


def has_parseable_times(
    get_field_text: Callable[[str], str], schema: StructType
) -> str:
    """Check whether all dates and timestamps are null or valid ISO 8601.

    ``get_field_text`` maps a dotted field path to the SQL expression for its string value.
    """
    checks = [
        f"({get_field_text(path)} IS NULL OR {_STRING_PARSERS[type(data_type)](get_field_text(path))} IS NOT NULL)"
        for path, data_type in _iter_temporal_fields(schema)
    ]
    return f"({' AND '.join(checks) or 'true'})"


def to_raw_json_type(data_type: DataType) -> DataType:
    """Return ``data_type`` with dates and timestamps replaced by strings, as JSON encodes them."""
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, to_raw_json_type(f.dataType)) for f in data_type]
        )
    return StringType() if type(data_type) in _STRING_PARSERS else data_type


def cast_to_declared_types(value: str, data_type: DataType) -> str:
    """Parse the dates and timestamps in a ``value`` of type ``to_raw_json_type(data_type)``."""
    if type(data_type) in _STRING_PARSERS:
        return _STRING_PARSERS[type(data_type)](value)
    if isinstance(data_type, StructType) and any(_iter_temporal_fields(data_type)):
        fields = ", ".join(
            f"{cast_to_declared_types(f'{value}.{field.name}', field.dataType)} AS {field.name}"
            for field in data_type
        )
        return f"nvl2({value}, struct({fields}), NULL)"
    return value


def _try_variant_get(variant: str, path: str, type_name: str) -> str:
    return f"try_variant_get({variant}, '{path}', '{type_name}')"


def _is_scalar(variant: str, path: str, data_type: DataType) -> str:
    """Check whether the value at ``path`` has the scalar ``data_type``; null if it is missing."""
    actual_type = f"schema_of_variant({_try_variant_get(variant, path, 'variant')})"
    type_matches = f"{actual_type} RLIKE r'^{_build_type_pattern(data_type)}$'"
    if not isinstance(data_type, LongType):
        return type_matches
    is_integral = f"{_try_variant_get(variant, path, 'bigint')} = {_try_variant_get(variant, path, 'decimal(38,18)')}"
    return f"{type_matches} OR ({actual_type} RLIKE r'^({_NUMERIC_TYPE_PATTERN})$' AND ({is_integral}) IS TRUE)"


def _build_type_pattern(data_type: DataType) -> str:
    match data_type:
        case StructType():
            known_fields = "|".join(
                f"{field.name}: {_build_type_pattern(field.dataType)}"
                for field in data_type
            )
            unknown_field = (
                rf"(?!(?i:{'|'.join(data_type.names)}):)\w+: {_SHALLOW_TYPE_PATTERN}"
            )
            pattern = f"OBJECT<(?:(?:{known_fields}|{unknown_field})(?:, )?)*+>"
        case MapType():
            pattern = (
                rf"OBJECT<(?:\w+: {_build_type_pattern(data_type.valueType)}(?:, )?)*+>"
            )
        case ArrayType():
            pattern = f"ARRAY<{_build_type_pattern(data_type.elementType)}>"
        case _:
            pattern = _SCALAR_TYPE_PATTERNS[type(data_type)]
    return f"(?:VOID|{pattern})"


def _iter_temporal_fields(schema: StructType) -> Iterator[tuple[str, DataType]]:
    """Yield the dotted path and data type of each date or timestamp field."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from (
                (f"{field.name}.{path}", data_type)
                for path, data_type in _iter_temporal_fields(field.dataType)
            )
        elif type(field.dataType) in _STRING_PARSERS:
            yield field.name, field.dataType
