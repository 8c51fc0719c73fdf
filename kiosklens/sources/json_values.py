"""Fallback parser for the few JSON bodies Spark rejects, with the same rules but no limits.

Spark rejects very large bodies, very long strings, keys and numbers, deep nesting and duplicate
keys, although all of these are well-formed JSON.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from decimal import Context, Decimal

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructType,
)

_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[][{}]', re.DOTALL)
# Precision far exceeds that of a bigint; numbers that overflow the context become infinite.
_DECIMAL_CONTEXT = Context(prec=1000, traps=[])


def parse_json_object(
    text: str | None, parse_number: Callable = _DECIMAL_CONTEXT.create_decimal
) -> dict | None:
    """Parse ``text`` as a single JSON object, or return None. Duplicate keys use the last value."""

    def parse_fragment(fragment: str, nested_values: Iterator[object]) -> object:
        # NaN is a placeholder for an already parsed value. Any other constant is invalid JSON.
        return json.loads(
            fragment,
            parse_int=parse_number,
            parse_float=parse_number,
            parse_constant=lambda _: _take(nested_values),
        )

    try:
        try:
            value = parse_fragment(text or "", iter(()))
        except RecursionError:
            value = _load_iteratively(text, parse_fragment)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_body(text: str, schema: StructType, allow_unknown_fields: bool) -> dict:
    """Parse ``text`` against ``schema`` and return either its ``content`` or a ``fault`` code.

    Date and timestamp types are not supported.
    """
    value = parse_json_object(text)
    if value is None:
        return {"fault": "malformed"}
    if not allow_unknown_fields and value.keys() - set(schema.names):
        return {"fault": "unknown_field"}
    try:
        return {"content": _coerce_to_type(value, schema)}
    except TypeError:
        return {"fault": "wrong_type"}


def _take(nested_values: Iterator[object]) -> object:
    for value in nested_values:
        return value
    raise ValueError("NaN and Infinity are not JSON")


def _load_iteratively(
    text: str, parse_fragment: Callable[[str, Iterator[object]], object]
) -> object:
    """Parse each array and object at its closing bracket, so deep nesting needs no recursion."""
    stack, position = [([], [])], 0
    for token in _STRING_OR_BRACKET.finditer(text):
        if token[0] in "[{":
            stack[-1][0].append(f"{text[position : token.start()]} NaN ")
            stack.append(([], []))
            position = token.start()
        elif token[0] in "]}" and stack[1:]:
            fragments, nested_values = stack.pop()
            stack[-1][1].append(
                parse_fragment(
                    "".join(fragments) + text[position : token.end()],
                    iter(nested_values),
                )
            )
            position = token.end()
    fragments, nested_values = stack[0]
    return parse_fragment("".join(fragments) + text[position:], iter(nested_values))


def _coerce_to_type(value: object, data_type: DataType) -> object:
    match data_type, value:
        case _, None:
            return None
        case StructType(), dict():
            return {
                field.name: _coerce_to_type(value.get(field.name), field.dataType)
                for field in data_type
            }
        case MapType(), dict():
            entries = {
                _replace_lone_surrogates(key): _coerce_to_type(
                    item, data_type.valueType
                )
                for key, item in value.items()
            }
            return sorted(entries.items())
        case ArrayType(), list():
            return [_coerce_to_type(item, data_type.elementType) for item in value]
        case StringType(), str():
            return _replace_lone_surrogates(value)
        case BooleanType(), bool():
            return value
        case DoubleType(), Decimal():
            return float(value)
        case LongType(), Decimal() if -(2**63) <= value < 2**63 and value == int(value):
            return int(value)
    raise TypeError(f"not a {data_type.simpleString()}")


def _replace_lone_surrogates(value: str) -> str:
    """Replace each unpaired surrogate with a question mark, as Spark does."""
    return value if value.isascii() else value.encode(errors="replace").decode()
