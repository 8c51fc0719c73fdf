"""DuckDB SQL that checks and reads JSON text under a declared schema."""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructType,
    TimestampType,
)

from kiosklens.queries.sql_parts import parse_timestamp_sql

_NODE_TEXT = "(node.value ->> '$')"
_IS_NUMBER = "node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')"

# Per declared type: the condition under which a JSON node fits it, and the type to read it as.
_TYPE_RULES = {
    StructType: ("node.type = 'OBJECT'", None),
    ArrayType: ("node.type = 'ARRAY'", None),
    MapType: ("node.type = 'OBJECT'", "MAP(VARCHAR, VARCHAR)"),
    StringType: ("node.type = 'VARCHAR'", "VARCHAR"),
    BooleanType: ("node.type = 'BOOLEAN'", "BOOLEAN"),
    DoubleType: (_IS_NUMBER, "DOUBLE"),
    LongType: (
        f"{_IS_NUMBER} AND try_cast({_NODE_TEXT} AS BIGINT) = try_cast({_NODE_TEXT} AS DOUBLE)",
        "BIGINT",
    ),
    DateType: (f"try_cast({_NODE_TEXT} AS DATE)::VARCHAR = {_NODE_TEXT}", "DATE"),
    TimestampType: (f"{parse_timestamp_sql(_NODE_TEXT)} IS NOT NULL", "VARCHAR"),
}


def parse_json_sql(
    table: str, text: str, schema: StructType, *, closed: bool = False
) -> str:
    """``table`` with the ``fault`` of ``text`` and its ``content``. ``closed`` bars extras."""
    rules = " ".join(
        f"WHEN regexp_full_match(node.fullkey, '{path}') THEN ({fits}) IS NOT TRUE"
        for path, fits in _iter_node_rules(r"\$", schema)
    )
    # DuckDB takes NaN, Infinity and trailing commas for JSON, so look for them outside strings.
    skeleton = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '""', 'g')"""
    is_json = rf"json_valid({text}) AND NOT regexp_matches({skeleton}, '(?i)nan|inf|,\s*[\]}}]')"
    return f"""(
        SELECT * EXCLUDE (doc),
            json_transform(if(fault IS NULL, doc, NULL), '{json.dumps(_to_json_structure(schema))}') AS content
        FROM (
            SELECT *, CASE
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN {closed} AND NOT list_has_all({schema.names}, json_keys(doc))
                    THEN 'unknown_field'
                WHEN EXISTS (
                    FROM json_tree(doc) node WHERE node.type <> 'NULL' AND CASE {rules} END
                ) THEN 'wrong_type'
            END AS fault
            FROM (SELECT *, if({is_json}, {text}, 'null') AS doc FROM {table})
        )
    )"""


def elements(rows: str, items: str, keys: str) -> str:
    """One row per element of the list ``items``, with its ``position`` and its fields."""
    return f"""(
        SELECT * EXCLUDE (item), item.* FROM (
            SELECT {keys} (generate_subscripts({items}, 1) - 1)::INT AS position,
                unnest({items}) AS item
            FROM {rows}
        )
    )"""


def _iter_node_rules(path: str, declared: DataType) -> Iterator[tuple[str, str]]:
    yield path, _TYPE_RULES[type(declared)][0]
    if isinstance(declared, StructType):
        for field in declared:
            yield from _iter_node_rules(rf'{path}\."?{field.name}"?', field.dataType)
    elif isinstance(declared, ArrayType):
        yield from _iter_node_rules(rf"{path}\[\d+\]", declared.elementType)
    elif isinstance(declared, MapType):
        yield from _iter_node_rules(rf"{path}\..*", declared.valueType)


def _to_json_structure(declared: DataType) -> object:
    if isinstance(declared, StructType):
        return {field.name: _to_json_structure(field.dataType) for field in declared}
    if isinstance(declared, ArrayType):
        return [_to_json_structure(declared.elementType)]
    return _TYPE_RULES[type(declared)][1]
