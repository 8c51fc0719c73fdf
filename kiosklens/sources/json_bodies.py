"""Parse JSON against an explicit schema, reporting validation errors instead of returning nulls.

Each string is parsed once, and its content is extracted from the same value that was validated.
Strings rejected by Spark's parser fall back to a Python parser without Spark's size limits.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, explode
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from kiosklens import schemas
from kiosklens.functions import json_types
from kiosklens.sources.json_values import parse_body

# Matches an unpaired surrogate escape, or a sequence made ambiguous by an escaped backslash.
_HIGH = r"\\u[dD][89abAB].."
_LOW = r"\\u[dD][c-fC-F].."
_LONE_SURROGATE_PATTERN = rf"{_HIGH}(?!{_LOW})|{_LOW}(?<!{_HIGH}{_LOW})|\\\\u[dD]"


def parse_json_column(
    df: DataFrame,
    json_col: str,
    schema: StructType,
    *,
    allow_unknown_fields: bool = True,
    known_fault: str = "string(NULL)",
    read: bool | str = True,
) -> DataFrame:
    """Parse ``json_col`` into typed ``content``. Invalid rows keep the text and get a ``fault``.

    The fault is the first that applies: the SQL expression ``known_fault`` if it is not null,
    ``malformed`` if the text is not exactly one well-formed JSON object, ``unknown_field`` if
    unknown fields are not allowed, or ``wrong_type``. For duplicate keys, the last value is used.

    Every row is validated. If ``read`` is false, no content is built. If it is a field name,
    content is built only for objects in which that field is not null.
    """
    # Spark stops parsing after the first value and would miss trailing text. Wrap the input in an
    # array ending in a random sentinel: anything but a single value breaks the syntax or shifts it.
    sentinel = uuid.uuid4().hex
    wrapped_json = f"""'[' || {json_col} || ',{{"_seal":"{sentinel}"}}]'"""
    # A key with an unpaired surrogate would fail the whole job, so bypass Spark's parser for those.
    has_escape = rf"contains({json_col}, r'\ud') OR contains({json_col}, r'\uD')"
    is_safe = f"{known_fault} IS NULL AND NOT (({has_escape}) AND {json_col} RLIKE r'{_LONE_SURROGATE_PATTERN}')"
    parsed_df = _with_column_evaluated_once(
        df, F.expr(f"try_parse_json(IF({is_safe}, {wrapped_json}, NULL))"), "_json"
    )

    variant_result = _parse_with_variant(schema, sentinel, allow_unknown_fields, read)
    parsed_df = _with_column_evaluated_once(
        parsed_df, F.expr(f"IF(_json IS NULL, NULL, {variant_result})"), "_first"
    )
    parsed_df = parsed_df.selectExpr(
        f"* EXCEPT (_json, {json_col})",
        f"explode(array(IF(_first IS NULL OR _first.fault IS NOT NULL, {json_col}, NULL))) AS {json_col}",
    )
    fallback_input = (
        f"IF(_first IS NULL AND {known_fault} IS NULL, coalesce({json_col}, ''), NULL)"
    )
    fallback_result = _parse_with_fallback(
        F.expr(fallback_input), schema, allow_unknown_fields
    )

    has_valid_times = json_types.has_parseable_times(
        lambda path: f"_second.content.{path}", schema
    )
    time_fault = f"IF({has_valid_times}, NULL, 'wrong_type')"
    fault = f"coalesce({known_fault}, _first.fault, _second.fault, {time_fault})"
    should_read = (
        f"_second.content.{read} IS NOT NULL" if isinstance(read, str) else read
    )
    content = f"coalesce(_first.content, IF({should_read} AND {has_valid_times}, _second.content, NULL))"
    validated_df = _with_column_evaluated_once(
        parsed_df, fallback_result, "_second"
    ).selectExpr(
        "* EXCEPT (_first, _second)", f"{fault} AS fault", f"{content} AS _written"
    )
    return validated_df.selectExpr(
        f"* EXCEPT (_written, {json_col})",
        f"nvl2(fault, {json_col}, NULL) AS {json_col}",
        f"{json_types.cast_to_declared_types('_written', schema)} AS content",
    )


def read_json_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read one JSON object per file into a ``content`` column. An invalid file fails the read."""
    files_df = spark.read.text(path, wholetext=True).selectExpr(
        "_metadata.file_path", "value"
    )
    raise_error_sql = "raise_error(file_path || ' is not usable: ' || fault)"
    return parse_json_column(files_df, "value", schema).selectExpr(
        f"IF(fault IS NULL, content, {raise_error_sql}) AS content"
    )


def _parse_with_variant(
    schema: StructType, sentinel: str, allow_unknown_fields: bool, read: bool | str
) -> str:
    """Build SQL for the ``fault`` and ``content`` struct of the array-wrapped variant ``_json``."""
    root = ("_json", "$[0]")

    def get_field(path: str, type_name: str) -> str:
        return f"try_variant_get(_json, '${path}', '{type_name}')"

    is_single_value = f"{get_field('[1]._seal', 'string')} <=> '{sentinel}'"
    has_valid_types = (
        f"{json_types.has_types_fast_path('_json', ArrayType(schema))}"
        f" OR {json_types.has_types(*root, schema)}"
    )
    has_valid_times = json_types.has_parseable_times(
        lambda path: get_field(f"[0].{path}", "string"), schema
    )
    has_unknown_fields = (
        "false" if allow_unknown_fields else json_types.has_unknown_field(*root, schema)
    )
    should_read = (
        f"{get_field(f'[0].{read}', 'string')} IS NOT NULL"
        if isinstance(read, str)
        else read
    )
    raw_type = json_types.to_raw_json_type(schema).simpleString()

    def build_result(fault: str, content: str = f"CAST(NULL AS {raw_type})") -> str:
        return f"named_struct('fault', string({fault}), 'content', {content})"

    return f"""CASE
        WHEN NOT ({json_types.is_object(*root)} AND {is_single_value}) THEN {build_result("'malformed'")}
        WHEN {has_unknown_fields} THEN {build_result("'unknown_field'")}
        WHEN NOT (({has_valid_types}) AND {has_valid_times}) THEN {build_result("'wrong_type'")}
        WHEN {should_read} THEN {build_result("NULL", get_field("[0]", raw_type))}
        ELSE {build_result("NULL")}
    END"""


def _parse_with_fallback(
    json_col: Column, schema: StructType, allow_unknown_fields: bool
) -> Column:
    """Parse each non-null JSON string in Python into a struct of ``fault`` and ``content``."""
    raw_type = json_types.to_raw_json_type(schema)
    result_schema = schemas.build_struct(fault=schemas.STRING, content=raw_type)

    @arrow_udf(result_schema)
    def parse_json_batch(batch: pa.Array) -> pa.Array:
        results = [
            None if text is None else parse_body(text, raw_type, allow_unknown_fields)
            for text in batch.to_pylist()
        ]
        return pa.array(results, to_arrow_type(result_schema))

    return parse_json_batch(json_col)


def _with_column_evaluated_once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add a column while preventing Spark from inlining its expression into downstream filters."""
    return df.withColumn(name, explode(array(expr)))
