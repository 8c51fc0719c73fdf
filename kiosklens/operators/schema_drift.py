"""Find every field and type that the services really send, beside what the schemas declare."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, inline_outer
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructType,
)

from kiosklens import schemas
from kiosklens.functions.text import literal
from kiosklens.operators.relational import aggregate
from kiosklens.runtime import checkpoint
from kiosklens.sources.json_values import parse_json_object

# JSON's name for each kind of parsed value and for each declared type.
_JSON_TYPES = {
    **dict.fromkeys([dict, StructType, MapType], "object"),
    **dict.fromkeys([list, ArrayType], "array"),
    **dict.fromkeys([str, StringType], "string"),
    **dict.fromkeys([float, LongType, DoubleType], "number"),
    **dict.fromkeys([bool, BooleanType], "boolean"),
    type(None): "null",
}
_FIELD_COUNT_TYPE = pa.struct(
    [("path", pa.string()), ("json_type", pa.string()), ("records", pa.int64())]
)


def schema_drift(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """Per feed, JSON Pointer and type: how many records have it, and when it was seen.

    Every successful answer that is one JSON object counts, also a wrongly typed one. Objects are
    entered at any depth and lists are not. ``declared_type`` is null for an undeclared path.
    """
    sessions = _profile_observed_fields(
        responses, "appStates", schemas.SESSION_DOCUMENT
    )
    images = _profile_observed_fields(pages, "resources", schemas.IMAGE_RECORD)
    return sessions.selectExpr("'sessions' AS feed", "*").union(
        images.selectExpr("'images'", "*")
    )


def _profile_observed_fields(
    answers: DataFrame, records: str, schema: StructType
) -> DataFrame:
    @arrow_udf("array<struct<path: string, json_type: string, records: long>>")
    def count_members(bodies: pa.Array) -> pa.Array:
        listed = (
            (parse_json_object(body.as_py(), float) or {}).get(records)
            for body in bodies
        )
        return pa.array(
            list(map(_count_json_fields, listed)), pa.list_(_FIELD_COUNT_TYPE)
        )

    members = answers.where("status_code = 200").select(
        "fetched_at", inline_outer(count_members("body"))
    )
    seen = ("min(fetched_at) AS first_seen", "max(fetched_at) AS last_seen")
    counts = checkpoint(
        aggregate(members, ["path", "json_type"], "sum(records) AS records", *seen)
    )
    all_records = counts.where("path = ''").selectExpr("sum(records)").scalar()
    declared = (
        f"CASE {' '.join(_iter_declared_type_cases('', schema))} END AS declared_type"
    )
    return (
        counts.where("path != ''")
        .withColumn("share", col("records") / all_records)
        .selectExpr(
            "path", "json_type", declared, "records", "share", "first_seen", "last_seen"
        )
    )


def _count_json_fields(records: object) -> list[tuple[bytes, str, int]]:
    """Path, type and number of records for each member of one answer; the empty path counts all."""
    records = records if isinstance(records, list) else []
    pending = [("", record) for record in records if isinstance(record, dict)]
    counts = Counter({("", dict): len(pending)})
    while pending:
        parent, members = pending.pop()
        for name, value in members.items():
            path = f"{parent}/{name.replace('~', '~0').replace('/', '~1')}"
            counts[path, type(value)] += 1
            if isinstance(value, dict):
                pending.append((path, value))
    return [
        (p.encode(errors="replace"), _JSON_TYPES[kind], n)
        for (p, kind), n in counts.items()
    ]


def _iter_declared_type_cases(parent: str, schema: StructType) -> Iterator[str]:
    """A SQL ``WHEN`` that gives the JSON type for each declared ``path``."""
    for field in schema:
        path = f"{parent}/{field.name}"
        declared = field.dataType
        yield f"WHEN path = {literal(path)} THEN '{_JSON_TYPES[type(declared)]}'"
        if isinstance(declared, StructType):
            yield from _iter_declared_type_cases(path, declared)
        elif isinstance(declared, MapType):
            entries = _JSON_TYPES[type(declared.valueType)]
            yield rf"WHEN path RLIKE r'^{path}/[^/]*\z' THEN '{entries}'"
