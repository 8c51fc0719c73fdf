"""Build small input tables. All codes, URLs and amounts in the tests are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from kiosklens import schemas

DEFAULT_FETCHED_AT = "2024-11-08T12:00:00"


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_session_document(
    _id: str,
    code: str | None,
    start: str | None = "2024-11-08T10:00:00Z",
    end: str | None = None,
    *,
    amount: int | None = 25000,
    paid: bool | None = True,
    **overrides: object,
) -> dict:
    """Build a session document, paid and completed by default."""
    return {
        "_id": _id,
        "id": code,
        "page": "Result",
        "payment": {"paid": paid, "amount": amount},
        "progress": {"startTime": start, "endTime": end},
        "options": {"lang": "id", "filterFn": "none", "copies": 1},
        "result": {},
        **overrides,
    }


def make_image_record(
    asset_id: str,
    name: str | None,
    size: int | None = 100,
    created: str | None = "2024-11-08T10:02:00Z",
    **overrides: object,
) -> dict:
    """Build an image record."""
    return {
        "asset_id": asset_id,
        "public_id": name,
        "resource_type": "image",
        "secure_url": f"https://example.invalid/{asset_id}.jpg",
        "bytes": size,
        "width": 50,
        "height": 20,
        "aspect_ratio": 2.5,
        "pixels": 1000,
        "created_at": created,
        **overrides,
    }


def make_session_row(
    *args: object, landed: str = DEFAULT_FETCHED_AT, **overrides: object
) -> dict:
    """Build an ``app_states`` row."""
    return {
        **make_session_document(*args, **overrides),
        "fetched_at": parse_utc(landed),
    }


def make_image_row(
    *args: object, landed: str = DEFAULT_FETCHED_AT, **overrides: object
) -> dict:
    """Build an ``image_assets`` row."""
    return {**make_image_record(*args, **overrides), "fetched_at": parse_utc(landed)}


def serialize_body(body: object) -> str | None:
    """Serialize ``body`` to JSON, passing strings and None through unchanged."""
    return body if body is None or isinstance(body, str) else json.dumps(body)


def make_response_row(
    response_id: int, pull_id: int, body: object, status: int = 200, days: int = 1
) -> dict:
    """Build a ``session_responses`` row."""
    return {
        "response_id": response_id,
        "pull_id": pull_id,
        "start_date": date(2024, 11, 8),
        "end_date": date(2024, 11, 7 + days),
        "fetched_at": parse_utc(DEFAULT_FETCHED_AT),
        "status_code": status,
        "body": serialize_body(body),
    }


def make_page_row(
    response_id: int,
    pull_id: int,
    cursor: str | None,
    next_cursor: str | None,
    records: Iterable[dict] = (),
    **overrides: object,
) -> dict:
    """Build an ``image_pages`` row."""
    return {
        "response_id": response_id,
        "pull_id": pull_id,
        "request_cursor": cursor,
        "fetched_at": parse_utc(DEFAULT_FETCHED_AT),
        "status_code": 200,
        "body": serialize_body(
            {"resources": list(records), "next_cursor": next_cursor}
        ),
        **overrides,
    }


def make_snapshot_row(
    snapshot_id: int, body: object, written_at: str = DEFAULT_FETCHED_AT
) -> dict:
    """Build a ``feed_snapshots`` row."""
    return {
        "snapshot_id": snapshot_id,
        "written_at": parse_utc(written_at),
        "body": serialize_body(body),
    }


def make_line_row(
    line_id: int, file_id: int, content: object, written_at: str = DEFAULT_FETCHED_AT
) -> dict:
    """Build a ``load_lines`` row."""
    return {
        "line_id": line_id,
        "file_id": file_id,
        "written_at": parse_utc(written_at),
        "line_text": serialize_body(content),
    }


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from ``rows`` with the schema of the input table ``name``."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schemas.TABLES[name]))


def make_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame from ``rows`` with the schema of the input table ``name``."""
    return spark.createDataFrame(make_arrow_table(name, rows), schemas.TABLES[name])


def write_tables(folder: Path, **rows: Iterable[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in schemas.TABLES:
        pq.write_table(
            make_arrow_table(name, rows.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)
