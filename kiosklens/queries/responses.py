"""Queries that parse raw API responses into session documents, image records and warehouse rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiosklens import schemas
from kiosklens.operators.schema_drift import schema_drift
from kiosklens.plans import extract
from kiosklens.plans.quarantine import quarantine_responses
from kiosklens.queries import sql_json
from kiosklens.queries import sql_parts as sql
from kiosklens.runtime import make_scratch_path
from kiosklens.sources import responses
from kiosklens.sources.tables import read_responses, read_table, write_table

_ANSWERS = sql_json.parse_json_sql("session_responses", "body", schemas.SESSION_BODY)
_PAGES = sql_json.parse_json_sql("image_pages", "body", schemas.PAGE_BODY)
_GOOD_ANSWERS = f"(FROM {_ANSWERS} WHERE status_code = 200 AND fault IS NULL)"
_GOOD_PAGES = f"(FROM {_PAGES} WHERE status_code = 200 AND fault IS NULL)"


def read_session_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Write the documents from valid session responses to a table and return their main fields."""
    parsed = responses.parse_session_responses(
        read_table(spark, tables, "session_responses")
    )
    documents = responses.explode_session_documents(parsed, ["response_id"])
    return write_table(
        documents, make_scratch_path(spark, "session-documents")
    ).selectExpr(
        "response_id",
        "position",
        "_id AS id",
        "id AS session_id",
        "page",
        "payment.paid",
        "payment.amount",
        "options.lang",
        "options.copies",
        "progress['startTime'] AS start_text",
        "array_size(map_keys(progress)) AS progress_keys",
        "array_size(result.uploadedImageUrls) AS url_count",
    )


READ_SESSION_RESPONSES_SQL = f"""
    SELECT response_id, position, d._id AS id, d.id AS session_id, page, payment.paid,
        payment.amount, options.lang, options.copies, progress['startTime'] AS start_text,
        cardinality(progress)::INT AS progress_keys, len(result.uploadedImageUrls)::INT AS url_count
    FROM {sql_json.elements(_GOOD_ANSWERS, "content.appStates", "response_id,")} d
"""


def read_image_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Return image records from all valid search pages, including pages unreachable by cursor."""
    parsed = responses.parse_image_pages(read_table(spark, tables, "image_pages"))
    return responses.explode_image_records(parsed, ["response_id", "pull_id"])


READ_IMAGE_PAGES_SQL = f"""
    SELECT * FROM {sql_json.elements(_GOOD_PAGES, "content.resources", "response_id, pull_id,")}
"""


def response_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine invalid responses, recording the failure reason and whether a retry succeeded."""
    output_path = make_scratch_path(spark, "response-quarantine")
    return quarantine_responses(*read_responses(spark, tables), output_path).drop(
        "body"
    )


RESPONSE_QUARANTINE_SQL = f"""
    SELECT feed, response_id, pull_id, status_code,
        if(status_code = 200, fault, 'http_error') AS reason,
        bool_or(reason IS NULL) OVER (PARTITION BY feed, pull_id, request_cursor) AS recovered
    FROM (
        SELECT 'sessions' AS feed, * EXCLUDE (content) FROM {_ANSWERS}
        UNION ALL BY NAME
        SELECT 'images' AS feed, * EXCLUDE (content) FROM {_PAGES}
    )
    QUALIFY reason IS NOT NULL
"""


def feed_schema_drift(spark: SparkSession, tables: str) -> DataFrame:
    """List each field and type the APIs return, when it was first seen and its declared type."""
    return schema_drift(*read_responses(spark, tables))


def follow_image_cursors(spark: SparkSession, tables: str) -> DataFrame:
    """Follow each pull's pagination cursors, write the records and return the final status."""
    pages = read_table(spark, tables, "image_pages")
    return extract.follow_cursors(pages, make_scratch_path(spark, "walked-records"))


_WALK = f"""
    WITH RECURSIVE pages AS MATERIALIZED (
        SELECT pull_id, response_id, request_cursor, content.resources,
            nullif(content.next_cursor, '') AS next_cursor
        FROM {_GOOD_PAGES}
        QUALIFY response_id = max(response_id) OVER (PARTITION BY pull_id, request_cursor)
    ),
    walk AS (
        SELECT *, 1 AS page_number, []::VARCHAR[] AS asked FROM pages WHERE request_cursor IS NULL
        UNION ALL
        SELECT p.*, w.page_number + 1, list_append(w.asked, p.request_cursor)
        FROM walk w JOIN pages p ON p.pull_id = w.pull_id AND p.request_cursor = w.next_cursor
        WHERE NOT list_contains(w.asked, p.request_cursor)
    )
"""
FOLLOW_IMAGE_CURSORS_SQL = f"""{_WALK}
    SELECT pull_id,
        CASE
            WHEN bool_or(page_number > 0 AND next_cursor IS NULL) THEN 'complete'
            WHEN bool_or(list_contains(asked, next_cursor)) THEN 'loop'
            ELSE 'broken'
        END AS ending,
        count(page_number)::INT AS pages_read, {sql.total("len(resources)")} AS records,
        {sql.total("list_sum([record.bytes FOR record IN resources])")} AS total_bytes,
        arg_max(response_id, page_number) AS last_response_id
    FROM (SELECT DISTINCT pull_id FROM image_pages) LEFT JOIN walk USING (pull_id)
    GROUP BY pull_id
"""


def extract_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Write a raw snapshot for each pull that both APIs completed; return every pull's outcome."""
    return extract.extract_snapshots(
        *read_responses(spark, tables), make_scratch_path(spark, "extract")
    )


_PULLS = f"""{_WALK},
    chosen AS (
        FROM {_GOOD_ANSWERS} QUALIFY response_id = max(response_id) OVER (PARTITION BY pull_id)
    ),
    landed AS (FROM chosen WHERE pull_id IN (SELECT pull_id FROM walk WHERE next_cursor IS NULL))
"""
EXTRACT_SNAPSHOTS_SQL = f"""{_PULLS}
    SELECT pull_id,
        CASE
            WHEN pull_id IN (SELECT pull_id FROM landed) THEN 'landed'
            WHEN pull_id IN (SELECT pull_id FROM chosen) THEN 'images_failed'
            ELSE 'sessions_failed'
        END AS outcome,
        start_date, end_date, session_rows, image_rows
    FROM (SELECT pull_id FROM session_responses UNION SELECT pull_id FROM image_pages)
    LEFT JOIN (
        SELECT pull_id, start_date, end_date, coalesce(len(content.appStates), 0) AS session_rows,
            {sql.total("len(resources)")} AS image_rows
        FROM landed JOIN walk USING (pull_id) GROUP BY ALL
    ) USING (pull_id)
"""


def daily_etl_from_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Load each venue's daily pull from raw responses into a new warehouse and return its rows."""
    output_path = make_scratch_path(spark, "daily-pulls")
    return extract.load_daily_pulls(
        *read_responses(spark, tables), f"{output_path}/warehouse", output_path
    )


_ONE_DAY_PULLS = "(FROM landed WHERE start_date = end_date)"
_PULL_FEEDS = (
    sql_json.elements(_ONE_DAY_PULLS, "content.appStates", "pull_id,"),
    sql_json.elements("walk", "resources", "pull_id,"),
)
DAILY_ETL_FROM_RESPONSES_SQL = (
    f"{_PULLS} SELECT * FROM {sql.warehouse_rows_sql(*_PULL_FEEDS, 'pull_id,')}"
)
