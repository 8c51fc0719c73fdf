"""Land the feeds, load the warehouse and incrementally update stored tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kiosklens import schemas
from kiosklens.operators.feeds import build_landing_time_filters
from kiosklens.plans import loading
from kiosklens.plans.backfill import (
    DailyBackfill,
    backfill_weekly_reports,
    summarise_loaded_rows,
)
from kiosklens.plans.current_state import CurrentWarehouse
from kiosklens.plans.daily import run_daily
from kiosklens.plans.history import SessionHistory
from kiosklens.plans.landing import write_landing_zone, build_landing_inventory
from kiosklens.plans.refresh import IncrementalDailySummary
from kiosklens.queries import DEFAULT_RUN_DATE, sql_json
from kiosklens.queries import sql_parts as sql
from kiosklens.runtime import make_scratch_path
from kiosklens.sources.tables import read_feeds, read_table


def land_raw_feeds(spark: SparkSession, tables: str) -> DataFrame:
    """Write both feeds to a date-partitioned landing zone and return counts per partition."""
    return build_landing_inventory(
        write_landing_zone(*read_feeds(spark, tables), make_scratch_path(spark, "zone"))
    )


LAND_RAW_FEEDS_SQL = f"""
    SELECT feed, date, count(*) AS row_count, count(DISTINCT id) AS id_count,
        max(fetched_at) AS last_fetched_at
    FROM (
        SELECT 'sessions' AS feed, {sql.START_TIMESTAMP}::DATE AS date, _id AS id, fetched_at FROM app_states
        UNION ALL
        SELECT 'images', {sql.CREATED_TIMESTAMP}::DATE, asset_id, fetched_at FROM image_assets
    )
    GROUP BY ALL
"""


def daily_etl_run(
    spark: SparkSession, tables: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the daily ETL job against a new warehouse and return the warehouse rows."""
    output_path = make_scratch_path(spark, "daily")
    return run_daily(
        *read_feeds(spark, tables), run_date, f"{output_path}/warehouse", output_path
    ).warehouse


DAILY_ETL_RUN_SQL = f"SELECT * FROM {sql.warehouse_rows_sql(*sql.feeds_in_range_sql('2024-11-08', '2024-11-08'))}"


def daily_etl_backfill(
    spark: SparkSession, tables: str, trial_days: int = 7
) -> DataFrame:
    """Backfill ``trial_days`` days, resume for the remaining days, and summarise the warehouse."""
    feeds = read_feeds(spark, tables)
    output_path = make_scratch_path(spark, "backfill")
    DailyBackfill(spark, output_path).run(*feeds, max_days=trial_days)
    resumed_backfill = DailyBackfill(spark, output_path)
    resumed_backfill.run(*feeds)
    return summarise_loaded_rows(resumed_backfill.warehouse())


_SAME_DAY_ROWS = sql.warehouse_rows_sql(
    f"(SELECT *, {sql.START_TIMESTAMP}::DATE AS day FROM app_states)",
    f"(SELECT *, {sql.CREATED_TIMESTAMP}::DATE AS day FROM image_assets)",
    "day,",
)
_LOADED = (
    f"{sql.SUMMARY_AGGS}, count(*) AS loaded_rows, sum(r.total_images) AS total_images"
)
DAILY_ETL_BACKFILL_SQL = (
    f"SELECT * FROM {sql.aggregate_by_day_sql(_SAME_DAY_ROWS, _LOADED)}"
)


def weekly_report_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill the weekly job's last-week totals for every Monday in the history."""
    return backfill_weekly_reports(
        *read_feeds(spark, tables), make_scratch_path(spark, "mondays")
    )


def _rows_per_weekly_run_sql(table: str, event_time: str) -> str:
    candidate_dates = f"[{event_time}::DATE + days::INT FOR days IN range(1, 15)]"
    exploded_sql = f"SELECT *, unnest({candidate_dates}) AS run_date FROM {table}"
    return f"(FROM ({exploded_sql}) WHERE isodow(run_date) = 1)"


_RUN_ROWS = sql.warehouse_rows_sql(
    _rows_per_weekly_run_sql("app_states", sql.START_TIMESTAMP),
    _rows_per_weekly_run_sql("image_assets", sql.CREATED_TIMESTAMP),
    "run_date,",
)
WEEKLY_REPORT_BACKFILL_SQL = f"""
    SELECT * FROM {sql.last_week_totals_sql(sql.training_table_sql(_RUN_ROWS, "run_date,"), "run_date,")}
"""


def load_line_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine lines that fail warehouse schema validation and return the rejection reasons."""
    lines_df = read_table(spark, tables, "load_lines")
    return loading.quarantine_lines(
        lines_df, make_scratch_path(spark, "bad-lines")
    ).drop("line_text")


_LINES = sql_json.parse_json_sql(
    r"(FROM load_lines WHERE regexp_matches(line_text, '[^\s\pZ]'))",
    "line_text",
    schemas.WAREHOUSE_ROW,
    closed=True,
)
LOAD_LINE_REJECTS_SQL = f"""
    SELECT line_id, file_id, fault AS reason,
        (SELECT count(*) FROM load_lines WHERE file_id = bad.file_id) AS file_lines
    FROM {_LINES} bad WHERE fault IS NOT NULL
"""


def warehouse_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load pending JSON Lines files into a new warehouse, all-or-nothing per file."""
    output_path = make_scratch_path(spark, "load")
    lines_df = read_table(spark, tables, "load_lines")
    return loading.load_files(lines_df, f"{output_path}/warehouse", output_path)


_LOADED_LINES = f"""(
    SELECT * REPLACE (
        {sql.parse_timestamp_sql("start_time")} AS start_time, {sql.parse_timestamp_sql("end_time")} AS end_time)
    FROM (
        SELECT line_id, file_id, written_at, content.* FROM {_LINES}
        QUALIFY count(fault) OVER (PARTITION BY file_id) = 0
    )
)"""
WAREHOUSE_LOAD_SQL = f"SELECT * EXCLUDE (written_at) FROM {_LOADED_LINES}"


def warehouse_drop_reruns(spark: SparkSession, tables: str) -> DataFrame:
    """Load pending files, then deduplicate the warehouse to one row per session."""
    output_path = make_scratch_path(spark, "load")
    warehouse_path = f"{output_path}/warehouse"
    loading.load_files(
        read_table(spark, tables, "load_lines"), warehouse_path, output_path
    )
    deduplicated_df = loading.deduplicate_warehouse(spark, warehouse_path)
    return deduplicated_df.selectExpr(
        "line_id", *schemas.WAREHOUSE_ROW.names, "times_loaded"
    )


WAREHOUSE_DROP_RERUNS_SQL = f"""
    SELECT * EXCLUDE (file_id, written_at),
        if(id IS NULL, 1, count(*) OVER (PARTITION BY id)) AS times_loaded
    FROM {_LOADED_LINES}
    QUALIFY id IS NULL
        OR row_number() OVER (PARTITION BY id ORDER BY written_at DESC, line_id DESC) = 1
"""


def warehouse_upsert(spark: SparkSession, tables: str, batches: int = 3) -> DataFrame:
    """Upsert both feeds in batches into a warehouse with one current row per paid session."""
    warehouse = CurrentWarehouse(spark, make_scratch_path(spark, "upsert"))
    feeds = read_feeds(spark, tables)
    warehouse.apply_all(
        feeds.where(batch_filter)
        for batch_filter in build_landing_time_filters(feeds, batches)
    )
    return warehouse.read()


_CURRENT_FEEDS = (
    sql.latest_records_sql("app_states", "_id"),
    sql.latest_records_sql("image_assets", "asset_id"),
)
WAREHOUSE_UPSERT_SQL = f"SELECT * FROM {sql.warehouse_rows_sql(*_CURRENT_FEEDS)}"


def session_state_history(
    spark: SparkSession, tables: str, batches: int = 3
) -> DataFrame:
    """Apply the session feed in batches to build an SCD Type 2 history of session states."""
    history = SessionHistory(spark, make_scratch_path(spark, "history"))
    sessions_df = read_table(spark, tables, "app_states")
    for batch_filter in build_landing_time_filters([sessions_df], batches):
        history.apply(sessions_df.where(batch_filter))
    return history.read()


_STATE = "session_id, page, paid, amount, discount, start_time, end_time"
SESSION_STATE_HISTORY_SQL = f"""
    WITH states AS (
        SELECT DISTINCT s._id AS id, fetched_at, s.id AS session_id, page, payment.paid,
            payment.amount, payment.discount, {sql.START_TIMESTAMP} AS start_time, {sql.END_TIMESTAMP} AS end_time
        FROM app_states s
    ), steps AS (
        SELECT *, row({_STATE}) IS DISTINCT FROM
            lag(row({_STATE})) OVER (PARTITION BY id ORDER BY fetched_at) AS opens
        FROM states
    ), numbered AS (
        SELECT *, sum(opens::INT) OVER (PARTITION BY id ORDER BY fetched_at) AS version FROM steps
    )
    SELECT id, version::INT AS version, {_STATE}, min(fetched_at) AS valid_from,
        lead(min(fetched_at)) OVER (PARTITION BY id ORDER BY version) AS valid_to,
        count(*) AS deliveries
    FROM numbered GROUP BY id, version, {_STATE}
"""


def daily_summary_refresh(
    spark: SparkSession, tables: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Store a summary of rows landed before ``run_date``, then refresh it with the later rows."""
    feeds = read_feeds(spark, tables)
    summary = IncrementalDailySummary(spark, make_scratch_path(spark, "daily-summary"))
    summary.store(*feeds.landed_before(run_date))
    return summary.refresh(*feeds.landed_since(run_date))


_IS_NEW = "fetched_at >= TIMESTAMPTZ '2024-11-18 00:00:00Z'"
DAILY_SUMMARY_REFRESH_SQL = f"""
    SELECT * FROM {sql.aggregate_by_day_sql(sql.warehouse_rows_sql(), sql.SUMMARY_AGGS)}
    JOIN (
        SELECT start_time::DATE AS date, CASE
            WHEN bool_and({_IS_NEW}) THEN 'inserted'
            WHEN bool_or({_IS_NEW} OR session_id IN (
                SELECT left(public_id, 6) FROM image_assets WHERE {_IS_NEW})) THEN 'updated'
            ELSE 'kept'
        END AS action
        FROM {sql.flat(keys="fetched_at,")} GROUP BY 1
    ) USING (date)
"""
