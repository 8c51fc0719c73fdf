"""Run the kiosk analytics jobs, for example from a scheduler."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from kiosklens.forecasting.segments import POOLED_SETTINGS
from kiosklens.operators.feeds import Feeds
from kiosklens.operators.series import TARGETS
from kiosklens.operators.validation import IMAGE_CHECKS, SESSION_CHECKS
from kiosklens.periods import LAG_DAYS, DayRange
from kiosklens.plans import extract, forecasts, landing, loading, snapshots
from kiosklens.plans.backfill import DailyBackfill, backfill_weekly_reports
from kiosklens.plans.current_state import CurrentWarehouse
from kiosklens.plans.daily import run_daily
from kiosklens.plans.history import SessionHistory
from kiosklens.plans.quarantine import quarantine_responses, validate_feed
from kiosklens.plans.refresh import IncrementalDailySummary
from kiosklens.plans.star import build_star_schema
from kiosklens.plans.weekly import run_weekly, write_forecast
from kiosklens.queries.catalog import discover_queries
from kiosklens.runtime import build_session
from kiosklens.sources.tables import read_responses, read_feeds, read_table, write_table
from kiosklens.streaming.images import ImageStatsStream, SessionImagesStream
from kiosklens.streaming.sales import RevenueAlertsStream, SalesWithCutoffStream
from kiosklens.streaming.sessions import PaidSessionsStream, SessionStateStream
from kiosklens.streaming.snapshots import SnapshotLoadsStream
from kiosklens.streaming.summary import DailySummaryStream

STREAMS = {
    "paid-sessions": PaidSessionsStream,
    "session-state": SessionStateStream,
    "snapshot-loads": SnapshotLoadsStream,
    "daily-summary": DailySummaryStream,
    "sales-with-cutoff": SalesWithCutoffStream,
    "revenue-alerts": RevenueAlertsStream,
    "image-stats": ImageStatsStream,
    "session-images": SessionImagesStream,
}
ENVELOPE_JOBS = {
    "split": snapshots.split_snapshots,
    "daily": snapshots.transform_daily_snapshots,
    "weekly": snapshots.transform_weekly_snapshots,
    "forecast": snapshots.forecast_weekly_snapshots,
}

# Each command's options are derived from its function signature. Parameters without a default are
# required.
_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_TREE_LIMITS_OPTION = {
    "type": lambda text: forecasts.Candidate(*map(int, text.split(":"))),
    "metavar": "DEPTH:LEAF_ROWS",
}
_OPTIONS = {
    "tables": {"help": "folder with the input tables, such as app_states.parquet"},
    "zone": {"help": "landing zone with both feeds in folders by day"},
    "output": {"help": "folder for this run's results"},
    "warehouse": {"help": "folder of the warehouse table"},
    "store": {"help": "folder in which the job keeps its tables from run to run"},
    "models": {"help": "folder of a saved model bundle"},
    "inbox": {
        "help": "folder with one subfolder of arriving Parquet files per input table"
    },
    "run_date": {**_DATE_OPTION, "help": "day of the run; today (UTC) if left out"},
    "start": {**_DATE_OPTION, "help": "first day"},
    "end": {**_DATE_OPTION, "help": "last day, included"},
    "landed_since": {
        **_DATE_OPTION,
        "help": "take the rows that landed on or after this day as new",
    },
    "mondays": {
        **_DATE_OPTION,
        "nargs": "+",
        "help": "run dates to rebuild; all if left out",
    },
    "weeks": {
        **_DATE_OPTION,
        "nargs": "+",
        "help": "first days of the validation weeks",
    },
    "instant": {
        "type": datetime.fromisoformat,
        "help": "ISO 8601 time; UTC without an offset",
    },
    "limits": {
        **_TREE_LIMITS_OPTION,
        "help": "greatest depth of the trees and least rows of a leaf",
    },
    "candidates": {
        **_TREE_LIMITS_OPTION,
        "nargs": "+",
        "help": "limits on the trees to choose from",
    },
    "target": {"help": f"what to forecast: {', '.join(TARGETS)}"},
    "lag_days": {"type": int, "help": "days between the loaded day and the run date"},
    "interval": {"help": "keep running with a batch this often, such as '5 minutes'"},
    "stream": {
        "choices": STREAMS,
        "metavar": "STREAM",
        "help": "one of the streams below",
    },
    "step": {
        "choices": ENVELOPE_JOBS,
        "metavar": "STEP",
        "help": "one of the steps below",
    },
    "name": {
        "choices": discover_queries(),
        "metavar": "NAME",
        "help": "one of the queries below",
    },
}


def land(spark: SparkSession, tables: str, zone: str) -> None:
    """Write both raw feeds to the landing zone, partitioned by day."""
    landing.write_landing_zone(*read_feeds(spark, tables), zone)


def daily(
    spark: SparkSession,
    warehouse: str,
    output: str,
    tables: str | None = None,
    zone: str | None = None,
    run_date: date | None = None,
    lag_days: int = LAG_DAYS,
) -> DataFrame:
    """Load one lagged day into the warehouse, and write its summary and report."""
    run_date = run_date or _today()
    feeds = _load_feeds(spark, tables, zone, DayRange.lagged_day(run_date, lag_days))
    run = run_daily(*feeds, run_date, warehouse, output, lag_days)
    print(f"files: {run.folder}")
    return run.report


def weekly(
    spark: SparkSession,
    output: str,
    tables: str | None = None,
    zone: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Train on the last 14 days, forecast the coming week and write the report tables."""
    run_date = run_date or _today()
    run = run_weekly(
        *_load_feeds(spark, tables, zone, DayRange.before(run_date)), run_date, output
    )
    print(f"files: {run.folder}\nmodels: {run.models}")
    run.performance_report.orderBy("position").show(truncate=False)
    return run.forecast_report.orderBy("date")


def forecast(
    spark: SparkSession, models: str, output: str, run_date: date | None = None
) -> DataFrame:
    """Forecast a week using only saved models."""
    return write_forecast(spark, models, run_date or _today(), output).orderBy("date")


def forecast_segments(
    spark: SparkSession,
    tables: str,
    output: str,
    run_date: date | None = None,
    limits: forecasts.Candidate | None = None,
) -> DataFrame:
    """Forecast the week for every language and photo filter with pooled random forests."""
    settings = (
        replace(POOLED_SETTINGS, **limits._asdict()) if limits else POOLED_SETTINGS
    )
    feeds = read_feeds(spark, tables)
    return forecasts.forecast_segments(*feeds, run_date or _today(), output, settings)


def select_model(
    spark: SparkSession,
    tables: str,
    weeks: Sequence[date],
    output: str,
    target: str = TARGETS[0],
    candidates: Sequence[forecasts.Candidate] = forecasts.PARAM_GRID,
) -> DataFrame:
    """Tune pooled forest hyperparameters on past weeks, then train and save the best model."""
    feeds = read_feeds(spark, tables)
    trials = forecasts.select_segment_model(*feeds, weeks, output, target, candidates)
    return trials.select(
        *forecasts.Candidate._fields, "candidate_mae", "chosen"
    ).distinct()


def backtest(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """Backtest the weekly forecast on past Mondays against a previous-week baseline."""
    return forecasts.run_backtest(*read_feeds(spark, tables), output).errors


def star(
    spark: SparkSession,
    start: date,
    end: date,
    output: str,
    tables: str | None = None,
    zone: str | None = None,
) -> DataFrame:
    """Write the fact table, dimension table and combined summary for a date range."""
    date_range = DayRange(start, end)
    return build_star_schema(
        *_load_feeds(spark, tables, zone, date_range), date_range, output
    ).summary


def backfill(
    spark: SparkSession,
    tables: str,
    store: str,
    start: date = date.min,
    end: date = date.max,
) -> None:
    """Run the daily load for every incomplete day; rerun to resume."""
    loaded_days = DailyBackfill(spark, store).run(
        *read_feeds(spark, tables), DayRange(start, end)
    )
    print(f"days loaded: {len(loaded_days)}")


def backfill_weekly(
    spark: SparkSession, tables: str, store: str, mondays: Sequence[date] = ()
) -> None:
    """Backfill the weekly report metrics for past Mondays."""
    backfill_weekly_reports(*read_feeds(spark, tables), store, mondays)


def upsert(
    spark: SparkSession, tables: str, store: str, landed_since: date = date.min
) -> None:
    """Upsert newly landed rows into the warehouse of current sessions."""
    CurrentWarehouse(spark, store).apply(
        *read_feeds(spark, tables).landed_since(landed_since)
    )


def record_history(
    spark: SparkSession, tables: str, store: str, landed_since: date = date.min
) -> None:
    """Apply newly landed session records to the versioned state history."""
    new_feeds = read_feeds(spark, tables).landed_since(landed_since)
    SessionHistory(spark, store).apply(new_feeds.sessions)


def state_at(
    spark: SparkSession, store: str, instant: datetime, output: str | None = None
) -> DataFrame:
    """Look up every session's state as of a timestamp, and optionally write it to Parquet."""
    states = SessionHistory(spark, store).as_of(instant)
    return write_table(states, output) if output else states


def refresh(
    spark: SparkSession, tables: str, store: str, landed_since: date = date.min
) -> DataFrame:
    """Merge newly landed rows into the stored daily summary; the first run takes all rows."""
    new_feeds = read_feeds(spark, tables).landed_since(landed_since)
    return (
        IncrementalDailySummary(spark, store)
        .refresh(*new_feeds)
        .groupBy("action")
        .count()
    )


def extract_pulls(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """Write a raw snapshot for every pull with complete responses from both services."""
    pulls = extract.extract_snapshots(*read_responses(spark, tables), output)
    return pulls.groupBy("outcome").count()


def load_pulls(spark: SparkSession, tables: str, warehouse: str, output: str) -> None:
    """Load every single-day pull from its raw service responses into the warehouse."""
    extract.load_daily_pulls(*read_responses(spark, tables), warehouse, output)


def envelopes(spark: SparkSession, step: str, tables: str, output: str) -> None:
    """Run a split, summary or forecast step on all envelope files."""
    ENVELOPE_JOBS[step](read_table(spark, tables, "feed_snapshots"), output)


def load_files(spark: SparkSession, tables: str, warehouse: str, output: str) -> None:
    """Load pending JSON Lines files into the warehouse, all-or-nothing per file."""
    loading.load_files(read_table(spark, tables, "load_lines"), warehouse, output)


def drop_reruns(spark: SparkSession, warehouse: str) -> None:
    """Deduplicate the warehouse, rewriting it with one row per session."""
    loading.deduplicate_warehouse(spark, warehouse)


def check_feeds(spark: SparkSession, tables: str, output: str) -> None:
    """Split both feeds into valid rows and quarantined rows with rejection reasons."""
    sessions, images = read_feeds(spark, tables)
    validate_feed(sessions, SESSION_CHECKS, f"{output}/sessions")
    validate_feed(images, IMAGE_CHECKS, f"{output}/images")


def check_responses(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """Quarantine invalid service responses."""
    quarantined = quarantine_responses(*read_responses(spark, tables), output)
    return quarantined.groupBy("feed", "reason").count()


def check_lines(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """Quarantine pending lines that fail validation against the warehouse schema."""
    quarantined = loading.quarantine_lines(
        read_table(spark, tables, "load_lines"), output
    )
    return quarantined.groupBy("reason").count()


def follow(
    spark: SparkSession,
    stream: str,
    inbox: str,
    store: str,
    interval: str | None = None,
) -> None:
    """Run a streaming job on incoming files; without an interval, stop once caught up."""
    STREAMS[stream](spark, store).follow(inbox, interval)


def query(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query, and optionally write its result to Parquet."""
    result = discover_queries()[name](spark, tables)
    return write_table(result, output) if output else result


COMMANDS: tuple[Callable[..., DataFrame | None], ...] = (
    land,
    daily,
    weekly,
    forecast,
    forecast_segments,
    select_model,
    backtest,
    star,
    backfill,
    backfill_weekly,
    upsert,
    record_history,
    state_at,
    refresh,
    extract_pulls,
    load_pulls,
    envelopes,
    load_files,
    drop_reruns,
    check_feeds,
    check_responses,
    check_lines,
    follow,
    query,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result, if any."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    result = command(SparkSession.getActiveSession() or build_session(), **options)
    if result is not None:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kiosklens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        _, *parameters = inspect.signature(command).parameters.values()
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            epilog="".join(
                _describe_choices(parameter.name) for parameter in parameters
            ),
            formatter_class=argparse.RawDescriptionHelpFormatter,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(command=command)
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                **_OPTIONS[parameter.name],
            )
    return parser


def _describe_choices(option: str) -> str:
    choices = _OPTIONS[option].get("choices", {})
    return "".join(
        f"{name}\n    {job.__doc__.splitlines()[0]}\n" for name, job in choices.items()
    )


def _today() -> date:
    return datetime.now(UTC).date()


def _load_feeds(
    spark: SparkSession, tables: str | None, zone: str | None, date_range: DayRange
) -> Feeds:
    if (tables is None) == (zone is None):
        raise SystemExit("give either --tables or --zone")
    return (
        read_feeds(spark, tables)
        if tables
        else landing.read_landing_zone(spark, zone, date_range)
    )
