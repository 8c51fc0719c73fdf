"""Incrementally update the daily summary, at a cost proportional to the new and late-arriving rows.

Rows are pre-aggregated by session ID, date and ingestion date; image aggregates have a null date.
For each session ID in a batch, its previous contribution to each date is retracted and its updated
contribution is added. Sessions are never joined to images, and neither the historical feeds nor
other session IDs are reread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType

from kiosklens import schemas
from kiosklens.functions.measures import total, seconds_to_micros
from kiosklens.functions.times import is_date_in_list, utc_date
from kiosklens.operators.feeds import collect_distinct_dates
from kiosklens.operators.prefix_join import PREFIX
from kiosklens.operators.relational import aggregate
from kiosklens.operators.sessions import flatten_paid_sessions
from kiosklens.runtime import cached
from kiosklens.schemas import DATE, STRING, LONG
from kiosklens.sources.keyed_tables import (
    COMPACTION_THRESHOLD,
    BucketedTable,
    KeyedTable,
)

# Daily aggregates that depend only on sessions.
_SESSION_AGGS = {
    "sessions": "count(date)",
    "amount": "sum(transaction_amount)",
    "with_amount": "count(transaction_amount)",
    "discount": "sum(discount)",
    "micros": f"sum({seconds_to_micros('duration')})",
    "with_duration": "count(duration)",
    "copies": "sum(copies)",
    "with_copies": "count(copies)",
}
# Image aggregates per session ID, and their contribution to each session with that ID.
_IMAGE_AGGS = {
    "bytes": "sum(bytes)",
    "with_bytes": "count(bytes)",
    "pixels": "sum(pixels)",
    "with_pixels": "count(pixels)",
}
_IMAGE_CONTRIBUTION_EXPRS = {
    "bytes": "double(bytes)",
    "mean_bytes": "try_divide(bytes, with_bytes)",
    "pixels": "double(pixels)",
    "mean_pixels": "try_divide(pixels, with_pixels)",
}

# Contributions are decimals so that a retraction exactly cancels the value previously added.
_CONTRIBUTION_TYPE = DecimalType(38, 10)
_SESSION_TOTALS_SCHEMA = schemas.build_struct(
    date=DATE, **{**dict.fromkeys(_SESSION_AGGS, LONG), "micros": DecimalType(38, 0)}
)
_ACTIVITY_KEYS = ["session_id", "date", "landed_on"]
_ACTIVITY_SCHEMA = schemas.build_struct(
    _SESSION_TOTALS_SCHEMA,
    session_id=STRING,
    landed_on=DATE,
    **dict.fromkeys(_IMAGE_AGGS, LONG),
)
_DAILY_TOTALS_SCHEMA = schemas.build_struct(
    _SESSION_TOTALS_SCHEMA,
    **dict.fromkeys(_IMAGE_CONTRIBUTION_EXPRS, _CONTRIBUTION_TYPE),
)
_STORED_SUMMARY_SCHEMA = schemas.build_struct(
    schemas.DAILY_SUMMARY, totals=_DAILY_TOTALS_SCHEMA
)

# Summary measures derived from the daily totals.
_MEASURE_EXPRS = (
    "amount AS transaction_amount",
    "discount AS total_discount",
    "with_amount AS total_transactions",
    "micros / 1e6 AS total_duration",
    "try_divide(micros / 1e6, with_duration) AS avg_duration",
    "copies AS total_copies",
    "try_divide(copies, with_copies) AS avg_copies",
    "double(bytes) AS total_bytes",
    "double(mean_bytes) / sessions AS avg_bytes",
    "double(pixels) AS total_pixels",
    "double(mean_pixels) / sessions AS avg_pixels",
)


def build_activity_rows(sessions: DataFrame, images: DataFrame) -> DataFrame:
    """The dated paid sessions and the named images in one table. The inputs may be streams."""
    landed_on_expr = f"{utc_date('fetched_at')} AS landed_on"
    session_activity = flatten_paid_sessions(sessions, [landed_on_expr]).selectExpr(
        # The placeholder is too long to match any image prefix.
        "coalesce(session_id, '(no code)') AS session_id",
        f"{utc_date('start_time')} AS date",
        "landed_on",
        "transaction_amount",
        "discount",
        "duration",
        "copies",
    )
    image_activity = images.selectExpr(
        f"{PREFIX} AS session_id", landed_on_expr, "bytes", "pixels"
    )
    return session_activity.where("date IS NOT NULL").unionByName(
        image_activity.where("session_id IS NOT NULL"), allowMissingColumns=True
    )


class IncrementalDailySummary:
    """Daily summary table in which each batch upserts only the affected dates.

    A date is affected by a new paid session, or by a new image for any of its paid sessions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        compact_after: int = COMPACTION_THRESHOLD,
    ) -> None:
        self.activity = BucketedTable(
            spark, f"{folder}/activity", _ACTIVITY_SCHEMA, ["session_id"], compact_after
        )
        self.table = KeyedTable(
            spark, f"{folder}/daily_summary", _STORED_SUMMARY_SCHEMA, "date"
        )

    def add(self, activity: DataFrame, batch_id: int) -> None:
        """Add rows from ``build_activity_rows`` to the summary. Idempotent per ``batch_id``."""
        self._apply(_aggregate_activity(activity), batch_id)

    def store(self, sessions: DataFrame, images: DataFrame) -> None:
        """Update the summary from all rows received so far on a set of UTC ingestion dates.

        The rows replace the stored aggregates for those dates, so the operation is idempotent.
        """
        with cached(
            _aggregate_activity(build_activity_rows(sessions, images))
        ) as incoming:
            stored = self.activity.buckets_of(incoming)
            join_condition = [
                stored[key].eqNullSafe(incoming[key]) for key in _ACTIVITY_KEYS
            ]
            matched = stored.join(incoming, join_condition, "left_semi")
            negated_exprs = [
                f"-{name} AS {name}" for name in (*_SESSION_AGGS, *_IMAGE_AGGS)
            ]
            deltas = incoming.unionByName(
                matched.selectExpr(*_ACTIVITY_KEYS, *negated_exprs)
            )
            self._apply(
                _sum_by_keys(deltas, _ACTIVITY_KEYS), self.activity.next_batch()
            )

    def refresh(self, sessions: DataFrame, images: DataFrame) -> DataFrame:
        """Call ``store`` and return each date with its ``action``: inserted, updated or kept."""
        batch_id = self.table.next_batch()
        existing_dates = collect_distinct_dates(self.table.versions.read())
        self.store(sessions, images)
        affected_dates = collect_distinct_dates(
            self.table.versions.added_since(batch_id)
        )
        action_expr = f"""CASE
            WHEN NOT {is_date_in_list("date", existing_dates)} THEN 'inserted'
            WHEN {is_date_in_list("date", affected_dates)} THEN 'updated'
            ELSE 'kept'
        END"""
        return self.read().selectExpr("*", f"{action_expr} AS action")

    def read(self) -> DataFrame:
        """Return the summary as of the last committed batch."""
        return self.table.read().drop("totals")

    def _apply(self, deltas: DataFrame, batch_id: int) -> None:
        """Append ``deltas``, then merge all pending activity, including from interrupted runs."""
        first_pending_batch = self.table.next_batch()
        self.activity.append(deltas, batch_id)
        self.activity.compact(batch_id, lambda df: _sum_by_keys(df, _ACTIVITY_KEYS))

        pending = self.activity.added_since(first_pending_batch)
        previous = self.activity.rows_of(pending, before=first_pending_batch)
        signed = previous.selectExpr(
            "*", "explode(array(1, -1)) AS sign", "0 AS news"
        ).unionByName(pending.selectExpr("*", "1 AS sign", "1 AS news"))
        changes = _compute_daily_contributions(
            _sum_by_keys(signed.drop("landed_on"), ["sign", "session_id", "date"])
        )
        stored = aggregate(
            self.table.versions.read(), ["date"], "max_by(totals, _batch) AS totals"
        )
        totals = _sum_by_keys(
            stored.selectExpr("totals.*", "0 AS news").unionByName(changes), ["date"]
        )
        updates = totals.where("news > 0").drop("news")
        self.table.merge(
            updates.selectExpr("date", *_MEASURE_EXPRS, "struct(*) AS totals"), batch_id
        )


def _aggregate_activity(activity: DataFrame) -> DataFrame:
    agg_exprs = [
        f"{expr} AS {name}" for name, expr in (_SESSION_AGGS | _IMAGE_AGGS).items()
    ]
    return aggregate(activity, _ACTIVITY_KEYS, *agg_exprs)


def _sum_by_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Group by ``keys`` and sum all remaining columns."""
    sum_exprs = [f"{total(name)} AS {name}" for name in df.columns if name not in keys]
    return aggregate(df, keys, *sum_exprs)


def _compute_daily_contributions(session_totals: DataFrame) -> DataFrame:
    """Compute each session ID's contribution to each of its dates, multiplied by ``sign``.

    Expects one row per sign, session ID and date. ``news`` is positive where the session ID has
    new sessions on that date or any new images.
    """
    session_window = "OVER (PARTITION BY sign, session_id)"
    with_images = session_totals.selectExpr(
        "sign",
        "date",
        f"news + sum(IF(date IS NULL, news, 0)) {session_window} AS news",
        *_SESSION_AGGS,
        *[f"sum({name}) {session_window} AS {name}" for name in _IMAGE_AGGS],
    )
    return with_images.where("date IS NOT NULL").selectExpr(
        "date",
        "news",
        *[f"sign * {name} AS {name}" for name in _SESSION_AGGS],
        *[
            f"CAST(sign * sessions * {expr} AS {_CONTRIBUTION_TYPE.simpleString()}) AS {name}"
            for name, expr in _IMAGE_CONTRIBUTION_EXPRS.items()
        ],
    )
