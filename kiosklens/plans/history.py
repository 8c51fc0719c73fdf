"""SCD Type 2 history of session state, for tracing refunds and point-in-time queries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from kiosklens import schemas
from kiosklens.functions.times import parse_timestamp
from kiosklens.operators.feeds import END_TEXT, START_TEXT
from kiosklens.operators.versions import VERSION_COLUMNS, build_state_versions
from kiosklens.runtime import cached
from kiosklens.schemas import BOOLEAN, TIMESTAMP, STRING, LONG
from kiosklens.sources.keyed_tables import (
    COMPACTION_THRESHOLD,
    BucketedTable,
    KeyedTable,
)

_STATE_SCHEMA = schemas.build_struct(
    session_id=STRING,
    page=STRING,
    paid=BOOLEAN,
    amount=LONG,
    discount=LONG,
    start_time=TIMESTAMP,
    end_time=TIMESTAMP,
)
_DELIVERY_SCHEMA = schemas.build_struct(
    id=STRING, fetched_at=TIMESTAMP, state=_STATE_SCHEMA
)
_VERSION_SCHEMA = schemas.build_struct(VERSION_COLUMNS, id=STRING, state=_STATE_SCHEMA)


class SessionHistory:
    """History table with one row per document and run of consecutive deliveries with equal state.

    A late-arriving delivery can split an existing version, so deliveries are also stored and each
    batch recomputes the versions of its documents. Batches may overlap, repeat or arrive out of
    order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        compact_after: int = COMPACTION_THRESHOLD,
    ) -> None:
        self.deliveries = BucketedTable(
            spark, f"{folder}/deliveries", _DELIVERY_SCHEMA, ["id"], compact_after
        )
        self.table = KeyedTable(
            spark,
            f"{folder}/versions",
            _VERSION_SCHEMA,
            "id",
            "version",
            compact_after=compact_after,
        )

    def apply(self, sessions: DataFrame) -> None:
        """Merge a batch of deliveries into the history, recovering any interrupted batch."""
        state_expr = f"""struct(id AS session_id, page, payment.paid, payment.amount, payment.discount,
            {parse_timestamp(START_TEXT)} AS start_time, {parse_timestamp(END_TEXT)} AS end_time)"""
        new_deliveries = sessions.selectExpr(
            "_id AS id", "fetched_at", f"{state_expr} AS state"
        )
        batch_id = self.deliveries.append(new_deliveries)
        self.deliveries.compact(batch_id, lambda df: df.distinct())

        pending_deliveries = self.deliveries.added_since(self.table.next_batch())
        # A new delivery never reduces the version count, so the merge needs no deletes.
        with cached(
            self.deliveries.rows_of(pending_deliveries).distinct()
        ) as deliveries:
            self.table.merge(build_state_versions(deliveries), batch_id)

    def read(self) -> DataFrame:
        """Return all versions, each valid from its first delivery until the next version starts."""
        return self.table.read().select(
            "id", "version", "state.*", "valid_from", "valid_to", "deliveries"
        )

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return each document's version as of ``timestamp``, treating naive datetimes as UTC."""
        timestamp_sql = f"TIMESTAMP '{timestamp.replace(tzinfo=timestamp.tzinfo or UTC).isoformat()}'"
        return self.read().where(
            f"valid_from <= {timestamp_sql} AND (valid_to > {timestamp_sql}) IS NOT FALSE"
        )
