"""Streaming jobs that load paid sessions and track the current state of each session document."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kiosklens import schemas
from kiosklens.functions.times import utc_date
from kiosklens.operators.feeds import collect_distinct_dates
from kiosklens.operators.relational import aggregate
from kiosklens.operators.sessions import IS_COMPLETED, flatten_paid_sessions
from kiosklens.runtime import cached
from kiosklens.schemas import DATE, BOOLEAN, TIMESTAMP, STRING, LONG
from kiosklens.sources.batch_tables import BatchTable
from kiosklens.sources.keyed_tables import KeyedTable
from kiosklens.streaming.job import StreamJob

# Rows that match on these columns are duplicates of the same delivery.
_DELIVERY_KEYS = ["id", "fetched_at"]


class PaidSessionsStream(StreamJob):
    """Flatten paid sessions and append each delivery exactly once.

    Duplicates can arrive arbitrarily late, so deduplicating in streaming state would retain every
    key indefinitely. Batches are deduplicated against the output table instead. A duplicate has the
    same landing date as its original, so only stored rows for the batch's landing dates are read.
    """

    inputs = ("app_states",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = schemas.build_struct(
            schemas.FLAT_SESSION, fetched_at=TIMESTAMP, landed_on=DATE
        )
        self.table = BatchTable(spark, f"{folder}/paid_sessions", schema)

    def transform(self, sessions_df: DataFrame) -> DataFrame:
        landing_exprs = ["fetched_at", f"{utc_date('fetched_at')} AS landed_on"]
        return flatten_paid_sessions(sessions_df, landing_exprs)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            landing_dates = collect_distinct_dates(batch_df, "landed_on")
            existing_df = self.table.read_days("landed_on", landing_dates)
            new_df = batch_df.dropDuplicates(_DELIVERY_KEYS).join(
                existing_df, _DELIVERY_KEYS, "left_anti"
            )
            self.table.append(new_df, batch_id, landing_dates)

    def result(self) -> DataFrame:
        return self.table.read().drop("landed_on")


class SessionStateStream(StreamJob):
    """Track each document's latest screen, latest payment and delivery count.

    State is kept in Spark's state store, and each batch upserts the documents it changed.
    """

    inputs = ("app_states",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = schemas.build_struct(
            id=STRING,
            session_id=STRING,
            page=STRING,
            paid=BOOLEAN,
            amount=LONG,
            first_seen=TIMESTAMP,
            last_seen=TIMESTAMP,
            deliveries=LONG,
            ever_completed=BOOLEAN,
        )
        self.table = KeyedTable(spark, f"{folder}/session_state", schema, "id")

    def transform(self, sessions_df: DataFrame) -> DataFrame:
        states_df = sessions_df.selectExpr(
            "_id AS id",
            "fetched_at",
            "id AS session_id",
            "page",
            "payment.paid",
            "payment.amount",
            f"{IS_COMPLETED} AS completed",
        )
        deduplicated_df = states_df.mapInArrow(
            _drop_nearby_duplicates, states_df.schema
        ).dropDuplicates(_DELIVERY_KEYS)
        return aggregate(
            deduplicated_df,
            ["id"],
            "max_by(struct(session_id, page, paid, amount), fetched_at) AS newest",
            "min(fetched_at) AS first_seen",
            "max(fetched_at) AS last_seen",
            "count(*) AS deliveries",
            "bool_or(completed) AS ever_completed",
        ).selectExpr("* EXCEPT (newest)", "newest.*")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(batch_df, batch_id)


def _drop_nearby_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate within each Arrow batch so that streaming deduplication shuffles fewer rows."""
    for batch in batches:
        grouped = pa.Table.from_batches([batch]).group_by(
            batch.schema.names, use_threads=False
        )
        yield from grouped.aggregate([]).to_batches()
