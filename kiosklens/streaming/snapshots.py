"""Load envelope files into the warehouse as they arrive."""

from __future__ import annotations

from uuid import UUID

from pyspark.sql import DataFrame, SparkSession

from kiosklens.plans.snapshots import build_daily_envelope_rows
from kiosklens.runtime import cached
from kiosklens.sources.batch_tables import BatchTable
from kiosklens.sources.envelopes import (
    DAILY,
    INVALID_ENVELOPE_SCHEMA,
    parse_envelopes,
    get_invalid_envelopes,
)
from kiosklens.sources.warehouse import Warehouse
from kiosklens.streaming.job import StreamJob


class SnapshotLoadsStream(StreamJob):
    """Append each one-day envelope's paid sessions exactly once, and set unsound envelopes aside.

    An envelope holds its sessions and their images, so the stream needs no state. It can take turns
    with other jobs on a shared ``warehouse``; by default it has one of its own in ``folder``.
    """

    inputs = ("feed_snapshots",)
    landing_time = "written_at"

    def __init__(
        self, spark: SparkSession, folder: str, warehouse: str | None = None
    ) -> None:
        super().__init__(spark, folder)
        self.unsound = BatchTable(spark, f"{folder}/unsound", INVALID_ENVELOPE_SCHEMA)
        self.table = Warehouse(spark, warehouse or f"{folder}/warehouse")

    def transform(self, snapshots_df: DataFrame) -> DataFrame:
        return parse_envelopes(snapshots_df, DAILY)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stable across restarts.
        query_id = UUID(
            self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        )
        with cached(batch_df):
            self.unsound.append(get_invalid_envelopes(batch_df), batch_id)
            self.table.load_once(
                build_daily_envelope_rows(batch_df), token=f"{query_id} {batch_id}"
            )

    def is_stored(self, batch_id: int) -> bool:
        """Return False: the warehouse assigns its own batch IDs, so ``store`` detects replays."""
        return False

    def result(self) -> DataFrame:
        return self.table.sessions("snapshot_id")
