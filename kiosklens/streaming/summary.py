"""Update the daily summary incrementally from both feeds, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiosklens.plans.refresh import IncrementalDailySummary, build_activity_rows
from kiosklens.sources.keyed_tables import COMPACTION_THRESHOLD
from kiosklens.streaming.job import StreamJob


class DailySummaryStream(StreamJob):
    """Maintain the eleven daily metrics, counting each image for every session with its code."""

    inputs = ("app_states", "image_assets")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        compact_after: int = COMPACTION_THRESHOLD,
    ) -> None:
        super().__init__(spark, folder)
        self.summary = IncrementalDailySummary(spark, folder, compact_after)
        self.table = self.summary.table

    def transform(self, sessions_df: DataFrame, images_df: DataFrame) -> DataFrame:
        return build_activity_rows(sessions_df, images_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.summary.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.summary.read()
