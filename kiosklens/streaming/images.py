"""Streaming jobs that aggregate images by session code and join them to their sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiosklens import schemas
from kiosklens.functions.times import duration_seconds, parse_timestamp, utc_date
from kiosklens.operators.feeds import START_TEXT, UPLOAD_TEXT
from kiosklens.operators.prefix_join import PREFIX
from kiosklens.operators.relational import skew_safe_join
from kiosklens.operators.sessions import paid_sessions
from kiosklens.plans.current_state import CurrentImageStats
from kiosklens.schemas import DATE, BOOLEAN, TIMESTAMP, DOUBLE, STRING, LONG
from kiosklens.sources.batch_tables import BatchTable
from kiosklens.sources.keyed_tables import COMPACTION_THRESHOLD, BucketedTable
from kiosklens.streaming.job import StreamJob

_JOIN_KEYS = ["session_id", "date"]
_LINK_SCHEMA = schemas.build_struct(
    id=STRING, session_id=STRING, date=DATE, asset_id=STRING, bytes=LONG
)


class ImageStatsStream(StreamJob):
    """Maintain image statistics per session code as records are redelivered and renamed."""

    inputs = ("image_assets",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.stats = CurrentImageStats(spark, folder)
        self.table = self.stats.totals

    def transform(self, images_df: DataFrame) -> DataFrame:
        return images_df.selectExpr(
            "asset_id", "public_id", "bytes", "pixels", "fetched_at"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.stats.apply(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.stats.read()


class SessionImagesStream(StreamJob):
    """Pair paid sessions with the images that were uploaded under their code on their day.

    Without a watermark, a stream-to-stream join would hold both feeds in its state for ever and
    could not split a busy code. Arrivals go to a table instead, and each batch fetches from it only
    the other feed's earlier rows of its own codes and days.
    """

    inputs = ("app_states", "image_assets")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        compact_after: int = COMPACTION_THRESHOLD,
    ) -> None:
        super().__init__(spark, folder)
        arrival_schema = schemas.build_struct(
            _LINK_SCHEMA, is_session=BOOLEAN, happened_at=TIMESTAMP
        )
        keys = ["is_session", *_JOIN_KEYS]
        self.arrivals = BucketedTable(
            spark, f"{folder}/arrivals", arrival_schema, keys, compact_after
        )
        pair_schema = schemas.build_struct(_LINK_SCHEMA, seconds_after_start=DOUBLE)
        self.table = BatchTable(spark, f"{folder}/pairs", pair_schema)

    def transform(self, sessions_df: DataFrame, images_df: DataFrame) -> DataFrame:
        starts_df = paid_sessions(sessions_df).selectExpr(
            "true AS is_session",
            "id AS session_id",
            f"{parse_timestamp(START_TEXT)} AS happened_at",
            "_id AS id",
        )
        uploads_df = images_df.selectExpr(
            "false AS is_session",
            f"{PREFIX} AS session_id",
            f"{parse_timestamp(UPLOAD_TEXT)} AS happened_at",
            "asset_id",
            "bytes",
        )
        arrivals_df = starts_df.unionByName(uploads_df, allowMissingColumns=True)
        return arrivals_df.selectExpr("*", f"{utc_date('happened_at')} AS date")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.arrivals.append(batch_df.where("date IS NOT NULL"), batch_id)
        self.arrivals.compact(batch_id)
        new_df = self.arrivals.added_since(batch_id)
        lookup_keys_df = new_df.selectExpr("NOT is_session AS is_session", *_JOIN_KEYS)
        old_sessions_df, old_images_df = (
            self.arrivals.buckets_of(lookup_keys_df.where(feed_filter), before=batch_id)
            for feed_filter in ("is_session", "NOT is_session")
        )
        self.table.append(
            _join_sessions_to_images(new_df, old_images_df.union(new_df)).union(
                _join_sessions_to_images(old_sessions_df, new_df)
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return all session-image pairs so far, plus one row for each unmatched session row."""
        next_batch_id = self.table.next_batch()
        arrivals_df = self.arrivals.read(before=next_batch_id)
        image_keys_df = (
            arrivals_df.where("NOT is_session").select(_JOIN_KEYS).distinct()
        )
        unmatched_df = skew_safe_join(
            arrivals_df.where("is_session"), image_keys_df, _JOIN_KEYS, "left_anti"
        )
        return self.table.read(before=next_batch_id).unionByName(
            unmatched_df.select("id", *_JOIN_KEYS), allowMissingColumns=True
        )


def _join_sessions_to_images(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Inner join the session rows in ``left_df`` to the image rows in ``right_df``."""
    starts_df = left_df.where("is_session").selectExpr(
        "id", *_JOIN_KEYS, "happened_at AS start_time"
    )
    uploads_df = right_df.where("NOT is_session").drop("id")
    return skew_safe_join(starts_df, uploads_df, _JOIN_KEYS, "inner").selectExpr(
        *_LINK_SCHEMA.names,
        f"{duration_seconds('start_time', 'happened_at')} AS seconds_after_start",
    )
