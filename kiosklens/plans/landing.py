"""Store the raw feeds so that downstream jobs read only the dates they need."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kiosklens import schemas
from kiosklens.functions.times import is_date_in_range
from kiosklens.operators.feeds import Feeds, filter_date_window, with_dates
from kiosklens.operators.relational import aggregate
from kiosklens.periods import DayRange
from kiosklens.runtime import run_concurrently
from kiosklens.sources.tables import replace_days, write_table


def write_feeds(feeds: Feeds, output: str) -> Feeds:
    """Write the feeds to ``sessions`` and ``images`` under ``output``."""
    write_tasks = [
        partial(write_table, df, f"{output}/{feed}") for feed, df in feeds.named()
    ]
    return Feeds(*run_concurrently(feeds.sessions.sparkSession, *write_tasks))


def write_snapshot(
    sessions: DataFrame, images: DataFrame, days: DayRange, output: str
) -> Feeds:
    """Write the rows within ``days``, tagged with that range, as the immutable input of a run."""
    range_exprs = (
        f"DATE '{days.start}' AS range_start",
        f"DATE '{days.end}' AS range_end",
    )
    tagged_feeds = [
        df.selectExpr("*", *range_exprs)
        for df in filter_date_window(sessions, images, days)
    ]
    written_feeds = write_feeds(Feeds(*tagged_feeds), output)
    return Feeds(*[df.drop("range_start", "range_end") for df in written_feeds])


def write_landing_zone(
    sessions: DataFrame, images: DataFrame, landing_path: str
) -> Feeds:
    """Write both feeds to the landing zone, partitioned by UTC date, and return its full contents.

    Rows without a parseable timestamp go to the null partition. Only the partitions present in the
    input are overwritten, so the input must contain all rows for each of those dates.
    """
    dated_feeds = with_dates(sessions, images)
    write_tasks = [
        partial(replace_days, df, f"{landing_path}/{feed}")
        for feed, df in dated_feeds.named()
    ]
    return Feeds(*run_concurrently(sessions.sparkSession, *write_tasks))


def read_landing_zone(spark: SparkSession, landing_path: str, days: DayRange) -> Feeds:
    """Read the rows within ``days`` from the landing zone, pruning all other partitions."""

    def read_feed(feed: str, table_name: str) -> DataFrame:
        reader = spark.read.schema(
            schemas.build_struct(schemas.TABLES[table_name], date=schemas.DATE)
        )
        return (
            reader.parquet(f"{landing_path}/{feed}")
            .where(is_date_in_range("date", days))
            .drop("date")
        )

    return Feeds(
        read_feed("sessions", "app_states"), read_feed("images", "image_assets")
    )


def build_landing_inventory(feeds: Feeds) -> DataFrame:
    """Return the row count, distinct ID count and latest fetch time per feed and date."""
    sessions = feeds.sessions.selectExpr(
        "'sessions' AS feed", "date", "_id AS id", "fetched_at"
    )
    images = feeds.images.selectExpr(
        "'images' AS feed", "date", "asset_id AS id", "fetched_at"
    )
    return aggregate(
        sessions.union(images),
        ["feed", "date"],
        "count(*) AS row_count",
        "count(DISTINCT id) AS id_count",
        "max(fetched_at) AS last_fetched_at",
    )


def with_feed_totals(
    df: DataFrame, feeds: Feeds, join_key: str, condition: str
) -> DataFrame:
    """Add the row counts, total amount and total bytes of ``feeds`` to ``df`` by ``join_key``.

    The four totals are 0 for keys with no matching rows, and null where ``condition`` is not met.
    """
    sessions = feeds.sessions.selectExpr(
        join_key, "1 AS session_rows", "payment.amount AS total_amount"
    )
    images = feeds.images.selectExpr(
        join_key, "1 AS image_rows", "bytes AS total_bytes"
    )
    total_columns = ("session_rows", "total_amount", "image_rows", "total_bytes")
    combined = sessions.unionByName(images, allowMissingColumns=True)
    totals = aggregate(
        combined, [join_key], *[f"sum({name}) AS {name}" for name in total_columns]
    )
    return df.join(totals, join_key, "left").selectExpr(
        *df.columns,
        *[
            f"IF({condition}, coalesce({name}, 0), NULL) AS {name}"
            for name in total_columns
        ],
    )
