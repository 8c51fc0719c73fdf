"""Build the star schema and its daily summary for a date range."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from kiosklens.operators.star import (
    build_dim_sessions_from_links,
    build_fact_sessions_from_links,
    build_image_links,
)
from kiosklens.operators.summaries import build_daily_summary
from kiosklens.periods import DayRange
from kiosklens.plans.landing import write_snapshot
from kiosklens.runtime import run_concurrently
from kiosklens.sources.tables import write_table


class StarSchema(NamedTuple):
    """The fact, dimension and summary tables produced by a build."""

    facts: DataFrame
    dimension: DataFrame
    summary: DataFrame


def build_star_schema(
    sessions: DataFrame, images: DataFrame, days: DayRange, output: str
) -> StarSchema:
    """Write ``fact_sessions``, ``dim_sessions`` and ``combined_summary`` for ``days``.

    The feeds are read once into a ``snapshot`` of the date range. Image names are matched once and
    stored in ``image_links``, a flat table that stays efficient to read however many images a
    session ID has. The sales, behaviour and operations measures are all computed in a single pass
    over the fact table.
    """
    feeds = write_snapshot(sessions, images, days, f"{output}/snapshot")
    links = write_table(build_image_links(*feeds), f"{output}/image_links")

    def write_facts_and_summary() -> tuple[DataFrame, DataFrame]:
        facts = write_table(
            build_fact_sessions_from_links(feeds.sessions, links),
            f"{output}/fact_sessions",
        )
        return facts, write_table(
            build_daily_summary(facts), f"{output}/combined_summary"
        )

    def write_dimension() -> DataFrame:
        return write_table(
            build_dim_sessions_from_links(feeds.sessions, links),
            f"{output}/dim_sessions",
        )

    facts_and_summary, dimension = run_concurrently(
        sessions.sparkSession, write_facts_and_summary, write_dimension
    )
    return StarSchema(
        facts=facts_and_summary[0], dimension=dimension, summary=facts_and_summary[1]
    )
