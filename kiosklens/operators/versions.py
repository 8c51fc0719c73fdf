"""Build SCD Type 2 history from record deliveries: numbered versions with validity intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType

from kiosklens import schemas
from kiosklens.operators.relational import aggregate
from kiosklens.schemas import TIMESTAMP, LONG

VERSION_COLUMNS = schemas.build_struct(
    version=IntegerType(), valid_from=TIMESTAMP, valid_to=TIMESTAMP, deliveries=LONG
)


def build_state_versions(deliveries: DataFrame) -> DataFrame:
    """Collapse each ``id``'s consecutive deliveries with the same ``state`` into one version.

    Input must be unique by ``id`` and ``fetched_at``. To keep window partitions small, changes are
    detected within each ingestion hour, then across hours using their first and last states.
    """
    with_hour_df = deliveries.selectExpr(
        "*", "floor(unix_seconds(fetched_at) / 3600) AS hour"
    )
    hour_window = "OVER (PARTITION BY id, hour ORDER BY fetched_at)"
    flagged_deliveries = with_hour_df.selectExpr(
        "*",
        f"int((state != lag(state) {hour_window}) IS TRUE) AS changed",
        f"lead(fetched_at) {hour_window} AS next_at",
    ).selectExpr("*", f"sum(changed) {hour_window} AS changes")

    record_window = "OVER (PARTITION BY id ORDER BY hour)"
    hour_boundaries = (
        aggregate(
            flagged_deliveries,
            ["id", "hour"],
            "min(struct(fetched_at, state)) AS first",
            "max(struct(fetched_at, state, changes)) AS last",
        )
        .selectExpr(
            "*", f"int(NOT first.state <=> lag(last.state) {record_window}) AS opens"
        )
        .selectExpr(
            "id",
            "hour",
            f"sum(opens + last.changes) {record_window} - last.changes AS first_version",
            f"lead(first.fetched_at) {record_window} AS next_hour_at",
        )
    )
    return aggregate(
        flagged_deliveries.join(hour_boundaries, ["id", "hour"]),
        ["id", "int(first_version + changes) AS version", "state"],
        "min(fetched_at) AS valid_from",
        "max_by(coalesce(next_at, next_hour_at), fetched_at) AS valid_to",
        "count(*) AS deliveries",
    )
