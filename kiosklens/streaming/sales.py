"""Streaming jobs for daily sales totals with a late-data cutoff and for revenue anomaly alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiosklens import schemas
from kiosklens.functions.measures import total
from kiosklens.functions.times import utc_date
from kiosklens.operators.feeds import START_DAY
from kiosklens.operators.relational import aggregate
from kiosklens.operators.series import revenue_alerts
from kiosklens.operators.sessions import flatten_paid_sessions, paid_sessions
from kiosklens.operators.summaries import aggregate_by_day
from kiosklens.periods import LAG_DAYS
from kiosklens.runtime import cached
from kiosklens.schemas import DATE, BOOLEAN, DOUBLE, LONG
from kiosklens.sources.batch_tables import BatchTable
from kiosklens.streaming.job import StreamJob

# Each paid session row's contribution to its daily totals.
_CONTRIBUTION_EXPRS = {
    "revenue": "IF(is_late, 0, payment.amount)",
    "transactions": "int(NOT is_late AND payment.amount IS NOT NULL)",
    "late_rows": "int(is_late)",
    "late_revenue": "IF(is_late, payment.amount, 0)",
}


class SalesWithCutoffStream(StreamJob):
    """Maintain daily sales, separating rows that arrived after the daily job loaded their date.

    A row is late if it arrived ``lag_days`` or more after its date. This depends only on the row,
    unlike a watermark, which would depend on arrival order and drop the row.
    """

    inputs = ("app_states",)

    def __init__(
        self, spark: SparkSession, folder: str, lag_days: int = LAG_DAYS
    ) -> None:
        super().__init__(spark, folder)
        self.lag_days = lag_days
        late_row_schema = schemas.build_struct(schemas.TABLES["app_states"], date=DATE)
        self.late_rows = BatchTable(spark, f"{folder}/late_rows", late_row_schema)
        totals_schema = schemas.build_struct(
            date=DATE, **dict.fromkeys(_CONTRIBUTION_EXPRS, LONG)
        )
        self.table = BatchTable(spark, f"{folder}/daily_sales", totals_schema)

    def transform(self, sessions_df: DataFrame) -> DataFrame:
        is_late = f"datediff({utc_date('fetched_at')}, date) >= {self.lag_days}"
        paid_df = paid_sessions(sessions_df).selectExpr("*", f"{START_DAY} AS date")
        return paid_df.where("date IS NOT NULL").selectExpr(
            "*", f"{is_late} AS is_late"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.late_rows.append(batch_df.where("is_late"), batch_id)
            partial_totals_df = self.table.read().union(
                batch_df.selectExpr("date", *_CONTRIBUTION_EXPRS.values())
            )
            sum_exprs = [f"{total(name)} AS {name}" for name in _CONTRIBUTION_EXPRS]
            self.table.replace(
                aggregate(partial_totals_df, ["date"], *sum_exprs), batch_id
            )


class RevenueAlertsStream(StreamJob):
    """Flag days whose revenue is an outlier relative to the previous seven days.

    The streaming state is one row per date. A late session also shifts the baselines of subsequent
    days, so every batch recomputes and overwrites all flags, which can raise or clear alerts.
    """

    inputs = ("app_states",)
    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str, deviations: float = 3) -> None:
        super().__init__(spark, folder)
        self.deviations = deviations
        schema = schemas.build_struct(
            date=DATE,
            revenue=LONG,
            baseline_mean=DOUBLE,
            baseline_std=DOUBLE,
            alert=BOOLEAN,
        )
        self.table = BatchTable(spark, f"{folder}/revenue_alerts", schema)

    def transform(self, sessions_df: DataFrame) -> DataFrame:
        return aggregate_by_day(
            flatten_paid_sessions(sessions_df),
            [],
            f"{total('transaction_amount')} AS revenue",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.replace(
            revenue_alerts(batch_df, deviations=self.deviations), batch_id
        )
