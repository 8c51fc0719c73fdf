"""Format daily and weekly report values as display strings."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField

from kiosklens.functions.text import format_measure, literal
from kiosklens.operators.series import METRIC_DECIMAL_TYPE

CURRENCY = "Rp "


class ReportLine(NamedTuple):
    """Display label and units for one metric in the weekly report."""

    metric: str
    label: str
    prefix: str = ""
    suffix: str = ""


# Rows of the weekly performance table, in display order, with their units.
PERFORMANCE_LINES = (
    ReportLine("daily_revenue", "Revenue", prefix=CURRENCY),
    ReportLine("total_transactions", "Transactions"),
    ReportLine("daily_images", "Images Generated"),
    ReportLine("total_duration", "Session Duration", suffix=" seconds"),
    ReportLine("total_discounts", "Discounts Given", prefix=CURRENCY),
)


def format_daily_report(summary: DataFrame) -> DataFrame:
    """Format the daily summary as strings, with its earliest date as ``report_date``.

    Doubles get two decimal places and no thousands separators; a null mean becomes an empty string.
    """

    def format_column(field: StructField) -> str:
        if isinstance(field.dataType, DoubleType):
            return f"{format_measure(field.name, grouping=False, null_text='')} AS {field.name}"
        return f"string({field.name}) AS {field.name}"

    dated_summary = summary.selectExpr("*", "string(min(date) OVER ()) AS report_date")
    return dated_summary.selectExpr("report_date", *map(format_column, summary.schema))


def performance_report(totals: DataFrame) -> DataFrame:
    """Label and format the rows of ``period_totals``.

    Values are rounded as decimals, because the floating-point representation of an exact halfway
    value may fall on either side of the midpoint.
    """
    exact_total = f"CAST(total AS {METRIC_DECIMAL_TYPE})"
    exact_average = f"try_divide({exact_total}, days)"

    def build_when_clause(position: int, line: ReportLine) -> str:
        units = {"prefix": line.prefix, "suffix": line.suffix}
        return f"""WHEN {literal(line.metric)} THEN struct(
            {position} AS position,
            {literal(line.label)} AS metric,
            total,
            daily_average,
            {format_measure(exact_total, **units)} AS total_text,
            {format_measure(exact_average, **units)} AS average_text
        )"""

    when_clauses = " ".join(
        build_when_clause(*indexed_line)
        for indexed_line in enumerate(PERFORMANCE_LINES, start=1)
    )
    return totals.selectExpr(f"inline(array(CASE metric {when_clauses} END))")


def forecast_report(forecast: DataFrame) -> DataFrame:
    """Return predicted revenue, transactions and images as both numbers and formatted strings."""
    return forecast.selectExpr(
        "string(date) AS date",
        "predicted_daily_revenue",
        "predicted_total_transactions",
        "predicted_daily_images",
        f"{format_measure('predicted_daily_revenue', prefix=CURRENCY)} AS revenue_text",
        f"{format_measure('predicted_total_transactions')} AS transactions_text",
        f"{format_measure('predicted_daily_images')} AS images_text",
    )
