"""Dataset profiling: null counts, summary statistics and row previews."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

from kiosklens.functions.text import literal, quote_identifier
from kiosklens.operators.distributions import describe_distribution
from kiosklens.operators.relational import stack_columns

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def null_profile(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return the data type, null/NaN count and row count for each dataset's top-level columns."""
    profiles = [_count_nulls(name, df) for name, df in datasets.items()]
    return reduce(DataFrame.union, profiles)


def _count_nulls(dataset_name: str, df: DataFrame) -> DataFrame:
    def build_profile_expr(field: StructField) -> str:
        value_expr = quote_identifier(field.name)
        if isinstance(field.dataType, DoubleType | FloatType):
            value_expr = f"nanvl({value_expr}, NULL)"
        data_type = literal(field.dataType.simpleString())
        return f"struct({literal(field.name)}, {data_type}, count(*) - count({value_expr}), count(*))"

    counts = df.selectExpr(
        f"array({', '.join(map(build_profile_expr, df.schema))}) AS cells"
    )
    return counts.selectExpr(
        f"{literal(dataset_name)} AS dataset",
        "inline(cells) AS (column_name, data_type, null_count, row_count)",
    )


def describe_numeric(df: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles of each numeric column."""
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    values = stack_columns(df, [], numeric_columns, "column_name", "value")
    # Add one null per column (ignored by the stats) so empty input still yields a row per column.
    placeholders = df.sparkSession.sql(
        f"SELECT explode(array({', '.join(map(literal, numeric_columns))})), double(NULL)"
    )
    return describe_distribution(
        values.union(placeholders), ["column_name"], "value", QUARTILES
    ).drop("row_count")


def preview(df: DataFrame, order_by: Sequence[str], num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows (ascending, nulls last) with a 1-based ``position``."""
    order_clause = ", ".join(
        f"{quote_identifier(column)} NULLS LAST" for column in order_by
    )
    first_rows = df.orderBy(*map(asc_nulls_last, order_by)).limit(num_rows)
    return first_rows.selectExpr(
        f"row_number() OVER (ORDER BY {order_clause}) AS position", "*"
    )
