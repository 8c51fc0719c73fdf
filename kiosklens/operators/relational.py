"""Aggregation and join helpers that stay parallel under data skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kiosklens.functions.text import literal, quote_identifier


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Raise ``ValueError`` unless ``df`` has all of ``columns``."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise ValueError(f"{dataset_name} lacks the columns {', '.join(missing)}")


def aggregate(df: DataFrame, keys: Sequence[str], *measures: str) -> DataFrame:
    """Group by the SQL expressions ``keys`` and compute the SQL expressions ``measures``."""
    return df.groupBy(*map(expr, keys)).agg(*map(expr, measures))


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: str = "fetched_at"
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_by`` value.

    Unlike a ranking window, partial aggregation reduces every key to one row per task before the
    shuffle, so even a heavily duplicated record costs no more than its scan.
    """
    non_key_columns = [
        quote_identifier(column) for column in df.columns if column not in keys
    ]
    latest = aggregate(
        df, keys, f"max_by(struct({', '.join(non_key_columns)}), {order_by}) AS _newest"
    )
    return latest.selectExpr(*keys, "_newest.*")


def skew_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join on ``keys`` so adaptive query execution (AQE) can split a hot key across tasks.

    Spark splits a skewed partition only when both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. Joining to an aggregate on its own grouping key,
    the usual case here, silently disables this optimization. Adding a hash of the keys as an extra
    join key forces dedicated shuffles, so the split always applies. Spark still broadcasts a side
    that is small enough.

    Only inner joins are split on both sides; for other join types, ``right`` should be unique by key.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if mismatched_keys := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"the two sides have different types for {', '.join(mismatched_keys)}"
        )
    key_hash = f"xxhash64({', '.join(keys)}) AS _key_hash"
    left = left.selectExpr("*", key_hash)
    right = right.selectExpr("*", key_hash)
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def stack_columns(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot numeric ``columns`` into ``name_col`` and ``value_col``, casting values to double."""
    pairs = ", ".join(
        f"{literal(column)}, double({quote_identifier(column)})" for column in columns
    )
    return df.selectExpr(
        *id_columns, f"stack({len(columns)}, {pairs}) AS ({name_col}, {value_col})"
    )
