"""Compute exact quantiles without collecting a group's values into one task.

Spark's ``percentile`` keeps every distinct value of a group in the memory of one task. This module
counts each distinct value first, then range-partitions the counts across the cluster. Partition
sizes determine each partition's rank offset, so every partition can rank its values independently.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from kiosklens.operators.relational import aggregate
from kiosklens.runtime import checkpoint


def describe_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute statistics of ``value_col`` grouped by one or more ``keys``, ignoring nulls and NaN.

    Returns ``row_count``, ``value_count``, ``mean``, the sample standard deviation ``std``,
    ``min_value``, one column per named quantile and ``max_value``. Quantile ``q`` of ``n`` sorted
    values is at position ``q * (n - 1)``, linearly interpolated between the adjacent values.
    """
    stats = aggregate(
        _rank_values(df, keys, value_col),
        ["_group"],
        "sum(row_count) AS row_count",
        "sum(weight) AS value_count",
        "max(mean) AS mean",
        "sqrt(try_divide(sum(weight * pow(value - mean, 2)), sum(weight) - 1)) AS std",
        "min(value) AS min_value",
        *[f"{_quantile(fraction)} AS {name}" for name, fraction in quantiles.items()],
        "max(value) AS max_value",
    )
    return stats.selectExpr("_group.*", "* EXCEPT (_group)")


def _rank_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return distinct values with ``weight``, starting ``rank``, group size ``n`` and group mean."""
    value_counts = aggregate(
        df,
        [*keys, f"nanvl(double({value_col}), NULL) AS value"],
        "count(*) AS row_count",
    )
    # Range boundaries are sampled, so checkpoint to ensure both reads see the same partitions.
    partitioned = checkpoint(
        value_counts.repartitionByRange(*keys, "value").selectExpr(
            f"struct({', '.join(keys)}) AS _group",
            "spark_partition_id() AS _slice",
            "value",
            "row_count",
            "nvl2(value, row_count, 0) AS weight",
        )
    )
    group_window = "PARTITION BY _group"
    partition_stats = aggregate(
        partitioned,
        ["_group", "_slice"],
        "sum(weight) AS size",
        "sum(weight * value) AS mass",
    ).selectExpr(
        "_group",
        "_slice",
        f"sum(size) OVER ({group_window} ORDER BY _slice) - size AS slice_rank",
        f"sum(size) OVER ({group_window}) AS n",
        f"try_divide(sum(mass) OVER ({group_window}), sum(size) OVER ({group_window})) AS mean",
    )
    return partitioned.join(partition_stats, ["_group", "_slice"]).selectExpr(
        "*",
        f"slice_rank + sum(weight) OVER ({group_window}, _slice ORDER BY value) - weight AS rank",
    )


def _quantile(fraction: float) -> str:
    position = f"double({fraction}) * (n - 1)"
    lower = f"max(value) FILTER (WHERE rank <= floor({position}))"
    upper = f"max(value) FILTER (WHERE rank <= ceil({position}))"
    return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
