"""Approximate aggregations that scan once and shuffle only mergeable, bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from kiosklens.operators.feeds import UPLOAD_DAY
from kiosklens.operators.prefix_join import PREFIX
from kiosklens.operators.profiling import QUARTILES
from kiosklens.operators.relational import aggregate, stack_columns
from kiosklens.operators.summaries import aggregate_by_day

# Merge in two stages so the final task does not receive one sketch per input split.
_MERGE_GROUP = "spark_partition_id() % 256 AS _merge_group"


def estimate_daily_quartiles(
    joined_df: DataFrame,
    columns: tuple[str, ...] = ("duration", "transaction_amount", "total_bytes"),
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute exact count, min and max, and quartiles within ``rank_error``, per day and column."""
    unpivoted_df = stack_columns(
        joined_df, ["start_time"], columns, "column_name", "value"
    )
    quantiles_sql = ", ".join(map(str, QUARTILES.values()))
    return aggregate_by_day(
        unpivoted_df,
        ["column_name"],
        "count(value) AS value_count",
        "min(value) AS min_value",
        f"percentile_approx(value, array({quantiles_sql}), {math.ceil(1 / rank_error)}) AS quartiles",
        "max(value) AS max_value",
    ).selectExpr(
        "date",
        "* EXCEPT (date, quartiles, max_value)",
        *[f"quartiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)],
        "max_value",
    )


def estimate_distinct_uploads(images: DataFrame, precision: int = 15) -> DataFrame:
    """Estimate distinct assets and name prefixes per upload day and trailing seven-day window.

    Uses HyperLogLog sketches with ``2 ** precision`` registers (about 0.6% error by default).
    Seven-day estimates union the daily sketches, so the images are scanned only once.
    """
    # Hash values first because the sketch would ignore empty strings.
    hashed_df = images.selectExpr(
        f"{UPLOAD_DAY} AS date",
        _MERGE_GROUP,
        "xxhash64(asset_id) AS asset",
        f"nvl2(public_id, xxhash64({PREFIX}), NULL) AS prefix",
    )
    partial_sketches = aggregate(
        hashed_df.where("date IS NOT NULL"),
        ["date", "_merge_group"],
        "count(*) AS image_rows",
        f"hll_sketch_agg(asset, {precision}) AS assets",
        f"hll_sketch_agg(prefix, {precision}) AS prefixes",
    )
    daily_sketches = aggregate(
        partial_sketches,
        ["date"],
        "sum(image_rows) AS image_rows",
        "hll_union_agg(assets) AS assets",
        "hll_union_agg(prefixes) AS prefixes",
    )
    same_day_filter = "FILTER (WHERE days_later = 0)"
    return aggregate(
        daily_sketches.selectExpr("*", "explode(sequence(0, 6)) AS days_later"),
        ["date + days_later AS date"],
        f"sum(image_rows) {same_day_filter} AS image_rows",
        f"hll_sketch_estimate(hll_union_agg(assets) {same_day_filter}) AS assets",
        f"hll_sketch_estimate(hll_union_agg(prefixes) {same_day_filter}) AS prefixes",
        "hll_sketch_estimate(hll_union_agg(assets)) AS assets_7day",
        "hll_sketch_estimate(hll_union_agg(prefixes)) AS prefixes_7day",
    ).where("image_rows IS NOT NULL")


def find_frequent_prefixes(images: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find prefixes that occur in at least a ``min_support`` fraction of non-null image names.

    Prefixes below half that threshold are never reported. A frequent-items sketch of ``m`` items
    has an error of at most ``3.5 / m`` of the rows; it is sized to stay below ``min_support / 4``.
    """
    max_items_tracked = math.ceil(16 / min_support)
    prefixes = images.where("public_id IS NOT NULL").selectExpr(
        f"{PREFIX} AS prefix", _MERGE_GROUP
    )
    partial_sketches = aggregate(
        prefixes,
        ["_merge_group"],
        "count(*) AS named_rows",
        f"approx_top_k_accumulate(prefix, {max_items_tracked}) AS sketch",
    )
    # Group by a constant so empty input yields no rows; a global combine would fail on it.
    merged_sketch = aggregate(
        partial_sketches,
        ["true AS everything"],
        "sum(named_rows) AS total_rows",
        f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch",
    )
    return merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {max_items_tracked})) AS (prefix, estimated_rows)",
        "total_rows",
    ).where(f"estimated_rows >= {0.75 * min_support} * total_rows")
