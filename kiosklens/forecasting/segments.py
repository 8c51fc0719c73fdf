"""Pooled random forests trained across all language and filter series."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from kiosklens.forecasting.forests import ForestBundle, ForestSettings, train_forests
from kiosklens.forecasting.horizon import forecast_from_latest
from kiosklens.operators.series import FEATURES, SEGMENT_KEYS, TARGETS

# Most series are low-volume, so their daily values and rolling means are mostly noise. Large leaves
# and one random feature per split limit overfitting. Variance grows with sales, so high-volume days
# are down-weighted, and the forecast reflects a typical day rather than the mean.
# Capping the depth keeps model size independent of data size.
POOLED_SETTINGS = ForestSettings(
    max_depth=10,
    max_bins=128,
    min_leaf_rows=30,
    features_per_split="1",
    row_weight="1 / (1 + total_transactions)",
)

# Weight of the prior, in days, when shrinking a series' level towards the global mean.
_PRIOR_DAYS = 5


@dataclass(frozen=True)
class SegmentHistory:
    """A segment training ``table``, split at ``run_date`` into training and holdout periods."""

    table: DataFrame
    run_date: date

    def past(self) -> DataFrame:
        """Return the training rows with ``segment_level``, the series' mean revenue after shrinkage."""
        train_df = self.table.where(f"date < DATE '{self.run_date}'")
        global_mean = train_df.selectExpr(
            "try_divide(sum(daily_revenue), count(*))"
        ).scalar()
        segment_window = f"OVER (PARTITION BY {', '.join(SEGMENT_KEYS)})"
        return train_df.withColumn("_overall", global_mean).selectExpr(
            "* EXCEPT (_overall)",
            f"(sum(daily_revenue) {segment_window} + {_PRIOR_DAYS} * _overall)"
            f" / (count(*) {segment_window} + {_PRIOR_DAYS}) AS segment_level",
        )

    def train(
        self, settings: ForestSettings, targets: Sequence[str] = TARGETS
    ) -> ForestBundle:
        """Fit one forest per target, using only rows before ``run_date``."""
        return train_forests(
            self.past(), (*FEATURES, "segment_level"), targets, settings
        )

    def forecast(self, bundle: ForestBundle, how: str = "left") -> DataFrame:
        """Forecast the week from ``run_date`` for every known series and join the actual values."""
        join_keys = [*SEGMENT_KEYS, "date"]
        actuals = self.table.where(f"date >= DATE '{self.run_date}'").select(
            *join_keys, *bundle.forests
        )
        scored = forecast_from_latest(bundle, self.past(), SEGMENT_KEYS, self.run_date)
        return scored.join(actuals, join_keys, how)
