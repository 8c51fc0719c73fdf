"""One MLlib random forest per target, trained, saved and scored as a bundle."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kiosklens.operators.relational import require_columns
from kiosklens.operators.series import FEATURES, TARGETS
from kiosklens.runtime import cached, checkpoint, run_concurrently

ROWS_PER_TRAINING_TASK = 20_000
TOP_FEATURES = 3

# With fewer rows, MLlib may draw an empty bootstrap sample, and that tree would predict 0.
MIN_ROWS_FOR_BAGGING = 12

# Relative tolerance for floating-point error that pushes a mean outside the training range.
ROUNDING_ERROR = 1e-12

_BUNDLE_METADATA_SCHEMA = """features array<string>, targets array<string>, lows array<double>,
    highs array<double>, settings string"""


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. The defaults grow full trees, which suits one row per day."""

    trees: int = 100
    seed: int = 42
    max_depth: int = 30
    max_bins: int = 256
    min_leaf_rows: int = 1
    features_per_split: str = "all"
    row_weight: str = "1"
    """SQL expression for each training row's sample weight."""


@dataclass(frozen=True)
class Forest:
    """A trained model with the minimum and maximum of its target in the training data."""

    model: RandomForestRegressionModel
    low: float
    high: float

    def without_rounding_error(self, prediction: str) -> str:
        """Return SQL that clips ``prediction`` to the training range, only to fix rounding error."""
        clipped = f"least(greatest({prediction}, {self.low!r}D), {self.high!r}D)"
        tolerance = ROUNDING_ERROR * max(abs(self.low), abs(self.high))
        return f"IF(abs({prediction} - {clipped}) <= {tolerance!r}D, {clipped}, {prediction})"


@dataclass(frozen=True)
class ForestBundle:
    """One forest per target, with the ordered list of input ``features``."""

    features: Sequence[str]
    forests: Mapping[str, Forest]
    settings: ForestSettings

    def predict(self, df: DataFrame) -> DataFrame:
        """Add an unrounded ``predicted_<target>`` column for every target."""
        require_columns(df, self.features, "the scoring input")
        scored = _with_feature_vector(df, self.features)
        for forest in self.forests.values():
            scored = forest.model.transform(scored)
        prediction_exprs = [
            f"{forest.without_rounding_error(f'_{target}')} AS predicted_{target}"
            for target, forest in self.forests.items()
        ]
        return scored.selectExpr(*df.columns, *prediction_exprs)

    def importances(self, spark: SparkSession, top_n: int = TOP_FEATURES) -> DataFrame:
        """Return normalized impurity-based feature importances, ranked within each target."""
        records = [
            {
                "target": target,
                "feature": self.features[index],
                "position": index + 1,
                "importance": float(importance) if forest.low < forest.high else 0.0,
            }
            for target, forest in self.forests.items()
            for index, importance in enumerate(
                forest.model.featureImportances.toArray()
            )
        ]
        rank = (
            "row_number() OVER (PARTITION BY target ORDER BY importance DESC, position)"
        )
        return (
            spark.createDataFrame(
                pa.Table.from_pylist(records),
                "target string, feature string, position int, importance double",
            )
            .selectExpr("*", f"{rank} AS importance_rank")
            .selectExpr("*", f"importance_rank <= {top_n} AS is_top")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save models, importances, settings and the feature and target lists to a new ``path``.

        The metadata is written last, so a partially saved bundle cannot be loaded.
        """
        run_concurrently(
            spark,
            partial(self.importances(spark).write.parquet, f"{path}/importances"),
            *[
                partial(forest.model.save, f"{path}/models/{target}")
                for target, forest in self.forests.items()
            ],
        )
        metadata = {
            "features": list(self.features),
            "targets": list(self.forests),
            "lows": [forest.low for forest in self.forests.values()],
            "highs": [forest.high for forest in self.forests.values()],
            "settings": asdict(self.settings),
        }
        spark.createDataFrame(pa.Table.from_pylist([metadata])).write.json(
            f"{path}/contents"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ForestBundle:
        """Load the bundle that ``save`` wrote to ``path``."""
        metadata = spark.read.json(f"{path}/contents", _BUNDLE_METADATA_SCHEMA).first()
        features, targets, lows, highs, settings = metadata
        loaders = [
            partial(RandomForestRegressionModel.load, f"{path}/models/{t}")
            for t in targets
        ]
        forests = dict(
            zip(targets, map(Forest, run_concurrently(spark, *loaders), lows, highs))
        )
        return cls(tuple(features), forests, ForestSettings(**json.loads(settings)))


def train_forests(
    train_df: DataFrame,
    features: Sequence[str] = FEATURES,
    targets: Sequence[str] = TARGETS,
    settings: ForestSettings = ForestSettings(),
) -> ForestBundle:
    """Fit one forest per target on all rows of ``train_df``, imputing nulls with column means.

    Raises ``ValueError`` if a column is missing or entirely null, or if the input is empty.
    """
    columns = [*features, *targets]
    require_columns(train_df, columns, "the training table")
    cast_exprs = [f"nanvl(double({column}), NULL) AS {column}" for column in columns]
    numeric_df = checkpoint(
        train_df.selectExpr(*cast_exprs, f"double({settings.row_weight}) AS _weight")
    )
    # Sum as decimals so that the mean does not depend on row order.
    stats_exprs = [
        f"struct(min({c}) AS low, max({c}) AS high, sum(CAST({c} AS DECIMAL(38, 12))) / "
        f"double(count({c})) AS mean) AS {c}"
        for c in columns
    ]
    stats = numeric_df.selectExpr("count(*) AS _rows", *stats_exprs).first()
    if stats["_rows"] == 0:
        raise ValueError("the training table has no rows")
    if all_null_columns := [column for column in columns if stats[column].mean is None]:
        raise ValueError(
            f"the training table has only nulls in {', '.join(all_null_columns)}"
        )

    # MLlib's bootstrap samples depend on partitioning and row order. Repartition and sort by value
    # so that training is deterministic regardless of the input layout.
    num_partitions = math.ceil(stats["_rows"] / ROWS_PER_TRAINING_TASK)
    impute_exprs = [f"coalesce({c}, {stats[c].mean!r}D) AS {c}" for c in columns]
    imputed_df = numeric_df.selectExpr(*impute_exprs, "_weight")
    row_key = expr(f"array({', '.join(imputed_df.columns)})")
    sorted_df = imputed_df.repartition(num_partitions, row_key).sortWithinPartitions(
        row_key
    )
    with cached(_with_feature_vector(sorted_df, features)) as examples:
        bootstrap = stats["_rows"] >= MIN_ROWS_FOR_BAGGING
        fit_jobs = [
            partial(_build_regressor(target, settings, bootstrap).fit, examples)
            for target in targets
        ]
        models = run_concurrently(train_df.sparkSession, *fit_jobs)
    forests = {
        target: Forest(model, stats[target].low, stats[target].high)
        for target, model in zip(targets, models)
    }
    return ForestBundle(tuple(features), forests, settings)


def _with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    cast_exprs = ", ".join(f"double({feature})" for feature in features)
    return df.withColumn("_features", array_to_vector(expr(f"array({cast_exprs})")))


def _build_regressor(
    target: str, settings: ForestSettings, bootstrap: bool
) -> RandomForestRegressor:
    return RandomForestRegressor(
        featuresCol="_features",
        labelCol=target,
        weightCol="_weight",
        predictionCol=f"_{target}",
        numTrees=settings.trees,
        seed=settings.seed,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        minInstancesPerNode=settings.min_leaf_rows,
        featureSubsetStrategy=settings.features_per_split,
        bootstrap=bootstrap,
        cacheNodeIds=True,
    )
