"""Score text quality with an additive model trained on labelled documents.

Features are extracted from full texts on the executors, and the model is fitted on a bounded sample
of labelled documents. It has a few thousand parameters, and scoring is one scan with no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, xxhash64

from kiosklens.llm.additive_model import (
    AdditiveModel,
    BoostingSettings,
    fit_additive_model,
)
from kiosklens.llm.arrays import iter_text_batch_slices
from kiosklens.llm.frames import TEXT_BYTES, materialize
from kiosklens.llm.text_features import FEATURES, extract_text_features
from kiosklens.operators.relational import aggregate


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    settings: BoostingSettings = BoostingSettings(),
) -> AdditiveModel:
    """Train a model on ``docs`` joined by ``doc_id`` to the ``quality`` (0 or 1) in ``labels``.

    At most ``max_examples`` labelled documents are used, sampled by a hash of their id. Labels with
    a null id, null quality or no matching document are ignored, and multiple labels for one id are
    averaged. Rows are deduplicated. If there are no labels, the model accepts every text.
    """
    avg_labels = aggregate(
        labels.where("quality IS NOT NULL"), ["doc_id"], "avg(quality) AS quality"
    )
    sampled_labels = avg_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = sampled_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )

    @arrow_udf("array<double>")
    def featurize(texts: pa.Array) -> pa.Array:
        features = pa.FixedSizeListArray.from_arrays(
            _extract_features(texts).ravel(), len(FEATURES)
        )
        return features.cast(pa.list_(pa.float64()))

    labelled = docs.select("doc_id", "text").join(
        broadcast(materialize(sampled_labels, "labels")), "doc_id"
    )
    examples = labelled.select(
        "doc_id", featurize(expr(TEXT_BYTES)).alias("features"), "quality"
    )
    # One id may map to multiple texts, so reapply the limit after the join.
    examples = (
        examples.distinct().orderBy(xxhash64("doc_id", "features")).limit(max_examples)
    )
    sample = examples.toArrow()
    feature_matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(feature_matrix, sample["quality"].to_numpy(), settings)


def score_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (probability of good quality) and ``predicted`` (1 if ``score >= threshold``).

    The score depends only on the full text, so duplicate rows get the same score and null ids are
    allowed. A null text is scored as an empty string. An empty input gives an empty result.
    """

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(_extract_features(texts)))

    scored = docs.withColumn("score", score_texts(expr(TEXT_BYTES)))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _extract_features(texts: pa.Array) -> np.ndarray:
    return np.concatenate(
        [
            extract_text_features(texts[batch_slice])
            for batch_slice in iter_text_batch_slices(texts)
        ]
    )
