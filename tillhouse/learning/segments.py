"""Segment buyers by recency, frequency and monetary value (RFM)."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame

from tillhouse.learning.models import (
    ModelStore,
    constant_model,
    order_deterministically,
)
from tillhouse.marts.buyers import BUYER_KEY

RFM_FEATURES = ("recency_days", "n_orders", "spend")
N_SEGMENTS = 5


def fit_segment_model(buyers: DataFrame, n_segments: int = N_SEGMENTS) -> PipelineModel:
    """Fit k-means on log-transformed, standardised ``RFM_FEATURES``; the model adds ``segment``.

    Scaling is part of the pipeline, so new buyers are scored against the same centroids.
    """
    log_exprs = {
        f"scaled_{name}": f"log1p(greatest({name}, 0))" for name in RFM_FEATURES
    }
    n_buyers, *feature_stats = buyers.selectExpr(
        "count(*)",
        *(f"struct(avg({expr}), stddev_pop({expr}))" for expr in log_exprs.values()),
    ).first()
    if not n_buyers:
        return constant_model("segment", "0")
    scaled_exprs = ", ".join(
        f"({expr} - double({mean})) * double({1 / stddev if stddev else 0}) {name}"
        for (name, expr), (mean, stddev) in zip(log_exprs.items(), feature_stats)
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {scaled_exprs} FROM __THIS__"),
        VectorAssembler(inputCols=list(log_exprs), outputCol="features"),
        # The block solver fails when there are fewer distinct points than segments.
        KMeans(
            k=n_segments,
            predictionCol="segment",
            solver="row",
            maxIter=100,
            tol=5e-3,
            seed=1,
        ),
    ]
    return Pipeline(stages=stages).fit(buyers)


def segment_buyers(buyers: DataFrame, model_store: ModelStore) -> DataFrame:
    """Return each buyer's RFM features and segment, and save the model for scoring new buyers."""
    model = fit_segment_model(order_deterministically(buyers, BUYER_KEY))
    model_store.save(model)
    return model.transform(buyers).select(BUYER_KEY, *RFM_FEATURES, "segment")
