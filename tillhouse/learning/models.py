"""Train and persist linear models over numeric and categorical features.

Categorical features are hashed, so no vocabulary of sellers or states is collected and unseen
values have no effect. L2 regularization shrinks estimates for rare values toward the mean.
Numeric features have dedicated vector indices. Categorical features share ``2**hash_bits`` buckets
regardless of data size; fitting warns and suggests a larger value when collisions become frequent.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    col,
    count,
    count_if,
    expm1,
    greatest,
    lit,
    log1p,
)
from pyspark.sql.types import StructType

from tillhouse.sources.scratch import write_table

log = logging.getLogger(__name__)

HASH_BITS = 16

# L2 regularization strength, expressed as a number of pseudo-observations with zero effect.
_PRIOR_ROWS = 3.0
_SOLVER_PARAMS = {"standardization": False, "maxIter": 50, "tol": 1e-4}
_SLOTS_PER_VALUE = 4


@dataclass(frozen=True)
class ModelStore:
    """A directory holding a fitted ``model`` and its ``quality`` metrics."""

    spark: SparkSession
    path: str

    def save(self, model: PipelineModel) -> None:
        """Save the model, overwriting any existing one."""
        model.write().overwrite().save(f"{self.path}/model")

    def load(self) -> PipelineModel:
        """Load the saved model."""
        return PipelineModel.load(f"{self.path}/model")

    def report(self, metrics: Mapping[str, float | None]) -> None:
        """Log and save evaluation metrics."""
        log.info("held-out quality of %s: %s", self.path, dict(metrics))
        metric_cols = [
            lit(value).cast("double").alias(name) for name, value in metrics.items()
        ]
        write_table(
            self.spark.range(1, numPartitions=1).select(*metric_cols),
            self.path,
            "quality",
        )

    def quality(self) -> dict[str, float | None]:
        """Load the saved evaluation metrics."""
        return self.spark.read.parquet(f"{self.path}/quality").first().asDict()


def log_transform(value: Column) -> Column:
    """Apply ``log1p`` to a size or duration, returning 0 for null or negative values."""
    return log1p(greatest(value, lit(0)))


def order_deterministically(train_df: DataFrame, key: str) -> DataFrame:
    """Repartition and sort the training data by a unique key so that fitting is reproducible."""
    return train_df.repartition(key).sortWithinPartitions(key)


def constant_model(output_col: str, sql_value: str) -> PipelineModel:
    """Build a model that predicts a constant, as a fallback for insufficient training data."""
    transformer = SQLTransformer(
        statement=f"SELECT *, {sql_value} AS {output_col} FROM __THIS__"
    )
    return PipelineModel([transformer])


def fit_risk_model(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    hash_bits: int = HASH_BITS,
) -> PipelineModel:
    """Fit a logistic regression on a boolean label, or a constant if either class is missing."""
    labelled_df = train_df.withColumn("label", col(label_col).cast("double"))
    n_rows, label_mean, encoder = _profile_training_data(
        labelled_df, feature_cols, hash_bits
    )
    if label_mean in (None, 0.0, 1.0):
        return constant_model(
            "risk", f"double({((label_mean or 0) * n_rows + 1) / (n_rows + 2)})"
        )
    regression = LogisticRegression(regParam=_PRIOR_ROWS / n_rows, **_SOLVER_PARAMS)
    return Pipeline(stages=[encoder, regression]).fit(labelled_df)


def with_risk(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``risk``, the positive-class probability predicted by a model from ``fit_risk_model``."""
    predictions = model.transform(df)
    risk = (
        col("risk")
        if "risk" in predictions.columns
        else vector_to_array("probability")[1]
    )
    return predictions.select(*df.columns, risk.alias("risk"))


def evaluate_risk(predictions: DataFrame, label_col: str) -> dict[str, float | None]:
    """Return the labelled and positive row counts, and ROC AUC if both classes are present."""
    labelled_df = predictions.select(
        "risk", col(label_col).cast("double").alias("label")
    ).dropna()
    n_rows, n_positive = labelled_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    auc = evaluator.evaluate(labelled_df) if 0 < n_positive < n_rows else None
    return {"n_rows": n_rows, "n_positive": n_positive, "auc": auc}


def fit_duration_model(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    duration_col: str,
    hash_bits: int = HASH_BITS,
) -> PipelineModel:
    """Fit a linear regression on log duration, to target the median rather than the long tail."""
    labelled_df = train_df.withColumn("label", log_transform(col(duration_col)))
    n_rows, _, encoder = _profile_training_data(labelled_df, feature_cols, hash_bits)
    if not n_rows:
        return constant_model("prediction", "double(0)")
    regression = LinearRegression(
        solver="l-bfgs", regParam=_PRIOR_ROWS / n_rows, **_SOLVER_PARAMS
    )
    return Pipeline(stages=[encoder, regression]).fit(labelled_df)


def with_duration(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the non-negative duration predicted by a model from ``fit_duration_model``."""
    predicted_duration = greatest(expm1("prediction"), lit(0.0))
    return model.transform(df).select(*df.columns, predicted_duration.alias(output_col))


def _profile_training_data(
    labelled_df: DataFrame, feature_cols: Sequence[str], hash_bits: int
) -> tuple[int, float, SQLTransformer]:
    """Return the row count, the label mean and the stage that encodes the feature vector."""
    dtypes = dict(labelled_df.dtypes)
    categorical_cols = [
        name for name in feature_cols if dtypes[name] in ("string", "boolean")
    ]
    n_rows, label_mean, *cardinalities = labelled_df.agg(
        count("*"), avg("label"), *map(approx_count_distinct, categorical_cols)
    ).first()
    if (
        recommended_bits := (_SLOTS_PER_VALUE * sum(cardinalities)).bit_length()
    ) > hash_bits:
        log.warning(
            "%d text values collide often; set hash_bits to %d",
            sum(cardinalities),
            recommended_bits,
        )
    numeric_cols = [name for name in feature_cols if name not in categorical_cols]
    return (
        n_rows,
        label_mean,
        _build_encoder(numeric_cols, categorical_cols, 2**hash_bits),
    )


def _build_encoder(
    numeric_cols: list[str], categorical_cols: list[str], n_buckets: int
) -> SQLTransformer:
    """Build the sparse vector in SQL; ``VectorAssembler`` would name every bucket in the plan."""
    hash_exprs = ", ".join(
        f"nvl2({name}, {len(numeric_cols)} + pmod(xxhash64('{name}', {name}), {n_buckets}), null)"
        for name in categorical_cols
    )
    buckets_expr = f"array_sort(array_distinct(array_compact(array({hash_exprs}))))"
    vector_expr = f"""struct(
        0 AS type,
        {len(numeric_cols) + n_buckets} AS size,
        array({", ".join(map(str, range(len(numeric_cols))))}) || {buckets_expr} AS indices,
        array({", ".join(numeric_cols)}) || array_repeat(1D, size({buckets_expr})) AS values
    )"""
    # Spark SQL cannot cast to a vector, but it can parse one from JSON.
    schema = StructType().add("vector", VectorUDT()).json()
    features_expr = (
        f"from_json(to_json(struct({vector_expr} AS vector)), '{schema}').vector"
    )
    return SQLTransformer(
        statement=f"SELECT *, {features_expr} AS features FROM __THIS__"
    )
