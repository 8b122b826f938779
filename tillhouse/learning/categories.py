"""Impute missing product categories from dimensions, weight and photo count.

The model is Gaussian naive Bayes. Its parameters are a DataFrame with one row per category, so
categories are never collected to the driver, regardless of their cardinality.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lit,
    log,
    max_by,
    pmod,
    right,
    struct,
    var_pop,
    when,
    xxhash64,
)

from tillhouse.functions.cells import is_non_empty
from tillhouse.learning.models import ModelStore
from tillhouse.sources.scratch import materialize, create_scratch_folder, write_table

CATEGORY = "product_category_name"
PREDICTED = "predicted_category"

# Approximate number of categories a task holds in memory. Each additional block requires another
# pass over the products.
BLOCK_SIZE = 2000

# Dimensions are roughly log-normal within a category. Density is used instead of weight because
# naive Bayes assumes independent features. Missing or non-positive dimensions yield null.
_FEATURES = {
    "log_length": "ln(product_length_cm)",
    "log_height": "ln(product_height_cm)",
    "log_width": "ln(product_width_cm)",
    "log_density": "ln(product_weight_g) - ln(product_length_cm) - ln(product_height_cm)"
    " - ln(product_width_cm)",
    "log_photos": "log1p(product_photos_qty)",
}
_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class CategoryModel:
    """Naive Bayes model holding ``n_products`` and feature means and variances per category."""

    parameters: DataFrame

    @classmethod
    def load(cls, store: ModelStore) -> "CategoryModel":
        """Load a model written by ``save``."""
        return cls(store.spark.read.parquet(f"{store.path}/parameters"))

    def save(self, store: ModelStore) -> "CategoryModel":
        """Save the model, overwriting any existing one, and return the saved copy."""
        return CategoryModel(write_table(self.parameters, store.path, "parameters"))

    def transform(
        self, products_df: DataFrame, block_size: int = BLOCK_SIZE
    ) -> DataFrame:
        """Add ``predicted_category`` based on each product's non-null features."""
        null_prediction = lit(None).cast("struct<score:double,category:string>")
        df = products_df.withColumns({**_feature_columns(), "best": null_prediction})
        n_blocks = ceil(self.parameters.count() / block_size)
        scratch_folder = create_scratch_folder(products_df.sparkSession, "guesses")
        for block_id in range(n_blocks):
            block_df = self.parameters.filter(
                pmod(xxhash64(CATEGORY), n_blocks) == block_id
            )
            df = write_table(df, scratch_folder, str(block_id % 2)) if block_id else df
            df = (
                df.withColumn("block", block_df.agg(collect_list(struct("*"))).scalar())
                .withColumn(
                    "best",
                    greatest("best", array_max(F.transform("block", _score_category))),
                )
                .drop("block")
            )
        return df.select(*products_df.columns, col("best.category").alias(PREDICTED))


def fit_category_model(training_df: DataFrame) -> CategoryModel:
    """Fit a Gaussian naive Bayes model on labeled products.

    Each category is smoothed with one pseudo-observation of the global mean and variance, which
    stabilizes the estimates for rare categories.
    """
    features_df = training_df.select(
        CATEGORY, *(value.alias(name) for name, value in _feature_columns().items())
    )
    global_stats = features_df.agg(
        *(struct(avg(name), var_pop(name)) for name in _FEATURES)
    ).first()
    agg_exprs = [count("*").alias("n_products")]
    for name, (mean, variance) in zip(_FEATURES, global_stats):
        n = count(name)
        total = coalesce(F.sum(name), lit(0.0)) + (mean or 0.0)
        sum_sq_deviations = coalesce(var_pop(name) * n, lit(0.0)) + (variance or 0.0)
        agg_exprs.append((total / (n + 1)).alias(f"mean_{name}"))
        agg_exprs.append(
            (sum_sq_deviations / (n + 1) + _MIN_VARIANCE).alias(f"variance_{name}")
        )
    return CategoryModel(features_df.groupBy(CATEGORY).agg(*agg_exprs))


def impute_categories(products_df: DataFrame, store: ModelStore) -> DataFrame:
    """Predict categories for unlabeled (``missing``) products and a ``holdout`` evaluation set.

    Labeled products whose ID ends in 0, 1 or 2 form the holdout set; the remaining labeled
    products are used for training.
    """
    role = (
        when(~is_non_empty(col(CATEGORY)), "missing")
        .when(right("product_id", lit(1)).isin("0", "1", "2"), "holdout")
        .otherwise("training")
    )
    products_df = materialize(products_df.withColumn("role", role))
    training_df = products_df.filter(col("role") == "training")
    model = fit_category_model(training_df).save(store)
    predictions_df = model.transform(products_df.filter(col("role") != "training"))
    predictions_df = materialize(
        predictions_df.select("product_id", "role", CATEGORY, PREDICTED)
    )

    majority_class = (
        training_df.groupBy(CATEGORY).count().agg(max_by(CATEGORY, "count")).scalar()
    )
    metrics_df = predictions_df.filter(col("role") == "holdout").agg(
        count("*").alias("n_rows"),
        avg((col(CATEGORY) == col(PREDICTED)).cast("int")).alias("accuracy"),
        avg((col(CATEGORY) == majority_class).cast("int")).alias("baseline_accuracy"),
    )
    store.report(metrics_df.first().asDict())
    return predictions_df


def _feature_columns() -> dict[str, Column]:
    return {name: expr(feature) for name, feature in _FEATURES.items()}


def _score_category(category: Column) -> Column:
    score = log(category["n_products"])
    for name in _FEATURES:
        deviation = col(name) - category[f"mean_{name}"]
        variance = category[f"variance_{name}"]
        score -= (
            coalesce(log(variance) + deviation * deviation / variance, lit(0.0)) / 2
        )
    return struct(score.alias("score"), category[CATEGORY].alias("category"))
