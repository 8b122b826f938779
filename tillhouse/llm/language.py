"""Identify languages by selecting the character model with the lowest cross-entropy per symbol.

A tenth of the training texts is first held out to measure how unseen text in a known language
scores. This calibrates the confidence and the threshold above which a text is rejected as an
outlier even for its best language. The final models are then fitted on all training texts.
"""

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    create_map,
    exp,
    get,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    pmod,
    sqrt,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.char_model import (
    CharModel,
    count_ngrams,
    fit_char_models,
    extract_ngrams,
)
from tillhouse.llm.tasks import make_text_udf, select_id_and_text
from tillhouse.sources.scratch import materialize

UNDETERMINED = "und"

_CALIBRATION_FOLDS = 10
_SHARPNESS_GRID = [2 ** (step / 2) for step in range(-8, 5)]
# Below roughly this many symbols, sampling noise affects cross-entropy more than style does.
_STEADY_SYMBOLS = 200


@dataclass(frozen=True)
class LanguageModels:
    """Per-language models and calibration parameters. Uncalibrated models reject no outliers."""

    models: dict[str, CharModel]
    sharpness: float = 1.0
    usual_entropy: dict[str, float] = field(default_factory=dict)
    max_misfit: float = float("inf")


def fit_language_models(
    examples: DataFrame,
    language_column: str = "lang",
    text_column: str = "text",
    false_rejection_rate: float = 0.01,
    max_ngrams: int = 2_000_000,
) -> LanguageModels:
    """Fit models on all ``examples`` that have a language label and at least one letter.

    About ``false_rejection_rate`` of the texts in known languages will be rejected as outliers.
    Outlier rejection is disabled if there are too few examples to estimate that rate.
    ``max_ngrams`` limits the combined size of the models, and therefore the broadcast size.
    """
    # Assign folds by text hash so that duplicates stay on the same side of the split.
    labelled = examples.filter(col(language_column).isNotNull()).select(
        col(language_column).cast("string").alias("label"),
        (pmod(xxhash64(text_column), _CALIBRATION_FOLDS) == 0).alias("set_aside"),
        col(text_column).alias("text"),
    )
    counts = materialize(
        count_ngrams(labelled)
        .groupBy("label", "set_aside", "gram")
        .agg(F.sum("n").alias("n"))
    )
    uncalibrated = LanguageModels(
        fit_char_models(counts.filter("NOT set_aside"), max_ngrams)
    )
    calibrated = _calibrate(
        uncalibrated, labelled.filter("set_aside"), false_rejection_rate
    )
    return replace(calibrated, models=fit_char_models(counts, max_ngrams))


def detect_languages(
    documents: DataFrame,
    languages: LanguageModels,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_confidence: float = 0.5,
) -> DataFrame:
    """Classify each document independently from its full text, returning one row per input row.

    ``best_lang`` has the lowest ``cross_entropy`` in nats per symbol, with ties going to the first
    language, and ``score`` is its confidence. ``lang`` equals ``best_lang``, or ``und`` if the text
    is ``rejected`` as an outlier or for a score below ``min_confidence``. Both columns are ``und``
    with score 0 if the text is null or has no letters, or if no models were fitted.
    """
    scored = _with_entropies(
        select_id_and_text(documents, id_column, text_column), languages
    )
    weights = _language_odds(languages.sharpness)
    score = coalesce(when(isnotnull("best"), 1 / _sum_weights(weights)), lit(0.0))
    is_outlier = coalesce(
        _outlier_score(languages.usual_entropy) > languages.max_misfit, lit(False)
    )
    rejected = isnull("best") | is_outlier | (col("score") < min_confidence)
    return scored.withColumn("score", score).select(
        "doc_id",
        when(rejected, UNDETERMINED).otherwise(col("best")).alias("lang"),
        coalesce("best", lit(UNDETERMINED)).alias("best_lang"),
        "score",
        "cross_entropy",
        rejected.alias("rejected"),
    )


def cross_entropies(texts: pa.Array, models: list[CharModel]) -> list[tuple]:
    """Return each text's symbol count and per-model cross-entropies (empty without letters)."""
    ngrams, lengths = extract_ngrams(texts.to_pylist())
    encoded = pc.dictionary_encode(ngrams)
    indices = encoded.indices.to_numpy()
    nonempty = np.flatnonzero(lengths)
    starts = (np.cumsum(lengths) - lengths)[nonempty]
    entropies = np.zeros((len(texts), len(models)))
    for column, model in enumerate(models):
        costs = model.costs(encoded.dictionary.to_numpy())
        entropies[nonempty, column] = (
            np.add.reduceat(costs.take(indices), starts) / lengths[nonempty]
        )
    letter_mask = pc.match_substring_regex(texts, r"\pL").to_pylist()
    return [
        (length, row if has_letter and length else [])
        for length, row, has_letter in zip(
            lengths.tolist(), entropies.tolist(), letter_mask
        )
    ]


def _with_entropies(df: DataFrame, languages: LanguageModels) -> DataFrame:
    broadcast_models = df.sparkSession.sparkContext.broadcast(
        list(languages.models.values())
    )
    entropy_udf = make_text_udf(
        df.sparkSession,
        lambda texts: cross_entropies(texts, broadcast_models.value),
        "n_symbols long, entropies array<double>",
    )
    labels = array(*map(lit, languages.models)).cast("array<string>")
    min_entropy = array_min("entropies")
    best_position = array_position("entropies", min_entropy).cast("int")
    return (
        df.withColumn("text", entropy_udf("text"))
        .select("*", "text.*")
        .drop("text")
        .withColumns(
            {"cross_entropy": min_entropy, "best": get(labels, best_position - 1)}
        )
    )


def _calibrate(
    uncalibrated: LanguageModels, holdout: DataFrame, rejection_rate: float
) -> LanguageModels:
    if not uncalibrated.models:
        return uncalibrated
    supported_examples = holdout.filter(col("label").isin(*uncalibrated.models))
    scored = materialize(_with_entropies(supported_examples, uncalibrated)).dropna(
        subset="best"
    )
    correct = scored.filter("best = label")
    median_entropy = dict(
        correct.groupBy("best").agg(percentile_approx("cross_entropy", 0.5)).collect()
    )
    if not median_entropy:
        return uncalibrated

    label_index = (
        array_position(lit(list(uncalibrated.models)), col("label")).cast("int") - 1
    )
    # Unlike log loss, squared error stays bounded for mislabelled texts.
    errors = [
        avg(
            F.pow(
                1
                - get(_language_odds(sharpness), label_index)
                / _sum_weights(_language_odds(sharpness)),
                2,
            )
        )
        for sharpness in _SHARPNESS_GRID
    ]
    sharpness = _SHARPNESS_GRID[
        np.argmin(np.round(scored.agg(array(*errors)).first()[0], 9))
    ]
    quantile = percentile_approx(_outlier_score(median_entropy), 1 - rejection_rate)
    n_texts, outlier_threshold = correct.agg(count("*"), quantile).first()
    if n_texts * rejection_rate < 1:
        return replace(uncalibrated, sharpness=sharpness)
    return LanguageModels(
        uncalibrated.models, sharpness, median_entropy, outlier_threshold
    )


def _language_odds(sharpness: float) -> Column:
    """Return each language's odds relative to the best one. Log-odds scale with sqrt(length)."""
    scale = sharpness * sqrt("n_symbols")
    return transform(
        "entropies", lambda entropy: exp(scale * (col("cross_entropy") - entropy))
    )


def _sum_weights(weights: Column) -> Column:
    return aggregate(weights, lit(0.0), lambda total, weight: total + weight)


def _outlier_score(median_entropy: dict[str, float]) -> Column:
    """Return the excess cross-entropy over the best language's median, damped for short texts."""
    median_map = create_map(
        *(lit(part) for entry in median_entropy.items() for part in entry)
    )
    excess = col("cross_entropy") - median_map.cast("map<string,double>")[col("best")]
    return excess * sqrt(col("n_symbols") / (col("n_symbols") + _STEADY_SYMBOLS))
