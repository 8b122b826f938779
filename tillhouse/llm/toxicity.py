"""Toxicity scoring of deobfuscated text.

The character model used for deobfuscation is fitted on the whole corpus and needs no labels. The
classifier is a logistic regression on selected terms (``cues``): words and prefixes significantly
associated with the toxic label, each scaled by its log-count ratio (Wang and Manning, 2012). Term
weights are non-negative, so benign words cannot offset toxic ones. Only the text length feature can
lower a score, since longer texts match more terms by chance.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, log, when, xxhash64

from tillhouse.llm.char_model import UNTRAINED, count_ngrams, fit_char_models
from tillhouse.llm.deobfuscation import Deobfuscator
from tillhouse.llm.tasks import (
    TextFunction,
    to_list_array,
    map_texts,
    make_text_udf,
    select_id_and_text,
)
from tillhouse.sources.scratch import materialize

THRESHOLD = 0.5

_STEM_LENGTHS = range(3, 9)
# Minimum G statistic and toxic-to-clean log-count ratio for a term to be selected.
_MIN_EVIDENCE, _MIN_LOG_RATIO = 8.0, 1.0
_RIDGE, _LASSO = 2.0, 1.0
# Cost of a false negative relative to a false positive.
_TOXIC_CLASS_WEIGHT = 2.0
# The length feature varies little below this number of distinct words.
_SMALL_TEXT_WORDS = 30
_TRAINING_ITERATIONS = 500
_SLICE_BYTES = 4 * 2**20


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. ``weights`` covers each term in ``cues``, text length and the intercept."""

    restorer: Deobfuscator
    cues: list[str]
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return a score from 0 to 1 for each text, where higher means more likely toxic."""
        rows, columns, values = _extract_features(
            self.restorer.restore(texts), self.cues
        )
        return _sigmoid(np.bincount(rows, values * self.weights[columns]))


class _TermCounts(NamedTuple):
    """Sparse counts: ``counts[i]`` distinct words in text ``rows[i]`` match ``cues[columns[i]]``."""

    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray
    cues: pa.Array
    n_words: np.ndarray


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_examples: int = 20_000,
    max_terms: int = 1000,
    max_ngrams: int = 1_000_000,
) -> ToxicityModel:
    """Fit the character model on all ``documents`` and the classifier on those with ``labels``.

    The classifier trains on at most ``max_examples`` labelled rows, sampled by id hash and then
    deduplicated. Rows with a null label or id are excluded. Without toxic examples, every score is
    near 0. ``max_terms`` and ``max_ngrams`` limit the size of the model, which is broadcast.
    """
    spark = documents.sparkSession
    texts = select_id_and_text(documents, id_column, text_column)
    counts = count_ngrams(texts.select(lit("corpus").alias("label"), "text"))
    deobfuscator = Deobfuscator(
        fit_char_models(counts, max_ngrams).get("corpus", UNTRAINED)
    )

    is_toxic = (col(label_column).cast("int") == 1).alias("toxic")
    sampled_labels = (
        labels.select(col(id_column).alias("doc_id"), is_toxic)
        .dropna()
        .join(texts.select("doc_id"), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"), "doc_id", "toxic")
        .limit(max_examples)
    )
    deobfuscator_bc = spark.sparkContext.broadcast(deobfuscator)
    deobfuscate_udf = make_text_udf(
        spark,
        lambda batch: deobfuscator_bc.value.restore(batch),
        "string",
        _SLICE_BYTES,
    )
    sample = texts.join(broadcast(sampled_labels), "doc_id")
    examples = materialize(
        sample.select("toxic", deobfuscate_udf("text").alias("text")).distinct()
    )

    log_ratios = _select_top_terms(examples, max_terms)
    return ToxicityModel(
        deobfuscator, [*log_ratios], _fit_weights(examples, log_ratios, max_examples)
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, the full text's ``score`` and ``predicted`` (0 or 1) for each input row.

    A null or empty text scores like any short text with no matching terms.
    """
    texts = select_id_and_text(documents, id_column, text_column)
    scored = texts.select(
        "doc_id", _make_scoring_udf(documents, model)("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Drop the rows that ``score_toxicity`` predicts to be toxic, preserving all columns."""
    return documents.filter(
        _make_scoring_udf(documents, model)(text_column) < THRESHOLD
    )


def _make_scoring_udf(documents: DataFrame, model: ToxicityModel) -> TextFunction:
    spark = documents.sparkSession
    model_bc = spark.sparkContext.broadcast(model)
    return make_text_udf(
        spark, lambda texts: model_bc.value.scores(texts), "double", _SLICE_BYTES
    )


def _count_terms(texts: pa.Array, vocabulary: list[str] | None = None) -> _TermCounts:
    """Count ``vocabulary`` terms (default: all). Whole words end in a space; prefixes do not."""
    words = pc.ascii_split_whitespace(texts.cast(pa.string()))
    encoded_words = words.flatten().dictionary_encode()
    unique_words = encoded_words.dictionary
    lengths = pc.utf8_length(encoded_words.dictionary)
    forms = [(1, pc.binary_join_element_wise(unique_words, "", " "))]
    forms += [(n, pc.utf8_slice_codeunits(unique_words, 0, n)) for n in _STEM_LENGTHS]
    forms = [
        pc.if_else(pc.greater_equal(lengths, min_len), form, None)
        for min_len, form in forms
    ]
    if vocabulary is None:
        encoded_terms = pa.concat_arrays(forms).dictionary_encode()
        terms = encoded_terms.dictionary
        term_ids = encoded_terms.indices
    else:
        terms = pa.array(vocabulary, pa.string())
        term_ids = pc.index_in(pa.concat_arrays(forms), terms)
    term_ids_by_form = (
        term_ids.fill_null(-1).to_numpy().reshape(len(forms), len(unique_words))
    )

    text_indices = pc.list_parent_indices(words).to_numpy()
    text_indices, word_ids, _ = _count_pairs(
        text_indices, encoded_words.indices.to_numpy()
    )
    has_term = (term_ids_by_form >= 0).any(axis=0).take(word_ids)
    matches = term_ids_by_form.take(word_ids[has_term], axis=1)
    rows = np.broadcast_to(text_indices[has_term], matches.shape)
    n_words = np.bincount(text_indices, minlength=len(texts))
    return _TermCounts(
        *_count_pairs(rows[matches >= 0], matches[matches >= 0]), terms, n_words
    )


def _count_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    pairs, counts = np.unique(first << 32 | second, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _extract_features(texts: pa.Array, terms: list[str]) -> tuple[np.ndarray, ...]:
    """Return a sparse feature matrix in COO format, with columns ordered like the model weights."""
    term_counts = _count_terms(texts, terms)
    all_rows = np.arange(len(texts))
    log_length = np.log1p(term_counts.n_words / _SMALL_TEXT_WORDS)
    return (
        np.r_[term_counts.rows, all_rows, all_rows],
        np.r_[term_counts.columns, np.repeat([len(terms), len(terms) + 1], len(texts))],
        np.r_[np.sqrt(term_counts.counts), -log_length, np.ones(len(texts))],
    )


def _select_top_terms(examples: DataFrame, max_terms: int) -> dict[str, float]:
    """Return the terms with the highest G statistic, mapped to their log-count ratios."""

    def count_by_class(batch: pa.RecordBatch) -> dict:
        term_counts = _count_terms(batch["text"])
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[term_counts.rows]
        return {
            "cue": term_counts.cues,
            "toxic": np.bincount(
                term_counts.columns[is_toxic], minlength=len(term_counts.cues)
            ),
            "clean": np.bincount(
                term_counts.columns[~is_toxic], minlength=len(term_counts.cues)
            ),
        }

    n_toxic, n_clean = examples.agg(count_if("toxic"), count_if(~col("toxic"))).first()
    if not n_toxic or not n_clean:
        return {}
    toxic, clean = col("toxic"), col("clean")
    log_ratio = log((toxic + 0.1) / n_toxic) - log((clean + 1) / n_clean)
    g_statistic = 2 * (
        _log_likelihood(toxic, clean)
        + _log_likelihood(n_toxic - toxic, n_clean - clean)
        - _log_likelihood(lit(n_toxic), lit(n_clean))
    )
    top_terms = (
        map_texts(examples, count_by_class, "cue string, toxic long, clean long")
        .groupBy("cue")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(
            (toxic > 1) & (log_ratio >= _MIN_LOG_RATIO) & (g_statistic >= _MIN_EVIDENCE)
        )
        .orderBy(g_statistic.desc(), "cue")
        .limit(max_terms)
    )
    return dict(top_terms.select("cue", log_ratio).collect())


def _log_likelihood(toxic: Column, clean: Column) -> Column:
    return sum(
        when(n > 0, n * log(n / (toxic + clean))).otherwise(0.0) for n in (toxic, clean)
    )


def _fit_weights(
    examples: DataFrame, log_ratios: dict[str, float], limit: int
) -> np.ndarray:
    terms = list(log_ratios)

    def to_sparse_rows(texts: pa.Array) -> pa.ListArray:
        rows, columns, values = _extract_features(texts, terms)
        entries = [columns.astype(np.int32), values.astype(np.float32)]
        entries = pa.StructArray.from_arrays(entries, ["feature", "value"])
        return to_list_array(
            entries.take(np.argsort(rows, kind="stable")), np.bincount(rows)
        )

    row_type = "array<struct<feature:int,value:float>>"
    features_udf = make_text_udf(
        examples.sparkSession, to_sparse_rows, row_type, _SLICE_BYTES
    )
    sample = examples.select(
        xxhash64("text").alias("key"), "toxic", features_udf("text").alias("row")
    )
    sample = (
        materialize(sample)
        .orderBy("key", "toxic")
        .limit(limit)
        .toArrow()
        .combine_chunks()
    )
    is_toxic = sample["toxic"].to_numpy()
    if not is_toxic.any():
        return np.r_[np.zeros(len(terms) + 1), -np.inf]

    entries = pc.list_flatten(sample["row"])
    scale = np.array([*log_ratios.values(), 1, 1])
    columns, values = (
        pc.struct_field(entries, name).to_numpy() for name in ("feature", "value")
    )
    rows = pc.list_parent_indices(sample["row"]).to_numpy()
    return scale * _minimise_loss(rows, columns, values * scale[columns], is_toxic)


def _minimise_loss(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient descent. Only the intercept may be negative."""
    n_terms = columns.max() - 1
    sample_weights = np.where(is_toxic, _TOXIC_CLASS_WEIGHT, 1.0)
    ridge = np.r_[np.full(n_terms, _RIDGE), 1, 0.01]
    lasso = np.r_[np.full(n_terms, _LASSO), 0, 0]
    lower_bounds = np.r_[np.zeros(n_terms + 1), -np.inf]
    # A diagonal bound on the Hessian gives a safe step size for each weight.
    row_norms = np.bincount(rows, abs(values)) * sample_weights
    curvature = np.bincount(columns, abs(values) * row_norms[rows]) / 4 + ridge

    weights = lookahead = np.zeros(n_terms + 2)
    for step in range(_TRAINING_ITERATIONS):
        errors = (
            _sigmoid(np.bincount(rows, values * lookahead[columns])) - is_toxic
        ) * sample_weights
        gradient = (
            np.bincount(columns, values * errors[rows]) + ridge * lookahead + lasso
        )
        prev_weights = weights
        weights = np.maximum(lower_bounds, lookahead - gradient / curvature)
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
