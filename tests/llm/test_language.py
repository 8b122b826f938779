"""Test character models against the Kneser-Ney formula, and language detection on held-out text."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm.support import collect_sorted, random_text, table
from tillhouse.llm.char_model import count_ngrams, fit_char_models, extract_ngrams
from tillhouse.llm.language import fit_language_models, detect_languages

SYLLABLES = {
    "aa": "ka lo mi ter an su",
    "bb": "sch ung ö der ein ka",
    "cc": "жи по ст ра ни",
}


def fit(spark, texts, max_ngrams):
    training_df = spark.createDataFrame(
        [("x", text) for text in texts], "label string, text string"
    )
    return fit_char_models(count_ngrams(training_df), max_ngrams)["x"]


def test_probabilities_match_interpolated_kneser_ney(spark):
    texts = [random_text(Random(n), 40) for n in range(5)]
    counts = {
        4: Counter(f"   {t} "[i : i + 4] for t in texts for i in range(len(t) + 1))
    }
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def reference_probability(ngram: str) -> float:
        if not ngram:
            return 2.0**-16
        ngram_counts = counts[len(ngram)]
        count_of_counts = Counter(counts[len(ngram)].values())
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )
        context_counts = [
            n for other, n in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return reference_probability(ngram[1:])
        backoff_term = discount * len(context_counts) * reference_probability(ngram[1:])
        return (max(ngram_counts[ngram] - discount, 0) + backoff_term) / sum(
            context_counts
        )

    padded = "   kalo miter zebra an "
    expected = [
        -math.log(reference_probability(padded[i : i + 4]))
        for i in range(len(padded) - 3)
    ]
    costs = fit(spark, texts, 10**6).costs(
        extract_ngrams(["Kalo, miter 42 ZEBRA an!"])[0]
    )
    assert costs == pytest.approx(expected, rel=1e-4)


def test_pruning_respects_size_limit_and_preserves_probability_mass(spark):
    model = fit(spark, [random_text(Random(n), 200) for n in range(5)], max_ngrams=100)
    context = extract_ngrams(["kalo"])[0][3] & np.uint64(2**48 - 1)
    continuations = context | np.arange(2**16, dtype=np.uint64) << np.uint64(48)
    assert 0 < len(model.shares.hashes) <= 100
    assert np.exp(-model.costs(continuations[1:])).sum() == pytest.approx(1, abs=1e-4)


def test_detects_known_languages_and_rejects_unknown(spark):
    random = Random(4)

    def generate_samples(n):
        langs = random.choices(list(SYLLABLES), k=n)
        return [
            (lang, random_text(random, random.randint(5, 80), SYLLABLES[lang]))
            for lang in langs
        ]

    training_rows = [
        *generate_samples(900),
        (None, "unlabelled"),
        ("dd", None),
        ("dd", "123"),
    ]
    models = fit_language_models(
        table(spark, training_rows, "lang string, text string"),
        false_rejection_rate=0.05,
    )
    held_out = [
        *generate_samples(200),
        ("bb", random_text(random, 500_000, SYLLABLES["bb"])),
    ]
    edge_cases = [
        None,
        "",
        "12 + 3",
        "\u0301",
        random_text(random, 60, "qux wy zz ka lo"),
    ]
    docs_df = table(spark, enumerate([text for _, text in held_out] + edge_cases))
    predictions = collect_sorted(
        detect_languages(docs_df, models), "doc_id", "best_lang", "lang", "score"
    )

    known, (*non_alphabetic, unknown) = (
        predictions[: len(held_out)],
        predictions[len(held_out) :],
    )
    assert [row[1] for row in known] == [lang for lang, _ in held_out]
    assert sum(row[2] == "und" for row in known) < 0.15 * len(known)
    assert all(0.5 < row[3] <= 1 for row in known)
    assert {row[1:] for row in non_alphabetic} == {("und", "und", 0.0)}
    assert unknown[1] in SYLLABLES and unknown[2] == "und"


def test_breaks_ties_alphabetically_and_preserves_duplicate_rows(spark):
    training_df = table(
        spark, [("b", "same"), ("a", "same")], "lang string, text string"
    )
    predictions_df = detect_languages(
        table(spark, [(None, "same")] * 2), fit_language_models(training_df)
    )
    assert (
        collect_sorted(predictions_df, "doc_id", "best_lang", "score")
        == [(None, "a", 0.5)] * 2
    )
