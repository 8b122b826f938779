"""Test deobfuscation and toxicity scoring. The insults and their obfuscations are synthetic."""

from itertools import product
from random import Random

import pyarrow as pa
import pytest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_sorted,
    random_text,
    table,
)
from tillhouse.llm.char_model import UNTRAINED, extract_ngrams
from tillhouse.llm.deobfuscation import build_lattice
from tillhouse.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

INSULTS = ["idiot", "stupid", "loser", "worthless"]
OBFUSCATED_WORDS = {
    "1d10t": "idiot",
    "ID!OT!!": "idiot",
    "$tup1d": "stupid",
    "stuuuuupid": "stupid",
    "s t u p i d": "stupid",
    "l.o.s.e.r.": "loser",
    "(l 0 s 3 r)": "loser",
    "lo\u200bser": "loser",
    "w0rthlesssss": "worthless",
    "worthle$$": "worthless",
    "st*pid###": "stupid",
    "i  d  i  o  t": "idiot",
    "s. t. u. p. i. d.": "stupid",
    "l - o - s - e - r": "loser",
    "l\to\ts\te\tr": "loser",
    "s t u p i d   l o s e r": "stupid loser",
    "iiddiioott": "idiot",
    "idi\N{CYRILLIC SMALL LETTER O}t": "idiot",
    "ＩＤＩＯＴ": "idiot",
    "ⓛⓞⓢⓔⓡ": "loser",
    "𝐋𝐨𝐬𝐞𝐫": "loser",
    "сорок": "сорок",
    "kalo-miter": "kalo miter",
    "kalo!! 2024 mi$$$": "kalo mi",
}


@pytest.fixture(scope="module")
def model(spark):
    random = Random(7)
    texts = [random_text(random, 40) for _ in range(300)]
    for i in range(60):
        texts[i] += " ".join(["", *random.sample(INSULTS, random.randint(1, 2))])
    labels = [
        *((n, int(n < 60)) for n in range(290)),
        (290, None),
        (None, 1),
        (999, 1),
        (0, 1),
    ]
    docs_df = table(spark, [*enumerate(texts), (None, None)])
    return fit_toxicity(docs_df, table(spark, labels, "doc_id long, toxic int"))


def test_deobfuscates_words_without_treating_punctuation_as_letters(model):
    restored = model.restorer.restore(pa.array(list(OBFUSCATED_WORDS))).to_pylist()
    assert [" ".join(text.split()) for text in restored] == list(
        OBFUSCATED_WORDS.values()
    )


@pytest.mark.parametrize("written", ["1d10t", "l.o.s.3", "k4|ooo", "m1-t3rrr"])
def test_decode_finds_minimum_cost_lattice_path(model, written):
    def path_cost(path) -> float:
        text = "".join(candidate for candidate, _ in path)
        return model.restorer.model.costs(extract_ngrams([text])[0]).sum() + sum(
            penalty for _, penalty in path
        )

    best_path = min(product(*build_lattice(written)), key=path_cost)
    assert (
        model.restorer.decode(written).split()
        == "".join(candidate for candidate, _ in best_path).split()
    )


def test_scalar_and_batch_ngram_costs_match(model):
    ngrams = extract_ngrams(
        [random_text(Random(9), 30), *filter(None, EDGE_CASE_TEXTS), "ｗｉｄｅ"]
    )[0]
    for char_model in (model.restorer.model, UNTRAINED):
        assert [*map(char_model.cost, ngrams.tolist())] == pytest.approx(
            char_model.costs(ngrams)
        )


def test_detects_obfuscated_insults_unseen_in_training(spark, model):
    random = Random(8)
    toxic = [
        f"{random_text(random, 40)} {obfuscated}"
        for obfuscated, word in OBFUSCATED_WORDS.items()
        if word in INSULTS
    ]
    toxic.append(f"{random_text(random, 400_000)} you stupid, worthless 1d10t")
    clean = [
        *EDGE_CASE_TEXTS,
        "a " * 20_000,
        *(random_text(random, 40) for _ in range(50)),
    ]
    scores = collect_sorted(
        score_toxicity(table(spark, enumerate(toxic + clean)), model)
    )
    assert [row[2] for row in scores] == [1] * len(toxic) + [0] * len(clean)
    assert all(0 <= row[1] <= 1 for row in scores)


def test_drop_toxic_preserves_columns_and_duplicate_rows(spark, model):
    docs_df = table(
        spark, [(None, None), (1, "kalo"), (1, "kalo"), (2, "stupid loser")]
    )
    expected = [(None, None), (1, "kalo"), (1, "kalo")]
    assert collect_sorted(drop_toxic(docs_df, model)) == [
        (*row, *CONFLICTING_COLUMNS) for row in expected
    ]
