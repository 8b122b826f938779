"""Test pigeonhole matching against a full edit distance matrix. Benchmark items are synthetic."""

from random import Random

import pytest

from tests.llm.support import CONFLICTING_COLUMNS, collect_sorted, random_text, table
from tillhouse.llm.decontamination import (
    BenchmarkMatcher,
    MatchConfig,
    best_occurrence,
    drop_contaminated,
    find_contamination,
)

RIVER_QUESTION = "Which river flows through the old town of Großbach?"
SUM_QUESTION = "What is the sum of the first twelve odd numbers?"
BENCHMARK_ITEMS = [
    (1, RIVER_QUESTION),
    (1, RIVER_QUESTION),
    (2, SUM_QUESTION),
    (None, SUM_QUESTION),
    (3, None),
    (4, "Yes."),
    (5, "?" * 40),
]


def reference_edit_distance(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def test_bit_parallel_edit_distance_matches_reference():
    random = Random(12)
    for _ in range(300):
        pattern, text = (
            "".join(random.choices("abc", k=random.randint(1, 90))) for _ in "12"
        )
        assert best_occurrence(pattern, text)[0] == reference_edit_distance(
            pattern, text
        )


@pytest.mark.parametrize("error_rate", [0, 0.1, 0.25])
def test_finds_exactly_the_items_within_error_rate(error_rate):
    random = Random(13)
    items = ["".join(random.choices("abc", k=length)) for length in (8, 21, 35, 52, 70)]
    matcher = BenchmarkMatcher(
        {item: [item_id] for item_id, item in enumerate(items)}, error_rate
    )
    for _ in range(150):
        text = random.choice(items)
        for _ in range(random.randint(0, int(len(text) * error_rate) + 3)):
            pos = random.randrange(len(text))
            text = (
                text[:pos]
                + random.choice(["", *"abc"])
                + text[pos + random.randint(0, 1) :]
            )
        text = "b" * random.randint(0, 3) + text + "c" * random.randint(0, 3)
        distances = {
            item_id: reference_edit_distance(item, text)
            for item_id, item in enumerate(items)
        }
        expected = {
            i: distance
            for i, distance in distances.items()
            if distance <= len(items[i]) * error_rate
        }
        assert {
            item_id: distance for item_id, distance, *_ in matcher.find(text)
        } == expected


def test_reports_best_of_multiple_fuzzy_matches():
    random = Random(15)
    for _ in range(150):
        item, text = "".join(random.choices("aab", k=random.randint(20, 60))), ""
        for _ in range(4):
            text += "".join(random.choices("ab", k=random.randint(0, 70)))
            for letter in item:
                text += random.choices([letter, "", "c", letter + "b"], [30, 1, 1, 1])[
                    0
                ]
        distance = reference_edit_distance(item, text)
        actual = [match[1] for match in BenchmarkMatcher({item: [1]}, 0.1).find(text)]
        assert actual == ([distance] if distance <= len(item) * 0.1 else [])


def test_comparison_cost_is_bounded_for_repeated_partial_matches(monkeypatch):
    compared_lengths = []

    def best_occurrence_spy(pattern: str, text: str) -> tuple[int, int]:
        compared_lengths.append(len(text))
        return best_occurrence(pattern, text)

    monkeypatch.setattr(
        "tillhouse.llm.decontamination.best_occurrence", best_occurrence_spy
    )
    item = f"give the rank of the matrix {'0 ' * 80}and say why that follows"
    zeros = "0 " * 5000
    text = f"{zeros}{item} {zeros}"
    assert BenchmarkMatcher({item: [1]}, 0.1).find(text) == [
        (1, 0, len(zeros), len(zeros + item))
    ]
    assert sum(compared_lengths) < 10 * len(text)


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(block_chars=100)], ids=["one", "blocks"]
)
def test_match_offsets_refer_to_original_text(spark, matching):
    reformatted = RIVER_QUESTION.upper().replace(" ", "!!\n")
    edited = SUM_QUESTION.replace("twelve", "twenty")
    texts = [
        None,
        "",
        "Yes. " + "?" * 40,
        SUM_QUESTION[:30],
        f"ß😀 {reformatted}",
        f"ß {RIVER_QUESTION} {edited}",
    ]
    texts.append(random_text(Random(14), 500_000) + " " + RIVER_QUESTION)
    benchmark_df = table(spark, BENCHMARK_ITEMS, "item_id long, text string")
    result_df = find_contamination(
        table(spark, enumerate(texts)), benchmark_df, matching=matching
    )
    actual = [
        [
            (match.item_id, match.distance, texts[doc_id][match.start : match.end])
            for match in matches
        ]
        for doc_id, matches in collect_sorted(result_df, "doc_id", "matches")
    ]
    assert actual == [
        *[[]] * 4,
        [(1, 0, reformatted[:-1])],
        [(None, 3, edited[:-1]), (1, 0, RIVER_QUESTION[:-1]), (2, 3, edited[:-1])],
        [(1, 0, RIVER_QUESTION[:-1])],
    ]


def test_drop_contaminated_preserves_columns_and_duplicate_rows(spark):
    clean_rows = [(None, None), (1, "clean"), (1, "clean")]
    docs_df = table(spark, [*clean_rows, (1, SUM_QUESTION)])
    filtered_df = drop_contaminated(
        docs_df, table(spark, BENCHMARK_ITEMS, "item_id long, text string")
    )
    assert collect_sorted(filtered_df) == [
        (*row, *CONFLICTING_COLUMNS) for row in clean_rows
    ]
