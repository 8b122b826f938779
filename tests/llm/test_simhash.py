"""Test SimHash fingerprints, the trie join and near-duplicate grouping against brute force."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_rows,
    collect_sorted,
    random_text,
    table,
)
from tillhouse.llm.hamming_join import find_close_pairs, find_hamming_links
from tillhouse.llm.simhash import find_near_duplicates


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def make_clustered_fingerprints(random: Random, n: int) -> list[int]:
    fingerprints = [0, 2**64 - 1, *(random.getrandbits(64) for _ in range(20))]
    while len(fingerprints) < n:
        bits_to_flip = random.sample(range(64), random.randint(1, 3))
        fingerprints.append(
            random.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    return sorted(set(fingerprints))


def brute_force_links(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]


@pytest.mark.parametrize("max_distance", [0, 1, 2, 5])
def test_trie_traversal_finds_each_close_pair_once(max_distance):
    fingerprints = make_clustered_fingerprints(Random(9), 1500)
    fingerprint_array = np.array(fingerprints, np.uint64)
    pairs = [
        pair
        for a, b in find_close_pairs(fingerprint_array, fingerprint_array, max_distance)
        for pair in zip(a, b)
    ]
    assert sorted(pairs) == brute_force_links(fingerprints, max_distance)


def test_splitting_oversized_nodes_preserves_all_links(spark):
    fingerprints = make_clustered_fingerprints(Random(10), 200) + [
        Random(n).getrandbits(56) | 1 for n in range(100)
    ]
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint long"
    )
    links = collect_sorted(find_hamming_links(fingerprints_df, 2, leaf_size=40))
    assert sorted((a % 2**64, b % 2**64) for a, b in links) == brute_force_links(
        sorted(fingerprints), 2
    )


def test_near_duplicate_groups_match_connected_components(spark):
    random = Random(11)
    texts = [*EDGE_CASE_TEXTS, "the same words " * 25_000]
    words = random_text(random, 1500).split()
    for _ in range(25):
        words[random.randrange(len(words))] = "edited"
        texts.append(" ".join(words))
    rows = [*enumerate(texts), (None, texts[-1].upper()), (4, texts[4])]

    fingerprints = [reference_fingerprint(text) for _, text in rows]
    component_ids = {
        value: min(i for i, other in enumerate(fingerprints) if other == value)
        for value in fingerprints
    }
    links = brute_force_links(sorted(component_ids), 2)
    for a, b in links * len(links):
        component_ids[a] = component_ids[b] = min(component_ids[a], component_ids[b])
    assert links
    assert collect_sorted(
        find_near_duplicates(table(spark, rows)),
        "doc_id",
        "fingerprint",
        "component_id",
        "kept",
    ) == sort_rows(
        (doc_id, f"{value:016x}", component_ids[value], doc_id == component_ids[value])
        for (doc_id, _), value in zip(rows, fingerprints)
    )
