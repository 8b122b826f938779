"""Test PII detection and pseudonymization. All names, numbers, addresses and credentials are fake."""

import re

import pytest

from tests.llm.support import collect_sorted, table
from tillhouse.llm.pii import pseudonymize_pii
from tillhouse.llm.pii_entities import GIVEN_NAMES, find_mentions, luhn_remainder
from tillhouse.llm.pii_surrogates import match_mention_format, script_of, surrogate

SECRET = b"made up for the test"
FORMATTED_PII_CASES = [
    ("email", "write to {}, please", "Zoë.k+1@mail.example.com"),
    ("email", "{}###", "иван@почта.example"),
    ("phone", "+1 {} 4587", "(255) 555-8013"),
    ("phone", "call +49 {}.", "30 1234567"),
    ("phone", "or {}", "255.555.8013"),
    ("card", "{}!!", "4587121519400672"),
    ("card", "pay by {}", "3782 822463 10005"),
    ("national_id", "SSN {}", "078-05-1120"),
    ("iban", "to {} now", "DE89 3704 0044 0532 0130 00"),
    ("ipv4", "from {}.", "97.5.170.173"),
    ("ipv6", "at {}", "fe80::1ff:fe23:4567:890a"),
    ("secret", 'TOKEN = "{}"!!', "04DBEBAB91AB85687D33"),
    ("secret", "password={}%%%", "a9ce335683f9772ddc"),
    ("secret", "key AKIA{}", "MADEUPMADEUP1234"),
    ("secret", "postgresql://loader:{}@db.example.com/shop", "made-up1"),
    ("secret", "Authorization: Bearer {}", "made.up.0123456789"),
    (
        "secret",
        "-----BEGIN EC PRIVATE KEY-----\n{}==\n-----END",
        "MadeUp00" * 8 + "\nMadeUp",
    ),
    ("mac", "card {}.", "00:00:5E:00:53:AF"),
    ("mac", "card {}", "00-00-5e-00-53-af"),
    ("street", "at {}, London", "219B Made Up Street"),
    ("street", "Die {} ist es", "Erfundenstraße 12a"),
    ("street", "au {}.", "12, rue Jean-Fictif"),
    ("street", "en {}", "Calle Inventada 5"),
    ("street", "на {}", "ул. Выдуманная, 17"),
]


def extract_mentions(text: str) -> list[tuple[str, str]]:
    return [
        (mention.kind, text[mention.start : mention.end])
        for mention in find_mentions(text)
    ]


@pytest.mark.parametrize(("kind", "frame", "written"), FORMATTED_PII_CASES)
def test_surrogate_preserves_entity_type_and_format(kind, frame, written):
    assert extract_mentions(frame.format(written)) == [(kind, written)]
    value = find_mentions(frame.format(written))[0].value
    replacement = match_mention_format(kind, written, surrogate(SECRET, kind, value, 0))
    assert replacement != written
    assert extract_mentions(frame.format(replacement)) == [(kind, replacement)]
    assert kind == "ipv6" or re.sub(r"\w", "x", replacement) == re.sub(
        r"\w", "x", written
    )
    assert surrogate(b"another", kind, value, 0) != surrogate(SECRET, kind, value, 0)


@pytest.mark.parametrize(
    "text",
    [
        "Licensed under the Apache License, Version 2.0. The The",
        "On 2024-01-31 at 12:30:45 it cost 1,299.00, or 3.1415926535897932.",
        "version 1.2.3.4.5 and 999.1.1.1; a secret: nobody knows; std::vector",
        "Drawn: 03-11-17-25-38-44. See http://example.com:8080/@a and 2 more on Wall Street.",
        "Anna Anna Anna. Paul went home.",
        "a" * 300_000 + "@ " + "1" * 300_000 + " a." * 100_000,
    ],
    ids=len,
)
def test_no_false_positives_in_ordinary_text(text):
    assert extract_mentions(text) == []


def test_detects_all_mentions_of_person_names():
    text = "Okafor met Dr. Maria J. Okafor and Mr. Tunde Bello. Maria saw Иван Петров and Ms. Lee."
    assert extract_mentions(text) == [
        ("family_name", "Okafor"),
        ("female_name", "Maria"),
        ("family_name", "Okafor"),
        ("male_name", "Tunde"),
        ("family_name", "Bello"),
        ("female_name", "Maria"),
        ("male_name", "Иван"),
        ("family_name", "Петров"),
        ("family_name", "Lee"),
    ]


def test_surrogates_preserve_gender_script_and_checksum_validity():
    for kind, names in GIVEN_NAMES.items():
        for name in names:
            assert surrogate(SECRET, kind, name, 0) in names
            for attempt in (0, 5):
                scripts = set(map(script_of, surrogate(SECRET, kind, name, attempt)))
                assert scripts == {script_of(name[0])}
    assert surrogate(SECRET, "family_name", "петрова", 0).endswith("ова")
    assert luhn_remainder(surrogate(SECRET, "card", "378282246310005", 0)) == 0


@pytest.mark.parametrize("written", ["Roe-Miller", "O'Roe", "ROE", "Петрова-Иванова"])
def test_name_surrogate_preserves_length_punctuation_and_case(written):
    def word_shape(name: str) -> str:
        return "".join(
            "A" if char.isupper() else "a" if char.islower() else char for char in name
        )

    raw_surrogate = surrogate(SECRET, "family_name", written.lower(), 0)
    replacement = match_mention_format("family_name", written, raw_surrogate)
    assert replacement != written and word_shape(replacement) == word_shape(written)


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0])
def test_surrogates_are_unique_and_consistent_despite_collisions(
    spark, broadcast_bytes
):
    names = [name.capitalize() for name in GIVEN_NAMES["female_name"][:30]]
    addresses = [
        f"1.{a}.{b}.{c}" for a in range(1, 8) for b in range(1, 8) for c in range(1, 8)
    ]
    texts = [f"{name} Miller" for name in names] + addresses
    docs_df = table(spark, enumerate(texts * 2))
    result_df = pseudonymize_pii(docs_df, SECRET, broadcast_bytes=broadcast_bytes)
    pseudonymized = [text for _, text in collect_sorted(result_df, "doc_id", "text")]

    assert pseudonymized[: len(texts)] == pseudonymized[len(texts) :]
    assert len(set(pseudonymized)) == len(texts)
    assert set(" ".join(pseudonymized).split()).isdisjoint(" ".join(texts).split())
    assert len({text.split()[1] for text in pseudonymized[: len(names)]}) == 1


def test_handles_edge_case_rows_and_entity_format_variants(spark):
    variants_text = (
        "😀 Jane Roe: +1 (255) 555-8013, 255-555-8013, J.R@example.com, j.r@example.com"
    )
    rows = [(None, "plain"), (None, "plain"), (1, None), (2, ""), (3, variants_text)]
    *unchanged, (_, text, _, entities) = collect_sorted(
        pseudonymize_pii(table(spark, rows), SECRET)
    )
    assert unchanged == [(*row, 0, []) for row in rows[:-1]]

    _, _, phone, phone_variant, email, email_variant = (
        text[entity.start : entity.end] for entity in entities
    )
    assert re.sub(r"\D", "", phone) == phone_variant.replace("-", "") != "2555558013"
    assert email == email_variant != "j.r@example.com"
