"""Keyed surrogates for PII entities that preserve type, gender, script and format.

A surrogate depends only on the secret, the entity and the attempt number. Without the secret, it
reveals nothing about the original beyond those properties. Later attempts sample from increasingly
large ranges, so collisions can be resolved even when a format has few unused values.
"""

import hmac
import ipaddress
import re
import string
import unicodedata
from collections.abc import Sequence
from functools import cache
from itertools import count

from tillhouse.llm.pii_entities import (
    FAMILY_NAME,
    FEMALE_NAME,
    GIVEN_NAMES,
    MALE_NAME,
    STREET_ENDINGS,
    STREET_WORDS,
    iban_check_digits,
    luhn_remainder,
)

# Consonants and vowels for generating pseudowords, by script.
_CONSONANTS_AND_VOWELS = {
    "LATIN": ("bcdfghklmnprstvz", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрст", "аеиоу"),
    "GREEK": ("βγδζκλμνπρτφ", "αειου"),
}
# Suffixes for generated given names, by script.
_GIVEN_NAME_SUFFIXES = {
    FEMALE_NAME: {"LATIN": "ina", "CYRILLIC": "ина", "GREEK": "ίνα"},
    MALE_NAME: {"LATIN": "bert", "CYRILLIC": "слав", "GREEK": "ιος"},
}
# Family name suffixes that are preserved because they indicate gender.
_FAMILY_NAME_SUFFIXES = (
    "ová ova ov ska ski ова ева ина ская ов ев ин ский ος ης ας ου η α".split()
)
# Hex letters map to hex letters so that hexadecimal keys stay well-formed.
_ASCII_CLASSES = (
    string.digits,
    "abcdef",
    "ABCDEF",
    string.ascii_lowercase,
    string.ascii_uppercase,
)
_OCTET_RANGES_BY_LENGTH = {1: range(1, 10), 2: range(10, 100), 3: range(100, 256)}
_IPV6_DOCUMENTATION_PREFIX = ipaddress.IPv6Address("2001:db8::")
_WORD_PATTERN = re.compile(r"[^\W\d_]+")

_LISTED_NAME_ATTEMPTS = 2
# Number of attempts at each length before a surrogate may grow by one character.
_ATTEMPTS_PER_LENGTH = 16


class _HmacRandom:
    """Deterministic PRNG seeded by a secret and a message, using HMAC-SHA256 in counter mode."""

    def __init__(self, secret: bytes, *message: object):
        seed = hmac.digest(secret, "\0".join(map(str, message)).encode(), "sha256")
        self._draws = (
            hmac.digest(seed, counter.to_bytes(8), "sha256") for counter in count()
        )

    def below(self, limit: int) -> int:
        return int.from_bytes(next(self._draws)) % limit

    def pick(self, options: Sequence):
        return options[self.below(len(options))]


def surrogate(secret: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate the canonical surrogate for a canonical value."""
    rng = _HmacRandom(secret, kind, value, attempt)
    padding = "0" * (attempt // _ATTEMPTS_PER_LENGTH)
    match kind:
        case "email":
            local_part, domain = value.rsplit("@", 1)
            host, tld = domain.rsplit(".", 1)
            host = _randomize_characters(host, _HmacRandom(secret, "domain", domain))
            return f"{_randomize_characters(local_part + padding, rng)}@{host}.{tld}"
        case "card":
            body = value[0] + _randomize_characters(value[1:-1] + padding, rng)
            return f"{body}{(luhn_remainder(value) - luhn_remainder(f'{body}0')) % 10}"
        case "iban":
            account = _randomize_characters(value[4:] + padding, rng)
            return value[:2] + iban_check_digits(value[:2], account) + account
        case "ipv4" if len(padding) < 4:
            ranges = (
                range(256) if padding else _OCTET_RANGES_BY_LENGTH[len(octet)]
                for octet in value.split(".")
            )
            return ".".join(str(rng.pick(options)) for options in ranges)
        case "ipv4" | "ipv6":
            return str(_IPV6_DOCUMENTATION_PREFIX + rng.below(2**96))
        case "mac" | "phone" | "national_id" | "secret":
            return _randomize_characters(value + padding, rng)
        case "street":
            return re.sub(
                r"\w+", lambda word: _generate_street_part(word[0], attempt, rng), value
            )
    # Preserve hyphenation and any leading particle, such as the O in O'Brien.
    particle = value[:2] if value[1:2] in ("'", "’") else ""
    parts = value.removeprefix(particle).split("-")
    return particle + "-".join(
        _generate_name(kind, part, attempt, rng) for part in parts
    )


def match_mention_format(kind: str, mention: str, replacement: str) -> str:
    """Apply a mention's punctuation and case to its canonical surrogate."""
    if kind == "secret":
        return replacement
    if mention.isupper():
        replacement = replacement.upper()
    if kind in ("card", "iban", "mac", "national_id", "phone"):
        characters = iter(replacement)
        formatted = "".join(
            next(characters) if char.isalnum() else char for char in mention
        )
        return formatted + "".join(characters)
    if kind in (FEMALE_NAME, MALE_NAME, FAMILY_NAME, "street"):
        templates = iter(_WORD_PATTERN.findall(mention))
        return _WORD_PATTERN.sub(
            lambda word: _match_case(next(templates, ""), word[0]), replacement
        )
    return replacement


def script_of(letter: str) -> str:
    """Return the first word of the letter's Unicode name, such as LATIN or CJK."""
    return unicodedata.name(letter, "").partition(" ")[0]


def _match_case(template: str, word: str) -> str:
    if template.isupper():
        return word.upper()
    return word.capitalize() if template[:1].isupper() else word


def _get_supported_script(word: str) -> str:
    return (
        script if (script := script_of(word[0])) in _CONSONANTS_AND_VOWELS else "LATIN"
    )


def _generate_street_part(word: str, attempt: int, rng: _HmacRandom) -> str:
    """Generate a house number or street name, preserving street type words and suffixes."""
    if word in STREET_WORDS:
        return word
    if word[0].isdigit():
        return rng.pick(string.digits[1:]) + _randomize_characters(word[1:], rng)
    suffix = next(filter(word.endswith, STREET_ENDINGS), "")
    return _generate_pseudoword(word, suffix, attempt, rng)


def _generate_name(kind: str, value: str, attempt: int, rng: _HmacRandom) -> str:
    script = _get_supported_script(value)
    if kind == FAMILY_NAME:
        suffix = next(filter(value.endswith, _FAMILY_NAME_SUFFIXES), "")
    elif attempt < _LISTED_NAME_ATTEMPTS:
        return rng.pick(_get_given_names(kind, script))
    else:
        suffix = _GIVEN_NAME_SUFFIXES[kind][script]
    return _generate_pseudoword(value, suffix, attempt, rng)


def _generate_pseudoword(
    template: str, suffix: str, attempt: int, rng: _HmacRandom
) -> str:
    """Alternate consonants and vowels in the template's script. Early attempts match its length."""
    consonants, vowels = _CONSONANTS_AND_VOWELS[_get_supported_script(template)]
    alphabets = (
        (vowels, consonants)
        if suffix and suffix[0] in consonants
        else (consonants, vowels)
    )
    length = max(len(template) - len(suffix), 2) + attempt // 2
    return "".join(rng.pick(alphabets[i % 2]) for i in reversed(range(length))) + suffix


def _randomize_characters(value: str, rng: _HmacRandom) -> str:
    return "".join(
        rng.pick(_get_replacement_characters(character)) for character in value
    )


@cache
def _get_given_names(kind: str, script: str) -> list[str]:
    return [name for name in GIVEN_NAMES[kind] if script_of(name[0]) == script]


@cache
def _get_replacement_characters(character: str) -> str:
    """Return candidate replacements with the same character class, script and case."""
    for char_class in _ASCII_CLASSES:
        if character in char_class:
            return char_class
    if not character.isalnum():
        return character
    properties = unicodedata.category(character), script_of(character)
    block = map(chr, range(ord(character) & ~0x7F, (ord(character) | 0x7F) + 1))
    return "".join(
        char
        for char in block
        if (unicodedata.category(char), script_of(char)) == properties
    )
