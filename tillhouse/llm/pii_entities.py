"""Detect PII and secrets in text.

Each mention has a canonical value that is independent of formatting: the digits of a number
without punctuation, or a lowercased address or name.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

FEMALE_NAME = "female_name"
MALE_NAME = "male_name"
FAMILY_NAME = "family_name"

# Common given names by gender, in Latin, Cyrillic and Greek script.
GIVEN_NAMES = {
    FEMALE_NAME: """
        aisha alice amanda ana anna barbara camille carmen charlotte claire elena elizabeth emily
        emma fatima giulia hannah helga ingrid isabel jane jennifer jessica julia karen laura linda
        lisa lucía maria marie mary maría monika nancy olivia patricia petra priya sabine sarah
        sofia sophie susan ursula
        анна дарья екатерина елена ирина мария наталья ольга светлана татьяна
        αικατερίνη βασιλική γεωργία ελένη μαρία σοφία
    """.split(),
    MALE_NAME: """
        ahmed alexander andrew antonio bob carlos charles daniel david diego françois george hans
        henry jacques james javier jean john joseph josé juan jürgen klaus louis luca manuel marco
        michael miguel mohammed nicolas oliver paul peter pierre rahul richard robert stefan thomas
        william wolfgang
        александр алексей андрей владимир дмитрий иван михаил николай павел сергей
        γεώργιος δημήτριος ιωάννης κωνσταντίνος νικόλαος παναγιώτης
    """.split(),
}
# Honorifics, mapped to the gender or kind of name they imply.
_TITLES = {
    **dict.fromkeys(
        "Frau Madame Miss Mme Mrs Ms Señora Sra Госпожа Κυρία".split(), FEMALE_NAME
    ),
    **dict.fromkeys("Herr Monsieur Mr Señor Sir Sr Господин Κύριος".split(), MALE_NAME),
    **dict.fromkeys("Dr Prof".split(), FAMILY_NAME),
}
# Street types, grouped by position: after the street name, before it, or as a compound ending.
_STREET_SUFFIXES = "Ave Avenue Blvd Boulevard Lane Rd Road Street Terrace".split()
_STREET_PREFIXES = "avenida avenue boulevard calle rue проспект ул улица οδός".split()
STREET_ENDINGS = "allee gasse platz str strasse straße".split()
STREET_WORDS = frozenset(map(str.lower, _STREET_SUFFIXES + _STREET_PREFIXES))

_GENDERS = {name: kind for kind, names in GIVEN_NAMES.items() for name in names}

_CASED = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]
_UPPER = "".join(filter(str.isupper, _CASED))
_CAPITALISED = re.compile(
    rf"[{_UPPER}](?<!\w.)(?:['’][{_UPPER}])?[^\W\d_]+(?:-[{_UPPER}][^\W\d_]+)?"
)
_AFTER_GIVEN_NAME = re.compile(rf" (?:[{_UPPER}]\. )?")


class Mention(NamedTuple):
    """An occurrence of the entity ``value`` at character offsets ``start`` to ``end``."""

    start: int
    end: int
    kind: str
    value: str


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is zero if the check digit is valid."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two check digits that follow the country code in a valid IBAN."""
    number = int(
        "".join(str(int(character, 36)) for character in f"{account}{country}00")
    )
    return f"{98 - number % 97:02d}"


def _extract_digits(written: str) -> str:
    return re.sub("[^0-9]", "", written)


def _normalize_card(written: str) -> str | None:
    # Accept 16 digits even if the Luhn check fails, since a mistyped number is still sensitive.
    digits = _extract_digits(written)
    is_valid = digits[0] in "3456" and not luhn_remainder(digits)
    return digits if is_valid or len(digits) == 16 else None


def _normalize_phone(written: str) -> str | None:
    return digits if 7 <= len(digits := _extract_digits(written)) <= 12 else None


def _normalize_iban(written: str) -> str | None:
    value = written.replace(" ", "")
    return value if value[2:4] == iban_check_digits(value[:2], value[4:]) else None


def _normalize_mac(written: str) -> str | None:
    # Six dash-separated pairs of decimal digits are more likely a timestamp or lottery numbers.
    value = re.sub("[:-]", "", written).lower()
    return None if value.isdigit() and "-" in written else value


def _normalize_ipv4(written: str) -> str | None:
    octets = [int(octet) for octet in written.split(".")]
    return ".".join(map(str, octets)) if max(octets) < 256 else None


def _normalize_ipv6(written: str) -> str | None:
    try:
        return str(ipaddress.IPv6Address(written))
    except ValueError:
        return None


class _DetectionRule(NamedTuple):
    """A regex whose last group is the span to replace; ``canonical`` returns None to reject it."""

    kind: str
    pattern: str
    canonical: Callable[[str], str | None]


_BEFORE = r"(?<![\w])(?<![0-9][.,])"
_AFTER = r"(?![\w]|[.,][0-9])"
_HOUSE_NUMBER = "[1-9][0-9]{0,4}[A-Za-z]?"
_STREET_NAME = rf"[{_UPPER}][^\W\d_]{{1,30}}(?:[ -][{_UPPER}][^\W\d_]{{1,30}}){{0,2}}"
# Earlier rules take precedence when mentions overlap.
_RULES = [
    _DetectionRule(
        "secret",
        r"(?i)(?:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)[\"']?"
        r"(?: ?= ?[\"']?|: ?[\"']|: ?(?=[^\s\"']{0,64}[0-9]))([^\s\"']{5,}[^\W_])",
        str,
    ),
    _DetectionRule(
        "secret",
        r"\b(?:AKIA|gh[opsu]_|sk-|xox[abp]-)([A-Za-z0-9][A-Za-z0-9_-]{15,})",
        str,
    ),
    _DetectionRule("secret", r"://[^\s/:@]{0,128}:([^\s/@]{1,256})@", str),
    _DetectionRule(
        "secret",
        r"(?i)authorization[\"']?: ?[\"']?(?:basic|bearer) ([\w.+/~-]{8,})",
        str,
    ),
    _DetectionRule(
        "email", r"\b(\w[\w.%+-]{0,127}+@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,})", str.lower
    ),
    _DetectionRule(
        "iban",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b",
        _normalize_iban,
    ),
    _DetectionRule(
        "mac",
        r"(?i)(?<![\w:-])([0-9a-f]{2}(?:[:-][0-9a-f]{2}){5})(?!\w|[:-][0-9a-f])",
        _normalize_mac,
    ),
    _DetectionRule(
        "ipv6",
        r"(?i)(?<![\w:])([0-9a-f]{4}(?::[0-9a-f]{0,4}){1,6}:[0-9a-f]{1,4})\b",
        _normalize_ipv6,
    ),
    _DetectionRule(
        "ipv4",
        rf"{_BEFORE}([0-9]{{1,3}}(?:\.[0-9]{{1,3}}){{3}})(?!\w|\.[0-9])",
        _normalize_ipv4,
    ),
    _DetectionRule(
        "phone",
        r"(?<![\w+])\+(?:[0-9]{1,3}(?=[ .(-])|[17]|[0-9]{2})[ .-]?"
        r"(\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}"
        r"|(?:\([0-9]{1,4}\) ?)?[0-9](?:[ .-]?[0-9]){5,11})"
        r"(?![0-9])",
        _normalize_phone,
    ),
    _DetectionRule(
        "card",
        rf"{_BEFORE}([0-9]{{13,19}}|[0-9]{{4}}(?:[ -][0-9]{{4}}){{3}}"
        rf"|[0-9]{{4}}[ -][0-9]{{6}}[ -][0-9]{{5}}){_AFTER}",
        _normalize_card,
    ),
    _DetectionRule(
        "national_id",
        rf"{_BEFORE}([0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}){_AFTER}",
        _extract_digits,
    ),
    _DetectionRule(
        "phone",
        rf"{_BEFORE}((?:\([0-9]{{3}}\) ?|[0-9]{{3}}[.-])[0-9]{{3}}[.-][0-9]{{4}}){_AFTER}",
        _normalize_phone,
    ),
    _DetectionRule(
        "street",
        rf"{_BEFORE}({_HOUSE_NUMBER} {_STREET_NAME} (?:{'|'.join(_STREET_SUFFIXES)})"
        rf"|{_HOUSE_NUMBER},? (?i:{'|'.join(_STREET_PREFIXES)}) {_STREET_NAME}"
        rf"|(?i:{'|'.join(_STREET_PREFIXES)})\.? {_STREET_NAME},? {_HOUSE_NUMBER}"
        rf"|[{_UPPER}][^\W\d_]{{1,30}}(?:{'|'.join(STREET_ENDINGS)})\.? {_HOUSE_NUMBER}){_AFTER}",
        str.lower,
    ),
]
_PATTERNS = [(rule, re.compile(rule.pattern)) for rule in _RULES]
# Line prefilter: every rule requires one of these hints, and no rule matches across lines.
_PII_HINT_PATTERN = re.compile("[0-9@=:_-]|AKIA")
_PRIVATE_KEY_PATTERN = re.compile(
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+((?:[A-Za-z0-9+/]{40,}+\s++)*[A-Za-z0-9+/]++)"
)


def find_mentions(text: str) -> list[Mention]:
    """Return all non-overlapping mentions in the text, sorted by position."""
    mentions, covered = [], None
    for mention in (*_find_pattern_mentions(text), *_names(text)):
        covered = covered or bytearray(len(text))
        if covered.find(1, mention.start, mention.end) < 0:
            covered[mention.start : mention.end] = b"\1" * (mention.end - mention.start)
            mentions.append(mention)
    return sorted(mentions)


def _find_pattern_mentions(text: str) -> Iterator[Mention]:
    for key_match in _PRIVATE_KEY_PATTERN.finditer(text):
        yield Mention(*key_match.span(1), "secret", key_match[1])
    end = 0
    while hint := _PII_HINT_PATTERN.search(text, end):
        start = text.rfind("\n", 0, hint.start()) + 1
        end = text.find("\n", hint.end())
        end = len(text) if end < 0 else end
        for rule, pattern in _PATTERNS:
            for match in pattern.finditer(text, start, end):
                if value := rule.canonical(match[1]):
                    yield Mention(*match.span(1), rule.kind, value)


def _names(text: str) -> Iterator[Mention]:
    """Detect person names by a title or known given name, and yield all of their occurrences."""
    capitalised = set(_CAPITALISED.findall(text))
    if capitalised.isdisjoint(_TITLES) and _GENDERS.keys().isdisjoint(
        map(str.lower, capitalised)
    ):
        return
    words = list(_CAPITALISED.finditer(text))
    kind_by_name = {}
    title_kind = None
    for first, second in zip(words, words[1:]):
        name = first[0].lower()
        next_name = second[0].lower()
        separator = text[first.end() : second.start()]
        gender = _GENDERS.get(name, title_kind)
        title_kind = _TITLES.get(first[0]) if separator in (" ", ". ") else None
        if (
            gender
            and name != next_name
            and _AFTER_GIVEN_NAME.fullmatch(separator)
            and not title_kind
        ):
            kind_by_name[name] = gender
        elif not title_kind:
            continue
        if second[0] not in _TITLES:
            kind_by_name.setdefault(next_name, _GENDERS.get(next_name, FAMILY_NAME))
    for word in words:
        if kind := kind_by_name.get(word[0].lower()):
            yield Mention(*word.span(), kind, word[0].lower())
