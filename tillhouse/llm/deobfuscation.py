"""Text deobfuscation with a noisy-channel model.

Words may be obfuscated with leetspeak, homoglyphs, separators between letters, or repeated letters.
Each observed character therefore has a few candidate replacements, each with a channel cost, which
together form a lattice. Viterbi decoding finds the path that minimizes the sum of the channel costs
and the cost under a character language model. A word with no sign of obfuscation has a single
path.
"""

import re
import unicodedata
from functools import cached_property, lru_cache

import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.char_model import (
    BOUNDARY,
    NGRAM_ORDER,
    SYMBOL_BITS,
    CharModel,
    encode_symbols,
)
from tillhouse.llm.words import WordCache, vectorize

# The letters that each digit or symbol can represent in leetspeak.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
    "*": "aeiou",
}
# Latin equivalents of Cyrillic and Greek homoglyphs. Applied only to words with Latin letters.
HOMOGLYPHS = {
    "а": "a",
    "в": "b",
    "е": "e",
    "к": "k",
    "м": "m",
    "н": "h",
    "о": "o",
    "р": "p",
    "с": "c",
    "т": "t",
    "у": "y",
    "х": "x",
    "ѕ": "s",
    "і": "i",
    "ј": "j",
    "α": "a",
    "ε": "e",
    "ι": "i",
    "κ": "k",
    "ν": "nv",
    "ο": "o",
    "ρ": "p",
    "τ": "t",
    "υ": "uy",
}
# Channel costs, in nats, of interpreting a character as:
_SUBSTITUTION_COST = 2.0  # a visually similar letter
_REPEAT_COST = 1.0  # a repeat of the previous character
_FILLER_COST = 1.0  # a separator inside a word
_WORD_BREAK_COST = 3.0  # a real word boundary, despite having letters on both sides

# Replaces the gaps between s p a c e d letters so that they are treated as one word.
_JOIN_MARKER = "\x01"
# Treated as ordinary punctuation when they appear between runs of several letters.
_JOINERS = ".-_/"
_INVISIBLE = "\u00ad\u200b\u200c\u200d"
_SEPARATORS = f"{_JOIN_MARKER}{_JOINERS}*~{_INVISIBLE}"
_LEET_CHARS = "".join(
    f"\\{char}" if char in "!$(+@|*" else char for char in LEET_SUBSTITUTIONS
)
_ESCAPED_SEPARATORS = _SEPARATORS.replace("-", r"\-")
_LOWER_CASE = [letter for letter in map(chr, range(0x460)) if letter.islower()]
_DOUBLES, _TRIPLES = ("|".join(n * letter for letter in _LOWER_CASE) for n in (2, 3))
_HOMOGLYPH_CHARS = "".join(HOMOGLYPHS)
# Circled, full-width and mathematical letters, which are stylistic variants of plain letters.
_STYLED = "Ⓐ-ⓩＡ-Ｚａ-ｚ\U0001d400-\U0001d6a3"
_LETTER_GAP = r"(?:[ \t]{1,3}|\. | [._~-] )"

# Prefilter patterns, evaluated in Arrow, that select the texts and words to process in Python.
_HAS_SPACING = rf"(^|[^\pL\pN])([\pL{_LEET_CHARS}]{_LETTER_GAP}){{2}}[\pL{_LEET_CHARS}]($|[^\pL\pN])"
_HAS_OBFUSCATION = (
    rf"[{_LEET_CHARS}][{_ESCAPED_SEPARATORS}]?\pL|\pL[{_ESCAPED_SEPARATORS}]?[\pN$@€]|\pL[{_ESCAPED_SEPARATORS}]+\pL|{_TRIPLES}"
    rf"|({_DOUBLES}){{4}}|[a-z][{_HOMOGLYPH_CHARS}]|[{_HOMOGLYPH_CHARS}][a-z]|[{_STYLED}]"
)
# All gaps within a word must be identical, so a wider gap starts the next word.
_SPACING = re.compile(
    rf"(?<!\w)[\w{_LEET_CHARS}]({_LETTER_GAP})(?:[\w{_LEET_CHARS}]\1)+[\w{_LEET_CHARS}](?!\w)"
)
_REPEATED_CHARS = re.compile(r"(?:(.)\1++){4,}|(.)\2{2,}")
# A run of three or more symbols at the end of a word is decorative, not leetspeak.
_TRAILING_SYMBOLS = rf"[^\pL\pM\pN{_STYLED}]{{3,}}$"
_START_CONTEXT = sum(BOUNDARY << SYMBOL_BITS * pos for pos in range(NGRAM_ORDER - 1))


class Deobfuscator:
    """Decodes obfuscated text into the most likely lowercase words."""

    def __init__(self, model: CharModel):
        self.model = model

    def __reduce__(self):
        return Deobfuscator, (self.model,)

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return each text as space-separated deobfuscated words, without punctuation."""
        words = pc.ascii_split_whitespace(_join_spaced_letters(texts))
        dict_encoded = words.flatten().dictionary_encode()
        restored = self._restore_words(pc.utf8_lower(dict_encoded.dictionary)).take(
            dict_encoded.indices
        )
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, restored), " ")

    def decode(self, word: str) -> str:
        """Decode one word by finding the lowest-cost (Viterbi) path through its lattice."""
        # A state is the last three symbols. A path is its cost and a chain of backpointers.
        paths = {_START_CONTEXT: (0.0, None)}
        for candidates in [*build_lattice(word), [(" ", 0.0)]]:
            next_paths = {}
            for candidate, channel_cost in candidates:
                for state, (path_cost, backpointer) in paths.items():
                    next_state, lm_cost = self._step(state, candidate)
                    total_cost = path_cost + channel_cost + lm_cost
                    if (
                        next_state not in next_paths
                        or total_cost < next_paths[next_state][0]
                    ):
                        next_paths[next_state] = total_cost, (candidate, backpointer)
            paths = next_paths
        _, backpointer = min(paths.values(), key=lambda path: path[0])
        reversed_chars = []
        while backpointer:
            candidate, backpointer = backpointer
            reversed_chars.append(candidate)
        return " ".join("".join(reversed(reversed_chars)).split())

    def _restore_words(self, words: pa.Array) -> pa.Array:
        words = pc.ascii_trim(words, "\"'(),.:;?")
        is_non_alpha = pc.invert(pc.utf8_is_alpha(words))
        stripped = pc.replace_substring_regex(
            words.filter(is_non_alpha), _TRAILING_SYMBOLS, ""
        )
        letters = pc.utf8_trim_whitespace(
            pc.replace_substring_regex(stripped, r"[^\pL\pM]+", " ")
        )
        words = pc.replace_with_mask(words, is_non_alpha, stripped)
        is_obfuscated = pc.match_substring_regex(words, _HAS_OBFUSCATION)
        decoded = self._memo(words.filter(is_obfuscated))
        return pc.replace_with_mask(
            pc.replace_with_mask(words, is_non_alpha, letters), is_obfuscated, decoded
        )

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(vectorize(self.decode), pa.string(), capacity=8 * 2**20)

    @cached_property
    def _step(self):
        @lru_cache(maxsize=2**17)
        def transition(state: int, candidate: str) -> tuple[int, float]:
            at_boundary = state >> SYMBOL_BITS * (NGRAM_ORDER - 2) == BOUNDARY
            if not candidate or (candidate == " " and at_boundary):
                return state, 0.0
            ngram = state | int(encode_symbols(candidate)[0]) << SYMBOL_BITS * (
                NGRAM_ORDER - 1
            )
            return ngram >> SYMBOL_BITS, self.model.cost(ngram)

        return transition


def build_lattice(word: str) -> list[list[tuple[str, float]]]:
    """Return the candidate replacements and their channel costs for each character."""
    word = re.sub(f"[{_STYLED}]+", _normalize_styled_letters, word)
    homoglyphs = HOMOGLYPHS if re.search("[a-z]", word) else {}
    repeat_positions = {
        pos for run in _REPEATED_CHARS.finditer(word) for pos in range(*run.span())
    }
    is_letter = (encode_symbols(word) != BOUNDARY).tolist()
    letter_positions = [pos for pos, flag in enumerate(is_letter) if flag] or [0]
    lattice = []
    for pos, char in enumerate(word):
        if is_letter[pos]:
            candidates = [(char, 0.0)]
            candidates += [
                (letter, _SUBSTITUTION_COST) for letter in homoglyphs.get(char, "")
            ]
        else:
            is_outer_symbol = (
                not letter_positions[0] < pos < letter_positions[-1]
                and not char.isdigit()
            )
            n_nearby_letters = sum(is_letter[max(0, pos - 2) : pos + 3])
            joins_words = char in _JOINERS and n_nearby_letters == 4
            is_punctuation = is_outer_symbol or joins_words
            candidates = [(" ", 0.0 if is_punctuation else _WORD_BREAK_COST)]
            candidates += [
                (letter, _SUBSTITUTION_COST)
                for letter in LEET_SUBSTITUTIONS.get(char, "")
            ]
        if pos and char == word[pos - 1]:
            candidates.append(
                (
                    "",
                    (
                        _REPEAT_COST
                        if pos in repeat_positions
                        else _REPEAT_COST + _WORD_BREAK_COST
                    ),
                )
            )
        elif char in _SEPARATORS:
            candidates.append(("", _FILLER_COST))
        lattice.append(candidates)
    return lattice


def _normalize_styled_letters(letters: re.Match) -> str:
    return unicodedata.normalize("NFKC", letters[0]).lower()


def _join_spaced_letters(texts: pa.Array) -> pa.Array:
    has_spacing = pc.match_substring_regex(texts, _HAS_SPACING)
    joined = [
        _SPACING.sub(lambda run: _JOIN_MARKER.join(run[0][:: len(run[1]) + 1]), text)
        for text in texts.filter(has_spacing).to_pylist()
    ]
    return pc.replace_with_mask(texts, has_spacing, pa.array(joined, pa.string()))
