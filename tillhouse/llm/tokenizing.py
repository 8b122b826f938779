"""Tokenization with the tokenizers library, cached per distinct word where that is safe."""

import json
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.tasks import to_list_array
from tillhouse.llm.vocabularies import BYTE_TO_UNICODE
from tillhouse.llm.words import WordCache, split_into_words, flat_map

# Preprocessing config of lowercase word tokenizers, under which no token depends on the next word.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_LATIN_WORD_PATTERN = r"\A[ \n]*[A-Za-zÀ-ÖØ-öø-ÿ]+\z"
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class LibraryEncoder:
    """Encodes text using any tokenizer JSON, without special tokens, padding or truncation."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        spec = json.loads(tokenizer_json)
        added_tokens = spec["added_tokens"]
        self._special_characters = "".join(token["content"] for token in added_tokens)
        self._word_by_word = (
            (spec.get("normalizer") or {}).get("normalizers") == _WORD_NORMALIZERS
            and (spec.get("pre_tokenizer") or {}).get("pretokenizers")
            == _WORD_PRE_TOKENIZERS
            and not any(
                token["normalized"] or token["single_word"] for token in added_tokens
            )
            and all(token["content"].startswith("<") for token in added_tokens)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._word_by_word:
            return flat_map(
                split_into_words(texts, self._special_characters), self._memo
            )
        return pa.array(
            [self._encode_text(text) for text in texts.to_pylist()], _TOKEN_IDS_TYPE
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        # Library preprocessing is slower than the BPE merges, and Latin words only need lowercasing.
        is_latin = pc.match_substring_regex(words, _LATIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        pieces = pc.utf8_lower(pc.ascii_ltrim_whitespace(words.filter(is_latin)))
        fallback_ids = pa.array(
            [*map(self._encode_text, words.filter(~is_latin).to_pylist())],
            _TOKEN_IDS_TYPE,
        )
        indices = (
            np.where(is_latin, np.cumsum(is_latin), len(pieces) + np.cumsum(~is_latin))
            - 1
        )
        return pa.concat_arrays([self._merge(pieces.to_pylist()), fallback_ids]).take(
            indices
        )

    def _merge(self, pieces: list[str]) -> pa.ListArray:
        tokenize = self._tokenizer.model.tokenize
        ids = []
        lengths = []
        for piece in pieces:
            if not piece.isascii():
                piece = piece.encode().decode("latin-1").translate(BYTE_TO_UNICODE)
            lengths.append(len(tokens := tokenize(piece)))
            for token in tokens:
                ids.append(token.id)
        return to_list_array(pa.array(ids, pa.int32()), np.array(lengths, np.int32))

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._encode_words, _TOKEN_IDS_TYPE)
