"""Byte-level BPE encoding and decoding as column functions.

Within each pre-token, symbols are stored in a doubly linked list and candidate merges in a priority
queue ordered by rank. Entries invalidated by a merge are deleted lazily: they are skipped when
popped. Encoding a pre-token of n bytes is therefore O(n log n), even if it spans a whole document.
"""

import json
import unicodedata
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.tasks import map_batches, make_text_udf, select_id_and_text
from tillhouse.llm.vocabularies import BYTE_TO_UNICODE
from tillhouse.llm.words import WordCache, split_into_words, flat_map, vectorize

# The pre-tokenization pattern that byte-level tokenizers apply before merging.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_SLICE_BYTES = 4 * 2**20
_TOMBSTONE = -1


class ByteBpe:
    """A plain byte-level BPE tokenizer built from its JSON definition."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        _validate_tokenizer_spec(spec)
        vocab = spec["model"]["vocab"]
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        self._merges = {
            (vocab[a], vocab[b]): (rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        }
        self._byte_ids = [vocab[BYTE_TO_UNICODE[byte]] for byte in range(256)]
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        special_patterns = sorted(
            map(regex.escape, self._special), key=len, reverse=True
        )
        self._around_special = regex.compile(
            f"({'|'.join(special_patterns) or '(?!)'})"
        )

        char_to_byte = {char: byte for byte, char in BYTE_TO_UNICODE.items()}
        self._strings = [b""] * (max([*vocab.values(), *self._special.values()]) + 1)
        for token, token_id in {**vocab, **self._special}.items():
            is_byte_level = char_to_byte.keys() >= set(token)
            self._strings[token_id] = (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token IDs. Special tokens in the text map to their own IDs."""
        return flat_map(
            split_into_words(texts, never_before="".join(self._special)), self._memo
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode token ID lists to text. Unknown IDs are skipped; invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten()
        vocab_bytes = self._string_array
        in_vocab = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(vocab_bytes))
        )
        token_bytes = vocab_bytes.take(pc.if_else(in_vocab, flat_ids, None)).fill_null(
            b""
        )
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, token_bytes), b"")
        return pa.array(
            [data.decode(errors="replace") for data in joined.to_pylist()], pa.string()
        )

    def merge(self, pretoken: bytes) -> list[int]:
        """Merge the lowest-ranked adjacent pair, leftmost first, until no merge applies."""
        get_merge = self._merges.get
        # A single sentinel terminates both ends of the list, since index -1 wraps around to it.
        symbols = [*map(self._byte_ids.__getitem__, pretoken), _TOMBSTONE]
        prev_pos = list(range(-1, len(pretoken)))
        next_pos = list(range(1, len(pretoken) + 2))
        candidates = enumerate(map(get_merge, pairwise(symbols)))
        queue = [(merge, pos) for pos, merge in candidates if merge]
        heapify(queue)
        while queue:
            merge, pos = heappop(queue)
            second_pos = next_pos[pos]
            if get_merge((symbols[pos], symbols[second_pos])) is not merge:
                continue
            merged_id = symbols[pos] = merge[1]
            symbols[second_pos] = _TOMBSTONE
            left, right = prev_pos[pos], next_pos[second_pos]
            next_pos[pos], prev_pos[right] = right, pos
            if merge := get_merge((symbols[left], merged_id)):
                heappush(queue, (merge, left))
            if merge := get_merge((merged_id, symbols[right])):
                heappush(queue, (merge, pos))
        return [symbol for symbol in symbols if symbol != _TOMBSTONE]

    def _encode_word(self, word: str) -> list[int]:
        if (
            word.isascii()
            and word.removeprefix(" ").isalpha()
            and not self._has_bare_special
        ):
            return self.merge(word.encode())
        ids = []
        for part in self._around_special.split(word):
            if part in self._special:
                ids.append(self._special[part])
            else:
                for pretoken in _pretokenize(part):
                    ids += self.merge(pretoken.encode())
        return ids

    @cached_property
    def _has_bare_special(self) -> bool:
        return any(regex.fullmatch("[ A-Za-z]*", token) for token in self._special)

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(vectorize(self._encode_word), pa.list_(pa.int32()))

    @cached_property
    def _string_array(self) -> pa.Array:
        return pa.array(self._strings, pa.binary())


def encode_documents(
    documents: DataFrame,
    tokenizer_json: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    with_decoded: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and untruncated token ``ids`` per row. Null or empty text has no tokens.

    ``with_decoded`` adds the round-tripped text as ``decoded`` in the same pass. Does not shuffle.
    """
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(
        ByteBpe(tokenizer_json)
    )

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        columns = {"ids": tokenizer_bc.value.encode(texts)}
        if with_decoded:
            columns["decoded"] = tokenizer_bc.value.decode(columns["ids"])
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    schema = "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    encode_udf = make_text_udf(
        documents.sparkSession, encode_batch, schema, _SLICE_BYTES
    )
    texts = select_id_and_text(documents, id_column, text_column)
    return texts.select("doc_id", encode_udf("text").alias("found")).select(
        "doc_id", "found.*"
    )


def decode_documents(
    encoded_df: DataFrame,
    tokenizer_json: str,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Return ``doc_id`` and decoded ``text`` (empty for null) per row, skipping unknown IDs."""
    tokenizer_bc = encoded_df.sparkSession.sparkContext.broadcast(
        ByteBpe(tokenizer_json)
    )
    ids = coalesce(col(ids_column).cast("array<int>"), array())
    ids_df = encoded_df.select(col(id_column).alias("doc_id"), ids.alias("ids"))

    def decode_batches(batches):
        for batch in batches:
            yield {
                "doc_id": batch["doc_id"],
                "text": tokenizer_bc.value.decode(batch["ids"]),
            }

    return map_batches(
        ids_df, decode_batches, f"doc_id {ids_df.dtypes[0][1]}, text string"
    )


def _pretokenize(text: str) -> list[str]:
    if text.isascii() or "Cn" not in map(unicodedata.category, text):
        return _PRETOKENIZE_PATTERN.findall(text)
    # Whether a recently added character is a letter depends on the regex engine's Unicode version.
    spans = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    return [text[start:end] for _, (start, end) in spans]


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        )
    ):
        raise ValueError("only plain byte-level BPE without normalisation is supported")
