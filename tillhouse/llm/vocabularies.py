"""Locate and load tokenizer definitions."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Byte-level vocabularies map printable bytes to the same code point and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
BYTE_TO_UNICODE = {
    **{byte: chr(byte) for byte in _PRINTABLE_BYTES},
    **{byte: chr(0x100 + index) for index, byte in enumerate(_NON_PRINTABLE_BYTES)},
}


def read_tokenizer_json(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON definition. The file only needs to exist on the submitting host."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(folder, name).read_text(encoding="utf-8")
