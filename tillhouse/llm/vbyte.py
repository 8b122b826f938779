"""Variable-byte integer encoding with the lengths stored in a separate control stream.

A 32-bit integer takes one to four data bytes, little-endian. A control byte holds the lengths of
four integers, two bits each, least significant first. It indexes a table of masks marking which of
their sixteen bytes are stored, so decoding is one lookup and one scatter, with no per-value branch.
The layout follows Stream VByte (Lemire, Kurz and Rupp, 2018).
"""

import numpy as np

_LENGTHS_BY_CONTROL_BYTE = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_MASKS_BY_CONTROL_BYTE = (np.arange(4) < _LENGTHS_BY_CONTROL_BYTE[:, :, None]).reshape(
    256, 16
)


def control_stream_size(n_values: int) -> int:
    """Return the size of the control stream in bytes."""
    return (n_values + 3) // 4


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode integers as control and data streams, zero-padding the last group of four."""
    padded = np.zeros(4 * control_stream_size(len(values)), "<u4")
    padded[: len(values)] = values
    codes = sum((padded >= 256**size).view(np.uint8) for size in (1, 2, 3))
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return control.tobytes(), padded.view(np.uint8)[_stored(control)].tobytes()


def decode(control: bytes, data: bytes, n_values: int) -> np.ndarray:
    """Decode ``n_values`` integers from the streams produced by ``encode``."""
    padded = np.zeros(16 * len(control), np.uint8)
    padded[_stored(np.frombuffer(control, np.uint8))] = np.frombuffer(data, np.uint8)
    return padded.view("<u4")[:n_values]


def _stored(control: np.ndarray) -> np.ndarray:
    return _MASKS_BY_CONTROL_BYTE.take(control, axis=0).ravel()
