"""Stream VByte codec (Lemire, Kurz and Rupp, 2018), which stores 32-bit integers in one to four bytes each.

Lengths are stored in a separate control stream: two bits per integer, four integers per control byte, least
significant bits first. A lookup table maps each control byte to a mask over its group's 16 little-endian
bytes, so encoding and decoding are masked copies with no per-value loop. The last group is zero-padded.
"""

import numpy as np

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
_DATA_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[:, :, None]
).reshape(256, 16)


def control_size(count: int) -> int:
    """Return the number of control bytes needed for `count` integers."""
    return -(-count // 4)


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode unsigned 32-bit integers and return the control bytes and data bytes."""
    groups = np.zeros((control_size(len(values)), 4), "<u4")
    groups.ravel()[: len(values)] = values
    extra_bytes = (
        (groups > 0xFF).view(np.uint8) + (groups > 0xFFFF) + (groups > 0xFFFFFF)
    )
    control = sum(extra_bytes[:, i] << shift for i, shift in enumerate(_SHIFTS))
    return (
        control.tobytes(),
        groups.view(np.uint8)[_DATA_BYTE_MASKS.take(control, axis=0)].tobytes(),
    )


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode `count` integers from the output of `encode`."""
    groups = np.zeros((len(control), 16), np.uint8)
    groups[_DATA_BYTE_MASKS.take(np.frombuffer(control, np.uint8), axis=0)] = (
        np.frombuffer(data, np.uint8)
    )
    return groups.view("<u4").ravel()[:count]
