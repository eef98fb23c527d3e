"""Byte-aligned variable-length integers with separate control bytes.

This is the layout of Lemire, Kurz and Rupp, "Stream VByte" (2018). Each value takes one to four
data bytes, lowest first. A control byte holds the lengths of four values, two bits each, lowest
first. Since no length hides among the data, decoding is a few table lookups over whole arrays.
"""

from __future__ import annotations

import numpy as np

from tillwatch.llm.batches import lengths_to_offsets, ranges

GROUP = 4

# Lookup tables indexed by control byte: the lengths, offsets and bit masks of its four values.
_LENGTHS = (np.arange(256)[:, None] >> 2 * np.arange(GROUP) & 3) + 1
_STARTS = _LENGTHS.cumsum(axis=1) - _LENGTHS
_MASKS = ((1 << 8 * _LENGTHS) - 1).astype(np.uint32)
_USED_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, -1)
_GROUP_BYTES = _LENGTHS.sum(axis=1)


def control_lengths(counts: np.ndarray) -> np.ndarray:
    """Return how many control bytes runs of so many values take."""
    return (counts + GROUP - 1) // GROUP


def data_offsets(control: np.ndarray) -> np.ndarray:
    """Return the data offset for each control byte, followed by the total data length."""
    return lengths_to_offsets(_GROUP_BYTES[control])


def encode(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode concatenated sequences of unsigned 32-bit values as control and data bytes.

    Each sequence is zero-padded to whole control bytes, so it can be copied and decoded on its own.
    """
    padded = np.zeros(GROUP * int(control_lengths(counts).sum()), "<u4")
    padded[_non_padding_mask(counts)] = values
    codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24)).reshape(
        -1, GROUP
    )
    control = sum(codes[:, slot] << 2 * slot for slot in range(GROUP))
    return (
        control,
        padded.view(np.uint8)[_USED_BYTE_MASKS.take(control, axis=0).ravel()],
    )


def decode(control: np.ndarray, data: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Decode the control and data bytes produced by ``encode``.

    Raises:
        ValueError: ``control`` is inconsistent with ``data`` or ``counts``.
    """
    offsets = data_offsets(control)
    if offsets[-1] != len(data) or control_lengths(counts).sum() != len(control):
        raise ValueError("The control bytes do not describe these data")
    # Strided view of overlapping 32-bit words, one at every byte offset.
    words = np.ndarray(len(data), "<u4", np.pad(data, (0, 3)), strides=(1,))
    starts = _STARTS.take(control, axis=0) + offsets[:-1, None]
    return (words[starts] & _MASKS.take(control, axis=0)).ravel()[
        _non_padding_mask(counts)
    ]


def _non_padding_mask(counts: np.ndarray) -> np.ndarray:
    padded_offsets = GROUP * lengths_to_offsets(control_lengths(counts))
    is_value = np.ones(padded_offsets[-1], bool)
    is_value[ranges(padded_offsets[:-1] + counts, -counts % GROUP)] = False
    return is_value
