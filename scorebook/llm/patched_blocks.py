"""Patched frame-of-reference (PFOR) encoding (Zukowski et al., 2006) of uint32 values in blocks of 256.

The block minimum is subtracted, and the residuals are bit-packed at the smallest width that fits 90% of
them. The high bits of the remaining values are stored in an exception list. Block layout:

* header: the minimum (4 bytes), then the bit width, exception count and bytes per exception (1 byte each);
* one bit plane per bit of the width, least significant first, holding that bit of all 256 values (32 bytes);
* for each exception, its index in the block (1 byte) and its high bits.

All integers are little-endian. Both the encoder and the decoder lay the blocks out as fixed-size rows of the
maximum length and use the header to mask the bytes that are actually stored.
"""

from __future__ import annotations

from math import ceil

import numpy as np

from scorebook.llm.arrays import ranges

VALUES_PER_BLOCK = 256
BIT_WIDTH_PERCENTILE = 90

_MIN_FITTING_VALUES = ceil(VALUES_PER_BLOCK * BIT_WIDTH_PERCENTILE / 100)
_HEADER_DTYPE = np.dtype(
    [
        ("minimum", "<u4"),
        ("width", "u1"),
        ("exceptions", "u1"),
        ("exception_bytes", "u1"),
    ]
)
_EXCEPTION_DTYPE = np.dtype([("place", "u1"), ("high", "<u4")])
_ROW_DTYPE = np.dtype(
    [
        ("header", _HEADER_DTYPE),
        ("planes", "u1", (32, VALUES_PER_BLOCK // 8)),
        ("patches", _EXCEPTION_DTYPE, VALUES_PER_BLOCK - _MIN_FITTING_VALUES),
    ]
)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.uint32)


def _as_bytes(rows: np.ndarray) -> np.ndarray:
    return rows.view(np.uint8).reshape(len(rows), _ROW_DTYPE.itemsize)


def _build_stored_byte_mask(headers: np.ndarray) -> np.ndarray:
    plane_mask = np.repeat(
        np.arange(32) < headers["width"][:, None], VALUES_PER_BLOCK // 8, axis=1
    )
    exception_idx, byte_idx = np.divmod(
        np.arange(_ROW_DTYPE["patches"].itemsize), _EXCEPTION_DTYPE.itemsize
    )
    patch_mask = (exception_idx < headers["exceptions"][:, None]) & (
        byte_idx <= headers["exception_bytes"][:, None]
    )
    return np.hstack(
        [np.ones((len(headers), _HEADER_DTYPE.itemsize), bool), plane_mask, patch_mask]
    )


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and the size of each block. The last block is padded by repeating the last value."""
    padding = np.repeat(values[-1:], -len(values) % VALUES_PER_BLOCK)
    blocks = (
        np.concatenate([values, padding])
        .astype(np.uint32, copy=False)
        .reshape(-1, VALUES_PER_BLOCK)
    )
    rows = np.zeros(len(blocks), _ROW_DTYPE)
    headers = rows["header"]
    headers["minimum"] = blocks.min(axis=1)
    blocks -= headers["minimum"][:, None]
    headers["width"] = widths = _bit_length(
        np.partition(blocks, _MIN_FITTING_VALUES - 1)[:, _MIN_FITTING_VALUES - 1]
    )
    for bit in range(widths.max(initial=0)):
        rows["planes"][:, bit] = np.packbits(
            blocks & np.uint32(1 << bit) != 0, axis=1, bitorder="little"
        )

    blocks >>= widths[:, None]
    block_idx, positions = np.nonzero(blocks)
    headers["exceptions"] = exception_counts = np.bincount(
        block_idx, minlength=len(blocks)
    )
    headers["exception_bytes"] = (_bit_length(blocks.max(axis=1)) + 7) // 8
    rows["patches"]["place"][block_idx, ranges(0, exception_counts)] = positions
    rows["patches"]["high"][block_idx, ranges(0, exception_counts)] = blocks[
        block_idx, positions
    ]
    stored_mask = _build_stored_byte_mask(headers)
    return _as_bytes(rows)[stored_mask], np.count_nonzero(stored_mask, axis=1)


def decode(data: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
    """Decode the contiguous blocks that make up ``data``, given their byte offsets in ``block_starts``."""
    headers = data[block_starts[:, None] + np.arange(_HEADER_DTYPE.itemsize)].view(
        _HEADER_DTYPE
    )[:, 0]
    rows = np.zeros(len(block_starts), _ROW_DTYPE)
    _as_bytes(rows)[_build_stored_byte_mask(headers)] = data
    blocks = np.zeros((len(block_starts), VALUES_PER_BLOCK), np.uint32)
    for bit in reversed(range(headers["width"].max(initial=0))):
        blocks <<= 1
        blocks |= np.unpackbits(rows["planes"][:, bit], axis=1, bitorder="little")
    block_idx, exception_idx = np.nonzero(rows["patches"]["high"])
    patches = rows["patches"][block_idx, exception_idx]
    blocks[block_idx, patches["place"]] |= (
        patches["high"] << headers["width"][block_idx]
    )
    blocks += headers["minimum"][:, None]
    return blocks.ravel()
