"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are split into blocks of 128, and the last block is padded with its final value. Block layout, little-endian:

- 4 bytes: the block minimum, which is subtracted from every value to give its residual;
- 3 bytes: the bit width ``w``, the number of exceptions ``e``, and their size ``s`` in bytes;
- ``16 * w`` bytes: the low ``w`` bits of all residuals, as consecutive 128-bit planes;
- ``e * (1 + s)`` bytes: the position and high bits of each exception, a residual wider than ``w`` bits.

The bit width is taken from a percentile of the residuals, so a few outliers do not widen the block. An index of
block offsets allows any block to be decoded independently.
"""

from __future__ import annotations

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from episeries.llm.kernels import lengths_to_offsets, ranges

BLOCK_SIZE = 128

_BIT_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("size", "u1")]
)


def pack(values: np.ndarray, percentile: float = 90) -> tuple[bytes, np.ndarray]:
    """Encode the values and return the packed blocks with the byte offset of each block."""
    if not len(values):
        return b"", np.zeros(0, np.int64)
    blocks = np.pad(
        values.astype("<u4", copy=False), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks)
    header = np.zeros(len(blocks), _HEADER_DTYPE)
    residuals = blocks - sorted_blocks[:, :1]
    widths = _bit_length(
        sorted_blocks[:, max(math.ceil(BLOCK_SIZE * percentile / 100) - 1, 0)]
        - sorted_blocks[:, 0]
    )
    exception_sizes = (
        _bit_length(sorted_blocks[:, -1] - sorted_blocks[:, 0]) - widths + 7
    ) // 8
    block_ids, positions = np.divmod(
        np.flatnonzero(residuals > (2**widths - 1).astype(np.uint32)[:, None]),
        BLOCK_SIZE,
    )
    exception_counts = np.bincount(block_ids, minlength=len(blocks))
    header["minimum"], header["width"], header["exceptions"], header["size"] = (
        sorted_blocks[:, 0],
        widths,
        exception_counts,
        exception_sizes,
    )

    offsets = lengths_to_offsets(
        _HEADER_DTYPE.itemsize
        + _BIT_PLANE_BYTES * widths
        + exception_counts * (1 + exception_sizes)
    )
    block_offsets = offsets[:-1]
    buffer = np.zeros(offsets[-1], np.uint8)
    _sliding_byte_view(buffer, _HEADER_DTYPE.itemsize)[block_offsets] = header.view(
        np.uint8
    ).reshape(len(blocks), -1)
    byte_lanes = [
        (residuals >> np.uint32(bit)).astype(np.uint8)
        for bit in range(0, widths.max(), 8)
    ]
    for bit in range(widths.max()):
        plane = np.packbits(byte_lanes[bit // 8] & (1 << bit % 8)).reshape(
            -1, _BIT_PLANE_BYTES
        )
        has_plane = widths > bit
        _sliding_byte_view(buffer, _BIT_PLANE_BYTES)[
            block_offsets[has_plane] + _HEADER_DTYPE.itemsize + _BIT_PLANE_BYTES * bit
        ] = plane[has_plane]

    exception_offsets = _exception_offsets(
        block_offsets, widths, exception_counts, exception_sizes
    )
    high_bits = residuals[block_ids, positions] >> widths[block_ids]
    buffer[exception_offsets] = positions
    for byte in range(exception_sizes.max()):
        has_byte = exception_sizes[block_ids] > byte
        buffer[exception_offsets[has_byte] + 1 + byte] = (
            high_bits[has_byte] >> 8 * byte
        ) & 0xFF
    return buffer.tobytes(), block_offsets


def unpack(blocks: bytes, block_offsets: np.ndarray) -> np.ndarray:
    """Decode the blocks at ``block_offsets``, returning 128 values per block."""
    if not len(block_offsets):
        return np.zeros(0, np.uint32)
    buffer = np.frombuffer(blocks, np.uint8)
    header = (
        _sliding_byte_view(buffer, _HEADER_DTYPE.itemsize)[block_offsets]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    widths, exception_counts, exception_sizes = (
        header[name].astype(np.int64) for name in ("width", "exceptions", "size")
    )

    residuals = np.zeros((len(block_offsets), BLOCK_SIZE), np.uint32)
    for first_bit in range(0, widths.max(), 8):
        byte_lane = np.zeros(residuals.size, np.uint8)
        for bit in range(first_bit, min(first_bit + 8, widths.max())):
            plane = np.zeros((len(block_offsets), _BIT_PLANE_BYTES), np.uint8)
            has_plane = widths > bit
            plane[has_plane] = _sliding_byte_view(buffer, _BIT_PLANE_BYTES)[
                block_offsets[has_plane]
                + _HEADER_DTYPE.itemsize
                + _BIT_PLANE_BYTES * bit
            ]
            byte_lane |= np.unpackbits(plane) * np.uint8(1 << bit % 8)
        residuals |= byte_lane.reshape(-1, BLOCK_SIZE).astype(np.uint32) << np.uint32(
            first_bit
        )

    block_ids = np.repeat(np.arange(len(block_offsets)), exception_counts)
    exception_offsets = _exception_offsets(
        block_offsets, widths, exception_counts, exception_sizes
    )
    high_bits = np.zeros(len(block_ids), np.int64)
    for byte in range(exception_sizes.max()):
        has_byte = exception_sizes[block_ids] > byte
        high_bits[has_byte] |= (
            buffer[exception_offsets[has_byte] + 1 + byte].astype(np.int64) << 8 * byte
        )
    residuals[block_ids, buffer[exception_offsets]] |= (
        high_bits << widths[block_ids]
    ).astype(np.uint32)
    return (residuals + header["minimum"][:, None]).ravel()


def unpack_range(
    blocks: bytes, block_offsets: np.ndarray, start: int, stop: int
) -> np.ndarray:
    """Return the values at positions ``[start, stop)``, decoding only the blocks that contain them."""
    first_block = start // BLOCK_SIZE
    return unpack(blocks, block_offsets[first_block : math.ceil(stop / BLOCK_SIZE)])[
        start - first_block * BLOCK_SIZE : stop - first_block * BLOCK_SIZE
    ]


def _exception_offsets(
    block_offsets: np.ndarray, widths: np.ndarray, counts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    exception_indices = ranges(np.zeros(len(counts), np.int64), counts)
    return np.repeat(
        block_offsets + _HEADER_DTYPE.itemsize + _BIT_PLANE_BYTES * widths, counts
    ) + exception_indices * np.repeat(1 + sizes, counts)


def _sliding_byte_view(buffer: np.ndarray, length: int) -> np.ndarray:
    """Return a view whose row ``n`` is the ``length`` bytes starting at offset ``n``."""
    return sliding_window_view(buffer, length, writeable=buffer.flags.writeable)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)
