"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block stores 256 values in the following little-endian layout:

    header      block minimum (4 bytes), bit width, number of exceptions, bytes per exception
    values      each value minus the minimum, truncated to ``width`` bits and packed least significant bit first
    exceptions  for each value that exceeds the bit width: its position in the block (1 byte) and its high bits
"""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from sparkmart.llm.words import offsets, concat_ranges

BLOCK_SIZE = 256

_HEADER_DTYPE = np.dtype(
    [
        ("minimum", "<u4"),
        ("width", "u1"),
        ("exceptions", "u1"),
        ("exception_bytes", "u1"),
    ]
)


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the encoded bytes and the byte size of each block. The last block is padded.

    Each block uses the smallest bit width that fits ``percentile`` percent of its values.
    """
    blocks = np.pad(
        values.astype(np.uint32, copy=False), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["minimum"] = blocks.min(axis=1)
    blocks -= headers["minimum"][:, None]
    rank = math.ceil(percentile / 100 * BLOCK_SIZE) - 1
    headers["width"] = _bit_length(np.partition(blocks, rank, axis=1)[:, rank])
    max_packed_value = (2 ** headers["width"].astype(np.int64) - 1).astype(np.uint32)[
        :, None
    ]

    block_ids, positions = np.divmod(
        np.flatnonzero(blocks > max_packed_value), BLOCK_SIZE
    )
    exceptions = (
        blocks[block_ids, positions].astype(np.int64)
        >> headers["width"][block_ids]
        << 8
        | positions
    )
    headers["exceptions"] = np.bincount(block_ids, minlength=len(blocks))
    headers["exception_bytes"] = (
        1 + (_bit_length(blocks.max(axis=1)) - headers["width"] + 7) // 8
    )

    sizes = (
        _exceptions_offset(headers)
        + headers["exceptions"].astype(np.int64) * headers["exception_bytes"]
    )
    starts = offsets(sizes)[:-1]
    data = np.zeros(sizes.sum(), np.uint8)
    _sliding_byte_view(data, _HEADER_DTYPE.itemsize)[starts] = headers.view(
        np.uint8
    ).reshape(len(blocks), -1)
    blocks &= max_packed_value
    for width, mask in _group_by_bit_width(headers):
        _sliding_byte_view(data, BLOCK_SIZE * width // 8)[
            starts[mask] + _HEADER_DTYPE.itemsize
        ] = _pack(blocks[mask], width)
    for byte_index, has_byte, byte_offsets in _locate_exception_bytes(headers, starts):
        data[byte_offsets] = exceptions[has_byte] >> 8 * byte_index & 0xFF
    return data, sizes


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at byte offsets ``starts`` in ``data`` into a flat array of values."""
    headers = (
        _sliding_byte_view(data, _HEADER_DTYPE.itemsize)[starts]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    blocks = np.zeros((len(starts), BLOCK_SIZE), np.uint32)
    for width, mask in _group_by_bit_width(headers):
        blocks[mask] = _unpack(
            _sliding_byte_view(data, BLOCK_SIZE * width // 8)[
                starts[mask] + _HEADER_DTYPE.itemsize
            ],
            width,
        )
    block_ids = np.repeat(np.arange(len(starts)), headers["exceptions"])
    exceptions = np.zeros(len(block_ids), np.int64)
    for byte_index, has_byte, byte_offsets in _locate_exception_bytes(headers, starts):
        exceptions[has_byte] |= data[byte_offsets].astype(np.int64) << 8 * byte_index
    blocks[block_ids, exceptions & 0xFF] |= (
        exceptions >> 8 << headers["width"][block_ids]
    ).astype(np.uint32)
    blocks += headers["minimum"][:, None]
    return blocks.ravel()


def _pack(blocks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack each group of 32 values into ``width`` 32-bit words, vectorized across all blocks."""
    values = blocks.reshape(-1, 32)
    words = np.zeros((len(values), width), "<u4")
    for i in range(32):
        word_index, shift = divmod(i * width, 32)
        words[:, word_index] |= values[:, i] << shift
        if shift + width > 32:
            words[:, word_index + 1] |= values[:, i] >> 32 - shift
    return words.view(np.uint8).reshape(len(blocks), -1)


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    words = packed.view("<u4").reshape(-1, width)
    values = np.empty((len(words), 32), np.uint32)
    for i in range(32):
        word_index, shift = divmod(i * width, 32)
        low_bits = words[:, word_index] >> shift
        values[:, i] = (
            low_bits | words[:, word_index + 1] << 32 - shift
            if shift + width > 32
            else low_bits
        )
    return (values & np.uint32(2**width - 1)).reshape(-1, BLOCK_SIZE)


def _group_by_bit_width(headers: np.ndarray) -> list[tuple[int, np.ndarray]]:
    return [
        (int(width), headers["width"] == width)
        for width in np.unique(headers["width"])
        if width
    ]


def _locate_exception_bytes(
    headers: np.ndarray, starts: np.ndarray
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Return each byte index within an exception, a mask of the exceptions that have that byte, and its offsets."""
    counts = headers["exceptions"]
    sizes = np.repeat(headers["exception_bytes"], counts)
    exception_starts = (
        np.repeat(starts + _exceptions_offset(headers), counts)
        + concat_ranges(np.zeros_like(starts), counts) * sizes
    )
    return [
        (i, sizes > i, exception_starts[sizes > i] + i)
        for i in range(sizes.max(initial=0))
    ]


def _exceptions_offset(headers: np.ndarray) -> np.ndarray:
    return _HEADER_DTYPE.itemsize + headers["width"].astype(np.int64) * (
        BLOCK_SIZE // 8
    )


def _sliding_byte_view(data: np.ndarray, size: int) -> np.ndarray:
    """Return a sliding-window view whose row ``i`` is ``data[i : i + size]``."""
    return sliding_window_view(data, size, writeable=data.flags.writeable)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]
