"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., ICDE 2006).

Values are encoded in blocks of 128; the last block is padded by repeating its last value. The block layout is:

====================  =================================================================================
4 bytes               the base (block minimum), little-endian, subtracted from each value to get deltas
3 bytes               ``width``, the number of ``exceptions``, and ``high_bytes``
16 * width            the low ``width`` bits of every delta, as consecutive bit planes
exceptions            the in-block positions of the deltas that need more than ``width`` bits
exceptions * high     the exceptions' high bits, as consecutive byte planes, least significant first
====================  =================================================================================

Block offsets are returned as an index, so any contiguous range of blocks can be decoded independently.
"""

from __future__ import annotations

import math

import numpy as np

from runledger.llm.batches import lengths_to_offsets, concat_ranges

BLOCK_SIZE = 128

_HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)
_PLANE_BYTES = BLOCK_SIZE // 8


def encode(values: np.ndarray, percentile: float = 90) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the bytes and block offsets, including the final end offset.

    Each block uses the smallest bit width that fits ``percentile`` percent of its deltas.
    """
    if not 0 < percentile <= 100:
        raise ValueError("The percentile must be above 0 and at most 100.")
    blocks = (
        np.append(values, np.repeat(values[-1:], -len(values) % BLOCK_SIZE))
        .astype(np.uint32)
        .reshape(-1, BLOCK_SIZE)
    )
    sorted_blocks = np.sort(blocks, axis=1)
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["base"] = base = sorted_blocks[:, 0]
    headers["width"] = width = _bit_length(
        sorted_blocks[:, math.ceil(BLOCK_SIZE * percentile / 100) - 1] - base
    )
    headers["high_bytes"] = (_bit_length(sorted_blocks[:, -1] - base) - width + 7) // 8

    deltas = blocks - base[:, None]
    block, position = np.nonzero(deltas > ((1 << width) - 1).astype(np.uint32)[:, None])
    headers["exceptions"] = counts = np.bincount(block, minlength=len(blocks))
    exception_index = concat_ranges(np.zeros_like(counts), counts)
    high_bits = deltas[block, position] >> width[block]

    buffer, used_mask, bit_planes, exception_positions, high_planes = _padded_blocks(
        headers
    )
    for bit in range(bit_planes.shape[1]):
        if bit % 8 == 0:
            byte = (deltas >> bit).astype(np.uint8).ravel()
        bit_planes[:, bit] = np.packbits(byte & (1 << bit % 8)).reshape(
            -1, _PLANE_BYTES
        )
    exception_positions[block, exception_index] = position
    for plane in range(high_planes.shape[1]):
        high_planes[block, plane, exception_index] = (high_bits >> 8 * plane) & 0xFF
    return buffer[used_mask], lengths_to_offsets(used_mask.sum(axis=1))


def decode(data: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decode consecutive blocks, including padding, given their start offsets and the final end offset."""
    headers = (
        data[block_offsets[:-1, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    buffer, used_mask, bit_planes, exception_positions, high_planes = _padded_blocks(
        headers
    )
    buffer[used_mask] = data[block_offsets[0] : block_offsets[-1]]

    deltas = np.zeros((len(headers), BLOCK_SIZE), np.uint32)
    for bit_offset in range(0, bit_planes.shape[1], 8):
        byte = np.zeros(deltas.size, np.uint8)
        for bit in range(bit_offset, min(bit_offset + 8, bit_planes.shape[1])):
            byte |= np.unpackbits(bit_planes[:, bit].ravel()) * np.uint8(1 << bit % 8)
        deltas |= byte.reshape(-1, BLOCK_SIZE).astype(np.uint32) << bit_offset
    block, exception_index = np.nonzero(
        np.arange(exception_positions.shape[1]) < headers["exceptions"][:, None]
    )
    for plane in range(high_planes.shape[1]):
        high_bits = (
            high_planes[block, plane, exception_index].astype(np.uint32) << 8 * plane
        )
        deltas[block, exception_positions[block, exception_index]] |= (
            high_bits << headers["width"][block]
        )
    return (deltas + headers["base"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _padded_blocks(headers: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return a buffer with one padded row per block, a mask of its used bytes, and views of its three payload sections."""
    num_blocks = len(headers)
    has_plane, has_exception, has_high_byte = (
        np.arange(headers[name].max(initial=0)) < headers[name][:, None]
        for name in ("width", "exceptions", "high_bytes")
    )
    section_masks = [
        np.ones((num_blocks, _HEADER_DTYPE.itemsize), bool),
        np.repeat(has_plane[:, :, None], _PLANE_BYTES, axis=2),
        has_exception,
        has_high_byte[:, :, None] & has_exception[:, None, :],
    ]
    sizes = [math.prod(mask.shape[1:]) for mask in section_masks]
    used_mask = np.hstack(
        [mask.reshape(num_blocks, size) for mask, size in zip(section_masks, sizes)]
    )
    buffer = np.zeros(used_mask.shape, np.uint8)
    header_view, *views = (
        section.reshape(mask.shape)
        for section, mask in zip(np.hsplit(buffer, np.cumsum(sizes)), section_masks)
    )
    header_view[:] = headers.view(np.uint8).reshape(header_view.shape)
    return buffer, used_mask, *views
