"""Bit packing for unsigned integers at a fixed width of 1 to 32 bits, least significant bit first.

Eight values occupy exactly ``bit_width`` bytes. Packing and unpacking both operate on these groups, so
any value's offset can be computed directly and each of the eight lanes is vectorized across all groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

GROUP_SIZE = 8


def min_bit_width(vocabulary_size: int) -> int:
    """Return the minimum bit width that can represent every token id in a vocabulary."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(values: np.ndarray, bit_width: int) -> bytes:
    """Pack the values into a block of complete groups, zero-padding the last group."""
    if len(values) and not 0 <= int(values.min()) <= int(values.max()) < 1 << bit_width:
        raise ValueError(
            f"Values from {values.min()} to {values.max()} do not fit in {bit_width} bits"
        )
    lanes = np.pad(values, (0, -len(values) % GROUP_SIZE)).reshape(-1, GROUP_SIZE)
    block = np.zeros((len(lanes), bit_width), np.uint8)
    for lane, shift, byte_indices in _iter_lane_layout(bit_width):
        shifted = lanes[:, lane].astype(np.uint64) << np.uint64(shift)
        for byte_index in byte_indices:
            block[:, byte_index] |= shifted.astype(np.uint8)
            shifted >>= np.uint64(8)
    return block.tobytes()


def byte_range(start: int, count: int, bit_width: int) -> tuple[int, int]:
    """Return the byte offset and length of the groups containing ``count`` values from index ``start``."""
    start_group = start // GROUP_SIZE
    stop_group = -(-(start + count) // GROUP_SIZE)
    return start_group * bit_width, (stop_group - start_group) * bit_width


def unpack(packed: bytes, start: int, count: int, bit_width: int) -> np.ndarray:
    """Unpack ``count`` values from index ``start``, given the bytes located by :func:`byte_range`."""
    block = np.frombuffer(packed, np.uint8).reshape(-1, bit_width)
    lanes = np.empty((len(block), GROUP_SIZE), "<u4")
    for lane, shift, byte_indices in _iter_lane_layout(bit_width):
        lane_bits = np.zeros(len(block), np.uint64)
        for byte_index in reversed(byte_indices):
            lane_bits <<= np.uint64(8)
            lane_bits |= block[:, byte_index]
        lanes[:, lane] = lane_bits >> np.uint64(shift) & np.uint64((1 << bit_width) - 1)
    return lanes.ravel()[start % GROUP_SIZE :][:count]


def _iter_lane_layout(bit_width: int) -> Iterator[tuple[int, int, range]]:
    """Yield each lane's index, its bit offset within its first byte, and the bytes it spans in a group."""
    for lane in range(GROUP_SIZE):
        first_bit = lane * bit_width
        yield lane, first_bit % 8, range(
            first_bit // 8, (first_bit + bit_width + 7) // 8
        )
