"""Bit packing for fixed-width unsigned integers.

Value ``i`` occupies bits ``i * width`` to ``(i + 1) * width - 1``, least significant bit first, and bit ``b`` of the
stream is bit ``b % 8`` of byte ``b // 8``. A block of eight values fills exactly ``width`` bytes, so packing and
unpacking are vectorized over the columns of a matrix with one row per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def min_bit_width(max_value: int) -> int:
    """Return the minimum bit width that can represent every value from 0 to ``max_value``."""
    return max(1, max_value.bit_length())


def pack(values: np.ndarray, width: int) -> bytes:
    """Pack the values into ``ceil(len(values) * width / 8)`` bytes. ``width`` must be at most 32."""
    if len(values) and int(values.max()) >> width:
        raise ValueError(f"{values.max()} does not fit in {width} bits")
    blocks = np.pad(values.astype(np.uint32), (0, -len(values) % 8)).reshape(-1, 8)
    packed = np.zeros((len(blocks), width), np.uint8)
    for value_idx, byte_idx, shift in _byte_overlaps(width):
        column = blocks[:, value_idx]
        packed[:, byte_idx] |= (
            column >> shift if shift >= 0 else column << -shift
        ).astype(np.uint8)
    return packed.tobytes()[: -(-len(values) * width // 8)]


def unpack(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Unpack the values at indices ``start`` to ``stop - 1``, reading only the blocks that contain them."""
    first_block = start // 8
    num_blocks = -(-stop // 8) - start // 8
    data = np.frombuffer(packed, np.uint8)[
        first_block * width : (first_block + num_blocks) * width
    ]
    data = np.pad(data, (0, num_blocks * width - len(data))).reshape(num_blocks, width)
    blocks = np.zeros((num_blocks, 8), np.uint32)
    for value_idx, byte_idx, shift in _byte_overlaps(width):
        column = data[:, byte_idx].astype(np.uint32)
        blocks[:, value_idx] |= column << shift if shift >= 0 else column >> -shift
    return blocks.ravel()[start - 8 * first_block : stop - 8 * first_block] & np.uint32(
        2**width - 1
    )


def _byte_overlaps(width: int) -> Iterator[tuple[int, int, int]]:
    """Yield (value index, byte index, bit offset of the byte from the value) for each overlapping pair in a block."""
    for value_idx in range(8):
        for byte_idx in range(
            value_idx * width // 8, ((value_idx + 1) * width - 1) // 8 + 1
        ):
            yield value_idx, byte_idx, 8 * byte_idx - value_idx * width
