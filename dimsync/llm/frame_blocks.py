"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers in blocks of 128.

Block layout (little-endian):

    4 bytes       the block minimum, which is subtracted from every value to give its delta
    3 bytes       the bit width, the number of exceptions, and the bytes per overflow value
    width x 16    the low bits of the deltas as 128-bit bit planes, least significant first
    exceptions    the position (1 byte) and overflow of each delta that exceeds the bit width

Each call processes its blocks as rows of a single matrix, using a mask to exclude unused bytes.
"""

import math

import numpy as np

BLOCK_SIZE = 128

_HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("overflow", "u1")]
)
_PLANE_BYTES = BLOCK_SIZE // 8
_EXCEPTION_DTYPE = np.dtype([("place", "u1"), ("overflow", "<u4")])


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Encode a non-empty array and return the encoded bytes and the byte size of each block.

    Each block uses the smallest bit width that fits ``percentile`` percent of its deltas. The last
    block is padded by repeating the final value.
    """
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    cutoffs = sorted_blocks[:, max(math.ceil(BLOCK_SIZE * percentile / 100) - 1, 0)]
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["base"] = sorted_blocks[:, 0]
    headers["width"] = _bit_length(cutoffs - sorted_blocks[:, 0])
    deltas = blocks - sorted_blocks[:, :1]

    overflows = deltas >> headers["width"][:, None]
    block_idx, positions = np.nonzero(overflows)
    headers["exceptions"] = np.bincount(block_idx, minlength=len(blocks))
    headers["overflow"] = (_bit_length(overflows.max(axis=1)) + 7) // 8
    exceptions = np.zeros((len(blocks), headers["exceptions"].max()), _EXCEPTION_DTYPE)
    slot_mask = _first(headers["exceptions"], exceptions.shape[1])
    exceptions["place"][slot_mask] = positions
    exceptions["overflow"][slot_mask] = overflows[block_idx, positions]

    planes = [
        np.packbits(deltas & np.uint32(1 << bit) != 0, bitorder="little")
        for bit in range(headers["width"].max())
    ]
    parts = [headers.view(np.uint8), *planes, exceptions.view(np.uint8)]
    matrix = np.hstack(
        [part.reshape(len(blocks), part.size // len(blocks)) for part in parts]
    )
    used_mask = _used_bytes_mask(headers)
    return matrix[used_mask], np.count_nonzero(used_mask, axis=1)


def decode_blocks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode all 128 values of each block in ``data``, given the blocks' start offsets."""
    headers = (
        data[offsets[:, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    used_mask = _used_bytes_mask(headers)
    matrix = np.zeros(used_mask.shape, np.uint8)
    matrix[used_mask] = data

    deltas = np.zeros((len(headers), BLOCK_SIZE), np.uint32)
    cursor = _HEADER_DTYPE.itemsize
    for bit in range(headers["width"].max()):
        plane = np.unpackbits(
            matrix[:, cursor : cursor + _PLANE_BYTES], bitorder="little"
        )
        deltas |= plane.reshape(-1, BLOCK_SIZE).astype(np.uint32) << bit
        cursor += _PLANE_BYTES

    slot_mask = _first(headers["exceptions"], int(headers["exceptions"].max()))
    block_idx = np.nonzero(slot_mask)[0]
    exceptions = matrix[:, cursor:].flatten().view(_EXCEPTION_DTYPE)[slot_mask.ravel()]
    deltas[block_idx, exceptions["place"]] |= (
        exceptions["overflow"] << headers["width"][block_idx]
    )
    return (deltas + headers["base"][:, None]).ravel()


def _used_bytes_mask(headers: np.ndarray) -> np.ndarray:
    plane_mask = _first(headers["width"], int(headers["width"].max())).repeat(
        _PLANE_BYTES, axis=1
    )
    slot_mask = _first(headers["exceptions"], int(headers["exceptions"].max()))
    byte_mask = _first(headers["overflow"] + 1, _EXCEPTION_DTYPE.itemsize)
    exception_mask = slot_mask.repeat(_EXCEPTION_DTYPE.itemsize, axis=1) & np.tile(
        byte_mask, slot_mask.shape[1]
    )
    return np.hstack(
        [
            np.ones((len(headers), _HEADER_DTYPE.itemsize), bool),
            plane_mask,
            exception_mask,
        ]
    )


def _first(counts: np.ndarray, num_cols: int) -> np.ndarray:
    """Return a mask selecting the first ``counts[n]`` columns of each row ``n``."""
    return np.arange(num_cols) < counts[:, None]


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]
