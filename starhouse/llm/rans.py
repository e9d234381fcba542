"""Range asymmetric numeral system over blocks of interleaved lanes.

A segment holds token ids, one static frequency table for all of them, and
blocks that can be decoded alone. In a block, ``LANES`` coder states take the
ids in turn and share one stream of 32-bit words. Each block has a checkpoint:
where its words start, the states to start from, and the checksum of its ids.
All blocks of a segment are coded together, one numpy operation per step.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"TOKRANS1"
LANES = 64
BLOCK_IDS = 1 << 16
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_HEADER = "<8sQIIIB"  # magic, ids, blocks, steps, table bytes, scale bits


def _frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Symbols, frequencies summing to a power of two, and that power."""
    symbols, counts = np.unique(ids, return_counts=True)
    scale = max(12, min(28, int(len(symbols)).bit_length() + 4))
    free = (1 << scale) - len(symbols)
    frequencies = 1 + counts * free // counts.sum()
    frequencies[np.argmax(frequencies)] += (1 << scale) - frequencies.sum()
    return symbols.astype(np.uint32), frequencies.astype(np.uint32), scale


def encode(ids: np.ndarray) -> bytes:
    """Bytes of one segment."""
    n = len(ids)
    if not n:
        return struct.pack(_HEADER, MAGIC, 0, 0, 0, 0, 0)
    symbols, frequencies, scale = _frequencies(ids)
    blocks = -(-n // BLOCK_IDS)
    steps = -(-n // (blocks * LANES))
    padded = np.full(blocks * steps * LANES, symbols[np.argmax(frequencies)], np.uint32)
    padded[:n] = ids
    places = np.searchsorted(symbols, padded).reshape(blocks, steps, LANES)
    wide = frequencies.astype(np.uint64)
    starts = np.cumsum(wide) - wide
    bits, limit_bits = np.uint64(scale), np.uint64(63 - scale)
    state = np.full((blocks, LANES), _LOW)
    words = np.empty((blocks, steps, LANES), np.uint32)
    written = np.empty((blocks, steps, LANES), bool)
    for step in range(steps - 1, -1, -1):
        place = places[:, step]
        frequency = wide[place]
        full = state >= frequency << limit_bits
        written[:, step] = full
        words[:, step] = state.astype(np.uint32)
        state = np.where(full, state >> _WORD, state)
        whole, rest = np.divmod(state, frequency)
        state = (whole << bits) + rest + starts[place]
    checksums = [zlib.crc32(block.tobytes()) for block in padded.reshape(blocks, -1)]
    table = zlib.compress(np.concatenate([np.diff(symbols, prepend=np.uint32(0)), frequencies]).astype("<u4").tobytes(), 6)
    return b"".join(
        (
            struct.pack(_HEADER, MAGIC, n, blocks, steps, len(table), scale),
            table,
            written.reshape(blocks, -1).sum(axis=1).astype("<u4").tobytes(),
            np.array(checksums, "<u4").tobytes(),
            state.astype("<u8").tobytes(),
            words[written].astype("<u4").tobytes(),
        )
    )


def decode(data: bytes, first_block: int = 0, last_block: int | None = None) -> np.ndarray:
    """Ids of a segment, or of its blocks from ``first_block`` up to before
    ``last_block``. A block that fails its checksum raises ``ValueError``."""
    magic, n, blocks, steps, table_bytes, scale = struct.unpack_from(_HEADER, data)
    if magic != MAGIC:
        raise ValueError("not a token segment")
    if not n:
        return np.zeros(0, np.uint32)
    at = struct.calcsize(_HEADER)
    table = np.frombuffer(zlib.decompress(data[at : at + table_bytes]), "<u4")
    symbols = np.cumsum(table[: len(table) // 2], dtype=np.uint32)
    frequencies = table[len(table) // 2 :]
    at += table_bytes
    counts = np.frombuffer(data, "<u4", blocks, at).astype(np.int64)
    checksums = np.frombuffer(data, "<u4", blocks, at + 4 * blocks)
    state = np.frombuffer(data, "<u8", blocks * LANES, at + 8 * blocks).reshape(blocks, LANES)
    words = np.frombuffer(data, "<u4", -1, at + 8 * blocks + 8 * blocks * LANES)
    words = np.append(words, np.uint32(0)).astype(np.uint64)
    chosen = slice(first_block, blocks if last_block is None else last_block)
    read = (np.cumsum(counts) - counts)[chosen]
    state, checksums = state[chosen].astype(np.uint64), checksums[chosen]
    wide = frequencies.astype(np.uint64)
    starts = np.cumsum(wide) - wide
    place_of = np.repeat(np.arange(len(symbols), dtype=np.uint32), frequencies)
    bits, mask = np.uint64(scale), np.uint64((1 << scale) - 1)
    ids = np.empty((len(state), steps, LANES), np.uint32)
    for step in range(steps):
        slot = state & mask
        place = place_of[slot]
        ids[:, step] = symbols[place]
        state = wide[place] * (state >> bits) + slot - starts[place]
        low = state < _LOW
        order = np.cumsum(low, axis=1)
        taken = words[np.minimum(read[:, None] + order - 1, len(words) - 1)]
        state = np.where(low, state << _WORD | taken, state)
        read = read + order[:, -1]
    for block, checksum in zip(ids.reshape(len(ids), -1), checksums):
        if zlib.crc32(block.tobytes()) != checksum:
            raise ValueError("a block of the token segment is damaged")
    return ids.reshape(-1)[: n - first_block * steps * LANES]
