"""A range asymmetric numeral system for blocks of token ids, in numpy.

A block deals its ids over up to ``LANES`` interleaved states that share one
stream of 32-bit words, so each numpy step codes one id per lane.  Every
``SEGMENT_STEPS`` steps the block stores a checkpoint: the lane states, the
stream position and a CRC-32 of the ids up to the next one.  A segment can be
decoded and verified alone, from its own checkpoint.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES = 2048
SEGMENT_STEPS = 256
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
HEAD = struct.Struct("<4sIIII")
MARK = b"RAN1"


class FrequencyTable:
    """Shares of each symbol in ``2**bits`` slots; every counted symbol has at least one."""

    def __init__(self, counts: np.ndarray) -> None:
        counts = np.asarray(counts, np.int64)
        seen = int((counts > 0).sum())
        self.bits = max(16, (4 * seen).bit_length())
        slots = 1 << self.bits
        share = np.where(counts > 0, np.maximum(1, (counts / max(1, counts.sum()) * slots).astype(np.int64)), 0)
        spare = slots - int(share.sum())
        while spare < 0:
            most = np.argsort(-share, kind="stable")[:min(-spare, max(1, int((share > 1).sum())))]
            share[most] -= 1
            spare += len(most)
        if seen:
            share[np.argmax(share)] += spare
        self.share = share.astype(np.uint64)
        self.start = (np.cumsum(share) - share).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(counts), dtype=np.uint32), share)


def encode(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """One self-contained block; ``ids`` must be among the table's counted symbols."""
    lanes = max(1, min(LANES, len(ids) // 32))
    steps = -(-len(ids) // lanes)
    share, start, bits = table.share[ids], table.start[ids], np.uint64(table.bits)
    limit = share << np.uint64(63 - table.bits)
    state = np.full(lanes, LOW)
    words, marks, written = [], [], 0
    for step in reversed(range(steps)):
        part = slice(step * lanes, min(len(ids), (step + 1) * lanes))
        x, f = state[:part.stop - part.start], share[part]
        full = x >= limit[part]
        out = x[full]
        words.append(out.astype(np.uint32))
        written += len(out)
        x = np.where(full, x >> WORD, x)
        turns = x // f
        state[:len(x)] = (turns << bits) + (x - turns * f) + start[part]
        if step % SEGMENT_STEPS == 0:
            end = min(len(ids), (step + SEGMENT_STEPS) * lanes)
            marks.append(struct.pack("<II", written, zlib.crc32(ids[part.start:end].astype("<u4"))) + state.tobytes())
    stream = np.concatenate(words[::-1]) if words else np.empty(0, np.uint32)
    return HEAD.pack(MARK, len(ids), lanes, len(marks), len(stream)) + b"".join(marks[::-1]) + stream.tobytes()


def segments(block: bytes) -> int:
    """How many parts of ``block`` can be decoded on their own."""
    return HEAD.unpack_from(block)[3]


def decode_segment(block: bytes, table: FrequencyTable, number: int) -> np.ndarray:
    """The ids from checkpoint ``number`` to the next; raises ValueError if they fail their checksum."""
    mark, total, lanes, marks, size = HEAD.unpack_from(block)
    if mark != MARK:
        raise ValueError("not a block of token ids")
    width = 8 + 8 * lanes
    left, wanted = struct.unpack_from("<II", block, HEAD.size + number * width)
    state = np.frombuffer(block, np.uint64, lanes, HEAD.size + number * width + 8).copy()
    stream = np.frombuffer(block, np.uint32, size, HEAD.size + marks * width)
    at, slots, bits = size - left, np.uint64((1 << table.bits) - 1), np.uint64(table.bits)
    first = number * SEGMENT_STEPS * lanes
    ids = np.empty(min(total - first, SEGMENT_STEPS * lanes), np.uint32)
    for done in range(0, len(ids), lanes):
        x = state[:len(ids) - done]
        slot = x & slots
        found = table.symbol[slot]
        ids[done:done + lanes] = found
        x = table.share[found] * (x >> bits) + slot - table.start[found]
        low = np.flatnonzero(x < LOW)
        x[low] = (x[low] << WORD) | stream[at:at + len(low)]
        at += len(low)
        state[:len(x)] = x
    if zlib.crc32(ids.astype("<u4")) != wanted:
        raise ValueError(f"segment {number} fails its checksum")
    return ids


def decode(block: bytes, table: FrequencyTable) -> np.ndarray:
    """All ids of ``block``."""
    parts = [decode_segment(block, table, n) for n in range(segments(block))]
    return np.concatenate(parts) if parts else np.empty(0, np.uint32)
