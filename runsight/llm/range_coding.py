"""Static range asymmetric numeral systems (rANS) for blocks of token ids.

All blocks share one frequency table. A block's tokens are dealt to ``LANES``
interleaved coders that take turns, so numpy advances them all at once. Each
coder's state is kept at checkpoints, from which decoding can start without the
tokens before them.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

LANES = 4096
#: Frequencies add up to 2**SCALE_BITS; it leaves room for 65,536 rare tokens beside the frequent ones.
SCALE_BITS = 18
#: Turns of all coders between two checkpoints.
TURNS = 128
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


class Frequencies:
    """A shared table: each token's slots out of 2**SCALE_BITS, in proportion to its count and at least one if it occurs."""

    def __init__(self, counts: np.ndarray):
        counts = np.asarray(counts, np.int64)
        total, goal = max(1, int(counts.sum())), 1 << SCALE_BITS
        slots = np.where(counts > 0, np.maximum(1, counts * goal // total), 0) if counts.any() else np.ones(1, np.int64)
        if len(np.flatnonzero(slots)) > goal:
            raise ValueError(f"more than {goal} distinct tokens")
        excess = int(slots.sum()) - goal
        for k in np.argsort(-slots, kind="stable"):
            if excess <= 0:
                break
            cut = min(excess, int(slots[k]) - max(1, int(slots[k]) // 2))
            slots[k] -= cut
            excess -= cut
        slots[np.argmax(slots)] -= excess
        self._set(slots)

    @classmethod
    def of(cls, slots: dict[int, int]) -> "Frequencies":
        """The table with these slots by token, as a stored one has them."""
        table, known = cls.__new__(cls), np.zeros(max(slots) + 1, np.int64)
        for token, n in slots.items():
            known[token] = n
        table._set(known)
        return table

    def _set(self, slots: np.ndarray) -> None:
        self.slots = slots.astype(np.uint64)
        self.starts = np.cumsum(slots).astype(np.uint64) - self.slots
        self.token = np.repeat(np.arange(len(slots)), slots).astype(np.uint32)


class Block(NamedTuple):
    """One coded block: number of tokens, coder states and stream position at each checkpoint, coded stream, checksum of the ids."""

    n_tokens: int
    states: bytes
    positions: bytes
    stream: bytes
    checksum: int


def encode(ids: np.ndarray, table: Frequencies) -> Block:
    """Code ids (unsigned 32-bit). The last turn is filled up with the first token."""
    turns = -(-len(ids) // LANES)
    padded = np.full(turns * LANES, ids[0] if len(ids) else 0, np.uint32)
    padded[: len(ids)] = ids
    slots, starts = (x[padded].reshape(turns, LANES) for x in (table.slots, table.starts))
    limit = slots << np.uint64(63 - SCALE_BITS)
    state = np.full(LANES, _LOW, np.uint64)
    states, words, sizes = [], [], np.zeros(turns + 1, np.int64)
    # Coding runs backwards, so that decoding runs forwards.
    for k in range(turns - 1, -1, -1):
        over = state >= limit[k]
        out = state[over]
        words.append(out.astype(np.uint32))
        sizes[k + 1] = len(out)
        state[over] = out >> _WORD
        whole = state // slots[k]
        state = (whole << np.uint64(SCALE_BITS)) + (state - whole * slots[k]) + starts[k]
        if k % TURNS == 0:
            states.append(state.copy())
    stream = np.concatenate([*words[::-1], np.zeros(0, np.uint32)])
    at = np.cumsum(sizes)[:-1][::TURNS] if turns else np.zeros(0, np.int64)
    as_bytes = np.concatenate([*states[::-1], np.zeros(0, np.uint64)]).tobytes()
    return Block(len(ids), as_bytes, at.astype(np.uint32).tobytes(), stream.tobytes(), zlib.crc32(ids.astype("<u4").tobytes()))


def decode(block: Block, table: Frequencies, start: int = 0, end: int | None = None) -> np.ndarray:
    """The ids from ``start`` to ``end``, read from the checkpoint before ``start``; a whole block is verified."""
    end = block.n_tokens if end is None else min(end, block.n_tokens)
    first = start // LANES // TURNS
    turns = max(0, -(-end // LANES) - first * TURNS)
    if start >= end:
        return np.zeros(0, np.uint32)
    state = np.frombuffer(block.states, np.uint64).reshape(-1, LANES)[first].copy()
    at = int(np.frombuffer(block.positions, np.uint32)[first])
    stream = np.frombuffer(block.stream, np.uint32)
    ids, mask = np.empty((turns, LANES), np.uint32), np.uint64((1 << SCALE_BITS) - 1)
    for k in range(turns):
        slot = state & mask
        token = table.token[slot]
        ids[k] = token
        state = table.slots[token] * (state >> np.uint64(SCALE_BITS)) + slot - table.starts[token]
        low = np.flatnonzero(state < _LOW)
        state[low] = (state[low] << _WORD) | stream[at : at + len(low)]
        at += len(low)
    skipped = first * TURNS * LANES
    result = ids.ravel()[start - skipped : end - skipped]
    if start == 0 and end == block.n_tokens and zlib.crc32(result.astype("<u4").tobytes()) != block.checksum:
        raise ValueError("the block's checksum does not match its token ids")
    return result
