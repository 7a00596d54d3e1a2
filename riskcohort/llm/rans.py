"""Static range asymmetric numeral system (rANS) over token ids, vectorised with NumPy.

A frame of ids is cut into equal blocks that share one frequency table. Each
block is a coder of its own; the blocks' output words are interleaved, so that
one NumPy step codes one symbol of every block. Checkpoints hold all coder
states and the word position every few steps, so decoding can start at any of
them, and each stretch between checkpoints has its own checksum.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

# Frequencies are scaled to sum to 2 ** TABLE_BITS, enough for vocabularies of some hundred thousand ids.
TABLE_BITS = 18
# A coder's state stays in [2 ** 20, 2 ** 52) and is refilled by words of 32 bits. Below 2 ** 53, dividing as doubles is exact.
LOW, WORD = 1 << 20, 32
# Symbols of each block, and steps between checkpoints.
BLOCK_STEPS = 1024
CHECKPOINT_STEPS = 256


class Frame(NamedTuple):
    """One coded frame; all parts are little-endian bytes except the count."""

    n_ids: int
    symbols: bytes  # uint32: ids in the table, ascending
    frequencies: bytes  # uint32: their scaled frequencies
    states: bytes  # int64: per checkpoint, the state of every block
    positions: bytes  # uint32: per checkpoint, words read before it
    checksums: bytes  # uint32: per checkpoint, CRC-32 of the ids decoded up to the next one
    words: bytes  # uint32: the interleaved output


def _scaled(counts: np.ndarray) -> np.ndarray:
    """Frequencies of at least 1 that sum to the table size."""
    room = (1 << TABLE_BITS) - len(counts)
    if room < 0:
        raise ValueError(f"more than {1 << TABLE_BITS} distinct ids in a frame")
    out = 1 + counts * room // counts.sum()
    out[np.argmax(out)] += (1 << TABLE_BITS) - out.sum()
    return out


def _table(symbols: np.ndarray, frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.cumsum(frequencies) - frequencies
    return starts, np.repeat(np.arange(len(symbols)), frequencies)


def encode(ids: np.ndarray) -> Frame:
    """Code a non-empty array of ids. The last id fills up the last block and is cut off on decoding."""
    n, blocks = len(ids), -(-len(ids) // BLOCK_STEPS)
    steps = -(-n // blocks)
    seen = np.bincount(ids)
    symbols = np.flatnonzero(seen)
    frequencies = _scaled(seen[symbols])
    rank = np.zeros(len(seen), np.int32)
    rank[symbols] = np.arange(len(symbols))
    index = rank[ids]
    starts, _ = _table(symbols, frequencies)
    index = np.ascontiguousarray(np.pad(index, (0, blocks * steps - n), mode="edge").reshape(blocks, steps).T)
    full = frequencies << (52 - TABLE_BITS)  # a state from here on would overflow
    state = np.full(blocks, LOW)
    words, states = [], []
    for step in range(steps - 1, -1, -1):
        s = index[step]
        f = frequencies[s]
        spill = state >= full[s]
        words.append(state[spill].astype(np.uint32))
        state = np.where(spill, state >> WORD, state)
        high = (state / f).astype(np.int64)
        state = (high << TABLE_BITS) + (state - high * f) + starts[s]
        if step % CHECKPOINT_STEPS == 0:
            states.append(state)
    words.reverse()
    before = np.cumsum([0, *map(len, words)])
    marks = range(0, steps, CHECKPOINT_STEPS)
    by_step = symbols.astype("<u4")[index]
    return Frame(
        n,
        symbols.astype("<u4").tobytes(),
        frequencies.astype("<u4").tobytes(),
        np.concatenate(states[::-1]).astype("<i8").tobytes(),
        before[list(marks)].astype("<u4").tobytes(),
        np.array([zlib.crc32(by_step[m : m + CHECKPOINT_STEPS].tobytes()) for m in marks], "<u4").tobytes(),
        np.concatenate(words).astype("<u4").tobytes(),
    )


def decode_stretch(frame: Frame, checkpoint: int, table: tuple | None = None) -> np.ndarray:
    """Ids between one checkpoint and the next, as (steps, blocks); raises ValueError if they are damaged."""
    blocks = -(-frame.n_ids // BLOCK_STEPS)
    steps = -(-frame.n_ids // blocks)
    symbols, frequencies, starts, slots = table or decoding_table(frame)
    state = np.frombuffer(frame.states, "<i8").reshape(-1, blocks)[checkpoint]
    at = int(np.frombuffer(frame.positions, "<u4")[checkpoint])
    words = np.frombuffer(frame.words, "<u4")
    mask = (1 << TABLE_BITS) - 1
    found = np.empty((min(CHECKPOINT_STEPS, steps - checkpoint * CHECKPOINT_STEPS), blocks), np.int64)
    for row in found:
        slot = state & mask
        row[:] = s = slots[slot]
        state = frequencies[s] * (state >> TABLE_BITS) + slot - starts[s]
        empty = np.flatnonzero(state < LOW)
        taken = words[at : at + len(empty)]
        if len(taken) < len(empty):
            raise ValueError("token frame ends early")
        state[empty] = (state[empty] << WORD) | taken
        at += len(empty)
    ids = symbols[found]
    # Each coder must arrive where the next checkpoint, or the empty message, begins.
    after = np.frombuffer(frame.states, "<i8").reshape(-1, blocks)[checkpoint + 1 : checkpoint + 2]
    if (state != (after[0] if len(after) else LOW)).any() or zlib.crc32(ids.tobytes()) != np.frombuffer(frame.checksums, "<u4")[checkpoint]:
        raise ValueError("token frame is damaged")
    return ids


def decoding_table(frame: Frame) -> tuple:
    symbols, frequencies = np.frombuffer(frame.symbols, "<u4"), np.frombuffer(frame.frequencies, "<u4").astype(np.int64)
    return symbols, frequencies, *_table(symbols, frequencies)


def decode(frame: Frame) -> np.ndarray:
    """All ids of a frame."""
    table = decoding_table(frame)
    stretches = [decode_stretch(frame, k, table) for k in range(len(frame.positions) // 4)]
    return np.concatenate(stretches).T.ravel()[: frame.n_ids]
