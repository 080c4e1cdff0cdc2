"""Static range asymmetric numeral system for token ids.

One frequency table serves all blocks. Within a block, token ``i`` belongs
to lane ``i % lanes``; all lanes advance together and share one stream of
32-bit words. Checkpoints keep the lanes' states and the stream position
at regular steps, so a reader can start in the middle of a block.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

MAX_LANES = 1024
CHECKPOINT_STEPS = 128
_LOWEST = np.uint64(1 << 31)
_WORD = np.uint64(32)


@dataclass
class FrequencyTable:
    """Token frequencies scaled to sum to ``2 ** bits``."""

    frequencies: np.ndarray
    bits: int

    def __post_init__(self) -> None:
        self.frequencies = self.frequencies.astype(np.uint64)
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        self._slots: np.ndarray | None = None

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Scale counts; every token that occurs keeps at least one place."""
        bits = max(16, int(len(counts)).bit_length() + 4)
        total = max(1, int(counts.sum()))
        scaled = np.where(counts > 0, np.maximum(1, np.floor(counts / total * ((1 << bits) - len(counts)))), 0).astype(np.int64)
        scaled[int(np.argmax(counts))] += (1 << bits) - int(scaled.sum())
        return cls(scaled, bits)

    @property
    def slots(self) -> np.ndarray:
        if self._slots is None:
            self._slots = np.repeat(np.arange(len(self.frequencies), dtype=np.uint32), self.frequencies.astype(np.int64))
        return self._slots


def checksum(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, dtype="<u4").tobytes())


def encode_block(ids: np.ndarray, table: FrequencyTable) -> dict:
    """Encode at least one id; every id must have a frequency."""
    lanes = 1 << min(MAX_LANES.bit_length() - 1, max(0, (len(ids) // 64).bit_length() - 1))
    steps = -(-len(ids) // lanes)
    padded = np.full(steps * lanes, int(np.argmax(table.frequencies)), dtype=np.int64)
    padded[: len(ids)] = ids
    padded = padded.reshape(steps, lanes)
    bits, limit = np.uint64(table.bits), np.uint64(63 - table.bits)
    state = np.full(lanes, _LOWEST, dtype=np.uint64)
    words, written, marks = [], 0, []
    for step in range(steps - 1, -1, -1):
        frequency, start = table.frequencies[padded[step]], table.starts[padded[step]]
        full = state >= (frequency << limit)
        out = state[full].astype(np.uint32)
        words.append(out)
        written += len(out)
        state[full] >>= _WORD
        whole = state // frequency
        state = (whole << bits) + (state - whole * frequency) + start
        if step and step % CHECKPOINT_STEPS == 0:
            marks.append((written, state.copy()))
    return {
        "lanes": lanes,
        "length": len(ids),
        "states": state.astype("<u8").tobytes(),
        "words": np.concatenate(words[::-1]).astype("<u4").tobytes(),
        "mark_words": np.array([written - w for w, _ in marks[::-1]], dtype="<i8").tobytes(),
        "mark_states": b"".join(s.astype("<u8").tobytes() for _, s in marks[::-1]),
        "crc32": checksum(ids),
    }


def decode_block(block: dict, table: FrequencyTable, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids ``first`` to ``last`` (excluded) of a block.

    Starts at the checkpoint before ``first``. A whole block is held against
    its checksum, and one that differs raises ``ValueError``.
    """
    lanes, length = block["lanes"], block["length"]
    last = length if last is None else min(last, length)
    words = np.frombuffer(block["words"], dtype="<u4").astype(np.uint64)
    state, at, begin = np.frombuffer(block["states"], dtype="<u8").astype(np.uint64), 0, 0
    mark = first // lanes // CHECKPOINT_STEPS
    if mark:
        state = np.frombuffer(block["mark_states"], dtype="<u8").reshape(-1, lanes)[mark - 1].astype(np.uint64)
        at, begin = int(np.frombuffer(block["mark_words"], dtype="<i8")[mark - 1]), mark * CHECKPOINT_STEPS
    bits, mask, slots = np.uint64(table.bits), np.uint64((1 << table.bits) - 1), table.slots
    end = -(-last // lanes)
    ids = np.empty((max(0, end - begin), lanes), dtype=np.uint32)
    for step in range(begin, end):
        slot = state & mask
        token = slots[slot]
        ids[step - begin] = token
        state = table.frequencies[token] * (state >> bits) + slot - table.starts[token]
        low = state < _LOWEST
        n = int(np.count_nonzero(low))
        state[low] = (state[low] << _WORD) | words[at : at + n]
        at += n
    found = ids.reshape(-1)[first - begin * lanes : last - begin * lanes]
    if first == 0 and last == length and checksum(found) != block["crc32"]:
        raise ValueError("a block of token ids differs from its checksum")
    return found
