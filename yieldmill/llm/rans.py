"""A static range asymmetric numeral system (rANS) codec (Duda, 2013) with interleaved lanes (Giesen, 2014).

Token `i` of a block belongs to lane `i % lanes`. Each lane has a 64-bit state. All lanes advance in lockstep
and share one stream of 32-bit words. Decoding a block requires only the frequency table. The binary layout is
as follows, with all numbers little-endian:

    header       magic, number of tokens, lanes, steps per segment
    checkpoints  for each segment: its word offset, the CRC-32 of its ids, and every lane's state
    words
    trailer      the CRC-32 of all preceding bytes

Decoding can begin at any checkpoint, so segments can be decoded independently or in parallel.
"""

from __future__ import annotations

import struct
import zlib
from functools import cached_property

import numpy as np

PRECISION = 20

_HEADER_FORMAT = "<4sQII"
_MAGIC = b"YRA1"
_STATE_LOWER_BOUND = 1 << 32
_MAX_LANES = 2048
_SEGMENT_STEPS = 512


class CorruptBlock(ValueError):
    """Raised when a block is corrupt or was encoded with a different frequency table."""


class FrequencyTable:
    """Quantized token frequencies: how many of the `2**PRECISION` slots are allocated to each id."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = np.asarray(frequencies, np.uint64)
        self.starts = np.cumsum(self.frequencies) - self.frequencies

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Allocate one slot to each observed id and distribute the rest in proportion to the counts."""
        n_free_slots = (1 << PRECISION) - 1 - np.count_nonzero(counts)
        if n_free_slots < 0:
            raise ValueError(
                f"A table holds fewer than {1 << PRECISION} different ids."
            )
        cumulative_slots = np.floor(
            np.cumsum(counts) / max(counts.sum(), 1) * n_free_slots
        ).astype(np.int64)
        return cls(np.diff(cumulative_slots, prepend=0) + (counts > 0))

    @cached_property
    def owners(self) -> np.ndarray:
        """Slot-to-id lookup table. The last slot is left unused so that no single id covers the full range."""
        slot_to_id = np.repeat(
            np.arange(len(self.frequencies), dtype=np.uint32),
            self.frequencies.astype(np.int64),
        )
        return np.pad(slot_to_id, (0, (1 << PRECISION) - len(slot_to_id)))


def encode_block(
    ids: np.ndarray, table: FrequencyTable, segment_steps: int = _SEGMENT_STEPS
) -> bytes:
    """Encode token ids into a block, in reverse order so that decoding runs forwards."""
    ids = np.ascontiguousarray(ids, "<u4")
    n_lanes = min(_MAX_LANES, max(1, -(-len(ids) // segment_steps)))
    segment_size = n_lanes * segment_steps
    checkpoints = np.zeros(-(-len(ids) // segment_size), _checkpoint_dtype(n_lanes))
    states = np.full(n_lanes, _STATE_LOWER_BOUND, np.uint64)
    words = []
    n_words = 0
    for offset in reversed(range(0, len(ids), n_lanes)):
        step_ids = ids[offset : offset + n_lanes].astype(np.intp)
        state = states[: len(step_ids)]
        frequency = table.frequencies[step_ids]
        if not frequency.all():
            raise ValueError("An id is missing from the frequency table.")
        overflow_lanes = np.flatnonzero(state >> (64 - PRECISION) >= frequency)
        overflow_states = state[overflow_lanes]
        words.append(overflow_states.astype("<u4"))
        n_words += len(overflow_lanes)
        state[overflow_lanes] = overflow_states >> 32
        state += (
            state // frequency * ((1 << PRECISION) - frequency) + table.starts[step_ids]
        )
        if offset % segment_size == 0:
            checkpoints[offset // segment_size] = (
                n_words,
                zlib.crc32(ids[offset : offset + segment_size]),
                states,
            )
    checkpoints["word"] = n_words - checkpoints["word"]
    header = struct.pack(_HEADER_FORMAT, _MAGIC, len(ids), n_lanes, segment_steps)
    body = b"".join([header, checkpoints.tobytes(), *reversed(words)])
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(
    block: bytes, table: FrequencyTable, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Return the token ids in `[start, stop)`, decoding only the segments that overlap that range."""
    body = memoryview(block)[:-4]
    if body[:4] != _MAGIC or zlib.crc32(body) != int.from_bytes(block[-4:], "little"):
        raise CorruptBlock("The block does not match its checksum.")
    _, n_tokens, n_lanes, segment_steps = struct.unpack_from(_HEADER_FORMAT, body)
    segment_size = n_lanes * segment_steps
    stop = n_tokens if stop is None else min(stop, n_tokens)
    body = body[struct.calcsize(_HEADER_FORMAT) :]
    checkpoints = np.frombuffer(
        body, _checkpoint_dtype(n_lanes), -(-n_tokens // segment_size)
    )
    words = np.frombuffer(body[checkpoints.nbytes :], "<u4")
    segments = [np.empty(0, "<u4")]
    for offset in range(start - start % segment_size, stop, segment_size):
        ids = _decode_segment(
            checkpoints[offset // segment_size],
            words,
            min(segment_size, n_tokens - offset),
            table,
        )
        segments.append(ids[max(start - offset, 0) : stop - offset])
    return np.concatenate(segments)


def _decode_segment(
    checkpoint: np.void, words: np.ndarray, n_tokens: int, table: FrequencyTable
) -> np.ndarray:
    states = checkpoint["states"].copy()
    word_offset = int(checkpoint["word"])
    ids = np.empty(n_tokens, "<u4")
    for offset in range(0, n_tokens, len(states)):
        state = states[: n_tokens - offset]
        slot = state & ((1 << PRECISION) - 1)
        ids[offset : offset + len(state)] = step_ids = table.owners[
            slot.view(np.int64)
        ].astype(np.intp)
        state[:] = (
            table.frequencies[step_ids] * (state >> PRECISION)
            + slot
            - table.starts[step_ids]
        )
        underflow_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
        if word_offset + len(underflow_lanes) > len(words):
            raise CorruptBlock("The block ends too early.")
        state[underflow_lanes] = (
            state[underflow_lanes] << 32
            | words[word_offset : word_offset + len(underflow_lanes)]
        )
        word_offset += len(underflow_lanes)
    if zlib.crc32(ids) != checkpoint["crc"]:
        raise CorruptBlock("The decoded ids do not match their checksum.")
    return ids


def _checkpoint_dtype(n_lanes: int) -> np.dtype:
    return np.dtype([("word", "<u4"), ("crc", "<u4"), ("states", "<u8", (n_lanes,))])
