"""Vectorized XXH64 over many short, overlapping spans of a buffer, without per-span strings."""

from __future__ import annotations

import numpy as np
import xxhash

# The five primes of the XXH64 specification.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5

_STRIPE_BYTES = 32
# The vectorized loop runs once per stripe of the longest span, so spans above this size are faster
# to hash individually.
_MAX_VECTORIZED_BYTES = 256


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits


def _round(acc: np.ndarray | int, values: np.ndarray) -> np.ndarray:
    return _rotate_left(acc + values * _P2, 31) * _P1


def _process_stripes(
    uint64_view: np.ndarray, starts: np.ndarray, stripe_counts: np.ndarray, seed: int
) -> np.ndarray:
    """Return each span's accumulator after its full stripes. Each span must have at least one."""
    seed_offsets = (_P1 + _P2, _P2, 0, -_P1)
    lanes = [
        np.full(len(starts), (seed + seed_offset) % 2**64, np.uint64)
        for seed_offset in seed_offsets
    ]
    for stripe in range(stripe_counts.max(initial=0)):
        active = np.flatnonzero(stripe_counts > stripe)
        offsets = starts[active] + stripe * _STRIPE_BYTES
        for lane_index, lane in enumerate(lanes):
            lane[active] = _round(lane[active], uint64_view[offsets + 8 * lane_index])
    acc = sum(map(_rotate_left, lanes, (1, 7, 12, 18)))
    for lane in lanes:
        acc = (acc ^ _round(0, lane)) * _P1 + _P4
    return acc


def hash_spans(
    buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Return the unsigned XXH64 hash of ``buffer[start:end]`` for each start and end offset."""
    padded = np.append(buffer, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(buffer) + 1, "<u8", padded, strides=1)
    lengths = ends - starts
    acc = np.full(len(starts), (seed + _P5) % 2**64, np.uint64)
    active = np.flatnonzero(
        (lengths >= _STRIPE_BYTES) & (lengths <= _MAX_VECTORIZED_BYTES)
    )
    acc[active] = _process_stripes(
        uint64_view, starts[active], lengths[active] // _STRIPE_BYTES, seed
    )
    acc += lengths.astype(np.uint64)

    remaining = lengths & _STRIPE_BYTES - 1
    for offset in (0, 8, 16):
        active = np.flatnonzero(remaining >= offset + 8)
        mixed = _round(0, uint64_view[ends[active] - remaining[active] + offset])
        acc[active] = _rotate_left(acc[active] ^ mixed, 27) * _P1 + _P4
    remaining &= 7
    active = np.flatnonzero(remaining >= 4)
    mixed = (uint64_view[ends[active] - remaining[active]] & 0xFFFFFFFF) * _P1
    acc[active] = _rotate_left(acc[active] ^ mixed, 23) * _P2 + _P3
    remaining &= 3
    for offset_from_end in (3, 2, 1):
        active = np.flatnonzero(remaining >= offset_from_end)
        mixed = buffer[ends[active] - offset_from_end].astype(np.uint64) * _P5
        acc[active] = _rotate_left(acc[active] ^ mixed, 11) * _P1

    acc = (acc ^ acc >> 33) * _P2
    acc = (acc ^ acc >> 29) * _P3
    acc ^= acc >> 32
    for span in np.flatnonzero(lengths > _MAX_VECTORIZED_BYTES):
        acc[span] = xxhash.xxh64_intdigest(buffer[starts[span] : ends[span]], seed)
    return acc
