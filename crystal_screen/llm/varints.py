"""Varint (LEB128) encoding of integer runs: seven bits per byte, with a continuation bit on all but a value's last byte."""

import numpy as np
import pyarrow as pa

from crystal_screen.kernels.ragged import lengths_to_offsets
from crystal_screen.llm.words import strings_from_offsets, to_utf8_buffer


def pack(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Encode non-negative ``values`` as one binary row per run, with run sizes given by ``lengths``."""
    byte_counts = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_counts += values >= 1 << shift
    offsets = lengths_to_offsets(byte_counts)
    encoded = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        encoded[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        values = values.compress(has_more) >> 7
        positions = positions.compress(has_more) + 1
    return strings_from_offsets(encoded, offsets[lengths_to_offsets(lengths)]).view(
        pa.binary()
    )


def unpack(runs: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode all rows into their concatenated values and the value count per row. Null rows are treated as empty."""
    data, offsets = to_utf8_buffer(runs)
    encoded = np.frombuffer(data, np.uint8)
    ends = np.flatnonzero(encoded < 128)
    values = encoded[ends].astype(np.int64)
    pending_indices = np.flatnonzero(encoded[ends - 1] > 127)
    positions = ends[pending_indices] - 1
    while len(pending_indices):
        values[pending_indices] = (
            values[pending_indices] << 7 | encoded[positions] & 127
        )
        has_more = encoded[positions - 1] > 127
        pending_indices = pending_indices.compress(has_more)
        positions = positions.compress(has_more) - 1
    return values, np.diff(np.searchsorted(ends, offsets))


def pack_sorted(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Delta-encode ascending runs, then encode them with :func:`pack`."""
    deltas = np.diff(values, prepend=values[:1])
    run_starts = lengths_to_offsets(lengths)[:-1][lengths > 0]
    deltas[run_starts] = values[run_starts]
    return pack(deltas, lengths)


def unpack_sorted(runs: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    deltas, lengths = unpack(runs)
    prefix_sums = lengths_to_offsets(deltas)
    return (
        prefix_sums[1:]
        - np.repeat(prefix_sums[lengths_to_offsets(lengths)[:-1]], lengths),
        lengths,
    )
