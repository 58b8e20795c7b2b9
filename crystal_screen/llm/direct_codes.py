"""Token id file format based on directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each file assigns codes to its token ids in descending frequency order and splits the codes into one-byte chunks.
Level 0 holds the least significant chunk of every token, level 1 the next chunk of those that need one, and so
on. A bitmap per level flags the tokens that continue. A token's position in the next level is its rank in the
bitmap (the number of set bits before it), computed from the rank directory plus a popcount within one 512-bit
block. This gives constant-time random access without decoding neighbouring tokens.

All values are little-endian, and each section is padded to a multiple of eight bytes:

| Section | Type | Length |
|---|---|---|
| ``TOKDAC01`` | byte | 8 |
| counts of documents, distinct ids, and chunks in each of the four levels | int64 | 6 |
| document ids; null flags; end offsets | int64; byte; int64 | documents |
| token ids in descending frequency order | uint32 | distinct ids |
| per level: chunks | byte | chunks |
| per level, if the next level is non-empty: bitmap; rank directory | 8 uint64; uint32 | blocks |
"""

import io
from dataclasses import dataclass
from functools import cached_property
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from crystal_screen.kernels.ragged import lengths_to_offsets

MAGIC = b"TOKDAC01"
_LEVELS = 4
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_PAGE_BYTES = 2**12


def encode_shard(
    doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
) -> bytes:
    """Serialize a shard from the concatenated ``token_ids`` and the per-document token counts in ``lengths``."""
    frequencies = np.bincount(token_ids)
    symbols = np.argsort(-frequencies, kind="stable")[: np.count_nonzero(frequencies)]
    code_by_id = np.zeros(len(frequencies), np.uint32)
    code_by_id[symbols] = np.arange(len(symbols))

    remaining = code_by_id[token_ids]
    level_sizes = []
    level_sections = []
    for _ in range(_LEVELS):
        level_sizes.append(len(remaining))
        level_sections.append(remaining.astype(np.uint8))
        has_next = remaining > 255
        remaining = remaining.compress(has_next) >> 8
        if len(remaining):
            bitmap = np.packbits(
                np.pad(has_next, (0, -len(has_next) % _BLOCK_BITS)), bitorder="little"
            )
            popcounts = (
                np.bitwise_count(bitmap.view("<u8"))
                .reshape(-1, _BLOCK_WORDS)
                .sum(axis=1)
            )
            level_sections += [bitmap, lengths_to_offsets(popcounts)[:-1].astype("<u4")]

    sections = [
        np.array([len(lengths), len(symbols), *level_sizes], "<i8"),
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        lengths.cumsum().astype("<i8"),
        symbols.astype("<u4"),
        *level_sections,
    ]
    return MAGIC + b"".join(
        section.tobytes() + bytes(-section.nbytes % 8) for section in sections
    )


@dataclass
class _LazyArray:
    """A file-backed array that is read on demand."""

    file: BinaryIO
    offset: int
    dtype: np.dtype
    length: int

    def whole(self) -> np.ndarray:
        return self._read(0, self.length)

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices``, reading only their pages and coalescing consecutive page reads."""
        per_page = _PAGE_BYTES // self.dtype.itemsize
        pages, page_idx = np.unique(indices // per_page, return_inverse=True)
        page_runs = np.split(pages * per_page, np.flatnonzero(np.diff(pages) > 1) + 1)
        buffers = [
            self._read(run[0], run[-1] + per_page) if len(run) else self._read(0, 0)
            for run in page_runs
        ]
        return np.concatenate(buffers)[page_idx * per_page + indices % per_page]

    def _read(self, start: int, stop: int) -> np.ndarray:
        self.file.seek(self.offset + start * self.dtype.itemsize)
        return np.frombuffer(
            self.file.read((min(stop, self.length) - start) * self.dtype.itemsize),
            self.dtype,
        )


@dataclass
class _Level:
    chunks: _LazyArray
    bitmap: _LazyArray
    directory: _LazyArray

    def follow(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's continuation bit and rank (the number of set bits before it)."""
        block, bit = np.divmod(positions, _BLOCK_BITS)
        words = self.bitmap.at(block)
        has_next = (
            words[np.arange(len(bit)), bit >> 6] >> (bit & 63).astype(np.uint64) & 1
        )
        prefix_bits = (
            (bit[:, None] - 64 * np.arange(_BLOCK_WORDS)).clip(0, 64).astype(np.uint64)
        )
        rank_in_block = np.bitwise_count(words << (64 - prefix_bits)).sum(
            axis=1, dtype=np.int64
        )
        return has_next.astype(bool), self.directory.at(block) + rank_in_block


class Shard:
    """Reader for one shard, given as a seekable file or as bytes. A lookup reads only the pages it needs."""

    def __init__(self, content: BinaryIO | bytes):
        file = io.BytesIO(content) if isinstance(content, bytes) else content
        file.seek(0)
        if file.read(len(MAGIC)) != MAGIC:
            raise ValueError("This is not a file of token ids.")
        offset = len(MAGIC)

        def map_section(dtype: str, length: int) -> _LazyArray:
            nonlocal offset
            section = _LazyArray(file, offset, np.dtype(dtype), length)
            offset += -(-length * section.dtype.itemsize // 8) * 8
            return section

        n_docs, n_symbols, *level_sizes = (
            map_section("<i8", 2 + _LEVELS).whole().tolist()
        )
        self._doc_ids, self._is_null, self._doc_ends = (
            map_section(dtype, n_docs) for dtype in ("<i8", "?", "<i8")
        )
        self._symbols = map_section("<u4", n_symbols)
        self._levels = []
        for size, next_size in zip(level_sizes, [*level_sizes[1:], 0]):
            chunks, n_blocks = map_section("u1", size), (
                -(-size // _BLOCK_BITS) if next_size else 0
            )
            self._levels.append(
                _Level(
                    chunks,
                    map_section(f"({_BLOCK_WORDS},)<u8", n_blocks),
                    map_section("<u4", n_blocks),
                )
            )
            if not next_size:
                break

    def __len__(self) -> int:
        return self._levels[0].chunks.length

    @cached_property
    def doc_ids(self) -> pa.Array:
        return pa.array(self._doc_ids.whole(), mask=self._is_null.whole())

    @cached_property
    def doc_offsets(self) -> np.ndarray:
        return np.append(0, self._doc_ends.whole())

    def ids_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions in this shard."""
        indices = np.asarray(positions, np.int64)
        if ((indices < 0) | (indices >= len(self))).any():
            raise IndexError("A position lies outside the file.")
        codes = np.zeros(len(indices), np.int64)
        pending = np.arange(len(indices))
        for depth, level in enumerate(self._levels):
            codes[pending] |= level.chunks.at(indices).astype(np.int64) << 8 * depth
            if level.bitmap.length:
                has_next, ranks = level.follow(indices)
                pending = pending[has_next]
                indices = ranks[has_next]
        return self._symbols.at(codes)

    def ids(self) -> np.ndarray:
        """Decode all token ids in order. A sequential scan needs no rank queries."""
        codes = self._levels[-1].chunks.whole().astype(np.uint32)
        for level in self._levels[-2::-1]:
            has_next = np.unpackbits(
                level.bitmap.whole().view(np.uint8), bitorder="little"
            ).view(bool)
            high_bits = codes << 8
            codes = level.chunks.whole().astype(np.uint32)
            codes[np.flatnonzero(has_next)] |= high_bits
        return self._symbols.whole()[codes]
