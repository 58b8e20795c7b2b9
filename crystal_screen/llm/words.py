"""Vectorised word tokenisation of Arrow text batches, without creating a Python object per word."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from crystal_screen.kernels.ragged import enumerate_items, lengths_to_offsets

BATCH_BYTES = 2**20
PIECE_BYTES = 2**20
_LONG_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def make_byte_set(members: Iterable[int]) -> bytes:
    """Build a byte lookup table for :func:`is_in`."""
    member_set = set(members)
    return bytes(value in member_set for value in range(256))


WHITE_SPACE = b" \t\n\v\f\r"
ASCII_ALPHANUMERIC = bytes(value for value in range(128) if chr(value).isalnum())
NOT_WHITE_SPACE = make_byte_set(set(range(256)) - set(WHITE_SPACE))
NOT_PUNCTUATION = make_byte_set([*ASCII_ALPHANUMERIC, *range(128, 256)])


def is_in(data: bytes, table: bytes) -> np.ndarray:
    return np.frombuffer(data.translate(table), bool)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``limit``; an oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + limit, "right") - 1
        )
        yield slice(start, stop)
        start = stop


def portions(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into sub-batches with at most ``max_bytes`` of ``text``; an oversized text gets its own."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), max_bytes
        ):
            yield batch[row_slice]
    # Python workers are reused across tasks, so release memory that the next stage needs.
    pa.default_memory_pool().release_unused()


def split_long_texts(
    texts: pa.Array, letters: bytes = NOT_WHITE_SPACE, overlap: int = 0
) -> Iterator[pa.Array]:
    """Split a batch consisting of one very long text into chunks; yield any other batch unchanged.

    Each chunk ends on a word boundary, and its last ``overlap`` words also start the next chunk. Every n-gram of
    ``overlap + 1`` words is therefore in exactly one chunk, and every chunk contains one if the text does.
    """
    if len(texts) != 1:
        yield texts
        return
    delimiters = re.escape(bytes(value for value in range(256) if not letters[value]))
    word_pattern = rb"[%s]*+[^%s]++" % (delimiters, delimiters)
    boundary_regex = re.compile(
        rb"(%s)(?:%s){%d}(?=%s)" % (word_pattern, word_pattern, overlap, word_pattern)
    )
    (data, _), start = to_utf8_buffer(texts), 0
    while match := boundary_regex.match(data, start + PIECE_BYTES):
        yield strings_from_offsets(data, np.array([start, match.end()]))
        start = match.end(1)
    yield strings_from_offsets(data, np.array([start, len(data)]))


def extract_words(
    texts: pa.Array, letters: bytes = NOT_WHITE_SPACE
) -> tuple[pa.StringArray, np.ndarray]:
    """Return the words in a batch, with ASCII letters lower-cased, and the word count of each text."""
    tokenised = (Words.of(chunk, letters) for chunk in split_long_texts(texts, letters))
    strings, counts = zip(*((words.strings(), words.counts) for words in tokenised))
    return strings[0] if len(strings) == 1 else pa.concat_arrays(strings), sum(counts)


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, including the end. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the character count of each text."""
    code_points = np.frombuffer(
        to_utf8_buffer(texts)[0].decode().encode("utf-32-le"), "<u4"
    )
    return code_points, pc.utf8_length(texts).fill_null(0).to_numpy().astype(np.int64)


def strings_from_offsets(
    data: bytes | np.ndarray, offsets: np.ndarray
) -> pa.StringArray:
    """Build a string array from the byte ranges between consecutive offsets."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-sensitive hash."""
    return mix64(first * np.uint64(0x9E3779B97F4A7C15) + second)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


@dataclass
class Words:
    """A tokenised batch of texts: the words in order as byte ranges of ``data``, with word ``counts`` per text."""

    data: bytes
    inside: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, letters: bytes = NOT_WHITE_SPACE, lower: bool = True
    ) -> "Words":
        """Tokenise into maximal runs of ``letters``, first lower-casing ASCII letters if ``lower`` is set."""
        data, offsets = to_utf8_buffer(texts)
        data = data.lower() if lower else data
        in_word = is_in(data, letters)
        is_boundary = np.append(is_run_start(in_word), True)
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        last_indices = np.flatnonzero(is_boundary[1:] & in_word)
        return cls(
            data,
            in_word,
            starts,
            last_indices + 1 - starts,
            np.diff(np.searchsorted(starts, offsets)),
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and length of each sliding window of ``width`` words.

        A non-empty text with fewer words forms a single window.
        """
        lengths = np.minimum(self.counts, width)
        text_idx, position = enumerate_items(self.counts - lengths + (lengths > 0))
        return (
            text_idx,
            lengths_to_offsets(self.counts)[text_idx] + position,
            lengths[text_idx],
        )

    def strings(self) -> pa.StringArray:
        return strings_from_offsets(
            np.frombuffer(self.data, np.uint8)[self.inside],
            lengths_to_offsets(self.lengths),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in eight-byte blocks."""
        blocks = self._eights()
        hashes = combine_hashes(
            self.lengths.view(np.uint64),
            blocks[self.starts] & _LOW_BYTE_MASKS[self.lengths.clip(0, 8)],
        )
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = self.lengths[pending] - offset
            block = (
                blocks[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[remaining_bytes.clip(0, 8)]
            )
            hashes[pending] = combine_hashes(hashes[pending], block)
            pending = pending[remaining_bytes > 8]
        for word_idx, start, length in zip(
            pending, self.starts[pending], self.lengths[pending]
        ):
            hashes[word_idx] = xxhash.xxh64_intdigest(self.data[start : start + length])
        return hashes

    def stems(
        self, prefix_lengths: Iterable[int]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each prefix length (up to eight bytes), yield a mask of long enough words and their prefix hashes."""
        first_blocks = self._eights()[self.starts]
        for prefix_length in prefix_lengths:
            is_long_enough = self.lengths >= prefix_length
            yield is_long_enough, mix64(
                first_blocks[is_long_enough] & _LOW_BYTE_MASKS[prefix_length]
            )

    def _eights(self) -> np.ndarray:
        """Return the eight bytes starting at each position as a little-endian uint64."""
        return np.ndarray(len(self.data) + 1, "<u8", self.data + bytes(8), strides=1)
