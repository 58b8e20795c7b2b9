"""Vectorized parsing of the tokens, tags and loops in an Arrow batch of CIF texts.

Tokens are stored as offsets into the batch's buffer and converted to strings only on request.
Throughout this module, position -1 is the sentinel for a missing item.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crystal_screen.kernels.ragged import enumerate_items, to_structs

# Tokens that can contain whitespace: quoted values, text blocks and comments.
_DELIMITED_TOKEN = re.compile(
    rb"""   '([^\r\n]*?)'(?=[ \t\r\n])
        |   "([^\r\n]*?)"(?=[ \t\r\n])
        |   (?<=[\r\n]);(?:[\r\n](?!;))*+ ((?:[^\r\n]++|[\r\n]++(?!;|\Z))*+) [\r\n]*+;?
        |   \#[^\r\n]*()""",
    re.VERBOSE | re.DOTALL,
)
_COMMENT_GROUP = 4


class Tokens:
    """All tokens in a batch of texts, in order and excluding comments."""

    def __init__(self, texts: pa.Array):
        empty, newline = (pa.scalar(value, pa.large_string()) for value in ("", "\n"))
        padded_texts = pc.binary_join_element_wise(
            empty, texts, empty, newline, null_handling="replace"
        )
        _, offsets, buffer = padded_texts.buffers()
        text_ends = np.frombuffer(offsets, np.int64, len(padded_texts) + 1)[1:]
        chars = np.frombuffer(buffer, np.uint8, text_ends[-1])

        is_whitespace = np.logical_or.reduce(
            [chars == separator for separator in b" \t\r\n"]
        )
        word_spans = (
            np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        ).reshape(-1, 2)
        spans, is_unquoted, self._openings = _merge_delimited_tokens(
            word_spans, chars, text_ends
        )
        starts, ends = spans.T
        first_chars = chars[starts]
        fifth_chars = chars[np.minimum(starts + 4, ends)]

        self._chars, self._text_ends = chars, text_ends
        self.file_ends = np.searchsorted(starts, text_ends, side="right")
        self.may_be_keyword = is_unquoted & (
            (first_chars == ord("_")) | (fifth_chars == ord("_"))
        )
        self._is_null = (
            is_unquoted & (ends - starts == 1) & np.isin(first_chars, list(b"?."))
        )
        self._tokens_and_gaps = pa.LargeStringArray.from_buffers(
            spans.size - 1, pa.py_buffer(spans), buffer
        )

    def values(self, positions: np.ndarray) -> pa.StringArray:
        indices = pa.array(
            2 * positions, mask=(positions < 0) | self._is_null[positions]
        )
        return self._tokens_and_gaps.take(indices).cast(pa.string())

    def located(self, positions: np.ndarray) -> pa.StructArray:
        """Return each token's raw ``value``, including null placeholders, and its starting ``line_no``."""
        line_feeds = np.flatnonzero(self._chars == ord("\n"))
        token_starts = self._openings[positions]
        text_starts = np.append(0, self._text_ends)[
            np.searchsorted(self._text_ends, token_starts, side="right")
        ]
        # Each text is prefixed with a line feed, so counting line feeds gives 1-based line numbers.
        line_numbers = np.searchsorted(line_feeds, token_starts) - np.searchsorted(
            line_feeds, text_starts
        )
        return to_structs(
            value=self._tokens_and_gaps.take(
                pa.array(2 * positions, mask=positions < 0)
            ).cast(pa.string()),
            line_no=pa.array(line_numbers.astype(np.int32), mask=positions < 0),
        )


def _merge_delimited_tokens(
    word_spans: np.ndarray, chars: np.ndarray, text_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge word spans into tokens. Return the token spans, a mask of unquoted tokens and the start offsets."""
    starts = word_spans[:, 0].copy()
    candidate_starts = starts[np.isin(chars[starts], list(b"'\"#;"))]
    limits = text_ends[np.searchsorted(text_ends, candidate_starts, side="right")]
    matches = []
    last_match_end = 0
    buffer = chars.data
    for start, limit in zip(candidate_starts.tolist(), limits.tolist()):
        if start >= last_match_end and (
            match := _DELIMITED_TOKEN.match(buffer, start, limit)
        ):
            last_match_end = match.end()
            matches += (
                start,
                last_match_end,
                match.lastindex,
                *match.span(match.lastindex),
            )
    matches = np.array(matches, np.int64).reshape(-1, 5)
    first_word, next_word = np.searchsorted(starts, matches[:, :2].T)

    is_unquoted, keep_mask = np.ones((2, len(word_spans)), bool)
    match_idx, word_offset = enumerate_items(next_word - first_word)
    keep_mask[first_word[match_idx] + word_offset] = (word_offset == 0) & (
        matches[match_idx, 2] != _COMMENT_GROUP
    )
    word_spans[first_word], is_unquoted[first_word] = matches[:, 3:], False
    return (
        word_spans.compress(keep_mask, axis=0),
        is_unquoted[keep_mask],
        starts[keep_mask],
    )


class CifBatch:
    """Look up values by tag in every text of a batch. For duplicates, the last occurrence is used.

    Values are strings, or the structs from :meth:`Tokens.located` if ``located`` is set. Tokenizing uses many
    times the memory of the input, so readers split the texts with :func:`ragged.in_byte_slices`.
    """

    def __init__(self, texts: pa.Array, located: bool = False):
        self._n_files = len(texts)
        # Append a sentinel text so that position -1 indexes a valid token and keyword in any batch.
        sentinel = pa.array(["data_"], pa.large_string())
        self._tokens = Tokens(
            pa.concat_arrays([texts.cast(pa.large_string()), sentinel])
        )
        self._read = self._tokens.located if located else self._tokens.values

        candidates = np.flatnonzero(self._tokens.may_be_keyword)
        names = pc.ascii_lower(self._tokens.values(candidates)).dictionary_encode()
        self._names = names.dictionary
        self._codes = names.indices.to_numpy()
        is_keyword = self._matching("_.*|data_.*|loop_")
        self._position, self._codes = candidates[is_keyword], self._codes[is_keyword]

        self._file = np.searchsorted(
            self._tokens.file_ends, self._position, side="right"
        )
        next_keyword = np.append(self._position[1:], self._tokens.file_ends[-1])
        values_end = np.minimum(next_keyword, self._tokens.file_ends[self._file])
        self._n_values = values_end - self._position - 1

        # A tag is a loop column if it is in a contiguous run of tags after "loop_", the head of that run.
        follows_keyword = np.diff(self._position + self._file, prepend=-2) == 1
        continues_run = self._matching("_.*") & follows_keyword
        self._head = np.maximum.accumulate(
            np.where(continues_run, 0, np.arange(len(self._file)))
        )
        self._is_column = continues_run & self._matching("loop_")[self._head]

    def block_name(self) -> pa.StringArray:
        keyword_idx = self._last(self._matching("data_.*"))
        block_headers = self._tokens.values(
            np.where(keyword_idx < 0, -1, self._position[keyword_idx])
        )
        return pc.utf8_slice_codeunits(block_headers, len("data_"))

    def item(self, tag: str) -> pa.Array:
        """Return the value of a tag outside any loop. Tags are regular expressions, to support aliases."""
        keyword_idx = self._last(
            self._matching(tag) & ~self._is_column & (self._n_values > 0)
        )
        return self._read(
            np.where(keyword_idx < 0, -1, self._position[keyword_idx] + 1)
        )

    def loop(self, key_tag: str, *tags: str) -> tuple[np.ndarray, list[pa.Array]]:
        """Return each text's row count for the loop containing ``key_tag``, and the flattened ``tags`` columns."""
        key_idx = self._last(self._matching(key_tag) & self._is_column)
        head = self._head[key_idx]
        last_column = np.searchsorted(self._head, head, side="right") - 1
        n_columns = np.maximum(last_column - head, 1)
        n_values = self._n_values[last_column]
        n_rows = -(-n_values // n_columns)
        file_idx, row_idx = enumerate_items(n_rows)
        first_value = self._position[last_column][file_idx] + 1
        in_loop = self._is_column & (self._head == np.append(head, -1)[self._file])

        def read_column(tag: str) -> pa.Array:
            column_idx = (self._last(self._matching(tag) & in_loop) - head - 1)[
                file_idx
            ]
            value_idx = row_idx * n_columns[file_idx] + column_idx
            is_present = (column_idx >= 0) & (value_idx < n_values[file_idx])
            return self._read(np.where(is_present, first_value + value_idx, -1))

        return n_rows, [read_column(tag) for tag in tags]

    def _matching(self, pattern: str) -> np.ndarray:
        matches = pc.match_substring_regex(self._names, f"^(?:{pattern})$")
        return matches.to_numpy(zero_copy_only=False)[self._codes]

    def _last(self, mask: np.ndarray) -> np.ndarray:
        """Return the index of the last keyword selected by ``mask`` in each text."""
        last_idx = np.full(self._n_files + 1, -1)
        keyword_idx = np.flatnonzero(mask)
        np.maximum.at(last_idx, self._file[keyword_idx], keyword_idx)
        return last_idx[:-1]
