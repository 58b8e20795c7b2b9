"""A bidirectional FM-index of a delimited vocabulary, with search schemes for edit distance one.

A match is represented by two suffix array intervals of equal size: one for the text and one for the
reversed text. Keeping both allows a match to be extended in either direction (Lam et al., BIBM 2009).
A search scheme first matches part of the word exactly, so that few intervals remain when it starts to
branch (Kucherov et al., CPM 2014). Every step is vectorized over a batch of searches.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from crystal_screen.kernels.ragged import lengths_to_offsets
from crystal_screen.llm.words import to_code_points, is_run_start

# Reserved symbols that sort before all letters. NOTHING is the sentinel beyond either end of the text.
NOTHING, DELIMITER = 0, 1
LEFT, RIGHT = -1, 1
SEARCH_BATCH_SIZE = 2**13


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. A suffix sorts before any longer suffix that starts with it."""
    rank, prefix_len = text.astype(np.int64) + 1, 1
    while True:
        while (base := int(rank.max()) + 1) < 2**31 and prefix_len < len(text):
            next_rank = rank[prefix_len:]
            rank = rank * base
            rank[: len(next_rank)] += next_rank
            prefix_len *= 2
        order = np.argsort(rank)
        rank[order] = is_run_start(rank[order]).cumsum()
        if rank[order[-1]] == len(text):
            return order


class WaveletMatrix:
    """Rank queries over a Burrows-Wheeler transform, with one level per symbol bit (Claude et al., 2015)."""

    def __init__(self, bwt: np.ndarray, n_symbols: int):
        counts = np.bincount(bwt, minlength=n_symbols)
        self._levels = []
        for shift in reversed(range(max(n_symbols - 1, 1).bit_length())):
            is_set = (bwt >> shift & 1).astype(bool)
            self._levels.append((shift, lengths_to_offsets(~is_set).astype(np.int32)))
            bwt = np.concatenate([bwt[~is_set], bwt[is_set]])
        # After the last level each symbol forms one contiguous run. Store its offset to the symbol's suffix ranks.
        run_starts = np.flatnonzero(is_run_start(bwt))
        self._to_rank = lengths_to_offsets(counts)[:-1]
        self._to_rank[bwt[run_starts]] -= run_starts

    def follow(
        self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run one backward search step, prepending ``symbol`` to the suffixes in each interval ``[low, high)``.

        Return the new interval's start and size, and how many of the suffixes are preceded by a smaller symbol.
        """
        n_smaller = np.zeros_like(low)
        for shift, rank0 in self._levels:
            is_set = (symbol >> shift & 1).astype(bool)
            rank0_low = rank0[low]
            rank0_high = rank0[high]
            n_smaller += is_set * (rank0_high - rank0_low)
            low = np.where(is_set, rank0[-1] + low - rank0_low, rank0_low)
            high = np.where(is_set, rank0[-1] + high - rank0_high, rank0_high)
        return low + self._to_rank[symbol], high - low, n_smaller

    def symbols_in(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct symbols in each interval as parallel arrays of interval index and symbol."""
        range_idx = np.arange(len(low))
        symbol = np.zeros(len(low), np.int32)
        for shift, rank0 in self._levels:
            low, high = (
                np.concatenate([rank0[bound], rank0[-1] + bound - rank0[bound]])
                for bound in (low, high)
            )
            nonempty = low < high
            range_idx = np.tile(range_idx, 2)[nonempty]
            symbol = np.concatenate([symbol, symbol | 1 << shift])[nonempty]
            low, high = low[nonempty], high[nonempty]
        return range_idx, symbol


class Intervals(NamedTuple):
    """Suffix array intervals of matches: the start ranks in the text and reversed text, and the occurrence count."""

    forward: np.ndarray
    reverse: np.ndarray
    size: np.ndarray

    def take(self, selection: np.ndarray) -> "Intervals":
        return Intervals(*(column[selection] for column in self))


class VocabularyIndex:
    """FM-index of distinct words, concatenated with a delimiter before each word and after the last.

    ``text`` encodes the letters as dense, order-preserving symbol ids. Word ``w`` occupies ``lengths[w]``
    positions starting at ``starts[w]``.
    """

    def __init__(self, words: pa.Array):
        code_points, self.lengths = to_code_points(words)
        alphabet = np.flatnonzero(np.bincount(code_points))
        symbols = (
            np.searchsorted(alphabet, code_points).astype(np.int32) + DELIMITER + 1
        )
        self.text = np.insert(symbols, lengths_to_offsets(self.lengths), DELIMITER)
        self.starts = lengths_to_offsets(self.lengths + 1)[:-1] + 1

        self._transforms = {}
        for direction, text in ((RIGHT, self.text[::-1]), (LEFT, self.text)):
            suffixes = suffix_array(text)
            bwt = np.where(suffixes > 0, text[suffixes - 1], NOTHING)
            self._transforms[direction] = WaveletMatrix(bwt, int(text.max()) + 1)
        self._word_of_rank = np.searchsorted(
            self.starts, suffixes[: len(self.starts) + 1]
        )

    def empty_matches(self, count: int) -> Intervals:
        return Intervals(
            *np.zeros((2, count), np.int64), np.full(count, len(self.text))
        )

    def delimiters(self, count: int) -> Intervals:
        return Intervals(
            *np.zeros((2, count), np.int64), np.full(count, len(self.starts) + 1)
        )

    def extend(
        self, matches: Intervals, symbol: np.ndarray, direction: int
    ) -> Intervals:
        """Extend each match left or right by one symbol. An empty match must be extended with a letter."""
        low, other_low = matches[:2] if direction == LEFT else matches[1::-1]
        low, size, n_smaller = self._transforms[direction].follow(
            low, low + matches.size, symbol
        )
        return (
            Intervals(low, other_low + n_smaller, size)
            if direction == LEFT
            else Intervals(other_low + n_smaller, low, size)
        )

    def next_letters(
        self, matches: Intervals, direction: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the letters that can extend each match as parallel arrays of match index and letter."""
        low = matches.forward if direction == LEFT else matches.reverse
        match_idx, symbol = self._transforms[direction].symbols_in(
            low, low + matches.size
        )
        return match_idx[symbol > DELIMITER], symbol[symbol > DELIMITER]

    def words_of(self, matches: Intervals) -> np.ndarray:
        """Return the word index of each match, which must span a whole word and both its delimiters."""
        return self._word_of_rank[matches.forward]


class SearchBatch(NamedTuple):
    """A batch of searches, each for the indexed words one edit away from the word at index ``word``.

    The edit is a substitution, or a deletion if ``deletes`` is set, at a position in ``[low, high)``.
    """

    word: np.ndarray
    deletes: np.ndarray
    low: np.ndarray
    high: np.ndarray


def find_near_pairs(
    index: VocabularyIndex, searches: SearchBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of query words and their matching words in bounded batches.

    A pair of words one edit apart is found in one direction only, at the first position where they differ:
    from the longer word by a deletion, or from the lexicographically smaller word by a substitution.
    """
    lengths = index.lengths[searches.word]
    searches = searches._replace(high=np.minimum(searches.high, lengths))
    # Match the longer of the prefix and suffix outside the edit range first.
    directions = np.where(searches.low >= lengths - searches.high, RIGHT, LEFT)
    for direction in (LEFT, RIGHT):
        selected = np.flatnonzero(
            (directions == direction) & (searches.low < searches.high)
        )
        for start in range(0, len(selected), SEARCH_BATCH_SIZE):
            batch = SearchBatch(
                *(
                    column[selected[start : start + SEARCH_BATCH_SIZE]]
                    for column in searches
                )
            )
            search_idx, matches = _run_search_scheme(index, batch, direction)
            yield batch.word[search_idx], index.words_of(matches)


def _run_search_scheme(
    index: VocabularyIndex, searches: SearchBatch, direction: int
) -> tuple[np.ndarray, Intervals]:
    """Match exactly on one side of the edit range, branch on one edit within it, then match the rest exactly."""
    start_pos = index.starts[searches.word] + (
        searches.low if direction == RIGHT else searches.high - 1
    )
    search_idx, matches = _match_exact_part(index, start_pos - direction, -direction)
    pos, branches = start_pos[search_idx], []
    while len(search_idx):
        query_letter = index.text[pos]
        is_deletion = searches.deletes[search_idx]
        # Deleting any letter of a run of repeats gives the same word, so only delete the last one.
        deletions = np.flatnonzero(is_deletion & (query_letter != index.text[pos + 1]))
        branches.append(
            (search_idx[deletions], pos[deletions], *matches.take(deletions))
        )

        substitutions = np.flatnonzero(~is_deletion & (matches.size > 1))
        match_idx, letter = index.next_letters(matches.take(substitutions), direction)
        is_greater = letter > query_letter[substitutions[match_idx]]
        match_idx = substitutions[match_idx[is_greater]]
        letter = letter[is_greater]
        branches.append(
            (
                search_idx[match_idx],
                pos[match_idx],
                *index.extend(matches.take(match_idx), letter, direction),
            )
        )

        is_active = (
            np.abs(pos - start_pos[search_idx]) + 1
            < (searches.high - searches.low)[search_idx]
        )
        matches = index.extend(
            matches.take(is_active), query_letter[is_active], direction
        )
        search_idx = search_idx[is_active]
        pos = pos[is_active] + direction
    search_idx, pos, *interval_columns = map(np.concatenate, zip(*branches))
    branch_idx, matches = _extend_to_delimiter(
        index, Intervals(*interval_columns), pos + direction, direction
    )
    return search_idx[branch_idx], matches


def _match_exact_part(
    index: VocabularyIndex, pos: np.ndarray, direction: int
) -> tuple[np.ndarray, Intervals]:
    """Run :func:`_extend_to_delimiter` from an empty match. A part with no letters matches just the delimiter."""
    empty, nonempty = (
        np.flatnonzero(compare(index.text[pos], DELIMITER))
        for compare in (np.equal, np.not_equal)
    )
    match_idx, matches = _extend_to_delimiter(
        index, index.empty_matches(len(nonempty)), pos[nonempty], direction
    )
    return np.append(empty, nonempty[match_idx]), Intervals(
        *map(np.append, index.delimiters(len(empty)), matches)
    )


def _extend_to_delimiter(
    index: VocabularyIndex, matches: Intervals, pos: np.ndarray, direction: int
) -> tuple[np.ndarray, Intervals]:
    """Extend each match with the text from ``pos`` through the next delimiter, and return those that still match."""
    match_idx = np.arange(len(pos))
    completed = [(match_idx[:0], *matches.take(match_idx[:0]))]
    while len(match_idx):
        symbol = index.text[pos]
        matches = index.extend(matches, symbol, direction)
        has_match = matches.size > 0
        at_delimiter = symbol == DELIMITER
        if (is_complete := has_match & at_delimiter).any():
            completed.append((match_idx[is_complete], *matches.take(is_complete)))
        is_active = has_match & ~at_delimiter
        match_idx = match_idx[is_active]
        pos = pos[is_active] + direction
        matches = matches.take(is_active)
    match_idx, *interval_columns = map(np.concatenate, zip(*completed))
    return match_idx, Intervals(*interval_columns)
