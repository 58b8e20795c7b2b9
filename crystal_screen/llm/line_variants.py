"""Deletion-variant hashing for lines, in constant time per variant, and exact edit distance verification."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from crystal_screen.kernels.ragged import (
    enumerate_in_chunks,
    lengths_to_offsets,
    to_lists,
)
from crystal_screen.llm.words import Words, combine_hashes, to_code_points, mix64

UNITS = ("word", "character")
_HASH_BASE = 0xD6E8FEB86659FD93


@dataclass(frozen=True)
class Closeness:
    """Defines near duplicates as lines that differ by at most ``max_edits`` inserted, deleted or substituted units.

    The word ``unit`` applies only if both lines have at least ``min_words`` words, since in a shorter line one
    word is most of the content. Shorter lines, such as headings or sentences in a script without spaces, are
    compared by character, both with each other and with any line of fewer than ``min_words + max_edits`` words.
    """

    max_edits: int = 1
    unit: str = "word"
    min_words: int = 5

    def __post_init__(self):
        if self.unit not in UNITS or self.max_edits < 0:
            raise ValueError(
                f"The unit must be one of {UNITS}, and the number of edits must not be negative."
            )

    def holds(self, left: str, right: str) -> bool:
        words = left.encode().split(), right.encode().split()
        sequences = {"word": words, "character": (left, right)}
        masks = self._applies(np.array([len(line_words) for line_words in words]))
        return any(
            masks[unit].all()
            and _within_edit_distance(*sequences[unit], self.max_edits)
            for unit in UNITS
        )

    def variants(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield :meth:`Lines.variants` for each applicable unit. Two lines share one iff they are near duplicates."""
        for row_indices, lines in self._readings(texts):
            yield from (
                (row_indices[line_indices], keys)
                for line_indices, keys in lines.variants(self.max_edits)
            )

    def parts(self, texts: pa.Array) -> pa.ListArray:
        """Return each line's segment hashes (:meth:`Lines.parts`) for all applicable units."""
        per_unit = [
            (row_indices, lines.parts(self.max_edits))
            for row_indices, lines in self._readings(texts)
        ]
        row_indices, segment_hashes = map(np.concatenate, zip(*per_unit))
        sizes = np.bincount(row_indices, minlength=len(texts)) * segment_hashes.shape[1]
        return to_lists(segment_hashes[np.argsort(row_indices)].ravel(), sizes)

    def _applies(self, n_words: np.ndarray) -> dict[str, np.ndarray]:
        return {
            "word": (n_words >= self.min_words) & (self.unit == "word"),
            "character": (n_words < self.min_words + self.max_edits)
            | (self.unit == "character"),
        }

    def _readings(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, "Lines"]]:
        for unit, mask in self._applies(Words.of(texts, lower=False).counts).items():
            yield np.flatnonzero(mask), Lines(texts.filter(mask), unit)


class Lines:
    """A batch of lines tokenized into words or characters. ``lengths`` holds the number of units per line."""

    def __init__(self, texts: pa.Array, unit: str):
        if unit == "word":
            words = Words.of(texts, lower=False)
            hashes = words.hashes()
            self.lengths = words.counts
        else:
            code_points, self.lengths = to_code_points(texts)
            hashes = mix64(code_points + np.uint64(1))
        offsets = lengths_to_offsets(self.lengths)
        self._seed = UNITS.index(unit)
        self._starts = offsets[:-1]
        self._ends = offsets[1:]
        self._sums = np.append(
            np.uint64(0),
            (hashes * np.full(len(hashes), _HASH_BASE, np.uint64).cumprod()).cumsum(),
        )
        self._inverse_powers = np.full(
            len(hashes) + 1, pow(_HASH_BASE, -1, 2**64), np.uint64
        ).cumprod()

    def variants(self, max_edits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield line indices and their variant hashes in bounded chunks.

        A variant is the line split at ``max_edits`` gaps, each of which deletes zero or one unit.
        The gap positions are part of the hash, so two lines share a variant if and only if they are
        within ``max_edits`` insertions, deletions and substitutions of each other.
        """
        line_indices = np.arange(len(self.lengths))
        return self._continue(
            line_indices,
            self._starts,
            np.full(len(line_indices), self._seed, np.uint64),
            max_edits,
        )

    def parts(self, max_edits: int) -> np.ndarray:
        """Return a few segment hashes per line, such that any two lines within ``max_edits`` share at least one.

        If the shorter line is split into ``max_edits + 1`` segments, one appears unchanged in the longer
        line, with a shift bounded by the edits on either side of it (Li et al., PVLDB 2011).
        """
        keys = []
        for length_diff in range(max_edits + 1):
            shorter_lengths = (self.lengths - length_diff).clip(0)
            for segment in range(max_edits + 1):
                bounds = self._starts + np.outer(
                    [segment, segment + 1], shorter_lengths
                ) // (max_edits + 1)
                label = (shorter_lengths * (max_edits + 1) + segment).view(np.uint64)
                segments_after = max_edits - segment
                for shift in range(
                    max(-segment, length_diff - segments_after),
                    min(segment, length_diff + segments_after) + 1,
                ):
                    keys.append(
                        combine_hashes(
                            label,
                            self._stretch(
                                *(bounds + shift).clip(self._starts, self._ends)
                            ),
                        )
                    )
        return np.column_stack(keys).view(np.int64)

    def _stretch(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return the polynomial hash of the units in each ``[start, end)`` range."""
        return (self._sums[end] - self._sums[start]) * self._inverse_powers[start]

    def _continue(
        self,
        line_indices: np.ndarray,
        start: np.ndarray,
        prefix_hash: np.ndarray,
        remaining_gaps: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if not remaining_gaps:
            yield line_indices, combine_hashes(
                prefix_hash, self._stretch(start, self._ends[line_indices])
            ).view(np.int64)
            return
        for prefix_indices, choice in enumerate_in_chunks(
            2 * (self._ends[line_indices] - start) + 1
        ):
            gap = start[prefix_indices] + choice // 2
            extended_hash = combine_hashes(
                prefix_hash[prefix_indices], self._stretch(start[prefix_indices], gap)
            )
            yield from self._continue(
                line_indices[prefix_indices],
                gap + choice % 2,
                extended_hash,
                remaining_gaps - 1,
            )


def _within_edit_distance(left: Sequence, right: Sequence, max_edits: int) -> bool:
    if not max_edits or abs(len(left) - len(right)) > max_edits:
        return left == right
    mismatch = next((i for i, (a, b) in enumerate(zip(left, right)) if a != b), None)
    skips = ((1, 1), (1, 0), (0, 1))
    return mismatch is None or any(
        _within_edit_distance(
            left[mismatch + a :], right[mismatch + b :], max_edits - 1
        )
        for a, b in skips
    )
