"""Vectorized detection of record and field boundaries in a chunk of complete CSV lines.

Only odd-length runs of double quotes affect the quote state. A run at a possible field start toggles the
state. A run anywhere else is either a closing quote or a literal character, so it resets the state to
unquoted. As a result, a stray quote, as in ``5" disk``, does not invert the state for the rest of the file.
"""

import numpy as np
import pyarrow as pa

from crystal_screen.kernels.ragged import to_lists

_QUOTE, _COMMA, _CR, _LF = b'",\r\n'


class CsvLines:
    """A chunk of lines from anywhere in a file, possibly inside a quoted field. ``starts`` holds their offsets."""

    def __init__(self, content: bytes):
        # Ensure a trailing line feed so that index -1 also reads as a line ending.
        self._chars = chars = np.frombuffer(
            content if content.endswith(b"\n") else content + b"\r\n", np.uint8
        )
        self._line_feeds = np.flatnonzero(chars == _LF)
        self.starts = np.append(0, self._line_feeds[:-1] + 1)
        self._ends = self._line_feeds - (chars[self._line_feeds - 1] == _CR)

        quotes = np.flatnonzero(chars == _QUOTE)
        run_starts = np.flatnonzero(np.diff(quotes, prepend=-2) > 1)
        self._odd_runs = quotes[
            run_starts[np.diff(run_starts, append=len(quotes)) % 2 == 1]
        ]
        is_toggle = np.isin(chars[self._odd_runs - 1], [_COMMA, _LF])
        self._n_toggles = np.append(0, is_toggle.cumsum())
        # Toggle count at the last run that reset the state to unquoted, or -1 before the first reset.
        self._settled_at = np.maximum.accumulate(
            np.where(np.append(True, is_toggle), -1, self._n_toggles)
        )

    def ends_quoted(self, starts_quoted: bool) -> bool:
        return bool(self._is_quoted(self._line_feeds[-1:], starts_quoted)[0])

    def record_lines(self, starts_quoted: bool) -> np.ndarray:
        """Return the indices of the lines that start a record, skipping empty lines."""
        return np.flatnonzero(
            ~self._is_quoted(self.starts, starts_quoted) & (self._ends > self.starts)
        )

    def fields(self) -> pa.ListArray:
        """Return each record's fields as raw bytes, including quotes. Assumes the first line starts unquoted."""
        commas = np.flatnonzero(self._chars == _COMMA)
        commas = commas[~self._is_quoted(commas, False)]
        record_starts = self.starts[self.record_lines(False)]
        # An unterminated quoted field extends to the end of the chunk.
        candidate_ends = np.append(
            self._ends[~self._is_quoted(self._line_feeds, False)], self._ends[-1]
        )
        record_ends = candidate_ends[np.searchsorted(candidate_ends, record_starts)]
        starts, ends = (
            np.sort(np.append(*parts))
            for parts in ((record_starts, commas + 1), (record_ends, commas))
        )
        offsets = np.append(np.column_stack([starts, ends]), len(self._chars)).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._chars)]
        fields_and_gaps = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
        n_fields = np.diff(np.searchsorted(starts, record_starts), append=len(starts))
        return to_lists(fields_and_gaps.take(2 * np.arange(len(starts))), n_fields)

    def _is_quoted(self, offsets: np.ndarray, starts_quoted: bool) -> np.ndarray:
        """Return whether the position just before each offset is inside a quoted field."""
        n_runs_before = np.searchsorted(self._odd_runs, offsets)
        toggles_at_reset = self._settled_at[n_runs_before]
        return (
            self._n_toggles[n_runs_before]
            - np.where(toggles_at_reset < 0, starts_quoted, toggles_at_reset)
        ) % 2 == 1
