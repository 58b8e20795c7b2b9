"""Lists of unequal length, held as one flat array plus the length of each list."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each list starts in the flat array, followed by the array's length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_items(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every item, the number of its list and its position in that list."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    return owner, np.arange(len(owner)) - lengths_to_offsets(lengths)[owner]


def enumerate_in_chunks(
    lengths: np.ndarray, chunk_size: int = 2**16
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Like :func:`enumerate_items`, a bounded number of items at a time."""
    offsets = lengths_to_offsets(lengths)
    for start in range(0, offsets[-1], chunk_size):
        stop = min(start + chunk_size, offsets[-1])
        first, last = np.searchsorted(offsets, [start, stop - 1], side="right") - 1
        within_chunk = np.diff(offsets[first : last + 2].clip(start, stop))
        owner = np.repeat(np.arange(first, last + 1), within_chunk)
        yield owner, np.arange(start, stop) - offsets[owner]


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def to_lists(items: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths).astype(np.int32), items)


def to_structs(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_matrix(structs: pa.StructArray, fields: tuple[str, ...]) -> np.ndarray:
    """One row per struct and one column per named field."""
    return np.column_stack(
        [structs.field(name).to_numpy(zero_copy_only=False) for name in fields]
    )


def to_rows(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Lists of equal length as the rows of a matrix, with NaN for null."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def to_memoryviews(texts: pa.Array) -> list[memoryview | None]:
    """The bytes of each text where they lie in the array, without a copy. Nulls give None."""
    texts = texts.cast(pa.large_binary())
    _, offsets, buffer = texts.buffers()
    chars = memoryview(buffer or b"")
    bounds = np.frombuffer(offsets, np.int64)[texts.offset :]
    present = texts.is_valid().to_pylist()
    return [
        chars[bounds[row] : bounds[row + 1]] if present[row] else None
        for row in range(len(texts))
    ]


def propagate_nulls(function: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """Keep rows with a null argument away from a function of columns, and give them null."""

    def on_complete_rows(*columns: pa.Array) -> pa.Array:
        present = np.all(
            [c.is_valid().to_numpy(zero_copy_only=False) for c in columns], axis=0
        )
        if present.all():
            return function(*columns)
        result = function(*(column.filter(present) for column in columns))
        return result.take(pa.array(present.cumsum() - 1, mask=~present))

    on_complete_rows.__name__ = function.__name__
    return on_complete_rows


def map_distinct_values(
    function: Callable[[pa.Array], pa.Array],
) -> Callable[[pa.Array], pa.Array]:
    """Give a costly function of one column each distinct value of a batch only once. Nulls give null."""

    def on_distinct_values(column: pa.Array) -> pa.Array:
        encoded = column.dictionary_encode()
        return function(encoded.dictionary).take(encoded.indices)

    on_distinct_values.__name__ = function.__name__
    return on_distinct_values


def map_in_slices(
    function: Callable[..., pa.Array], max_rows: int = 1024
) -> Callable[..., pa.Array]:
    """Give a function of columns that needs much memory per row at most ``max_rows`` at a time."""

    def on_slices(*columns: pa.Array) -> pa.Array:
        starts = range(0, len(columns[0]), max_rows)
        return pa.concat_arrays(
            [
                function(*(column.slice(start, max_rows) for column in columns))
                for start in starts
            ]
        )

    on_slices.__name__ = function.__name__
    return on_slices


def in_byte_slices(
    function: Callable[[pa.Array], pa.Array], max_bytes: int = 2**20
) -> Callable[[pa.Array], pa.Array]:
    """Like :func:`in_slices`, for a function whose memory follows the size of its texts. A longer text goes alone."""

    def on_slices(texts: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
        if offsets[-1] <= max_bytes:
            return function(texts)
        results, start = [], 0
        while start < len(texts):
            stop = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, side="right") - 1,
            )
            results.append(function(texts[start:stop]))
            start = stop
        return pa.concat_arrays(results)

    on_slices.__name__ = function.__name__
    return on_slices
