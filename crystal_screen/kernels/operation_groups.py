"""Compute the closure of sets of symmetry operations under composition."""

import numpy as np
import pyarrow as pa

# Shifts are integer multiples of 1/24, which covers every crystallographic translation.
SHIFT_STEPS = 24
# The face-centred cubic groups are the largest.
MAX_GROUP_ORDER = 192

Operation = tuple[int, ...]


def closure_sizes(operation_sets: pa.Array) -> pa.Array:
    """Return the size of each set's closure. A set is encoded as a string with twelve integers per operation.

    An archive contains few distinct sets, so each closure is computed only once per batch.
    """
    encoded = operation_sets.dictionary_encode()
    sizes = [
        _closure_size(
            list(map(tuple, np.array(text.split(), int).reshape(-1, 12).tolist()))
        )
        for text in encoded.dictionary.to_pylist()
    ]
    return pa.array(sizes, pa.int32()).take(encoded.indices)


def _closure_size(operations: list[Operation]) -> int | None:
    """Return the closure size, or None above ``MAX_GROUP_ORDER``. Redundant generators are skipped."""
    generators, closure = [], set()
    for operation in operations:
        if operation in closure:
            continue
        generators.append(operation)
        closure.add(operation)
        frontier = set(closure)
        while (
            frontier := {_compose(a, b) for a in frontier for b in generators} - closure
        ):
            closure |= frontier
            if len(closure) > MAX_GROUP_ORDER:
                return None
    return len(closure) if len(closure) <= MAX_GROUP_ORDER else None


def _compose(outer: Operation, inner: Operation) -> Operation:
    """Compose two operations using Python integers, since infinite-order matrices can overflow int64."""
    result = []
    for start in (0, 4, 8):
        x, y, z, shift = outer[start : start + 4]
        result += [x * inner[k] + y * inner[4 + k] + z * inner[8 + k] for k in range(4)]
        result[-1] = (result[-1] + shift) % SHIFT_STEPS
    return tuple(result)
