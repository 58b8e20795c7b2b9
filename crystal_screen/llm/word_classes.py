"""Distributed exchange clustering for vocabularies of any size (based on Uszkoreit and Brants, ACL 2008).

Word ids are assigned by descending frequency and partitioned into *ranges*. Class assignments are stored in a
table with one row per range. Bigram counts are aggregated once into *tiles*: a bigram is stored in one tile of
each range that contains one of its words, and ranges of frequent words are split across many tiles.

Each iteration joins the tiles with their range's classes and emits, for every neighbouring word, partial counts
of the adjacent classes. Each word then selects its best class from the aggregated counts. Simultaneous moves can
invalidate each other's expected gain, so after the first iteration words are updated in two alternating random
groups. An update is accepted only if the exact likelihood increases, and a poor one doubles the number of groups.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from crystal_screen.functions import sql
from crystal_screen.kernels.ragged import enumerate_items, lengths_to_offsets
from crystal_screen.llm import varints
from crystal_screen.llm.corpus import unpack_runs
from crystal_screen.llm.exchange import (
    FIRST_WORD,
    RARE,
    find_best_classes,
    cluster_words,
    log_likelihood,
)
from crystal_screen.llm.words import slice_by_size, is_run_start, mix64
from crystal_screen.storage import materialize, materialized, scratch_tables

_MAX_CELLS_PER_BATCH = 2**14
_TASKS_PER_MERGE = 256
_COUNTS_SCHEMA = "range bigint, part bigint, origin int, keys binary, counts binary"
_CONTEXTS_SCHEMA = (
    "range bigint, keys binary, counts binary, homes binary, pairs array<bigint>"
)


@dataclass(frozen=True)
class ClusteringSettings:
    """Settings for clustering words into classes.

    Initialisation clusters the ``core_words`` most frequent words sequentially while the rest share one class.
    Iterations then cover all words seen at least ``min_count`` times, until no group's expected log-likelihood
    gain exceeds ``tolerance`` per token. A tighter tolerance mostly overfits to noise in rare words.

    The other settings only control how work is distributed and do not affect the result. Words or classes are
    broadcast up to ``broadcast_bytes``; anything larger uses a shuffle join.
    """

    n_classes: int = 32
    core_words: int = 1024
    min_count: int = 1
    tolerance: float = 0.025
    broadcast_bytes: int = 2**25
    words_per_range: int = 2**18
    tokens_per_tile: int = 2**20

    def __post_init__(self):
        if not FIRST_WORD < self.n_classes <= 256 or self.tolerance <= 0:
            raise ValueError(
                f"There must be {FIRST_WORD + 1} to 256 classes, and a positive tolerance."
            )


@dataclass(frozen=True)
class Tiling:
    """Partitioning scheme for the bigrams of a corpus with ``n_words`` word ids and ``n_tokens`` tokens.

    An entry's key encodes the neighbour's id, the offset of the tile's local word within its range, and whether
    the local word comes second. A bigram with both words in the same range has a single entry.
    """

    n_words: int
    n_tokens: int
    settings: ClusteringSettings

    @property
    def size(self) -> int:
        return self.settings.words_per_range

    @property
    def n_ranges(self) -> int:
        return math.ceil(self.n_words / self.size)

    @property
    def most_parts(self) -> int:
        return self.n_tokens // self.settings.tokens_per_tile + 1

    def count(self, first: np.ndarray, second: np.ndarray) -> pa.RecordBatch:
        """Count the given bigram occurrences and return their entries as one row per tile."""
        first = first.astype(np.int64)
        second = second.astype(np.int64)
        is_cross_range = first // self.size != second // self.size
        local_word = np.append(first, second[is_cross_range])
        neighbour = np.append(second, first[is_cross_range])
        ranges = local_word // self.size
        keys = 2 * ((neighbour - ranges) * self.size + local_word) + (
            np.arange(len(local_word)) >= len(first)
        )
        order = np.argsort(keys)
        return self.rows(
            ranges[order],
            np.maximum(local_word, neighbour)[order],
            keys[order],
            np.ones_like(keys),
        )

    def entries(self, tile: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Decode a tile row into local word offsets, neighbour ids, local-word-is-second flags and counts."""
        keys, counts = _unpack_counts(tile)
        neighbour = keys // (2 * self.size)
        return (keys >> 1) - neighbour * self.size, neighbour, keys & 1, counts

    def rows(
        self,
        ranges: np.ndarray,
        words: np.ndarray,
        keys: np.ndarray,
        counts: np.ndarray,
        origin: int = 0,
    ) -> pa.RecordBatch:
        """Sum the counts of sorted keys into one row per (range, part), with ``words`` determining the part.

        Ids are ordered by frequency, so the n-th range holds at most 1/n of the tokens and needs 1/n of the parts.
        """
        tiles = pa.array(
            ranges * self.most_parts + words % -(-self.most_parts // (ranges + 1))
        ).dictionary_encode()
        tile_idx = tiles.indices.to_numpy().astype(
            np.min_scalar_type(len(tiles.dictionary))
        )
        order = np.argsort(tile_idx, kind="stable")
        tile_idx, keys = tile_idx[order], keys[order]
        starts = np.flatnonzero(is_run_start(tile_idx) | is_run_start(keys))
        ranges, parts = np.divmod(tiles.dictionary.to_numpy(), self.most_parts)
        packed = _pack_counts(
            keys[starts],
            _sum_segments(starts, counts[order]),
            np.bincount(tile_idx[starts]),
        )
        return pa.record_batch(
            {
                "range": ranges,
                "part": parts,
                "origin": np.full(len(parts), origin, "i4"),
                **packed,
            }
        )


def count_bigrams(
    df: DataFrame,
    extract_bigrams: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    tiling: Tiling,
) -> DataFrame:
    """Compute partial bigram counts for :func:`classify`. ``extract_bigrams`` returns first and second word ids."""
    chunk_size = tiling.settings.tokens_per_tile // 2 + 1

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = np.empty((2, 0), np.int32)
        for batch in batches:
            buffer = np.append(buffer, extract_bigrams(batch), axis=1)
            while buffer.shape[1] > chunk_size:
                yield tiling.count(*buffer[:, :chunk_size])
                buffer = buffer[:, chunk_size:]
        yield tiling.count(*buffer)

    return df.mapInArrow(count_partition, _COUNTS_SCHEMA)


def classify(bigrams: DataFrame, tiling: Tiling) -> tuple[DataFrame, np.ndarray]:
    """Cluster the words and return the ``class_no`` for each word ``number``, plus the class bigram counts."""
    min_gain = tiling.settings.tolerance * tiling.n_tokens
    merged = (
        _repartition_counts(bigrams, tiling)
        .groupBy("range", "part", "origin")
        .applyInArrow(_merge_counts, _COUNTS_SCHEMA)
    )
    with scratch_tables() as store, ExitStack() as current_stack:
        steps = _ClusteringSteps(store(merged), tiling)
        classes = steps.first_classes()
        contexts = current_stack.enter_context(materialized(steps.contexts(classes)))
        pairs, n_groups, group_id, n_converged = steps.pairs(contexts), 1, 0, 0
        while n_converged < n_groups:
            group_id = (group_id + 1) % n_groups
            proposed = store(steps.propose(contexts, pairs, group_id, n_groups))
            (expected_gain,) = proposed.selectExpr("coalesce(sum(gain), 0)").first()
            n_converged = n_converged + 1 if expected_gain <= min_gain else 0
            if n_converged:
                continue
            with ExitStack() as trial_stack:
                new_contexts = trial_stack.enter_context(
                    materialized(steps.contexts(proposed))
                )
                new_pairs = steps.pairs(new_contexts)
                if (
                    actual_gain := log_likelihood(new_pairs) - log_likelihood(pairs)
                ) > 0:
                    classes, contexts, pairs = proposed, new_contexts, new_pairs
                    current_stack.close()
                    current_stack.push(trial_stack.pop_all())
            if n_groups == 1 or actual_gain < expected_gain / 4:
                n_groups *= 2
        return materialize(steps.listed(classes)), pairs


class _ClusteringSteps:
    """The Spark jobs of one iteration. Word contexts are stored sparsely, keyed by ``word_id * width + column``."""

    def __init__(self, tiles: DataFrame, tiling: Tiling):
        self._tiles, self._tiling = tiles, tiling
        self._n_classes = tiling.settings.n_classes

    def first_classes(self) -> DataFrame:
        """Initialise the classes by clustering the core words on the driver, using their bigram count matrix."""
        tiling = self._tiling
        n_core = min(FIRST_WORD + tiling.settings.core_words, tiling.n_words)

        def count_core_bigrams(tile: pa.RecordBatch) -> pa.RecordBatch:
            offset, neighbour, is_second, counts = tiling.entries(tile)
            local_word = tile["range"][0].as_py() * tiling.size + offset
            first, second = (
                np.where(words < n_core, words, RARE)
                for words in (local_word, neighbour)
            )
            sums = np.bincount(first * n_core + second, counts * (1 - is_second))
            return pa.record_batch(
                {"cell": np.flatnonzero(sums), "n": sums[sums > 0].astype(np.int64)}
            )

        cells = sql.aggregate(
            _flat_map_rows(self._tiles, count_core_bigrams, "cell bigint, n bigint"),
            ["cell"],
            n="sum(n)",
        ).toArrow()
        count_matrix = np.zeros((n_core, n_core))
        count_matrix.flat[cells["cell"].to_numpy()] = cells["n"].to_numpy()
        core_classes = (
            cluster_words(count_matrix, self._n_classes).astype(np.uint8).tobytes()
        )
        core_slice_expr = f"substring(X'{core_classes.hex()}', int(least(id * {tiling.size}, {n_core})) + 1, {tiling.size})"
        ranges = self._tiles.sparkSession.range(tiling.n_ranges)
        return ranges.selectExpr(
            "id AS range",
            f"rpad({core_slice_expr}, {tiling.size}, X'{RARE:02x}') AS classes",
        )

    def contexts(self, classes: DataFrame) -> DataFrame:
        """Compute word context counts, with current classes (``homes``) and partial class bigram counts (``pairs``)."""
        tiling, n_classes = self._tiling, self._n_classes
        width = 2 * n_classes + 1

        def count_tile_contexts(tile: pa.RecordBatch) -> pa.RecordBatch:
            keys, counts = _sum_by_key(*get_context_entries(tile))
            words = keys // width
            return tiling.rows(
                words // tiling.size, words, keys, counts, tile["origin"][0].as_py()
            )

        def get_context_entries(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            offset, neighbour, is_second, counts = tiling.entries(tile)
            range_classes = unpack_runs(tile["classes"], np.uint8)
            start = tile["range"][0].as_py() * tiling.size
            is_self_pair = neighbour == start + offset
            keys = neighbour * width + np.where(
                is_self_pair, width - 1, is_second * n_classes + range_classes[offset]
            )
            in_range = np.flatnonzero(
                (neighbour >= start) & (neighbour < start + tiling.size) & ~is_self_pair
            )
            reverse_keys = (
                (start + offset[in_range]) * width
                + n_classes
                + range_classes[neighbour[in_range] - start]
            )
            return np.append(keys, reverse_keys), np.append(counts, counts[in_range])

        def merge_contexts(rows: pa.Table) -> pa.Table:
            (rows,) = rows.combine_chunks().to_batches()
            (keys, counts), range_id = (
                _sum_by_key(*_unpack_counts(rows)),
                rows["range"][0].as_py(),
            )
            words = keys // width
            word_classes = unpack_runs(rows["classes"], np.uint8)[
                words - range_id * tiling.size
            ]
            columns = keys - words * width
            cells = (
                np.where(columns < n_classes, columns, word_classes) * n_classes
                + word_classes
            )
            pairs = np.bincount(
                cells, counts * (columns // n_classes != 1), n_classes**2
            ).astype(np.int64)
            packed = _pack_counts(keys, counts) | {
                "homes": [word_classes[is_run_start(words)].tobytes()]
            }
            return pa.table({"range": [range_id], **packed, "pairs": [pairs]})

        classes = classes.select("range", "classes")
        classes_by_part = sql.add(
            classes,
            part=f"explode(sequence(0L, {tiling.most_parts - 1}L DIV (range + 1)))",
        )
        if tiling.n_ranges * tiling.size <= tiling.settings.broadcast_bytes:
            joined = self._tiles.join(broadcast(classes), "range")
        else:
            joined = self._tiles.join(
                classes_by_part.hint("shuffle_hash"), ["range", "part"]
            )
        partial_counts = _flat_map_rows(
            sql.add(joined, origin=f"spark_partition_id() DIV {_TASKS_PER_MERGE}"),
            count_tile_contexts,
            _COUNTS_SCHEMA,
        )
        if tiling.most_parts > _TASKS_PER_MERGE:
            # Frequent words get partial counts from every tile, so aggregate in two stages when there are many tiles.
            partial_counts = partial_counts.groupBy(
                "range", "part", "origin"
            ).applyInArrow(_merge_counts, _COUNTS_SCHEMA)
        repartitioned = _repartition_counts(
            partial_counts.unionByName(classes_by_part, allowMissingColumns=True),
            tiling,
        )
        return repartitioned.groupBy("range", "part").applyInArrow(
            merge_contexts, _CONTEXTS_SCHEMA
        )

    def pairs(self, contexts: DataFrame) -> np.ndarray:
        cells = sql.aggregate(
            contexts.selectExpr("posexplode(pairs) AS (cell, n)"), ["cell"], n="sum(n)"
        ).toArrow()
        pairs = np.zeros((self._n_classes, self._n_classes), np.int64)
        pairs.flat[cells["cell"].to_numpy()] = cells["n"].to_numpy()
        return pairs

    def propose(
        self, contexts: DataFrame, pairs: np.ndarray, group_id: int, n_groups: int
    ) -> DataFrame:
        """Reassign the words in one group and return the resulting ``classes`` with the expected ``gain``."""
        size = self._tiling.size
        min_count = self._tiling.settings.min_count
        width = 2 * self._n_classes + 1

        def reassign_words(row: pa.RecordBatch) -> pa.RecordBatch:
            keys, counts = _unpack_counts(row)
            entry_words, columns = np.divmod(keys, width)
            starts = np.flatnonzero(is_run_start(entry_words))
            words = entry_words[starts]
            word_classes = unpack_runs(row["homes"], np.uint8).copy()
            gain = 0.0
            meets_min_count = (
                _sum_segments(starts, counts * (columns >= len(pairs))) >= min_count
            )
            is_active = (
                meets_min_count
                & (words >= FIRST_WORD)
                & (mix64(words.view(np.uint64)) % n_groups == group_id)
            )
            active = np.flatnonzero(is_active)
            sizes = np.diff(starts, append=len(keys))
            for chunk in slice_by_size(sizes[active], _MAX_CELLS_PER_BATCH):
                word_idx, entry_offset = enumerate_items(sizes[active[chunk]])
                cells = starts[active[chunk]][word_idx] + entry_offset
                dense = np.zeros((len(active[chunk]), width), np.int64)
                dense[word_idx, columns[cells]] = counts[cells]
                word_classes[active[chunk]], gains = find_best_classes(
                    pairs, word_classes[active[chunk]], dense
                )
                gain += gains.sum()
            packed = {
                "places": [(words % size).astype(np.int32).tobytes()],
                "homes": [word_classes.tobytes()],
            }
            return pa.record_batch({"range": row["range"], **packed, "gain": [gain]})

        def merge_assignments(rows: pa.Table) -> pa.Table:
            offsets = unpack_runs(rows["places"].combine_chunks(), np.int32)
            classes = np.full(size, RARE, np.uint8)
            classes[offsets] = unpack_runs(rows["homes"].combine_chunks(), np.uint8)
            gain = math.fsum(rows["gain"].to_numpy())
            return pa.table(
                {
                    "range": rows["range"][:1],
                    "classes": [classes.tobytes()],
                    "gain": [gain],
                }
            )

        assignments = _flat_map_rows(
            contexts.drop("pairs"),
            reassign_words,
            "range bigint, places binary, homes binary, gain double",
        )
        return assignments.groupBy("range").applyInArrow(
            merge_assignments, "range bigint, classes binary, gain double"
        )

    def listed(self, classes: DataFrame) -> DataFrame:
        size = self._tiling.size
        n_words = self._tiling.n_words

        def unpack_classes(row: pa.RecordBatch) -> pa.RecordBatch:
            start = row["range"][0].as_py() * size
            class_nos = unpack_runs(row["classes"], np.uint8)[: n_words - start].astype(
                np.int32
            )
            return pa.record_batch(
                {"number": start + np.arange(len(class_nos)), "class_no": class_nos}
            )

        return _flat_map_rows(classes, unpack_classes, "number bigint, class_no int")


def _flat_map_rows(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (func(batch.slice(i, 1)) for i in range(len(batch)))
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_partition, schema)


def _repartition_counts(tallies: DataFrame, tiling: Tiling) -> DataFrame:
    """Repartition with an explicit partition count, since packed counts cost far more than their size suggests."""
    parallelism = tallies.sparkSession.sparkContext.defaultParallelism
    return tallies.repartition(
        min(tiling.most_parts + tiling.n_ranges, max(parallelism, tiling.most_parts)),
        "range",
        "part",
    )


def _sum_segments(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    prefix_sums = lengths_to_offsets(counts)
    return np.diff(prefix_sums[starts], append=prefix_sums[-1])


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the total count for each."""
    count_bits = int(counts.max(initial=0)).bit_length()
    if int(keys.max(initial=0)).bit_length() + count_bits < 64:
        # Pack each key and count into one integer, because sort is several times faster than argsort.
        packed = np.sort(keys << count_bits | counts)
        keys = packed >> count_bits
        counts = packed & (1 << count_bits) - 1
    else:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(is_run_start(keys))
    return keys[starts], _sum_segments(starts, counts)


def _pack_counts(
    keys: np.ndarray, counts: np.ndarray, sizes: np.ndarray | None = None
) -> dict[str, pa.Array]:
    sizes = np.array([len(keys)]) if sizes is None else sizes
    return {
        "keys": varints.pack_sorted(keys, sizes),
        "counts": varints.pack(counts, sizes),
    }


def _unpack_counts(tallies: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return (
        varints.unpack_sorted(tallies["keys"])[0],
        varints.unpack(tallies["counts"])[0],
    )


def _merge_counts(tallies: pa.Table) -> pa.Table:
    merged = _pack_counts(
        *_sum_by_key(*_unpack_counts(*tallies.combine_chunks().to_batches()))
    )
    return pa.table(
        {name: tallies[name][:1] for name in ("range", "part", "origin")} | merged
    )
