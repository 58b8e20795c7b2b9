"""Meet-in-the-middle similarity join of 64-bit fingerprints by Hamming distance.

Each fingerprint emits all its variants within half the radius: 2,081 for a radius of 4. Two
fingerprints are within the radius if and only if they share a variant.

Variants are partitioned into buckets by XOR-folding their bits. Folding is linear, so the variants of
one fingerprint fall into few buckets (56 of 1,024). Those in the same bucket are shuffled as a single
row, which the receiving task expands. This shuffles 37 times fewer rows than one row per variant and
co-locates exactly the same variants.
"""

import math
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from crystal_screen.functions import sql
from crystal_screen.kernels.graphs import component_roots
from crystal_screen.kernels.ragged import enumerate_items
from crystal_screen.llm.words import is_run_start

MIN_BUCKET_BITS = 10
MAX_BUCKET_SIZE = 512


def find_hamming_edges(
    fingerprints_df: DataFrame, radius: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges from a ``node`` to a smaller ``parent`` that connect all fingerprints within ``radius``.

    ``fingerprints_df`` must be a materialized table of distinct ``fingerprint`` values. The edges have the same
    connected components as the full set of matching pairs, but their count is linear in the number of fingerprints.
    """
    if radius < 0:
        raise ValueError("The radius must not be negative.")
    bucket_bits = _choose_bucket_bits(fingerprints_df, max_bucket_size)
    masks = _hamming_ball_masks((radius + 1) // 2)
    masks = masks[np.argsort(_xor_fold(masks, bucket_bits))]
    folded_masks = _xor_fold(masks, bucket_bits)

    def find_bucket_edges(table: pa.Table) -> pa.Table:
        fingerprints = table["fingerprint"].to_numpy().view(np.uint64)
        bucket_deltas = table["bucket"].to_numpy().view(np.uint64) ^ _xor_fold(
            fingerprints, bucket_bits
        )
        mask_starts = np.searchsorted(folded_masks, bucket_deltas)
        row_idx, offset = enumerate_items(
            np.searchsorted(folded_masks, bucket_deltas, "right") - mask_starts
        )
        sources = fingerprints[row_idx]
        return _spanning_edges(
            *_verified_pairs(
                sources, sources ^ masks[mask_starts[row_idx] + offset], radius
            )
        )

    deltas_sql = sql.constant(
        np.unique(folded_masks).view(np.int64).tolist(), "array<bigint>"
    )
    folded_df = fingerprints_df.selectExpr(
        "fingerprint", f"{_xor_fold_sql(bucket_bits)} AS home"
    )
    bucketed_df = sql.add(folded_df, move=f"explode({deltas_sql})").selectExpr(
        "home ^ move AS bucket", "fingerprint"
    )
    return bucketed_df.groupBy("bucket").applyInArrow(
        find_bucket_edges, "node bigint, parent bigint"
    )


def _hamming_ball_masks(radius: int) -> np.ndarray:
    """Return all 64-bit masks with at most ``radius`` bits set."""
    bit_combinations = (
        bits for size in range(radius + 1) for bits in combinations(range(64), size)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    )


def _xor_fold(values: np.ndarray, n_bits: int) -> np.ndarray:
    return reduce(
        np.bitwise_xor, (values << shift for shift in range(0, 64, n_bits))
    ) >> (64 - n_bits)


def _xor_fold_sql(n_bits: int) -> str:
    xor_expr = " ^ ".join(f"(fingerprint << {shift})" for shift in range(0, 64, n_bits))
    return f"shiftrightunsigned({xor_expr}, {64 - n_bits})"


def _choose_bucket_bits(fingerprints_df: DataFrame, max_bucket_size: int) -> int:
    """Choose enough bits that at most ``max_bucket_size`` fingerprints fold to one value, regardless of skew.

    For each mask, a bucket receives variants from only one such group, so this bounds the bucket's size.
    """
    n_bits = MIN_BUCKET_BITS
    while n_bits < 64:
        (max_count,) = (
            fingerprints_df.groupBy(expr(_xor_fold_sql(n_bits)))
            .count()
            .agg(F.max("count"))
            .first()
        )
        if (max_count or 0) <= max_bucket_size:
            return n_bits
        n_bits += math.ceil(math.log2(max_count / max_bucket_size))
    return 64


def _verified_pairs(
    sources: np.ndarray, variants: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pair the fingerprints that share a variant with one hub: the smallest within half the radius of that variant.

    Nearby fingerprints share many variants, so a pair is emitted only at its :func:`_midpoint`. If a smaller
    hub is chosen there, both fingerprints are within the radius of it and, by induction, connected through it.
    """
    order = np.argsort(variants)
    is_group_start = is_run_start(variants[order])
    collision_idx = order[~(is_group_start & np.roll(is_group_start, -1))]
    sources = sources[collision_idx]
    variants = variants[collision_idx]
    order = np.lexsort(
        (sources, np.bitwise_count(sources ^ variants) > radius // 2, variants)
    )
    sources = sources[order]
    variants = variants[order]
    is_hub = is_run_start(variants)
    hubs = sources[is_hub][is_hub.cumsum() - 1]
    is_edge = (
        ~is_hub
        & (variants == _midpoint(hubs, sources, radius))
        & (np.bitwise_count(sources ^ hubs) <= radius)
    )
    return sources[is_edge], hubs[is_edge]


def _midpoint(start: np.ndarray, target: np.ndarray, radius: int) -> np.ndarray:
    """Return ``start`` after flipping up to ``radius // 2`` of the lowest bits that differ from ``target``."""
    diff_bits = start ^ target
    for _ in range(radius // 2):
        diff_bits &= diff_bits - np.uint64(1)
    return target ^ diff_bits


def _spanning_edges(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    nodes, endpoints = np.unique(
        np.stack([src, dst]).view(np.int64), return_inverse=True
    )
    roots = nodes[component_roots(len(nodes), *endpoints.reshape(2, -1))]
    return pa.table({"node": nodes[nodes != roots], "parent": roots[nodes != roots]})
