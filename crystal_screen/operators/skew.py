"""Joins and grouped operations that keep task sizes bounded under key skew.

These operators read their inputs more than once, so the inputs should be materialized.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql.functions import broadcast, col, desc

from crystal_screen.functions import sql

SALT_BUCKETS = 1024
HOT_KEY_THRESHOLD = 5000
# Any key outside the 1000 most frequent accounts for at most 0.1% of the rows.
MAX_HOT_KEYS = 1000
MAX_BROADCAST_ROWS = 100_000

_TILE_KEYS = ("_left_chunk", "_right_chunk")


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot_key_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Join ``df``, which may have hot or null keys, to a ``table`` with few rows per key.

    Hot keys in ``df`` are salted by input partition, and their rows in ``table`` are replicated for every salt.
    """
    keys = list(keys)
    counts = sql.aggregate(df, keys, _n_rows="count(*)").where(
        col("_n_rows") > hot_key_rows
    )
    hot_keys = broadcast(counts.orderBy(desc("_n_rows"), *keys).limit(MAX_HOT_KEYS))
    skip_salting = sql.all_of(
        ["_n_rows IS NULL", *(f"{key} IS NOT NULL" for key in keys)]
    )
    salt = f"if({skip_salting}, 0, spark_partition_id() % {SALT_BUCKETS})"
    all_salts = f"explode(sequence(0, if(_n_rows IS NULL, 0, {SALT_BUCKETS - 1})))"
    salted = sql.add(df.join(hot_keys, keys, "left"), _salt=salt).drop("_n_rows")
    replicated = sql.add(table.join(hot_keys, keys, "left"), _salt=all_salts).drop(
        "_n_rows"
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a narrow table with one row per key, using a broadcast join if small or a salted join if not."""
    (joined,) = join_summary_to_each([df], summary, keys, how)
    return joined


def join_summary_to_each(
    dfs: Sequence[DataFrame], summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> list[DataFrame]:
    """Like :func:`join_summary` for multiple DataFrames, checking the summary's size only once."""
    head = summary.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if len(head) > MAX_BROADCAST_ROWS:
        return [salted_join(df, summary, keys, how) for df in dfs]
    broadcast_summary = broadcast(summary.sparkSession.createDataFrame(head))
    return [df.join(broadcast_summary, list(keys), how) for df in dfs]


def with_group_stats(df: DataFrame, key: str, id_column: str) -> DataFrame:
    """Add the ``smallest_id`` and ``group_size`` of each row's ``key`` group.

    Groups are aggregated and joined back by salt bucket, so no task holds a whole group.
    """
    salted = sql.add(df, _salt=f"pmod(xxhash64({id_column}), {SALT_BUCKETS})")
    group_stats = sql.aggregate(
        salted, [key, "_salt"], low=f"min({id_column})", n="count(*)"
    ).selectExpr(
        key,
        "_salt",
        f"min(low) OVER (PARTITION BY {key}) AS smallest_id",
        f"sum(n) OVER (PARTITION BY {key}) AS group_size",
    )
    return salted.join(group_stats, [key, "_salt"]).drop("_salt")


def find_skewed_keys(df: DataFrame, key: str, chunk_size: int) -> DataFrame:
    """Return the keys with more than ``chunk_size`` rows and the number of chunks each needs (``n_chunks``)."""
    return sql.aggregate(df, [key], n_chunks=f"ceil(count(*) / {chunk_size})").where(
        "n_chunks > 1"
    )


def salted_cogroup(
    left: DataFrame, right: DataFrame, key: str, chunk_size: int
) -> PandasCogroupedOps:
    """Cogroup by ``key``, limiting each UDF call to about ``chunk_size`` rows per side.

    Larger groups are split into chunks on both sides. Each pair of left and right rows with the same
    key appears in exactly one call.
    """
    left, right = (
        side.groupBy(key, *_TILE_KEYS)
        for side in _salt_both_sides(left, right, key, chunk_size)
    )
    return left.cogroup(right)


def join_in_tiles(
    left: DataFrame, right: DataFrame, key: str, chunk_size: int
) -> DataFrame:
    """Inner join on a key that may be skewed on both sides, distributing row pairs as in :func:`salted_cogroup`."""
    left, right = _salt_both_sides(left, right, key, chunk_size)
    return left.join(right, [key, *_TILE_KEYS]).drop(
        *_TILE_KEYS, "_left_chunks", "_right_chunks"
    )


def _salt_both_sides(
    left: DataFrame, right: DataFrame, key: str, chunk_size: int
) -> tuple[DataFrame, DataFrame]:
    tagged_keys = left.selectExpr(key, "true AS is_left").union(
        right.selectExpr(key, "false")
    )
    chunk_counts = sql.aggregate(
        tagged_keys,
        [key],
        _left_chunks=f"greatest(ceil(count_if(is_left) / {chunk_size}), 1)",
        _right_chunks=f"greatest(ceil(count_if(NOT is_left) / {chunk_size}), 1)",
    ).where("_left_chunks > 1 OR _right_chunks > 1")

    def with_tile_keys(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.selectExpr(
            *(f"{name} AS {name}" for name in df.columns),
            f"pmod(xxhash64(*), coalesce(_{side}_chunks, 1)) AS _{side}_chunk",
            f"explode(sequence(0L, coalesce(_{other_side}_chunks, 1) - 1)) AS _{other_side}_chunk",
        )

    left, right = join_summary_to_each([left, right], chunk_counts, [key])
    return with_tile_keys(left, "left", "right"), with_tile_keys(right, "right", "left")


def grid_blocking_keys(
    exact: str, values: str, tolerances: Sequence[float], width: int = 10
) -> str:
    """Return SQL for blocking keys (grid cell hashes) such that two rows within all tolerances share at least one.

    Each cell is ``width`` tolerances wide. A row is assigned to its own cell, and to the next cell along
    any axis where it is within one tolerance of the boundary. Rows must also match on ``exact``.
    """
    # The offset keeps round values, such as right angles, away from cell boundaries.
    scaled = f"zip_with({values}, {sql.array(map(sql.double, tolerances))}, (v, t) -> v / t + 2.37)"
    cell_indices = (
        f"array_distinct(array(floor(u / {width}), floor((u + 1.001) / {width})))"
    )
    expanded_keys = f"flatten(transform({cell_indices}, i -> transform(blocks, block -> xxhash64(block, i))))"
    return (
        f"aggregate({scaled}, array(xxhash64({exact})), (blocks, u) -> {expanded_keys})"
    )
