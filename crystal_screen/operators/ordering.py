"""Ranks, running totals and lag values that scale to arbitrarily large groups.

A window partitioned by source would sort a third of the data in one task. These operators
range-partition the data by sort order instead. Each range is windowed independently, and values from
preceding ranges are carried over through a summary with one row per range and group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    max_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from crystal_screen.operators.skew import join_summary
from crystal_screen.storage import StoreFn, materialize

# monotonically_increasing_id() stores the row number in the lower 33 bits and the partition ID above them.
_ROW_NUMBER_BITS = 33


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``.

    For k up to 1000, Spark keeps only k rows per group in each task before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def with_positions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    store: StoreFn = materialize,
) -> DataFrame:
    """Add each row's 0-based ``position`` within its group, and the ``group_size``.

    Tied rows get consecutive positions and can be split across tasks, so ties do not cause skew. The rows
    are shuffled once. ``df`` is read twice, so it should be materialized.
    """
    row_id = monotonically_increasing_id()
    partitioned = df.withColumn("_serial", row_id).repartitionByRange(
        *keys, *order_by, "_serial"
    )
    indexed = store(
        partitioned.sortWithinPartitions(*keys, *order_by, "_serial").withColumn(
            "_serial", row_id
        )
    )
    indexed = indexed.withColumn(
        "_range", struct(*keys, shiftright("_serial", _ROW_NUMBER_BITS).alias("number"))
    )

    window = _cross_range_window(keys)
    range_stats = indexed.groupBy("_range").agg(
        count("*").alias("n"), F.min("_serial").alias("first")
    )
    n_preceding = zeroifnull(
        F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    n_total = F.sum("n").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    offsets = range_stats.select(
        "_range",
        (n_preceding - col("first")).alias("_shift"),
        n_total.alias("group_size"),
    )
    joined = join_summary(indexed, offsets, ["_range"], "inner")
    return joined.withColumn("position", col("_serial") + col("_shift")).drop(
        "_range", "_serial", "_shift"
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *columns: str
) -> DataFrame:
    """Add exclusive, inclusive and total sums of each column within the row's group.

    ``before_<column>`` sums the rows that sort strictly earlier, ``running_<column>`` also includes the
    current row and its ties, and ``total_<column>`` sums the whole group.
    """
    partitioned = _with_range_partition(df, keys, order_by)
    group_window = _cross_range_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = _cross_range_window(keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local_window = Window.partitionBy("_range").orderBy(*order_by)
    tie_window = Window.partitionBy("_range", *order_by)

    summary_exprs, row_exprs = {}, {}
    for name in columns:
        summary_exprs[f"before_{name}"] = zeroifnull(F.sum(name).over(preceding_window))
        summary_exprs[f"total_{name}"] = F.sum(name).over(group_window)
        row_exprs[f"running_{name}"] = col(f"before_{name}") + F.sum(name).over(
            local_window
        )
        row_exprs[f"before_{name}"] = row_exprs[f"running_{name}"] - F.sum(name).over(
            tie_window
        )
    range_sums = partitioned.groupBy("_range").agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    joined = partitioned.join(
        range_sums.withColumns(summary_exprs).drop(*columns), "_range"
    )
    return joined.withColumns(row_exprs).drop("_range")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    input_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the previous row's ``input_col``, or null for the first row of each group."""
    partitioned = _with_range_partition(df, keys, order_by)
    last_values = partitioned.groupBy("_range").agg(
        max_by(input_col, struct(*order_by)).alias(output_col)
    )
    boundary_values = last_values.withColumn(
        output_col, lag(output_col).over(_cross_range_window(keys))
    )
    window = Window.partitionBy("_range").orderBy(*order_by)
    previous = when(row_number().over(window) == 1, col(output_col)).otherwise(
        lag(input_col).over(window)
    )
    return (
        partitioned.join(boundary_values, "_range")
        .withColumn(output_col, previous)
        .drop("_range")
    )


def value_at_position(position: str, value: str, count_col: str) -> str:
    """Return a SQL aggregate for the value at a 1-based position, given value counts with running totals."""
    return f"max(if({position} > before_{count_col} AND {position} <= running_{count_col}, {value}, NULL))"


def _with_range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition and add ``_range``: the group keys and partition ID, as a struct for null-safe joins.

    Range boundaries are sampled and may change on recomputation, so the partition IDs are materialized first.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    return partitioned.withColumn(
        "_range", struct(*keys, col("_range").alias("number"))
    )


def _cross_range_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*(f"_range.{key}" for key in keys)).orderBy(
        "_range.number"
    )
