"""Tests that skew-handling operators, which split large groups, match the equivalent unsplit computation."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import count

from crystal_screen.operators import prefilter, skew
from crystal_screen.operators.components import connected_components
from crystal_screen.operators.duplicates import find_near_duplicate_families
from crystal_screen.operators.ordering import (
    with_positions,
    with_previous,
    with_running_totals,
)
from crystal_screen.operators.prefilter import BloomFilter, prefilter_by_key
from crystal_screen.operators.validation import with_invalid_reason
from tests.brute_force import graphs
from tests.brute_force.crystals import Structure
from tests.builders import make_structure
from tests.support import assert_rows_equal, collect_records, table


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which two thirds of the rows have a null key."""
    key_expr = "if(id % 3 = 0, id % 7, NULL) AS key"
    return spark.range(6000).selectExpr(
        key_expr, "xxhash64(id) AS place", "nullif(id % 5, 0) AS value"
    )


def test_running_totals_match_window_sum(skewed):
    df = skewed.selectExpr(
        "key", "place % 2000 AS place", "coalesce(value, 0) AS value"
    )
    window_prefix = "PARTITION BY key ORDER BY place RANGE BETWEEN UNBOUNDED PRECEDING"
    expected_df = df.selectExpr(
        "*",
        f"coalesce(sum(value) OVER ({window_prefix} AND 1 PRECEDING), 0) AS before_value",
        "sum(value) OVER (PARTITION BY key) AS total_value",
        f"sum(value) OVER ({window_prefix} AND CURRENT ROW) AS running_value",
    )
    assert_rows_equal(
        with_running_totals(df, ["key"], ["place"], "value"),
        collect_records(expected_df),
    )


def test_previous_values_match_window_lag(skewed):
    expected_df = skewed.selectExpr(
        "*", "lag(value) OVER (PARTITION BY key ORDER BY place) AS before"
    )
    assert_rows_equal(
        with_previous(skewed, ["key"], ["place"], "value", "before"),
        collect_records(expected_df),
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_and_size_aware_joins_match_plain_join(spark, skewed, monkeypatch, how):
    df = skewed.replace({2: 1, 3: 1}, subset="key")
    lookup_df = spark.range(5).selectExpr("id AS key", "string(id) AS name")
    expected = collect_records(df.join(lookup_df, "key", how))
    assert_rows_equal(
        skew.salted_join(df, lookup_df, ["key"], how, hot_key_rows=500), expected
    )
    assert_rows_equal(skew.join_summary(df, lookup_df, ["key"], how), expected)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 4)
    assert_rows_equal(skew.join_summary(df, lookup_df, ["key"], how), expected)


def test_salted_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(0, 60_000, 1, 64).selectExpr("id", "if(id % 10 = 0, id, 1) AS key")
    joined_df = skew.salted_join(
        df, spark.range(60_000).selectExpr("id AS key", "1").hint("merge"), ["key"]
    )
    partition_sizes_df = (
        joined_df.selectExpr("id", "spark_partition_id() AS task")
        .groupBy("task")
        .agg(count("id"))
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 20_000


def test_salted_cogroup_bounds_tile_size_and_covers_each_pair_once(skewed):
    def count_tile_rows(left, right):
        return pa.table({"left": [len(left)], "right": [len(right)]})

    left_df = skewed.fillna({"key": -1})
    right_df = left_df.filter("value = 1")
    sizes_df = skew.salted_cogroup(left_df, right_df, "key", 300).applyInArrow(
        count_tile_rows, "left long, right long"
    )
    rows = sizes_df.collect()
    assert max(map(max, rows)) < 400
    assert (
        sum(row.left * row.right for row in rows)
        == left_df.join(right_df, "key").count()
    )


def test_rows_within_tolerance_share_blocking_key(spark):
    def build_keys_expr(a, b):
        return skew.grid_blocking_keys("'same'", f"array({a}, {b})", [0.02, 0.5])

    points_df = spark.range(20_000).selectExpr("id * 1e-4 AS a", "90 - id * 7e-3 AS b")
    no_shared_key = f"NOT arrays_overlap({build_keys_expr('a', 'b')}, {build_keys_expr('a + 0.02', 'b - 0.5')})"
    assert points_df.filter(no_shared_key).isEmpty()
    assert (
        points_df.selectExpr(f"avg(size({build_keys_expr('a', 'b')}))").first()[0] < 1.3
    )


@pytest.mark.parametrize("edges_per_step", [3, 1000])
def test_connected_components_on_long_chain_and_random_graph(spark, edges_per_step):
    rng = random.Random(3)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *(rng.choices(range(200, 500), k=2) for _ in range(200)),
    ]
    components_df = connected_components(
        spark.createDataFrame(
            [(max(e), min(e)) for e in edges], "node long, parent long"
        ),
        edges_per_step,
    )
    components = graphs.components(range(500), edges)
    assert_rows_equal(
        components_df,
        [(node, min(nodes)) for nodes in components for node in nodes - {min(nodes)}],
    )


def test_near_duplicate_families_when_formula_group_exceeds_chunk_size(spark):
    rng = np.random.default_rng(5)

    def make_variant(x, max_jitter, a=4.0):
        dx, dy, dz = rng.uniform(-max_jitter, max_jitter, 3)
        sites = [("Fe", 0, 0, 0), ("O", x + dx, dy, dz)]
        return {
            "sites": sites[:: rng.choice([1, -1])],
            "cell": (a + dx, 4, 4, 90, 90, 90),
        }

    variants = [
        *(make_variant(0.5, 0.004) for _ in range(150)),
        *(make_variant(0.3, 0.004) for _ in range(60)),
        *(make_variant(0.7, 0.035) for _ in range(90)),
        *(make_variant(0.5, 0, a=4 + 0.019 * step) for step in range(30)),
        *({"sites": [("Co", 0.004 * step, 0, 0)]} for step in (0, 2, 9)),
    ]
    rows = [
        make_structure(int(i), **variants[k])
        for k, i in enumerate(rng.permutation(len(variants)))
    ]
    families_df = find_near_duplicate_families(
        with_invalid_reason(table(spark, "structures", rows)), chunk_size=25
    )
    assert_rows_equal(
        families_df, graphs.near_duplicate_clusters(list(map(Structure, rows)))
    )


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 200_000, 10)
    filtered_df = prefilter_by_key(spark.range(200_000), keys_df, "id")
    assert keys_df.subtract(filtered_df).isEmpty() and filtered_df.count() < 20_100


def test_prefilter_stays_selective_at_load_factor_of_100_million_keys(
    spark, monkeypatch
):
    downscale_factor = 1000
    monkeypatch.setattr(
        prefilter,
        "MAX_BLOCKS",
        prefilter.get_bloom_block_count(100_000_000) // downscale_factor,
    )
    bloom = BloomFilter(spark.range(100_000_000 // downscale_factor), "id")
    assert bloom.n_blocks == prefilter.MAX_BLOCKS
    assert bloom.possible(spark.range(-100_000, 0)).count() < 1_000


@pytest.mark.parametrize("n_keys", [0, 100, 1000])
def test_prefilter_split_covers_all_rows_even_over_capacity(spark, monkeypatch, n_keys):
    monkeypatch.setattr(prefilter, "MAX_BLOCKS", 1)
    df = spark.range(2000).selectExpr("nullif(id, 0) AS id")
    keys_df = df.filter(f"coalesce(id, 0) < {n_keys}")
    bloom = BloomFilter(keys_df.union(keys_df), "id")
    assert (bloom.n_blocks is None) == (n_keys == 1000) and keys_df.subtract(
        bloom.possible(df)
    ).isEmpty()
    assert_rows_equal(
        bloom.possible(df).union(bloom.impossible(df)), collect_records(df)
    )


def test_tiled_join_returns_each_pair_once(spark):
    left, right = (
        spark.range(40).selectExpr(f"id AS {name}", "least(id, 5) AS key")
        for name in "ab"
    )
    assert_rows_equal(
        skew.join_in_tiles(left, right, "key", 4),
        collect_records(left.join(right, "key")),
    )


@pytest.mark.parametrize("max_broadcast_rows", [1, 100])
def test_positions_are_consecutive_across_ties_and_range_partitions(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    df = spark.range(900).selectExpr(
        "if(id % 3 = 0, id % 2, NULL) AS key", "if(id < 600, 7, id) AS value"
    )
    groups = {
        key: sorted(row.value for row in df.collect() if row.key == key)
        for key in (None, 0, 1)
    }
    expected = [
        (key, value, len(group), pos)
        for key, group in groups.items()
        for pos, value in enumerate(group)
    ]
    assert_rows_equal(with_positions(df, ["key"], ["value"]), expected)
