"""Tests for filtering a stored table when the key set is too large for a broadcast filter. All data is synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import PythonException

from crystal_screen.operators import prefilter, row_masks
from crystal_screen.operators.prefilter import BloomFilter, prefilter_by_key
from crystal_screen.plans import failures
from crystal_screen.storage import materialize, get_checkpoint_root, write_table
from tests.support import assert_rows_equal, collect_records


@pytest.fixture
def crowded(monkeypatch):
    """Lower the limits so that a few dozen keys saturate the Bloom filter and each file has several masks."""
    monkeypatch.setattr(prefilter, "MAX_BLOCKS", 1)
    monkeypatch.setattr(row_masks, "ROWS_PER_MASK", 512)


def test_masks_split_table_exactly_with_hot_and_null_keys(spark, tmp_path, crowded):
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 100 != 1 THEN id END AS hash"
    df = spark.range(18_000, numPartitions=3).selectExpr(
        "id AS slot", key_expr, "id % 2 AS stretch", "1 AS _metadata"
    )
    stored_df = write_table(df, f"{tmp_path}/odd name %20", "stretch")
    keys = {None, *range(0, 30_000, 7)}
    bloom = BloomFilter(spark.createDataFrame(zip([*keys] * 2), "hash bigint"), "hash")
    all_rows = sorted(stored_df.collect())
    assert sorted(bloom.possible(stored_df).collect()) == [
        row for row in all_rows if row.hash in keys
    ]
    assert sorted(bloom.impossible(stored_df).collect()) == [
        row for row in all_rows if row.hash not in keys
    ]
    assert (
        "Exchange"
        not in bloom.possible(stored_df)._jdf.queryExecution().executedPlan().toString()
    )


def test_exploded_rows_share_mask_of_source_row(spark, crowded):
    exploded_df = (
        materialize(spark.range(1000))
        .filter("id >= 10")
        .selectExpr("explode(array(id, -id)) AS key")
    )
    filtered_df = prefilter_by_key(exploded_df, spark.range(300).toDF("key"), "key")
    assert_rows_equal(
        filtered_df, [(sign * key,) for key in range(10, 300) for sign in (1, -1)]
    )
    assert prefilter_by_key(
        exploded_df.filter("key > 5000"), spark.range(300).toDF("key"), "key"
    ).isEmpty()


def test_masking_requires_parquet_row_index(spark, tmp_path):
    df = materialize(spark.range(10))
    df.write.json(f"{tmp_path}/json")
    json_df = spark.read.schema(df.schema).json(f"{tmp_path}/json")
    mapped_df = df.mapInArrow(lambda batches: batches, df.schema)
    derived_dfs = [
        df.distinct(),
        df.union(df),
        df.join(df, "id"),
        df.limit(3),
        mapped_df,
    ]
    assert row_masks.can_be_masked(df.filter("id > 3").selectExpr("id + 1 AS next"))
    assert not any(
        map(row_masks.can_be_masked, [spark.range(10), json_df, *derived_dfs])
    )


def test_corrupt_mask_fails_job_instead_of_dropping_rows(spark, crowded):
    checkpoint_root = Path(get_checkpoint_root(spark))
    existing_masks = set(checkpoint_root.glob("masks-*/*.mask"))
    filtered_df = prefilter_by_key(
        materialize(spark.range(400, numPartitions=1)), spark.range(300), "id"
    )
    (mask_path,) = set(checkpoint_root.glob("masks-*/*.mask")) - existing_masks
    mask_path.write_bytes(mask_path.read_bytes()[:8])
    with pytest.raises(PythonException):
        filtered_df.collect()


@pytest.mark.parametrize(
    "query",
    [
        failures.compare_error_batches,
        failures.retry_candidates,
        failures.reprocess_results,
    ],
)
def test_error_history_results_are_unchanged_by_row_mask_fallback(
    spark, run, request, monkeypatch, query
):
    checkpoint_root = Path(get_checkpoint_root(spark))
    expected = collect_records(run(query))
    existing_mask_dirs = set(checkpoint_root.glob("masks-*"))
    request.getfixturevalue("crowded")
    monkeypatch.setattr(prefilter, "CROWDED_KEYS_PER_BLOCK", 0)
    assert_rows_equal(run(query), expected)
    assert set(checkpoint_root.glob("masks-*")) > existing_mask_dirs
