"""Prefilter a large table before a selective join, without shuffling it.

The build side's join keys are inserted into a split-block Bloom filter (Putze et al., WEA 2007): each key
hashes to a block of eight 64-bit words and sets one bit per word. Each block is a row, so building the filter
takes one aggregation and probing it takes one broadcast join. If the keys would saturate the largest
broadcastable filter, Parquet-backed tables are filtered with :mod:`row_masks` instead.
"""

import logging
import math
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, broadcast, expr

from crystal_screen.functions import sql
from crystal_screen.operators.row_masks import can_be_masked, build_mask_condition

_LOG = logging.getLogger(__name__)

# False positive rates at these three loads are about 0.02%, 4% and 45%, respectively.
KEYS_PER_BLOCK = 24
CROWDED_KEYS_PER_BLOCK = 68
MAX_KEYS_PER_BLOCK = 150
# A 128 MB filter, with a false positive rate of 0.7% at 100 million keys and 5% at 150 million.
MAX_BLOCKS = 2**21

_BIT_MASKS = {f"_word_{i}": f"1L << int((_hash >> {6 * i}) & 63)" for i in range(8)}
_ALL_BITS_SET = sql.all_of(
    f"({word} & ({bit})) != 0" for word, bit in _BIT_MASKS.items()
)


def get_bloom_block_count(n_keys: int) -> int | None:
    """Return the block count for ``n_keys``, or None if even the largest broadcastable filter is ineffective."""
    if n_keys > MAX_BLOCKS * MAX_KEYS_PER_BLOCK:
        return None
    return min(max(math.ceil(n_keys / KEYS_PER_BLOCK), 1), MAX_BLOCKS)


class BloomFilter:
    """A Bloom filter over the values of ``key`` (comma-separated SQL expressions) in ``build_df``.

    The keys are counted first to size the filter. There are no false negatives, even for null keys.
    Any number of keys is supported when probing a Parquet-backed DataFrame. For other DataFrames, if there
    are too many keys, nothing is broadcast and every row is treated as a possible match.
    """

    def __init__(self, build_df: DataFrame, key: str):
        self._key = key
        hashes = build_df.selectExpr(f"xxhash64({key}) AS _hash")
        if (n_keys := hashes.count()) > MAX_BLOCKS * KEYS_PER_BLOCK:
            (n_keys,) = hashes.select(approx_count_distinct("_hash")).first()
        self.n_blocks = get_bloom_block_count(n_keys)
        self._is_crowded = n_keys > MAX_BLOCKS * CROWDED_KEYS_PER_BLOCK
        self._is_marked = cache(
            lambda probe_df: build_mask_condition(probe_df, build_df, key)
        )
        if self.n_blocks:
            word_aggs = {word: f"bit_or({bit})" for word, bit in _BIT_MASKS.items()}
            self._blocks = sql.aggregate(
                sql.add(hashes, _block=self._block()), ["_block"], **word_aggs
            )

    def possible(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key may match. Follow with an exact join to remove false positives."""
        if self._is_crowded and can_be_masked(df):
            return df.filter(self._is_marked(df))
        if self.n_blocks:
            return self._probe(df, "inner", _ALL_BITS_SET)
        _LOG.warning(
            "There are too many keys to filter rows that are not stored; all go on to the join."
        )
        return df

    def impossible(self, df: DataFrame) -> DataFrame:
        """Return the rows that cannot match: the exact complement of :meth:`possible` on the same table."""
        if self._is_crowded and can_be_masked(df):
            return df.filter(~self._is_marked(df))
        return (
            self._probe(df, "left", f"_block IS NULL OR NOT {_ALL_BITS_SET}")
            if self.n_blocks
            else df.limit(0)
        )

    def _block(self) -> str:
        return f"pmod(xxhash64(_hash), {self.n_blocks})"

    def _probe(self, df: DataFrame, how: str, condition: str) -> DataFrame:
        hashed = df.selectExpr("*", f"xxhash64({self._key}) AS _hash")
        joined = hashed.join(
            broadcast(self._blocks), expr(f"{self._block()} = _block"), how
        )
        return joined.filter(condition).drop("_hash", *self._blocks.columns)


def prefilter_by_key(probe_df: DataFrame, build_df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose ``key`` may be in ``build_df``. Follow with an exact join to remove false positives."""
    return BloomFilter(build_df, key).possible(probe_df)
