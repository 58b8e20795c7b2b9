"""Shared helpers for operators that process a table of documents."""

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from crystal_screen.kernels.ragged import lengths_to_offsets
from crystal_screen.llm.words import (
    BATCH_BYTES,
    portions,
    strings_from_offsets,
    to_utf8_buffer,
    extract_words,
)
from crystal_screen.operators.prefilter import BloomFilter

# Composite key that distinguishes rows with null or duplicate ids. Rows with the same id and text share a key.
ROW_KEY = (
    "named_struct('doc_id', bigint(doc_id), 'text_hash', xxhash64(coalesce(text, '')))"
)
# Word counting benefits from larger batches than other operations do.
COUNT_BATCH_BYTES = 2**23
# A key with more rows than this is salted in joins.
HOT_KEY_ROWS = 500
MAX_BROADCAST_IDS = 1_000_000


def select_texts(docs_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and any extra SQL expressions, replacing null text with an empty string.

    Invalid UTF-8 bytes become the Unicode replacement character.
    """
    return docs_df.selectExpr(
        "bigint(doc_id) AS doc_id",
        "coalesce(make_valid_utf8(text), '') AS text",
        *extra_exprs,
    )


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to Arrow batches with up to ``max_bytes`` of ``text``; it returns a dict of output columns."""

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch(func(batch)) for batch in portions(batches, max_bytes))

    return df.mapInArrow(map_partition, schema)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size value with cloudpickle, since executors may not have its class definition."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def sum_by_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of ``values``, with segment lengths given by ``counts``."""
    sums = np.zeros(len(counts), np.result_type(values, np.int64))
    sums[counts > 0] = np.add.reduceat(
        values, (counts.cumsum() - counts)[counts > 0], dtype=sums.dtype
    )
    return sums


def pack_runs(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Pack each segment of numbers into a binary value, which Spark transfers much faster than an array."""
    return strings_from_offsets(
        values, values.itemsize * lengths_to_offsets(lengths)
    ).view(pa.binary())


def unpack_runs(packed: pa.BinaryArray, dtype: type) -> np.ndarray:
    return np.frombuffer(to_utf8_buffer(packed)[0], dtype)


def word_counts(texts_df: DataFrame) -> DataFrame:
    """Return each lower-cased, whitespace-delimited ``word`` with its occurrence count ``n``."""

    def count_words(batch: pa.RecordBatch) -> dict:
        words, counts = extract_words(batch["text"])[0].value_counts().flatten()
        return {"word": words, "n": counts}

    partial_df = map_text_batches(
        texts_df.select("text"), count_words, "word string, n bigint", COUNT_BATCH_BYTES
    )
    return partial_df.groupBy("word").agg(F.sum("n").alias("n"))


def anti_join_ids(
    docs_df: DataFrame,
    rejected_df: DataFrame,
    max_broadcast_ids: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in the materialized ``rejected_df``, using a null-safe anti join.

    If there are too many ids to broadcast, a Bloom filter limits the shuffle to rows that might match.
    """
    key_expr = "named_struct('doc_id', bigint(doc_id)) AS key"
    keyed_df = docs_df.selectExpr(key_expr, "struct(*) AS row")
    ids_df = rejected_df.selectExpr(key_expr)
    if ids_df.count() <= max_broadcast_ids:
        return keyed_df.join(broadcast(ids_df), "key", "left_anti").select("row.*")
    bloom_filter = BloomFilter(ids_df, "key")
    false_positives_df = bloom_filter.possible(keyed_df).join(
        ids_df.distinct(), "key", "left_anti"
    )
    return bloom_filter.impossible(keyed_df).union(false_positives_df).select("row.*")
