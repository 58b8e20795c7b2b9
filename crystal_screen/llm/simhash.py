"""Near-duplicate document detection with SimHash (Charikar, STOC 2002)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from crystal_screen.functions import sql
from crystal_screen.llm.corpus import (
    HOT_KEY_ROWS,
    ROW_KEY,
    map_text_batches,
    select_texts,
)
from crystal_screen.llm.hamming_join import find_hamming_edges
from crystal_screen.llm.words import (
    Words,
    split_long_texts,
    is_run_start,
    to_utf8_buffer,
)
from crystal_screen.operators.components import connected_components
from crystal_screen.operators.ordering import top_per_group
from crystal_screen.operators.prefilter import BloomFilter
from crystal_screen.operators.skew import salted_join
from crystal_screen.storage import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its shingle hashes, or zero if it has no words.

    Words are whitespace-delimited, with ASCII letters lowercased. A shingle is a word n-gram joined by spaces
    and hashed with XXH64. Repeated shingles count each time, and a text shorter than a shingle forms a single one.
    """
    votes = sum(
        _compute_bit_votes(chunk, shingle_words)
        for chunk in split_long_texts(texts, overlap=shingle_words - 1)
    )
    return np.packbits(votes > 0, axis=1, bitorder="little").view("<i8")[:, 0]


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and ``component_id`` is
    the minimum id in the connected component. Bits with a tied vote are zero. Null texts and texts without
    words have fingerprint zero and so form one group. Very long texts are hashed in chunks without truncation.
    Rows with a null or duplicate id are preserved, and a group with only null ids has a null ``component_id``.
    Other columns are ignored regardless of name, and empty input yields an empty result.
    """
    grouped = _with_group_representatives(docs, shingle_words, max_distance)
    return grouped.selectExpr(
        "key.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from :func:`find_near_duplicate_groups`, with all columns regardless of name.

    The row with the minimum id is kept, with nulls last and ties broken by text hash. Exact duplicate rows
    collapse to one. Only the texts of rows that may be dropped are shuffled.
    """
    grouped = _with_group_representatives(docs, shingle_words, max_distance)
    duplicate_stats = sql.aggregate(
        grouped, ["key"], n="count(*)", loses="bool_or(key != leader)"
    ).filter("loses OR n > 1")
    # A string key needs no cast in the join, so the join can reuse the shuffle from the ranking step.
    duplicate_keys = materialize(
        duplicate_stats.selectExpr("string(key) AS key", "loses")
    )
    keyed_docs = docs.selectExpr(f"string({ROW_KEY}) AS key", "struct(*) AS row")
    bloom_filter = BloomFilter(duplicate_keys, "key")
    candidates = top_per_group(
        bloom_filter.possible(keyed_docs), ["key"], ["key"], 1
    ).join(duplicate_keys, "key", "left")
    return (
        bloom_filter.impossible(keyed_docs)
        .select("row.*")
        .union(candidates.filter("loses IS NOT TRUE").select("row.*"))
    )


def _compute_bit_votes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Return, per text and bit, the number of shingle hashes with the bit set minus the number with it unset."""
    words = Words.of(texts)
    hash_fn = xxhash.xxh64_intdigest
    buffer, offsets = to_utf8_buffer(
        pc.binary_join_element_wise(words.strings(), "", " ")
    )
    text_idx, first_word, lengths = words.windows(shingle_words)
    byte_ranges = zip(
        offsets[first_word].tolist(), (offsets[first_word + lengths] - 1).tolist()
    )
    hashes = np.array(
        [hash_fn(buffer[start:end], SEED) for start, end in byte_ranges], np.uint64
    ).view(np.int64)
    text_starts = np.flatnonzero(is_run_start(text_idx))
    n_shingles = np.diff(text_starts, append=len(text_idx))
    votes = np.zeros((len(texts), 64), np.int64)
    for bit in range(64):
        votes[text_idx[text_starts], bit] = (
            2 * np.add.reduceat(hashes >> bit & 1, text_starts) - n_shingles
        )
    return votes


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, and the key of its group's representative as ``leader``.

    Fingerprints are deduplicated before the search, so its cost depends on the number of distinct
    fingerprints rather than on group size.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        return {
            "key": batch["key"],
            "fingerprint": fingerprints(batch["text"], shingle_words),
        }

    schema = "key struct<doc_id bigint, text_hash bigint>, fingerprint bigint"
    doc_fingerprints = materialize(
        map_text_batches(
            select_texts(docs, f"{ROW_KEY} AS key"), fingerprint_batch, schema
        )
    )
    distinct_fingerprints = materialize(
        sql.aggregate(
            doc_fingerprints,
            ["fingerprint"],
            least="min(struct(key.doc_id IS NULL, key))",
        )
    )
    parents = connected_components(
        find_hamming_edges(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    components = sql.add(
        distinct_fingerprints.join(parents, "fingerprint", "left"),
        root="coalesce(parent, fingerprint)",
    )
    components = materialize(components.drop("parent"))
    representatives = sql.aggregate(components, ["root"], leader="min(least).key")
    with_representatives = salted_join(
        components.drop("least"), representatives, ["root"], hot_key_rows=HOT_KEY_ROWS
    )
    return salted_join(
        doc_fingerprints,
        with_representatives.drop("root"),
        ["fingerprint"],
        hot_key_rows=HOT_KEY_ROWS,
    )
