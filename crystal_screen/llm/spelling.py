"""Spelling variant grouping: map each rare word to a much more frequent word at edit distance 1.

Two words at edit distance 1 have one half in common. Each word therefore generates searches that
match one half exactly and allow the edit in the other; :mod:`fm_index` runs them.

The vocabulary is too large for a single index. A search can only match words that share its exact-match
part, so searches and words are hash-partitioned into shards on that part, and each shard indexes its
own words. When many words share a half, the other half is split recursively until no shard is
oversized. Every pair is still found exactly once.
"""

import math
import string
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from crystal_screen.functions import sql
from crystal_screen.llm.corpus import HOT_KEY_ROWS, select_texts
from crystal_screen.llm.fm_index import SearchBatch, VocabularyIndex, find_near_pairs
from crystal_screen.operators.skew import join_summary, salted_join
from crystal_screen.storage import StoreFn, materialize, scratch_tables

LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 7
MIN_COUNT = 2
RATIO = 10
SHARD_LETTERS = 2**18

# A shard is oversized above this multiple of the target size. Each word's weight is capped at a small
# fraction of that, because bisecting the searches of one very long word would only replicate it.
_DENSE_BUCKET_THRESHOLD = 3
_MIN_DENSE_BUCKET_WORDS = 16
_NEIGHBOURS_SCHEMA = "word string, n_near bigint, best string, best_n bigint"


def extract_word_occurrences(
    docs: DataFrame, min_length: int = MIN_LENGTH, letters: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters, with ASCII lowercased.

    ``letters`` is the body of a regex character class. Texts are never truncated. Null and empty texts yield
    no words, duplicate rows are counted each time, and other columns are ignored regardless of name.
    """
    matches_expr = f"regexp_extract_all(text, {sql.text(f'[{letters}]{{{max(min_length, 1)},}}+')}, 0)"
    ascii_lower_expr = (
        f"translate(run, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    word_expr = (
        f"if(octet_length(run) = length(run), lower(run), {ascii_lower_expr}) AS word"
    )
    return (
        select_texts(docs)
        .selectExpr("doc_id", f"explode({matches_expr}) AS run")
        .selectExpr("doc_id", word_expr)
    )


def build_vocabulary(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return each distinct ``word`` that meets ``min_length`` and ``min_count``, with its occurrence count ``n``."""
    long_words = occurrences.filter(f"length(word) >= {max(min_length, 1)}")
    return sql.aggregate(long_words, ["word"], n="count(*)").filter(f"n >= {min_count}")


def group_spellings(
    vocabulary: DataFrame, ratio: float = RATIO, shard_letters: int = SHARD_LETTERS
) -> DataFrame:
    """Return ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each word from :func:`build_vocabulary`.

    ``n_near`` counts the neighbors at Levenshtein distance exactly 1. The most frequent neighbor, with ties
    broken by code point order, is the ``form`` if its count ``form_n`` is at least ``ratio`` times the word's
    count; otherwise both are null. ``root`` is the end of the chain of forms. Null and empty words are
    dropped, counts of duplicate words are summed, other columns are ignored, and empty input yields an
    empty result. ``shard_letters`` affects only the partitioning, not the result.
    """
    if ratio <= 1:
        raise ValueError("The ratio must exceed 1, or forms could lead in circles.")
    word_counts = sql.aggregate(
        vocabulary.filter("word != '' AND n > 0"), ["word"], n="bigint(sum(n))"
    )
    with scratch_tables() as store:
        word_counts = store(word_counts)
        shard_neighbors = (
            _assign_shards(word_counts, shard_letters, store)
            .groupBy("shard")
            .applyInArrow(_search_shard, _NEIGHBOURS_SCHEMA)
        )
        neighbors = sql.aggregate(
            shard_neighbors,
            ["word"],
            n_near="sum(n_near)",
            best="min(struct(-best_n, best, best_n))",
        )
        meets_ratio = f"best.best_n >= n * {sql.double(ratio)}"
        word_forms = materialize(
            word_counts.join(neighbors.hint("merge"), "word", "left").selectExpr(
                "word",
                f"if({meets_ratio}, best.best, NULL) AS form",
                "n",
                "coalesce(n_near, 0) AS n_near",
                f"if({meets_ratio}, best.best_n, NULL) AS form_n",
            )
        )
    with_roots = salted_join(
        word_forms,
        _resolve_form_roots(word_forms).hint("merge"),
        ["form"],
        hot_key_rows=HOT_KEY_ROWS,
    )
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, form, word) AS root", "n", "n_near", "form_n"
    )


def find_spelling_variants(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    ratio: float = RATIO,
) -> DataFrame:
    """Build the vocabulary of ``docs`` and apply :func:`group_spellings` to it."""
    return group_spellings(
        build_vocabulary(
            extract_word_occurrences(docs, min_length), min_length, min_count
        ),
        ratio,
    )


def _bisect_searches(searches: DataFrame) -> DataFrame:
    """Split each search's allowed edit range in half, and hash the part that must match exactly as ``exact``.

    Positions index the shorter word of a pair. The last is just past its end, where only the longer word has a letter.
    """
    midpoint_expr = "int((low + high) DIV 2)"
    ranges_expr = f"array(struct(low, {midpoint_expr} AS high), struct({midpoint_expr} AS low, high))"
    halves = searches.selectExpr(
        "word", "n", "deletes", f"inline({ranges_expr})"
    ).filter("low < high")
    match_key_exprs = "length(word) - int(deletes), low, high, left(word, low), substring(word, high + 1 + int(deletes))"
    return sql.add(halves, exact=f"xxhash64({match_key_exprs})")


def _assign_shards(
    word_counts: DataFrame, shard_letters: int, store: StoreFn
) -> DataFrame:
    """Generate the searches for all words and assign each to the ``shard`` that holds all its possible matches."""
    search_types = word_counts.selectExpr(
        "word", "n", "explode(array(false, true)) AS deletes"
    )
    searches = _bisect_searches(
        sql.add(search_types, low="0", high="length(word) - int(deletes) + 1")
    )
    weight_expr = f"if(high - low > 1, least(length(word), {-(-shard_letters // _MIN_DENSE_BUCKET_WORDS)}), 0)"
    (n_letters,) = word_counts.selectExpr("4 * coalesce(sum(length(word)), 0)").first()
    finalized_dfs, shard_offset = [], 0
    while True:
        n_shards = max(
            math.ceil(n_letters / shard_letters),
            word_counts.sparkSession.sparkContext.defaultParallelism,
        )
        sharded = sql.add(searches, shard=f"{shard_offset} + pmod(exact, {n_shards})")
        shard_loads = sql.aggregate(
            sharded, ["shard"], load=f"sum({weight_expr})", letters="sum(length(word))"
        )
        oversized_shards = store(
            shard_loads.filter(f"load > {_DENSE_BUCKET_THRESHOLD * shard_letters}")
        )
        (n_letters,) = oversized_shards.selectExpr("2 * sum(letters)").first()
        if not n_letters:
            return reduce(DataFrame.unionByName, finalized_dfs, sharded)
        finalized_dfs.append(
            join_summary(sharded, oversized_shards, ["shard"], "left_anti")
        )
        searches = _bisect_searches(
            store(join_summary(sharded, oversized_shards, ["shard"], "left_semi"))
        )
        shard_offset += n_shards


def _search_shard(rows: pa.Table) -> pa.Table:
    """Return the neighbor count and most frequent neighbor (``best``) of each word with neighbors in this shard."""
    _, bucket_ids, bucket_sizes = np.unique(
        rows["exact"].to_numpy(), return_inverse=True, return_counts=True
    )
    # Skip singleton buckets: a match requires another word with the same exact-match part.
    rows = rows.filter(bucket_sizes[bucket_ids] > 1)
    # Sort so that the best neighbor is the one with the lowest index.
    vocabulary = (
        rows.group_by(["word", "n"])
        .aggregate([])
        .sort_by([("n", "descending"), ("word", "ascending")])
    )
    words, counts = (vocabulary[name].combine_chunks() for name in ("word", "n"))
    n_near = np.zeros(len(words), np.int64)
    best_idx = np.full(len(words), len(words))
    columns = (
        pc.index_in(rows["word"], words),
        rows["deletes"],
        rows["low"],
        rows["high"],
    )
    for pair in find_near_pairs(
        VocabularyIndex(words), SearchBatch(*(column.to_numpy() for column in columns))
    ):
        for word_idx, neighbor_idx in (pair, pair[::-1]):
            np.add.at(n_near, word_idx, 1)
            np.minimum.at(best_idx, word_idx, neighbor_idx)
    matched_idx = np.flatnonzero(n_near)
    best_idx = best_idx[matched_idx]
    return pa.table(
        {
            "word": words.take(matched_idx),
            "n_near": n_near[matched_idx],
            "best": words.take(best_idx),
            "best_n": counts.take(best_idx),
        }
    )


def _resolve_form_roots(word_forms: DataFrame) -> DataFrame:
    """Find the ``root`` of each ``form`` that itself has a form, by pointer jumping (each pass doubles the hops)."""
    forms = word_forms.select("form").dropna().distinct().hint("merge")
    pointers = (
        word_forms.selectExpr("word AS form", "form AS root")
        .dropna()
        .join(forms, "form", "left_semi")
    )
    pointers = materialize(pointers)
    while True:
        next_hops = pointers.selectExpr("form AS root", "root AS further").hint("merge")
        joined = materialize(
            salted_join(pointers, next_hops, ["root"], hot_key_rows=HOT_KEY_ROWS)
        )
        if joined.filter("further IS NOT NULL").isEmpty():
            return pointers
        pointers = joined.selectExpr("form", "coalesce(further, root) AS root")
