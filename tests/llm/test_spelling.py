"""Compare the FM-index and sharded search with brute-force edit enumeration. All words are synthetic."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from crystal_screen.llm import spelling
from crystal_screen.llm.fm_index import (
    LEFT,
    RIGHT,
    SearchBatch,
    VocabularyIndex,
    find_near_pairs,
    suffix_array,
)
from crystal_screen.llm.spelling import group_spellings, find_spelling_variants
from crystal_screen.storage import materialize
from tests.llm import brute_force
from tests.support import assert_rows_equal

VOCABULARIES = st.lists(
    st.text("abé😀", min_size=1, max_size=5), unique=True, max_size=60
)


def make_word_counts_df(spark, counts):
    return spark.createDataFrame(
        list(counts.items()), "word string, n bigint"
    ).coalesce(2)


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=40), st.integers(1, 9))
def test_suffix_array(symbols, repeats):
    text = symbols * repeats
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@settings(deadline=None)
@given(VOCABULARIES.filter(len), st.randoms())
def test_bidirectional_extension_updates_forward_and_reverse_intervals(words, rng):
    index = VocabularyIndex(pa.array(words))
    text = index.text.tolist()
    word_id = rng.randrange(len(words))
    low = high = index.starts[word_id] + rng.randrange(index.lengths[word_id])
    directions = [LEFT] * (low - index.starts[word_id] + 1) + [RIGHT] * (
        index.starts[word_id] + index.lengths[word_id] - low
    )
    rng.shuffle(directions)
    match = index.empty_matches(1)
    for direction in [RIGHT, *directions]:
        low, high = low - (direction == LEFT), high + (direction == RIGHT)
        match = index.extend(
            match, index.text[[low if direction == LEFT else high - 1]], direction
        )
        for first_rank, step in ((match.forward, 1), (match.reverse, -1)):
            prefixes = sorted(
                text[::step][start:][: high - low] for start in range(len(text))
            )
            pattern = text[low:high][::step]
            assert (first_rank[0], match.size[0]) == (
                prefixes.index(pattern),
                prefixes.count(pattern),
            )


@settings(deadline=None)
@given(VOCABULARIES, st.integers(0, 5), st.integers(0, 5))
def test_searches_covering_all_edit_positions_find_each_pair_once(
    words, first_split, width
):
    ranges = [
        (0, first_split),
        (first_split, first_split + width),
        (first_split + width, 20),
    ]
    rows = [
        (word_id, deletes, *span)
        for word_id, deletes, span in product(range(len(words)), (0, 1), ranges)
    ]
    word_ids, deletes, low, high = np.array(rows, np.int64).reshape(-1, 4).T
    pairs = find_near_pairs(
        VocabularyIndex(pa.array(words, pa.string())),
        SearchBatch(word_ids, deletes == 1, low, high),
    )
    actual = [sorted((words[a], words[b])) for chunk in pairs for a, b in zip(*chunk)]
    expected = [
        [a, b]
        for a in words
        for b in words
        if a < b and brute_force.edit_distance(a, b) == 1
    ]
    assert sorted(actual) == sorted(expected)


def test_canonical_forms_resolve_ties_and_chains(spark):
    chain_counts = {"abcdefgh"[:size] + "z": 10 ** (size - 1) for size in range(1, 9)}
    tie_counts = {
        "mississippi": 2,
        "missisxippi": 20,
        "missiséippi": 20,
        "misissippi": 19,
    }
    words = make_word_counts_df(
        spark, chain_counts | tie_counts | {"lonely": 3, "": 9}
    ).union(make_word_counts_df(spark, {None: 5, "lonely": 4}))
    result = group_spellings(words.withColumn("form", lit("x"))).collect()
    assert_rows_equal(
        result, brute_force.spelling_groups(chain_counts | tie_counts | {"lonely": 7})
    )
    rows_by_word = {row.word: row for row in result}
    assert (
        rows_by_word["az"].root == "abcdefghz"
        and rows_by_word["mississippi"].form == "missisxippi"
    )


def test_skewed_prefix_is_split_across_shards(spark):
    rng = random.Random(0)
    suffixes = (
        "".join(letters) for size in (5, 6) for letters in product("abc", repeat=size)
    )
    counts = {"sharedhalf" + suffix: rng.choice([2, 3, 30, 400]) for suffix in suffixes}
    words = materialize(make_word_counts_df(spark, counts))
    assert_rows_equal(
        group_spellings(words, shard_letters=1000), brute_force.spelling_groups(counts)
    )
    shard_sizes = (
        spelling._assign_shards(words, 1000, materialize)
        .groupBy("shard")
        .agg(F.sum(length("word")))
    )
    assert max(shard_size for _, shard_size in shard_sizes.collect()) <= 3000


def test_edge_case_documents(spark):
    long_word = "".join(random.Random(1).choices("abc", k=3000))
    texts = [
        None,
        "",
        "ÉCOLIERS écoliers Écoliers×écolier-spelling SPELLING,speling\nspeling 漢字spellings shorter"
        * 2,
        " ".join([long_word, long_word[1:], long_word[:-1] + "x", "y" * 2_000_000] * 2),
        "spelling " * 500_000,
    ]
    rows = [*enumerate(texts), (2, texts[2]), (None, "misspelt misspelt")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumns(
        {"word": lit(1), "run": lit(1)}
    )
    counts = Counter(
        run
        for _, text in rows
        for run in brute_force.extract_letter_runs(text)
        if len(run) >= 7
    )
    assert_rows_equal(
        find_spelling_variants(docs),
        brute_force.spelling_groups({word: n for word, n in counts.items() if n > 1}),
    )
    assert find_spelling_variants(docs.limit(0)).collect() == []


def test_rejects_frequency_ratio_of_one(spark):
    with pytest.raises(ValueError, match="circles"):
        group_spellings(make_word_counts_df(spark, {"word": 1}), ratio=1)
