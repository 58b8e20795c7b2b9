import random
from hashlib import sha256

import pytest

from crystal_screen.llm import positional_index, queries
from crystal_screen.llm.decontamination import (
    find_contamination_in_index,
    find_contamination,
)
from crystal_screen.llm.positional_index import build_index, search, search_by_document
from crystal_screen.storage import materialize
from tests.llm import brute_force
from tests.support import assert_rows_equal, collect_records

BENCHMARK_SCHEMA = "item_id bigint, text string"


def test_benchmark_contamination_matches_reference(spark, corpus):
    benchmark = [
        (row["item_id"], brute_force.terms(row["text"]))
        for row in corpus.rows("benchmark")
    ]
    expected = []
    for doc_id, text in corpus.texts.items():
        n_words, hit_positions, item_ids = brute_force.contamination(text, benchmark)
        digest = sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert sum(row[-1] for row in expected) > 5
    assert_rows_equal(queries.benchmark_contamination(spark, corpus.folder), expected)


@pytest.fixture(scope="module")
def repetitive(documents):
    """Return texts, benchmark items and an index with tiny segments. The small vocabulary yields many near matches."""
    rng = random.Random(1)
    texts = [" ".join(rng.choices("aaabbcde", k=rng.randrange(40))) for _ in range(60)]
    items = [
        (item_id, " ".join(rng.choices("aabcdef", k=rng.randrange(3, 9))))
        for item_id in range(15)
    ]
    return texts, items, materialize(build_index(documents(texts), segment_bytes=200))


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_phrase_and_proximity_matches(spark, repetitive, slop):
    texts, items, index = repetitive
    rows = collect_records(
        find_contamination_in_index(
            index, spark.createDataFrame(items, BENCHMARK_SCHEMA), window=5, slop=slop
        )
    )
    assert len(rows) == len(texts)
    for row in rows:
        hit_positions = {
            pos for match in row.matches for pos in range(match["start"], match["end"])
        }
        expected = brute_force.contamination(
            texts[row.doc_id], [(n, text.split()) for n, text in items], 5, slop
        )
        assert (
            row.n_words,
            hit_positions,
            row.item_ids,
        ) == expected and row.n_hit == len(hit_positions)


def test_per_item_matches_are_independent_of_block_and_batch_size(
    spark, repetitive, monkeypatch
):
    texts, items, index = repetitive
    benchmark_df = spark.createDataFrame(items, BENCHMARK_SCHEMA).coalesce(1)
    matches = collect_records(search(index, benchmark_df, 4))
    doc_matches = collect_records(search_by_document(index, benchmark_df, 4))
    assert {
        (row.doc_id, row.item_id, pos)
        for row in matches
        for pos in range(row.start, row.end)
    } == {
        (doc_id, str(item_id), pos)
        for doc_id, text in enumerate(texts)
        for item_id, item_text in items
        for pos in brute_force.contamination(text, [(item_id, item_text.split())], 4)[1]
    }
    monkeypatch.setattr(positional_index, "PAIRS_AT_ONCE", 3)
    assert_rows_equal(search(index, benchmark_df, 4, block_bytes=60), matches)
    assert_rows_equal(
        search_by_document(index, benchmark_df, 4, block_bytes=60), doc_matches
    )


def test_word_shared_by_many_items_is_matched_once(spark, documents):
    texts = ["the cat " * 50_000, *["the dog and the cat"] * 300, "none"]
    items = [(n, "The") for n in range(1000)]
    result_df = find_contamination(
        documents(texts), spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    all_item_ids = sorted(map(str, range(1000)))
    expected = [
        (n, text.count("the"), all_item_ids * ("the" in text))
        for n, text in enumerate(texts)
    ]
    assert_rows_equal(result_df.select("doc_id", "n_hit", "item_ids"), expected)


def test_phrase_does_not_match_across_document_boundaries(spark, documents):
    docs_df = documents(["one two", "three four", "x two three"]).coalesce(1)
    result_df = find_contamination(
        docs_df, spark.createDataFrame([(1, "two three")], BENCHMARK_SCHEMA)
    )
    assert_rows_equal(result_df.select("doc_id", "n_hit"), [(0, 0), (1, 0), (2, 2)])


def test_empty_benchmark_reports_no_contamination(spark, documents):
    result_df = find_contamination(
        documents(["one two", None]), spark.createDataFrame([], BENCHMARK_SCHEMA)
    )
    assert_rows_equal(result_df, [(0, 2, 0, False, [], []), (1, 0, 0, False, [], [])])
