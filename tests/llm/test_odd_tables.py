"""Test every operator with empty tables, nulls, duplicate rows and column names that collide with its internal columns."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from crystal_screen.llm import queries
from crystal_screen.llm.class_model import score_texts, train_class_model
from crystal_screen.llm.corpus import anti_join_ids
from crystal_screen.llm.decontamination import drop_contaminated, find_contamination
from crystal_screen.llm.line_dedup import drop_duplicate_lines
from crystal_screen.llm.mixing import mix_sources, compute_source_rates
from crystal_screen.llm.personal_data import find_personal_data, mask_personal_data
from crystal_screen.llm.quality import fit_language_profiles, evaluate_quality
from crystal_screen.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from crystal_screen.llm.token_store import write_tokens
from crystal_screen.llm.toxicity import (
    INTERCEPT,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
)
from crystal_screen.storage import materialize
from tests.support import assert_rows_equal

# The email address is synthetic.
ROWS = [
    (2, "a b"),
    (2, "a b"),
    (2, "c"),
    (None, "a b"),
    (None, "x@example.org"),
    (1, None),
    (3, ""),
]
CONFLICTING_COLUMNS = "key row rank draw rate size score n word fingerprint leader removed place rejected_id _salt a.b".split()


@pytest.fixture(scope="module")
def docs(spark):
    null_columns = {
        "lang": lit(None).cast("string"),
        "source": lit(None).cast("string"),
    }
    df = spark.createDataFrame(ROWS, "doc_id bigint, text string").coalesce(2)
    return materialize(
        df.withColumns(null_columns | {name: lit(name) for name in CONFLICTING_COLUMNS})
    )


def assert_rows_preserved(result, docs, expected):
    """Assert that the result has the expected IDs and texts, with all other columns unchanged."""
    assert result.columns == docs.columns
    assert_rows_equal(
        result.collect(), [(*row, None, None, *CONFLICTING_COLUMNS) for row in expected]
    )


def pair_with_doc_ids(*values):
    return [(doc_id, value) for (doc_id, _), value in zip(ROWS, values, strict=True)]


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.personal_data_spans,
        queries.simhash_groups,
        queries.token_files,
        queries.toxicity_scores,
        queries.url_verdicts,
        queries.quality_verdicts,
        queries.deduplicated_lines,
        queries.source_mixture,
        queries.language_model_scores,
        corpus_pipeline.run,
    ],
)
def test_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus.folder).collect() == []


def test_decontamination(spark, docs):
    benchmark = spark.createDataFrame(
        [("q", "C", 0)], "item_id string, text string, term int"
    )
    assert_rows_equal(
        find_contamination(docs, benchmark).select("doc_id", "n_hit"),
        pair_with_doc_ids(0, 0, 1, 0, 0, 0, 0),
    )
    assert_rows_preserved(drop_contaminated(docs, benchmark), docs, ROWS[3:])


def test_anti_join_removes_ids_when_broadcast_limit_is_exceeded(spark, docs):
    rejected_ids = spark.createDataFrame([(None,), (3,), (3,), (9,)], "doc_id int")
    assert_rows_preserved(
        anti_join_ids(docs, rejected_ids, max_broadcast_ids=1),
        docs,
        [*ROWS[:3], ROWS[5]],
    )


def test_personal_data(docs):
    assert_rows_equal(
        find_personal_data(docs).selectExpr("doc_id", "size(spans) AS n"),
        pair_with_doc_ids(0, 0, 0, 0, 1, 0, 0),
    )
    assert_rows_preserved(
        mask_personal_data(docs), docs, [*ROWS[:4], (None, "<EMAIL>"), *ROWS[5:]]
    )


def test_simhash(docs):
    assert_rows_equal(
        find_near_duplicate_groups(docs).drop("fingerprint"),
        pair_with_doc_ids(2, 2, 2, 2, None, 1, 1),
    )
    assert_rows_preserved(drop_near_duplicates(docs), docs, [*ROWS[1:3], *ROWS[4:6]])


def test_token_files(docs, tmp_path):
    rows = (
        write_tokens(docs, str(tmp_path), queries.get_tokenizer_path(), 2)
        .documents()
        .orderBy("start")
        .collect()
    )
    assert [row.doc_id for row in rows] == [None, None, 1, 2, 2, 2, 3] and rows[
        2
    ].ids == rows[6].ids == [2]


def test_toxicity(docs):
    model = ToxicityModel(np.array([INTERCEPT]), np.array([0.0]))
    assert_rows_equal(score_toxicity(docs, model), pair_with_doc_ids(*[0.5] * 7))
    assert_rows_preserved(drop_toxic(docs, model), docs, ROWS)


def test_quality(docs):
    rejected_df = evaluate_quality(docs, fit_language_profiles(docs)).filter("NOT kept")
    assert_rows_equal(
        rejected_df.select("doc_id", "n_words"), pair_with_doc_ids(2, 2, 1, 2, 1, 0, 0)
    )


def test_line_dedup(docs):
    deduplicated_df = drop_duplicate_lines(docs.withColumn("removed_lines", lit(0)))
    assert_rows_preserved(
        deduplicated_df.drop("removed_lines"), docs, [(2, ""), (2, ""), *ROWS[2:]]
    )


def test_mixing(docs):
    mixed_df = mix_sources(
        docs.withColumn("copy_no", lit(0)), compute_source_rates(docs, epochs=30)
    )
    assert_rows_preserved(
        mixed_df.filter("copy_no = 1").drop("copy_no", "shuffle_key"), docs, ROWS
    )


def test_class_model(docs):
    trained_counts = score_texts(docs, train_class_model(docs)).select(
        "doc_id", "n_known"
    )
    assert_rows_equal(trained_counts, pair_with_doc_ids(3, 3, 2, 3, 2, 1, 1))
    untrained_counts = (
        score_texts(docs, train_class_model(docs.limit(0)))
        .filter("score < 0")
        .select("doc_id", "n_known")
    )
    assert_rows_equal(untrained_counts, pair_with_doc_ids(*[0] * 7))


def test_invalid_utf8_byte_counts_as_one_character(spark):
    # The text deliberately contains invalid UTF-8.
    malformed_df = spark.sql(
        "SELECT 1L AS doc_id, string(X'FF') || ' x@example.org' AS text, 'en' AS lang"
    )
    assert_rows_equal(
        find_personal_data(malformed_df).selectExpr("inline(spans)"), [("email", 2, 15)]
    )
    assert_rows_equal(
        evaluate_quality(malformed_df, {}).select("n_words", "word_chars"), [(2, 14)]
    )


def test_pipeline_stages(spark, corpus, docs):
    filtered_df = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        filtered_df = materialize(stage(spark, filtered_df, corpus.folder))
    assert_rows_preserved(filtered_df, docs, [*ROWS[1:3], *ROWS[4:6]])
    mixed_df = materialize(corpus_pipeline.mix(spark, docs, corpus.folder))
    assert mixed_df.columns == docs.columns
    assert (
        corpus_pipeline.encode(spark, mixed_df, corpus.folder).count()
        == mixed_df.count()
    )
