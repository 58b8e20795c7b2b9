"""Detect benchmark contamination in training documents using a positional index."""

from pyspark.sql import DataFrame

from crystal_screen.llm.corpus import anti_join_ids
from crystal_screen.llm.positional_index import (
    build_index,
    indexed_documents,
    search_by_document,
)
from crystal_screen.storage import materialize, materialized

WINDOW_WORDS = 10


def find_contamination_in_index(
    index: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return one row per indexed corpus row, describing its overlap with a benchmark.

    ``matches`` lists the word ranges that match a window of a benchmark item, with overlapping ranges merged.
    ``n_hit`` is how many of the document's ``n_words`` fall in those ranges, and ``item_ids`` holds the distinct
    matching items, sorted as strings. Items that share a window are all listed. An item with a null id produces
    matches but is not listed, and duplicate items do not affect the result.
    """
    matches_df = search_by_document(index, benchmark, window, slop)
    joined_df = indexed_documents(index).join(matches_df, ["segment", "doc_no"], "left")
    return joined_df.selectExpr(
        "doc_id",
        "n_words",
        "coalesce(aggregate(ranges, 0L, (n, range) -> n + range.end - range.start), 0) AS n_hit",
        "ranges IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(ranges, array()) AS matches",
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Build a temporary index of ``docs`` and run :func:`find_contamination_in_index` on it.

    Null and empty texts are never contaminated, and very long texts are not truncated. Rows with null or
    duplicate ids are preserved. Extra columns in either table are ignored, regardless of name. An empty corpus
    gives an empty result, and an empty benchmark produces no matches.
    """
    with materialized(build_index(docs)) as index:
        return materialize(find_contamination_in_index(index, benchmark, window, slop))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop every row that shares its ``doc_id`` with a contaminated document, leaving other rows unchanged."""
    return anti_join_ids(
        docs, find_contamination(docs, benchmark, window, slop).filter("contaminated")
    )
