"""Exact and near-duplicate line removal across a corpus.

Near duplicates are found with a deletion-neighbourhood join (Bocek et al., 2007): each line emits its
deletion variants as hashed join keys, matching variants are joined, and the edit distance is verified.
Lines that share a variant are all near duplicates of each other, so each is compared only with the earliest.

Two lossless optimizations limit the number of variants. Identical lines emit their variants only once,
and lines that share no segment with another line are skipped, since they cannot share a variant either.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from crystal_screen.functions import sql
from crystal_screen.llm.corpus import (
    HOT_KEY_ROWS,
    ROW_KEY,
    map_text_batches,
    select_texts,
)
from crystal_screen.llm.line_variants import Closeness
from crystal_screen.llm.words import portions
from crystal_screen.operators.prefilter import BloomFilter, prefilter_by_key
from crystal_screen.operators.skew import salted_join
from crystal_screen.storage import StoreFn, materialize, scratch_tables

_LINES = r"split(text, '\n')"
_LINE_POSITION_SCHEMA = (
    "place struct<key struct<doc_id bigint, text_hash bigint>, line_no int>"
)


def find_duplicate_lines(
    docs: DataFrame, criteria: Closeness = Closeness()
) -> DataFrame:
    """Return the document ``key``, ``line_no`` and ``is_exact`` of each line that duplicates an earlier one.

    Texts are split on line feeds and lines are numbered from 0. Lines are ordered by ``doc_id`` (nulls first),
    then by text hash to break ties, then by line number. A line is a duplicate if it exactly or nearly matches
    any earlier line, even one that is itself a duplicate. Blank lines are never duplicates. Rows with the same
    id and text count as one document. A line of n units has about (2n)^k / k! variants for k edits, which are
    generated in bounded chunks.
    """
    texts = select_texts(docs, f"{ROW_KEY} AS key").drop("doc_id")
    with scratch_tables() as store:
        lines = store(_fingerprint_lines(texts, criteria))
        distinct_lines = store(
            sql.aggregate(
                lines,
                ["digest"],
                place="min(place)",
                n="count(*)",
                parts="first(parts)",
            )
        )
        duplicate_digests = distinct_lines.filter("n > 1").selectExpr(
            "digest", "place AS earliest"
        )
        prefiltered = prefilter_by_key(lines.drop("parts"), duplicate_digests, "digest")
        exact = salted_join(
            prefiltered, duplicate_digests, ["digest"], "inner", HOT_KEY_ROWS
        ).filter("place != earliest")
        near = _find_near_duplicate_lines(
            store(_candidates(texts, distinct_lines, store)), criteria, store
        )
        duplicates = exact.selectExpr("place.*", "true AS is_exact").union(
            near.selectExpr("place.*", "false")
        )
        return materialize(duplicates.distinct())


def drop_duplicate_lines(
    docs: DataFrame, criteria: Closeness = Closeness()
) -> DataFrame:
    """Remove the lines found by :func:`find_duplicate_lines` from ``text`` and list their numbers in ``removed_lines``.

    An existing ``removed_lines`` column is replaced. All other columns and all rows, including duplicate rows,
    are preserved. Texts and lines are compared in full regardless of length. A null text stays null, a text
    with all its lines removed becomes empty, and empty input gives an empty result. Only texts that may
    contain a duplicate line are shuffled.
    """
    duplicates = find_duplicate_lines(docs, criteria)
    removals = materialize(
        sql.aggregate(duplicates, ["key"], removed="sort_array(collect_list(line_no))")
    )
    rows = docs.drop("removed_lines").selectExpr(
        f"{ROW_KEY} AS key", "struct(*) AS row"
    )
    retained_lines = "transform(array_except(sequence(0, size(lines) - 1), removed), line_no -> lines[line_no])"
    cleaned_text = sql.let(
        "lines", r"split(row.text, '\n')", rf"array_join({retained_lines}, '\n')"
    )
    cleaned_row = col("row").withField(
        "text", expr(f"if(removed IS NULL, row.text, {cleaned_text})")
    )
    bloom_filter = BloomFilter(removals, "key")
    joined = (
        bloom_filter.possible(rows)
        .join(removals.hint("merge"), "key", "left")
        .withColumn("row", cleaned_row)
    )
    all_rows = joined.unionByName(
        bloom_filter.impossible(rows), allowMissingColumns=True
    )
    return all_rows.selectExpr("row.*", "coalesce(removed, array()) AS removed_lines")


def _fingerprint_lines(texts: DataFrame, criteria: Closeness) -> DataFrame:
    """Return each line's ``place``, ``digest`` and segment hashes (``parts``), which are shuffled instead of its text."""

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        return {
            "place": batch["place"],
            "digest": batch["digest"],
            "parts": criteria.parts(batch["text"]),
        }

    lines = texts.selectExpr("key", f"posexplode({_LINES}) AS (line_no, text)").filter(
        r"text RLIKE '\\S'"
    )
    hashed_lines = lines.selectExpr(
        "struct(key, line_no) AS place", "unhex(md5(text)) AS digest", "text"
    )
    return map_text_batches(
        hashed_lines,
        fingerprint_batch,
        f"{_LINE_POSITION_SCHEMA}, digest binary, parts array<bigint>",
    )


def _candidates(
    texts: DataFrame, distinct_lines: DataFrame, store: StoreFn
) -> DataFrame:
    """Return the ``place`` and ``text`` of lines that share a segment, with a ``rank`` that increases with ``place``."""
    segments = distinct_lines.selectExpr("place", "explode(parts) AS part")
    shared = store(segments.groupBy("part").count().filter("count > 1").select("part"))
    matched = salted_join(
        store(prefilter_by_key(segments, shared, "part")),
        shared,
        ["part"],
        "left_semi",
        HOT_KEY_ROWS,
    )
    line_numbers = store(
        sql.aggregate(
            matched.select("place.*"), ["key"], line_nos="collect_set(line_no)"
        )
    )
    lines_expr = sql.let(
        "lines",
        _LINES,
        "transform(line_nos, n -> named_struct('line_no', n, 'text', lines[n]))",
    )
    lines = (
        prefilter_by_key(texts, line_numbers, "key")
        .join(line_numbers, "key")
        .selectExpr("key", f"inline({lines_expr})")
    )
    ordered = (
        lines.distinct()
        .selectExpr("struct(key, line_no) AS place", "text")
        .orderBy("place")
    )
    return ordered.withColumn("rank", monotonically_increasing_id())


def _find_near_duplicate_lines(
    candidates: DataFrame, criteria: Closeness, store: StoreFn
) -> DataFrame:
    """Return the ``place`` of each candidate that is a near duplicate of an earlier one."""

    def emit_variants(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            for line_indices, variant_hashes in criteria.variants(batch["text"]):
                yield pa.record_batch(
                    {
                        "rank": batch["rank"].take(line_indices),
                        "variant": variant_hashes,
                    }
                )

    def verify_pairs(batch: pa.RecordBatch) -> dict:
        pairs = zip(batch["text"].to_pylist(), batch["earlier_text"].to_pylist())
        return {
            "place": batch["place"].filter(
                np.array([criteria.holds(*pair) for pair in pairs])
            )
        }

    variants = store(
        candidates.select("rank", "text").mapInArrow(
            emit_variants, "rank bigint, variant bigint"
        )
    )
    groups = sql.aggregate(
        variants, ["variant"], earliest="min(rank)", latest="max(rank)"
    )
    shared = store(groups.filter("earliest < latest").drop("latest"))
    joined = salted_join(
        prefilter_by_key(variants, shared, "variant"),
        shared,
        ["variant"],
        "inner",
        HOT_KEY_ROWS,
    )
    pairs = store(
        joined.filter("earliest < rank")
        .select("rank", "earliest")
        .distinct()
        .join(candidates, "rank")
    )
    earlier = candidates.selectExpr("rank AS earliest", "text AS earlier_text")
    return map_text_batches(
        salted_join(pairs, earlier, ["earliest"], "inner", HOT_KEY_ROWS),
        verify_pairs,
        _LINE_POSITION_SCHEMA,
    )
