import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crystal_screen.llm import queries
from crystal_screen.llm.line_dedup import drop_duplicate_lines
from crystal_screen.llm.line_variants import Closeness
from tests.llm import brute_force
from tests.support import assert_rows_equal, collect_records

LINES = st.text("aé ", min_size=1, max_size=8)


def without(text, removed_lines):
    return text and "\n".join(
        line
        for line_no, line in enumerate(text.split("\n"))
        if line_no not in removed_lines
    )


@settings(max_examples=1000, deadline=None)
@given(
    LINES,
    LINES,
    st.tuples(
        st.integers(0, 3), st.sampled_from(["word", "character"]), st.integers(1, 3)
    ),
)
def test_lines_share_variant_key_iff_near_duplicates(first, second, criteria_args):
    lines = pa.array([first, second])
    criteria = Closeness(*criteria_args)
    variants = (set(), set())
    for line_indices, keys in criteria.variants(lines):
        for line_index, key in zip(line_indices, keys):
            variants[line_index].add(key)
    is_near_duplicate = brute_force.are_near_duplicates(first, second, *criteria_args)
    assert (
        bool(variants[0] & variants[1])
        == is_near_duplicate
        == criteria.holds(first, second)
    )
    assert not is_near_duplicate or set.intersection(
        *map(set, criteria.parts(lines).to_pylist())
    )


@pytest.mark.parametrize(
    "max_edits, unit", [(1, "word"), (2, "word"), (2, "character")]
)
def test_removed_lines_match_pairwise_comparison(documents, max_edits, unit):
    rng = random.Random(max_edits)
    lines = [
        " ".join(rng.choices(["a", "b", "é", "dd", "A"], k=rng.randrange(9)))
        for _ in range(240)
    ]
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    removed_lines = brute_force.find_duplicate_lines(texts, max_edits, unit)
    assert_rows_equal(
        drop_duplicate_lines(documents(texts), Closeness(max_edits, unit)),
        [
            (doc_id, without(text, removed_lines[doc_id]), removed_lines[doc_id])
            for doc_id, text in enumerate(texts)
        ],
    )


def test_deduplicates_lines_differing_by_one_word(documents):
    texts = [
        f"Visitor {doc_id} has read this page\nSame footer\nown {doc_id}/{doc_id}"
        for doc_id in range(1200)
    ]
    expected = [
        (0, texts[0], []),
        *((doc_id, f"own {doc_id}/{doc_id}", [0, 1]) for doc_id in range(1, 1200)),
    ]
    assert_rows_equal(drop_duplicate_lines(documents(texts)), expected)


def test_short_and_unspaced_lines_use_character_edit_distance(documents):
    texts = [
        "Copyright 2023 Example Corporation\n今天的天气非常好。\nRead more\nall rights are reserved",
        "Copyright 2024 Example Corporation\n昨天的天气非常好。\nRead less\nall rights are re served",
    ]
    assert_rows_equal(
        drop_duplicate_lines(documents(texts)),
        [(0, texts[0], []), (1, "Read less", [0, 1, 3])],
    )


def test_tie_break_for_duplicate_ids_is_deterministic(spark):
    rows = [(1, "first\nshared"), (1, "other\nshared")]
    forward, backward = (
        sorted(
            collect_records(
                drop_duplicate_lines(
                    spark.createDataFrame(
                        ordered, "doc_id bigint, text string"
                    ).coalesce(1)
                )
            )
        )
        for ordered in (rows, rows[::-1])
    )
    assert forward == backward and sorted(row.removed_lines for row in forward) == [
        [],
        [1],
    ]


def test_query_matches_reference(spark, corpus):
    rows = sorted(collect_records(queries.deduplicated_lines(spark, corpus.folder)))
    texts = corpus.texts
    assert [row.doc_id for row in rows] == sorted(texts)
    seen, buckets = set(), {}
    for row in rows:
        removed_lines = []
        for line_no, line in enumerate((texts[row.doc_id] or "").split("\n")):
            if not (words := brute_force.words(line)):
                continue
            # Blocking keys: with 5+ words, one edit preserves the first or last two and changes at most two distinct units.
            keys = [
                (tuple(bigram), set(words))
                for bigram in (words[:2], words[-2:])
                if len(words) >= 5
            ]
            keys += [("short", set(line))] if len(words) <= 5 else []
            candidates = (
                other
                for key, units in keys
                for other, other_units in buckets.get(key, ())
                if len(units ^ other_units) <= 2
            )
            if line in seen or any(
                brute_force.are_near_duplicates(line, other) for other in candidates
            ):
                removed_lines.append(line_no)
            for key, units in keys if line not in seen else ():
                buckets.setdefault(key, []).append((line, units))
            seen.add(line)
        assert row[1:] == (
            without(texts[row.doc_id], removed_lines),
            len(removed_lines),
            ",".join(map(str, removed_lines)),
        )
