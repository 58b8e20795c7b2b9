"""Very long texts are processed in chunks, which bounds memory usage without changing results."""

import random
import tracemalloc
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crystal_screen.llm import words
from crystal_screen.llm.quality import fit_language_profiles, evaluate_quality
from crystal_screen.llm.simhash import fingerprints
from crystal_screen.llm.toxicity import _extract_features
from tests.llm import brute_force
from tests.support import assert_rows_equal, collect_records

TEXTS = st.none() | st.lists(
    st.sampled_from([*"  \n,a漢", "Bé", "longish"]), max_size=40
).map("".join)


@settings(max_examples=300, deadline=None)
@given(TEXTS, st.integers(1, 9), st.integers(1, 5))
def test_results_are_independent_of_chunk_size(text, chunk_bytes, shingle_words):
    texts = pa.array([text], pa.string())
    unchunked_features, _ = _extract_features(texts)
    with patch.object(words, "PIECE_BYTES", chunk_bytes):
        assert int(
            fingerprints(texts, shingle_words)[0]
        ) % 2**64 == brute_force.simhash(text, shingle_words)
        assert _extract_features(texts)[0].tolist() == unchunked_features.tolist()
        assert words.extract_words(texts, words.NOT_PUNCTUATION)[
            0
        ].to_pylist() == brute_force.terms(text)


def test_quality_metrics_are_unchanged_by_chunking(spark, monkeypatch):
    rng = random.Random(1)
    lines = [
        " ".join(rng.choices(["the", "Öl", "#", *map(str, range(50))], k=12))
        for _ in range(300)
    ]
    text = "\n".join(lines + lines[:40])
    docs = spark.createDataFrame(
        [(1, text, "en")], "doc_id bigint, text string, lang string"
    )
    unchunked_rows = collect_records(
        evaluate_quality(docs, fit_language_profiles(docs))
    )
    assert (
        unchunked_rows[0][1:7] == brute_force.base_quality_metrics(text)
        and unchunked_rows[0].reference_lang == "en"
    )
    monkeypatch.setattr(words, "PIECE_BYTES", 200)
    assert_rows_equal(
        evaluate_quality(docs, fit_language_profiles(docs)), unchunked_rows
    )


@pytest.mark.parametrize("measure", [fingerprints, _extract_features])
def test_peak_memory_stays_below_twice_the_input_size(measure):
    texts = pa.array([" ".join(f"{'w' * 35}{i}" for i in range(5000)) * 150])
    tracemalloc.start()
    measure(texts)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert texts.nbytes > 29e6 and peak_bytes < 2 * texts.nbytes
