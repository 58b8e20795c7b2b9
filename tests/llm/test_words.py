import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from crystal_screen.llm import varints
from crystal_screen.llm.words import NOT_PUNCTUATION, Words, portions
from tests.llm import brute_force

TEXTS = st.lists(st.none() | st.text("aB9 _,\n\t\x00\x7féÉ\u00a0😀"))


@pytest.fixture(scope="module", autouse=True)
def warm_arrow():
    """Trigger Arrow's lazy imports so they don't count against the Hypothesis deadline."""
    Words.of(pa.array(["a b"]))


@given(TEXTS)
def test_tokenization_matches_regex_reference(texts):
    column = pa.array(["sliced off", *texts], pa.string())[1:]
    for words, tokenize in (
        (Words.of(column, lower=False), brute_force.words),
        (Words.of(column, NOT_PUNCTUATION), brute_force.terms),
    ):
        assert words.counts.tolist() == [len(tokenize(text)) for text in texts]
        assert words.strings().to_pylist() == [
            word for text in texts for word in tokenize(text)
        ]


def test_word_hashes_differ_when_any_byte_differs():
    distinct = [
        "a" * prefix_len + "\0" + "a" * suffix_len
        for prefix_len in range(70)
        for suffix_len in range(0, 70, 3)
    ]
    hashes = (
        Words.of(pa.array([" ".join(distinct), "\n".join(distinct)])).hashes().tolist()
    )
    assert (
        len(set(hashes)) == len(distinct)
        and hashes[: len(distinct)] == hashes[len(distinct) :]
    )


def test_batch_splitting_keeps_all_rows_and_isolates_oversized_text():
    batch = pa.record_batch({"text": ["ab", None, "cd", "too long", "", "e"]})
    assert [len(chunk) for chunk in portions([batch], 4)] == [3, 1, 2]


@given(st.lists(st.lists(st.integers(0, 2**62) | st.integers(0, 300)).map(sorted)))
def test_varint_encoding_round_trips(sequences):
    values = np.array(sum(sequences, []), np.int64)
    lengths = np.array(list(map(len, sequences)), np.int64)
    for pack, unpack in (
        (varints.pack, varints.unpack),
        (varints.pack_sorted, varints.unpack_sorted),
    ):
        assert [array.tolist() for array in unpack(pack(values, lengths))] == [
            values.tolist(),
            lengths.tolist(),
        ]
