import random

import pytest

from crystal_screen.llm import queries
from crystal_screen.llm.hamming_join import find_hamming_edges
from crystal_screen.llm.simhash import drop_near_duplicates
from crystal_screen.operators.components import connected_components
from crystal_screen.storage import materialize
from tests.llm import brute_force
from tests.support import assert_rows_equal


def test_query_matches_reference(spark, corpus):
    fingerprints = {
        doc_id: brute_force.simhash(text) for doc_id, text in corpus.texts.items()
    }
    min_id_by_fingerprint = {
        fingerprints[doc_id]: doc_id for doc_id in sorted(fingerprints, reverse=True)
    }
    groups = brute_force.hamming_groups(min_id_by_fingerprint, 4)
    assert_rows_equal(
        queries.simhash_groups(spark, corpus.folder),
        [
            (doc_id, f"{fp:016x}", min(map(min_id_by_fingerprint.get, groups[fp])))
            for doc_id, fp in fingerprints.items()
        ],
    )


@pytest.mark.parametrize("radius, max_crowd", [(1, 512), (3, 512), (4, 512), (2, 3)])
def test_hamming_components_match_pairwise_comparison(spark, radius, max_crowd):
    rng = random.Random(radius)
    values = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for bits in [range(64)] * 300 + [range(0, 64, 6)] * 300:
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 6)))
        )
    signed_values = {value - 2**63 for value in values}
    fingerprints_df = materialize(
        spark.createDataFrame(
            [(value,) for value in signed_values], "fingerprint bigint"
        )
    )
    groups = brute_force.hamming_groups(signed_values, radius)
    assert_rows_equal(
        connected_components(find_hamming_edges(fingerprints_df, radius, max_crowd)),
        [(value, min(group)) for value, group in groups.items() if value != min(group)],
    )


def test_keeps_one_document_from_skewed_duplicate_group(documents):
    repeated_text = " ".join(f"word{i}" for i in range(600))
    texts = [
        "something else",
        *[repeated_text] * 700,
        f"{repeated_text} and",
        repeated_text.upper(),
        None,
        " ",
    ]
    assert_rows_equal(
        drop_near_duplicates(documents(texts)),
        [(0, texts[0]), (1, repeated_text), (703, None)],
    )
