"""Merkle proofs rebuilt from checkpoint levels must match those from the full tree. All rows are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from crystal_screen.llm.merkle import Layout, Manifest, verify, write_manifest
from crystal_screen.storage import materialize
from tests.llm import brute_force
from tests.support import assert_rows_equal, collect_records

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def row(doc_id, text="Some Text", lang="en", source="web", n_chars=9):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


# Covers a single leaf, full subtrees, full subtrees plus one leaf, and keys that sort differently in UTF-8 and UTF-16.
GROUP_SIZES = {None: 3, "": 1, "de": 4, "en": 17, "～": 16, "\U0001f600": 5, "top": 2}
ROWS = [
    *(
        row(100 * n - 7 * i, lang=lang)
        for n, (lang, size) in enumerate(GROUP_SIZES.items())
        for i in range(size)
    ),
    *(
        row(10_000 + i, text)
        for i, text in enumerate([None, "", "-", "é漢😀", "x" * 3_000_000])
    ),
    row(20_000, source=None, n_chars=None),
    *(
        row(doc_id, text)
        for doc_id in (None, 30_000)
        for text in ("twice", "twice", "once")
    ),
]


def proof_rows(proofs):
    return [
        (*record[:4], [(step["slot"], step["siblings"]) for step in record.proof])
        for record in collect_records(proofs)
    ]


def expected_proofs(rows, fanout):
    return [(doc["doc_id"], *rest) for doc, *rest in brute_force.manifest(rows, fanout)]


@pytest.fixture(scope="module")
def manifest(spark, tmp_path_factory):
    conflicting_columns = {
        name: lit("x")
        for name in ("tree", "digest", "position", "width", "below", "leaf", "a.b")
    }
    docs = spark.createDataFrame(ROWS, SCHEMA).withColumns(conflicting_columns)
    return write_manifest(
        docs, str(tmp_path_factory.mktemp("manifest")), Layout(fanout=2, stride=2)
    )


def test_proofs_match_full_tree(manifest):
    assert_rows_equal(proof_rows(manifest.proofs()), expected_proofs(ROWS, 2))


def test_only_checkpoint_levels_are_stored(manifest):
    assert [nodes.count() for nodes in manifest.checkpoints] == [
        len(ROWS),
        18,
        8,
        7,
        2,
        1,
    ]


def test_returns_proofs_for_requested_ids(spark, manifest):
    ids = [None, 30_000, 300, 300, 123_456]
    expected = [proof for proof in expected_proofs(ROWS, 2) if proof[0] in ids]
    assert_rows_equal(
        proof_rows(manifest.proofs(spark.createDataFrame(zip(ids), "doc_id bigint"))),
        expected,
    )


def test_audit_detects_changed_missing_and_added_rows(spark, manifest):
    updates = {
        10_000: row(10_000, ""),
        300: row(300, lang="de"),
        293: row(293, n_chars=10),
    }
    modified_rows = [
        updates.get(doc["doc_id"], doc)
        for doc in ROWS[1:]
        if doc != row(30_000, "once")
    ]
    docs = spark.createDataFrame(
        [*modified_rows, row(30_000, "other"), row(40_000)], SCHEMA
    )
    audit_records = collect_records(manifest.audit(docs))
    failed_roots = {
        record.doc_id: record.folded_root
        for record in audit_records
        if not record.verified
    }
    assert (
        len(audit_records) == len(ROWS)
        and sum(not record.verified for record in audit_records) == 5
    )
    assert failed_roots.keys() == {0, 30_000, *updates} and failed_roots[0] is None
    for doc, *_, proof in brute_force.manifest(ROWS, 2):
        if doc["doc_id"] in updates:
            assert failed_roots[doc["doc_id"]] == brute_force.fold(
                brute_force.leaf(updates[doc["doc_id"]]), proof
            )
    assert {record.doc_id for record in manifest.unlisted(docs).collect()} == {
        30_000,
        40_000,
        *updates,
    }


def test_verification_requires_only_proofs_and_root(spark, manifest):
    forged_rows = [row(300, "Other Text"), row(None, "thrice"), row(40_000)]
    docs = spark.createDataFrame(ROWS + forged_rows, SCHEMA).withColumns(
        {"leaf": lit("x"), "verified": lit(True)}
    )
    proofs = materialize(manifest.proofs())
    expected = [
        (doc["doc_id"], brute_force.leaf(doc), doc in ROWS)
        for doc in ROWS + forged_rows
    ]
    assert_rows_equal(verify(docs, proofs, manifest.root), expected)
    assert verify(docs, proofs, manifest.root[::-1]).filter("verified").isEmpty()
    assert verify(docs, proofs.limit(0), manifest.root).filter(
        "NOT verified"
    ).count() == len(expected)


def test_rejects_embedded_digest_forgery_and_malformed_proofs(spark):
    forged_leaf = brute_force.sha256("6:forged")
    root = brute_force.sha256("68:see ", forged_leaf)
    forged_proof = [(1, ["68:see "])]
    assert brute_force.fold(forged_leaf, forged_proof) == root
    malformed_proofs = [
        None,
        [None],
        [(-1, [root])],
        [(2**31 - 1, [root])],
        [(None, [])],
        [(0, None)],
        [(0, [None])],
    ]
    schema = "leaf string, proof array<struct<slot int, siblings array<string>>>"
    proofs = spark.createDataFrame(
        [(forged_leaf, proof) for proof in (forged_proof, *malformed_proofs)], schema
    )
    assert_rows_equal(
        verify(
            spark.createDataFrame([row(1, "forged")], SCHEMA), proofs, root, ["text"]
        ),
        [(1, forged_leaf, False)],
    )


def test_changes_since_matches_row_level_diff(spark, manifest, tmp_path):
    def count_extra_rows_by_id(left_rows, right_rows):
        left_counts, right_counts = (
            Counter(tuple(doc.values()) for doc in side)
            for side in (left_rows, right_rows)
        )
        return Counter(doc_id for doc_id, *_ in (left_counts - right_counts).elements())

    updates = {10_000: row(10_000, ""), 300: row(300, lang="de")}
    rows = [
        *(updates.get(doc["doc_id"], doc) for doc in ROWS[1:]),
        row(None, "twice"),
        row(7, lang="fr"),
    ]
    new_manifest = write_manifest(
        spark.createDataFrame(rows, SCHEMA), str(tmp_path), manifest.layout
    )
    added = count_extra_rows_by_id(rows, ROWS)
    removed = count_extra_rows_by_id(ROWS, rows)
    assert_rows_equal(
        new_manifest.changes_since(manifest),
        [(doc_id, added[doc_id], removed[doc_id]) for doc_id in added | removed],
    )
    assert new_manifest.changes_since(new_manifest).isEmpty()
    new_manifest.layout = Layout(fanout=3)
    with pytest.raises(ValueError, match="same layout"):
        new_manifest.changes_since(manifest)


def test_single_leaf_is_root_and_rerun_overwrites_manifest(spark, tmp_path):
    docs = spark.createDataFrame([row(1)], SCHEMA)
    (record,) = write_manifest(docs, str(tmp_path)).audit(docs).collect()
    assert (
        record.leaf
        == record.subroot
        == record.root
        == record.folded_root
        == brute_force.leaf(row(1))
    )
    assert record.proof == [] and record.verified

    write_manifest(docs.limit(0), str(tmp_path))
    empty_manifest = Manifest(spark, str(tmp_path))
    assert (
        empty_manifest.root is None
        and empty_manifest.audit(docs).isEmpty()
        and empty_manifest.unlisted(docs).count() == 1
    )


def test_rejects_fanout_of_one():
    with pytest.raises(ValueError, match="fanout"):
        Layout(fanout=1)
