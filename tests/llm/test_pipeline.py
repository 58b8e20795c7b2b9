import zlib
from itertools import accumulate

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from crystal_screen.llm import queries
from crystal_screen.llm.token_store import TokenStore
from crystal_screen.storage import materialize
from tests.llm import brute_force
from tests.support import assert_rows_equal, collect_records


def test_each_stage_consumes_previous_stage_output(spark, corpus):
    docs, ids_by_stage = queries.read_table(spark, corpus.folder, "documents"), []
    columns, texts = docs.columns, corpus.texts
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, corpus.folder))
        ids_by_stage.append(
            [row.doc_id for row in collect_records(docs.select("doc_id"))]
        )
    non_toxic_ids, deduplicated_ids, decontaminated_ids, mixed_ids, encoded_ids = (
        ids_by_stage
    )

    scores = collect_records(queries.toxicity_scores(spark, corpus.folder))
    assert sorted(non_toxic_ids) == sorted(
        row.doc_id for row in scores if not row.predicted
    )

    min_id_by_fingerprint = {
        brute_force.simhash(texts[doc_id]): doc_id
        for doc_id in sorted(non_toxic_ids, reverse=True)
    }
    groups = set(brute_force.hamming_groups(min_id_by_fingerprint, 4).values())
    assert sorted(deduplicated_ids) == sorted(
        min(map(min_id_by_fingerprint.get, group)) for group in groups
    )

    benchmark = [
        (row["item_id"], brute_force.terms(row["text"]))
        for row in corpus.rows("benchmark")
    ]
    assert sorted(decontaminated_ids) == sorted(
        i
        for i in deduplicated_ids
        if not brute_force.contamination(texts[i], benchmark)[1]
    )
    assert (
        len(texts)
        > len(non_toxic_ids)
        > len(deduplicated_ids)
        > len(decontaminated_ids)
    )

    retained_rows = [
        row for row in corpus.rows("documents") if row["doc_id"] in decontaminated_ids
    ]
    sampled_ids = [doc_id for doc_id, _, _ in brute_force.mixture(retained_rows)]
    assert sorted(mixed_ids) == sorted(encoded_ids) == sorted(sampled_ids) and len(
        set(mixed_ids)
    ) < len(mixed_ids)

    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path())
    tokenizer.encode_special_tokens = True
    token_ids = [
        [
            *tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids,
            queries.EOS_TOKEN_ID,
        ]
        for doc_id in sampled_ids
    ]
    expected = list(
        zip(
            sampled_ids,
            accumulate(map(len, token_ids), initial=0),
            (zlib.crc32(np.array(ids, "<u4")) for ids in token_ids),
        )
    )
    assert_rows_equal(docs.select("doc_id", "start", "ids_crc32"), expected)

    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    try:
        rerun_df = corpus_pipeline.run(spark, corpus.folder)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    assert_rows_equal(rerun_df.select("doc_id", "start", "ids_crc32"), expected)
    assert [
        row.ids
        for row in collect_records(
            TokenStore(spark, rerun_df.first().folder).documents().orderBy("start")
        )
    ] == token_ids
