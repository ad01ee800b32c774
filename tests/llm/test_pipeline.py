"""Tests for the pipeline stages on a small corpus with injected duplicates and edge cases."""

import hashlib
from collections import Counter

import corpus_pipeline
from echofall.llm.tables import SCHEMAS
from echofall.storage.scratch import materialize
from tests.llm.conftest import make_reference_encoder
from tests.llm.rows import make_df, generate_text, with_clashing_columns

CLEAN_DOCS = {doc_id: generate_text(doc_id, 60) for doc_id in range(30)} | {
    30: generate_text(30, 20_000)
}
EDGE_CASE_DOCS = {
    40: None,
    41: "",
    42: "12 + 3",
    43: CLEAN_DOCS[0].upper(),
    44: f"{CLEAN_DOCS[30]} and more",
    45: CLEAN_DOCS[1].replace(" ", "\n"),
    46: "雨量風雲" * 20,
    None: generate_text(46, 60),
}


def test_each_stage_removes_only_expected_rows(spark, vocabulary):
    texts = CLEAN_DOCS | EDGE_CASE_DOCS
    rows = [
        (doc_id, text, ("en", None)[index % 2], ("a", "b", None)[index % 3], None)
        for index, (doc_id, text) in enumerate(texts.items())
    ]
    df = input_df = with_clashing_columns(
        make_df(spark, rows + rows[5:6], SCHEMAS["documents"])
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert df.columns == input_df.columns
        df = materialize(stage(spark, df, "unused"), name)
        results[name] = df.collect()
    language_filtered, exact_deduped, near_deduped, mixed, encoded = (
        Counter(row.doc_id for row in result) for result in results.values()
    )

    assert language_filtered == Counter([*CLEAN_DOCS, 5, 43, 44, 45, None])
    assert exact_deduped == language_filtered - Counter([0, 5])
    assert near_deduped == exact_deduped - Counter([44, 45])
    assert mixed.keys() <= near_deduped.keys()
    assert max(mixed.values()) == 2
    assert encoded == mixed
    encode = make_reference_encoder(vocabulary)
    for row in results["bpe_encoding"]:
        ids = encode(texts[row.doc_id])
        assert (row.ids, row.n_tokens) == (ids, len(ids))
        assert (
            row.ids_sha256
            == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        )
        assert (
            row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
        )


def test_empty_table(spark, tmp_path):
    make_df(spark, [], SCHEMAS["documents"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
