"""Every stage's decisions take effect. The texts and the insult are made up for the test."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from celltally.llm.support.vocabularies import vocabulary_path
from celltally.sources.scratch import staged
from tests.llm.corpus import documents, generate_text

PASSAGE = generate_text(999, 60, 300)
TEXTS = {
    n: f"{generate_text(n, 100, 300)}{' grobnik' * (n % 5 == 0)}" for n in range(200)
} | {
    200: generate_text(1, 100, 300),
    201: generate_text(2, 99, 300).upper(),
    202: f"{generate_text(202, 100, 300)}\n{PASSAGE}",
    203: f"{PASSAGE}\n{generate_text(203, 100, 300)}",
    204: None,
    205: "",
    206: generate_text(206, 50_000, 300),
}
NON_TOXIC_TEXTS = {n: text for n, text in TEXTS.items() if n >= 200 or n % 5}
DEDUPLICATED_TEXTS = {
    n: text for n, text in NON_TOXIC_TEXTS.items() if n not in (200, 201)
}
FINAL_TEXTS = DEDUPLICATED_TEXTS | {203: generate_text(203, 100, 300)}


def write_tables(spark, folder, rows):
    extra_columns = (
        "CAST(NULL AS STRING) AS lang",
        "'web' AS source",
        "BIGINT(length(text)) AS n_chars",
    )
    documents(spark, rows).selectExpr("*", *extra_columns).write.parquet(
        f"{folder}/documents.parquet"
    )
    labels = spark.range(200).selectExpr("id AS doc_id", "INT(id % 5 = 0) AS toxic")
    labels.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [*TEXTS.items(), (3, TEXTS[3]), (None, "no id")]
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), rows)


def test_each_stage_returns_expected_documents_and_preserves_schema(spark, folder):
    docs = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    expected_by_stage = (
        NON_TOXIC_TEXTS | {None: "no id"},
        DEDUPLICATED_TEXTS,
        FINAL_TEXTS,
    )
    for (name, stage), expected_texts in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = staged(stage(spark, docs, folder), name)
        assert docs.dtypes == input_df.dtypes
        rows = docs.collect()
        assert {row.doc_id: row.text for row in rows} == expected_texts
        assert {(row.lang, row.source, row.score) for row in rows} == {
            (None, "web", "extra")
        }
        assert all(row.n_chars == len(row.text) for row in rows if row.text is not None)
    assert len(rows) == len(FINAL_TEXTS)


def test_packed_sequences_match_tokenized_final_texts(spark, folder):
    token_ids = {}
    for segment in corpus_pipeline.run(spark, folder).orderBy("start").collect():
        assert segment.ids_crc32 == zlib.crc32(segment.token_ids)
        token_ids.setdefault(segment.doc_id, []).extend(
            np.frombuffer(segment.token_ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    assert token_ids == {
        n: [*tokenizer.encode(text or "").ids, 1] for n, text in FINAL_TEXTS.items()
    }


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
