"""Tests for the built-in corpus queries, run on the sample tables."""

import hashlib

import duckdb
import pytest
from pyspark.sql import functions as F

from celltally.llm import queries, queries_sql
from tests.support import assert_same_rows, collect_sorted_rows

QUERIES_WITH_SQL = [
    name.lower() for name in vars(queries_sql) if not name.startswith("_")
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, sample_tables, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_tables}/{table}.parquet'"
            )
        expected = connection.sql(getattr(queries_sql, name.upper()))
        result = getattr(queries, name)(spark, sample_tables)
        assert result.columns == expected.columns
        assert_same_rows(collect_sorted_rows(result), expected.fetchall())


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(
    spark, sample_tables
):
    scores = queries.language_model_scores(spark, sample_tables).toPandas()
    train = scores[~scores.held_out]
    held_out = scores[scores.held_out]
    assert set(scores.train_tokens) == {train.n_tokens.sum()} == {train.n_known.sum()}
    assert held_out.n_known.sum() < held_out.n_tokens.sum()
    assert (held_out.score > held_out.base_score).mean() > 0.8


def test_detects_toxicity_in_held_out_documents(spark, large_tables):
    scores = queries.toxicity_scores(spark, large_tables).where("held_out")
    labelled = scores.join(
        queries.read(spark, large_tables, "labels"), "doc_id"
    ).toPandas()
    assert labelled[labelled.toxic == 1].predicted.mean() > 0.9
    assert labelled[labelled.toxic == 0].predicted.mean() < 0.01


def test_license_scan_flags_exactly_the_documents_with_notices(spark, sample_tables):
    actual_df = queries.license_scan(spark, sample_tables).where(
        F.col("license_id").isNotNull()
    )
    documents = queries.read(spark, sample_tables, "documents")
    expected_df = documents.where(
        F.col("text").rlike("(?i)(licensed|released) under|rights reserved")
    )
    assert collect_sorted_rows(actual_df, "doc_id") == collect_sorted_rows(
        expected_df, "doc_id"
    )


def test_tokenization_preserves_document_bytes(spark, sample_tables):
    texts = dict(
        collect_sorted_rows(
            queries.read(spark, sample_tables, "documents"), "doc_id", "text"
        )
    )
    decoded = collect_sorted_rows(
        queries.bpe_round_trip(spark, sample_tables), "doc_id", "decoded_sha256"
    )
    assert dict(decoded) == {
        n: hashlib.sha256(t.encode()).hexdigest() for n, t in texts.items()
    }
    for row in queries.token_count(spark, sample_tables).collect():
        assert row.n_bytes == len(texts[row.doc_id].encode())
        assert row.over_limit == (row.n_tokens > 2048)
