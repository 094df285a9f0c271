"""Pipeline that turns raw documents into packed training sequences.

The stages are toxicity filtering, near-duplicate removal, substring deduplication and sequence
packing. Each takes the session, the previous stage's output and the input table directory. All but
the last preserve the columns of `documents`, including any beyond `doc_id`, `text` and `n_chars`,
regardless of their names.

Null and empty texts pass through and are packed as a single EOS token. The second stage drops rows
with a null `doc_id` and keeps one row per id. Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celltally.llm import jaccard, queries, repeats
from celltally.llm.support.tasks import checkpoint_phase


def _nest_extra_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting other columns in `rest` to avoid name collisions."""
    return docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("rest"))


def _unnest_extra_columns(
    df: DataFrame, original_df: DataFrame, **overrides: Column
) -> DataFrame:
    columns = {name: F.col("rest")[name] for name in original_df.columns} | {
        "text": F.col("text")
    }
    return df.select(
        *(column.alias(name) for name, column in (columns | overrides).items())
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labels in `sf_dir`."""
    scored_df = queries.train_toxicity_model(docs, sf_dir).score(
        _nest_extra_columns(docs), carry=["text", "rest"]
    )
    return _unnest_extra_columns(
        scored_df.filter(F.col("score") < queries.TOXIC_FROM), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    clusters = jaccard.JaccardJoin(docs).classes()
    canonical_ids = clusters.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    canonical_df = _nest_extra_columns(docs).join(
        checkpoint_phase(canonical_ids, "kept-ids"), "doc_id", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("text", F.to_json("rest"))
    )
    return _unnest_extra_columns(
        canonical_df.withColumn("copy", row_number).filter(F.col("copy") == 1), docs
    )


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans of 13 or more words that also occur in a document with a smaller id."""
    deduplicated_df = repeats.remove_repeats(_nest_extra_columns(docs), carry=["rest"])
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("rest.n_chars")
    )
    return _unnest_extra_columns(deduplicated_df, docs, n_chars=n_chars)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token ids into 2,048-token sequences, returning one row per document segment."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each output to Parquet."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_phase(stage(spark, docs, sf_dir), name)
    return docs
