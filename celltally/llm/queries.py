"""Predefined corpus jobs. Each takes a SparkSession and a directory of `<table>.parquet` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.llm import (
    byte_bpe,
    embedding_dedup,
    jaccard,
    language_model,
    licenses,
    neighbours,
    packing,
    repeats,
    token_counts,
    toxicity,
)
from celltally.llm.support.vocabularies import vocabulary_path
from celltally.sources.scratch import new_scratch_path
from celltally.sources.tables import table_path

CONTEXT_TOKENS = 2048
END_OF_DOCUMENT_ID = 1
TOXIC_FROM = 0.3


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def held_out(num_folds: int) -> Column:
    """Return a predicate matching the one fold in `num_folds` that is held out from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == 2


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 13-word spans that occur in an earlier document and hash the remaining text."""
    deduped_df = repeats.remove_repeats(read(spark, sf_dir, "documents"))
    normalized = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    digest = F.sha2(F.trim(normalized), 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on 6 of 7 folds."""
    documents = read(spark, sf_dir, "documents")
    model = language_model.train(
        documents.filter(~held_out(7)), new_scratch_path(spark, "model")
    )
    return model.score(documents).select(
        "doc_id",
        held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top five neighbours by cosine similarity for each vector id divisible by 50."""
    embeddings = read(spark, sf_dir, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings.filter(F.col("vec_id") % 50 == 0), embeddings
    )


def train_toxicity_model(documents: DataFrame, sf_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on three quarters of the labels in `sf_dir`."""
    labels = read(documents.sparkSession, sf_dir, "labels")
    return toxicity.train(documents, labels.filter(~held_out(4)))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's toxicity probability and number of offending sentences."""
    documents = read(spark, sf_dir, "documents")
    return (
        train_toxicity_model(documents, sf_dir)
        .score(documents, TOXIC_FROM)
        .select(
            "doc_id",
            held_out(4).alias("held_out"),
            "score",
            (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
            F.size("offending").alias("n_offending"),
        )
    )


def ngram_jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    join = jaccard.JaccardJoin(read(spark, sf_dir, "documents"))
    return join.classes().drop("representative_id")


def pack_documents(documents: DataFrame) -> DataFrame:
    """Tokenize documents with byte-level BPE and pack them into 2,048-token sequences."""
    tokenizer_path = vocabulary_path("byte_bpe_50k.json")
    pieces_df = packing.pack(
        documents, tokenizer_path, END_OF_DOCUMENT_ID, CONTEXT_TOKENS
    )
    layout_cols = ("doc_tokens", "sequence_id", "offset", "padding")
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, *layout_cols, "token_ids"
    )


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its checksum."""
    return pack_documents(read(spark, sf_dir, "documents")).drop("token_ids")


def token_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    tokenizer_path = vocabulary_path("word_bpe_49k.json")
    counts_df = token_counts.count_tokens(
        read(spark, sf_dir, "documents"), tokenizer_path
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def embedding_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors (cosine >= 0.95) and flag the one to keep per cluster."""
    return embedding_dedup.EmbeddingJoin(read(spark, sf_dir, "embeddings")).classes()


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect license texts and notices in each document."""
    return licenses.scan_licenses(read(spark, sf_dir, "documents"))


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip documents through multilingual BPE and hash the token ids and decoded bytes."""
    ranks_path = vocabulary_path("byte_bpe_multi_50k.tiktoken")
    encoded_df = byte_bpe.encode(read(spark, sf_dir, "documents"), ranks_path)
    ids_csv = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    digests = {
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": F.sha2(ids_csv, 256),
    }
    decoded_df = byte_bpe.decode(
        encoded_df.withColumns(digests), ranks_path, carry=["doc_id", *digests]
    )
    return decoded_df.select(
        "doc_id", *digests, F.sha2("decoded", 256).alias("decoded_sha256")
    )
