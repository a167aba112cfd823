"""Corpus jobs over a folder of Parquet tables, each a function of the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerguard.llm import (
    centroid_clusters,
    decontamination,
    language_model,
    licenses,
    merkle_manifest,
    mixing,
    near_duplicates,
    page_text,
    personal_data,
    quality,
    sharding,
    token_files,
    vector_search,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen contiguous shards of all documents with nearly equal bytes."""
    placed = sharding.assign_shards(read_table(spark, data_dir, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data.personal_data_digest(
        personal_data.find_personal_data(read_table(spark, data_dir, "documents")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.apply_quality_rules(read_table(spark, data_dir, "documents"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    grouped = near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle=3, radius=3)
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix with source weights 5, 2 and 1 takes from every document."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents")).drop("pieces")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document, written to compressed shard files and summed up from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_files.token_digest(token_files.write_token_shards(read_table(spark, data_dir, "documents"), path, end_id=2))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"))


def document_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return decontamination.find_benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model learned from nine tenths of them."""
    return language_model.score_texts(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every vector after ten rounds of k-means with eight centroids."""
    return centroid_clusters.with_inertia(*centroid_clusters.cluster_vectors(read_table(spark, data_dir, "embeddings")))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proofs of all documents, checked against a copy in which one document in five may have lost its capitals."""
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    about = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    leaves = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", merkle_manifest.row_hash(*about, F.col("text")).alias("leaf"),
        F.when(altered, merkle_manifest.row_hash(*about, small)).alias("altered_leaf"))
    proven = merkle_manifest.build_manifest(leaves, key="doc_id", group="source")
    folded = merkle_manifest.folded_root(F.coalesce("altered_leaf", "leaf"), F.col("path"))
    return proven.select("doc_id", "leaf", "subroot", "root", merkle_manifest.proof_hash(F.col("path")).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
