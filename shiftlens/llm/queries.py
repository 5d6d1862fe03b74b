"""Each operator applied to the whole of its table, as ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm import (
    best_fit_packing,
    byte_bpe,
    language_profiles,
    learned_partitions,
    lexical_search,
    order_minhash,
    source_mixing,
    spot_signatures,
    suffix_trees,
    token_attribution,
    training_order,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The content of a tokenizer file (folder: environment variable TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; profiles come from four fifths of them."""
    docs = _table(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    profiles = language_profiles.learn_profiles(docs.where(fold != 0))
    found = language_profiles.identify_languages(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", F.coalesce(fold == 0, F.lit(True)).alias("held_out"), "lang_pred", "score")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return order_minhash.near_duplicates(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses to repeated passages, and a digest of the rest."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return suffix_trees.remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 4096 tokens."""
    pieces = best_fit_packing.cut_documents(
        _table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return best_fit_packing.pack_pieces(pieces)


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and how near it is to an edited text's and the next one's."""
    return spot_signatures.fingerprint_edits(_table(spark, data_dir, "documents"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's byte-level tokens and of what they decode to."""
    docs = _table(spark, data_dir, "documents")
    return byte_bpe.encode_and_decode(docs, tokenizer_file("byte_bpe_50k.tiktoken")).drop("ids")


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens of its document each line accounts for."""
    return token_attribution.count_section_tokens(
        _table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences in training order, in fixed-stride shards."""
    sequences = training_order.cut_sequences(
        _table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), end_id=50256)
    return training_order.write_order(sequences, key=2024)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return learned_partitions.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    mixed = source_mixing.mix_sources(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return lexical_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
