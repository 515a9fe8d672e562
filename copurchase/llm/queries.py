"""Applies each operator to a folder of tables: functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from copurchase.llm import language, licences, packing, pieces, search, sharding, simhash, suffixes, toxicity, windows


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def cut_repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once repeated 13-word windows stay in their first document only."""
    left = windows.remove_repeated_windows(_documents(spark, data_dir))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def encode_sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    model = _tokenizer("piece_bpe_32k.model")
    decoded = pieces.decode_pieces(pieces.encode_pieces(_documents(spark, data_dir), model), model)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens."""
    packed = packing.pack_documents(_documents(spark, data_dir), _tokenizer("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, for measuring accuracy."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(3)) == 1, F.lit(False))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from the labels of two thirds of the documents."""
    docs = _documents(spark, data_dir)
    model = language.fit_languages(docs.where(~held_out(F.col("doc_id"))))
    predicted = language.identify_languages(docs, model)
    return predicted.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "lang_pred", "score")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    found = simhash.near_duplicates(_documents(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def shard_by_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes."""
    placed = sharding.shard_documents(_documents(spark, data_dir), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def search_exactly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest integer inner products for every hundredth vector."""
    return search.exact_top(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)


def search_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the twenty nearest vectors for every twentieth vector."""
    return search.near_top(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    docs = _documents(spark, data_dir)
    return licences.find_licences(docs, licences.fit_licences(docs))


def cut_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 400-byte strings that occur more than once."""
    left = suffixes.remove_repeated_strings(_documents(spark, data_dir))
    return left.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, learned from the labels of three quarters of the documents."""
    docs, labels = _documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    kept_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), toxicity.fit_toxicity(docs, labels.where(~kept_out)))
    return scored.select("row.doc_id", "score").select("doc_id", kept_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
