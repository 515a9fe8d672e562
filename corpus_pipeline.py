"""Turns raw documents into packed training sequences.

Documents without a recognisable language go, one document of each group of
near duplicates stays, passages that an earlier document has are cut, and what
is left is tokenised and packed. ``run`` writes each stage's result to the
session's shared folder and reads it again for the next, so a stage never
repeats the work before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copurchase.llm import language, packing, simhash, windows
from copurchase.session import new_run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents for which no language can be told: null texts and texts without a letter."""
    model = language.fit_languages(docs)
    if model is None:  # no document has a label to learn from
        return docs.where(language.has_letter(F.col("text")))
    found = language.identify_languages(docs, model)
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: that with the smallest id, null ids last.

    Rows are told apart by a hash of id and text, which stays the same however
    often the table is read; of full copies, which share it, one row stays.
    """
    # All input columns stay in one, so that none can clash with the stage's own.
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key"), F.col("doc_id").alias("id"), "text")
    found = simhash.near_duplicates(keyed.select("row_key", "text"), id_col="row_key")
    groups = found.select(F.col("doc_id").alias("row_key"), "component_id").distinct()
    rows = keyed.groupBy("row_key").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    order = F.struct(F.col("id").isNull(), "id", "row_key")
    first = (rows.join(groups, "row_key").groupBy("component_id").agg(F.min_by(F.struct("row_key", "copies"), order).alias("first"))
             .select("first.*"))
    kept = keyed.select("row_key", "row").join(first, "row_key")
    # Only rows that have copies need to be brought together.
    return kept.where("copies = 1").union(kept.where("copies > 1").dropDuplicates(["row_key"])).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that a document with a smaller id has; documents of which nothing is left go.

    Null texts and texts without a word have no passages and stay. Rows that share an
    id, or have none, keep the passages that they have in common.
    """
    left = windows.remove_repeated_windows(docs).where("n_removed = 0 OR n_removed < n_words")
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return left.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack; one row for each piece of a document in a sequence. A null text is packed as an empty one."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents in a folder; an empty table gives no rows."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
