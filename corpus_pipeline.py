"""From raw documents to token ids: language, copies, repeated passages, benchmark leaks, encoding.

Each stage takes the documents that the one before it left, in a Parquet
table under the session's shared checkpoint folder, and returns them with the
columns of `documents`; the last returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placestat.llm.bpe import encode_texts, read_vocabulary
from placestat.llm.columns import materialize
from placestat.llm.decontaminate import find_benchmark
from placestat.llm.language import UNKNOWN, identify_languages
from placestat.llm.repeats import remove_repeats
from placestat.llm.simhash import near_duplicates


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter; fill in languages that are missing.

    They stay missing if no document has one to learn from.
    """
    found = identify_languages(docs, docs, keep=[c for c in docs.columns if c != "doc_id"])
    known = F.coalesce("lang", F.nullif("lang_pred", F.lit(UNKNOWN)))
    return found.filter(F.col("text").rlike(r"\p{L}")).withColumn("lang", known).select(docs.columns)


def distinct_ids(docs: DataFrame) -> DataFrame:
    """One row per id, with every text kept.

    Repeated rows become one.  A text without an id, or with the id of another
    text, gets one made from its hash, above 2^62: in a group of near copies,
    documents with an id of their own come first.
    """
    if docs.groupBy("doc_id").count().filter("count > 1 or doc_id is null").isEmpty():
        return docs
    digest = F.xxhash64("text")
    made = digest.bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    given = docs.filter(F.col("doc_id").isNotNull())
    repeated = given.groupBy("doc_id").agg(F.min(digest).alias("_first"), F.count(F.lit(1)).alias("_rows")).filter("_rows > 1")
    given = given.join(repeated, "doc_id", "left").withColumn(
        "doc_id", F.when(F.col("_first") != digest, made).otherwise(F.col("doc_id"))).select(docs.columns)
    missing = docs.filter(F.col("doc_id").isNull()).withColumn("doc_id", made)
    return materialize(given.unionByName(missing).dropDuplicates(["doc_id"]), "distinct-ids")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    docs = distinct_ids(docs)
    found = near_duplicates(docs, shingle=4, distance=4)
    return docs.join(found.filter("doc_id = component").select("doc_id"), "doc_id", "left_semi")


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 bytes or more that an earlier document has too."""
    left = remove_repeats(docs).select("doc_id", F.col("kept_text").alias("text"), F.length("kept_text").cast("long").alias("n_chars"))
    return docs.drop("text", "n_chars").join(left, "doc_id").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold most of a benchmark item; items under five words turn up in any text and don't count."""
    leaks = find_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).filter("n_words >= 5")
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, by byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    vocabulary = read_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return encode_texts(docs, vocabulary).select("doc_id", "n_tokens", "ids", "ids_sha256", "decoded_sha256")


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("repeated_passages", without_repeats),
    ("benchmark", without_benchmark),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over `documents`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
