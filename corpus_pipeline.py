"""A corpus made ready for training: readable, free of copies, mixed and tokenized.

Every stage takes (spark, docs, folder) and returns a table; it is written as
Parquet and read again as the ``docs`` of the next stage.  All but the last
keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlab.llm import bpe, exact_dedup, language, mixing, near_dedup
from eventlab.llm.staging import Staging


def readable_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language at all (null texts and texts without letters), and
    give those that came without a ``lang`` the one found in their text."""
    staging = Staging(spark, "readable-language")
    rows = staging.with_row_ids(docs)
    found = language.identify_language(rows.withColumn("doc_id", F.col("_row_id")), language.fit_language(docs))
    found = staging.save(found.select(F.col("doc_id").alias("_row_id"), F.col("lang_pred").alias("_found")), "found")
    unreadable = F.col("_found") == language.UNDETERMINED
    kept = staging.without(rows, found.filter(unreadable).select("_row_id"))
    unlabelled = rows.filter("lang is null").select("_row_id")
    labels = staging.save(found.filter(~unreadable).join(unlabelled, "_row_id", "left_semi").distinct(), "labels")
    return kept.join(labels, "_row_id", "left").withColumn("lang", F.coalesce("lang", "_found")).select(*docs.columns)


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.distinct_documents(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    staging = Staging(spark, "near-copies")
    rows = staging.with_row_ids(docs)
    found = near_dedup.near_duplicates(rows.withColumn("doc_id", F.col("_row_id")))
    return staging.without(rows, found.filter("not kept").select(F.col("doc_id").alias("_row_id"))).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents from every source up to its budget of words, again where it asks for more."""
    return mixing.mix_documents(docs)


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document taken: doc_id, ids."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))


STAGES = [
    ("language", readable_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed_sources),
    ("tokens", tokenized),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in a folder."""
    staging = Staging(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = staging.save(stage(spark, docs, folder), f"stage-{number}")
    return docs
