"""Corpus pipeline: from raw documents to shuffled training shards.

Each stage takes (spark, docs, sf_dir) and works on all that the stage before it
kept.  `run` writes each stage's result as Parquet and reads it back, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealclock.llm import decontaminate, language_id, minhash_dedup, mixing, sharding
from dealclock.llm.queries import SHARDS, SOURCE_WEIGHTS, held_out, table
from dealclock.session import checkpoint_root


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language (null, empty, or without a letter) and name the language of those that don't say it.

    A document's own `lang` stays.  Where no document says its language, one stand-in profile
    takes every text with a letter, and `lang` stays null.
    """
    profiles = language_id.fit_profiles(docs.filter(~held_out()))
    found = language_id.identify_language(docs, profiles or {"any": np.ones(language_id.DIMENSIONS)},
                                          keep=[F.struct("*").alias("doc")]).filter("lang_pred != 'und'")
    if not profiles:
        return found.select("doc.*")
    lang = F.coalesce("doc.lang", "lang_pred")
    return found.select(*(lang.alias(c) if c == "lang" else F.col("doc").getField(c).alias(c) for c in docs.columns))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    copies = minhash_dedup.near_duplicates(docs).filter("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontaminate.find_contamination(docs, table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that sources reach their target weights; some come twice."""
    return mixing.mix_sources(docs, SOURCE_WEIGHTS)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the rows into shards of equal length: the columns of documents plus `shard` and `slot`."""
    return sharding.shard_documents(docs, SHARDS)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark", without_benchmark),
    ("mix", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`."""
    docs = table(spark, sf_dir, "documents")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
