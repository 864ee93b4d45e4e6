"""Jobs over the tables of a corpus folder: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealclock.llm import (
    decontaminate,
    embedding_join,
    language_id,
    license_scan,
    minhash_dedup,
    mixing,
    nearest_vectors,
    sharding,
    substring_dedup,
    token_alignment,
    token_file,
    toxicity,
)
from dealclock.session import checkpoint_root

#: Relative weights of the sources, in turn.
SOURCE_WEIGHTS = [3.0, 1.0, 2.0]
SHARDS = 16


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of all documents, by a checksum of the id: models never learn from them."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language and score of every document; profiles learn from those not held out."""
    docs = table(spark, data_dir, "documents")
    profiles = language_id.fit_profiles(docs.filter(~held_out()))
    return language_id.identify_language(docs, profiles, keep=["doc_id", held_out().alias("held_out")])


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return minhash_dedup.near_duplicates(table(spark, data_dir, "documents"), shingle_words=4)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.95."""
    return embedding_join.near_vectors(table(spark, data_dir, "embeddings"), cosine=0.95)


def license_finds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that each document names, with their places."""
    return license_scan.scan_licenses(table(spark, data_dir, "documents"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as a token file and list where each one lies, with a checksum, from the file."""
    path = f"{checkpoint_root(spark)}/tokens-{os.urandom(8).hex()}"
    token_file.write_token_file(table(spark, data_dir, "documents"), path,
                                os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_file.read_token_file(spark, path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document; shards differ by one row at most."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.shard_documents(rows, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of the sources takes of every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    sizes = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.copies_to_take(sizes, SOURCE_WEIGHTS, size=F.col("size")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 35 words or more that occur again."""
    cut = substring_dedup.remove_repeated_passages(table(spark, data_dir, "documents"), k=35)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that stand in documents, word for word or slightly edited."""
    return decontaminate.find_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; the model learns from labelled documents that are not held out."""
    docs = table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, table(spark, data_dir, "labels").filter(~held_out()),
                                  toxicity.character_model(docs))
    return toxicity.score_toxicity(docs, model, keep=["doc_id", held_out().alias("held_out")])


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings nearest to every fiftieth one."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest_vectors.nearest(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def token_alignment_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers cut every document, and how common its links between their ids are."""
    aligned = token_alignment.align_tokens(
        table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    return (aligned.filter("row is not null").select("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", digest.alias("sha"))
            .join(token_alignment.link_support(aligned), "row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).alias("count_sum"), F.col("sha").alias("groups_sha256")))
