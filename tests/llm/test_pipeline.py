"""Stages of the corpus pipeline on small tables."""

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

#: Column names that the stages use themselves; a corpus may bring its own.
EXTRA = ["score", "lang_pred", "size", "target", "copies", "_group", "_part", "doc", "id", "row", "kept", "item_id", "_text"]


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents: 60 of their own, a near copy and an exact copy, one with a benchmark item, and texts without letters."""
    rng = random.Random(5)
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = [prose(rng, 80) for _ in range(60)]
    item = prose(rng, 30)
    texts += [texts[3] + " end", texts[4], f"{texts[5][:90]} {item} {prose(rng, 40)}", None, "", " \n", "12 % !"]
    rows = [(i, t, None if i % 7 == 0 else "en", "ab"[i % 2] if i % 5 else None, len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").select(
        "*", *(F.concat(F.lit(f"{c}-"), F.col("doc_id")).alias(c) for c in EXTRA))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_keeps_the_rows_it_should_with_all_their_columns(spark, corpus):
    given = spark.read.parquet(f"{corpus}/documents.parquet")
    docs, kept = given, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, corpus).cache()
        assert docs.columns == given.columns + (["shard", "slot"] if name == "shards" else [])
        rows = docs.collect()
        for r in rows:
            assert [r[c] for c in EXTRA] == [f"{c}-{r.doc_id}" for c in EXTRA]
        kept[name] = [r.doc_id for r in rows]
    assert sorted(kept["language"]) == list(range(63))
    assert sorted(kept["near duplicates"]) == [*range(60), 62]
    assert sorted(kept["benchmark"]) == list(range(60))
    assert set(kept["mix"]) <= set(range(60)) and 80 <= len(kept["mix"]) <= 100
    assert sorted(kept["shards"]) == sorted(kept["mix"])
    assert len({(r.shard, r.slot) for r in rows}) == len(rows)


def test_predicted_language_fills_gaps(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    rows = corpus_pipeline.known_language(spark, docs, corpus).collect()
    assert {r.lang for r in rows} == {"en"} and any(r.doc_id % 7 == 0 for r in rows)


def test_pipeline_runs_on_a_folder(spark, corpus):
    out = corpus_pipeline.run(spark, corpus)
    assert set(out.columns) >= {"doc_id", "text", "shard", "slot", *EXTRA} and out.count() > 0


def test_texts_stay_without_any_language_label(spark):
    texts = ["a plain text", "ещё один", "x", None, "", " \n", "12 % !"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == [0, 1, 2] and {r.lang for r in kept} == {None}
