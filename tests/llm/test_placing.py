"""Sharding, mixing and token files: laws and round trips."""

import os
import zlib

import numpy as np
import pytest

from dealclock.llm.mixing import copies_to_take, mix_sources
from dealclock.llm.sharding import shard_documents
from dealclock.llm.token_file import pack, read_token_file, unpack, write_token_file


def test_shards_are_a_reproducible_permutation(spark):
    for n in (0, 1, 2, 17, 1000):
        rows = spark.range(n).withColumnRenamed("id", "doc_id")
        placed = {r.doc_id: (r.shard, r.slot) for r in shard_documents(rows, 4, seed=1).collect()}
        assert sorted(placed.values()) == sorted((i % 4, i // 4) for i in range(n))
        again = shard_documents(rows.repartition(3), 4, seed=1).collect()
        assert placed == {r.doc_id: (r.shard, r.slot) for r in again}
    assert [placed[i] for i in range(8)] != [(i % 4, i // 4) for i in range(8)]


def test_sharding_keeps_repeated_rows(make_docs):
    docs = make_docs(["x", "y"])
    placed = shard_documents(docs.unionByName(docs), 3).collect()
    assert len({(r.shard, r.slot) for r in placed}) == 10 and placed[0].asDict().keys() == {*docs.columns, "slot"}


def test_mix_reaches_targets(make_docs):
    docs = make_docs([" ".join(["w"] * (1 + i * i % 97)) for i in range(600)], sources=("a", "b", None, "c"))
    taken = copies_to_take(docs, [3.0, 1.0, 2.0]).collect()
    sizes, mixed, targets = {}, {}, {}
    for r in taken:
        assert 0 <= r.copies <= 2 and r.size == len((r.text or "").split())
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        mixed[r.source] = mixed.get(r.source, 0) + r.size * r.copies
        targets[r.source] = r.target
    total = 1.5 * sum(sizes.values())
    # weights 3, 1, 2, 3 in the order a, b, c, null; a and null stop at twice their size, b and c share the rest
    left = total - 2 * sizes["a"] - 2 * sizes[None]
    assert targets == pytest.approx({"a": 2 * sizes["a"], None: 2 * sizes[None], "b": left / 3, "c": left * 2 / 3})
    assert all(abs(mixed[s] - targets[s]) < 150 for s in sizes)
    assert mix_sources(docs, [3.0, 1.0, 2.0]).count() == sum(r.copies for r in taken)


def test_blocks_round_trip():
    rng = np.random.default_rng(0)
    for n in (0, 1, 1023, 1024, 1025, 5000):
        for high in (1, 50_000, 2**32 - 1):
            ids = rng.integers(0, high, n, dtype=np.uint32)
            ids[: n // 50] = high
            packed = pack(ids)
            assert np.array_equal(unpack(packed), ids) and np.array_equal(unpack(packed, 3, n - 1), ids[3:max(3, n - 1)])


def test_token_file_equals_the_tokenizer(spark, make_docs, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = make_docs(["Hello, World! don't", "größe ΑΣ é\x1cx y <|endoftext|> a.b", "a  b\n\nc 12,5 \U0001F600", "long " * 9000])
    write_token_file(docs, str(tmp_path / "tokens"), file)
    tokenizer, at = Tokenizer.from_file(file), 0
    got = {r.doc_id: r for r in read_token_file(spark, str(tmp_path / "tokens")).collect()}
    for r in docs.orderBy("doc_id").collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert (got[r.doc_id].start, got[r.doc_id].n_tokens, got[r.doc_id].ids_crc32) == (at, len(ids), crc)
        at += len(ids)
