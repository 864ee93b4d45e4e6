"""Deduplication against brute force on made-up texts."""

import random
import re

import numpy as np
import pytest

from dealclock.llm import embedding_join, minhash_dedup, substring_dedup
from dealclock.llm.embedding_join import near_vectors, spanning_edges
from dealclock.llm.minhash_dedup import near_duplicates
from dealclock.llm.substring_dedup import remove_repeated_passages


def components(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def edited_texts(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for n in (1, 3, 12, 60, 200, 400):
        base = rng.choices(vocabulary, k=n)
        for edits in (0, 0, 1, 2, n // 60, n // 25):
            words = base[:]
            for _ in range(edits):
                words[rng.randrange(n)] = rng.choice(vocabulary)
            texts.append(" ".join(words).upper() if edits == 1 else "\n".join(words))
    return texts


def chain_of_texts(seed):
    """Each text is the one before with six words in fifty replaced: neighbours are linked, most others are not."""
    rng = random.Random(seed)
    words, texts = [f"c{i}" for i in range(300)], []
    for i in range(0, 300, 12):
        words[i:i + 6] = [f"d{rng.random()}" for _ in range(6)]
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("block_values", [500_000, 3_000])
def test_near_duplicates(make_docs, monkeypatch, block_values):
    """Small blocks cut every group into parts."""
    monkeypatch.setattr(minhash_dedup, "BLOCK_VALUES", block_values)
    docs = make_docs([*edited_texts(1), *chain_of_texts(2)])
    sets = {}
    for r in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower())
        sets[r.doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and
             100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = components(sets, links)
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("bucket_words", [1 << 20, 2])
def test_repeated_passages(make_docs, monkeypatch, bucket_words):
    """Few buckets, and many."""
    monkeypatch.setattr(substring_dedup, "BUCKET_WORDS", bucket_words)
    rng = random.Random(2)
    passage = [f"p{i}" for i in range(12)]
    texts = [" ".join(rng.choices("abcdefghij", k=rng.randrange(40)) + passage[:rng.randrange(13)]
                      + rng.choices("abcdefghij", k=rng.randrange(40))) for _ in range(30)]
    docs = make_docs([*texts, texts[0], " ".join(passage * 2), "same " * 30])
    k, windows, words = 6, {}, {}
    for r in docs.collect():
        words[r.doc_id] = w = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        for i in range(len(w) - k + 1):
            windows.setdefault(tuple(w[i:i + k]), []).append((r.doc_id, i))
    gone = {(d, i + j) for places in windows.values() if len(places) > 1 for d, i in places for j in range(k)}
    want = {d: " ".join(x for i, x in enumerate(w) if (d, i) not in gone) for d, w in words.items()}
    got = remove_repeated_passages(docs, k=k).collect()
    assert {r.doc_id: r.kept_text for r in got} == want
    assert all(r.n_words == len(words[r.doc_id]) and r.n_words - r.n_removed == len(r.kept_text.split()) for r in got)


@pytest.mark.parametrize("per_pivot", [8192, 3])
def test_near_vectors(spark, monkeypatch, per_pivot):
    """One pivot, and many."""
    monkeypatch.setattr(embedding_join, "PER_PIVOT", per_pivot)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 8))
    vectors = np.concatenate([base, base[:20] + rng.normal(size=(20, 8)) * 0.1, base[:5]]).astype(np.float32)
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(100 + i, v) for i, v in enumerate(odd)]
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    links = [(i, j) for i, j in zip(*np.nonzero(close), strict=True) if i < j]
    want = components([r[0] for r in rows], links)
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r.vec_id: r.component_id for r in got} == want
    assert {r.vec_id: r.n_links for r in got if r.vec_id < 100} == dict(enumerate((close.sum(axis=1) - 1).tolist()))
    assert all(r.n_links == 0 and r.kept for r in got if r.vec_id >= 100)


def test_spanning_edges():
    rng = np.random.default_rng(4)
    for _ in range(100):
        n, m = rng.integers(2, 30), rng.integers(0, 40)
        a, b = rng.integers(0, n, m), rng.integers(0, n, m)
        x, y = spanning_edges(a, b)
        assert len(x) < n
        assert components(range(n), list(zip(a, b, strict=True))) == components(range(n), list(zip(x, y, strict=True)))
