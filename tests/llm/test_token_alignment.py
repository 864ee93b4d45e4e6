"""Alignment of two tokenizers equals a walk over both lists of tokens, on odd and long texts too."""

import os
import random
from collections import Counter

import pytest

from dealclock.llm import token_alignment
from dealclock.llm.token_alignment import align_tokens, byte_level_tokenizer, link_support, piece_tokenizer

BITS = [" ", "  ", "\n", "\t", "a", "word", " the", "é", "\xa0", "　", "▁", "<|endoftext|>", "<s>", "<0x0A>", "'s", "don't",
        "12", "!!", "ﬁ", "größe", "слово", "日本", "\x00", "​", "\U0001F600", "\r\n", ".", " \n", "½"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def tokenizers(files):
    with open(files[0], encoding="utf-8") as f, open(files[1], "rb") as g:
        return byte_level_tokenizer(f.read()), piece_tokenizer(g.read())


def walk(text, tokenizers):
    """Ids of both kinds per group, and all links of ids, from whole texts."""
    spaced = " " + (text or "")
    spans = []
    for encode, known in tokenizers:
        ids, end = encode([spaced])[0] if text else [], 0
        if b"".join(known[i] for i in ids) != spaced.encode():
            return [], []
        spans.append([(i, end, end := end + len(known[i])) for i in ids])
    a, b = spans
    ends = sorted({e for *_, e in a} & {e for *_, e in b})
    groups = ["|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in spans)
              for low, high in zip([0, *ends], ends, strict=False)]
    return groups, [(i, j) for i, s, e in a for j, t, u in b if s < u and t < e]


def check(spark, texts, files, tokenizers):
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(texts)], "doc_id long, text string, row int, groups string")
    aligned = align_tokens(docs.repartition(3), *files)
    rows = aligned.filter("row is not null").join(link_support(aligned), "row", "left").collect()
    expected = [walk(t, tokenizers) for t in texts]
    counts = Counter(pair for _, links in expected for pair in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    assert len(rows) == len(texts)
    for r in rows:
        groups, links = expected[r.doc_id]
        assert r.groups == ";".join(groups), texts[r.doc_id]
        assert (r.n_groups, r.n_links) == (len(groups), len(links))
        assert (r.n_best or 0, r.count_sum or 0) == (sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links))
        assert sum(r.pair_n) == r.n_links and (r.n_a > 0) == (r.n_b > 0) == bool(groups)


def test_alignment_equals_a_walk(spark, files, tokenizers):
    rng = random.Random(3)
    texts = ["".join(rng.choice(BITS) for _ in range(rng.randrange(1, 14))) for _ in range(600)]
    check(spark, [*texts, None, "", " ", "  ", "a ", *texts[:50]], files, tokenizers)


def test_long_texts_are_aligned_in_parts(spark, files, tokenizers, monkeypatch):
    monkeypatch.setattr(token_alignment, "SLICE_BYTES", 100)
    check(spark, ["größe, don't  stop " * 20, "x" * 500, "a b", "unbelievably " * 30 + "▁", None], files, tokenizers)


def test_no_documents(spark, files):
    aligned = align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert aligned.count() == 0 and link_support(aligned).count() == 0


def test_counts_beyond_the_broadcast_bound(spark, files, tokenizers, monkeypatch):
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", 3)
    check(spark, ["one two three", "two, three four", "one one one"], files, tokenizers)
