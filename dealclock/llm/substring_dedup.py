"""Removal of passages that occur more than once, by super-k-mer partitioning.

A window is `k` consecutive words.  Its minimiser is the first among its runs of
three words, in an order that puts common runs last and is random otherwise.  Equal
windows have equal minimisers, so a bucket of minimisers can be searched by itself,
and no common phrase draws a large part of the corpus into one bucket.  Neighbouring windows mostly share their
minimiser and travel together, as one packed string of their words.  In its
bucket, sorting the windows shows which occur again.

Before they travel, strings that a task holds more than once are reduced to one
and their places are reported at once.  So a passage that a large part of all
documents share reaches its bucket once per task, not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealclock.llm.text_arrays import WORD_BASE, Ranges, run_hashes, whitespace_words, words_of

MINIMISER_WORDS = 3
#: Runs are counted in this many cells; a cell with this share of all runs counts as common.
CELLS = 1 << 18
COMMON = 1e-4
#: Words of the corpus for each bucket; its strings hold a few times as many, as they overlap.
BUCKET_WORDS = 1 << 20
#: Text bytes whose strings are packed together.
PACK_BYTES = 24 << 20
MARKS = "key long, hash long, start int, length int"
PACKED = "bucket int, key array<long>, hash array<long>, start array<int>, windows array<int>, text binary"


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each run of `width` values, by doubling."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def common_cells(docs: DataFrame) -> tuple[np.ndarray, int]:
    """For each cell of runs 0 if it is rare, else 1, 2, ... for each doubling of its share; and the runs of all texts.

    A task reports the cells that hold half of `COMMON` of its own runs.  What it
    leaves out is less than that half of any cell's share, so every common cell is
    seen, and no more than 2 / `COMMON` cells come back.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            for words in words_of(batch.column(0), whitespace_words()):
                runs = run_hashes(words.codes, MINIMISER_WORDS)
                total += np.bincount((runs % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        cells = np.flatnonzero(total > total.sum() * COMMON / 2)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(cells, -1)), pa.array(np.append(total[cells], total.sum()))],
                                         ["cell", "n"])

    counts = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    everything = counts.filter("cell = -1").select(F.col("n").alias("of"))  # one row
    found = counts.crossJoin(F.broadcast(everything)).filter(F.col("n") >= F.col("of") * COMMON / 2)
    classes, runs = np.zeros(CELLS, np.uint8), 0
    for cell, n, of in found.collect():
        if cell < 0:
            runs = n
        else:
            classes[cell] = 1 + int(np.log2(2 * n / of / COMMON))
    return classes, runs


def super_kmers(codes: np.ndarray, bounds: np.ndarray, k: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of windows and minimiser of each run of windows that share it; rows start at `bounds`."""
    counts = np.maximum(np.diff(bounds) - k + 1, 0)
    upto = np.cumsum(counts)
    starts = np.arange(upto[-1] if len(upto) else 0) + np.repeat(bounds[:-1] - (upto - counts), counts)
    if not len(starts):
        return starts, starts, starts.astype(np.uint64)
    runs = run_hashes(codes, MINIMISER_WORDS)
    order = common[(runs % np.uint64(CELLS)).astype(np.int64)].astype(np.uint64) << np.uint64(58) | runs >> np.uint64(6)
    least = window_minimum(order, k - MINIMISER_WORDS + 1)[starts]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(least) != 0) | (np.diff(starts) != 1)]))
    return starts[first], np.diff(first, append=len(starts)), least[first]


def repeated_windows(codes: np.ndarray, windows: np.ndarray, several: np.ndarray, k: int) -> np.ndarray:
    """Start, in `codes`, of each window that occurs more than once.

    `codes` are the words of strings one after the other; `windows` is the number
    of windows of each and `several` says that its string occurs more than once.
    """
    upto = np.cumsum(windows)
    at = np.arange(upto[-1]) + np.repeat(np.arange(len(windows)) * (k - 1), windows)
    one, two = (Ranges(codes, base).hash(at, at + k) for base in (WORD_BASE, WORD_BASE ^ 0x5DEECE66D0))
    order = np.argsort(one, kind="stable")
    same = np.concatenate([[False], (np.diff(one[order]) == 0) & (np.diff(two[order]) == 0), [False]])
    again = np.repeat(several, windows)
    group = np.cumsum(~same[:-1]) - 1  # windows in sorted order, by content
    total = np.bincount(group, 1 + again[order])
    repeated = np.zeros(len(at), bool)
    repeated[order] = total[group] > 1
    return at[repeated]


def repeated_passages(docs: DataFrame, k: int) -> DataFrame:
    """Ranges of words (start, length) covered by repeated windows; `docs` has key, hash and text."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    common, runs = common_cells(docs)
    buckets = max(16 * partitions, runs // BUCKET_WORDS)  # enough to keep all tasks busy, and of bounded size

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, packs = [], 0, 0

        def flush() -> Iterator[pa.RecordBatch]:
            keys, hashes, starts, windows, least, content = (np.concatenate([h[i] for h in held]) for i in range(6))
            texts = [t for h in held for t in h[6]]
            _, first, which, times = np.unique(content, return_index=True, return_inverse=True, return_counts=True)
            several = times[which] > 1
            rows = {name: [] for name in ("bucket", "key", "hash", "start", "windows", "text")}

            def add(bucket: int, at: np.ndarray, text: bytes | None, counts: np.ndarray) -> None:
                for name, value in zip(rows, (bucket, keys[at], hashes[at], starts[at], counts, text), strict=True):
                    rows[name].append(value)

            known = np.flatnonzero(several)
            for i in range(0, len(known), 4096):
                add(-1 - (packs * 7919 + i // 4096) % buckets, known[i:i + 4096], None, windows[known[i:i + 4096]])
            bucket = (least[first] % np.uint64(buckets)).astype(np.int64)
            first = first[np.argsort(bucket, kind="stable")]
            bucket.sort()
            cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(bucket)]
            codec = pa.Codec("zstd", 3)
            for a, b in zip(cuts, cuts[1:], strict=False):
                at = first[a:b]
                text = b" ".join([texts[i] for i in at])
                packed = len(text).to_bytes(8, "little") + codec.compress(text, asbytes=True)
                add(int(bucket[a]), at, packed, np.where(several[at], -windows[at], windows[at]))
            types = {"bucket": pa.int32(), "key": pa.list_(pa.int64()), "hash": pa.list_(pa.int64()),
                     "start": pa.list_(pa.int32()), "windows": pa.list_(pa.int32()), "text": pa.binary()}
            yield pa.RecordBatch.from_arrays([pa.array(v, types[c]) for c, v in rows.items()], list(rows))

        for batch in batches:
            for words in words_of(batch.column(2), whitespace_words()):
                first, windows, least = super_kmers(words.codes, words.bounds, k, common)
                if not len(first):
                    continue
                row = np.searchsorted(words.bounds, first, "right") - 1
                key, hashed = (batch.column(i).to_numpy(zero_copy_only=False)[words.first_row + row] for i in (0, 1))
                last = first + windows + k - 2
                data = words.data.tobytes()
                held.append((key, hashed, first - words.bounds[row], windows, least,
                             Ranges(words.codes, WORD_BASE).hash(first, last + 1),
                             [data[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[last].tolist(),
                                                        strict=True)]))
                size += len(data)
                if size >= PACK_BYTES:
                    yield from flush()
                    held, size, packs = [], 0, packs + 1
        if held:
            yield from flush()

    def search(bucket: pa.Table) -> pa.Table:
        key, hashed, start, windows = (bucket.column(c).combine_chunks().flatten().to_numpy()
                                       for c in ("key", "hash", "start", "windows"))
        if bucket.column("bucket")[0].as_py() < 0:  # places known to be repeated
            return pa.table({"key": key, "hash": hashed, "start": start, "length": windows + np.int32(k - 1)})
        texts = [t.as_py() for t in bucket.column("text")]
        codec = pa.Codec("zstd")
        whole = b" ".join(codec.decompress(t[8:], int.from_bytes(t[:8], "little"), asbytes=True) for t in texts)
        codes = np.concatenate([w.codes for w in words_of(pa.array([whole], pa.large_binary()), whitespace_words())])
        several, windows = windows < 0, np.abs(windows).astype(np.int64)
        found = repeated_windows(codes, windows, several, k)
        string_at = np.cumsum(windows + k - 1) - (windows + k - 1)
        string = np.searchsorted(string_at, found, "right") - 1
        found, string = found[~several[string]], string[~several[string]]
        run = np.flatnonzero(np.concatenate([[True], (np.diff(found) != 1) | (np.diff(string) != 0)])[:len(found)])
        lengths = np.diff(run, append=len(found)) + k - 1
        string, offset = string[run], (found - string_at[string])[run]
        return pa.table({"key": key[string], "hash": hashed[string], "start": (start[string] + offset).astype(np.int32),
                         "length": lengths.astype(np.int32)})

    return docs.mapInArrow(pack, PACKED).groupBy("bucket").applyInArrow(search, MARKS)


def remove_repeated_passages(docs: DataFrame, k: int = 35, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """One row per document: id, `n_words`, `n_removed` and `kept_text`.

    Each word goes that is covered by a window of `k` words which also starts
    anywhere else, in the same document or another; the first place goes too.
    The words left are joined by single spaces.  Null and empty texts, and texts
    with fewer than `k` words, lose nothing; null becomes the empty text.  Ids are
    whole numbers; repeated and null ids are handled row by row.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(id_col).cast("long"), F.lit(0)).alias("key"),
                       F.xxhash64(text_col).alias("hash"), F.coalesce(text_col, F.lit("")).alias("text"))
    ranges = repeated_passages(rows.select("key", "hash", "text"), k).groupBy("key", "hash").agg(
        F.collect_set(F.struct("start", "length")).alias("ranges"))  # of one document

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept = [], [], []
            for text, found in zip(batch.column(1).cast(pa.large_binary()), batch.column(2), strict=True):
                words = text.as_py().split()
                totals.append(len(words))
                if found.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    start, length = (found.values.field(i).to_numpy() for i in (0, 1))
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + length, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                removed.append(totals[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], [id_col, "n_words", "n_removed", "kept_text"])

    kind = docs.schema[id_col].dataType.simpleString()
    return rows.join(ranges, ["key", "hash"], "left").select("id", "text", "ranges").mapInArrow(
        cut, f"`{id_col}` {kind}, n_words long, n_removed long, kept_text string")
