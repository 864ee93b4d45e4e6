"""Benchmark items inside documents, found by edit distance.

The CGK random walk reads a word sequence with a pointer that, at each step,
stays or moves on by a random bit of the word it reads.  Two sequences that
differ by few edits soon read the same words at the same steps, so their edit
distance becomes a Hamming distance between the words read.  Keys of a few
sampled steps then find near-equal sequences; enough such keys, over the windows
that cover an item, reach the wanted recall.  Short items have short windows.  The
walk runs from every word of every document at once.  Edits also leave some run of
an item's words untouched, and items are looked for by such runs too.  Each find is
confirmed by its exact edit distance in words, over the length of the item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealclock.llm.tables import saved
from dealclock.llm.text_arrays import alphanumeric_words, run_hashes, words_of

#: Least words of an item, and the words of the windows that cover it, at every third word and at its end.
WINDOWS = {15: 12, 6: 6, 3: 3}
LONG, WINDOW, STRIDE = 15, 12, 3
#: Edits in up to a tenth of a long item's words leave at least so many in a row.
LONG_RUN = 6
SAMPLED = 5
WALKS = 2
#: Words of the benchmark that are searched in one pass over the documents.
PASS_WORDS = 4_000_000
FILTER_BITS = 22


def keys_needed(recall: float, edit_rate: float) -> int:
    """Keys per walk until one of a window agrees with probability `recall`.

    After an edit the pointers need about two steps to meet again.
    """
    agree = (1 - min(0.9, 2 * edit_rate)) ** SAMPLED
    return math.ceil(math.log(1 - recall) / math.log(1 - agree) / WALKS)


def untouched_run(words: int, edit_rate: float) -> int:
    """Words in a row that the edits allowed in an item of so many words leave at least."""
    edits = int(words * edit_rate)
    return max(1, math.ceil((words - edits) / (edits + 1)))


def walk_keys(codes: np.ndarray, starts: np.ndarray, window: int, keys: int) -> Iterator[np.ndarray]:
    """Keys of the walks from `starts`, one array for each of `WALKS` times `keys` samples of steps.

    A walk stays on the last word of its window.
    """
    rng = np.random.default_rng(window)
    steps = max(1, 3 * window // 2)  # three quarters of the window, on average
    padded = np.concatenate([codes, np.zeros(window, np.uint64)])
    factors = np.random.PCG64(13).random_raw(SAMPLED) | np.uint64(1)
    for walk in range(WALKS):
        # one step from each fifth of the walk, so that the words differ
        samples = [[int((i + rng.random()) * steps / SAMPLED) for i in range(SAMPLED)] for _ in range(keys)]
        found = np.full((keys, len(starts)), walk * keys, np.uint64) + np.arange(keys, dtype=np.uint64)[:, None]
        at, last = starts.copy(), starts + (window - 1)
        for step in range(1 + max(s[-1] for s in samples)):
            word = padded[at]
            for key, sample in enumerate(samples):
                for i in range(SAMPLED):
                    if sample[i] == step:
                        found[key] += word * factors[i]
            at += ((word >> np.uint64(32 * walk + step)) & np.uint64(1)).view(np.int64)
            np.minimum(at, last, out=at)
        yield from found


def edit_distance(item: np.ndarray, text: np.ndarray, limit: int) -> int:
    """Least edits (words inserted, deleted or replaced) from `item` to any part of `text`; above `limit` not exact."""
    if np.count_nonzero(np.isin(item, text)) < len(item) - limit:
        return limit + 1
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for i, word in enumerate(item, 1):
        new = np.concatenate([[i], np.minimum(row[:-1] + (text != word), row[1:] + 1)])
        row = np.minimum.accumulate(new - steps) + steps
        if row.min() > limit:
            return limit + 1
    return int(row.min())


@dataclass
class Benchmark:
    """Items as word codes, and the keys of their windows."""

    ids: list
    words: list[np.ndarray]
    text: np.ndarray  # all items, with gaps
    begins: np.ndarray
    #: by kind (walk or run) and number of words: filter, sorted keys, item and offset of each key
    tables: dict[tuple[str, int], tuple[np.ndarray, ...]]
    keys: int

    @classmethod
    def of(cls, ids: list, texts: list[str | None], keys: int, edit_rate: float) -> Benchmark:
        words = [w.codes[a:b] for w in words_of(pa.array(texts, pa.string()), alphanumeric_words())
                 for a, b in zip(w.bounds, w.bounds[1:], strict=False)]
        places: dict[tuple[str, int], list[tuple[int, int]]] = {}
        for item, w in enumerate(words):
            if len(w):
                run = LONG_RUN if len(w) >= LONG else min(WINDOW - 1, untouched_run(len(w), edit_rate))
                places.setdefault(("run", run), []).extend((item, at) for at in range(len(w) - run + 1))
            window = next((size for least, size in WINDOWS.items() if len(w) >= least), None)
            if window:
                end = len(w) - window
                places.setdefault(("walk", window), []).extend((item, at) for at in sorted({*range(0, end, STRIDE), end}))
        tables = {}
        gap = np.zeros(2 * WINDOW, np.uint64)
        text = np.concatenate([x for w in words for x in (w, gap)] or [gap])
        begins = np.cumsum([0] + [len(w) + len(gap) for w in words])
        for (kind, window), at in places.items():
            item, offset = np.array(at).T
            starts = begins[item] + offset
            found = np.concatenate(list(walk_keys(text, starts, window, keys))) if kind == "walk" \
                else run_hashes(text, window)[starts]
            order = np.argsort(found, kind="stable")
            bits = np.zeros(1 << FILTER_BITS, bool)
            bits[found >> np.uint64(64 - FILTER_BITS)] = True
            tables[kind, window] = (bits, found[order], *(np.tile(x, len(found) // len(item))[order] for x in (item, offset)))
        return cls(ids, words, text, begins, tables, keys)

    def search(self, codes: np.ndarray, bounds: np.ndarray, edit_rate: float) -> dict[tuple[int, int], tuple[int, int]]:
        """(row, item): (first word, edits) of the closest place of each item in each row."""
        best: dict[tuple[int, int], tuple[int, int]] = {}
        seen = set()
        begins = self.begins
        padded = np.concatenate([np.zeros(2, np.uint64), codes, np.zeros(WINDOW + 2, np.uint64)])
        for (kind, window), (bits, known, items, offsets) in self.tables.items():
            for key in walk_keys(codes, np.arange(len(codes)), window, self.keys) if kind == "walk" \
                    else [run_hashes(codes, window)]:
                hits = np.flatnonzero(bits[key >> np.uint64(64 - FILTER_BITS)])
                first, last = (np.searchsorted(known, key[hits], side) for side in ("left", "right"))
                at = np.repeat(hits, last - first)
                entry = np.repeat(last - np.cumsum(last - first), last - first) + np.arange(len(at))
                alike = self._windows_alike(padded, at, begins[items[entry]] + offsets[entry], window) \
                    if kind == "walk" else np.ones(len(at), bool)
                for place, found in zip(at[alike].tolist(), entry[alike].tolist(), strict=True):
                    item = int(items[found])
                    self._confirm(codes, bounds, place - int(offsets[found]), place, item, edit_rate, seen, best)
        return best

    def _windows_alike(self, text: np.ndarray, at: np.ndarray, item_at: np.ndarray, window: int) -> np.ndarray:
        """Is at least half of each item window in the text window, at its place or up to two words off?"""
        words = self.text[item_at[:, None] + np.arange(window)]
        near = np.zeros(words.shape, bool)
        for shift in range(-2, 3):
            near |= words == text[at[:, None] + np.arange(window) + shift + 2]
        return 2 * near.sum(axis=1) >= window

    def _confirm(self, codes, bounds, start, at, item, edit_rate, seen, best) -> None:
        """Compare an item with the text around its supposed start, once for each start."""
        row = int(np.searchsorted(bounds, at, "right")) - 1
        if (start, item) in seen or best.get((row, item), (0, 1))[1] == 0:
            return
        seen.add((start, item))
        words = self.words[item]
        first = max(start, int(bounds[row]))
        limit = int(len(words) * edit_rate)
        if np.array_equal(words, codes[start:start + len(words)]) and first == start \
                and start + len(words) <= bounds[row + 1]:
            edits = 0
        else:
            edits = edit_distance(words, codes[max(first - limit, bounds[row]):
                                               min(start + len(words) + limit, bounds[row + 1])], limit)
        if edits <= limit and ((row, item) not in best or edits < best[row, item][1]):
            best[row, item] = first - int(bounds[row]), edits


def find_contamination(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.2, recall: float = 0.999,
                       id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it: ids, `start_word` and `edits`.

    An item is found where at most `edit_rate` of its words are inserted, deleted
    or replaced; words are compared without case and punctuation.  Items of fewer
    than `LONG` words are always found, and so are longer ones with edits in up to
    a tenth of their words; `recall` sets how many walks look for the others.  Of
    several places of an item in a document, the one with the fewest edits counts.
    Null and empty texts and items find nothing, and long texts are searched whole.
    Items with equal texts are looked for once and each reported.  A benchmark of
    more than `PASS_WORDS` words is searched in several passes; the finds of each
    are written before the next, so that one pass at a time is in memory.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).filter("text is not null")
    items = items.withColumn("key", F.sha2("text", 256))
    texts = items.groupBy("key").agg(F.any_value("text").alias("text"))
    words = texts.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    passes = 1 + words // PASS_WORDS
    keys = keys_needed(recall, 0.1)
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, key string, start_word long, edits int"

    def finder(known: Benchmark):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for w in words_of(batch.column(1), alphanumeric_words()):
                    found = known.search(w.codes, w.bounds, edit_rate)
                    rows = pa.array([w.first_row + r for r, _ in found], pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(rows), pa.array([known.ids[i] for _, i in found], pa.string()),
                         pa.array([s for s, _ in found.values()], pa.int64()),
                         pa.array([e for _, e in found.values()], pa.int32())],
                        ["id", "key", "start_word", "edits"])
        return find

    results = []
    for number in range(passes):
        part = texts.filter(F.pmod(F.xxhash64("key"), F.lit(passes)) == number).collect()
        known = Benchmark.of([r.key for r in part], [r.text for r in part], keys, edit_rate)
        found = docs.select(id_col, text_col).mapInArrow(finder(known), schema)
        results.append(found if passes == 1 else saved(found))
    return reduce(DataFrame.unionByName, results).join(items.select("key", "item"), "key").select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), "start_word", "edits")
