"""Toxicity scores on text with its disguises undone.

A word may be disguised by look-alike signs (1d!ot), marks between its letters
(i.d.i.o.t), spaces (i d i o t) or repeated letters (idiiiot).  This is a noisy
channel: each sign could stand for several letters or for nothing, at a cost.
The Viterbi algorithm picks the reading that is likeliest under a character
model of the whole corpus.  Restored words are then scored by what labelled
texts show about them and about their beginnings, as many words are inflected.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealclock.llm.tables import saved
from dealclock.llm.text_arrays import byte_slices

#: Letters that a sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a",
              "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "*": "aeiou", "#": "aeiou", "%": "aeiou"}
#: Costs of reading a sign as a letter, and of skipping a look-alike, another mark, or a repeated letter.
REPLACED, SKIPPED, MARK, REPEATED = 0.5, 14.0, 0.5, 4.0
#: Look-alikes that may be punctuation before the first or after the last letter, and the cost of skipping them there.
PUNCTUATION, OUTSIDE = "!|+(*#%", 4.0
#: Look-alikes that are never skipped.
NO_MARKS = "@$€"
#: Signs that hide a letter.  No word hides more than `HIDDEN` in a row; of a longer row, such as a line of '#', the rest tells nothing.
HIDDEN = 12
ROW_OF_SIGNS = re.compile(r"[*#%]{13,}")
#: A word may be disguised if it holds a look-alike or marks among its letters, or a letter comes three times in a row.
SIGNS = re.compile(f"[{re.escape(''.join(LOOKALIKES))}]|" + r"[^\W\d_][\W\d_]+[^\W\d_]")
#: Numbers and amounts are no words.
NUMBER = re.compile(r"[^\w$@]*[$€]?\d[\d.,:/+-]*[%$€]?[^\w$@]*")
DRAWN_OUT = re.compile(r"([^\W\d_])\1\1")
LETTERS = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5, 6, 7, 8)
A = 27  # a to z, and 0 for a word's border
CONTEXT = 4


@dataclass
class CharacterModel:
    """Log probability of each letter after the `CONTEXT` letters before it."""

    row: np.ndarray  # for each context; one that the corpus lacks has the row of its last letters
    logs: np.ndarray


def character_model(docs: DataFrame, text_col: str = "text") -> CharacterModel:
    """Which letters follow which in every whole text of `docs`; shorter contexts smooth the longer ones."""
    letter = np.zeros(256, np.int64)
    letter[97:123] = letter[65:91] = np.arange(1, A)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(A ** (CONTEXT + 1), np.int64)
        for batch in batches:
            for _, data, _ in byte_slices(batch.column(0), 4 << 20):
                x = np.concatenate([[0] * CONTEXT, letter[data], [0]])
                codes = np.zeros(len(x) - CONTEXT, np.int64)
                for place in range(CONTEXT + 1):
                    codes = codes * A + x[place:place + len(codes)]
                total += np.bincount(codes, minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["code", "n"])

    counted = docs.select(text_col).mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    codes, n = counted.toPandas().to_numpy(np.int64).reshape(-1, 2).T  # at most 27 ** 5, in practice a hundredth
    rates = np.full((1, A), 1 / A)
    for length in range(CONTEXT):
        counts = np.bincount(codes % A ** (length + 1), n, A ** (length + 1)).reshape(-1, A)
        rates = smoothed(counts, np.tile(rates, (len(counts) // len(rates), 1)))
    seen, place = np.unique(codes // A, return_inverse=True)
    counts = np.bincount(place * A + codes % A, n, len(seen) * A).reshape(-1, A)
    row = np.arange(A ** CONTEXT) % len(rates)
    longest = smoothed(counts, rates[row[seen]])
    row[seen] = len(rates) + np.arange(len(seen))
    return CharacterModel(row.astype(np.int32), np.log(np.concatenate([rates, longest])).astype(np.float32))


def smoothed(counts: np.ndarray, rates: np.ndarray) -> np.ndarray:
    """Rates from counts, to which shorter contexts' `rates` add the weight of five letters."""
    return (counts + 5 * rates) / (counts.sum(axis=1, keepdims=True) + 5)


def restore(text: str, model: CharacterModel) -> str:
    """The likeliest reading of a disguised word, or of letters spaced apart, in lower case.

    A space is a border between words or nothing, as the character model has it.
    """
    text = ROW_OF_SIGNS.sub(lambda row: row[0][:HIDDEN], text.lower())
    inner = [i for i, sign in enumerate(text) if sign.isalnum()] or [len(text)]
    drawn_out = {m[1] for m in DRAWN_OUT.finditer(text.replace(" ", ""))}
    states: dict[int, tuple[float, tuple]] = {0: (0.0, ())}  # by the last letters: score, and letters read
    before = ""
    for i, sign in enumerate(text):
        if sign.isalpha() or sign == " ":
            options = [(sign, 0.0)]
        else:
            options = [(x, REPLACED) for x in LOOKALIKES.get(sign, "")]
        if sign == " ":
            skip = 0.0
        elif sign in NO_MARKS:
            skip = math.inf
        elif sign.isalpha():
            skip = REPEATED if sign == before and sign in drawn_out else math.inf
        elif sign not in LOOKALIKES:
            skip = MARK
        else:
            skip = OUTSIDE if sign in PUNCTUATION and not inner[0] <= i <= inner[-1] else SKIPPED
        after: dict[int, tuple[float, tuple]] = {}
        for last, (score, read) in states.items():
            logs = model.logs[model.row[last]]
            for letter, cost in options:
                c = ord(letter) - 96 if "a" <= letter <= "z" else 0
                state, new = (last * A + c) % A ** CONTEXT, score - cost + float(logs[c])
                if state not in after or new > after[state][0]:
                    after[state] = new, (read, letter)
            if skip < math.inf and (last not in after or score - skip > after[last][0]):
                after[last] = score - skip, read
        states, before = after, before if sign == " " else sign
    read = max(((score + float(model.logs[model.row[last], 0]), read) for last, (score, read) in states.items()),
               key=lambda x: x[0])[1]
    letters = []
    while read:
        read, letter = read
        letters.append(letter)
    return "".join(reversed(letters))


def word_features(token: str, model: CharacterModel) -> list[str]:
    """Words in a token, as written and restored, and their beginnings."""
    lower = token.lower()
    words = [lower] if lower.isalpha() else LETTERS.findall(lower)
    if DRAWN_OUT.search(lower) or words != [lower] and SIGNS.search(lower) and not NUMBER.fullmatch(lower):
        words = [*words, restore(token, model)]
    return [f for w in words if w for f in (w + "|", *[w[:n] for n in PREFIXES if len(w) >= n])]


def tokens_by_text(column: pa.Array, features: Callable[[str], object], model: CharacterModel) -> Iterator[list]:
    """For each text, the non-empty `features` of its distinct tokens and of the words in letters spaced apart."""
    read = lru_cache(1 << 14)(lambda run: restore(run, model).split())
    for _, data, offsets in byte_slices(column, 2 << 20):
        text = pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))
        parts = pc.ascii_split_whitespace(text)
        coded = pc.dictionary_encode(parts.flatten())
        names = coded.dictionary.to_pylist()
        known = [features(t) for t in names]
        telling = np.array([bool(f) for f in known], bool)
        single = np.array([len(t) == 1 and t != "|" for t in names], bool)
        codes = coded.indices.to_numpy(zero_copy_only=False)
        ends = parts.offsets.to_numpy()
        hits, alone = telling[codes], single[codes]
        for a, b in zip(ends, ends[1:], strict=False):
            found = [known[i] for i in np.unique(codes[a:b][hits[a:b]])]
            edges = np.flatnonzero(np.diff(alone[a:b].astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
            spaced = {w for start, end in edges if end - start > 1
                      for w in read(" ".join(names[i] for i in codes[a + start:a + end]))}
            if spaced:
                spaced -= {names[i] for i in np.unique(codes[a:b])}
            found.extend(f for w in sorted(spaced) if (f := features(w)))
            yield found


@dataclass
class ToxicityModel:
    """What labelled texts say: how many toxic and clean ones hold a feature, and a logistic curve over the sum."""

    characters: CharacterModel
    toxic: int
    clean: int
    counts: dict[str, tuple[int, int]] = field(default_factory=dict)
    slope: float = 1.0
    middle: float = 5.0

    def weight(self, toxic: int, clean: int) -> float:
        """Log ratio of a feature's rates among toxic and clean texts, less two standard errors; 0 below log 3."""
        toxic, clean = max(toxic, 0) + 0.5, max(clean, 0) + 0.5
        ratio = math.log(toxic / (self.toxic + 1)) - math.log(clean / (self.clean + 1))
        w = ratio - 2 * math.sqrt(1 / toxic + 1 / clean)
        return w if w > math.log(3) else 0.0

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.slope * (evidence - self.middle)))))


def fit_toxicity(docs: DataFrame, labelled: DataFrame, characters: CharacterModel, sample: int = 10_000,
                 id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from the texts of `docs` whose ids `labelled` marks 0 or 1, about `sample` of them picked by a hash."""
    rows = labelled.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    share = min(1.0, sample / max(1, rows.count()))
    picked = rows.filter(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < share * (1 << 20)).select(id_col, label_col)
    texts = saved(docs.join(F.broadcast(picked), id_col).select(  # about `sample` ids
        F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("y")))
    sizes = {r[0]: r[1] for r in texts.groupBy("y").count().collect()}
    model = ToxicityModel(characters, sizes.get(1, 0), sizes.get(0, 0))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = Counter(), Counter()
        features = lru_cache(1 << 17)(lambda token: word_features(token, characters))
        for batch in batches:
            for found, y in zip(tokens_by_text(batch.column(0), features, characters), batch.column(1).to_pylist(), strict=True):
                totals[y].update(set().union(*found))
        names = list(totals[0].keys() | totals[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(
            pa.array([totals[y][f] for f in names], pa.int64()) for y in (1, 0))], ["feature", "toxic", "clean"])

    counted = texts.mapInArrow(count, "feature string, toxic long, clean long").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    # no more features than the sampled texts hold
    model.counts = {f: (t, c) for f, t, c in counted.filter(
        (F.col("toxic") >= 3) & (F.col("toxic") * model.clean > 3 * F.col("clean") * model.toxic)).collect()}

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a text is weighed without what it told the model itself
        features = lru_cache(1 << 17)(lambda token: [
            model.counts[f] for f in word_features(token, characters) if f in model.counts])
        for batch in batches:
            ys = batch.column(1).to_pylist()
            sums = [sum(max(model.weight(t - y, c - 1 + y) for t, c in token) for token in found)
                    for found, y in zip(tokens_by_text(batch.column(0), features, characters), ys, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(sums, pa.float64()), batch.column(1)], ["x", "y"])

    points = texts.mapInArrow(weigh, "x double, y int").toPandas()
    if len(points) and 0 < points.y.mean() < 1:
        model.slope, model.middle = fit_curve(points.x.to_numpy(), points.y.to_numpy())
    return model


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and middle of a logistic curve, by Newton steps with a small penalty on the slope."""
    design, w = np.column_stack([np.minimum(x, 40), np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        penalty = np.array([1.0, 0.01])
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + np.diag(penalty)
        w += np.clip(np.linalg.solve(hessian, design.T @ (y - p) - penalty * w), -2, 2)
    slope = max(w[0], 1e-3)
    return float(slope), float(-w[1] / slope)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                   keep: list[str | Column] = ("doc_id",)) -> DataFrame:
    """The columns `keep` plus `score` (0 to 1) and `predicted` (1 from 0.5 on), from every whole text.

    Null and empty texts score like one that holds nothing telling.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = {f: w for f, (t, c) in model.counts.items() if (w := model.weight(t, c))}

        @lru_cache(1 << 17)
        def token_weight(token: str) -> float:
            return max((weights.get(f, 0.0) for f in word_features(token, model.characters)), default=0.0)

        for batch in batches:
            scores = np.array([model.probability(sum(f)) for f in tokens_by_text(batch.column(0), token_weight, model.characters)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(scores, pa.float64()), pa.array((scores >= 0.5).astype(np.int32))],
                [*batch.schema.names[1:], "score", "predicted"])

    rows = docs.select(F.col(text_col).alias("_text"), *keep)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[1:])
    return rows.mapInArrow(score, f"{fields}, score double, predicted int")
