"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A trigram's vector is the
product of its letters' vectors, each rotated by its place; a text's vector is
the sum over its trigrams.  Texts of one language point the same way, so the
sum over some texts of a language is its prototype, and a text belongs to the
prototype with the greatest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Signs: 0 stands for anything but a letter, 1 to 26 for a to z, the others share the rest.
SIGNS = 40
DIMENSIONS = 1024


def letter_signs() -> np.ndarray:
    """The sign of each code point, by its lower case."""
    signs = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        if chr(point).isalpha():
            lower = ord(chr(point).lower()[0])
            signs[point] = lower - 96 if 97 <= lower <= 122 else 27 + lower * 2654435761 % 4294967296 % (SIGNS - 27)
    return signs


class Profiler:
    """Turns texts into unit vectors."""

    def __init__(self, signs: np.ndarray, seed: int = 0):
        self.signs = signs
        letters = np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (SIGNS, DIMENSIONS))
        first, second, third = (np.roll(letters, place, axis=1) for place in (2, 1, 0))
        self.trigrams = (first[:, None, None] * second[:, None] * third).reshape(-1, DIMENSIONS)

    def vector(self, text: str | None) -> np.ndarray | None:
        """Unit vector of a whole text; None if it has no letter."""
        points = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)
        signs = np.zeros(len(points) + 2, np.int64)
        signs[1:-1] = self.signs[points]
        signs = signs[np.concatenate([[True], (signs[1:] != 0) | (signs[:-1] != 0)])]  # one gap between words
        if len(signs) < 3:
            return None
        codes = (signs[:-2] * SIGNS + signs[1:-1]) * SIGNS + signs[2:]
        counts = np.bincount(codes, minlength=SIGNS ** 3)
        used = np.flatnonzero(counts)
        total = np.sqrt(counts[used]).astype(np.float32) @ self.trigrams[used].astype(np.float32)
        return total / max(float(np.linalg.norm(total)), 1e-9)


def fit_profiles(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                 texts_per_language: int = 1000) -> dict[str, np.ndarray]:
    """Prototype vector of each non-null language of `docs`.

    A prototype is the sum over about `texts_per_language` texts, picked by a hash
    of their id (all texts of a language that has fewer).
    """
    labelled = docs.filter(F.col(lang_col).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}  # one row per language
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, texts_per_language / n))])
    picked = labelled.filter(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < share[F.col(lang_col)] * (1 << 20))
    signs = letter_signs()

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        profiler = Profiler(signs)
        for batch in batches:
            vectors = [(lang, v.tolist()) for lang, text in zip(batch["lang"], batch["text"], strict=True)
                       if (v := profiler.vector(text)) is not None]
            yield pd.DataFrame(vectors, columns=["lang", "vector"])

    vectors = picked.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).mapInPandas(
        profile, "lang string, vector array<double>")
    sums = vectors.select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("x"))
    prototypes = {lang: np.zeros(DIMENSIONS) for lang in counts}
    for lang, pos, x in sums.collect():  # languages times dimensions
        prototypes[lang][pos] = x
    return {lang: v / np.linalg.norm(v) for lang, v in prototypes.items() if v.any()}


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray], text_col: str = "text",
                      keep: list[str | Column] = ("doc_id",)) -> DataFrame:
    """The columns `keep` plus `lang_pred` and `score` for each document.

    `score` is the cosine with the prototype of `lang_pred`, from 0 to 1.  A text
    that is null or has no letter gets `und` and 0, as does every text when there
    are no profiles.
    """
    names = sorted(profiles)
    matrix = np.array([profiles[n] for n in names], np.float32).reshape(len(names), DIMENSIONS)
    signs = letter_signs()

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler = Profiler(signs)
        for batch in batches:
            found, scores = [], []
            for text in batch.column(0):
                v = profiler.vector(text.as_py()) if names else None
                cosines = matrix @ v if v is not None else None
                found.append("und" if v is None else names[int(cosines.argmax())])
                scores.append(0.0 if v is None else min(1.0, max(0.0, float(cosines.max()))))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found, pa.string()),
                                              pa.array(scores, pa.float64())],
                                             [*batch.schema.names[1:], "lang_pred", "score"])

    rows = docs.select(F.col(text_col).alias("_text"), *keep)
    schema = T.StructType(rows.schema.fields[1:]).add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(identify, schema)
