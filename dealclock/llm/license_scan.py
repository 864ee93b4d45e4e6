"""License scan: ordered signature rules over normalised text.

A text's words (ASCII letters in lower case, digits, non-ASCII characters) are
joined by single spaces, so a rule needs no alternatives for punctuation or line
breaks.  A rule is a regular expression that starts and ends at word borders.
It runs only on texts that hold its keyword.  A find goes if it lies inside that
of an earlier rule, or of its own; a later, more general rule never hides it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dealclock.llm.license_rules import RULES

#: Phrases that are reported wherever their words stand in a row, whatever else is found there.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Bytes of words stay, in lower case; all others become spaces.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


@dataclass(frozen=True)
class Rule:
    """One signature; `order` is its priority (lower wins)."""

    order: int
    label: str
    pattern: re.Pattern
    score: float


def compiled_rules(lines: str = RULES) -> dict[bytes, list[Rule]]:
    """Rules by keyword, from text with one a line: label | score | keyword | expression."""
    rules: dict[bytes, list[Rule]] = {}
    order = 0
    for line in lines.strip().splitlines():
        if line and not line.startswith("#"):
            label, score, keyword, pattern = (x.strip() for x in line.split("|", 3))
            whole_words = re.compile(rb"(?<![^ ])(?:" + pattern.encode() + rb")(?![^ ])")
            rules.setdefault(keyword.encode(), []).append(Rule(order, label, whole_words, float(score)))
            order += 1
    return rules


def find_licenses(text: bytes, rules: dict[bytes, list[Rule]]) -> list[tuple[int, int, Rule]]:
    """Finds (start, end, rule) in normalised text that no find of at least their priority contains, by place."""
    found = [(m.start(), m.end(), r) for keyword, gated in rules.items() if keyword in text
             for r in gated for m in r.pattern.finditer(text)]
    found.sort(key=lambda f: (f[0], -f[1], f[2].order))
    kept, around = [], []
    for start, end, rule in found:
        around = [f for f in around if f[1] > start]  # one of each rule at most
        if not any(f[1] >= end and f[2].order <= rule.order for f in around):
            kept.append((start, end, rule))
            around.append(kept[-1])
    return kept


def word_numbers(text: bytes, places: list[int]) -> list[int]:
    """Number of the word that each place in normalised text lies in, or that ends there."""
    spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
    return np.searchsorted(spaces, places).tolist()


def phrase_places(text: bytes, phrases: dict[str, str]) -> list[tuple[int, str]]:
    """Start and label of every place of every phrase in normalised text, overlapping ones included."""
    places = []
    for phrase, label in phrases.items():
        key = phrase.encode()
        at = text.find(key)
        while at >= 0:
            end = at + len(key)
            if text[at - 1:at] in (b"", b" ") and text[end:end + 1] in (b"", b" "):
                places.append((at, label))
            at = text.find(key, at + 1)
    return places


SCHEMA = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
          "score double, finds array<struct<label:string,start_word:long,end_word:long>>")


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: dict[str, str] = PHRASES, rules: str = RULES) -> DataFrame:
    """One row per document with the licenses its whole text names.

    `n_base`, `first_word`, `last_word` and `base_labels` come from `phrases`;
    `labels` adds those of the rules, `finds` says where they are, and `score` is
    the strongest one's (0 without any).  Null and empty texts have no words and
    no finds; label lists are then empty strings and places null.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = compiled_rules(rules)
        for batch in batches:
            rows = []
            for text in batch.column(1).cast(pa.binary()):
                words = (text.as_py() or b"").translate(NORMAL).split()
                row = {"n_words": len(words), "n_base": 0, "base_labels": "", "labels": "", "score": 0.0, "finds": []}
                joined = b" ".join(words)
                base = phrase_places(joined, phrases)
                finds = find_licenses(joined, compiled)
                if base or finds:
                    if base:
                        first, last = word_numbers(joined, [min(base)[0], max(base)[0]])
                        row |= {"n_base": len(base), "first_word": first, "last_word": last}
                    row["base_labels"] = ",".join(sorted({x for _, x in base}))
                    row["labels"] = ",".join(sorted({x for _, x in base} | {r.label for *_, r in finds}))
                    row["score"] = max([1.0] * bool(base) + [r.score for *_, r in finds], default=0.0)
                    starts, ends = (word_numbers(joined, [f[i] for f in finds]) for i in (0, 1))
                    row["finds"] = [{"label": r.label, "start_word": s, "end_word": e + 1}
                                    for s, e, (*_, r) in zip(starts, ends, finds, strict=True)]
                rows.append(row)
            out = pa.Table.from_pylist(rows, out_types).combine_chunks()
            columns = [batch.column(0), *(c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c
                                          for c in out.columns)]
            yield pa.RecordBatch.from_arrays(columns, [id_col, *out_types.names])

    find = pa.struct([("label", pa.string()), ("start_word", pa.int64()), ("end_word", pa.int64())])
    out_types = pa.schema([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                           ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()),
                           ("score", pa.float64()), ("finds", pa.list_(find))])
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(scan, f"`{id_col}` {kind}, {SCHEMA}")
