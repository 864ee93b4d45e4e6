"""Alignment of two tokenizers over the same texts: a byte-level one (a) and one of pieces (b).

Both cut a space and the text after it into tokens.  A byte offset at which a
token of each ends closes a group; tokens whose bytes overlap are linked.  The
work on tokens is done on Arrow tables, slice by slice: lists of ids are
flattened with their parents, running sums of token lengths per document give the
ends, a full join on (document, end) finds which ends meet, and grouped counts of
linked ids are merged by Spark.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealclock.llm.tables import saved
from dealclock.llm.text_arrays import byte_slices
from dealclock.llm.token_file import BYTE_CHARACTERS
from dealclock.session import bounded_broadcast

SLICE_BYTES = 1 << 20
#: Pieces of text whose ids a worker remembers; counts of id pairs that may be broadcast.
REMEMBERED = 1 << 18
BROADCAST_PAIRS = 2_000_000

#: How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: What follows a token in the text form of a group: another of its kind, tokens of the other, a group, or nothing.
SEPARATORS = [",", "|", ";", ""]


def byte_level_tokenizer(settings: str) -> tuple[Callable[[list[str]], list[list[int]]], list[bytes]]:
    """Encoder of a byte-level tokenizer file's text, and the bytes of each id.

    Short texts take a faster library, which reads the order of merges off the ids.
    """
    from tiktoken import Encoding
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(settings)
    tokenizer.encode_special_tokens = True
    byte_of = {chr(c): b for b, c in BYTE_CHARACTERS.items()}
    ranks = {bytes(byte_of.get(c, ord(c) & 255) for c in token): i for token, i in json.loads(settings)["model"]["vocab"].items()}
    known = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        known[i] = token
    short = Encoding("short texts", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    whole = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    return lambda texts: [short(t) if len(t) < 1000 else whole(t) for t in texts], known


def piece_tokenizer(model: bytes) -> tuple[Callable[[list[str]], list[list[int]]], list[bytes]]:
    """Encoder of a piece model, which puts a space before each text itself, and the bytes of each id."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    known = [bytes([int(piece[3:5], 16)]) if processor.is_byte(i) else piece.replace("▁", " ").encode()
             for i, piece in ((i, processor.id_to_piece(i)) for i in range(processor.vocab_size()))]
    return lambda texts: processor.encode([t[1:] for t in texts], num_threads=1), known


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut so that both tokenizers give the same ids: before a space between words.

    Neither has a token with a space after another character.  Only runs of white
    space stay together, and a space at the end of a text stays with its word.
    """
    printable = np.zeros(len(data) + 1, bool)
    printable[:-1] = (data > 32) & (data < 127)
    cut = data == 32
    cut[1:] &= printable[:-2] | (data[:-1] != 32) & printable[2:]
    cut[offsets[1:] - 1] = False
    cut[offsets[:-1]] = True
    return np.flatnonzero(cut)


def align(words: pa.Array, rows: np.ndarray, ids: list[pa.ListArray], sizes: list[pa.Array],
          names: pa.Array) -> tuple[pa.Table, pa.Table]:
    """Groups and links of some texts, given as `words` (places in `ids`) with the row of each.

    Returns a table with a row for each text, and one of linked ids with their number in each text.
    """
    sides = []
    for name, lists, lengths in zip("ab", ids, sizes, strict=True):
        tokens = lists.take(words)
        row = rows[pc.list_parent_indices(tokens).to_numpy()]
        flat = tokens.flatten()
        ends = pc.cumulative_sum(lengths.take(flat)).to_numpy()
        first = np.flatnonzero(np.diff(row, prepend=-1))
        start = np.append(0, ends)[first]
        sides.append(pa.table({"row": row, "end": ends - np.repeat(start, np.diff(first, append=len(row))), name: flat}))
    ends = sides[0].join(sides[1], ["row", "end"], join_type="full outer", use_threads=False)
    place = ends.column("row").to_numpy() * (1 << 40) + ends.column("end").to_numpy()
    ends = ends.take(pa.array(np.argsort(place))).combine_chunks()
    row = ends.column("row").to_numpy()
    in_a, in_b = (ends.column(c).is_valid().to_numpy() for c in "ab")
    # a token covers all bytes since the end before its own, so each end is one link, of the tokens that end there or next
    links = pa.table({"row": row, **{c: pc.fill_null_backward(ends.column(c)) for c in "ab"}})
    pairs = links.group_by(["row", "a", "b"], use_threads=False).aggregate([([], "count_all")])
    bounds = np.flatnonzero(np.diff(row, prepend=-1, append=-1))
    count = lambda flags: np.diff(np.append(0, np.cumsum(flags))[bounds])
    texts = pa.table({"row": row[bounds[:-1]], "n_a": count(in_a), "n_b": count(in_b), "n_groups": count(in_a & in_b),
                      "n_links": np.diff(bounds), "groups": group_texts(ends, in_a, in_b, bounds, names)})
    return texts, pairs.rename_columns(["row", "a", "b", "n"])


def group_texts(ends: pa.Table, in_a: np.ndarray, in_b: np.ndarray, bounds: np.ndarray, names: pa.Array) -> pa.Array:
    """Each text's groups as `a1,a2|b1;a3|b2`, from its ends in order; `names` has each id with each separator."""
    meet = np.flatnonzero(in_a & in_b)
    upto_a, upto_b = np.cumsum(in_a), np.cumsum(in_b)
    group = np.cumsum(in_a & in_b) - (in_a & in_b)
    last = np.zeros(len(in_a) + 1, bool)
    last[bounds] = True
    written = np.empty(upto_a[-1] + upto_b[-1], np.int64)
    for flags, column, place, closing in ((in_a, "a", np.append(0, upto_b[meet])[group] + upto_a - 1, 1),
                                          (in_b, "b", upto_a[meet][group] + upto_b - 1, 2 + last[meet + 1])):
        separator = np.zeros(len(flags), np.int64)
        separator[meet] = closing
        written[place[flags]] = ends.column(column).drop_null().to_numpy() * len(SEPARATORS) + separator[flags]
    text = names.take(pa.array(written))
    offsets = np.frombuffer(text.buffers()[1], np.int64, len(text) + 1)
    tokens = np.append(0, (upto_a + upto_b)[bounds[1:] - 1])
    return pa.LargeStringArray.from_buffers(len(tokens) - 1, pa.py_buffer(offsets[tokens]), text.buffers()[2])


def merged(parts: list[tuple[pa.Table, pa.Table]]) -> tuple[pa.Table, pa.Table]:
    """The tables of one long text from those of its parts."""
    texts, pairs = (pa.concat_tables(t) for t in zip(*parts, strict=True))
    sums = {c: [pc.sum(texts.column(c)).as_py()] for c in ("n_a", "n_b", "n_groups", "n_links")}
    groups = pa.array([";".join(texts.column("groups").to_pylist())], pa.large_string())
    return (pa.table({"row": texts.column("row")[:1], **sums, "groups": groups}),
            pairs.group_by(["row", "a", "b"], use_threads=False).aggregate([("n", "sum")]).rename_columns(["row", "a", "b", "n"]))


def result_rows(ids: pa.Array, numbers: pa.Array, texts: pa.Table, pairs: pa.Table) -> Iterator[pa.RecordBatch]:
    """One row per text, those without tokens included, and one for the slice's counts of linked ids."""
    n, at = len(ids), texts.column("row").to_numpy()
    known = pa.array(np.where(np.isin(np.arange(n), at), np.searchsorted(at, np.arange(n)), -1))
    known = pc.if_else(pc.less(known, 0), None, known)
    found = [pc.fill_null(texts.column(c).take(known), "" if c == "groups" else 0) for c in texts.column_names[1:]]
    pairs = pairs.take(pa.array(np.argsort(pairs.column("row").to_numpy(), kind="stable"))).combine_chunks()
    total = pairs.group_by(["a", "b"], use_threads=False).aggregate([("n", "sum")])
    lists = lambda table, offsets, columns: [
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), table.column(c).combine_chunks()) for c in columns]
    yield from pa.table([numbers, ids, *found, *lists(pairs, np.searchsorted(
        pairs.column("row").to_numpy(), np.arange(n + 1)), ["a", "b", "n"])], names=COLUMNS).combine_chunks().to_batches()
    nothing = [pa.nulls(1, c.type) for c in (numbers, ids, *found)]
    yield pa.RecordBatch.from_arrays([*nothing, *lists(total, [0, len(total)], ["a", "b", "n_sum"])], COLUMNS)


NO_TEXTS = pa.schema([(c, pa.int64()) for c in ("row", "n_a", "n_b", "n_groups", "n_links")] + [
    ("groups", pa.large_string())]).empty_table()
NO_PAIRS = pa.schema([("row", pa.int64()), ("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())]).empty_table()
COLUMNS = ["row", "id", "n_a", "n_b", "n_groups", "n_links", "groups", "pair_a", "pair_b", "pair_n"]


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: id, `n_a`, `n_b`, `n_groups`, `n_links`, `groups` and the linked ids.

    `groups` lists the ids of each group in order, as in `a1,a2|b1;a3|b2`.
    `pair_a`, `pair_b` and `pair_n` say how often two ids are linked.  Texts that
    are null or empty, or whose tokens don't give back their bytes, have no tokens:
    zeros and an empty text.  Special tokens within texts are plain text.  Long
    texts are aligned in parts.  `row` numbers the documents; where it is null, a
    row holds the counts of one slice of documents, which `link_support` sums.
    """
    with open(byte_level_file, encoding="utf-8") as f:
        settings = f.read()
    with open(piece_file, "rb") as f:
        model = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        sides = byte_level_tokenizer(settings), piece_tokenizer(model)
        sizes = [pa.array([len(b) for b in known], pa.int64()) for _, known in sides]
        names = pa.array([f"{i}{s}" for i in range(max(map(len, sizes))) for s in SEPARATORS], pa.large_string())
        places: dict[bytes, int] = {}  # of the pieces seen last in `lists`, which holds their ids
        nothing = pa.array([], pa.list_(pa.int32()))
        lists = [nothing, nothing]

        def places_of(pieces: list[bytes]) -> np.ndarray:
            """Where the ids of each piece stand; they are null if they don't give back its bytes."""
            if len(places) > REMEMBERED:
                places.clear()
                lists[:] = nothing, nothing
            if new := [p for p in pieces if p not in places]:
                texts = [p.decode("utf-8", "replace") for p in new]
                coded = [encode(texts) for encode, _ in sides]
                back = lambda ids, known: b"".join(map(known.__getitem__, chain.from_iterable(ids)))
                if any(back(ids, known) != b"".join(new) for ids, (_, known) in zip(coded, sides, strict=True)):
                    whole = [all(back([i], known) == p for i, (_, known) in zip(ids, sides, strict=True))
                             for p, *ids in zip(new, *coded, strict=True)]
                    coded = [[i if w else None for i, w in zip(ids, whole, strict=True)] for ids in coded]
                lists[:] = [pa.concat_arrays([old, pa.array(ids, old.type)]) for old, ids in zip(lists, coded, strict=True)]
                places.update(zip(new, range(len(places), len(places) + len(new)), strict=True))
            return np.fromiter(map(places.__getitem__, pieces), np.int64, len(pieces))

        def aligned(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Table, pa.Table]:
            filled = np.flatnonzero(np.diff(offsets))
            if not len(filled):
                return NO_TEXTS, NO_PAIRS
            starts = piece_starts(data, offsets := np.append(offsets[filled], len(data)))
            row = filled[np.searchsorted(offsets, starts, "right") - 1]
            words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [
                None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]).dictionary_encode()
            index = places_of(words.dictionary.to_pylist())[words.indices.to_numpy()]
            lost = lists[0].is_null().to_numpy(zero_copy_only=False)[index]
            kept = np.flatnonzero(~np.isin(row, row[lost]))
            # one long text is cut where words start: both tokenizers have an end there
            cuts = np.flatnonzero(np.diff(starts[kept] // SLICE_BYTES)) + 1 if len(offsets) == 2 else []
            parts = [align(pa.array(index[at]), row[at], lists, sizes, names) for at in np.split(kept, cuts) if len(at)]
            return merged(parts) if len(parts) > 1 else parts[0] if parts else (NO_TEXTS, NO_PAIRS)

        for batch in batches:
            for row, data, offsets in byte_slices(batch.column(2), SLICE_BYTES):
                part = batch.slice(row, len(offsets) - 1)
                yield from result_rows(part.column(1), part.column(0), *aligned(data, offsets))

    spaced = F.when(F.col(text_col) != "", F.concat(F.lit(" "), text_col))
    kind = docs.schema[id_col].dataType.simpleString()
    return saved(docs.select(F.monotonically_increasing_id(), id_col, spaced).mapInArrow(
        run, f"row long, id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, "
             "pair_a array<int>, pair_b array<int>, pair_n array<long>").withColumnRenamed("id", id_col))


def link_support(aligned: DataFrame) -> DataFrame:
    """How well the whole corpus supports each document's links: `row`, `n_best` and `count_sum`.

    The count of two ids is the number of their links in all documents.  `count_sum`
    adds it up over a document's links; `n_best` is the number of links that no
    other id a of the same id b beats, ties included.  Documents without links are left out.
    """
    pairs = lambda rows, *columns: rows.select(*columns, F.explode(F.arrays_zip("pair_a", "pair_b", "pair_n")).alias("p")).select(
        *columns, F.col("p.pair_a").alias("a"), F.col("p.pair_b").alias("b"), F.col("p.pair_n").alias("n"))
    counts = saved(pairs(aligned.filter("row is null")).groupBy("a", "b").agg(F.sum("n").alias("count")))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    counts = counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
    return (pairs(aligned.filter("row is not null"), "row").join(bounded_broadcast(counts, BROADCAST_PAIRS), ["a", "b"])
            .groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
                                F.sum(F.col("n") * F.col("count")).alias("count_sum")))
