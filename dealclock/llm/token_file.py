"""Token ids in a binary format: patched frame-of-reference blocks with an index.

Ids are cut into blocks of 1,024.  A block keeps its smallest id, and for each
id the difference to it in as many bits as nine tenths of the ids need; the
others leave their high bits in a list of exceptions.  Bits are stored plane by
plane, 128 bytes each.  A segment of blocks is

    magic "TPF1" | ids (u64) | blocks (u32) | exceptions (u32)
    smallest ids (u32 each) | widths (u8 each) | block starts in the planes (u64 each)
    bit planes | exception places (u64 each) | exception high bits (u32 each)

with little-endian numbers.  The last block is filled up with its smallest id.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dealclock.llm.text_arrays import byte_slices

BLOCK = 1024
FITTING = 0.9
HEADER = "<4sQII"


def pack(ids: np.ndarray) -> bytes:
    """A segment that holds `ids` (any unsigned 32-bit integers)."""
    n = len(ids)
    blocks = -(-n // BLOCK)
    grid = np.zeros(blocks * BLOCK, np.uint32)
    grid[:n] = ids
    if blocks:
        grid[n:] = grid[(blocks - 1) * BLOCK:n].min()
    grid = grid.reshape(blocks, BLOCK)
    low = grid.min(axis=1) if blocks else np.zeros(0, np.uint32)
    grid -= low[:, None]
    at = int(BLOCK * FITTING) - 1
    fitting = np.partition(grid, at, axis=1)[:, at] if blocks else np.zeros(0, np.uint32)
    widths = np.ceil(np.log2(fitting.astype(np.float64) + 1)).astype(np.uint8)
    starts = np.concatenate([[0], np.cumsum(widths, dtype=np.uint64)]).astype(np.uint64) * np.uint64(BLOCK // 8)
    planes = np.zeros(int(starts[-1]), np.uint8)
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        for bit in range(width):
            bits = np.packbits((grid[rows] >> np.uint32(bit)) & np.uint32(1) != 0, axis=1)
            planes[(starts[rows].astype(np.int64) + bit * (BLOCK // 8))[:, None] + np.arange(BLOCK // 8)] = bits
    high = (grid.astype(np.uint64) >> widths.astype(np.uint64)[:, None]).astype(np.uint32).ravel()
    places = np.flatnonzero(high).astype(np.uint64)
    return b"".join([struct.pack(HEADER, b"TPF1", n, blocks, len(places)), low.tobytes(), widths.tobytes(),
                     starts[:-1].tobytes(), planes.tobytes(), places.tobytes(),
                     high[places.astype(np.int64)].tobytes()])


def unpack(segment: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids number `first` to `last` (exclusive; None: the end) of a segment; only their blocks are decoded."""
    magic, n, blocks, exceptions = struct.unpack_from(HEADER, segment)
    if magic != b"TPF1":
        raise ValueError("not a token segment")
    last = n if last is None else min(last, n)
    if first >= last:
        return np.zeros(0, np.uint32)
    at = struct.calcsize(HEADER)
    low = np.frombuffer(segment, np.uint32, blocks, at)
    widths = np.frombuffer(segment, np.uint8, blocks, at := at + 4 * blocks)
    starts = np.frombuffer(segment, np.uint64, blocks, at := at + blocks)
    planes_at = at + 8 * blocks
    tail = len(segment) - 12 * exceptions
    planes = np.frombuffer(segment, np.uint8, tail - planes_at, planes_at)
    a, b = first // BLOCK, -(-last // BLOCK)
    grid = np.zeros((b - a, BLOCK), np.uint32)
    for width in np.unique(widths[a:b]):
        rows = np.flatnonzero(widths[a:b] == width)
        for bit in range(width):
            where = starts[a + rows].astype(np.int64) + bit * (BLOCK // 8)
            grid[rows] |= np.unpackbits(planes[where[:, None] + np.arange(BLOCK // 8)], axis=1).astype(
                np.uint32) << np.uint32(bit)
    places = np.frombuffer(segment, np.uint64, exceptions, tail)
    i, j = np.searchsorted(places, [a * BLOCK, b * BLOCK])
    where = places[i:j].astype(np.int64) - a * BLOCK
    high = np.frombuffer(segment, np.uint32, exceptions, tail + 8 * exceptions)[i:j]
    grid.ravel()[where] |= high << widths[a + where // BLOCK].astype(np.uint32)
    return (grid + low[a:b, None]).ravel()[first - a * BLOCK:last - a * BLOCK]


#: The characters by which byte-level tokenizers stand for bytes: printable ones for themselves, then from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}


def piece_encoder(tokenizer) -> Callable[[str], tuple[int, ...]]:
    """Ids of a piece of text, remembered for the pieces used last.

    A piece of letters alone is one word to a tokenizer that lowers case and
    drops white space, so its model can encode it without the steps before it.
    That holds if some words come out alike both ways; else every piece takes
    all steps.
    """
    def in_full(piece: str) -> tuple[int, ...]:
        return tuple(tokenizer.encode(piece, add_special_tokens=False).ids)

    def as_word(piece: str) -> tuple[int, ...]:
        lower = piece.lower()
        coded = lower if lower.isascii() else lower.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return tuple([t.id for t in tokenizer.model.tokenize(coded)])

    short = all(in_full(w) == as_word(w) for w in ("The", "unbelievably", "größe", "éàñ", "слово", "x"))

    @lru_cache(1 << 18)
    def ids(piece: str) -> tuple[int, ...]:
        plain = short and piece.isalpha() and (piece.isascii() or (
            is_normalized("NFC", piece) and piece.lower().isalpha() and "\u03a3" not in piece))
        return as_word(piece) if plain else in_full(piece)

    return ids


def encode_texts(ids_of: Callable[[str], tuple[int, ...]], column: pa.Array,
                 end_id: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of a text column as (first row, ids, ids per row), each row closed by `end_id`.

    A text is cut at spaces, at line feeds and between a letter and the mark
    after it, where the tokenizer cuts anyway; each distinct piece of a slice is
    encoded once.
    """
    for row, data, offsets in byte_slices(column, 4 << 20):
        spaced = np.where(data == 10, np.uint8(32), data)
        text = pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)),
                                           pa.py_buffer(spaced))
        pieces = pc.split_pattern(pc.replace_substring_regex(text, r"([A-Za-z])([.,;:!?])", r"\1 \2"), " ")
        coded = pc.dictionary_encode(pieces.flatten())
        encoded = [*map(ids_of, coded.dictionary.to_pylist()), (end_id,)]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.fromiter(chain.from_iterable(encoded), np.uint32, int(lengths.sum()))
        begins = np.cumsum(lengths) - lengths
        ends = pieces.offsets.to_numpy()[1:].astype(np.int64)  # after the last piece of each row stands its end id
        order = np.insert(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), ends, len(encoded) - 1)
        sizes = lengths[order]
        upto = np.cumsum(sizes)
        ids = flat[np.repeat(begins[order] - (upto - sizes), sizes) + np.arange(upto[-1])]
        yield row, ids, np.diff(upto[ends + np.arange(len(ends))], prepend=0)


def write_token_file(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1, id_col: str = "doc_id",
                     text_col: str = "text", segment_ids: int = 1 << 20) -> None:
    """Encode every whole text and write the ids to the folder `path` in ascending order of `id_col`.

    Each row of the written Parquet files is a segment of about `segment_ids` ids
    (`tokens`, see the module's text) with the ids of its documents and where
    they start.  Spark commits the files, so a repeated task leaves no half
    segment.  Null and empty texts are `end_id` alone.  Null ids come first; rows
    with the same id are ordered by text.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        settings = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        ids_of = piece_encoder(Tokenizer.from_str(settings))
        part, held, number = None, [], 0

        def segment() -> pa.RecordBatch:
            ids, counts = (np.concatenate([h[i] for h in held]) for i in (1, 2))
            keys = pa.concat_arrays([h[0] for h in held])
            one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([number], pa.int64()), pa.array([len(ids)], pa.int64()),
                 one(keys), one(pa.array(np.cumsum(counts) - counts, pa.int64())), pa.array([pack(ids)], pa.binary())],
                ["part", "segment", "n_ids", "keys", "starts", "tokens"])

        for batch in batches:
            part = batch.column(2)[0].as_py() if batch.num_rows else part
            for row, ids, counts in encode_texts(ids_of, batch.column(1), end_id):
                held.append((batch.column(0).slice(row, len(counts)), ids, counts))
                if sum(len(h[1]) for h in held) >= segment_ids:
                    yield segment()
                    held, number = [], number + 1
        if held:
            yield segment()

    kind = docs.schema[id_col].dataType.simpleString()
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
               .repartitionByRange(n, F.col("key").asc_nulls_first(), F.xxhash64("text"))
               .sortWithinPartitions(F.col("key").asc_nulls_first(), F.xxhash64("text"))
               .withColumn("part", F.spark_partition_id()))
    ordered.mapInArrow(encode, f"part int, segment long, n_ids long, keys array<{kind}>, starts array<long>, "
                               "tokens binary").write.parquet(path)


def read_token_file(spark, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per document from the files: `start` (ids of all documents before it), `n_tokens` and `ids_crc32`."""
    segments = spark.read.parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per written partition
    within = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    index = (segments.select("part", "segment", "n_ids")
             .withColumn("within", F.coalesce(F.sum("n_ids").over(within), F.lit(0)))
             .join(parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "part")
             .select("part", "segment", (F.col("before") + F.col("within")).alias("offset")))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, starts, tokens, offset in zip(*(batch.column(i) for i in range(4)), strict=True):
                ids = unpack(tokens.as_py()).astype("<u4")
                first = starts.values.to_numpy()
                data, bounds = memoryview(ids.tobytes()), [*(first * 4).tolist(), len(ids) * 4]
                crc = [zlib.crc32(data[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [keys.values, pa.array(first + offset.as_py()), pa.array(np.diff(first, append=len(ids))),
                     pa.array(crc, pa.int64())], [id_col, "start", "n_tokens", "ids_crc32"])

    kind = segments.schema["keys"].dataType.elementType.simpleString()
    return (segments.join(index, ["part", "segment"]).select("keys", "starts", "tokens", "offset")
            .mapInArrow(measure, f"`{id_col}` {kind}, start long, n_tokens long, ids_crc32 long"))
