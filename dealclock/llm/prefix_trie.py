"""Prefix trie over conversations, built as a burst trie.

A turn becomes a code of 20 bytes: 16 that stand for its role and text, 4 for the
length of the text.  A conversation is the string of its codes, and equal ones
are kept once, with their number.

All conversations start in one container under the root.  A container of too
many turns bursts: its head moves past the turns that all its conversations
share, and every next turn gets a container of its own.  So each round splits
every large container, however long the common beginning is.  The containers
left are dealt to shards, where they are sorted and swept into nodes; the few
nodes above them are summed up from the containers' totals.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealclock.llm.tables import saved

CODE = 20
#: A container of more turns than this bursts; a shard holds about as many.
CONTAINER_TURNS = 1 << 14
#: Ids joined at once for a digest differ in their last 16 bits alone.
RANGE_BITS = 16


def prefix(codes: str, turns: Column | str) -> Column:
    """The codes of the first `turns` turns."""
    return F.substring(F.col(codes), F.lit(1), F.expr(turns) * CODE if isinstance(turns, str) else turns * CODE)


def coded_conversations(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id",
                        order_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: `conv_id`, `codes` (20 bytes for each turn) and `ending`, a name for all its turns.

    Turns follow `order_col`, null first; those at the same place are ordered by
    their content.  A null role or text is read as empty, and rows without an id
    are left out.  `conversations` may name further ids: those without a turn
    get no codes.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    turn = F.concat(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")),
                    F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    coded = (turns.filter(F.col(id_col).isNotNull())
             .select(F.col(id_col).cast("long").alias("conv_id"), F.struct(F.col(order_col).alias("at"), turn.alias("code"))
                     .alias("turn"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
             .select("conv_id", F.unhex(F.array_join("turns.code", "")).alias("codes")))
    if conversations is not None:
        ids = conversations.select(F.col(id_col).cast("long").alias("conv_id")).dropna().distinct()
        coded = ids.join(coded, "conv_id", "full").select("conv_id", F.coalesce("codes", F.unhex(F.lit(""))).alias("codes"))
    return coded.withColumn("ending", F.md5("codes"))


def sweep(shard: pa.Table) -> pa.Table:
    """Nodes of a shard's containers, from the sorted conversations and what neighbours share.

    Each turn of each conversation is a cell.  A cell begins a node if the
    conversation before it has other turns up to there; in the order of (depth,
    conversation) the cells of a node stand together.
    """
    shard = shard.take(pc.sort_indices(shard, [("codes", "ascending")])).combine_chunks()
    codes = shard.column("codes").chunk(0).cast(pa.large_binary())
    low, n, top = (shard.column(c).to_numpy() for c in ("low", "n", "depth"))
    bounds = np.frombuffer(codes.buffers()[1], np.int64, len(codes) + 1) // CODE
    cells = np.frombuffer(codes.buffers()[2], np.uint8, bounds[-1] * CODE).reshape(-1, CODE)
    sizes = np.diff(bounds)
    row = np.repeat(np.arange(len(sizes)), sizes)
    depth = np.arange(len(row)) - bounds[row] + 1
    above = np.where((row > 0) & (depth <= sizes[row - 1]), bounds[row - 1] + depth - 1, -1)
    same = (above >= 0) & (cells == cells[above]).all(axis=1)
    shared = np.minimum.reduceat(np.where(same, len(row), depth - 1), bounds[:-1])  # turns shared with the row before
    begins = depth > shared[row]

    order = np.flatnonzero(depth >= top[row])
    order = order[np.argsort(depth[order], kind="stable")]
    starts = np.flatnonzero(begins[order])
    first = order[starts]  # the cell that begins each node
    node = np.full(len(row), -1)
    node[order] = np.cumsum(begins[order]) - 1
    total = lambda values: np.add.reduceat(values[order], starts)
    members = total(n[row])
    texts = np.ascontiguousarray(cells[first, 16:]).view(">u4").ravel().astype(np.int64)
    spared = np.zeros(len(row) + 1, np.int64)
    spared[first + 1] = (members - 1) * texts
    spared = np.cumsum(spared)
    is_top = depth[first] == top[row[first]]
    parent = np.where(is_top, -1, node[first - 1])
    smallest = np.minimum.reduceat(low[row[order]], starts)
    childless = np.append(shared[1:] < sizes[:-1], True)
    ending = np.full(len(first), -1)
    ending[node[bounds[1:] - 1]] = np.arange(len(sizes))
    heads = [codes[int(r)].as_py()[:(int(top[r]) - 1) * CODE] if t else None for r, t in zip(row[first], is_top, strict=True)]
    return pa.table({
        "conv_id": smallest, "depth": depth[first], "parent_conv_id": pa.array(smallest[parent], mask=is_top),
        "n_convs": members, "n_children": np.bincount(parent[~is_top], minlength=len(first)),
        "n_leaves": total(childless[row].astype(np.int64)),
        "saved_bytes": total(spared[bounds[row + 1]] - spared[:-1]),
        "ending": shard.column("ending").take(pa.array(ending, mask=ending < 0)), "head": pa.array(heads, pa.binary())})


NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_bytes long, ending string, head binary")


def burst(conversations: DataFrame, container_turns: int) -> tuple[DataFrame, DataFrame]:
    """Distinct conversations in containers (`depth` turns name the container), and those that end above all containers."""
    rows = conversations.groupBy("codes", "ending").agg(F.min("conv_id").alias("low"), F.count("*").alias("n")).withColumn(
        "depth", F.lit(0))
    contained, ended, room = [], [], 0  # the root always bursts
    while True:
        lo, hi = F.min("codes").alias("lo"), F.max("codes").alias("hi")
        alike = F.expr(f"""aggregate(sequence(0, cast(length(lo) / {CODE} as int)), 0, (n, i) ->
            if(substring(lo, 1, i * {CODE}) = substring(hi, 1, i * {CODE}), i, n))""")
        large = (rows.groupBy(prefix("codes", "depth").alias("head")).agg(lo, hi, F.sum(F.length("codes")).alias("size"),
                                                                        F.count("*").alias("rows"))
                 .filter((F.col("size") > room) & (F.col("rows") > 1) | F.lit(room == 0))
                 .select("head", alike.alias("shared")))
        rows = saved(rows.withColumn("head", prefix("codes", "depth")).join(large, "head", "left").select(
            "codes", "ending", "low", "n", F.coalesce(F.col("shared") + 1, "depth").alias("depth"),
            F.col("shared").isNotNull().alias("moved")))
        room = container_turns * CODE
        contained.append(rows.filter("not moved").drop("moved"))
        inside = F.length("codes") >= F.col("depth") * CODE
        ended.append(rows.filter(F.col("moved") & ~inside).drop("moved"))
        rows = rows.filter(F.col("moved") & inside).drop("moved")
        if rows.isEmpty():
            return reduce(DataFrame.unionByName, contained), reduce(DataFrame.unionByName, ended)


def nodes_above(pieces: DataFrame) -> DataFrame:
    """Nodes above all containers, each with its path `head`, from what containers and ended conversations add to it."""
    sums = [F.min("low").alias("low"), *(F.sum(c).alias(c) for c in ("n", "leaves", "spared", "children")),
            F.max("ending").alias("ending")]
    up = F.explode(F.sequence(F.lit(0), (F.length("head") / CODE).cast("int"))).alias("depth")
    here = F.col("depth") * CODE == F.length("head")
    heads = saved(pieces.groupBy("head").agg(*sums).select("*", up).select(
        prefix("head", "depth").alias("head"), "depth", "low", "n", "leaves", "spared",
        F.when(here, F.col("children")).otherwise(0).alias("children"), F.when(here, F.col("ending")).alias("ending"))
        .groupBy("head", "depth").agg(*sums))
    texts = F.coalesce(F.conv(F.hex(F.substring("head", -4, 4)), 16, 10).cast("long"), F.lit(0))
    own = heads.select("head", ((F.col("n") - 1) * texts).alias("own"), up).groupBy(prefix("head", "depth").alias("head")).agg(
        F.sum("own").alias("own"))
    parent = prefix("head", F.col("depth") - 1)
    below = heads.filter("depth > 0").groupBy(parent.alias("head")).agg(F.count("*").alias("heads"))
    parents = heads.select(F.col("head").alias("parent"), F.col("low").alias("parent_conv_id"))
    return (heads.join(own, "head").join(below, "head", "left")
            .withColumn("parent", F.when(F.col("depth") > 0, parent)).join(parents, "parent", "left")
            .select(F.col("low").alias("conv_id"), F.col("depth").cast("long").alias("depth"), "parent_conv_id",
                    F.col("n").alias("n_convs"), (F.col("children") + F.coalesce("heads", F.lit(0))).alias("n_children"),
                    F.greatest("leaves", F.lit(1)).alias("n_leaves"), (F.col("spared") + F.col("own")).alias("saved_bytes"),
                    "ending", "head"))


def conversation_trie(conversations: DataFrame, container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """One row per distinct beginning of the conversations, from the empty one on.

    `conversations` comes from `coded_conversations`.  Columns: `conv_id` (the
    smallest id that begins so; with `depth`, the number of turns, it names the
    node), `parent_conv_id`, `n_convs`, `n_children`, `n_leaves` (nodes without
    children in the subtree), `saved_bytes` (text that need not be processed again
    if each node of the subtree is computed once) and `ending`, which conversations
    that end here have too (null: none).  No conversations, no nodes.

    A conversation's codes are one value, so it may have up to 100 million turns.
    """
    contained, ended = burst(conversations, container_turns)
    shards = 1 + (contained.agg(F.sum(F.length("codes"))).first()[0] or 0) // (container_turns * CODE)
    shard = F.pmod(F.xxhash64(prefix("codes", "depth")), F.lit(shards)).alias("shard")
    nodes = saved(contained.select("codes", "ending", "low", "n", "depth", shard).groupBy("shard").applyInArrow(sweep, NODE))
    tops = nodes.filter("head is not null")
    above = saved(nodes_above(
        tops.select("head", F.col("conv_id").alias("low"), F.col("n_convs").alias("n"), F.col("n_leaves").alias("leaves"),
                    F.col("saved_bytes").alias("spared"), F.lit(1).alias("children"), F.lit(None).cast("string").alias("ending"))
        .unionByName(ended.select(F.col("codes").alias("head"), "low", "n", F.lit(0).alias("leaves"), F.lit(0).alias("spared"),
                                  F.lit(0).alias("children"), "ending"))))
    parents = above.select("head", F.col("conv_id").alias("parent"))
    return (nodes.filter("head is null").drop("head")
            .unionByName(tops.join(parents, "head").withColumn("parent_conv_id", F.col("parent")).drop("head", "parent"))
            .unionByName(above.drop("head")))


def id_digests(members: DataFrame, key: str = "ending", id_col: str = "conv_id") -> DataFrame:
    """For each `key`: `ids_sha256`, the SHA-256 of its ids in ascending order, joined by commas.

    Ids are joined range by range first, so a key of very many ids is hashed
    from few rows, as a stream.
    """
    parts = members.groupBy(key, F.shiftright(id_col, RANGE_BITS).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list(id_col)).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, running = None, None
        for batch in batches:
            keys, digests = [], []
            for name, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if running is not None and name == last:
                    running.update(b"," + ids.encode())
                    continue
                if running is not None:
                    keys.append(last)
                    digests.append(running.hexdigest())
                last, running = name, sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(digests, pa.string())], [key, "ids_sha256"])
        if running is not None:
            yield pa.RecordBatch.from_arrays([pa.array([last], pa.string()), pa.array([running.hexdigest()])],
                                             [key, "ids_sha256"])

    return parts.repartition(key).sortWithinPartitions(key, "range").select(key, "ids").mapInArrow(
        digest, f"`{key}` string, ids_sha256 string")
