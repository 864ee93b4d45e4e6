"""The conversation trie equals one that a few dictionaries hold."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from dealclock.llm.prefix_trie import coded_conversations, conversation_trie, id_digests

TURNS = "conv_id long, turn long, role string, text string, codes int, depth int, head int"


def expected(conversations):
    """(smallest id, depth, parent's smallest id, members, children, leaves, bytes, ids that end here) of every node."""
    members = defaultdict(list)
    for name, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(name)
    children = {path: sum(len(p) == len(path) + 1 and p[:-1] == path for p in members) for path in members}
    nodes = set()
    for path, names in members.items():
        below = [p for p in members if p[:len(path)] == path]
        ends = sorted(n for n in names if len(conversations[n]) == len(path))
        nodes.add((min(names), len(path), min(members[path[:-1]]) if path else None, len(names), children[path],
                   sum(not children[p] for p in below),
                   sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p), tuple(ends)))
    return nodes


def trie(spark, conversations, container_turns):
    """The same from the operator; rows arrive in no order, with columns that it names itself."""
    rows = [(c, i, *turn, 7, 7, 7) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    random.Random(0).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long")
    coded = coded_conversations(spark.createDataFrame(rows, TURNS), ids).cache()
    ends = defaultdict(list)
    for r in coded.collect():
        ends[r.ending].append(r.conv_id)
    return {(*r[:7], tuple(sorted(ends.get(r.ending, [])))) for r in conversation_trie(coded, container_turns).collect()}


@pytest.mark.parametrize("container_turns", [3, 1000])
def test_trie_equals_brute_force(spark, container_turns):
    # made-up chat turns: few distinct ones, so that conversations share beginnings; all start with the same three
    rng = random.Random(1)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "hello", "größe"]))
    start = tuple(turn() for _ in range(3))
    conversations = {i: start + tuple(turn() for _ in range(rng.randrange(5))) for i in range(5, 60)}
    conversations |= {100 + i: conversations[7] for i in range(20)}
    assert trie(spark, conversations, container_turns) == expected(conversations)
    conversations |= {1: (), 2: start[:1], 3: (("user", "x" * 100_000),), 4: start * 30}
    assert trie(spark, conversations, container_turns) == expected(conversations)


def test_odd_conversations(spark):
    assert trie(spark, {}, 10) == set()
    assert trie(spark, {4: (), 9: ()}, 10) == {(4, 0, None, 2, 0, 1, 0, (4, 9))}
    same = {i: (("a", "bc"),) for i in (3, 1, 2)}
    assert trie(spark, same, 10) == {(1, 0, None, 3, 1, 1, 4, ()), (1, 1, 1, 3, 0, 1, 4, (1, 2, 3))}


def test_turn_order_and_nulls(spark):
    rows = [(1, 1, "b", "y"), (1, None, None, "x"), (2, 5, "", "x"), (2, 6, "b", "y"), (None, 1, "a", "z"), (3, 1, "", None),
            (4, 1, None, "")]
    coded = {r.conv_id: r.codes for r in coded_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert coded[1] == coded[2] and coded[3] == coded[4] and set(coded) == {1, 2, 3, 4}


def test_digest_joins_ids_in_numeric_order(spark):
    ids = [-70_000, -3, 9, 10, 2, 65_536, 200_000]
    rows = [("a", i) for i in ids] + [("b", 5)]
    got = dict(id_digests(spark.createDataFrame(rows, "ending string, conv_id long")).collect())
    assert got == {"a": sha256(",".join(map(str, sorted(ids))).encode()).hexdigest(), "b": sha256(b"5").hexdigest()}
