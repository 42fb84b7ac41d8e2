"""The conversation tree against one built turn by turn. All chat turns here are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from tessera.llm.conversation_trie import conversation_trie, digest_ends

SCHEMA = "conv_id long, turn int, role string, text string, node string, depth int"


def tree(turns, also=()):
    convs = {c: [] for c in also}
    for c, turn, role, text, *_ in turns:
        if c is not None:
            convs.setdefault(c, []).append(((turn is not None, turn), role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for c, own in convs.items():
        path = tuple((role, text) for _, role, text in sorted(own))
        ends[path].append(c)
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    out = []
    for node, convs_in in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        out.append((
            min(convs_in), len(node), min(members[node[:-1]]) if node else None, len(convs_in), sum(m[:-1] == node for m in members if m),
            len(leaves), sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n),
            hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
        ))
    return sorted(out, key=repr)


def built(spark, turns, also=None, **options):
    trie = conversation_trie(spark.createDataFrame(turns, SCHEMA), also, **options)
    hashes = {bytes(r.node): r.ends_sha256 for r in digest_ends(trie.ends).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    return sorted(
        ((r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, hashes.get(bytes(r.node), empty)) for r in trie.nodes.collect()),
        key=repr,
    )


@pytest.mark.parametrize("block", [1, 4])
def test_equals_tree_built_turn_by_turn(spark, block):
    draw = random.Random(7)
    turns = []
    for c in range(150):
        for t in range(draw.choice([1, 2, 3, 4, 5, 8, 11])):
            text = draw.choice(["hi", "how are you", "tell me more"]) if draw.random() < 0.9 or t > 5 else f"own words {c}"
            turns.append((c * 1000, t, "user" if t % 2 == 0 else "assistant", text, "x", 1))
    draw.shuffle(turns)
    assert built(spark, turns, block=block) == tree(turns)


def test_odd_rows(spark):
    turns = [
        (5, None, "user", None, "x", 1), (5, 0, None, "a b", "x", 1), (5, 0, None, "a b", "x", 1), (None, 0, "user", "lost", "x", 1),
        (6, 3, "user", "", "x", 1), (7, 3, "", "user", "x", 1), (8, 1, "us", "er", "x", 1), (8, 2, "user", "long " * 5000, "x", 1),
    ]
    assert built(spark, turns, spark.createDataFrame([(5,), (9,), (9,)], "conv_id long")) == tree(turns, [5, 9])


def test_only_turnless_and_none(spark):
    assert built(spark, [], spark.createDataFrame([(3,), (1,)], "conv_id long")) == tree([], [3, 1])
    assert built(spark, []) == []


def test_many_copies_end_at_one_node(spark):
    turns = [(c, 0, "user", "same", "x", 1) for c in range(20_000)]
    (root, node) = built(spark, turns)
    assert root[3] == node[3] == 20_000 and node[6] == 19_999
    assert node[7] == hashlib.sha256(",".join(map(str, range(20_000))).encode()).hexdigest()
