"""Prefix tree of conversations: which openings they share, and what a cache of them saves.

A node is a distinct sequence of first turns. Conversations are cut into blocks of a fixed
number of turns, and each block is named by a digest of everything up to its end. Equal
names are grouped first, so conversations that run in parallel over a block are one row from
then on. Only blocks that begin with the same turn and then differ are opened, and their
turns grouped one by one.

Sums over a node's subtree need no walk through the tree. A node is owned by its smallest
conversation. A conversation owns the nodes from some depth to its end, and shares the turns
before. So each node counts once if its words are counted for its owner, and a subtree's
sums are sums over the conversations that pass through its top.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage

#: Turns of a block.
BLOCK = 4
#: Name of the root, which holds no turn.
ROOT = bytes(16)
#: Conversation ids joined into one text before a node's ids are digested.
IDS_AT_ONCE = 4096

_TURN = pa.struct([("node", pa.binary()), ("words", pa.int64()), ("upto", pa.int64())])


class Trie(NamedTuple):
    """``nodes`` has one row per node, ``ends`` tells at which node each conversation ends.

    Columns of ``nodes``: ``node``, ``parent`` (digests), ``depth`` (turns), ``conv_id`` (the
    smallest conversation through it), ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` and ``saved_tokens`` (words that a cache of the node and all below it need not
    read again). Columns of ``ends``: ``conv_id``, ``node``.
    """

    nodes: DataFrame
    ends: DataFrame


def _cut(block: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, turns in zip(batch.column("conv_id").to_pylist(), batch.column("turns"), strict=True):
                name, upto = ROOT, 0
                turns = turns.as_py()
                for at in range(0, max(1, len(turns)), block):
                    parent, inside = name, []
                    for turn in turns[at : at + block]:
                        name = hashlib.blake2b(name + turn["digest"], digest_size=16).digest()
                        upto += turn["words"]
                        inside.append({"node": name, "words": turn["words"], "upto": upto})
                    rows.append((conv_id, at, parent, name, inside, at + block >= len(turns), upto))
            kinds = {"conv_id": pa.int64(), "depth": pa.int64(), "parent": pa.binary(), "block": pa.binary(), "turns": pa.list_(_TURN), "last": pa.bool_(), "upto": pa.int64()}
            columns = list(zip(*rows, strict=True)) or [[] for _ in kinds]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], names=list(kinds))

    return cut


def conversation_blocks(turns: DataFrame, also: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """One row per conversation and block, with the digests of all turns inside. Texts are digested in place."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    rows = turns.select("conv_id", F.struct("turn", digest.alias("digest"), words.alias("words")).alias("turn"))
    if also is not None:
        rows = rows.unionByName(also.select("conv_id"), allowMissingColumns=True)
    convs = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return convs.mapInArrow(
        _cut(block),
        "conv_id long, depth long, parent binary, block binary, turns array<struct<node: binary, words: long, upto: long>>, last boolean, upto long",
    )


def conversation_trie(turns: DataFrame, also: DataFrame | None = None, block: int = BLOCK) -> Trie:
    """Build the tree of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are ordered by ``turn``, null first; of equal ones, each row is a turn of its own. A
    null role or text counts as an empty one. ``also`` may list ids (``conv_id``) that belong to
    the tree even if they have no turns. Rows without an id are left out. Words are cut at
    ASCII white space. Without any conversation there is no node, not even a root. One
    conversation's digests must fit in memory; its texts need not.
    """
    blocks = cut_lineage(conversation_blocks(turns, also, block))
    ends = blocks.where("last").select("conv_id", F.col("block").alias("node"), "upto")

    # Equal blocks first. Stored, so that a very common opening can be split in the join below.
    groups = blocks.where(F.size("turns") > 0).groupBy("block").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("turns").alias("turns"),
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"),
    )
    groups = cut_lineage(groups.withColumn("opening", F.col("turns")[0]["node"]))
    forks = groups.groupBy("opening").agg((F.count(F.lit(1)) > 1).alias("forked"))
    places = groups.join(forks, "opening").select(
        "block", "forked", "n_convs", "conv_id", "depth", F.concat(F.array("parent"), F.col("turns.node")).alias("path"), F.posexplode("turns").alias("at", "turn")
    )
    places = cut_lineage(places.select(
        "block", "forked", "n_convs", "conv_id", "turn.*", F.expr("get(path, at)").alias("parent"), (F.col("depth") + F.col("at") + 1).alias("depth")
    ))

    # Turn by turn only where blocks fork; elsewhere all turns of a block have its conversations.
    known = ["parent", "depth", "words", "upto"]
    straight = places.where("NOT forked").select("node", *known, "n_convs", "conv_id")
    opened = places.where("forked").groupBy("node").agg(
        *[F.first(c).alias(c) for c in known], F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")
    )
    root = ends.agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), *[F.lit(0).cast("long").alias(c) for c in known[1:]], "n_convs", "conv_id"
    )
    nodes = cut_lineage(root.unionByName(straight).unionByName(opened))
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = cut_lineage(nodes.join(children, "node", "left").fillna(0, ["n_children"]))

    # What each conversation adds to the nodes on its way: the words it shares, and a leaf if it owns one.
    owned = nodes.groupBy("conv_id").agg(
        F.min_by(F.col("upto") - F.col("words"), "depth").alias("shared"), F.max_by((F.col("n_children") == 0).cast("long"), "depth").alias("leaf")
    )
    adds = ends.join(owned, "conv_id", "left").select(
        "conv_id", F.coalesce("shared", "upto").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf")
    )
    sums = [F.sum("shared").alias("shared"), F.sum("leaf").alias("n_leaves")]
    by_block = blocks.select("conv_id", "block").join(adds, "conv_id").groupBy("block").agg(*sums)
    by_place = places.select("block", "node", "forked").join(by_block, "block")
    by_node = by_place.where("NOT forked").select("node", "shared", "n_leaves").unionByName(
        by_place.where("forked").groupBy("node").agg(F.sum("shared").alias("shared"), F.sum("n_leaves").alias("n_leaves"))
    ).unionByName(adds.agg(*sums).select(F.lit(ROOT).alias("node"), "*"))

    before = (F.col("n_convs") - 1) * (F.col("upto") - F.col("words"))
    saved = F.col("shared") - F.col("own") - before
    nodes = nodes.join(by_node, "node").join(owned.select("conv_id", F.col("shared").alias("own")), "conv_id").withColumn("saved_tokens", saved)
    tops = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return Trie(cut_lineage(nodes.drop("shared", "own", "upto", "words")).join(cut_lineage(tops), "parent", "left").select(*columns), ends.select("conv_id", "node"))


def _digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if key != node:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], t) for k, t in enumerate((pa.binary(), pa.string()))], names=["node", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])


def digest_ends(ends: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: SHA-256 of the ids that end at a node, ascending and joined by commas.

    Ids are joined in short runs first and then pass by the digest one run at a time, so a
    node where very many equal conversations end needs no more memory than others.
    """
    runs = ends.groupBy("node", F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("run")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")
    )
    return runs.repartition("node").sortWithinPartitions("node", "run").select("node", "ids").mapInArrow(_digest_runs, "node binary, ends_sha256 string")
