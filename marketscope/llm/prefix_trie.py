"""The trie of conversations that begin alike: what sharing their common turns would save.

A node is a distinct sequence of first turns. Nodes are told apart by 128 bits of hashes, folded over
the turns in order, so texts are read once and never shuffled. Whole subtrees are added up by the
Euler tour technique: every node is entered and left once, these steps form one linked list
through the trie, and the sum over a subtree is the difference of two sums along the list.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketscope.llm.batches import text_of
from marketscope.llm.list_ranking import running, suffix_sums
from marketscope.session import store

_NODE = ["depth", "x", "y"]
#: Parents of at least one in so many nodes are joined by broadcast: there can be no more of them.
_COMMON = 1000


def turns_in_order(conversations: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """conv, place (from 1), digest and size (UTF-8 bytes of the text) of every turn.

    Turns are ordered by ``turn``, NULL first; equal ones by their digest. NULL roles and texts are empty.
    """
    said, who = text_of(text), text_of(role)
    rows = conversations.select(
        F.col(conversation).cast("long").alias("conv"), F.col(turn).alias("turn"),
        F.unhex(F.md5(F.concat_ws(":", F.length(who), who, said))).alias("digest"), F.octet_length(said).cast("long").alias("size"))
    return running(rows, "conv", ["turn", "digest"], {"place": F.lit(1).cast("long")}).drop("turn")


def _prefixes(turns: DataFrame) -> DataFrame:
    """conv, size and the node that each turn leads to (depth, x, y) from its parent (up_x, up_y)."""
    own = {f"own_{name}": F.xxhash64("place", "digest", F.lit(salt)) for salt, name in enumerate("xy")}
    folded = running(turns.withColumns(own), "conv", ["place"], {"x": F.col("own_x"), "y": F.col("own_y")}, F.bit_xor, Column.bitwiseXOR)
    return store(folded.select("conv", F.col("place").alias("depth"), "size", "x", "y", *[F.col(k).bitwiseXOR(F.col(f"own_{k}")).alias(f"up_{k}") for k in "xy"]), "prefixes")


def _ends_digest(ends: DataFrame) -> DataFrame:
    """SHA-256 of the conversations that end at each node, as decimals in ascending order with commas.

    Sorted ids are joined to long strings side by side. Only those go, in order, to the task that hashes
    a node's, so it reads few rows and holds one at a time, however many conversations are equal.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            keys = [np.asarray(batch.column(c)) for c in _NODE]
            new = np.flatnonzero(np.append(True, reduce(np.logical_or, [k[1:] != k[:-1] for k in keys])))
            lists = pa.ListArray.from_arrays(pa.array(np.append(new, batch.num_rows).astype(np.int32)), batch.column("conv").cast(pa.string()))
            yield pa.RecordBatch.from_arrays([*(pa.array(k[new]) for k in keys), batch.column("conv").take(pa.array(new)), pc.binary_join(lists, ",")], names=[*_NODE, "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in (*_NODE, "ids"))):
                if key != node:
                    if node is not None:
                        done.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256(ids.encode())
                else:
                    state.update(f",{ids}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=[*_NODE, "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_pylist([dict(zip((*_NODE, "ends_sha256"), (*node, state.hexdigest())))])

    order = [*_NODE, "conv"]
    fields = "depth long, x long, y long"
    joined = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(chunks, f"{fields}, first long, ids string")
    return joined.repartition(*_NODE).sortWithinPartitions(*_NODE, "first").mapInArrow(digest, f"{fields}, ends_sha256 string")


def _with_parents(nodes: DataFrame, children: DataFrame) -> DataFrame:
    """Every node but the root with the number and smallest member of its parent: up, up_conv."""
    total = nodes.count()
    parents = nodes.join(children, _NODE).select(
        (F.col("depth") + 1).alias("depth"), F.col("x").alias("up_x"), F.col("y").alias("up_y"), F.col("node").alias("up"), F.col("conv").alias("up_conv"), "n_children")
    key, common = ["depth", "up_x", "up_y"], F.col("n_children") * _COMMON >= total
    below = nodes.where("depth > 0")
    large = F.broadcast(store(parents.where(common).drop("n_children"), "large-parents"))
    return below.join(large, key).unionByName(below.join(large, key, "left_anti").join(parents.where(~common).drop("n_children"), key))


def _next_siblings(below: DataFrame) -> DataFrame:
    """node and sibling: the next node with the same parent, if any; siblings lie in order of their smallest member."""
    order = ["up", "conv"]
    dealt = store(below.select(*order, "node").repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "siblings")
    heads = dealt.groupBy("range").agg(F.min(F.struct(*order, "node")).alias("first"))
    heads = heads.select("range", F.lead("first").over(Window.orderBy("range")).alias("first"))
    after = F.lead(F.struct(*order, "node")).over(Window.partitionBy("range").orderBy(*order))
    found = dealt.withColumn("after", after).join(F.broadcast(heads), "range", "left").withColumn("after", F.coalesce("after", "first"))
    return found.select("node", F.when(F.col("after.up") == F.col("up"), F.col("after.node")).alias("sibling"))


def prefix_trie(turns: DataFrame, everyone: DataFrame) -> DataFrame:
    """Every distinct beginning of conversations, from the empty one on.

    ``turns`` has conv, place (1, 2, ... without gaps), digest and size; ``everyone`` has one row for each
    conv, those without turns too. Returns, for each node: conv_id, its smallest member; depth; parent_conv_id,
    its parent's conv_id; n_convs, its members; n_children; n_leaves, nodes without children in its
    subtree; saved_tokens, over its subtree, the bytes of each node's last text times its members but one;
    ends_sha256, of the members that end there. Without conversations there is no node.
    """
    prefixes = _prefixes(turns)
    grouped = prefixes.groupBy(*_NODE).agg(
        F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs"), F.min("size").alias("size"), F.min("up_x").alias("up_x"), F.min("up_y").alias("up_y"))
    zero = F.lit(0).cast("long")
    root = everyone.agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        *[zero.alias(c) for c in _NODE], "conv", "n_convs", zero.alias("size"), F.lit(None).cast("long").alias("up_x"), F.lit(None).cast("long").alias("up_y"))
    nodes = store(grouped.unionByName(root).withColumn("node", F.monotonically_increasing_id()), "nodes")

    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_x").alias("x"), F.col("up_y").alias("y")).agg(
        F.count(F.lit(1)).alias("n_children"), F.min(F.struct("conv", "node")).alias("eldest"))
    below = store(_with_parents(nodes, children), "children")
    tour = nodes.join(children, _NODE, "left").join(below.select("node", "up", "up_conv"), "node", "left").join(_next_siblings(below), "node", "left")
    tour = store(tour.select(
        "node", *_NODE, "conv", "n_convs", F.coalesce("n_children", zero).alias("n_children"), F.col("eldest.node").alias("child"), "up", "up_conv", "sibling",
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved")), "tour")

    enter, leave = 2 * F.col("node"), 2 * F.col("node") + 1
    down = tour.select(enter.alias("id"), F.coalesce(2 * F.col("child"), leave).alias("next"), "conv", (F.col("n_children") == 0).cast("long").alias("leaves"), "saved")
    up = tour.select(leave.alias("id"), F.coalesce(2 * F.col("sibling"), 2 * F.col("up") + 1, F.lit(-1)).alias("next"), "conv", zero.alias("leaves"), zero.alias("saved"))
    sums = store(suffix_sums(down.unionByName(up), ["leaves", "saved"], near="conv"), "sums")
    # The sum from entering to leaving a node is that of its subtree.
    sign = F.when(F.col("id") % 2 == 0, 1).otherwise(-1)
    subtree = sums.groupBy(F.shiftright("id", 1).alias("node")).agg(F.sum(sign * F.col("leaves")).alias("n_leaves"), F.sum(sign * F.col("saved")).alias("saved_tokens"))

    last = prefixes.groupBy("conv").agg(F.max(F.struct(*_NODE)).alias("last"))
    ends = everyone.join(last, "conv", "left").select("conv", *[F.coalesce(f"last.{c}", zero).alias(c) for c in _NODE])
    return tour.join(subtree, "node").join(_ends_digest(ends), _NODE, "left").select(
        F.col("conv").alias("conv_id"), "depth", F.col("up_conv").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
