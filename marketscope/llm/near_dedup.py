"""Near duplicates: documents whose sets of word shingles overlap almost entirely.

1. Every text becomes the set of hashes of its word runs; equal sets are one class.
2. Classes are sketched by two collections of keys, of up to three minhashes each. A table of the
   search pairs a key of the first collection with one of the second. There are as many keys as it takes
   for two sets just alike enough to share no table with a chance of at most one in a thousand: for a
   likeness of 0.85 eight in each collection, so 64 tables from 48 minhashes.
3. In every table row, classes are tied to the smallest one there if their keys agree often enough.
   What hangs together this way is a family, a superset of the near duplicates in it.
4. Each family's full sets are compared exactly, in blocks of bounded size, and the confirmed links'
   connected components are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscope.llm.batches import bounded, lists, text_of
from marketscope.llm.bpe import take_runs
from marketscope.llm.components import components
from marketscope.llm.wordhash import Words, mix
from marketscope.session import store

_LEAST_KEYS, _MOST_KEYS, _WIDTH = 8, 12, 3
_MISSED = 0.001
_BLOCK = 400


def key_plan(percent: int) -> tuple[int, int]:
    """Keys in each collection and minhashes in each key, to find pairs of a likeness of ``percent``.

    Keys of more minhashes tie fewer unlike sets, but a low likeness would need too many of them.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    for width in range(_WIDTH, 0, -1):
        keys, differ = _LEAST_KEYS, 1 - (percent / 100) ** width
        while 1 - (1 - differ**keys) ** 2 > _MISSED:
            keys += 1
        if keys <= _MOST_KEYS:
            break
    return keys, width


def _half_keys(sets: list[np.ndarray], count: int, width: int) -> np.ndarray:
    """Two collections of ``count`` keys for every set (0 for empty ones), each from ``width`` minhashes."""
    factors = mix(np.arange(1, 2 * count * width + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    keys = np.zeros((len(sets), 2 * count), dtype=np.uint64)
    filled = [k for k, s in enumerate(sets) if len(s)]
    if not filled:
        return keys
    values = np.concatenate([sets[k] for k in filled])
    starts = np.cumsum([0, *(len(sets[k]) for k in filled[:-1])])
    for k in range(2 * count):
        for factor in factors[k * width: (k + 1) * width]:
            least = np.minimum.reduceat(values * factor, starts)
            keys[filled, k] = mix(keys[filled, k] * np.uint64(31) + least)
    return keys


def shingle_sketches(documents: DataFrame, size: int, percent: int, key: str, text: str) -> DataFrame:
    """key, n_shingles, two hashes of the whole shingle set, and both collections of keys."""
    count, width = key_plan(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            sets = Words(batch.column("text")).shingle_sets(size)
            sums = np.array([[mix(s ^ np.uint64(salt)).sum(dtype=np.uint64) for salt in (1, 2)] for s in sets], dtype=np.uint64).view(np.int64)
            offsets = np.arange(len(sets) + 1) * count
            halves = _half_keys(sets, count, width).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column("key"), pa.array([len(s) for s in sets], pa.int64()), pa.array(sums[:, 0].copy()), pa.array(sums[:, 1].copy()),
                lists(halves[:, :count].ravel(), offsets, pa.int64()), lists(halves[:, count:].ravel(), offsets, pa.int64()),
            ], names=["key", "n_shingles", "set1", "set2", "left", "right"])

    rows = documents.select(F.col(key).cast("long").alias("key"), text_of(text).alias("text"))
    return rows.mapInArrow(run, "key long, n_shingles long, set1 long, set2 long, left array<long>, right array<long>")


def _families(classes: DataFrame) -> DataFrame:
    """Classes that may have a near duplicate: node, component (their family)."""
    halves = classes.select("id", F.posexplode("left").alias("i", "x"), "right").select("id", "i", "x", F.posexplode("right").alias("j", "y"))
    rows = halves.select("id", F.xxhash64("i", "x", "j", "y").alias("row"))
    least = rows.groupBy("row").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1").select("row", "least")
    ties = rows.join(least, "row").where("id != least").select("id", "least").distinct()
    sides = [classes.select(F.col("id").alias(name), F.col("left").alias(f"{name}_left"), F.col("right").alias(f"{name}_right")) for name in ("id", "least")]
    both = ties.join(sides[0], "id").join(sides[1], "least")

    def equal(side: str) -> Column:
        return F.size(F.filter(F.zip_with(f"id_{side}", f"least_{side}", lambda x, y: x == y), lambda same: same))

    agree = equal("left") + equal("right")
    return components(both.where(agree >= 3).select(F.col("id").alias("a"), F.col("least").alias("b")))


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of sets with 100 * intersection >= percent * union, as many as join what they connect.

    Sets with no element are linked with nothing.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, element, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    ends = np.cumsum(often)
    holders = owner[np.argsort(element, kind="stable")]
    starts, root, found = np.append(0, np.cumsum(sizes)), list(range(len(sets))), []

    def top(k: int) -> int:
        while root[k] != k:
            root[k] = k = root[root[k]]
        return k

    for k in range(1, len(sets)):
        mine = element[starts[k]: starts[k + 1]]
        mine = mine[often[mine] > 1]
        common = np.bincount(take_runs(holders, ends[mine] - often[mine], often[mine]), minlength=len(sets))[:k]
        for other in np.flatnonzero((common > 0) & (100 * common >= percent * (sizes[k] + sizes[:k] - common))).tolist():
            a, b = top(k), top(other)
            if a != b:
                root[a] = b
                found.append((k, other))
    return found


def _confirmed(blocks: DataFrame, percent: int) -> DataFrame:
    """Confirmed links (a, b) within each block of (id, shingles).

    A block's name includes its family. Grouping by both would let a table that is dealt by family stay
    so, with a whole family in one task.
    """

    def run(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_pylist()
        sets = [np.frombuffer(s, dtype=np.uint64) for s in table.column("shingles").to_pylist()]
        pairs = linked(sets, percent) if len(sets) > 1 else []
        return pa.table({"a": pa.array([ids[a] for a, _ in pairs], pa.int64()), "b": pa.array([ids[b] for _, b in pairs], pa.int64())})

    return blocks.select("block", "id", "shingles").groupBy("block").applyInArrow(run, "a long, b long")


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Components of near-duplicate documents: ``key``, n_shingles, component_id, kept.

    Two documents are linked if their sets of ``size``-word shingles have 100 * intersection >=
    percent * union. Words are lower-cased (A-Z); a text with fewer words is one shingle. Texts without
    words, NULL ones too, and rows without a key are linked with nothing. ``component_id`` is the
    smallest reachable key; the row that bears it is kept, and each repeated row that does.
    """
    sketches = store(shingle_sketches(documents, size, percent, key, text), "sketches")
    usable = sketches.where("key is not null and n_shingles > 0")
    classes = usable.groupBy("set1", "set2").agg(F.min(F.struct("key", "left", "right")).alias("first"))
    classes = store(classes.select("set1", "set2", F.col("first.key").alias("id"), "first.left", "first.right"), "classes")
    families = store(_families(classes), "families")

    members = families.join(classes.select("id", "set1"), families["node"] == classes["id"]).select("id", "set1", F.col("component").alias("family"))
    sizes = families.groupBy("component").count().select(F.col("component").alias("family"), F.ceil(F.col("count") / _BLOCK).cast("int").alias("blocks"))
    members = members.join(sizes, "family")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            sets = Words(batch.column("text")).shingle_sets(size)
            # A key may be repeated with another text: only the class's own text stands for it.
            own = pa.array([int(mix(s ^ np.uint64(1)).sum(dtype=np.uint64).view(np.int64)) == x for s, x in zip(sets, batch.column("set1").to_pylist())], pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "family", "blocks")), pa.array([s.tobytes() for s in sets], pa.binary())],
                names=["id", "family", "blocks", "shingles"]).filter(own)

    texts = documents.select(F.col(key).cast("long").alias("id"), text_of(text).alias("text"))
    shingles = texts.join(members, "id").select("id", "family", "blocks", "set1", "text").mapInArrow(run, "id long, family long, blocks int, shingles binary")
    shingles = store(shingles, "shingles")

    # Families of several blocks are dealt twice, so that what one deal parts the other may join.
    deals = F.when(F.col("blocks") > 1, F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1)))
    dealt = shingles.select("*", F.explode(deals).alias("deal")).withColumn("block", F.concat_ws("-", "family", "deal", F.pmod(F.xxhash64("id", "deal"), F.col("blocks"))))
    links = store(_confirmed(dealt, percent), "links")
    found = components(links)
    large = shingles.where("blocks > 1")
    if not large.isEmpty():
        links = links.unionByName(store(_confirmed(_left_over(large, found), percent), "links"))
        found = components(links)

    joined = classes.join(found, classes["id"] == found["node"], "left").select("set1", "set2", F.coalesce("component", "id").alias("component"))
    result = sketches.join(joined, ["set1", "set2"], "left")
    component = F.when(F.expr("key is not null and n_shingles > 0"), F.coalesce("component", "key")).otherwise(F.col("key"))
    return result.select(
        F.col("key").alias(key), "n_shingles", component.alias("component_id"), F.coalesce(F.col("key") == component, F.lit(True)).alias("kept"))


def _left_over(large: DataFrame, found: DataFrame) -> DataFrame:
    """Blocks in which members outside their family's largest component meet all of the family.

    The outsiders are dealt to groups, and every group meets every block of the family once.
    """
    now = large.join(found, large["id"] == found["node"], "left").select("id", "family", "blocks", "shingles", F.coalesce("component", "id").alias("part"))
    parts = now.groupBy("family", "part").count()
    main = parts.groupBy("family").agg(F.max(F.struct("count", "part")).alias("top"), F.sum("count").alias("all")).select(
        "family", F.col("top.part").alias("main"), F.ceil((F.col("all") - F.col("top.count")) / _BLOCK).cast("int").alias("groups"))
    now = now.join(main, "family").where("groups > 0")
    block, group = F.pmod(F.xxhash64("id"), F.col("blocks")), F.pmod(F.xxhash64("id", F.lit(3)), F.col("groups"))
    every = now.select("*", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("g"), block.alias("k"))
    outside = now.where("part != main").select("*", group.alias("g"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("k"))
    outside = outside.where(F.col("k") != block)
    columns = ["id", "shingles", F.concat_ws("-", "family", "g", "k").alias("block")]
    return every.select(*columns).unionByName(outside.select(*columns)).dropDuplicates(["block", "id"])
