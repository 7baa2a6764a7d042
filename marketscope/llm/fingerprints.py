"""Merkle fingerprints of documents: equal roots mean equal texts, differing branches locate edits.

A text is a tree: sections between blank lines, paragraphs (lines) in them, and phrases of up to
five words that end early at a sentence's end. Written as text, a fingerprint is

    <root>|<section><paragraph><phrases>.<paragraph><phrases>/<section><paragraph><phrases>...

The root hashes the sections' hashes, they hash their paragraphs' hashes, and these hash the whole lines.
Sections and paragraphs are shown by 32 bits of their hash, in the letters a to p, phrases by 24 bits of
theirs, in upper-case hexadecimal digits. So two texts can be compared from the root down by their fingerprints
alone: equal branches are passed over, and edits are found in those that differ.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketscope.llm.batches import text_of

_PHRASE = r"(?:\S*[^\s.!?]\s+){0,4}\S+"
_ROWS_PER_RANGE = 2_000
_MOST_RANGES = 100_000


def _shown(md5: Column) -> Column:
    """The first 32 bits of a hash in letters that no phrase uses."""
    return F.translate(F.substring(md5, 1, 8), "0123456789", "ghijklmnop")


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column (NULL: that of the empty text)."""

    def phrases(paragraph: Column) -> Column:
        found = F.regexp_extract_all(paragraph, F.lit(_PHRASE), F.lit(0))
        return F.array_join(F.transform(found, lambda x: F.substring(F.lpad(F.hex(F.xxhash64(x)), 16, "0"), 1, 6)), "")

    def section(leaves: Column) -> Column:
        return F.struct(F.md5(F.array_join(leaves["hash"], "")).alias("hash"), F.array_join(leaves["shown"], ".").alias("shown"))

    # Each level is a transform of the one below it, so every hash is computed once.
    leaves = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n\n", -1),
        lambda s: F.transform(
            F.transform(F.split(s, "\n", -1), lambda p: F.struct(F.md5(p).alias("hash"), p.alias("line"))),
            lambda p: F.struct(p["hash"].alias("hash"), F.concat(_shown(p["hash"]), phrases(p["line"])).alias("shown"))))
    tree = F.array(F.transform(leaves, section))
    return F.transform(tree, lambda t: F.concat(
        F.md5(F.array_join(t["hash"], "")), F.lit("|"), F.array_join(F.transform(t, lambda s: F.concat(_shown(s["hash"]), s["shown"])), "/")))[0]


def _leaves(fingerprint: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.substring_index(fingerprint, "|", -1), F.lit("[0-9A-F]{6}"), F.lit(0)))


def likeness(left: Column, right: Column) -> Column:
    """Share of phrases that two fingerprints have in common, 0 to 1; 1 for equal roots."""
    a, b = _leaves(left), _leaves(right)
    shared = 2.0 * F.size(F.array_intersect(a, b)) / F.greatest(F.size(a) + F.size(b), F.lit(1))
    return F.when(F.substring_index(left, "|", 1) == F.substring_index(right, "|", 1), 1.0).otherwise(shared)


def _unmatched(branches: DataFrame, node: list[str], place: list[str]) -> DataFrame:
    """Branches (key, side, ``node``, ``place``) of one side without an equal one on the other, or in another order.

    Equal branches are paired in order. ``change`` is removed, added or moved; a moved one has its new place.
    """
    numbered = branches.withColumn("nth", F.row_number().over(Window.partitionBy("key", "side", *node).orderBy(*place)))
    pair = Window.partitionBy("key", *node, "nth")
    paired = numbered.withColumn("paired", F.count(F.lit(1)).over(pair) == 2)
    ranked = paired.withColumn("rank", F.row_number().over(Window.partitionBy("key", "side", "paired").orderBy(*place)))
    in_order = ranked.withColumn("in_order", F.min("rank").over(pair) == F.max("rank").over(pair))
    change = (
        F.when(~F.col("paired"), F.when(F.col("side") == "old", "removed").otherwise("added"))
        .when(~F.col("in_order") & (F.col("side") == "new"), "moved"))
    return in_order.withColumn("change", change).drop("nth", "rank", "in_order")


def differences(pairs: DataFrame, key: str, old: str, new: str) -> DataFrame:
    """Where two texts differ, found from the fingerprints in columns ``old`` and ``new``: ``key``, change, section, paragraph.

    Texts with equal roots are passed over, then sections that both have; only paragraphs of the others are
    compared. A removed place counts in the old text, an added or moved one in the new, both from 0. An edited
    paragraph is removed and added. The break before a paragraph belongs to it. A section moved as a whole has no
    paragraph number. Different texts differ in at least one place; a NULL fingerprint has none.
    ``key`` names a pair; pairs that share one, or lack it, are compared as if they were one.
    """
    root = [F.substring_index(old, "|", 1), F.substring_index(new, "|", 1)]
    sides = F.explode(F.array(*[F.struct(F.lit(side).alias("side"), F.substring_index(column, "|", -1).alias("tree")) for side, column in (("old", old), ("new", new))]))
    trees = pairs.where(root[0] != root[1]).select(F.col(key).alias("key"), sides.alias("s")).select("key", "s.*")
    sections = trees.select("key", "side", F.posexplode(F.split("tree", "/", -1)).alias("section", "shown"))
    sections = _unmatched(sections.withColumn("hash", F.substring("shown", 1, 8)), ["hash"], ["section"])
    moved = sections.where("change = 'moved'").select("key", "change", "section", F.lit(None).cast("int").alias("paragraph"))
    inner = sections.where("not paired").select("key", "side", "section", F.posexplode(F.split(F.substr("shown", F.lit(9)), r"\.", -1)).alias("paragraph", "shown"))
    inner = inner.select("key", "side", "section", "paragraph", F.substring("shown", 1, 8).alias("hash"), (F.col("paragraph") == 0).alias("first"))
    edits = _unmatched(inner, ["hash", "first"], ["section", "paragraph"]).where("change is not null").select("key", "change", "section", "paragraph")
    return moved.unionByName(edits).withColumnRenamed("key", key)


def with_next(rows: DataFrame, order: str, columns: list[str]) -> DataFrame:
    """``rows`` with ``next_<column>``: values of the next row in descending ``order``, a non-null long.

    The last row is followed by the first. Rows with equal ``order`` follow each other by the first of
    ``columns``. Rows are dealt to ranges by quantiles, one shuffle in all; each range also gets
    the first row of the range that follows it, so no task sees more than a range.
    """
    keys = rows.select(F.col(order).cast("double").alias("at"))
    ranges = min(_MOST_RANGES, 1 + keys.count() // _ROWS_PER_RANGE)
    bounds = sorted(set(keys.approxQuantile("at", [k / ranges for k in range(1, ranges)], 0.25 / ranges))) if ranges > 1 else []
    dealer = Bucketizer(splits=[-float("inf"), *(bounds or [0.0]), float("inf")], inputCol="at", outputCol="range")
    dealt = dealer.transform(rows.withColumn("at", F.col(order).cast("double"))).drop("at")
    # One row a range, at most _MOST_RANGES of them: its first row also ends the range above it.
    heads = dealt.groupBy("range").agg(F.max(order).alias(order))
    every = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ends = heads.select(order, F.coalesce(F.lead("range").over(Window.orderBy("range")), F.min("range").over(every)).alias("range"))
    borrowed = dealt.drop("range").join(F.broadcast(ends), order)
    dealt = dealt.withColumn("borrowed", F.lit(False)).unionByName(borrowed.withColumn("borrowed", F.lit(True)))
    window = Window.partitionBy("range").orderBy("borrowed", F.desc(order), columns[0])
    return dealt.withColumns({f"next_{c}": F.lead(c).over(window) for c in columns}).where("not borrowed").drop("range", "borrowed")


def edited_fingerprints(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of all texts and of an edited form of each, with their likeness.

    The edit replaces the last half of a text's characters by the first as many of the next document
    in descending ``key`` order (NULL keys last), or by all of them if it has fewer. Returns ``key``,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next.
    """
    rows = documents.select(F.col(key).alias("key"), text_of(text).alias("text")).withColumn("place", F.coalesce(F.col("key").cast("long"), F.lit(-(1 << 63))))
    paired = with_next(rows.withColumn("print", fingerprint(F.col("text"))), "place", ["text", "print"])
    n, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = paired.withColumn("edited", F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half)))
    edited = edited.withColumn("edited_print", fingerprint(F.col("edited")))
    return edited.select(
        F.col("key").alias(key),
        n.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        F.col("print").alias("fingerprint"),
        F.col("edited_print").alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )
