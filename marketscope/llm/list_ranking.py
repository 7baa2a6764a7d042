"""Sums along linked lists and along groups of sorted rows, with no group or list in one task."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketscope.session import store

#: Elements of a list that one task follows on its own.
_SHORT = 1 << 17


def running(
    rows: DataFrame, group: str, order: Sequence[str], values: dict[str, Column], fold: Callable = F.sum, add: Callable = operator.add,
) -> DataFrame:
    """``rows`` with running totals of ``values`` within each ``group``, in ascending ``order``.

    Sorted rows are dealt to ranges, so a large group spreads over many tasks. Each range adds up its own
    rows; what earlier ranges hold of the same group is added to them, at most two rows a range. ``fold``
    and ``add`` are an associative aggregate and its operator, for which 0 changes nothing.
    """
    ranged = rows.select("*", *[v.alias(k) for k, v in values.items()]).repartitionByRange(group, *order)
    dealt = store(ranged.withColumn("range", F.spark_partition_id()), "ranges")
    split = dealt.groupBy(group).agg(F.min("range").alias("a"), F.max("range").alias("b")).where("a < b").select(group)
    parts = dealt.join(F.broadcast(split), group).groupBy(group, "range").agg(*[fold(k).alias(k) for k in values])
    earlier = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select(group, "range", *[fold(k).over(earlier).alias(f"{k}_before") for k in values])
    within = Window.partitionBy("range", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    totals = dealt.withColumns({k: fold(k).over(within) for k in values}).join(F.broadcast(before), [group, "range"], "left")
    return totals.withColumns({k: add(F.col(k), F.coalesce(f"{k}_before", F.lit(0))) for k in values}).select(*rows.columns, *values)


def _follow(ids: np.ndarray, nexts: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Follow lists as far as their elements are at hand, by pointer doubling.

    For each element: the sums of ``weights`` (one row a weight) from it to the last element reached, that
    element's place, and whether nothing at hand leads to it.
    """
    n = len(ids)
    order = np.argsort(ids)
    place = np.searchsorted(ids[order], nexts).clip(max=n - 1)
    jump = np.append(np.where(ids[order][place] == nexts, order[place], n), n)
    first = np.ones(n + 1, dtype=bool)
    first[jump] = False
    sums, last = np.column_stack([weights, np.zeros(len(weights), dtype=weights.dtype)]), np.arange(n + 1)
    while len(live := np.flatnonzero(jump[:n] < n)):
        to = jump[live]
        sums[:, live] += sums[:, to]
        last[live] = last[to]
        jump[live] = jump[to]
    return sums[:, :n], last[:n], first[:n]


def suffix_sums(elements: DataFrame, weights: Sequence[str], near: str, short: int = _SHORT, level: int = 0) -> DataFrame:
    """List ranking: for each element the sums of ``weights`` from it to the end of its list: id, weights.

    ``elements`` has longs id, next (-1 at a list's end) and ``weights``; elements with equal ``near`` are likely
    neighbours. Rows are sorted by it, and neighbours that meet in a batch merge into one element of a
    shorter list, which is ranked in the same way. Later levels toss a coin for each element to bring
    pairs of neighbours together, so every level shortens the list by about a quarter or more. A list of
    up to ``short`` elements is followed by one task.
    """
    fields = "".join(f", {w} long" for w in weights)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            nexts = np.asarray(batch.column("next"))
            sums, last, first = _follow(np.asarray(batch.column("id")), nexts, np.array([np.asarray(batch.column(w)) for w in weights]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(nexts[last]), pa.array(first), *map(pa.array, sums)], names=["id", "next", "first", *weights])

    def finish(table: pa.Table) -> pa.Table:
        sums, _, _ = _follow(table.column("id").to_numpy(), table.column("next").to_numpy(), np.array([table.column(w).to_numpy() for w in weights]))
        return pa.table([table.column("id"), *map(pa.array, sums)], names=["id", *weights])

    elements = elements.select("id", "next", near, *weights)
    if elements.count() <= short:
        return elements.drop(near).groupBy().applyInArrow(finish, f"id long{fields}")
    merged = store(elements.repartition(near).sortWithinPartitions(near).mapInArrow(merge, f"id long, next long, first boolean{fields}"), "merged")
    heads = F.xxhash64("id", F.lit(level)) % 2 == 0
    rest = suffix_sums(merged.where("first").withColumn("pair", F.when(heads, F.col("next")).otherwise(F.col("id"))), weights, "pair", short, level + 1)
    later = rest.select(F.col("id").alias("next"), *[F.col(w).alias(f"{w}_later") for w in weights])
    return merged.join(later, "next", "left").select("id", *[(F.col(w) + F.coalesce(f"{w}_later", F.lit(0))).alias(w) for w in weights])
