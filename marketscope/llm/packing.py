"""Packing of tokenized documents into training sequences of a fixed length.

Documents become pieces of at most one sequence. Groups of pieces are packed side by side, each
longest first into the fullest sequence with room. What groups leave half empty is then merged up a
tree: those sequences, and the emptiest others as hosts, are the items of the next round.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketscope.llm import bpe
from marketscope.llm.batches import bounded, text_of
from marketscope.llm.tokens import _encoder
from marketscope.session import store

GROUP_ITEMS = 100_000
FAN_IN = 8


def document_pieces(documents: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut each document's token ids, with ``end_id`` after them, into pieces of at most ``capacity``.

    Returns ``key``, piece, start, length, ids_crc32 (of little-endian unsigned 32-bit ids). Only
    documents longer than ``capacity`` are cut; all pieces but the first are then full. NULL and
    empty texts are one piece with the end id alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer, None)
        for batch in bounded(batches, "text"):
            ids, offsets = encoder.encode(batch.column("text"))
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            offsets = offsets + np.arange(len(offsets))
            sizes = np.diff(offsets)
            pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = sizes - (pieces - 1) * capacity
            start = np.where(piece == 0, 0, first[row] + (piece - 1) * capacity)
            length = np.where(piece == 0, first[row], capacity)
            begin = (offsets[row] + start).tolist()
            crc = [bpe.ids_crc32(ids[a: a + n]) for a, n in zip(begin, length.tolist())]
            yield pa.RecordBatch.from_arrays([
                batch.column("key").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc, pa.int64()),
            ], names=[key, "piece", "start", "length", "ids_crc32"])

    rows = documents.select(F.col(key).alias("key"), text_of(text).alias("text"))
    kind = documents.schema[key].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int], list[int]]:
    """Pack items longest first, each where the least room remains: bin and offset by item, fill by bin.

    Open bins are kept by their room; the set of rooms in use is one integer, a bit for each, so
    the tightest fit is its lowest bit from the item's length on.
    """
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    bins, offsets, fills = [0] * len(lengths), [0] * len(lengths), []
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        size = lengths[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, chosen = capacity, len(fills)
            fills.append(0)
        bins[item], offsets[item] = chosen, capacity - room
        fills[chosen] += size
        by_room[room - size].append(chosen)
        rooms |= 1 << room - size
    return bins, offsets, fills


def _pack_groups(items: DataFrame, groups: int, capacity: int) -> DataFrame:
    """Pack (item, size) within groups: item, bin, place, and on each bin's first item ``left``.

    A bin bears the number of its first item. ``left`` is the fill of a bin that goes on to the next
    round. Any two bins of a group hold more than ``capacity`` together, so at most one is half
    empty; besides it only as many hosts go on as the groups merged next can fill.
    """

    def run(table: pa.Table) -> pa.Table:
        sizes, names = table.column("size").to_pylist(), table.column("item").to_numpy()
        bins, places, fills = best_fit(sizes, capacity)
        places, bins = np.array(places), np.array(bins)
        leaders = np.zeros(len(fills), dtype=np.int64)
        leaders[bins[places == 0]] = names[places == 0]
        open_bins = sorted((fill, k) for k, fill in enumerate(fills) if fill < capacity)[: FAN_IN + 1]
        left = np.zeros(len(fills), dtype=np.int64)
        for fill, k in open_bins:
            left[k] = fill
        return pa.table({"item": names, "bin": leaders[bins], "place": places, "left": np.where(places == 0, left[bins], 0)})

    dealt = items.withColumn("group", F.pmod(F.xxhash64("item"), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(run, "item long, bin long, place long, left long")


def pack(pieces: DataFrame, capacity: int = 1024, length: str = "length") -> DataFrame:
    """``pieces`` with sequence_id and offset: where each lies in sequences of ``capacity`` tokens.

    Sequences are filled from 0 without gaps. Pieces must be 1 to ``capacity`` long; columns named
    sequence_id and offset are replaced.
    """
    rows = store(pieces.drop("sequence_id", "offset").withColumn("item", F.monotonically_increasing_id()), "pieces")
    loose = rows.where(F.col(length) < capacity).select("item", F.col(length).cast("long").alias("size"))
    groups = max(1, math.ceil(loose.count() / GROUP_ITEMS))
    placed = store(_pack_groups(loose, groups, capacity), "packed")
    left = placed.where("left > 0").select(F.col("bin").alias("item"), F.col("left").alias("size"))
    placed = placed.drop("left")
    while groups > 1:
        groups = math.ceil(groups / FAN_IN)
        merged = store(_pack_groups(left, groups, capacity), "merged")
        moves = merged.select(F.col("item").alias("bin"), F.col("bin").alias("to"), F.col("place").alias("by"))
        placed = placed.join(moves, "bin", "left").select(
            "item", F.coalesce("to", "bin").alias("bin"), (F.col("place") + F.coalesce("by", F.lit(0))).alias("place"))
        left = merged.where("left > 0").select(F.col("bin").alias("item"), F.col("left").alias("size"))
    return rows.join(placed, "item", "left").select(
        *[F.col(f"`{c}`") for c in rows.columns if c != "item"],
        F.coalesce("bin", "item").alias("sequence_id"),
        F.coalesce("place", F.lit(0)).cast("long").alias("offset"),
    )
