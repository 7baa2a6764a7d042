"""Passages that other documents repeat: every run of a few words that an earlier document holds too.

1. A window is a run of ``size`` words. Its minimiser is the phrase of three words in it with the least
   hash. Neighbouring windows mostly share theirs, so they travel as one packed string, to the
   bucket of their minimiser. Equal windows have equal minimisers and meet there.
2. Phrases that very many windows would share come last in the order of hashes, so that text around a
   much repeated passage is dealt by its own words and no bucket grows with the passage's copies.
3. A window that a batch holds several times travels once, for its smallest document.
4. In a bucket, sorting brings equal windows together. All but those of the smallest document are marked.

The marked words are then left out of their documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketscope.llm.batches import bounded, lists, text_of, with_text_columns
from marketscope.llm.bpe import take_runs
from marketscope.llm.wordhash import Words, mix, string_hashes
from marketscope.session import store

_PHRASE = 3
#: A phrase is common if one in so many packed strings would bear it.
_COMMON = 1000
_BATCH = 4 << 20
#: Bytes of text whose packed strings share a bucket, about three times as many.
_BUCKET = 6 << 20
_LAST = np.iinfo(np.int64).max
_COMMON_BIT = np.uint64(1 << 63)


def _run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` neighbouring words."""
    steps = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(max(0, len(hashes) - size + 1), dtype=np.uint64)
    for k in range(size):
        runs += hashes[k: k + len(runs)] * steps[k]
    return mix(runs)


def _window_starts(rows: np.ndarray, size: int) -> np.ndarray:
    """First words of all windows, given where each row's words begin and end."""
    inside = np.ones(rows[-1], dtype=bool)
    for k in range(1, size):
        late = rows[1:] - k
        inside[late[late >= rows[:-1]]] = False
    return np.flatnonzero(inside)


def minimisers(hashes: np.ndarray, size: int, common: np.ndarray) -> np.ndarray:
    """For every ``size`` neighbouring words the least hash of a phrase in them, common ones last."""
    least = _run_hashes(hashes, _PHRASE) >> np.uint64(1)
    if len(common):
        least[np.isin(least, common)] |= _COMMON_BIT
    span, width = 1, size - _PHRASE + 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return least


def _packs(starts: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Which windows begin a packed string: the one before is no neighbour or has another minimiser."""
    begin = np.ones(len(starts), dtype=bool)
    begin[1:] = (np.diff(starts) != 1) | (least[1:] != least[:-1])
    return np.flatnonzero(begin)


def repeated(codes: np.ndarray, hashes: np.ndarray, starts: np.ndarray, owners: np.ndarray, size: int) -> np.ndarray:
    """Which windows have the same words as one of a smaller owner.

    ``codes`` number the words exactly, ``hashes`` are theirs; ``owners`` are the windows' documents. Windows
    are sorted by hash, and those that share one are compared word by word.
    """
    found = np.zeros(len(starts), dtype=bool)
    keys = _run_hashes(hashes, size)[starts]
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(order) + 1, dtype=bool)
    new[1:-1] = keys[order[1:]] != keys[order[:-1]]
    shared = ~(new[:-1] & new[1:])
    order, first = order[shared], np.flatnonzero(new[:-1][shared])
    if not len(order):
        return found
    group = np.cumsum(new[:-1][shared]) - 1
    here, leader = starts[order], starts[order[first]][group]
    if not all(np.array_equal(codes[here + k], codes[leader + k]) for k in range(size)):
        # Different windows share a hash: number them by their words instead.
        group = np.unique(codes[here[:, None] + np.arange(size)], axis=0, return_inverse=True)[1].reshape(-1)
        again = np.argsort(group, kind="stable")
        order, group = order[again], group[again]
        first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    found[order] = owners[order] > np.minimum.reduceat(owners[order], first)[group]
    return found


def _marks(places: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of marked windows at ``places`` in documents ``rows``: row, first word, word after the last."""
    if not len(places):
        return rows, places, places
    begin = np.append(True, (np.diff(places) != 1) | (rows[1:] != rows[:-1]))
    return rows[begin], places[begin], places[np.append(begin[1:], True)] + size


def common_phrases(texts: DataFrame, size: int) -> np.ndarray:
    """Hashes of the phrases that at least one in a thousand packed strings would travel by.

    A phrase that common over all rows is so in some batch, so each batch reports its own commonest.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", _BATCH):
            words = Words(batch.column("text"))
            starts = _window_starts(words.rows, size)
            if len(starts):
                least = minimisers(string_hashes(words.distinct)[words.codes], size, np.zeros(0))[starts]
                phrases, n = np.unique(least[_packs(starts, least)], return_counts=True)
                often = n * _COMMON >= n.sum()
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.append(phrases[often].view(np.int64), -1)), pa.array(np.append(n[often], n.sum())),
                ], names=["phrase", "n"])

    counts = store(texts.select("text").mapInArrow(run, "phrase long, n long").groupBy("phrase").agg(F.sum("n").alias("n")), "phrases")
    total = counts.where("phrase = -1").select("n")
    rows = counts.where("phrase != -1").join(F.broadcast(total.withColumnRenamed("n", "total"))).where(F.col("n") * _COMMON >= F.col("total")).collect()
    return np.array(sorted(r["phrase"] for r in rows), dtype=np.uint64)


def repeated_spans(texts: DataFrame, size: int) -> DataFrame:
    """Words of texts (key, id, text) that lie in a window of a smaller key: key, id, begin, end.

    ``id`` tells rows of equal keys apart. Rows without a key come after all others.
    """
    common = common_phrases(texts, size)
    bytes_read = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = math.ceil(bytes_read / _BUCKET) or 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=3)
        for batch in bounded(batches, "text", _BATCH):
            keys, ids = np.asarray(batch.column("key").fill_null(_LAST)), np.asarray(batch.column("id"))
            words = Words(batch.column("text"))
            starts = _window_starts(words.rows, size)
            if not len(starts):
                continue
            hashes = string_hashes(words.distinct)[words.codes]
            row = np.searchsorted(words.rows, starts, "right") - 1
            seen = repeated(words.codes, hashes, starts, keys[row], size)
            marked, begin, end = _marks(starts[seen], row[seen], size)
            parts = [(int(ids[0] % buckets), keys[marked], ids[marked], begin - words.rows[marked], end - words.rows[marked], b"")] if len(marked) else []

            starts, row = starts[~seen], row[~seen]
            least = minimisers(hashes, size, common)[starts]
            first = _packs(starts, least)
            after = starts[np.append(first[1:], len(starts)) - 1] + size
            bucket = (mix(least[first]) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            bucket, first, after = bucket[order], first[order], after[order]
            cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
            for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(bucket)]):
                begin, owner = starts[first[a:b]], row[first[a:b]]
                sizes = after[a:b] - begin
                text = words.joined(take_runs(words.codes, begin, sizes), np.array([0, sizes.sum()]))[0].as_py()
                parts.append((int(bucket[a]), keys[owner], ids[owner], begin - words.rows[owner], begin - words.rows[owner] + sizes, squeeze.compress(text.encode())))
            offsets = np.append(0, np.cumsum([len(p[1]) for p in parts]))
            yield pa.RecordBatch.from_arrays([
                pa.array([p[0] for p in parts], pa.int64()), *(lists(np.concatenate([p[k] for p in parts]), offsets, pa.int64()) for k in range(1, 5)), pa.array([p[5] for p in parts], pa.binary()),
            ], names=["bucket", "keys", "ids", "begins", "ends", "packed"])

    def meet(table: pa.Table) -> pa.Table:
        """Marks from one bucket: those made before packing, and windows that it holds for a smaller key."""
        unpack = zstandard.ZstdDecompressor()
        packed = pa.array([bool(x) for x in table.column("packed").to_pylist()])

        def flat(rows: pa.Table) -> list[np.ndarray]:
            return [np.asarray(pc.list_flatten(rows.column(c)).combine_chunks()) for c in ("keys", "ids", "begins", "ends")]

        before = flat(table.filter(pc.invert(packed)))
        held = table.filter(packed)
        keys, ids, begins, ends = flat(held)
        words = Words(pa.array([unpack.decompress(x).decode() for x in held.column("packed").to_pylist()], pa.large_string()))
        bounds = np.append(0, np.cumsum(ends - begins))
        starts = _window_starts(bounds, size)
        pack = np.searchsorted(bounds, starts, "right") - 1
        seen = repeated(words.codes, string_hashes(words.distinct)[words.codes], starts, keys[pack], size)
        marked, begin, end = _marks(starts[seen], pack[seen], size)
        shift = begins[marked] - bounds[marked]
        found = [keys[marked], ids[marked], begin + shift, end + shift]
        return pa.table({name: np.concatenate([a, b]) for name, a, b in zip(("key", "id", "begin", "end"), before, found)})

    packs = texts.mapInArrow(pack, "bucket long, keys array<long>, ids array<long>, begins array<long>, ends array<long>, packed binary")
    return packs.groupBy("bucket").applyInArrow(meet, "key long, id long, begin long, end long")


def without_repeats(documents: DataFrame, size: int = 13, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Leave out words in passages that a document with a smaller key holds too: ``key``, n_words, n_removed, kept.

    A word goes if it lies in a run of ``size`` words that also stands in the whole text of a document with a
    smaller ``key``, whatever becomes of that text. ``kept`` has the other words, unchanged, with one space
    between them. Repeats within a document, or between rows with equal keys, stay. Rows without a
    key give way to all others. NULL, empty and shorter texts have no such run.
    """
    if size < _PHRASE:
        raise ValueError(f"size must be at least {_PHRASE}")
    own, row_id = F.coalesce(F.col(key).cast("long"), F.lit(_LAST)), F.xxhash64(text_of(text))
    texts = documents.select(F.col(key).cast("long").alias("key"), row_id.alias("id"), text_of(text).alias("text"))
    spans = store(repeated_spans(texts, size), "spans").groupBy("key", "id").agg(F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends"))
    rows = documents.select(F.col(key).alias("name"), own.alias("key"), row_id.alias("id"), text_of(text).alias("text")).join(spans, ["key", "id"], "left")

    def cut(texts: pa.Array, begins: pa.Array, ends: pa.Array) -> list[pa.Array]:
        words = Words(texts)
        change = np.zeros(len(words.codes) + 1, dtype=np.int64)
        for places, step in ((begins, 1), (ends, -1)):
            sizes = np.asarray(pc.fill_null(pc.list_value_length(places), 0))
            np.add.at(change, np.asarray(places.flatten()) + np.repeat(words.rows[:-1], sizes), step)
        kept = np.cumsum(change[:-1]) == 0
        offsets = np.append(0, np.cumsum(kept))[words.rows]
        n = np.diff(words.rows)
        return [pa.array(n), pa.array(n - np.diff(offsets)), words.joined(words.codes[kept], offsets).cast(pa.string())]

    return with_text_columns(rows, cut, "n_words long, n_removed long, kept string", keep=["name"], given=["begins", "ends"]).withColumnRenamed("name", key)
