"""Toxicity scores from the most similar labelled documents.

Texts are compared by the cosine of their TF-IDF vectors over a vocabulary of words and word beginnings
that toxic examples use more often than chance allows. The labelled examples lie in an inverted index
whose blocks of 64 examples carry each term's largest weight. That bounds the similarity of a whole
block, so the search opens the most promising blocks first and ends, with the exact nearest examples,
once no other block can reach them. How often such votes are right is learned from the examples
themselves, each scored without its own family of near copies; a score is that share.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketscope.llm.batches import bounded, lists, text_of, with_text_columns
from marketscope.llm.wordhash import Words, string_hashes
from marketscope.session import store

_BLOCK = 64
#: Terms are whole words and their first letters, which inflected and compound words share.
_BEGINNINGS = (4, 5, 6, 8, None)


def _term_hashes(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of beginnings: a hash for each distinct word, and which words are longer than that."""
    lowered = pc.ascii_lower(words.distinct)
    sizes = np.asarray(pc.utf8_length(lowered))
    for length in _BEGINNINGS:
        part = lowered if length is None else pc.utf8_slice_codeunits(lowered, 0, length)
        yield string_hashes(part).view(np.int64), np.ones(len(sizes), dtype=bool) if length is None else sizes > length


class ExampleIndex:
    """Block-max inverted index over labelled TF-IDF vectors of length one.

    ``families`` numbers groups of near copies; an example is no neighbour of its own family when it
    is scored itself.
    """

    def __init__(self, vectors: list[tuple[list[int], list[float]]], toxic: list[int], names: list, terms: int, families: list[int] | None = None):
        order = sorted(range(len(vectors)), key=lambda k: (vectors[k][0], vectors[k][1], toxic[k], str(names[k])))
        filled = [k for k in order if vectors[k][0]]
        empty = [toxic[k] for k in order if not vectors[k][0]]
        #: share of toxic examples among those without any term, and among all
        self.rate = (sum(toxic) + 0.5) / (len(toxic) + 1)
        self.empty_rate = (sum(empty) + self.rate) / (len(empty) + 1)
        self.toxic = np.array([toxic[k] for k in filled], dtype=np.float64)
        self.names = [names[k] for k in filled]
        self.families = np.array([families[k] if families else k for k in filled], dtype=np.int64)
        self.vectors = [vectors[k] for k in filled]
        self.calibration = (0.0, 0.0)
        blocks = -(-len(filled) // _BLOCK)
        term = np.array([t for k in filled for t in vectors[k][0]], dtype=np.int64)
        place = np.repeat(np.arange(len(filled)), [len(vectors[k][0]) for k in filled]).astype(np.int64)
        weight = np.array([w for k in filled for w in vectors[k][1]], dtype=np.float64)
        by_term = np.lexsort((place, term))
        self.place, self.weight = place[by_term], weight[by_term]
        cell = term[by_term] * blocks + self.place // _BLOCK
        self.starts = np.searchsorted(cell, np.arange(terms * blocks + 1))
        self.most = np.zeros((terms, blocks))
        np.maximum.at(self.most.reshape(-1), cell, self.weight)

    def nearest(self, terms: list[int], weights: list[float], k: int, without: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``k`` most similar examples with any common term, but for one family."""
        blocks = self.most.shape[1]
        bound = np.array(weights) @ self.most[terms]
        places, cosines = np.zeros(0, dtype=np.int64), np.zeros(0)
        for block in np.argsort(-bound, kind="stable").tolist():
            if bound[block] <= 0 or len(cosines) == k and bound[block] <= cosines[-1]:
                break
            found = np.zeros(_BLOCK)
            for term, weight in zip(terms, weights):
                a, b = self.starts[term * blocks + block], self.starts[term * blocks + block + 1]
                found[self.place[a:b] - block * _BLOCK] += weight * self.weight[a:b]
            hit = np.flatnonzero(found)
            if without is not None:
                hit = hit[self.families[hit + block * _BLOCK] != without]
            places, cosines = np.append(places, hit + block * _BLOCK), np.append(cosines, found[hit])
            best = np.argsort(-cosines, kind="stable")[:k]
            places, cosines = places[best], cosines[best]
        return places, cosines

    def votes(self, places: np.ndarray, cosines: np.ndarray) -> float:
        """Toxic share of the examples' votes, weighted by cosine and drawn towards the share among all."""
        return float((cosines @ self.toxic[places] + 0.5 * self.rate) / (cosines.sum() + 0.5))

    def calibrate(self, k: int) -> None:
        """Fit how likely a text with such votes is toxic: a logistic curve over the examples' own votes.

        Each class's goals are drawn in by one example, so that classes told apart without a
        mistake still give a finite slope.
        """
        toxic, clean = self.toxic.sum(), len(self.toxic) - self.toxic.sum()
        if not toxic or not clean:
            return
        votes = np.array([self.votes(*self.nearest(*vector, k, family)) for vector, family in zip(self.vectors, self.families.tolist())])
        goal = np.where(self.toxic > 0, (toxic + 1) / (toxic + 2), 1 / (clean + 2))
        rows, fitted = np.column_stack([votes, np.ones(len(votes))]), np.array([1.0, 0.0])
        for _ in range(50):
            chance = 1 / (1 + np.exp(-rows @ fitted))
            slope = rows.T @ (chance - goal) + 1e-3 * fitted
            change = np.linalg.solve(rows.T @ (rows * (chance * (1 - chance))[:, None]) + 1e-3 * np.eye(2), slope)
            fitted = fitted - change * min(1.0, 5.0 / np.abs(change).max())
            if np.abs(change).max() < 1e-9:
                break
        if fitted[0] > 0:
            self.calibration = tuple(fitted)

    def score(self, terms: list[int], weights: list[float], k: int) -> tuple[float, list]:
        """Chance that a text is toxic, from the votes of the nearest examples, and their names."""
        if not terms:
            return self.empty_rate, []
        places, cosines = self.nearest(terms, weights, k)
        votes, (slope, shift) = self.votes(places, cosines), self.calibration
        score = 1 / (1 + math.exp(-slope * votes - shift)) if slope else min(1.0, max(0.0, votes))
        return score, [self.names[p] for p in places.tolist()]


def _families(examples: DataFrame) -> DataFrame:
    """``examples`` with a number shared by most near copies: the smallest hash of three of their words."""

    def smallest(texts: pa.Array) -> list[pa.Array]:
        found = [int(s[0]) if len(s) else 0 for s in Words(texts).shingle_sets(3)]
        return [pa.array(np.array(found, dtype=np.uint64).view(np.int64))]

    return with_text_columns(examples, smallest, "family long")


def choose_terms(examples: DataFrame, least_share: float = 0.75) -> list[int]:
    """Hashes of all terms that toxic examples (text, toxic, family) use more often than chance allows.

    Of each family one example counts: chance words of a text that was copied many times would
    otherwise pass for telling ones. A term found in n examples, t of them toxic, is kept if t is at least ``least_share`` of n and the
    chance of so many, by the Chernoff bound, is far below one in as many terms as were compared.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", 1 << 20):
            words = Words(batch.column("text"))
            of_row = np.repeat(np.arange(batch.num_rows), np.diff(words.rows))
            parts = [(hashes[words.codes], of_row, longer[words.codes]) for hashes, longer in _term_hashes(words)]
            terms, row = (np.concatenate([p[k][p[2]] for p in parts]) for k in (0, 1))
            order = np.lexsort((row, terms))
            terms, row = terms[order], row[order]
            new = np.ones(len(terms), dtype=bool)
            new[1:] = (terms[1:] != terms[:-1]) | (row[1:] != row[:-1])
            toxic = np.asarray(batch.column("toxic")).astype(np.int64)[row[new]]
            distinct, first = np.unique(terms[new], return_index=True)
            if len(distinct):
                n = np.diff(np.append(first, len(toxic)))
                yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(n), pa.array(np.add.reduceat(toxic, first))], names=["term", "n", "t"])

    examples = store(examples.groupBy("family").agg(F.min(F.struct("text", "toxic")).alias("row")).select("row.*"), "families")
    total = examples.agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("t")).first()
    if not total["t"] or total["t"] == total["n"]:
        return []
    rate = total["t"] / total["n"]
    counts = examples.mapInArrow(run, "term long, n long, t long").groupBy("term").agg(F.sum("n").alias("n"), F.sum("t").alias("t"))
    counts = store(counts.where(f"t >= 3 and t > {max(rate, least_share)} * n"), "terms")
    share = F.col("t") / F.col("n")
    surprise = F.col("t") * F.log(share / rate) + F.when(share < 1, (F.col("n") - F.col("t")) * F.log((1 - share) / (1 - rate))).otherwise(0.0)
    return sorted(r["term"] for r in counts.where(surprise > math.log(max(2, counts.count())) + 3).select("term").collect())


def term_counts(texts: pa.Array, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places in the sorted ``known`` of the terms of each whole text, how often each occurs, and rows' offsets in them."""
    words = Words(texts)
    row, cells = np.repeat(np.arange(len(texts)), np.diff(words.rows)), []
    for hashes, longer in _term_hashes(words) if len(known) else ():
        place = np.searchsorted(known, hashes).clip(max=len(known) - 1)
        real = longer & (known[place] == hashes)
        hit = np.flatnonzero(real[words.codes])
        cells.append(row[hit] * len(known) + place[words.codes[hit]])
    cells, n = np.unique(np.concatenate([np.zeros(0, dtype=np.int64), *cells]), return_counts=True)
    return cells % max(1, len(known)), n, np.searchsorted(cells, np.arange(len(texts) + 1) * max(1, len(known)))


@dataclass
class ToxicityModel:
    terms: np.ndarray
    idf: np.ndarray
    index: ExampleIndex
    neighbours: int

    def vectors(self, texts: pa.Array) -> Iterator[tuple[list[int], list[float]]]:
        """Terms and TF-IDF weights, of length one, of every text."""
        places, counts, offsets = term_counts(texts, self.terms)
        weights = (1 + np.log(counts)) * self.idf[places]
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            yield places[a:b].tolist(), (weights[a:b] / (np.linalg.norm(weights[a:b]) or 1.0)).tolist()


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", most_examples: int = 20_000, neighbours: int = 15,
) -> ToxicityModel:
    """Learn from the documents whose ``key`` has a ``label`` of 0 or 1 in ``labels``.

    About ``most_examples`` different texts are used, picked by their hash; a text is toxic if any of its
    copies is. Terms are weighted by how rare they are in all documents. Without toxic examples every
    text gets the same score.
    """
    rows = documents.select(F.col(key).alias("key"), text_of(text).alias("text")).withColumn("hash", F.xxhash64("text"))
    marked = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("toxic")).where("toxic in (0, 1)")
    # Only hashes are shuffled; then the few texts that were picked are fetched.
    hashes = store(rows.select("key", "hash").join(marked, "key").groupBy("hash").agg(F.min("key").alias("key"), F.max("toxic").alias("toxic")), "labelled")
    share = most_examples / max(hashes.count(), most_examples)
    picked = hashes.where(F.pmod("hash", F.lit(1_000_000)) < 1_000_000 * share)
    examples = store(_families(rows.join(F.broadcast(picked), ["key", "hash"]).dropDuplicates(["hash"]).select("key", "text", "toxic")), "examples")
    terms = np.array(choose_terms(examples), dtype=np.int64)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many documents hold each term; place -1 counts all documents."""
        seen, total = np.zeros(len(terms), dtype=np.int64), 0
        for batch in bounded(batches, "text"):
            seen += np.bincount(term_counts(batch.column("text"), terms)[0], minlength=len(terms))
            total += batch.num_rows
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1)), pa.array(np.append(seen[some], total))], names=["place", "n"])

    counts = {r["place"]: r["n"] for r in rows.select("text").mapInArrow(spread, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect()}
    idf = np.array([1 + math.log((1 + counts.get(-1, 0)) / (1 + counts.get(k, 0))) for k in range(len(terms))])

    def counted(texts: pa.Array) -> list[pa.Array]:
        places, n, offsets = term_counts(texts, terms)
        return [lists(places, offsets, pa.int32()), lists(n, offsets, pa.int32())]

    known = with_text_columns(examples, counted, "terms array<int>, counts array<int>", keep=["key", "toxic", "family"]).collect()
    vectors = []
    for r in known:
        weights = (1 + np.log(np.array(r["counts"]))) * idf[r["terms"]] if r["terms"] else np.zeros(0)
        vectors.append((r["terms"], (weights / (np.linalg.norm(weights) or 1.0)).tolist()))
    index = ExampleIndex(vectors, [r["toxic"] for r in known], [r["key"] for r in known], len(terms), [r["family"] for r in known])
    index.calibrate(neighbours)
    return ToxicityModel(terms, idf, index, neighbours)


def score_toxicity(documents: DataFrame, model: ToxicityModel, keep: list[str] | None = None, text: str = "text", score: str = "score", evidence: str = "evidence") -> DataFrame:
    """Columns ``keep`` of every document (default: all) with ``score`` and ``evidence``.

    ``score`` (0 to 1) is the chance that the whole text is toxic; ``evidence`` lists the keys of the examples
    that voted, as text. A text without any telling word, so also a NULL or empty one, gets the toxic share of such
    examples. Texts of any length are read whole; repeated rows and NULL keys stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def add(texts: pa.Array) -> list[pa.Array]:
        model = shared.value
        found = [model.index.score(*vector, model.neighbours) for vector in model.vectors(texts)]
        return [pa.array([x[0] for x in found], pa.float64()), pa.array([[str(name) for name in x[1]] for x in found], pa.list_(pa.string()))]

    return with_text_columns(documents, add, f"`{score}` double, `{evidence}` array<string>", keep=keep, text=text)
