"""Language identification with a string kernel.

Two texts are as alike as the n-grams they share: the kernel counts the n-grams of one to four UTF-8
bytes that occur in both, whatever their frequency, divided by the geometric mean of their numbers.
A Nystroem map replaces it by the likeness to a few landmark texts, and a ridge regression for each
language against the rest is fitted on that. Documents are scored by matrix products, a block of
documents at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketscope.llm.batches import bounded, text_of, with_text_columns
from marketscope.llm.wordhash import text_bytes
from marketscope.session import store

UNKNOWN = "und"
_SLOTS = 1 << 16
_BLOCK = 256
#: More labels than this are no languages; the few examples of each are joined by broadcast.
_MOST_LABELS = 10_000
#: Tasks that add up the regression's equations, each sending one set of sums.
_SUMS = 16
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[:128] = [ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(128)]


def _presence(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, which of 65,536 hashed n-grams occur in it; ASCII signs and digits are blanks."""
    data, bounds = text_bytes(texts)
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        found = np.zeros(_SLOTS, dtype=bool)
        gram = _FOLD[data[begin:end]]
        letters = gram
        for n in range(1, 5):
            found[(gram * np.uint32(2654435761)) >> np.uint32(16)] = True
            if n < 4:
                gram = gram[:-1] << np.uint32(8) | letters[n:]
        yield found


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    languages: list[str]
    slots: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_landmarks(cls, languages: list[str], chosen: np.ndarray) -> LanguageModel:
        """A model without weights yet, whose features are likenesses to the ``chosen`` presence rows, made independent."""
        slots = np.flatnonzero(chosen.any(axis=0))
        points = chosen[:, slots].astype(np.float32) / np.sqrt(np.maximum(chosen.sum(axis=1), 1))[:, None]
        values, vectors = np.linalg.eigh((points @ points.T).astype(np.float64))
        kept = values > 1e-6 * values.max()
        return cls(languages, slots, points.T.copy(), (vectors[:, kept] / np.sqrt(values[kept])).astype(np.float32))

    def features(self, seen: np.ndarray) -> np.ndarray:
        """The Nystroem map of presence rows, with a constant, before the model is solved."""
        return np.column_stack([self.likeness(seen) @ self.weights, np.ones(len(seen))]).astype(np.float64)

    def solve(self, moments: np.ndarray, goals: np.ndarray, ridge: float = 1e-2) -> LanguageModel:
        """Ridge regression of each language against the rest, from sums over all examples."""
        solved = np.linalg.solve(moments + ridge * np.eye(len(moments)), goals)
        return LanguageModel(self.languages, self.slots, self.landmarks, np.vstack([self.weights @ solved[:-1], solved[-1:]]).astype(np.float32))

    def likeness(self, seen: np.ndarray) -> np.ndarray:
        """Kernel values between texts and landmarks."""
        size = np.sqrt(np.maximum(seen.sum(axis=1), 1)).astype(np.float32)
        return (seen[:, self.slots].astype(np.float32) @ self.landmarks) / size[:, None]

    def scores(self, seen: np.ndarray) -> np.ndarray:
        """Share of each language, 0 to 1, that add up to 1 for each text."""
        raw = self.likeness(seen) @ self.weights[:-1] + self.weights[-1]
        grown = np.exp(8 * (raw - raw.max(axis=1, keepdims=True)))
        return grown / grown.sum(axis=1, keepdims=True)


def _blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Presence rows of a few texts at a time, and the place of the first."""
    for at in range(0, len(texts), _BLOCK):
        yield at, np.stack(list(_presence(texts.slice(at, _BLOCK))))


def fit_languages(examples: DataFrame, text: str = "text", language: str = "lang", per_language: int = 600, landmarks: int = 96) -> LanguageModel:
    """Fit on up to ``per_language`` different texts of every language.

    Those with the smallest hashes are picked, so the pick is the same in every run. About ``landmarks`` of
    them, at least one of each language, are the landmarks. Only these and the sums of the regression's
    equations reach Spark's driver. Examples without a language or a letter are left out; if no other
    remains, the model knows no language.
    """
    rows = examples.select(text_of(text).alias("text"), F.col(language).alias("lang")).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows = rows.withColumn("hash", F.xxhash64("text"))
    hashes = store(rows.select("lang", "hash").distinct(), "text-hashes")
    sizes = store(hashes.groupBy("lang").count(), "language-sizes")
    if sizes.count() > _MOST_LABELS:
        raise ValueError(f"{language} has more than {_MOST_LABELS} values: no column of languages")
    # Twice as many as needed are ranked, whatever the language's size: the hashes are evenly spread.
    near = hashes.join(F.broadcast(sizes), "lang").where(F.col("hash") / 2.0**63 + 1 <= F.lit(4.0 * max(per_language, 50)) / F.col("count"))
    order = Window.partitionBy("lang").orderBy("hash")
    smallest = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language).select("lang", "hash", "place")
    picked = rows.join(F.broadcast(smallest), ["lang", "hash"]).groupBy("lang", "hash").agg(F.min("text").alias("text"), F.min("place").alias("place"))
    picked = store(picked, "language-examples")
    counts = {r["lang"]: r["count"] for r in picked.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], *(np.zeros(0) for _ in range(3)))

    def bits(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([np.packbits(x).tobytes() for x in _presence(texts)], pa.binary())]

    spread = picked.where(F.col("place") <= max(1, landmarks // len(languages)))
    chosen = sorted(bytes(r["bits"]) for r in with_text_columns(spread, bits, "bits binary", keep=[]).collect())
    model = LanguageModel.from_landmarks(languages, np.unpackbits(np.frombuffer(b"".join(chosen), dtype=np.uint8).reshape(len(chosen), -1), axis=1).astype(bool))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = model.weights.shape[1] + 1
        moments, goals = np.zeros((width, width)), np.zeros((width, len(languages)))
        for batch in bounded(batches, "text"):
            names = batch.column("lang").to_pylist()
            for at, seen in _blocks(batch.column("text")):
                mapped, own = model.features(seen), names[at: at + len(seen)]
                weighted = mapped / np.array([counts[x] for x in own])[:, None]
                moments += weighted.T @ mapped
                np.add.at(goals.T, [languages.index(x) for x in own], weighted)
        yield pa.RecordBatch.from_pylist([{"moments": moments.tobytes(), "goals": goals.tobytes()}])

    sums = picked.select("lang", "text").coalesce(_SUMS).mapInArrow(add_up, "moments binary, goals binary").collect()
    moments, goals = (sum(np.frombuffer(r[name]) for r in sums) for name in ("moments", "goals"))
    return model.solve(moments.reshape(-1, model.weights.shape[1] + 1), goals.reshape(-1, len(languages)))


def identify(documents: DataFrame, model: LanguageModel, keep: list[str] | None = None, text: str = "text", language: str = "lang_pred", score: str = "score") -> DataFrame:
    """Columns ``keep`` of every document (default: all) with the ``language`` of its whole text and a ``score``.

    ``score`` is the predicted language's share, 0 to 1. Texts that are NULL or have no letter are
    ``und`` with score 1. If the model knows no language, other texts get NULL with score 0. Repeated
    rows and NULL keys stay; texts of any length are read whole.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def add(texts: pa.Array) -> list[pa.Array]:
        model = shared.value
        languages = model.languages or [None]
        found = [model.scores(seen) if model.languages else np.zeros((len(seen), 1)) for _, seen in _blocks(texts)]
        scores = np.concatenate(found)
        known = [_has_letter(x) for x in texts.to_pylist()]
        return [
            pa.array([languages[k] if ok else UNKNOWN for k, ok in zip(scores.argmax(axis=1).tolist(), known)], pa.string()),
            pa.array(np.where(known, scores.max(axis=1), 1.0).astype(np.float64)),
        ]

    return with_text_columns(documents, add, f"`{language}` string, `{score}` double", keep=keep, text=text)
