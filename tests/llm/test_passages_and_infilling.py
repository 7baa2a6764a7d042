"""Repeated passages and fill-in-the-middle texts, against plain Python on rows made up here."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from marketscope.llm import infilling, passages

ODD = [None, "", " \n", "a", "<P> in the text", "x" * 4000, "é漢字 🙂 ab", "a\x85b\x1fc d", "word " * 300_000]


def _without_repeats(rows: list[tuple], size: int) -> dict:
    """Every window of every text, in a dictionary."""
    words = [[w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w] for _, text in rows]
    least: dict[tuple, float] = {}
    order = [float("inf") if key is None else key for key, _ in rows]
    for key, found in zip(order, words):
        for k in range(len(found) - size + 1):
            window = tuple(found[k: k + size])
            least[window] = min(least.get(window, key), key)
    result = {}
    for place, (key, found) in enumerate(zip(order, words)):
        gone = set()
        for k in range(len(found) - size + 1):
            if least[tuple(found[k: k + size])] < key:
                gone.update(range(k, k + size))
        result[place] = (len(found), len(gone), " ".join(w for k, w in enumerate(found) if k not in gone))
    return result


def _shared_texts() -> list[tuple]:
    draw = random.Random(4)
    words = [f"w{k}" for k in range(300)]
    shared = [draw.choices(words, k=30) for _ in range(5)]
    rows: list[tuple] = list(enumerate(ODD))
    for key in range(20, 140):
        parts = [draw.choices(words, k=draw.randrange(0, 40)) for _ in range(3)]
        for part in draw.sample(shared, draw.randrange(0, 3)):
            parts.insert(1, part[draw.randrange(0, 12):])
        rows.append((key, draw.choice([" ", "\n", "  "]).join(w for part in parts for w in part)))
    rows += [(None, rows[30][1]), (None, "a b c d e f g h"), (None, "a b c d e f g h"), (25, rows[40][1]), (25, "other words " + rows[41][1]), rows[50], (900, rows[50][1])]
    return rows


def test_repeats_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(passages, "_BATCH", 3000)
    monkeypatch.setattr(passages, "_BUCKET", 2000)
    rows = _shared_texts()
    documents = spark.createDataFrame([(place, *row, "x") for place, row in enumerate(rows)], "place long, doc_id long, text string, begins string").repartition(5)
    expected = _without_repeats(rows, 7)
    found = sorted(((r.doc_id if r.doc_id is not None else -1), r.n_words, r.n_removed, r.kept) for r in passages.without_repeats(documents, size=7).collect())
    assert found == sorted((key if key is not None else -1, *expected[place]) for place, (key, _) in enumerate(rows))
    assert sum(r[2] for r in found) > 1000


def test_windows_with_equal_hashes_are_told_apart():
    codes = np.array([0, 1, 2, 3, 0, 1, 2, 3, 9, 9], dtype=np.int32)
    found = passages.repeated(codes, np.zeros(10, dtype=np.uint64), np.arange(7), np.array([5, 5, 5, 5, 8, 8, 8]), 4)
    assert found.tolist() == [False, False, False, False, True, False, False]


def test_repeats_of_an_empty_table(spark):
    assert passages.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def _draws(key) -> list[int]:
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    return [int(digest[k: k + 8], 16) for k in (0, 8, 16, 24)]


def test_infilling_equals_plain_python_and_is_undone(spark):
    rows = [*enumerate(ODD), (None, "no number here"), (3, "a repeated number"), *((k, f"Text number {k}, with {k * k} words. ééé") for k in range(100, 300))]
    documents = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, form string, n int").repartition(3)
    made = infilling.fill_in_middle(documents)
    found = sorted(((r.doc_id if r.doc_id is not None else -1), r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in made.collect())
    expected = []
    for key, text in rows:
        text, (h1, h2, h3, h4) = text or "", _draws(key)
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        n, name = len(units), -1 if key is None else key
        if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
            expected.append((name, n, "plain", None, None, text))
            continue
        a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
        prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
        form = "spm" if h4 % 100 < 20 else "psm"
        output = f"<P>{prefix}<S>{suffix}<M>{middle}" if form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}"
        expected.append((name, n, form, len(prefix), len(middle), output))
    assert found == sorted(expected)
    assert {r[2] for r in found} == {"plain", "psm", "spm"}
    assert made.where(F.sha2("output", 256) != F.col("output_sha256")).count() == 0
    restored = infilling.restore(made).collect()
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.restored) for r in restored) == sorted((-1 if k is None else k, t or "") for k, t in rows)
    assert all(hashlib.sha256(r.restored.encode()).hexdigest() == r.restored_sha256 for r in restored)
    assert infilling.restore(infilling.fill_in_middle(documents.limit(0))).count() == 0
