"""Tokens, exact and near duplicates, fingerprints: against plain Python on rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketscope.llm import bpe, exact_dedup, fingerprints, near_dedup, packing, token_files, tokens
from marketscope.llm.components import components

ODD = [
    None, "", " ", "\n\n", "a", "it's  we'll\n's 'S don'tre", "x" * 5000, " " * 900 + "a", "é漢字 🙂  ½٣ b ՘Ᲊa", "<|endoftext|>", "a<|endoftext|> b <|endoftext|><|endo",
    "The same text. Twice here.", "The same text. Twice here.", "The  same\ttext. Twice here.",
]


@pytest.fixture(scope="module")
def tokenizer():
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    return path


def thue_morse(a: str, b: str) -> str:
    """2,048 letters that many hashes modulo a power of two cannot tell from those with a and b swapped."""
    return "xxxxxxxx" + "".join(b if k.bit_count() % 2 else a for k in range(2048))


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, text, "x", k) for k, text in enumerate(ODD)] + [(None, "no number", "x", 1), (3, "a repeated number", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, size string, n long").repartition(3)


def reference(path, texts):
    from tokenizers import Tokenizer

    return [x.ids for x in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_encoder_equals_tokenizers_library_on_random_texts(tokenizer):
    draw = random.Random(5)
    signs = ["'", "s", "re", " ", "  ", "\n", "\t", "1", "x", "É", "the", " of", "-", "…", "　", "字", "'ll", "\r\n", "<|endoftext|>"]
    texts = ODD + ["".join(draw.choices(signs, k=draw.randrange(30))) for _ in range(3000)]
    texts += [thue_morse("a", "b"), thue_morse("b", "a")]
    encoder = bpe.Encoder(tokenizer, bpe.Lexicon.compile([b" the", b"the", b" then", b"of", b" of"], bpe.load_vocabulary(tokenizer)))
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == reference(tokenizer, texts)


def test_saved_lexicon_finds_exactly_its_words(tokenizer, tmp_path):
    words = [b"a", b"ab", b"abc", b"xbc", b" the", b"z"]
    bpe.Lexicon.compile(words, bpe.load_vocabulary(tokenizer)).save(str(tmp_path / "words"))
    lexicon = bpe.Lexicon.open(str(tmp_path / "words"))
    asked = [*words, b"abcd", b"b", b"xb", b" th", b"xbcz"]
    data = np.frombuffer(b"".join(asked), np.uint8)
    ends = np.cumsum([len(w) for w in asked])
    found = lexicon.find(data, ends - [len(w) for w in asked], ends)
    assert found.tolist() == [sorted(words).index(w) if w in words else -1 for w in asked]


def test_round_trip_with_frequent_words(spark, documents, tokenizer):
    name = tokens.frequent_word_file(documents, tokenizer, words=10)
    rows = tokens.decode(tokens.encode(documents, tokenizer, lexicon=name), tokenizer).collect()
    texts = sorted((r.doc_id if r.doc_id is not None else -1, r.text or "") for r in documents.collect())
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.decoded) for r in rows) == texts
    assert sorted(map(str, tokens.round_trip(documents, tokenizer, lexicon=name).collect())) == sorted(map(str, rows))
    assert tokens.encode(documents.limit(0), tokenizer).count() == 0


def test_token_files_read_back_in_order(spark, documents, tokenizer, tmp_path):
    manifest = token_files.write_token_files(documents, str(tmp_path), tokenizer)
    rows = sorted(token_files.read_token_files(manifest, str(tmp_path)).collect(), key=lambda r: r.start)
    keys = [r.doc_id for r in rows]
    assert keys == sorted(keys, key=lambda k: (k is not None, k)) and len(keys) == documents.count()
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:k]) for k in range(len(rows))]
    by_id = {k: ids for k, ids in enumerate(reference(tokenizer, ODD))}
    for row in rows:
        if row.doc_id not in (None, 3):
            assert np.frombuffer(row.tokens, "<u4").tolist() == [*by_id[row.doc_id], 2]


def test_packing_is_gapless_and_complete(spark, documents, tokenizer):
    texts = documents.unionByName(spark.range(100, 400).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), (F.col("id") * 7 % 300).cast("int")).alias("text"), F.lit("").alias("size"), F.lit(0).alias("n")))
    pieces = packing.pack(packing.document_pieces(texts, tokenizer, capacity=64), capacity=64).collect()
    sequences: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for items in sequences.values():
        items.sort()
        assert [a for a, _ in items] == [sum(n for _, n in items[:k]) for k in range(len(items))] and sum(n for _, n in items) <= 64
    total = sum(p.length for p in pieces)
    assert total == sum(len(x) + 1 for x in reference(tokenizer, [r.text for r in texts.collect()]))
    assert len(sequences) <= -(-total // 64) * 1.05 + 1
    ids = [*reference(tokenizer, ODD)[6], 2]
    cut = sorted((p.piece, p.start, p.length, p.ids_crc32) for p in pieces if p.doc_id == 6)
    assert all(crc == zlib.crc32(np.array(ids[a: a + n], "<u4")) for _, a, n, crc in cut) and all(n == 64 for _, _, n, _ in cut[1:])


def test_packing_merges_groups_up_the_tree(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_ITEMS", 20)
    sizes = [random.Random(k).randrange(1, 101) for k in range(700)]
    pieces = packing.pack(spark.createDataFrame([(n,) for n in sizes], "length long"), capacity=100).collect()
    sequences: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert sorted(n for items in sequences.values() for _, n in items) == sorted(sizes)
    for items in sequences.values():
        items.sort()
        assert [a for a, _ in items] == [sum(n for _, n in items[:k]) for k in range(len(items))] and sum(n for _, n in items) <= 100


@pytest.mark.parametrize("content_hash", [F.md5, lambda text: F.substring(F.md5(text), 1, 1)])
def test_exact_groups_even_if_hashes_collide(documents, content_hash):
    rows = exact_dedup.duplicate_groups(documents, content_hash=content_hash).collect()
    groups: dict[str, list] = {}
    for r in documents.collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", r.text or ""), []).append(r.doc_id)
    for row in rows:
        text, ids = next((t, ids) for t, ids in groups.items() if hashlib.sha256(t.encode()).hexdigest() == row.text_sha256)
        keep = min((k for k in ids if k is not None), default=None)
        assert (row.keep_id, row.group_size, row.kept) == (keep, len(ids), row.doc_id == keep)
    assert len(rows) == len(ODD) + 2


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    texts: list = [None, "", "One two", "one  TWO", " \n"]
    for _ in range(12):
        base = draw.choices(words, k=draw.randrange(40, 200))
        for _ in range(8):
            copy = list(base)
            for _ in range(draw.randrange(0, 5)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    rows = spark.createDataFrame([*enumerate(texts), (None, "one two")], "doc_id long, text string")
    found = {r.doc_id: r for r in near_dedup.near_duplicates(rows, size=3, percent=85).collect()}
    sets = []
    for text in texts:
        split = (text or "").lower().split()
        sets.append({tuple(split[k: k + 3]) for k in range(max(1, len(split) - 2))} if split else set())
    root = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if x == old else x for x in root]
    assert {k: (r.n_shingles, r.component_id, r.kept) for k, r in found.items() if k is not None} == {k: (len(sets[k]), root[k], root[k] == k) for k in range(len(texts))}
    assert found[None].component_id is None and found[None].kept


@pytest.mark.parametrize("percent", [40, 60, 80, 85])
def test_pairs_just_alike_enough_share_a_key_of_both_collections(percent):
    draw, missed = np.random.default_rng(percent), 0
    for _ in range(2000):
        values = draw.integers(1, 2**63, 100).astype(np.uint64)
        rest = (100 - percent) // 2
        keys = near_dedup._half_keys([values[: 100 - rest], values[rest:]], *near_dedup.key_plan(percent))
        missed += not all(half.any() for half in np.split(keys[0] == keys[1], 2))
    assert missed <= 8


def test_words_that_weak_hashes_confuse_are_not_linked(spark):
    rows = [(1, thue_morse("a", "b")), (2, thue_morse("b", "a"))]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(1, 1), (2, 2)}


def test_near_duplicates_of_a_family_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_BLOCK", 5)
    base = [f"w{k}" for k in range(100)]
    rows = [(k, " ".join([*base[:k], f"new{k}", *base[k + 1:]])) for k in range(40)]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size=3, percent=85).collect()
    assert {r.component_id for r in found} == {0} and sum(r.kept for r in found) == 1


def test_corpus_filters_decide_by_row(spark, tmp_path):
    """The insults are made up: any word with the stem ``grunk`` is one."""
    draw = random.Random(6)
    texts = [" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(40)) for _ in range(240)]
    clean, toxic = texts[:200], [f"{text} grunk grunker grunk" for text in texts[200:]]
    labels = [(k, int(k >= 200)) for k in range(240)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    known = [(k, text, "aa") for k, text in enumerate(clean + toxic)]
    odd = [(None, "grunk grunker", None), (300, "grunk grunker", None), (300, "34 +", None), (None, "12 +", None), (None, clean[7], None), (5, clean[5], "aa")]
    odd += [(None, "only here", None), (None, "only  here", None), (None, clean[9] + " more", None)]
    docs = spark.createDataFrame(known + odd, "doc_id long, text string, lang string")
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path))
    found = sorted((r.doc_id if r.doc_id is not None else -1, " ".join(r.text.split())) for r in docs.collect())
    assert docs.columns == ["doc_id", "text", "lang"] and found == [(-1, "only here"), *enumerate(clean)]


def test_components_of_a_chain_and_a_hub(spark):
    edges = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(31)}, **{k: 100 for k in range(100, 140)}, 200: 200, 201: 200}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprints_of_edited_texts(documents):
    unique = documents.where("text != 'a repeated number' or text is null")
    rows = {r.doc_id: r for r in fingerprints.edited_fingerprints(unique).collect()}
    order = sorted(((k, t or "") for k, t in enumerate(ODD)), reverse=True) + [(None, "no number")]
    for place, (key, text) in enumerate(order):
        following, half = order[(place + 1) % len(order)][1], len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        row = rows[key]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (row.fingerprint == row.edited_fingerprint) == (text == edited)
        assert 0 <= row.near_next <= 1 and (row.near_edited == 1 or text != edited)


# Pairs of texts made up for the test, and the edits between them: (change, section, paragraph).
EDITS = [
    ("One.\nTwo is here.\n\nThree.", "One.\nTwo was here.\n\nThree.\nFour.", {("removed", 0, 1), ("added", 0, 1), ("added", 1, 1)}),
    ("a\nb\nc\n\nd", "a\nc\n\nd", {("removed", 0, 1)}),
    ("a\nb b. c c\n\nd", "a\nb b.  c c\n\nd", {("removed", 0, 1), ("added", 0, 1)}),
    ("x\nx\nx", "x\nx", {("removed", 0, 2)}),
    ("a\n\nb\n\nc", "a\n\nc", {("removed", 1, 0)}),
    ("a\n\nb", "b\n\na", {("moved", 0, None), ("moved", 1, None)}),
    ("t\na\nb", "t\nb\na", {("moved", 0, 1), ("moved", 0, 2)}),
    # The break before a paragraph belongs to it.
    ("a\n\nb", "a\nb", {("removed", 1, 0), ("added", 0, 1)}),
    ("same\n\ntext", "same\n\ntext", set()),
    (None, "", set()),
    ("", "a", {("removed", 0, 0), ("added", 0, 0)}),
]


def _differences(spark, pairs):
    rows = spark.createDataFrame([(k, *pair) for k, pair in enumerate(pairs)], "pair long, old string, new string")
    prints = rows.select("pair", *[fingerprints.fingerprint(F.col(c)).alias(c) for c in ("old", "new")])
    found = {k: set() for k in range(len(pairs))}
    for row in fingerprints.differences(prints, "pair", "old", "new").collect():
        found[row.pair].add(tuple(row)[1:])
    return found


def test_edits_are_located_from_the_root_down(spark):
    assert _differences(spark, [pair[:2] for pair in EDITS]) == {k: pair[2] for k, pair in enumerate(EDITS)}


def test_different_texts_differ_somewhere(spark):
    draw = random.Random(4)
    texts = ["".join(draw.choice(["a", "b", "\n", "\n\n"]) for _ in range(draw.randrange(7))) for _ in range(400)]
    pairs = list(zip(texts[::2], texts[1::2]))
    assert [k for k, found in _differences(spark, pairs).items() if not found] == [k for k, (old, new) in enumerate(pairs) if old == new]
