"""The conversation trie and its distributed sums, against plain Python on rows made up here."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from marketscope.llm import prefix_trie
from marketscope.llm.list_ranking import running, suffix_sums


def test_running_totals_of_a_large_group(spark):
    draw = random.Random(2)
    rows = [(0, k, draw.randrange(100)) for k in range(3000)] + [(g, k, draw.randrange(100)) for g in range(1, 50) for k in range(draw.randrange(5))]
    table = spark.createDataFrame(rows, "g long, k long, v long").repartition(5)
    found = {(r.g, r.k): (r.total, r.n) for r in running(table, "g", ["k"], {"total": F.col("v"), "n": F.lit(1).cast("long")}).collect()}
    expected, total = {}, {}
    for g, k, v in rows:
        total[g] = total.get(g, 0) + v
        expected[g, k] = (total[g], k + 1)
    assert found == expected


def test_list_ranking_over_several_levels(spark):
    draw = random.Random(3)
    ids = draw.sample(range(100_000), 4000)
    lists = [ids[:3500], ids[3500:3999], ids[3999:]]
    rows = [(x, after, draw.randrange(10), x % 7) for part in lists for x, after in zip(part, [*part[1:], -1])]
    found = {r.id: r.v for r in suffix_sums(spark.createDataFrame(rows, "id long, next long, v long, near long"), ["v"], "near", short=200).collect()}
    value, expected = {r[0]: r[2] for r in rows}, {}
    for part in lists:
        total = 0
        for x in reversed(part):
            total += value[x]
            expected[x] = total
    assert found == expected


def test_trie_of_made_up_chats(spark):
    """Made-up chat turns: equal beginnings, an empty text and role, and conversations that end early."""
    said = {1: ["a", "b", "c"], 2: ["a", "b", "d"], 3: ["a", "b"], 4: ["a", "b"], 5: ["", None], 6: ["x"], 7: ["a"]}
    rows = [(c, k, None if text == "x" else "user", text, "other") for c, texts in said.items() for k, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, conv string").repartition(3)
    everyone = table.select(F.col("conv_id").alias("conv")).distinct().unionByName(spark.createDataFrame([(9,)], "conv long"))
    found = {(r.conv_id, r.depth): tuple(r)[2:] for r in prefix_trie.prefix_trie(prefix_trie.turns_in_order(table), everyone).collect()}

    def digest(*ids):
        return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()

    assert found == {
        (1, 0): (None, 8, 3, 4, 7, digest(9)), (1, 1): (1, 5, 1, 2, 7, digest(7)), (1, 2): (1, 4, 2, 2, 3, digest(3, 4)),
        (1, 3): (1, 1, 0, 1, 0, digest(1)), (2, 3): (1, 1, 0, 1, 0, digest(2)),
        (5, 1): (1, 1, 1, 1, 0, digest()), (5, 2): (5, 1, 0, 1, 0, digest(5)), (6, 1): (1, 1, 0, 1, 0, digest(6)),
    }
    nothing = table.limit(0)
    assert prefix_trie.prefix_trie(prefix_trie.turns_in_order(nothing), nothing.select(F.col("conv_id").alias("conv"))).count() == 0
