"""Exact rounding, text keys and bands on small frames built here."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from marketscope.functions.bands import band
from marketscope.functions.numeric import decimal_blend, pct_change_rounded, round_ratio, weighted_percent
from marketscope.operators.profiling import exact_percentiles
from marketscope.functions.text import base_key, clean_amount, clean_key, exact_key, parse_date, sector_from_naics


def test_round_ratio_half_up_and_sign(spark):
    df = spark.createDataFrame([(1005, 1000), (-1005, 1000), (1, 3), (2, 3), (5, 0), (None, 4)], "n long, d long")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [1.01, -1.01, 0.33, 0.67, None, None]


def test_pct_change_rounded_exact(spark):
    df = spark.createDataFrame([(110, 100), (99, 110), (100, 0), (100, None)], "x long, p long")
    got = [r[0] for r in df.select(pct_change_rounded(F.col("x"), F.col("p"))).collect()]
    assert got == [10.0, -10.0, None, None]


def test_weighted_percent_lone_row_scores_zero(spark):
    df = spark.createDataFrame([(0, 0), (1, 4), (4, 4)], "r long, n long")
    got = [r[0] for r in df.select(weighted_percent([(F.col("r"), 100)], F.col("n"))).collect()]
    assert got == [0.0, 25.0, 100.0]


def test_decimal_blend_matches_worked_mart_case(spark):
    # ongoing 80, expected 60, low penetration 65 -> underserved 66.00; final 68.80.
    df = spark.createDataFrame([(80.0, 60.0, 65.0)], "o double, e double, low double")
    under = decimal_blend([(F.col("e"), 0.55), (F.col("o"), 0.25), (F.col("low"), 0.20)], 50.0)
    row = df.select(under.alias("u")).first()
    assert row["u"] == 66.0
    final = decimal_blend([(F.col("o"), 0.35), (F.col("e"), 0.35), (F.lit(66.0), 0.30)], 50.0)
    assert df.select(final).first()[0] == 68.8


def test_text_keys(spark):
    df = spark.createDataFrame([("St. Elm Parish",), ("City of Birch",), ("  doña   ana county ",), (None,)], "t string")
    rows = df.select(clean_key(F.col("t")), exact_key(F.col("t")), base_key(F.col("t"))).collect()
    assert tuple(rows[0]) == ("ST ELM PARISH", "STELMPARISH", "STELM")
    assert tuple(rows[1]) == ("CITY OF BIRCH", "CITYOFBIRCH", "BIRCH")
    assert tuple(rows[2]) == ("DO A ANA COUNTY", "DOAANACOUNTY", "DOAANA")
    assert tuple(rows[3]) == ("", "", "")


def test_amounts_dates_and_sectors(spark):
    df = spark.createDataFrame(
        [("$1,250.50", "722511", "08/25/2025"), ("($300)", "45-2210", "2024-01-31"), ("abc", "332710", "2023-13-45"), (None, None, "8/5/2021")],
        "a string, n string, d string",
    )
    rows = df.select(clean_amount(F.col("a")), sector_from_naics(F.col("n")), parse_date(F.col("d"))).collect()
    assert [r[0] for r in rows] == [Decimal("1250.50"), Decimal("-300.00"), None, None]
    assert [r[1] for r in rows] == ["72", "44_45", "33", None]
    assert [str(r[2]) if r[2] else None for r in rows] == ["2025-08-25", "2024-01-31", None, "2021-08-05"]


def test_band(spark):
    df = spark.createDataFrame([(85.0,), (60.0,), (19.99,), (None,)], "s double")
    got = [r[0] for r in df.select(band(F.col("s"), ((80, "very_high"), (60, "high")), "low")).collect()]
    assert got == ["very_high", "high", "low", None]


def test_average_ranks_match_brute_force(spark):
    import random

    from marketscope.operators.profiling import average_ranks

    rng = random.Random(3)
    rows = [("a", float(rng.randint(0, 40))) for _ in range(500)] + [("b", float(rng.randint(0, 5))) for _ in range(50)] + [("c", 1.0)]
    got = {(r["g"], r["value"]): r["avg_rank"] for r in average_ranks(spark.createDataFrame(rows, "g string, value double"), ("g",), buckets=8).collect()}
    for (g, v), rank in got.items():
        values = [x for gg, x in rows if gg == g]
        below = sum(1 for x in values if x < v)
        ties = sum(1 for x in values if x == v)
        assert rank == below + (ties + 1) / 2


def test_percentiles_by_position_equal_the_aggregate(spark):
    # Ties, a lone value, a group of NULLs and a NULL group; few ranges, so that groups span several.
    rows = [("a", float(k * k % 37)) for k in range(200)] + [("b", 4.5), ("c", None), (None, 1.0), (None, 2.0), ("a", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = (0.0, 0.01, 0.25, 0.5, 0.9, 1.0)
    got = {r["g"]: (r["n"], r["q"]) for r in exact_percentiles(df, ("g",), "x", probs, buckets=8).collect()}
    whole = df.groupBy("g").agg(F.count("x").alias("n"), F.percentile("x", F.array(*map(F.lit, probs))).alias("q"))
    want = {r["g"]: (r["n"], r["q"] or [None] * len(probs)) for r in whole.collect()}
    assert got == want
    assert exact_percentiles(df.limit(0), ("g",), "x", probs).count() == 0
