"""Reviews of markets and loans: worked cases on made-up rows, and sums that must agree on the tables."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from marketscope.operators import loan_reviews, market_reviews
from marketscope.operators.loans import EmptyResultError
from marketscope.plans import layers, reviews

GAZETTEER = "geoid string, name string, intptlat double, intptlong double"


def test_latest_mart_is_the_latest_quarter_of_the_mart(spark, small_dir):
    whole = layers.opportunity_mart(spark, small_dir)
    last = whole.agg(F.max("period_id")).first()[0]
    want = sorted(map(str, whole.where(F.col("period_id") == last).collect()))
    latest = layers.latest_opportunity_mart(spark, small_dir)
    assert want and sorted(map(str, latest.collect())) == want
    plan = latest._jdf.queryExecution().optimizedPlan().toString()
    loans = plan[plan.index("grossapproval"):] if "grossapproval" in plan else plan
    assert str(last) in loans  # the quarter reaches the loans below their aggregates


def test_lending_momentum_counts_missing_quarters_as_zero(spark):
    # Market A lends in quarters 1 and 8, market B in quarter 3 only; both are scored in quarters 8 and 9.
    scores = spark.createDataFrame(
        [("01", c, "23", p) for c in ("01001", "01003") for p in (8, 8, 9)],
        "state_fips string, county_fips string, qcew_industry_code string, period_id int")
    lending = spark.createDataFrame(
        [("01", "01001", "23", 1, 1, 100), ("01", "01001", "23", 8, 3, 300), ("01", "01003", "23", 3, 2, 50)],
        "state_fips string, county_fips string, qcew_industry_code string, period_id int, sba_loan_count bigint, g int",
    ).withColumn("sba_gross_approval_amount", F.col("g").cast("decimal(38,2)"))
    rows = {(r.county_fips, r.period_id): r for r in market_reviews.lending_momentum(scores, lending).collect()}
    assert len(rows) == 4
    a, b, beyond = rows["01001", 8], rows["01003", 8], rows["01001", 9]
    assert (a.loans_4q, a.loans_prev_4q, a.loan_change, a.lending_momentum_score) == (3, 1, 100.0, 100.0)
    assert (b.loans_4q, b.loans_prev_4q, b.gross_change, b.lending_momentum_score) == (0, 2, -200.0, 0.0)
    assert (beyond.loans_4q, beyond.loan_change, beyond.lending_momentum_score) == (None, None, 50.0)


def test_neighbors_match_brute_force(spark):
    points = {f"{i:05d}": (float(i * 37 % 80), float(i * 91 % 170), float(i * 13 % 100)) for i in range(1001, 1013)}
    gazetteer = spark.createDataFrame(
        [(c.lstrip("0"), "x", lat, lon) for c, (lat, lon, _) in points.items()] + [("02001", "off the map", 95.0, 0.0)], GAZETTEER)
    latest = spark.createDataFrame(
        [(c, "23", score) for c, (_, _, score) in points.items()] + [("02001", "23", 1.0), ("01001", "23", 0.0)],
        "county_fips string, qcew_industry_code string, final_opportunity_score double")

    def km(a, b):
        (la, lo, _), (lb, lp, _) = points[a], points[b]
        la, lo, lb, lp = map(math.radians, (la, lo, lb, lp))
        half = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(half))

    rows = {r.county_fips: r for r in market_reviews.neighbor_comparison(latest, gazetteer).collect()}
    assert len(rows) == 13
    assert (rows["02001"].neighbor_count, rows["02001"].nearest_km, rows["02001"].neighbors_above) == (0, None, 0)
    for county, (_, _, own) in points.items():
        near = sorted((km(county, other), other) for other in points if other != county)[:5]
        scores = [points[other][2] for _, other in near]
        row = rows[county]
        assert (row.neighbor_count, row.nearest_county_fips) == (5, near[0][1])
        assert row.nearest_km == pytest.approx(near[0][0])
        assert row.score_gap == pytest.approx(own - sum(scores) / 5)
        assert row.neighbors_above == sum(s > own for s in scores)


def test_neighbors_are_found_without_measuring_every_pair(spark):
    # Made-up counties: most crowd around one city, some share a place, the rest lie far apart up to the poles.
    draw = random.Random(5)
    places = {}
    for i in range(2000):
        near_city, anywhere = (draw.gauss(40, 0.5), draw.gauss(-100, 0.5)), (draw.uniform(-90, 90), draw.uniform(-180, 180))
        places[f"{i + 1000:05d}"] = (10.0, 180.0) if i % 10 == 0 else anywhere if i % 10 == 1 else near_city
    points = spark.createDataFrame(
        [(c, "23", (math.radians(lat), math.radians(lon)), 1.0) for c, (lat, lon) in places.items()],
        "county_fips string, qcew_industry_code string, at struct<lat: double, lon: double>, score double")
    found = {}
    for row in market_reviews.measured_neighbors(points, 5).collect():
        found.setdefault(row.county_fips, []).append((row.km, row.county))
    assert sum(map(len, found.values())) < 200 * len(places)  # every pair: 1,999 for each

    def chord(a, b):
        (la, lo), (lb, lp) = ([math.radians(x) for x in places[c]] for c in (a, b))
        return math.dist((math.cos(la) * math.cos(lo), math.cos(la) * math.sin(lo), math.sin(la)),
                         (math.cos(lb) * math.cos(lp), math.cos(lb) * math.sin(lp), math.sin(lb)))

    for county in list(places)[:60]:
        want = sorted((round(chord(county, other), 12), other) for other in places if other != county)[:5]
        assert [other for _, other in sorted(found[county])[:5]] == [other for _, other in want]


def test_revisions_by_kind(spark):
    schema = ("state_fips string, county_fips string, qcew_industry_code string, period_id int, qtrly_estabs bigint, "
              "total_qtrly_wages bigint, final_opportunity_score double, opportunity_tier string")
    before = spark.createDataFrame([
        ("01", "a", "23", 1, 5, 9, 50.0, "Watchlist"), ("01", "b", "23", 1, 5, 9, 50.0, "Watchlist"),
        ("01", "same", "23", 1, 5, None, 50.0, "Watchlist"), ("01", "gone", "23", 1, 5, 9, 50.0, "Watchlist")], schema)
    after = spark.createDataFrame([
        ("01", "a", "23", 1, 6, 9, 50.0, "Watchlist"), ("01", "b", "23", 1, 5, 9, 71.0, "High"),
        ("01", "same", "23", 1, 5, None, 50.0, "Watchlist"), ("01", "new", "23", 1, 5, 9, 50.0, "Watchlist")], schema)
    rows = {r.county_fips: (r.change, r.tier_changed) for r in market_reviews.revision_impact(before, after).collect()}
    assert rows == {"a": ("revised", False), "b": ("score_only", True), "gone": ("removed", False), "new": ("added", False)}


def test_county_suggestions(spark):
    gazetteer = spark.createDataFrame(
        [("1001", "Saint Clair County", 0.0, 0.0), ("1003", "Baker County", 0.0, 0.0), ("1005", "Maker County", 0.0, 0.0)], GAZETTEER)
    prepared = spark.createDataFrame(
        [("01", "ST CLAIR CNTY", None, 5), ("01", "ST CLAIR CNTY", None, None), ("01", "TAKER", None, 1), ("01", "COUNTY", None, 1),
         ("09", "BAKER", None, 1), ("01", "BAKER", "01003", 1)],
        "state_fips string, project_county_clean string, county_fips string, gross_approval_amount int")
    rows = {(r.state_fips, r.project_county_clean): tuple(r)[2:] for r in loan_reviews.county_suggestions(prepared, gazetteer).collect()}
    assert {k: (v[0], int(v[1]), *v[2:]) for k, v in rows.items()} == {
        ("01", "ST CLAIR CNTY"): (2, 5, 0, 1, "01001"), ("01", "TAKER"): (1, 1, 1, 2, None),
        ("01", "COUNTY"): (1, 1, None, 0, None), ("09", "BAKER"): (1, 1, None, 0, None)}


def test_every_loan_has_one_outcome(spark, small_dir, tmp_path):
    rows = reviews.loan_reconciliation(spark, small_dir, str(tmp_path)).collect()
    assert {r.outcome for r in rows} == set(loan_reviews.LOAN_OUTCOMES)
    assert sum(r.loans for r in rows) == spark.read.parquet(f"{small_dir}/loan_extract.parquet").count()
    mart = layers.opportunity_mart(spark, small_dir).dropDuplicates(["county_fips", "qcew_industry_code", "period_id"])
    assert next(r.loans for r in rows if r.outcome == "in_mart") == mart.agg(F.sum("sba_loan_count")).first()[0]


def test_lenders_add_up_to_the_markets(spark, small_dir):
    lenders = reviews.lender_directory(spark, small_dir).agg(F.sum("loans"), F.count_distinct("lender_key"), F.count("*")).first()
    markets = layers.lending_markets(spark, small_dir).agg(F.sum("sba_loan_count"), F.sum("loans_missing_lender_name")).first()
    assert lenders[0] + markets[1] == markets[0]
    assert lenders[1] == lenders[2]


def test_panel_extract_counts_its_rows_and_checks_its_options(spark, small_dir, tmp_path):
    slices = reviews.prepare_panel_extract(spark, small_dir, path=str(tmp_path / "panel"), states=" 1, 48,").collect()
    written = spark.read.option("header", True).csv(str(tmp_path / "panel"))
    assert sum(r.row_count for r in slices) == written.count() > 0
    assert {r[0] for r in written.select(F.substring("area_fips", 1, 2)).distinct().collect()} <= {"01", "48"}
    with pytest.raises(ValueError):
        reviews.prepare_panel_extract(spark, small_dir, start_year=2025, end_year=2023)
    with pytest.raises(EmptyResultError):
        reviews.prepare_panel_extract(spark, small_dir, states="99")


def test_published_weights_agree_with_themselves(spark, small_dir):
    rows = [r for r in reviews.score_weight_comparison(spark, small_dir).collect() if r.weight_set == "published"]
    assert rows and all(r.tier_changes == 0 and r.spearman_published in (None, pytest.approx(1.0)) for r in rows)
