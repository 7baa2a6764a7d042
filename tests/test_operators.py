"""Worked cases of the series, peer, lending, county and cleaning rules on frames built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketscope.operators.growth import growth_features, growth_scores
from marketscope.operators.lending import lending_markets
from marketscope.operators.loans import build_county_lookup, prepare_loan_extract, stage_loans
from marketscope.operators.mart import opportunity_mart
from marketscope.operators.panel import ingest_panel_slices, stage_panel

STAGED = (
    "state_fips string, state_abbr string, state_name string, county_fips string, qcew_industry_code string, "
    "sector_code string, sector_name string, year int, quarter int, period_id int, qtrly_estabs bigint, "
    "avg_monthly_employment decimal(38,2), total_qtrly_wages bigint, avg_wkly_wage bigint, "
    "oty_qtrly_estabs_pct_chg double, oty_total_qtrly_wages_pct_chg double"
)


def staged_row(county, year, quarter, estabs, yoy=None, employment="10.00", wages=1000, sector="23"):
    return (
        county[:2], "MD", "Maryland", county, sector, sector, "Construction", year, quarter, year * 4 + quarter,
        estabs, Decimal(employment), wages, 100, yoy, None,
    )


def test_series_with_gap(spark):
    rows = [staged_row("24001", 2023, 1, 100), staged_row("24001", 2023, 2, 110), staged_row("24001", 2023, 3, 99), staged_row("24001", 2024, 1, 99)]
    feats = growth_features(spark.createDataFrame(rows, STAGED))
    got = feats.orderBy("period_id").select("estabs_qoq_pct_chg", "estabs_4q_avg", "growth_signal_flag").collect()
    assert [r[0] for r in got] == [None, 10.0, -10.0, 0.0]
    assert [r[1] for r in got] == [100.0, 105.0, 103.0, 102.0]
    assert got[0][2] == "insufficient_history"
    scores = growth_scores(feats).orderBy("period_id").select(
        "estabs_growth_acceleration_raw", "estabs_4q_trend_raw", "estabs_qoq_volatility_4q"
    ).collect()
    assert [r[0] for r in scores] == [None, None, -20.0, 10.0]
    assert [None if r[1] is None else round(r[1], 4) for r in scores] == [None, 5.0, -1.9048, -0.9709]
    assert [None if r[2] is None else round(r[2], 4) for r in scores] == [None, None, 14.1421, 10.0]


def test_peer_group_components(spark):
    rows = [staged_row(f"240{i:02d}", 2024, 1, 10, yoy=v) for i, v in enumerate([1.0, 2.0, 3.0, 4.0, None])]
    scores = growth_scores(growth_features(spark.createDataFrame(rows, STAGED)))
    got = {r["county_fips"]: r["estabs_yoy_component_score"] for r in scores.collect()}
    assert [got[f"240{i:02d}"] for i in range(5)] == [0.0, 25.0, 75.0, 100.0, 50.0]
    lone = growth_scores(growth_features(spark.createDataFrame([staged_row("24001", 2024, 1, 10, yoy=5.0)], STAGED)))
    assert lone.first()["ongoing_growth_score"] == 0.0


STAGED_LOANS = (
    "state_fips string, state_abbr string, state_name string, county_fips string, qcew_industry_code string, "
    "sector_code string, sector_name string, year int, quarter int, period_id int, approval_date date, "
    "gross_approval_amount decimal(18,2), initial_approval_amount decimal(18,2), current_approval_amount decimal(18,2), "
    "lender_name string, jobs_supported bigint, has_state_fips boolean, has_county_fips boolean, "
    "county_state_fips_match boolean, has_sector_mapping boolean"
)


def loan(lender, gross, county="24001"):
    d = dt.date(2024, 2, 1)
    return (county[:2], "MD", "Maryland", county, "23", "23", "Construction", 2024, 1, 8097, d,
            None if gross is None else Decimal(gross), None, None, lender, None, True, True, True, True)


def test_one_lending_market(spark):
    df = spark.createDataFrame([loan("A", "300"), loan("A", "200"), loan("B", "300"), loan(None, "200")], STAGED_LOANS)
    r = lending_markets(df, spark).first()
    assert (r["sba_loan_count"], r["sba_gross_approval_amount"], r["active_lender_count"], r["loans_missing_lender_name"]) == (4, Decimal("1000.00"), 2, 1)
    assert r["avg_gross_loan_amount"] == Decimal("250.00")
    assert (r["top_lender_name"], r["top_lender_share_by_count"], r["top_lender_share_by_amount"]) == ("A", 0.5, 0.5)
    assert (r["lender_hhi_by_amount"], r["lender_hhi_by_count"], r["lender_concentration_tier"]) == (0.34, 0.3125, "high_concentration")


def test_unnamed_lenders_do_not_win(spark):
    df = spark.createDataFrame([loan("A", "10"), loan(None, "90")], STAGED_LOANS)
    r = lending_markets(df, spark).first()
    assert r["top_lender_name"] == "A" and r["lender_hhi_by_amount"] == 0.01
    only_null = lending_markets(spark.createDataFrame([loan(None, "90")], STAGED_LOANS), spark).first()
    assert only_null["lender_hhi_by_amount"] is None and only_null["lender_concentration_tier"] == "unknown"


def test_mart_keeps_no_loan_markets(spark):
    panel = spark.createDataFrame([staged_row("24001", 2024, 1, 10, yoy=1.0), staged_row("24003", 2024, 1, 20, yoy=2.0)], STAGED)
    scores = growth_scores(growth_features(panel), keep_features=True)
    lend = lending_markets(spark.createDataFrame([loan("A", "300"), loan("B", "100", county="24005")], STAGED_LOANS), spark)
    mart = opportunity_mart(scores, lend).orderBy("county_fips").collect()
    assert [r["county_fips"] for r in mart] == ["24001", "24003"]
    no_loans = mart[1]
    assert no_loans["sba_loan_count"] == 0 and no_loans["lender_concentration_tier"] == "No SBA activity"
    assert no_loans["lender_fragmentation_score"] == 50.0 and no_loans["top_lender_name"] is None
    assert mart[0]["lending_penetration_score"] == 100.0 and no_loans["low_lending_penetration_score"] == 100.0
    assert all(r["recommendation"] for r in mart)


# Made-up counties for the test.
GAZETTEER = [
    ("MD", "24001", "Alder County"), ("MD", "24003", "Birch County"), ("MD", "24510", "Birch city"),
    ("MD", "24005", "Cedar County"), ("MD", "24007", "Cedar Borough"), ("MD", "24009", "St. Elm Parish"),
]


@pytest.mark.parametrize(
    "state,county,expected",
    [
        ("md", "alder county", "24001"), ("Maryland", "ALDER", "24001"), ("MD", "Birch City", "24510"),
        ("MD", "City of Birch", "24003"), ("MD", "Cedar", None), ("MD", "St Elm", "24009"),
        ("MD", "Saint Elm", None), ("ZZ", "Alder", None),
    ],
)
def test_county_matching(spark, state, county, expected):
    gaz = spark.createDataFrame(GAZETTEER, "usps string, geoid string, name string")
    lookup = build_county_lookup(gaz)
    extract = spark.createDataFrame(
        [("7A", "Borrower", state, county, "236220", "$100.00", "01/15/2024", "Bank")],
        "program string, borrname string, projectstate string, projectcounty string, naicscode string, "
        "grossapproval string, approvaldate string, bankname string",
    )
    prepared = prepare_loan_extract(extract, lookup, spark).first()
    assert prepared["county_fips"] == expected


def test_prepare_fills_blank_amounts_and_falls_back_to_borrower(spark):
    gaz = spark.createDataFrame(GAZETTEER, "usps string, geoid string, name string")
    extract = spark.createDataFrame(
        [("7A", "Shop", "MD", "", "  ", "Alder", "45-2210", "$1,250.50", "", "N/A", "2024-03-01", " Bank ", "1,200")],
        "program string, borrname string, borrstate string, projectstate string, projectcounty string, borrcounty string, "
        "naicscode string, grossapproval string, initialapprovalamount string, currentapprovalamount string, "
        "approvaldate string, bankname string, jobssupported string",
    )
    assert prepare_loan_extract(extract, build_county_lookup(gaz), spark).take(1) == []
    r = prepare_loan_extract(extract, build_county_lookup(gaz), spark, sectors=()).first()
    assert (r["project_state"], r["project_county"], r["state_fips"], r["county_fips"]) == ("MD", "Alder", "24", "24001")
    assert (r["qcew_industry_code"], r["naics_code"]) == ("44_45", "452210")
    assert (r["gross_approval_amount"], r["initial_approval_amount"], r["current_approval_amount"]) == (Decimal("1250.50"), Decimal("1250.50"), None)
    assert (r["lender_name"], r["jobs_supported"]) == ("Bank", 1200)
    staged = stage_loans(prepare_loan_extract(extract, build_county_lookup(gaz), spark, sectors=()), spark).first()
    assert staged["has_sector_mapping"] and staged["county_state_fips_match"] and staged["period_id"] == 2024 * 4 + 1


SLICE = (
    "source_file_name string, source_url string, loaded_at timestamp, area_fips string, own_code string, "
    "industry_code string, size_code string, year string, qtr string, qtrly_estabs string, month1_emplvl string, "
    "month2_emplvl string, month3_emplvl string"
)


def test_ingest_latest_landing_and_scope(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [
        ("s1.csv", "u", t1, "48001", "5", "44-45", "0", "2024", "1", "9", "1", "1", "1"),
        ("s1.csv", "u", t2, "48001", "5", "44-45", "0", "2024", "1", "10", "10", "NULL", "20"),
        ("s1.csv", "u", t2, " 48999", "5 ", "44-45", "0", "2024", "1", "nan", "", "", ""),
        ("s1.csv", "u", t2, "48000", "5", "44-45", "0", "2024", "1", "1", "1", "1", "1"),
        ("s1.csv", "u", t2, "US000", "5", "44-45", "0", "2024", "1", "1", "1", "1", "1"),
        ("s1.csv", "u", t2, "C1234", "5", "44-45", "0", "2024", "1", "1", "1", "1", "1"),
        ("s1.csv", "u", t2, "48003", "3", "44-45", "0", "2024", "1", "1", "1", "1", "1"),
    ]
    raw = ingest_panel_slices(spark.createDataFrame(rows, SLICE))
    got = sorted((r["area_fips"], r["qtrly_estabs"], r["industry_code"]) for r in raw.collect())
    assert got == [("48001", 10, "44_45"), ("48999", None, "44_45")]
    assert len(raw.columns) == 50
    staged = stage_panel(raw, spark).where(F.col("county_fips") == "48001").first()
    assert staged["avg_monthly_employment"] == Decimal("10.00") and staged["sector_name"] == "Retail Trade"
