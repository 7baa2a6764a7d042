"""Landed-file readers and atomic publishing, on small files written by the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from marketscope.operators.panel import MissingColumnsError, ingest_panel_slices
from marketscope.sources.landed import read_gazetteer, read_loan_extract, read_panel_slices
from marketscope.sources.sinks import append_history, publish_layer, read_history, read_layer


def test_panel_slices_from_csv(spark, tmp_path):
    a = tmp_path / "slice_2024q1_industry_23.csv"
    a.write_text(" Area_FIPS ,own_code,industry_code,size_code,year,qtr,qtrly_estabs\n01001,5,23,0,2024,1,12\n01000,5,23,0,2024,1,99\n")
    b = tmp_path / "slice_2024q1_industry_44-45.csv"
    b.write_text("area_fips,own_code,industry_code,size_code,year,qtr,qtrly_estabs,month1_emplvl\n01001,5,44-45,0,2024,1,7,3\n")
    df = read_panel_slices(spark, [str(a), str(b)], loaded_at=dt.datetime(2024, 5, 1))
    assert "area_fips" in df.columns and "month1_emplvl" in df.columns
    raw = ingest_panel_slices(df).orderBy("industry_code").collect()
    assert [(r["area_fips"], r["industry_code"], r["qtrly_estabs"]) for r in raw] == [("01001", "23", 12), ("01001", "44_45", 7)]
    assert raw[0]["source_file_name"] == "slice_2024q1_industry_23.csv"


def test_panel_slice_without_required_column_fails(spark, tmp_path):
    bad = tmp_path / "slice_bad.csv"
    bad.write_text("area_fips,own_code,industry_code,year,qtr\n01001,5,23,2024,1\n")
    with pytest.raises(MissingColumnsError):
        read_panel_slices(spark, [str(bad)], loaded_at=dt.datetime(2024, 5, 1))


def test_loan_extract_csv_quotes_and_long_rows(spark, tmp_path):
    # Made-up borrower rows for the test.
    f = tmp_path / "loans.csv"
    f.write_text('﻿BorrName,GrossApproval,ProjectState\n"Acme ""Best"" Tools","$1,000.00",MD\nShort\nToo,many,fields,here,x\n')
    rows = read_loan_extract(spark, str(f)).collect()
    assert [r["borrname"] for r in rows] == ['Acme "Best" Tools', "Short"]
    assert rows[0]["grossapproval"] == "$1,000.00"


def test_gazetteer_text(spark, tmp_path):
    f = tmp_path / "gaz.txt"
    f.write_text("usps\tgeoid\tname\nMD\t24001\tAlder County \nMD|24003|Birch County\n")
    rows = read_gazetteer(spark, str(f)).orderBy("geoid").collect()
    assert [(r["geoid"], r["name"]) for r in rows] == [("24001", "Alder County"), ("24003", "Birch County")]


def test_publish_switches_whole_and_history_ignores_retries(spark, tmp_path):
    root = str(tmp_path / "wh")
    assert read_layer(spark, root, "t") is None
    publish_layer(spark.range(3), root, "t", "v1")
    publish_layer(spark.range(5), root, "t", "v2")
    assert read_layer(spark, root, "t").count() == 5
    append_history(spark.range(2), root, "h", "run1")
    append_history(spark.range(2), root, "h", "run1")
    append_history(spark.range(4), root, "h", "run2")
    hist = read_history(spark, root, "h")
    assert {r["run_id"]: r["count"] for r in hist.groupBy("run_id").count().collect()} == {"run1": 2, "run2": 4}


def test_prepared_loans_round_trip(spark, small_dir, tmp_path):
    from marketscope.operators.loans import PREPARED_LOAN_COLUMNS
    from marketscope.plans import layers
    from marketscope.sources.landed import load_loans_raw
    from marketscope.sources.sinks import write_extract

    prepared = layers.raw_loans(spark, small_dir)
    out = str(tmp_path / "prepared")
    rows = write_extract(prepared, out, PREPARED_LOAN_COLUMNS, require_rows=True)
    back = load_loans_raw(spark, out)
    assert back.columns == list(PREPARED_LOAN_COLUMNS) and back.dtypes == prepared.dtypes
    assert rows == prepared.count()
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, prepared.collect()), key=str)


def test_raw_panel_csv_load(spark, tmp_path):
    from marketscope.operators.panel import RAW_PANEL_COLUMNS
    from marketscope.sources.landed import load_panel_raw

    header = ",".join(RAW_PANEL_COLUMNS)
    values = ["s.csv", "u", "2024-05-01 00:00:00", "01001", "5", "23", "74", "0", "2024", "2", "", "", "", "", "", "",
              "12", "3", "NaN", "null"] + [""] * 30
    (tmp_path / "raw_1.csv").write_text(header + "\n" + ",".join(values) + "\n")
    r = load_panel_raw(spark, str(tmp_path)).first()
    assert (r["area_fips"], r["year"], r["qtrly_estabs"], r["month2_emplvl"], r["month3_emplvl"]) == ("01001", 2024, 12, None, None)
