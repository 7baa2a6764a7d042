"""Rows that must not vanish or pass unseen, on files made up here."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from marketscope.plans import layers, reports
from marketscope.plans.refresh import run_refresh
from marketscope.sources import landed, tables
from marketscope.streaming.loan_totals import read_totals, run_stream


def write(path, *lines):
    path.write_text("\n".join(lines) + "\n")
    return str(path)


def test_short_rows_with_quoted_commas_stay_and_long_ones_go(spark, tmp_path):
    path = write(tmp_path / "loans.csv", "BankName,Amount,City", '"Smith, Jones, LLC",100', "One,2,X", "Two,3,Y,", "Three,4,Z,more", ",5,")
    rows = {(r.bankname, r.amount, r.city) for r in landed.read_loan_extract(spark, path).collect()}
    assert rows == {("Smith, Jones, LLC", "100", None), ("One", "2", "X"), ("Two", "3", "Y"), (None, "5", None)}
    assert landed.read_loan_extract(spark, path).count() == 4


def test_read_and_rejected_rows_add_up_to_the_files(spark, tmp_path):
    lines = ['"Smith, Jones, LLC",100', "One,2,X", "Two,3,Y,", "Three,4,Z,more", ",5,", 'Four,"6,",Z,"a ""b""",c', ""]
    for name in ("a", "b"):
        write(tmp_path / f"{name}.csv", "BankName,Amount,City", *lines)
    path = str(tmp_path)
    rejected = landed.rejected_rows(spark, path).collect()
    assert sorted(r.record for r in rejected) == sorted([lines[3], lines[5]] * 2) and {r.reason for r in rejected} == {"too many fields"}
    assert {os.path.basename(r.source_file) for r in rejected} == {"a.csv", "b.csv"}
    assert landed.read_loan_extract(spark, path).count() + len(rejected) == 2 * 6
    uneven = landed.rejected_rows(spark, path, pad_short_rows=False)
    assert sorted(r.record for r in uneven.collect()) == sorted([lines[0], lines[2], lines[3], lines[5]] * 2)
    assert landed.rejected_rows(spark, write(tmp_path / "c.txt", "A,B", "1,2"), pad_short_rows=False).isEmpty()


def test_rows_of_the_wrong_width_abort_even_a_count(spark, tmp_path):
    path = write(tmp_path / "prepared.csv", "a,b", "1,2,3")
    with pytest.raises(Exception, match="MALFORMED_RECORD|[Mm]alformed"):
        landed.load_loans_raw(spark, path).count()


def test_files_added_during_a_session_are_read(spark, small_dir, tmp_path):
    panel = tables.panel_slices(spark, small_dir)
    years = [r["year"] for r in panel.groupBy("year").count().orderBy("year").collect()]
    target = str(tmp_path / "panel_slices.parquet")
    panel.where(F.col("year") == years[0]).write.parquet(target)
    before = layers.raw_panel(spark, str(tmp_path)).count()
    panel.where(F.col("year") != years[0]).write.mode("append").parquet(target)
    assert before < layers.raw_panel(spark, str(tmp_path)).count() == layers.raw_panel(spark, small_dir).count()


def test_totals_refuse_another_streams_checkpoint(spark, small_dir, tmp_path):
    gazetteer = tables.county_gazetteer(spark, small_dir)
    state = str(tmp_path / "state")
    source = tmp_path / "in"
    source.mkdir()
    shutil.copy(os.path.join(small_dir, "loan_extract.parquet"), source / "loan_extract_1.parquet")
    run_stream(spark, str(source), gazetteer, state, str(tmp_path / "one"))
    with pytest.raises(ValueError, match="another stream"):
        run_stream(spark, str(source), gazetteer, state, str(tmp_path / "two"))
    once = read_totals(spark, state).agg(F.sum("sba_loan_count")).first()[0]
    shutil.copy(os.path.join(small_dir, "loan_extract.parquet"), source / "loan_extract_2.parquet")
    run_stream(spark, str(source), gazetteer, state, str(tmp_path / "one"))
    assert read_totals(spark, state).agg(F.sum("sba_loan_count")).first()[0] == 2 * once


def test_equal_totals_share_a_rank_whatever_their_order(spark, monkeypatch):
    scores = {"01001": [0.1, 0.2, 0.3], "01003": [0.3, 0.2, 0.1], "01005": [5.0]}
    rows = [("01", county, "23", s) for county, found in scores.items() for s in found]
    mart = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in reports.MARKET) + ", final_opportunity_score double")
    monkeypatch.setattr(reports, "shared_mart", lambda *_: mart)
    ranks = sorted(r["opportunity_rank"] for r in reports.opportunity_rank(spark, "").collect())
    assert ranks == [1, 2, 2]


def test_refresh_refuses_unknown_steps(spark, small_dir, tmp_path):
    with pytest.raises(ValueError, match="unknown steps"):
        run_refresh(spark, small_dir, str(tmp_path), "one", skip=("raw_pannel",))
