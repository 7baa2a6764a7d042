"""Texts that can't be read as a number or date: which count, and the rows kept for repair."""

from __future__ import annotations

from marketscope.operators.unreadable import loan_tests, panel_tests, unreadable_counts, unreadable_rows


def _found(df, tests):
    rows = unreadable_rows(df, tests)
    return {(r.column_name, r.raw_text): r.row_count for r in unreadable_counts(rows, "t", tests).collect()}, rows


def test_missing_tokens_of_slices_are_not_unreadable(spark):
    # Made-up slice values with deliberate damage.
    rows = [("2024", " n/a", "1.5"), ("2024", " n/a", "x"), ("20 24", "7", "NaN"), (None, "", " "), ("null", "1.5", "2"), ("2024", "n/a", "3")]
    slices = spark.createDataFrame(rows, "year string, qtrly_estabs string, lq_qtrly_estabs string")
    found, kept = _found(slices, panel_tests(slices))
    assert found == {("year", "20 24"): 1, ("qtrly_estabs", " n/a"): 2, ("qtrly_estabs", "n/a"): 1, ("qtrly_estabs", "1.5"): 1, ("lq_qtrly_estabs", "x"): 1}
    assert kept.count() == 5 and kept.columns[:3] == slices.columns


def test_loans_are_tested_by_their_own_readers_and_headers(spark):
    # Made-up loan values with deliberate damage.
    rows = [("($1,200)", "", "02/30/2024", "1,000"), ("$", "NULL", "2024-02-29", "FY24"), ("$", None, "2/9/2024", " "), ("TBD", "tbd", None, None)]
    loans = spark.createDataFrame(rows, "`Gross Approval` string, initialapprovalamount string, approvaldate string, `fiscal-year` string")
    found, _ = _found(loans, loan_tests(loans))
    assert found == {
        ("Gross Approval", "$"): 2, ("Gross Approval", "TBD"): 1, ("initialapprovalamount", "NULL"): 1, ("initialapprovalamount", "tbd"): 1,
        ("approvaldate", "02/30/2024"): 1, ("fiscal-year", "FY24"): 1}
    assert _found(loans.limit(0), loan_tests(loans))[0] == {}
    other = spark.createDataFrame([("a",)], "note string")
    assert unreadable_rows(other, loan_tests(other)).count() == 0
