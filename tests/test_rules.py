"""Declared checks of every kind, on a small table with odd rows."""

from __future__ import annotations

import pytest

from marketscope.operators.rules import Rule, run_rules
from marketscope.plans import quality
from marketscope.sources.sinks import read_layer

ROWS = [(1, "a", 5.0, 1), (1, "a", -1.0, 1), (None, " ", None, 2), (None, " ", 200.0, 2), (3, None, 7.0, 2), (4, "b", 0.0, None)]


def test_every_kind_of_rule(spark):
    table = spark.createDataFrame(ROWS, "k int, name string, v double, q int")
    rules = [
        Rule("some", "has_rows"), Rule("keys", "not_null", ("k", "name")), Rule("once", "unique", ("k", "name")), Rule("named", "not_blank", ("name",)),
        Rule("sign", "not_negative", ("v", "k")), Rule("range", "in_range", ("v",), least=0, most=100), Rule("known", "allowed", ("name",), values=("a", "b")),
        Rule("total", "positive_total", ("v", "k")), Rule("any", "rows_exist", where="v > 1000"), Rule("wide", "coverage", ("k",), least=3),
        Rule("latest", "coverage", ("k",), least=2, period="q"), Rule("parity", "same_row_count", other="twin")]
    results, failing = run_rules(table, rules, {"twin": table})
    assert {r[0]: r[1:] for r in results} == {
        "some": ("PASS", None), "keys": ("FAIL", 3), "once": ("FAIL", 4), "named": ("FAIL", 3), "sign": ("FAIL", 1), "range": ("FAIL", 2), "known": ("FAIL", 2),
        "total": ("PASS", None), "any": ("FAIL", None), "wide": ("PASS", None), "latest": ("FAIL", None), "parity": ("PASS", None)}
    assert sorted(r.v for r in failing.where("check_name = 'range'").collect()) == [-1.0, 200.0]
    assert failing.columns == ["check_name", *table.columns] and failing.count() == 15
    empty, _ = run_rules(table.limit(0), rules, {"twin": table})
    assert {r[0] for r in empty if r[1] == "FAIL"} == {"some", "total", "any", "wide", "latest", "parity"}


def test_rules_that_lack_a_part_are_refused():
    for wrong in ({"kind": "odd"}, {"kind": "in_range", "columns": ("a",), "least": 0}, {"kind": "unique"}):
        with pytest.raises(ValueError):
            Rule("wrong", **wrong)


def test_staged_tables_and_their_quarantine(spark, oracle_dir, tmp_path):
    found = {r.check_name: r for r in quality.declared_checks(spark, oracle_dir, warehouse=str(tmp_path)).collect()}
    assert len(found) == 11 and found["row_parity"].check_status == "PASS"
    for table in ("stage_panel", "stage_loans"):
        kept = {r["check_name"]: r["count"] for r in read_layer(spark, str(tmp_path), f"quarantine_{table}").groupBy("check_name").count().collect()}
        assert kept == {name: r.failed_row_count for name, r in found.items() if r.table_name == table and r.failed_row_count}
