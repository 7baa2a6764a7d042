"""Full refresh reruns and the streaming loan totals against the batch lending markets."""

from __future__ import annotations

import os

import pytest

from marketscope.plans import layers
from marketscope.sources import tables
from marketscope.operators.loans import build_county_lookup
from marketscope.streaming import loan_totals
from marketscope.streaming.loan_totals import TOTAL_COLUMNS, merge_batch, read_totals, run_stream


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_stream_totals_match_batch_and_survive_restart(spark, small_dir, tmp_path):
    extract = spark.read.parquet(os.path.join(small_dir, "loan_extract.parquet"))
    source = tmp_path / "landing"
    parts = extract.randomSplit([0.3, 0.3, 0.4], seed=7)
    work = tmp_path / "work"
    gaz = tables.county_gazetteer(spark, small_dir)
    # First two files arrive, the stream runs and stops; then the last file arrives.
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(str(source / f"loan_extract_{i}.parquet"))
    run_stream(spark, str(source), gaz, str(work / "state"), str(work / "checkpoint"), file_glob="part-*.parquet")
    parts[2].coalesce(1).write.parquet(str(source / "loan_extract_2.parquet"))
    run_stream(spark, str(source), gaz, str(work / "state"), str(work / "checkpoint"), file_glob="part-*.parquet")
    run_stream(spark, str(source), gaz, str(work / "state"), str(work / "checkpoint"), file_glob="part-*.parquet")
    streamed = read_totals(spark, str(work / "state"))
    batch = layers.lending_markets(spark, small_dir)
    assert _rows(streamed, TOTAL_COLUMNS) == _rows(batch, TOTAL_COLUMNS)
    # Replaying batch ids that were already merged changes nothing.
    lookup = build_county_lookup(gaz)
    for replayed in (0, 2):
        merge_batch(spark, parts[replayed], replayed, lookup, str(work / "state"))
    assert _rows(read_totals(spark, str(work / "state")), TOTAL_COLUMNS) == _rows(batch, TOTAL_COLUMNS)


def test_a_batch_writes_its_own_rows_and_tables_stay_few(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(loan_totals, "MERGED", 2)
    lookup = build_county_lookup(tables.county_gazetteer(spark, small_dir))
    parts = tables.loan_extract(spark, small_dir).randomSplit([1.0] * 4, seed=5)
    root = str(tmp_path)
    write = loan_totals.append_history
    for number, part in enumerate(parts):
        if number == 2:
            # The process stops while it adds up the first two tables; then the batch is replayed.
            def stopped(*_):
                raise KeyboardInterrupt

            monkeypatch.setattr(loan_totals, "append_history", stopped)
            with pytest.raises(KeyboardInterrupt):
                merge_batch(spark, part, number, lookup, root)
            monkeypatch.setattr(loan_totals, "append_history", write)
            assert [(t.first, t.last) for t in loan_totals.stored_sums(spark, root)] == [(0, 0), (1, 1)]
        merge_batch(spark, part, number, lookup, root)
    assert [(t.first, t.last) for t in loan_totals.stored_sums(spark, root)] == [(0, 1), (2, 2), (3, 3)]
    merge_batch(spark, parts[3], 3, lookup, root)
    assert [(t.first, t.last) for t in loan_totals.stored_sums(spark, root)] == [(0, 3)]
    assert _rows(read_totals(spark, root), TOTAL_COLUMNS) == _rows(layers.lending_markets(spark, small_dir), TOTAL_COLUMNS)
    assert read_totals(spark, str(tmp_path / "none")).isEmpty()


@pytest.mark.parametrize("parts", [1, 3])
def test_loan_stream_reads_tables_of_one_file_or_many(spark, small_dir, tmp_path, parts):
    for name in (tables.LOAN_EXTRACT, tables.COUNTY_GAZETTEER):
        tables.read_table(spark, small_dir, name).repartition(parts).write.parquet(tables.table_path(str(tmp_path), name))
    streamed = loan_totals.loan_market_totals_stream(spark, str(tmp_path), str(tmp_path / "work"))
    assert _rows(streamed, TOTAL_COLUMNS) == _rows(layers.lending_markets(spark, small_dir), TOTAL_COLUMNS)
