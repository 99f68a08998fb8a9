"""Published tables: replacement in one step, refusal of empty loads, reruns.

The adjustment rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from extract_checks import bag, extract
from ledgerloom.functions.periods import year_month
from ledgerloom.plans import ledger, loads, reconciliation, statements
from ledgerloom.schemas import ADJUSTMENTS
from ledgerloom.sinks import loads as W
from ledgerloom.sinks.published import EmptyLoad, current_version, publish, read_current
from ledgerloom.sources.tables import Tables


def _folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _rows(spark, target):
    return sorted(tuple(r) for r in read_current(spark, target, ADJUSTMENTS).collect())


@pytest.fixture()
def target(spark):
    path = f"{_folder()}/adjustments"
    old = spark.createDataFrame([(9, dt.date(2020, 1, 1), 1, D("5.00"), "old")], ADJUSTMENTS)
    publish(old, path)
    return path


def _postings(spark):
    rows = [(2, dt.date(2023, 12, 1), 276000, D(-100), None),
            (2, dt.date(2023, 12, 1), 276001, D(100), None)]
    return spark.createDataFrame(rows, ADJUSTMENTS)


def test_replace_removes_every_old_row_and_reruns_the_same(spark, target):
    W.replace_adjustments(_postings(spark), target)
    once = _rows(spark, target)
    W.replace_adjustments(_postings(spark), target)
    assert _rows(spark, target) == once
    assert [r[0] for r in once] == [2, 2]


def test_failed_load_keeps_previous_rows(spark, target):
    before = _rows(spark, target)
    bad = _postings(spark).withColumn(
        "amount", F.when(F.col("account_id") == 276001, F.raise_error(F.lit("boom")))
        .otherwise(F.col("amount")).cast("decimal(19,2)"))
    with pytest.raises(Exception):
        W.replace_adjustments(bad, target)
    assert _rows(spark, target) == before


def test_empty_load_is_refused(spark, target):
    before = _rows(spark, target)
    with pytest.raises(EmptyLoad):
        W.replace_adjustments(_postings(spark).limit(0), target)
    assert _rows(spark, target) == before
    W.replace_adjustments(_postings(spark).limit(0), target, allow_empty=True)
    assert _rows(spark, target) == []


def test_append_matches_by_name_and_keeps_rows(spark, target):
    new = _postings(spark).drop("note").select("account_id", "amount", "period_start",
                                               "report_id")
    W.append_adjustments(spark, new, target)
    rows = _rows(spark, target)
    assert len(rows) == 3 and sum(1 for r in rows if r[4] is None) == 2


def test_refresh_from_extract_twice_is_the_same(spark, target):
    data = extract("sf0.01")
    first = sorted(map(tuple, loads.refresh_adjustments(spark, data, target).collect()), key=str)
    second = sorted(map(tuple, loads.refresh_adjustments(spark, data, target).collect()), key=str)
    assert first == second and all(r[0] != 9 for r in first)


def test_movements_upsert_equals_a_full_rewrite(spark):
    data = extract("sf0.01")
    target = f"{_folder()}/movements"
    since = "2025-06-01 00:00:00"
    loads.write_movements_table(spark, data, target, known_at=since)
    merged = loads.upsert_movements_for_periods(spark, data, target, since)
    full = loads.write_movements_table(spark, data, f"{_folder()}/movements")
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(map(tuple, full.collect()),
                                                                   key=str)
    again = loads.upsert_movements_for_periods(spark, data, target, since)
    assert again.count() == full.count()


def test_upsert_leaves_files_of_other_months_alone(spark):
    data, target = extract("odd"), f"{_folder()}/movements"
    loads.write_movements_table(spark, data, target)
    first = current_version(spark, target)
    created = spark.read.parquet(f"{data}/gl_transactions.parquet").select(F.max("created_at")).first()[0]
    since = str(created - dt.timedelta(days=2))
    merged = loads.upsert_movements_for_periods(spark, data, target, since)
    t = Tables(spark, data)
    changed = loads.changed_period_starts(t.gl_transactions, t.gl_periods, since)
    months = {r[0] for r in changed.select(year_month(F.col("period_start"))).distinct().collect()}
    by_version = merged.select(F.input_file_name().contains(first).alias("old"), "year_month").distinct().collect()
    assert months and {r.year_month for r in by_version if not r.old} <= months
    assert not {r.year_month for r in by_version if r.old} & months
    full = loads.write_movements_table(spark, data, f"{_folder()}/movements")
    assert bag(merged.collect()) == bag(full.collect())


def test_upsert_joins_only_headers_of_changed_months(spark):
    t = Tables(spark, extract("odd"))
    changed = loads.changed_period_starts(t.gl_transactions, t.gl_periods, "2026-01-01 00:00:00")
    headers = loads.headers_of_months(t.gl_transactions, t.gl_periods, changed)
    starts = headers.join(t.gl_periods, "period_id", "left").select("period_start").distinct()
    assert 0 < headers.count() < t.gl_transactions.count()
    assert {r[0] for r in starts.collect()} == {r[0] for r in changed.collect()}


def test_reports_from_the_stored_ledger(spark):
    data, target = extract("odd"), f"{_folder()}/ledger"
    loads.store_ledger(spark, data, target)
    movements = loads.stored_ledger_movements(spark, target)
    assert bag(movements.collect()) == bag(ledger.ledger_movements(spark, data).collect())
    assert "Join" not in movements._jdf.queryExecution().executedPlan().toString()
    assert bag(loads.stored_ledger_book(spark, target).collect()) == bag(reconciliation.account_ledger_book(spark, data).collect())
    with pytest.raises(Exception):
        loads.store_ledger(spark, f"{data}/missing", target)
    assert loads.stored_ledger_movements(spark, target).count() == movements.count()


def test_exported_reports_equal_the_statements(spark):
    data, root = extract("odd"), _folder()
    stored = loads.write_movements_table(spark, data, f"{root}/movements")
    loads.export_statement_reports(spark, data, f"{root}/reports", movements=stored, fmt="parquet")
    for name, job in (("summary", statements.balance_summary), ("detail", statements.statement_detail)):
        rows = read_current(spark, f"{root}/reports/{name}").collect()
        assert rows and bag(rows) == bag(job(spark, data).collect())


def test_close_run_resumes_after_a_failure_and_starts_anew_after_success(spark, monkeypatch):
    data, root = extract("sf0.001"), _folder()
    calls = []

    def counted(name):
        work = getattr(loads, name)

        def run(*args, **kwargs):
            calls.append(name)
            if name == "write_movements_table" and calls.count(name) == 1:
                raise RuntimeError("stopped for the test")
            return work(*args, **kwargs)
        monkeypatch.setattr(loads, name, run)

    for name in loads.CLOSE_STEPS:
        counted(name)

    def close():
        calls_before = len(calls)
        rows = {r.step: r.status for r in loads.monthly_close_run(spark, data, root).collect()}
        return rows, calls[calls_before:]

    stopped, _ = close()
    assert list(stopped.values()) == ["ok", "ok", "failed", "skipped"]
    resumed, done = close()
    assert set(resumed.values()) == {"ok"}
    assert done == ["write_movements_table", "export_statement_reports"]
    again, done = close()
    assert set(again.values()) == {"ok"} and done == loads.CLOSE_STEPS


def test_close_run_reports_failure_and_skips_later_steps(spark):
    data = extract("sf0.001")
    root = _folder()
    out = {r.step: r.status for r in
           loads.monthly_close_run(spark, data, root, run_id="no-adjustments").collect()}
    assert out["refresh_adjustments"] == "ok"
    bad = {r.step: (r.rows, r.status) for r in
           loads.monthly_close_run(spark, f"{data}/missing", _folder()).collect()}
    assert bad["refresh_adjustments"] == (None, "failed")
    assert all(v == (None, "skipped") for k, v in bad.items() if k != "refresh_adjustments")
