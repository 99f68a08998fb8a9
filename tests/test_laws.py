"""Laws that hold for any input, checked on generated schedules and ledgers.

Every generated row is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from extract_checks import bag, extract
from ledgerloom.operators import ledger as L
from ledgerloom.operators import profile as P
from ledgerloom.operators import schedule as S
from ledgerloom.operators import statements as ST
from ledgerloom.plans import accounts as account_jobs
from ledgerloom.plans import ledger as ledger_jobs
from ledgerloom.plans import statements as statement_jobs
from ledgerloom.sources.tables import Tables
from ledgerloom.spec import AS_OF

SCHEDULE = "source_id string, row_no bigint, year int, month int, series string, cumulative decimal(19,2)"
RULES = "series string, report_id bigint, asset_account_id bigint, contra_account_id bigint"

month = st.tuples(st.integers(2019, 2026), st.integers(1, 12))
row = st.tuples(st.sampled_from(["a", "b", "c"]), month,
                st.integers(-10 ** 6, 10 ** 6).map(lambda c: D(c) / 100))
SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _schedule(spark, rows):
    data = [("t", i + 2, y, m, s, c) for i, (s, (y, m), c) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEDULE)


@SETTINGS
@given(st.lists(row, min_size=1, max_size=30))
def test_running_sum_of_movements_restores_the_schedule(spark, rows):
    assert S.movement_roundtrip_check(_schedule(spark, rows)).count() == 0


@SETTINGS
@given(st.lists(row, min_size=1, max_size=30))
def test_postings_net_to_zero(spark, rows):
    rules = spark.createDataFrame([("a", 2, 1, 2), ("b", 4, 3, 4), ("b", 2, 5, 6)], RULES)
    posts = S.post_double_entry(S.cumulative_to_movements(_schedule(spark, rows)), rules)
    assert all(r.balanced for r in S.postings_balance_check(posts).collect())
    matched = sum(1 for s, _, _ in rows if s == "a") + 2 * sum(1 for s, _, _ in rows if s == "b")
    assert posts.count() == 2 * matched


@SETTINGS
@given(st.lists(row, min_size=1, max_size=30), st.integers(1, 7))
def test_movements_do_not_depend_on_partitioning(spark, rows, parts):
    sched = _schedule(spark, rows)
    a = bag(S.cumulative_to_movements(sched).collect())
    b = bag(S.cumulative_to_movements(sched.repartition(parts)).collect())
    assert a == b


def test_ledger_as_known_after_every_entry_is_the_ledger(spark):
    data = extract("sf0.01")
    late = "2100-01-01 00:00:00"
    a = bag(ledger_jobs.ledger_as_known_at(spark, data, late).collect())
    assert a == bag(ledger_jobs.ledger_movements(spark, data).collect())


def test_movements_do_not_depend_on_input_partitioning(spark):
    t = Tables(spark, extract("odd"))
    a = bag(L.ledger_movements(t.gl_lines, t.gl_transactions, t.gl_amounts,
                               t.gl_periods).collect())
    b = bag(L.ledger_movements(t.gl_lines.repartition(5), t.gl_transactions.repartition(3),
                               t.gl_amounts.repartition(7), t.gl_periods).collect())
    assert a == b


def test_audit_sample_is_repeatable_and_drawn_from_the_input(spark):
    moves = ledger_jobs.ledger_movements(spark, extract("sf0.01"))
    first = bag(P.audit_sample(moves, 5, seed=7).collect())
    assert len(first) == 5
    assert first == bag(P.audit_sample(moves.repartition(3), 5, seed=7).collect())
    every = set(bag(moves.collect()))
    assert all(r in every for r in first)
    assert P.audit_sample(moves.limit(3), 5).count() == 3


def test_approximate_profile_is_close_and_exact_when_small(spark):
    lines = Tables(spark, extract("sf0.01")).gl_lines
    exact = {r.column: r for r in P.column_profile(lines).collect()}
    approx = {r.column: r for r in P.approx_column_profile(lines).collect()}
    for name, e in exact.items():
        a = approx[name]
        assert (a.rows, a.non_null, a.nulls) == (e.rows, e.non_null, e.nulls)
        if e.distinct < 1000:
            assert a.distinct == e.distinct
        else:
            assert abs(a.distinct - e.distinct) <= 0.05 * e.distinct


def test_restatement_deltas_add_up_to_the_later_ledger(spark):
    data = extract("sf0.01")
    earlier, later = "2024-01-01 00:00:00", "2025-01-01 00:00:00"
    deltas = ledger_jobs.restatement_deltas(spark, data, earlier, later)
    total_delta = deltas.agg(F.sum("delta")).first()[0] or 0
    before = ledger_jobs.ledger_as_known_at(spark, data, earlier).agg(F.sum("net")).first()[0]
    after = ledger_jobs.ledger_as_known_at(spark, data, later).agg(F.sum("net")).first()[0]
    assert after - before == total_delta


def test_late_entries_are_late(spark):
    rows = ledger_jobs.late_ledger_entries(spark, extract("sf0.01")).collect()
    assert rows and all(r.days_late >= 0 for r in rows)
    for r in rows:
        nxt = (r.period_start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        assert r.created_at >= dt.datetime.combine(nxt, dt.time())


def test_subsidiary_movements_restrict_to_ledger_movements(spark):
    path = extract("odd")
    every = ledger_jobs.subsidiary_movements(spark, path)
    for sub in (2, 3):
        one = (every.filter(F.col("subsidiary_id") == sub)
               .select("account_id", "period_start", "net"))
        assert bag(one.collect()) == bag(
            ledger_jobs.ledger_movements(spark, path, subsidiary_id=sub).collect())


def test_trial_balance_nets_equal_summed_movements(spark):
    path = extract("odd")
    tb = ledger_jobs.trial_balance(spark, path, as_of=202606, subsidiary_id=2)
    moves = (ledger_jobs.ledger_movements(spark, path)
             .filter((F.year("period_start") * 100 + F.month("period_start")) <= 202606)
             .groupBy("account_id").agg(F.coalesce(F.sum("net"), F.lit(0)).alias("net")))
    assert bag(tb.select("account_id", "net").collect()) == bag(moves.collect())


def test_comparative_balance_matches_balances_at_both_dates(spark):
    path = extract("odd")
    comp = statement_jobs.comparative_balance(spark, path, as_of=202606).collect()

    def as_of(ym):
        rows = statement_jobs.statement_balance_as_of(spark, path, as_of=ym).collect()
        return {(r.l1, r.l2, r.l3, r.l4): r.balance or 0 for r in rows}

    now, then = as_of(202606), as_of(202512)
    assert {(r.l1, r.l2, r.l3, r.l4) for r in comp} == set(now)
    for r in comp:
        key = (r.l1, r.l2, r.l3, r.l4)
        assert r.balance == now[key]
        assert r.prior_balance == then.get(key, 0)
        assert r.change == r.balance - r.prior_balance


def test_mapping_changes_explain_the_summary_under_the_new_sheet(spark):
    path = extract("sf0.01")
    t = Tables(spark, path)

    def summary(resolved):
        # The summary reads only the accounts that its own sheet lists.
        by_month = L.net_by_account_month(t.gl_lines, t.gl_transactions, t.gl_amounts, t.gl_periods,
                                          t.gl_accounts, resolved.select("account_id"), ledger_jobs.SUBSIDIARY)
        return {(r.l1, r.l2, r.l3): r.net for r in ST.balance_summary(by_month, resolved, AS_OF).collect()}

    now, new = summary(account_jobs.resolve_flat_mapping(spark, path)), summary(account_jobs.resolve_new_mapping(spark, path))
    moved = {}
    for r in statement_jobs.mapping_change_impact(spark, path).collect():
        moved[r.l1, r.l2, r.l3] = moved.get((r.l1, r.l2, r.l3), 0) + r.change
    assert any(moved.values())
    assert {k: v for k, v in moved.items() if v} == {
        k: d for k in now.keys() | new.keys() if (d := new.get(k, 0) - now.get(k, 0))}
