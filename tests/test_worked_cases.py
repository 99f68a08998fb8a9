"""Hand-worked cases: small ledgers, schedules and hierarchies with known results.

All rows here are made up for the tests: the accounts, amounts, series and
hierarchy names are invented to exercise one rule at a time.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import hierarchy as H
from ledgerloom.operators import ledger as L
from ledgerloom.operators import mapping as M
from ledgerloom.operators import schedule as S
from ledgerloom.operators import statements as ST
from ledgerloom.schemas import TABLES
from ledgerloom.spec import REPORT_2, ReportSpec

SCHEDULE = "source_id string, row_no bigint, year int, month int, series string, cumulative decimal(19,2)"
RULES = "series string, report_id bigint, asset_account_id bigint, contra_account_id bigint"


def day(y, m):
    return dt.date(y, m, 1)


@pytest.fixture(scope="module")
def fx1(spark):
    rows = [("t", 2, 2024, 2, "lease", D(150)), ("t", 3, 2023, 12, "lease", D(100)),
            ("t", 4, 2024, 3, "lease", D(130)), ("t", 5, 2024, 3, "other", D(999)),
            ("t", 6, 2024, 10, "lease", D(130))]
    sched = spark.createDataFrame(rows, SCHEDULE)
    rules = spark.createDataFrame([("lease", 2, 276000, 276001)], RULES)
    return S.post_double_entry(S.cumulative_to_movements(sched), rules)


def test_postings_negate_the_asset_leg(fx1):
    got = sorted((r.period_start, r.account_id, r.amount, r.report_id, r.note)
                 for r in fx1.collect())
    want = []
    for d, asset in [(day(2023, 12), -100), (day(2024, 2), -50), (day(2024, 3), 20),
                     (day(2024, 10), 0)]:
        want += [(d, 276000, D(asset), 2, None), (d, 276001, D(-asset), 2, None)]
    assert got == sorted(want)


def test_postings_balance_per_report_and_month(fx1):
    checks = S.postings_balance_check(fx1).collect()
    assert len(checks) == 4 and all(r.balanced and r.legs == 2 for r in checks)


def _movements(spark, balances, months=None):
    months = months or [(2024, m) for m in range(1, len(balances) + 1)]
    rows = [("t", i + 2, y, m, "s", None if b is None else D(b))
            for i, ((y, m), b) in enumerate(zip(months, balances))]
    out = S.cumulative_to_movements(spark.createDataFrame(rows, SCHEDULE))
    return [r.movement for r in out.orderBy("row_no").collect()]


def test_missing_balance_posts_the_next_balance_whole(spark):
    assert _movements(spark, [100, None, 130, 150]) == [D(100), None, D(130), D(20)]


def test_repeated_month_is_its_own_row(spark):
    got = _movements(spark, [100, 120, 150], [(2024, 1), (2024, 1), (2024, 2)])
    assert got == [D(100), D(20), D(30)]


def test_previous_row_not_previous_month(spark):
    got = _movements(spark, [100, 130, 125], [(2023, 11), (2024, 1), (2024, 9)])
    assert got == [D(100), D(30), D(-5)]


def test_grid_typing_and_quarantine(spark):
    grid = spark.createDataFrame([
        ("tab", 1, ["any", "header", "text", "here"]),
        ("tab", 2, ["2024", "1", "s", " 100.50 "]),
        ("tab", 3, ["2024.0", "2", "s"]),
        ("tab", 4, ["2024", "13", "s", "1"]),
        ("tab", 5, ["2024", "3", "s", "abc"]),
        ("tab", 6, ["", "3", "s", "1"]),
        ("tab", 7, ["2024", "4", "s ", "1,200.5"]),
        ("tab", 8, ["2024", " 5\t", "s", ""]),
    ], TABLES["schedule_sheet"])
    rows = {r.row_no: r for r in S.schedule_rows(grid).collect()}
    assert sorted(rows) == [2, 3, 8]
    assert rows[2].cumulative == D("100.50") and rows[3].cumulative is None
    assert rows[3].year == 2024 and rows[8].month == 5
    bad = {r.row_no: r.reason for r in S.schedule_quarantine(grid).collect()}
    assert sorted(bad) == [4, 5, 6, 7]
    assert "month" in bad[4] and "cumulative" in bad[5] and "year" in bad[6]


LEVELS = [
    (2, 1, None, 1, 1, "Activos"), (2, 2, None, 1, 2, "Pasivos"),
    (2, 3, None, 1, 5, "Capital Contable"), (2, 10, 1, 2, 1, "Current"),
    (2, 11, 1, 2, 2, "Fixed"), (2, 12, 1, 2, 3, "Childless"), (2, 20, 2, 2, 1, "Short term"),
    (2, 30, 3, 2, 1, "Results"), (2, 90, 10, 3, 1, "Cash"), (2, 91, 10, 3, 2, "Unused"),
    (2, 95, 11, 3, 1, "Vehicles"), (2, 93, 11, 3, 2, "Right of use"),
    (2, 100, 20, 3, 1, "Payables"), (2, 129, 30, 3, 1, "Year result"),
    (2, 199, 77, 3, 1, "Orphan"), (4, 10, 1, 2, 1, "Decoy"),
]


@pytest.fixture(scope="module")
def levels(spark):
    return spark.createDataFrame(LEVELS, TABLES["report_levels"])


def test_flatten_orders(levels):
    got = [(r.leaf_id, r.order_l1, r.order_l2, r.order_l3) for r in
           H.flatten_hierarchy(levels, 2, 3).orderBy("order_l3").collect()]
    assert got == [(90, 1, 1, 1), (91, 1, 1, 2), (95, 1, 2, 3), (93, 1, 2, 4),
                   (100, 2, 3, 5), (129, 5, 4, 6)]


def test_flatten_ties_interleave_by_position(spark):
    rows = [r if r[1] != 11 else (2, 11, 1, 2, 1, "Fixed") for r in LEVELS]
    flat = H.flatten_hierarchy(spark.createDataFrame(rows, TABLES["report_levels"]), 2, 3)
    got = [r.leaf_id for r in flat.orderBy("order_l3").collect()]
    assert got[:4] == [90, 95, 91, 93]
    assert {r.leaf_id: r.order_l2 for r in flat.collect()}[95] == 2


def test_paths_any_depth_agree_with_flatten(levels):
    paths = {(r.report_id, r.node_id): r for r in H.hierarchy_paths(levels).collect()}
    for leaf in H.flatten_hierarchy(levels, 2, 3).collect():
        p = paths[(2, leaf.leaf_id)]
        assert p.complete and p.path == [leaf.l1, leaf.l2, leaf.l3] and p.steps == 2
    assert not paths[(2, 199)].complete and paths[(2, 199)].path == ["Orphan"]
    assert not paths[(4, 10)].complete


def test_paths_stop_at_a_cycle(spark):
    rows = [(7, 1, 2, 1, 1, "a"), (7, 2, 1, 1, 1, "b")]
    got = H.hierarchy_paths(spark.createDataFrame(rows, TABLES["report_levels"])).collect()
    assert all(not r.complete and r.steps == 1 for r in got)


def test_orphan_nodes(levels):
    got = {(r.report_id, r.node_id, r.issue) for r in H.orphan_hierarchy_nodes(levels).collect()}
    assert (2, 199, "missing_parent") in got and (2, 199, "short_branch") in got
    assert (2, 12, "childless") in got and (4, 10, "missing_parent") in got
    assert (2, 90, "short_branch") not in got


ACCOUNTS = [(1, "1000", "Bank", "F", "Bank"), (2, "1540", "Fleet", "F", "FixedAsset"),
            (3, "2000", "Vendors", "F", "AcctPay"), (4, "4000", "Sales", "F", "Income"),
            (5, "9000", "Misc", "F", "Expense"), (6, None, "No number", "F", "Expense"),
            (623, "1000", "Excluded", "F", "Bank")]
MAPPING = [(1, 2, 90), (2, 2, 95), (3, 2, 100), (4, 3, 500), (5, 2, 199), (6, 2, 90), (7, 2, 90)]


@pytest.fixture(scope="module")
def accounts(spark):
    return spark.createDataFrame(ACCOUNTS, TABLES["gl_accounts"])


@pytest.fixture(scope="module")
def mapping(spark):
    return spark.createDataFrame(MAPPING, TABLES["report_mapping"])


def test_dimension_rows(accounts, levels, mapping):
    dim = H.report_dimension(accounts, levels, mapping, REPORT_2).collect()
    assert len(dim) == 10
    leaf_of = sorted((r.account_id, r.l3) for r in dim
                     if r.account_id not in (99989, 99990, 99991))
    assert leaf_of == [(1, "Cash"), (2, "Vehicles"), (3, "Payables"), (4, "Year result"),
                       (6, "Cash"), (276000, "Vehicles"), (276001, "Right of use")]
    labels = {r.account_id: r.account_label for r in dim}
    assert labels[1] == "1000-Bank" and labels[6] is None


def test_double_mapping_repeats_the_account(spark, accounts, levels):
    mapping = spark.createDataFrame(MAPPING + [(4, 2, 90)], TABLES["report_mapping"])
    dim = H.report_dimension(accounts, levels, mapping, REPORT_2)
    assert dim.filter("account_id = 4").count() == 2
    twice = H.accounts_mapped_twice([(2, dim.filter("account_id < 99989 or account_id > 99991"), 3)]).collect()
    assert [(r.account_id, r.rows, r.leaves) for r in twice] == [(4, 2, ["Cash", "Year result"])]


@pytest.fixture(scope="module")
def ledger(spark):
    periods = spark.createDataFrame(
        [(1, "Dec 2023", day(2023, 12)), (2, "Feb 2024", day(2024, 2)),
         (3, "Mar 2024", day(2024, 3))], TABLES["gl_periods"])
    ts = dt.datetime(2024, 1, 5)
    txns = spark.createDataFrame(
        [(t, p, post, "Journal", f"J{t}", dt.date(2024, 1, 1), ts)
         for t, p, post in [(1, 1, "T"), (2, 2, "T"), (3, 3, "T"), (4, 2, "F"), (5, 1, "T")]],
        TABLES["gl_transactions"])
    spec = [(1, 1, 2, 2, [500]), (1, 2, 3, 2, [-500]), (2, 1, 1, 2, [200, 100]),
            (2, 2, 4, 2, [-300]), (2, 3, 5, 2, []), (3, 1, 3, 2, [80]), (3, 2, 1, 2, [-80]),
            (3, 3, 1, 1, [7]), (4, 1, 1, 2, [999]), (5, 1, 1, 2, [40]), (5, 2, 4, 2, [-40]),
            (9, 1, 1, 2, [11])]
    lines = spark.createDataFrame([(t, ln, a, s, None) for t, ln, a, s, _ in spec]
                                  + [(1, 1, 2, 2, None)], TABLES["gl_lines"])
    amounts = spark.createDataFrame([(t, ln, D(x)) for t, ln, _, _, xs in spec for x in xs],
                                    TABLES["gl_amounts"])
    return lines, txns, amounts, periods


def test_ledger_movements(ledger):
    got = {(r.period_start, r.account_id): r.net for r in L.ledger_movements(*ledger).collect()}
    assert got == {(day(2023, 12), 1): D(40), (day(2023, 12), 2): D(500),
                   (day(2023, 12), 3): D(-500), (day(2023, 12), 4): D(-40),
                   (day(2024, 2), 1): D(300), (day(2024, 2), 4): D(-300),
                   (day(2024, 2), 5): None, (day(2024, 3), 1): D(-80),
                   (day(2024, 3), 3): D(80)}


def test_posted_lines_count_each_amount_row(ledger, accounts):
    rows = L.posted_ledger_lines(*ledger, accounts).filter("txn_id = 2").collect()
    assert sorted((r.line_id, r.amount) for r in rows) == [
        (1, D(100)), (1, D(200)), (2, D(-300)), (3, None)]


def test_lines_without_header(ledger):
    lines, txns, amounts, _ = ledger
    got = L.lines_without_header(lines, txns, amounts).collect()
    assert [(r.txn_id, r.amount_total) for r in got] == [(9, D(11))]


SHEET = [(5, "1000 - Bank", "1", "n", "n", "n", "Assets", "Current", "Cash"),
         (6, "1540-Fleet-cars", "1", "n", "n", "n", "Assets", "Fixed", "Vehicles"),
         (7, " 2000 ", "1", "n", "n", "n", "Liabilities", "Short term", None),
         (8, "9000 - Misc", "1", "n", "n", "n", "Other", "Other", "Other"),
         (9, "7777 - Ghost", "1", "n", "n", "n", "Other", "Other", "Ghost")]
SHEET_SCHEMA = ("row_no bigint, account_label string, total string, native_l1 string, "
                "native_l2 string, native_l3 string, l1 string, l2 string, l3 string")


def test_balance_summary(spark, ledger, accounts):
    sheet = spark.createDataFrame(SHEET, SHEET_SCHEMA)
    resolved = M.resolve_flat_mapping(sheet, M.account_catalog(accounts))
    by_month = L.net_by_account_month(*ledger, accounts, resolved.select("account_id"))
    got = [(r.l3, r.net) for r in ST.balance_summary(by_month, resolved, 202402).collect()]
    assert got == [("Cash", D(340)), ("Vehicles", D(500)), ("Other", D(0))]
    unresolved = [r.account_label for r in M.unresolved_mapping_labels(resolved).collect()]
    assert unresolved == ["7777 - Ghost"]


def test_account_numbers_from_labels(spark):
    rows = [(1, "1000 - Bank"), (2, "1540-Fleet-cars"), (3, " 2000 "), (4, "Bank"),
            (5, "1234 – En dash"), (6, "\t1100 -x"), (7, ""), (8, None)]
    sheet = spark.createDataFrame(rows, "row_no bigint, account_label string")
    got = {r.row_no: r.account_number for r in M.with_account_numbers(sheet).collect()}
    assert got == {1: "1000", 2: "1540", 3: "2000", 4: "Bank", 5: "1234 – En dash",
                   6: "1100", 7: "", 8: None}


@pytest.fixture(scope="module")
def detail(spark, fx1, ledger, accounts, levels, mapping):
    spec = ReportSpec(**{**REPORT_2.__dict__, "presentation_rows": ()})
    dim = H.report_dimension(accounts, levels, mapping, spec)
    adj = ST.adjustments_as_movements(fx1)
    fact = ST.ledger_with_adjustments(L.ledger_movements(*ledger), adj)
    return ST.statement_detail(fact, dim, spec)


def test_statement_detail(detail):
    rows = detail.collect()
    assert len(rows) == 17
    assert {r.label_l1 for r in rows if r.account_id == 4} == {"5.Capital Contable"}
    assert all(r.l1 is None and r.label_l1 is None for r in rows if r.account_id == 5)


def test_statement_balances(detail):
    got = {r.l3: r.balance for r in
           ST.statement_balance_as_of(detail, 202402, ("l1", "l2", "l3")).collect()}
    assert got == {"Cash": D(340), "Vehicles": D(350), "Right of use": D(150),
                   "Payables": D(500), "Year result": D(340), None: None}
    totals = ST.balance_check_totals(detail, 202402).first()
    assert (totals.assets, totals.liabilities_plus_equity, totals.difference) == (
        D(840), D(840), D(0))


def test_prior_year_carry(detail, mapping):
    r = ST.prior_year_carry(detail, mapping, 202402).first()
    assert (r.carry, r.current) == (D(40), D(300))


def test_monthly_leaf_balances_close_at_statement_balance(detail):
    levels = ("l1", "l2", "l3")
    monthly = ST.monthly_leaf_balances(detail, levels)
    last = monthly.agg(F.max("year_month")).first()[0]
    closing = {r.l3: r.closing for r in monthly.filter(F.col("year_month") == last).collect()}
    balance = {r.l3: r.balance for r in ST.statement_balance_as_of(detail, last, levels)
               .filter("l1 is not null").collect()}
    assert closing == balance
    cash = [r.year_month for r in monthly.filter("l3 = 'Cash'").orderBy("year_month").collect()]
    assert cash == [202312, 202401, 202402, 202403, 202404, 202405, 202406, 202407,
                    202408, 202409, 202410]


def test_series_without_rule_lists_misses_and_near_rules(spark):
    rows = [("t", 2, 2024, 1, "lease", D(1)), ("t", 3, 2024, 2, "lease", D(2)),
            ("t", 4, 2024, 1, "bonus", D(5)), ("t", 5, 2024, 2, "bonus", D(6)),
            ("t", 6, 2024, 3, "bonus", D(7)), ("t", 7, 2024, 1, "\tfleet", D(1)),
            ("t", 8, 2024, 1, None, D(3)), ("t", 9, 2024, 1, "ruled", D(4))]
    rules = [("ruled", 2, 1, 2), ("lease ", 2, 1, 2), ("lease ", 2, 1, 2),
             ("fleet", 2, 1, 2), ("no sheet", 2, 1, 2)]
    got = S.series_without_rule(spark.createDataFrame(rows, SCHEDULE),
                                spark.createDataFrame(rules, RULES))
    assert sorted(got.collect(), key=lambda r: str(r.series)) == sorted([
        ("lease", 2, "lease "), ("bonus", 3, None), ("\tfleet", 1, "fleet"),
        (None, 1, None)], key=lambda r: str(r[0]))


def test_trial_balance_splits_debits_and_credits(spark):
    ts = dt.datetime(2024, 1, 5)
    periods = spark.createDataFrame(
        [(1, "Jan 2024", day(2024, 1)), (2, "Feb 2024", day(2024, 2)),
         (3, "Jul 2026", day(2026, 7))], TABLES["gl_periods"])
    headers = spark.createDataFrame(
        [(10, 1, "T", "Journal", "J1", day(2024, 1), ts),
         (11, 2, "T", "Journal", "J2", day(2024, 2), ts),
         (12, 1, "F", "Journal", "J3", day(2024, 1), ts),   # not posted
         (13, 3, "T", "Journal", "J4", day(2026, 7), ts),   # after the cut-off
         (14, 99, "T", "Journal", "J5", day(2024, 1), ts)],  # unknown period
        TABLES["gl_transactions"])
    lines = spark.createDataFrame(
        [(10, 0, 100, 1, "a"), (10, 1, 200, 2, None), (10, 1, 200, 2, None),  # a repeat
         (11, 0, 100, 2, "b"), (11, 1, 300, 1, "c"), (11, 2, None, 1, None),
         (12, 0, 100, 1, None), (13, 0, 100, 1, None), (14, 0, 100, 1, None),
         (15, 0, 100, 1, None)],                                 # no header
        TABLES["gl_lines"])
    amounts = spark.createDataFrame(
        [(10, 0, D("50.00")), (10, 1, D("-50.00")), (11, 0, D("-20.00")),
         (11, 0, D("5.00")), (11, 2, D("7.00")), (11, 2, None), (12, 0, D(1)),
         (13, 0, D(1)), (14, 0, D(1)), (15, 0, D(1))], TABLES["gl_amounts"])
    accounts = spark.createDataFrame(
        [(100, "1000", "Cash", "F", "Bank"), (200, "2000", "Payables", "F", "AcctPay")],
        TABLES["gl_accounts"])
    got = L.trial_balance(lines, headers, amounts, periods, accounts, 202606)
    assert sorted(got.collect(), key=lambda r: str(r.account_id)) == sorted([
        (100, "1000", D("55.00"), D("20.00"), D("35.00")),
        (200, "2000", D("0.00"), D("50.00"), D("-50.00")),
        (300, None, D("0.00"), D("0.00"), D("0.00")),
        (None, None, D("7.00"), D("0.00"), D("7.00"))], key=lambda r: str(r[0]))
    only_2 = L.trial_balance(lines, headers, amounts, periods, accounts, 202606, 2)
    assert sorted(r.account_id for r in only_2.collect()) == [100, 200]


def test_stale_adjustments_is_a_bag_difference(spark):
    fresh = spark.createDataFrame(
        [(2, day(2024, 1), 276000, D("-10.00"), None),
         (2, day(2024, 1), 276001, D("10.00"), None),
         (2, day(2024, 2), 276000, D("-5.00"), None),
         (2, day(2024, 2), 276000, D("-5.00"), None)],
        "report_id bigint, period_start date, account_id bigint, amount decimal(19,2), note string")
    stored = spark.createDataFrame(
        [(2, day(2024, 1), 276000, -10.004, None),      # rounds to the fresh row
         (2, day(2024, 1), 276001, 10.0, "kept by hand"),  # notes are not compared
         (2, day(2024, 2), 276000, -5.0, None),          # one of two copies
         (4, day(2023, 12), 276000, 1.0, None),          # another report's row
         (None, None, None, None, None)],
        "report_id bigint, period_start date, account_id bigint, amount double, note string")
    got = S.stale_adjustments(fresh, stored).collect()
    assert sorted(got, key=str) == sorted([
        (2, day(2024, 2), 276000, D("-5.00"), "fresh_only", 1),
        (4, day(2023, 12), 276000, D("1.00"), "stored_only", 1),
        (None, None, None, None, "stored_only", 1)], key=str)


def test_income_statement_windows_and_mapping(spark):
    fact = spark.createDataFrame([
        (1, dt.date(2026, 2, 1), D("5.00"), "ledger"),
        (1, dt.date(2025, 3, 1), D("2.00"), "ledger"),
        (1, dt.date(2025, 9, 1), D("100.00"), "ledger"),   # between the windows
        (1, dt.date(2026, 7, 1), D("50.00"), "ledger"),    # after the cut-off
        (2, dt.date(2026, 6, 1), None, "ledger"),          # only a NULL amount
        (3, dt.date(2026, 1, 1), D("7.00"), "ledger"),     # mapped in another report
        (4, dt.date(2026, 1, 1), D("9.00"), "ledger"),     # not mapped
        (None, dt.date(2026, 1, 1), D("11.00"), "ledger"),
        (5, dt.date(2025, 9, 1), D("13.00"), "adjustment"),
    ], "account_id bigint, period_start date, net decimal(19,2), source string")
    leaves = spark.createDataFrame([
        (3, 10, "Income", "Sales", "Goods", 1, 1, 1),
        (3, 11, "Income", "Sales", "Services", 1, 1, 2),
    ], "report_id bigint, leaf_id bigint, l1 string, l2 string, l3 string, "
       "order_l1 int, order_l2 int, order_l3 int")
    mapping = spark.createDataFrame([
        (1, 3, 10), (2, 3, 10), (3, 2, 10), (5, 3, 11), (None, 3, 11),
    ], "account_id bigint, report_id bigint, leaf_id bigint")
    rows = ST.income_statement(fact, leaves, mapping, report_id=3, as_of=202606).collect()
    assert [(r.leaf_id, r.l3, r.prior_ytd, r.ytd, r.change) for r in rows] == [
        (10, "Goods", D("2.00"), D("5.00"), D("3.00"))]
