"""The finished balance sheet and the mapping sheet's headings, worked by hand.

All accounts, amounts and headings here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from ledgerloom.operators import mapping as M
from ledgerloom.operators import statements as ST

FACT = "account_id long, period_start date, net decimal(19,2), source string"
CLASSES = ("account_id long, from_pnl boolean, l1 string, l2 string, l3 string, "
           "order_l1 int, order_l2 int, order_l3 int")
PRESENTATION = "l1 string, l2 string, l3 string, order_l1 int, order_l2 int, order_l3 int"


def _sheet(spark, fact):
    classes = [(1, False, "Activos", "Cash", "Bank", 1, 1, 2), (2, False, "Activos", "Cash", "Till", 1, 1, 1),
               (3, False, "Pasivos", "Loans", "Bank", 2, 3, 4), (4, True, "Capital Contable", "Result", "Year", 3, 5, 6),
               (4, False, "Activos", "Cash", "Bank", 1, 1, 2), (9, False, "Activos", "Land", "Plots", 1, 8, 9)]
    closing = [("Capital Contable", "Resultados Acumulados", "Resultados Acumulados", 3, 7, 37),
               ("Pasivo+Capital", None, None, 98, 998, 9998), ("Diferencia de Balance", None, None, 99, 999, 9999)]
    rows = [(a, None if y is None else dt.date(y, m, 1), None if n is None else D(n), "ledger") for a, y, m, n in fact]
    sheet = ST.classified_balance_sheet(spark.createDataFrame(rows, FACT), spark.createDataFrame(classes, CLASSES),
                                        spark.createDataFrame(closing, PRESENTATION), 202606)
    return {(r.level, r.l1, r.l2, r.l3): (r.order_l1, r.order_l2, r.order_l3, r.balance) for r in sheet.collect()}


def test_subtotals_prior_results_and_closing_rows(spark):
    got = _sheet(spark, [(1, 2020, 1, 100), (1, 2026, 6, 20), (1, 2026, 7, 999), (1, None, None, 999), (2, 2026, 1, None),
                         (3, 2026, 1, -70), (4, 2025, 12, -30), (4, 2026, 1, -5), (8, 2026, 1, 999), (None, 2026, 1, 999)])
    assert got == {
        (1, "Activos", None, None): (1, None, None, D(85)),
        (2, "Activos", "Cash", None): (1, 1, None, D(85)),
        (3, "Activos", "Cash", "Bank"): (1, 1, 2, D(85)),  # account 4 is on two paths and counts on both
        (3, "Activos", "Cash", "Till"): (1, 1, 1, D(0)),
        (2, "Activos", "Land", None): (1, 8, None, D(0)),
        (3, "Activos", "Land", "Plots"): (1, 8, 9, D(0)),
        (1, "Pasivos", None, None): (2, None, None, D(70)),
        (2, "Pasivos", "Loans", None): (2, 3, None, D(70)),
        (3, "Pasivos", "Loans", "Bank"): (2, 3, 4, D(70)),
        (1, "Capital Contable", None, None): (3, None, None, D(35)),
        (2, "Capital Contable", "Result", None): (3, 5, None, D(5)),
        (3, "Capital Contable", "Result", "Year"): (3, 5, 6, D(5)),
        (2, "Capital Contable", "Resultados Acumulados", None): (3, 7, None, D(30)),
        (3, "Capital Contable", "Resultados Acumulados", "Resultados Acumulados"): (3, 7, 37, D(30)),
        (1, "Pasivo+Capital", None, None): (98, None, None, D(105)),
        (1, "Diferencia de Balance", None, None): (99, None, None, D(-20)),
    }


def test_headings_stay_without_movements(spark):
    got = _sheet(spark, [])
    assert len(got) == 16 and {v[3] for v in got.values()} == {D(0)}


def test_sheet_headings_against_the_dimension(spark):
    sheet = spark.createDataFrame(
        [("t", 5, "10 - same", "A", "B", "C"), ("t", 6, "10", "A", "B", "C "), ("t", 7, "20-two paths", "A", "B", "C"),
         ("t", 8, "10", None, "B", "C"), ("t", 9, "30-not classified", "A", "B", "C"), ("t", 10, "99-unknown", "A", "B", "C"), ("t", 11, None, None, None, None)],
        "source_id string, row_no long, account_label string, native_l1 string, native_l2 string, native_l3 string")
    catalog = spark.createDataFrame([(1, "10"), (2, "20"), (3, "30")], "account_id long, account_number string")
    paths = spark.createDataFrame([(1, "A", "B", "C"), (1, "A", "B", "C"), (2, "A", "B", "C"), (2, "A", "B", "D")],
                                  "account_id long, l1 string, l2 string, l3 string")
    got = M.sheet_against_dimension(sheet, catalog, paths).orderBy("row_no").collect()
    assert [(r.row_no, r.account_id, r.l3) for r in got] == [(6, 1, "C"), (7, 2, "D"), (8, 1, "C")]


def test_new_mapping_tab_moves_balances_between_headings(spark):
    movements = spark.createDataFrame(
        [(a, None if y is None else dt.date(y, m, 1), None if n is None else D(n))
         for a, y, m, n in [(1, 2025, 1, 100), (1, 2026, 6, 20), (1, 2026, 7, 999), (1, None, None, 999), (2, 2026, 1, 7), (3, 2026, 1, None)]],
        "account_id long, period_start date, net decimal(19,2)")
    columns = "account_id long, l1 string, l2 string, l3 string"
    now = spark.createDataFrame([(1, "A", "B", "C"), (2, "A", "B", "C"), (3, "A", "B", "C"), (None, "A", "B", "C")], columns)
    new = spark.createDataFrame([(1, "A", "B", ""), (2, "A", "B", "C"), (2, "A", "B", "C"), (3, "A", "B", None), (4, "A", "B", "C")], columns)
    got = {tuple(row) for row in ST.mapping_change_impact(movements, now, new, 202606).collect()}
    assert got == {
        (1, "A", "B", "C", 1, 0, D(120), D(-120)), (1, "A", "B", "", 0, 1, D(120), D(120)),
        (2, "A", "B", "C", 1, 2, D(7), D(7)), (3, "A", "B", "C", 1, 0, D(0), D(0)), (4, "A", "B", "C", 0, 1, D(0), D(0)),
    }
