"""Cash flows and repeated bookings, worked by hand.

All transactions and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal as D

from ledgerloom.operators import reconciliation as R
from ledgerloom.operators import statements as ST


def test_cash_flows_by_purpose(spark):
    jan, feb = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
    rows = [(1, 10, jan, 100), (1, 20, jan, -60), (1, 30, jan, -45),  # 5 too little
            (2, 10, jan, -7), (2, 99, jan, 7), (3, 20, jan, 500), (3, 30, jan, -500),  # 3 moves no cash
            (4, 10, feb, None), (4, 40, feb, 0), (5, 10, None, 9), (5, None, None, -9), (6, 10, feb, 3), (6, 10, feb, -3)]
    posted = spark.createDataFrame([(t, a, p, None if v is None else D(v)) for t, a, p, v in rows],
                                   "txn_id long, account_id long, period_start date, amount decimal(29,2)")
    accounts = spark.createDataFrame([(10, "Bank"), (20, "Income"), (30, "Equity"), (40, "FixedAsset")], "account_id long, account_type string")
    got = {tuple(r)[:3]: r.cash_flow for r in ST.cash_flow_statement(posted, accounts).collect()}
    assert got == {(jan, "operating", "Income"): 60, (jan, "financing", "Equity"): 45, (jan, "unclassified", None): -7, (jan, "imbalance", None): -5,
                   (feb, "investing", "FixedAsset"): 0, (feb, "imbalance", None): 0, (None, "unclassified", None): 9, (None, "imbalance", None): 0}
    assert ST.cash_flow_statement(posted.limit(0), accounts).count() == 0


def test_repeated_bookings(spark):
    sale, swapped = [(1, 2, 50), (3, 2, -50)], [(3, 2, -50), (1, 2, 50), (7, 2, 0)]
    entries = {  # type, day of March, posted, lines
        10: ("Sale", 1, "T", sale), 11: ("Sale", 1, "T", swapped), 12: ("Sale", 8, "T", sale), 13: ("Sale", 16, "T", sale),
        14: ("Bill", 1, "T", sale), 15: ("Sale", 2, "F", sale), 16: ("Sale", 1, "T", [*sale, *sale]),
        17: ("Sale", 1, "T", [(1, None, 5)]), 18: ("Sale", 1, "T", [(None, 1, 5)]), 19: ("Sale", 3, "T", [(None, 1, 5)]),
        20: ("Sale", 1, "T", [(1, 2, 0)]), 21: ("Sale", 1, "T", [(1, 2, 0)]), 9: ("Sale", 8, "T", sale)}
    lines = [(t, i, a, s, "memo") for t, e in entries.items() for i, (a, s, _) in enumerate(e[3])]
    amounts = [(t, i, D(v)) for t, e in entries.items() for i, (_, _, v) in enumerate(e[3])]
    headers = [(t, kind, f"no {t}", dt.date(2026, 3, day), posted) for t, (kind, day, posted, _) in entries.items()]
    found = R.transactions_entered_twice(
        spark.createDataFrame([*lines, lines[0]], "txn_id long, line_id long, account_id long, subsidiary_id long, memo string"),
        spark.createDataFrame(headers, "txn_id long, tran_type string, tran_number string, tran_date date, posting string"),
        spark.createDataFrame(amounts, "txn_id long, line_id long, amount decimal(19,2)"), days=7)
    assert sorted((r.txn_id, r.earlier_txn_id, r.days_apart, r.lines, r.total) for r in found.collect()) == [
        (9, 11, 7, 2, 50), (11, 10, 0, 2, 50), (12, 9, 0, 2, 50), (19, 18, 2, 1, 5)]


def test_tasks_that_sum_lines_grow_with_the_ledger(spark, tmp_path, monkeypatch):
    tables = {"lines": "id AS txn_id, 1L AS line_id, id AS account_id, 1L AS subsidiary_id, 'memo' AS memo",
              "headers": "id AS txn_id, 'Sale' AS tran_type, 'no' AS tran_number, DATE'2026-03-01' AS tran_date, 'T' AS posting",
              "amounts": "id AS txn_id, 1L AS line_id, CAST(5 AS DECIMAL(19,2)) AS amount"}
    for name, columns in tables.items():
        spark.range(1000).selectExpr(*columns.split(", ")).write.parquet(f"{tmp_path}/{name}")
    monkeypatch.setattr(R, "LEDGER_BYTES_PER_TASK", 200)
    found = R.transactions_entered_twice(*[spark.read.parquet(f"{tmp_path}/{name}") for name in tables], days=7)
    above, tasks, below = re.split(r"hashpartitioning\(txn_id#\d+L, (\d+)\), REPARTITION_BY_NUM", found._jdf.queryExecution().executedPlan().toString())
    assert int(tasks) > spark.sparkContext.defaultParallelism
    assert "Aggregate" in above and "Aggregate" not in below
