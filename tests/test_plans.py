"""Physical plans: no Python UDFs, no cartesian products, filters at the scan."""

from __future__ import annotations

import pytest

from extract_checks import extract
from ledgerloom.plans import accounts, checks, hierarchies, ledger, statements

JOBS = [
    ledger.posted_ledger_lines, ledger.ledger_movements, ledger.net_by_account_month,
    ledger.ledger_reference_issues, ledger.lines_without_header, ledger.restatement_deltas,
    ledger.late_ledger_entries, statements.statement_detail, statements.balance_summary,
    statements.monthly_leaf_balances, statements.prior_year_carry,
    statements.comparative_balance, statements.income_statement,
    hierarchies.report_dimension, hierarchies.report_dimension_4,
    hierarchies.orphan_hierarchy_nodes, hierarchies.unmapped_accounts,
    accounts.resolve_flat_mapping, checks.stage_row_counts, checks.column_profile,
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf_or_cartesian_product(spark, job):
    plan = _plan(job(spark, extract("sf0.01")))
    for op in FORBIDDEN:
        assert op not in plan


def test_subsidiary_and_posting_filters_reach_the_scan(spark):
    plan = _plan(ledger.ledger_movements(spark, extract("sf0.01")))
    assert "EqualTo(subsidiary_id,2)" in plan
    assert "EqualTo(posting,T)" in plan


def test_memo_text_never_crosses_a_shuffle(spark):
    plan = _plan(ledger.ledger_movements(spark, extract("sf0.01")))
    for line in plan.splitlines():
        if "Exchange" in line:
            assert "memo#" not in line


def test_movements_do_not_read_memo_text(spark):
    plan = _plan(ledger.ledger_movements(spark, extract("sf0.01")))
    assert "memo" not in plan


def test_ledger_sides_shuffle_and_only_periods_are_broadcast(spark):
    plan = _plan(ledger.ledger_movements(spark, extract("sf0.01")))
    assert plan.count("SortMergeJoin") == 2
    assert "ShuffledHashJoin" not in plan
    assert plan.count("BroadcastExchange") == 1
    broadcast = plan[plan.index("BroadcastExchange"):]
    scan = next(line for line in broadcast.splitlines() if "FileScan" in line)
    assert "gl_periods" in scan


def test_only_needed_columns_are_read(spark):
    plan = _plan(statements.balance_summary(spark, extract("sf0.01")))
    assert "ReadSchema: struct<txn_id:bigint,line_id:bigint,amount:decimal(19,2)>" in plan
    assert "tran_type" not in plan and "tran_number" not in plan
