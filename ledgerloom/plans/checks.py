"""Whole-table data checks: profiles, spot-check samples and stage counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import hierarchy as H
from ledgerloom.operators import ledger as L
from ledgerloom.operators import profile as P
from ledgerloom.operators import schedule as S
from ledgerloom.operators import statements as ST
from ledgerloom.plans.ledger import SUBSIDIARY, ledger_movements
from ledgerloom.sources.tables import Tables
from ledgerloom.spec import REPORT_4


def column_profile(spark: SparkSession, data_dir: str,
                   table: str = "gl_accounts") -> DataFrame:
    """Exact profile of every column of one table."""
    return P.column_profile(getattr(Tables(spark, data_dir), table))


def approx_column_profile(spark: SparkSession, data_dir: str,
                          table: str = "gl_lines") -> DataFrame:
    """Profile of one large table with estimated distinct counts."""
    return P.approx_column_profile(getattr(Tables(spark, data_dir), table))


def audit_sample(spark: SparkSession, data_dir: str, n: int = 5,
                 seed: int | None = None) -> DataFrame:
    """``n`` random rows of the ledger movements for a spot check."""
    return P.audit_sample(ledger_movements(spark, data_dir), n, seed)


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of every stage of the adjustment load and the statement.

    Each stage is built once and fed to the stages after it, so the counts
    run as one plan in which shared scans and shuffles are computed once.
    """
    t = Tables(spark, data_dir)
    rows = S.schedule_rows(t.schedule_sheet)
    movements = S.cumulative_to_movements(rows)
    postings = S.post_double_entry(movements, t.adjustment_rules)
    ledger = L.ledger_movements(t.gl_lines, t.gl_transactions, t.gl_amounts,
                                t.gl_periods, SUBSIDIARY)
    adjustments = ST.adjustments_as_movements(t.stored_adjustments)
    fact = ST.ledger_with_adjustments(ledger, adjustments)
    dimension = H.report_dimension(t.gl_accounts, t.report_levels, t.report_mapping,
                                   REPORT_4)
    stages = [
        ("schedule_rows", rows),
        ("schedule_quarantine", S.schedule_quarantine(t.schedule_sheet)),
        ("movements", movements),
        ("postings", postings),
        ("ledger_movements", ledger),
        ("adjustments", adjustments),
        ("fact", fact),
        ("dimension", dimension),
        ("detail", ST.statement_detail(fact, dimension, REPORT_4)),
    ]
    return P.stage_counts(stages)
