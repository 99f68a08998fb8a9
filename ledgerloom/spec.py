"""Report parameters.

The balance-sheet reports differ only in these values; every operator takes
them as arguments instead of embedding them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Top-level headings whose amounts are shown with the sign flipped on the
# statement: liabilities and equity.
CREDIT_HEADINGS = ("Pasivos", "Capital Contable")

# Heading that holds the assets side of the balance.
ASSET_HEADING = "Activos"

# Where the balance sheet shows the results of the years before the cut-off's.
PRIOR_RESULTS = ("Capital Contable", "Resultados Acumulados", "Resultados Acumulados")

# Closing rows of the balance sheet: liabilities plus equity, and what the
# assets differ from them by.
CREDIT_TOTAL = "Pasivo+Capital"
BALANCE_DIFFERENCE = "Diferencia de Balance"

# Default cut-off month of the statements and the trial balance, as yyyymm.
AS_OF = 202606

# Accounts left out of the reporting catalog.
DEFAULT_EXCLUDED_ACCOUNTS = (623, 630, 643)

# The schedule series the production adjustment load posts.
DEFAULT_SERIES = "Flotilla en arrendamiento, neto"

# The two adjustment accounts that exist only in the warehouse, not in the
# ERP chart: (account_id, account_number, account_name).
ADJUSTMENT_ACCOUNTS = (
    (276000, "15400000", "Ajuste Activo por derecho de uso vehiculos"),
    (276001, "15400001", "Ajuste Activo por derecho de uso vehiculos"),
)


@dataclass(frozen=True)
class ReportSpec:
    """Parameters of one balance-sheet report dimension.

    report_id: the report whose hierarchy and mapping are used.
    depth: number of hierarchy levels; leaves are the nodes at this level.
    pnl_report_id: report whose accounts all roll into ``result_leaf``.
    result_leaf: leaf that takes the year's result (every P&L account).
    asset_leaf / contra_leaf: leaves of the two adjustment accounts.
    presentation_rows: extra dimension rows without ledger accounts, as
        (account_id, account_number, account_label, account_name,
        level names..., orders...).
    """

    report_id: int
    depth: int
    pnl_report_id: int
    result_leaf: int
    asset_leaf: int
    contra_leaf: int
    presentation_rows: tuple = field(default=())

    @property
    def level_names(self) -> list[str]:
        return [f"l{i}" for i in range(1, self.depth + 1)]

    @property
    def order_names(self) -> list[str]:
        return [f"order_l{i}" for i in range(1, self.depth + 1)]


# Rows the 3-level dimension adds for the dashboard's computed lines:
# transfer of prior years' results, liabilities plus equity, and the
# balance difference. Columns: account_id, account_number, account_label,
# account_name, l1, l2, l3, order_l1, order_l2, order_l3.
PRESENTATION_ROWS_3 = (
    (99989, None, "Traspaso Resultados Ejercicios Anteriores",
     "Traspaso Resultados Ejercicios Anteriores", *PRIOR_RESULTS, 3, 7, 37),
    (99990, None, None, CREDIT_TOTAL, CREDIT_TOTAL, None, None, 98, 998, 9998),
    (99991, None, None, BALANCE_DIFFERENCE, BALANCE_DIFFERENCE, None, None,
     99, 999, 9999),
)

# The account type that holds money, and what money moved against other
# types was for. Every type not listed belongs to daily operations.
CASH_TYPE = "Bank"
CASH_ACTIVITIES = {
    "investing": ("FixedAsset", "OthAsset"),
    "financing": ("LongTermLiab", "Equity"),
}

# The 3-level balance sheet (report 2) and the 4-level one (report 4).
REPORT_2 = ReportSpec(report_id=2, depth=3, pnl_report_id=3, result_leaf=129,
                      asset_leaf=95, contra_leaf=93,
                      presentation_rows=PRESENTATION_ROWS_3)
REPORT_4 = ReportSpec(report_id=4, depth=4, pnl_report_id=3, result_leaf=183,
                      asset_leaf=143, contra_leaf=145)


def spec_for(report_id: int) -> ReportSpec:
    """The spec of a known balance report."""
    specs = {2: REPORT_2, 4: REPORT_4}
    if report_id not in specs:
        raise ValueError(f"no report spec for report {report_id}")
    return specs[report_id]
