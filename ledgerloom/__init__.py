"""Financial statements from a general ledger, as Spark DataFrame jobs.

The package turns an ERP ledger extract, hand-kept cumulative schedules,
reporting hierarchies and account mappings into classified balance-sheet
detail and as-of balances. Every operator is a function from DataFrames to
DataFrames; reading and writing live in ``sources`` and ``sinks``; ``plans``
wires operators into the jobs a finance team runs at month end; ``streaming``
keeps ledger tables current as rows arrive.
"""

from ledgerloom.spec import REPORT_2, REPORT_4, ReportSpec

__all__ = ["ReportSpec", "REPORT_2", "REPORT_4"]
