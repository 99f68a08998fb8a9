"""Operators: functions from DataFrames to DataFrames.

``schedule`` turns hand-kept cumulative schedules into double-entry
adjustments; ``ledger`` builds the movement fact and ledger checks;
``mapping`` resolves the chart and the committee's flat mapping sheet;
``hierarchy`` flattens reporting hierarchies into account dimensions;
``statements`` classifies the fact into statement detail and balances;
``profile`` holds whole-table data checks.
"""
