"""Readers: ledger and hierarchy tables, sheet grids, database queries."""

from ledgerloom.sources.grid import scan_grid_range, scan_tabs_by_header
from ledgerloom.sources.tables import SchemaMismatch, read_table

__all__ = ["read_table", "SchemaMismatch", "scan_grid_range", "scan_tabs_by_header"]
