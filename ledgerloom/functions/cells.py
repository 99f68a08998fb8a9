"""Typing of hand-typed spreadsheet cells.

Sheet exports hold text. These expressions trim it and test it against
strict patterns before any cast, so a malformed cell becomes a visible
fault instead of a silent NULL or an exception in the middle of a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.schemas import MONEY

# Unicode white space: the ASCII controls tab to carriage return, next line
# (U+0085) and every separator character (spaces, no-break spaces, line and
# paragraph separators).
WS_CLASS = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]"
_EDGE_WS = rf"^{WS_CLASS}+|{WS_CLASS}+$"

# A whole number, optionally written with a zero fraction such as '2024.0'.
WHOLE_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"
# A decimal number: digits with an optional fraction and exponent, no grouping.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]{1,3})?$"


def cell(cells: Column | str, position: int) -> Column:
    """The cell at a 1-based position; NULL when the row is shorter."""
    arr = F.col(cells) if isinstance(cells, str) else cells
    return F.get(arr, position - 1)


def strip_ws(c: Column) -> Column:
    """Removes leading and trailing Unicode white space."""
    return F.regexp_replace(c, _EDGE_WS, "")


def whole_text(c: Column) -> Column:
    """True when trimmed text is a whole number."""
    return c.rlike(WHOLE_PATTERN)


def decimal_text(c: Column) -> Column:
    """True when trimmed text is a decimal number."""
    return c.rlike(DECIMAL_PATTERN)


def parse_whole(c: Column) -> Column:
    """Integer value of trimmed whole-number text, else NULL."""
    digits = F.regexp_replace(c, r"\.0*$", "")
    return F.when(whole_text(c), digits.try_cast("int"))


def parse_decimal(c: Column) -> Column:
    """Money value of trimmed decimal text, else NULL."""
    return F.when(decimal_text(c), c.try_cast(MONEY))
