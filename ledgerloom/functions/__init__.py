"""Column expressions shared by the operators; all run inside the JVM."""

from ledgerloom.functions.cells import (
    cell, decimal_text, parse_decimal, parse_whole, strip_ws, whole_text,
)
from ledgerloom.functions.labels import (
    account_label, extract_account_number, ordinal_label,
)
from ledgerloom.functions.periods import (
    first_of_month, presentation_sign, year_month,
)

__all__ = [
    "cell", "strip_ws", "whole_text", "decimal_text", "parse_whole",
    "parse_decimal", "extract_account_number", "account_label",
    "ordinal_label", "first_of_month", "year_month", "presentation_sign",
]
