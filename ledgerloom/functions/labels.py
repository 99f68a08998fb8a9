"""Account numbers and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.cells import strip_ws


def extract_account_number(label: Column) -> Column:
    """Text before the first ASCII hyphen (all of it if none), trimmed.

    Only '-' splits; an en dash is part of the number text and so leaves the
    label unresolved downstream.
    """
    return strip_ws(F.substring_index(label, "-", 1))


def account_label(number: Column, name: Column) -> Column:
    """'number-name', NULL when either part is NULL."""
    return F.concat(number, F.lit("-"), name)


def ordinal_label(order: Column, name: Column) -> Column:
    """'order.name' for a hierarchy level, NULL when either part is NULL."""
    return F.concat(order.cast("string"), F.lit("."), name)
