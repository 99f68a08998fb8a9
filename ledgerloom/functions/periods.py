"""Period keys and the presentation sign."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.spec import CREDIT_HEADINGS


# Years, before and after year 0, up to which there are dates.
LAST_DATED_YEAR = 5_000_000


def first_of_month(year: Column, month: Column) -> Column:
    """First day of the given month; NULL in a year too remote for a date."""
    return F.when(F.abs(year) <= LAST_DATED_YEAR, F.make_date(year, month, F.lit(1)))


def year_month(d: Column) -> Column:
    """yyyymm key of a date, NULL for a NULL date."""
    return (F.year(d) * 100 + F.month(d)).cast("int")


def presentation_sign(l1: Column, net: Column,
                      credit_headings: Sequence[str] = CREDIT_HEADINGS) -> Column:
    """Amount as shown on the statement: negated under the credit headings."""
    return F.when(l1.isin(*credit_headings), -net).otherwise(net)
