"""The chart of accounts and the committee's flat mapping sheet.

The chart and the sheet are bounded by the business, not by the ledger: a
chart has thousands of accounts and the sheet range at most a few hundred
rows. Joins against them are broadcast behind a row-count check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.labels import account_label, extract_account_number
from ledgerloom.sources.grid import scan_grid_range
from ledgerloom.spec import DEFAULT_EXCLUDED_ACCOUNTS
from ledgerloom.workspace import bounded_broadcast

# Column names of the mapping range, by cell position from column A: the
# account label, the sheet's own total, the ERP's three native levels and
# the committee's three levels.
MAPPING_COLUMNS = ["account_label", "total", "native_l1", "native_l2",
                   "native_l3", "l1", "l2", "l3"]

# Tab and bounded range of the committee mapping; the first row of the
# range is its header.
MAPPING_TAB = "mapeo_balance"
MAPPING_FIRST_ROW = 4
MAPPING_LAST_ROW = 165

CATALOG_COLUMNS = ["account_id", "account_number", "account_name",
                   "is_inactive", "account_type"]


def account_catalog(accounts: DataFrame,
                    exclude_ids: Sequence[int] = DEFAULT_EXCLUDED_ACCOUNTS) -> DataFrame:
    """Numbered accounts that are not excluded; inactive accounts stay."""
    keep = F.col("account_number").isNotNull()
    if exclude_ids:
        keep = keep & ~F.col("account_id").isin(*exclude_ids)
    return accounts.filter(keep).select(*CATALOG_COLUMNS)


def account_labels(catalog: DataFrame) -> DataFrame:
    """Each account with its display label 'number-name'."""
    return catalog.select(
        "account_id", "account_number", "account_name",
        account_label(F.col("account_number"), F.col("account_name"))
        .alias("account_label"))


def mapping_sheet_rows(grid: DataFrame, tab: str = MAPPING_TAB,
                       first_row: int = MAPPING_FIRST_ROW,
                       last_row: int = MAPPING_LAST_ROW) -> DataFrame:
    """The mapping range as named text columns, header row dropped."""
    return scan_grid_range(grid, MAPPING_COLUMNS, first_row=first_row,
                           last_row=last_row, source_id=tab)


def with_account_numbers(sheet: DataFrame) -> DataFrame:
    """Adds the account number taken from each label."""
    return sheet.withColumn("account_number",
                            extract_account_number(F.col("account_label")))


def resolve_flat_mapping(sheet: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every sheet row with the catalog accounts its number names.

    Numbers match exactly (no trimming of the catalog side). A row that
    matches no account is kept once with a NULL ``account_id``; a row that
    matches several accounts appears once per account.
    """
    numbered = with_account_numbers(sheet).drop("total")
    ids = catalog.select("account_number", "account_id")
    resolved = numbered.join(bounded_broadcast(ids), "account_number", "left")
    return resolved.select("row_no", "account_label", "account_number",
                           "account_id", "native_l1", "native_l2", "native_l3",
                           "l1", "l2", "l3")


def unresolved_mapping_labels(resolved: DataFrame) -> DataFrame:
    """Sheet rows whose label names no catalog account."""
    return (resolved.filter(F.col("account_id").isNull())
            .select("row_no", "account_label", "account_number"))


def duplicate_sheet_accounts(resolved: DataFrame) -> DataFrame:
    """Accounts named on two or more sheet rows, with those row numbers."""
    return (resolved.filter(F.col("account_id").isNotNull())
            .groupBy("account_id")
            .agg(F.count("*").alias("row_count"),
                 F.sort_array(F.collect_list("row_no")).alias("row_nos"))
            .filter(F.col("row_count") > 1))


def account_type_counts(resolved: DataFrame, accounts: DataFrame) -> DataFrame:
    """Resolved sheet rows per account type, most frequent first."""
    types = accounts.select("account_id", "account_type")
    return (resolved.filter(F.col("account_id").isNotNull())
            .join(bounded_broadcast(types), "account_id", "inner")
            .filter(F.col("account_type").isNotNull())
            .groupBy("account_type").agg(F.count("*").alias("count"))
            .orderBy(F.desc("count"), "account_type"))


def sheet_against_dimension(sheet: DataFrame, catalog: DataFrame,
                            dimension: DataFrame) -> DataFrame:
    """Sheet rows whose native headings differ from the dimension's path.

    Each sheet row is compared with every distinct path that the dimension
    holds for its accounts, as exact text; a missing heading differs from
    every name. An account with two paths therefore always shows up. Rows
    without a catalog account, or whose account the dimension lacks, have
    nothing to compare with.
    """
    ids = catalog.select("account_number", "account_id")
    paths = (dimension.filter(F.col("account_id").isNotNull())
             .select("account_id", "l1", "l2", "l3").distinct())
    native = ["native_l1", "native_l2", "native_l3"]
    rows = (with_account_numbers(sheet).select("source_id", "row_no", "account_label",
                                               "account_number", *native)
            .join(bounded_broadcast(ids), "account_number")
            .join(bounded_broadcast(paths), "account_id"))
    same = F.lit(True)
    for mine, theirs in zip(native, ["l1", "l2", "l3"]):
        same = same & F.col(mine).eqNullSafe(F.col(theirs))
    return rows.filter(~same).select("source_id", "row_no", "account_label", "account_id",
                                     *native, "l1", "l2", "l3")


def first_rows(sheet: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` rows with the smallest row numbers."""
    return sheet.orderBy("row_no").limit(n)
