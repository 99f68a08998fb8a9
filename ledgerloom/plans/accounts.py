"""Jobs over the chart of accounts and the committee's flat mapping sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import mapping as M
from ledgerloom.sources.grid import scan_grid_range
from ledgerloom.sources.tables import Tables
from ledgerloom.spec import DEFAULT_EXCLUDED_ACCOUNTS


def account_catalog(spark: SparkSession, data_dir: str,
                    exclude_ids=DEFAULT_EXCLUDED_ACCOUNTS) -> DataFrame:
    """Numbered chart accounts minus the excluded ones."""
    return M.account_catalog(Tables(spark, data_dir).gl_accounts, exclude_ids)


def account_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog accounts with their 'number-name' label."""
    return M.account_labels(account_catalog(spark, data_dir))


def mapping_sheet_rows(spark: SparkSession, data_dir: str, tab: str = M.MAPPING_TAB,
                       first_row: int = M.MAPPING_FIRST_ROW,
                       last_row: int = M.MAPPING_LAST_ROW) -> DataFrame:
    """The committee mapping range as named columns."""
    return M.mapping_sheet_rows(Tables(spark, data_dir).mapping_sheet, tab,
                                first_row, last_row)


def extract_account_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mapping label with the account number taken from it."""
    return (M.with_account_numbers(mapping_sheet_rows(spark, data_dir))
            .select("row_no", "account_label", "account_number"))


def resolve_flat_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mapping-sheet row with the catalog accounts its number names."""
    return M.resolve_flat_mapping(mapping_sheet_rows(spark, data_dir),
                                  account_catalog(spark, data_dir))


def resolve_new_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same for every tab of the new, chart-wide mapping sheet."""
    sheet = scan_grid_range(Tables(spark, data_dir).native_mapping_sheet, M.MAPPING_COLUMNS,
                            M.MAPPING_FIRST_ROW, keep_source=True)
    return M.resolve_flat_mapping(sheet, account_catalog(spark, data_dir))


def unresolved_mapping_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapping-sheet rows that name no catalog account."""
    return M.unresolved_mapping_labels(resolve_flat_mapping(spark, data_dir))


def duplicate_sheet_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts the mapping sheet names on more than one row."""
    return M.duplicate_sheet_accounts(resolve_flat_mapping(spark, data_dir))


def account_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved mapping rows per account type."""
    return M.account_type_counts(resolve_flat_mapping(spark, data_dir),
                                 Tables(spark, data_dir).gl_accounts)


def mapping_first_rows(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` rows of the mapping range in sheet order."""
    return M.first_rows(mapping_sheet_rows(spark, data_dir), n)


ACCOUNT_CATALOG_SQL = """
select account_id, account_number, account_name, is_inactive, account_type
from gl_accounts
where account_number is not null and account_id not in (623, 630, 643)
"""

ACCOUNT_LABELS_SQL = f"""
select account_id, account_number, account_name,
       account_number || '-' || account_name as account_label
from ({ACCOUNT_CATALOG_SQL})
"""

MAPPING_SHEET_ROWS_SQL = """
select row_no, cells[1] as account_label, cells[2] as total,
       cells[3] as native_l1, cells[4] as native_l2, cells[5] as native_l3,
       cells[6] as l1, cells[7] as l2, cells[8] as l3
from mapping_sheet
where source_id = 'mapeo_balance' and row_no > 4 and row_no <= 165
"""

_WS = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]"

EXTRACT_ACCOUNT_NUMBER_SQL = rf"""
select row_no, account_label,
  regexp_replace(split_part(account_label, '-', 1), '^{_WS}+|{_WS}+$', '', 'g')
    as account_number
from ({MAPPING_SHEET_ROWS_SQL})
"""

RESOLVE_FLAT_MAPPING_SQL = rf"""
with s as (
  select *, regexp_replace(split_part(account_label, '-', 1), '^{_WS}+|{_WS}+$', '', 'g')
    as account_number
  from ({MAPPING_SHEET_ROWS_SQL})
)
select s.row_no, s.account_label, s.account_number, c.account_id,
       s.native_l1, s.native_l2, s.native_l3, s.l1, s.l2, s.l3
from s left join ({ACCOUNT_CATALOG_SQL}) c on s.account_number = c.account_number
"""

RESOLVE_NEW_MAPPING_SQL = rf"""
select c.account_id, cells[6] as l1, cells[7] as l2, cells[8] as l3
from native_mapping_sheet s left join ({ACCOUNT_CATALOG_SQL}) c
  on regexp_replace(split_part(cells[1], '-', 1), '^{_WS}+|{_WS}+$', '', 'g') = c.account_number
where s.row_no >= {M.MAPPING_FIRST_ROW}
"""

UNRESOLVED_MAPPING_LABELS_SQL = f"""
select row_no, account_label, account_number
from ({RESOLVE_FLAT_MAPPING_SQL}) where account_id is null
"""

DUPLICATE_SHEET_ACCOUNTS_SQL = f"""
select account_id, count(*) as row_count, list_sort(list(row_no)) as row_nos
from ({RESOLVE_FLAT_MAPPING_SQL}) where account_id is not null
group by account_id having count(*) > 1
"""

ACCOUNT_TYPE_COUNTS_SQL = f"""
select a.account_type, count(*) as count
from ({RESOLVE_FLAT_MAPPING_SQL}) r join gl_accounts a on r.account_id = a.account_id
where a.account_type is not null
group by a.account_type
"""

MAPPING_FIRST_ROWS_SQL = f"""
select * from ({MAPPING_SHEET_ROWS_SQL}) order by row_no limit 3
"""
