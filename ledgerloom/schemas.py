"""Declared schemas of the ledger, hierarchy and sheet tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, DateType, DecimalType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampNTZType,
)

MONEY = DecimalType(19, 2)


def _schema(*cols) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


TABLES: dict[str, StructType] = {
    "gl_accounts": _schema(
        ("account_id", LongType()), ("account_number", StringType()),
        ("account_name", StringType()), ("is_inactive", StringType()),
        ("account_type", StringType())),
    "gl_periods": _schema(
        ("period_id", LongType()), ("period_name", StringType()),
        ("period_start", DateType())),
    "gl_subsidiaries": _schema(
        ("subsidiary_id", LongType()), ("subsidiary_name", StringType())),
    "gl_transactions": _schema(
        ("txn_id", LongType()), ("period_id", LongType()),
        ("posting", StringType()), ("tran_type", StringType()),
        ("tran_number", StringType()), ("tran_date", DateType()),
        ("created_at", TimestampNTZType())),
    "gl_lines": _schema(
        ("txn_id", LongType()), ("line_id", LongType()),
        ("account_id", LongType()), ("subsidiary_id", LongType()),
        ("memo", StringType())),
    "gl_amounts": _schema(
        ("txn_id", LongType()), ("line_id", LongType()), ("amount", MONEY)),
    "report_levels": _schema(
        ("report_id", LongType()), ("node_id", LongType()),
        ("parent_id", LongType()), ("level", IntegerType()),
        ("position", IntegerType()), ("name", StringType())),
    "report_mapping": _schema(
        ("account_id", LongType()), ("report_id", LongType()),
        ("leaf_id", LongType())),
    "mapping_sheet": _schema(
        ("source_id", StringType()), ("row_no", LongType()),
        ("cells", ArrayType(StringType(), True))),
    "native_mapping_sheet": _schema(
        ("source_id", StringType()), ("row_no", LongType()),
        ("cells", ArrayType(StringType(), True))),
    "schedule_sheet": _schema(
        ("source_id", StringType()), ("row_no", LongType()),
        ("cells", ArrayType(StringType(), True))),
    "adjustment_rules": _schema(
        ("series", StringType()), ("report_id", LongType()),
        ("asset_account_id", LongType()), ("contra_account_id", LongType())),
    "stored_adjustments": _schema(
        ("report_id", LongType()), ("period_start", DateType()),
        ("account_id", LongType()), ("amount", DoubleType()),
        ("note", StringType())),
}

# The adjustments target as the warehouse declares it, with money as decimal.
ADJUSTMENTS = _schema(
    ("report_id", LongType()), ("period_start", DateType()),
    ("account_id", LongType()), ("amount", MONEY), ("note", StringType()))

# The ledger movement fact.
MOVEMENTS = _schema(
    ("account_id", LongType()), ("period_start", DateType()), ("net", MONEY))

# The stored ledger: every line with its header, period, account and amount.
LEDGER = _schema(
    ("txn_id", LongType()), ("line_id", LongType()), ("account_id", LongType()),
    ("account_number", StringType()), ("account_type", StringType()),
    ("subsidiary_id", LongType()), ("memo", StringType()), ("posting", StringType()),
    ("tran_type", StringType()), ("tran_number", StringType()), ("tran_date", DateType()),
    ("created_at", TimestampNTZType()), ("period_id", LongType()),
    ("period_name", StringType()), ("period_start", DateType()), ("amount", MONEY))

# The stored movements table: the fact plus its yyyymm partition key.
MOVEMENTS_BY_MONTH = _schema(
    ("account_id", LongType()), ("period_start", DateType()), ("net", MONEY),
    ("year_month", IntegerType()))
