"""Parquet tables of the ledger extract, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.schemas import TABLES


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from its declaration."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               check: bool = True) -> DataFrame:
    """Reads table ``name`` from ``data_dir`` with its declared schema.

    With ``check`` the file's own schema (footer metadata only) must match
    the declaration column for column; otherwise ``SchemaMismatch`` is raised
    before any data is read.
    """
    declared = TABLES[name]
    path = table_path(data_dir, name)
    if check:
        found = spark.read.parquet(path).schema
        want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
        got = [(f.name, f.dataType.simpleString()) for f in found.fields]
        if want != got:
            raise SchemaMismatch(f"{name}: expected {want}, found {got}")
    return spark.read.schema(declared).parquet(path)


class Tables:
    """Lazy access to the tables of one extract folder by attribute name."""

    def __init__(self, spark: SparkSession, data_dir: str, check: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.check = check

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name, check=self.check)
