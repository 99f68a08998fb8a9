"""The statement sent to the source database, and the JDBC reader options.

No database server is started: the statement the ledger reader pushes to
the source is standard SQL, so DuckDB runs it over the extract's Parquet
files and its result must equal the Spark job's ledger movements.
"""

from __future__ import annotations

import pytest

from extract_checks import assert_same_bag, duck_for, extract
from ledgerloom.plans import ledger
from ledgerloom.sources.jdbc import FETCH_SIZE, JdbcSource


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_source_statement_matches_ledger_movements(spark, name):
    path = extract(name)
    con = duck_for(path)
    assert_same_bag(ledger.ledger_movements(spark, path), con, ledger.movements_query())


def test_source_statement_other_subsidiary_and_table_names(spark):
    path = extract("sf0.01")
    con = duck_for(path)
    con.execute("create view erp_lines as select * from gl_lines")
    sql = ledger.movements_query(3, {"gl_lines": "erp_lines"})
    assert "erp_lines" in sql
    assert_same_bag(ledger.ledger_movements(spark, path, subsidiary_id=3), con, sql)


def test_subsidiary_is_rendered_as_a_number():
    with pytest.raises(ValueError):
        ledger.movements_query("2 or 1=1")


def test_reader_options():
    # Made-up connection details for the test.
    src = JdbcSource("jdbc:postgresql://erp.example/books", {"user": "reader"})
    opts = src.options(query="select 1", numPartitions=None)
    assert opts == {"url": "jdbc:postgresql://erp.example/books",
                    "fetchsize": str(FETCH_SIZE), "user": "reader",
                    "query": "select 1"}
