"""Each query against its reference SQL, over the driver tables and the odd tables.

The odd tables hold nulls, exact repeats and repeated keys; sf0.01 is a
regular sample. Both are compared row for row, ignoring order.
"""

from __future__ import annotations

import pytest

from reference import compare, data_dir, run_reference
from starmart.plans import jobs
from starmart.plans.reference_sql import reference_sql

SQL = reference_sql()
# The scheduler-driven month refresh is tested with its driver elsewhere.
NAMES = sorted(n for n in SQL if hasattr(jobs, n))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    expected = run_reference(SQL[name], folder)
    got = getattr(jobs, name)(spark, folder)
    assert compare(got, expected) == []


def test_every_reference_has_a_query():
    missing = [n for n in SQL if not hasattr(jobs, n) and n != "refresh_fact_months"]
    assert missing == []


SQL_TYPES = {"VARCHAR": "string", "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double",
             "DATE": "date", "BOOLEAN": "boolean"}


@pytest.mark.parametrize("name", NAMES)
def test_query_types_match_reference_sql(spark, name):
    import duckdb

    from starmart.sources.tables import RAW_TABLES, table_path

    folder = data_dir("sf0.001")
    con = duckdb.connect()
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{table_path(folder, table)}')")
    rel = con.sql(SQL[name])
    got = getattr(jobs, name)(spark, folder)
    assert got.columns == list(rel.columns)
    assert [t for _, t in got.dtypes] == [SQL_TYPES.get(str(t), str(t)) for t in rel.types]
