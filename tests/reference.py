"""Comparison of a Spark result with the reference SQL run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from starmart.sources.tables import RAW_TABLES, table_path


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.01``, ``odd``, ...) below ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_reference(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            return _norm(value.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(value, pd.Timestamp):
        return value.date()
    return value


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else str(v))) for v in row)


def compare(spark_df: DataFrame, expected: pd.DataFrame, rel: float = 1e-6) -> list[str]:
    """Differences between the Spark rows and the expected rows, ignoring order."""
    problems = []
    got_cols = spark_df.columns
    if list(got_cols) != list(expected.columns):
        problems.append(f"columns differ: {got_cols} vs {list(expected.columns)}")
        return problems
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected.itertuples(index=False, name=None)]
    if len(got) != len(exp):
        problems.append(f"row count {len(got)} vs {len(exp)}")
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    if a is not b:
                        problems.append(f"row {g} vs {e}")
                        break
                elif not math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9):
                    problems.append(f"row {g} vs {e}")
                    break
            elif a != b and str(a) != str(b):
                problems.append(f"row {g} vs {e}")
                break
        if len(problems) > 5:
            break
    return problems
