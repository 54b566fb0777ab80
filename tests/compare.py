"""Comparing a Spark result with a DuckDB statement of the same query."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with a view per Parquet table of `folder`."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, np.generic):
        return _norm(v.item(), digits)
    return v


def _rows(table, cols: list[str], digits: int):
    return [tuple(_norm(rec[c], digits) for c in cols) for rec in table.to_pylist()]


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) for x in row)


def assert_same(spark_df, sql: str, folder: str, digits: int = 9, rel: float = 1e-7, abs_tol: float = 1e-9):
    """Rows of `spark_df` equal the rows of `sql` as multisets, floats within tolerance."""
    got = spark_df.toArrow()
    want = duck(folder).sql(sql).to_arrow_table()
    assert got.column_names == want.column_names, (got.column_names, want.column_names)
    assert got.num_rows == want.num_rows, f"row count {got.num_rows} != {want.num_rows}"
    cols = got.column_names
    g = sorted(_rows(got, cols, digits), key=_key)
    w = sorted(_rows(want, cols, digits), key=_key)
    for a, b in zip(g, w):
        for x, y, c in zip(a, b, cols):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (c, a, b)
            elif isinstance(x, tuple) and isinstance(y, tuple):
                assert len(x) == len(y), (c, a, b)
                for p, q in zip(x, y):
                    if isinstance(p, float) and isinstance(q, float):
                        assert math.isclose(p, q, rel_tol=rel, abs_tol=abs_tol), (c, a, b)
                    else:
                        assert p == q, (c, a, b)
            else:
                assert x == y, (c, a, b)
