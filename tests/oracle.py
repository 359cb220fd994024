"""Run DuckDB SQL over a folder of Parquet tables and compare results with Spark's."""

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)) and getattr(v, "ndim", 0) > 0:
        return tuple(_norm(x) for x in v.tolist())
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(pdf: pd.DataFrame, cols):
    pdf = pdf[cols].astype(object).where(pd.notna(pdf[cols]), None)
    return [tuple(_norm(x) for x in r) for r in pdf.itertuples(index=False, name=None)]


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6))
                 for x in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, rel=1e-9, abs_=1e-9):
    """Order-insensitive comparison of a Spark result with a pandas frame (same columns)."""
    cols = list(spark_df.columns)
    got = spark_df.toPandas()
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    g = sorted(rows_of(got, cols), key=_key)
    e = sorted(rows_of(expected, cols), key=_key)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for i, (x, y) in enumerate(zip(g, e)):
        assert all(_close(a, b, rel, abs_) for a, b in zip(x, y)), f"row {i}: {x} != {y}"
