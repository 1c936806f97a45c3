"""Compare a Spark result with independent SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import decimal
import glob
import os

import duckdb
import pandas as pd


def duckdb_result(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).to_arrow_table().to_pandas()


def _num(d: decimal.Decimal) -> str:
    d = d.normalize()
    return format(d, "f") if d != 0 else "0"


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if v != v:
            return None
        return _num(decimal.Decimal(repr(v)))
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, int):
        return str(v)
    if isinstance(v, decimal.Decimal):
        return _num(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if hasattr(v, "tolist") and getattr(v, "ndim", 0) or isinstance(v, list):
        return str([_norm(x) for x in v])
    if hasattr(v, "item"):
        return _norm(v.item())
    return str(v)


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in df[list(columns)].itertuples(index=False)]
    return sorted(out, key=lambda t: tuple("" if x is None else x for x in t))


def assert_same(spark_df, sql: str, root: str):
    cols = spark_df.columns
    got = rows_of(spark_df.toPandas(), cols)
    want = rows_of(duckdb_result(sql, root), cols)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
