"""Comparison helpers shared by the tests: DuckDB views and order-free row equality."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd

TABLES = ("ui_messages", "cohort_lines", "sites", "experiments", "regions", "hotels")


def duck_connection(root: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _value(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (dt.datetime, pd.Timestamp)):
        t = pd.Timestamp(v)
        if t.tzinfo is not None:
            t = t.tz_convert("UTC").tz_localize(None)
        return str(t)
    if isinstance(v, dt.date):
        return str(pd.Timestamp(v))
    if hasattr(v, "item") and not hasattr(v, "__len__"):
        return _value(v.item())
    if hasattr(v, "tolist"):
        return str([_value(x) for x in v.tolist()])
    if isinstance(v, (list, tuple)):
        return str([_value(x) for x in v])
    return v


def canonical_rows(pdf: pd.DataFrame) -> list[tuple]:
    """Order-free, type-normalised rows of a pandas frame."""
    rows = [tuple(_value(x) for x in r) for r in pdf.astype(object).itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, duck_df):
    got, want = spark_df.toPandas(), duck_df
    assert list(got.columns) == list(want.columns)
    a, b = canonical_rows(got), canonical_rows(want)
    assert len(a) == len(b)
    assert a == b
