"""Order-insensitive comparison of Spark results with SQL results."""

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or (isinstance(v, float) and math.isnan(v)) or type(v).__name__ == "NaTType":
        return None
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        text = ts.isoformat(sep=" ")
        return text[:-9] if text.endswith(" 00:00:00") else text
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "__len__") and not isinstance(v, (str, bytes, dict)):
        return tuple(_norm(x) for x in v)
    return v


def canonical(df: pd.DataFrame) -> list:
    rows = [tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, duck_df: pd.DataFrame):
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_df.columns)
    a, b = canonical(got), canonical(duck_df)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x == y, (x, y)
