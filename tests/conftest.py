import datetime as dt
import math
import os
import random
import tempfile

import duckdb
import pandas as pd
import pytest

from ratehouse.session import build_session

TABLES = ("rate_fetches", "catalog_fetches", "dim_currency", "dim_date",
          "fact_exchange_rate", "load_requests")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("ratehouse-tests", master="local[4]", shuffle_partitions=8,
                            work_folder=tempfile.mkdtemp(prefix="ratehouse-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def returns(spark):
    """Four currencies that follow one signal, two with their own noise, one new at the end."""
    rng = random.Random(3)
    rows = []
    for k in range(400):
        signal = rng.gauss(0, 0.01)
        for c in range(6):
            value = signal * (1 + c) * (-1 if c == 2 else 1) + rng.gauss(0, 0.001) if c < 4 else rng.gauss(0, 0.01)
            rows.append((c, f"X{c}", dt.date(2020, 1, 1) + dt.timedelta(days=k), value))
    rows.append((9, "NEW", dt.date(2020, 1, 1) + dt.timedelta(days=399), 0.5))
    return spark.createDataFrame(rows, "currency_id long, currency_code string, date date, log_return double")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, 9) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(pdf: pd.DataFrame, columns):
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _arrow_rows(table):
    cols = table.column_names
    data = [table.column(c).to_pylist() for c in cols]
    return cols, [tuple(_norm(col[i]) for col in data) for i in range(table.num_rows)]


def assert_same_rows(spark_df, con, sql, ordered=False):
    """The Spark result equals the DuckDB result as a bag (or a list when ordered).

    Both sides go through Arrow so NULL and NaN stay distinct.
    """
    got_cols, g = _arrow_rows(spark_df.toArrow())
    want_cols, w = _arrow_rows(con.execute(sql).to_arrow_table())
    assert got_cols == want_cols, (got_cols, want_cols)
    if not ordered:
        g, w = sorted(g, key=_key), sorted(w, key=_key)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float) and not (math.isinf(x) or math.isinf(y)):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)
    return len(g)
