"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

import datetime
import decimal
import math
from pathlib import Path

import duckdb

TABLES = ("cust_dimen", "orders_dimen", "prod_dimen", "shipping_dimen", "market_fact", "export_lines", "customer_retirements")


def duck_rows(source_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        p = Path(source_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalize(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(spark_df, source_dir: str, sql: str):
    cols, expected = duck_rows(source_dir, sql)
    got_cols = spark_df.columns
    assert [c.lower() for c in got_cols] == [c.lower() for c in cols], (got_cols, cols)
    got = normalize(tuple(r) for r in spark_df.collect())
    exp = normalize(expected)
    assert len(got) == len(exp), f"rows: spark {len(got)} vs sql {len(exp)}"
    if got != exp:
        diff_g = [r for r in got if r not in set(exp)][:5]
        diff_e = [r for r in exp if r not in set(got)][:5]
        raise AssertionError(f"mismatch; spark only {diff_g}; sql only {diff_e}")
