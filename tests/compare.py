"""Compare a Spark result with DuckDB reference SQL as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["walletdetails", "transactiondetails", "walletprofiles", "wallets_dimension", "transactions_dimension",
          "walletdetails_latest", "transactiondetails_latest"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (float, Decimal)):
        return round(float(v), 6)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql: str) -> None:
    got, want = rows_of_spark(df), rows_of_duck(con, sql)
    missing, extra = want - got, got - want
    assert not missing and not extra, (f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
                                       f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
