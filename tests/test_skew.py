"""Hot keys and chunk boundaries: results stay exact when one key holds a third of the rows."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import duckdb

from pyspark.sql import functions as F

from tests.compare import assert_same
from tidemark.operators.dedup import latest_per_key
from tidemark.plans import activity
from tidemark.sources.schemas import TRANSACTION_DIM_SCHEMA


def synthetic_dimension(spark, folder, rows=3000, seed=7):
    """Transactions (made up for the test): wallet W0 holds a third, with a dense hour across midnight."""
    rnd = random.Random(seed)
    base = dt.datetime(2026, 3, 1)
    out = []
    for i in range(rows):
        if i % 3 == 0:
            wallet = "W0"
            if i % 9 == 0:
                ts = dt.datetime(2026, 3, 5, 23, 30) + dt.timedelta(seconds=rnd.randrange(3600))
            else:
                ts = base + dt.timedelta(seconds=rnd.randrange(20 * 86400))
        else:
            wallet = f"W{rnd.randrange(1, 200)}"
            ts = base + dt.timedelta(seconds=rnd.randrange(20 * 86400))
        if i % 97 == 0:
            ts = None
        row = {f.name: None for f in TRANSACTION_DIM_SCHEMA.fields}
        row.update(id=f"id{i}", operation="insert", currentflag=True, utc=3, upd_counter=0, txndetailsid=f"T{i}",
                   walletdetailsid=None if i % 211 == 0 else wallet, transaction_createdat_local=ts,
                   loaddate=dt.datetime(2026, 4, 1, 3), is_fees=False)
        out.append(tuple(row[f.name] for f in TRANSACTION_DIM_SCHEMA.fields))
    spark.createDataFrame(out, TRANSACTION_DIM_SCHEMA).write.parquet(os.path.join(folder, "transactions_dimension.parquet"))
    return folder


def test_bursts_exact_with_hot_wallet_and_midnight_windows(spark, scratch):
    tables = synthetic_dimension(spark, scratch)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW transactions_dimension AS SELECT * FROM read_parquet("
                f"'{os.path.join(tables, 'transactions_dimension.parquet')}/*.parquet')")
    got = activity.burst_wallets(spark, tables)
    assert_same(got, con, activity.BURST_WALLETS_SQL)
    top = got.orderBy("rank").first()
    assert top["walletdetailsid"] == "W0"
    assert top["peak_start"].date() == dt.date(2026, 3, 5)


def test_latest_per_key_with_hot_key_matches_python(spark):
    rnd = random.Random(3)
    rows = [("hot" if i % 3 == 0 else f"k{i % 50}", rnd.randrange(1000), rnd.randrange(10), f"v{i}")
            for i in range(6000)]
    rows += [(None, 5, 1, "null-a"), (None, 5, 2, "null-b")]
    df = spark.createDataFrame(rows, "k string, a int, b int, v string").repartition(7)
    got = {r["k"]: (r["a"], r["b"], r["v"]) for r in
           latest_per_key(df, ["k"], [F.col("a"), F.col("b")]).collect()}
    best = {}
    for k, a, b, v in rows:
        if k not in best or (a, b, v) > best[k]:
            best[k] = (a, b, v)
    assert got == best
    assert Counter(k for k, *_ in rows)["hot"] == 2000


def test_status_transitions_exact_with_hot_wallet_across_days(spark, scratch):
    from tidemark.sources.schemas import WALLET_RAW_SCHEMA

    rnd = random.Random(5)
    statuses = ["ACTIVE", " active", "SUSPENDED", "CLOSED", None]
    rows = []
    for i in range(2400):
        wallet = "W0" if i % 3 == 0 else f"W{rnd.randrange(1, 100)}"
        when = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=rnd.randrange(6 * 86400))
        text = when.strftime("%Y-%m-%dT%H:%M:%SZ") if i % 50 else when.strftime("%Y-%m-%d %H:%M:%S+00:00")
        row = {f.name: None for f in WALLET_RAW_SCHEMA.fields}
        row.update(walletid=wallet, walletnumber="N", walletstatus=rnd.choice(statuses), lastmodified=text,
                   _airbyte_ab_id=f"ab{i}", _airbyte_emitted_at=when + dt.timedelta(minutes=5))
        rows.append(tuple(row[f.name] for f in WALLET_RAW_SCHEMA.fields))
    rows.append(rows[0])
    path = os.path.join(scratch, "walletdetails.parquet")
    spark.createDataFrame(rows, WALLET_RAW_SCHEMA).write.parquet(path)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW walletdetails AS SELECT * FROM read_parquet('{path}/*.parquet')")
    assert_same(activity.wallet_status_transitions(spark, scratch), con, activity.WALLET_STATUS_TRANSITIONS_SQL)
