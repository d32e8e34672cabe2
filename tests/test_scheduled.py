"""Loads over time: added columns stay, repeated deliveries load once, a missing dimension is created."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tests.test_loads import raw, rows, run_dir, run_ts, wallet
from tidemark.plans.scheduled import load_dimension
from tidemark.plans.wallets import load_latest_wallets, load_wallets, scd2_history_load
from tidemark.sources.schemas import  WALLET_DIM_SCHEMA, WALLET_RAW_SCHEMA
from tidemark.sources.tables import VersionedTable, write_table


def test_wallet_column_stays_after_loads_without_it(spark, scratch):
    first = [wallet(1), wallet(1, walletid="W2", status="CLOSED"), wallet(1, walletid="W3")]
    later = [wallet(2), wallet(2, walletid="W2"), wallet(2, walletid="W4")]
    empty = spark.createDataFrame([], WALLET_DIM_SCHEMA)
    dirs = [run_dir(scratch) for _ in range(2)]
    one = write_table(scd2_history_load(spark, raw(spark, scratch, first, WALLET_RAW_SCHEMA), empty, run_ts(1), dirs[0],
                                        extra_columns={"segment": F.col("walletid")}), f"{dirs[0]}/out")
    two = scd2_history_load(spark, raw(spark, scratch, later, WALLET_RAW_SCHEMA), one, run_ts(2), dirs[1])
    assert Counter((r.walletid, r.operation, r.segment) for r in two.collect()) == Counter([
        ("W1", "update", "W1"), ("W2", "exp", "W2"), ("W2", "insert", None), ("W3", "insert", "W3"), ("W4", "insert", None)])
    strict = load_wallets(spark, raw(spark, scratch, [wallet(2)], WALLET_RAW_SCHEMA), one, run_ts(2), run_dir(scratch))
    assert rows(strict, "walletid", "segment") == [("W1", "W1"), ("W2", "W2"), ("W3", "W3")]


def test_repeated_wallet_deliveries_load_once(spark, scratch):
    d = run_dir(scratch)
    old = write_table(load_wallets(spark, raw(spark, scratch, [wallet(1), wallet(1, walletnumber="N2")], WALLET_RAW_SCHEMA),
                                   None, run_ts(1), d), f"{d}/out")
    again = wallet(2, status="SUSPENDED")
    batch = raw(spark, scratch, [again, dict(again), wallet(2, walletnumber="N2")], WALLET_RAW_SCHEMA)
    nxt = load_latest_wallets(spark, batch, old, run_ts(2), run_dir(scratch))
    assert sorted((r.walletnumber, r.wallet_status, r.operation) for r in nxt.collect()) == [
        ("N1", "ACTIVE", "exp"), ("N1", "SUSPENDED", "insert"), ("N2", "ACTIVE", "update")]
    assert nxt.select("id").distinct().count() == 3


def test_missing_dimension_is_created_then_continued(spark, scratch):
    target = VersionedTable(spark, f"{run_dir(scratch)}/wallets_dimension")
    feed = raw(spark, scratch, [wallet(1), wallet(1, walletid="W2"), wallet(2, status="SUSPENDED")], WALLET_RAW_SCHEMA)
    reports = [load_dimension(spark, feed, target, "wallets_dimension", scd2_history_load, WALLET_DIM_SCHEMA, run_ts(n),
                              run_dir(scratch))[2:-1] for n in (1, 2)]
    assert reports == [("first", 2, 2, 0, 0, 2, 2), ("incremental", 1, 1, 0, 1, 3, 2)]
