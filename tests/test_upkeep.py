"""Upkeep of stored dimensions: repairs keep their laws, erased data is gone, changed fingerprints don't close wallets."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck, rows_of_spark
from tests.conftest import data_dir
from tests.test_loads import raw, rows, run_dir, run_ts, wallet, wallet_loads
from tidemark.plans.common import read_table
from tidemark.plans.statements import source_findings
from tidemark.plans.upkeep import (
    TRACKED_WITH_TYPE,
    TRANSACTION_DIMENSION_REPAIR_MASKED_SQL,
    WALLET_VERSION_DELIVERIES_SQL,
    erased,
    new_fingerprints,
    repaired_transactions,
    transaction_dimension_repair,
    wallet_tracking_change,
    without_deleted,
)
from tidemark.plans.wallets import scd2_history_load, wallet_hash
from tidemark.sources.schemas import WALLET_RAW_SCHEMA
from tidemark.sources.tables import write_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repaired_transactions_match_reference_sql_and_need_no_second_repair(spark, scratch, scale):
    tables = data_dir(scale)
    out = transaction_dimension_repair(spark, tables)
    known = read_table(spark, tables, "transactions_dimension").select("id", F.lit(True).alias("known"))
    masked = out.join(known, "id", "left").withColumn("id", F.when(F.col("known"), F.col("id"))).select(out.columns)
    assert_same(masked.drop("is_fees"), duck(tables), TRANSACTION_DIMENSION_REPAIR_MASKED_SQL)
    source = read_table(spark, tables, "transactiondetails", locate_rows=True)
    assert {r.finding for r in source_findings(source, out).select("finding").distinct().collect()} <= {"gone"}
    assert rows_of_spark(repaired_transactions(source, out, run_dir(scratch))) == rows_of_spark(out)


def test_deleted_wallets_are_closed_once(spark, scratch):
    dim = wallet_loads(spark, scratch, [[wallet(1), wallet(1, walletid="W2"), wallet(1, walletid=None)]])
    source = raw(spark, scratch, [wallet(1, walletnumber="N9")], WALLET_RAW_SCHEMA)
    closed = without_deleted(dim, source, run_ts(3))
    assert {(r.walletid, r.operation, r.currentflag) for r in closed.collect()} == {
        ("W1", "insert", True), ("W2", "exp", False), (None, "insert", True)}
    assert rows_of_spark(without_deleted(closed, source, run_ts(4))) == rows_of_spark(closed)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_new_fingerprints_come_from_the_matching_delivery(spark, scale):
    tables = data_dir(scale)
    hashes = {r[0]: r[1] for r in read_table(spark, tables, "walletdetails").select(
        "_airbyte_ab_id", wallet_hash(TRACKED_WITH_TYPE)).collect()}
    stored = {r.id: r for r in read_table(spark, tables, "wallets_dimension").collect()}
    want = {i: (stored[i].walletid, stored[i].currentflag, hashes.get(record, stored[i].hash_column), record is not None)
            for i, record in duck(tables).execute(WALLET_VERSION_DELIVERIES_SQL).fetchall()}
    got = wallet_tracking_change(spark, tables)
    assert {r.id: tuple(r)[1:] for r in got.collect()} == want
    assert got.where("rehashed").count() > 0


def test_load_after_a_tracking_change_refreshes_unchanged_wallets(spark, scratch):
    first = [wallet(1), wallet(1, walletid="W2")]
    dim = wallet_loads(spark, scratch, [first])
    found = new_fingerprints(dim, raw(spark, scratch, first, WALLET_RAW_SCHEMA), TRACKED_WITH_TYPE)
    text = 'W1::N1::ACTIVE::ID1::Ann::Lee::{"a":1}::P1::2023-06-01T22:30:00+02:00::::::::true::RETAIL'
    assert hashlib.md5(text.encode()).hexdigest() in {r.fingerprint for r in found.collect()}
    rehashed = write_table(dim.join(found, "id").withColumn("hash_column", F.col("fingerprint")).select(dim.columns),
                           f"{run_dir(scratch)}/rehashed")
    later = raw(spark, scratch, [wallet(2), wallet(2, walletid="W2", wallettype="MERCHANT")], WALLET_RAW_SCHEMA)
    out = scd2_history_load(spark, later, rehashed, run_ts(2), run_dir(scratch), tracked=TRACKED_WITH_TYPE)
    assert rows(out, "walletid", "operation", "wallet_type") == [
        ("W1", "update", "RETAIL"), ("W2", "exp", "RETAIL"), ("W2", "insert", "MERCHANT")]
