"""Small load scenarios: deliveries built here, loaded in sequence, checked row by row."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from tidemark.operators.contracts import ContractViolation
from tidemark.plans.wallets import full_refresh_wallets, load_wallets, scd2_history_load
from tidemark.sources.schemas import TRANSACTION_RAW_SCHEMA, WALLET_RAW_SCHEMA
from tidemark.sources.tables import scan_source, write_table

UTC = dt.timezone.utc


def run_ts(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, n, 1, 0, tzinfo=UTC)


def emitted(n: int, minute: int = 30) -> dt.datetime:
    return dt.datetime(2024, 1, n, 0, minute, tzinfo=UTC)


def wallet(batch: int, walletid="W1", walletnumber="N1", status="ACTIVE", name="Ann", lastmodified=None, **kw):
    row = {f.name: None for f in WALLET_RAW_SCHEMA.fields}
    row.update(walletid=walletid, walletnumber=walletnumber, walletstatus=status, displayname=name,
               nationalid="ID1", firstname="Ann", lastname="Lee", clientdata='{"a":1}', partnerid="P1",
               activatedat="2023-06-01T22:30:00+02:00", pinsetflag=True, createdat="2023-05-31T22:30:00Z",
               lastmodified=lastmodified or f"2024-01-0{batch}T00:00:00Z", wallettype="RETAIL", subtype="S1",
               walletprofileid="PR1", registeredby='{"userId":"U1"}', _airbyte_ab_id=uuid.uuid4().hex,
               _airbyte_emitted_at=emitted(batch))
    row.update(kw)
    return row


def txn(batch: int, key="T1", status="PENDING", lastmodified=None, **kw):
    row = {f.name: None for f in TRANSACTION_RAW_SCHEMA.fields}
    row.update(txndetailsid=key, walletdetailsid="W1", clientdetails='{"device":"ios"}',
               createdat="2024-01-01T00:00:00Z", lastmodified=lastmodified or f"2024-01-0{batch}T00:00:00Z",
               txntype="SEND", transactionstatus=status, transactionaction="CREDIT",
               servicefees_aibyte_transform="0.00", txnrequestedamount_aibyte_transform="10.00",
               walletbalancebefore_aibyte_transform="100", walletbalanceafter_aibyte_transform="110",
               _airbyte_ab_id=uuid.uuid4().hex, _airbyte_emitted_at=emitted(batch))
    row.update(kw)
    return row


def raw(spark, scratch, rows, schema):
    path = os.path.join(scratch, f"raw-{uuid.uuid4().hex}")
    spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema).write.parquet(path)
    return scan_source(spark, path, schema, locate_rows=True)


def run_dir(scratch):
    return os.path.join(scratch, f"run-{uuid.uuid4().hex}")


def wallet_loads(spark, scratch, batches, every=False):
    """Load each batch in turn (every load sees all rows delivered so far); return the last dimension."""
    dim, seen, dims = None, [], []
    for n, batch in enumerate(batches, start=1):
        seen += batch
        d = run_dir(scratch)
        dim = write_table(load_wallets(spark, raw(spark, scratch, seen, WALLET_RAW_SCHEMA), dim, run_ts(n), d),
                          f"{d}/out")
        dims.append(dim)
    return dims if every else dim


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_unchanged_attributes_refresh_in_place(spark, scratch):
    first, dim = wallet_loads(spark, scratch, [[wallet(1)], [wallet(2, name="ANN")]], every=True)
    got = dim.collect()
    assert len(got) == 1
    assert got[0]["id"] == first.first()["id"]
    assert (got[0]["operation"], got[0]["wallet_name"], got[0]["currentflag"]) == ("update", "ANN", True)


def test_tracked_change_expires_and_adds_version(spark, scratch):
    dim = wallet_loads(spark, scratch, [[wallet(1)], [wallet(2, status="SUSPENDED")]])
    assert rows(dim, "operation", "currentflag", "wallet_status") == [
        ("exp", False, "ACTIVE"), ("insert", True, "SUSPENDED")]
    exp = dim.where("operation = 'exp'").first()
    assert exp["expdate"] is not None and exp["loaddate"] == dt.datetime(2024, 1, 2, 4, 0)


def test_returning_state_overwrites_expired_version(spark, scratch):
    dim = wallet_loads(spark, scratch, [[wallet(1)], [wallet(2, status="SUSPENDED")], [wallet(3)]])
    assert rows(dim, "currentflag", "wallet_status") == [(False, "SUSPENDED"), (True, "ACTIVE")]


def test_new_number_gives_second_current_row(spark, scratch):
    dim = wallet_loads(spark, scratch, [[wallet(1)], [wallet(2, walletnumber="N2")]])
    assert rows(dim, "walletnumber", "currentflag") == [("N1", True), ("N2", True)]


def test_two_states_on_first_load_are_both_current(spark, scratch):
    dim = wallet_loads(spark, scratch, [[wallet(1), wallet(1, status="CLOSED", lastmodified="2024-01-01T00:00:01Z")]])
    assert rows(dim, "currentflag", "wallet_status") == [(True, "ACTIVE"), (True, "CLOSED")]


def test_two_changes_in_one_batch_fail(spark, scratch):
    with pytest.raises(ContractViolation):
        wallet_loads(spark, scratch, [[wallet(1)], [wallet(2, status="B"),
                                                     wallet(2, status="C", lastmodified="2024-01-02T00:00:01Z")]])


def test_equal_keys_and_modification_fail_staging(spark, scratch):
    with pytest.raises(ContractViolation):
        wallet_loads(spark, scratch, [[wallet(1), wallet(1, status="CLOSED")]])


def test_null_lastname_and_empty_hash_alike(spark, scratch):
    dim = wallet_loads(spark, scratch, [[wallet(1, lastname=None)], [wallet(2, lastname="")]])
    assert rows(dim, "operation", "currentflag") == [("update", True)]


def test_wallet_full_refresh_keeps_ids(spark, scratch):
    dim = wallet_loads(spark, scratch, [[wallet(1)], [wallet(2, status="B")]])
    current_id = dim.where("currentflag").first()["id"]
    refreshed = full_refresh_wallets(spark, raw(spark, scratch, [wallet(2, status="B")], WALLET_RAW_SCHEMA), dim,
                                     run_ts(3), run_dir(scratch))
    got = refreshed.collect()
    assert len(got) == 1 and got[0]["id"] == current_id and got[0]["operation"] == "update"


def test_history_load_keeps_latest_delivery(spark, scratch):
    dim = wallet_loads(spark, scratch, [[wallet(1), wallet(1, walletid="W2", walletnumber=None)]])
    later = [wallet(2, status="SUSPENDED"), wallet(2, status="CLOSED", lastmodified="2024-01-02T00:00:09Z"),
             wallet(2, walletid="W2", walletnumber=None, name="Bo"), wallet(2, walletid=None)]
    out = scd2_history_load(spark, raw(spark, scratch, later, WALLET_RAW_SCHEMA), dim, run_ts(2), run_dir(scratch))
    got = rows(out, "walletid", "operation", "currentflag", "wallet_status", "wallet_name")
    assert got == sorted([("W1", "exp", False, "ACTIVE", "Ann"), ("W1", "insert", True, "CLOSED", "Ann"),
                          ("W2", "update", True, "ACTIVE", "Bo")])


def test_null_wallet_number_never_refreshes_or_expires(spark, scratch):
    first, second, third = wallet_loads(spark, scratch, [[wallet(1, walletnumber=None)],
                                                         [wallet(2, walletnumber=None)],
                                                         [wallet(3, walletnumber=None, status="CLOSED")]], every=True)
    assert rows(second, "id", "operation") == rows(first, "id", "operation")
    assert rows(third, "currentflag", "wallet_status") == [(True, "ACTIVE"), (True, "CLOSED")]


def test_key_gone_from_the_source_stays_untouched(spark, scratch):
    first, second = wallet_loads(spark, scratch, [[wallet(1), wallet(1, walletid="W2", walletnumber="N2")],
                                                  [wallet(2, walletid="W2", walletnumber="N2", name="Bo")]],
                                 every=True)
    w1_before = [tuple(r) for r in first.where("walletid = 'W1'").collect()]
    assert [tuple(r) for r in second.where("walletid = 'W1'").collect()] == w1_before
