"""The strict loads of one raw row per key, against plain Python classification of the same staged rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from tests.conftest import data_dir
from tidemark.plans import wallets
from tidemark.plans.common import read_table

RUN_TIME = dt.datetime(2026, 5, 1, 3)
SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


def bag(rows, columns, skip=()):
    return Counter(tuple(r[c] for c in columns if c not in skip) for r in rows)


def dicts(df):
    return [r.asDict() for r in df.collect()]


def by(rows, key):
    out = defaultdict(list)
    for r in rows:
        if r[key] is not None:
            out[r[key]].append(r)
    return out


def wallet_changes(staged, dim):
    """Refreshed, expired and new rows of a wallet run."""
    known, refreshed, expired, new = by(dim, "walletid"), [], [], []
    for s in staged:
        own = known.get(s["walletid"], [])
        if not own:
            new.append(s)
        for d in own:
            changed = None not in (d["hash_column"], s["hash_column"]) and d["hash_column"] != s["hash_column"]
            if d["currentflag"] and changed:
                new.append(s)
            if s["walletnumber"] is None or d["walletnumber"] != s["walletnumber"] or s["loaddate"] <= d["loaddate"]:
                continue
            if d["hash_column"] == s["hash_column"] and d["operation"] != "exp":
                refreshed.append({**s, "id": d["id"], "operation": "update"})
            if d["currentflag"] and changed:
                # expdate is an instant: the run time plus three hours.
                expired.append({**d, "operation": "exp", "currentflag": False, "loaddate": RUN_TIME, "expdate": RUN_TIME})
    return refreshed, expired, new


@SCALES
def test_wallet_changes_match_python(spark, scale):
    tables = data_dir(scale)
    staged, dim = dicts(wallets.wallet_staging(spark, tables)), dicts(read_table(spark, tables, "wallets_dimension"))
    parts = wallet_changes(staged, dim)
    columns = wallets.WALLET_DIM_SCHEMA.fieldNames()
    jobs = [wallets.wallet_refreshed_rows, wallets.wallet_expired_rows, wallets.wallet_new_versions]
    for job, want in zip(jobs, parts, strict=True):
        assert want and bag(job(spark, tables).collect(), columns) == bag(want, columns), job.__name__
    assert bag(wallets.wallet_change_set(spark, tables).collect(), columns) == bag([r for p in parts for r in p], columns)


@SCALES
def test_first_wallet_load_keeps_every_raw_row(spark, scale):
    tables = data_dir(scale)
    out = dicts(wallets.wallet_first_load(spark, tables))
    raw = read_table(spark, tables, "walletdetails_latest").collect()
    assert Counter(r["walletid"] for r in out) == Counter(r["walletid"] for r in raw)
    assert {(r["operation"], r["currentflag"], r["expdate"], r["loaddate"]) for r in out} == {("insert", True, None, RUN_TIME)}
    staged = {r["walletid"]: r for r in dicts(wallets.wallet_staging(spark, tables))}
    assert staged and all(staged[r["walletid"]] == r for r in out if r["walletid"] in staged)


def transaction_changes(staged, dim):
    known, updated, new = by(dim, "txndetailsid"), [], []
    for s in staged:
        own = known.get(s["txndetailsid"], [])
        if not own:
            new.append({**s, "upd_counter": 0})
        for d in own:
            counter = None if d["upd_counter"] is None else d["upd_counter"] + 1
            updated.append({**s, "id": d["id"], "operation": "update", "upd_counter": counter})
    return updated, new
