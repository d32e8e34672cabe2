"""Load invariants over random delivery sequences (keys unique within a batch, wallet numbers stable)."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.test_loads import raw, run_dir, run_ts, wallet
from tidemark.plans.wallets import load_wallets
from tidemark.sources.schemas import WALLET_RAW_SCHEMA
from tidemark.sources.tables import write_table

# Per batch: which of four keys are delivered, and with which status (one of three).
batches = st.lists(st.dictionaries(st.integers(0, 3), st.integers(0, 2), max_size=4), min_size=1, max_size=3)
STATUS = ["ACTIVE", "SUSPENDED", "CLOSED"]
SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


def scratch_dir():
    return os.path.join("/tmp", f"tidemark-prop-{uuid.uuid4().hex}")


@SETTINGS
@given(plan=batches)
def test_wallet_versions_stay_consistent(spark, plan):
    folder = scratch_dir()
    dim, seen = None, []
    for n, batch in enumerate(plan, start=1):
        for k, s in batch.items():
            seen.append(wallet(n, walletid=f"W{k}", walletnumber=f"N{k}", status=STATUS[s]))
        d = run_dir(folder)
        dim = write_table(load_wallets(spark, raw(spark, folder, seen, WALLET_RAW_SCHEMA), dim, run_ts(n), d),
                          f"{d}/out")
    rows = dim.collect()
    assert len({r["id"] for r in rows}) == len(rows)
    delivered = {f"W{k}" for b in plan for k in b}
    assert Counter(r["walletid"] for r in rows if r["currentflag"]) == Counter({w: 1 for w in delivered})
    assert all((r["expdate"] is None) == bool(r["currentflag"]) for r in rows)
    last_status = {}
    for b in plan:
        for k, s in b.items():
            last_status[f"W{k}"] = STATUS[s]
    assert {r["walletid"]: r["wallet_status"] for r in rows if r["currentflag"]} == last_status
    assert all(r["loaddate"] <= dt.datetime(2024, 1, len(plan), 4, 0) for r in rows)
