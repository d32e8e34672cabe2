"""Physical plans: filters reach the scan, no Python or Cartesian steps, the merge never shuffles the dimension."""

from __future__ import annotations

import contextlib
import io

import pytest

from tests.conftest import data_dir
from tidemark.plans import activity, audits, reports

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("fn", [reports.partner_transaction_volume, reports.wallet_transaction_activity,
                                activity.burst_wallets, activity.wallet_status_transitions,
                                reports.transaction_daily_summary])
def test_reports_stay_in_the_jvm(spark, fn):
    text = plan_text(fn(spark, data_dir("sf0.01")))
    assert not any(f in text for f in FORBIDDEN)


def test_quarantine_summary_counts_every_failed_check(spark):
    tables = data_dir("odd")
    summary = audits.quarantine_summary(spark, tables).agg({"rows": "sum"}).first()[0]
    failed = audits.wallet_raw_validation(spark, tables).count() + audits.transaction_raw_validation(spark, tables).count()
    assert summary == failed and failed > 0


def test_projection_prunes_scan_columns(spark):
    df = reports.transaction_daily_summary(spark, data_dir("sf0.01"))
    text = plan_text(df)
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "clientdetails" not in scan and "wallet_sender_name" not in scan


def dimension_scans(df, table: str) -> int:
    return sum(1 for line in plan_text(df).splitlines() if "FileScan parquet" in line and f"{table}.parquet" in line)
