"""Queries without reference SQL, checked against brute-force Python, exact round trips or held-out accuracy."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import re
import uuid
from collections import Counter

import duckdb
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.test_loads import raw, run_ts, wallet
from tidemark.operators.contracts import ContractViolation
from tidemark.plans import accumulate, activity, audits, backfill, quality, reports, risk, wallets
from tidemark.plans.common import read_table
from tidemark.sources.schemas import WALLET_RAW_SCHEMA
from tidemark.sources.tables import write_table

ISO = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?")


def py_canonical(text):
    try:
        return json.dumps(json.loads(text), sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    except ValueError:
        return text


def py_hash(r):
    parts = []
    for c in wallets.WALLET_TRACKED:
        v = r[c]
        if v is None:
            parts.append("")
        elif c == "clientdata":
            parts.append(py_canonical(v))
        elif c == "pinsetflag":
            parts.append("true" if v else "false")
        elif c == "waivedamount":
            parts.append(f"{v:.2f}")
        else:
            parts.append(str(v))
    return hashlib.md5("::".join(parts).encode("utf-8")).hexdigest()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_row_hashes_match_python(spark, scale):
    tables = data_dir(scale)
    raw_rows = read_table(spark, tables, "walletdetails").collect()
    want = Counter((r["_airbyte_ab_id"], py_hash(r)) for r in raw_rows)
    got = Counter((r["_airbyte_ab_id"], r["hash_column"]) for r in wallets.wallet_row_hashes(spark, tables).collect())
    assert got == want


def test_clientdata_canonical_matches_python(spark):
    for r in quality.clientdata_canonical(spark, data_dir("odd")).collect():
        assert r["canonical"] == py_canonical(r["clientdata"])
        try:
            json.loads(r["clientdata"])
            assert r["valid"] is True
        except ValueError:
            assert r["valid"] is False


def py_instant_ok(text):
    t = text.strip().upper()
    if not ISO.fullmatch(t):
        return False
    try:
        dt.datetime.fromisoformat(t.replace("Z", "+00:00"))
        return True
    except ValueError:
        return False


def py_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_wallet_validation_matches_python(spark, scale):
    tables = data_dir(scale)
    want = Counter()
    for r in read_table(spark, tables, "walletdetails").collect():
        for c in quality.WALLET_TIME_COLUMNS:
            if r[c] is not None and not py_instant_ok(r[c]):
                want[(r["_airbyte_ab_id"], c, "bad_timestamp")] += 1
        for c in ("clientdata", "registeredby"):
            if r[c] is not None and not py_object(r[c]):
                want[(r["_airbyte_ab_id"], c, "bad_json")] += 1
    got = Counter((r["_airbyte_ab_id"], r["column"], r["reason"])
                  for r in audits.wallet_raw_validation(spark, tables).collect())
    assert got == want


def test_transaction_validation_matches_python(spark):
    tables = data_dir("odd")
    amount = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")
    want = Counter()
    for r in read_table(spark, tables, "transactiondetails").collect():
        for c in quality.MONEY_COLUMNS[:5]:
            if r[c] is not None and not amount.fullmatch(r[c].strip()):
                want[(r["_airbyte_ab_id"], c, "bad_amount")] += 1
        for c in quality.TRANSACTION_TIME_COLUMNS:
            if r[c] is not None and not py_instant_ok(r[c]):
                want[(r["_airbyte_ab_id"], c, "bad_timestamp")] += 1
        if r["clientdetails"] is not None and not py_object(r["clientdetails"]):
            want[(r["_airbyte_ab_id"], "clientdetails", "bad_json")] += 1
    got = Counter((r["_airbyte_ab_id"], r["column"], r["reason"])
                  for r in audits.transaction_raw_validation(spark, tables).collect())
    assert got == want
    assert sum(want.values()) > 0


def test_validation_stages_all_other_rows(spark, scratch):
    tables = data_dir("odd")
    for job, table, staged in ((audits.wallet_raw_validation, "walletdetails", "wallets_stg"),
                               (audits.transaction_raw_validation, "transactiondetails", "transactions_stg")):
        run_dir = f"{scratch}/validated-{table}"
        bad = {r["_airbyte_ab_id"] for r in job(spark, tables, run_dir).collect()}
        good = [r for r in read_table(spark, tables, table).select("_airbyte_ab_id").collect() if r[0] not in bad]
        assert bad and spark.read.parquet(f"{run_dir}/{staged}").count() == len(good)


def test_approx_daily_active_wallets_within_three_percent(spark):
    tables = data_dir("sf0.01")
    con = duckdb.connect()
    exact = dict(con.execute(f"""
        SELECT CAST(CAST(createdat AS TIMESTAMPTZ) AT TIME ZONE 'UTC' + INTERVAL 3 HOUR AS DATE) AS d,
               count(DISTINCT walletdetailsid)
        FROM read_parquet('{os.path.join(tables, 'transactiondetails.parquet')}')
        WHERE createdat IS NOT NULL GROUP BY d""").fetchall())
    got = {r["day"]: r["active_wallets"] for r in activity.approx_daily_active_wallets(spark, tables).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.03 * n, (d, got[d], n)


def test_approx_quantiles_rank_error(spark):
    tables = data_dir("sf0.01")
    amounts = {}
    for r in read_table(spark, tables, "transactions_dimension").where("txn_amount IS NOT NULL").collect():
        amounts.setdefault(r["txntype"], []).append(r["txn_amount"])
    for r in reports.approx_amount_quantiles(spark, tables).collect():
        values = sorted(amounts[r["txntype"]])
        n = len(values)
        assert r["transactions"] == n
        for q, v in ((0.5, r["p50"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k / n - q) for k in ranks) <= 0.01 + 1.0 / n, (r["txntype"], q)


def test_reversal_scores_of_later_transactions_beat_the_type_alone(spark):
    settled = read_table(spark, data_dir("sf0.1"), "settled_transactions")

    def auc(scored):
        held_out = scored.where("reversal_score IS NOT NULL").select(
            "reversal_score", F.col("isreversedflag").cast("double").alias("label"))
        return BinaryClassificationEvaluator(rawPredictionCol="reversal_score", labelCol="label").evaluate(held_out)

    scored = risk.scores_from_the_past(settled)
    assert scored.count() == settled.count()
    by_type = risk.scores_from_the_past(settled, pipeline=risk.reversal_pipeline(["type_label"], ["created_hour"]))
    assert auc(scored) > max(0.7, auc(by_type) + 0.1)


def test_reversal_scores_never_use_later_rows(spark):
    settled = read_table(spark, data_dir("sf0.001"), "settled_transactions")
    cut = settled.agg(F.percentile_approx(risk.CREATED, 0.5)).first()[0]
    later = F.col(risk.CREATED) >= F.lit(cut.isoformat(sep=" ")).cast("timestamp_ntz")
    # Outcomes turned around for the test in the second half.
    turned = settled.withColumn("isreversedflag", F.when(later, ~F.col("isreversedflag")).otherwise(F.col("isreversedflag")))
    one, two = ({r.txndetailsid: r.reversal_score for r in risk.scores_from_the_past(t, periods=2).collect()}
                for t in (settled, turned))
    assert one == pytest.approx(two) and any(one.values())
    assert risk.scores_from_the_past(settled.limit(0)).count() == 0


def test_raw_schema_check_flags_changes(spark, scratch):
    tables = data_dir("sf0.001")
    ok = {(r["table_name"], r["column_name"]): r["status"] for r in audits.raw_schema_check(spark, tables).collect()}
    assert ok[("walletdetails", "_airbyte_ab_id")] == "extra"
    assert {s for k, s in ok.items() if k[1] != "_airbyte_ab_id"} == {"ok"}
    changed = os.path.join(scratch, "tables")
    w = spark.read.parquet(os.path.join(tables, "walletdetails.parquet"))
    w.drop("partnerid").withColumn("pinsetflag", F.col("pinsetflag").cast("string")) \
        .write.parquet(os.path.join(changed, "walletdetails.parquet"))
    spark.read.parquet(os.path.join(tables, "transactiondetails.parquet")) \
        .write.parquet(os.path.join(changed, "transactiondetails.parquet"))
    got = {(r["table_name"], r["column_name"]): r["status"] for r in audits.raw_schema_check(spark, changed).collect()}
    assert got[("walletdetails", "partnerid")] == "missing"
    assert got[("walletdetails", "pinsetflag")] == "retyped"
    with pytest.raises(ContractViolation):
        audits.raw_schema_check(spark, changed, fail=True)


def test_point_in_time_after_everything_is_the_live_version(spark):
    tables = data_dir("sf0.01")
    later = reports.wallet_point_in_time(spark, tables, as_of=dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc))
    live = reports.live_wallet_version(read_table(spark, tables, "wallets_dimension"))
    assert later.count() == later.select("walletid").distinct().count()
    assert {(r["walletid"], r["id"]) for r in later.collect()} == {(r["walletid"], r["id"]) for r in live.collect()}


def test_accumulating_staging_keeps_only_unreplaced_previous_rows(spark):
    tables = data_dir("sf0.01")
    rows = accumulate.staging_delete_insert(spark, tables).collect()
    for table in ("wallets_stg", "transactions_stg"):
        mine = [r for r in rows if r["table_name"] == table]
        batch_keys = {(r["business_key"], r["walletnumber"]) for r in mine if r["from_batch"]}
        kept = [r for r in mine if not r["from_batch"]]
        assert all(r["business_key"] is None or (r["walletnumber"] is None and table == "wallets_stg") or
                   (r["business_key"], r["walletnumber"]) not in batch_keys for r in kept)
        assert any(r["from_batch"] for r in mine)


def daily_wallet_rows():
    """Wallet deliveries over three days: a change, a refresh, a return to an earlier state, copies."""
    def at(day, hour, **kw):
        return wallet(day, _airbyte_emitted_at=dt.datetime(2024, 1, day, hour, 0, tzinfo=dt.timezone.utc),
                      lastmodified=f"2024-01-0{day}T0{hour}:00:00Z", **kw)
    return [at(1, 1), at(1, 2, name="Ann B"), at(1, 3, walletid="W2", walletnumber=None),
            at(2, 1, status="SUSPENDED"), at(2, 1, status="SUSPENDED"),
            at(2, 4, walletid="W2", walletnumber=None, name="Bo"),
            at(3, 5), at(3, 6, walletid="W3", walletnumber="N3")]


def test_wallet_backfill_equals_daily_loads(spark, scratch):
    rows = daily_wallet_rows()
    source = raw(spark, scratch, rows, WALLET_RAW_SCHEMA)
    first, last = dt.date(2024, 1, 2), dt.date(2024, 1, 4)
    folded = backfill.wallet_backfill(source, first, last)
    dim = spark.createDataFrame([], wallets.WALLET_DIM_SCHEMA)
    day = first
    while day <= last:
        midnight = backfill.midnight(day)
        seen = source.where(F.col("_airbyte_emitted_at") <= F.lit(midnight))
        mark = None if day == first else (midnight - dt.timedelta(days=1)).replace(tzinfo=None) + dt.timedelta(hours=3)
        run_dir = os.path.join(scratch, f"day-{uuid.uuid4().hex}")
        dim = write_table(wallets.scd2_history_load(spark, seen, dim, midnight, run_dir, mark=mark), run_dir + "/out")
        day += dt.timedelta(days=1)
    cols = wallets.WALLET_DIM_SCHEMA.fieldNames()
    assert Counter(tuple(r[c] for c in cols) for r in folded.collect()) == \
        Counter(tuple(r[c] for c in cols) for r in dim.collect())


def test_history_load_of_stored_dimension_keeps_one_live_version_per_new_key(spark):
    out = wallets.wallet_scd2_history_load(spark, data_dir("sf0.01"))
    assert out.count() == out.select("id").distinct().count()
    assert out.where("id IS NULL").count() == 0
    assert out.where("operation = 'exp' AND (currentflag OR expdate IS NULL)").count() == 0


def test_wallet_stream_latest_matches_python(spark, scratch):
    from tidemark.streaming import jobs as streams

    tables = data_dir("odd")
    raw_rows = [r for r in read_table(spark, tables, "walletdetails").collect() if r["walletid"] is not None]

    def order(r):
        lm = r["lastmodified"]
        instant = None
        if lm is not None and py_instant_ok(lm):
            t = lm.strip().upper()
            if not (t.endswith("Z") or re.search(r"[+-]\d{2}:\d{2}$", t)):
                t += "Z"
            instant = dt.datetime.fromisoformat(t.replace("Z", "+00:00"))
        return (instant is not None, instant or dt.datetime.min.replace(tzinfo=dt.timezone.utc),
                r["_airbyte_emitted_at"], r["_airbyte_ab_id"])

    want = {}
    groups = {}
    for r in raw_rows:
        groups.setdefault((r["walletid"], r["walletnumber"]), []).append(r)
    for key, rs in groups.items():
        best = max(rs, key=order)
        want[key] = (best["walletstatus"], best["displayname"], py_hash(best), len(rs), len({py_hash(x) for x in rs}))
    got = {(r["walletid"], r["walletnumber"]): (r["walletstatus"], r["displayname"], r["hash_column"],
                                                r["deliveries"], r["states"])
           for r in streams.wallet_stream_latest(spark, tables, os.path.join(scratch, "sink")).collect()}
    assert got == want


def test_point_in_time_follows_the_expiry_chain(spark, scratch):
    from tidemark.sources.schemas import WALLET_DIM_SCHEMA

    utc = dt.timezone.utc

    def version(vid, status, current, expdate, walletid="W1"):
        row = {f.name: None for f in WALLET_DIM_SCHEMA.fields}
        row.update(id=vid, operation="insert" if current else "exp", currentflag=current, expdate=expdate,
                   walletid=walletid, walletnumber="N1", wallet_status=status, utc=3,
                   loaddate=dt.datetime(2026, 4, 1, 3))
        return tuple(row[f.name] for f in WALLET_DIM_SCHEMA.fields)

    rows = [version("a", "ACTIVE", False, dt.datetime(2026, 2, 1, tzinfo=utc)),
            version("b", "SUSPENDED", False, dt.datetime(2026, 3, 1, tzinfo=utc)),
            version("c", "CLOSED", True, None),
            version("d", "ACTIVE", True, None, walletid="W2")]
    folder = os.path.join(scratch, "tables")
    spark.createDataFrame(rows, WALLET_DIM_SCHEMA).write.parquet(os.path.join(folder, "wallets_dimension.parquet"))
    for when, want in ((dt.datetime(2026, 1, 15, tzinfo=utc), "a"), (dt.datetime(2026, 2, 15, tzinfo=utc), "b"),
                       (dt.datetime(2026, 3, 15, tzinfo=utc), "c")):
        got = {r["walletid"]: r["id"] for r in reports.wallet_point_in_time(spark, folder, when).collect()}
        assert got == {"W1": want, "W2": "d"}
