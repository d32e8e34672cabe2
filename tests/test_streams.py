"""Streams give the same result however the input is split into micro-batches, and after a restart."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from tests.conftest import data_dir
from tidemark.plans.common import EMITTED
from tidemark.sources.tables import VersionedTable
from tidemark.streaming import jobs


def split_copy(spark, src_dir, scratch, name, parts, only=None):
    """Copy a raw table into ``parts`` files ordered by emission (optionally only some of them)."""
    out = os.path.join(scratch, "tables")
    df = spark.read.parquet(os.path.join(src_dir, f"{name}.parquet"))
    bucket = F.ntile(parts).over(Window.orderBy(EMITTED, "_airbyte_ab_id"))
    tagged = df.withColumn("_part", bucket)
    for i in range(1, parts + 1):
        if only is not None and i not in only:
            continue
        tagged.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("errorifexists") \
            .parquet(os.path.join(out, f"{name}.parquet", f"part-{i:03d}"))
    return out


def test_transaction_stream_is_split_independent(spark, scratch):
    src = data_dir("sf0.01")
    one = jobs.transaction_stream_latest(spark, src, os.path.join(scratch, "one"))
    many_dir = split_copy(spark, src, scratch, "transactiondetails", 5)
    many = jobs.transaction_stream_latest(spark, many_dir, os.path.join(scratch, "many"), files_per_batch=1)
    assert rows_of_spark(one) == rows_of_spark(many)


def test_wallet_streams_resume_after_restart(spark, scratch):
    src = data_dir("sf0.01")
    whole = os.path.join(scratch, f"whole-{uuid.uuid4().hex}")
    ref_latest = jobs.wallet_stream_latest(spark, src, whole)
    ref_hourly = jobs.wallet_hourly_activity_stream(spark, src, whole + "-h")

    staged = os.path.join(scratch, "staged")
    first = split_copy(spark, src, staged, "walletdetails", 4, only={1, 2})
    sink, sink_h = os.path.join(scratch, "sink"), os.path.join(scratch, "sink-h")
    jobs.wallet_stream_latest(spark, first, sink)
    jobs.wallet_hourly_activity_stream(spark, first, sink_h)
    rest = split_copy(spark, src, staged, "walletdetails", 4, only={3, 4})
    assert rest == first
    latest = jobs.wallet_stream_latest(spark, first, sink)
    hourly = jobs.wallet_hourly_activity_stream(spark, first, sink_h)
    assert rows_of_spark(latest) == rows_of_spark(ref_latest)
    assert rows_of_spark(hourly) == rows_of_spark(ref_hourly)


def test_replayed_epoch_is_not_counted_twice(spark, scratch):
    src = data_dir("sf0.01")
    raw = spark.read.parquet(os.path.join(src, "transactiondetails.parquet"))
    state = raw.where("txndetailsid IS NOT NULL").groupBy("txndetailsid").agg(F.count(F.lit(1)).alias("n"))
    sink = jobs.UpsertLog(spark, os.path.join(scratch, "replay"), ["txndetailsid"])
    sink(state, 0)
    sink(state, 0)
    sink(state.where("n > 1").withColumn("n", F.col("n") * 10), 1)
    got = {r["txndetailsid"]: r["n"] for r in sink.read().collect()}
    want = {r["txndetailsid"]: (r["n"] * 10 if r["n"] > 1 else r["n"]) for r in state.collect()}
    assert got == want


def test_null_keys_are_quarantined(spark, scratch):
    src = data_dir("odd")
    root = os.path.join(scratch, "q")
    jobs.transaction_stream_latest(spark, src, root)
    raw = spark.read.parquet(os.path.join(src, "transactiondetails.parquet"))
    assert jobs.quarantined_rows(spark, root).count() == raw.where("txndetailsid IS NULL").count() > 0


def test_type_2_stream_restarts_after_a_crash_before_publishing(spark, scratch, monkeypatch):
    src = data_dir("sf0.001")
    clean = jobs.wallet_stream_scd2(spark, src, os.path.join(scratch, "clean"))

    def crash(*args, **kwargs):
        raise OSError("stopped after the writes")

    cut = os.path.join(scratch, "cut")
    with monkeypatch.context() as patched:
        patched.setattr(VersionedTable, "publish", crash)
        with pytest.raises(StreamingQueryException):
            jobs.wallet_stream_scd2(spark, src, cut)
    assert rows_of_spark(jobs.wallet_stream_scd2(spark, src, cut)) == rows_of_spark(clean)
