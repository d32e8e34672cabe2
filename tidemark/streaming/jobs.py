"""Streaming jobs over the raw e-wallet tables.

* transaction_stream_latest - latest state of every transaction, NULL keys quarantined;
* wallet_stream_latest - latest state and change count of every wallet key;
* wallet_hourly_activity_stream - wallet changes per hour of modification time, late rows counted;
* wallet_stream_scd2 - each micro-batch applied to the wallet dimension as a type 2 load.

The latest-state and hourly streams keep their aggregates in Spark's state
store and upsert only the keys each micro-batch touched into an
:class:`UpsertLog`; distinct pairs and quarantined rows go to exactly-once
file sinks. The type 2 stream folds each micro-batch into the published
dimension with a :class:`FoldingSink`, so its versions depend on which rows
arrive together; the other results don't. All survive restarts through
checkpoints.
No watermark is used: late rows must still be counted, so no state is dropped.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.functions.columns import mark_to_instant, to_local, try_amount, try_parse_instant
from tidemark.operators.cursor import DEFAULT_MARK, high_water_mark
from tidemark.plans.common import EMITTED, RECORD_ID, duck_instant_sql, read_table
from tidemark.plans.wallets import scd2_history_load, wallet_hash
from tidemark.sources.schemas import TRANSACTION_RAW_SCHEMA, WALLET_RAW_SCHEMA
from tidemark.sources.tables import new_run_dir
from tidemark.streaming.sinks import FoldingSink, State, read_raw_stream
from tidemark.streaming.upsert_log import EPOCH, UpsertLog, run_available

HOUR_US = 3_600_000_000


def _delivery_order() -> list:
    return [try_parse_instant("lastmodified").alias("o1"), F.col(EMITTED).alias("o2"), F.col(RECORD_ID).alias("o3")]


# ------------------------------------------------------------- transactions

def _checkpoint(root: str, name: str) -> str:
    return f"{root}/_checkpoint/{name}"


def _with_epoch(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(EPOCH, LongType(), True)])


def transaction_latest_state(stream: DataFrame) -> DataFrame:
    """Streaming aggregation: latest delivery, deliveries and last emission per non-NULL key."""
    latest = F.struct(*_delivery_order(), F.col("transactionstatus"), F.col("walletdetailsid"),
                      try_amount("txnrequestedamount_aibyte_transform").alias("txn_amount"),
                      to_local(try_parse_instant("lastmodified")).alias("modified_local"))
    return stream.where(F.col("txndetailsid").isNotNull()).groupBy("txndetailsid").agg(
        F.max(latest).alias("latest"), F.count(F.lit(1)).alias("deliveries"),
        F.max(EMITTED).alias("last_emitted"))


TRANSACTION_STREAM_LATEST_SQL = f"""
WITH r AS (SELECT *, {duck_instant_sql("lastmodified")} AS lm FROM transactiondetails WHERE txndetailsid IS NOT NULL),
k AS (SELECT txndetailsid, count(*) AS deliveries, max(_airbyte_emitted_at) AS last_emitted FROM r GROUP BY 1),
l AS (SELECT *, row_number() OVER (PARTITION BY txndetailsid
                                   ORDER BY lm DESC NULLS LAST, _airbyte_emitted_at DESC, _airbyte_ab_id DESC) AS rn
      FROM r)
SELECT l.txndetailsid, l.transactionstatus, l.walletdetailsid,
       CASE WHEN regexp_full_match(trim(l.txnrequestedamount_aibyte_transform),
                                   '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?')
            THEN CAST(trim(l.txnrequestedamount_aibyte_transform) AS DOUBLE) END AS txn_amount,
       CAST(timezone('UTC', l.lm) + INTERVAL 3 HOUR AS TIMESTAMP) AS modified_local,
       k.deliveries, k.last_emitted
FROM l JOIN k ON k.txndetailsid = l.txndetailsid WHERE l.rn = 1
"""


def transaction_latest_view(state: DataFrame) -> DataFrame:
    return state.select("txndetailsid", "latest.transactionstatus", "latest.walletdetailsid", "latest.txn_amount",
                        "latest.modified_local", F.col("deliveries").cast("bigint").alias("deliveries"),
                        "last_emitted")


def transaction_stream_latest(spark: SparkSession, tables_dir: str, sink_root: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """Read raw transactions as a stream and keep the latest state of every transaction key.

    The state store keeps one aggregate row per key; each micro-batch upserts
    only the keys it touched into the sink. Rows with a NULL key go to an
    append-only quarantine (an exactly-once file sink) instead.
    """
    root = sink_root or new_run_dir(spark, "transaction_stream_latest")
    stream = read_raw_stream(spark, tables_dir, "transactiondetails", TRANSACTION_RAW_SCHEMA, files_per_batch)
    state = transaction_latest_state(stream)
    sink = UpsertLog(spark, f"{root}/latest", ["txndetailsid"])
    run_available(state.writeStream.outputMode("update").foreachBatch(sink)
                  .option("checkpointLocation", _checkpoint(root, "latest")))
    run_available(stream.where(F.col("txndetailsid").isNull()).writeStream.format("parquet")
                  .option("path", f"{root}/quarantine").option("checkpointLocation", _checkpoint(root, "quarantine")))
    current = sink.read(_with_epoch(state.schema))
    if current is None:
        current = spark.createDataFrame([], state.schema)
    return transaction_latest_view(current)


def quarantined_rows(spark: SparkSession, sink_root: str) -> DataFrame:
    """Raw rows with a NULL key that the transaction stream set aside."""
    return spark.read.schema(TRANSACTION_RAW_SCHEMA).parquet(f"{sink_root}/quarantine")


# ------------------------------------------------------------------ wallets

WALLET_KEY = ["walletid", "walletnumber"]


def wallet_latest_state(stream: DataFrame) -> DataFrame:
    """Streaming aggregation: latest delivery and deliveries per (walletid, walletnumber)."""
    latest = F.struct(*_delivery_order(), F.col("walletstatus"), F.col("displayname"),
                      wallet_hash().alias("hash_column"))
    return stream.where(F.col("walletid").isNotNull()).groupBy(*WALLET_KEY).agg(
        F.max(latest).alias("latest"), F.count(F.lit(1)).alias("deliveries"))


def wallet_latest_view(state: DataFrame, hashes: DataFrame) -> DataFrame:
    h = hashes.groupBy(*WALLET_KEY).agg(F.count(F.lit(1)).alias("states"))
    h = h.select(F.col("walletid").alias("_h_id"), F.col("walletnumber").alias("_h_no"), "states")
    j = state.join(h, (state["walletid"] == h["_h_id"]) & state["walletnumber"].eqNullSafe(h["_h_no"]), "left")
    return j.select("walletid", "walletnumber", "latest.walletstatus", "latest.displayname", "latest.hash_column",
                    F.col("deliveries").cast("bigint").alias("deliveries"),
                    F.coalesce("states", F.lit(0)).cast("bigint").alias("states"))


def wallet_stream_latest(spark: SparkSession, tables_dir: str, sink_root: str | None = None) -> DataFrame:
    """Read raw wallets as a stream and keep the latest state and change count of every wallet key.

    Distinct (key, hash) pairs are found by a streaming de-duplication whose
    new pairs append to an exactly-once file sink; the change count is their
    number per key.
    """
    root = sink_root or new_run_dir(spark, "wallet_stream_latest")
    stream = read_raw_stream(spark, tables_dir, "walletdetails", WALLET_RAW_SCHEMA)
    state = wallet_latest_state(stream)
    sink = UpsertLog(spark, f"{root}/latest", WALLET_KEY)
    run_available(state.writeStream.outputMode("update").foreachBatch(sink)
                  .option("checkpointLocation", _checkpoint(root, "latest")))
    pairs = stream.where(F.col("walletid").isNotNull()).select(*WALLET_KEY, wallet_hash().alias("hash_column")) \
        .dropDuplicates()
    run_available(pairs.writeStream.format("parquet").option("path", f"{root}/hashes")
                  .option("checkpointLocation", _checkpoint(root, "hashes")))
    current = sink.read(_with_epoch(state.schema))
    if current is None:
        current = spark.createDataFrame([], state.schema)
    return wallet_latest_view(current, spark.read.schema(pairs.schema).parquet(f"{root}/hashes"))


def hourly_rows(stream: DataFrame) -> DataFrame:
    """Raw wallet rows with the start (epoch microseconds) of their modification hour."""
    us = F.unix_micros(try_parse_instant("lastmodified"))
    start_us = (F.floor(us / F.lit(HOUR_US)) * F.lit(HOUR_US)).cast("bigint")
    return stream.select(start_us.alias("window_us"), "walletid", EMITTED).where(F.col("window_us").isNotNull())


def hourly_counts(rows: DataFrame) -> DataFrame:
    """Deliveries per hour window, and those emitted more than an hour after the window closed."""
    late = F.unix_micros(F.col(EMITTED)) > F.col("window_us") + F.lit(2 * HOUR_US)
    return rows.groupBy("window_us").agg(F.count(F.lit(1)).alias("deliveries"),
                                         F.count(F.when(late, 1)).alias("late_rows"))


WALLET_HOURLY_ACTIVITY_SQL = f"""
WITH r AS (SELECT walletid, _airbyte_emitted_at AS em,
                  CAST(floor(epoch_us({duck_instant_sql("lastmodified")}) / 3600000000.0) AS BIGINT) * 3600000000 AS w
           FROM walletdetails)
SELECT make_timestamptz(w) AS window_start, count(*) AS deliveries, count(DISTINCT walletid) AS wallets,
       count(*) FILTER (WHERE epoch_us(em) > w + 7200000000) AS late_rows
FROM r WHERE w IS NOT NULL GROUP BY w
"""


def hourly_activity_view(counts: DataFrame, pairs: DataFrame) -> DataFrame:
    wallets = pairs.groupBy("window_us").agg(F.count(F.lit(1)).alias("wallets"))
    j = counts.join(wallets, "window_us", "left")
    return j.select(F.timestamp_micros("window_us").alias("window_start"),
                    F.col("deliveries").cast("bigint").alias("deliveries"),
                    F.coalesce("wallets", F.lit(0)).cast("bigint").alias("wallets"),
                    F.col("late_rows").cast("bigint").alias("late_rows"))


def wallet_hourly_activity_stream(spark: SparkSession, tables_dir: str, sink_root: str | None = None) -> DataFrame:
    """Wallet changes per UTC hour of modification time, with rows that arrived over an hour late.

    No watermark is set, because late rows must still be counted: window
    counts stay in the state store and every batch upserts the windows it
    touched; distinct (window, wallet) pairs append to a file sink.
    """
    root = sink_root or new_run_dir(spark, "wallet_hourly_activity_stream")
    rows = hourly_rows(read_raw_stream(spark, tables_dir, "walletdetails", WALLET_RAW_SCHEMA))
    counts = hourly_counts(rows)
    sink = UpsertLog(spark, f"{root}/counts", ["window_us"])
    run_available(counts.writeStream.outputMode("update").foreachBatch(sink)
                  .option("checkpointLocation", _checkpoint(root, "counts")))
    pairs = rows.where(F.col("walletid").isNotNull()).select("window_us", "walletid").dropDuplicates()
    run_available(pairs.writeStream.format("parquet").option("path", f"{root}/pairs")
                  .option("checkpointLocation", _checkpoint(root, "pairs")))
    current = sink.read(_with_epoch(counts.schema))
    if current is None:
        current = spark.createDataFrame([], counts.schema)
    return hourly_activity_view(current, spark.read.schema(pairs.schema).parquet(f"{root}/pairs"))


# ------------------------------------------------------------ type 2 stream

class Scd2StreamFold:
    """Applies each micro-batch as a deduplicating type 2 load of the wallet dimension.

    A batch's run instant is its latest emission (at least one microsecond
    after the previous run's), so reruns of an epoch give the same rows. Every
    attempt works in a folder of its own, so an epoch that was cut short can
    run again.
    """

    def __init__(self, spark: SparkSession, seed: DataFrame, work_root: str):
        self.spark, self.seed, self.work_root = spark, seed, work_root

    def __call__(self, prev: State | None, batch: DataFrame) -> State:
        dim = self.seed if prev is None else prev["dimension"]
        latest_us = batch.agg(F.unix_micros(F.max(EMITTED))).first()[0]
        last_run = mark_to_instant(high_water_mark(dim))
        latest = last_run if latest_us is None else datetime.fromtimestamp(latest_us / 1e6, timezone.utc)
        run_ts = max(latest, last_run + timedelta(microseconds=1))
        run_dir = f"{self.work_root}/runs/{run_ts:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"
        nxt = scd2_history_load(self.spark, batch, dim, run_ts, run_dir, mark=DEFAULT_MARK)
        return {"dimension": nxt}


def wallet_stream_scd2(spark: SparkSession, tables_dir: str, sink_root: str | None = None) -> DataFrame:
    """Stream raw wallets emitted after the stored dimension's mark into it, one type 2 load per micro-batch."""
    root = sink_root or new_run_dir(spark, "wallet_stream_scd2")
    seed = read_table(spark, tables_dir, "wallets_dimension")
    after = mark_to_instant(high_water_mark(seed))
    stream = read_raw_stream(spark, tables_dir, "walletdetails", WALLET_RAW_SCHEMA).where(
        F.col(EMITTED) > F.lit(after))
    state = FoldingSink(spark, root, Scd2StreamFold(spark, seed, root)).run(stream)
    return seed if state is None else state["dimension"]
