"""Rebuild dimensions from history as if one load had run at every midnight, in order.

A daily run at midnight D reads the raw rows emitted after the previous
run's midnight and at or before D (the first run reads everything up to its
midnight). So each raw row belongs to exactly one run: the first midnight at
or after its emission.

Transactions: a deduplicating type 1 load per day keeps, per key, the latest
delivery among that day's rows and counts one update per run. Folding a
chunk of consecutive days at once therefore gives exactly the day-by-day
result: per key, the number of runs that saw it and the values of its
latest delivery on the last of them. Each chunk reads the previous chunk's
published dimension and is published with its last day, so a restart
resumes after the last completed day.

Wallets: a type 2 load per day keeps the latest delivery per (walletid,
walletnumber); consecutive days with the same hash refresh one version and a
changed hash closes it and opens the next. Per key that is a run-length
encoding of the daily hashes, computed with a window over at most one row
per key and day.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import ntz_epoch, null_safe_concat, try_parse_instant
from tidemark.plans.common import EMITTED, RECORD_ID, duck_instant_sql, read_table
from tidemark.plans.transactions import raw_transactions, stage_transactions
from tidemark.plans.wallets import stage_wallets
from tidemark.sources.schemas import TRANSACTION_DIM_SCHEMA, WALLET_DIM_SCHEMA
from tidemark.sources.tables import ROW_LOCATOR, VersionedTable, new_run_dir

DAY_US = 86_400_000_000
HOUR_US = 3_600_000_000
# Run instant handed to staging when the real one is set per row afterwards.
_PLACEHOLDER_RUN = datetime(1970, 1, 1, tzinfo=timezone.utc)

# First and last daily run of the registered backfills.
FIRST_RUN_DAY = date(2026, 1, 2)
LAST_RUN_DAY = date(2026, 5, 1)


def midnight(d: date) -> datetime:
    return datetime(d.year, d.month, d.day, tzinfo=timezone.utc)


def _us(ts: datetime) -> int:
    return int(ts.timestamp()) * 1_000_000


def run_instant_us(emitted: Column, first_run_us: int) -> Column:
    """Epoch microseconds of the daily run that reads a row: its next midnight, at least the first run."""
    us = F.unix_micros(emitted)
    return F.greatest(F.ceil(us / F.lit(DAY_US)) * F.lit(DAY_US), F.lit(first_run_us)).cast("bigint")


def _ntz(us: Column, plus_hours: int = 0) -> Column:
    return F.timestamp_add("MICROSECOND", us + F.lit(plus_hours * HOUR_US), ntz_epoch())


def _instant(us: Column, plus_hours: int = 0) -> Column:
    return F.timestamp_micros(us + F.lit(plus_hours * HOUR_US))


def _run_text(us: Column) -> Column:
    """Run time text of a run instant, as surrogate keys embed it ('YYYY-MM-DD HH:MM:SS+00')."""
    return F.concat(F.date_format(_ntz(us), "yyyy-MM-dd HH:mm:ss"), F.lit("+00"))


def _latest_delivery(cols: list[str]) -> Column:
    """Ordering struct of a raw row: modification instant, emission, record id, then the row itself."""
    return F.struct(try_parse_instant("lastmodified").alias("o1"), F.col(EMITTED).alias("o2"),
                    F.col(RECORD_ID).alias("o3"), F.struct(*[F.col(c) for c in cols]).alias("row"))


def _window(raw: DataFrame, lo_us: int | None, hi_us: int, first_us: int) -> DataFrame:
    rows = raw.where(F.col(EMITTED) <= F.lit(datetime.fromtimestamp(hi_us / 1e6, timezone.utc)))
    if lo_us is not None:
        rows = rows.where(F.col(EMITTED) > F.lit(datetime.fromtimestamp(lo_us / 1e6, timezone.utc)))
    return rows.withColumn("_run_us", run_instant_us(F.col(EMITTED), first_us))


# ------------------------------------------------------------- transactions

def _null_key_rows(rows: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with a NULL key: each is added by its own run with counter 0."""
    salt = F.col(ROW_LOCATOR) if ROW_LOCATOR in rows.columns else F.col(RECORD_ID)
    staged = stage_transactions(rows, None, _PLACEHOLDER_RUN,
                                extra_columns={"_run_us": F.col("_run_us"), "_salt": salt})
    over = {
        "id": F.md5(null_safe_concat([F.col("_salt"), _run_text(F.col("_run_us"))], "-")),
        "upd_counter": F.lit(0).cast("int"),
        "loaddate": _ntz(F.col("_run_us"), 3),
    }
    return staged.select(*[(over[c] if c in over else F.col(c)).alias(c) for c in cols])


def transaction_chunk(raw: DataFrame, prev: DataFrame | None, first_us: int, lo_us: int | None,
                      hi_us: int) -> DataFrame:
    """The transaction dimension after the daily runs with instants in (lo_us, hi_us] (lazy)."""
    rows = _window(raw, lo_us, hi_us, first_us)
    cols = TRANSACTION_DIM_SCHEMA.fieldNames()
    per_day = rows.where(F.col("txndetailsid").isNotNull()).groupBy("txndetailsid", "_run_us").agg(
        F.max(_latest_delivery(raw.columns)).alias("best"))
    per_key = per_day.groupBy("txndetailsid").agg(
        F.count(F.lit(1)).alias("_runs"), F.min("_run_us").alias("_first_us"),
        F.max(F.struct("_run_us", "best")).alias("_last"))
    kept = per_key.select(*[F.col(f"_last.best.row.{c}").alias(c) for c in raw.columns],
                          "_runs", "_first_us", F.col("_last._run_us").alias("_run_us"))
    staged = stage_transactions(kept, None, _PLACEHOLDER_RUN, extra_columns={
        "_runs": F.col("_runs"), "_first_us": F.col("_first_us"), "_run_us": F.col("_run_us")})
    if prev is not None:
        known = prev.where(F.col("txndetailsid").isNotNull()).select(
            "txndetailsid", F.col("id").alias("_prev_id"), F.col("upd_counter").alias("_prev_counter"))
        staged = staged.join(known, "txndetailsid", "left")
    else:
        staged = staged.withColumn("_prev_id", F.lit(None).cast("string")) \
            .withColumn("_prev_counter", F.lit(None).cast("int"))
    counter = F.when(F.col("_prev_id").isNotNull(), F.col("_prev_counter") + F.col("_runs")) \
        .otherwise(F.col("_runs") - 1).cast("int")
    over = {
        "id": F.coalesce(F.col("_prev_id"),
                         F.md5(null_safe_concat([F.col("txndetailsid"), _run_text(F.col("_first_us"))], "-"))),
        "operation": F.when(counter > 0, F.lit("update")).otherwise(F.lit("insert")),
        "upd_counter": counter,
        "loaddate": _ntz(F.col("_run_us"), 3),
    }
    changed = staged.select(*[(over[c] if c in over else F.col(c)).alias(c) for c in cols])
    added_null = _null_key_rows(rows.where(F.col("txndetailsid").isNull()), cols)
    if prev is None:
        return changed.unionByName(added_null)
    untouched = prev.join(per_key.select("txndetailsid"), "txndetailsid", "left_anti").select(*cols)
    return untouched.unionByName(changed).unionByName(added_null)


def transaction_backfill(spark: SparkSession, raw: DataFrame, first_day: date, last_day: date, root: str,
                         chunk_days: int = 30) -> DataFrame:
    """Replay daily type 1 runs from ``first_day`` to ``last_day`` into the versioned table at ``root``.

    Each chunk of days is published with its last day as note; when the table
    already holds a published chunk, the replay resumes after it.
    """
    table = VersionedTable(spark, root)
    first_us = _us(midnight(first_day))
    prev, start = None, first_day
    cur = table.current()
    if cur is not None:
        prev = spark.read.parquet(cur[1])
        notes = table.spark.read.parquet(table.log_path).where(F.col("seq") == cur[0]).first()["note"]
        start = date.fromisoformat(notes) + timedelta(days=1)
    while start <= last_day:
        end = min(last_day, start + timedelta(days=chunk_days - 1))
        lo = None if start == first_day else _us(midnight(start - timedelta(days=1)))
        nxt = transaction_chunk(raw, prev, first_us, lo, _us(midnight(end)))
        prev = table.publish_new(nxt, note=end.isoformat())
        start = end + timedelta(days=1)
    return prev


TRANSACTION_DAILY_BACKFILL_SQL = """
WITH r AS (
  SELECT *, {lm} AS lm,
         greatest(CAST(ceil(epoch_us(_airbyte_emitted_at) / 86400000000.0) AS BIGINT) * 86400000000,
                  epoch_us(TIMESTAMPTZ '2026-01-02 00:00:00+00')) AS run_us
  FROM transactiondetails
  WHERE txndetailsid IS NOT NULL AND _airbyte_emitted_at <= TIMESTAMPTZ '2026-05-01 00:00:00+00'),
k AS (SELECT txndetailsid, count(DISTINCT run_us) AS runs, max(run_us) AS last_us FROM r GROUP BY txndetailsid),
l AS (SELECT r.*, row_number() OVER (PARTITION BY r.txndetailsid
                                      ORDER BY lm DESC NULLS LAST, _airbyte_emitted_at DESC, _airbyte_ab_id DESC) AS rn
      FROM r JOIN k ON k.txndetailsid = r.txndetailsid AND r.run_us = k.last_us)
SELECT l.txndetailsid, l.transactionstatus,
       CASE WHEN regexp_full_match(trim(l.txnrequestedamount_aibyte_transform),
                                   '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?')
            THEN CAST(trim(l.txnrequestedamount_aibyte_transform) AS DOUBLE) END AS txn_amount,
       CAST(timezone('UTC', l.lm) + INTERVAL 3 HOUR AS TIMESTAMP) AS modified_local,
       CAST(k.runs - 1 AS INTEGER) AS upd_counter,
       CASE WHEN k.runs > 1 THEN 'update' ELSE 'insert' END AS operation,
       make_timestamp(k.last_us) + INTERVAL 3 HOUR AS loaddate
FROM l JOIN k ON k.txndetailsid = l.txndetailsid WHERE l.rn = 1
""".format(lm=duck_instant_sql("lastmodified"))


def transaction_daily_backfill(spark: SparkSession, tables_dir: str, first_day: date = FIRST_RUN_DAY,
                               last_day: date = LAST_RUN_DAY) -> DataFrame:
    """Transaction dimension rebuilt by daily runs; one row per non-NULL key with its final state."""
    root = f"{new_run_dir(spark, 'transaction_daily_backfill')}/transactions_dimension"
    dim = transaction_backfill(spark, raw_transactions(spark, tables_dir), first_day, last_day, root)
    return dim.where(F.col("txndetailsid").isNotNull()).select(
        "txndetailsid", "transactionstatus", "txn_amount",
        F.col("transaction_modifiedat_local").alias("modified_local"), "upd_counter", "operation", "loaddate")


# ------------------------------------------------------------------ wallets

def wallet_backfill(raw: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Wallet type 2 dimension after daily runs from ``first_day`` to ``last_day`` (lazy)."""
    first_us = _us(midnight(first_day))
    rows = _window(raw, None, _us(midnight(last_day)), first_us).where(F.col("walletid").isNotNull())
    per_day = rows.groupBy("walletid", "walletnumber", "_run_us").agg(
        F.max(_latest_delivery(raw.columns)).alias("best"))
    kept = per_day.select(*[F.col(f"best.row.{c}").alias(c) for c in raw.columns], "_run_us")
    staged = stage_wallets(kept, None, _PLACEHOLDER_RUN, extra_columns={
        "_run_us": F.col("_run_us"), "_lastmodified": F.col("lastmodified")})
    key = ["walletid", "walletnumber"]
    by_day = Window.partitionBy(*key).orderBy("_run_us")
    prev_hash = F.lag("hash_column").over(by_day)
    opens = F.when(prev_hash.isNull() | (prev_hash != F.col("hash_column")), 1).otherwise(0)
    marked = staged.withColumn("_opens", opens).withColumn(
        "_version", F.sum("_opens").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    cols = WALLET_DIM_SCHEMA.fieldNames()
    versions = marked.groupBy(*key, "_version").agg(
        F.count(F.lit(1)).alias("_days"),
        F.min(F.struct("_run_us", "_lastmodified")).alias("_first"),
        F.max(F.struct("_run_us", F.struct(*[F.col(c) for c in cols]).alias("v"))).alias("_last"))
    by_version = Window.partitionBy(*key).orderBy("_version")
    versions = versions.withColumn("_next_us", F.lead("_first._run_us").over(by_version))
    closed = F.col("_next_us").isNotNull()
    first_id = F.md5(null_safe_concat([F.col("walletid"), F.col("walletnumber"), F.col("_first._lastmodified"),
                                       _run_text(F.col("_first._run_us"))], "-"))
    over = {
        "walletid": F.col("walletid"),
        "walletnumber": F.col("walletnumber"),
        "id": first_id,
        "operation": F.when(closed, F.lit("exp")).when(F.col("_days") > 1, F.lit("update")).otherwise(F.lit("insert")),
        "currentflag": ~closed,
        "expdate": F.when(closed, _instant(F.col("_next_us"), 3)),
        "loaddate": F.when(closed, _ntz(F.col("_next_us"), 3)).otherwise(_ntz(F.col("_last._run_us"), 3)),
    }
    return versions.select(*[(over[c] if c in over else F.col(f"_last.v.{c}")).alias(c) for c in cols])


def wallet_daily_backfill(spark: SparkSession, tables_dir: str, first_day: date = FIRST_RUN_DAY,
                          last_day: date = LAST_RUN_DAY) -> DataFrame:
    """Wallet history dimension rebuilt by daily type 2 runs, published as a new table."""
    root = f"{new_run_dir(spark, 'wallet_daily_backfill')}/wallets_dimension"
    dim = wallet_backfill(read_table(spark, tables_dir, "walletdetails"), first_day, last_day)
    return VersionedTable(spark, root).publish_new(dim)
