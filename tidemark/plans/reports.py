"""Reports over the wallet and transaction dimensions.

Money is summed as decimal(38,10) and rounded to cents, so totals are exact
and do not depend on the order in which partial sums combine. Joins between
the transaction dimension and wallets first aggregate transactions per
(wallet, day): a hot wallet then contributes one partial row per task, not
all its rows, to the join.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the tables
registered as views under their own names; the tests compare the two.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import (
    DEFAULT_OFFSET_HOURS,
    load_timestamp,
    local_wall_time,
    normalized_label,
    ntz_literal,
)
from tidemark.operators.dedup import latest_per_key
from tidemark.operators.scd import current_rows
from tidemark.plans.common import DEFAULT_RUN_TS, read_table


def cents(col: Column | str) -> Column:
    """Exact sum of a double money column, rounded to 2 decimals (NULL when all NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(F.sum(c.cast("decimal(38,10)")), 2).cast("decimal(38,2)")


def _wallets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "wallets_dimension")


def _txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "transactions_dimension")


def live_wallet_version(wallets: DataFrame) -> DataFrame:
    """One current version per non-NULL walletid: the latest loaddate, then the largest id."""
    cur = current_rows(wallets).where(F.col("walletid").isNotNull())
    return latest_per_key(cur, ["walletid"], [F.col("loaddate"), F.col("id")])


# ------------------------------------------------------------------ wallets

CURRENT_WALLETS_SQL = """
SELECT id, walletid, walletnumber, wallet_status, wallet_type, wallet_name, partnerid, profileid,
       pinsetflag, wallet_modifiedat_local, loaddate
FROM wallets_dimension WHERE currentflag
"""


def current_wallets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every wallet, as reports and joins read it."""
    return current_rows(_wallets(spark, tables_dir)).select(
        "id", "walletid", "walletnumber", "wallet_status", "wallet_type", "wallet_name", "partnerid",
        "profileid", "pinsetflag", "wallet_modifiedat_local", "loaddate")


WALLET_VERSION_HISTORY_SQL = """
SELECT walletid, count(*) AS versions,
       count(*) FILTER (WHERE currentflag) AS current_versions,
       count(*) FILTER (WHERE NOT currentflag) AS expired_versions,
       count(DISTINCT walletnumber) AS numbers,
       min(loaddate) AS first_loaddate, max(loaddate) AS last_loaddate, max(expdate) AS last_expdate
FROM wallets_dimension WHERE walletid IS NOT NULL GROUP BY walletid
"""


def wallet_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wallet: versions, live and expired versions, numbers, first and last load."""
    w = _wallets(spark, tables_dir).where(F.col("walletid").isNotNull())
    return w.groupBy("walletid").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.col("currentflag") == F.lit(True), 1)).alias("current_versions"),
        F.count(F.when(F.col("currentflag") == F.lit(False), 1)).alias("expired_versions"),
        F.count_distinct("walletnumber").alias("numbers"),
        F.min("loaddate").alias("first_loaddate"),
        F.max("loaddate").alias("last_loaddate"),
        F.max("expdate").alias("last_expdate"),
    )


WALLET_STATUS_BY_PARTNER_SQL = """
SELECT partnerid, upper(trim(wallet_status)) AS status, upper(trim(wallet_type)) AS wallet_type,
       count(DISTINCT walletid) AS wallets, count(*) AS rows
FROM wallets_dimension WHERE currentflag GROUP BY ALL
"""


def wallet_status_by_partner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live wallets by partner, normalised status and type."""
    cur = current_rows(_wallets(spark, tables_dir))
    return cur.groupBy("partnerid", normalized_label("wallet_status").alias("status"),
                       normalized_label("wallet_type").alias("wallet_type")).agg(
        F.count_distinct("walletid").alias("wallets"), F.count(F.lit(1)).alias("rows"))


WALLET_PROFILE_SUMMARY_SQL = """
WITH c AS (SELECT profileid, count(DISTINCT walletid) AS wallets, count(*) AS rows
           FROM wallets_dimension WHERE currentflag GROUP BY profileid)
SELECT c.profileid, p.walletprofileid IS NOT NULL AS known, trim(p.profilename) AS profilename, p.tier,
       p.dailylimit, c.wallets, c.rows
FROM c LEFT JOIN walletprofiles p ON p.walletprofileid = c.profileid
"""


def wallet_profile_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live wallets per profile with the profile's limits; missing and unknown profiles included."""
    cur = current_rows(_wallets(spark, tables_dir))
    per_profile = cur.groupBy("profileid").agg(F.count_distinct("walletid").alias("wallets"),
                                              F.count(F.lit(1)).alias("rows"))
    prof = read_table(spark, tables_dir, "walletprofiles").select(
        "walletprofileid", F.trim("profilename").alias("profilename"), "tier", "dailylimit")
    j = per_profile.join(prof, per_profile["profileid"] == prof["walletprofileid"], "left")
    return j.select("profileid", F.col("walletprofileid").isNotNull().alias("known"), "profilename", "tier",
                    "dailylimit", "wallets", "rows")


DORMANT_WALLETS_SQL = """
SELECT id, walletid, walletnumber, wallet_lasttxnts_local,
       CASE WHEN wallet_lasttxnts_local IS NOT NULL
            THEN CAST(floor(epoch_us(TIMESTAMP '2026-05-01 03:00:00' - wallet_lasttxnts_local) / 86400000000) AS BIGINT)
       END AS idle_days
FROM wallets_dimension
WHERE currentflag AND upper(trim(wallet_status)) = 'ACTIVE'
  AND (wallet_lasttxnts_local IS NULL OR wallet_lasttxnts_local < TIMESTAMP '2026-03-02 03:00:00')
"""


def dormant_wallets(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS,
                    idle_days: int = 60) -> DataFrame:
    """Live active wallets with no transaction in the ``idle_days`` before the run."""
    run_local = local_wall_time(run_ts)
    cutoff = ntz_literal(run_local - timedelta(days=idle_days))
    run_col = ntz_literal(run_local)
    cur = current_rows(_wallets(spark, tables_dir)).where(
        (normalized_label("wallet_status") == F.lit("ACTIVE"))
        & (F.col("wallet_lasttxnts_local").isNull() | (F.col("wallet_lasttxnts_local") < cutoff)))
    micros = F.timestamp_diff("MICROSECOND", F.col("wallet_lasttxnts_local"), run_col)
    return cur.select("id", "walletid", "walletnumber", "wallet_lasttxnts_local",
                      F.floor(micros / F.lit(86_400_000_000)).cast("bigint").alias("idle_days"))


WALLET_CHANGE_FEED_SQL = """
SELECT id, walletid, walletnumber, operation, currentflag, expdate, wallet_status, hash_column, loaddate
FROM wallets_dimension WHERE loaddate = (SELECT max(loaddate) FROM wallets_dimension)
"""


def wallet_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wallet dimension rows written by the most recent load."""
    w = _wallets(spark, tables_dir)
    last = w.agg(F.max("loaddate")).scalar()
    return w.where(F.col("loaddate") == last).select(
        "id", "walletid", "walletnumber", "operation", "currentflag", "expdate", "wallet_status",
        "hash_column", "loaddate")


# Instant the registered point-in-time report looks back to.
DEFAULT_AS_OF = datetime(2026, 3, 15, tzinfo=timezone.utc)


def wallet_point_in_time(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """State of every wallet as of a past instant, read from the type 2 versions' expiry chain.

    A wallet's versions, ordered by expiry (live versions last), follow one
    another: each is valid from the expiry of the version before it (the
    first from the beginning) until its own expiry, live versions without
    end. The version valid at ``as_of`` is returned per wallet; where two are
    (two live rows), the latest loaddate, then the largest id. Versions
    without an expiry that are not live carry no interval and are skipped, as
    are wallets created after ``as_of``. Expiry stamps lie the local offset
    after the run that closed the version, which is taken off.
    """
    w = _wallets(spark, tables_dir).where(F.col("walletid").isNotNull())
    live = F.col("currentflag") == F.lit(True)
    chain = w.where(live | F.col("expdate").isNotNull())
    end = F.when(live, F.lit(None).cast("timestamp")).otherwise(
        F.col("expdate") - F.expr(f"INTERVAL {DEFAULT_OFFSET_HOURS} HOURS"))
    order = Window.partitionBy("walletid").orderBy(F.col("_end").asc_nulls_last())
    ends = chain.withColumn("_end", end)
    starts = ends.withColumn("_start", F.max("_end").over(order.rowsBetween(Window.unboundedPreceding, -1)))
    at = F.lit(as_of)
    existed = F.col("wallet_createdat_local").isNull() | (F.col("wallet_createdat_local") <= load_timestamp(as_of))
    valid = starts.where(existed & (F.col("_start").isNull() | (F.col("_start") <= at))
                         & (F.col("_end").isNull() | (F.col("_end") > at)))
    best = latest_per_key(valid, ["walletid"], [F.col("loaddate"), F.col("id")])
    return best.select("walletid", "walletnumber", "id", "wallet_status", "wallet_type", "partnerid",
                       "profileid", "hash_column", F.col("_start").alias("valid_from"),
                       F.col("_end").alias("valid_to"), "loaddate", F.lit(as_of).alias("as_of"))


# ------------------------------------------------------------ transactions

TRANSACTION_DAILY_SUMMARY_SQL = """
SELECT CAST(transaction_createdat_local AS DATE) AS day, txntype, transactionstatus,
       count(*) AS transactions,
       CAST(round(sum(CAST(txn_amount AS DECIMAL(38,10))), 2) AS DECIMAL(38,2)) AS amount,
       CAST(round(sum(CAST(service_fees AS DECIMAL(38,10))), 2) AS DECIMAL(38,2)) AS fees,
       count(*) FILTER (WHERE isreversedflag) AS reversed
FROM transactions_dimension GROUP BY ALL
"""


def transaction_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts and money by type and status."""
    t = _txns(spark, tables_dir)
    return t.groupBy(F.to_date("transaction_createdat_local").alias("day"), "txntype", "transactionstatus").agg(
        F.count(F.lit(1)).alias("transactions"), cents("txn_amount").alias("amount"),
        cents("service_fees").alias("fees"),
        F.count(F.when(F.col("isreversedflag") == F.lit(True), 1)).alias("reversed"))


FEE_REVENUE_DAILY_SQL = """
SELECT CAST(transaction_createdat_local AS DATE) AS day, transactionchannel, count(*) AS transactions,
       CAST(coalesce(round(sum(CAST(service_fees AS DECIMAL(38,10))), 2), 0) AS DECIMAL(38,2)) AS fees,
       count(DISTINCT walletdetailsid) AS wallets
FROM transactions_dimension WHERE is_fees AND transactionstatus = 'POSTED' GROUP BY ALL
"""


def fee_revenue_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily fee revenue of posted fee-type transactions, by channel."""
    t = _txns(spark, tables_dir).where((F.col("is_fees") == F.lit(True)) & (F.col("transactionstatus") == "POSTED"))
    return t.groupBy(F.to_date("transaction_createdat_local").alias("day"), "transactionchannel").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(cents("service_fees"), F.lit(0).cast("decimal(38,2)")).alias("fees"),
        F.count_distinct("walletdetailsid").alias("wallets"))


WALLET_TRANSACTION_ACTIVITY_SQL = """
WITH w AS (SELECT walletid, count(*) AS current_rows FROM wallets_dimension
           WHERE currentflag AND walletid IS NOT NULL GROUP BY walletid),
     t AS (SELECT walletdetailsid, count(*) AS transactions,
                  CAST(round(sum(CAST(txn_amount AS DECIMAL(38,10))), 2) AS DECIMAL(38,2)) AS amount,
                  max(transaction_createdat_local) AS last_created_local
           FROM transactions_dimension GROUP BY walletdetailsid)
SELECT w.walletid, w.current_rows, coalesce(t.transactions, 0) AS transactions, t.amount, t.last_created_local
FROM w LEFT JOIN t ON t.walletdetailsid = w.walletid
"""


def wallet_transaction_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per live wallet: its transactions, their amount and the last creation time."""
    w = current_rows(_wallets(spark, tables_dir)).where(F.col("walletid").isNotNull()) \
        .groupBy("walletid").agg(F.count(F.lit(1)).alias("current_rows"))
    t = _txns(spark, tables_dir).where(F.col("walletdetailsid").isNotNull()).groupBy("walletdetailsid").agg(
        F.count(F.lit(1)).alias("transactions"), cents("txn_amount").alias("amount"),
        F.max("transaction_createdat_local").alias("last_created_local"))
    j = w.join(t, w["walletid"] == t["walletdetailsid"], "left")
    return j.select("walletid", "current_rows", F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
                    "amount", "last_created_local")


BALANCE_RECONCILIATION_SQL = """
WITH x AS (
  SELECT id, txndetailsid, transactionaction, balance_after,
         CASE WHEN transactionaction = 'CREDIT' THEN balance_before + txn_amount
              ELSE balance_before - txn_amount - service_fees END AS expected_after
  FROM transactions_dimension
  WHERE balance_before IS NOT NULL AND txn_amount IS NOT NULL AND service_fees IS NOT NULL
    AND balance_after IS NOT NULL AND transactionaction IN ('CREDIT', 'DEBIT'))
SELECT id, txndetailsid, transactionaction, expected_after, balance_after,
       balance_after - expected_after AS difference
FROM x WHERE abs(balance_after - expected_after) > 0.005
"""


def balance_reconciliation(spark: SparkSession, tables_dir: str, tolerance: float = 0.005) -> DataFrame:
    """Transactions whose balance after does not follow from balance before, amount and fees."""
    t = _txns(spark, tables_dir).where(
        F.col("balance_before").isNotNull() & F.col("txn_amount").isNotNull() & F.col("service_fees").isNotNull()
        & F.col("balance_after").isNotNull() & F.col("transactionaction").isin("CREDIT", "DEBIT"))
    expected = F.when(F.col("transactionaction") == "CREDIT", F.col("balance_before") + F.col("txn_amount")) \
        .otherwise(F.col("balance_before") - F.col("txn_amount") - F.col("service_fees"))
    x = t.select("id", "txndetailsid", "transactionaction", expected.alias("expected_after"), "balance_after")
    return x.withColumn("difference", F.col("balance_after") - F.col("expected_after")) \
        .where(F.abs(F.col("difference")) > F.lit(tolerance))


TOP_RECEIVERS_DAILY_SQL = """
WITH g AS (
  SELECT CAST(transaction_createdat_local AS DATE) AS day, wallet_receiver_number,
         CAST(round(sum(CAST(txn_amount AS DECIMAL(38,10))), 2) AS DECIMAL(38,2)) AS amount,
         count(*) AS transactions
  FROM transactions_dimension
  WHERE transactionstatus = 'POSTED' AND wallet_receiver_number IS NOT NULL AND txn_amount IS NOT NULL
  GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY amount DESC, wallet_receiver_number) AS rank FROM g)
SELECT day, CAST(rank AS INTEGER) AS rank, wallet_receiver_number, amount, transactions FROM r WHERE rank <= 3
"""


def top_receivers_daily(spark: SparkSession, tables_dir: str, top: int = 3) -> DataFrame:
    """Each day's receiving wallet numbers with the most posted money."""
    t = _txns(spark, tables_dir).where((F.col("transactionstatus") == "POSTED")
                                       & F.col("wallet_receiver_number").isNotNull()
                                       & F.col("txn_amount").isNotNull())
    g = t.groupBy(F.to_date("transaction_createdat_local").alias("day"), "wallet_receiver_number").agg(
        cents("txn_amount").alias("amount"), F.count(F.lit(1)).alias("transactions"))
    w = Window.partitionBy("day").orderBy(F.col("amount").desc(), F.col("wallet_receiver_number").asc())
    return g.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top) \
        .select("day", "rank", "wallet_receiver_number", "amount", "transactions")


PARTNER_TRANSACTION_VOLUME_SQL = """
WITH live AS (
  SELECT walletid, partnerid FROM (
    SELECT walletid, partnerid,
           row_number() OVER (PARTITION BY walletid ORDER BY loaddate DESC, id DESC) AS rn
    FROM wallets_dimension WHERE currentflag AND walletid IS NOT NULL) WHERE rn = 1)
SELECT l.partnerid, CAST(t.transaction_createdat_local AS DATE) AS day, count(*) AS transactions,
       CAST(round(sum(CAST(t.txn_amount AS DECIMAL(38,10))), 2) AS DECIMAL(38,2)) AS amount,
       count(DISTINCT t.walletdetailsid) AS wallets
FROM transactions_dimension t LEFT JOIN live l ON l.walletid = t.walletdetailsid
WHERE t.transactionstatus = 'POSTED'
GROUP BY ALL
"""


def partner_transaction_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily posted volume per partner of the live wallet version that made each transaction."""
    partner = live_wallet_version(_wallets(spark, tables_dir)).select("walletid", "partnerid")
    t = _txns(spark, tables_dir).where(F.col("transactionstatus") == "POSTED")
    per_wallet_day = t.groupBy("walletdetailsid", F.to_date("transaction_createdat_local").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("txn_amount").cast("decimal(38,10)")).alias("s"))
    j = per_wallet_day.join(partner, per_wallet_day["walletdetailsid"] == partner["walletid"], "left")
    return j.groupBy("partnerid", "day").agg(
        F.sum("n").alias("transactions"),
        F.round(F.sum("s"), 2).cast("decimal(38,2)").alias("amount"),
        F.count("walletdetailsid").alias("wallets"))


PROFILE_LIMIT_BREACHES_SQL = """
WITH live AS (
  SELECT walletid, profileid FROM (
    SELECT walletid, profileid,
           row_number() OVER (PARTITION BY walletid ORDER BY loaddate DESC, id DESC) AS rn
    FROM wallets_dimension WHERE currentflag AND walletid IS NOT NULL) WHERE rn = 1),
lim AS (SELECT l.walletid, l.profileid, p.dailylimit FROM live l
        JOIN walletprofiles p ON p.walletprofileid = l.profileid WHERE p.dailylimit IS NOT NULL),
d AS (SELECT walletdetailsid, CAST(transaction_createdat_local AS DATE) AS day,
             CAST(round(sum(CAST(txn_amount AS DECIMAL(38,10))), 2) AS DECIMAL(38,2)) AS debits,
             count(*) AS transactions
      FROM transactions_dimension
      WHERE transactionstatus = 'POSTED' AND transactionaction = 'DEBIT' AND txn_amount IS NOT NULL
      GROUP BY ALL)
SELECT lim.walletid, d.day, lim.profileid, lim.dailylimit, d.debits, d.transactions
FROM d JOIN lim ON lim.walletid = d.walletdetailsid WHERE d.debits > lim.dailylimit
"""


def profile_limit_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wallets whose posted debits in one day exceed their profile's daily limit."""
    live = live_wallet_version(_wallets(spark, tables_dir)).select("walletid", "profileid")
    prof = read_table(spark, tables_dir, "walletprofiles").where(F.col("dailylimit").isNotNull()) \
        .select("walletprofileid", "dailylimit")
    lim = live.join(prof, live["profileid"] == prof["walletprofileid"], "inner").select(
        "walletid", "profileid", "dailylimit")
    t = _txns(spark, tables_dir).where((F.col("transactionstatus") == "POSTED")
                                       & (F.col("transactionaction") == "DEBIT") & F.col("txn_amount").isNotNull())
    d = t.groupBy("walletdetailsid", F.to_date("transaction_createdat_local").alias("day")).agg(
        cents("txn_amount").alias("debits"), F.count(F.lit(1)).alias("transactions"))
    j = d.join(lim, d["walletdetailsid"] == lim["walletid"], "inner").where(F.col("debits") > F.col("dailylimit"))
    return j.select("walletid", "day", "profileid", "dailylimit", "debits", "transactions")


TRANSACTION_STATUS_LATENCY_SQL = """
WITH x AS (
  SELECT txntype, transactionchannel,
         epoch_us(coalesce(transaction_commitat_local, transaction_failedat_local) - transaction_createdat_local)
           / 1000000.0 AS settle_seconds
  FROM transactions_dimension)
SELECT txntype, transactionchannel, count(*) AS transactions, count(settle_seconds) AS settled,
       avg(settle_seconds) AS avg_settle_seconds, max(settle_seconds) AS max_settle_seconds
FROM x GROUP BY ALL
"""


def transaction_status_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from creation to commit (or failure) by type and channel."""
    t = _txns(spark, tables_dir)
    end = F.coalesce("transaction_commitat_local", "transaction_failedat_local")
    settle = (F.timestamp_diff("MICROSECOND", F.col("transaction_createdat_local"), end) / F.lit(1e6))
    x = t.select("txntype", "transactionchannel", settle.cast("double").alias("settle_seconds"))
    return x.groupBy("txntype", "transactionchannel").agg(
        F.count(F.lit(1)).alias("transactions"), F.count("settle_seconds").alias("settled"),
        F.avg("settle_seconds").alias("avg_settle_seconds"), F.max("settle_seconds").alias("max_settle_seconds"))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 99th percentile of amounts per type (rank error about 1/accuracy)."""
    t = _txns(spark, tables_dir).where(F.col("txn_amount").isNotNull())
    return t.groupBy("txntype").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.percentile_approx("txn_amount", 0.5, accuracy).alias("p50"),
        F.percentile_approx("txn_amount", 0.99, accuracy).alias("p99"))
