"""Activity queries: hot keys, velocity bursts, status transitions and approximate dashboards.

Queries that must look at one wallet's rows in order split a wallet's rows
by time (burst windows by day), so a wallet holding a large share of all
transactions is spread over many tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import normalized_label, to_local, try_parse_instant
from tidemark.plans.common import EMITTED, RECORD_ID, duck_instant_sql, read_table

TOP_WALLETS_BY_VOLUME_SQL = """
WITH g AS (SELECT walletdetailsid, count(*) AS rows, count(DISTINCT txndetailsid) AS transactions
           FROM transactiondetails WHERE walletdetailsid IS NOT NULL GROUP BY walletdetailsid),
r AS (SELECT *, row_number() OVER (ORDER BY rows DESC, walletdetailsid) AS rank FROM g)
SELECT CAST(rank AS INTEGER) AS rank, walletdetailsid, rows, transactions,
       rows / (SELECT count(*) FROM transactiondetails) AS share
FROM r WHERE rank <= 10
"""


def top_wallets_by_volume(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """Wallets carrying the most raw transaction rows, with their share of all rows."""
    raw = read_table(spark, tables_dir, "transactiondetails")
    total = raw.agg(F.count(F.lit(1))).scalar()
    g = raw.where(F.col("walletdetailsid").isNotNull()).groupBy("walletdetailsid").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("txndetailsid").alias("transactions"))
    best = g.orderBy(F.col("rows").desc(), F.col("walletdetailsid").asc()).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("rows").desc(), F.col("walletdetailsid").asc())).cast("int"))
    return ranked.select("rank", "walletdetailsid", "rows", "transactions",
                         (F.col("rows") / total).cast("double").alias("share"))


def approx_daily_active_wallets(spark: SparkSession, tables_dir: str, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct transacting wallets per local day (HyperLogLog++, relative error ``rsd``)."""
    raw = read_table(spark, tables_dir, "transactiondetails")
    day = F.to_date(to_local(try_parse_instant("createdat")))
    x = raw.select(day.alias("day"), "walletdetailsid").where(F.col("day").isNotNull())
    return x.groupBy("day").agg(F.approx_count_distinct("walletdetailsid", rsd).cast("double").alias("active_wallets"),
                                F.count(F.lit(1)).alias("rows"))


def burst_wallets(spark: SparkSession, tables_dir: str, top: int = 20, window_minutes: int = 60) -> DataFrame:
    """Wallets with the highest count of transactions inside any window of ``window_minutes``.

    For each transaction time t of a wallet, rows with time in
    [t, t + window) are counted. To keep one busy wallet from becoming one
    task, a wallet's rows are split by day; each day also receives a copy of
    the next day's first window of rows, which is all a window starting late
    in the day can reach. ``transactions`` counts all of the wallet's rows,
    those without a creation time included; only the ``top`` wallets' rows
    are counted, against their broadcast ids.
    """
    dim = read_table(spark, tables_dir, "transactions_dimension").where(F.col("walletdetailsid").isNotNull())
    t = dim.where(F.col("transaction_createdat_local").isNotNull())
    width = window_minutes * 60_000_000
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    us = F.timestamp_diff("MICROSECOND", epoch, F.col("transaction_createdat_local"))
    day_us = 86_400_000_000
    rows = t.select("walletdetailsid", us.alias("us"))
    anchors = rows.select("walletdetailsid", "us", F.floor(F.col("us") / day_us).alias("chunk"),
                          F.lit(True).alias("anchor"))
    helpers = rows.where((F.col("us") - F.floor(F.col("us") / day_us) * day_us) < width).select(
        "walletdetailsid", "us", (F.floor(F.col("us") / day_us) - 1).alias("chunk"), F.lit(False).alias("anchor"))
    both = anchors.unionByName(helpers)
    w = Window.partitionBy("walletdetailsid", "chunk").orderBy("us").rangeBetween(0, width - 1)
    counted = both.withColumn("n", F.count(F.lit(1)).over(w)).where("anchor")
    per_wallet = counted.groupBy("walletdetailsid").agg(
        F.max(F.struct(F.col("n"), (-F.col("us")).alias("neg_us"))).alias("best"))
    best = per_wallet.select("walletdetailsid", F.col("best.n").alias("peak"),
                             F.timestamp_add("MICROSECOND", -F.col("best.neg_us"), epoch).alias("peak_start"))
    order = [F.col("peak").desc(), F.col("walletdetailsid").asc()]
    top_rows = best.orderBy(*order).limit(top)
    totals = dim.join(F.broadcast(top_rows.select("walletdetailsid")), "walletdetailsid", "left_semi") \
        .groupBy("walletdetailsid").agg(F.count(F.lit(1)).alias("transactions"))
    ranked = top_rows.join(totals, "walletdetailsid").withColumn(
        "rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "walletdetailsid", F.col("peak").cast("bigint").alias("peak"), "peak_start",
                         "transactions")


BURST_WALLETS_SQL = """
WITH t AS (SELECT walletdetailsid, transaction_createdat_local AS ts FROM transactions_dimension
           WHERE walletdetailsid IS NOT NULL AND transaction_createdat_local IS NOT NULL),
c AS (SELECT walletdetailsid, ts,
             count(*) OVER (PARTITION BY walletdetailsid ORDER BY ts
                            RANGE BETWEEN CURRENT ROW AND INTERVAL '3599999999 microseconds' FOLLOWING) AS n
      FROM t),
a AS (SELECT walletdetailsid, count(*) AS transactions FROM transactions_dimension
      WHERE walletdetailsid IS NOT NULL GROUP BY walletdetailsid),
w AS (SELECT c.walletdetailsid, max(n) AS peak, any_value(a.transactions) AS transactions
      FROM c JOIN a ON a.walletdetailsid = c.walletdetailsid GROUP BY c.walletdetailsid),
p AS (SELECT w.walletdetailsid, w.peak, min(c.ts) AS peak_start, w.transactions
      FROM w JOIN c ON c.walletdetailsid = w.walletdetailsid AND c.n = w.peak
      GROUP BY w.walletdetailsid, w.peak, w.transactions),
r AS (SELECT *, row_number() OVER (ORDER BY peak DESC, walletdetailsid) AS rank FROM p)
SELECT CAST(rank AS INTEGER) AS rank, walletdetailsid, peak, peak_start, transactions FROM r WHERE rank <= 20
"""


WALLET_STATUS_TRANSITIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM walletdetails WHERE walletid IS NOT NULL AND lastmodified IS NOT NULL),
o AS (SELECT walletid, upper(trim(walletstatus)) AS status,
             lag(upper(trim(walletstatus))) OVER (PARTITION BY walletid
                 ORDER BY {lm} NULLS FIRST, _airbyte_emitted_at, _airbyte_ab_id) AS prev,
             row_number() OVER (PARTITION BY walletid
                 ORDER BY {lm} NULLS FIRST, _airbyte_emitted_at, _airbyte_ab_id) AS rn
      FROM d)
SELECT prev AS from_status, status AS to_status, count(*) AS transitions, count(DISTINCT walletid) AS wallets
FROM o WHERE rn > 1 AND prev IS DISTINCT FROM status GROUP BY ALL
""".format(lm=duck_instant_sql("lastmodified"))


def wallet_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status changes between consecutive raw deliveries of each wallet.

    Deliveries are ordered by modification instant, then emission, then
    record id. To keep a wallet with very many deliveries from becoming one
    task, its rows are split by day of modification: a window per
    (wallet, day) yields the pairs inside a day, and a second window over one
    summary row per (wallet, day) - its first and last delivery - yields the
    pairs that cross from one day to the next.
    """
    raw = read_table(spark, tables_dir, "walletdetails").where(
        F.col("walletid").isNotNull() & F.col("lastmodified").isNotNull()).select(
        "walletid", "walletstatus", "lastmodified", EMITTED, RECORD_ID).distinct()
    lm = try_parse_instant("lastmodified")
    x = raw.select("walletid", normalized_label("walletstatus").alias("status"),
                   F.struct(lm.alias("lm"), F.col(EMITTED).alias("em"), F.col(RECORD_ID).alias("ab")).alias("pos"),
                   F.floor(F.unix_micros(lm) / F.lit(86_400_000_000)).alias("day"))
    in_day = Window.partitionBy("walletid", "day").orderBy("pos")
    inner = x.select("walletid", F.lag("status").over(in_day).alias("prev"), "status",
                     F.row_number().over(in_day).alias("rn")).where(F.col("rn") > 1)
    days = x.groupBy("walletid", "day").agg(F.min(F.struct("pos", "status")).alias("first"),
                                            F.max(F.struct("pos", "status")).alias("last"))
    by_day = Window.partitionBy("walletid").orderBy(F.col("day").asc_nulls_first())
    across = days.select("walletid", F.lag("last.status").over(by_day).alias("prev"),
                         F.col("first.status").alias("status"), F.row_number().over(by_day).alias("rn")) \
        .where(F.col("rn") > 1)
    pairs = inner.unionByName(across)
    changed = pairs.where(~F.col("prev").eqNullSafe(F.col("status")))
    return changed.groupBy(F.col("prev").alias("from_status"), F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("walletid").alias("wallets"))


WALLET_NUMBER_CHANGES_SQL = """
WITH r AS (SELECT walletid, walletnumber, {lm} AS lm, _airbyte_emitted_at AS em, _airbyte_ab_id AS ab
           FROM walletdetails WHERE walletid IS NOT NULL AND walletnumber IS NOT NULL),
g AS (SELECT walletid, count(DISTINCT walletnumber) AS numbers,
             arg_min(walletnumber, (lm, em, ab)) FILTER (WHERE lm IS NOT NULL) AS first_number,
             arg_max(walletnumber, (lm, em, ab)) FILTER (WHERE lm IS NOT NULL) AS last_number
      FROM r GROUP BY walletid HAVING count(DISTINCT walletnumber) >= 2),
c AS (SELECT walletid, count(*) AS current_rows FROM wallets_dimension WHERE currentflag GROUP BY walletid)
SELECT g.walletid, g.numbers, g.first_number, g.last_number, coalesce(c.current_rows, 0) AS current_rows
FROM g LEFT JOIN c ON c.walletid = g.walletid
""".format(lm=duck_instant_sql("lastmodified"))


def wallet_number_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wallets delivered under two or more wallet numbers, with first and last number and live rows.

    First and last come from the rows whose lastmodified names an instant,
    ordered by that instant, then emission, then record id.
    """
    raw = read_table(spark, tables_dir, "walletdetails").where(
        F.col("walletid").isNotNull() & F.col("walletnumber").isNotNull())
    lm = try_parse_instant("lastmodified")
    key = F.when(lm.isNotNull(), F.struct(lm.alias("lm"), F.col(EMITTED).alias("em"),
                                          F.col(RECORD_ID).alias("ab"), F.col("walletnumber").alias("no")))
    g = raw.groupBy("walletid").agg(F.count_distinct("walletnumber").alias("numbers"),
                                    F.min(key).alias("first"), F.max(key).alias("last")) \
        .where(F.col("numbers") >= 2)
    dim = read_table(spark, tables_dir, "wallets_dimension")
    cur = dim.where(F.col("currentflag") == F.lit(True)).join(g.select("walletid"), "walletid", "left_semi") \
        .groupBy("walletid").agg(F.count(F.lit(1)).alias("current_rows"))
    j = g.join(cur, "walletid", "left")
    return j.select("walletid", "numbers", F.col("first.no").alias("first_number"),
                    F.col("last.no").alias("last_number"),
                    F.coalesce("current_rows", F.lit(0)).cast("bigint").alias("current_rows"))
