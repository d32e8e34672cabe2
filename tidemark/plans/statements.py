"""Statements and audits over the whole history: balances by month and day, past wallet versions, repair, reconciliation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import expiry_timestamp, mark_to_instant, to_local, try_parse_instant
from tidemark.operators.contracts import check_keys
from tidemark.operators.cursor import high_water_mark
from tidemark.operators.dedup import delivery_order, latest_per_key
from tidemark.operators.scd import current_rows
from tidemark.plans.common import DEFAULT_RUN_TS, EMITTED, duck_instant_sql, read_dimension, read_table
from tidemark.plans.reports import cents
from tidemark.sources.tables import VersionedTable, new_run_dir

# The latest state of each stored transaction, as the first part of a WITH clause.
_KEPT_SQL = """kept AS (
  SELECT * FROM transactions_dimension
  QUALIFY txndetailsid IS NULL OR row_number() OVER (
    PARTITION BY txndetailsid ORDER BY transaction_modifiedat_local DESC NULLS LAST, loaddate DESC NULLS LAST, id DESC) = 1)"""

WALLET_MONTHLY_STATEMENTS_SQL = f"""
WITH {_KEPT_SQL},
posted AS (
  SELECT *, CAST(date_trunc('month', transaction_createdat_local) AS DATE) AS month FROM kept
  WHERE transactionstatus = 'POSTED' AND walletdetailsid IS NOT NULL AND transaction_createdat_local IS NOT NULL),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY walletdetailsid, month ORDER BY transaction_createdat_local, id) AS place,
         count(*) OVER (PARTITION BY walletdetailsid, month) AS places
  FROM posted)
SELECT walletdetailsid, month, max(balance_before) FILTER (WHERE place = 1) AS opening_balance,
       max(balance_after) FILTER (WHERE place = places) AS closing_balance,
       coalesce(round(sum(CAST(txn_amount AS DECIMAL(38,10))) FILTER (WHERE transactionaction = 'CREDIT'), 2), 0) AS credits,
       coalesce(round(sum(CAST(txn_amount AS DECIMAL(38,10))) FILTER (WHERE transactionaction = 'DEBIT'), 2), 0) AS debits,
       coalesce(round(sum(CAST(service_fees AS DECIMAL(38,10))), 2), 0) AS fees, count(*) AS transactions
FROM placed GROUP BY walletdetailsid, month
"""


def posted_transactions(dim: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the posted transactions with a wallet and a time of creation, each in its latest stored state.

    A transaction stored twice counts once; rows without a key each count.
    """
    needed = ["id", "txndetailsid", "walletdetailsid", "transactionstatus", "transaction_createdat_local",
              "transaction_modifiedat_local", "loaddate"]
    t = dim.select(*needed, *columns)
    latest = latest_per_key(t.where(F.col("txndetailsid").isNotNull()), ["txndetailsid"],
                            [F.col(c) for c in ("transaction_modifiedat_local", "loaddate", "id")])
    return latest.union(t.where(F.col("txndetailsid").isNull())).where(
        (F.col("transactionstatus") == "POSTED") & F.col("walletdetailsid").isNotNull()
        & F.col("transaction_createdat_local").isNotNull())


def wallet_monthly_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening and closing balance, money in and out, fees and number of posted transactions per wallet and month.

    A transaction stored twice counts once, in its latest state. Balances are
    those before the month's first and after its last transaction.
    """
    posted = posted_transactions(read_table(spark, tables_dir, "transactions_dimension"),
                                 ["transactionaction", "balance_before", "balance_after", "txn_amount", "service_fees"])

    def total(col: str, action: str | None = None) -> Column:
        value = F.col(col) if action is None else F.when(F.col("transactionaction") == action, F.col(col))
        return F.coalesce(cents(value), F.lit(0).cast("decimal(38,2)"))

    at = ["transaction_createdat_local", "id"]
    return posted.groupBy("walletdetailsid", F.to_date(F.date_trunc("month", "transaction_createdat_local")).alias("month")).agg(
        F.min(F.struct(*at, "balance_before"))["balance_before"].alias("opening_balance"),
        F.max(F.struct(*at, "balance_after"))["balance_after"].alias("closing_balance"),
        total("txn_amount", "CREDIT").alias("credits"), total("txn_amount", "DEBIT").alias("debits"),
        total("service_fees").alias("fees"), F.count(F.lit(1)).alias("transactions"))


DAILY_WALLET_FLOAT_SQL = f"""
WITH {_KEPT_SQL},
posted AS (
  SELECT walletdetailsid, transaction_createdat_local AS at, CAST(transaction_createdat_local AS DATE) AS day, id, balance_after
  FROM kept WHERE transactionstatus = 'POSTED' AND walletdetailsid IS NOT NULL AND transaction_createdat_local IS NOT NULL
    AND balance_after IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM posted),
held AS (
  SELECT d.day, p.day = d.day AS active, p.balance_after FROM days d JOIN posted p ON p.day <= d.day
  QUALIFY row_number() OVER (PARTITION BY d.day, p.walletdetailsid ORDER BY p.at DESC, p.id DESC) = 1)
SELECT day, count(*) AS wallets, count(*) FILTER (WHERE active) AS active_wallets, sum(balance_after) AS total_balance
FROM held GROUP BY day
"""


def daily_wallet_float(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money held in all wallets at the end of each day, to compare with the funds that back it.

    A wallet keeps its last balance until its next transaction. Instead of a
    row per wallet and day, each wallet contributes the change of its balance
    on the days it was active, and the changes are summed up over the days:
    first by day, so that the running totals read one row per calendar day.
    Sums are decimal, so they don't depend on the order of the rows.
    """
    posted = posted_transactions(read_table(spark, tables_dir, "transactions_dimension"), ["balance_after"]).where(
        F.col("balance_after").isNotNull())
    closing = posted.groupBy("walletdetailsid", F.col("transaction_createdat_local").cast("date").alias("day")).agg(
        F.max(F.struct("transaction_createdat_local", "id", "balance_after"))["balance_after"].cast("decimal(38,10)").alias("balance"))
    before = F.lag("balance").over(Window.partitionBy("walletdetailsid").orderBy("day"))
    by_day = closing.withColumn("before", before).groupBy("day").agg(
        F.count(F.lit(1)).alias("active"), F.count_if(F.col("before").isNull()).alias("joined"),
        F.sum(F.col("balance") - F.coalesce("before", F.lit(0))).alias("change"))
    days = by_day.agg(F.min("day").alias("first"), F.max("day").alias("last")).select(
        F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(by_day, "day", "left").select(
        "day", F.sum(F.coalesce("joined", F.lit(0))).over(so_far).alias("wallets"),
        F.coalesce("active", F.lit(0)).cast("bigint").alias("active_wallets"),
        F.sum(F.coalesce("change", F.lit(0))).over(so_far).cast("double").alias("total_balance"))


TRANSACTION_WALLET_VERSIONS_SQL = """
WITH t AS (SELECT row_number() OVER () AS row, id, txndetailsid, walletdetailsid, transaction_createdat_local AS at
           FROM transactions_dimension),
v AS (SELECT *, CASE WHEN expdate IS NOT NULL THEN timezone('UTC', expdate) END AS ends, wallet_modifiedat_local AS changed
      FROM wallets_dimension WHERE expdate IS NOT NULL OR currentflag),
best AS (
  SELECT t.row, v.* FROM t JOIN v ON v.walletid = t.walletdetailsid AND t.at IS NOT NULL AND (v.ends IS NULL OR v.ends > t.at)
  QUALIFY row_number() OVER (PARTITION BY t.row ORDER BY v.ends NULLS LAST,
    CASE WHEN v.changed <= t.at THEN 0 WHEN v.changed > t.at THEN 1 ELSE 2 END,
    CASE WHEN v.changed <= t.at THEN -epoch_us(v.changed) ELSE epoch_us(v.changed) END, v.id) = 1)
SELECT t.id, t.txndetailsid, t.walletdetailsid, t.at AS transaction_createdat_local, b.id AS version_id, b.walletnumber,
       b.wallet_status, b.profileid, b.partnerid, b.currentflag AS is_live
FROM t LEFT JOIN best b ON b.row = t.row
"""


def version_periods(wallets: DataFrame) -> DataFrame:
    """When each wallet version was in force, as periods of a wallet that don't overlap.

    Returns ``walletid``, ``since`` (inclusive) and ``until`` (exclusive), each
    NULL where unbounded, and the version's columns. Versions follow one
    another by their ends, open ones last. Those that end together, or are
    open together, take turns by their modification time; the smallest id
    stands for versions that agree in both.
    """
    ends = F.when(F.col("expdate").isNotNull(), F.timestamp_add(
        "MICROSECOND", F.unix_micros("expdate"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")))
    versions = wallets.where(F.col("walletid").isNotNull() & (F.col("expdate").isNotNull() | (F.col("currentflag") == F.lit(True)))).select(
        "walletid", ends.alias("ends"), F.col("wallet_modifiedat_local").alias("changed"), F.col("id").alias("version_id"),
        "walletnumber", "wallet_status", "profileid", "partnerid", F.col("currentflag").alias("is_live"))
    others = [c for c in versions.columns if c not in ("walletid", "ends", "changed")]
    one = versions.groupBy("walletid", "ends", "changed").agg(F.min(F.struct(*others)).alias("version"))
    together = one.groupBy("walletid", "ends").agg(F.sort_array(F.collect_list(F.struct("changed", "version"))).alias("turns"))
    dated = F.filter("turns", lambda x: x["changed"].isNotNull())
    before = F.lag("ends").over(Window.partitionBy("walletid").orderBy(F.col("ends").asc_nulls_last()))
    placed = together.select("walletid", "ends", before.alias("before"),
                             F.when(F.size(dated) > 0, dated).otherwise(F.col("turns")).alias("turns"))
    each = placed.select("walletid", "ends", "before", "turns", F.posexplode("turns").alias("turn", "own"))
    started = F.when(F.col("turn") > 0, F.col("own.changed"))
    replaced = F.get("turns", F.col("turn") + 1)["changed"]
    return each.select("walletid", F.greatest("before", started).alias("since"), F.least("ends", replaced).alias("until"),
                       "own.version.*")


def transaction_wallet_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored transaction with the wallet version in force when it was made (NULL if there is none).

    Periods of a wallet don't overlap, so a transaction meets one at most and
    no sorting of a wallet's transactions is needed.
    """
    t = read_table(spark, tables_dir, "transactions_dimension").select(
        "id", "txndetailsid", "walletdetailsid", "transaction_createdat_local")
    periods = version_periods(read_table(spark, tables_dir, "wallets_dimension"))
    at = F.col("transaction_createdat_local")
    in_force = (F.col("walletdetailsid") == F.col("walletid")) & at.isNotNull() & (
        F.col("since").isNull() | (F.col("since") <= at)) & (F.col("until").isNull() | (at < F.col("until")))
    return t.join(periods, in_force, "left").select(
        *t.columns, "version_id", "walletnumber", "wallet_status", "profileid", "partnerid", "is_live")


WALLET_DIMENSION_REPAIR_SQL = """
WITH ranked AS (
  SELECT *, CASE WHEN currentflag AND walletid IS NOT NULL THEN row_number() OVER (
    PARTITION BY walletid, currentflag
    ORDER BY wallet_modifiedat_local DESC NULLS LAST, loaddate DESC NULLS LAST, id DESC) ELSE 1 END AS place
  FROM wallets_dimension)
SELECT * EXCLUDE (place) REPLACE (
  CASE WHEN place > 1 THEN 'exp' ELSE operation END AS operation,
  CASE WHEN place > 1 THEN false ELSE currentflag END AS currentflag,
  CASE WHEN place > 1 THEN TIMESTAMPTZ '2026-05-01 03:00:00+00' ELSE expdate END AS expdate)
FROM ranked
"""


def close_versions(wallets: DataFrame, closes: Column, at: datetime, columns: list[str]) -> DataFrame:
    """``columns`` of ``wallets`` with the versions where ``closes`` is true closed as of ``at``.

    ``loaddate`` stays: the largest one is the next load's cursor, and moving
    it would skip deliveries.
    """
    closed = {"operation": F.lit("exp"), "currentflag": F.lit(False), "expdate": expiry_timestamp(at)}
    return wallets.select(*[F.when(closes, closed[c]).otherwise(F.col(c)).alias(c) if c in closed else F.col(c) for c in columns])


def one_live_version(wallets: DataFrame, repair_ts: datetime) -> DataFrame:
    """``wallets`` with every live version but the latest of its walletid closed as of ``repair_ts``.

    Rows with a NULL walletid are unchanged.
    """
    live = current_rows(wallets).where(F.col("walletid").isNotNull())
    latest = F.max(F.struct("wallet_modifiedat_local", "loaddate", "id"))["id"]
    several = live.groupBy("walletid").agg(F.count(F.lit(1)).alias("_live"), latest.alias("_stays")).where("_live > 1")
    closes = F.col("_stays").isNotNull() & (F.col("currentflag") == F.lit(True)) & (F.col("id") != F.col("_stays"))
    return close_versions(wallets.join(several, "walletid", "left"), closes, repair_ts, wallets.columns)


def wallet_dimension_repair(spark: SparkSession, tables_dir: str, repair_ts: datetime = DEFAULT_RUN_TS,
                            target_root: str | None = None) -> DataFrame:
    """Close surplus live versions of each wallet; publishes the repaired dimension once its ids are checked."""
    repaired = one_live_version(read_dimension(spark, tables_dir, "wallets_dimension"), repair_ts)
    target = VersionedTable(spark, target_root or f"{new_run_dir(spark, 'wallet_dimension_repair')}/wallets_dimension")
    return target.publish_load(lambda version: check_keys(version.write(repaired), ["id"], "wallets_dimension"), note="repair")


TRANSACTION_SOURCE_RECONCILIATION_SQL = f"""
WITH m AS (SELECT timezone('UTC', max(loaddate) - INTERVAL 3 HOUR) AS mark FROM transactions_dimension),
raw AS (SELECT *, {duck_instant_sql("lastmodified")} AS changed FROM transactiondetails WHERE txndetailsid IS NOT NULL),
source AS (
  SELECT txndetailsid, transactionstatus AS source_status,
         CAST(timezone('UTC', changed) + INTERVAL 3 HOUR AS TIMESTAMP) AS source_modified_local
  FROM raw, m WHERE _airbyte_emitted_at <= mark
  QUALIFY row_number() OVER (PARTITION BY txndetailsid
                             ORDER BY changed DESC NULLS LAST, _airbyte_emitted_at DESC, _airbyte_ab_id DESC) = 1),
stored AS (SELECT txndetailsid, count(*) AS dimension_rows, max(transaction_modifiedat_local) AS stored_modified_local
           FROM transactions_dimension WHERE txndetailsid IS NOT NULL GROUP BY txndetailsid),
both_ AS (SELECT txndetailsid, coalesce(dimension_rows, 0) AS dimension_rows, source_status, source_modified_local,
                 stored_modified_local, s.txndetailsid IS NOT NULL AS has_source
          FROM source s FULL JOIN stored d USING (txndetailsid))
SELECT txndetailsid, finding, dimension_rows, source_status, source_modified_local, stored_modified_local FROM (
  SELECT *, 'missing' AS finding FROM both_ WHERE dimension_rows = 0
  UNION ALL SELECT *, 'gone' FROM both_ WHERE dimension_rows > 0 AND txndetailsid NOT IN (SELECT txndetailsid FROM raw)
  UNION ALL SELECT *, 'repeated' FROM both_ WHERE dimension_rows > 1
  UNION ALL SELECT *, 'outdated' FROM both_ WHERE dimension_rows > 0 AND source_modified_local IS NOT NULL
    AND (stored_modified_local IS NULL OR source_modified_local > stored_modified_local))
"""


def transaction_source_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions that the dimension lacks, holds without a source, holds twice, or holds in an outdated state."""
    return source_findings(read_table(spark, tables_dir, "transactiondetails"),
                           read_table(spark, tables_dir, "transactions_dimension"))


def source_findings(raw: DataFrame, dimension: DataFrame) -> DataFrame:
    """One row per transaction and way in which ``dimension`` departs from its source.

    The source is what had been delivered by the last load. Both sides shrink
    to a row per transaction before they meet.
    """
    dim = dimension.where(F.col("txndetailsid").isNotNull())
    loaded = high_water_mark(dimension)
    raw = raw.where(F.col("txndetailsid").isNotNull())
    order = [c.alias(f"o{i}") for i, c in enumerate(delivery_order(try_parse_instant("lastmodified")))]
    seen = F.when(F.col(EMITTED) <= F.lit(mark_to_instant(loaded)), F.struct(*order, "transactionstatus"))
    source = raw.groupBy("txndetailsid").agg(F.max(seen).alias("source"), F.lit(True).alias("delivered"))
    stored = dim.groupBy("txndetailsid").agg(F.count(F.lit(1)).alias("stored_rows"),
                                             F.max("transaction_modifiedat_local").alias("stored_modified_local"))
    both = source.join(stored, "txndetailsid", "full").select(
        "txndetailsid", "delivered", F.col("source").isNotNull().alias("known"),
        F.coalesce("stored_rows", F.lit(0)).cast("bigint").alias("dimension_rows"),
        F.col("source.transactionstatus").alias("source_status"),
        to_local(F.col("source.o0")).alias("source_modified_local"), "stored_modified_local")
    held = F.col("dimension_rows") > 0
    newer = F.col("source_modified_local").isNotNull() & (F.col("stored_modified_local").isNull() | (
        F.col("source_modified_local") > F.col("stored_modified_local")))
    findings = {"missing": F.col("known") & ~held, "gone": held & F.col("delivered").isNull(),
                "repeated": F.col("dimension_rows") > 1, "outdated": held & newer}
    found = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in findings.items()]))
    return both.withColumn("finding", F.explode(found)).select(
        "txndetailsid", "finding", "dimension_rows", "source_status", "source_modified_local", "stored_modified_local")
