"""Upkeep of stored dimensions: deletions in the source, repair after a reconciliation, erasure, new tracked attributes.

Each job writes the whole next version of a dimension and publishes it once
its ids are checked. None of them moves the largest ``loaddate``, which is the
next load's cursor, so no delivery is skipped.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import mark_to_instant, ntz_epoch, to_local, trimmed, try_parse_instant, update_counter
from tidemark.operators.contracts import check_keys, enforce_contract
from tidemark.operators.cursor import high_water_mark
from tidemark.operators.dedup import delivery_order, latest_per_key
from tidemark.plans.common import DEFAULT_RUN_TS, EMITTED, RECORD_ID, duck_instant_sql, read_dimension, read_table
from tidemark.plans.statements import TRANSACTION_SOURCE_RECONCILIATION_SQL, close_versions, source_findings
from tidemark.plans.transactions import (
    COMPARED,
    TXN_KEYS,
    duck_staged,
    overwritten,
    raw_transactions,
    stage_transactions,
    transaction_dimension,
)
from tidemark.plans.wallets import WALLET_KEYS, WALLET_TRACKED, wallet_hash
from tidemark.sources.schemas import TRANSACTION_DIM_SCHEMA, TRANSACTION_STAGED_SCHEMA
from tidemark.sources.tables import VersionedTable, new_run_dir, truncate_reload


def _publish(spark: SparkSession, df: DataFrame, root: str, name: str, note: str) -> DataFrame:
    """Publish ``df`` as the next version of the dimension ``name`` unless an id is NULL or repeated."""
    return VersionedTable(spark, f"{root}/{name}").publish_load(
        lambda version: check_keys(version.write(df), ["id"], name), note=note)


# ------------------------------------------------------------ deleted wallets

WALLET_SOURCE_DELETIONS_SQL = """
WITH marked AS (
  SELECT *, coalesce(currentflag, false) AND walletid IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM walletdetails_latest s WHERE s.walletid = d.walletid) AS gone
  FROM wallets_dimension d)
SELECT * EXCLUDE (gone) REPLACE (
  CASE WHEN gone THEN 'exp' ELSE operation END AS operation,
  CASE WHEN gone THEN false ELSE currentflag END AS currentflag,
  CASE WHEN gone THEN TIMESTAMPTZ '2026-05-01 03:00:00+00' ELSE expdate END AS expdate)
FROM marked
"""


def without_deleted(wallets: DataFrame, source: DataFrame, at: datetime) -> DataFrame:
    """``wallets`` with the live versions closed whose walletid ``source``, the source's full content, no longer has."""
    present = source.select("walletid").where(F.col("walletid").isNotNull()).distinct().withColumn("_present", F.lit(True))
    gone = F.col("walletid").isNotNull() & (F.col("currentflag") == F.lit(True)) & F.col("_present").isNull()
    return close_versions(wallets.join(present, "walletid", "left"), gone, at, wallets.columns)


def wallet_source_deletions(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS,
                            target_root: str | None = None) -> DataFrame:
    """Close wallets that were deleted in the source, which loads of new deliveries never notice."""
    nxt = without_deleted(read_dimension(spark, tables_dir, "wallets_dimension"),
                          read_table(spark, tables_dir, "walletdetails_latest"), run_ts)
    return _publish(spark, nxt, target_root or new_run_dir(spark, "wallet_source_deletions"), "wallets_dimension", "deletions")


# --------------------------------------------------------- transaction repair

# The repaired dimension without its fee flag, and with the ids of added rows left NULL (their values are open).
TRANSACTION_DIMENSION_REPAIR_MASKED_SQL = f"""
WITH findings AS ({TRANSACTION_SOURCE_RECONCILIATION_SQL}),
latest AS (
  SELECT *, {duck_instant_sql("lastmodified")} AS lm FROM transactiondetails
  WHERE txndetailsid IS NOT NULL
    AND _airbyte_emitted_at <= (SELECT timezone('UTC', max(loaddate) - INTERVAL 3 HOUR) FROM transactions_dimension)
  QUALIFY row_number() OVER (PARTITION BY txndetailsid
                             ORDER BY lm DESC NULLS LAST, _airbyte_emitted_at DESC, _airbyte_ab_id DESC) = 1),
staged AS (SELECT * REPLACE ((SELECT max(loaddate) FROM transactions_dimension) AS loaddate) FROM ({duck_staged("latest")})),
one AS (
  SELECT * FROM transactions_dimension
  QUALIFY txndetailsid IS NULL OR row_number() OVER (
    PARTITION BY txndetailsid ORDER BY transaction_modifiedat_local DESC NULLS LAST, loaddate DESC NULLS LAST, id DESC) = 1)
SELECT {", ".join(COMPARED)} FROM one d
WHERE NOT EXISTS (SELECT 1 FROM findings f WHERE f.txndetailsid = d.txndetailsid AND finding = 'outdated')
UNION ALL
SELECT d.id, 'update', true, NULL, d.upd_counter + 1, s.* FROM staged s JOIN one d ON d.txndetailsid = s.txndetailsid
WHERE EXISTS (SELECT 1 FROM findings f WHERE f.txndetailsid = d.txndetailsid AND finding = 'outdated')
UNION ALL
SELECT NULL, 'insert', true, NULL, 0, s.* FROM staged s
WHERE EXISTS (SELECT 1 FROM findings f WHERE f.txndetailsid = s.txndetailsid AND finding = 'missing')
"""


def repaired_transactions(raw: DataFrame, dim: DataFrame, run_dir: str) -> DataFrame:
    """``dim`` with missing transactions added, outdated ones updated and one row left of each repeated key (lazy).

    The findings are stored first. They are few and narrow, so only the
    deliveries they name are staged, and the dimension is read once more to
    be written. Rows with a NULL key and rows gone from the source stay.
    """
    findings = truncate_reload(source_findings(raw, dim), run_dir, "findings")
    mark = mark_to_instant(high_water_mark(dim))
    changed = findings.where(F.col("finding").isin("missing", "outdated")).select(
        *TXN_KEYS, (F.col("finding") == "missing").alias("_missing"))
    source = latest_per_key(raw.where(F.col(EMITTED) <= F.lit(mark)).join(changed, TXN_KEYS), TXN_KEYS,
                            delivery_order(try_parse_instant("lastmodified")))
    # Staged as of the last load, so the cursor stays where it is.
    staged = stage_transactions(source, None, mark, extra_columns={"_missing": F.col("_missing")})
    staged = truncate_reload(enforce_contract(staged, TRANSACTION_STAGED_SCHEMA, "transactions_repair", allow_extra=True),
                             run_dir, "transactions_repair")
    repeated = dim.join(findings.where(F.col("finding") == "repeated"), TXN_KEYS, "left_semi")
    stays = repeated.groupBy(*TXN_KEYS).agg(
        F.max(F.struct("transaction_modifiedat_local", "loaddate", "id"))["id"].alias("_stays"))
    single = dim.join(stays, TXN_KEYS, "left").where(F.col("_stays").isNull() | (F.col("id") == F.col("_stays"))).select(*dim.columns)
    added = staged.where("_missing").drop("_missing").withColumn("upd_counter", update_counter())
    return overwritten(single, staged.where("NOT _missing").drop("_missing")).unionByName(added, allowMissingColumns=True)


def transaction_dimension_repair(spark: SparkSession, tables_dir: str, target_root: str | None = None) -> DataFrame:
    """Bring the transaction dimension in line with what its source had delivered by the last load."""
    run_dir = new_run_dir(spark, "transaction_dimension_repair")
    repaired = repaired_transactions(raw_transactions(spark, tables_dir), transaction_dimension(spark, tables_dir), run_dir)
    checked = enforce_contract(repaired, TRANSACTION_DIM_SCHEMA, "transactions_dimension", allow_extra=True)
    return _publish(spark, checked, target_root or run_dir, "transactions_dimension", "repair")


# -------------------------------------------------------------------- erasure

PERSONAL_DATA_ERASURE_SQL = r"""
WITH left_ AS (SELECT DISTINCT walletid FROM walletdetails_latest WHERE unregisteredat IS NOT NULL AND walletid IS NOT NULL),
numbers AS (
  SELECT DISTINCT regexp_replace(trim(walletnumber, E' \t\n\x0b\f\r'), '^\+', '') AS number
  FROM (SELECT walletid, walletnumber FROM walletdetails_latest UNION ALL SELECT walletid, walletnumber FROM wallets_dimension)
  WHERE walletnumber IS NOT NULL AND walletid IN (FROM left_)),
t AS (SELECT *, regexp_replace(trim(wallet_sender_number, E' \t\n\x0b\f\r'), '^\+', '') AS sender,
             regexp_replace(trim(wallet_receiver_number, E' \t\n\x0b\f\r'), '^\+', '') AS receiver FROM transactions_dimension)
SELECT 'wallets_dimension' AS dimension, id, CASE WHEN walletid IN (FROM left_) THEN NULL ELSE wallet_name END AS wallet_name,
       NULL AS wallet_sender_name, NULL AS wallet_receiver_name, NULL AS clientdetails
FROM wallets_dimension
UNION ALL
SELECT 'transactions_dimension', id, NULL, CASE WHEN sender IN (FROM numbers) THEN NULL ELSE wallet_sender_name END,
       CASE WHEN receiver IN (FROM numbers) THEN NULL ELSE wallet_receiver_name END,
       CASE WHEN walletdetailsid IN (FROM left_) THEN NULL ELSE clientdetails END
FROM t
"""


def plain_number(col: str) -> Column:
    """A wallet number without outer white space and one leading '+'."""
    return F.regexp_replace(trimmed(col), r"^\+", "")


def erased(wallets: DataFrame, transactions: DataFrame, source: DataFrame, leavers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both dimensions without the names, addresses and devices of the wallets in ``leavers`` (column walletid; lazy).

    Transactions name a customer by any number that ``source`` or a stored
    version ever gave the wallet. Which columns of which transaction go is
    found on narrow rows; the wide ones meet that list once, by id.
    """
    gone = leavers.select("walletid").where(F.col("walletid").isNotNull()).distinct()
    tagged = wallets.join(gone.withColumn("_gone", F.lit(True)), "walletid", "left")
    clean_wallets = tagged.select(*[F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c == "wallet_name" else F.col(c)
                                    for c in wallets.columns])

    numbers = source.select(*WALLET_KEYS).union(wallets.select(*WALLET_KEYS)).join(gone, "walletid", "left_semi")
    named = numbers.select(F.lit("number").alias("by"), plain_number("walletnumber").alias("value")).where(
        F.col("value").isNotNull()).union(gone.select(F.lit("wallet"), "walletid")).distinct()
    places = {"wallet_sender_name": ("number", plain_number("wallet_sender_number")),
              "wallet_receiver_name": ("number", plain_number("wallet_receiver_number")),
              "clientdetails": ("wallet", F.col("walletdetailsid"))}
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.lit(by).alias("by"), value.alias("value"))
                               for c, (by, value) in places.items()]))
    hits = transactions.select("id", each.alias("place")).select("id", "place.*").join(named, ["by", "value"]).groupBy("id").agg(
        F.collect_set("column").alias("_erase"))
    kept = {c: F.when(~F.coalesce(F.array_contains("_erase", c), F.lit(False)), F.col(c)).alias(c) for c in places}
    return clean_wallets, transactions.join(hits, "id", "left").select(*[kept.get(c, F.col(c)) for c in transactions.columns])


def personal_data_erasure(spark: SparkSession, tables_dir: str, target_root: str | None = None) -> DataFrame:
    """Erase the personal data of customers who unregistered from both dimensions; return what is left of it.

    No intermediate table of this job holds the erased values. Earlier
    versions under ``target_root`` and the tables read still do, until the
    storage's retention rules remove them.
    """
    root = target_root or new_run_dir(spark, "personal_data_erasure")
    source = read_table(spark, tables_dir, "walletdetails_latest")
    wallets, transactions = erased(read_dimension(spark, tables_dir, "wallets_dimension"),
                                   transaction_dimension(spark, tables_dir), source,
                                   source.where(F.col("unregisteredat").isNotNull()))
    stored = {"wallets_dimension": _publish(spark, wallets, root, "wallets_dimension", "erasure"),
              "transactions_dimension": _publish(spark, transactions, root, "transactions_dimension", "erasure")}
    personal = ["wallet_name", "wallet_sender_name", "wallet_receiver_name", "clientdetails"]
    parts = [df.select(F.lit(name).alias("dimension"), "id", *[
        (F.col(c) if c in df.columns else F.lit(None).cast("string")).alias(c) for c in personal]) for name, df in stored.items()]
    return parts[0].union(parts[1])


# --------------------------------------------------------- tracked attributes

# The tracked attributes with the wallet's type, which then makes a new version when it changes.
TRACKED_WITH_TYPE = [*WALLET_TRACKED, "wallettype"]


# The delivery that each stored version takes its new fingerprint from (NULL: none).
WALLET_VERSION_DELIVERIES_SQL = f"""
SELECT d.id, w._airbyte_ab_id FROM wallets_dimension d
LEFT JOIN (SELECT *, timezone('UTC', {duck_instant_sql("lastmodified")}) + INTERVAL 3 HOUR AS changed FROM walletdetails) w
  ON w.walletid = d.walletid AND w.walletnumber IS NOT DISTINCT FROM d.walletnumber
  AND date_trunc('second', w.changed) = date_trunc('second', d.wallet_modifiedat_local)
QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY w._airbyte_emitted_at DESC NULLS LAST, w._airbyte_ab_id DESC NULLS LAST) = 1
"""


def _second(local: Column) -> Column:
    return F.floor(F.timestamp_diff("MICROSECOND", ntz_epoch(), local) / F.lit(1_000_000))


def new_fingerprints(wallets: DataFrame, raw: DataFrame, tracked: list[str]) -> DataFrame:
    """``id`` and ``fingerprint`` over ``tracked`` of each stored version whose delivery ``raw`` still holds.

    The dimension lacks some tracked attributes, so they come from the
    delivery of the same wallet and number that was modified in the same second.
    """
    second = _second(to_local(try_parse_instant("lastmodified"))).alias("_second")
    delivered = raw.where(F.col("walletid").isNotNull()).select(
        *WALLET_KEYS, second, EMITTED, RECORD_ID, wallet_hash(tracked).alias("fingerprint"))
    one = latest_per_key(delivered.where(F.col("_second").isNotNull()), [*WALLET_KEYS, "_second"],
                         [F.col(EMITTED), F.col(RECORD_ID)]).alias("one")
    versions = wallets.select("id", *WALLET_KEYS, _second(F.col("wallet_modifiedat_local")).alias("_second")).alias("v")
    same = (F.col("v.walletid") == F.col("one.walletid")) & F.col("v.walletnumber").eqNullSafe(F.col("one.walletnumber")) & (
        F.col("v._second") == F.col("one._second"))
    return versions.join(one, same).select("id", "fingerprint")


def wallet_tracking_change(spark: SparkSession, tables_dir: str, tracked: list[str] | None = None,
                           target_root: str | None = None) -> DataFrame:
    """Recompute the fingerprints of all stored versions for a new list of tracked attributes (by default with the wallet's type).

    Without this, the first load with the new list would close every wallet's
    version. Later loads take the same list as their ``tracked``. Versions
    whose delivery is gone keep their fingerprint.
    """
    run_dir = new_run_dir(spark, "wallet_tracking_change")
    dim = read_dimension(spark, tables_dir, "wallets_dimension")
    found = truncate_reload(new_fingerprints(dim, read_table(spark, tables_dir, "walletdetails"), tracked or TRACKED_WITH_TYPE),
                            run_dir, "fingerprints")
    rehashed = dim.join(found, "id", "left").select(*[
        F.coalesce("fingerprint", c).alias(c) if c == "hash_column" else F.col(c) for c in dim.columns])
    stored = _publish(spark, rehashed, target_root or run_dir, "wallets_dimension", "tracked attributes")
    return stored.join(found, "id", "left").select(
        "id", "walletid", "currentflag", "hash_column", F.col("fingerprint").isNotNull().alias("rehashed"))
