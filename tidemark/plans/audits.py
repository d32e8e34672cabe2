"""Checks that run before or beside the loads.

Validation splits raw rows into rows that staging can read and a quarantine
of (row, failed check) pairs, so one unreadable text cannot fail a load.
The audits find, ahead of a run, what would make its contract checks fail:
repeated surrogate ids, merge conflicts, repeated deliveries, stale or late
rows and dangling wallet references.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.functions.columns import (
    is_amount,
    is_iso_instant,
    is_json_object,
    mark_to_instant,
    to_local,
    try_parse_instant,
)
from tidemark.operators.contracts import ContractViolation, schema_differences
from tidemark.operators.cursor import high_water_mark, incremental_filter
from tidemark.plans.common import DEFAULT_RUN_TS, EMITTED, RECORD_ID, duck_instant_sql, read_table
from tidemark.plans.quality import MONEY_COLUMNS, TRANSACTION_TIME_COLUMNS, WALLET_TIME_COLUMNS
from tidemark.plans.transactions import raw_transactions, stage_transactions
from tidemark.plans.wallets import stage_wallets
from tidemark.sources.schemas import TRANSACTION_RAW_SCHEMA, WALLET_RAW_SCHEMA
from tidemark.sources.tables import new_run_dir, table_path, write_table

# (column, reason, predicate that is true for an acceptable value)
Check = tuple[str, str, Column]

def wallet_checks() -> list[Check]:
    """Readability checks of a raw wallet row: timestamps and JSON objects."""
    return ([(c, "bad_timestamp", is_iso_instant(c)) for c in WALLET_TIME_COLUMNS]
            + [(c, "bad_json", is_json_object(c)) for c in ("clientdata", "registeredby")])


def transaction_checks() -> list[Check]:
    """Readability checks of a raw transaction row: amounts, timestamps and the JSON object."""
    return ([(c, "bad_amount", is_amount(c)) for c in MONEY_COLUMNS[:5]]
            + [(c, "bad_timestamp", is_iso_instant(c)) for c in TRANSACTION_TIME_COLUMNS]
            + [("clientdetails", "bad_json", is_json_object("clientdetails"))])


def failed_checks(raw: DataFrame, checks: list[Check], key_col: str, carry: list[Column] | None = None) -> DataFrame:
    """One row per (raw row, failed check): record id, business key, column, reason, value.

    ``carry`` adds columns computed from the raw row (e.g. its emission day).
    """
    carry = carry or []
    items = F.array(*[F.struct(F.lit(c).alias("column"), F.lit(r).alias("reason"),
                               F.col(c).alias("value"), (F.col(c).isNotNull() & ~ok).alias("failed"))
                      for c, r, ok in checks])
    x = raw.select(RECORD_ID, key_col, *carry, F.explode(items).alias("chk")).where(F.col("chk.failed"))
    return x.select(RECORD_ID, key_col, *[F.col(n) for n in x.columns if n not in (RECORD_ID, key_col, "chk")],
                    "chk.column", "chk.reason", "chk.value")


def passes_checks(checks: list[Check]) -> Column:
    """True for a raw row whose every checked text is NULL or readable."""
    cond = F.lit(True)
    for c, _, ok in checks:
        cond = cond & (F.col(c).isNull() | ok)
    return cond


def split_valid(raw: DataFrame, checks: list[Check], key_col: str) -> tuple[DataFrame, DataFrame]:
    """(rows that staging can read, quarantine of failed checks)."""
    return raw.where(passes_checks(checks)), failed_checks(raw, checks, key_col)


def wallet_raw_validation(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Quarantine of raw wallet rows with unreadable timestamp or JSON text.

    It is stored under ``run_dir`` as ``quarantine``, beside ``wallets_stg``:
    the remaining rows, staged.
    """
    run_dir = run_dir or new_run_dir(spark, "wallet_raw_validation")
    good, bad = split_valid(read_table(spark, tables_dir, "walletdetails"), wallet_checks(), "walletid")
    write_table(stage_wallets(good, None, DEFAULT_RUN_TS), f"{run_dir}/wallets_stg")
    return write_table(bad, f"{run_dir}/quarantine")


def transaction_raw_validation(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Quarantine of raw transaction rows with unreadable amount, timestamp or JSON text.

    It is stored under ``run_dir`` as ``quarantine``, beside
    ``transactions_stg``: the remaining rows, staged.
    """
    run_dir = run_dir or new_run_dir(spark, "transaction_raw_validation")
    good, bad = split_valid(raw_transactions(spark, tables_dir), transaction_checks(), "txndetailsid")
    write_table(stage_transactions(good, None, DEFAULT_RUN_TS), f"{run_dir}/transactions_stg")
    return write_table(bad, f"{run_dir}/quarantine")


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed checks of both raw tables per UTC emission day, column and reason, to watch feed quality.

    Columns: table_name, day, column, reason, rows (failed checks) and
    distinct_values (distinct failing texts).
    """
    day = F.to_date(F.timestamp_add("MICROSECOND", F.unix_micros(EMITTED),
                                    F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))).alias("day")
    out = []
    for name, key, checks in (("walletdetails", "walletid", wallet_checks()),
                              ("transactiondetails", "txndetailsid", transaction_checks())):
        bad = failed_checks(read_table(spark, tables_dir, name), checks, key, carry=[day])
        out.append(bad.select(F.lit(name).alias("table_name"), "day", "column", "reason", "value"))
    return out[0].unionByName(out[1]).groupBy("table_name", "day", "column", "reason").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("value").alias("distinct_values"))


_EXPECTED_RAW = {
    "walletdetails": StructType([f for f in WALLET_RAW_SCHEMA.fields if f.name != RECORD_ID]),
    "transactiondetails": StructType([f for f in TRANSACTION_RAW_SCHEMA.fields if f.name != RECORD_ID]),
}

_SCHEMA_CHECK_SCHEMA = StructType([StructField(n, StringType(), True) for n in
                                   ("table_name", "column_name", "expected_type", "found_type", "status")])


def raw_schema_check(spark: SparkSession, tables_dir: str, fail: bool = False) -> DataFrame:
    """Expected versus stored columns of both raw tables ('ok', 'missing', 'retyped', 'extra').

    With ``fail``, a missing or retyped column raises instead.
    """
    rows = []
    for name, expected in _EXPECTED_RAW.items():
        stored = spark.read.parquet(table_path(tables_dir, name)).schema
        for col, exp, found, status in schema_differences(stored, expected):
            rows.append((name, col, exp, found, status))
    if fail:
        bad = [r for r in rows if r[4] in ("missing", "retyped")]
        if bad:
            raise ContractViolation(f"raw tables changed: {bad}")
    return spark.createDataFrame(rows, _SCHEMA_CHECK_SCHEMA)


def _integrity(dim: DataFrame, name: str, key: str, typed_current: bool) -> DataFrame:
    by_id = dim.groupBy("id").agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), F.lit(0)).alias("null_ids"),
        F.count(F.when(F.col("id").isNotNull() & (F.col("n") > 1), 1)).alias("repeated_ids"))
    cur = F.col("currentflag") == F.lit(True)
    bad_exp = ((F.col("expdate").isNotNull() & ~F.coalesce(F.col("currentflag") == F.lit(False), F.lit(False)))
               | ((F.col("currentflag") == F.lit(False)) & F.col("expdate").isNull()))
    per_key = dim.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.count(F.when(cur, 1)).alias("c"),
                                   F.count(F.when(bad_exp, 1)).alias("b"))
    many = (F.col("n") >= 2) if not typed_current else (F.col("c") >= 2)
    nk = F.col(key).isNotNull()
    by_key = per_key.agg(
        F.sum("n").alias("rows"),
        F.count(F.when(nk, 1)).alias("keys"),
        F.count(F.when(nk & (F.col("c") == 0), 1)).alias("keys_without_current"),
        F.count(F.when(nk & many, 1)).alias("keys_with_many_current"),
        F.coalesce(F.sum("b"), F.lit(0)).alias("bad_expiry"),
        F.coalesce(F.sum(F.when(~nk, F.col("n"))), F.lit(0)).alias("null_keys"))
    joined = by_key.select(F.lit(1).alias("_one"), "*").join(by_id.select(F.lit(1).alias("_one"), "*"), "_one")
    return joined.select(F.lit(name).alias("dimension"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                         "null_ids", "repeated_ids", "keys", "keys_without_current", "keys_with_many_current",
                         "bad_expiry", "null_keys")


DIMENSION_INTEGRITY_SQL = """
WITH w_id AS (SELECT id, count(*) AS n FROM wallets_dimension GROUP BY id),
w_key AS (SELECT walletid, count(*) AS n, count(*) FILTER (WHERE currentflag) AS c,
                 count(*) FILTER (WHERE (expdate IS NOT NULL AND currentflag IS DISTINCT FROM false)
                                     OR (currentflag = false AND expdate IS NULL)) AS b
          FROM wallets_dimension GROUP BY walletid),
t_id AS (SELECT id, count(*) AS n FROM transactions_dimension GROUP BY id),
t_key AS (SELECT txndetailsid, count(*) AS n, count(*) FILTER (WHERE currentflag) AS c,
                 count(*) FILTER (WHERE (expdate IS NOT NULL AND currentflag IS DISTINCT FROM false)
                                     OR (currentflag = false AND expdate IS NULL)) AS b
          FROM transactions_dimension GROUP BY txndetailsid)
SELECT 'wallets_dimension' AS dimension, (SELECT sum(n) FROM w_key) AS rows,
       (SELECT coalesce(sum(n) FILTER (WHERE id IS NULL), 0) FROM w_id) AS null_ids,
       (SELECT count(*) FILTER (WHERE id IS NOT NULL AND n > 1) FROM w_id) AS repeated_ids,
       (SELECT count(*) FILTER (WHERE walletid IS NOT NULL) FROM w_key) AS keys,
       (SELECT count(*) FILTER (WHERE walletid IS NOT NULL AND c = 0) FROM w_key) AS keys_without_current,
       (SELECT count(*) FILTER (WHERE walletid IS NOT NULL AND c >= 2) FROM w_key) AS keys_with_many_current,
       (SELECT sum(b) FROM w_key) AS bad_expiry,
       (SELECT coalesce(sum(n) FILTER (WHERE walletid IS NULL), 0) FROM w_key) AS null_keys
UNION ALL
SELECT 'transactions_dimension', (SELECT sum(n) FROM t_key),
       (SELECT coalesce(sum(n) FILTER (WHERE id IS NULL), 0) FROM t_id),
       (SELECT count(*) FILTER (WHERE id IS NOT NULL AND n > 1) FROM t_id),
       (SELECT count(*) FILTER (WHERE txndetailsid IS NOT NULL) FROM t_key),
       (SELECT count(*) FILTER (WHERE txndetailsid IS NOT NULL AND c = 0) FROM t_key),
       (SELECT count(*) FILTER (WHERE txndetailsid IS NOT NULL AND n >= 2) FROM t_key),
       (SELECT sum(b) FROM t_key),
       (SELECT coalesce(sum(n) FILTER (WHERE txndetailsid IS NULL), 0) FROM t_key)
"""


def dimension_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and flag audit of both dimensions, one row each."""
    w = _integrity(read_table(spark, tables_dir, "wallets_dimension"), "wallets_dimension", "walletid", True)
    t = _integrity(read_table(spark, tables_dir, "transactions_dimension"), "transactions_dimension",
                   "txndetailsid", False)
    return w.unionByName(t)


def _increment(spark: SparkSession, tables_dir: str, raw_name: str, dim_name: str) -> DataFrame:
    mark = high_water_mark(read_table(spark, tables_dir, dim_name))
    return incremental_filter(read_table(spark, tables_dir, raw_name), EMITTED, mark)


_W_INCREMENT = ("(SELECT * FROM walletdetails WHERE _airbyte_emitted_at > "
                "timezone('UTC', (SELECT coalesce(max(loaddate), TIMESTAMP '1900-01-01') FROM wallets_dimension)"
                " - INTERVAL 3 HOUR))")
_T_INCREMENT = ("(SELECT * FROM transactiondetails WHERE _airbyte_emitted_at > "
                "timezone('UTC', (SELECT coalesce(max(loaddate), TIMESTAMP '1900-01-01') FROM transactions_dimension)"
                " - INTERVAL 3 HOUR))")

WALLET_ID_COLLISIONS_SQL = f"""
SELECT walletid, walletnumber, lastmodified, count(*) AS rows,
       count(DISTINCT (walletstatus, nationalid, firstname, lastname, clientdata, partnerid, activatedat,
                       reactivatedat, waivedamount, suspendedreason, pinsetflag, createdat, suspendedat,
                       unsuspendedat, unregisteredat, registeredat, lasttxnts, wallettype, subtype, displayname,
                       walletprofileid, registeredby)) = 1 AS identical
FROM {_W_INCREMENT} GROUP BY walletid, walletnumber, lastmodified HAVING count(*) >= 2
"""


def wallet_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Increment wallet rows that would share a surrogate id, and whether they are identical."""
    inc = _increment(spark, tables_dir, "walletdetails", "wallets_dimension")
    keys = ["walletid", "walletnumber", "lastmodified"]
    rest = F.struct(*[F.col(c) for c in inc.columns if c not in keys + [RECORD_ID, EMITTED]])
    g = inc.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.min(rest).alias("lo"), F.max(rest).alias("hi"))
    return g.where(F.col("rows") >= 2).select(*keys, "rows", F.col("lo").eqNullSafe(F.col("hi")).alias("identical"))


TRANSACTION_MERGE_CONFLICTS_SQL = f"""
WITH s AS (SELECT txndetailsid, count(*) AS staged_rows,
                  count(DISTINCT (transactionstatus, lastmodified)) AS distinct_states
           FROM {_T_INCREMENT} WHERE txndetailsid IS NOT NULL GROUP BY txndetailsid),
d AS (SELECT txndetailsid, count(*) AS dimension_rows FROM transactions_dimension GROUP BY txndetailsid)
SELECT s.txndetailsid, s.staged_rows, d.dimension_rows, s.distinct_states
FROM s JOIN d ON d.txndetailsid = s.txndetailsid WHERE s.staged_rows * d.dimension_rows >= 2
"""


def transaction_merge_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that would fail this run's merge: matched and repeated in the increment or the dimension."""
    inc = _increment(spark, tables_dir, "transactiondetails", "transactions_dimension") \
        .where(F.col("txndetailsid").isNotNull())
    staged = inc.groupBy("txndetailsid").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_distinct(F.struct("transactionstatus", "lastmodified")).alias("distinct_states"))
    dim = read_table(spark, tables_dir, "transactions_dimension")
    keys = staged.select("txndetailsid")
    held = dim.join(keys, "txndetailsid", "left_semi").groupBy("txndetailsid") \
        .agg(F.count(F.lit(1)).alias("dimension_rows"))
    j = staged.join(held, "txndetailsid", "inner").where(F.col("staged_rows") * F.col("dimension_rows") >= 2)
    return j.select("txndetailsid", "staged_rows", "dimension_rows", "distinct_states")


RAW_EXACT_DUPLICATES_SQL = """
WITH w AS (SELECT *, count(*) AS copies FROM walletdetails GROUP BY ALL),
t AS (SELECT *, count(*) AS copies FROM transactiondetails GROUP BY ALL)
SELECT 'walletdetails' AS table_name, _airbyte_ab_id, walletid AS business_key, copies FROM w WHERE copies >= 2
UNION ALL
SELECT 'transactiondetails', _airbyte_ab_id, txndetailsid, copies FROM t WHERE copies >= 2
"""


def raw_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows delivered more than once, identical in every column.

    Only rows whose record id repeats are compared whole, so the bulk of the
    table is grouped by its id alone.
    """
    out = []
    for name, key in (("walletdetails", "walletid"), ("transactiondetails", "txndetailsid")):
        raw = read_table(spark, tables_dir, name)
        repeated = raw.groupBy(F.col(RECORD_ID).alias("_repeated")).count().where("count > 1")
        again = raw.join(repeated, F.col(RECORD_ID).eqNullSafe(F.col("_repeated")), "left_semi")
        g = again.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
        out.append(g.select(F.lit(name).alias("table_name"), RECORD_ID, F.col(key).alias("business_key"), "copies"))
    return out[0].unionByName(out[1])


TRANSACTION_STALE_DELIVERIES_SQL = f"""
WITH i AS (SELECT txndetailsid, _airbyte_ab_id, transactionstatus,
                  CAST(timezone('UTC', {duck_instant_sql("lastmodified")}) + INTERVAL 3 HOUR AS TIMESTAMP)
                    AS delivered_modified_local
           FROM {_T_INCREMENT} WHERE txndetailsid IS NOT NULL)
SELECT i.txndetailsid, i._airbyte_ab_id, i.delivered_modified_local,
       d.transaction_modifiedat_local AS stored_modified_local,
       i.transactionstatus AS delivered_status, d.transactionstatus AS stored_status
FROM i JOIN transactions_dimension d ON d.txndetailsid = i.txndetailsid
WHERE i.delivered_modified_local < d.transaction_modifiedat_local
"""


def transaction_stale_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Increment rows older than the state the dimension already holds for their key."""
    inc = _increment(spark, tables_dir, "transactiondetails", "transactions_dimension") \
        .where(F.col("txndetailsid").isNotNull()) \
        .select("txndetailsid", RECORD_ID, to_local(try_parse_instant("lastmodified")).alias("delivered_modified_local"),
                F.col("transactionstatus").alias("delivered_status"))
    dim = read_table(spark, tables_dir, "transactions_dimension").select(
        "txndetailsid", F.col("transaction_modifiedat_local").alias("stored_modified_local"),
        F.col("transactionstatus").alias("stored_status"))
    j = inc.join(dim, "txndetailsid", "inner").where(F.col("delivered_modified_local") < F.col("stored_modified_local"))
    return j.select("txndetailsid", RECORD_ID, "delivered_modified_local", "stored_modified_local",
                    "delivered_status", "stored_status")


LATE_DELIVERIES_SQL = f"""
WITH w AS (SELECT 'walletdetails' AS table_name, _airbyte_ab_id, walletid AS business_key, _airbyte_emitted_at AS em,
                  {duck_instant_sql("lastmodified")} AS lm,
                  (SELECT coalesce(max(loaddate), TIMESTAMP '1900-01-01') FROM wallets_dimension) AS mark
           FROM walletdetails),
t AS (SELECT 'transactiondetails', _airbyte_ab_id, txndetailsid, _airbyte_emitted_at, {duck_instant_sql("lastmodified")},
             (SELECT coalesce(max(loaddate), TIMESTAMP '1900-01-01') FROM transactions_dimension)
      FROM transactiondetails),
a AS (SELECT * FROM w UNION ALL SELECT * FROM t)
SELECT table_name, _airbyte_ab_id, business_key,
       CAST(floor((epoch_us(em) - epoch_us(lm)) / 1000000.0) AS BIGINT) AS lag_seconds,
       em <= timezone('UTC', mark - INTERVAL 3 HOUR) AS behind_cursor
FROM a WHERE lm IS NOT NULL AND epoch_us(em) - epoch_us(lm) > 86400000000
"""


def late_deliveries(spark: SparkSession, tables_dir: str, max_lag_hours: int = 24) -> DataFrame:
    """Raw rows emitted long after their modification time, and whether the cursor already passed them."""
    out = []
    for raw_name, dim_name, key in (("walletdetails", "wallets_dimension", "walletid"),
                                    ("transactiondetails", "transactions_dimension", "txndetailsid")):
        mark_instant = mark_to_instant(high_water_mark(read_table(spark, tables_dir, dim_name)))
        raw = read_table(spark, tables_dir, raw_name)
        lm = try_parse_instant("lastmodified")
        lag_us = F.unix_micros(F.col(EMITTED)) - F.unix_micros(lm)
        x = raw.where(lm.isNotNull() & (lag_us > F.lit(max_lag_hours * 3_600_000_000)))
        out.append(x.select(F.lit(raw_name).alias("table_name"), RECORD_ID, F.col(key).alias("business_key"),
                            F.floor(lag_us / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"),
                            (F.col(EMITTED) <= F.lit(mark_instant)).alias("behind_cursor")))
    return out[0].unionByName(out[1])


TRANSACTION_WALLET_ORPHANS_SQL = """
SELECT walletdetailsid, count(*) AS rows, count(DISTINCT txndetailsid) AS transactions
FROM transactiondetails t
WHERE NOT EXISTS (SELECT 1 FROM walletdetails w WHERE w.walletid = t.walletdetailsid)
GROUP BY walletdetailsid
"""


def transaction_wallet_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction wallet ids that name no known wallet (NULL included)."""
    t = read_table(spark, tables_dir, "transactiondetails").groupBy("walletdetailsid").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("txndetailsid").alias("transactions"))
    known = read_table(spark, tables_dir, "walletdetails").select(F.col("walletid").alias("walletdetailsid")) \
        .where(F.col("walletdetailsid").isNotNull()).distinct()
    return t.join(known, "walletdetailsid", "left_anti")
