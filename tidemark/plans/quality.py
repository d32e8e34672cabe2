"""Catalogues of how staging reads raw texts, and the load cursors.

Each catalogue scans its table once: the checked columns are unpivoted with
``explode`` into (column, text) pairs and grouped, so the parsing rule runs
once per distinct text after a map-side partial count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import (
    is_amount,
    is_iso_instant,
    is_json,
    json_canonical,
    json_text_field,
    mark_to_instant,
    ntz_literal,
    suffix_flag,
    to_local,
    try_amount,
    try_parse_instant,
)
from tidemark.operators.cursor import high_water_mark
from tidemark.plans.common import EMITTED, duck_instant_sql, read_table
from tidemark.plans.transactions import TXN_AMOUNTS, TXN_LOCAL_TIMES

WALLET_TIME_COLUMNS = ["activatedat", "reactivatedat", "createdat", "lastmodified", "suspendedat",
                       "unsuspendedat", "unregisteredat", "registeredat", "lasttxnts"]
TRANSACTION_TIME_COLUMNS = [raw for _, raw in TXN_LOCAL_TIMES]
MONEY_COLUMNS = [raw for _, raw in TXN_AMOUNTS] + [
    "walletactualbalancebefore_aibyte_transform", "walletactualbalanceafter_aibyte_transform"]


def unpivot_texts(df: DataFrame, cols: list[str], table_name: str | None = None) -> DataFrame:
    """(table_name, column_name, raw_text) for every non-NULL text of ``cols``, one scan of ``df``."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_text")) for c in cols]))
    out = df.select(pairs.alias("p")).select("p.column_name", "p.raw_text").where(F.col("raw_text").isNotNull())
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "column_name", "raw_text")
    return out


def _duck_unpivot(table: str, cols: list[str]) -> str:
    return " UNION ALL ".join(f"SELECT '{table}' AS table_name, '{c}' AS column_name, {c} AS raw_text FROM {table}"
                              for c in cols)


TIMESTAMP_LOCALIZATION_SQL = f"""
WITH u AS ({_duck_unpivot("walletdetails", WALLET_TIME_COLUMNS)} UNION ALL
           {_duck_unpivot("transactiondetails", TRANSACTION_TIME_COLUMNS)}),
g AS (SELECT table_name, column_name, raw_text, count(*) AS rows FROM u WHERE raw_text IS NOT NULL GROUP BY ALL)
SELECT table_name, column_name, raw_text,
       CAST(timezone('UTC', {duck_instant_sql("raw_text")}) + INTERVAL 3 HOUR AS TIMESTAMP) AS local_time,
       {duck_instant_sql("raw_text")} IS NOT NULL AS valid, rows
FROM g
"""


def timestamp_localization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw timestamp text with its local wall time at UTC+3 and validity."""
    w = unpivot_texts(read_table(spark, tables_dir, "walletdetails"), WALLET_TIME_COLUMNS, "walletdetails")
    t = unpivot_texts(read_table(spark, tables_dir, "transactiondetails"), TRANSACTION_TIME_COLUMNS,
                      "transactiondetails")
    g = w.unionByName(t).groupBy("table_name", "column_name", "raw_text").agg(F.count(F.lit(1)).alias("rows"))
    return g.select("table_name", "column_name", "raw_text",
                    to_local(try_parse_instant("raw_text")).alias("local_time"),
                    F.coalesce(is_iso_instant("raw_text"), F.lit(False)).alias("valid"), "rows")


AMOUNT_PARSING_SQL = f"""
WITH u AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS raw_text FROM transactiondetails"
                               for c in MONEY_COLUMNS)}),
g AS (SELECT column_name, raw_text, count(*) AS rows FROM u WHERE raw_text IS NOT NULL GROUP BY ALL),
v AS (SELECT *, regexp_full_match(trim(raw_text), '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?') AS valid FROM g)
SELECT column_name, raw_text, CASE WHEN valid THEN CAST(trim(raw_text) AS DOUBLE) END AS amount, valid, rows FROM v
"""


def amount_parsing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw money text with the number staging reads from it."""
    t = unpivot_texts(read_table(spark, tables_dir, "transactiondetails"), MONEY_COLUMNS)
    g = t.groupBy("column_name", "raw_text").agg(F.count(F.lit(1)).alias("rows"))
    return g.select("column_name", "raw_text", try_amount("raw_text").alias("amount"),
                    F.coalesce(is_amount("raw_text"), F.lit(False)).alias("valid"), "rows")


def fee_flag_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fee flag of every raw transaction type, with how many rows carry it."""
    t = read_table(spark, tables_dir, "transactiondetails")
    g = t.groupBy("txntype").agg(F.count(F.lit(1)).alias("rows"))
    return g.select("txntype", suffix_flag("txntype").alias("is_fees"), "rows")


REGISTEREDBY_USER_IDS_SQL = """
SELECT registeredby,
       CASE WHEN starts_with(ltrim(registeredby), '{') AND json_valid(registeredby)
            THEN json_extract_string(registeredby, '$.userId') END AS user_id,
       count(*) AS rows
FROM walletdetails GROUP BY registeredby
"""


def registeredby_user_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registering user id read from every distinct registeredby JSON text."""
    w = read_table(spark, tables_dir, "walletdetails")
    g = w.groupBy("registeredby").agg(F.count(F.lit(1)).alias("rows"))
    return g.select("registeredby", json_text_field("registeredby", "userId").alias("user_id"), "rows")


def clientdata_canonical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical JSON text of every distinct raw clientdata value."""
    w = read_table(spark, tables_dir, "walletdetails").where(F.col("clientdata").isNotNull())
    g = w.groupBy("clientdata").agg(F.count(F.lit(1)).alias("rows"))
    return g.select("clientdata", json_canonical("clientdata").alias("canonical"),
                    is_json("clientdata").alias("valid"), "rows")


LOAD_CURSORS_SQL = """
WITH m AS (
  SELECT 'wallets_dimension' AS dimension, coalesce(max(loaddate), TIMESTAMP '1900-01-01') AS mark
  FROM wallets_dimension
  UNION ALL
  SELECT 'transactions_dimension', coalesce(max(loaddate), TIMESTAMP '1900-01-01') FROM transactions_dimension)
SELECT m.dimension, m.mark, timezone('UTC', m.mark - INTERVAL 3 HOUR) AS emitted_after,
       CASE m.dimension
         WHEN 'wallets_dimension' THEN (SELECT count(*) FROM walletdetails
                                       WHERE _airbyte_emitted_at > timezone('UTC', m.mark - INTERVAL 3 HOUR))
         ELSE (SELECT count(*) FROM transactiondetails
               WHERE _airbyte_emitted_at > timezone('UTC', m.mark - INTERVAL 3 HOUR)) END AS pending_rows
FROM m
"""


def load_cursors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-water mark of each dimension and how many raw rows the next run would read."""
    parts = []
    for dim_name, raw_name in (("wallets_dimension", "walletdetails"), ("transactions_dimension", "transactiondetails")):
        mark = high_water_mark(read_table(spark, tables_dir, dim_name))
        after = mark_to_instant(mark)
        raw = read_table(spark, tables_dir, raw_name)
        parts.append(raw.where(F.col(EMITTED) > F.lit(after)).agg(F.count(F.lit(1)).alias("pending_rows")).select(
            F.lit(dim_name).alias("dimension"), ntz_literal(mark).alias("mark"),
            F.lit(after).cast("timestamp").alias("emitted_after"), "pending_rows"))
    return parts[0].unionByName(parts[1])
