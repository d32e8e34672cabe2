"""Accumulating staging tables: keyed delete-then-insert instead of emptying before each run.

When a staging table is not emptied, each run removes the rows whose key its
batch carries and appends the whole batch. Keys compare with plain equality,
so rows with a NULL key part are never removed and accumulate.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import mark_to_instant
from tidemark.operators.cursor import high_water_mark, incremental_filter
from tidemark.plans.common import DEFAULT_RUN_TS, EMITTED, read_table
from tidemark.plans.transactions import TXN_KEYS, raw_transactions, stage_transactions
from tidemark.plans.wallets import WALLET_KEYS, stage_wallets
from tidemark.sources.tables import delete_insert, new_run_dir, write_table


def accumulate(previous: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Accumulated staging table after one run: keyed delete, then insert of the whole batch."""
    return delete_insert(previous.withColumn("from_batch", F.lit(False)),
                         batch.withColumn("from_batch", F.lit(True)), keys)


def _summary(df: DataFrame, table: str, key: str, second: str | None) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.col(key).alias("business_key"),
                     (F.col(second) if second else F.lit(None).cast("string")).alias("walletnumber"),
                     "id", "loaddate", "from_batch")


def staging_delete_insert(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Both accumulated staging tables after this run, one row per staged row.

    The previous contents are what the run at each dimension's high-water
    mark staged (every raw row emitted up to it); this run's batch is the
    increment after the mark. Columns: table_name, business_key,
    walletnumber (wallets only), id, loaddate and from_batch.
    """
    run_dir = new_run_dir(spark, "staging_delete_insert")
    out = []
    for raw, dim_name, stage, keys, table in (
            (read_table(spark, tables_dir, "walletdetails"), "wallets_dimension", stage_wallets, WALLET_KEYS,
             "wallets_stg"),
            (raw_transactions(spark, tables_dir), "transactions_dimension", stage_transactions, TXN_KEYS,
             "transactions_stg")):
        mark = high_water_mark(read_table(spark, tables_dir, dim_name))
        earlier = raw.where(F.col(EMITTED) <= F.lit(mark_to_instant(mark)))
        previous = write_table(stage(earlier, None, mark_to_instant(mark)), f"{run_dir}/{table}_previous")
        batch = stage(incremental_filter(raw, EMITTED, mark), None, run_ts)
        acc = write_table(accumulate(previous, batch, keys), f"{run_dir}/{table}")
        out.append(_summary(acc, table, keys[0], keys[1] if len(keys) > 1 else None))
    return out[0].unionByName(out[1])
