"""The scheduled run: one job loads both dimensions, creating those that don't exist yet, and reports what it did."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import load_timestamp
from tidemark.operators.cursor import emitted_until, high_water_mark, incremental_filter
from tidemark.plans.common import DEFAULT_RUN_TS, EMITTED, read_table
from tidemark.plans.transactions import latest_upsert, raw_transactions
from tidemark.plans.wallets import scd2_history_load
from tidemark.sources.schemas import TRANSACTION_DIM_SCHEMA, WALLET_DIM_SCHEMA
from tidemark.sources.tables import VersionedTable, new_run_dir

# Runs of the registered job: the first finds no dimension, the second continues from what it wrote.
DEFAULT_RUNS = (datetime(2026, 4, 1, tzinfo=timezone.utc), DEFAULT_RUN_TS)

_REPORT = ("run_time timestamp, dimension string, mode string, read_rows bigint, inserted bigint, updated bigint, "
           "expired bigint, total_rows bigint, current_rows bigint, mark timestamp_ntz")


def load_dimension(spark: SparkSession, raw: DataFrame, target: VersionedTable, name: str, load: Callable[..., DataFrame],
                   schema, run_ts: datetime, run_dir: str) -> tuple:
    """Load ``raw``, as delivered by ``run_ts``, into ``target`` and publish it; returns a row of the report.

    Without a published version the dimension is taken as empty. It is
    published only when completely written, so a load that fails leaves the
    former version in place.
    """
    stored = target.read()
    dim = spark.createDataFrame([], schema) if stored is None else stored
    visible = emitted_until(raw, EMITTED, run_ts)
    mark = high_water_mark(dim)
    read_rows = incremental_filter(visible, EMITTED, mark).count()
    written = target.publish_load(lambda version: load(spark, visible, dim, run_ts, run_dir, mark=mark, into=version),
                                  note=run_ts.isoformat())
    own = lambda operation: F.count_if((F.col("loaddate") == load_timestamp(run_ts)) & (F.col("operation") == operation))
    counts = written.agg(own("insert"), own("update"), own("exp"), F.count(F.lit(1)),
                         F.count_if(F.col("currentflag") == F.lit(True)), F.max("loaddate")).first()
    return run_ts, name, "first" if stored is None else "incremental", read_rows, *counts


def scheduled_load_run(spark: SparkSession, tables_dir: str, run_times: tuple[datetime, ...] = DEFAULT_RUNS,
                       target_root: str | None = None) -> DataFrame:
    """Run the job at each of ``run_times``; one row per run and dimension with what was read and written."""
    run_dir = new_run_dir(spark, "scheduled_load_run")
    root = target_root or run_dir
    jobs = [("wallets_dimension", read_table(spark, tables_dir, "walletdetails"), scd2_history_load, WALLET_DIM_SCHEMA),
            ("transactions_dimension", raw_transactions(spark, tables_dir), latest_upsert, TRANSACTION_DIM_SCHEMA)]
    report = [load_dimension(spark, raw, VersionedTable(spark, f"{root}/{name}"), name, load, schema, run_ts,
                             f"{run_dir}/run_{number}/{name}")
              for number, run_ts in enumerate(run_times, 1) for name, raw, load, schema in jobs]
    return spark.createDataFrame(report, _REPORT)
