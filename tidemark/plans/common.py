"""Table access and run defaults shared by the wallet and transaction jobs.

Jobs take the folder that holds the tables (``<name>.parquet`` each) and
read them with their declared schemas, so a missing or retyped column stops
a job before it computes anything.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.schemas import TABLE_SCHEMAS
from tidemark.sources.tables import scan_source, table_path

# Scheduled run instant of the registered jobs (the loads after the dimensions
# were last written on 2026-04-01).
DEFAULT_RUN_TS = datetime(2026, 5, 1, tzinfo=timezone.utc)

EMITTED = "_airbyte_emitted_at"
RECORD_ID = "_airbyte_ab_id"


def read_table(spark: SparkSession, tables_dir: str, name: str, locate_rows: bool = False) -> DataFrame:
    """A known table with its declared schema enforced."""
    return scan_source(spark, table_path(tables_dir, name), TABLE_SCHEMAS.get(name), locate_rows)


def read_dimension(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A dimension to load into: its declared columns, then those that earlier loads added."""
    return scan_source(spark, table_path(tables_dir, name), TABLE_SCHEMAS.get(name), keep_added=True)


def duck_instant_sql(col: str) -> str:
    """DuckDB expression for the instant an ISO-8601 text names (no offset means UTC), else NULL."""
    t = f"upper(trim({col}))"
    return (f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?(Z|[+-]\\d{{2}}:\\d{{2}})?') "
            f"THEN TRY_CAST(CASE WHEN regexp_matches({t}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {t} ELSE {t} || 'Z' END "
            f"AS TIMESTAMPTZ) END")
