"""Reading raw tables and writing staged tables and dimension versions.

Parquet has no MERGE or in-place update, so every write goes to a fresh
location, and a dimension is published by appending one row to its publish
log only after the write completed. A stopped run therefore leaves the
published dimension untouched, and a rerun starts from it again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tidemark.operators.contracts import ContractViolation, raise_marked, schema_differences

# Name of the per-row locator column that scan_source can attach.
ROW_LOCATOR = "_row_locator"


def table_path(base: str, name: str) -> str:
    """Location of a named table under a folder of ``<name>.parquet`` tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def shared_work_dir(spark: SparkSession) -> str:
    """Shared folder for intermediate and output tables: the session's spark.checkpoint.dir."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of ``job`` inside the shared work folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_work_dir(spark)}/tidemark/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def row_locator() -> Column:
    """Text naming a raw row's file and position; unique per row and stable across reruns."""
    return F.concat_ws("#", F.col("_metadata.file_path"), F.col("_metadata.row_index").cast("string"))


def scan_source(spark: SparkSession, path: str, schema: StructType | None = None,
                locate_rows: bool = False, keep_added: bool = False) -> DataFrame:
    """Read a raw Parquet table.

    With ``schema``, the stored columns must include every declared column
    with its declared type (names match case-insensitively); the result holds
    exactly the declared columns, so later filters and projections still prune
    the scan. With ``keep_added``, columns that were added to the stored table
    later follow the declared ones. With ``locate_rows``, a :data:`ROW_LOCATOR`
    column is added from the file metadata.
    """
    df = spark.read.parquet(path)
    locator = [row_locator().alias(ROW_LOCATOR)] if locate_rows else []
    if schema is None:
        return df.select("*", *locator)
    problems = [d for d in schema_differences(df.schema, schema) if d[3] in ("missing", "retyped")]
    if problems:
        raise ContractViolation(f"{path}: stored columns differ from the declared schema: {problems}")
    by_lower = {f.name.lower(): f.name for f in df.schema.fields}
    declared = {f.name.lower() for f in schema.fields}
    added = [c for c in df.columns if keep_added and c.lower() not in declared]
    return df.select(*[F.col(by_lower[f.name.lower()]).alias(f.name) for f in schema.fields], *added, *locator)


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet table, or None when nothing exists at ``path``."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new location and return the written table read back.

    Reading back cuts the lineage: later steps and checks scan the stored
    files (pruned to the columns they need) instead of recomputing the plan.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.parquet(path)
    except Exception as exc:
        raise_marked(exc)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def truncate_reload(df: DataFrame, run_dir: str, name: str) -> DataFrame:
    """Staging table holding exactly this run's rows (a fresh folder per run)."""
    return write_table(df, f"{run_dir}/{name}")


def delete_insert(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Keyed delete-then-insert: drop target rows whose key occurs in the batch, then append the batch.

    Keys compare with plain equality, so a NULL key deletes nothing; the batch
    is appended whole, its repeats included.
    """
    batch_keys = batch.select(*keys).where(_all_not_null(keys)).distinct()
    kept = target.join(batch_keys, keys, "left_anti").select(*target.columns)
    return kept.unionByName(batch, allowMissingColumns=True)


def _all_not_null(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


class FolderVersion:
    """A version of a table in a folder of its own, written in one or more parts before anybody reads it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self.schema = spark, path, None

    def _save(self, df: DataFrame, mode: str) -> None:
        df.write.mode(mode).parquet(self.path)

    def write(self, df: DataFrame) -> DataFrame:
        """Store the first part; a contract check failing inside the write raises ContractViolation."""
        self.schema = df.schema
        try:
            self._save(df, "errorifexists")
        except Exception as exc:
            raise_marked(exc)
        return self.read()

    def append(self, df: DataFrame) -> DataFrame:
        """Add rows; columns that they lack are NULL."""
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema if f.name not in df.columns]
        self._save(df.select("*", *missing).select(*self.schema.names), "append")
        return self.read()

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)


_LOG_SCHEMA = StructType([
    StructField("seq", LongType(), False),
    StructField("path", StringType(), False),
    StructField("published_at", TimestampType(), False),
    StructField("note", StringType(), True),
])


class VersionedTable:
    """A table whose versions live in separate folders, published through an append-only log.

    A load writes a complete :meth:`new_version`; ``publish`` appends one
    log row naming it. Readers take the newest log row, so a run that stops
    between the two leaves the published version unchanged.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_publish_log"

    def _log(self) -> DataFrame | None:
        return read_or_none(self.spark, self.log_path)

    def current(self) -> tuple[int, str] | None:
        log = self._log()
        if log is None:
            return None
        row = log.orderBy(F.col("seq").desc()).select("seq", "path").first()
        return None if row is None else (row["seq"], row["path"])

    def read(self) -> DataFrame | None:
        cur = self.current()
        return None if cur is None else self.spark.read.parquet(cur[1])

    def new_version(self) -> FolderVersion:
        """An empty place for the next version."""
        return FolderVersion(self.spark, f"{self.root}/versions/{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}")

    def publish_load(self, load: Callable[[FolderVersion], object], note: str | None = None) -> DataFrame:
        """Let ``load`` write the next version, publish it as written, and return it read back."""
        version = self.new_version()
        load(version)
        self.publish(version.path, note)
        return version.read()

    def publish_new(self, df: DataFrame, note: str | None = None) -> DataFrame:
        """Write ``df`` as a new version, publish it, and return it read back."""
        return self.publish_load(lambda version: version.write(df), note)

    def publish(self, path: str, note: str | None = None) -> int:
        cur = self.current()
        seq = 1 if cur is None else cur[0] + 1
        row = [(seq, path, datetime.now(timezone.utc), note)]
        self.spark.createDataFrame(row, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        return seq
