"""Wallet dimension: hybrid type 2 / type 1 loads of raw wallet deliveries.

A change in any of the 13 tracked attributes closes the current version and
adds a new one; any other re-delivery overwrites the live version in place,
keeping its id. The dimension is merged on ``hash_column``.

Pipeline of an incremental run::

    walletdetails --cursor--> staged batch --+--> refreshed rows --+
                                             +--> expired rows ----+--> change set --merge on hash--> next dimension
                                             +--> new versions ----+

Every classifier reads the dimension as it stood before the run, cut down to
the batch's wallet ids.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import (
    DEFAULT_OFFSET_HOURS,
    expiry_timestamp,
    json_canonical,
    json_text_field,
    load_timestamp,
    parse_instant,
    row_hash,
    surrogate_key,
    to_local,
    try_parse_instant,
)
from tidemark.operators.contracts import check_keys, enforce_contract
from tidemark.operators.cursor import high_water_mark, incremental_filter
from tidemark.operators.dedup import delivery_order, latest_per_key
from tidemark.operators.merge import NEW, check_new_ids, merge_upsert, tagged
from tidemark.operators.scd import (
    empty_like,
    hash_equal,
    scd2_change_set,
    scd2_expired_rows,
    scd2_new_versions,
    scd2_refreshed_rows,
)
from tidemark.plans.common import DEFAULT_RUN_TS, EMITTED, RECORD_ID, duck_instant_sql, read_dimension, read_table
from tidemark.sources.schemas import WALLET_DIM_SCHEMA
from tidemark.sources.tables import FolderVersion, VersionedTable, new_run_dir, truncate_reload, write_table

# Business key of a wallet version; refresh and expiry match on both parts.
WALLET_KEYS = ["walletid", "walletnumber"]
# New versions are matched on the wallet id alone, so a changed wallet number
# still yields a new version.
WALLET_MATCH_KEYS = ["walletid"]
# Merge key of the dimension.
WALLET_MERGE_KEYS = ["hash_column"]

# Tracked attributes hashed into hash_column, in hashing order.
WALLET_TRACKED = [
    "walletid", "walletnumber", "walletstatus", "nationalid", "firstname", "lastname", "clientdata",
    "partnerid", "activatedat", "reactivatedat", "waivedamount", "suspendedreason", "pinsetflag",
]

# Raw timestamp text behind each local-time column of the dimension.
WALLET_LOCAL_TIMES = [
    ("wallet_createdat_local", "createdat"),
    ("wallet_modifiedat_local", "lastmodified"),
    ("wallet_suspendedat_local", "suspendedat"),
    ("wallet_unsuspendedat_local", "unsuspendedat"),
    ("wallet_unregisteredat_local", "unregisteredat"),
    ("wallet_activatedat_local", "activatedat"),
    ("wallet_registeredat_local", "registeredat"),
    ("wallet_reactivatedat_local", "reactivatedat"),
    ("wallet_lasttxnts_local", "lasttxnts"),
]

# Stored attributes copied (and renamed) from the raw row.
WALLET_ATTRIBUTES = [
    ("wallet_type", "wallettype"),
    ("wallet_subtype", "subtype"),
    ("wallet_status", "walletstatus"),
    ("wallet_name", "displayname"),
    ("profileid", "walletprofileid"),
    ("partnerid", "partnerid"),
    ("pinsetflag", "pinsetflag"),
]


def wallet_hash(tracked: list[str] = WALLET_TRACKED) -> Column:
    """hash_column of a raw wallet row: MD5 of the ``tracked`` attributes joined by '::'.

    NULL reads as '', the decimal amount keeps two places, the flag is
    'true'/'false', and clientdata is hashed in canonical JSON form so key
    order and spacing do not count as a change.
    """
    parts = [json_canonical("clientdata") if c == "clientdata" else F.col(c) for c in tracked]
    return row_hash(parts, "::")


def wallet_surrogate_id(run_ts: datetime) -> Column:
    """Surrogate id: MD5 of walletid, walletnumber, lastmodified and the run time text, joined by '-'."""
    return surrogate_key(["walletid", "walletnumber", "lastmodified"], run_ts, "-")


def stage_wallets(raw: DataFrame, mark: datetime | None, run_ts: datetime,
                  offset_hours: int = DEFAULT_OFFSET_HOURS,
                  extra_columns: dict[str, Column] | None = None, tracked: list[str] = WALLET_TRACKED) -> DataFrame:
    """Raw wallets after the cursor as the 26 dimension columns (lazy).

    ``mark=None`` means there is no dimension yet, so nothing is filtered.
    Malformed timestamp text fails the query. ``extra_columns`` appends
    further columns computed from the raw row. ``tracked`` names the
    attributes whose change makes a new version.
    """
    src = incremental_filter(raw, EMITTED, mark, offset_hours)
    extra = [c.alias(n) for n, c in (extra_columns or {}).items()]
    return src.select(
        wallet_surrogate_id(run_ts).alias("id"),
        F.lit("insert").alias("operation"),
        F.lit(True).alias("currentflag"),
        F.lit(None).cast("timestamp").alias("expdate"),
        F.col("walletid"),
        F.col("walletnumber"),
        wallet_hash(tracked).alias("hash_column"),
        *[to_local(parse_instant(raw_col), offset_hours).alias(name) for name, raw_col in WALLET_LOCAL_TIMES],
        F.lit(offset_hours).cast("int").alias("utc"),
        *[F.col(raw_col).alias(name) for name, raw_col in WALLET_ATTRIBUTES],
        json_text_field("registeredby", "userId").alias("registeredby"),
        load_timestamp(run_ts, offset_hours).alias("loaddate"),
        *extra,
    )


def write_counted(df: DataFrame, run_dir: str, name: str, check_ids: bool = True,
                  allow_extra: bool = False) -> tuple[DataFrame, int]:
    """Store a wallet table of this run after checking its schema, then its ids; return it and its size."""
    written = truncate_reload(enforce_contract(df, WALLET_DIM_SCHEMA, name, allow_extra), run_dir, name)
    rows = check_keys(written, ["id"], name) if check_ids else written.count()
    return written, rows


def write_checked(df: DataFrame, run_dir: str, name: str, check_ids: bool = True) -> DataFrame:
    """Store a wallet table of this run after checking its schema, then its ids."""
    return write_counted(df, run_dir, name, check_ids)[0]


def _wallet_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


class WalletRun:
    """One wallet run: the cursor, the staged batch and the dimension slice it touches."""

    def __init__(self, spark: SparkSession, raw: DataFrame, dim: DataFrame | None, run_ts: datetime,
                 run_dir: str, check_staged_ids: bool = True, full_refresh: bool = False,
                 tracked: list[str] = WALLET_TRACKED):
        self.spark, self.dim, self.run_ts, self.run_dir = spark, dim, run_ts, run_dir
        mark = None if (dim is None or full_refresh) else high_water_mark(dim)
        self.mark = mark
        self.staged, self.staged_rows = write_counted(stage_wallets(raw, mark, run_ts, tracked=tracked), run_dir,
                                                      "wallets_stg", check_staged_ids)
        self.staged_checked = check_staged_ids
        if dim is None:
            self.slice = None
        else:
            # A NULL id counts as an empty one, as in the hash.
            ids = self.staged.select(_wallet_or_empty("walletid").alias("_staged")).distinct()
            self.slice = dim.join(ids, _wallet_or_empty("walletid") == F.col("_staged"), "left_semi")
        self.slice_stored = False

    def _empty(self) -> DataFrame:
        return empty_like(self.staged)

    def new_versions(self) -> DataFrame:
        if self.slice is None:
            return self.staged
        return scd2_new_versions(self.staged, self.slice, WALLET_MATCH_KEYS)

    def refreshed(self) -> DataFrame:
        if self.slice is None:
            return self._empty()
        return scd2_refreshed_rows(self.staged, self.slice, WALLET_KEYS, self.run_ts)

    def expired(self) -> DataFrame:
        if self.slice is None:
            return self._empty()
        return scd2_expired_rows(self.staged, self.slice, WALLET_KEYS, self.run_ts)

    def change_set(self) -> DataFrame:
        """Refreshed, expired and new rows, stored and checked (schema, NULL and repeated ids).

        Without a dimension every staged row is a new version: the change set
        is the stored, already checked batch, so it is not stored again.
        """
        if self.slice is None and self.staged_checked:
            self.changes, self.change_rows = self.staged, self.staged_rows
            return self.changes
        self.changes, self.change_rows = write_counted(self.classified(), self.run_dir, "wallets_changes")
        return self.changes

    def classified(self) -> DataFrame:
        """Refreshed, expired and new rows (lazy), after storing the dimension slice they share."""
        if self.slice is not None and not self.slice_stored:
            # Written once so the three classifiers share one scan of the dimension.
            self.slice = write_table(self.slice, f"{self.run_dir}/wallets_dim_slice")
            self.slice_stored = True
        return scd2_change_set(self.refreshed(), self.expired(), self.new_versions())


def _write_merged(run: WalletRun, changes: DataFrame, merge_keys: list[str], into: FolderVersion,
                  collapse: bool = False) -> DataFrame:
    """Write the next dimension: rows of other wallets as they are, and the touched wallets' rows merged with ``changes``.

    Equal hashes mean equal wallet ids, so the merge only needs the slice that the run has stored.
    """
    touched = run.slice.select(_wallet_or_empty("walletid").alias("_touched")).distinct()
    others = run.dim.join(touched, _wallet_or_empty("walletid") == F.col("_touched"), "left_anti")
    merged = merge_upsert(run.slice, changes, merge_keys, collapse=collapse)
    out = into.write(others.unionByName(merged, allowMissingColumns=True))
    is_new = (F.col("loaddate") == load_timestamp(run.run_ts)) & (F.col("operation") == "insert")
    check_new_ids(out, is_new, "wallets_dimension")
    return out


def load_wallets(spark: SparkSession, raw: DataFrame, dim: DataFrame | None, run_ts: datetime, run_dir: str,
                 merge_keys: list[str] | None = None, into: FolderVersion | None = None,
                 tracked: list[str] = WALLET_TRACKED) -> DataFrame:
    """Whole hybrid type 2 / type 1 load; writes the next dimension to ``into`` and returns it.

    Without a dimension every staged row is a new current version. Otherwise
    the change set is merged on ``merge_keys`` (default: the hash, so a
    wallet returning to an earlier state overwrites that expired version;
    ``["id"]`` keeps every version). ``tracked`` must be the attributes that
    the dimension's hashes were made of.
    """
    into = into or FolderVersion(spark, f"{run_dir}/next_dimension")
    if dim is None:
        out = into.write(enforce_contract(stage_wallets(raw, None, run_ts, tracked=tracked), WALLET_DIM_SCHEMA, "wallets_dimension"))
        check_keys(out, ["id"], "wallets_dimension")
        return out
    run = WalletRun(spark, raw, dim, run_ts, run_dir, tracked=tracked)
    return _write_merged(run, run.change_set(), merge_keys or WALLET_MERGE_KEYS, into)


def _latest_deliveries(raw: DataFrame, mark: datetime | None) -> DataFrame:
    """The latest delivery after the cursor per (walletid, walletnumber); rows without a walletid name no wallet and go."""
    return latest_per_key(incremental_filter(raw, EMITTED, mark).where(F.col("walletid").isNotNull()), WALLET_KEYS,
                          delivery_order(try_parse_instant("lastmodified")))


def _one_per_state(changes: DataFrame) -> DataFrame:
    """One change per hash: a live row before a closed one, a refreshed row before a new one, then the greatest id."""
    return latest_per_key(changes, WALLET_MERGE_KEYS, [F.col("currentflag"), F.col("operation") == "update", F.col("id")])


def load_latest_wallets(spark: SparkSession, raw: DataFrame, dim: DataFrame, run_ts: datetime, run_dir: str,
                        full_refresh: bool = False, into: FolderVersion | None = None,
                        tracked: list[str] = WALLET_TRACKED) -> DataFrame:
    """The hybrid load for feeds that repeat deliveries; writes the next dimension to ``into`` and returns it.

    Only the latest delivery of each wallet and number is classified, and of
    changes with equal tracked attributes one is merged, so ids stay unique
    where :func:`load_wallets` would stop. Stored rows with the hash of a
    change become that change. With ``full_refresh``, the changes of the whole
    raw table are the next dimension. ``tracked`` is as in :func:`load_wallets`.
    """
    latest = _latest_deliveries(raw, None if full_refresh else high_water_mark(dim))
    run = WalletRun(spark, latest, dim, run_ts, run_dir, full_refresh=full_refresh, tracked=tracked)
    into, changes = into or FolderVersion(spark, f"{run_dir}/next_dimension"), _one_per_state(run.classified())
    if full_refresh:
        out = into.write(enforce_contract(changes, WALLET_DIM_SCHEMA, "wallets_dimension"))
        check_keys(out, ["id"], "wallets_dimension")
        return out
    return _write_merged(run, write_checked(changes, run_dir, "wallets_changes"), WALLET_MERGE_KEYS, into, collapse=True)


def full_refresh_wallets(spark: SparkSession, raw: DataFrame, dim: DataFrame, run_ts: datetime,
                         run_dir: str) -> DataFrame:
    """Restage the whole raw table, classify it against the old dimension and keep the change set alone.

    Versions expired earlier and wallets gone from the raw table disappear;
    surviving ids are kept.
    """
    run = WalletRun(spark, raw, dim, run_ts, run_dir, full_refresh=True)
    return run.change_set()


def versioned(dim: DataFrame, staged: DataFrame, run_ts: datetime) -> DataFrame:
    """The dimension after its current versions met the staged row of their key (lazy; one join, one scan of it).

    A version with the staged hash takes the staged values and keeps its id; one with another or no hash is closed.
    """
    both = tagged(dim, staged, lambda new: (dim["walletid"] == new("walletid")) & dim["walletnumber"].eqNullSafe(
        new("walletnumber")) & (dim["currentflag"] == F.lit(True)))
    hit = F.col(f"{NEW}id").isNotNull()
    same = hit & hash_equal(dim["hash_column"], F.col(f"{NEW}hash_column"))
    arrived, known = {c.lower(): c for c in staged.columns}, {c.lower() for c in dim.columns}
    closed = {"operation": F.lit("exp"), "currentflag": F.lit(False), "expdate": expiry_timestamp(run_ts),
              "loaddate": load_timestamp(run_ts)}

    def value(c: str) -> Column:
        refreshed = {"id": dim["id"], "operation": F.lit("update")}.get(c)
        if refreshed is None:
            refreshed = F.col(f"{NEW}{arrived[c.lower()]}") if c.lower() in arrived else dim[c]
        return F.when(same, refreshed).when(hit, closed.get(c, dim[c])).otherwise(dim[c]).alias(c)

    return both.select(*map(value, dim.columns),
                       *[F.when(same, F.col(f"{NEW}{c}")).alias(c) for c in staged.columns if c.lower() not in known])


def scd2_history_load(spark: SparkSession, raw: DataFrame, dim: DataFrame, run_ts: datetime,
                      run_dir: str, mark: datetime | None = None, extra_columns: dict[str, Column] | None = None,
                      into: FolderVersion | None = None, tracked: list[str] = WALLET_TRACKED) -> DataFrame:
    """Type 2 load that tolerates repeated deliveries; writes the next dimension to ``into`` and returns it.

    Rows with a NULL walletid are dropped; per (walletid, walletnumber), NULL
    number equal to NULL, the latest delivery is kept. For a kept row, each
    current version of its key with the same hash takes its values and keeps
    its id ('update'); each current version with another or NULL hash is
    expired; when no current version had its hash, it is added as a new
    current version. All other rows stay as they are.

    ``extra_columns`` adds columns computed from the raw row, NULL on rows
    that the run closes or doesn't touch. Columns that earlier loads added
    keep their values, and are NULL on new versions. ``tracked`` is as in :func:`load_wallets`.
    """
    if mark is None:
        mark = high_water_mark(dim)
    into = into or FolderVersion(spark, f"{run_dir}/next_dimension")
    staged = stage_wallets(_latest_deliveries(raw, mark), None, run_ts, extra_columns=extra_columns, tracked=tracked)
    staged = truncate_reload(enforce_contract(staged, WALLET_DIM_SCHEMA, "wallets_latest", allow_extra=True), run_dir,
                             "wallets_latest")
    written = into.write(enforce_contract(versioned(dim, staged, run_ts), WALLET_DIM_SCHEMA, "wallets_dimension", allow_extra=True))
    loaded = F.col("loaddate") == load_timestamp(run_ts)
    held = written.where(loaded & (F.col("operation") == "update")).select(*[F.col(c).alias(f"_held_{c}") for c in WALLET_KEYS])
    added = staged.join(held, (staged["walletid"] == held["_held_walletid"]) & staged["walletnumber"].eqNullSafe(
        held["_held_walletnumber"]), "left_anti")
    out = into.append(added)
    check_new_ids(out, loaded & (F.col("operation") == "insert"), "wallets_dimension")
    return out


# ------------------------------------------------------------------ jobs

def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "walletdetails")


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw row per wallet: what the strict jobs read, which stop at a repeated id."""
    return read_table(spark, tables_dir, "walletdetails_latest")


def _dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_dimension(spark, tables_dir, "wallets_dimension")


def wallet_staging(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Staged wallet increment of one run (fails on a NULL or repeated id)."""
    run_dir = new_run_dir(spark, "wallet_staging")
    return WalletRun(spark, _latest(spark, tables_dir), _dim(spark, tables_dir), run_ts, run_dir).staged


def wallet_new_versions(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """New versions of one run, stored as their own staging table (fails on a repeated id)."""
    run_dir = new_run_dir(spark, "wallet_new_versions")
    run = WalletRun(spark, _latest(spark, tables_dir), _dim(spark, tables_dir), run_ts, run_dir, check_staged_ids=False)
    return write_checked(run.new_versions(), run_dir, "wallets_stg_new")


def wallet_refreshed_rows(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Refreshed (type 1) rows of one run (fails on a repeated id)."""
    run_dir = new_run_dir(spark, "wallet_refreshed_rows")
    run = WalletRun(spark, _latest(spark, tables_dir), _dim(spark, tables_dir), run_ts, run_dir, check_staged_ids=False)
    return write_checked(run.refreshed(), run_dir, "wallets_stg_update")


def wallet_expired_rows(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Versions closed by one run (fails on a repeated id)."""
    run_dir = new_run_dir(spark, "wallet_expired_rows")
    run = WalletRun(spark, _latest(spark, tables_dir), _dim(spark, tables_dir), run_ts, run_dir, check_staged_ids=False)
    return write_checked(run.expired(), run_dir, "wallets_stg_exp")


def wallet_change_set(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """All changes of one run, ready to merge (fails on a NULL or repeated id)."""
    run_dir = new_run_dir(spark, "wallet_change_set")
    run = WalletRun(spark, _latest(spark, tables_dir), _dim(spark, tables_dir), run_ts, run_dir, check_staged_ids=False)
    return run.change_set()


def wallet_first_load(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS,
                      target_root: str | None = None) -> DataFrame:
    """First load: every raw row becomes a current version of a new dimension."""
    run_dir = new_run_dir(spark, "wallet_first_load")
    target = VersionedTable(spark, target_root or f"{run_dir}/wallets_dimension")
    return target.publish_load(lambda version: load_wallets(
        spark, _latest(spark, tables_dir), None, run_ts, run_dir, into=version))


def wallet_incremental_load(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS,
                            target_root: str | None = None) -> DataFrame:
    """Incremental hybrid load of the stored dimension; publishes and returns the next dimension."""
    run_dir = new_run_dir(spark, "wallet_incremental_load")
    target = VersionedTable(spark, target_root or f"{run_dir}/wallets_dimension")
    return target.publish_load(lambda version: load_latest_wallets(
        spark, _raw(spark, tables_dir), _dim(spark, tables_dir), run_ts, run_dir, into=version))


def wallet_full_refresh(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS,
                        target_root: str | None = None) -> DataFrame:
    """Full refresh: the change set of the whole raw table replaces the dimension."""
    run_dir = new_run_dir(spark, "wallet_full_refresh")
    target = VersionedTable(spark, target_root or f"{run_dir}/wallets_dimension")
    return target.publish_load(lambda version: load_latest_wallets(
        spark, _raw(spark, tables_dir), _dim(spark, tables_dir), run_ts, run_dir, full_refresh=True, into=version))


def wallet_scd2_history_load(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS,
                             target_root: str | None = None) -> DataFrame:
    """Deduplicating type 2 load of the stored dimension; publishes and returns the next dimension."""
    run_dir = new_run_dir(spark, "wallet_scd2_history_load")
    target = VersionedTable(spark, target_root or f"{run_dir}/wallets_dimension")
    return target.publish_load(lambda version: scd2_history_load(
        spark, _raw(spark, tables_dir), _dim(spark, tables_dir), run_ts, run_dir, into=version))


def _duck_local(col: str) -> str:
    return f"CAST(timezone('UTC', {duck_instant_sql(col)}) + INTERVAL 3 HOUR AS TIMESTAMP)"


# The staged wallet increment of a run at 2026-05-01 00:00 UTC with hash_column
# left NULL (it needs canonical JSON, checked separately).
WALLET_STAGING_MASKED_SQL = f"""
WITH m AS (SELECT coalesce(max(loaddate), TIMESTAMP '1900-01-01') AS mark FROM wallets_dimension),
inc AS (SELECT w.* FROM walletdetails_latest w, m WHERE _airbyte_emitted_at > timezone('UTC', m.mark - INTERVAL 3 HOUR))
SELECT md5(coalesce(walletid, '') || '-' || coalesce(walletnumber, '') || '-' || coalesce(lastmodified, '')
           || '-' || '2026-05-01 00:00:00+00') AS id,
       'insert' AS operation, true AS currentflag, CAST(NULL AS TIMESTAMPTZ) AS expdate, walletid, walletnumber,
       CAST(NULL AS VARCHAR) AS hash_column,
       {", ".join(f"{_duck_local(raw)} AS {name}" for name, raw in WALLET_LOCAL_TIMES)},
       3 AS utc,
       {", ".join(f"{raw} AS {name}" for name, raw in WALLET_ATTRIBUTES)},
       CASE WHEN starts_with(ltrim(registeredby), '{{') AND json_valid(registeredby)
            THEN json_extract_string(registeredby, '$.userId') END AS registeredby,
       TIMESTAMP '2026-05-01 03:00:00' AS loaddate
FROM inc
"""


def wallet_row_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change fingerprint of every raw wallet row."""
    return _raw(spark, tables_dir).select(RECORD_ID, "walletid", "walletnumber", wallet_hash().alias("hash_column"))


WALLET_SURROGATE_IDS_SQL = """
SELECT _airbyte_ab_id, walletid, walletnumber, lastmodified,
       md5(coalesce(walletid, '') || '-' || coalesce(walletnumber, '') || '-' || coalesce(lastmodified, '')
           || '-' || '2026-05-01 00:00:00+00') AS id
FROM walletdetails
"""


def wallet_surrogate_ids(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Surrogate id each raw wallet row would get in a run at ``run_ts``."""
    return _raw(spark, tables_dir).select(RECORD_ID, "walletid", "walletnumber", "lastmodified",
                                          wallet_surrogate_id(run_ts).alias("id"))
