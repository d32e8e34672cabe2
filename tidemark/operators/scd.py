"""Slowly changing dimension classifiers.

Each classifier is one equi-join of the staged batch with the dimension as it
stood before the run. Keys compare with plain equality, so a NULL key never
matches. Callers pass the dimension already cut to the batch's keys
(:func:`tidemark.operators.joins.key_slice`) so that only touched rows join.

Type 1 (latest state with an update counter):
  new rows     - staged rows whose key the dimension lacks, counter 0;
  updated rows - one row per (staged, stored) pair with a later staged load,
                 stored id, counter plus 1, staged values.

Hybrid type 2 / type 1 (versioned, merged on the change hash):
  new versions   - staged rows for an unknown wallet, or once per current
                   stored version with a different hash;
  refreshed rows - stored id, staged values, for an equal hash on a live row;
  expired rows   - stored values closed with operation 'exp'.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import expiry_timestamp, load_timestamp, update_counter


def current_rows(dim: DataFrame) -> DataFrame:
    """Live versions: rows whose currentflag is true (false and NULL are out)."""
    return dim.where(F.col("currentflag") == F.lit(True))


def newer_load(staged_loaddate: Column, stored_loaddate: Column) -> Column:
    """A staged row may overwrite a stored one only if its load time is strictly later."""
    return staged_loaddate > stored_loaddate


def hash_equal(stored: Column, staged: Column) -> Column:
    """Unchanged tracked attributes; a NULL stored hash is neither equal nor different."""
    return stored.isNotNull() & (stored == staged)


def hash_changed(stored: Column, staged: Column) -> Column:
    """Changed tracked attributes; a NULL hash on either side is neither equal nor different."""
    return stored.isNotNull() & staged.isNotNull() & (stored != staged)


def empty_like(df: DataFrame) -> DataFrame:
    """A typed, empty frame with ``df``'s schema that the optimizer knows to be empty."""
    return df.limit(0)


def _eq(left: DataFrame, right: DataFrame, keys: list[str], prefix: str) -> Column:
    cond = None
    for k in keys:
        term = left[k] == right[f"{prefix}{k}"]
        cond = term if cond is None else cond & term
    return cond


def _prefixed(dim: DataFrame, cols: list[str], prefix: str) -> DataFrame:
    return dim.select(*[F.col(c).alias(f"{prefix}{c}") for c in cols])


# ------------------------------------------------------------------ type 1

def scd1_new_rows(stg: DataFrame, dim: DataFrame, keys: list[str], counter_col: str = "upd_counter",
                  counter_after: str = "expdate") -> DataFrame:
    """Staged rows whose key is not in the dimension, with update counter 0."""
    new = stg.join(dim.select(*keys).distinct(), keys, "left_anti")
    return _insert_counter(new, stg.columns, update_counter(), counter_col, counter_after)


def scd1_updated_rows(stg: DataFrame, dim: DataFrame, keys: list[str], run_ts: datetime,
                      counter_col: str = "upd_counter", counter_after: str = "expdate") -> DataFrame:
    """One row per (staged, stored) pair with equal key and a strictly later staged load.

    The stored id is kept, the counter goes up by one, every other column takes
    the staged value. Values are not compared: an identical or older delivery
    still counts as an update.
    """
    p = "_d_"
    d = _prefixed(dim, [*keys, "id", "loaddate", counter_col], p)
    j = stg.join(d, _eq(stg, d, keys, p), "inner").where(newer_load(stg["loaddate"], d[f"{p}loaddate"]))
    cols = []
    for c in stg.columns:
        if c == "id":
            cols.append(d[f"{p}id"].alias("id"))
        elif c == "operation":
            cols.append(F.lit("update").alias("operation"))
        elif c == "currentflag":
            cols.append(F.lit(True).alias("currentflag"))
        elif c == "expdate":
            cols.append(F.lit(None).cast("timestamp").alias("expdate"))
        elif c == "loaddate":
            cols.append(load_timestamp(run_ts).alias("loaddate"))
        else:
            cols.append(stg[c])
        if c == counter_after:
            cols.append(update_counter(d[f"{p}{counter_col}"]).alias(counter_col))
    return j.select(*cols)


def _insert_counter(df: DataFrame, order: list[str], value: Column, counter_col: str,
                    counter_after: str) -> DataFrame:
    cols = []
    for c in order:
        cols.append(F.col(c))
        if c == counter_after:
            cols.append(value.alias(counter_col))
    return df.select(*cols)


def scd1_change_set(updated: DataFrame, new: DataFrame) -> DataFrame:
    """Bag union of updated and new rows, by column name."""
    return updated.unionByName(new)


# ------------------------------------------------------------------ type 2

def scd2_new_versions(stg: DataFrame, dim: DataFrame, match_keys: list[str],
                      hash_col: str = "hash_column") -> DataFrame:
    """Staged rows to add as current versions.

    A staged row is emitted once if no dimension row shares its match key, and
    otherwise once per current dimension row of that key whose (non-NULL) hash
    differs. A key whose rows are all expired, or all share the staged hash,
    yields nothing.
    """
    p = "_d_"
    d = _prefixed(dim, [*match_keys, hash_col, "currentflag"], p)
    j = stg.join(d, _eq(stg, d, match_keys, p), "left")
    unknown = d[f"{p}{match_keys[0]}"].isNull()
    changed = hash_changed(d[f"{p}{hash_col}"], stg[hash_col]) & (d[f"{p}currentflag"] == F.lit(True))
    return j.where(unknown | changed).select(*[stg[c] for c in stg.columns])


def scd2_refreshed_rows(stg: DataFrame, dim: DataFrame, keys: list[str], run_ts: datetime,
                        hash_col: str = "hash_column") -> DataFrame:
    """Re-deliveries with an unchanged hash: stored id, staged values, operation 'update'.

    Pairs need equal keys, an equal non-NULL hash, a stored operation other
    than 'exp' and a strictly later staged load.
    """
    p = "_d_"
    d = _prefixed(dim, [*keys, "id", hash_col, "operation", "loaddate"], p)
    j = stg.join(d, _eq(stg, d, keys, p), "inner").where(
        hash_equal(d[f"{p}{hash_col}"], stg[hash_col])
        & (d[f"{p}operation"] != F.lit("exp"))
        & newer_load(stg["loaddate"], d[f"{p}loaddate"])
    )
    overrides = {
        "id": d[f"{p}id"],
        "operation": F.lit("update"),
        "currentflag": F.lit(True),
        "expdate": F.lit(None).cast("timestamp"),
        "loaddate": load_timestamp(run_ts),
    }
    return j.select(*[(overrides[c] if c in overrides else stg[c]).alias(c) for c in stg.columns])


def scd2_expired_rows(stg: DataFrame, dim: DataFrame, keys: list[str], run_ts: datetime,
                      hash_col: str = "hash_column") -> DataFrame:
    """Current stored versions closed by a changed re-delivery.

    One row per pair with equal keys, a current stored row, both hashes
    non-NULL and different, and a strictly later staged load. Values are the
    stored ones; operation 'exp', currentflag false, expdate and loaddate of
    this run. Several changed deliveries of one key repeat the stored id.
    """
    p = "_s_"
    s = _prefixed(stg, [*keys, hash_col, "loaddate"], p)
    j = dim.join(s, _eq(dim, s, keys, p), "inner").where(
        (dim["currentflag"] == F.lit(True))
        & hash_changed(dim[hash_col], s[f"{p}{hash_col}"])
        & newer_load(s[f"{p}loaddate"], dim["loaddate"])
    )
    overrides = {
        "operation": F.lit("exp"),
        "currentflag": F.lit(False),
        "expdate": expiry_timestamp(run_ts),
        "loaddate": load_timestamp(run_ts),
    }
    return j.select(*[(overrides[c] if c in overrides else dim[c]).alias(c) for c in stg.columns])


def scd2_change_set(refreshed: DataFrame, expired: DataFrame, new: DataFrame) -> DataFrame:
    """Bag union of refreshed, expired and new rows, by column name."""
    return refreshed.unionByName(expired).unionByName(new)
