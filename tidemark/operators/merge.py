"""Keyed MERGE of a change set into a dimension, without a table format.

Semantics: a target row whose key equals the key of exactly one batch row is
replaced by that batch row (all columns, id included); batch rows matching no
target row are inserted; nothing is deleted; NULL keys never match. A target
row matched by two or more batch rows fails the merge.

The result is ``untouched target rows + batch rows joined to their matched
target rows``. Only the batch's keys are broadcast (size-checked), so the
large target is scanned map-side and never shuffled on the broadcast path.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.contracts import ContractViolation, check_keys, fail_when
from tidemark.operators.joins import all_not_null, batch_keys


def merge_conflicts(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Keys held by a target row and by two or more batch rows, with the batch row count."""
    repeated = (batch.where(all_not_null(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("batch_rows"))
                .where(F.col("batch_rows") > 1))
    return repeated.join(target.select(*keys).join(repeated.select(*keys), keys, "left_semi").distinct(), keys, "left_semi")


def guard_ids(untouched: DataFrame, new_ids: DataFrame, id_col: str = "id") -> DataFrame:
    """``untouched`` unchanged, except that the query writing it fails if one of its ids is in ``new_ids``.

    The check rides along with the write of the next table (a join
    against the new ids) instead of scanning the table separately.
    ``new_ids`` must hold distinct ids.
    """
    taken = new_ids.select(F.col(id_col).alias("_new_id"), F.lit(True).alias("_taken"))
    j = untouched.join(taken, untouched[id_col] == taken["_new_id"], "left")
    return j.select(*[
        (fail_when(F.col("_taken").isNotNull(), f"an {id_col} would be held by two rows", untouched[c]).alias(c)
         if c == id_col else untouched[c]) for c in untouched.columns])


# Prefix of the batch's columns beside those of the table that it updates.
NEW = "_new_"


def tagged(target: DataFrame, batch: DataFrame, match: Callable[[Callable[[str], Column]], Column]) -> DataFrame:
    """``target`` beside the batch row that ``match`` finds for each row: one join, which reads ``target`` once.

    ``match`` gets a function from a batch column's name to the column. Batch
    columns are prefixed with :data:`NEW` and NULL where nothing matches. Only
    the batch moves, if it is small or ``target`` is bucketed by the key.
    """
    new = batch.select(*[F.col(c).alias(f"{NEW}{c}") for c in batch.columns])
    return target.join(new, match(lambda c: new[f"{NEW}{c}"]), "left")


def check_new_ids(table: DataFrame, is_new: Column, what: str) -> None:
    """Raise :class:`ContractViolation` if an id of the rows marked by ``is_new`` is NULL or on another row too."""
    new = table.where(is_new).select("id")
    held = table.select("id").join(new.distinct(), "id", "left_semi").groupBy("id").count().where("count > 1")
    bad = held.select("id").union(new.where("id is null")).limit(5).collect()
    if bad:
        raise ContractViolation(f"{what}: ids that are NULL or held by several rows, e.g. {[r[0] for r in bad]}")


def merge_upsert(target: DataFrame, batch: DataFrame, keys: list[str],
                 id_col: str | None = "id", collapse: bool = False) -> DataFrame:
    """Merge ``batch`` into ``target`` on ``keys`` and return the next table (lazy).

    Raises :class:`ContractViolation` on a merge conflict and, with ``id_col``,
    when a row coming from the batch has a NULL id or shares its id with
    another result row. Target ids are taken as already unique, so only the
    batch side is checked, against the (column-pruned) target ids.
    New batch columns are appended, NULL on untouched rows; columns that only
    the target has keep their values. With ``collapse``, target rows that share
    a key become the one batch row that matches them, instead of a copy each.
    """
    have = {c.lower() for c in batch.columns}
    kept = [c for c in target.columns if c.lower() not in have]
    bk = batch_keys(batch, keys)
    # Keys of the target rows the batch touches (with multiplicity), checkpointed so the
    # id check and the final write reuse them instead of scanning the target again.
    matched = target.select(*keys, *kept).join(bk, keys, "left_semi")
    if collapse:
        matched = matched.groupBy(*keys).agg(F.count("*").alias("_rows"), *[F.max(c).alias(c) for c in kept]).drop("_rows")
    matched_keys = matched.checkpoint(eager=True)
    repeated = batch.where(all_not_null(keys)).groupBy(*keys).count().where(F.col("count") > 1)
    if not repeated.isEmpty():
        bad = merge_conflicts(target, batch, keys).limit(5).collect()
        if bad:
            raise ContractViolation(f"merge on {keys}: target rows matched by several batch rows, e.g. {bad}")
    untouched = target.join(bk, keys, "left_anti").select(*target.columns)
    from_batch = batch.join(matched_keys, keys, "left").select(*batch.columns, *kept)
    if id_col:
        check_keys(from_batch, [id_col], "merged rows")
        untouched = guard_ids(untouched, from_batch.select(id_col), id_col)
    return untouched.unionByName(from_batch, allowMissingColumns=True)
