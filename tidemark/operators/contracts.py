"""Schema and key contracts checked before a table is written.

A contract failure raises :class:`ContractViolation`. Key checks run as one
aggregate that returns only counts to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class ContractViolation(Exception):
    """A table broke its declared schema, key or merge contract."""


def schema_differences(actual: StructType, declared: StructType) -> list[tuple[str, str | None, str | None, str]]:
    """Column-by-column comparison: (name, expected_type, found_type, status).

    status is 'ok', 'missing', 'retyped' or 'extra'; names match
    case-insensitively and order is ignored. Types are Spark's simple names.
    """
    found = {f.name.lower(): f for f in actual.fields}
    wanted = {f.name.lower(): f for f in declared.fields}
    out = []
    for f in declared.fields:
        g = found.get(f.name.lower())
        if g is None:
            out.append((f.name, f.dataType.simpleString(), None, "missing"))
        elif g.dataType != f.dataType:
            out.append((f.name, f.dataType.simpleString(), g.dataType.simpleString(), "retyped"))
        else:
            out.append((f.name, f.dataType.simpleString(), g.dataType.simpleString(), "ok"))
    for g in actual.fields:
        if g.name.lower() not in wanted:
            out.append((g.name, None, g.dataType.simpleString(), "extra"))
    return out


def enforce_contract(df: DataFrame, schema: StructType, what: str = "table",
                     allow_extra: bool = False) -> DataFrame:
    """Fail unless the columns and types match ``schema``; return them in declared order.

    Unlike ``DataFrame.to``, nothing is cast, dropped or NULL-filled silently.
    With ``allow_extra``, columns beyond the declaration are kept at the end
    (additive schema change).
    """
    diffs = schema_differences(df.schema, schema)
    bad = [d for d in diffs if d[3] in ("missing", "retyped") or (d[3] == "extra" and not allow_extra)]
    if bad:
        raise ContractViolation(f"{what}: schema differs from its contract: {bad}")
    by_lower = {f.name.lower(): f.name for f in df.schema.fields}
    ordered = [F.col(by_lower[f.name.lower()]).alias(f.name) for f in schema.fields]
    extra = [F.col(d[0]) for d in diffs if d[3] == "extra"]
    return df.select(*ordered, *extra)


def _any_null(cols: list[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def key_violation_counts(df: DataFrame, cols: list[str]) -> tuple[int, int, int]:
    """(rows, rows with a NULL key part, distinct keys on two or more rows) in one aggregate."""
    per_key = df.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    row = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(_any_null(cols), F.col("_n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(~_any_null(cols) & (F.col("_n") > 1), F.lit(1))), F.lit(0)).alias("repeats"),
    ).first()
    return int(row["rows"]), int(row["nulls"]), int(row["repeats"])


def check_keys(df: DataFrame, cols: list[str] | None = None, what: str = "table") -> int:
    """Raise when a key column is NULL or a key repeats; otherwise return the row count."""
    cols = cols or ["id"]
    rows, nulls, repeats = key_violation_counts(df, cols)
    if nulls or repeats:
        raise ContractViolation(f"{what}: {nulls} row(s) with NULL {cols}, {repeats} repeated {cols} value(s)")
    return rows


# Prefix of errors raised from inside a query when a row breaks a contract.
VIOLATION_MARKER = "contract violation: "


def fail_when(cond: Column, message: str, value: Column) -> Column:
    """``value``, but the running query fails with ``message`` on a row where ``cond`` holds.

    Lets a check ride along with the pass that writes the data instead of
    needing its own scan; the unpublished output is simply never used.
    """
    return F.when(cond, F.raise_error(F.lit(VIOLATION_MARKER + message))).otherwise(value)


def raise_marked(exc: Exception) -> None:
    """Re-raise a query failure that :func:`fail_when` caused as a :class:`ContractViolation`."""
    text = str(exc)
    if VIOLATION_MARKER in text:
        start = text.index(VIOLATION_MARKER) + len(VIOLATION_MARKER)
        raise ContractViolation(text[start:].split("\n")[0].split(" SQLSTATE")[0]) from exc
    raise exc
