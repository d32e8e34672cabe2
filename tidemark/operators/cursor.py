"""High-water mark and incremental filter of a load."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import DEFAULT_OFFSET_HOURS, mark_to_instant

# Mark of a dimension that exists but holds no load time.
DEFAULT_MARK = datetime(1900, 1, 1)


def high_water_mark(dim: DataFrame, col: str = "loaddate", default: datetime = DEFAULT_MARK) -> datetime:
    """Largest load time of the dimension (local wall time), or ``default`` when it has none.

    Only the one column is scanned; with parquet aggregate pushdown the
    maximum comes from file footers.
    """
    row = dim.agg(F.max(col).alias("m")).first()
    value = None if row is None else row["m"]
    return default if value is None else value


def incremental_filter(df: DataFrame, emitted_col: str, mark: datetime | None,
                       offset_hours: int = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Rows whose emission stamp, as local wall time, is strictly after ``mark``.

    The mark is shifted to a UTC instant and compared with the bare column,
    so the predicate reaches the Parquet scan. NULL stamps never pass. With
    ``mark=None`` (no dimension yet) nothing is filtered.
    """
    if mark is None:
        return df
    return df.where(F.col(emitted_col) > F.lit(mark_to_instant(mark, offset_hours)))


def emitted_until(df: DataFrame, emitted_col: str, run_ts: datetime) -> DataFrame:
    """Rows emitted at or before the run instant (what a run at ``run_ts`` can see)."""
    return df.where(F.col(emitted_col) <= F.lit(run_ts))
