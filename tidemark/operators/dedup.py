"""Latest row per key, written as an aggregate so hot keys stay cheap.

``max(struct(order..., row))`` is combined map-side before the shuffle, so a
key holding a large share of all rows sends one partial row per task, not all
its rows, to the reducer. Ties on the ordering columns are broken by the row
contents, which keeps the choice deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key (NULL key parts grouped together): the greatest by ``order``.

    ``order`` lists Columns compared left to right, all ascending; NULL sorts
    lowest. The output keeps the input's columns and order.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      F.struct(*[F.col(c) for c in others]).alias("_row"))
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best._row.{c}").alias(c) for c in others]).select(*df.columns)


def delivery_order(modified_instant: Column, emitted_col: str = "_airbyte_emitted_at",
                   record_col: str = "_airbyte_ab_id") -> list[Column]:
    """Latest modification instant, then latest emission, then greatest record id."""
    return [modified_instant, F.col(emitted_col), F.col(record_col)]
