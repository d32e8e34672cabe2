"""Join helpers that cut the large dimension down to the rows a run touches.

The staged batch's keys take part as narrow, distinct rows. Spark broadcasts
them when they are small in bytes, and otherwise joins by key, splitting
skewed partitions, so a load works the same way at every size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_not_null(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def batch_keys(batch: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct non-NULL keys of a batch (NULL keys never match by plain equality)."""
    return batch.select(*keys).where(all_not_null(keys)).distinct()


def key_slice(dim: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Dimension rows whose (non-NULL) key occurs in the batch."""
    return dim.join(batch_keys(batch, keys), keys, "left_semi")
