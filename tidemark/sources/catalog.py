"""Dimensions kept as named tables of Spark's catalog, bucketed by their business key.

A load joins the dimension with its batch on that key. Buckets hold the keys
apart already, so only the batch is shuffled, however large the dimension is.
Wallets are bucketed by ``walletid`` and joined on ``walletnumber`` too; for
them, the session needs ``spark.sql.requireAllClusterKeysForCoPartition`` set
to false, which lets a join use buckets of some of its keys.

The dimension's name is a view on its newest version, which is a table of its
own. A load writes the next version while readers go on with the current one;
replacing the view publishes it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.tables import FolderVersion


class TableVersion(FolderVersion):
    """A version stored as a bucketed table; ``path`` is its name."""

    def __init__(self, spark: SparkSession, name: str, keys: list[str], buckets: int):
        super().__init__(spark, name)
        self.keys, self.buckets = keys, buckets

    def _save(self, df: DataFrame, mode: str) -> None:
        # One task per bucket, so that a bucket is one file for each part of the version.
        (df.repartition(self.buckets, *self.keys).write.format("parquet").bucketBy(self.buckets, *self.keys).sortBy(*self.keys)
         .mode(mode).saveAsTable(self.path))

    def read(self) -> DataFrame:
        return self.spark.read.table(self.path)


class NamedTable:
    """A versioned table that is read by its name.

    ``keys`` are the columns that loads join on. The number of ``buckets``
    stays with the table: choose it so that a bucket of the largest size
    expected fits a task.
    """

    def __init__(self, spark: SparkSession, name: str, keys: list[str], buckets: int = 200):
        self.spark, self.name, self.keys, self.buckets = spark, name, keys, buckets

    def read(self) -> DataFrame | None:
        """The published version, or None before the first."""
        return self.spark.read.table(self.name) if self.spark.catalog.tableExists(self.name) else None

    def new_version(self) -> TableVersion:
        return TableVersion(self.spark, f"{self.name}_{uuid.uuid4().hex[:12]}", self.keys, self.buckets)

    def publish_load(self, load, note: str | None = None) -> DataFrame:
        """Let ``load`` write the next version, then point the name at it; ``note`` becomes the view's comment."""
        version = self.new_version()
        load(version)
        comment = "" if note is None else " COMMENT '" + note.replace("\\", "\\\\").replace("'", "\\'") + "'"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name}{comment} AS SELECT * FROM {version.path}")
        return self.read()

    def publish_new(self, df: DataFrame, note: str | None = None) -> DataFrame:
        """Store ``df`` as the next version, publish it, and return it read back."""
        return self.publish_load(lambda version: version.write(df), note)
