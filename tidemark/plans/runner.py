"""Restart-safe runs of a load against a published dimension.

A run reads the dimension's published version, computes the next one, writes
it to a fresh location and only then publishes it. A run stopped at any
point before publishing leaves the published version as it was, so simply
starting it again from the same input gives the result of one clean run.
Because ids depend only on the input and the run time, the rerun writes the
same rows, ids included.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.tables import FolderVersion, VersionedTable, new_run_dir

# (spark, raw, dimension, run_ts, run_dir, into=version), writes the next dimension to the version
Load = Callable[..., DataFrame]


class LoadRunner:
    """Runs one kind of load against a versioned dimension table."""

    def __init__(self, spark: SparkSession, table: VersionedTable, load: Load, job: str):
        self.spark, self.table, self.load, self.job = spark, table, load, job

    def adopt(self, path: str) -> None:
        """Publish an existing stored dimension as the table's first version (nothing is copied)."""
        if self.table.current() is None:
            self.table.publish(path, note="adopted")

    def run(self, raw: DataFrame, run_ts: datetime,
            before_publish: Callable[[str], None] | None = None) -> DataFrame:
        """Load ``raw`` into the published dimension and publish the result.

        ``before_publish`` is called with the written version's location just
        before it is published, e.g. to hand the version to a check.
        """
        dim = self.table.read()
        if dim is None:
            raise ValueError(f"{self.table.root}: no published dimension to load into")

        def write(version: FolderVersion) -> None:
            self.load(self.spark, raw, dim, run_ts, new_run_dir(self.spark, self.job), into=version)
            if before_publish is not None:
                before_publish(version.path)

        return self.table.publish_load(write, note=run_ts.isoformat())
