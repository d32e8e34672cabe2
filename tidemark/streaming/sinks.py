"""Streaming reads of raw tables and a restart-safe keyed sink for ``foreachBatch``.

Each micro-batch is folded into the sink's previous state and the result is
written as a new version of the sink, tagged with the batch's epoch id. A
batch that Spark replays after a failure (same epoch id) is folded into the
version published before that epoch, so a restart neither loses nor double
counts rows. Folds are associative, so the final state does not depend on
how the stream was split into micro-batches.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.sources.tables import VersionedTable, read_or_none

# A sink state: named parts (each a DataFrame), e.g. {"state": ..., "quarantine": ...}.
State = dict[str, DataFrame]
Fold = Callable[[State | None, DataFrame], State]


def read_raw_stream(spark: SparkSession, tables_dir: str, name: str, schema: StructType,
                    files_per_batch: int | None = None) -> DataFrame:
    """The raw table ``<tables_dir>/<name>.parquet`` (a file or a folder of files) as a stream.

    The path is given as a one-match glob so that a table stored as a single
    file streams as well as a folder (or nested folders) of files. A
    micro-batch takes all files that are there, or at most ``files_per_batch``.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parque[t]"
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


class FoldingSink:
    """Keyed sink whose versions are published through a log; used as a ``foreachBatch`` function."""

    def __init__(self, spark: SparkSession, root: str, fold: Fold):
        self.spark, self.root, self.fold = spark, root.rstrip("/"), fold
        self.table = VersionedTable(spark, f"{self.root}/sink")

    def log_rows(self) -> list:
        log = read_or_none(self.spark, self.table.log_path)
        return [] if log is None else log.orderBy("seq").collect()

    def read_version(self, path: str) -> State:
        parts = {}
        for row in self.spark.read.schema("name string, schema string").json(f"{path}/_parts").collect():
            schema = StructType.fromJson(json.loads(row["schema"]))
            parts[row["name"]] = self.spark.read.schema(schema).parquet(f"{path}/{row['name']}")
        return parts

    def state_before(self, epoch_id: int) -> State | None:
        """State published by the latest epoch before ``epoch_id`` (None before the first)."""
        best = None
        for row in self.log_rows():
            if int(row["note"]) < epoch_id:
                best = row["path"]
        return None if best is None else self.read_version(best)

    def current(self) -> State | None:
        rows = self.log_rows()
        return None if not rows else self.read_version(rows[-1]["path"])

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        nxt = self.fold(self.state_before(epoch_id), batch)
        path = f"{self.root}/versions/epoch={epoch_id}-{uuid.uuid4().hex[:12]}"
        for name, df in nxt.items():
            df.write.mode("errorifexists").parquet(f"{path}/{name}")
        listing = [(n, df.schema.json()) for n, df in nxt.items()]
        self.spark.createDataFrame(listing, "name string, schema string").coalesce(1).write.json(f"{path}/_parts")
        self.table.publish(path, note=str(epoch_id))

    def run(self, stream: DataFrame, query_name: str | None = None) -> State | None:
        """Process everything the stream has now, checkpointed under the sink, and return the final state."""
        writer = (stream.writeStream.foreachBatch(self)
                  .option("checkpointLocation", f"{self.root}/_checkpoint")
                  .trigger(availableNow=True))
        if query_name:
            writer = writer.queryName(query_name)
        writer.start().awaitTermination()
        return self.current()
