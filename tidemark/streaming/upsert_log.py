"""A keyed sink for streaming aggregations: one delta per epoch.

A streaming aggregation in update mode emits, per micro-batch, the current
state of only the keys that batch touched (the state store holds the rest).
``UpsertLog`` writes those rows as the batch's delta, tagged with its epoch
id, and publishes the delta through a log. Reading takes, per key, the row of
the newest epoch, so the sink behaves as a keyed upsert table while each
batch writes only what it changed.

A batch that Spark replays after a failure carries the same epoch id and the
same rows; the log keeps the last publication of each epoch, so replays
neither lose nor double anything.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.dedup import latest_per_key
from tidemark.sources.tables import VersionedTable, read_or_none

EPOCH = "_epoch"


class UpsertLog:
    """Keyed sink fed by ``foreachBatch`` with the update-mode output of a streaming aggregation."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.spark, self.root, self.keys = spark, root.rstrip("/"), keys
        self.log = VersionedTable(spark, f"{self.root}/log")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        path = f"{self.root}/deltas/epoch={epoch_id}-{uuid.uuid4().hex[:12]}"
        batch.withColumn(EPOCH, F.lit(epoch_id).cast("bigint")).write.mode("errorifexists").parquet(path)
        self.log.publish(path, note=str(epoch_id))

    def read(self, schema: StructType | None = None) -> DataFrame | None:
        """Current content: per key, the row of the newest epoch."""
        log = read_or_none(self.spark, self.log.log_path)
        # Of an epoch published again, the last delta counts.
        paths = [] if log is None else [r[0] for r in log.groupBy("note").agg(F.max_by("path", "seq").alias("path")).select("path").collect()]
        if not paths:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        rows = reader.parquet(*paths)
        return latest_per_key(rows, self.keys, [F.col(EPOCH)])


def run_available(stream_writer) -> None:
    """Start a configured stream writer, process everything available now, and wait for it."""
    stream_writer.trigger(availableNow=True).start().awaitTermination()
