"""Helpers shared by the training-data operators: free column names, stored intermediates, slices of batches, matrices, memory."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.tables import new_run_dir, table_path

__all__ = ["free_names", "in_slices", "matrix", "new_run_dir", "release_memory", "store", "table"]


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The stored table ``name`` under the folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def free_names(df: DataFrame, *wanted: str) -> list[str]:
    """``wanted`` with underscores added until none clashes with a column of ``df``."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in wanted:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def store(df: DataFrame, run_dir: str, name: str) -> DataFrame:
    """Write ``df`` under the run's shared folder and read it back.

    Cuts the lineage: a lost executor costs at most the rereading of stored
    files, and values that depend on how a task met its rows stay fixed.
    """
    path = f"{run_dir}/{name}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows a few hundred at a time, so that what a task builds from each slice stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
    release_memory()


def matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Lists of whole numbers as rows of a matrix, by default as wide as the longest; missing ones at the end are 0."""
    rows = vectors.combine_chunks()
    lengths = np.array(rows.value_lengths().to_numpy(zero_copy_only=False), "i8")
    width = lengths.max(initial=0) if width is None else width
    out = np.zeros((len(lengths), width), "i8")
    out[np.arange(width) < lengths[:, None]] = rows.flatten().to_numpy(zero_copy_only=False)
    return out


def release_memory() -> None:
    """Give memory that is free, but still held for later use, back to the system.

    Python workers outlive their tasks, and a task may keep several of them:
    what the idle ones hold is missing elsewhere on the executor.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in the GNU C library
    if trim:
        trim(0)
