"""Turns raw documents into packed training sequences, stage by stage.

Every stage takes (spark, docs, tables_dir) and returns the documents it
keeps; :func:`run` stores each result before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, language, lines, packing, similarity
from tidemark.llm.common import new_run_dir, store, table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is recognised; those without letters or between languages go."""
    dictionaries = language.fit_dictionaries(docs)
    return language.identify(docs, dictionaries).where("accepted").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that came before; those that consist of nothing else go."""
    found = lines.drop_repeated_lines(docs).where("lines_removed = 0 or text != ''")
    length = F.when(F.col("lines_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return found.withColumn("n_chars", length).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares most of its five-word shingles."""
    return similarity.one_per_group(docs, words=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    return decontamination.drop_contaminated(docs, table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids with their places in training sequences."""
    return packing.pack(packing.token_pieces(docs))


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("similar documents", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents; returns the packed pieces."""
    docs, folder = table(spark, tables_dir, "documents"), new_run_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = store(stage(spark, docs, tables_dir), folder, f"stage_{number}")
    return docs
