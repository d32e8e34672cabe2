"""Byte-wise removal of repeats against a comparison of all stretches."""

from __future__ import annotations

import hashlib
import random

import pytest
from tests.llm.conftest import odd_texts, sentence

from tests.conftest import data_dir
from tidemark.llm import queries, suffix_index


def expected(docs, length=100):
    """Bytes, removed bytes, spans and digest of the rest for (id, text) rows with distinct ids."""
    seen, out = set(), []
    for doc, text in sorted(docs, key=lambda d: d[0]):
        text = (text or "").encode()
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1):
            stretch = text[at:at + length]
            if stretch in seen:
                gone[at:at + length] = b"\1" * length
            seen.add(stretch)
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def found(df):
    return sorted((r.doc_id, len((r.text or "").encode()), sum(s.stop - s.start for s in r.removed), len(r.removed),
                   hashlib.sha256(r.kept).hexdigest()) for r in df.collect())


def texts():
    """Made-up texts: shared passages of all lengths around the limit, periods, near copies and letters of several bytes."""
    pick, passage = random.Random(8), sentence(7, 60)
    out = [sentence(100 + n, 25) + passage[pick.randrange(40):][:pick.randrange(80, 130)] + sentence(500 + n, 25) for n in range(60)]
    out += ["9" * 1000, "ab" * 300 + sentence(1, 30), "é" * 130, "漢字" * 40 + passage, passage * 3, passage[:99], passage[:100], "", None]
    copies = [passage.replace(word, word.upper(), 1) for word in passage.split()[::9]]
    return list(enumerate(out + copies + copies))


@pytest.mark.parametrize("batches", [1, 2, 5])
def test_equals_a_comparison_of_all_stretches(spark, monkeypatch, batches):
    monkeypatch.setattr(suffix_index, "SLICE_BYTES", 700)
    docs = spark.createDataFrame([(*r, "x", 1) for r in texts()], "doc_id long, text string, kept string, start int").repartition(4)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        assert found(suffix_index.drop_repeated_bytes(docs, batches=batches)) == expected(texts())
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_odd_rows_and_empty_tables(spark, odd_docs, no_docs):
    assert suffix_index.drop_repeated_bytes(no_docs).collect() == []
    rows = [(i, t) for i, t in odd_texts() if i != 16]
    got = suffix_index.drop_repeated_bytes(odd_docs.where("doc_id is null or doc_id != 16"))
    want = {i: w for i, *w in expected({i: (i, t) for i, t in rows if i is not None}.values())}
    none = [w for i, t in rows if i is None for _, *w in expected([(0, t)])]
    # A repeated row is edited like its twin; rows without an id stay whole.
    assert sorted(r[1:] for r in found_or_none(got)) == sorted([tuple(want[i]) for i, _ in rows if i is not None] + [tuple(w) for w in none])


def found_or_none(df):
    return [(None, len((r.text or "").encode()), sum(s.stop - s.start for s in r.removed), len(r.removed),
             hashlib.sha256(r.kept).hexdigest()) for r in df.collect()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repeated_bytes_of_the_documents(spark, scale):
    docs = [tuple(r) for r in spark.read.parquet(f"{data_dir(scale)}/documents.parquet").select("doc_id", "text").collect()]
    got = queries.documents_without_repeated_bytes(spark, data_dir(scale))
    assert [f.dataType.simpleString() for f in got.schema] == ["bigint"] * 4 + ["string"]
    assert sorted(map(tuple, got.collect())) == expected(docs)
