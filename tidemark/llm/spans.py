"""Positions of regular-expression matches as column expressions, for any length of text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Running sums copy at most this many values per step, so many matches don't cost the square of their number.
_CHUNK = 256
# Characters of the text before and after a match that are kept with it.
CONTEXT = 40


def _running(values: Column) -> Column:
    zero = F.struct(F.lit(0).cast("long").alias("total"), F.array().cast("array<bigint>").alias("sums"))
    return F.aggregate(values, zero, lambda acc, x: F.struct(
        (acc["total"] + x).alias("total"), F.array_append(acc["sums"], acc["total"] + x).alias("sums")),
        lambda acc: acc["sums"])


def running_sums(values: Column) -> Column:
    """Sums of the first 1, 2, ... elements of a non-empty ``array<bigint>``."""
    chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / _CHUNK).cast("int")),
                         lambda i: _running(F.slice(values, i * _CHUNK + 1, _CHUNK)))
    return F.aggregate(chunks, F.array().cast("array<array<bigint>>"), lambda acc, own: F.array_append(
        acc, F.transform(own, lambda x: x + F.when(F.size(acc) > 0, F.get(F.get(acc, F.size(acc) - 1), F.lit(-1) + F.size(
            F.get(acc, F.size(acc) - 1)))).otherwise(0))), F.flatten)


def matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` in ``text``, leftmost first and without overlap."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def located(text: Column, found: Column, pattern: str, kind: str) -> Column:
    """The matches ``found`` of ``pattern`` with their places.

    An array of ``kind``, ``start`` and ``end`` (code points, end exclusive),
    ``value``, and the text shortly ``before`` and ``after`` (up to the
    neighbouring match). Empty when there is no match or no text.
    """
    gaps = F.split(text, pattern, -1)
    steps = F.transform(found, lambda _, i: (F.char_length(F.get(gaps, i)) + F.when(
        i > 0, F.char_length(F.get(found, i - 1))).otherwise(0)).cast("long"))

    def whole(parts: Column) -> Column:
        starts, around = parts["starts"], parts["gaps"]
        return F.transform(found, lambda value, i: F.struct(
            F.lit(kind).alias("kind"), F.get(starts, i).alias("start"),
            (F.get(starts, i) + F.char_length(value)).alias("end"), value.alias("value"),
            F.right(F.get(around, i), F.lit(CONTEXT)).alias("before"),
            F.left(F.get(around, i + 1), F.lit(CONTEXT)).alias("after")))

    # A one-element array binds both intermediates, so that they are computed once.
    once = F.array(F.struct(running_sums(steps).alias("starts"), gaps.alias("gaps")))
    empty = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,value:string,before:string,after:string>>")
    return F.when(F.size(found) > 0, F.flatten(F.transform(once, whole))).otherwise(empty)


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
