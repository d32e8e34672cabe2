"""Laws of the column functions, on small rows built here (odd values included)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.columns import (
    is_amount,
    is_iso_instant,
    is_json_object,
    json_canonical,
    json_text_field,
    null_safe_concat,
    parse_instant,
    row_hash,
    run_time_text,
    suffix_flag,
    to_local,
    try_amount,
    try_parse_instant,
)


def one(spark, col, value, typ="string"):
    df = spark.createDataFrame([(value,)], f"v {typ}")
    return df.select(col(F.col("v")).alias("r")).first()["r"]


def test_null_safe_concat_keeps_separator_for_null(spark):
    df = spark.createDataFrame([("a", None, "b")], "x string, y string, z string")
    row = df.select(null_safe_concat(["x", "y", "z"], "::").alias("t"), row_hash(["x", "y", "z"]).alias("h")).first()
    assert row["t"] == "a::::b"
    assert row["h"] == "94ddde09e26aeff0d730e3a2a6684dc7"


def test_null_and_empty_hash_alike(spark):
    df = spark.createDataFrame([("a", None), ("a", "")], "x string, y string")
    hashes = {r[0] for r in df.select(row_hash(["x", "y"])).collect()}
    assert len(hashes) == 1


def test_instant_formats_and_local_time(spark):
    cases = {
        "2024-01-01T22:30:00+02:00": dt.datetime(2024, 1, 1, 23, 30),
        "2025-12-19 20:13:12": dt.datetime(2025, 12, 19, 23, 13, 12),
        "2025-12-15T23:38:19.233Z": dt.datetime(2025, 12, 16, 2, 38, 19, 233000),
        "2025-12-20 00:14:19+00:00": dt.datetime(2025, 12, 20, 3, 14, 19),
        " 2025-12-19t20:13:12z ": dt.datetime(2025, 12, 19, 23, 13, 12),
    }
    for text, want in cases.items():
        assert one(spark, lambda c: to_local(parse_instant(c)), text) == want, text


def test_same_instant_in_two_formats_is_equal(spark):
    a = one(spark, lambda c: to_local(try_parse_instant(c)), "2026-01-01T03:00:00+03:00")
    b = one(spark, lambda c: to_local(try_parse_instant(c)), "2026-01-01 00:00:00Z")
    assert a == b == dt.datetime(2026, 1, 1, 3, 0)


def test_local_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = one(spark, lambda c: to_local(parse_instant(c)), "2024-11-03T06:30:00Z")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.datetime(2024, 11, 3, 9, 30)


def test_bad_timestamps(spark):
    for text in ["", "2024", "garbage", "2026-02-30T00:00:00Z", "2026-01-01T00:00"]:
        assert one(spark, is_iso_instant, text) is False, text
        assert one(spark, try_parse_instant, text) is None, text
    assert one(spark, is_iso_instant, None) is None


def test_malformed_timestamp_fails_staging_parse(spark):
    df = spark.createDataFrame([("not a time",)], "v string")
    try:
        df.select(parse_instant("v")).collect()
    except Exception as exc:
        assert "malformed timestamp" in str(exc)
    else:
        raise AssertionError("expected a failure")


def test_json_field(spark):
    cases = {'{"userId":"u"}': "u", '{"userId":7}': "7", '{"userId":null}': None, '{"userid":"u"}': None,
             '{"userId":"usr_1': None, "[1]": None, "{}": None, None: None}
    for text, want in cases.items():
        assert one(spark, lambda c: json_text_field(c, "userId"), text) == want, text


def test_json_canonical_order_and_spacing(spark):
    a = one(spark, json_canonical, '{"b":1, "aa":2}')
    b = one(spark, json_canonical, '{"aa":2,"b":1}')
    assert a == b == '{"aa":2,"b":1}'
    assert one(spark, json_canonical, '{"city":"ساra", "n":{"z":1,"a":2}}') == '{"city":"ساra","n":{"a":2,"z":1}}'
    assert one(spark, json_canonical, '{"cut":"sho') == '{"cut":"sho'
    assert one(spark, is_json_object, "[1,2]") is False
    assert one(spark, is_json_object, ' {"a":1}') is True


def test_amounts(spark):
    cases = {" 1.5 ": 1.5, "1e3": 1000.0, "1.8400e+00": 1.84, "0": 0.0, "-2.50": -2.5}
    for text, want in cases.items():
        assert one(spark, try_amount, text) == want, text
        assert one(spark, is_amount, text) is True, text
    for text in ["", "1,000", "N/A", "1.5d", "Infinity"]:
        assert one(spark, try_amount, text) is None, text
        assert one(spark, is_amount, text) is False, text


def test_fee_flag(spark):
    cases = {"SEND_FEES": True, "send_fees": False, "FEES_X": False, "TransactionTypes_CREATE-VCN_FEES": False,
             "": False, None: True, "SEND_FEES ": False}
    for text, want in cases.items():
        assert one(spark, suffix_flag, text) == want, text


def test_run_time_text():
    assert run_time_text(dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)) == "2026-05-01 00:00:00+00"
    assert run_time_text(dt.datetime(2026, 5, 1, 3, 0, 0, 500000, tzinfo=dt.timezone.utc)) == \
        "2026-05-01 03:00:00.5+00"


def test_canonical_json_orders_by_code_point_and_keeps_every_string(spark):
    # Given text and the expected one, both written by hand.
    cases = [
        ('{"\U0001f600": 1, "\uffee": 2}', '{"\uffee":2,"\U0001f600":1}'),
        ('{"\\ud83d\\ude00": 1, "\\uffee": {"\ud7fc": 0, "\ue000": 1, "\ud7a3": 2}}',
         '{"\uffee":{"\ud7a3":2,"\ud7fc":0,"\ue000":1},"\U0001f600":1}'),
        ('{"a": "\ue000x"}', '{"a":"\ue000x"}'), ('{"a": "\\ue000<1>"}', '{"a":"\ue000<1>"}'),
        ('{"b": ["n12", 12, "s", "", -1.50e+3, null, true], "a": "q\\"n5\\", \\"s"}',
         '{"a":"q\\"n5\\", \\"s","b":["n12",12,"s","",-1.50e+3,null,true]}'),
        ('"\ue000"', '"\ue000"'), (" 1.0 ", "1.0"), ('{"a": 1', '{"a": 1'), ('{"a": 1, "a": 2}', '{"a": 1, "a": 2}'), (None, None),
    ]
    df = spark.createDataFrame([(i, given) for i, (given, _) in enumerate(cases)], "i int, t string")
    got = {r.i: r.c for r in df.select("i", json_canonical("t").alias("c")).collect()}
    assert [got[i] for i in range(len(cases))] == [want for _, want in cases]


def test_json_fields_as_text(spark):
    cases = [('{"userId": "s1"}', "s1"), ('{"userId": "n1"}', "n1"), ('{"userId": 12.50}', "12.50"), ('{"userId": "\ue0001"}', "\ue0001"),
             ('{"userId": {"a": 1, "b": "x"}}', '{"a":1,"b":"x"}'), ('{"userId": true}', "true"), ('{"userid": 1}', None),
             ('{"userId": null}', None), ("[1]", None), ("{", None), (None, None)]
    df = spark.createDataFrame([(i, given) for i, (given, _) in enumerate(cases)], "i int, t string")
    got = {r.i: r.c for r in df.select("i", json_text_field("t", "userId").alias("c")).collect()}
    assert [got[i] for i in range(len(cases))] == [want for _, want in cases]
