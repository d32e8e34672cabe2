"""Raw texts that the stored tables hold rarely or never: JSON edge cases, white space, fee types, past states."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tidemark.functions import columns as C
from tidemark.plans import quality, reports

CANONICAL = [
    ('{"b":2.50,"a":1e3}', '{"a":1e3,"b":2.50}'),
    ('{ "n" : 12345678901234567890123456789012345678901 }', '{"n":12345678901234567890123456789012345678901}'),
    ('{"a":1} junk', None), ('{"a":1},{"b":2}', None), ("", None), ('{"a":01}', None), ('{"a":', None),
    ('[1.0, -0.5E-2, "3.10", true, null]', '[1.0,-0.5E-2,"3.10",true,null]'),
    (' {"t":"say \\"1.50\\" <2>","é":"ü"} ', '{"t":"say \\"1.50\\" <2>","é":"ü"}'),
]


def test_json_keeps_numbers_and_rejects_anything_after_the_value(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CANONICAL)], "i int, t string")
    rows = df.select("i", C.is_json("t").alias("ok"), C.json_canonical("t").alias("text")).orderBy("i").collect()
    assert [(r.ok, r.text) for r in rows] == [(want is not None, t if want is None else want) for t, want in CANONICAL]


@pytest.mark.parametrize("text,want", [
    ('{"userId":1.50}', "1.50"), ('{"userId":"x"} junk', None), ('{"userId":"1.50"}', "1.50"), ('{"userid":7}', None),
    ('{"userId":null}', None), ('["userId"]', None), (None, None), ('\t{"userId":{"a":2.0}}\n', '{"a":2.0}')])
def test_json_field_as_written(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(C.json_text_field("t", "userId")).first()[0] == want


def test_any_white_space_around_values_is_ignored(spark):
    df = spark.createDataFrame([("\t2026-01-02T03:04:05Z\n", "\t12.5\r\n", " active\t")], "at string, amount string, status string")
    row = df.select(C.is_iso_instant("at"), C.try_parse_instant("at").isNotNull(), C.is_amount("amount"), C.try_amount("amount"),
                    C.to_amount("amount"), C.normalized_label("status")).first()
    assert tuple(row) == (True, True, True, 12.5, 12.5, "ACTIVE")


def test_fee_flag_of_each_type(spark):
    flags = {"TRANSFER_FEES": True, "FEES": True, "TransactionTypes_CREATE-VCN_FEES": False, "TRANSFER": False,
             "transfer_fees": False, "TRANSFER_FEES ": False, "": False, None: True}
    raw = spark.createDataFrame([(t,) for t in flags], "txntype string")
    assert {r.txntype: r.f for r in raw.select("txntype", C.suffix_flag("txntype").alias("f")).collect()} == flags


def test_past_state_leaves_out_later_wallets_and_reads_expiry_as_the_closing_run(spark, monkeypatch):
    as_of = datetime(2026, 3, 15, tzinfo=timezone.utc)
    # Wallet a: its first version was closed an hour before as_of, which is stamped two hours after it.
    rows = [("a", "1", False, "2026-03-15 02:00:00", "2026-01-01 00:00:00"), ("a", "2", True, None, "2026-01-01 00:00:00"),
            ("b", "3", True, None, "2026-03-15 04:00:00"), ("c", "4", True, None, "2026-03-15 03:00:00")]
    dim = spark.createDataFrame(rows, "walletid string, id string, currentflag boolean, expdate string, created string").select(
        "walletid", "id", "currentflag", F.col("expdate").cast("timestamp").alias("expdate"),
        F.col("created").cast("timestamp_ntz").alias("wallet_createdat_local"), F.col("created").cast("timestamp_ntz").alias("loaddate"),
        *[F.lit("x").alias(c) for c in ("walletnumber", "wallet_status", "wallet_type", "partnerid", "profileid", "hash_column")])
    monkeypatch.setattr(reports, "_wallets", lambda *_: dim)
    found = reports.wallet_point_in_time(spark, "", as_of).collect()
    assert {(r.walletid, r.id) for r in found} == {("a", "2"), ("c", "4")}


def test_fee_flag_report_counts_every_row(spark, sf001):
    total = spark.read.parquet(f"{sf001}/transactiondetails.parquet").count()
    assert quality.fee_flag_by_type(spark, sf001).agg(F.sum("rows")).first()[0] == total
