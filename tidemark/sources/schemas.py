"""Declared schemas of the raw e-wallet tables and of the two dimensions."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _fields(spec: str) -> list[StructField]:
    """Fields of a 'name type, name type, ...' list (all nullable)."""
    types = {
        "string": StringType(), "boolean": BooleanType(), "int": IntegerType(),
        "double": DoubleType(), "timestamp": TimestampType(), "timestamp_ntz": TimestampNTZType(),
        "decimal": DecimalType(18, 2),
    }
    out = []
    for item in spec.replace("decimal(18,2)", "decimal").split(","):
        name, typ = item.split()
        out.append(StructField(name, types[typ], True))
    return out


# Raw wallet deliveries as the replication tool lands them.
WALLET_RAW_SCHEMA = StructType(_fields(
    "walletid string, walletnumber string, walletstatus string, nationalid string, firstname string, "
    "lastname string, clientdata string, partnerid string, activatedat string, reactivatedat string, "
    "waivedamount decimal(18,2), suspendedreason string, pinsetflag boolean, createdat string, "
    "lastmodified string, suspendedat string, unsuspendedat string, unregisteredat string, "
    "registeredat string, lasttxnts string, wallettype string, subtype string, displayname string, "
    "walletprofileid string, registeredby string, _airbyte_ab_id string, _airbyte_emitted_at timestamp"
))

# Raw transaction deliveries.
TRANSACTION_RAW_SCHEMA = StructType(_fields(
    "txndetailsid string, walletdetailsid string, clientdetails string, createdat string, "
    "lastmodified string, committs string, failedts string, txntype string, transactionstatus string, "
    "transactionchannel string, transactiondomain string, transactionaction string, "
    "interchangeaction string, interchangeamount string, servicefees_aibyte_transform string, "
    "txnrequestedamount_aibyte_transform string, walletbalancebefore_aibyte_transform string, "
    "walletbalanceafter_aibyte_transform string, walletactualbalancebefore_aibyte_transform string, "
    "walletactualbalanceafter_aibyte_transform string, receivername string, receiverwalletnumber string, "
    "sendername string, senderwalletnumber string, hasservicefees boolean, transactionreference string, "
    "isreversedflag boolean, _airbyte_ab_id string, _airbyte_emitted_at timestamp"
))

# Wallet profile reference table.
WALLET_PROFILE_SCHEMA = StructType(_fields(
    "walletprofileid string, profilename string, tier int, kyclevel string, dailylimit decimal(18,2), "
    "monthlylimit decimal(18,2), isdefault boolean, createdat string, lastmodified string, "
    "_airbyte_emitted_at timestamp"
))

# Settled transactions with what was known when they were made, and whether they were reversed later.
SETTLED_SCHEMA = StructType(_fields(
    "txndetailsid string, walletdetailsid string, transaction_createdat_local timestamp_ntz, txntype string, "
    "transactionchannel string, txn_amount double, receiver_known boolean, failed_attempts int, wallet_age_days int, "
    "isreversedflag boolean"
))

# Wallet staging batch, change sets and dimension (hybrid type 2 / type 1).
WALLET_DIM_SCHEMA = StructType(_fields(
    "id string, operation string, currentflag boolean, expdate timestamp, walletid string, "
    "walletnumber string, hash_column string, wallet_createdat_local timestamp_ntz, "
    "wallet_modifiedat_local timestamp_ntz, wallet_suspendedat_local timestamp_ntz, "
    "wallet_unsuspendedat_local timestamp_ntz, wallet_unregisteredat_local timestamp_ntz, "
    "wallet_activatedat_local timestamp_ntz, wallet_registeredat_local timestamp_ntz, "
    "wallet_reactivatedat_local timestamp_ntz, wallet_lasttxnts_local timestamp_ntz, utc int, "
    "wallet_type string, wallet_subtype string, wallet_status string, wallet_name string, "
    "profileid string, partnerid string, pinsetflag boolean, registeredby string, loaddate timestamp_ntz"
))

_TXN_HEAD = "id string, operation string, currentflag boolean, expdate timestamp"
_TXN_BODY = (
    "txndetailsid string, walletdetailsid string, clientdetails string, "
    "transaction_createdat_local timestamp_ntz, transaction_modifiedat_local timestamp_ntz, "
    "transaction_commitat_local timestamp_ntz, transaction_failedat_local timestamp_ntz, utc int, "
    "txntype string, transactionstatus string, transactionchannel string, transactiondomain string, "
    "transactionaction string, interchangeaction string, interchange_amount double, service_fees double, "
    "txn_amount double, balance_before double, balance_after double, actual_balance_before string, "
    "actual_balance_after string, wallet_receiver_name string, wallet_receiver_number string, "
    "wallet_sender_name string, wallet_sender_number string, hasservicefees boolean, "
    "transactionreference string, isreversedflag boolean, loaddate timestamp_ntz, is_fees boolean"
)

# Transaction staging batch (no update counter).
TRANSACTION_STAGED_SCHEMA = StructType(_fields(f"{_TXN_HEAD}, {_TXN_BODY}"))

# Transaction change sets and dimension (type 1 with update counter).
TRANSACTION_DIM_SCHEMA = StructType(_fields(f"{_TXN_HEAD}, upd_counter int, {_TXN_BODY}"))

TABLE_SCHEMAS = {
    "walletdetails": WALLET_RAW_SCHEMA,
    "transactiondetails": TRANSACTION_RAW_SCHEMA,
    "walletdetails_latest": WALLET_RAW_SCHEMA,
    "transactiondetails_latest": TRANSACTION_RAW_SCHEMA,
    "walletprofiles": WALLET_PROFILE_SCHEMA,
    "settled_transactions": SETTLED_SCHEMA,
    "wallets_dimension": WALLET_DIM_SCHEMA,
    "transactions_dimension": TRANSACTION_DIM_SCHEMA,
}
