"""Every query that has reference SQL returns exactly what DuckDB computes from the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tests.conftest import data_dir
from tidemark.plans import activity, audits, backfill, quality, reports, statements, upkeep, wallets
from tidemark.streaming import jobs as streams

CASES = [
    (reports.current_wallets, reports.CURRENT_WALLETS_SQL),
    (reports.wallet_version_history, reports.WALLET_VERSION_HISTORY_SQL),
    (reports.wallet_status_by_partner, reports.WALLET_STATUS_BY_PARTNER_SQL),
    (reports.wallet_profile_summary, reports.WALLET_PROFILE_SUMMARY_SQL),
    (reports.transaction_daily_summary, reports.TRANSACTION_DAILY_SUMMARY_SQL),
    (reports.fee_revenue_daily, reports.FEE_REVENUE_DAILY_SQL),
    (reports.wallet_transaction_activity, reports.WALLET_TRANSACTION_ACTIVITY_SQL),
    (reports.balance_reconciliation, reports.BALANCE_RECONCILIATION_SQL),
    (reports.top_receivers_daily, reports.TOP_RECEIVERS_DAILY_SQL),
    (reports.dormant_wallets, reports.DORMANT_WALLETS_SQL),
    (reports.wallet_change_feed, reports.WALLET_CHANGE_FEED_SQL),
    (reports.partner_transaction_volume, reports.PARTNER_TRANSACTION_VOLUME_SQL),
    (reports.profile_limit_breaches, reports.PROFILE_LIMIT_BREACHES_SQL),
    (reports.transaction_status_latency, reports.TRANSACTION_STATUS_LATENCY_SQL),
    (activity.top_wallets_by_volume, activity.TOP_WALLETS_BY_VOLUME_SQL),
    (activity.wallet_status_transitions, activity.WALLET_STATUS_TRANSITIONS_SQL),
    (activity.wallet_number_changes, activity.WALLET_NUMBER_CHANGES_SQL),
    (activity.burst_wallets, activity.BURST_WALLETS_SQL),
    (quality.load_cursors, quality.LOAD_CURSORS_SQL),
    (audits.transaction_wallet_orphans, audits.TRANSACTION_WALLET_ORPHANS_SQL),
    (backfill.transaction_daily_backfill, backfill.TRANSACTION_DAILY_BACKFILL_SQL),
    (audits.dimension_integrity, audits.DIMENSION_INTEGRITY_SQL),
    (audits.wallet_id_collisions, audits.WALLET_ID_COLLISIONS_SQL),
    (audits.transaction_merge_conflicts, audits.TRANSACTION_MERGE_CONFLICTS_SQL),
    (audits.raw_exact_duplicates, audits.RAW_EXACT_DUPLICATES_SQL),
    (audits.transaction_stale_deliveries, audits.TRANSACTION_STALE_DELIVERIES_SQL),
    (audits.late_deliveries, audits.LATE_DELIVERIES_SQL),
    (quality.timestamp_localization, quality.TIMESTAMP_LOCALIZATION_SQL),
    (quality.amount_parsing, quality.AMOUNT_PARSING_SQL),
    (quality.registeredby_user_ids, quality.REGISTEREDBY_USER_IDS_SQL),
    (wallets.wallet_surrogate_ids, wallets.WALLET_SURROGATE_IDS_SQL),
    (streams.transaction_stream_latest, streams.TRANSACTION_STREAM_LATEST_SQL),
    (streams.wallet_hourly_activity_stream, streams.WALLET_HOURLY_ACTIVITY_SQL),
    (statements.wallet_monthly_statements, statements.WALLET_MONTHLY_STATEMENTS_SQL),
    (statements.transaction_wallet_versions, statements.TRANSACTION_WALLET_VERSIONS_SQL),
    (statements.wallet_dimension_repair, statements.WALLET_DIMENSION_REPAIR_SQL),
    (statements.transaction_source_reconciliation, statements.TRANSACTION_SOURCE_RECONCILIATION_SQL),
    (statements.daily_wallet_float, statements.DAILY_WALLET_FLOAT_SQL),
    (upkeep.wallet_source_deletions, upkeep.WALLET_SOURCE_DELETIONS_SQL),
    (upkeep.personal_data_erasure, upkeep.PERSONAL_DATA_ERASURE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, fn, sql, scale):
    tables = data_dir(scale)
    assert_same(fn(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_wallet_staging_columns_match_reference_sql(spark, scale):
    tables = data_dir(scale)
    staged = wallets.wallet_staging(spark, tables).withColumn("hash_column", F.lit(None).cast("string"))
    assert_same(staged, duck(tables), wallets.WALLET_STAGING_MASKED_SQL)
