"""Every job with a reference statement returns the same rows as DuckDB."""

import os

import pytest

from backstop import jobs
from backstop.operators import reference_sql as ref
from backstop.plans import reference_sql as run_ref
from backstop.streaming import reference_sql as feed_ref
from tests.frames import compare, duckdb_rows

CHECKED = {
    "status_filter": ref.STATUS_FILTER_SQL,
    "month_lookback": ref.MONTH_LOOKBACK_SQL,
    "partition_cutoff": ref.PARTITION_CUTOFF_SQL,
    "distinct_rows": ref.DISTINCT_ROWS_SQL,
    "dedup_by_key": ref.DEDUP_BY_KEY_SQL,
    "typed_table": ref.TYPED_TABLE_SQL,
    "open_transactions": ref.OPEN_TRANSACTIONS_SQL,
    "current_registry": ref.CURRENT_REGISTRY_SQL,
    "current_rates": ref.CURRENT_RATES_SQL,
    "snapshot_date": ref.SNAPSHOT_DATE_SQL,
    "registered_receivers": ref.REGISTERED_RECEIVERS_SQL,
    "registered_receivers_sql": ref.REGISTERED_RECEIVERS_ANY_SNAPSHOT_SQL,
    "convert_currency": ref.CONVERT_CURRENCY_SQL,
    "parse_guarantors_strict": ref.PARSE_GUARANTORS_STRICT_SQL,
    "allocate_guarantors": ref.ALLOCATE_GUARANTORS_SQL,
    "class_pivot": ref.CLASS_PIVOT_SQL,
    "guarantee_report": ref.GUARANTEE_REPORT_SQL,
    "top_guarantors": ref.TOP_GUARANTORS_SQL,
    "guarantor_concentration": ref.GUARANTOR_CONCENTRATION_SQL,
    "exposure_rollup": ref.EXPOSURE_ROLLUP_SQL,
    "exposure_cube": ref.EXPOSURE_CUBE_SQL,
    "receiver_exposure": ref.RECEIVER_EXPOSURE_SQL,
    "sender_receiver_flows": ref.SENDER_RECEIVER_FLOWS_SQL,
    "exposure_by_initiation_month": ref.EXPOSURE_BY_INITIATION_MONTH_SQL,
    "guarantor_co_exposure": ref.GUARANTOR_CO_EXPOSURE_SQL,
    "approx_top_receivers": ref.APPROX_TOP_RECEIVERS_SQL,
    "exposure_month_over_month": ref.EXPOSURE_MONTH_OVER_MONTH_SQL,
    "late_loads_effect": ref.LATE_LOADS_EFFECT_SQL,
    "report_stage_counts": ref.REPORT_STAGE_COUNTS_SQL,
    "unregistered_receivers": ref.UNREGISTERED_RECEIVERS_SQL,
    "unconverted_transactions": ref.UNCONVERTED_TRANSACTIONS_SQL,
    "rate_asof_conversion": ref.RATE_ASOF_CONVERSION_SQL,
    "ledger_row_checks": ref.LEDGER_ROW_CHECKS_SQL,
    "share_total_check": ref.SHARE_TOTAL_CHECK_SQL,
    "duplicate_id_conflicts": ref.DUPLICATE_ID_CONFLICTS_SQL,
    "registry_multi_country": ref.REGISTRY_MULTI_COUNTRY_SQL,
    "rate_snapshot_gaps": ref.RATE_SNAPSHOT_GAPS_SQL,
    "registry_changes": ref.REGISTRY_CHANGES_SQL,
    "registry_validity": ref.REGISTRY_VALIDITY_SQL,
    "transaction_status_history": ref.TRANSACTION_STATUS_HISTORY_SQL,
    "rate_daily_change": ref.RATE_DAILY_CHANGE_SQL,
    "partition_lag_profile": ref.PARTITION_LAG_PROFILE_SQL,
    "feed_stream_ingest": feed_ref.FEED_STREAM_INGEST_SQL,
    "feed_dedup_stream": feed_ref.FEED_DEDUP_STREAM_SQL,
    "feed_current_status": feed_ref.FEED_CURRENT_STATUS_SQL,
    "feed_window_volume": feed_ref.FEED_WINDOW_VOLUME_SQL,
    "feed_late_arrivals": feed_ref.FEED_LATE_ARRIVALS_SQL,
    "feed_arrival_lag_stats": feed_ref.FEED_ARRIVAL_LAG_STATS_SQL,
    "feed_file_audit": feed_ref.FEED_FILE_AUDIT_SQL,
    "guarantee_report_overwrite": run_ref.GUARANTEE_REPORT_OVERWRITE_SQL,
    "guarantee_report_backfill": run_ref.GUARANTEE_REPORT_BACKFILL_SQL,
    "ledger_file_ingest": run_ref.LEDGER_FILE_INGEST_SQL,
    "feed_upsert_ledger": run_ref.FEED_UPSERT_LEDGER_SQL,
    "guarantor_clusters": ref.GUARANTOR_CLUSTERS_SQL,
    "amount_anomaly_scores": ref.AMOUNT_ANOMALY_SCORES_SQL,
    "uncovered_exposure": ref.UNCOVERED_EXPOSURE_SQL,
}

# Differences of two large double totals lose the low digits in any engine.
ABS_TOLERANCE = {"exposure_month_over_month": 1e-3}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CHECKED))
def test_job_matches_reference(spark, data_root, folder, name):
    source = os.path.join(data_root, folder)
    result = getattr(jobs, name)(spark, source)
    cols, expected = duckdb_rows(CHECKED[name], source)
    assert list(result.columns) == cols
    problem = compare(result.collect(), expected, abs_=ABS_TOLERANCE.get(name, 1e-6))
    assert problem is None, problem
