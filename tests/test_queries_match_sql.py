"""Check each deterministic query against an independent reference SQL implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from offermill.analytics import expected_sql as analytics_sql
from offermill.analytics import queries as analytics
from offermill.incremental import expected_sql as incremental_sql
from offermill.incremental import queries as incremental
from offermill.operators import expected_sql as operators_sql
from offermill.operators import queries as operators
from offermill.plans import expected_sql as plans_sql
from offermill.plans import queries as plans
from offermill.quality import expected_sql as quality_sql
from offermill.quality import queries as quality
from offermill.sources import expected_sql as sources_sql
from offermill.sources import queries as sources
from offermill.streaming import expected_sql as streaming_sql
from offermill.streaming import queries as streaming
from tests.support import LARGE_DATA_CONF, assert_matches_sql, session_settings


def release_figures(spark, data_dir):
    return plans.publish_dataset_with_report(spark, data_dir).drop("created_at")


REFERENCE_SQL = {
    sources.ingest_json_logs: sources_sql.ACCEPTED_JSON_LINES,
    sources.ingest_pay_csv: sources_sql.ACCEPTED_PAY_LINES,
    sources.source_load_report: sources_sql.LOAD_REPORT,
    sources.normalize_event_logs: sources_sql.NORMALIZED_EVENTS,
    sources.source_row_counts: sources_sql.ROW_COUNTS,
    operators.configured_history_features: operators_sql.PAYMENTS_IN_PERIOD,
    operators.history_on_custom_columns: operators_sql.SUPPLIER_HISTORY,
    operators.history_by_user_and_by_offer: operators_sql.USER_AND_OFFER_HISTORY,
    operators.multi_window_features: operators_sql.MULTI_WINDOW_HISTORY,
    operators.rolling_history_features: operators_sql.ROLLING_HISTORY,
    operators.label_clicks_with_delay: operators_sql.DELAYED_CLICK_LABELS,
    plans.build_feature_dataset: plans_sql.RAW_DATASET,
    plans.backfill_dataset_for_date: plans_sql.RAW_DATASET_OF_MARCH_17,
    plans.build_dataset_from_flat_logs: plans_sql.FLAT_DATASET,
    plans.build_dataset_typed_raw: plans_sql.RAW_DATASET_WITHOUT_NULL_MATCHES,
    plans.build_dataset_mixed_layouts: plans_sql.POOLED_DATASET,
    plans.build_dataset_from_log_files: plans_sql.LOG_FILE_DATASET,
    plans.build_dataset_from_event_table: plans_sql.EVENT_TABLE_DATASET,
    release_figures: plans_sql.RELEASE_METRICS,
    plans.drop_resent_rows: plans_sql.DATASET_OF_FIRST_DELIVERIES,
    plans.build_dataset_without_abnormal_users: quality_sql.DATASET_OF_NORMAL_USERS,
    plans.window_bounds: plans_sql.WINDOW_COVERAGE,
    plans.label_all_prints: plans_sql.LABELLED_PRINTS,
    plans.backfill_weekly_datasets: plans_sql.WEEKLY_DATASETS,
    plans.diff_dataset_after_late_rows: plans_sql.LATE_ROW_CHANGES,
    quality.check_log_schemas: quality_sql.SCHEMA_FINDINGS,
    quality.dataset_validation_findings: quality_sql.VALIDATION_FINDINGS,
    quality.quarantine_invalid_events: quality_sql.QUARANTINED_EVENTS,
    quality.check_cross_log_integrity: quality_sql.ORPHAN_EVENTS,
    quality.flag_abnormal_users: quality_sql.ABNORMAL_USERS,
    quality.daily_volume_anomalies: quality_sql.VOLUME_ANOMALIES,
    quality.delivery_audit: quality_sql.DELIVERY_AUDIT,
    quality.log_quality_metrics: quality_sql.QUALITY_METRICS,
    quality.missing_value_profile: quality_sql.MISSING_VALUES,
    quality.column_sizes: quality_sql.COLUMN_SIZES,
    quality.numeric_describe: quality_sql.PAYMENT_DESCRIPTION,
    quality.feature_statistics: quality_sql.FEATURE_STATISTICS,
    quality.dataset_overview: quality_sql.DATASET_OVERVIEW,
    quality.dataset_column_summary: quality_sql.COLUMN_SUMMARY,
    quality.dataset_summary_report: quality_sql.SUMMARY_REPORT,
    quality.compare_table_layouts: quality_sql.SCHEMA_COMPARISON,
    quality.compare_feed_values: quality_sql.FEED_COMPARISON,
    quality.feature_drift_between_runs: quality_sql.FEATURE_DRIFT,
    incremental.merge_daily_activity: incremental_sql.DAILY_ACTIVITY,
    incremental.refresh_dataset_incrementally: plans_sql.RAW_DATASET,
    incremental.upsert_feature_snapshot: incremental_sql.SNAPSHOT_CHANGES,
    analytics.offer_funnel_rollup: analytics_sql.WEEKLY_FUNNEL,
    analytics.click_rate_by_exposure: analytics_sql.EXPOSURE_CURVES,
    analytics.attribute_pays_to_taps: analytics_sql.ATTRIBUTED_PAYS,
    analytics.rank_offers_per_user: analytics_sql.HISTORY_RANKING,
    analytics.evaluate_history_ranking: analytics_sql.HISTORY_RANKING_QUALITY,
    analytics.feature_click_signal: analytics_sql.CLICK_SIGNAL,
    analytics.offer_cotap_affinity: analytics_sql.COTAP_AFFINITY,
    streaming.stream_ingest_log_files: sources_sql.LINE_EVENTS,
    streaming.stream_distinct_taps: streaming_sql.DISTINCT_TAPS,
    streaming.stream_click_labels: streaming_sql.CLICK_LABELS,
    streaming.stream_daily_offer_metrics: streaming_sql.DAILY_OFFER_METRICS,
    streaming.stream_quality_monitor: streaming_sql.DELIVERY_QUALITY_METRICS,
    streaming.stream_history_state: streaming_sql.LIVE_HISTORY,
    streaming.stream_enrich_prints: streaming_sql.PRINTS_WITH_WEEKLY_FEATURES,
}

# Map each scenario to its data directory fixture name and Spark config overrides.
SCENARIOS = {
    "realistic": ("small_dir", {}),
    "unruly": (
        "unruly_dir",
        {**LARGE_DATA_CONF, "spark.sql.session.timeZone": "America/New_York"},
    ),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def comparisons(request, spark):
    """Compare the selected queries with their SQL for one scenario, concurrently to save time."""
    fixture_name, spark_conf = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    selected_queries = {
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    }

    def check_query(query):
        assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL[query])

    with session_settings(spark, spark_conf), ThreadPoolExecutor(6) as pool:
        return {query: pool.submit(check_query, query) for query in selected_queries}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql(comparisons, query):
    comparisons[query].result()
