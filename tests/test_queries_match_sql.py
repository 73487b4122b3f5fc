"""Every query with an SQL statement of its result returns the same rows as DuckDB does."""

import pytest

from tests.helpers import assert_same_rows, duck
from tidemark.plans import (
    building_blocks as bb,
    completeness,
    corrections,
    employee_export as ee,
    feed_checks as fc,
    job_requests as jr,
    order_refresh as orf,
    refresh_reports as rr,
    sql_surface as ss,
)
from tidemark.sources import catalog
from tidemark.streaming import feed_stream as fs

CASES = [
    (orf.watermark_lookback, orf.REFRESH_CUTOFF_SQL),
    (orf.orders_delta_enrich, orf.ENRICHED_DELTA_SQL),
    (orf.history_upsert, orf.UPSERTED_SNAPSHOT_SQL),
    (orf.history_append, orf.APPENDED_HISTORY_SQL),
    (orf.incremental_refresh, orf.UPSERTED_SNAPSHOT_SQL),
    (orf.incremental_refresh_as_written, orf.APPENDED_HISTORY_SQL),
    (orf.snapshot_rerun_same_day, orf.UPSERTED_SNAPSHOT_SQL),
    (orf.standing_history, orf.UPSERTED_SNAPSHOT_SQL),
    (orf.initial_full_load, orf.FULL_LOAD_SQL),
    (orf.loaded_advance, orf.ADVANCED_LOADED_SQL),
    (rr.delta_key_conflicts, rr.DELTA_KEY_CONFLICTS_SQL),
    (rr.state_load_share, rr.STATE_LOAD_SHARE_SQL),
    (rr.daily_state_totals, rr.DAILY_STATE_TOTALS_SQL),
    (rr.snapshot_changed_rows, rr.SNAPSHOT_CHANGED_ROWS_SQL),
    (rr.snapshot_partition_changes, rr.SNAPSHOT_PARTITION_CHANGES_SQL),
    (rr.refresh_change_summary, rr.REFRESH_CHANGE_SUMMARY_SQL),
    (rr.snapshot_reconciliation, rr.SNAPSHOT_RECONCILIATION_SQL),
    (rr.lookback_catch, rr.LOOKBACK_CATCH_SQL),
    (rr.missed_by_lookback, rr.MISSED_BY_LOOKBACK_SQL),
    (rr.reread_overlap, rr.REREAD_OVERLAP_SQL),
    (fc.feed_quarantine, fc.QUARANTINE_REASONS_SQL),
    (fc.feed_null_profile, fc.FEED_NULL_PROFILE_SQL),
    (fc.feed_resend_duplicates, fc.FEED_RESENDS_SQL),
    (fc.feed_key_versions, fc.FEED_KEY_VERSIONS_SQL),
    (fc.feed_latest_version, fc.FEED_LATEST_VERSION_SQL),
    (fc.history_duplicate_rows, fc.HISTORY_DUPLICATE_ROWS_SQL),
    (fc.region_map_conflicts, fc.REGION_MAP_CONFLICTS_SQL),
    (fc.region_enrichment_loss, fc.REGION_ENRICHMENT_LOSS_SQL),
    (fc.late_arrivals, fc.LATE_ARRIVALS_SQL),
    (fc.load_ts_text, fc.LOAD_TS_TEXT_SQL),
    (fc.load_ts_shifted, fc.LOAD_TS_SHIFTED_SQL),
    (jr.request_args_decode, jr.DECODED_REQUESTS_SQL),
    (jr.snapshot_paths, jr.SNAPSHOT_PATHS_SQL),
    (jr.refresh_job_args, jr.REFRESH_JOB_ARGS_SQL),
    (jr.request_delta_sizes, jr.REQUEST_DELTA_SIZES_SQL),
    (ee.employee_export, ee.EXPORTED_EMPLOYEES_SQL),
    (ee.employee_export_repeat, ee.REPEATED_EXPORT_SQL),
    (ee.export_partition_counts, ee.EXPORT_PARTITION_COUNTS_SQL),
    (ee.employee_export_requests, ee.EXPORT_REQUEST_ROWS_SQL),
    (ee.export_request_sizes, ee.EXPORT_REQUEST_SIZES_SQL),
    (ee.export_request_replay, ee.REPLAYED_EXPORTS_SQL),
    (ee.employee_dept_code_audit, ee.DEPT_CODE_AUDIT_SQL),
    (ee.employee_duplicates, ee.EMPLOYEE_DUPLICATES_SQL),
    (fs.stream_incremental_load, fs.STREAMED_DELTA_SQL),
    (fs.stream_deduplicated_load, fs.DEDUPLICATED_DELTA_SQL),
    (fs.stream_feed_quarantine, fs.QUARANTINED_ROWS_SQL),
    (fs.stream_state_daily_totals, fs.STREAMED_TOTALS_SQL),
    (fs.stream_upsert_latest, fs.LATEST_UPSERT_SQL),
    (bb.sink_orc_partitioned, bb.EMPLOYEES_BY_STATE_SQL),
    (bb.sink_orc_append, bb.EMPLOYEES_TWICE_SQL),
    (bb.sink_dated_snapshot, bb.HISTORY_ROWS_SQL),
    (bb.sink_snapshot_overwrite, bb.DELTA_ROWS_SQL),
    (bb.temp_view, bb.LOADED_ROWS_SQL),
    (bb.cache_table, bb.DELTA_TWICE_SQL),
    (bb.project_columns, bb.RENAMED_COLUMNS_SQL),
    (bb.project_star, bb.FEED_WITH_REGION_SQL),
    (bb.filter_in_list, bb.SELECTED_CODES_SQL),
    (bb.filter_after_watermark, bb.EXTRACTED_ROWS_SQL),
    (bb.join_inner_equi, bb.FEED_STATES_SQL),
    (bb.join_left_outer, bb.FEED_LEFT_STATES_SQL),
    (bb.join_broadcast, bb.FEED_KEY_STATES_SQL),
    (bb.join_left_anti, bb.HISTORY_WITHOUT_DELTA_KEYS_SQL),
    (bb.agg_max, bb.NEWEST_LOADED_SQL),
    (bb.union_all, bb.KEYS_AND_STATES_SQL),
    (bb.str_strip_fraction, bb.LOAD_TEXT_SQL),
    (bb.ts_parse, bb.PARSED_SECONDS_SQL),
    (bb.ts_subtract_interval, bb.SHIFTED_SQL),
    (bb.ts_format, bb.FORMATTED_SQL),
    (bb.date_suffix, bb.DIR_NAMES_SQL),
    (bb.json_encode, bb.PAYLOAD_SQL),
    (bb.json_decode, bb.DEP_LIST_FIELD_SQL),
    (catalog.scan_catalog_table, ss.CATALOG_FEED_SQL),
    (ss.sql_query, ss.FEED_VOLUME_SQL),
    (ss.sql_parameterized, ss.SELECTED_DEPARTMENTS_SQL),
    (ss.sql_session_script, ss.PRICED_ORDERS_BY_STATE_SQL),
    (ss.sql_execute_statement, ss.FEED_REGION_ROWS_SQL),
    (rr.order_key_date_moves, rr.ORDER_KEY_DATE_MOVES_SQL),
    (fc.feed_channel_audit, fc.FEED_CHANNEL_AUDIT_SQL),
    (fc.history_state_audit, fc.HISTORY_STATE_AUDIT_SQL),
    (corrections.catch_up_load, corrections.CAUGHT_UP_HISTORY_SQL),
    (corrections.withdraw_bad_load, corrections.WITHDRAWN_HISTORY_SQL),
    (completeness.order_date_completeness, completeness.COMPLETENESS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_its_sql(spark, data_root, folder, query, sql):
    base = f"{data_root}/{folder}"
    assert_same_rows(query(spark, base).toPandas(), duck(base, sql))
