"""Test every query that has an exact result against an independent SQL implementation run in DuckDB."""

import pytest

from filingmill.network import queries as network
from filingmill.network import sql as network_sql
from filingmill.plans import queries as plans
from filingmill.plans import sql as plans_sql
from filingmill.quality import queries as quality
from filingmill.quality import sql as quality_sql
from filingmill.quality.gates import QualityError
from filingmill.reports import queries as reports
from filingmill.reports import sql as reports_sql
from filingmill.roster import queries as roster
from filingmill.roster import sql as roster_sql
from filingmill.sources import queries as sources
from filingmill.sources import sql as sources_sql
from filingmill.streaming import queries as streaming
from filingmill.streaming import sql as streaming_sql
from tests.support import assert_matches_sql

CASES = [
    (sources.scan_index_lines, sources_sql.NUMBERED_LINES),
    (sources.filter_record_lines, sources_sql.COMPLETE_LINES),
    (sources.drop_headers, sources_sql.RECORD_LINES),
    (sources.split_fields, sources_sql.PADDED_FIELDS),
    (sources.trim_fields, sources_sql.TRIMMED_FIELDS),
    (sources.add_lineage, sources_sql.LOADED_RECORDS),
    (sources.raw_table, sources_sql.RAW_ROWS),
    (plans.daily_index_run, plans_sql.DAILY_RUN_REPORT),
    (plans.validate_dates, plans_sql.RUN_DATE_ERRORS),
    (plans.index_manifest, plans_sql.REQUEST_MANIFEST),
    (plans.archive_presence, plans_sql.ARCHIVE_PRESENCE),
    (plans.fetch_to_archive, plans_sql.FETCH_OUTCOMES),
    (plans.fetch_attempt_log, plans_sql.FETCH_ATTEMPTS),
    (plans.load_index_files, sources_sql.LOADED_RECORDS),
    (plans.reload_dates, plans_sql.RELOADED_TABLE),
    (plans.gated_load, plans_sql.GATED_LOAD_VERDICTS),
    (plans.backfill_range, plans_sql.BACKFILL_REPORT),
    (plans.backfill_missing_dates, plans_sql.RECORDS_OF_MISSING_DATES),
    (plans.backfill_whole_runs, plans_sql.CATCH_UP_REPORT),
    (plans.archive_to_staging, plans_sql.STAGED_ARCHIVE),
    (plans.latest_per_key, plans_sql.STAGED_ROWS),
    (plans.staging_latest_filings, plans_sql.STAGED_ROWS),
    (plans.staging_incremental_merge, plans_sql.STAGED_AFTER_RELOAD),
    (plans.staging_change_feed, plans_sql.STAGING_CHANGES),
    (plans.quarantine_bad_filings, plans_sql.QUARANTINED_ROWS),
    (plans.typed_filings_export, plans_sql.TYPED_FILINGS),
    (plans.index_file_export, plans_sql.EXPORTED_LINES),
    (quality.row_count, quality_sql.ROW_COUNT),
    (quality.duplicate_surplus, quality_sql.DUPLICATE_SURPLUS),
    (quality.rows_for_date, quality_sql.ROWS_PER_RUN_DATE),
    (quality.post_load_gate, quality_sql.GATE_RESULTS),
    (quality.check_schema, quality_sql.COLUMN_TYPE_CHECKS),
    (quality.smoke_report, quality_sql.TOP_RAW_FORM_TYPES),
    (quality.check_not_null, quality_sql.RAW_NULLS),
    (quality.check_not_empty, quality_sql.RAW_BLANKS),
    (quality.check_expression, quality_sql.RAW_MALFORMED_VALUES),
    (quality.check_unique, quality_sql.RAW_DUPLICATES),
    (quality.check_fewer_rows, quality_sql.STAGING_ROW_COUNT_CHECK),
    (quality.rule_suite, quality_sql.RULE_SUITE_REPORT),
    (quality.quality_by_date, quality_sql.FAILURES_BY_DATE),
    (quality.source_freshness, quality_sql.FRESHNESS_HISTORY),
    (quality.missing_date_ranges, quality_sql.MISSING_DATE_RANGES),
    (quality.daily_volume_alerts, quality_sql.VOLUME_ALERTS),
    (quality.form_mix_drift, quality_sql.FORM_TYPE_DRIFT),
    (quality.column_profile, quality_sql.COLUMN_PROFILE),
    (quality.dedup_balance, quality_sql.DEDUP_RECONCILIATION),
    (quality.repeated_filenames, quality_sql.DUPLICATE_FILENAMES),
    (quality.load_lineage, quality_sql.LOAD_LINEAGE),
    (quality.index_file_audit, quality_sql.FILE_AUDIT),
    (quality.suspect_index_lines, quality_sql.SUSPECT_LINES),
    (quality.duplicate_archive_objects, quality_sql.DUPLICATE_OBJECTS),
    (quality.archive_raw_reconciliation, quality_sql.RECONCILIATION),
    (reports.top_form_types, reports_sql.TOP_ARCHIVED_FORM_TYPES),
    (reports.form_type_counts, reports_sql.FORM_TYPE_COUNTS),
    (reports.listing_lag_by_form, reports_sql.LISTING_LAG),
    (reports.form_activity_rollup, reports_sql.ACTIVITY_ROLLUP),
    (reports.monthly_top_form_types, reports_sql.MONTHLY_TOP_FORM_TYPES),
    (reports.top_filers_per_form, reports_sql.TOP_FILERS),
    (reports.filer_directory, reports_sql.FILER_DIRECTORY),
    (reports.filer_name_history, reports_sql.NAME_HISTORY),
    (reports.latest_filing_per_form, reports_sql.LATEST_PER_FORM),
    (reports.rolling_active_filers, reports_sql.ROLLING_ACTIVE_FILERS),
    (reports.filer_activity_spikes, reports_sql.ACTIVITY_SPIKES),
    (reports.amendment_links, reports_sql.AMENDMENT_LINKS),
    (reports.periodic_report_gaps, reports_sql.REPORT_GAPS),
    (reports.ownership_filings_around_events, reports_sql.OWNERSHIP_AROUND_EVENTS),
    (reports.filing_versions, reports_sql.FILING_VERSIONS),
    (reports.staging_snapshots, reports_sql.STAGING_SNAPSHOTS),
    (network.submission_catalog, network_sql.SUBMISSION_CATALOG),
    (network.submitter_shares, network_sql.SUBMITTER_SHARES),
    (network.joint_filer_pairs, network_sql.JOINT_FILER_PAIRS),
    (network.joint_filer_groups, network_sql.JOINT_FILER_GROUPS),
    (network.joint_filer_rank, network_sql.PAGE_RANK),
    (network.late_filer_distance, network_sql.LATE_FILER_DISTANCES),
    (network.filer_identity_groups, network_sql.IDENTITY_GROUPS),
    (network.similar_company_names, network_sql.SIMILAR_NAMES),
    (roster.roster_with_fallback, roster_sql.HEAD_COUNTS),
    (roster.roster_messages, roster_sql.MESSAGES),
    (streaming.stream_index_load, streaming_sql.ARRIVED_RECORDS),
    (streaming.stream_requested_reloads, streaming_sql.DATES_AFTER_REQUESTS),
    (streaming.stream_latest_filings, streaming_sql.LATEST_FILINGS),
    (streaming.stream_form_counts, streaming_sql.FORM_COUNTS),
    (streaming.stream_load_runs, streaming_sql.LOAD_RUNS),
    (streaming.stream_quality_routing, streaming_sql.ROUTED_ROWS),
    (streaming.stream_roster_health, streaming_sql.ROSTER_HEALTH),
]
SQL_BY_QUERY = dict(CASES)

# Queries that use a different plan when a table is too large to broadcast or a key is skewed.
SIZE_DEPENDENT_QUERIES = [
    sources.scan_index_lines,
    plans.staging_incremental_merge,
    plans.staging_change_feed,
    plans.index_file_export,
    quality.repeated_filenames,
    quality.duplicate_archive_objects,
    reports.amendment_links,
    reports.ownership_filings_around_events,
    reports.filing_versions,
    network.joint_filer_pairs,
    network.joint_filer_groups,
    network.joint_filer_rank,
    network.late_filer_distance,
    network.similar_company_names,
]


@pytest.mark.parametrize("dataset", ["sf0.001", "awkward", "empty"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, datasets, query, dataset):
    if (query, dataset) == (quality.smoke_report, "empty"):
        with pytest.raises(QualityError, match="is empty"):
            query(spark, datasets[dataset])
    else:
        assert_matches_sql(
            query(spark, datasets[dataset]), SQL_BY_QUERY[query], datasets[dataset]
        )


@pytest.mark.parametrize("query", SIZE_DEPENDENT_QUERIES)
def test_large_data_plan_matches_reference_sql(spark, datasets, as_if_large, query):
    assert_matches_sql(
        query(spark, datasets["awkward"]), SQL_BY_QUERY[query], datasets["awkward"]
    )
