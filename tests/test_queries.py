"""Test that each exact query matches its reference SQL on the supplied, edge-case and empty datasets."""

import pytest

from markroute.operators.lookup import InvalidLookupError
from markroute.queries import (
    batches,
    live_tables,
    lookups,
    repairs,
    reports,
    steps,
    streams,
)
from tests.odd_data import make_edge_case_tables
from tests.support import assert_matches_sql, write_tables

SQL_BY_QUERY = {
    steps.scanned_cards: steps.SCANNED_CARDS_SQL,
    steps.streamed_bodies: steps.STREAMED_PAYLOADS_SQL,
    steps.parsed_bodies: steps.PARSED_PAYLOADS_SQL,
    steps.outlet_scale_entries: steps.OUTLET_SCALE_ENTRIES_SQL,
    steps.worded_cards: steps.WORDED_CARDS_SQL,
    steps.registered_senders: steps.REGISTERED_SENDERS_SQL,
    steps.cards_by_outlet_name: steps.CARDS_BY_OUTLET_NAME_SQL,
    steps.labelled_cards: steps.LABELLED_CARDS_SQL,
    steps.logged_cards: steps.LOGGED_CARDS_SQL,
    steps.routed_cards: steps.ROUTED_CARDS_SQL,
    steps.cards_logged_by_branch: steps.CARDS_LOGGED_BY_BRANCH_SQL,
    steps.high_cards: steps.HIGH_CARDS_SQL,
    steps.cards_as_stored: steps.CARDS_AS_STORED_SQL,
    steps.cards_appended_by_branch: steps.CARDS_APPENDED_BY_BRANCH_SQL,
    steps.cards_routed_by_rules: steps.CARDS_ROUTED_BY_RULES_SQL,
    batches.batch_decode_inline: batches.DECODED_CARDS_SQL,
    batches.batch_route_messages: batches.ROUTED_MESSAGES_SQL,
    batches.batch_route_backfill: batches.BACKFILLED_LABEL_COUNTS_SQL,
    batches.incremental_route_merge: batches.MESSAGES_BY_FIRST_RUN_SQL,
    batches.dead_letter_replay: batches.REPAIRED_MESSAGES_SQL,
    batches.sink_relabel: batches.RESTATED_LABEL_COUNTS_SQL,
    batches.sink_move_misrouted: batches.MOVED_LABEL_COUNTS_SQL,
    repairs.archive_replay_route: repairs.REBUILT_DESTINATIONS_SQL,
    repairs.respondent_erasure: repairs.ROWS_LEFT_AFTER_ERASURE_SQL,
    lookups.lookup_enrich_chained: lookups.ENRICHED_MESSAGES_SQL,
    lookups.lookup_override_fallback: lookups.LABELS_WITH_OUTLET_OVERRIDES_SQL,
    lookups.lookup_as_of: lookups.SEGMENTS_AS_OF_PUBLISH_SQL,
    lookups.lookup_history: lookups.SEGMENT_PERIODS_SQL,
    lookups.lookup_upsert: lookups.CURRENT_SEGMENTS_SQL,
    lookups.lookup_resolve_merges: lookups.SURVIVING_ACCOUNTS_SQL,
    lookups.lookup_through_merges: lookups.DELIVERIES_BY_SURVIVING_ACCOUNT_SQL,
    reports.route_reconciliation: reports.DELIVERIES_PER_DAY_SQL,
    reports.invalid_payload_report: reports.TOP_INVALID_PAYLOADS_SQL,
    reports.lookup_miss_report: reports.MISSING_KEYS_SQL,
    reports.lookup_view_check: reports.OUTLET_SCALE_CHECKS_SQL,
    reports.route_rule_change_impact: reports.TRAFFIC_BY_LIVE_AND_DRAFT_ROUTE_SQL,
    reports.route_rule_coverage: reports.TRAFFIC_PER_RULE_SQL,
    reports.scale_edit_impact: reports.MESSAGES_PER_SCALE_EDIT_SQL,
    reports.sink_completeness_check: reports.ROW_RECONCILIATION_SQL,
    reports.sink_label_audit: reports.STORED_LABEL_AUDIT_SQL,
    reports.outlet_satisfaction_weekly: reports.WEEKLY_SATISFACTION_SQL,
    reports.worst_outlets_by_district: reports.WORST_OUTLETS_SQL,
    reports.low_branch_follow_up: reports.FOLLOW_UP_LIST_SQL,
    streams.stream_decode_inline: streams.DECODED_WORDS_SQL,
    streams.stream_decode_table: streams.DECODED_LABELS_SQL,
    streams.stream_route_append: streams.APPENDED_LABELS_SQL,
    streams.stream_route_dead_letter: streams.DELIVERIES_BY_ROUTE_SQL,
    streams.stream_dedup_route: streams.DISTINCT_ROUTED_MESSAGES_SQL,
    streams.stream_fan_out_by_rules: streams.DELIVERIES_BY_LIVE_RULE_SQL,
    streams.route_by_conditions: streams.STALE_FIRST_ROUTES_SQL,
    streams.lookup_replace_large: streams.SENDER_SEGMENTS_SQL,
    live_tables.stream_route_counts_hourly: live_tables.HOURLY_ROUTE_COUNTS_SQL,
    live_tables.stream_latest_mark_upsert: live_tables.LATEST_MARKS_SQL,
    live_tables.stream_lookup_as_of: live_tables.LABELS_AS_OF_PUBLISH_SQL,
    live_tables.stream_low_share_alerts: live_tables.LOW_SHARE_ALERTS_SQL,
    live_tables.stream_grading_sessions: live_tables.GRADING_SESSIONS_SQL,
    live_tables.stream_low_streaks: live_tables.LOW_STREAKS_SQL,
    live_tables.stream_low_recovery: live_tables.LOW_RECOVERIES_SQL,
}

# Queries whose plan changes when a lookup exceeds the broadcast threshold or the data has hot keys.
SIZE_DEPENDENT_QUERIES = [
    steps.registered_senders,
    lookups.lookup_enrich_chained,
    lookups.lookup_override_fallback,
    lookups.lookup_as_of,
    lookups.lookup_history,
    lookups.lookup_through_merges,
    reports.lookup_miss_report,
    reports.scale_edit_impact,
    streams.lookup_replace_large,
]


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql(spark, request, query, tables):
    input_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, input_dir), SQL_BY_QUERY[query], input_dir)


@pytest.mark.parametrize("query", SIZE_DEPENDENT_QUERIES)
def test_query_matches_sql_with_large_input_plan(spark, odd_dir, as_if_large, query):
    assert_matches_sql(query(spark, odd_dir), SQL_BY_QUERY[query], odd_dir)


def test_scale_key_overflow_fails_load_but_not_report(spark, tmp_path):
    tables = make_edge_case_tables()
    input_dir = write_tables(
        tmp_path,
        tables | {"mark_scale": [*tables["mark_scale"], (2**32 + 2, "Not the mark 2")]},
    )
    with pytest.raises(InvalidLookupError, match="key_overflow"):
        streams.stream_route_append(spark, input_dir)
    assert_matches_sql(
        reports.low_branch_follow_up(spark, input_dir),
        reports.FOLLOW_UP_LIST_SQL,
        input_dir,
    )
