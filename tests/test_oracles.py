"""Every job that has an SQL statement of its result is compared with it, on the
clean tables and on the small copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from feedkeep.plans import activity, documents, entities, followup, history, issues, keyvalue, loads, quality, refresh, stores
from tests.compare import assert_same_rows

CASES = [
    ("extract_users", entities.extract_users, entities.EXTRACT_USERS_SQL),
    ("extract_users_with_authors", entities.extract_users_with_authors, entities.EXTRACT_USERS_WITH_AUTHORS_SQL),
    ("extract_repositories", entities.extract_repositories, entities.EXTRACT_REPOSITORIES_SQL),
    ("extract_issues", entities.extract_issues, entities.EXTRACT_ISSUES_SQL),
    ("extract_comments", entities.extract_comments, entities.EXTRACT_COMMENTS_SQL),
    ("extract_payloads", entities.extract_payloads, entities.EXTRACT_PAYLOADS_SQL),
    ("latest_event_per_actor", entities.latest_event_per_actor, entities.LATEST_EVENT_PER_ACTOR_SQL),
    ("dedupe_events", entities.dedupe_events, entities.DEDUPE_EVENTS_SQL),
    ("daily_event_counts", activity.daily_event_counts, activity.DAILY_EVENT_COUNTS_SQL),
    ("daily_active_actors", activity.daily_active_actors, activity.DAILY_ACTIVE_ACTORS_SQL),
    ("repo_activity_ranking", activity.repo_activity_ranking, activity.REPO_ACTIVITY_RANKING_SQL),
    ("bot_activity_share", activity.bot_activity_share, activity.BOT_ACTIVITY_SHARE_SQL),
    ("user_activity_summary", activity.user_activity_summary, activity.USER_ACTIVITY_SUMMARY_SQL),
    ("top_commenters_per_repo", activity.top_commenters_per_repo, activity.TOP_COMMENTERS_PER_REPO_SQL),
    ("issue_time_to_close", activity.issue_time_to_close, activity.ISSUE_TIME_TO_CLOSE_SQL),
    ("repo_issue_summary", activity.repo_issue_summary, activity.REPO_ISSUE_SUMMARY_SQL),
    ("issues_as_of", activity.issues_as_of, activity.ISSUES_AS_OF_SQL),
    ("comment_count_drift", activity.comment_count_drift, activity.COMMENT_COUNT_DRIFT_SQL),
    ("edited_comments", activity.edited_comments, activity.EDITED_COMMENTS_SQL),
    ("issue_number_conflicts", activity.issue_number_conflicts, activity.ISSUE_NUMBER_CONFLICTS_SQL),
    ("issue_labels", activity.issue_labels, activity.ISSUE_LABELS_SQL),
    ("label_usage", activity.label_usage, activity.LABEL_USAGE_SQL),
    ("login_case_conflicts", activity.login_case_conflicts, activity.LOGIN_CASE_CONFLICTS_SQL),
    ("late_arrivals", activity.late_arrivals, activity.LATE_ARRIVALS_SQL),
    ("duplicate_event_report", activity.duplicate_event_report, activity.DUPLICATE_EVENT_REPORT_SQL),
    ("actor_sessions", history.actor_sessions, history.ACTOR_SESSIONS_SQL),
    ("user_login_history", history.user_login_history, history.USER_LOGIN_HISTORY_SQL),
    ("repo_name_history", history.repo_name_history, history.REPO_NAME_HISTORY_SQL),
    ("issue_state_changes", history.issue_state_changes, history.ISSUE_STATE_CHANGES_SQL),
    ("load_users_table", loads.load_users_table, loads.LOAD_USERS_TABLE_SQL),
    ("load_repositories_table", loads.load_repositories_table, loads.LOAD_REPOSITORIES_TABLE_SQL),
    ("load_issues_table", loads.load_issues_table, loads.LOAD_ISSUES_TABLE_SQL),
    ("load_comments_table", loads.load_comments_table, loads.LOAD_COMMENTS_TABLE_SQL),
    ("load_payloads_table", loads.load_payloads_table, loads.LOAD_PAYLOADS_TABLE_SQL),
    ("load_relational_store", loads.load_relational_store, loads.LOAD_RELATIONAL_STORE_SQL),
    ("reject_report", loads.reject_report, loads.REJECT_REPORT_SQL),
    ("relational_column_report", loads.relational_column_report, loads.RELATIONAL_COLUMN_REPORT_SQL),
    ("incremental_relational_load", loads.incremental_relational_load, loads.INCREMENTAL_RELATIONAL_LOAD_SQL),
    ("two_batch_users_load", loads.two_batch_users_load, loads.TWO_BATCH_USERS_LOAD_SQL),
    ("check_not_null", quality.check_not_null, quality.CHECK_NOT_NULL_SQL),
    ("check_length", quality.check_length, quality.CHECK_LENGTH_SQL),
    ("check_foreign_keys", quality.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL),
    ("orphan_report", quality.orphan_report, quality.ORPHAN_REPORT_SQL),
    ("store_reconciliation", quality.store_reconciliation, quality.STORE_RECONCILIATION_SQL),
    ("document_contract_gap", quality.document_contract_gap, quality.DOCUMENT_CONTRACT_GAP_SQL),
    ("check_required_fields", documents.check_required_fields, documents.CHECK_REQUIRED_FIELDS_SQL),
    ("check_field_types", documents.check_field_types, documents.CHECK_FIELD_TYPES_SQL),
    ("check_unique_key", documents.check_unique_key, documents.CHECK_UNIQUE_KEY_SQL),
    ("load_user_documents", documents.load_user_documents, documents.LOAD_USER_DOCUMENTS_SQL),
    ("document_lookup", documents.document_lookup, documents.DOCUMENT_LOOKUP_SQL),
    ("export_user_documents", documents.export_user_documents, documents.EXPORT_USER_DOCUMENTS_SQL),
    ("missing_records", documents.missing_records, documents.MISSING_RECORDS_SQL),
    ("kv_put", keyvalue.kv_put, keyvalue.KV_PUT_SQL),
    ("kv_get", keyvalue.kv_get, keyvalue.KV_GET_SQL),
    ("kv_changes", keyvalue.kv_changes, keyvalue.KV_CHANGES_SQL),
    ("kv_export_users", keyvalue.kv_export_users, keyvalue.KV_EXPORT_USERS_SQL),
    ("multi_store_sync", keyvalue.multi_store_sync, keyvalue.MULTI_STORE_SYNC_SQL),
    ("table_preview", stores.table_preview, stores.TABLE_PREVIEW_SQL),
    ("row_lookup", stores.row_lookup, stores.ROW_LOOKUP_SQL),
    ("relational_table_read", stores.relational_table_read, stores.RELATIONAL_TABLE_READ_SQL),
    ("partitioned_event_export", stores.partitioned_event_export, stores.PARTITIONED_EVENT_EXPORT_SQL),
    ("issue_first_response", followup.issue_first_response, followup.ISSUE_FIRST_RESPONSE_SQL),
    ("stale_stored_rows", followup.stale_stored_rows, followup.STALE_STORED_ROWS_SQL),
    ("repo_rename_impact", followup.repo_rename_impact, followup.REPO_RENAME_IMPACT_SQL),
    ("issue_activity_timeline", followup.issue_activity_timeline, followup.ISSUE_ACTIVITY_TIMELINE_SQL),
    ("refresh_stores", refresh.refresh_stores, refresh.REFRESH_STORES_SQL),
    ("issue_documents", issues.issue_documents, issues.ISSUE_DOCUMENTS_SQL),
    ("open_issue_backlog", issues.open_issue_backlog, issues.OPEN_ISSUE_BACKLOG_SQL),
]

# Jobs whose result may be empty on a given table set.
MAY_BE_EMPTY = {"issue_number_conflicts", "document_lookup", "row_lookup"}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    n = assert_same_rows(job(spark, data_dir), sql, data_dir)
    assert n > 0 or name in MAY_BE_EMPTY, name
