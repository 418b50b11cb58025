"""Each job returns the same rows as its reference SQL over the same tables.

Every case runs on the sf0.01 tables and on the small copy with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from playmart.plans import activity, core, habits, jobs, quality, reports, sharing
from playmart.plans.reference_sql import over_star_views
from playmart.streaming import jobs as streams
from tests.conftest import assert_same_bag, data_dir, duck_over

FOLDERS = ["sf0.01", "odd"]

CASES = [
    ("scan_songs", core.scan_songs, core.SCAN_SONGS_SQL),
    ("scan_logs", core.scan_logs, core.SCAN_LOGS_SQL),
    ("filter_plays", core.filter_plays, core.FILTER_PLAYS_SQL),
    ("first_record", core.first_record, core.FIRST_RECORD_SQL),
    ("gate_first_records", core.gate_first_records, core.GATE_FIRST_RECORDS_SQL),
    ("conform_plays", core.conform_plays, core.CONFORM_PLAYS_SQL),
    ("epoch_to_timestamp", core.epoch_to_timestamp, core.EPOCH_TO_TIMESTAMP_SQL),
    ("event_time_parts", core.event_time_parts, core.EVENT_TIME_PARTS_SQL),
    ("songs_dimension", core.songs_dimension, core.SONGS_DIMENSION_SQL),
    ("artists_dimension", core.artists_dimension, core.ARTISTS_DIMENSION_SQL),
    ("users_dimension", core.users_dimension, core.USERS_DIMENSION_SQL),
    ("time_dimension", core.time_dimension, core.TIME_DIMENSION_SQL),
    ("lookup", core.lookup, core.LOOKUP_SQL),
    ("matched_plays", core.matched_plays, core.MATCHED_PLAYS_SQL),
    ("find_song", core.find_song, core.FIND_SONG_SQL),
    ("nullify_song_year", core.nullify_song_year, core.NULLIFY_SONG_YEAR_SQL),
    ("number_log_lines", core.number_log_lines, core.NUMBER_LOG_LINES_SQL),
    ("compacted_songs", core.compacted_songs, core.COMPACTED_SONGS_SQL),
    ("load_compacted_catalogue", jobs.load_compacted_catalogue, core.COMPACTED_SONGS_SQL),
    ("star_schema_etl", jobs.run_star_schema_etl, jobs.STAR_SCHEMA_ETL_SQL),
    ("log_load", jobs.run_log_load, jobs.LOG_LOAD_SQL),
    ("load_audit", jobs.load_audit, jobs.LOAD_AUDIT_SQL),
    ("primary_key_report", jobs.primary_key_report, jobs.PRIMARY_KEY_REPORT_SQL),
    ("insert_songs", jobs.insert_songs, jobs.INSERT_SONGS_SQL),
    ("insert_artists", jobs.insert_artists, jobs.INSERT_ARTISTS_SQL),
    ("insert_users", jobs.insert_users, jobs.INSERT_USERS_SQL),
    ("insert_time", jobs.insert_time, jobs.INSERT_TIME_SQL),
    ("insert_songplays", jobs.insert_songplays, jobs.INSERT_SONGPLAYS_SQL),
    ("bulk_append", jobs.bulk_append, jobs.BULK_APPEND_SQL),
    ("merge_user_levels", jobs.merge_user_levels, jobs.MERGE_USER_LEVELS_SQL),
    ("delete_duplicate_ids", jobs.delete_duplicate_ids, jobs.DELETE_DUPLICATE_IDS_SQL),
    ("dedupe_loaded_fact", jobs.dedupe_loaded_fact, jobs.DEDUPE_LOADED_FACT_SQL),
    ("scan_loaded_fact", jobs.scan_loaded_fact, jobs.SCAN_LOADED_FACT_SQL),
    ("delimited_roundtrip", jobs.delimited_roundtrip, jobs.DELIMITED_ROUNDTRIP_SQL),
    ("reconcile_replays", jobs.reconcile_replays, jobs.RECONCILE_REPLAYS_SQL),
    ("plays_per_hour", reports.plays_per_hour, reports.PLAYS_PER_HOUR_SQL),
    ("top_songs", reports.top_songs, reports.TOP_SONGS_SQL),
    ("top_artists", reports.top_artists, reports.TOP_ARTISTS_SQL),
    ("daily_plays_by_level", reports.daily_plays_by_level, reports.DAILY_PLAYS_BY_LEVEL_SQL),
    ("daily_active_users", reports.daily_active_users, reports.DAILY_ACTIVE_USERS_SQL),
    ("song_popularity", reports.song_popularity, reports.SONG_POPULARITY_SQL),
    ("plays_per_location", reports.plays_per_location, reports.PLAYS_PER_LOCATION_SQL),
    ("songs_by_decade", reports.songs_by_decade, reports.SONGS_BY_DECADE_SQL),
    ("listening_time_per_user", reports.listening_time_per_user, reports.LISTENING_TIME_PER_USER_SQL),
    ("user_activity_span", reports.user_activity_span, reports.USER_ACTIVITY_SPAN_SQL),
    ("top_songs_per_day", reports.top_songs_per_day, reports.TOP_SONGS_PER_DAY_SQL),
    ("retention_cohorts", reports.retention_cohorts, reports.RETENTION_COHORTS_SQL),
    ("plays_calendar_rollup", reports.plays_calendar_rollup, reports.PLAYS_CALENDAR_ROLLUP_SQL),
    ("session_stats", reports.session_stats, reports.SESSION_STATS_SQL),
    ("match_rate_by_day", reports.match_rate_by_day, reports.MATCH_RATE_BY_DAY_SQL),
    ("unmatched_songs", reports.unmatched_songs, reports.UNMATCHED_SONGS_SQL),
    ("near_miss_plays", reports.near_miss_plays, reports.NEAR_MISS_PLAYS_SQL),
    ("catalogue_fanout", reports.catalogue_fanout, reports.CATALOGUE_FANOUT_SQL),
    ("artist_conflicts", reports.artist_conflicts, reports.ARTIST_CONFLICTS_SQL),
    ("song_id_conflicts", reports.song_id_conflicts, reports.SONG_ID_CONFLICTS_SQL),
    ("replayed_lines", reports.replayed_lines, reports.REPLAYED_LINES_SQL),
    ("late_events", reports.late_events, reports.LATE_EVENTS_SQL),
    ("page_counts_by_day", reports.page_counts_by_day, reports.PAGE_COUNTS_BY_DAY_SQL),
    ("user_level_history", reports.user_level_history, reports.USER_LEVEL_HISTORY_SQL),
    ("paid_conversions", reports.paid_conversions, reports.PAID_CONVERSIONS_SQL),
    ("gap_sessions", reports.gap_sessions, reports.GAP_SESSIONS_SQL),
    ("stream_session_windows", streams.stream_session_windows, reports.GAP_SESSIONS_SQL),
    (
        "stream_plays_per_hour_window",
        streams.stream_plays_per_hour_window,
        streams.STREAM_PLAYS_PER_HOUR_WINDOW_SQL,
    ),
    ("log_quality_report", quality.log_quality_report, quality.LOG_QUALITY_REPORT_SQL),
    ("catalogue_quality_report", quality.catalogue_quality_report, quality.CATALOGUE_QUALITY_REPORT_SQL),
    ("peak_concurrent_plays", activity.peak_concurrent_plays, activity.PEAK_CONCURRENT_PLAYS_SQL),
    ("upgrade_funnel", activity.upgrade_funnel, activity.UPGRADE_FUNNEL_SQL),
    ("song_skip_rates", habits.song_skip_rates, habits.SONG_SKIP_RATES_SQL),
    ("song_feedback", habits.song_feedback, habits.SONG_FEEDBACK_SQL),
    ("listener_snapshots", habits.listener_snapshots, habits.LISTENER_SNAPSHOTS_SQL),
    ("artist_payouts", sharing.artist_payouts, sharing.ARTIST_PAYOUTS_SQL),
    ("project_songs", core.project_songs, core.PROJECT_SONGS_SQL),
    ("project_artists", core.project_artists, core.PROJECT_ARTISTS_SQL),
    ("project_time", core.project_time, core.PROJECT_TIME_SQL),
    ("project_users", core.project_users, core.PROJECT_USERS_SQL),
    ("project_songplays", core.project_songplays, core.PROJECT_SONGPLAYS_SQL),
    ("dedupe_time", core.dedupe_time, core.DEDUPE_TIME_SQL),
    ("dedupe_users", core.dedupe_users, core.DEDUPE_USERS_SQL),
    ("time_hour", core.time_hour, core.TIME_HOUR_SQL),
    ("time_day", core.time_day, core.TIME_DAY_SQL),
    ("time_iso_week", core.time_iso_week, core.TIME_ISO_WEEK_SQL),
    ("time_month", core.time_month, core.TIME_MONTH_SQL),
    ("time_weekday", core.time_weekday, core.TIME_WEEKDAY_SQL),
]


@pytest.fixture(scope="module")
def ducks():
    return {folder: duck_over(folder) for folder in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("label,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, ducks, folder, label, job, sql):
    actual = job(spark, data_dir(folder)).collect()
    expected = ducks[folder].execute(over_star_views(sql)).fetchall()
    assert_same_bag(actual, expected, f"{label} on {folder}")
