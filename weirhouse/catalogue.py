"""Registry of jobs and reports that run on a dataset directory as ``function(spark, data_dir)``."""

from __future__ import annotations

from weirhouse.analytics import (
    activity,
    charts,
    geography,
    identity,
    people,
    subscriptions,
)
from weirhouse.learning import forecast, inactivity, regions
from weirhouse.plans import (
    collect,
    dimensions,
    flows,
    maintenance,
    marts,
    privacy,
    publish,
    star,
)
from weirhouse.quality import collectors, deliveries, fields, profile, users
from weirhouse.sources import synthetic
from weirhouse.streaming import (
    bursts,
    calls,
    counts,
    cutoff,
    evolving,
    fan_out,
    increments,
    ingest,
    known_users,
    quarantine,
    repeats,
    upserts,
)

BY_THEME = {
    "Collecting and publishing": (
        synthetic.synthetic_users,
        collect.collect_and_publish,
        collect.fetch_outcomes,
        collect.split_response_records,
        publish.publish_chart,
        publish.publish_users,
        publish.publish_users_keyed,
        flows.user_flow_end_to_end,
        flows.event_topic_round_trip,
        flows.chart_flow_end_to_end,
    ),
    "Ingest": (
        ingest.ingest_users,
        ingest.ingest_chart,
        ingest.archive_decoded_messages,
        ingest.ingest_users_full_schema,
        fan_out.ingest_all_topics,
        quarantine.ingest_users_quarantine,
        quarantine.reprocess_mistyped_users,
        repeats.stream_drop_retries,
        repeats.replay_after_lost_position,
        evolving.ingest_evolving_schema,
    ),
    "Marts and upkeep": (
        marts.refresh_marts,
        marts.staging_snapshot,
        marts.dim_users,
        marts.fct_country_count,
        increments.refresh_marts_incremental,
        dimensions.dedup_raw_users,
        dimensions.dim_users_merge_batch,
        dimensions.dim_users_history,
        dimensions.user_field_changes,
        dimensions.dim_users_as_of,
        star.user_star_schema,
        upserts.dim_users_upsert,
        upserts.chart_entries_upsert,
        privacy.masked_staging,
        privacy.erase_users,
        privacy.erase_archived_messages,
        maintenance.backfill_raw_days,
    ),
    "Live facts": (
        counts.stream_country_counts,
        counts.stream_window_throughput,
        counts.stream_current_country_counts,
        bursts.stream_key_sessions,
        calls.stream_request_response_join,
        known_users.stream_known_user_lookup,
        cutoff.stream_late_cutoff,
    ),
    "Quality": (
        collectors.collector_daily_health,
        collectors.missed_collection_slots,
        collectors.collector_shortfalls,
        deliveries.duplicate_deliveries,
        deliveries.offset_gap_audit,
        deliveries.late_message_report,
        deliveries.approx_message_size_quantiles,
        deliveries.approx_hot_keys,
        deliveries.topic_partition_summary,
        fields.chart_peak_digits,
        fields.schema_drift_report,
        fields.field_loss_report,
        profile.raw_column_profile,
        users.derive_username_email,
        users.mart_data_tests,
        users.id_collisions,
        users.user_snapshot_diff,
    ),
    "Analytics": (
        geography.geo_rollup,
        geography.country_spellings,
        geography.geo_grid_density,
        geography.approx_users_by_country,
        people.title_case_jobs,
        people.top_titles_by_country,
        people.age_gender_bands,
        identity.similar_user_pairs,
        identity.identity_clusters,
        subscriptions.subscription_cube,
        subscriptions.plan_transitions,
        subscriptions.daily_active_subscribers,
        activity.weekly_cohorts,
        activity.approx_rolling_users,
        charts.chart_market_positions,
        charts.chart_artist_leaderboard,
        charts.chart_weekly_ranking,
        charts.chart_movement_audit,
        charts.chart_runs,
        charts.chart_market_similarity,
    ),
    "Models": (
        regions.user_geo_clusters,
        inactivity.subscription_status_model,
        forecast.chart_points_forecast,
    ),
}

BY_NAME = {job.__name__: job for jobs in BY_THEME.values() for job in jobs}
