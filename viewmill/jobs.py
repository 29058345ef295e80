"""Job entry points. Each takes a SparkSession and the input table directory, and returns a DataFrame."""

from viewmill.plans.archive.publishing import (
    generate_view_records,
    publish_view_messages,
)
from viewmill.plans.archive.retention import archive_retention
from viewmill.plans.archive.sample import campaign_view_sample
from viewmill.plans.archive.views import (
    archive_merge_new_views,
    decode_view_messages,
    dedup_views,
    enriched_view_facts,
    views_clustered_by_campaign,
)
from viewmill.plans.audience.banners import (
    approx_banner_reach,
    approx_heavy_banners,
    top_banners_per_campaign,
)
from viewmill.plans.audience.drift import banner_wearout, campaign_duration_drift
from viewmill.plans.audience.durations import (
    approx_duration_quantiles,
    banner_duration_lift,
    duration_retention_curve,
)
from viewmill.plans.audience.exposure import (
    campaign_peak_concurrency,
    watch_seconds_per_minute,
)
from viewmill.plans.audience.sharing import campaign_banner_overlap, campaign_families
from viewmill.plans.audience.totals import (
    campaign_daily_standing,
    network_daypart_profile,
    view_totals_by_level,
)
from viewmill.plans.audience.trends import (
    campaign_hourly_trend,
    campaign_traffic_anomalies,
)
from viewmill.plans.campaigns.current import (
    campaign_coverage,
    campaign_upsert,
    load_campaign_csv,
)
from viewmill.plans.campaigns.history import (
    campaign_file_check,
    campaign_history,
    network_daily_as_of,
    unlisted_campaign_views,
)
from viewmill.plans.campaigns.release import release_campaign_files
from viewmill.plans.models.effects import banner_campaign_effects
from viewmill.plans.models.forecast import forecast_network_views
from viewmill.plans.models.long_views import predict_long_views
from viewmill.plans.models.nowcast import nowcast_final_counts
from viewmill.plans.models.rhythms import campaign_daypart_clusters
from viewmill.plans.quality.messages import (
    payload_field_census,
    quarantine_bad_messages,
)
from viewmill.plans.quality.records import duplicate_view_audit, view_log_rule_check
from viewmill.plans.quality.salvage import (
    report_salvaged_views,
    salvage_rejected_messages,
)
from viewmill.plans.quality.suspects import replayed_view_suspects
from viewmill.plans.reports.backfill import (
    report_backfill,
    report_configured_windows,
    report_in_sender_zone,
)
from viewmill.plans.reports.incremental import report_incremental_upsert
from viewmill.plans.reports.losses import message_fate_ledger, report_late_corrections
from viewmill.plans.reports.rebuild import report_from_landed_views
from viewmill.plans.reports.rollup import report_hourly_rollup
from viewmill.plans.topic.backlog import consumer_backlog_tradeoff
from viewmill.plans.topic.health import topic_offset_gaps, topic_partition_load
from viewmill.plans.topic.horizons import dedup_horizon_tradeoff
from viewmill.plans.topic.lateness import (
    arrival_lag_percentiles,
    report_completeness_curve,
    watermark_delay_tradeoff,
)
from viewmill.streaming.drain import drain_open_minutes
from viewmill.streaming.landing import stream_dedup_bounded_memory, stream_land_views
from viewmill.streaming.report_replays import (
    report_stream,
    report_stream_after_data_loss,
    report_stream_campaign_reload,
    report_stream_clock_guard,
    report_stream_from_broker,
    report_stream_from_latest,
    report_stream_from_offsets,
    report_stream_live,
    report_stream_restart,
    stream_progress_log,
)
from viewmill.streaming.silences import stream_campaign_silences
from viewmill.streaming.totals import stream_campaign_totals_upsert
from viewmill.streaming.windows import (
    stream_approx_view_counts,
    stream_banner_runs,
    stream_network_rollup,
    stream_sliding_report,
    stream_top_campaigns,
)

__all__ = [
    "approx_banner_reach",
    "approx_duration_quantiles",
    "approx_heavy_banners",
    "archive_merge_new_views",
    "archive_retention",
    "arrival_lag_percentiles",
    "banner_campaign_effects",
    "banner_duration_lift",
    "banner_wearout",
    "campaign_banner_overlap",
    "campaign_coverage",
    "campaign_daily_standing",
    "campaign_daypart_clusters",
    "campaign_duration_drift",
    "campaign_families",
    "campaign_file_check",
    "campaign_history",
    "campaign_hourly_trend",
    "campaign_peak_concurrency",
    "campaign_traffic_anomalies",
    "campaign_upsert",
    "campaign_view_sample",
    "consumer_backlog_tradeoff",
    "decode_view_messages",
    "dedup_horizon_tradeoff",
    "dedup_views",
    "drain_open_minutes",
    "duplicate_view_audit",
    "duration_retention_curve",
    "enriched_view_facts",
    "forecast_network_views",
    "generate_view_records",
    "load_campaign_csv",
    "message_fate_ledger",
    "network_daily_as_of",
    "network_daypart_profile",
    "nowcast_final_counts",
    "payload_field_census",
    "predict_long_views",
    "publish_view_messages",
    "quarantine_bad_messages",
    "release_campaign_files",
    "replayed_view_suspects",
    "report_backfill",
    "report_completeness_curve",
    "report_configured_windows",
    "report_from_landed_views",
    "report_hourly_rollup",
    "report_in_sender_zone",
    "report_incremental_upsert",
    "report_late_corrections",
    "report_salvaged_views",
    "report_stream",
    "report_stream_after_data_loss",
    "report_stream_campaign_reload",
    "report_stream_clock_guard",
    "report_stream_from_broker",
    "report_stream_from_latest",
    "report_stream_from_offsets",
    "report_stream_live",
    "report_stream_restart",
    "salvage_rejected_messages",
    "stream_approx_view_counts",
    "stream_banner_runs",
    "stream_campaign_silences",
    "stream_campaign_totals_upsert",
    "stream_dedup_bounded_memory",
    "stream_land_views",
    "stream_network_rollup",
    "stream_progress_log",
    "stream_sliding_report",
    "stream_top_campaigns",
    "top_banners_per_campaign",
    "topic_offset_gaps",
    "topic_partition_load",
    "unlisted_campaign_views",
    "view_log_rule_check",
    "view_totals_by_level",
    "views_clustered_by_campaign",
    "watch_seconds_per_minute",
    "watermark_delay_tradeoff",
]
