"""Registry of the reports and streaming queries that can be run by name.

Inputs are resolved by parameter name, such as `bronze`, `silver`, `polls` or `topic`.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trendlake.analytics import (
    channels,
    charts,
    gold,
    growth,
    lifecycle,
    network,
    silver,
    sketches,
    titles,
)
from trendlake.models import categories, curves, forecast, likes, retention, topics
from trendlake.monitoring import bronze, layers, polls, recovery, topic
from trendlake.streaming import audit, ingest, videos
from trendlake.streaming import channels as live_channels

REPORTS: dict[str, Callable[..., DataFrame]] = {
    report.__name__: report
    for report in (
        gold.top_videos,
        gold.channel_performance_history,
        gold.publish_slot_performance,
        silver.state_as_of,
        growth.hourly_view_delta,
        growth.hourly_views_filled,
        growth.growth_spikes,
        growth.counter_drops,
        growth.daily_top_gainers,
        growth.dashboard_sample,
        lifecycle.video_lifecycle,
        lifecycle.views_at_age,
        lifecycle.trending_cohorts,
        lifecycle.video_metadata_history,
        lifecycle.trending_survival,
        titles.rising_title_terms,
        titles.title_change_impact,
        channels.channel_top_videos,
        channels.channel_daily_growth,
        channels.channel_engagement,
        charts.chart_movements,
        charts.chart_tenure,
        charts.chart_spread,
        charts.chart_position_growth,
        charts.category_share,
        charts.category_top_tags,
        charts.channel_name_collisions,
        network.co_trending_channels,
        network.channel_centrality,
        network.channel_communities,
        network.channel_alias_groups,
        network.resolve_channel_ids,
        sketches.daily_video_sketches,
        sketches.distinct_video_estimates,
        sketches.approx_view_quantiles,
        sketches.approx_dominant_channels,
        polls.poll_health,
        polls.poll_outages,
        topic.message_schema_drift,
        topic.topic_offset_gaps,
        topic.consumer_lag,
        recovery.recovered_messages,
        bronze.bronze_quality_report,
        bronze.bronze_volume_drops,
        bronze.ingest_latency,
        bronze.out_of_order_arrivals,
        layers.silver_staleness,
        layers.reconcile_layers,
        forecast.forecast_views,
        retention.predict_still_trending,
        likes.estimate_hidden_likes,
        categories.classify_video_category,
        curves.fit_growth_curves,
        curves.cluster_growth_curves,
        curves.similar_growth_videos,
        topics.title_topics,
    )
}

# Keyed by the name of each stream's output table.
STREAMS: dict[str, Callable[..., StreamingQuery]] = {
    "unique_messages": ingest.dedup_messages,
    "late_messages": ingest.divert_late_messages,
    "current_videos": videos.upsert_current_videos,
    "new_videos": videos.announce_new_videos,
    "hourly_views": videos.maintain_hourly_views,
    "view_milestones": videos.maintain_milestones,
    "hourly_leaderboard": videos.maintain_leaderboard,
    "trending_spells": videos.maintain_spells,
    "live_channel_performance": live_channels.maintain_channel_performance,
    "channel_activity": live_channels.maintain_channel_activity,
    "delivery_audit": audit.audit_deliveries,
}
