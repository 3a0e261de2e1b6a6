"""Registry of jobs and reports that run on a directory of exported tables, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillflow.plans.buyers import profiles, retention, travel
from tillflow.plans.lake import archiving, compaction, erasure, reindex, reload, repair
from tillflow.plans.metrics import blind_spots, breakdowns, daily, takeover
from tillflow.plans.models import (
    demand,
    payment_methods,
    recommendations,
    repeat_purchase,
    segments,
)
from tillflow.plans.monitoring import (
    capacity,
    consumers,
    heartbeats,
    lake_health,
    reconcile,
)
from tillflow.plans.products import also_bought, baskets, prices, sequences, spellings
from tillflow.plans.sales import channels, rankings, rhythm
from tillflow.plans.sketches import distinct, distributions
from tillflow.plans.topic import documents, drain, publish, reprocess, senders
from tillflow.streaming import (
    bursts,
    catch_up,
    closed_hours,
    ingest,
    late_messages,
    lifetime_totals,
    live_metrics,
    live_sales,
    price_check,
    progress,
    quarantine,
    recovery_drill,
    retries,
    sessions,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    query.__name__: query
    for query in (
        profiles.user_profiles,
        profiles.user_rfm_scores,
        retention.rolling_active_users,
        retention.weekly_cohort_retention,
        retention.repurchase_intervals,
        travel.country_switch_alerts,
        compaction.lake_compaction,
        reload.topic_merge_into_lake,
        reload.lake_backfill_from_topic,
        reindex.index_upsert_by_purchase,
        reindex.index_repair_from_lake,
        repair.lake_deduplicate,
        repair.lake_single_zone_calendar,
        repair.category_backfill,
        archiving.lake_retention,
        erasure.lapsed_buyer_erasure,
        breakdowns.category_daily_metrics,
        breakdowns.calendar_rollup,
        breakdowns.daily_replay_overcount,
        daily.daily_metrics_rebuild,
        daily.daily_metrics_incremental,
        daily.daily_metrics_late_repair,
        takeover.daily_job_takeover,
        blind_spots.daily_job_blind_spots,
        demand.category_demand_forecast,
        payment_methods.payment_method_imputation,
        recommendations.product_recommendations,
        repeat_purchase.repeat_purchase_model,
        segments.buyer_segments,
        consumers.consumer_lag,
        consumers.topic_offset_gaps,
        capacity.topic_partition_balance,
        capacity.drain_capacity_daily,
        heartbeats.stream_health_check,
        heartbeats.health_check_history,
        heartbeats.stream_outages,
        lake_health.lake_quality_daily,
        lake_health.lake_freshness_by_country,
        lake_health.lake_empty_hours,
        lake_health.hourly_volume_anomalies,
        reconcile.lake_index_reconcile,
        reconcile.raw_index_audit,
        also_bought.products_also_bought,
        baskets.frequent_product_sets,
        prices.product_price_spread,
        prices.product_price_history,
        sequences.product_next_purchase_rank,
        spellings.product_name_clusters,
        channels.segment_cube,
        channels.payment_mix_weekly,
        rankings.top_products_by_country,
        rankings.product_revenue_share,
        rhythm.weekday_hour_heatmap,
        rhythm.category_revenue_trend,
        distinct.approx_daily_distinct,
        distinct.approx_users_rollup,
        distinct.approx_category_overlap,
        distributions.approx_amount_quantiles,
        distributions.approx_heavy_hitters,
        drain.raw_drain_run,
        documents.raw_documents_searchable,
        publish.purchases_publish,
        reprocess.topic_decode,
        reprocess.raw_index_enrich,
        reprocess.repeatable_price_factor,
        senders.payload_schema_drift,
        senders.topic_resend_report,
        senders.product_spelling_variants,
        senders.ingest_delay_daily,
        bursts.stream_purchase_bursts,
        catch_up.raw_drain_catch_up,
        closed_hours.stream_closed_hour_revenue,
        ingest.stream_enrich_to_lake,
        ingest.topic_to_daily_metrics,
        late_messages.stream_late_messages,
        lifetime_totals.stream_user_totals,
        live_metrics.stream_daily_metrics,
        live_sales.stream_hourly_category_revenue,
        live_sales.stream_sliding_country_sales,
        price_check.stream_price_check,
        progress.stream_batch_progress,
        quarantine.topic_quarantine,
        recovery_drill.stream_restart_recovery,
        retries.stream_deduplicate,
        sessions.stream_user_sessions,
    )
}
