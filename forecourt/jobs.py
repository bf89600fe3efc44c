"""The jobs that need nothing but a session and a data folder, by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from forecourt.audits import drift
from forecourt.audits import feeds as feed_audits
from forecourt.audits import sales as sales_audits
from forecourt.audits import tables as table_audits
from forecourt.models import (
    anomalies,
    demand,
    financing,
    prices,
    recommendations,
    segments,
)
from forecourt.plans import (
    daily_views,
    dashboard,
    loading,
    merges,
    sale_facts,
    speed_history,
)
from forecourt.reports import bridge, loyalty
from forecourt.reports import buyers as buyer_reports
from forecourt.reports import sales as sales_reports
from forecourt.reports import stock as stock_reports
from forecourt.streaming import buyers, feeds, maintenance, orders, speed, stock, traced

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        daily_views.product_sales_view,
        daily_views.user_sales_view,
        daily_views.user_sales_view_by_detail_id,
        daily_views.product_view_backfill,
        daily_views.user_view_backfill,
        daily_views.serving_database_publish,
        dashboard.sales_dashboard,
        dashboard.daily_view_scan,
        dashboard.daily_sales_kpis,
        dashboard.daily_top_makes,
        dashboard.daily_payment_mix,
        dashboard.daily_inventory_status,
        dashboard.dashboard_filter_options,
        loading.bulk_load_orders,
        loading.load_inventory_csv,
        merges.merge_order_changes,
        merges.merge_buyer_profiles,
        merges.product_history,
        merges.labels_at_sale,
        sale_facts.sale_facts,
        speed_history.speed_view_rebuild,
        speed_history.merged_sales_view,
        buyers.stream_user_view,
        buyers.stream_buyer_sessions,
        feeds.change_capture_feed,
        feeds.decode_orders,
        feeds.decode_order_details,
        feeds.stream_dead_letters,
        maintenance.stream_view_maintenance,
        maintenance.stream_corrected_sales,
        orders.stream_join_bounded,
        orders.stream_unpaid_orders,
        orders.stream_sliding_make_sales,
        orders.stream_heavy_products,
        speed.speed_view,
        speed.speed_view_database_publish,
        speed.stream_live_kpis,
        traced.partitioned_feed_to_speed,
        stock.stream_inventory_mirror,
        stock.speed_view_live_stock,
        stock.stream_stock_alerts,
        feed_audits.ingest_backlog,
        feed_audits.ingest_drift_audit,
        feed_audits.change_chain_breaks,
        feed_audits.topic_lateness,
        feed_audits.payment_delay_profile,
        feed_audits.lost_message_audit,
        drift.topic_schema_drift,
        sales_audits.dropped_sales_audit,
        sales_audits.duplicate_charges,
        sales_audits.unit_price_outliers,
        sales_audits.speed_batch_reconciliation,
        table_audits.check_constraints,
        table_audits.lake_id_gaps,
        table_audits.lake_profile,
        buyer_reports.buyer_scores,
        buyer_reports.buyer_cohorts,
        buyer_reports.approx_rolling_buyers,
        buyer_reports.linked_accounts,
        loyalty.make_switching,
        loyalty.next_purchase_rank,
        loyalty.models_bought_together,
        sales_reports.sales_cube,
        sales_reports.country_payment_mix,
        sales_reports.top_models_by_country,
        sales_reports.make_sales_trend,
        sales_reports.product_revenue_classes,
        sales_reports.approx_total_quantiles,
        bridge.revenue_bridge,
        stock_reports.running_stock,
        stock_reports.stock_cover,
        stock_reports.stock_at_sale,
        stock_reports.stockout_periods,
        stock_reports.stock_allocation,
        anomalies.sale_anomaly_scores,
        demand.demand_forecast,
        financing.financing_propensity,
        prices.price_model,
        recommendations.model_recommendations,
        segments.buyer_segments,
    )
}
