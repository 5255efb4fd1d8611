"""Runnable jobs, one per published query.

Every job takes a ``SparkSession`` and the folder holding the input tables
(``inventory_feed.parquet``, ``feed_lines.parquet``, ``feed_files.parquet``)
and returns its result as a DataFrame.  Jobs that publish tables write them
under the session's warehouse directory (see ``sources.tables.Lake``) and
return the published table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import config
from shelfwise.operators import (
    approx,
    assortment,
    cleaning,
    deliveries,
    forecasting,
    kpis,
    pricing,
    profiles,
    quality,
    reports,
    slicers,
    stock,
    stores,
    transfers,
)
from shelfwise.plans import current, refresh, views
from shelfwise.sources import clustering, landing
from shelfwise.sources.feed import feed_state, read_feed, read_table
from shelfwise.sources.tables import CLEAN, RAW, Lake, checkpoint_root


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_inventory(read_feed(spark, data_dir))


def _latest_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows of the latest delivery of each store, product and day."""
    return cleaning.clean_inventory(deliveries.latest_per_key(read_feed(spark, data_dir)))


def _kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.store_kpi(_clean(spark, data_dir))


def _exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.inventory_exceptions(_clean(spark, data_dir))


def _trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.category_trends(_clean(spark, data_dir))


# ---------------------------------------------------------------- build and views


def inventory_clean_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned table (laid out by store, date, category) and return it."""
    return refresh.publish_clean(Lake(spark), read_feed(spark, data_dir))


def clustered_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned table in a layout for filters on store, date or category, and report how
    much of it each of these filters reads."""
    table = refresh.publish_clustered_clean(Lake(spark), read_feed(spark, data_dir))
    return clustering.filter_reads(table, refresh.CLEAN_LAYOUT)


def inventory_clean_keep_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cents-keeping variant of the cleaned table and return it."""
    return refresh.publish_clean(Lake(spark), read_feed(spark, data_dir), cents=True, name="inventory_cleaned_cents")


def clean_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the rows cleaning drops, with the first rule each breaks, to a quarantine table."""
    return Lake(spark).publish(cleaning.clean_rejects(read_feed(spark, data_dir)), CLEAN, "inventory_rejects")


def store_monthly_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kpi(spark, data_dir)


def inventory_exception_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _exceptions(spark, data_dir)


def category_weekly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return _trends(spark, data_dir)


def store_growth_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.store_growth_per_series(_clean(spark, data_dir))


def layered_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.full_refresh(spark, read_feed(spark, data_dir))


def store_kpi_from_published_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store scorecard from the published cleaned table, which is published anew only
    if its newest version was not made from the feed's present files."""
    lake = Lake(spark)
    state = feed_state(spark, data_dir)
    clean = lake.made_from(CLEAN, refresh.CLEAN_TABLE, state)
    if clean is None:
        clean = refresh.publish_clean(lake, read_feed(spark, data_dir), origin=state)
    return kpis.store_kpi(clean)


def exception_flag_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in the feed's new deliveries and return each group's exception flag, and since when it has it."""
    lake, feed = Lake(spark), read_feed(spark, data_dir)
    current.category_trends_current(lake, feed)
    return current.exception_flags(lake, feed)


def live_kpi_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and revenue of the KPI views over the cleaned table of all deliveries, and again after the
    latest figures of each store, product and day have replaced that table."""
    lake = Lake(spark)
    feed = read_feed(spark, data_dir)
    refresh.publish_clean(lake, feed)
    views.define_views(lake)
    checkpoint_root(spark)
    delivered = views.view_totals(lake, "delivered").checkpoint()  # read before the table is replaced
    refresh.publish_clean(lake, deliveries.latest_per_key(feed))
    return delivered.unionByName(views.view_totals(lake, "latest"))


def pending_delivery_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the valid rows of pending landing files to the loaded feed, publish raw, cleaned and
    KPI tables over both, and return the store scorecard.  Files already loaded add nothing."""
    lake = Lake(spark)
    feed = read_feed(spark, data_dir)
    pending = raw_feed_ingest(spark, data_dir).join(feed.select("source_file").distinct(), "source_file", "left_anti")
    columns = config.FEED_COLUMNS
    raw = refresh.publish_raw(lake, feed.select(*columns).unionByName(pending.select(*columns)))
    refresh.publish_clean(lake, raw)
    return refresh.publish_views(lake)["store_kpi"]


# ---------------------------------------------------------------- landing files and deliveries


def raw_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse pending landing files into the raw table.

    Files with a wrong header go to ``bronze.rejected_files``, unparseable
    lines to ``bronze.quarantined_lines``; valid lines are published as
    ``bronze.landed_inventory`` and returned."""
    lake = Lake(spark)
    lines = read_table(spark, data_dir, "feed_lines")
    headers = landing.file_headers(lines)
    lake.publish(headers.where(~F.col("header_ok")).select("source_file", "problem"), RAW, "rejected_files")
    # Both outputs read the parsed lines; a reliable checkpoint parses them once.
    checkpoint_root(spark)
    parsed = landing.parse_lines(lines, headers).checkpoint()
    lake.publish(
        parsed.where(F.col("reason").isNotNull()).select("source_file", "line_no", "reason"), RAW, "quarantined_lines"
    )
    return lake.publish(parsed.where(F.col("reason").isNull()).drop("reason"), RAW, "landed_inventory")


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the invalid landing lines that plain corrections save.  The others stay in
    ``bronze.quarantined_lines``."""
    lake = Lake(spark)
    lines = read_table(spark, data_dir, "feed_lines")
    headers = landing.file_headers(lines)
    recovered = lake.publish(landing.recovered_lines(lines, headers), RAW, "recovered_lines")
    invalid = landing.parse_lines(lines, headers).where("reason IS NOT NULL").select("source_file", "line_no", "reason")
    lake.publish(invalid.join(recovered, ["source_file", "line_no"], "left_anti"), RAW, "quarantined_lines")
    return recovered


def feed_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.schema_check(read_table(spark, data_dir, "feed_lines"))


def landing_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.reconcile_files(
        read_table(spark, data_dir, "feed_files"),
        read_feed(spark, data_dir),
        landing.data_line_counts(read_table(spark, data_dir, "feed_lines")),
    )


def restated_rows_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into ``bronze.raw_inventory_latest``, the latest delivered rows per (Date, Store_ID,
    Product_ID).  Later runs take in new deliveries only and rewrite the months that these change."""
    return deliveries.follow_feed(Lake(spark), read_feed(spark, data_dir), "raw_inventory_latest")


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.duplicate_rows(read_feed(spark, data_dir))


def resent_file_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.resent_files(read_feed(spark, data_dir))


def resent_file_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.resent_file_containment(read_feed(spark, data_dir))


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.late_rows(read_feed(spark, data_dir))


def month_close_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.month_close_drift(read_feed(spark, data_dir))


def dimension_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dimension_spelling_audit(read_feed(spark, data_dir))


# ---------------------------------------------------------------- quality checks


def raw_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.raw_row_count(read_feed(spark, data_dir))


def raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.raw_profile(read_feed(spark, data_dir))


def delivery_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the feed per month of arrival and to date, from the stored summaries of its files."""
    summaries = profiles.update_summaries(Lake(spark), read_feed(spark, data_dir), "file_summaries")
    return profiles.monthly_profile(summaries)


def region_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.region_breakdown(read_feed(spark, data_dir))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.status_distribution(_clean(spark, data_dir))


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.tier_distribution(_clean(spark, data_dir))


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.layer_row_counts(read_feed(spark, data_dir))


def metric_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.metric_preview(_clean(spark, data_dir))


def metric_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.metric_audit(_clean(spark, data_dir))


def store_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.store_kpi_summary(_kpi(spark, data_dir))


def exception_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.exception_distribution(_exceptions(spark, data_dir))


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.category_summary(_trends(spark, data_dir))


def store_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the store dimension and return it."""
    return Lake(spark).publish(stores.store_history(_clean(spark, data_dir)), CLEAN, "store_history")


def store_region_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.store_region_changes(_clean(spark, data_dir))


# ---------------------------------------------------------------- reports


def top_store_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_store_months(_kpi(spark, data_dir))


def top_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_exceptions(_exceptions(spark, data_dir))


def top_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_category_growth(_trends(spark, data_dir))


def stores_need_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stores_need_attention(_kpi(spark, data_dir))


def weighted_sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weighted_sell_through(_clean(spark, data_dir))


def overstock_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.overstock_count(_exceptions(spark, data_dir))


def slow_mover_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.slow_mover_count(_exceptions(spark, data_dir))


def stockout_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stockout_count(_exceptions(spark, data_dir))


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.executive_summary(_kpi(spark, data_dir))


def store_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.store_ranking(_kpi(spark, data_dir))


def allocation_action_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.allocation_action_list(_exceptions(spark, data_dir))


def category_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_momentum(_trends(spark, data_dir))


def declining_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir)
    return reports.declining_stores(kpis.store_kpi(clean), kpis.category_trends(clean))


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_region(_kpi(spark, data_dir))


def revenue_vs_sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_vs_sell_through(_kpi(spark, data_dir))


def store_allocation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.store_allocation_ranking(_exceptions(spark, data_dir))


def top_priority_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_priority_stores(_exceptions(spark, data_dir))


def category_week_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_week_heatmap(_clean(spark, data_dir))


def category_week_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_week_matrix(_clean(spark, data_dir))


def promo_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.promo_lift(_trends(spark, data_dir))


def allocation_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.allocation_diagnosis(_clean(spark, data_dir))


def reallocation_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reallocation_candidates(kpis.inventory_exceptions(_clean(spark, data_dir), keep_means=True))


def lowest_sell_through_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.lowest_sell_through_stores(_clean(spark, data_dir))


def declining_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.declining_categories(reports.category_momentum(_trends(spark, data_dir)))


def actual_vs_forecast_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.actual_vs_forecast_by_category(_trends(spark, data_dir))


def stores_with_overstock(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stores_with_overstock(_clean(spark, data_dir))


def days_of_supply_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.days_of_supply_by_region(_kpi(spark, data_dir))


def dashboard_slicer_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return slicers.slicer_measures(_clean(spark, data_dir))


def stock_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units to move between stores, from the latest delivered figures."""
    return transfers.stock_transfers(_latest_clean(spark, data_dir))


def stockout_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.stockout_losses(_latest_clean(spark, data_dir))


def replenishment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.replenishment(_latest_clean(spark, data_dir))


def assortment_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    return assortment.assortment_abc(_clean(spark, data_dir))


def price_response_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.price_response(_clean(spark, data_dir))


def forecast_accuracy_by_store_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.forecast_accuracy_by_store_month(_clean(spark, data_dir))


# ---------------------------------------------------------------- sketches and models


def approx_products_per_store_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_products_per_store_month(_clean(spark, data_dir))


def sell_through_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.sell_through_quantiles(_clean(spark, data_dir))


def top_products_by_units_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.top_products_by_units(_clean(spark, data_dir))


def smoothed_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.smoothed_weekly_demand(_clean(spark, data_dir))


def demand_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.demand_forecast_model(_clean(spark, data_dir))


__all__ = [
    name
    for name, obj in list(globals().items())
    if callable(obj) and getattr(obj, "__module__", None) == __name__ and not name.startswith("_")
]
