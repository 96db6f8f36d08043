"""Named jobs over a folder of input tables.

Each function takes a session and the folder holding the ``<table>.parquet``
inputs and returns the job's result as a lazy DataFrame, computed for every
drop in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from otifkit.operators import (
    approx, audits, breakdowns, corrections, figures, history, hotspots, identity, itemsets, metrics, rankings, shifts, star, targets,
)
from otifkit.plans import runs, stores
from otifkit.session import new_work_dir
from otifkit.sources import  tables
from otifkit.sources.staging import ingest_row_cap as _row_cap
from otifkit.sources.staging import staged_lines


def loaded_star(spark: SparkSession, folder: str) -> star.Star:
    """Validate every drop of the staged lines and keep those that load."""
    return star.build_star(tables.order_lines_raw(spark, folder))


def _stored(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """Write a job's result to its table in a new warehouse and read it back."""
    return runs.Warehouse(spark, new_work_dir(spark, table)).write_batch(table, rows, runs.Batch()).select(*rows.columns)


# --- star schema -----------------------------------------------------------


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_customers(staged_lines(tables.order_lines_raw(spark, folder)))


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_products(staged_lines(tables.order_lines_raw(spark, folder)))


def dim_targets_orders(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_targets_orders(staged_lines(tables.order_lines_raw(spark, folder)))


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return star.key_violations(staged_lines(tables.order_lines_raw(spark, folder)))


def star_schema_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five star tables of every drop that loads; returns each drop's outcome and table sizes."""
    wh = runs.Warehouse(spark, new_work_dir(spark, "star_schema_load"))
    return runs.load_star(wh, tables.order_lines_raw(spark, folder), runs.Batch(), copies=True)[0].status


def fact_order_line(spark: SparkSession, folder: str) -> DataFrame:
    return loaded_star(spark, folder).fact


def fact_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    return loaded_star(spark, folder).orders


def ingest_row_cap(spark: SparkSession, folder: str, n: int | None = None) -> DataFrame:
    return _row_cap(tables.order_lines_raw(spark, folder), n)


# --- metrics -----------------------------------------------------------------


def qc_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, "qc_summary", metrics.qc_summary(loaded_star(spark, folder)))


def insights_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, "insights_summary", metrics.insights_summary(loaded_star(spark, folder)))


def order_level_otif_rate(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.order_level_otif_rate(loaded_star(spark, folder))


def derived_service_flags(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.derived_service_flags(loaded_star(spark, folder))


def kpi_rates_derived_flags(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.kpi_rates_derived_flags(loaded_star(spark, folder))


def flag_consistency_audit(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.flag_consistency_audit(loaded_star(spark, folder))


# --- rankings ----------------------------------------------------------------


def otif_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.otif_by_customer(loaded_star(spark, folder))


def otif_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.otif_by_product(loaded_star(spark, folder))


def otif_vs_target(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.otif_vs_target(loaded_star(spark, folder))


def worst_customers_otif(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return rankings.worst_customers_otif(loaded_star(spark, folder), k)


def worst_products_otif(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return rankings.worst_products_otif(loaded_star(spark, folder), k)


def customer_otif_gap_vs_target(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return rankings.customer_otif_gap_vs_target(loaded_star(spark, folder), k)


def insights_detail(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return _stored(spark, "insights_detail", rankings.insights_detail(loaded_star(spark, folder), k))


def worst_products_by_category(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return rankings.worst_products_by_category(loaded_star(spark, folder), k)


# --- report ------------------------------------------------------------------


# --- breakdowns --------------------------------------------------------------


def otif_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.otif_by_state(loaded_star(spark, folder))


def otif_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.otif_by_category(loaded_star(spark, folder))


def otif_by_account(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.otif_by_account(loaded_star(spark, folder))


def weekly_otif_trend(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.weekly_otif_trend(loaded_star(spark, folder))


def lead_time_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.lead_time_by_product(loaded_star(spark, folder))


def late_days_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.late_days_distribution(loaded_star(spark, folder))


def backlog_aging(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.backlog_aging(loaded_star(spark, folder), tables.inbox_drops(spark, folder))


def quantity_fill_rate(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.quantity_fill_rate(loaded_star(spark, folder))


def over_delivery_value(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.over_delivery_value(loaded_star(spark, folder))


def short_shipment_value(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.short_shipment_value(loaded_star(spark, folder))


def target_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.target_fanout_audit(loaded_star(spark, folder))


def service_targets_attainment(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.service_targets_attainment(loaded_star(spark, folder))


def customer_failure_pareto(spark: SparkSession, folder: str, share: float = 80) -> DataFrame:
    return breakdowns.customer_failure_pareto(loaded_star(spark, folder), share)


# --- audits ------------------------------------------------------------------


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    return staged_lines(tables.order_lines_raw(spark, folder))


def blank_vs_null_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.blank_vs_null_audit(_staged(spark, folder))


def date_parse_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.date_parse_audit(_staged(spark, folder))


def invalid_lines_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, "line_quarantine", audits.invalid_lines_quarantine(_staged(spark, folder)))


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_lines(_staged(spark, folder))


def resent_drop_detection(spark: SparkSession, folder: str) -> DataFrame:
    return audits.resent_drop_detection(_staged(spark, folder), tables.inbox_drops(spark, folder))


def customer_id_variants(spark: SparkSession, folder: str) -> DataFrame:
    return audits.customer_id_variants(_staged(spark, folder))


def drop_volume_profile(spark: SparkSession, folder: str) -> DataFrame:
    return audits.drop_volume_profile(
        tables.inbox_drops(spark, folder), tables.order_lines_raw(spark, folder), tables.csv_lines(spark, folder)
    )


# --- history -----------------------------------------------------------------


def customer_scd2_history(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded drops merged into a new customer history store."""
    root = new_work_dir(spark, "customer_scd2_history")
    return stores.apply_customer_history(spark, root, loaded_star(spark, folder), tables.inbox_drops(spark, folder))


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.product_price_history(loaded_star(spark, folder), tables.inbox_drops(spark, folder))


def customer_dim_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded drops upserted into a new customer store."""
    root = new_work_dir(spark, "customer_dim_merge")
    return stores.apply_customer_drops(spark, root, loaded_star(spark, folder), tables.inbox_drops(spark, folder))


def order_line_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded drops merged into a new line-state store."""
    root = new_work_dir(spark, "order_line_latest_state")
    return stores.apply_line_state(spark, root, loaded_star(spark, folder), tables.inbox_drops(spark, folder))


def cross_drop_customer_trend(spark: SparkSession, folder: str) -> DataFrame:
    return history.cross_drop_customer_trend(loaded_star(spark, folder), tables.inbox_drops(spark, folder))


def drop_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    return history.drop_change_summary(loaded_star(spark, folder), tables.inbox_drops(spark, folder))


# --- raw CSV -------------------------------------------------------------------


# --- runs ------------------------------------------------------------------------


def _inputs(spark: SparkSession, folder: str):
    return (
        tables.inbox_drops(spark, folder),
        tables.order_lines_raw(spark, folder),
        tables.csv_lines(spark, folder),
        tables.header_aliases(spark, folder),
    )


def _process_all(spark: SparkSession, folder: str, purpose: str):
    wh = runs.Warehouse(spark, new_work_dir(spark, purpose))
    inbox, raw, csv, aliases = _inputs(spark, folder)
    summary = runs.process_runs(wh, runs.matching_runs(inbox), raw, csv, aliases)
    return wh, summary


def staging_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the staging table with the last run's lines."""
    wh = runs.Warehouse(spark, new_work_dir(spark, "staging_replace"))
    return wh.replace_staging(runs.staging_replace(tables.inbox_drops(spark, folder), tables.order_lines_raw(spark, folder)))


def otif_report_run(spark: SparkSession, folder: str) -> DataFrame:
    _, summary = _process_all(spark, folder, "otif_report_run")
    return summary


def publish_run(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = _process_all(spark, folder, "publish_run")
    return wh.runs().select("drop_id", "arrival_seq", "status", "is_current")


def one_report_per_run(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = _process_all(spark, folder, "one_report_per_run")
    return wh.read_published("reports", current_only=False).select("drop_id", "run_ts", "data_text")


def restart_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    wh = runs.Warehouse(spark, new_work_dir(spark, "restart_after_stop"))
    inbox_df, raw, csv, aliases = _inputs(spark, folder)
    return runs.resume(wh, inbox_df, raw, csv, aliases, tables.run_log(spark, folder))


# --- streams ---------------------------------------------------------------------------


# --- approximate answers -----------------------------------------------------------------


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_customers(tables.order_lines_raw(spark, folder))


def approx_lead_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_lead_time_quantiles(loaded_star(spark, folder))


def approx_top_failing_products(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return approx.approx_top_failing_products(loaded_star(spark, folder), k)


def sampled_otif_estimate(spark: SparkSession, folder: str, fraction: float = 0.01) -> DataFrame:
    return approx.sampled_otif_estimate(tables.order_lines_raw(spark, folder), fraction)


# --- models and identity ------------------------------------------------------------------


def customer_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    return identity.customer_identity_resolution(_staged(spark, folder))


def otif_failure_causes(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.otif_failure_causes(loaded_star(spark, folder))


# --- corrections and the record to date ------------------------------------------------------


def _all_mail(spark: SparkSession, folder: str) -> DataFrame:
    """The e-mails of both mailboxes."""
    return tables.inbox_drops(spark, folder).unionByName(tables.correction_drops(spark, folder))


def _all_staged(spark: SparkSession, folder: str) -> DataFrame:
    """The staged lines of first extracts and of corrected ones."""
    return tables.order_lines_raw(spark, folder).unionByName(tables.correction_lines(spark, folder))


def drop_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    mail = _all_mail(spark, folder)
    # Drops that cannot replace one another need no load check.
    drops = F.broadcast(corrections.resent_files(mail).select("drop_id"))
    return corrections.drop_reconciliation(star.build_star(_all_staged(spark, folder).join(drops, "drop_id", "left_semi")), mail)


# --- diagnosis ---------------------------------------------------------------------------------


def otif_failure_hotspots(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return hotspots.otif_failure_hotspots(loaded_star(spark, folder), k)


def otif_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return shifts.otif_change_drivers(loaded_star(spark, folder), tables.inbox_drops(spark, folder))


def otif_change_points(spark: SparkSession, folder: str) -> DataFrame:
    return shifts.otif_change_points(loaded_star(spark, folder), tables.inbox_drops(spark, folder))


def otif_vs_target_at_order(spark: SparkSession, folder: str) -> DataFrame:
    return targets.otif_vs_target_at_order(loaded_star(spark, folder), tables.inbox_drops(spark, folder))


def target_change_history(spark: SparkSession, folder: str) -> DataFrame:
    return targets.target_change_history(loaded_star(spark, folder), tables.inbox_drops(spark, folder))


def products_failing_together(spark: SparkSession, folder: str, min_orders: int = 5) -> DataFrame:
    return itemsets.products_failing_together(loaded_star(spark, folder), tables.inbox_drops(spark, folder), min_orders)


def reliable_worst_rankings(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return rankings.reliable_worst_rankings(loaded_star(spark, folder), k)


def open_backlog_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.open_backlog_by_customer(loaded_star(spark, folder), tables.inbox_drops(spark, folder))


def time_to_delivery_curve(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.time_to_delivery_curve(loaded_star(spark, folder), tables.inbox_drops(spark, folder))
