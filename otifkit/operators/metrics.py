"""Per-drop data-quality metrics and service-level KPIs.

Each table comes from a single aggregate over the fact (one scan), turned
into long form with ``unpivot``.  Dimension sizes come from the load status,
which already counted them.  Rates weigh every line equally; a null flag is a
miss and stays in the denominator.  Sums over no lines stay null, as SQL's
``SUM(CASE ...)`` does, while row counts are 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from otifkit.functions.flags import derived_in_full, derived_on_time, derived_otif, is_true
from otifkit.functions.numbers import count_when, dec, safe_percent
from otifkit.operators.star import Star

QC_METRICS = [
    "order_lines_count",
    "customers_count",
    "products_count",
    "targets_count",
    "missing_order_date",
    "missing_delivery_date",
    "negative_order_qty",
    "negative_delivery_qty",
    "delivery_gt_order",
    "pct_missing_order_date",
    "pct_missing_delivery_date",
    "otif_true_count",
    "otif_null_count",
]

KPI_METRICS = [
    "on_time_rate_pct",
    "in_full_rate_pct",
    "otif_rate_pct",
    "open_lines_missing_actual_delivery_date",
]

QC_NOTE = "post-load"
KPI_NOTES = {
    "on_time_rate_pct": "line-level",
    "in_full_rate_pct": "line-level",
    "otif_rate_pct": "line-level",
    "open_lines_missing_actual_delivery_date": "likely open/not delivered",
}


def _long(wide: DataFrame, metrics: list[str]) -> DataFrame:
    return wide.select("drop_id", *[dec(m).alias(m) for m in metrics]).unpivot(
        ["drop_id"], metrics, "metric", "value"
    )


def line_figures() -> list[Column]:
    """The line counts behind QC and KPIs, as aggregates over fact rows."""
    return [
        F.count(F.lit(1)).alias("n"),
        count_when(F.col("order_placement_date").isNull()).alias("missing_order_date"),
        count_when(F.col("actual_delivery_date").isNull()).alias("missing_delivery_date"),
        count_when(F.col("order_qty") < 0).alias("negative_order_qty"),
        count_when(F.col("delivery_qty") < 0).alias("negative_delivery_qty"),
        count_when(F.col("delivery_qty") > F.col("order_qty")).alias("delivery_gt_order"),
        count_when(is_true("on_time_in_full")).alias("otif_true_count"),
        count_when(F.col("on_time_in_full").isNull()).alias("otif_null_count"),
        count_when(is_true("on_time")).alias("on_time_true"),
        count_when(is_true("in_full")).alias("in_full_true"),
    ]


def line_counts(fact: DataFrame) -> DataFrame:
    """The per-drop line counts behind QC and KPIs, in one pass over the fact."""
    return fact.groupBy("drop_id").agg(*line_figures())


def qc_summary(star: Star, counts: DataFrame | None = None) -> DataFrame:
    """The thirteen QC metrics per loaded drop, notes 'post-load'."""
    counts = counts if counts is not None else line_counts(star.fact)
    sizes = star.loaded_status.select("drop_id", "n_customers", "n_products", "n_targets")
    wide = sizes.join(counts, "drop_id", "left").select(
        "drop_id",
        F.coalesce(F.col("n"), F.lit(0)).alias("order_lines_count"),
        F.col("n_customers").alias("customers_count"),
        F.col("n_products").alias("products_count"),
        F.col("n_targets").alias("targets_count"),
        "missing_order_date",
        "missing_delivery_date",
        "negative_order_qty",
        "negative_delivery_qty",
        "delivery_gt_order",
        safe_percent(F.col("missing_order_date"), F.col("n")).alias("pct_missing_order_date"),
        safe_percent(F.col("missing_delivery_date"), F.col("n")).alias("pct_missing_delivery_date"),
        "otif_true_count",
        "otif_null_count",
    )
    return _long(wide, QC_METRICS).withColumn("notes", F.lit(QC_NOTE))


def _kpi_notes():
    expr = None
    for metric, note in KPI_NOTES.items():
        expr = (F.when if expr is None else expr.when)(F.col("metric") == F.lit(metric), F.lit(note))
    return expr


def insights_summary(star: Star, counts: DataFrame | None = None) -> DataFrame:
    """Line-level on-time, in-full and OTIF rates and the open-line count per loaded drop."""
    counts = counts if counts is not None else line_counts(star.fact)
    wide = star.drops.join(counts, "drop_id", "left").select(
        "drop_id",
        safe_percent(F.col("on_time_true"), F.col("n")).alias("on_time_rate_pct"),
        safe_percent(F.col("in_full_true"), F.col("n")).alias("in_full_rate_pct"),
        safe_percent(F.col("otif_true_count"), F.col("n")).alias("otif_rate_pct"),
        F.col("missing_delivery_date").alias("open_lines_missing_actual_delivery_date"),
    )
    return _long(wide, KPI_METRICS).withColumn("notes", _kpi_notes())


def order_level_otif_rate(star: Star) -> DataFrame:
    """Share of orders whose rolled-up OTIF flag is true, with the counts behind it."""
    per_drop = star.orders.groupBy("drop_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(F.col("on_time_in_full").eqNullSafe(True)).alias("n_otif_true"),
        F.count_if(F.col("on_time_in_full").eqNullSafe(False)).alias("n_otif_false"),
        F.count_if(F.col("on_time_in_full").isNull()).alias("n_otif_null"),
    )
    return star.drops.join(per_drop, "drop_id", "left").select(
        "drop_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["n_orders", "n_otif_true", "n_otif_false", "n_otif_null"]],
        safe_percent(F.col("n_otif_true"), F.col("n_orders")).alias("order_otif_pct"),
    )


def with_derived_flags(fact: DataFrame) -> DataFrame:
    """Replace the supplied flags by ones derived from dates and quantities."""
    on_time = derived_on_time(F.col("actual_delivery_date"), F.col("agreed_delivery_date"))
    in_full = derived_in_full(F.col("delivery_qty"), F.col("order_qty"))
    return fact.withColumns({"on_time": on_time, "in_full": in_full, "on_time_in_full": derived_otif(on_time, in_full)})


def derived_service_flags(star: Star) -> DataFrame:
    """Each line's on-time, in-full and OTIF flags recomputed with three-valued logic."""
    return with_derived_flags(star.fact).select("drop_id", "row_no", "on_time", "in_full", "on_time_in_full")


def kpi_rates_derived_flags(star: Star) -> DataFrame:
    """The three line-level rates computed from derived flags."""
    f = with_derived_flags(star.fact)
    per_drop = f.groupBy("drop_id").agg(
        F.count(F.lit(1)).alias("n"),
        count_when(is_true("on_time")).alias("t1"),
        count_when(is_true("in_full")).alias("t2"),
        count_when(is_true("on_time_in_full")).alias("t3"),
    )
    wide = star.drops.join(per_drop, "drop_id", "left").select(
        "drop_id",
        safe_percent(F.col("t1"), F.col("n")).alias("on_time_rate_pct"),
        safe_percent(F.col("t2"), F.col("n")).alias("in_full_rate_pct"),
        safe_percent(F.col("t3"), F.col("n")).alias("otif_rate_pct"),
    )
    return _long(wide, KPI_METRICS[:3])


def flag_consistency_audit(star: Star) -> DataFrame:
    """How often each supplied flag agrees with its derived counterpart, per drop."""
    f = star.fact
    on_time = derived_on_time(F.col("actual_delivery_date"), F.col("agreed_delivery_date"))
    in_full = derived_in_full(F.col("delivery_qty"), F.col("order_qty"))
    pairs = {
        "on_time": (F.col("on_time"), on_time),
        "in_full": (F.col("in_full"), in_full),
        "on_time_in_full": (F.col("on_time_in_full"), derived_otif(on_time, in_full)),
    }
    aggs = []
    for name, (s, d) in pairs.items():
        aggs += [
            F.count_if(s.isNotNull() & d.isNotNull() & (s == d)).alias(f"{name}__agree"),
            F.count_if(s.isNotNull() & d.isNotNull() & (s != d)).alias(f"{name}__disagree"),
            F.count_if(s.isNotNull() & d.isNull()).alias(f"{name}__supplied"),
            F.count_if(s.isNull() & d.isNotNull()).alias(f"{name}__derived"),
            F.count_if(s.isNull() & d.isNull()).alias(f"{name}__both"),
        ]
    wide = f.groupBy("drop_id").agg(*aggs)
    stacked = wide.select(
        "drop_id",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("flag"),
                        F.col(f"{name}__agree").alias("n_agree"),
                        F.col(f"{name}__disagree").alias("n_disagree"),
                        F.col(f"{name}__supplied").alias("n_supplied_only"),
                        F.col(f"{name}__derived").alias("n_derived_only"),
                        F.col(f"{name}__both").alias("n_both_null"),
                    )
                    for name in pairs
                ]
            )
        ).alias("r"),
    )
    return stacked.select("drop_id", "r.*")
