"""OTIF, lead-time, quantity and backlog breakdowns of each loaded drop.

All of them aggregate lines per (drop, group) with built-in aggregates, which
Spark combines map-side before the shuffle, so a hot customer, product or
account costs no more than any other.  Where a breakdown needs another table
(the e-mail's send date, the target rows) the lines are aggregated first and
the small result is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from otifkit.functions.dates import days_between, parse_dmy, utc_date, week_start
from otifkit.functions.flags import is_true
from otifkit.functions.numbers import count_when, dec, dec_percent, round6, safe_percent
from otifkit.functions.text import blank_to_null
from otifkit.operators.latest_lines import latest_lines
from otifkit.operators.ordering import sequence_number
from otifkit.operators.star import Star


def _otif_aggs():
    return [F.count(F.lit(1)).alias("n_lines"), count_when(is_true("on_time_in_full")).alias("n_otif")]


def otif_by_state(star: Star) -> DataFrame:
    """Per drop and ship-to state as written (null its own group): customers, lines, OTIF%."""
    per_customer = (
        star.lines.where(F.col("customer_id").isNotNull())
        .groupBy("drop_id", "customer_id")
        .agg(F.any_value("state").alias("state"), *_otif_aggs())
    )
    per_state = per_customer.groupBy("drop_id", "state").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.sum("n_lines").cast("long").alias("n_lines"),
        F.sum("n_otif").cast("long").alias("n_otif"),
    )
    return per_state.select(
        "drop_id", "state", "n_customers", "n_lines", safe_percent(F.col("n_otif"), F.col("n_lines")).alias("otif_pct")
    )


def otif_by_category(star: Star) -> DataFrame:
    """Per drop and product category as written (null its own group): products, lines, OTIF%."""
    per_product = (
        star.lines.where(F.col("product_id").isNotNull())
        .groupBy("drop_id", "product_id")
        .agg(F.any_value("category").alias("category"), *_otif_aggs())
    )
    per_cat = per_product.groupBy("drop_id", "category").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.sum("n_lines").cast("long").alias("n_lines"),
        F.sum("n_otif").cast("long").alias("n_otif"),
    )
    return per_cat.select(
        "drop_id", "category", "n_products", "n_lines", safe_percent(F.col("n_otif"), F.col("n_lines")).alias("otif_pct")
    )


def otif_by_account(star: Star) -> DataFrame:
    """OTIF per parent account: the line's group code when given, else its own customer id."""
    account = F.coalesce(blank_to_null("customer_id_agg"), F.col("customer_id"))
    lines = star.lines.withColumn("account_id", account).where(F.col("account_id").isNotNull())
    per = lines.groupBy("drop_id", "account_id").agg(
        F.count_distinct("customer_id").alias("n_customers"), *_otif_aggs()
    )
    return per.select(
        "drop_id", "account_id", "n_customers", "n_lines", safe_percent(F.col("n_otif"), F.col("n_lines")).alias("otif_pct")
    )


def weekly_otif_trend(star: Star) -> DataFrame:
    """Per drop, customer and week (Monday) of agreed delivery: lines, deliveries, OTIF%."""
    f = star.fact.where(F.col("customer_id").isNotNull() & F.col("agreed_delivery_date").isNotNull())
    per = f.groupBy("drop_id", "customer_id", week_start("agreed_delivery_date").alias("week_start")).agg(
        *_otif_aggs(), F.count("actual_delivery_date").alias("n_delivered")
    )
    return per.select(
        "drop_id", "customer_id", "week_start", "n_lines", "n_delivered",
        safe_percent(F.col("n_otif"), F.col("n_lines")).alias("otif_pct"),
    )


def lead_time_by_product(star: Star) -> DataFrame:
    """Order-to-delivery days per drop and product: count, exact mean, min, max, negatives."""
    lead = days_between("actual_delivery_date", "order_placement_date")
    f = star.fact.where(F.col("product_id").isNotNull()).withColumn("lead", lead).where(F.col("lead").isNotNull())
    per = f.groupBy("drop_id", "product_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("lead").alias("total"),
        F.min("lead").cast("int").alias("min_lead_days"),
        F.max("lead").cast("int").alias("max_lead_days"),
        count_when(F.col("lead") < 0).alias("n_negative"),
    )
    mean = round6(F.col("total").cast("decimal(38,0)") / F.col("n_lines").cast("decimal(20,0)"))
    return per.select("drop_id", "product_id", "n_lines", mean.alias("avg_lead_days"), "min_lead_days", "max_lead_days", "n_negative")


def late_days_distribution(star: Star) -> DataFrame:
    """Delivered lines per drop by days early (negative) or late against the agreed date."""
    f = star.fact.withColumn("days_late", days_between("actual_delivery_date", "agreed_delivery_date").cast("int"))
    return (
        f.where(F.col("days_late").isNotNull())
        .groupBy("drop_id", "days_late")
        .agg(F.count(F.lit(1)).alias("n_lines"), count_when(is_true("on_time_in_full")).alias("n_otif_true"))
    )


BACKLOG_BUCKETS = ["not_due", "1-7", "8-30", "31-90", "over_90", "no_agreed_date"]


def _age_bucket(age: Column) -> Column:
    """The bucket of a number of days since the agreed date; null is a line without one."""
    return (
        F.when(age.isNull(), F.lit("no_agreed_date"))
        .when(age <= 0, F.lit("not_due"))
        .when(age <= 7, F.lit("1-7"))
        .when(age <= 30, F.lit("8-30"))
        .when(age <= 90, F.lit("31-90"))
        .otherwise(F.lit("over_90"))
    )


def backlog_aging(star: Star, inbox: DataFrame) -> DataFrame:
    """Open lines per drop aged against their agreed date as of the drop's send date.

    Open lines are first counted per (drop, agreed date), so only one row per
    distinct agreed date meets the e-mail table.
    """
    open_lines = star.fact.where(F.col("actual_delivery_date").isNull())
    per_date = open_lines.groupBy("drop_id", "agreed_delivery_date").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("order_qty").alias("open_qty")
    )
    as_of = inbox.select("drop_id", utc_date("sent_at").alias("as_of"))
    age = days_between("as_of", "agreed_delivery_date")
    aged = per_date.join(as_of, "drop_id", "left").withColumn("bucket", _age_bucket(age))
    return aged.groupBy("drop_id", "bucket").agg(
        F.sum("n_lines").cast("long").alias("n_lines"), dec(F.sum("open_qty")).alias("open_qty")
    )


def open_backlog_by_customer(star: Star, inbox: DataFrame) -> DataFrame:
    """Open lines of each customer by age against their agreed date, as of the drop's send date."""
    open_lines = star.lines.where(F.col("customer_id").isNotNull() & parse_dmy("actual_delivery_date").isNull())
    per_date = open_lines.groupBy("drop_id", "customer_id", parse_dmy("agreed_delivery_date").alias("agreed")).agg(
        F.any_value("customer_name").alias("customer_name"), F.count(F.lit(1)).alias("n_lines"), F.sum("order_qty").alias("open_qty")
    )
    aged = per_date.join(inbox.select("drop_id", utc_date("sent_at").alias("as_of")), "drop_id", "left")
    return aged.groupBy("drop_id", "customer_id", _age_bucket(days_between("as_of", "agreed")).alias("bucket")).agg(
        F.any_value("customer_name").alias("customer_name"), F.sum("n_lines").alias("n_lines"),
        dec(F.sum("open_qty")).alias("open_qty"), F.min("agreed").alias("oldest_agreed_date"),
    )


def time_to_delivery_curve(star: Star, inbox: DataFrame) -> DataFrame:
    """Per category, the share of lines still open each number of days after ordering (Kaplan-Meier).

    An open line counts as at risk up to its last report, since it is known to have waited that long.
    Lines are summed by category and day first; the windows run over one row for each day.
    """
    latest = latest_lines(star, inbox, ["category", "order_placement_date", "actual_delivery_date"])
    actual = parse_dmy("actual_delivery_date")
    day = days_between(F.coalesce(actual, utc_date("as_of.sent_at")), parse_dmy("order_placement_date"))
    days = latest.where("category IS NOT NULL").groupBy("category", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(actual.isNotNull()).alias("n_delivered")
    ).where("day >= 0")
    later = Window.partitionBy("category").orderBy(F.col("day").desc())
    at_risk = days.withColumn("n_at_risk", F.sum("n").over(later)).where("n_delivered > 0")
    so_far = Window.partitionBy("category").orderBy("day")
    still_open = F.product(1 - F.col("n_delivered") / F.col("n_at_risk")).over(so_far)
    return at_risk.select("category", "day", "n_at_risk", "n_delivered", still_open.alias("share_open"))


def quantity_fill_rate(star: Star) -> DataFrame:
    """Quantity-weighted fill rate of delivered lines per drop and customer.

    Over-delivery counts only up to the ordered amount and a negative delivery
    counts as nothing.
    """
    f = star.fact.where(
        F.col("customer_id").isNotNull()
        & F.col("actual_delivery_date").isNotNull()
        & F.col("order_qty").isNotNull()
        & F.col("delivery_qty").isNotNull()
        & (F.col("order_qty") > 0)
    )
    filled = F.least(F.greatest(F.col("delivery_qty"), F.lit(0).cast("decimal(24,6)")), F.col("order_qty"))
    per = f.groupBy("drop_id", "customer_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("order_qty").alias("ordered"), F.sum(filled).alias("filled")
    )
    return per.select(
        "drop_id", "customer_id", "n_lines", dec("ordered").alias("ordered_qty"), dec("filled").alias("filled_qty"),
        dec_percent(F.col("filled"), F.col("ordered")).alias("fill_rate_pct"),
    )


def over_delivery_value(star: Star) -> DataFrame:
    """Quantity and value delivered beyond the order, per drop and product."""
    over = star.lines.where(F.col("product_id").isNotNull() & (F.col("delivery_qty") > F.col("order_qty")))
    per = over.groupBy("drop_id", "product_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.col("delivery_qty") - F.col("order_qty")).alias("excess"),
        F.any_value("price_usd").alias("price"),
    )
    return per.select(
        "drop_id", "product_id", "n_lines", dec("excess").alias("excess_qty"),
        round6(F.col("excess").cast("decimal(38,6)") * F.col("price")).alias("excess_value"),
    )


def short_shipment_value(star: Star) -> DataFrame:
    """Quantity and value still missing on delivered short lines, per drop and customer."""
    f = star.lines.withColumn("actual", parse_dmy("actual_delivery_date")).where(
        F.col("customer_id").isNotNull()
        & F.col("actual").isNotNull()
        & (F.col("delivery_qty") >= 0)
        & (F.col("delivery_qty") < F.col("order_qty"))
    )
    missing = F.col("order_qty") - F.col("delivery_qty")
    whole = F.floor(missing).cast("decimal(18,0)")
    priced = F.col("product_id").isNotNull() & F.col("price_usd").isNotNull()
    per = f.groupBy("drop_id", "customer_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(missing).alias("short"),
        # Whole units and the rest apart, so that products of the largest quantities and prices stay exact.
        F.sum(F.when(priced, whole * F.col("price_usd"))).alias("whole_value"),
        F.sum(F.when(priced, (missing - whole).cast("decimal(7,6)") * F.col("price_usd"))).alias("rest_value"),
        count_when(priced).alias("n_priced"),
    )
    return per.select(
        "drop_id", "customer_id", "n_lines", dec("short").alias("short_qty"), dec(F.col("whole_value") + F.round("rest_value", 6)).alias("short_value"),
        "n_priced",
    )


def target_fanout_audit(star: Star) -> DataFrame:
    """Customers holding two or more target rows, and how far they fan out."""
    targets = star.targets.groupBy("drop_id", "customer_id").agg(
        F.count(F.lit(1)).alias("n_target_rows"),
        F.count_distinct(F.struct(F.col("otif_target"))).alias("n_otif_targets"),
    ).where(F.col("n_target_rows") >= 2)
    lines = (
        star.lines.where(F.col("customer_id").isNotNull())
        .groupBy("drop_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    return targets.join(lines, ["drop_id", "customer_id"]).select(
        "drop_id", "customer_id", "n_target_rows", "n_otif_targets", "n_lines",
        (F.col("n_lines") * F.col("n_target_rows")).alias("n_pairings"),
    )


def service_targets_attainment(star: Star) -> DataFrame:
    """Each customer's three line-level rates against each of its target rows."""
    per = (
        star.lines.where(F.col("customer_id").isNotNull())
        .groupBy("drop_id", "customer_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            count_when(is_true("on_time")).alias("n1"),
            count_when(is_true("in_full")).alias("n2"),
            count_when(is_true("on_time_in_full")).alias("n3"),
        )
        .select(
            "drop_id", "customer_id", "n_lines",
            safe_percent(F.col("n1"), F.col("n_lines")).alias("on_time_pct"),
            safe_percent(F.col("n2"), F.col("n_lines")).alias("in_full_pct"),
            safe_percent(F.col("n3"), F.col("n_lines")).alias("otif_pct"),
        )
    )
    joined = per.join(star.targets, ["drop_id", "customer_id"])
    return joined.select(
        "drop_id", "customer_id", "ontime_target", "infull_target", "otif_target",
        "on_time_pct", "in_full_pct", "otif_pct", "n_lines",
        (F.col("on_time_pct") >= F.col("ontime_target")).alias("met_on_time"),
        (F.col("in_full_pct") >= F.col("infull_target")).alias("met_in_full"),
        (F.col("otif_pct") >= F.col("otif_target")).alias("met_otif"),
    )


def customer_failure_pareto(star: Star, share: float = 80) -> DataFrame:
    """The fewest customers, worst first, that account for ``share``% of failed OTIF lines.

    Customers are ranked by failed lines (descending) then id.  No window runs
    over a drop's customers: a range-partitioned sequence numbers all
    (drop, customer) rows in rank order, and the running total of a customer
    is the failures of every customer with a larger count (from a per-drop
    histogram of counts, whose size is bounded by the number of distinct
    counts) plus its own count times its position among customers with the
    same count.
    """
    failed = star.lines.where(F.col("customer_id").isNotNull() & (F.col("on_time_in_full") == F.lit(False)))
    per = failed.groupBy("drop_id", "customer_id").agg(F.count(F.lit(1)).alias("n_failed"))
    seq = sequence_number(per.withColumn("_neg", -F.col("n_failed")), ["drop_id", "_neg", "customer_id"], "_seq")
    buckets = seq.groupBy("drop_id", "n_failed").agg(
        F.min("_seq").alias("_bucket_start"), F.count(F.lit(1)).alias("_c")
    )
    larger = Window.partitionBy("drop_id").orderBy(F.col("n_failed").desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("drop_id")
    hist = buckets.select(
        "drop_id", "n_failed", "_bucket_start",
        F.coalesce(F.sum(F.col("n_failed") * F.col("_c")).over(larger), F.lit(0)).alias("_above"),
        F.sum(F.col("n_failed") * F.col("_c")).over(whole).alias("_total"),
        F.min("_bucket_start").over(whole).alias("_drop_start"),
    )
    ranked = seq.join(hist, ["drop_id", "n_failed"]).select(
        "drop_id", "customer_id", "n_failed", "_total",
        (F.col("_seq") - F.col("_drop_start") + 1).cast("int").alias("rank"),
        (F.col("_above") + F.col("n_failed") * (F.col("_seq") - F.col("_bucket_start") + 1)).alias("_cum"),
    )
    prev_share = safe_percent(F.col("_cum") - F.col("n_failed"), F.col("_total"))
    return ranked.where((F.col("rank") == 1) | (prev_share < F.lit(share))).select(
        "drop_id", "rank", "customer_id", "n_failed", safe_percent(F.col("_cum"), F.col("_total")).alias("cum_share_pct")
    )


FAILURE_CAUSES = ["open", "late_and_short", "late", "short", "flag_only"]


def otif_failure_causes(star: Star) -> DataFrame:
    """Why lines missed OTIF: per loaded drop, lines whose supplied OTIF flag is not true, by cause.

    Causes, first that applies: ``open`` (no actual delivery date),
    ``late_and_short`` (delivered after the agreed date and below the ordered
    quantity), ``late``, ``short``, and ``flag_only`` (dates and quantities do
    not show a miss, or cannot tell).  Shares are of the drop's missed lines.
    """
    f = star.fact.where(~is_true("on_time_in_full"))
    late = F.coalesce(F.col("actual_delivery_date") > F.col("agreed_delivery_date"), F.lit(False))
    short = F.coalesce(F.col("delivery_qty") < F.col("order_qty"), F.lit(False))
    cause = (
        F.when(F.col("actual_delivery_date").isNull(), F.lit("open"))
        .when(late & short, F.lit("late_and_short"))
        .when(late, F.lit("late"))
        .when(short, F.lit("short"))
        .otherwise(F.lit("flag_only"))
    )
    per = f.withColumn("cause", cause).groupBy("drop_id", "cause").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("customer_id").alias("n_customers")
    )
    total = Window.partitionBy("drop_id")
    return per.select(
        "drop_id", "cause", "n_lines",
        safe_percent(F.col("n_lines"), F.sum("n_lines").over(total)).alias("share_pct"), "n_customers",
    )
