"""Service targets over time: their history, and OTIF against the target in force when a line was ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from otifkit.functions.dates import parse_dmy, utc_date
from otifkit.functions.flags import is_true
from otifkit.functions.numbers import count_when, dec, safe_percent
from otifkit.operators.star import Star

TARGETS = ["ontime_target", "infull_target", "otif_target"]


def target_in_force(orders: DataFrame, holders: DataFrame) -> DataFrame:
    """An as-of join: for each (customer_id, placed), the latest drop that was sent by then and holds the customer.

    ``holders`` has customer_id, sent_at and drop_id.  Both sides pass one window over a customer's
    days, in which the order rows pick up the greatest (sent_at, drop_id) so far.  Sides are distinct
    days and drops of a customer, however many lines it has.
    """
    key = F.struct("sent_at", "drop_id")
    sent = holders.select("customer_id", utc_date("sent_at").alias("day"), key.alias("key"), F.lit(False).alias("order"))
    placed = orders.select("customer_id", F.col("placed").alias("day")).distinct().select(
        "customer_id", "day", F.lit(None).cast(sent.schema["key"].dataType).alias("key"), F.lit(True).alias("order")
    )
    until = Window.partitionBy("customer_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = sent.union(placed).select("customer_id", F.col("day").alias("placed"), "order", F.max("key").over(until).alias("key"))
    return found.where("order").select("customer_id", "placed", F.col("key.drop_id").alias("target_drop_id"))


def otif_vs_target_at_order(star: Star, inbox: DataFrame) -> DataFrame:
    """OTIF per loaded drop and customer against each target that was in force when the lines were ordered."""
    counts = star.lines.select("drop_id", "customer_id", "customer_name", parse_dmy("order_placement_date").alias("placed"), "on_time_in_full").where(
        "customer_id IS NOT NULL AND placed IS NOT NULL"
    ).groupBy("drop_id", "customer_id", "placed").agg(
        F.any_value("customer_name").alias("customer_name"), F.count(F.lit(1)).alias("n"), count_when(is_true("on_time_in_full")).alias("k")
    )
    targets = star.targets
    holders = targets.select("drop_id", "customer_id").distinct().join(inbox.select("drop_id", "sent_at"), "drop_id")
    judged = counts.join(target_in_force(counts, holders), ["customer_id", "placed"]).join(
        targets.select(F.col("drop_id").alias("target_drop_id"), "customer_id", "otif_target"), ["target_drop_id", "customer_id"], "left"
    )
    sums = judged.groupBy("drop_id", "customer_id", "otif_target").agg(
        F.any_value("customer_name").alias("customer_name"), F.sum("n").alias("n_lines"), F.sum("k").alias("k")
    )
    actual, target = safe_percent("k", "n_lines"), dec(F.coalesce("otif_target", F.lit(0)))
    return sums.select(
        "drop_id", "customer_id", "customer_name", "otif_target", actual.alias("actual_otif_pct"),
        target.alias("target_otif_pct"), dec(actual - target).alias("gap"), "n_lines",
    )


def target_change_history(star: Star, inbox: DataFrame) -> DataFrame:
    """Versions of each customer's set of targets across loaded drops in as-of order, a row for each target of a version."""
    sets = star.targets.groupBy("drop_id", "customer_id").agg(F.array_sort(F.collect_set(F.struct(*TARGETS))).alias("targets"))
    sets = sets.join(inbox.select("drop_id", "sent_at"), "drop_id", "left")
    in_order = Window.partitionBy("customer_id").orderBy("sent_at", "drop_id")
    starts = sets.withColumn("earlier", F.lag("targets").over(in_order)).where("NOT targets <=> earlier")
    versions = starts.select(
        "customer_id", "targets", F.row_number().over(in_order).alias("version"),
        F.col("sent_at").alias("valid_from"), F.lead("sent_at").over(in_order).alias("valid_to"), F.col("drop_id").alias("first_drop_id"),
    )
    return versions.select("*", F.explode("targets").alias("target")).select(
        "customer_id", "version", "target.*", "valid_from", "valid_to", "first_drop_id"
    )
