"""Per-entity OTIF figures and the worst-k rankings of each drop.

Lines are aggregated per (drop, entity) before anything is joined, so a hot
customer or product is collapsed map-side and no join sees it line by line.
In a loaded drop each key has one dimension row, so the entity's name is one
more grouping key of its own lines and no dimension join is needed.

Rankings keep the k lowest rows per drop with ``row_number() <= k``; Spark
plans that as a per-group limit ahead of the shuffle, so each drop ships at
most k candidates per task.  Ties are broken by id (code point order, which is
Spark's byte order for UTF-8) and then line count, so ranks are reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from otifkit.functions.flags import is_true
from otifkit.functions.numbers import count_when, dec, round6, safe_percent
from otifkit.operators.ordering import top_k_per_group
from otifkit.operators.star import Star
from otifkit.session import shared_dir

CUSTOMER_NOTE = "OTIF% (lower is worse)"
PRODUCT_NOTE = "OTIF% (lower is worse)"
GAP_NOTE = "Actual OTIF% - Target OTIF% (more negative = worse)"

RANKING_COLUMNS = ["drop_id", "insight_type", "rank", "entity_id", "entity_name", "value", "n_lines", "notes"]


def _otif_counts(lines: DataFrame, keys: list[str], carry: list[str]) -> DataFrame:
    return lines.groupBy("drop_id", *keys, *carry).agg(
        F.count(F.lit(1)).alias("n_lines"),
        count_when(is_true("on_time_in_full")).alias("n_otif"),
    )


def customer_counts(star: Star) -> DataFrame:
    """Per drop and customer: name, lines, OTIF-true lines."""
    if star.customer_counts is not None:
        return star.customer_counts
    lines = star.lines.where(F.col("customer_id").isNotNull())
    return _otif_counts(lines, ["customer_id"], ["customer_name"])


def product_counts(star: Star) -> DataFrame:
    """Per drop and product: name, category, price, lines, OTIF-true lines."""
    if star.product_counts is not None:
        return star.product_counts
    lines = star.lines.where(F.col("product_id").isNotNull())
    return _otif_counts(lines, ["product_id"], ["product_name", "category", "price_usd"])


def otif_by_customer(star: Star) -> DataFrame:
    c = customer_counts(star)
    return c.select(
        "drop_id", "customer_id", "customer_name",
        safe_percent(F.col("n_otif"), F.col("n_lines")).alias("otif_pct"),
        "n_lines",
    )


def otif_by_product(star: Star) -> DataFrame:
    p = product_counts(star)
    return p.select(
        "drop_id", "product_id", "product_name",
        safe_percent(F.col("n_otif"), F.col("n_lines")).alias("otif_pct"),
        "n_lines",
    )


def _paired(star: Star) -> DataFrame:
    """Lines and OTIF lines of each customer and OTIF target, counted once for every target row."""
    counts = customer_counts(star)
    targets = star.targets.select("drop_id", "customer_id", "otif_target")
    paired = counts.join(targets, ["drop_id", "customer_id"], "left")
    return paired.groupBy("drop_id", "customer_id", "customer_name", "otif_target").agg(
        F.sum("n_lines").cast("long").alias("n_lines"),
        F.sum("n_otif").cast("long").alias("n_otif"),
    )


def _paired_where_counted(customers: DataFrame) -> DataFrame:
    """The same from customers that list their target rows, without a shuffle."""
    each = customers.select("*", F.explode(F.array_distinct("targets.otif_target")).alias("otif_target"))
    n_rows = F.size(F.filter("targets.otif_target", lambda t: t.eqNullSafe(F.col("otif_target"))))
    return each.select(
        "drop_id", "customer_id", "customer_name", "otif_target",
        (F.col("n_lines") * n_rows).alias("n_lines"), (F.col("n_otif") * n_rows).alias("n_otif"),
    )


def otif_vs_target(star: Star) -> DataFrame:
    """Actual OTIF per customer against each OTIF target it carries.

    Every line of a customer pairs with every target row of that customer, so
    two target rows with the same OTIF target double the line count and two
    different targets give two rows.  The pairing is done on per-customer
    counts (one row per customer), never on lines.
    """
    grouped = _paired_where_counted(star.customer_counts) if star.customer_counts is not None else _paired(star)
    actual = safe_percent(F.col("n_otif"), F.col("n_lines"))
    target = dec(F.coalesce(F.col("otif_target"), F.lit(0)))
    return grouped.select(
        "drop_id", "customer_id", "customer_name", "otif_target",
        actual.alias("actual_otif_pct"),
        target.alias("target_otif_pct"),
        dec(actual - target).alias("gap"),
        "n_lines",
    )


def worst_customers_otif(star: Star, k: int = 10) -> DataFrame:
    ranked = top_k_per_group(
        otif_by_customer(star), ["drop_id"], [F.col("otif_pct"), F.col("customer_id"), F.col("n_lines")], k
    )
    return ranked.select(
        "drop_id", F.lit("worst_customers_otif").alias("insight_type"), "rank",
        F.col("customer_id").alias("entity_id"), F.col("customer_name").alias("entity_name"),
        F.col("otif_pct").alias("value"), "n_lines", F.lit(CUSTOMER_NOTE).alias("notes"),
    )


def worst_products_otif(star: Star, k: int = 10) -> DataFrame:
    ranked = top_k_per_group(
        otif_by_product(star), ["drop_id"], [F.col("otif_pct"), F.col("product_id"), F.col("n_lines")], k
    )
    return ranked.select(
        "drop_id", F.lit("worst_products_otif").alias("insight_type"), "rank",
        F.col("product_id").alias("entity_id"), F.col("product_name").alias("entity_name"),
        F.col("otif_pct").alias("value"), "n_lines", F.lit(PRODUCT_NOTE).alias("notes"),
    )


def customer_otif_gap_vs_target(star: Star, k: int = 10) -> DataFrame:
    ranked = top_k_per_group(
        otif_vs_target(star),
        ["drop_id"],
        [F.col("gap"), F.col("customer_id"), F.col("n_lines"), F.col("otif_target").asc_nulls_first()],
        k,
    )
    return ranked.select(
        "drop_id", F.lit("customer_otif_gap_vs_target").alias("insight_type"), "rank",
        F.col("customer_id").alias("entity_id"), F.col("customer_name").alias("entity_name"),
        F.col("gap").alias("value"), "n_lines", F.lit(GAP_NOTE).alias("notes"),
    )


def insights_detail(star: Star, k: int = 10) -> DataFrame:
    """The three rankings of each drop in one table."""
    return (
        worst_customers_otif(star, k)
        .unionByName(worst_products_otif(star, k))
        .unionByName(customer_otif_gap_vs_target(star, k))
    )


def worst_products_by_category(star: Star, k: int = 3) -> DataFrame:
    """Per drop and category (null its own group), the k products with the lowest OTIF%."""
    p = product_counts(star).select(
        "drop_id", "category", "product_id", "product_name",
        safe_percent(F.col("n_otif"), F.col("n_lines")).alias("otif_pct"), "n_lines",
    )
    ranked = top_k_per_group(p, ["drop_id", "category"], [F.col("otif_pct"), F.col("product_id"), F.col("n_lines")], k)
    return ranked.select("drop_id", "category", "rank", "product_id", "product_name", "otif_pct", "n_lines")


def reliable_worst_rankings(star: Star, k: int = 10) -> DataFrame:
    """Customers and products whose OTIF is reliably below the drop's average, worst first.

    An entity's share of OTIF lines is drawn to the average, the more so the fewer lines it has
    (empirical Bayes).  How far depends on how much the shares of a drop's entities differ beyond
    what chance explains; where they don't, nobody ranks.
    """
    entity = lambda counts, kind, key: counts.select("drop_id", F.lit(kind).alias("kind"), F.col(key).alias("entity_id"), "n_lines", "n_otif")
    all_entities = entity(customer_counts(star), "customer", "customer_id").union(entity(product_counts(star), "product", "product_id"))
    # The counts are read four times below, so they are stored once.
    shared_dir(all_entities.sparkSession)
    all_entities = all_entities.checkpoint()
    n, share, average = F.col("n_lines").cast("double"), F.col("n_otif") / F.col("n_lines"), F.col("_k") / F.col("_n")
    totals = all_entities.groupBy("drop_id", "kind").agg(
        F.sum("n_otif").alias("_k"), F.sum("n_lines").alias("_n"), F.count(F.lit(1)).alias("_m"), F.sum(n * n).alias("_squares")
    )
    among = all_entities.join(totals, ["drop_id", "kind"])
    apart = among.groupBy("drop_id", "kind").agg(F.sum(n * (share - average) * (share - average)).alias("_apart"))
    others = F.col("_m") - 1
    beyond_chance = F.try_divide(F.col("_apart"), average * (1 - average)) - others
    spread = F.try_divide(beyond_chance, F.col("_n") - F.col("_squares") / F.col("_n") - others)
    spread = F.least(F.greatest(F.coalesce(spread, F.lit(0.0)), F.lit(0.0)), F.lit(1.0))
    drawn = average + (share - average) * n * F.col("spread") / (1 + (n - 1) * F.col("spread"))
    below = F.col("n_otif").cast("decimal(19,0)") * F.col("_n") < F.col("_k").cast("decimal(19,0)") * F.col("n_lines")
    judged = among.join(apart, ["drop_id", "kind"]).withColumn("spread", spread).where(below & (F.col("spread") > 0))
    judged = judged.withColumn("adjusted_pct", round6(100 * drawn))
    ranked = top_k_per_group(judged, ["drop_id", "kind"], [F.col("adjusted_pct"), F.col("entity_id")], k)
    return ranked.select("drop_id", "kind", "rank", "entity_id", "n_lines", safe_percent("n_otif", "n_lines").alias("otif_pct"), "adjusted_pct")
