"""Approximate answers with stated error bounds: sketches, approximate
quantiles, heavy hitters and a sampled estimate with a confidence interval.

Sketches are built per drop in one pass and merged for the overall figure,
so the whole table is never re-read for the total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from otifkit.functions.dates import days_between
from otifkit.functions.flags import is_true
from otifkit.operators.ordering import top_k_per_group
from otifkit.operators.star import Star, star_schema_load
from otifkit.session import shared_dir

# 2^14 registers: relative standard error about 0.8%, so 5% is over six standard errors.
HLL_LG_K = 14


def _tagged(c: str):
    """Prefix values so the empty string is counted (sketches skip empty strings)."""
    return F.concat(F.lit("v:"), F.col(c))


def approx_distinct_customers(raw: DataFrame) -> DataFrame:
    """Estimated distinct customers, products and orders per drop, plus one overall row (drop_id null)."""
    per = raw.groupBy("drop_id").agg(
        *[F.hll_sketch_agg(_tagged(c), HLL_LG_K).alias(c) for c in ["customer_id", "product_id", "order_id"]]
    )
    shared_dir(raw.sparkSession)
    per = per.checkpoint(eager=True)
    total = per.agg(*[F.hll_union_agg(c).alias(c) for c in ["customer_id", "product_id", "order_id"]]).select(
        F.lit(None).cast("long").alias("drop_id"), "customer_id", "product_id", "order_id"
    )
    both = per.unionByName(total)
    return both.select(
        "drop_id",
        *[F.hll_sketch_estimate(c).cast("double").alias(n) for c, n in
          [("customer_id", "est_customers"), ("product_id", "est_products"), ("order_id", "est_orders")]],
    )


def approx_lead_time_quantiles(star: Star, accuracy: int = 10000) -> DataFrame:
    """Per loaded drop: exact count and approximate median, p90 and p99 of lead time in days.

    ``percentile_approx`` returns values that occur, with rank error at most
    n / accuracy.
    """
    lead = days_between("actual_delivery_date", "order_placement_date")
    f = star.fact.withColumn("lead", lead).where(F.col("lead").isNotNull())
    q = f.groupBy("drop_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.percentile_approx("lead", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select(
        "drop_id", "n_lines", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


def approx_top_failing_products(star: Star, k: int = 20, max_items_tracked: int = 10000) -> DataFrame:
    """Per loaded drop, the k products with the most failed OTIF lines, from a frequent-items sketch."""
    failed = star.lines.where(F.col("product_id").isNotNull() & (F.col("on_time_in_full") == F.lit(False)))
    sketch = failed.groupBy("drop_id").agg(
        F.expr(f"approx_top_k(product_id, {int(k)}, {int(max_items_tracked)})").alias("top")
    )
    items = sketch.select("drop_id", F.explode("top").alias("t")).select(
        "drop_id", F.col("t.item").alias("product_id"), F.col("t.count").cast("double").alias("est_failed")
    )
    ranked = top_k_per_group(items, ["drop_id"], [F.col("est_failed").desc(), F.col("product_id")], k)
    return ranked.select("drop_id", "rank", "product_id", "est_failed")


def sampled_otif_estimate(raw: DataFrame, fraction: float = 0.01, seed: int = 17, census_below: int = 10000) -> DataFrame:
    """Line OTIF% per loaded drop from a Bernoulli sample, with a 95% Wilson score interval.

    A line is kept when a hash of (seed, drop_id, row_no) falls below the
    fraction, so the sample is the same on every run and on every retry.
    Drops with fewer than ``census_below`` lines are kept whole.  Copies of a line
    share its hash, so lines are drawn first and only the drawn ones are de-duplicated.
    """
    sizes = star_schema_load(raw).where(F.col("status") == "loaded").select("drop_id", F.col("n_lines").alias("_size"))
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("drop_id"), F.col("row_no")), F.lit(1_000_000_000)) / F.lit(1e9)
    drawn = raw.join(sizes, "drop_id").where((F.col("_size") < census_below) | (u < F.lit(float(fraction))))
    kept = drawn.select("drop_id", "row_no", "on_time_in_full").distinct()
    per = kept.groupBy("drop_id").agg(
        F.count(F.lit(1)).alias("n_sampled"), F.count_if(is_true("on_time_in_full")).alias("k")
    )
    z = 1.959963984540054
    n = F.col("n_sampled").cast("double")
    p = F.col("k").cast("double") / n
    centre = (p + z * z / (2 * n)) / (1 + z * z / n)
    half = z * F.sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n)
    return per.select(
        "drop_id", "n_sampled", (100 * p).alias("est_otif_pct"),
        F.greatest(F.lit(0.0), 100 * (centre - half)).alias("ci_low"),
        F.least(F.lit(100.0), 100 * (centre + half)).alias("ci_high"),
    )
