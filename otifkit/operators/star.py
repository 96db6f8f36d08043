"""Star schema of each drop: three dimensions, two facts, and the load check.

Every drop is one extract, so all operators here are keyed by ``drop_id`` and
handle any number of drops in one job.  A drop *loads* when its customer and
product dimensions hold each key once and every non-blank date parses; a drop
that fails writes nothing downstream.

Loaded drops are what the analytics read.  Because a loaded drop has exactly
one dimension row per customer and per product, the analytics can take names,
states, categories and prices from the lines themselves (all lines of a key
carry the same values) and skip the line-to-dimension join.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from otifkit.functions.dates import is_bad_date, parse_dmy
from otifkit.functions.text import blank_to_null
from otifkit.schemas import DATE_COLUMNS
from otifkit.session import shared_dir
from otifkit.sources.staging import staged_lines


def currency_or_usd(c: Column | str = "currency") -> Column:
    """Blank (null or exactly '') currency reads as USD; nothing else changes."""
    return F.coalesce(blank_to_null(F.col(c) if isinstance(c, str) else c), F.lit("USD"))


def _target_row() -> Column:
    return F.struct(
        F.col("customer_id"),
        F.col("ontime_target_pct").alias("ontime_target"),
        F.col("infull_target_pct").alias("infull_target"),
        F.col("otif_target_pct").alias("otif_target"),
    )


def dim_customers(lines: DataFrame) -> DataFrame:
    """Distinct (customer_id, customer_name, state, currency) per drop; null ids left out."""
    return (
        lines.where(F.col("customer_id").isNotNull())
        .select("drop_id", "customer_id", "customer_name", "state", currency_or_usd().alias("currency"))
        .distinct()
    )


def dim_products(lines: DataFrame) -> DataFrame:
    """Distinct (product_id, product_name, category, price_usd) per drop; null ids left out."""
    return (
        lines.where(F.col("product_id").isNotNull())
        .select("drop_id", "product_id", "product_name", "category", "price_usd")
        .distinct()
    )


def dim_targets_orders(lines: DataFrame) -> DataFrame:
    """Distinct target triples per drop and customer; a customer may hold several."""
    return (
        lines.where(F.col("customer_id").isNotNull())
        .select(
            "drop_id",
            "customer_id",
            F.col("ontime_target_pct").alias("ontime_target"),
            F.col("infull_target_pct").alias("infull_target"),
            F.col("otif_target_pct").alias("otif_target"),
        )
        .distinct()
    )


def key_violations(lines: DataFrame) -> DataFrame:
    """Dimension keys held by two or more dimension rows of one drop."""
    cust = (
        dim_customers(lines)
        .groupBy("drop_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("drop_id", F.lit("dim_customers").alias("table_name"), F.col("customer_id").alias("key_value"), "n_rows")
    )
    prod = (
        dim_products(lines)
        .groupBy("drop_id", "product_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("drop_id", F.lit("dim_products").alias("table_name"), F.col("product_id").alias("key_value"), "n_rows")
    )
    return cust.unionByName(prod).where(F.col("n_rows") > 1)


def fact_order_line(lines: DataFrame) -> DataFrame:
    """One fact row per line: ids, quantities, the three dates parsed, supplied flags copied."""
    return lines.select(
        "drop_id",
        "row_no",
        "order_id",
        "customer_id",
        "product_id",
        "order_qty",
        "delivery_qty",
        *[parse_dmy(c).alias(c) for c in DATE_COLUMNS],
        "on_time",
        "in_full",
        "on_time_in_full",
    )


def fact_aggregate(fact: DataFrame) -> DataFrame:
    """Lines rolled up to orders; each flag is AND-ed on its own, nulls skipped."""
    return fact.groupBy("drop_id", "order_id").agg(
        F.bool_and("on_time").alias("on_time"),
        F.bool_and("in_full").alias("in_full"),
        F.bool_and("on_time_in_full").alias("on_time_in_full"),
    )


def key_check(rows: DataFrame, key: str) -> DataFrame:
    """Per drop: ``n_<key>s``, its distinct keys, and ``<key>_conflict``, whether one of them has two dimension rows.

    ``rows`` holds each dimension row once; only its keys are shuffled.
    """
    per_key = rows.groupBy("drop_id", key).count()
    return per_key.groupBy("drop_id").agg(
        F.count(F.lit(1)).alias(f"n_{key}s"), (F.max("count") > 1).alias(f"{key}_conflict")
    )


# Sizes in the load status, and the columns that they are taken from.
TABLE_SIZES = {"n_lines": "n_lines", "n_customers": "n_customer_ids", "n_products": "n_product_ids", "n_targets": "n_targets"}


def load_status(checked: DataFrame, sizes: dict[str, str] = TABLE_SIZES) -> DataFrame:
    """Status, failing checks and table sizes per drop, from the joined checks of its lines and keys."""
    reason = F.concat_ws(
        ",",
        F.when(F.coalesce("customer_id_conflict", F.lit(False)), F.lit("customer_key")),
        F.when(F.coalesce("product_id_conflict", F.lit(False)), F.lit("product_key")),
        F.when(F.coalesce("bad_date", F.lit(False)), F.lit("bad_date")),
    )
    loaded = reason == F.lit("")
    zero = F.lit(0).cast("long")
    return checked.select(
        "drop_id",
        F.when(loaded, F.lit("loaded")).otherwise(F.lit("failed")).alias("status"),
        F.when(~loaded, reason).alias("reason"),
        *[F.when(loaded, F.coalesce(F.col(src), zero).cast("long")).alias(out) for out, src in sizes.items()],
    )


def star_schema_load(raw: DataFrame, drops: DataFrame | None = None) -> DataFrame:
    """Load outcome per drop: status, failing checks and the five table sizes.

    The outcome joins four small per-drop aggregates over the raw rows: the
    customer-key and product-key checks (distinct rows per key), the number of
    target rows, and the line, order and bad-date figures.  Each reads only
    the columns it needs, and a caller that only filters on the outcome never
    computes the sizes.  Repeated (drop_id, row_no) copies change no distinct
    count, so no de-duplication shuffle is needed.

    ``drops``, when given, lists the drops to report (for instance runs whose
    file held no lines); they load with empty tables.
    """
    bad_date = reduce(or_, map(is_bad_date, DATE_COLUMNS))
    lines = raw.groupBy("drop_id").agg(
        F.count_distinct("row_no").alias("n_lines"),
        F.count_distinct(F.struct(F.col("order_id"))).alias("n_orders"),
        F.bool_or(bad_date).alias("bad_date"),
    )
    customers, products = key_check(dim_customers(raw), "customer_id"), key_check(dim_products(raw), "product_id")
    targets = (
        raw.where(F.col("customer_id").isNotNull())
        .select("drop_id", _target_row().alias("_t"))
        .distinct()
        .groupBy("drop_id")
        .agg(F.count(F.lit(1)).alias("n_targets"))
    )
    base = lines if drops is None else drops.select("drop_id").join(lines, "drop_id", "left")
    joined = (
        base.join(customers, "drop_id", "left")
        .join(products, "drop_id", "left")
        .join(targets, "drop_id", "left")
    )
    return load_status(joined, TABLE_SIZES | {"n_orders": "n_orders"})


@dataclass
class Star:
    """The loaded drops of one batch and their tables, as lazy DataFrames."""

    status: DataFrame  # star_schema_load, every drop
    drops: DataFrame  # drop_id of loaded drops
    lines: DataFrame  # staged lines of loaded drops, one per (drop_id, row_no)
    customer_counts: DataFrame | None = None  # customers with their line counts and listed targets, where they are already counted
    product_counts: DataFrame | None = None  # products with their line counts, likewise
    target_rows: DataFrame | None = None  # the targets table, where it is already built

    @property
    def fact(self) -> DataFrame:
        return fact_order_line(self.lines)

    @property
    def customers(self) -> DataFrame:
        if self.customer_counts is None:
            return dim_customers(self.lines)
        return self.customer_counts.select("drop_id", "customer_id", "customer_name", "state", "currency")

    @property
    def products(self) -> DataFrame:
        if self.product_counts is None:
            return dim_products(self.lines)
        return self.product_counts.select("drop_id", "product_id", "product_name", "category", "price_usd")

    @property
    def targets(self) -> DataFrame:
        return dim_targets_orders(self.lines) if self.target_rows is None else self.target_rows

    @property
    def orders(self) -> DataFrame:
        return fact_aggregate(self.fact)

    @property
    def loaded_status(self) -> DataFrame:
        return self.status.where(F.col("status") == F.lit("loaded"))


def build_star(raw: DataFrame, drops: DataFrame | None = None) -> Star:
    """Validate every drop of ``raw`` and keep the lines of those that load.

    The list of loaded drops is stored, so the key and date checks run once however
    often the lines are read.  Spark prunes the size figures for it.
    """
    shared_dir(raw.sparkSession)
    status = star_schema_load(raw, drops)
    loaded = status.where(F.col("status") == F.lit("loaded")).select("drop_id").checkpoint()
    lines = staged_lines(raw).join(F.broadcast(loaded), "drop_id", "left_semi")
    return Star(status=status, drops=loaded, lines=lines)
