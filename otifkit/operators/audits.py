"""Data-quality audits over every staged drop, loaded or not.

Each audit is one aggregate (or one projection) over the staged lines; wide
per-column counts are computed side by side in a single pass and then turned
into rows.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from otifkit.functions.dates import is_bad_date, is_unread, parse_dmy
from otifkit.functions.text import has_edge_space, is_blank, is_space_only, normal_id, trim_ws
from otifkit.schemas import DATE_COLUMNS, STAGING_NAMES, TEXT_COLUMNS
from otifkit.sources.staging import MOST_SENT, having_key, repeated_keys


def _rows_from_wide(wide: DataFrame, keys: list[str], names: list[str], fields: list[str], label: str) -> DataFrame:
    """Turn columns named ``<name>__<field>`` into one row per name."""
    structs = [
        F.struct(F.lit(n).alias(label), *[F.col(f"{n}__{f}").alias(f) for f in fields]) for n in names
    ]
    return wide.select(*keys, F.explode(F.array(*structs)).alias("_r")).select(*keys, "_r.*")


def blank_vs_null_audit(lines: DataFrame) -> DataFrame:
    """Per drop and text column: nulls, empty strings, white-space-only, padded and clean values."""
    aggs = []
    for c in TEXT_COLUMNS:
        col = F.col(c)
        aggs += [
            F.count_if(col.isNull()).alias(f"{c}__n_null"),
            F.count_if(col == F.lit("")).alias(f"{c}__n_empty"),
            F.count_if(is_space_only(col)).alias(f"{c}__n_space_only"),
            F.count_if((trim_ws(col) != F.lit("")) & has_edge_space(col)).alias(f"{c}__n_padded"),
            F.count_if((trim_ws(col) != F.lit("")) & ~has_edge_space(col)).alias(f"{c}__n_clean"),
        ]
    wide = lines.groupBy("drop_id").agg(*aggs)
    fields = ["n_null", "n_empty", "n_space_only", "n_padded", "n_clean"]
    return _rows_from_wide(wide, ["drop_id"], TEXT_COLUMNS, fields, "column_name")


def date_parse_audit(lines: DataFrame) -> DataFrame:
    """Per drop and date column: blank, valid and invalid texts and the first invalid one."""
    dated = lines.select("drop_id", *DATE_COLUMNS, *[parse_dmy(c).alias(f"_d_{c}") for c in DATE_COLUMNS])
    aggs = []
    for c in DATE_COLUMNS:
        valid = F.col(f"_d_{c}").isNotNull()
        invalid = is_unread(c, f"_d_{c}")
        aggs += [
            F.count_if(~valid & ~invalid).alias(f"{c}__n_blank"),
            F.count_if(valid).alias(f"{c}__n_valid"),
            F.count_if(invalid).alias(f"{c}__n_invalid"),
            F.min(F.when(invalid, F.col(c))).alias(f"{c}__first_invalid"),
        ]
    wide = dated.groupBy("drop_id").agg(*aggs)
    return _rows_from_wide(wide, ["drop_id"], DATE_COLUMNS, ["n_blank", "n_valid", "n_invalid", "first_invalid"], "column_name")


LINE_RULES = [
    "missing_order_id",
    "missing_customer_id",
    "missing_product_id",
    "bad_date",
    "missing_order_date",
    "negative_order_qty",
    "negative_delivery_qty",
    "delivery_gt_order",
]


def line_rule_checks() -> list[tuple[str, Column]]:
    """Each line-level rule with the condition that breaks it (never null)."""
    def nz(cond: Column) -> Column:
        return F.coalesce(cond, F.lit(False))

    return [
        ("missing_order_id", F.col("order_id").isNull() | (F.col("order_id") == F.lit(""))),
        ("missing_customer_id", F.col("customer_id").isNull()),
        ("missing_product_id", F.col("product_id").isNull()),
        ("bad_date", reduce(or_, map(is_bad_date, DATE_COLUMNS))),
        ("missing_order_date", is_blank("order_placement_date")),
        ("negative_order_qty", nz(F.col("order_qty") < 0)),
        ("negative_delivery_qty", nz(F.col("delivery_qty") < 0)),
        ("delivery_gt_order", nz(F.col("delivery_qty") > F.col("order_qty"))),
    ]


def invalid_lines_quarantine(lines: DataFrame) -> DataFrame:
    """Every line breaking at least one rule, with all the rules it breaks in rule order."""
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in line_rule_checks()]), lambda x: x.isNotNull()
    )
    return lines.select("drop_id", "row_no", reasons.alias("reasons")).where(F.size("reasons") > 0)


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Groups of lines in one drop equal in all 21 columns under two or more row numbers.

    Equal lines have equal hashes, so only lines whose hash repeats in their drop are compared in full.
    """
    hashed = lines.withColumn("_hash", F.xxhash64(*STAGING_NAMES))
    repeated, n = repeated_keys(hashed, ["drop_id", "_hash"])
    alike = having_key(hashed, repeated, ["drop_id", "_hash"]) if n <= MOST_SENT else lines
    groups = alike.groupBy("drop_id", *STAGING_NAMES).agg(
        F.min("row_no").alias("first_row_no"),
        F.count(F.lit(1)).alias("n_copies"),
        F.sort_array(F.collect_list("row_no")).alias("row_nos"),
    )
    return groups.where(F.col("n_copies") >= 2).select("drop_id", "first_row_no", "n_copies", "row_nos")


def content_fingerprint(lines: DataFrame) -> DataFrame:
    """Per drop: line count and two independent order-free 64-bit content sums.

    A line hashes over its 21 columns; summing the hashes makes the result
    independent of row order and equal for equal multisets of lines.
    """
    # Hash functions skip nulls; the null flags keep a value in one column apart from the same value in the next.
    cols = [x for c in STAGING_NAMES for x in (F.col(c), F.col(c).isNull())]
    h1 = F.xxhash64(*cols).cast("decimal(38,0)")
    h2 = F.hash(F.lit("otifkit"), *cols).cast("decimal(38,0)") * F.lit(4294967296) + F.hash(*cols, F.lit(7)).cast(
        "decimal(38,0)"
    )
    return lines.groupBy("drop_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(h1).alias("fp1"), F.sum(h2).alias("fp2")
    )


def resent_drop_detection(lines: DataFrame, inbox: DataFrame) -> DataFrame:
    """Drops whose lines repeat an earlier drop's lines exactly (as a multiset).

    Drops are compared through their content fingerprints, one row per drop,
    so no line of one drop is ever joined with the lines of another.
    """
    fp = content_fingerprint(lines).join(inbox.select("drop_id", "received_at"), "drop_id", "left")
    same = Window.partitionBy("n_lines", "fp1", "fp2").orderBy(F.col("received_at").asc_nulls_last(), "drop_id")
    ranked = fp.withColumn("_pos", F.row_number().over(same)).withColumn("original_drop_id", F.first("drop_id").over(same))
    return ranked.where(F.col("_pos") > 1).select("drop_id", "original_drop_id", "n_lines")


def customer_id_variants(lines: DataFrame) -> DataFrame:
    """Customer ids that differ only in letter case or surrounding white space."""
    ids = lines.where(F.col("customer_id").isNotNull()).withColumn("norm_id", normal_id("customer_id"))
    groups = ids.where(F.col("norm_id") != F.lit("")).groupBy("norm_id").agg(
        F.sort_array(F.collect_set("customer_id")).alias("variants"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("drop_id").alias("n_drops"),
    )
    return groups.where(F.size("variants") >= 2)


def drop_volume_profile(inbox: DataFrame, raw: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Per e-mail: staged rows and repeats, raw CSV lines, distinct orders, customers, products, placement span."""
    placed = parse_dmy("order_placement_date")
    staged = raw.groupBy("drop_id").agg(
        F.count(F.lit(1)).alias("_n_raw"),
        F.min(placed).alias("first_placed"),
        F.max(placed).alias("last_placed"),
    )
    # Each column's values are counted on their own, so that no task holds those of all four at once.
    for c, name in (("row_no", "n_rows"), ("order_id", "n_orders"), ("customer_id", "n_customers"), ("product_id", "n_products")):
        staged = staged.join(raw.select("drop_id", c).distinct().groupBy("drop_id").agg(F.count(c).alias(name)), "drop_id", "left")
    text = csv_lines.groupBy("drop_id").agg(F.count(F.lit(1)).alias("n_csv_lines"))
    joined = inbox.select("drop_id").join(staged, "drop_id", "left").join(text, "drop_id", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "drop_id",
        F.coalesce("n_rows", zero).alias("n_rows"),
        F.coalesce(F.col("_n_raw") - F.col("n_rows"), zero).alias("n_repeated_rows"),
        F.coalesce("n_csv_lines", zero).alias("n_csv_lines"),
        F.coalesce("n_orders", zero).alias("n_orders"),
        F.coalesce("n_customers", zero).alias("n_customers"),
        F.coalesce("n_products", zero).alias("n_products"),
        "first_placed",
        "last_placed",
    )
