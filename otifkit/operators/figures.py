"""Figures of every customer and product, counted once for all tables of a drop.

The star's dimensions, the load check and the report's metrics and rankings all
list, add up or compare the same lines.  One aggregate for each of the drop's
line figures, customers with their targets, and products holds what they need.
These are written to the checkpoint folder, so lines are shuffled once for each,
however many tables are made from them.

Large catalogues leave few lines for each product of a drop, so what is shuffled
grows with the lines and has to be small.  Lines are counted within their task
first and leave it in the order of their customer or product.  All drops' rows of
one meet in one partition, where its texts repeat from row to row and compress well,
and where keys are checked and customers meet their targets without another shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from otifkit.functions.dates import is_unread, parse_dmy
from otifkit.functions.flags import is_true
from otifkit.functions.numbers import count_when
from otifkit.operators.metrics import line_figures
from otifkit.operators.star import Star, currency_or_usd, load_status
from otifkit.schemas import DATE_COLUMNS
from otifkit.session import shared_dir

TARGETS = {"ontime_target_pct": "ontime_target", "infull_target_pct": "infull_target", "otif_target_pct": "otif_target"}
# Lines that a task counts together; they take some 50 MB.
LINES_AT_ONCE = 500_000
ROWS_IN_BATCH = 20_000


def _line_counts(lines: DataFrame) -> DataFrame:
    """Per drop: the counts behind QC and KPIs, its numbered lines, and whether a date is bad."""
    dated = lines.withColumnsRenamed({c: f"_{c}" for c in DATE_COLUMNS}).withColumns({c: parse_dmy(f"_{c}") for c in DATE_COLUMNS})
    bad_date = reduce(or_, [is_unread(f"_{c}", c) for c in DATE_COLUMNS])
    return dated.groupBy("drop_id").agg(*line_figures(), F.count("row_no").alias("n_lines"), F.bool_or(bad_date).alias("bad_date"))


def _counted_in_task(keys: list[str], order: str):
    """Lines and OTIF lines of each combination of ``keys`` among every ``LINES_AT_ONCE`` lines of a task."""

    def counted(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = pa.Table.from_batches(batches).group_by(keys, use_threads=False).aggregate([([], "count_all"), ("n_otif", "sum")])
        groups = groups.select([*keys, "count_all", "n_otif_sum"]).rename_columns([*keys, "n_lines", "n_otif"])
        return iter(groups.sort_by(order).to_batches(max_chunksize=ROWS_IN_BATCH))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= LINES_AT_ONCE:
                yield from counted(held)
                held = []
        if held:
            yield from counted(held)

    return count


def _entities(lines: DataFrame, key: str, attributes: list[str], targets: list[str] = []) -> DataFrame:
    """The distinct rows of ``key`` and its attributes in each drop with their lines and OTIF lines; null keys left out.

    ``n_rows`` is the number of such rows that the key has in its drop.  Distinct values of the ``targets``
    columns are listed in a column of that name.
    """
    columns = ["drop_id", key, *attributes, *targets]
    flagged = lines.where(F.col(key).isNotNull()).select(*columns, F.when(is_true("on_time_in_full"), 1).otherwise(0).cast("long").alias("n_otif"))
    schema = T.StructType([*flagged.select(*columns).schema.fields, T.StructField("n_lines", T.LongType()), T.StructField("n_otif", T.LongType())])
    counted = flagged.mapInArrow(_counted_in_task(columns, key), schema).repartition(key)
    listed = [F.collect_set(F.struct(*targets)).alias("targets")] if targets else []
    rows = counted.groupBy("drop_id", key, *attributes).agg(F.sum("n_lines").alias("n_lines"), F.sum("n_otif").alias("n_otif"), *listed)
    return rows.withColumn("n_rows", F.count(F.lit(1)).over(Window.partitionBy("drop_id", key)))


def _checked(entities: DataFrame, key: str, *more: Column) -> DataFrame:
    """Per drop: ``n_<key>s``, its dimension rows, and ``<key>_conflict``, whether a key has two of them."""
    return entities.groupBy("drop_id").agg(F.count(F.lit(1)).alias(f"n_{key}s"), (F.max("n_rows") > 1).alias(f"{key}_conflict"), *more)


def counted_star(lines: DataFrame, drops: DataFrame | None = None) -> tuple[Star, DataFrame]:
    """The loaded drops with their customers, products and targets already counted, and their line counts.

    ``lines`` holds every line once.  ``drops``, when given, lists the drops to report; those without
    lines load with empty tables.  The load status has no order counts.
    """
    shared_dir(lines.sparkSession)
    counts = _line_counts(lines).checkpoint()
    in_usd = lines.withColumn("currency", currency_or_usd()).withColumnsRenamed(TARGETS)
    customers = _entities(in_usd, "customer_id", ["customer_name", "state", "currency"], list(TARGETS.values())).checkpoint()
    products = _entities(lines, "product_id", ["product_name", "category", "price_usd"]).checkpoint()

    checked = counts if drops is None else drops.select("drop_id").join(counts, "drop_id", "left")
    # Sizes are only told of drops that load, in which every customer has one row with all its targets.
    for sizes in (_checked(customers, "customer_id", F.sum(F.size("targets")).alias("n_targets")), _checked(products, "product_id")):
        checked = checked.join(sizes, "drop_id", "left")
    status = load_status(checked).checkpoint()
    ids = status.where(F.col("status") == "loaded").select("drop_id")
    loaded = lambda rows: rows.join(F.broadcast(ids), "drop_id", "left_semi")
    return Star(
        status=status, drops=ids, lines=loaded(lines),
        customer_counts=loaded(customers), product_counts=loaded(products),
        target_rows=loaded(customers).select("drop_id", "customer_id", F.inline("targets")),
    ), loaded(counts.drop("n_lines", "bad_date"))
