"""Where OTIF failures pile up: the top cells of a cube over places and products.

A cell pairs a place (all, a state or a customer) with an item (all, a category or
a product).  Its excess is the failures beyond what the drop's average would give.
The few cells with one fixed side are counted first.  Their k-th best excess is a
floor: a pair of a place and an item can't exceed what all failures of either side
would give, so lines are only counted for pairs whose two sides can both reach it.
That leaves out nearly all of the pairs of a customer and a product, which are
almost as many as the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from otifkit.functions.numbers import rounded_ratio
from otifkit.operators.ordering import top_k_per_group
from otifkit.operators.star import Star
from otifkit.session import shared_dir

PLACES = {"state": "state", "customer": "customer_id"}
ITEMS = {"category": "category", "product": "product_id"}
_CELL = ["place_level", "place", "item_level", "item"]


def _cell(place_level: str, item_level: str):
    """The cell of a line; null where the line has no value at one of its levels."""
    side = lambda level, columns: F.col(columns[level]) if level in columns else F.lit(None).cast("string")
    place, item = side(place_level, PLACES), side(item_level, ITEMS)
    cell = F.struct(F.lit(place_level).alias("place_level"), place.alias("place"), F.lit(item_level).alias("item_level"), item.alias("item"))
    given = [c.isNotNull() for level, c in ((place_level, place), (item_level, item)) if level != "all"]
    return F.when(given[0] & given[-1], cell) if given else cell


def _counted(lines: DataFrame, cells: list) -> DataFrame:
    exploded = lines.select("drop_id", "failed", F.explode(F.array(*cells)).alias("cell")).where("cell IS NOT NULL")
    return exploded.groupBy("drop_id", *[F.col(f"cell.{c}").alias(c) for c in _CELL]).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("failed").alias("n_failed")
    )


def otif_failure_hotspots(star: Star, k: int = 10) -> DataFrame:
    """Per loaded drop, the k cells with the greatest excess of failures; none without a positive one."""
    shared_dir(star.lines.sparkSession)
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    lines = star.lines.where("on_time_in_full IS NOT NULL").select(
        "drop_id", *PLACES.values(), *ITEMS.values(), (~F.col("on_time_in_full")).cast("long").alias("failed")
    )
    sides = _counted(lines, [_cell("all", "all"), *[_cell(p, "all") for p in PLACES], *[_cell("all", i) for i in ITEMS]]).checkpoint()
    is_total = (F.col("place_level") == "all") & (F.col("item_level") == "all")
    totals = sides.where(is_total).select("drop_id", F.col("n_lines").alias("all_lines"), F.col("n_failed").alias("all_failed"))

    # An excess times all lines of the drop is a whole number, so it compares exactly.
    excess = whole("n_failed") * whole("all_lines") - whole("n_lines") * whole("all_failed")
    scored = lambda cells: cells.join(totals, "drop_id").withColumn("excess", excess).where("excess > 0")
    order = [F.col("excess").desc(), *[F.col(c) for c in _CELL]]
    singles = sides.where(~is_total)
    floor = top_k_per_group(scored(singles), ["drop_id"], order, k).where(F.col("rank") == k).select("drop_id", F.col("excess").alias("floor"))
    reach = whole("n_failed") * (whole("all_lines") - whole("all_failed"))
    able = singles.join(totals, "drop_id").join(floor, "drop_id", "left").where(reach >= F.coalesce("floor", F.lit(1)))

    for side, levels in (("place", PLACES), ("item", ITEMS)):
        for level, column in levels.items():
            named = able.where(F.col(f"{side}_level") == level).select("drop_id", F.col(side).alias(column), F.lit(True).alias(f"_{level}"))
            lines = lines.join(named, ["drop_id", column], "left")
    pairs = [F.when(F.col(f"_{p}") & F.col(f"_{i}"), _cell(p, i)) for p in PLACES for i in ITEMS]
    best = top_k_per_group(scored(singles.unionByName(_counted(lines, pairs))), ["drop_id"], order, k)
    return best.select("drop_id", "rank", *_CELL, "n_lines", "n_failed", rounded_ratio([F.col("excess")], [F.col("all_lines")]).alias("excess_failed"))
