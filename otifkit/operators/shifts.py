"""How and why the OTIF rate moved: drivers of a change between drops, and lasting shifts of a customer's level."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from otifkit.functions.dates import parse_dmy, utc_date, week_start
from otifkit.functions.flags import is_true
from otifkit.functions.numbers import count_when, rounded_ratio, safe_percent
from otifkit.operators.latest_lines import latest_lines
from otifkit.operators.star import Star


def otif_change_drivers(star: Star, inbox: DataFrame) -> DataFrame:
    """Each customer's part in the change of the OTIF rate since the loaded drop before.

    With w a customer's share of the lines, r its rate, and w0, r0, R0 the earlier
    share, rate and overall rate, better or worse service gives w (r - r0), and a
    greater or smaller share gives (w - w0) (r0 - R0).  A drop's effects add up to its
    change.  Customers without earlier lines count as average before.  Each drop's
    counts are tagged as its own and as the next drop's earlier ones and grouped once.
    """
    counts = star.lines.groupBy("drop_id", "customer_id").agg(
        F.count(F.lit(1)).alias("n"), count_when(is_true("on_time_in_full")).alias("k")
    )
    in_order = Window.orderBy("sent_at", "drop_id")  # one row for each e-mail
    drops = star.drops.join(inbox.select("drop_id", "sent_at"), "drop_id").select(
        "drop_id", F.lag("drop_id").over(in_order).alias("prev_drop_id")
    ).where("prev_drop_id IS NOT NULL")
    none = F.lit(0).cast("long")
    now = counts.join(drops, "drop_id").select("drop_id", "prev_drop_id", "customer_id", "n", "k", none.alias("n0"), none.alias("k0"))
    before = drops.join(counts.withColumnRenamed("drop_id", "prev_drop_id"), "prev_drop_id").select(
        "drop_id", "prev_drop_id", "customer_id", none, none, "n", "k"
    )
    sums = [F.sum(c).alias(c) for c in ("n", "k", "n0", "k0")]
    both = now.union(before).groupBy("drop_id", "prev_drop_id", "customer_id").agg(*sums)
    totals = both.groupBy("drop_id").agg(*[F.sum(c).alias(f"all_{c}") for c in ("n", "k", "n0", "k0")])
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    known = F.col("n0") > 0
    n0, k0 = F.when(known, whole("n0")).otherwise(whole("all_n0")), F.when(known, whole("k0")).otherwise(whole("all_k0"))
    better = whole("k") * n0 - whole("n") * k0
    grown = whole("n") * whole("all_n0") - whole("n0") * whole("all_n")
    apart = k0 * whole("all_n0") - whole("all_k0") * n0
    hundred = F.lit(100)
    return both.join(totals, "drop_id").select(
        "drop_id", "customer_id", "prev_drop_id", F.col("n").alias("n_lines"), F.col("n0").alias("prev_n_lines"),
        rounded_ratio([hundred, better], [whole("all_n"), n0]).alias("rate_effect"),
        rounded_ratio([hundred, grown, apart], [whole("all_n"), whole("all_n0"), n0, whole("all_n0")]).alias("mix_effect"),
    )


# --- lasting shifts of a customer's level ------------------------------------------------


def _misfit(hits: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """-2 times the log-likelihood of segments with these hits among these lines, at their own rate."""
    misses = lines - hits
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(hits > 0, hits * np.log(hits / lines), 0) + np.where(misses > 0, misses * np.log(misses / lines), 0)
    return -2 * parts


def level_segments(lines: np.ndarray, hits: np.ndarray, tolerance: float = 1e-6) -> list[int]:
    """Where the segments of a series begin that explain it at the lowest cost.

    A segment costs its misfit, and a cut between two weeks costs 4 times the logarithm of the number
    of weeks.  ``best[s][i]`` is the lowest cost of weeks i and later in s + 1 segments.  No more cuts
    are tried than the whole misfit could pay for.  Of splits with equal cost, the one with the fewest
    cuts wins, then the one with the earliest.
    """
    weeks = len(lines)
    n, h = np.append(0, np.cumsum(lines)), np.append(0, np.cumsum(hits))
    cut = 4 * math.log(weeks)
    if cut > _misfit(h[weeks:], n[weeks:])[0] + tolerance:
        return [0]
    # cost[i][j]: one segment of weeks i to j - 1; none where it would be empty.
    cost = np.full((weeks, weeks + 1), np.inf)
    first, end = np.triu_indices(weeks, 1, weeks + 1)
    cost[first, end] = _misfit(h[end] - h[first], n[end] - n[first])
    best = [np.append(cost[:, weeks], np.inf)]
    while len(best) < weeks and len(best) * cut <= best[0][0] + tolerance:
        best.append(np.append((cost + cut + best[-1]).min(axis=1), np.inf))
    lowest = min(b[0] for b in best)
    left = next(s for s, b in enumerate(best) if b[0] <= lowest + tolerance)
    begins, spent = [0], 0.0
    while left:
        reached = spent + cost[begins[-1]] + cut + best[left - 1]
        following = int(np.flatnonzero(reached <= lowest + tolerance)[0])
        spent += cost[begins[-1], following] + cut
        begins.append(following)
        left -= 1
    return begins


def weekly_series(star: Star, inbox: DataFrame) -> DataFrame:
    """(customer_id, week, n, k): order lines due before their last report, by week of agreed delivery."""
    latest = latest_lines(star, inbox, ["customer_id", "agreed_delivery_date", "on_time_in_full"])
    agreed = parse_dmy("agreed_delivery_date")
    due = latest.where(F.col("customer_id").isNotNull() & (agreed < utc_date("as_of.sent_at")))
    return due.groupBy("customer_id", week_start(agreed).alias("week")).agg(
        F.count(F.lit(1)).alias("n"), count_when(is_true("on_time_in_full")).alias("k")
    )


def otif_change_points(star: Star, inbox: DataFrame) -> DataFrame:
    """Segments of weeks between lasting shifts of a customer's OTIF level.

    Lines are summed by week first, so a customer's series is one row, as long as its history in weeks.
    """

    @F.pandas_udf("array<int>")
    def begins(lines: pd.Series, hits: pd.Series) -> pd.Series:
        return pd.Series([level_segments(n, k) for n, k in zip(lines, hits)])

    weeks = F.array_sort(F.collect_list(F.struct("week", "n", "k")))
    series = weekly_series(star, inbox).groupBy("customer_id").agg(weeks.alias("weeks"))
    cut = series.withColumn("begins", begins("weeks.n", "weeks.k"))
    segments = cut.select("customer_id", "weeks", "begins", F.posexplode("begins").alias("i", "first"))
    end = F.coalesce(F.get("begins", F.col("i") + 1), F.size("weeks"))
    own = segments.select("customer_id", (F.col("i") + 1).alias("segment_no"), F.slice("weeks", F.col("first") + 1, end - F.col("first")).alias("own"))
    total = lambda c: F.aggregate(f"own.{c}", F.lit(0).cast("long"), lambda a, x: a + x)
    found = own.select(
        "customer_id", "segment_no", F.element_at("own", 1)["week"].alias("first_week"), F.element_at("own", -1)["week"].alias("last_week"),
        total("n").alias("n_lines"), total("k").alias("k"),
    )
    return found.select("customer_id", "segment_no", "first_week", "last_week", "n_lines", safe_percent("k", "n_lines").alias("otif_pct"))
