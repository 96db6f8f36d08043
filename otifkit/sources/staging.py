"""Staged order lines: one row per (drop_id, row_no).

The same (drop_id, row_no) can arrive more than once; such copies are
identical, so keeping any one of them is exact.  Copies are few, so they are
found from the two key columns alone, and only they are shuffled in full.  Row
numbers are first looked at by spans of 64, whose bits tell whether one repeats,
so that no task holds every line's key.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from otifkit.schemas import STAGED_LINE
from otifkit.session import shared_dir

LINE_KEY = ["drop_id", "row_no"]

# Up to so many keys are sent to every task; they take some 100 MB there.
MOST_SENT = 1_000_000


def repeated_keys(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, int]:
    """The values of ``keys`` that two or more rows have, stored, and their number."""
    shared_dir(rows.sparkSession)
    found = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*keys).checkpoint()
    return found, found.count()


def having_key(rows: DataFrame, found: DataFrame, keys: list[str], how: str = "left_semi") -> DataFrame:
    """Rows with (``left_semi``) or without (``left_anti``) one of the found keys, nulls equal; rows stay where they are."""
    found = F.broadcast(found.select(*[F.col(c).alias(f"_{c}") for c in keys]))
    return rows.join(found, reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys]), how)


def _span() -> Column:
    return F.shiftright("row_no", 6)


def repeated_spans(lines: DataFrame) -> tuple[DataFrame, int]:
    """The (drop_id, span of 64 row numbers) in which a row number repeats, stored, and their number.

    Each row number sets one bit of its span; with a repeat there are more lines than bits.
    """
    shared_dir(lines.sparkSession)
    bit = F.expr("shiftleft(1L, CAST(row_no & 63 AS INT))")
    spans = lines.groupBy("drop_id", _span().alias("_span")).agg(F.count(F.lit(1)).alias("_n"), F.bit_or(bit).alias("_bits"))
    # Lines without a row number set no bit; they are copies of one another.
    found = spans.where(F.col("_n") > F.coalesce(F.bit_count("_bits"), F.lit(1))).select("drop_id", "_span").checkpoint()
    return found, found.count()


def staged_lines(raw: DataFrame) -> DataFrame:
    """Distinct lines per (drop_id, row_no), all 23 columns as stored.

    One line of each group of copies is stored in the checkpoint folder; all others are read in place.
    """
    lines = raw.select(*STAGED_LINE.fieldNames())
    spans, n = repeated_spans(lines)
    if n == 0:
        return lines
    keys = lines.select(*LINE_KEY, _span().alias("_span"))
    repeated, n = repeated_keys(having_key(keys, spans, ["drop_id", "_span"]) if n <= MOST_SENT else keys, LINE_KEY)
    if n > MOST_SENT:
        return lines.dropDuplicates(LINE_KEY)
    copied = having_key(lines, repeated, LINE_KEY).dropDuplicates(LINE_KEY).checkpoint()
    return having_key(lines, repeated, LINE_KEY, "left_anti").union(copied)


def ingest_row_cap(raw: DataFrame, n: int | None = None) -> DataFrame:
    """At most the first ``n`` rows of each drop by file position; no cap by default.

    The cap is a filter on ``row_no``, so it is the same on every run and pushes
    down to the scan.
    """
    if n is not None:
        if int(n) < 1:
            raise ValueError("row cap must be a positive whole number")
        raw = raw.where(F.col("row_no") <= F.lit(int(n)))
    return staged_lines(raw)
