"""What a re-sent or corrected extract changed in the one that it replaces.

A drop replaces the latest earlier loaded drop of the same sender and file name
that shares an order line with it.  For a single line, the latest earlier drop
that holds it is its previous row in as-of order, so the replaced drop is the
greatest of these over all lines of the new drop; and for a line in both, the
previous row is the replaced drop's own.  One window over the reports of a line,
which are as many as its drops, therefore finds both the drop and the old state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from otifkit.functions.dates import parse_dmy
from otifkit.operators.history import line_identities
from otifkit.operators.star import Star
from otifkit.session import shared_dir

STATE = ["actual_delivery_date", "delivery_qty", "on_time", "in_full", "on_time_in_full"]


def resent_files(mail: DataFrame) -> DataFrame:
    """E-mails whose sender sent a file of the same name more than once; only their drops can replace one another."""
    mail = mail.where("sender IS NOT NULL AND file_name IS NOT NULL")
    repeated = mail.groupBy("sender", "file_name").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return mail.join(repeated, ["sender", "file_name"], "left_semi")


def earlier_reports(star: Star, mail: DataFrame) -> DataFrame:
    """Lines that an earlier loaded drop of the same sender and file name also holds, with both states.

    ``before`` is the latest such drop's (sent_at, drop_id); ``old`` and ``new`` are the states.
    """
    drops = star.drops.join(mail.select("drop_id", "sender", "file_name", "sent_at"), "drop_id")
    # There are few drops, so they are sent to the lines.
    drops = F.broadcast(resent_files(drops))
    lines = line_identities(star.lines.join(drops.select("drop_id"), "drop_id", "left_semi")).join(drops, "drop_id")
    state = F.struct(parse_dmy("actual_delivery_date").alias("actual_delivery_date"), *STATE[1:])
    reports = lines.select("drop_id", "sent_at", "sender", "file_name", "order_id", "product_id", "occurrence", state.alias("new"))
    same_line = Window.partitionBy("sender", "file_name", "order_id", "product_id", "occurrence").orderBy("sent_at", "drop_id")
    held = reports.select(
        "drop_id", "order_id", "product_id", "occurrence", "new",
        F.lag(F.struct("sent_at", "drop_id")).over(same_line).alias("before"), F.lag("new").over(same_line).alias("old"),
    )
    return held.where("before IS NOT NULL")


def drop_reconciliation(star: Star, mail: DataFrame) -> DataFrame:
    """Order lines whose delivery state differs from the one in the drop that theirs replaces."""
    shared_dir(mail.sparkSession)
    reports = earlier_reports(star, mail).checkpoint()
    replaced = reports.groupBy("drop_id").agg(F.max("before").alias("replaced"))
    changed = reports.join(replaced, "drop_id").where((F.col("before") == F.col("replaced")) & ~F.col("old").eqNullSafe(F.col("new")))
    return changed.select(
        "drop_id", F.col("replaced.drop_id").alias("replaced_drop_id"), "order_id", "product_id", "occurrence",
        *[F.col(f"{when}.{c}").alias(f"{when}_{c}") for c in STATE for when in ("old", "new")],
    )
