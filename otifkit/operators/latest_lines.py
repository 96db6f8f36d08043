"""Every order line once, as its latest loaded drop reports it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from otifkit.operators.history import line_identities
from otifkit.operators.star import Star

IDENTITY = ["order_id", "product_id", "occurrence"]


def latest_lines(star: Star, mail: DataFrame, columns: list[str]) -> DataFrame:
    """(order_id, product_id, occurrence), the given staged columns, and ``as_of``, the report's (sent_at, drop_id).

    The latest report by the time its e-mail was sent wins, then the one with the greater drop_id.
    """
    lines = line_identities(star.lines).join(mail.select("drop_id", "sent_at"), "drop_id", "left")
    report = F.max_by(F.struct(*columns), F.struct("sent_at", "drop_id")).alias("report")
    latest = lines.groupBy(*IDENTITY).agg(report, F.max(F.struct("sent_at", "drop_id")).alias("as_of"))
    return latest.select(*IDENTITY, "report.*", "as_of")
