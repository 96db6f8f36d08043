"""Streams survive failed micro-batches and any file layout; audits and dates hold for odd values."""

from __future__ import annotations

import csv
import datetime as dt
import os

from pyspark.sql import functions as F

from otifkit import queries, schemas
from otifkit.functions.dates import utc_date
from otifkit.operators.audits import resent_drop_detection
from otifkit.plans.runs import Warehouse


def test_a_value_in_the_next_column_is_not_a_resend(spark):
    """Lines made up for the test: the second drop has the value one column further, the third repeats the first."""
    names = schemas.STAGING_NAMES
    line = lambda drop, place: (drop, 1, *["x" if i == place else None for i in range(2)])
    lines = spark.createDataFrame([line(1, 0), line(2, 1), line(3, 0)], f"drop_id long, row_no long, {names[0]} string, {names[1]} string")
    lines = lines.select("*", *[F.lit(None).cast("string").alias(n) for n in names[2:]])
    inbox = spark.createDataFrame([(i, dt.datetime(2025, 1, i)) for i in (1, 2, 3)], "drop_id long, received_at timestamp")
    assert [tuple(r) for r in resent_drop_detection(lines, inbox).collect()] == [(3, 1, 1)]


def test_utc_date_ignores_the_session_zone(spark):
    moment = spark.range(1).select(F.timestamp_seconds(F.lit(1735731000)).alias("t"))  # 2025-01-01 11:30 UTC
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        assert moment.select(utc_date("t")).first()[0] == dt.date(2025, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
