"""Physical-plan properties the jobs rely on for scale."""

from __future__ import annotations

import pytest

from otifkit import queries
from otifkit.functions.dates import parse_dmy
from otifkit.sources import tables
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_limited_before_the_shuffle(spark):
    plan = _plan(queries.customer_otif_gap_vs_target(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns(spark):
    # Neither the load check nor the per-customer figures need the group code or delivered quantity.
    plan = _plan(queries.otif_by_customer(spark, data_dir("sf0.001")))
    read_schemas = [line.split("ReadSchema:")[1] for line in plan.split("\n") if "ReadSchema:" in line]
    assert read_schemas
    for schema in read_schemas:
        assert "customer_id_agg" not in schema and "delivery_qty" not in schema


def test_row_cap_filter_reaches_the_scan(spark):
    plan = _plan(queries.ingest_row_cap(spark, data_dir("sf0.001"), n=5))
    assert "PushedFilters" in plan and "row_no" in plan.split("PushedFilters")[1][:200]


def test_load_check_and_figures_take_four_scans(spark):
    """One scan each for dates, customer keys, product keys and the figures themselves."""
    plan = _plan(queries.otif_by_customer(spark, data_dir("sf0.001")))
    assert plan.count("FileScan parquet") <= 4


def test_dates_are_cast_and_keep_their_rule(spark):
    """The texts are made up for the test."""
    texts = {"5-3-2024": "2024-03-05", " 05-03-2024\n": "2024-03-05", "31-02-2025": None, "2025-03-05": None, "1-1-12024": None, "1-1-2024-1": None, " ": None, "": None}
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_dmy("t").cast("string").alias("day"))
    assert {r.t: r.day for r in found.collect()} == texts
    assert "gettimestamp" not in _plan(found).lower()


def test_customers_are_not_pandas_groups_of_their_own(spark):
    assert "FlatMapGroupsInPandas" not in _plan(queries.otif_change_points(spark, data_dir("sf0.001")))
