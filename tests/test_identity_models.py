"""Identity resolution against union-find; model quality on held-out drops."""

from __future__ import annotations

import datetime as dt
import decimal

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

import pytest

from otifkit import queries
from otifkit.operators import breakdowns, star
from otifkit.sources import tables
from tests.conftest import data_dir


def _union_find(lines: pd.DataFrame) -> dict:
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    ids = lines[lines.customer_id.notna() & (lines.customer_id != "")]
    ws = "\t\n\x0b\x0c\r \x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B)) + "    　"
    first_by_key = {}
    for row in ids.itertuples():
        keys = ["id:" + row.customer_id.strip(ws).upper()]
        if row.customer_name is not None and row.state is not None:
            keys.append("ns:" + row.customer_name.strip(ws).lower() + "|" + row.state.strip(ws).lower())
        find(row.customer_id)
        for k in keys:
            if k in first_by_key:
                union(first_by_key[k], row.customer_id)
            else:
                first_by_key[k] = row.customer_id
    return {x: find(x) for x in parent}


def test_identity_components_match_union_find(spark):
    folder = data_dir("odd")
    lines = pd.read_parquet(f"{folder}/order_lines_raw.parquet", columns=["customer_id", "customer_name", "state"])
    lines = lines.astype(object).where(lines.notna(), None)
    want = _union_find(lines)
    got = {r["customer_id"]: r for r in queries.customer_identity_resolution(spark, folder).collect()}
    assert set(got) == set(want)
    sizes = pd.Series(want).value_counts()
    for cid, root in want.items():
        assert got[cid]["entity_id"] == root
        assert got[cid]["n_members"] == sizes[root]


def test_identity_long_chain_collapses(spark):
    from otifkit.operators.identity import connected_ids

    # A made-up chain of 40 ids, each linked to the next by a shared key.
    edges = [(f"id{i:03d}", f"k{i}") for i in range(40)] + [(f"id{i + 1:03d}", f"k{i}") for i in range(39)]
    got = connected_ids(spark.createDataFrame(edges, "customer_id string, key string")).collect()
    assert {r["label"] for r in got} == {"id000"} and len(got) == 40


def test_largest_quantities_and_prices_keep_exact_values(spark):
    """Two short lines made up for the test, near the limits of the number type."""
    folder = data_dir("sf0.001")
    line = tables.order_lines_raw(spark, folder).limit(1).select(
        F.lit(1).cast("long").alias("drop_id"), F.explode(F.array(*[F.lit(i).cast("long") for i in (1, 2)])).alias("row_no"),
        *[F.lit(value).cast(kind).alias(name) for name, value, kind in [
            ("order_id", "o", "string"), ("customer_id", "c", "string"), ("customer_name", None, "string"), ("customer_id_agg", None, "string"),
            ("state", None, "string"), ("currency", None, "string"), ("product_id", "p", "string"), ("product_name", None, "string"),
            ("category", None, "string"), ("price_usd", "1.000001", "decimal(24,6)"), ("order_qty", "50000000000000.500001", "decimal(24,6)"),
            ("delivery_qty", "0", "decimal(24,6)"), ("order_placement_date", None, "string"), ("agreed_delivery_date", None, "string"),
            ("actual_delivery_date", "1-1-2024", "string"), ("on_time", None, "boolean"), ("in_full", None, "boolean"),
            ("on_time_in_full", None, "boolean"), ("ontime_target_pct", None, "decimal(24,6)"), ("infull_target_pct", None, "decimal(24,6)"),
            ("otif_target_pct", None, "decimal(24,6)"),
        ]],
    )
    row = breakdowns.short_shipment_value(star.build_star(line)).collect()[0]
    exact = 2 * decimal.Decimal("50000000000000.500001") * decimal.Decimal("1.000001")
    assert row.short_value == exact.quantize(decimal.Decimal("0.000001"), decimal.ROUND_HALF_UP)
