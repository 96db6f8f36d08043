"""Approximate jobs checked against exact counts computed in the test."""

from __future__ import annotations

import duckdb
import pandas as pd

from otifkit import queries
from tests.conftest import data_dir


def test_distinct_estimates_within_five_percent(spark):
    folder = data_dir("sf0.1")
    got = {r["drop_id"]: r for r in queries.approx_distinct_customers(spark, folder).collect()}
    con = duckdb.connect()
    exact = con.execute(f"""
        SELECT drop_id, count(DISTINCT customer_id), count(DISTINCT product_id), count(DISTINCT order_id)
        FROM '{folder}/order_lines_raw.parquet' GROUP BY ROLLUP (drop_id)""").fetchall()
    assert len(got) == len(exact)
    for drop, c, p, o in exact:
        r = got[drop]
        for est, true in [(r["est_customers"], c), (r["est_products"], p), (r["est_orders"], o)]:
            assert abs(est - true) <= 0.05 * true


def test_lead_time_quantiles_rank_error(spark):
    folder = data_dir("sf0.01")
    star = queries.loaded_star(spark, folder)
    fact = star.fact.selectExpr("drop_id", "datediff(actual_delivery_date, order_placement_date) AS lead").toPandas()
    fact = fact.dropna()
    for r in queries.approx_lead_time_quantiles(spark, folder).collect():
        leads = sorted(fact[fact.drop_id == r["drop_id"]].lead.astype(int))
        n = len(leads)
        assert r["n_lines"] == n and r["p50"] <= r["p90"] <= r["p99"]
        for q, v in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
            target = -(-q * n // 1)
            ranks = [i + 1 for i, x in enumerate(leads) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_sampled_interval_covers_exact_rate(spark):
    folder = data_dir("sf0.1")
    est = {r["drop_id"]: r for r in queries.sampled_otif_estimate(spark, folder).collect()}
    exact = {r["drop_id"]: float(r["value"]) for r in queries.insights_summary(spark, folder).collect()
             if r["metric"] == "otif_rate_pct"}
    covered = sum(1 for d, r in est.items() if r["ci_low"] <= exact[d] <= r["ci_high"])
    assert covered >= 0.9 * len(est)
    for r in est.values():
        assert r["ci_high"] - r["ci_low"] <= 400 * (0.25 / r["n_sampled"]) ** 0.5


def test_top_failing_products_bounds(spark):
    folder = data_dir("sf0.1")
    star = queries.loaded_star(spark, folder)
    failed = star.lines.where("product_id IS NOT NULL AND on_time_in_full = false").groupBy(
        "drop_id", "product_id").count().toPandas()
    got = pd.DataFrame([r.asDict() for r in queries.approx_top_failing_products(spark, folder).collect()])
    for drop, g in failed.groupby("drop_id"):
        e = 0.005 * g["count"].sum()
        top = got[got.drop_id == drop]
        exact = dict(zip(g.product_id, g["count"]))
        for _, r in top.iterrows():
            assert abs(r.est_failed - exact[r.product_id]) <= e
        kth = sorted(g["count"], reverse=True)[min(19, len(g) - 1)]
        must = {p for p, c in exact.items() if c > kth + 2 * e}
        assert must <= set(top.product_id)
