"""Laws between the metrics, checked on small random extracts.

Every extract here is made up for the test by the strategy below.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from otifkit.operators import metrics, rankings, star
from otifkit.schemas import STAGED_LINE

CUSTOMERS = ["C1", "C2", "c1 ", "", None]
PRODUCTS = ["P1", "P2", "P3", None]
DATES = ["01-03-2024", "5-3-2024", "28-02-2024", "", "  ", None]
FLAGS = [True, False, None]


@st.composite
def extracts(draw):
    n = draw(st.integers(min_value=1, max_value=25))
    rows = []
    for i in range(n):
        c = draw(st.sampled_from(CUSTOMERS))
        p = draw(st.sampled_from(PRODUCTS))
        qty = draw(st.sampled_from([Decimal("-1"), Decimal("0"), Decimal("3"), Decimal("7.5"), None]))
        got = draw(st.sampled_from([Decimal("0"), Decimal("3"), Decimal("8"), None]))
        target = draw(st.sampled_from([Decimal("80"), Decimal("95"), None]))
        rows.append((
            1, i + 1, draw(st.sampled_from(["O1", "O2", "", None])), c, f"name {c}" if c else None, None,
            "TX", draw(st.sampled_from(["", None, "USD", "EUR"])) if c is None else "USD", p,
            f"prod {p}" if p else None, "Cat", Decimal("2.5") if p else None, qty, got,
            draw(st.sampled_from(DATES)), draw(st.sampled_from(DATES)), draw(st.sampled_from(DATES)),
            draw(st.sampled_from(FLAGS)), draw(st.sampled_from(FLAGS)), draw(st.sampled_from(FLAGS)),
            Decimal("90"), Decimal("85"), target,
        ))
    return rows


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=extracts())
def test_metric_laws_hold(spark, rows):
    df = spark.createDataFrame(rows, STAGED_LINE)
    s = star.build_star(df)
    status = s.status.collect()[0]
    if status["status"] == "failed":
        assert status["reason"] and status["n_lines"] is None
        return
    qc = {r["metric"]: r["value"] for r in metrics.qc_summary(s).collect()}
    kpi = {r["metric"]: r["value"] for r in metrics.insights_summary(s).collect()}
    assert qc["order_lines_count"] == len(rows)
    assert qc["otif_true_count"] + qc["otif_null_count"] <= qc["order_lines_count"]
    assert kpi["open_lines_missing_actual_delivery_date"] == qc["missing_delivery_date"]
    expected = (Decimal(100) * qc["otif_true_count"] / qc["order_lines_count"]).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    assert kpi["otif_rate_pct"] == expected
    assert qc["targets_count"] >= qc["customers_count"]
    detail = rankings.insights_detail(s).collect()
    for kind in {r["insight_type"] for r in detail}:
        ranked = sorted((r for r in detail if r["insight_type"] == kind), key=lambda r: r["rank"])
        assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
        assert all(a["value"] <= b["value"] for a, b in zip(ranked, ranked[1:]))
    shuffled = star.build_star(spark.createDataFrame(list(reversed(rows)), STAGED_LINE).repartition(3))
    again = {r["metric"]: r["value"] for r in metrics.qc_summary(shuffled).collect()}
    assert again == qc
