"""Jobs over order lines shuffle keys, hashes and counts, and whole lines only where they repeat.

All lines here are made up for the tests.
"""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from otifkit import queries
from otifkit.operators import audits, corrections, figures, history, rankings, star
from otifkit.plans import runs
from otifkit.schemas import CSV_LINES, HEADER_ALIASES, INBOX_DROPS, STAGED_LINE
from otifkit.sources import staging
from tests.conftest import data_dir


def _lines(spark, keys, order_ids=None):
    blank = (None,) * (len(STAGED_LINE.fields) - 3)
    ids = order_ids or [f"O{k[1]}" for k in keys]
    return spark.createDataFrame([(*k, o, *blank) for k, o in zip(keys, ids)], STAGED_LINE)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("most_sent", [0, 1000])
def test_copies_of_lines_go_and_other_lines_stay_in_place(spark, monkeypatch, most_sent):
    monkeypatch.setattr(staging, "MOST_SENT", most_sent)
    lines = staging.staged_lines(_lines(spark, [(1, 1), (1, 1), (1, 2), (2, 1), (2, None), (2, None), (None, 1), (None, 1), (None, 2)]))
    found = Counter((r.drop_id, r.row_no) for r in lines.collect())
    assert found == Counter([(1, 1), (1, 2), (2, 1), (2, None), (None, 1), (None, 2)])
    if most_sent:
        assert "hashpartitioning" not in _plan(lines)


def test_copies_are_looked_for_by_spans_of_row_numbers(spark):
    once = [(d, r) for d in (1, 2) for r in [*range(-70, 200), 2**40]]
    found, n = staging.repeated_spans(_lines(spark, [*once, (1, 63), (2, 64), (2, 64), (2, -1), (3, None), (3, None), (4, None)]))
    assert n == 4 and {tuple(r) for r in found.collect()} == {(1, 0), (2, 1), (2, -1), (3, None)}


@pytest.mark.parametrize("most_sent", [0, 1000])
def test_only_lines_with_a_repeated_hash_are_compared(spark, monkeypatch, most_sent):
    monkeypatch.setattr(audits, "MOST_SENT", most_sent)
    lines = _lines(spark, [(1, 3), (1, 1), (1, 2), (2, 1), (2, 2)], ["A", "A", "B", "A", None])
    found = audits.duplicate_lines(lines)
    assert [tuple(r) for r in found.collect()] == [(1, 1, 2, [1, 3])]
    if most_sent:
        assert "LeftSemi" in _plan(found)


def test_load_check_and_figures_hash_their_groups(spark):
    raw = queries.tables.order_lines_raw(spark, data_dir("sf0.001"))
    for found in (star.star_schema_load(raw).select("drop_id", "status"), queries.otif_by_customer(spark, data_dir("sf0.001"))):
        assert "SortAggregate" not in _plan(found)


def test_names_are_keys_where_customers_meet_their_targets(spark):
    assert "SortAggregate" not in _plan(queries.otif_vs_target(spark, data_dir("sf0.001")))


def test_star_tables_come_from_stored_counts(spark, tmp_path):
    raw = queries.tables.order_lines_raw(spark, data_dir("sf0.001"))
    loaded, _ = runs.load_star(runs.Warehouse(spark, str(tmp_path)), raw, runs.Batch(), copies=True)
    for table, made in ((loaded.customers, star.dim_customers), (loaded.products, star.dim_products), (loaded.targets, star.dim_targets_orders)):
        assert "Scan parquet" not in _plan(table)
        assert Counter(table.collect()) == Counter(made(loaded.lines).collect())


def test_only_drops_of_repeated_files_are_reconciled(spark):
    mail = [(1, "a", "x.csv"), (2, "a", "x.csv"), (3, "b", "x.csv"), (4, "a", "y.csv"), (5, None, "x.csv"), (6, None, "x.csv"), (7, "c", None), (8, "c", None)]
    found = corrections.resent_files(spark.createDataFrame(mail, "drop_id long, sender string, file_name string"))
    assert sorted(r.drop_id for r in found.collect()) == [1, 2]


def test_volume_profile_counts_each_column_on_its_own(spark):
    lines = _lines(spark, [(1, 1), (1, 1), (1, 2), (1, 3)], ["A", "A", "A", None])
    mail = spark.createDataFrame([(1, *(None,) * 6), (2, *(None,) * 6)], INBOX_DROPS)
    found = audits.drop_volume_profile(mail, lines, spark.createDataFrame([], CSV_LINES))
    assert sorted(tuple(r)[:7] for r in found.collect()) == [(1, 3, 1, 0, 1, 0, 0), (2, 0, 0, 0, 0, 0, 0)]
    assert "Expand" not in _plan(found)


def test_changed_lines_are_numbered_by_their_hashes(spark):
    folder = data_dir("sf0.001")
    found = history.drop_change_summary(queries.loaded_star(spark, folder), queries.tables.inbox_drops(spark, folder))
    plan = found._jdf.queryExecution().optimizedPlan().toString().split("\n")
    numbered = [next(x for x in plan[i:] if "Project [" in x) for i, x in enumerate(plan) if "Window [row_number()" in x]
    assert numbered and all("AS h1" in x and "customer_name#" not in x.split("xxhash64")[0] for x in numbered)


@pytest.mark.parametrize("at_once", [1, 500_000])
def test_customers_and_targets_are_shuffled_once(spark, monkeypatch, at_once):
    monkeypatch.setattr(figures, "LINES_AT_ONCE", at_once)
    # C1 has two target rows with one OTIF target, C2 one without any target, C3 two OTIF targets.
    targets = [("C1", 80, 90), ("C1", 70, 90), ("C1", 70, 90), ("C2", None, None), ("C3", 1, 50), ("C3", 1, None), (None, 1, 1)]
    lines = _lines(spark, [(1, i) for i in range(len(targets))]).drop("customer_id", "ontime_target_pct", "otif_target_pct")
    given = spark.createDataFrame([(i, *t) for i, t in enumerate(targets)], "row_no long, customer_id string, ontime_target_pct int, otif_target_pct int")
    lines = lines.join(given, "row_no").select(*[F.col(f.name).cast(f.dataType) for f in STAGED_LINE.fields])
    counted, plain = figures.counted_star(lines)[0], star.build_star(lines)
    for made in (rankings.otif_vs_target, lambda s: s.customers, lambda s: s.targets, lambda s: s.status.select("status", "n_customers", "n_targets")):
        assert Counter(made(counted).collect()) == Counter(made(plain).collect())
    assert not re.search(r"hashpartitioning\(drop_id#\w+, \w+_id#", _plan(rankings.insights_detail(counted)))


def test_only_lines_from_text_are_stored_for_a_run(spark, tmp_path):
    todo = spark.createDataFrame([(1,), (2,)], "drop_id long")
    text = spark.createDataFrame([(d, *line) for d in (1, 2) for line in [(1, "order_id,state"), (2, "O9,TX")]], CSV_LINES)
    store = str(tmp_path / "conformed")
    found = runs.run_lines(todo, _lines(spark, [(1, 1), (1, 2), (3, 1)]), text, spark.createDataFrame([], HEADER_ALIASES), store)
    assert sorted((r.drop_id, r.row_no, r.order_id) for r in found.collect()) == [(1, 1, "O1"), (1, 2, "O2"), (2, 1, "O9")]
    assert [r.drop_id for r in spark.read.parquet(store).collect()] == [2]
