"""Incremental merges equal a one-shot build, whatever order the drops arrive in."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from otifkit import queries
from otifkit.operators import history
from otifkit.operators.star import Star
from otifkit.plans import stores
from otifkit.sources import tables
from tests.conftest import data_dir, normalized_rows


def _split(star, inbox):
    """Newest-sent half of the loaded drops first, then the older half (a late batch)."""
    order = star.drops.join(inbox.select("drop_id", "sent_at"), "drop_id").orderBy("sent_at", "drop_id").collect()
    ids = [r["drop_id"] for r in order]
    half = len(ids) // 2
    return ids[half:], ids[:half]


def _only(star, ids, spark):
    drops = spark.createDataFrame([(i,) for i in ids], "drop_id long")
    return Star(status=star.status.join(drops, "drop_id", "left_semi"), drops=drops,
                lines=star.lines.join(drops, "drop_id", "left_semi"))


def _rows(df):
    return normalized_rows([tuple(r) for r in df.collect()])


def test_history_line_state_and_customer_store_merge_incrementally(spark):
    folder = data_dir("sf0.01")
    star = queries.loaded_star(spark, folder)
    inbox = tables.inbox_drops(spark, folder)
    late_first, early_second = _split(star, inbox)
    root = tempfile.mkdtemp(prefix="otifkit-store-")
    for ids in (late_first, early_second, early_second):
        part = _only(star, ids, spark)
        hist = stores.apply_customer_history(spark, root, part, inbox)
        state = stores.apply_line_state(spark, root, part, inbox)
        cust = stores.apply_customer_drops(spark, root, part, inbox)
    assert _rows(hist) == _rows(history.customer_scd2_history(star, inbox))
    assert _rows(state) == _rows(history.order_line_latest_state(star, inbox))
    assert _rows(cust) == _rows(history.customer_dim_merge(star, inbox))


def test_scd2_closes_each_replaced_version(spark):
    hist = queries.customer_scd2_history(spark, data_dir("sf0.01"))
    bad = hist.alias("a").join(hist.alias("b"), (F.col("a.customer_id") == F.col("b.customer_id"))
                               & (F.col("b.version") == F.col("a.version") + 1)).where(
        ~F.col("a.valid_to").eqNullSafe(F.col("b.valid_from")))
    assert bad.count() == 0
    assert hist.groupBy("customer_id").agg(F.count_if(F.col("valid_to").isNull()).alias("n")).where("n != 1").count() == 0


def test_merge_that_stops_before_the_table_is_written_counts_drops_once(spark, monkeypatch):
    folder = data_dir("sf0.001")
    star, inbox = queries.loaded_star(spark, folder), tables.inbox_drops(spark, folder)
    root = tempfile.mkdtemp(prefix="otifkit-store-")
    jobs = [stores.apply_customer_drops, stores.apply_line_state, stores.apply_customer_history]
    commit = stores.VersionedTable.commit

    def stops(table, rows):
        if table.path.endswith("customer_rows"):
            return commit(table, rows)
        raise OSError("stopped")

    monkeypatch.setattr(stores.VersionedTable, "commit", stops)
    for job in jobs:
        with pytest.raises(OSError):
            job(spark, root, star, inbox)
    monkeypatch.undo()
    whole = [history.customer_dim_merge, history.order_line_latest_state, history.customer_scd2_history]
    for job, at_once in zip(jobs, whole):
        want = _rows(at_once(star, inbox))
        assert _rows(job(spark, root, star, inbox)) == want
        assert _rows(job(spark, root, star, inbox)) == want
