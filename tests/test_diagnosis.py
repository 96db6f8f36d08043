"""Record to date, change points, itemsets and silent senders against plain versions of their rules."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from otifkit import queries
from otifkit.operators import itemsets, shifts, star
from otifkit.plans import stores
from otifkit.sources import tables
from tests.conftest import data_dir


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


# --- OTIF record to date ----------------------------------------------------------------


@pytest.fixture(scope="module")
def received(spark):
    """All loaded drops with their e-mails, and each line's latest report by a plain loop."""
    folder = data_dir("sf0.01")
    lines, mail = queries._all_staged(spark, folder), queries._all_mail(spark, folder)
    loaded = star.build_star(lines)
    sent = {r.drop_id: r.sent_at for r in mail.collect()}
    latest, seen = {}, Counter()
    for r in sorted(loaded.lines.collect(), key=lambda r: (sent[r.drop_id], r.drop_id, r.row_no)):
        if r.order_id and r.product_id is not None:
            seen[r.drop_id, r.order_id, r.product_id] += 1
            latest[r.order_id, r.product_id, seen[r.drop_id, r.order_id, r.product_id]] = r
    return loaded, mail, latest


def test_record_is_the_same_in_any_order_of_arrival(spark, received):
    loaded, mail, latest = received
    date = lambda text: dt.datetime.strptime(text.strip(), "%d-%m-%Y").date() if text and text.strip() else None
    wanted = defaultdict(lambda: [0, 0, 0])
    for r in latest.values():
        if r.customer_id is not None and date(r.agreed_delivery_date):
            month = wanted[r.customer_id, date(r.agreed_delivery_date).replace(day=1)]
            month[:] = month[0] + 1, month[1] + (date(r.actual_delivery_date) is None), month[2] + (r.on_time_in_full is True)
    wanted = sorted(((*key, *counts) for key, counts in wanted.items()), key=repr)

    drops = [r.drop_id for r in loaded.drops.collect()]
    random.Random(3).shuffle(drops)
    root = tempfile.mkdtemp(prefix="otifkit-record-")
    for batch in (drops[:2], drops[2:5], drops[:4], drops):
        some = stores._restrict(loaded, spark.createDataFrame([(d,) for d in batch], "drop_id long"))
        record = stores.apply_otif_record(spark, root, some, mail)
    assert rows(record.drop("otif_pct")) == wanted != []
    assert all(abs(float(r.otif_pct) - 100 * r.n_otif / r.n_lines) < 1e-6 for r in record.collect())


# --- change points -----------------------------------------------------------------------


def cheapest_split(lines, hits):
    """Try every split: the cheapest, within a millionth the one with the fewest cuts, then the earliest."""
    def cost(a, b):
        n, h = sum(lines[a:b]), sum(hits[a:b])
        return -2 * sum(x * math.log(x / n) for x in (h, n - h) if x)

    splits = []
    for cuts in range(len(lines)):
        for inner in itertools.combinations(range(1, len(lines)), cuts):
            edges = [0, *inner, len(lines)]
            splits.append((sum(map(cost, edges, edges[1:])) + cuts * 4 * math.log(len(lines)), cuts, edges[:-1]))
    least = min(splits)[0]
    return min((cuts, begins) for total, cuts, begins in splits if total <= least + 1e-6)[1]


def test_segments_are_the_cheapest_of_all_splits():
    random.seed(9)
    for _ in range(150):
        weeks = random.randint(1, 9)
        lines = [random.choice([1, 5, 20]) for _ in range(weeks)]
        level = [random.choice([0, 0.5, 1]) for _ in range(weeks)]
        hits = [round(n * p) for n, p in zip(lines, sorted(level) if random.random() < 0.5 else level)]
        assert shifts.level_segments(np.array(lines), np.array(hits)) == cheapest_split(lines, hits), (lines, hits)


def test_planted_shifts_are_found_and_steady_series_stay_whole():
    random = np.random.default_rng(1)
    lines = np.full(120, 40)
    shifted = random.binomial(40, np.repeat([0.9, 0.6, 0.85], 40))
    begins = shifts.level_segments(lines, shifted)
    assert len(begins) == 3 and abs(begins[1] - 40) <= 2 and abs(begins[2] - 80) <= 2
    assert sum(len(shifts.level_segments(lines, random.binomial(40, np.full(120, 0.8)))) > 1 for _ in range(20)) <= 1


def test_segments_cover_each_customers_weeks(spark):
    folder = data_dir("sf0.01")
    loaded = queries.loaded_star(spark, folder)
    weeks = defaultdict(list)
    for r in shifts.weekly_series(loaded, tables.inbox_drops(spark, folder)).collect():
        weeks[r.customer_id].append((r.week, r.n))
    found = defaultdict(list)
    for r in queries.otif_change_points(spark, folder).orderBy("segment_no").collect():
        found[r.customer_id].append(r)
    assert found.keys() == weeks.keys()
    for customer, segments in found.items():
        assert [s.segment_no for s in segments] == list(range(1, len(segments) + 1))
        assert [s.n_lines for s in segments] == [sum(n for week, n in weeks[customer] if s.first_week <= week <= s.last_week) for s in segments]
        assert sum(s.n_lines for s in segments) == sum(n for _, n in weeks[customer])


# --- products that fail together -----------------------------------------------------------


@pytest.mark.parametrize("sf, least", [("sf0.01", 5), ("odd", 3)])
def test_itemsets_equal_counts_of_all_subsets(spark, sf, least):
    folder = data_dir(sf)
    loaded, sent = queries.loaded_star(spark, folder), {r.drop_id: r.sent_at for r in tables.inbox_drops(spark, folder).collect()}
    latest, seen = {}, Counter()
    for r in sorted(loaded.lines.collect(), key=lambda r: (sent[r.drop_id], r.drop_id, r.row_no)):
        if r.order_id and r.product_id is not None:
            seen[r.drop_id, r.order_id, r.product_id] += 1
            latest[r.order_id, r.product_id, seen[r.drop_id, r.order_id, r.product_id]] = r.on_time_in_full
    failing = defaultdict(set)
    for (order, product, _), flag in latest.items():
        failing[order] |= {product} if flag is False else set()
    single = Counter(p for products in failing.values() for p in products)
    sets, size = {}, 2
    while found := {s: n for s, n in Counter(
        s for products in failing.values() for s in itertools.combinations(sorted(p for p in products if single[p] >= least), size)
    ).items() if n >= least}:
        sets, size = sets | found, size + 1
    got = {tuple(r.products): r for r in queries.products_failing_together(spark, folder, least).collect()}
    assert {s: r.n_orders for s, r in got.items()} == sets
    assert sets or sf == "odd"
    for s, r in got.items():
        assert math.isclose(r.support, sets[s] / len(failing))
        assert math.isclose(r.lift, r.support / math.prod(single[p] / len(failing) for p in s))


def test_sets_of_any_size_are_counted_inside_their_orders(spark):
    """Orders are made up for the test; one of them holds every product."""
    orders = [(n, [i for i in range(1, 9) if n % i < 2]) for n in range(40)] + [(99, list(range(1, 60)))]
    baskets = spark.createDataFrame(orders, "basket long, ends array<int>")
    expected = Counter(s for _, items in orders for k in range(2, 9) for s in itertools.combinations([i for i in items if i < 9], k))
    got = {tuple(r["items"]): r["n"] for r in itemsets.frequent_sets(baskets, 3).collect()}
    assert got == {s: n for s, n in expected.items() if n >= 3}
    assert max(map(len, got)) > 3


# --- silent senders ------------------------------------------------------------------------
