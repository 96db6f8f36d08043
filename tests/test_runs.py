"""Publishing laws of the run pipeline and of resuming after a stop."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import functions as F

from otifkit.operators import audits
from otifkit.plans import runs
from otifkit.sources import tables
from tests.conftest import data_dir


def _inputs(spark, folder):
    return (tables.inbox_drops(spark, folder), tables.order_lines_raw(spark, folder),
            tables.csv_lines(spark, folder), tables.header_aliases(spark, folder))


def test_publish_is_once_and_failed_runs_stay_invisible(spark):
    folder = data_dir("sf0.001")
    wh = runs.Warehouse(spark, tempfile.mkdtemp(prefix="otifkit-wh-"))
    inbox, raw, csv, aliases = _inputs(spark, folder)
    summary = runs.process_runs(wh, runs.matching_runs(inbox), raw, csv, aliases).collect()
    first = sorted(tuple(r) for r in wh.runs().collect())
    assert sum(1 for r in wh.runs().collect() if r["is_current"]) == 1
    for r in summary:
        if r["status"] == "published":
            assert r["n_report_lines"] == len(r["data_text"].split("\n"))
        else:
            assert r["n_report_lines"] is None and r["data_text"] is None
    # Processing the whole sequence again records and writes nothing new.
    again = runs.process_runs(wh, runs.matching_runs(inbox), raw, csv, aliases).collect()
    assert again == []
    assert sorted(tuple(r) for r in wh.runs().collect()) == first
    reports = wh.read_published("reports", current_only=False)
    assert reports.count() == sum(1 for r in summary if r["status"] == "published")
    failed = [r["drop_id"] for r in summary if r["status"] == "failed"]
    visible = wh.read_published("qc_summary", current_only=False).select("drop_id").distinct().collect()
    assert not set(failed) & {r["drop_id"] for r in visible}
    expected = audits.invalid_lines_quarantine(runs.run_lines(runs.matching_runs(inbox), raw, csv, aliases))
    assert wh.read("line_quarantine").count() == expected.count() > 0
    plan = wh.read_published("qc_summary")._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*batch_id", plan)
    current = wh.read_published("qc_summary").select("drop_id").distinct().collect()
    cur_run = [r["drop_id"] for r in wh.runs().collect() if r["is_current"]]
    assert [r["drop_id"] for r in current] == cur_run


def test_resume_twice_processes_nothing(spark):
    folder = data_dir("sf0.001")
    wh = runs.Warehouse(spark, tempfile.mkdtemp(prefix="otifkit-wh-"))
    inbox, raw, csv, aliases = _inputs(spark, folder)
    log = tables.run_log(spark, folder)
    first = runs.resume(wh, inbox, raw, csv, aliases, log).collect()
    assert {r["action"] for r in first} <= {"skip", "redo", "new"}
    second = runs.resume(wh, inbox, raw, csv, aliases, log).collect()
    assert all(r["action"] == "skip" for r in second)
    logged = wh.read("run_log").where(F.col("status") == "started").count()
    assert logged == sum(1 for r in first if r["action"] != "skip")


def test_staging_holds_only_the_last_run(spark):
    folder = data_dir("sf0.01")
    inbox, raw, _, _ = _inputs(spark, folder)
    staged = runs.staging_replace(inbox, raw)
    assert staged.select("drop_id").distinct().count() == 1
    assert staged.count() == staged.select("drop_id", "row_no").distinct().count()
