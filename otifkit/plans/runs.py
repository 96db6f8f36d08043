"""The refresh run: from matching e-mails to published report tables.

A *run* is one matching e-mail.  Its lines are the drop's staged rows, or, for
a drop that only exists as raw CSV text, the rows conformed from that text.
Runs are independent of each other, so any number of them are processed
together as one batch of Spark jobs keyed by ``drop_id``.

Publishing follows a write-then-commit protocol on plain Parquet:

1. lines that only exist as CSV text are conformed and written once to the
   warehouse; lines already staged are read where they are, not copied;
2. every result table is written under ``batch_id=<new id>``;
3. only then are the batch's runs appended to the ``runs`` table.

Readers join through ``runs``, so a batch that dies before step 3 is never
seen, a failed run writes no results, and re-processing a run that is already
recorded adds nothing.  The current run is the published run with the
greatest arrival number.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from otifkit.operators import audits, figures, metrics, rankings, report, star
from otifkit.session import shared_dir
from otifkit.schemas import (
    CSV_LINES,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    DIM_TARGETS,
    FACT_AGGREGATE,
    FACT_ORDER_LINE,
    METRIC_ROW,
    RANKING_ROW,
    STAGED_LINE,
)
from otifkit.sources.csv_text import csv_drop_ingest, csv_quarantine
from otifkit.sources.inbox import DEFAULT_PHRASE, inbox_trigger_match
from otifkit.sources.staging import staged_lines


def _with(schema: T.StructType, *extra: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(n, t, True) for n, t in extra])


RUNS = T.StructType([
    T.StructField("drop_id", T.LongType()),
    T.StructField("arrival_seq", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("run_ts", T.TimestampType()),
    T.StructField("batch_id", T.StringType()),
])

REPORTS = T.StructType([
    T.StructField("drop_id", T.LongType()),
    T.StructField("run_ts", T.TimestampType()),
    T.StructField("data_text", T.StringType()),
    T.StructField("prompt", T.StringType()),
])

LOG = T.StructType([
    T.StructField("drop_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("message", T.StringType()),
])

_TS = ("run_ts", T.TimestampType())

CONSOLIDATED = T.StructType([
    T.StructField("drop_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("section", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DecimalType(24, 6)),
    T.StructField("notes", T.StringType()),
    T.StructField("insight_type", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("entity_id", T.StringType()),
    T.StructField("entity_name", T.StringType()),
    T.StructField("n_lines", T.LongType()),
])

LINE_QUARANTINE = T.StructType([
    T.StructField("drop_id", T.LongType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("reasons", T.ArrayType(T.StringType())),
])

CSV_QUARANTINE = T.StructType([
    T.StructField("drop_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("field", T.StringType()),
])

# Result tables, kept by batch in folders ``batch_id=<id>``, with their declared schemas.
RESULT_TABLES: dict[str, T.StructType] = {
    "dim_customers": DIM_CUSTOMERS,
    "dim_products": DIM_PRODUCTS,
    "dim_targets_orders": DIM_TARGETS,
    "fact_order_line": FACT_ORDER_LINE,
    "fact_aggregate": FACT_AGGREGATE,
    "qc_summary": _with(METRIC_ROW, _TS),
    "insights_summary": _with(METRIC_ROW, _TS),
    "insights_detail": _with(RANKING_ROW, _TS),
    "consolidated_report": CONSOLIDATED,
    "reports": REPORTS,
    "line_quarantine": LINE_QUARANTINE,
    "csv_quarantine": CSV_QUARANTINE,
}

TABLES: dict[str, T.StructType] = {**RESULT_TABLES, "runs": RUNS, "run_log": LOG, "staging": STAGED_LINE}


@dataclass
class Batch:
    """Runs processed together: their id in the result tables and their time stamp."""

    run_ts: dt.datetime = field(default_factory=lambda: dt.datetime.now(dt.timezone.utc))
    batch_id: str = field(default_factory=lambda: uuid.uuid4().hex)


@dataclass
class Warehouse:
    """Table folders under one root in the shared file system."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def create_tables(self) -> None:
        """Create every table that is missing, with its declared schema; leave existing ones alone."""
        for name in TABLES:
            empty = self.spark.createDataFrame([], self.schema(name)).write.mode("ignore")
            (empty.partitionBy("batch_id") if name in RESULT_TABLES else empty).parquet(self.path(name))

    def schema(self, table: str) -> T.StructType:
        return _with(TABLES[table], ("batch_id", T.StringType())) if table in RESULT_TABLES else TABLES[table]

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(self.schema(table)).parquet(self.path(table))

    def write_batch(self, table: str, rows: DataFrame, batch: Batch) -> DataFrame:
        """Write a batch's rows of a result table, stamped where it has a ``run_ts``, and read them back."""
        columns = RESULT_TABLES[table].fieldNames()
        if "run_ts" in columns:
            rows = rows.withColumn("run_ts", F.lit(batch.run_ts).cast("timestamp"))
        rows.select(*columns).write.mode("overwrite").option("compression", "zstd").parquet(f"{self.path(table)}/batch_id={batch.batch_id}")
        return self.read(table).where(F.col("batch_id") == batch.batch_id).drop("batch_id")

    def replace_staging(self, lines: DataFrame) -> DataFrame:
        """Overwrite the staging table with ``lines`` and read it back."""
        lines.select(*STAGED_LINE.fieldNames()).write.mode("overwrite").parquet(self.path("staging"))
        return self.read("staging")

    def runs(self) -> DataFrame:
        """Recorded runs with ``is_current`` marking the latest published one."""
        runs = self.read("runs")
        latest = runs.where(F.col("status") == "published").agg(F.max("arrival_seq").alias("_cur"))
        return runs.crossJoin(latest).withColumn(
            "is_current", F.coalesce(F.col("arrival_seq") == F.col("_cur"), F.lit(False))
        ).drop("_cur")

    def read_published(self, table: str, current_only: bool = True) -> DataFrame:
        """Rows of a result table that belong to published runs (the current one by default).

        The current run is one row, so its batch is a constant that selects a single folder.
        """
        published = self.runs().where(F.col("status") == "published")
        if current_only:
            run = published.where("is_current").first()
            mine = (F.col("batch_id") == run.batch_id) & (F.col("drop_id") == run.drop_id) if run else F.lit(False)
            return self.read(table).where(mine).drop("batch_id")
        keys = published.select("drop_id", "batch_id")
        return self.read(table).join(keys, ["drop_id", "batch_id"], "left_semi").drop("batch_id")


def matching_runs(inbox: DataFrame, phrase: str = DEFAULT_PHRASE) -> DataFrame:
    """The e-mails that start a run, numbered in arrival order."""
    return inbox_trigger_match(inbox, phrase).select("drop_id", "arrival_seq")


def text_only_lines(runs: DataFrame, raw: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """CSV text of the given runs whose drops have no staged rows."""
    ids = runs.select("drop_id")
    staged_ids = raw.select("drop_id").distinct()
    return csv_lines.join(ids, "drop_id", "left_semi").join(staged_ids, "drop_id", "left_anti")


def run_lines(runs: DataFrame, raw: DataFrame, csv_lines: DataFrame, aliases: DataFrame, store: str | None = None) -> DataFrame:
    """Staged lines of the given runs; drops only found as CSV text are conformed from it.

    With a folder to ``store`` them in, conformed lines are written there and read back, so text is parsed once.
    """
    staged = staged_lines(raw.join(F.broadcast(runs.select("drop_id")), "drop_id", "left_semi"))
    from_text = csv_drop_ingest(text_only_lines(runs, raw, csv_lines), aliases)
    if store:
        from_text.write.mode("overwrite").option("compression", "zstd").parquet(store)
        from_text = raw.sparkSession.read.schema(STAGED_LINE).parquet(store)
    return staged.unionByName(from_text)


def ingest_attachments(wh: Warehouse, lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """Store attachment lines as text once; from there, valid ones go to staging and others to quarantine."""
    path = wh.path("attachment_lines")
    lines.write.mode("overwrite").parquet(path)
    stored = wh.spark.read.schema(CSV_LINES).parquet(path)
    wh.write_batch("csv_quarantine", csv_quarantine(stored, aliases), Batch())
    return wh.replace_staging(csv_drop_ingest(stored, aliases))


def load_star(
    wh: Warehouse, lines: DataFrame, batch: Batch, drops: DataFrame | None = None, copies: bool = False
) -> tuple[star.Star, DataFrame]:
    """Write the five star tables of every drop that loads; returns them and their line counts.  A failed drop writes nothing.

    ``copies`` tells that lines may be repeated.
    """
    s, counts = figures.counted_star(staged_lines(lines) if copies else lines, drops)
    wh.write_batch("dim_customers", s.customers, batch)
    wh.write_batch("dim_products", s.products, batch)
    wh.write_batch("dim_targets_orders", s.targets, batch)
    fact = wh.write_batch("fact_order_line", s.fact, batch)
    orders = wh.write_batch("fact_aggregate", star.fact_aggregate(fact), batch)
    sizes = orders.groupBy("drop_id").agg(F.count(F.lit(1)).alias("_n"))
    n_orders = F.when(F.col("status") == "loaded", F.coalesce("_n", F.lit(0).cast("long")))
    status = s.status.join(sizes, "drop_id", "left").withColumn("n_orders", n_orders).drop("_n")
    return replace(s, status=status), counts


def process_runs(
    wh: Warehouse,
    runs: DataFrame,
    raw: DataFrame,
    csv_lines: DataFrame,
    aliases: DataFrame,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Process the runs not yet recorded and publish them; returns one summary row per processed run.

    Summary columns: drop_id, arrival_seq, status, n_report_lines, data_text.
    """
    spark = wh.spark
    wh.create_tables()
    batch = Batch(run_ts) if run_ts else Batch()
    todo = runs.join(wh.read("runs").select("drop_id"), "drop_id", "left_anti").select("drop_id", "arrival_seq")
    shared_dir(spark)
    todo = todo.checkpoint(eager=True)

    # 1. The batch's lines; those conformed from text are written once and read back.
    lines = run_lines(todo, raw, csv_lines, aliases, wh.path(f"conformed_lines/batch_id={batch.batch_id}"))
    # Lines that break a line rule, and CSV lines that could not be typed, go to their own tables.
    wh.write_batch("line_quarantine", audits.invalid_lines_quarantine(lines), batch)
    wh.write_batch("csv_quarantine", csv_quarantine(text_only_lines(todo, raw, csv_lines), aliases), batch)

    # 2. Star, metrics, rankings and report of every loaded run, each from the tables written before it.
    s, counts = load_star(wh, lines, batch, drops=todo)
    qc = wh.write_batch("qc_summary", metrics.qc_summary(s, counts), batch)
    kpi = wh.write_batch("insights_summary", metrics.insights_summary(s, counts), batch)
    detail = wh.write_batch("insights_detail", rankings.insights_detail(s), batch)
    rep = wh.write_batch("consolidated_report", report.consolidated_report(qc, kpi, detail), batch)
    text = report.report_text(rep)
    reports = wh.write_batch("reports", text.join(report.report_prompt(text), "drop_id"), batch)
    # 3. Staging holds the lines of the latest run; a pass without new runs leaves it alone.
    last = todo.orderBy(F.col("arrival_seq").desc()).limit(1).select("drop_id")
    if not last.isEmpty():
        # Stored first, as ``raw`` may be the staging table itself.
        wh.replace_staging(lines.join(F.broadcast(last), "drop_id", "left_semi").checkpoint())

    # 4. Commit: record the runs.
    recorded = todo.join(s.status, "drop_id").select(
        "drop_id", "arrival_seq",
        F.when(F.col("status") == "loaded", F.lit("published")).otherwise(F.lit("failed")).alias("status"),
        "reason",
        F.lit(batch.run_ts).cast("timestamp").alias("run_ts"),
        F.lit(batch.batch_id).alias("batch_id"),
    )
    recorded.write.mode("append").parquet(wh.path("runs"))

    n_lines = rep.groupBy("drop_id").agg(F.count(F.lit(1)).cast("int").alias("n_report_lines"))
    return (
        wh.read("runs").where(F.col("batch_id") == batch.batch_id)
        .join(n_lines, "drop_id", "left")
        .join(reports.select("drop_id", "data_text"), "drop_id", "left")
        .select("drop_id", "arrival_seq", "status", "n_report_lines", "data_text")
    )


def staging_replace(inbox: DataFrame, raw: DataFrame, phrase: str = DEFAULT_PHRASE) -> DataFrame:
    """The staging table after every run has replaced it: the last run's distinct lines."""
    runs = matching_runs(inbox, phrase).join(raw.select("drop_id").distinct(), "drop_id", "left_semi")
    last = runs.orderBy(F.col("arrival_seq").desc()).limit(1).select("drop_id")
    return staged_lines(raw.join(last, "drop_id", "left_semi"))


# --- resuming after a stop ----------------------------------------------------

def _status_rank():
    """For log rows written at the same instant: published over failed over started."""
    return F.when(F.col("status") == "published", 3).when(F.col("status") == "failed", 2).otherwise(1)


def resume_actions(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Per matching e-mail: its last logged status and whether to skip, redo or start it."""
    last = log.dropDuplicates().groupBy("drop_id").agg(
        F.max_by(F.col("status"), F.struct(F.col("logged_at"), _status_rank().alias("r"))).alias("last_status")
    )
    return runs.join(last, "drop_id", "left").select(
        "drop_id", "arrival_seq", "last_status",
        F.when(F.col("last_status").isin("published", "failed"), F.lit("skip"))
        .when(F.col("last_status") == "started", F.lit("redo"))
        .otherwise(F.lit("new")).alias("action"),
    )


def resume(
    wh: Warehouse,
    inbox: DataFrame,
    raw: DataFrame,
    csv_lines: DataFrame,
    aliases: DataFrame,
    prior_log: DataFrame,
    phrase: str = DEFAULT_PHRASE,
) -> DataFrame:
    """Skip finished runs, redo unfinished ones, start new ones; log each start and outcome.

    The log consulted is the prior log plus the warehouse's own, so a second
    resume finds everything finished and processes nothing.  Returns the
    actions decided on this resume.
    """
    wh.create_tables()
    log = prior_log.select(*LOG.fieldNames()).unionByName(wh.read("run_log"))
    actions = resume_actions(matching_runs(inbox, phrase), log).checkpoint(eager=True)
    todo = actions.where(F.col("action") != "skip").select("drop_id", "arrival_seq")
    started = dt.datetime.now(dt.timezone.utc)
    todo.select("drop_id", F.lit("started").alias("status"), F.lit(started).cast("timestamp").alias("logged_at"),
                F.lit(None).cast("string").alias("message")).write.mode("append").parquet(wh.path("run_log"))
    # An unfinished attempt never reached the commit step, so it left no row in
    # ``runs`` and is processed afresh.
    summary = process_runs(wh, todo, raw, csv_lines, aliases, started).checkpoint(eager=True)
    done = dt.datetime.now(dt.timezone.utc)
    summary.select("drop_id", "status", F.lit(done).cast("timestamp").alias("logged_at"),
                   F.lit(None).cast("string").alias("message")).write.mode("append").parquet(wh.path("run_log"))
    return actions
