"""Stored tables that loaded drops are merged into, one batch at a time.

Parquet files cannot be updated in place, so each store is a *versioned*
table: a merge reads the newest version, writes the merged rows as the next
version, and readers take the newest complete version.  A ledger of applied
drops makes every merge idempotent: drops already applied are skipped, so
applying the same drops again changes nothing.  Drops are recorded under the
version that will hold them before it is written, and count once the table has
reached it: a merge that stops half-way is simply done again.

Merges touch only the keys the new drops contain.  Where order matters (as-of
order for histories) a drop that arrives late, i.e. older than drops already
applied, simply re-derives the history of the keys it touches from the kept
per-drop rows; all other keys are carried over unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from otifkit.functions.dates import parse_dmy
from otifkit.functions.flags import is_true
from otifkit.functions.numbers import safe_percent
from otifkit.operators import history
from otifkit.operators.latest_lines import IDENTITY, latest_lines
from otifkit.operators.star import Star
from otifkit.session import shared_dir

LEDGER = T.StructType([T.StructField("drop_id", T.LongType()), T.StructField("version", T.LongType())])


@dataclass
class VersionedTable:
    """A table whose versions live under ``<path>/v=<n>``."""

    spark: SparkSession
    path: str
    schema: T.StructType

    def _all(self) -> DataFrame:
        self.spark.createDataFrame([], self.schema).write.mode("ignore").parquet(f"{self.path}/v=0")
        full = T.StructType(self.schema.fields + [T.StructField("v", T.LongType())])
        return self.spark.read.schema(full).parquet(self.path)

    def version(self) -> int:
        row = self._all().select("v").distinct().agg(F.max("v").alias("v")).first()
        return int(row["v"] or 0)

    def latest(self) -> DataFrame:
        v = self.version()
        return self._all().where(F.col("v") == F.lit(v)).drop("v")

    def commit(self, rows: DataFrame) -> None:
        """Write ``rows`` as the next version (after cutting their lineage to the current one)."""
        nxt = self.version() + 1
        shared_dir(self.spark)
        rows.select(*self.schema.fieldNames()).checkpoint(eager=True).write.mode("overwrite").parquet(
            f"{self.path}/v={nxt}"
        )


class Ledger:
    """The drops each version of a table added, under ``<path>/version=<n>``."""

    def __init__(self, table: VersionedTable, path: str):
        self.table, self.path = table, path
        table.spark.createDataFrame([], LEDGER).write.mode("ignore").partitionBy("version").parquet(path)

    def applied(self) -> DataFrame:
        """Drops recorded for versions that the table has reached."""
        recorded = self.table.spark.read.schema(LEDGER).parquet(self.path)
        return recorded.where(F.col("version") <= self.table.version()).select("drop_id")

    def new_drops(self, drops: DataFrame) -> DataFrame:
        shared_dir(self.table.spark)
        return drops.select("drop_id").distinct().join(self.applied(), "drop_id", "left_anti").checkpoint(eager=True)

    def commit(self, drops: DataFrame, rows: DataFrame) -> None:
        """Record ``drops`` for the table's next version, then write ``rows`` as that version."""
        drops.select("drop_id").write.mode("overwrite").parquet(f"{self.path}/version={self.table.version() + 1}")
        self.table.commit(rows)


def _restrict(star: Star, drops: DataFrame) -> Star:
    lines = star.lines.join(drops, "drop_id", "left_semi")
    return Star(status=star.status.join(drops, "drop_id", "left_semi"), drops=drops, lines=lines)


# --- current customer table ---------------------------------------------------------

CUSTOMER_STORE = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("last_drop_id", T.LongType()),
    T.StructField("first_drop_id", T.LongType()),
    T.StructField("n_drops", T.LongType()),
    T.StructField("last_key", T.StructType([T.StructField("received_at", T.TimestampType()),
                                            T.StructField("drop_id", T.LongType())])),
    T.StructField("first_key", T.StructType([T.StructField("received_at", T.TimestampType()),
                                             T.StructField("drop_id", T.LongType())])),
])


def apply_customer_drops(spark: SparkSession, root: str, star: Star, inbox: DataFrame) -> DataFrame:
    """Upsert the loaded drops not yet applied into the stored customer table; returns the table."""
    table = VersionedTable(spark, f"{root}/customers", CUSTOMER_STORE)
    ledger = Ledger(table, f"{root}/customers_applied")
    fresh = ledger.new_drops(star.drops)
    if fresh.limit(1).count():
        updates = history.customer_store_rows(_restrict(star, fresh), inbox)
        ledger.commit(fresh, history.merge_customer_store(table.latest(), updates))
    return table.latest().select(
        "customer_id", "customer_name", "state", "currency", "last_drop_id", "first_drop_id", "n_drops"
    )


# --- customer history (SCD2) ------------------------------------------------------------

CUSTOMER_ROWS = T.StructType([
    T.StructField("drop_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
])

SCD2 = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()),
    T.StructField("first_drop_id", T.LongType()),
])


def apply_customer_history(spark: SparkSession, root: str, star: Star, inbox: DataFrame) -> DataFrame:
    """Merge new drops into the customer history, closing each replaced version.

    The per-drop customer rows are kept; the versions of every customer a new
    drop contains are re-derived from that customer's rows (so a drop that is
    older than ones already applied lands in its as-of place), and the
    versions of all other customers are carried over as stored.
    """
    rows = VersionedTable(spark, f"{root}/customer_rows", CUSTOMER_ROWS)
    hist = VersionedTable(spark, f"{root}/customer_history", SCD2)
    ledger = Ledger(hist, f"{root}/customer_history_applied")
    fresh = ledger.new_drops(star.drops)
    if fresh.limit(1).count():
        new_rows = _restrict(star, fresh).customers.join(inbox.select("drop_id", "sent_at"), "drop_id", "left")
        # An earlier merge of these drops may have stopped after it stored their rows.
        all_rows = rows.latest().join(fresh, "drop_id", "left_anti").unionByName(new_rows.select(*CUSTOMER_ROWS.fieldNames()))
        rows.commit(all_rows)
        touched = new_rows.select("customer_id").distinct()
        stored = rows.latest()
        rebuilt = history._versions(stored.join(touched, "customer_id", "left_semi"), "customer_id",
                                    ["customer_name", "state", "currency"]).select(
            "customer_id", "version", "customer_name", "state", "currency",
            F.col("sent_at").alias("valid_from"), "valid_to", F.col("drop_id").alias("first_drop_id"),
        )
        kept = hist.latest().join(touched, "customer_id", "left_anti")
        ledger.commit(fresh, kept.unionByName(rebuilt))
    return hist.latest()


# --- order-line state ---------------------------------------------------------------------

LINE_STATE = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("occurrence", T.IntegerType()),
    T.StructField("last_drop_id", T.LongType()),
    T.StructField("actual_delivery_date", T.DateType()),
    T.StructField("delivery_qty", T.DecimalType(24, 6)),
    T.StructField("on_time_in_full", T.BooleanType()),
    T.StructField("is_open", T.BooleanType()),
    T.StructField("n_drops", T.LongType()),
    T.StructField("as_of", T.StructType([T.StructField("sent_at", T.TimestampType()),
                                         T.StructField("drop_id", T.LongType())])),
])


def apply_line_state(spark: SparkSession, root: str, star: Star, inbox: DataFrame) -> DataFrame:
    """Merge new drops into the stored line-state table by line identity; the latest as-of report wins."""
    table = VersionedTable(spark, f"{root}/line_state", LINE_STATE)
    ledger = Ledger(table, f"{root}/line_state_applied")
    fresh = ledger.new_drops(star.drops)
    if fresh.limit(1).count():
        updates = history.order_line_latest_state(_restrict(star, fresh), inbox, keep_order_key=True)
        both = table.latest().unionByName(updates.select(*LINE_STATE.fieldNames()))
        state = F.struct("last_drop_id", "actual_delivery_date", "delivery_qty", "on_time_in_full", "is_open")
        merged = both.groupBy("order_id", "product_id", "occurrence").agg(
            F.max_by(state, F.col("as_of")).alias("s"), F.max("as_of").alias("as_of"),
            F.sum("n_drops").cast("long").alias("n_drops"),
        ).select("order_id", "product_id", "occurrence", "s.*", "n_drops", "as_of")
        ledger.commit(fresh, merged)
    return table.latest().drop("as_of")


# --- OTIF record to date ------------------------------------------------------------------


class GrowingTable(VersionedTable):
    """A table whose versions only add rows: version n is all rows written up to it."""

    def upto(self, version: int) -> DataFrame:
        return self._all().where(F.col("v") <= F.lit(version)).drop("v")

    def latest(self) -> DataFrame:
        return self.upto(self.version())

    def write(self, rows: DataFrame, version: int) -> None:
        """Write the rows that ``version`` adds, in place of those of an attempt that stopped."""
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/v={version}")


_AS_OF = T.StructType([T.StructField("sent_at", T.TimestampType()), T.StructField("drop_id", T.LongType())])

LINE_REPORTS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("occurrence", T.IntegerType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("month_start", T.DateType()),
    T.StructField("is_open", T.BooleanType()),
    T.StructField("is_otif", T.BooleanType()),
    T.StructField("as_of", _AS_OF),
])

OTIF_CHANGES = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("month_start", T.DateType()),
    T.StructField("n_lines", T.LongType()),
    T.StructField("n_open", T.LongType()),
    T.StructField("n_otif", T.LongType()),
])


def _contributions(reports: DataFrame, sign: int) -> DataFrame:
    """What reports add to their customer's month, or take from it."""
    figures = {"n_lines": F.lit(True), "n_open": F.col("is_open"), "n_otif": F.col("is_otif")}
    counted = reports.where("customer_id IS NOT NULL AND month_start IS NOT NULL")
    return counted.select("customer_id", "month_start", *[(c.cast("long") * sign).alias(name) for name, c in figures.items()])


def apply_otif_record(spark: SparkSession, root: str, star: Star, mail: DataFrame) -> DataFrame:
    """Count new drops' lines in the stored OTIF record of all drops so far; returns the record.

    A line counts once, as its latest drop reports it.  When a newer report arrives, what the older
    one had added to its customer and month is taken back.  Both tables only grow: a drop adds its own
    lines' reports and the changes of the months that they touch, and rewrites nothing else.
    """
    changes = GrowingTable(spark, f"{root}/otif_changes", OTIF_CHANGES)
    reports = GrowingTable(spark, f"{root}/line_reports", LINE_REPORTS)
    ledger = Ledger(changes, f"{root}/otif_record_applied")
    fresh = ledger.new_drops(star.drops)
    if fresh.limit(1).count():
        version = changes.version()
        lines = latest_lines(_restrict(star, fresh), mail, ["customer_id", "agreed_delivery_date", "actual_delivery_date", "on_time_in_full"])
        new = lines.select(
            *IDENTITY, "customer_id", F.trunc(parse_dmy("agreed_delivery_date"), "month").alias("month_start"),
            parse_dmy("actual_delivery_date").isNull().alias("is_open"), is_true("on_time_in_full").alias("is_otif"), "as_of",
        )
        row = F.struct(*LINE_REPORTS.fieldNames())
        known = reports.upto(version).join(new.select(*IDENTITY), IDENTITY, "left_semi").groupBy(*IDENTITY).agg(F.max_by(row, "as_of").alias("old"))
        both = new.select(*IDENTITY, row.alias("new")).join(known, IDENTITY, "left").where("old IS NULL OR new.as_of > old.as_of")
        both = both.checkpoint(eager=True)
        reports.write(both.select("new.*"), version + 1)
        moved = _contributions(both.select("new.*"), 1).union(_contributions(both.where("old IS NOT NULL").select("old.*"), -1))
        ledger.commit(fresh, _summed(moved).where("n_lines <> 0 OR n_open <> 0 OR n_otif <> 0"))
    record = _summed(changes.latest()).where("n_lines > 0")
    return record.select("*", safe_percent("n_otif", "n_lines").alias("otif_pct"))


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy("customer_id", "month_start").agg(*[F.sum(c).alias(c) for c in ("n_lines", "n_open", "n_otif")])
