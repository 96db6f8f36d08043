"""Change tracking across drops: attribute histories, merges into current
tables, line state over time and drop-to-drop differences.

Ordering across drops uses the e-mail's as-of time (``sent_at``) or its
arrival time (``received_at``), with ``drop_id`` breaking ties.  Windows here
run over one row per (key, drop), never over lines, so their partitions grow
with the number of drops a key appears in, not with line volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from otifkit.functions.dates import parse_dmy
from otifkit.functions.numbers import dec, round6
from otifkit.functions.text import is_blank
from otifkit.operators.ordering import row_number_within
from otifkit.operators.rankings import otif_by_customer
from otifkit.operators.star import Star
from otifkit.schemas import STAGING_NAMES


def _with_sent_at(df: DataFrame, inbox: DataFrame) -> DataFrame:
    return df.join(inbox.select("drop_id", "sent_at"), "drop_id", "left")


def _versions(rows: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Keep the rows where ``attrs`` differ from the key's previous row (nulls equal)."""
    w = Window.partitionBy(key).orderBy(F.col("sent_at").asc_nulls_last(), "drop_id")
    value = F.struct(*[F.col(a) for a in attrs])
    prev = F.lag(value).over(w)
    first = F.row_number().over(w) == 1
    starts = rows.withColumn("_new", first | ~value.eqNullSafe(prev)).where("_new")
    vw = Window.partitionBy(key).orderBy(F.col("sent_at").asc_nulls_last(), "drop_id")
    return starts.withColumn("version", F.row_number().over(vw).cast("int")).withColumn(
        "valid_to", F.lead("sent_at").over(vw)
    )


def customer_scd2_history(star: Star, inbox: DataFrame) -> DataFrame:
    """Versions of each customer's (name, state, currency) across loaded drops in as-of order."""
    rows = _with_sent_at(star.customers, inbox)
    v = _versions(rows, "customer_id", ["customer_name", "state", "currency"])
    return v.select(
        "customer_id", "version", "customer_name", "state", "currency",
        F.col("sent_at").alias("valid_from"), "valid_to", F.col("drop_id").alias("first_drop_id"),
    )


def product_price_history(star: Star, inbox: DataFrame) -> DataFrame:
    """Versions of each product's unit price across loaded drops in as-of order."""
    rows = _with_sent_at(star.products.select("drop_id", "product_id", "price_usd"), inbox)
    v = _versions(rows, "product_id", ["price_usd"])
    w = Window.partitionBy("product_id").orderBy("version")
    prev = F.lag("price_usd").over(w)
    change = F.when(
        (prev != 0) & (F.col("price_usd") != 0),
        round6((F.col("price_usd") - prev).cast("decimal(38,6)") * 100 / prev.cast("decimal(38,6)")),
    )
    return v.select(
        "product_id", "version", "price_usd", F.col("sent_at").alias("valid_from"), "valid_to",
        change.alias("change_pct"),
    )


# --- current customer table --------------------------------------------------

CUSTOMER_STORE_COLUMNS = [
    "customer_id", "customer_name", "state", "currency",
    "last_drop_id", "first_drop_id", "n_drops", "last_key", "first_key",
]


def _arrival_key(received_at: Column, drop_id: Column) -> Column:
    return F.struct(received_at.alias("received_at"), drop_id.alias("drop_id"))


def customer_store_rows(star: Star, inbox: DataFrame) -> DataFrame:
    """One store row per (customer, drop): what applying that drop alone would store."""
    rows = star.customers.join(inbox.select("drop_id", "received_at"), "drop_id", "left")
    key = _arrival_key(F.col("received_at"), F.col("drop_id"))
    return rows.select(
        "customer_id", "customer_name", "state", "currency",
        F.col("drop_id").alias("last_drop_id"), F.col("drop_id").alias("first_drop_id"),
        F.lit(1).cast("long").alias("n_drops"), key.alias("last_key"), key.alias("first_key"),
    )


def merge_customer_store(store: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``store``: the latest arrival wins, the first is kept, drops are counted.

    Both inputs have ``CUSTOMER_STORE_COLUMNS``.  The merge is associative and
    order-free (it compares arrival keys, not input order), so a late drop is
    placed by its arrival time.  Callers pass only drops not yet applied, which
    makes re-applying a drop a no-op.
    """
    both = store.select(*CUSTOMER_STORE_COLUMNS).unionByName(updates.select(*CUSTOMER_STORE_COLUMNS))
    attrs = F.struct("customer_name", "state", "currency", "last_drop_id")
    merged = both.groupBy("customer_id").agg(
        F.max_by(attrs, F.col("last_key")).alias("_last"),
        F.max("last_key").alias("last_key"),
        F.min_by(F.col("first_drop_id"), F.col("first_key")).alias("first_drop_id"),
        F.min("first_key").alias("first_key"),
        F.sum("n_drops").cast("long").alias("n_drops"),
    )
    return merged.select(
        "customer_id", "_last.customer_name", "_last.state", "_last.currency", "_last.last_drop_id",
        "first_drop_id", "n_drops", "last_key", "first_key",
    )


def customer_dim_merge(star: Star, inbox: DataFrame, store: DataFrame | None = None) -> DataFrame:
    """The current customer table after applying every loaded drop in arrival order."""
    updates = customer_store_rows(star, inbox)
    if store is None:
        store = updates.limit(0)
    merged = merge_customer_store(store, updates)
    return merged.select("customer_id", "customer_name", "state", "currency", "last_drop_id", "first_drop_id", "n_drops")


# --- line state ----------------------------------------------------------------


def line_identities(lines: DataFrame) -> DataFrame:
    """Lines with an identity (order_id, product_id, occurrence) within their drop.

    Lines with a null or empty order id or a null product id have none and are
    left out.  ``occurrence`` numbers a drop's lines of one (order, product)
    pair by file position.
    """
    keyed = lines.where(
        F.col("order_id").isNotNull() & (F.col("order_id") != F.lit("")) & F.col("product_id").isNotNull()
    )
    return row_number_within(keyed, ["drop_id", "order_id", "product_id"], "row_no", "occurrence")


def order_line_latest_state(star: Star, inbox: DataFrame, keep_order_key: bool = False) -> DataFrame:
    """Each order line's latest reported delivery state, drops applied in as-of order.

    With ``keep_order_key`` the (sent_at, drop_id) key of the winning report is
    kept as ``as_of``, which is what a later merge compares.
    """
    ids = _with_sent_at(line_identities(star.lines), inbox)
    order_key = F.struct(F.col("sent_at").alias("sent_at"), F.col("drop_id").alias("drop_id"))
    state = F.struct(
        F.col("drop_id").alias("last_drop_id"),
        parse_dmy("actual_delivery_date").alias("actual_delivery_date"),
        F.col("delivery_qty"),
        F.col("on_time_in_full"),
    )
    agg = ids.groupBy("order_id", "product_id", "occurrence").agg(
        F.max_by(state, order_key).alias("s"), F.count_distinct("drop_id").alias("n_drops"),
        F.max(order_key).alias("as_of"),
    )
    out = agg.select(
        "order_id", "product_id", "occurrence", "s.last_drop_id", "s.actual_delivery_date", "s.delivery_qty",
        "s.on_time_in_full", F.col("s.actual_delivery_date").isNull().alias("is_open"), "n_drops", "as_of",
    )
    return out if keep_order_key else out.drop("as_of")


def cross_drop_customer_trend(star: Star, inbox: DataFrame) -> DataFrame:
    """Each customer's OTIF% per loaded drop against its previous loaded drop in as-of order."""
    per = _with_sent_at(otif_by_customer(star), inbox)
    w = Window.partitionBy("customer_id").orderBy(F.col("sent_at").asc_nulls_last(), "drop_id")
    prev_pct = F.lag("otif_pct").over(w)
    return per.select(
        "drop_id", "customer_id", "sent_at", "otif_pct", "n_lines",
        F.lag("drop_id").over(w).alias("prev_drop_id"),
        prev_pct.alias("prev_otif_pct"),
        dec(F.col("otif_pct") - prev_pct).alias("delta_pct"),
    )


def predecessors(star: Star, inbox: DataFrame) -> DataFrame:
    """Each loaded drop's previous loaded drop from the same sender (strictly earlier sent_at)."""
    drops = star.drops.join(inbox.select("drop_id", "sender", "sent_at"), "drop_id")
    micros = F.unix_micros("sent_at")
    w = Window.partitionBy("sender").orderBy(micros).rangeBetween(Window.unboundedPreceding, -1)
    prev = F.max(F.struct(micros.alias("t"), F.col("drop_id").alias("d"))).over(w)
    return drops.select("drop_id", prev["d"].alias("prev_drop_id")).where(F.col("prev_drop_id").isNotNull())


def drop_change_summary(star: Star, inbox: DataFrame) -> DataFrame:
    """Lines added, removed, changed, unchanged and newly delivered since the sender's previous drop.

    A drop's lines count as its own and as the earlier ones of the drops that follow it.  They are
    tagged so in one join with the small table of drops, and grouped once by line; 128 bits of hashes
    stand for a line's content.
    """
    pairs = predecessors(star, inbox)
    roles = pairs.select("drop_id", F.col("drop_id").alias("pair"), F.lit(True).alias("now")).union(
        pairs.select("prev_drop_id", "drop_id", F.lit(False))
    )
    # Hash functions skip nulls; the null flags keep a value in one column apart from the same value in the next.
    content = [x for c in STAGING_NAMES for x in (F.col(c), F.col(c).isNull())]
    lines = line_identities(star.lines.select(
        "drop_id", "row_no", "order_id", "product_id", F.xxhash64(*content).alias("h1"), F.xxhash64(F.lit(1), *content).alias("h2"),
        is_blank("actual_delivery_date").alias("blank"), parse_dmy("actual_delivery_date").isNotNull().alias("delivered"),
    ))
    now, before = F.col("now"), ~F.col("now")
    both = lines.join(roles, "drop_id").groupBy("pair", "order_id", "product_id", "occurrence").agg(
        *[F.max(F.when(when, F.col(h))).alias(f"{side}_{h}") for side, when in (("new", now), ("old", before)) for h in ("h1", "h2")],
        F.bool_or(now & F.col("delivered")).alias("delivered"), F.bool_or(before & F.col("blank")).alias("was_blank"),
    )
    in_now, in_old = F.col("new_h1").isNotNull(), F.col("old_h1").isNotNull()
    same = (F.col("new_h1") == F.col("old_h1")) & (F.col("new_h2") == F.col("old_h2"))
    per = both.groupBy(F.col("pair").alias("drop_id")).agg(
        F.count_if(in_now & ~in_old).alias("n_added"),
        F.count_if(~in_now & in_old).alias("n_removed"),
        F.count_if(~same).alias("n_changed"),
        F.count_if(same).alias("n_unchanged"),
        F.count_if(~same & F.col("was_blank") & F.col("delivered")).alias("n_newly_delivered"),
    )
    zero = F.lit(0).cast("long")
    return pairs.join(per, "drop_id", "left").select(
        "drop_id", "prev_drop_id",
        *[F.coalesce(c, zero).alias(c) for c in ["n_added", "n_removed", "n_changed", "n_unchanged", "n_newly_delivered"]],
    )
