"""Declared schemas of the input and output tables.

Every table is bound by column name to a fixed ``StructType``; nothing is
inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

DEC = T.DecimalType(24, 6)
DEC_SQL = "decimal(24,6)"

# The 21 staging columns of one order line, in file order.
STAGING_COLUMNS: list[tuple[str, T.DataType]] = [
    ("order_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("customer_name", T.StringType()),
    ("customer_id_agg", T.StringType()),
    ("state", T.StringType()),
    ("currency", T.StringType()),
    ("product_id", T.StringType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
    ("price_usd", DEC),
    ("order_qty", DEC),
    ("delivery_qty", DEC),
    ("order_placement_date", T.StringType()),
    ("agreed_delivery_date", T.StringType()),
    ("actual_delivery_date", T.StringType()),
    ("on_time", T.BooleanType()),
    ("in_full", T.BooleanType()),
    ("on_time_in_full", T.BooleanType()),
    ("ontime_target_pct", DEC),
    ("infull_target_pct", DEC),
    ("otif_target_pct", DEC),
]

STAGING_NAMES = [n for n, _ in STAGING_COLUMNS]
TEXT_COLUMNS = [n for n, t in STAGING_COLUMNS if isinstance(t, T.StringType)]
NUMBER_COLUMNS = [n for n, t in STAGING_COLUMNS if isinstance(t, T.DecimalType)]
FLAG_COLUMNS = ["on_time", "in_full", "on_time_in_full"]
DATE_COLUMNS = ["order_placement_date", "agreed_delivery_date", "actual_delivery_date"]


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# A staged line: the drop it came with, its position in the file, then the 21 columns.
STAGED_LINE = _struct([("drop_id", T.LongType()), ("row_no", T.LongType())] + STAGING_COLUMNS)

INBOX_DROPS = _struct([
    ("drop_id", T.LongType()),
    ("received_at", T.TimestampType()),
    ("sent_at", T.TimestampType()),
    ("sender", T.StringType()),
    ("subject", T.StringType()),
    ("file_name", T.StringType()),
    ("n_bytes", T.LongType()),
])

CSV_LINES = _struct([("drop_id", T.LongType()), ("line_no", T.LongType()), ("line", T.StringType())])

HEADER_ALIASES = _struct([("source_header", T.StringType()), ("staging_column", T.StringType())])

RUN_LOG = _struct([
    ("drop_id", T.LongType()),
    ("status", T.StringType()),
    ("logged_at", T.TimestampType()),
    ("message", T.StringType()),
])

TABLE_SCHEMAS = {
    "order_lines_raw": STAGED_LINE,
    "inbox_drops": INBOX_DROPS,
    "correction_lines": STAGED_LINE,
    "correction_drops": INBOX_DROPS,
    "csv_lines": CSV_LINES,
    "header_aliases": HEADER_ALIASES,
    "run_log": RUN_LOG,
}

# Result tables of one run.
METRIC_ROW = _struct([
    ("drop_id", T.LongType()),
    ("metric", T.StringType()),
    ("value", DEC),
    ("notes", T.StringType()),
])

RANKING_ROW = _struct([
    ("drop_id", T.LongType()),
    ("insight_type", T.StringType()),
    ("rank", T.IntegerType()),
    ("entity_id", T.StringType()),
    ("entity_name", T.StringType()),
    ("value", DEC),
    ("n_lines", T.LongType()),
    ("notes", T.StringType()),
])

DIM_CUSTOMERS = _struct([
    ("drop_id", T.LongType()),
    ("customer_id", T.StringType()),
    ("customer_name", T.StringType()),
    ("state", T.StringType()),
    ("currency", T.StringType()),
])

DIM_PRODUCTS = _struct([
    ("drop_id", T.LongType()),
    ("product_id", T.StringType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
    ("price_usd", DEC),
])

DIM_TARGETS = _struct([
    ("drop_id", T.LongType()),
    ("customer_id", T.StringType()),
    ("ontime_target", DEC),
    ("infull_target", DEC),
    ("otif_target", DEC),
])

FACT_ORDER_LINE = _struct([
    ("drop_id", T.LongType()),
    ("row_no", T.LongType()),
    ("order_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("product_id", T.StringType()),
    ("order_qty", DEC),
    ("delivery_qty", DEC),
    ("order_placement_date", T.DateType()),
    ("agreed_delivery_date", T.DateType()),
    ("actual_delivery_date", T.DateType()),
    ("on_time", T.BooleanType()),
    ("in_full", T.BooleanType()),
    ("on_time_in_full", T.BooleanType()),
])

FACT_AGGREGATE = _struct([
    ("drop_id", T.LongType()),
    ("order_id", T.StringType()),
    ("on_time", T.BooleanType()),
    ("in_full", T.BooleanType()),
    ("on_time_in_full", T.BooleanType()),
])

LOAD_STATUS = _struct([
    ("drop_id", T.LongType()),
    ("status", T.StringType()),
    ("reason", T.StringType()),
    ("n_lines", T.LongType()),
    ("n_customers", T.LongType()),
    ("n_products", T.LongType()),
    ("n_targets", T.LongType()),
    ("n_orders", T.LongType()),
])
