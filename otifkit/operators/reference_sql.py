"""Reference SQL (DuckDB dialect) stating what the star, metric, ranking and
report jobs return, used by the test suite to check the Spark plans.

The SQL reads the input tables registered as views under their own names
(``order_lines_raw`` ...).  It is written the straightforward way (explicit
dimension tables, GROUP BY ... HAVING for key checks, window ranks) so that it
checks the Spark plans rather than mirroring them.  Percentages use integer
arithmetic so both engines round half up at exactly the same digits.
"""

from __future__ import annotations

from otifkit.operators.report import DEFAULT_PREAMBLE

# Unicode white space (the White_Space property) as an RE2 character class.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _blank(x: str) -> str:
    return f"({x} IS NULL OR {_trim(x)} = '')"


def _date(x: str) -> str:
    t = _trim(x)
    return (
        f"(CASE WHEN NOT {_blank(x)} AND regexp_full_match({t}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') "
        f"AND CAST(substr({t}, -4) AS INTEGER) >= 1 "
        f"THEN CAST(try_strptime({t}, '%d-%m-%Y') AS DATE) END)"
    )


def _bad_date(x: str) -> str:
    return f"(NOT {_blank(x)} AND {_date(x)} IS NULL)"


def _pct(k: str, n: str) -> str:
    """100*k/n rounded half up to 6 places, for whole k >= 0 and n > 0."""
    return (
        f"(CASE WHEN ({n}) > 0 THEN CAST(CAST((200000000::HUGEINT * ({k}) + ({n})) // (2 * ({n})) AS DECIMAL(38,0)) "
        f"* 0.000001 AS DECIMAL(24,6)) END)"
    )


_DATES = ["order_placement_date", "agreed_delivery_date", "actual_delivery_date"]

# Distinct lines, the three dimensions of every drop, and the loaded drops' facts.
STAR_CTES = f"""
lines AS (SELECT DISTINCT * FROM order_lines_raw),
cust_dim AS (
  SELECT DISTINCT drop_id, customer_id, customer_name, state,
         COALESCE(NULLIF(currency, ''), 'USD') AS currency
  FROM lines WHERE customer_id IS NOT NULL),
prod_dim AS (
  SELECT DISTINCT drop_id, product_id, product_name, category, price_usd
  FROM lines WHERE product_id IS NOT NULL),
tgt_dim AS (
  SELECT DISTINCT drop_id, customer_id, ontime_target_pct AS ontime_target,
         infull_target_pct AS infull_target, otif_target_pct AS otif_target
  FROM lines WHERE customer_id IS NOT NULL),
cust_bad AS (SELECT DISTINCT drop_id FROM cust_dim GROUP BY drop_id, customer_id HAVING count(*) > 1),
prod_bad AS (SELECT DISTINCT drop_id FROM prod_dim GROUP BY drop_id, product_id HAVING count(*) > 1),
date_bad AS (SELECT DISTINCT drop_id FROM lines
             WHERE {_bad_date('order_placement_date')} OR {_bad_date('agreed_delivery_date')}
                OR {_bad_date('actual_delivery_date')}),
loaded AS (
  SELECT DISTINCT drop_id FROM lines
  WHERE drop_id NOT IN (SELECT drop_id FROM cust_bad)
    AND drop_id NOT IN (SELECT drop_id FROM prod_bad)
    AND drop_id NOT IN (SELECT drop_id FROM date_bad)),
lines_l AS (SELECT * FROM lines WHERE drop_id IN (SELECT drop_id FROM loaded)),
fact AS (
  SELECT drop_id, row_no, order_id, customer_id, product_id, order_qty, delivery_qty,
         {_date('order_placement_date')} AS order_placement_date,
         {_date('agreed_delivery_date')} AS agreed_delivery_date,
         {_date('actual_delivery_date')} AS actual_delivery_date,
         on_time, in_full, on_time_in_full
  FROM lines_l),
cust_l AS (SELECT * FROM cust_dim WHERE drop_id IN (SELECT drop_id FROM loaded)),
prod_l AS (SELECT * FROM prod_dim WHERE drop_id IN (SELECT drop_id FROM loaded)),
tgt_l AS (SELECT * FROM tgt_dim WHERE drop_id IN (SELECT drop_id FROM loaded))
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in (STAR_CTES,) + ctes)


DIM_CUSTOMERS = _with() + "\nSELECT * FROM cust_dim"
DIM_PRODUCTS = _with() + "\nSELECT * FROM prod_dim"
DIM_TARGETS_ORDERS = _with() + "\nSELECT * FROM tgt_dim"

KEY_VIOLATIONS = _with() + """
SELECT drop_id, 'dim_customers' AS table_name, customer_id AS key_value, count(*) AS n_rows
FROM cust_dim GROUP BY drop_id, customer_id HAVING count(*) > 1
UNION ALL
SELECT drop_id, 'dim_products', product_id, count(*)
FROM prod_dim GROUP BY drop_id, product_id HAVING count(*) > 1
"""

FACT_ORDER_LINE = _with() + "\nSELECT * FROM fact"

FACT_AGGREGATE = _with() + """
SELECT drop_id, order_id, bool_and(on_time) AS on_time, bool_and(in_full) AS in_full,
       bool_and(on_time_in_full) AS on_time_in_full
FROM fact GROUP BY drop_id, order_id
"""

STAR_SCHEMA_LOAD = _with() + """
SELECT d.drop_id,
       CASE WHEN l.drop_id IS NULL THEN 'failed' ELSE 'loaded' END AS status,
       NULLIF(concat_ws(',',
         CASE WHEN d.drop_id IN (SELECT drop_id FROM cust_bad) THEN 'customer_key' END,
         CASE WHEN d.drop_id IN (SELECT drop_id FROM prod_bad) THEN 'product_key' END,
         CASE WHEN d.drop_id IN (SELECT drop_id FROM date_bad) THEN 'bad_date' END), '') AS reason,
       CASE WHEN l.drop_id IS NOT NULL THEN (SELECT count(*) FROM lines x WHERE x.drop_id = d.drop_id) END AS n_lines,
       CASE WHEN l.drop_id IS NOT NULL THEN (SELECT count(*) FROM cust_dim x WHERE x.drop_id = d.drop_id) END AS n_customers,
       CASE WHEN l.drop_id IS NOT NULL THEN (SELECT count(*) FROM prod_dim x WHERE x.drop_id = d.drop_id) END AS n_products,
       CASE WHEN l.drop_id IS NOT NULL THEN (SELECT count(*) FROM tgt_dim x WHERE x.drop_id = d.drop_id) END AS n_targets,
       CASE WHEN l.drop_id IS NOT NULL THEN (SELECT count(DISTINCT COALESCE(order_id, chr(0) || 'null'))
                                             FROM lines x WHERE x.drop_id = d.drop_id) END AS n_orders
FROM (SELECT DISTINCT drop_id FROM lines) d LEFT JOIN loaded l ON l.drop_id = d.drop_id
"""

_COUNTS = f"""
counts AS (
  SELECT drop_id, count(*) AS n,
    sum(CASE WHEN order_placement_date IS NULL THEN 1 ELSE 0 END) AS missing_order_date,
    sum(CASE WHEN actual_delivery_date IS NULL THEN 1 ELSE 0 END) AS missing_delivery_date,
    sum(CASE WHEN order_qty < 0 THEN 1 ELSE 0 END) AS negative_order_qty,
    sum(CASE WHEN delivery_qty < 0 THEN 1 ELSE 0 END) AS negative_delivery_qty,
    sum(CASE WHEN delivery_qty > order_qty THEN 1 ELSE 0 END) AS delivery_gt_order,
    sum(CASE WHEN on_time_in_full IS TRUE THEN 1 ELSE 0 END) AS otif_true_count,
    sum(CASE WHEN on_time_in_full IS NULL THEN 1 ELSE 0 END) AS otif_null_count,
    sum(CASE WHEN on_time IS TRUE THEN 1 ELSE 0 END) AS on_time_true,
    sum(CASE WHEN in_full IS TRUE THEN 1 ELSE 0 END) AS in_full_true
  FROM fact GROUP BY drop_id),
qc AS (
  SELECT c.drop_id, m.metric, CAST(m.value AS DECIMAL(24,6)) AS value, 'post-load' AS notes
  FROM counts c CROSS JOIN LATERAL (VALUES
    ('order_lines_count', CAST(c.n AS DECIMAL(24,6))),
    ('customers_count', (SELECT count(*) FROM cust_l x WHERE x.drop_id = c.drop_id)),
    ('products_count', (SELECT count(*) FROM prod_l x WHERE x.drop_id = c.drop_id)),
    ('targets_count', (SELECT count(*) FROM tgt_l x WHERE x.drop_id = c.drop_id)),
    ('missing_order_date', c.missing_order_date),
    ('missing_delivery_date', c.missing_delivery_date),
    ('negative_order_qty', c.negative_order_qty),
    ('negative_delivery_qty', c.negative_delivery_qty),
    ('delivery_gt_order', c.delivery_gt_order),
    ('pct_missing_order_date', {_pct('c.missing_order_date', 'c.n')}),
    ('pct_missing_delivery_date', {_pct('c.missing_delivery_date', 'c.n')}),
    ('otif_true_count', c.otif_true_count),
    ('otif_null_count', c.otif_null_count)) AS m(metric, value)),
kpi AS (
  SELECT c.drop_id, m.metric, CAST(m.value AS DECIMAL(24,6)) AS value, m.notes
  FROM counts c CROSS JOIN LATERAL (VALUES
    ('on_time_rate_pct', {_pct('c.on_time_true', 'c.n')}, 'line-level'),
    ('in_full_rate_pct', {_pct('c.in_full_true', 'c.n')}, 'line-level'),
    ('otif_rate_pct', {_pct('c.otif_true_count', 'c.n')}, 'line-level'),
    ('open_lines_missing_actual_delivery_date', CAST(c.missing_delivery_date AS DECIMAL(24,6)),
     'likely open/not delivered')) AS m(metric, value, notes))
"""

QC_SUMMARY = _with(_COUNTS) + "\nSELECT * FROM qc"
INSIGHTS_SUMMARY = _with(_COUNTS) + "\nSELECT * FROM kpi"

_RANKS = f"""
by_cust AS (
  SELECT f.drop_id, c.customer_id, c.customer_name,
         {_pct('sum(CASE WHEN f.on_time_in_full IS TRUE THEN 1 ELSE 0 END)', 'count(*)')} AS otif_pct,
         count(*) AS n_lines
  FROM fact f JOIN cust_l c ON c.drop_id = f.drop_id AND c.customer_id = f.customer_id
  GROUP BY f.drop_id, c.customer_id, c.customer_name),
by_prod AS (
  SELECT f.drop_id, p.product_id, p.product_name, p.category,
         {_pct('sum(CASE WHEN f.on_time_in_full IS TRUE THEN 1 ELSE 0 END)', 'count(*)')} AS otif_pct,
         count(*) AS n_lines
  FROM fact f JOIN prod_l p ON p.drop_id = f.drop_id AND p.product_id = f.product_id
  GROUP BY f.drop_id, p.product_id, p.product_name, p.category),
vs_target AS (
  SELECT f.drop_id, c.customer_id, c.customer_name, t.otif_target,
         {_pct('sum(CASE WHEN f.on_time_in_full IS TRUE THEN 1 ELSE 0 END)', 'count(*)')} AS actual_otif_pct,
         CAST(COALESCE(t.otif_target, 0) AS DECIMAL(24,6)) AS target_otif_pct,
         count(*) AS n_lines
  FROM fact f
  JOIN cust_l c ON c.drop_id = f.drop_id AND c.customer_id = f.customer_id
  LEFT JOIN tgt_l t ON t.drop_id = c.drop_id AND t.customer_id = c.customer_id
  GROUP BY f.drop_id, c.customer_id, c.customer_name, t.otif_target),
worst_c AS (
  SELECT drop_id, 'worst_customers_otif' AS insight_type,
         CAST(row_number() OVER (PARTITION BY drop_id ORDER BY otif_pct, customer_id, n_lines) AS INTEGER) AS rank,
         customer_id AS entity_id, customer_name AS entity_name, otif_pct AS value, n_lines,
         'OTIF% (lower is worse)' AS notes
  FROM by_cust QUALIFY rank <= 10),
worst_p AS (
  SELECT drop_id, 'worst_products_otif' AS insight_type,
         CAST(row_number() OVER (PARTITION BY drop_id ORDER BY otif_pct, product_id, n_lines) AS INTEGER) AS rank,
         product_id AS entity_id, product_name AS entity_name, otif_pct AS value, n_lines,
         'OTIF% (lower is worse)' AS notes
  FROM by_prod QUALIFY rank <= 10),
worst_gap AS (
  SELECT drop_id, 'customer_otif_gap_vs_target' AS insight_type,
         CAST(row_number() OVER (PARTITION BY drop_id ORDER BY actual_otif_pct - target_otif_pct,
              customer_id, n_lines, otif_target NULLS FIRST) AS INTEGER) AS rank,
         customer_id AS entity_id, customer_name AS entity_name,
         CAST(actual_otif_pct - target_otif_pct AS DECIMAL(24,6)) AS value, n_lines,
         'Actual OTIF% - Target OTIF% (more negative = worse)' AS notes
  FROM vs_target QUALIFY rank <= 10),
detail AS (SELECT * FROM worst_c UNION ALL SELECT * FROM worst_p UNION ALL SELECT * FROM worst_gap)
"""

OTIF_BY_CUSTOMER = _with(_RANKS) + "\nSELECT * FROM by_cust"
OTIF_BY_PRODUCT = _with(_RANKS) + "\nSELECT drop_id, product_id, product_name, otif_pct, n_lines FROM by_prod"
OTIF_VS_TARGET = _with(_RANKS) + """
SELECT drop_id, customer_id, customer_name, otif_target, actual_otif_pct, target_otif_pct,
       CAST(actual_otif_pct - target_otif_pct AS DECIMAL(24,6)) AS gap, n_lines
FROM vs_target
"""
WORST_CUSTOMERS_OTIF = _with(_RANKS) + "\nSELECT * FROM worst_c"
WORST_PRODUCTS_OTIF = _with(_RANKS) + "\nSELECT * FROM worst_p"
CUSTOMER_OTIF_GAP_VS_TARGET = _with(_RANKS) + "\nSELECT * FROM worst_gap"
INSIGHTS_DETAIL = _with(_RANKS) + "\nSELECT * FROM detail"

WORST_PRODUCTS_BY_CATEGORY = _with(_RANKS) + """
SELECT drop_id, category,
       CAST(row_number() OVER (PARTITION BY drop_id, category ORDER BY otif_pct, product_id, n_lines) AS INTEGER) AS rank,
       product_id, product_name, otif_pct, n_lines
FROM by_prod QUALIFY rank <= 3
"""

ORDER_LEVEL_OTIF_RATE = _with() + f"""
, orders AS (SELECT drop_id, order_id, bool_and(on_time_in_full) AS otif FROM fact GROUP BY drop_id, order_id)
SELECT drop_id, count(*) AS n_orders,
       count(*) FILTER (WHERE otif IS TRUE) AS n_otif_true,
       count(*) FILTER (WHERE otif IS FALSE) AS n_otif_false,
       count(*) FILTER (WHERE otif IS NULL) AS n_otif_null,
       {_pct('count(*) FILTER (WHERE otif IS TRUE)', 'count(*)')} AS order_otif_pct
FROM orders GROUP BY drop_id
""".replace("\n, orders", ",\norders", 1)

_DERIVED = """
derived AS (
  SELECT drop_id, row_no,
         actual_delivery_date <= agreed_delivery_date AS on_time,
         delivery_qty >= order_qty AS in_full,
         (actual_delivery_date <= agreed_delivery_date) AND (delivery_qty >= order_qty) AS on_time_in_full,
         on_time AS s_on_time, in_full AS s_in_full, on_time_in_full AS s_on_time_in_full
  FROM fact)
"""

DERIVED_SERVICE_FLAGS = _with(_DERIVED) + "\nSELECT drop_id, row_no, on_time, in_full, on_time_in_full FROM derived"

KPI_RATES_DERIVED_FLAGS = _with(_DERIVED) + f"""
SELECT drop_id, m.metric, m.value FROM (
  SELECT drop_id, count(*) AS n,
         sum(CASE WHEN on_time IS TRUE THEN 1 ELSE 0 END) AS a,
         sum(CASE WHEN in_full IS TRUE THEN 1 ELSE 0 END) AS b,
         sum(CASE WHEN on_time_in_full IS TRUE THEN 1 ELSE 0 END) AS c
  FROM derived GROUP BY drop_id) x
CROSS JOIN LATERAL (VALUES ('on_time_rate_pct', {_pct('x.a', 'x.n')}), ('in_full_rate_pct', {_pct('x.b', 'x.n')}),
                           ('otif_rate_pct', {_pct('x.c', 'x.n')})) AS m(metric, value)
"""

FLAG_CONSISTENCY_AUDIT = _with(_DERIVED) + "\n" + "\nUNION ALL\n".join(
    f"""SELECT drop_id, '{f}' AS flag,
       count(*) FILTER (WHERE s_{f} IS NOT NULL AND {f} IS NOT NULL AND s_{f} = {f}) AS n_agree,
       count(*) FILTER (WHERE s_{f} IS NOT NULL AND {f} IS NOT NULL AND s_{f} <> {f}) AS n_disagree,
       count(*) FILTER (WHERE s_{f} IS NOT NULL AND {f} IS NULL) AS n_supplied_only,
       count(*) FILTER (WHERE s_{f} IS NULL AND {f} IS NOT NULL) AS n_derived_only,
       count(*) FILTER (WHERE s_{f} IS NULL AND {f} IS NULL) AS n_both_null
FROM derived GROUP BY drop_id"""
    for f in ["on_time", "in_full", "on_time_in_full"]
)

_REPORT = """
rep AS (
  SELECT drop_id, 'qc_summary' AS section, metric, value, notes, NULL::VARCHAR AS insight_type, NULL::INTEGER AS rank,
         NULL::VARCHAR AS entity_id, NULL::VARCHAR AS entity_name, NULL::BIGINT AS n_lines FROM qc
  UNION ALL
  SELECT drop_id, 'insights_summary', metric, value, notes, NULL, NULL, NULL, NULL, NULL FROM kpi
  UNION ALL
  SELECT drop_id, 'insights_detail', NULL, value, notes, insight_type, rank, entity_id, entity_name, n_lines FROM detail),
rep_pos AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY drop_id ORDER BY section NULLS LAST,
         insight_type NULLS LAST, rank NULLS LAST, metric NULLS LAST) AS INTEGER) AS position
  FROM rep),
rep_txt AS (
  SELECT *,
    CASE WHEN value IS NULL THEN '' ELSE regexp_replace(regexp_replace(CAST(value AS VARCHAR), '(\\.[0-9]*?)0+$', '\\1'), '\\.$', '') END AS v
  FROM rep_pos),
rep_lines AS (
  SELECT drop_id, position, section, insight_type, rank, metric,
    CASE WHEN section = 'qc_summary' THEN '[QC] ' || COALESCE(metric, '') || ' = ' || v || ' (' || COALESCE(notes, '') || ')'
         WHEN section = 'insights_summary' THEN '[KPI] ' || COALESCE(metric, '') || ' = ' || v || ' (' || COALESCE(notes, '') || ')'
         ELSE '[DETAIL] ' || COALESCE(insight_type, '') || ' #' || COALESCE(CAST(rank AS VARCHAR), '') || ': '
              || COALESCE(entity_name, entity_id, '') || ' | value=' || v || ' | n_lines='
              || COALESCE(CAST(n_lines AS VARCHAR), '') || ' | ' || COALESCE(notes, '') END AS line
  FROM rep_txt),
rep_text AS (
  SELECT drop_id, string_agg(line, chr(10) ORDER BY section, COALESCE(insight_type, ''),
         COALESCE(CAST(rank AS VARCHAR), ''), COALESCE(metric, '')) AS data_text
  FROM rep_lines GROUP BY drop_id)
"""

CONSOLIDATED_REPORT = _with(_COUNTS, _RANKS, _REPORT) + """
SELECT drop_id, position, section, metric, value, notes, insight_type, rank, entity_id, entity_name, n_lines FROM rep_pos
"""
REPORT_LINES = _with(_COUNTS, _RANKS, _REPORT) + "\nSELECT drop_id, position, line FROM rep_lines"
REPORT_TEXT = _with(_COUNTS, _RANKS, _REPORT) + "\nSELECT drop_id, data_text FROM rep_text"
REPORT_PROMPT = _with(_COUNTS, _RANKS, _REPORT) + (
    "\nSELECT drop_id, '" + DEFAULT_PREAMBLE.replace("'", "''") + "' || data_text AS prompt FROM rep_text"
)

INGEST_ROW_CAP = "SELECT DISTINCT * FROM order_lines_raw"


def _ratio6(s: str, n: str) -> str:
    """s/n rounded half away from zero to 6 places, for whole s and n > 0."""
    return (
        f"(CASE WHEN ({n}) > 0 THEN CAST(sign({s}) * ((2000000::HUGEINT * abs({s}) + ({n})) // (2 * ({n}))) "
        f"AS DECIMAL(38,0)) * 0.000001 END)"
    )


_OTIF = "sum(CASE WHEN on_time_in_full IS TRUE THEN 1 ELSE 0 END)"

OTIF_BY_STATE = _with() + f"""
SELECT c.drop_id, c.state, count(DISTINCT c.customer_id) AS n_customers, count(*) AS n_lines,
       {_pct(_OTIF, 'count(*)')} AS otif_pct
FROM fact f JOIN cust_l c ON c.drop_id = f.drop_id AND c.customer_id = f.customer_id
GROUP BY c.drop_id, c.state
"""

OTIF_BY_CATEGORY = _with() + f"""
SELECT p.drop_id, p.category, count(DISTINCT p.product_id) AS n_products, count(*) AS n_lines,
       {_pct(_OTIF, 'count(*)')} AS otif_pct
FROM fact f JOIN prod_l p ON p.drop_id = f.drop_id AND p.product_id = f.product_id
GROUP BY p.drop_id, p.category
"""

OTIF_BY_ACCOUNT = _with() + f"""
SELECT drop_id, COALESCE(NULLIF(customer_id_agg, ''), customer_id) AS account_id,
       count(DISTINCT customer_id) AS n_customers, count(*) AS n_lines, {_pct(_OTIF, 'count(*)')} AS otif_pct
FROM lines_l WHERE COALESCE(NULLIF(customer_id_agg, ''), customer_id) IS NOT NULL
GROUP BY 1, 2
"""

WEEKLY_OTIF_TREND = _with() + f"""
SELECT drop_id, customer_id, CAST(date_trunc('week', agreed_delivery_date) AS DATE) AS week_start,
       count(*) AS n_lines, count(actual_delivery_date) AS n_delivered, {_pct(_OTIF, 'count(*)')} AS otif_pct
FROM fact WHERE customer_id IS NOT NULL AND agreed_delivery_date IS NOT NULL
GROUP BY 1, 2, 3
"""

LEAD_TIME_BY_PRODUCT = _with() + f"""
SELECT drop_id, product_id, count(*) AS n_lines,
       CAST({_ratio6('sum(lead)', 'count(*)')} AS DECIMAL(24,6)) AS avg_lead_days,
       CAST(min(lead) AS INTEGER) AS min_lead_days, CAST(max(lead) AS INTEGER) AS max_lead_days,
       count(*) FILTER (WHERE lead < 0) AS n_negative
FROM (SELECT *, actual_delivery_date - order_placement_date AS lead FROM fact) x
WHERE product_id IS NOT NULL AND lead IS NOT NULL
GROUP BY 1, 2
"""

LATE_DAYS_DISTRIBUTION = _with() + """
SELECT drop_id, CAST(actual_delivery_date - agreed_delivery_date AS INTEGER) AS days_late, count(*) AS n_lines,
       count(*) FILTER (WHERE on_time_in_full IS TRUE) AS n_otif_true
FROM fact WHERE actual_delivery_date IS NOT NULL AND agreed_delivery_date IS NOT NULL
GROUP BY 1, 2
"""

BACKLOG_AGING = _with() + """
SELECT drop_id, bucket, count(*) AS n_lines, CAST(sum(order_qty) AS DECIMAL(24,6)) AS open_qty
FROM (
  SELECT f.drop_id, f.order_qty,
         CASE WHEN f.agreed_delivery_date IS NULL THEN 'no_agreed_date'
              WHEN age <= 0 THEN 'not_due' WHEN age <= 7 THEN '1-7' WHEN age <= 30 THEN '8-30'
              WHEN age <= 90 THEN '31-90' ELSE 'over_90' END AS bucket
  FROM (SELECT f.*, CAST(timezone('UTC', i.sent_at) AS DATE) - f.agreed_delivery_date AS age
        FROM fact f LEFT JOIN inbox_drops i ON i.drop_id = f.drop_id) f
  WHERE f.actual_delivery_date IS NULL) x
GROUP BY 1, 2
"""

QUANTITY_FILL_RATE = _with() + """
SELECT drop_id, customer_id, count(*) AS n_lines, CAST(sum(order_qty) AS DECIMAL(24,6)) AS ordered_qty,
       CAST(sum(least(greatest(delivery_qty, 0), order_qty)) AS DECIMAL(24,6)) AS filled_qty,
       CAST(round(100 * CAST(sum(least(greatest(delivery_qty, 0), order_qty)) AS DECIMAL(38,6))
             / CAST(sum(order_qty) AS DECIMAL(38,6)), 6) AS DECIMAL(24,6)) AS fill_rate_pct
FROM fact
WHERE customer_id IS NOT NULL AND actual_delivery_date IS NOT NULL AND order_qty IS NOT NULL
  AND delivery_qty IS NOT NULL AND order_qty > 0
GROUP BY 1, 2
"""

OVER_DELIVERY_VALUE = _with() + """
SELECT f.drop_id, f.product_id, count(*) AS n_lines, CAST(sum(f.delivery_qty - f.order_qty) AS DECIMAL(24,6)) AS excess_qty,
       CAST(round(sum(f.delivery_qty - f.order_qty) * any_value(p.price_usd), 6) AS DECIMAL(24,6)) AS excess_value
FROM fact f JOIN prod_l p ON p.drop_id = f.drop_id AND p.product_id = f.product_id
WHERE f.delivery_qty > f.order_qty
GROUP BY 1, 2
"""

SHORT_SHIPMENT_VALUE = _with() + """
SELECT f.drop_id, f.customer_id, count(*) AS n_lines, CAST(sum(f.order_qty - f.delivery_qty) AS DECIMAL(24,6)) AS short_qty,
       CAST(round(sum(CASE WHEN p.price_usd IS NOT NULL THEN (f.order_qty - f.delivery_qty) * p.price_usd END), 6)
            AS DECIMAL(24,6)) AS short_value,
       count(*) FILTER (WHERE p.price_usd IS NOT NULL) AS n_priced
FROM fact f LEFT JOIN prod_l p ON p.drop_id = f.drop_id AND p.product_id = f.product_id
WHERE f.customer_id IS NOT NULL AND f.actual_delivery_date IS NOT NULL
  AND f.delivery_qty >= 0 AND f.delivery_qty < f.order_qty
GROUP BY 1, 2
"""

TARGET_FANOUT_AUDIT = _with() + """
SELECT t.drop_id, t.customer_id, t.n_target_rows, t.n_otif_targets, l.n_lines, l.n_lines * t.n_target_rows AS n_pairings
FROM (SELECT drop_id, customer_id, count(*) AS n_target_rows,
             count(DISTINCT COALESCE(CAST(otif_target AS VARCHAR), 'null')) AS n_otif_targets
      FROM tgt_l GROUP BY 1, 2 HAVING count(*) >= 2) t
JOIN (SELECT drop_id, customer_id, count(*) AS n_lines FROM fact WHERE customer_id IS NOT NULL GROUP BY 1, 2) l
  ON l.drop_id = t.drop_id AND l.customer_id = t.customer_id
"""

SERVICE_TARGETS_ATTAINMENT = _with() + f"""
SELECT t.drop_id, t.customer_id, t.ontime_target, t.infull_target, t.otif_target,
       r.on_time_pct, r.in_full_pct, r.otif_pct, r.n_lines,
       r.on_time_pct >= t.ontime_target AS met_on_time, r.in_full_pct >= t.infull_target AS met_in_full,
       r.otif_pct >= t.otif_target AS met_otif
FROM tgt_l t JOIN (
  SELECT drop_id, customer_id, count(*) AS n_lines,
         {_pct('sum(CASE WHEN on_time IS TRUE THEN 1 ELSE 0 END)', 'count(*)')} AS on_time_pct,
         {_pct('sum(CASE WHEN in_full IS TRUE THEN 1 ELSE 0 END)', 'count(*)')} AS in_full_pct,
         {_pct(_OTIF, 'count(*)')} AS otif_pct
  FROM fact WHERE customer_id IS NOT NULL GROUP BY 1, 2) r
ON r.drop_id = t.drop_id AND r.customer_id = t.customer_id
"""

CUSTOMER_FAILURE_PARETO = _with() + f""",
ranked AS (
  SELECT drop_id, customer_id, n_failed,
         CAST(row_number() OVER (PARTITION BY drop_id ORDER BY n_failed DESC, customer_id) AS INTEGER) AS rank,
         sum(n_failed) OVER (PARTITION BY drop_id ORDER BY n_failed DESC, customer_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(n_failed) OVER (PARTITION BY drop_id) AS total
  FROM (SELECT drop_id, customer_id, count(*) AS n_failed FROM fact
        WHERE customer_id IS NOT NULL AND on_time_in_full = false GROUP BY 1, 2) x),
shares AS (SELECT *, {_pct('cum', 'total')} AS cum_share_pct FROM ranked),
cut AS (SELECT drop_id, min(rank) AS last_rank FROM shares WHERE cum_share_pct >= 80 GROUP BY 1)
SELECT s.drop_id, s.rank, s.customer_id, s.n_failed, s.cum_share_pct
FROM shares s LEFT JOIN cut c ON c.drop_id = s.drop_id
WHERE c.last_rank IS NULL OR s.rank <= c.last_rank
"""

_TEXT_COLS = ["order_id", "customer_id", "customer_name", "customer_id_agg", "state", "currency", "product_id",
              "product_name", "category", "order_placement_date", "agreed_delivery_date", "actual_delivery_date"]

BLANK_VS_NULL_AUDIT = _with() + "\n" + "\nUNION ALL\n".join(
    f"""SELECT drop_id, '{c}' AS column_name,
       count(*) FILTER (WHERE {c} IS NULL) AS n_null,
       count(*) FILTER (WHERE {c} = '') AS n_empty,
       count(*) FILTER (WHERE {c} <> '' AND {_trim(c)} = '') AS n_space_only,
       count(*) FILTER (WHERE {_trim(c)} <> '' AND {_trim(c)} <> {c}) AS n_padded,
       count(*) FILTER (WHERE {_trim(c)} <> '' AND {_trim(c)} = {c}) AS n_clean
FROM lines GROUP BY drop_id"""
    for c in _TEXT_COLS
)

DATE_PARSE_AUDIT = _with() + "\n" + "\nUNION ALL\n".join(
    f"""SELECT drop_id, '{c}' AS column_name,
       count(*) FILTER (WHERE {_blank(c)}) AS n_blank,
       count(*) FILTER (WHERE {_date(c)} IS NOT NULL) AS n_valid,
       count(*) FILTER (WHERE {_bad_date(c)}) AS n_invalid,
       min({c}) FILTER (WHERE {_bad_date(c)}) AS first_invalid
FROM lines GROUP BY drop_id"""
    for c in _DATES
)

INVALID_LINES_QUARANTINE = _with() + f"""
SELECT drop_id, row_no, reasons FROM (
  SELECT drop_id, row_no, list_filter([
    CASE WHEN order_id IS NULL OR order_id = '' THEN 'missing_order_id' END,
    CASE WHEN customer_id IS NULL THEN 'missing_customer_id' END,
    CASE WHEN product_id IS NULL THEN 'missing_product_id' END,
    CASE WHEN {_bad_date('order_placement_date')} OR {_bad_date('agreed_delivery_date')}
              OR {_bad_date('actual_delivery_date')} THEN 'bad_date' END,
    CASE WHEN {_blank('order_placement_date')} THEN 'missing_order_date' END,
    CASE WHEN order_qty < 0 THEN 'negative_order_qty' END,
    CASE WHEN delivery_qty < 0 THEN 'negative_delivery_qty' END,
    CASE WHEN delivery_qty > order_qty THEN 'delivery_gt_order' END], lambda x: x IS NOT NULL) AS reasons
  FROM lines) q
WHERE len(reasons) > 0
"""

_ALL21 = ", ".join(["order_id", "customer_id", "customer_name", "customer_id_agg", "state", "currency", "product_id",
                    "product_name", "category", "price_usd", "order_qty", "delivery_qty", "order_placement_date",
                    "agreed_delivery_date", "actual_delivery_date", "on_time", "in_full", "on_time_in_full",
                    "ontime_target_pct", "infull_target_pct", "otif_target_pct"])

DUPLICATE_LINES = _with() + f"""
SELECT drop_id, min(row_no) AS first_row_no, count(*) AS n_copies, list_sort(list(row_no)) AS row_nos
FROM lines GROUP BY drop_id, {_ALL21} HAVING count(*) >= 2
"""

CUSTOMER_ID_VARIANTS = _with() + f"""
SELECT upper({_trim('customer_id')}) AS norm_id, list_sort(list(DISTINCT customer_id)) AS variants,
       count(*) AS n_lines, count(DISTINCT drop_id) AS n_drops
FROM lines WHERE customer_id IS NOT NULL AND {_trim('customer_id')} <> ''
GROUP BY 1 HAVING count(DISTINCT customer_id) >= 2
"""

DROP_VOLUME_PROFILE = _with() + f"""
SELECT i.drop_id,
       COALESCE((SELECT count(*) FROM lines l WHERE l.drop_id = i.drop_id), 0) AS n_rows,
       COALESCE((SELECT count(*) FROM order_lines_raw r WHERE r.drop_id = i.drop_id), 0)
         - COALESCE((SELECT count(*) FROM lines l WHERE l.drop_id = i.drop_id), 0) AS n_repeated_rows,
       COALESCE((SELECT count(*) FROM csv_lines c WHERE c.drop_id = i.drop_id), 0) AS n_csv_lines,
       (SELECT count(DISTINCT order_id) FROM lines l WHERE l.drop_id = i.drop_id) AS n_orders,
       (SELECT count(DISTINCT customer_id) FROM lines l WHERE l.drop_id = i.drop_id) AS n_customers,
       (SELECT count(DISTINCT product_id) FROM lines l WHERE l.drop_id = i.drop_id) AS n_products,
       (SELECT min({_date('order_placement_date')}) FROM lines l WHERE l.drop_id = i.drop_id) AS first_placed,
       (SELECT max({_date('order_placement_date')}) FROM lines l WHERE l.drop_id = i.drop_id) AS last_placed
FROM inbox_drops i
"""

INBOX_TRIGGER_MATCH = """
SELECT drop_id, timezone('UTC', received_at) AS received_at, sender,
       row_number() OVER (ORDER BY received_at, drop_id) AS arrival_seq
FROM inbox_drops
WHERE subject IS NOT NULL AND file_name IS NOT NULL
  AND contains(lower(regexp_replace(subject, '\\s+', ' ', 'g')), 'inventory data')
  AND lower(file_name) LIKE '%.csv'
"""

CUSTOMER_DIM_MERGE = _with() + """,
applied AS (
  SELECT c.*, i.received_at,
         row_number() OVER (PARTITION BY c.customer_id ORDER BY i.received_at DESC, c.drop_id DESC) AS last_pos,
         row_number() OVER (PARTITION BY c.customer_id ORDER BY i.received_at, c.drop_id) AS first_pos,
         count(*) OVER (PARTITION BY c.customer_id) AS n_drops
  FROM cust_l c JOIN inbox_drops i ON i.drop_id = c.drop_id)
SELECT a.customer_id, a.customer_name, a.state, a.currency, a.drop_id AS last_drop_id,
       f.drop_id AS first_drop_id, a.n_drops
FROM applied a JOIN applied f ON f.customer_id = a.customer_id AND f.first_pos = 1
WHERE a.last_pos = 1
"""

CROSS_DROP_CUSTOMER_TREND = _with(_RANKS) + """
SELECT b.drop_id, b.customer_id, timezone('UTC', i.sent_at) AS sent_at, b.otif_pct, b.n_lines,
       lag(b.drop_id) OVER w AS prev_drop_id, lag(b.otif_pct) OVER w AS prev_otif_pct,
       CAST(b.otif_pct - lag(b.otif_pct) OVER w AS DECIMAL(24,6)) AS delta_pct
FROM by_cust b JOIN inbox_drops i ON i.drop_id = b.drop_id
WINDOW w AS (PARTITION BY b.customer_id ORDER BY i.sent_at, b.drop_id)
"""

PRODUCT_PRICE_HISTORY = _with() + """,
seq AS (
  SELECT p.product_id, p.price_usd, p.drop_id, i.sent_at,
         lag(p.price_usd) OVER (PARTITION BY p.product_id ORDER BY i.sent_at, p.drop_id) AS prev_price,
         row_number() OVER (PARTITION BY p.product_id ORDER BY i.sent_at, p.drop_id) AS pos
  FROM prod_l p JOIN inbox_drops i ON i.drop_id = p.drop_id),
starts AS (SELECT * FROM seq WHERE pos = 1 OR prev_price IS DISTINCT FROM price_usd),
v AS (
  SELECT product_id, price_usd, sent_at,
         CAST(row_number() OVER (PARTITION BY product_id ORDER BY sent_at, drop_id) AS INTEGER) AS version,
         lead(sent_at) OVER (PARTITION BY product_id ORDER BY sent_at, drop_id) AS valid_to,
         lag(price_usd) OVER (PARTITION BY product_id ORDER BY sent_at, drop_id) AS prev_v
  FROM starts)
SELECT product_id, version, price_usd, timezone('UTC', sent_at) AS valid_from, timezone('UTC', valid_to) AS valid_to,
       CASE WHEN prev_v IS NOT NULL AND prev_v <> 0 AND price_usd IS NOT NULL AND price_usd <> 0
            THEN CAST(round(CAST(100 * (price_usd - prev_v) AS DECIMAL(38,6)) / prev_v, 6) AS DECIMAL(24,6)) END AS change_pct
FROM v
"""

CUSTOMER_SCD2_HISTORY = _with() + """,
seq AS (
  SELECT c.*, i.sent_at,
         lag(struct_pack(n := c.customer_name, s := c.state, c := c.currency))
           OVER (PARTITION BY c.customer_id ORDER BY i.sent_at, c.drop_id) AS prev,
         row_number() OVER (PARTITION BY c.customer_id ORDER BY i.sent_at, c.drop_id) AS pos
  FROM cust_l c JOIN inbox_drops i ON i.drop_id = c.drop_id),
starts AS (SELECT * FROM seq
           WHERE pos = 1 OR prev IS DISTINCT FROM struct_pack(n := customer_name, s := state, c := currency))
SELECT customer_id,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY sent_at, drop_id) AS INTEGER) AS version,
       customer_name, state, currency, timezone('UTC', sent_at) AS valid_from,
       timezone('UTC', lead(sent_at) OVER (PARTITION BY customer_id ORDER BY sent_at, drop_id)) AS valid_to,
       drop_id AS first_drop_id
FROM starts
"""

RESENT_DROP_DETECTION = _with() + f""",
content AS (
  SELECT drop_id, count(*) AS n_lines,
         list_sort(list(to_json(struct_pack({", ".join(f"{c} := {c}" for c in _ALL21.split(", "))})))) AS body
  FROM lines GROUP BY drop_id),
ordered AS (
  SELECT c.*, first_value(c.drop_id) OVER (PARTITION BY c.body ORDER BY i.received_at NULLS LAST, c.drop_id) AS original_drop_id
  FROM content c LEFT JOIN inbox_drops i ON i.drop_id = c.drop_id)
SELECT drop_id, original_drop_id, n_lines FROM ordered WHERE drop_id <> original_drop_id
"""

_IDENTITIES = """
ids AS (
  SELECT l.*, CAST(row_number() OVER (PARTITION BY l.drop_id, l.order_id, l.product_id ORDER BY l.row_no) AS INTEGER)
         AS occurrence, i.sent_at, i.sender
  FROM lines_l l LEFT JOIN inbox_drops i ON i.drop_id = l.drop_id
  WHERE l.order_id IS NOT NULL AND l.order_id <> '' AND l.product_id IS NOT NULL)
"""

ORDER_LINE_LATEST_STATE = _with(_IDENTITIES) + f"""
SELECT order_id, product_id, occurrence,
       arg_max(drop_id, struct_pack(t := sent_at, d := drop_id)) AS last_drop_id,
       arg_max({_date('actual_delivery_date')}, struct_pack(t := sent_at, d := drop_id)) AS actual_delivery_date,
       arg_max(delivery_qty, struct_pack(t := sent_at, d := drop_id)) AS delivery_qty,
       arg_max(on_time_in_full, struct_pack(t := sent_at, d := drop_id)) AS on_time_in_full,
       arg_max({_date('actual_delivery_date')}, struct_pack(t := sent_at, d := drop_id)) IS NULL AS is_open,
       count(DISTINCT drop_id) AS n_drops
FROM ids GROUP BY 1, 2, 3
"""

DROP_CHANGE_SUMMARY = _with(_IDENTITIES) + f""",
drops AS (SELECT l.drop_id, i.sender, i.sent_at FROM loaded l JOIN inbox_drops i ON i.drop_id = l.drop_id),
pairs AS (
  SELECT d.drop_id,
         (SELECT p.drop_id FROM drops p WHERE p.sender = d.sender AND p.sent_at < d.sent_at
          ORDER BY p.sent_at DESC, p.drop_id DESC LIMIT 1) AS prev_drop_id
  FROM drops d),
cur AS (SELECT p.drop_id AS pair, x.* FROM pairs p JOIN ids x ON x.drop_id = p.drop_id WHERE p.prev_drop_id IS NOT NULL),
old AS (SELECT p.drop_id AS pair, x.* FROM pairs p JOIN ids x ON x.drop_id = p.prev_drop_id),
both_ AS (
  SELECT COALESCE(c.pair, o.pair) AS pair, c.order_id IS NOT NULL AS in_now, o.order_id IS NOT NULL AS in_old,
         to_json(struct_pack({", ".join(f"{c} := c.{c}" for c in _ALL21.split(", "))}))
           IS DISTINCT FROM to_json(struct_pack({", ".join(f"{c} := o.{c}" for c in _ALL21.split(", "))})) AS differs,
         {_blank('o.actual_delivery_date')} AND {_date('c.actual_delivery_date')} IS NOT NULL AS delivered_now
  FROM cur c FULL OUTER JOIN old o
    ON c.pair = o.pair AND c.order_id = o.order_id AND c.product_id = o.product_id AND c.occurrence = o.occurrence)
SELECT p.drop_id, p.prev_drop_id,
       COALESCE(count(*) FILTER (WHERE in_now AND NOT in_old), 0) AS n_added,
       COALESCE(count(*) FILTER (WHERE in_old AND NOT in_now), 0) AS n_removed,
       COALESCE(count(*) FILTER (WHERE in_now AND in_old AND differs), 0) AS n_changed,
       COALESCE(count(*) FILTER (WHERE in_now AND in_old AND NOT differs), 0) AS n_unchanged,
       COALESCE(count(*) FILTER (WHERE in_now AND in_old AND differs AND delivered_now), 0) AS n_newly_delivered
FROM pairs p LEFT JOIN both_ b ON b.pair = p.drop_id
WHERE p.prev_drop_id IS NOT NULL
GROUP BY p.drop_id, p.prev_drop_id
"""

STAGING_REPLACE = f"""
WITH m AS ({INBOX_TRIGGER_MATCH}),
last_run AS (SELECT drop_id FROM m WHERE drop_id IN (SELECT drop_id FROM order_lines_raw)
             ORDER BY arrival_seq DESC LIMIT 1)
SELECT DISTINCT * FROM order_lines_raw WHERE drop_id IN (SELECT drop_id FROM last_run)
"""

LATE_DROP_DETECTION = f"""
WITH m AS ({INBOX_TRIGGER_MATCH}),
x AS (
  SELECT m.drop_id, m.arrival_seq, i.sent_at, i.received_at,
         max(i.sent_at) OVER (ORDER BY m.arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM m JOIN inbox_drops i ON i.drop_id = m.drop_id)
SELECT drop_id, arrival_seq, timezone('UTC', sent_at) AS sent_at, timezone('UTC', prior) AS max_prior_sent_at,
       COALESCE(sent_at < prior, false) AS is_late,
       CAST(floor((epoch_us(received_at) - epoch_us(sent_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM x
"""

OTIF_ANOMALY_DETECTION = _with() + f""",
weeks AS (
  SELECT drop_id, customer_id, CAST(date_trunc('week', agreed_delivery_date) AS DATE) AS week_start,
         count(*) AS n_lines, {_pct(_OTIF, 'count(*)')} AS otif_pct
  FROM fact WHERE customer_id IS NOT NULL AND agreed_delivery_date IS NOT NULL GROUP BY 1, 2, 3),
eligible AS (
  SELECT *, count(*) OVER w AS k, avg(CAST(otif_pct AS DOUBLE)) OVER w AS mean_pct,
         stddev_pop(CAST(otif_pct AS DOUBLE)) OVER w AS std_pct
  FROM weeks WHERE n_lines >= 10 WINDOW w AS (PARTITION BY drop_id, customer_id))
SELECT drop_id, customer_id, week_start, otif_pct, n_lines, mean_pct, std_pct,
       (CAST(otif_pct AS DOUBLE) - mean_pct) / std_pct AS z
FROM eligible
WHERE k >= 4 AND std_pct > 0 AND abs(CAST(otif_pct AS DOUBLE) - mean_pct) >= 2.5 * std_pct
"""

RESTART_AFTER_STOP = f"""
WITH m AS ({INBOX_TRIGGER_MATCH}),
log AS (SELECT DISTINCT * FROM run_log),
last AS (
  SELECT drop_id, arg_max(status, struct_pack(t := logged_at,
           r := CASE status WHEN 'published' THEN 3 WHEN 'failed' THEN 2 ELSE 1 END)) AS last_status
  FROM log GROUP BY drop_id)
SELECT m.drop_id, m.arrival_seq, l.last_status,
       CASE WHEN l.last_status IN ('published', 'failed') THEN 'skip' WHEN l.last_status = 'started' THEN 'redo'
            ELSE 'new' END AS action
FROM m LEFT JOIN last l ON l.drop_id = m.drop_id
"""

STREAM_DROP_QC_MONITOR = _with(_COUNTS) + f""",
m AS ({INBOX_TRIGGER_MATCH.strip()}),
figures AS (
  SELECT d.drop_id,
         CASE WHEN d.drop_id IN (SELECT drop_id FROM loaded) THEN 'loaded' ELSE 'failed' END AS status,
         CASE WHEN d.drop_id IN (SELECT drop_id FROM loaded) THEN CAST(c.n AS DECIMAL(24,6)) END AS order_lines_count,
         {_pct('c.missing_order_date', 'c.n')} AS pct_missing_order_date,
         {_pct('c.missing_delivery_date', 'c.n')} AS pct_missing_delivery_date,
         {_pct('c.otif_true_count', 'c.n')} AS otif_rate_pct
  FROM (SELECT DISTINCT drop_id FROM lines) d LEFT JOIN counts c ON c.drop_id = d.drop_id)
SELECT m.drop_id, m.arrival_seq, f.status, f.order_lines_count, f.pct_missing_order_date,
       f.pct_missing_delivery_date, f.otif_rate_pct,
       list_filter([CASE WHEN f.status = 'failed' THEN 'load_failed' END,
                    CASE WHEN f.pct_missing_delivery_date > 20 THEN 'missing_delivery' END,
                    CASE WHEN f.pct_missing_order_date > 5 THEN 'missing_order' END,
                    CASE WHEN f.otif_rate_pct < 50 THEN 'low_otif' END], lambda x: x IS NOT NULL) AS alerts
FROM m JOIN figures f ON f.drop_id = m.drop_id
"""

STREAM_RUNNING_OTIF_BY_CUSTOMER = _with(_RANKS) + f""",
m AS ({INBOX_TRIGGER_MATCH.strip()})
SELECT b.customer_id, arg_max(b.drop_id, m.arrival_seq) AS last_drop_id, arg_max(b.otif_pct, m.arrival_seq) AS otif_pct,
       arg_max(b.n_lines, m.arrival_seq) AS n_lines, count(*) AS n_drops,
       max(b.otif_pct) AS best_otif_pct, min(b.otif_pct) AS worst_otif_pct
FROM by_cust b JOIN m ON m.drop_id = b.drop_id
GROUP BY b.customer_id
"""

OTIF_FAILURE_CAUSES = _with() + f""",
missed AS (
  SELECT drop_id, customer_id,
         CASE WHEN actual_delivery_date IS NULL THEN 'open'
              WHEN COALESCE(actual_delivery_date > agreed_delivery_date, false)
                   AND COALESCE(delivery_qty < order_qty, false) THEN 'late_and_short'
              WHEN COALESCE(actual_delivery_date > agreed_delivery_date, false) THEN 'late'
              WHEN COALESCE(delivery_qty < order_qty, false) THEN 'short'
              ELSE 'flag_only' END AS cause
  FROM fact WHERE on_time_in_full IS NOT TRUE)
SELECT drop_id, cause, count(*) AS n_lines,
       {_pct('count(*)', 'sum(count(*)) OVER (PARTITION BY drop_id)')} AS share_pct,
       count(DISTINCT customer_id) AS n_customers
FROM missed GROUP BY drop_id, cause
"""
