"""Reference SQL (DuckDB dialect) of the diagnosis, target and correction jobs, for the test suite.

It is written on the tables and helpers of :mod:`otifkit.operators.reference_sql`,
again the straightforward way: every cell of a cube, every earlier drop, every target.
"""

from __future__ import annotations

from otifkit.operators.reference_sql import _IDENTITIES, _OTIF, _RANKS, _date, _pct, _with

_SENT_DAY = "CAST(timezone('UTC', {}.sent_at) AS DATE)"


def _ratio(top: str, bottom: str) -> str:
    """top / bottom rounded to 6 places, halves away from zero, for whole numbers and bottom > 0."""
    return (
        f"CAST(CAST(sign({top}) * ((2000000::HUGEINT * abs({top}) + ({bottom})) // (2 * ({bottom}))) AS DECIMAL(38,0)) "
        "* 0.000001 AS DECIMAL(24,6))"
    )


def _corrected(sql: str) -> str:
    """The same over both mailboxes and the lines of first and corrected extracts."""
    return sql.replace("FROM order_lines_raw", "FROM (SELECT * FROM order_lines_raw UNION ALL SELECT * FROM correction_lines)").replace(
        "JOIN inbox_drops", "JOIN (SELECT * FROM inbox_drops UNION ALL SELECT * FROM correction_drops)"
    )


_STATE = ["actual_delivery_date", "delivery_qty", "on_time", "in_full", "on_time_in_full"]

DROP_RECONCILIATION = _corrected(_with(_IDENTITIES) + f""",
known AS (SELECT ids.* REPLACE ({_date('actual_delivery_date')} AS actual_delivery_date), i.file_name
          FROM ids JOIN inbox_drops i ON i.drop_id = ids.drop_id),
shared AS (
  SELECT n.drop_id, o.drop_id AS replaced_drop_id
  FROM known n JOIN known o USING (order_id, product_id, occurrence, sender, file_name)
  WHERE (o.sent_at, o.drop_id) < (n.sent_at, n.drop_id)
  GROUP BY 1, 2, n.sent_at, o.sent_at
  QUALIFY row_number() OVER (PARTITION BY n.drop_id ORDER BY o.sent_at DESC, o.drop_id DESC) = 1)
SELECT s.drop_id, s.replaced_drop_id, n.order_id, n.product_id, n.occurrence,
       {", ".join(f"o.{c} AS old_{c}, n.{c} AS new_{c}" for c in _STATE)}
FROM shared s JOIN known n ON n.drop_id = s.drop_id
JOIN known o ON o.drop_id = s.replaced_drop_id AND o.order_id = n.order_id AND o.product_id = n.product_id AND o.occurrence = n.occurrence
WHERE {" OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in _STATE)}
""")

_PLACES = {"all": "NULL", "state": "state", "customer": "customer_id"}
_ITEMS = {"all": "NULL", "category": "category", "product": "product_id"}

OTIF_FAILURE_HOTSPOTS = _with() + """,
flagged AS (SELECT *, CASE WHEN on_time_in_full THEN 0 ELSE 1 END AS failed FROM lines_l WHERE on_time_in_full IS NOT NULL),
totals AS (SELECT drop_id, count(*) AS n, sum(failed) AS f FROM flagged GROUP BY drop_id),
cells AS (
""" + "\nUNION ALL\n".join(
    f"SELECT drop_id, '{p}' AS place_level, CAST({_PLACES[p]} AS VARCHAR) AS place, '{i}' AS item_level, CAST({_ITEMS[i]} AS VARCHAR) AS item, "
    f"count(*) AS n_lines, sum(failed) AS n_failed FROM flagged "
    f"WHERE {' AND '.join(f'{c} IS NOT NULL' for c in (_PLACES[p], _ITEMS[i]) if c != 'NULL')} GROUP BY ALL"
    for p in _PLACES for i in _ITEMS if (p, i) != ("all", "all")
) + f"""),
scored AS (SELECT c.*, t.n, CAST(c.n_failed AS HUGEINT) * t.n - CAST(c.n_lines AS HUGEINT) * t.f AS excess FROM cells c JOIN totals t USING (drop_id))
SELECT drop_id, CAST(row_number() OVER (PARTITION BY drop_id ORDER BY excess DESC, place_level, place, item_level, item) AS INTEGER) AS rank,
       place_level, place, item_level, item, n_lines, CAST(n_failed AS BIGINT) AS n_failed, {_ratio('excess', 'n')} AS excess_failed
FROM scored WHERE excess > 0 QUALIFY rank <= 10
"""

OTIF_CHANGE_DRIVERS = _with() + f""",
counts AS (SELECT drop_id, customer_id, CAST(count(*) AS HUGEINT) AS n, CAST({_OTIF} AS HUGEINT) AS k FROM fact GROUP BY 1, 2),
totals AS (SELECT drop_id, sum(n)::HUGEINT AS n, sum(k)::HUGEINT AS k FROM counts GROUP BY 1),
pairs AS (SELECT l.drop_id, lag(l.drop_id) OVER (ORDER BY i.sent_at, l.drop_id) AS prev FROM loaded l JOIN inbox_drops i ON i.drop_id = l.drop_id),
members AS (
  SELECT p.drop_id, p.prev, c.customer_id FROM pairs p JOIN counts c ON c.drop_id = p.drop_id WHERE p.prev IS NOT NULL
  UNION SELECT p.drop_id, p.prev, c.customer_id FROM pairs p JOIN counts c ON c.drop_id = p.prev),
figures AS (
  SELECT m.*, COALESCE(a.n, 0) AS n, COALESCE(a.k, 0) AS k, COALESCE(b.n, 0) AS seen, COALESCE(b.n, u.n) AS n0, COALESCE(b.k, u.k) AS k0,
         t.n AS total, u.n AS total0, u.k AS hits0
  FROM members m JOIN totals t ON t.drop_id = m.drop_id JOIN totals u ON u.drop_id = m.prev
  LEFT JOIN counts a ON a.drop_id = m.drop_id AND a.customer_id IS NOT DISTINCT FROM m.customer_id
  LEFT JOIN counts b ON b.drop_id = m.prev AND b.customer_id IS NOT DISTINCT FROM m.customer_id)
SELECT drop_id, customer_id, prev AS prev_drop_id, CAST(n AS BIGINT) AS n_lines, CAST(seen AS BIGINT) AS prev_n_lines,
       {_ratio('(100 * (k * n0 - n * k0))', '(total * n0)')} AS rate_effect,
       {_ratio('(100 * (n * total0 - seen * total) * (k0 * total0 - hits0 * n0))', '(total * total0 * n0 * total0)')} AS mix_effect
FROM figures
"""

OTIF_VS_TARGET_AT_ORDER = _with() + f""",
placed AS (SELECT f.drop_id, f.customer_id, c.customer_name, f.order_placement_date AS day, f.on_time_in_full
           FROM fact f JOIN cust_l c ON c.drop_id = f.drop_id AND c.customer_id = f.customer_id WHERE f.order_placement_date IS NOT NULL),
days AS (SELECT DISTINCT customer_id, day FROM placed),
holders AS (SELECT DISTINCT t.drop_id, t.customer_id, i.sent_at FROM tgt_l t JOIN inbox_drops i ON i.drop_id = t.drop_id),
in_force AS (
  SELECT d.customer_id, d.day, h.drop_id AS target_drop FROM days d LEFT JOIN holders h ON h.customer_id = d.customer_id AND {_SENT_DAY.format('h')} <= d.day
  QUALIFY row_number() OVER (PARTITION BY d.customer_id, d.day ORDER BY h.sent_at DESC NULLS LAST, h.drop_id DESC) = 1)
SELECT p.drop_id, p.customer_id, p.customer_name, t.otif_target, {_pct(_OTIF, 'count(*)')} AS actual_otif_pct,
       CAST(COALESCE(t.otif_target, 0) AS DECIMAL(24,6)) AS target_otif_pct,
       CAST({_pct(_OTIF, 'count(*)')} - COALESCE(t.otif_target, 0) AS DECIMAL(24,6)) AS gap, count(*) AS n_lines
FROM placed p JOIN in_force f ON f.customer_id = p.customer_id AND f.day = p.day
LEFT JOIN tgt_l t ON t.drop_id = f.target_drop AND t.customer_id = p.customer_id
GROUP BY p.drop_id, p.customer_id, p.customer_name, t.otif_target
"""

_SPREAD = """least(greatest(CASE WHEN p * (1 - p) = 0 OR n - squares / n - (m - 1) = 0 THEN 0
  ELSE (apart / (p * (1 - p)) - (m - 1)) / (n - squares / n - (m - 1)) END, 0), 1)"""

RELIABLE_WORST_RANKINGS = _with(_RANKS) + f""",
entities AS (
  SELECT drop_id, 'customer' AS kind, customer_id AS entity_id, count(*) AS n_lines, {_OTIF} AS k FROM fact WHERE customer_id IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT drop_id, 'product', product_id, count(*), {_OTIF} FROM fact WHERE product_id IS NOT NULL GROUP BY ALL),
totals AS (SELECT drop_id, kind, sum(n_lines)::DOUBLE AS n, sum(k) / sum(n_lines) AS p, count(*) AS m, sum(n_lines * n_lines)::DOUBLE AS squares
           FROM entities GROUP BY 1, 2),
apart AS (SELECT e.drop_id, e.kind, sum(e.n_lines * (e.k / e.n_lines - t.p) ** 2) AS apart FROM entities e JOIN totals t USING (drop_id, kind) GROUP BY 1, 2),
spreads AS (SELECT drop_id, kind, p, {_SPREAD} AS q FROM totals JOIN apart USING (drop_id, kind)),
judged AS (
  SELECT drop_id, kind, entity_id, n_lines, {_pct('k', 'n_lines')} AS otif_pct,
         CAST(round(100 * (p + (k / n_lines - p) * n_lines * q / (1 + (n_lines - 1) * q)), 6) AS DECIMAL(24,6)) AS adjusted_pct
  FROM entities JOIN spreads USING (drop_id, kind) WHERE k / n_lines < p AND q > 0)
SELECT drop_id, kind, CAST(row_number() OVER (PARTITION BY drop_id, kind ORDER BY adjusted_pct, entity_id) AS INTEGER) AS rank,
       entity_id, n_lines, otif_pct, adjusted_pct
FROM judged QUALIFY rank <= 10
"""

OPEN_BACKLOG_BY_CUSTOMER = _with() + f"""
SELECT f.drop_id, f.customer_id,
       CASE WHEN f.agreed_delivery_date IS NULL THEN 'no_agreed_date'
            WHEN {_SENT_DAY.format('i')} - f.agreed_delivery_date <= 0 THEN 'not_due'
            WHEN {_SENT_DAY.format('i')} - f.agreed_delivery_date <= 7 THEN '1-7'
            WHEN {_SENT_DAY.format('i')} - f.agreed_delivery_date <= 30 THEN '8-30'
            WHEN {_SENT_DAY.format('i')} - f.agreed_delivery_date <= 90 THEN '31-90' ELSE 'over_90' END AS bucket,
       c.customer_name, count(*) AS n_lines, CAST(sum(f.order_qty) AS DECIMAL(24,6)) AS open_qty, min(f.agreed_delivery_date) AS oldest_agreed_date
FROM fact f JOIN cust_l c ON c.drop_id = f.drop_id AND c.customer_id = f.customer_id LEFT JOIN inbox_drops i ON i.drop_id = f.drop_id
WHERE f.actual_delivery_date IS NULL GROUP BY ALL
"""

TIME_TO_DELIVERY_CURVE = _with(_IDENTITIES) + f""",
latest AS (SELECT category, {_date('order_placement_date')} AS placed, {_date('actual_delivery_date')} AS actual, {_SENT_DAY.format('ids')} AS as_of
           FROM ids QUALIFY row_number() OVER (PARTITION BY order_id, product_id, occurrence ORDER BY sent_at DESC, drop_id DESC) = 1),
waits AS (SELECT category, COALESCE(actual, as_of) - placed AS day, actual IS NOT NULL AS delivered FROM latest WHERE category IS NOT NULL),
days AS (SELECT category, day, count(*) AS n_delivered FROM waits WHERE day >= 0 AND delivered GROUP BY 1, 2),
risks AS (SELECT d.category, d.day, count(*) AS n_at_risk, any_value(d.n_delivered) AS n_delivered
          FROM days d JOIN waits w ON w.category = d.category AND w.day >= d.day GROUP BY 1, 2)
SELECT r.category, CAST(r.day AS INTEGER) AS day, r.n_at_risk, r.n_delivered, product(1 - e.n_delivered / e.n_at_risk) AS share_open
FROM risks r JOIN risks e ON e.category = r.category AND e.day <= r.day GROUP BY ALL
"""

TARGET_CHANGE_HISTORY = _with() + """,
sets AS (
  SELECT t.customer_id, t.drop_id, i.sent_at, list_sort(list(struct_pack(a := ontime_target, b := infull_target, c := otif_target))) AS targets
  FROM tgt_l t LEFT JOIN inbox_drops i ON i.drop_id = t.drop_id GROUP BY ALL),
starts AS (SELECT *, lag(targets) OVER w AS earlier FROM sets WINDOW w AS (PARTITION BY customer_id ORDER BY sent_at, drop_id)),
versions AS (
  SELECT customer_id, targets, CAST(row_number() OVER w AS INTEGER) AS version, sent_at AS valid_from, lead(sent_at) OVER w AS valid_to, drop_id
  FROM starts WHERE targets IS DISTINCT FROM earlier WINDOW w AS (PARTITION BY customer_id ORDER BY sent_at, drop_id)),
rows_ AS (SELECT *, unnest(targets) AS t FROM versions)
SELECT customer_id, version, t.a AS ontime_target, t.b AS infull_target, t.c AS otif_target, valid_from, valid_to, drop_id AS first_drop_id FROM rows_
"""

SILENT_SENDER_ALERTS = r"""
WITH data_mail AS (
  SELECT sender, received_at, max(drop_id) AS drop_id FROM inbox_drops
  WHERE regexp_replace(lower(subject), '\s+', ' ', 'g') LIKE '%inventory data%' AND lower(file_name) LIKE '%.csv' GROUP BY 1, 2),
due AS (SELECT *, received_at + INTERVAL 30 DAY AS due_at, lead(received_at) OVER (PARTITION BY sender ORDER BY received_at) AS next_at FROM data_mail)
SELECT sender, received_at AS last_received_at, drop_id AS last_drop_id, due_at FROM due
WHERE due_at < (SELECT max(received_at) FROM inbox_drops) AND (next_at IS NULL OR next_at > due_at)
"""
