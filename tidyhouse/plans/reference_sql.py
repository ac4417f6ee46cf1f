"""Reference SQL for the queries whose result can be stated exactly, written for DuckDB.

Each statement reads the landing and warehouse tables as views under their own names and is an
independent restatement of what a job returns; the test suite runs both and compares them.
Timestamps are returned as naive UTC values, like the Spark jobs' session (pinned to UTC).
"""

from __future__ import annotations

from tidyhouse.functions.text import MISSING_TOKENS
from tidyhouse.sources.schemas import FEED_COLUMNS

RUN_TS = "TIMESTAMP '2026-10-01 00:00:00'"

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_WS = r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_INSTANT = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?"


def _clean(c: str) -> str:
    return f"regexp_replace(CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END, '^{_WS}+|{_WS}+$', '', 'g')"


def _id(c: str) -> str:
    t = _clean(c)
    d = f"try_cast({t} AS DECIMAL(38,18))"
    return f"(CASE WHEN regexp_full_match({t}, '{_NUM}') AND {d} = floor({d}) THEN try_cast({d} AS BIGINT) END)"


def _ts(c: str) -> str:
    t = _clean(c)
    full = (f"{t} || CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ]') THEN '' ELSE ' 00:00:00' END"
            f" || CASE WHEN regexp_matches({t}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN '' ELSE '+00:00' END")
    return f"(CASE WHEN regexp_full_match({t}, '{_INSTANT}') THEN try_cast({full} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END)"


def _amount(c: str) -> str:
    t = _clean(c)
    v = f"try_cast({t} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({t}, '{_NUM}') AND isfinite({v}) THEN {v} END)"


def _flag(c: str) -> str:
    t = f"lower({_clean(c)})"
    return f"(CASE WHEN {t} IN ('true', '1') THEN TRUE WHEN {t} IN ('false', '0') THEN FALSE END)"


def _utc(c: str) -> str:
    return f"({c} AT TIME ZONE 'UTC')"


# ---- building blocks (CTE bodies) ------------------------------------------------------------

CUSTOMER_VALUES = f"""
SELECT file_id, line_no, {_id('customer_id')} AS customer_id, {_ts('signup_ts')} AS signup_ts,
       upper({_clean('country')}) AS country, lower({_clean('email')}) AS email, {_flag('is_active')} AS is_active
FROM raw_customers"""

ORDER_VALUES = f"""
SELECT file_id, line_no, {_id('order_id')} AS order_id, {_id('customer_id')} AS customer_id,
       {_ts('created_at')} AS created_at, {_ts('updated_at')} AS updated_at, lower({_clean('status')}) AS status,
       {_amount('amount')} AS amount, {_amount('discount')} AS discount, upper({_clean('currency')}) AS currency
FROM raw_orders"""

EVENT_VALUES_FROM = """
SELECT file_id, line_no, {eid} AS event_id, {cid} AS customer_id, {ts} AS event_ts,
       lower({etype}) AS event_type, {oid} AS order_id,
       (CASE WHEN order_id IN ({tokens}) THEN NULL ELSE order_id END) IS NOT NULL AS order_id_given,
       lower({src}) AS source
FROM {table}"""


def _event_values(table: str) -> str:
    return EVENT_VALUES_FROM.format(eid=_clean("event_id"), cid=_id("customer_id"), ts=_ts("event_ts"),
                                    etype=_clean("event_type"), oid=_id("order_id"), tokens=_TOKENS,
                                    src=_clean("source"), table=table)


CLEANING_CTES = f"""
cust_t AS (
  SELECT *, CASE WHEN customer_id IS NULL THEN 'invalid_customer_id'
                 WHEN signup_ts IS NULL THEN 'invalid_signup_ts' END AS reject_reason
  FROM ({CUSTOMER_VALUES})),
clean_c AS (
  SELECT customer_id, signup_ts, country, email, is_active FROM cust_t WHERE reject_reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_id DESC, line_no DESC) = 1),
parents AS (SELECT DISTINCT customer_id AS pid FROM cust_t WHERE reject_reason IS NULL),
ord_latest AS (
  SELECT * FROM ({ORDER_VALUES})
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, file_id DESC, line_no DESC) = 1),
ord_t AS (
  SELECT o.*, CASE
    WHEN order_id IS NULL THEN 'invalid_order_id'
    WHEN customer_id IS NULL THEN 'invalid_customer_id'
    WHEN p.pid IS NULL THEN 'orphan_customer_id'
    WHEN created_at IS NULL THEN 'invalid_created_at'
    WHEN updated_at IS NULL THEN 'invalid_updated_at'
    WHEN status IS NULL OR status NOT IN ('paid', 'shipped', 'cancelled', 'refunded') THEN 'invalid_status'
    WHEN amount IS NULL OR amount <= 0 THEN 'invalid_amount'
    WHEN discount IS NULL OR discount < 0 OR discount > amount THEN 'invalid_discount'
    WHEN currency IS NULL OR currency NOT IN ('EUR', 'PLN') THEN 'invalid_currency' END AS reject_reason
  FROM ord_latest o LEFT JOIN parents p ON o.customer_id = p.pid),
clean_o AS (
  SELECT order_id, customer_id, created_at, updated_at, status, amount, discount, currency,
         CAST(round_even(amount * rate * 100, 0) / 100 AS DECIMAL(14,2)) AS amount_eur,
         CAST(round_even(discount * rate * 100, 0) / 100 AS DECIMAL(14,2)) AS discount_eur,
         CAST(CAST(round_even(amount * rate * 100, 0) / 100 AS DECIMAL(14,2))
              - CAST(round_even(discount * rate * 100, 0) / 100 AS DECIMAL(14,2)) AS DECIMAL(14,2)) AS net_amount_eur
  FROM (SELECT *, CASE currency WHEN 'EUR' THEN CAST(1.0 AS DOUBLE) WHEN 'PLN' THEN CAST(0.23 AS DOUBLE) END AS rate
        FROM ord_t WHERE reject_reason IS NULL)),
ev_first AS (
  SELECT * FROM raw_events
  QUALIFY row_number() OVER (PARTITION BY event_id, customer_id, event_ts, event_type, order_id, source
                             ORDER BY file_id, line_no) = 1),
ev_t AS (
  SELECT *, CASE
    WHEN event_id IS NULL OR event_id = '' THEN 'invalid_event_id'
    WHEN customer_id IS NULL THEN 'invalid_customer_id'
    WHEN event_ts IS NULL THEN 'invalid_event_ts'
    WHEN event_type IS NULL OR event_type NOT IN ('view_product', 'add_to_cart', 'checkout_started', 'purchase')
      THEN 'invalid_event_type'
    WHEN order_id_given AND order_id IS NULL THEN 'invalid_order_id' END AS reject_reason
  FROM ({_event_values('ev_first')})),
clean_e AS (
  SELECT event_id, customer_id, event_ts, event_type, order_id, source FROM ev_t WHERE reject_reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY file_id DESC, line_no DESC) = 1)"""

LOADED_CTES = f"""
tgt_c AS (SELECT customer_id, {_utc('signup_ts')} AS signup_ts, country, email, is_active, {_utc('loaded_at')} AS loaded_at
          FROM wh_customer),
dim_c AS (
  SELECT s.customer_id, s.signup_ts, s.country, s.email, s.is_active, coalesce(t.loaded_at, {RUN_TS}) AS loaded_at
  FROM clean_c s LEFT JOIN tgt_c t ON s.customer_id = t.customer_id
  UNION ALL
  SELECT * FROM tgt_c WHERE customer_id NOT IN (SELECT customer_id FROM clean_c)),
tgt_o AS (SELECT order_id, customer_id, {_utc('created_at')} AS created_at, {_utc('updated_at')} AS updated_at, status,
                 amount_eur, discount_eur, net_amount_eur, {_utc('loaded_at')} AS loaded_at FROM wh_order),
taken_o AS (
  SELECT s.order_id, s.customer_id, s.created_at, s.updated_at, s.status, s.amount_eur, s.discount_eur, s.net_amount_eur,
         t.order_id IS NOT NULL AS was_stored
  FROM clean_o s LEFT JOIN tgt_o t ON s.order_id = t.order_id
  WHERE t.order_id IS NULL OR (t.updated_at IS NOT NULL AND s.updated_at > t.updated_at)),
fct_o AS (
  SELECT order_id, customer_id, created_at, updated_at, status, amount_eur, discount_eur, net_amount_eur,
         {RUN_TS} AS loaded_at FROM taken_o
  UNION ALL
  SELECT * FROM tgt_o WHERE order_id NOT IN (SELECT order_id FROM taken_o))"""

DAILY_METRICS = """
SELECT {day} AS dt,
       count(*) FILTER (WHERE status = 'paid') AS paid_orders,
       count(DISTINCT customer_id) FILTER (WHERE status = 'paid') AS unique_buyers,
       CAST(coalesce(sum(amount_eur) FILTER (WHERE status = 'paid'), 0) AS DECIMAL(16,2)) AS gross_revenue_eur,
       CAST(coalesce(sum(net_amount_eur) FILTER (WHERE status = 'paid'), 0) AS DECIMAL(16,2)) AS net_revenue_eur,
       CAST(CASE WHEN count(*) FILTER (WHERE status = 'paid') > 0 THEN
         CAST((2 * CAST(sum(net_amount_eur * 100) FILTER (WHERE status = 'paid') AS HUGEINT)
               + count(*) FILTER (WHERE status = 'paid'))
              // (2 * count(*) FILTER (WHERE status = 'paid')) AS DOUBLE) / 100 END AS DECIMAL(16,2)) AS avg_order_value_eur,
       CAST(CAST((2 * 10000 * count(*) FILTER (WHERE status = 'refunded') + count(*)) // (2 * count(*)) AS DOUBLE) / 10000
            AS DECIMAL(10,4)) AS refund_rate,
       {run_ts} AS updated_at
FROM {source} WHERE created_at IS NOT NULL GROUP BY 1"""


def _daily(source: str, day: str = "CAST(created_at AS DATE)", run_ts: str = RUN_TS) -> str:
    return DAILY_METRICS.format(day=day, source=source, run_ts=run_ts)


def _with(body: str, *ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n" + body


# ---- queries ---------------------------------------------------------------------------------

STAGE_CUSTOMERS_SQL = CUSTOMER_VALUES.replace("FROM raw_customers", "FROM (SELECT DISTINCT * FROM raw_customers)")
STAGE_ORDERS_SQL = ORDER_VALUES.replace("FROM raw_orders", "FROM (SELECT DISTINCT * FROM raw_orders)")
STAGE_EVENTS_SQL = _event_values("(SELECT DISTINCT * FROM raw_events)")
COMPACT_ORDER_VERSIONS_SQL = f"""
SELECT * FROM ({ORDER_VALUES})
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, file_id DESC, line_no DESC) = 1"""

CLEAN_CUSTOMERS_SQL = _with("SELECT * FROM clean_c", CLEANING_CTES)
CLEAN_CUSTOMERS_REJECTS_SQL = _with(
    "SELECT customer_id, signup_ts, country, email, is_active, reject_reason "
    "FROM (SELECT DISTINCT * FROM cust_t WHERE reject_reason IS NOT NULL)", CLEANING_CTES)
CLEAN_ORDERS_SQL = _with("SELECT * FROM clean_o", CLEANING_CTES)
SORTED_ORDER_EXPORT_SQL = _with("SELECT * FROM clean_o ORDER BY order_id", CLEANING_CTES)
CLEAN_ORDERS_REJECTS_SQL = _with(
    "SELECT order_id, customer_id, created_at, updated_at, status, amount, discount, currency, reject_reason "
    "FROM ord_t WHERE reject_reason IS NOT NULL", CLEANING_CTES)
CLEAN_EVENTS_SQL = _with("SELECT * FROM clean_e", CLEANING_CTES)
CLEAN_EVENTS_REJECTS_SQL = _with(
    "SELECT event_id, customer_id, event_ts, event_type, order_id, source, reject_reason "
    "FROM ev_t WHERE reject_reason IS NOT NULL", CLEANING_CTES)

DAILY_SALES_SQL = _with(_daily("clean_o"), CLEANING_CTES)

CURRENCY_CONVERSION_SUMMARY_SQL = _with("""
SELECT currency, count(*) AS orders, sum(amount) AS amount_total,
       CAST(sum(amount_eur) AS DECIMAL(18,2)) AS amount_eur_total,
       CAST(sum(discount_eur) AS DECIMAL(18,2)) AS discount_eur_total,
       CAST(sum(net_amount_eur) AS DECIMAL(18,2)) AS net_eur_total
FROM clean_o GROUP BY currency""", CLEANING_CTES)

REJECT_LINES = """
rej AS (
  SELECT DISTINCT 'customers' AS feed, file_id, line_no, reject_reason FROM cust_t WHERE reject_reason IS NOT NULL
  UNION ALL SELECT 'orders', file_id, line_no, reject_reason FROM ord_t WHERE reject_reason IS NOT NULL
  UNION ALL SELECT 'events', file_id, line_no, reject_reason FROM ev_t WHERE reject_reason IS NOT NULL)"""

CLEANING_REPORT_SQL = _with("""
SELECT feed, raw_rows, landed_lines, clean_rows, rejected_rows,
       landed_lines - clean_rows - rejected_rows AS dropped_duplicates
FROM (
  SELECT 'customers' AS feed, (SELECT count(*) FROM raw_customers) AS raw_rows,
         (SELECT count(*) FROM (SELECT DISTINCT file_id, line_no FROM raw_customers)) AS landed_lines,
         (SELECT count(*) FROM clean_c) AS clean_rows, (SELECT count(*) FROM rej WHERE feed = 'customers') AS rejected_rows
  UNION ALL
  SELECT 'orders', (SELECT count(*) FROM raw_orders), (SELECT count(*) FROM (SELECT DISTINCT file_id, line_no FROM raw_orders)),
         (SELECT count(*) FROM clean_o), (SELECT count(*) FROM rej WHERE feed = 'orders')
  UNION ALL
  SELECT 'events', (SELECT count(*) FROM raw_events), (SELECT count(*) FROM (SELECT DISTINCT file_id, line_no FROM raw_events)),
         (SELECT count(*) FROM clean_e), (SELECT count(*) FROM rej WHERE feed = 'events'))""",
                            CLEANING_CTES, REJECT_LINES)

REJECT_REASON_COUNTS_SQL = _with("""
SELECT feed, reject_reason, count(*) AS rejected_rows FROM rej GROUP BY feed, reject_reason
ORDER BY rejected_rows DESC, feed, reject_reason""", CLEANING_CTES, REJECT_LINES)

REJECTS_BY_FILE_SQL = _with("""
SELECT file_id, reject_reason, any_value(feed) AS feed, count(*) AS rejected_rows FROM rej
GROUP BY file_id, reject_reason""", CLEANING_CTES, REJECT_LINES)

LOAD_CUSTOMERS_SQL = _with("SELECT * FROM dim_c", CLEANING_CTES, LOADED_CTES)
LOAD_ORDERS_SQL = _with("SELECT * FROM fct_o", CLEANING_CTES, LOADED_CTES)
LOAD_EVENTS_SQL = _with(f"""
SELECT s.event_id, s.customer_id, s.event_ts, s.event_type, s.order_id, s.source,
       coalesce({_utc('t.loaded_at')}, {RUN_TS}) AS loaded_at
FROM clean_e s LEFT JOIN wh_event t ON s.event_id = t.event_id
UNION ALL
SELECT event_id, customer_id, {_utc('event_ts')}, event_type, order_id, source, {_utc('loaded_at')}
FROM wh_event WHERE event_id NOT IN (SELECT event_id FROM clean_e)""", CLEANING_CTES)

CLEAN_AND_LOAD_SQL = _with("""
SELECT 'dim_customer' AS target,
       (SELECT count(*) FROM clean_c WHERE customer_id NOT IN (SELECT customer_id FROM tgt_c)) AS inserted,
       (SELECT count(*) FROM clean_c WHERE customer_id IN (SELECT customer_id FROM tgt_c)) AS updated,
       (SELECT count(*) FROM tgt_c WHERE customer_id NOT IN (SELECT customer_id FROM clean_c)) AS unchanged,
       (SELECT count(*) FROM dim_c) AS rows_after
UNION ALL
SELECT 'fct_order', (SELECT count(*) FROM taken_o WHERE NOT was_stored), (SELECT count(*) FROM taken_o WHERE was_stored),
       (SELECT count(*) FROM tgt_o WHERE order_id NOT IN (SELECT order_id FROM taken_o)), (SELECT count(*) FROM fct_o)""",
                           CLEANING_CTES, LOADED_CTES)

TOUCHED = """
touched AS (
  SELECT CAST(created_at AS DATE) AS dt FROM taken_o
  UNION SELECT CAST(created_at AS DATE) FROM tgt_o WHERE order_id IN (SELECT order_id FROM taken_o WHERE was_stored))"""

MART_COLS = "dt, paid_orders, unique_buyers, gross_revenue_eur, net_revenue_eur, avg_order_value_eur, refund_rate"

REFRESH_DAILY_MART_SQL = _with(f"""
SELECT {MART_COLS}, {_utc('updated_at')} AS updated_at FROM wh_daily_sales WHERE dt NOT IN (SELECT dt FROM touched WHERE dt IS NOT NULL)
UNION ALL
SELECT * FROM ({_daily("(SELECT * FROM fct_o WHERE CAST(created_at AS DATE) IN (SELECT dt FROM touched))")})""",
                               CLEANING_CTES, LOADED_CTES, TOUCHED)

BACKFILL_DAILY_MART_SQL = _with(f"""
SELECT {MART_COLS}, {_utc('updated_at')} AS updated_at FROM wh_daily_sales
WHERE dt NOT BETWEEN DATE '2026-06-01' AND DATE '2026-09-30'
UNION ALL
SELECT * FROM ({_daily("(SELECT * FROM fct_o WHERE CAST(created_at AS DATE) BETWEEN DATE '2026-06-01' AND DATE '2026-09-30')")})""",
                                CLEANING_CTES, LOADED_CTES)

MONTHLY_SALES_SQL = _with("""
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS orders,
       count(*) FILTER (WHERE status = 'paid') AS paid_orders,
       count(DISTINCT customer_id) FILTER (WHERE status = 'paid') AS unique_buyers,
       CAST(coalesce(sum(amount_eur) FILTER (WHERE status = 'paid'), 0) AS DECIMAL(18,2)) AS gross_revenue_eur,
       CAST(coalesce(sum(net_amount_eur) FILTER (WHERE status = 'paid'), 0) AS DECIMAL(18,2)) AS net_revenue_eur,
       CAST(CAST((2 * 10000 * count(*) FILTER (WHERE status = 'refunded') + count(*)) // (2 * count(*)) AS DOUBLE) / 10000
            AS DECIMAL(10,4)) AS refund_rate
FROM fct_o WHERE created_at IS NOT NULL GROUP BY 1""", CLEANING_CTES, LOADED_CTES)

ORPHAN_ORDERS_SQL = _with("""
SELECT order_id, customer_id, created_at, status FROM fct_o
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_c)""", CLEANING_CTES, LOADED_CTES)

CUSTOMER_ORDER_SUMMARY_SQL = _with("""
SELECT c.customer_id, count(o.order_id) AS orders, count(*) FILTER (WHERE o.status = 'paid') AS paid_orders,
       CAST(coalesce(sum(o.net_amount_eur) FILTER (WHERE o.status = 'paid'), 0) AS DECIMAL(18,2)) AS net_revenue_eur,
       min(o.created_at) AS first_order_at, max(o.created_at) AS last_order_at
FROM dim_c c LEFT JOIN fct_o o ON o.customer_id = c.customer_id GROUP BY c.customer_id""", CLEANING_CTES, LOADED_CTES)

DAILY_SALES_BY_COUNTRY_SQL = _with("""
SELECT CAST(o.created_at AS DATE) AS dt, c.country, count(*) AS paid_orders,
       count(DISTINCT o.customer_id) AS unique_buyers, CAST(sum(o.net_amount_eur) AS DECIMAL(16,2)) AS net_revenue_eur
FROM fct_o o LEFT JOIN dim_c c ON o.customer_id = c.customer_id WHERE o.status = 'paid' AND o.created_at IS NOT NULL GROUP BY 1, 2""",
                                   CLEANING_CTES, LOADED_CTES)

MONTHLY_SALES_BY_COUNTRY_SQL = _with("""
SELECT CAST(date_trunc('month', o.created_at) AS DATE) AS month, c.country, count(*) AS paid_orders,
       count(DISTINCT o.customer_id) AS unique_buyers,
       CAST(coalesce(sum(o.net_amount_eur), 0) AS DECIMAL(18,2)) AS net_revenue_eur
FROM fct_o o LEFT JOIN dim_c c ON o.customer_id = c.customer_id
WHERE o.status = 'paid' AND o.created_at IS NOT NULL GROUP BY 1, 2""", CLEANING_CTES, LOADED_CTES)

CUSTOMER_REACTIVATION_SQL = _with("""
SELECT CAST(created_at AS DATE) AS dt, customer_id, previous AS previous_paid_at, created_at AS reactivated_at
FROM (SELECT customer_id, created_at, lag(created_at) OVER (PARTITION BY customer_id ORDER BY created_at) AS previous
      FROM (SELECT DISTINCT customer_id, created_at FROM fct_o
            WHERE status = 'paid' AND customer_id IS NOT NULL AND created_at IS NOT NULL))
WHERE created_at >= previous + INTERVAL 720 HOUR""", CLEANING_CTES, LOADED_CTES)

BUYER_RETENTION_MONTHLY_SQL = _with("""
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS buyers,
       CAST(CAST((2 * 10000 * count(DISTINCT customer_id) + cohort_size) // (2 * cohort_size) AS DOUBLE) / 10000
            AS DECIMAL(10,4)) AS retention,
       CAST(coalesce(sum(net_amount_eur), 0) AS DECIMAL(18,2)) AS net_revenue_eur
FROM (SELECT *, CAST(date_trunc('month', created_at) AS DATE) AS month FROM fct_o
      WHERE status = 'paid' AND customer_id IS NOT NULL AND created_at IS NOT NULL)
JOIN (SELECT customer_id, cohort_month, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
      FROM (SELECT customer_id, CAST(date_trunc('month', min(created_at)) AS DATE) AS cohort_month FROM fct_o
            WHERE status = 'paid' AND customer_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1)) USING (customer_id)
GROUP BY cohort_month, month, cohort_size""", CLEANING_CTES, LOADED_CTES)

CUSTOMER_HISTORY_SQL = _with("""
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, signup_ts, country, email, is_active, valid_from,
       lead(valid_from) OVER w AS valid_to
FROM (SELECT *, row_number() OVER s AS n, lag(signup_ts) OVER s AS old_ts, lag(country) OVER s AS old_country,
             lag(email) OVER s AS old_email, lag(is_active) OVER s AS old_active
      FROM (SELECT customer_id, signup_ts, country, email, is_active, CAST(NULL AS DATE) AS valid_from FROM tgt_c
            UNION ALL
            SELECT customer_id, signup_ts, country, email, is_active, extract_date
            FROM (SELECT c.*, f.extract_date FROM cust_t c JOIN feed_files f USING (file_id) WHERE reject_reason IS NULL
                  QUALIFY row_number() OVER (PARTITION BY customer_id, extract_date ORDER BY file_id DESC, line_no DESC) = 1))
      WINDOW s AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST))
WHERE n = 1 OR signup_ts IS DISTINCT FROM old_ts OR country IS DISTINCT FROM old_country
      OR email IS DISTINCT FROM old_email OR is_active IS DISTINCT FROM old_active
WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)""", CLEANING_CTES, LOADED_CTES)

ORDERS_WITH_CUSTOMER_AT_PURCHASE_SQL = _with(f"""
SELECT o.order_id, o.customer_id, o.created_at, o.status, o.net_amount_eur, h.version AS customer_version, h.country, h.is_active
FROM fct_o o LEFT JOIN ({CUSTOMER_HISTORY_SQL}) h ON h.customer_id = o.customer_id
  AND coalesce(h.valid_from, DATE '0001-01-01') <= CAST(o.created_at AS DATE)
  AND coalesce(h.valid_to, DATE '9999-12-31') > CAST(o.created_at AS DATE)""", CLEANING_CTES, LOADED_CTES)

_BOUGHT = "status = 'paid' AND customer_id IS NOT NULL AND created_at IS NOT NULL"

# Counts every window anew.
BUYERS_LAST_28_DAYS_SQL = _with(f"""
SELECT CAST(d.dt AS DATE) AS dt, count(DISTINCT b.customer_id) AS active_buyers
FROM (SELECT unnest(generate_series(min(created_at)::DATE, max(created_at)::DATE, INTERVAL 1 DAY)) AS dt FROM fct_o WHERE {_BOUGHT}) d
JOIN (SELECT DISTINCT customer_id, CAST(created_at AS DATE) AS day FROM fct_o WHERE {_BOUGHT}) b
  ON b.day BETWEEN d.dt - INTERVAL 27 DAY AND d.dt
GROUP BY 1""", CLEANING_CTES, LOADED_CTES)

# Exact numbers, which the estimates have to come close to.
BUYERS_ANY_PERIOD_SQL = _with(f"""
SELECT CAST(start_date AS DATE) AS start_date, CAST(start_date + length - INTERVAL 1 DAY AS DATE) AS end_date, count(DISTINCT customer_id) AS buyers
FROM (SELECT customer_id, date_trunc(unit, created_at) AS start_date, length FROM fct_o,
             (VALUES ('week', INTERVAL 7 DAY), ('month', INTERVAL 1 MONTH), ('quarter', INTERVAL 3 MONTH), ('year', INTERVAL 1 YEAR)) u(unit, length)
      WHERE {_BOUGHT})
GROUP BY 1, 2""", CLEANING_CTES, LOADED_CTES)

ORDER_TOTALS_CUBE_SQL = _with("""
SELECT month, country, currency, status, grouping(month) = 1 AS all_months, grouping(country) = 1 AS all_countries,
       grouping(currency) = 1 AS all_currencies, grouping(status) = 1 AS all_statuses, count(*) AS orders,
       count(DISTINCT customer_id) AS customers, CAST(sum(net_amount_eur) AS DECIMAL(18,2)) AS net_amount_eur
FROM (SELECT CAST(date_trunc('month', o.created_at) AS DATE) AS month, c.country, o.currency, o.status, o.customer_id, o.net_amount_eur
      FROM clean_o o LEFT JOIN clean_c c ON c.customer_id = o.customer_id)
GROUP BY CUBE (month, country, currency, status) HAVING count(*) > 0""", CLEANING_CTES)

MEDIAN_ORDER_VALUE_BY_COUNTRY_SQL = _with("""
SELECT month, country, max(n) AS paid_orders,
       CAST(CAST(sum(net_amount_eur) FILTER (WHERE place IN ((n + 1) // 2, n // 2 + 1)) AS DECIMAL(18,3))
            * CASE WHEN max(n) % 2 = 0 THEN 0.5 ELSE 1.0 END AS DECIMAL(15,3)) AS median_net_eur
FROM (SELECT *, row_number() OVER (PARTITION BY month, country ORDER BY net_amount_eur) AS place, count(*) OVER (PARTITION BY month, country) AS n
      FROM (SELECT CAST(date_trunc('month', o.created_at) AS DATE) AS month, c.country, o.net_amount_eur
            FROM fct_o o LEFT JOIN dim_c c ON c.customer_id = o.customer_id
            WHERE o.status = 'paid' AND o.created_at IS NOT NULL AND o.net_amount_eur IS NOT NULL))
GROUP BY month, country""", CLEANING_CTES, LOADED_CTES)

ORDER_BACKLOG_DAILY_SQL = _with("""
SELECT dt, status, entered_orders, left_orders, sum(entered_orders - left_orders) OVER (PARTITION BY status ORDER BY dt) AS orders_at_end
FROM (SELECT dt, status, count(*) FILTER (WHERE n > 0) AS entered_orders, count(*) FILTER (WHERE n < 0) AS left_orders
      FROM (SELECT dt, status, 1 AS n FROM days WHERE old_dt IS NULL OR status IS DISTINCT FROM old_status
            UNION ALL SELECT dt, old_status, -1 FROM days WHERE old_dt IS NOT NULL AND status IS DISTINCT FROM old_status)
      GROUP BY dt, status)""", CLEANING_CTES, f"""
versions AS (
  SELECT order_id, updated_at, status, file_id, line_no FROM ({STAGE_ORDERS_SQL})
  WHERE order_id IS NOT NULL AND customer_id IN (SELECT pid FROM parents) AND created_at IS NOT NULL AND updated_at IS NOT NULL
    AND status IN ('paid', 'shipped', 'cancelled', 'refunded') AND amount > 0 AND discount BETWEEN 0 AND amount AND currency IN ('EUR', 'PLN')
  UNION ALL SELECT order_id, {_utc('updated_at')}, status, NULL, NULL FROM wh_order WHERE updated_at IS NOT NULL)""", """
days AS (
  SELECT *, lag(status) OVER w AS old_status, lag(dt) OVER w AS old_dt
  FROM (SELECT order_id, CAST(updated_at AS DATE) AS dt, status FROM versions
        QUALIFY row_number() OVER (PARTITION BY order_id, CAST(updated_at AS DATE)
                                   ORDER BY updated_at DESC, file_id NULLS FIRST, line_no) = 1)
  WINDOW w AS (PARTITION BY order_id ORDER BY dt))""")

CUSTOMER_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE {CLEANING_CTES},
held AS (SELECT customer_id, email FROM cust_t WHERE reject_reason IS NULL AND email <> ''
         UNION SELECT customer_id, email FROM wh_customer WHERE email <> ''),
reached AS (SELECT DISTINCT customer_id, customer_id AS other FROM held
            UNION SELECT r.customer_id, b.customer_id FROM reached r JOIN held a ON a.customer_id = r.other JOIN held b ON b.email = a.email)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY customer_id HAVING count(*) > 1"""

RETRY_ORPHAN_ORDERS_SQL = _with("""
SELECT order_id, customer_id,
       CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN stored IS NULL THEN 'inserted'
            WHEN updated_at > stored_at THEN 'replaced' ELSE 'unchanged' END AS outcome, reason AS reject_reason
FROM (SELECT o.*, t.order_id AS stored, t.updated_at AS stored_at, CASE
        WHEN o.customer_id NOT IN (SELECT customer_id FROM dim_c) THEN 'orphan_customer_id'
        WHEN o.created_at IS NULL THEN 'invalid_created_at'
        WHEN o.updated_at IS NULL THEN 'invalid_updated_at'
        WHEN o.status IS NULL OR o.status NOT IN ('paid', 'shipped', 'cancelled', 'refunded') THEN 'invalid_status'
        WHEN o.amount IS NULL OR o.amount <= 0 THEN 'invalid_amount'
        WHEN o.discount IS NULL OR o.discount < 0 OR o.discount > o.amount THEN 'invalid_discount'
        WHEN o.currency IS NULL OR o.currency NOT IN ('EUR', 'PLN') THEN 'invalid_currency' END AS reason
      FROM ord_t o LEFT JOIN fct_o t ON t.order_id = o.order_id WHERE o.reject_reason = 'orphan_customer_id')""", CLEANING_CTES, LOADED_CTES)

# Compares all pairs.
SIMILAR_CUSTOMER_EMAILS_SQL = _with("""
SELECT a.email AS email_a, b.email AS email_b, a.ids AS customer_ids_a, b.ids AS customer_ids_b
FROM held a JOIN held b ON a.email < b.email AND abs(length(a.email) - length(b.email)) <= 1
WHERE CASE WHEN length(a.email) = length(b.email)
           THEN list_sum([CAST(x[1] <> x[2] AS INTEGER) FOR x IN list_zip(string_split(a.email, ''), string_split(b.email, ''))]) = 1
           ELSE len(list_filter(range(1, greatest(length(a.email), length(b.email)) + 1), lambda i:
                CASE WHEN length(a.email) > length(b.email) THEN a.email[:i - 1] || a.email[i + 1:] = b.email
                     ELSE b.email[:i - 1] || b.email[i + 1:] = a.email END)) > 0 END""", CLEANING_CTES, LOADED_CTES, """
held AS (SELECT email, list_sort(list(DISTINCT customer_id)) AS ids FROM dim_c WHERE email <> '' GROUP BY email)""")

_LINE_CHANGES = """
SELECT '{feed}' AS feed, extract_date, CASE WHEN n > 0 THEN 'added' ELSE 'removed' END AS change, abs(n) AS copies, {columns}
FROM (SELECT d.extract_date, {given},
             count(*) FILTER (WHERE l.extract_date = d.extract_date) - count(*) FILTER (WHERE l.extract_date = d.previous) AS n
      FROM (SELECT extract_date, lag(extract_date) OVER (ORDER BY extract_date) AS previous
            FROM (SELECT DISTINCT extract_date FROM feed_files WHERE feed = '{feed}')) d
      JOIN (SELECT r.*, f.extract_date FROM (SELECT DISTINCT * FROM raw_{feed}) r JOIN feed_files f ON f.file_id = r.file_id AND f.feed = '{feed}') l
        ON l.extract_date = d.extract_date OR l.extract_date = d.previous
      GROUP BY ALL)
WHERE n <> 0"""
_DELIVERED = list(dict.fromkeys(c for feed in ("customers", "orders", "events") for c in FEED_COLUMNS[feed]))
EXTRACT_LINE_CHANGES_SQL = "\nUNION ALL".join(
    _LINE_CHANGES.format(feed=feed, given=", ".join(f"l.{c}" for c in FEED_COLUMNS[feed]),
                         columns=", ".join(c if c in FEED_COLUMNS[feed] else f"CAST(NULL AS VARCHAR) AS {c}" for c in _DELIVERED))
    for feed in ("customers", "orders", "events"))

SESSIONIZE_EVENTS_SQL = _with("""
SELECT customer_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM (SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS session_no
      FROM (SELECT *, CASE WHEN lag(event_ts) OVER (PARTITION BY customer_id ORDER BY event_ts) IS NULL
                             OR event_ts - lag(event_ts) OVER (PARTITION BY customer_id ORDER BY event_ts)
                                > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts FROM clean_e))
GROUP BY customer_id, session_no""", CLEANING_CTES)

# Looks at every instant where a session starts, and at each full hour.
PEAK_SESSIONS_HOURLY_SQL = f"""
WITH sessions AS MATERIALIZED ({SESSIONIZE_EVENTS_SQL}),
hours AS (SELECT DISTINCT unnest(generate_series(date_trunc('hour', session_start), date_trunc('hour', session_end), INTERVAL 1 HOUR)) AS t FROM sessions),
active AS (SELECT i.t, count(*) AS n FROM (SELECT t FROM hours UNION SELECT session_start FROM sessions) i
           JOIN sessions s ON i.t BETWEEN s.session_start AND s.session_end GROUP BY i.t)
SELECT date_trunc('hour', t) AS hour_start, max(n) AS peak_sessions, arg_min(t, (-n, t)) AS peak_at FROM active GROUP BY 1"""

# Computes every day's figures anew from all lines known at each extract date.
DAILY_SALES_RESTATEMENTS_SQL = f"""
WITH cust AS (SELECT DISTINCT customer_id FROM ({CUSTOMER_VALUES}) WHERE customer_id IS NOT NULL AND signup_ts IS NOT NULL),
dates AS (SELECT DISTINCT extract_date AS known_on FROM feed_files),
lines AS MATERIALIZED (SELECT o.*, f.extract_date FROM ({ORDER_VALUES}) o JOIN feed_files f USING (file_id)),
newest AS (
  SELECT known_on, lines.* FROM dates JOIN lines ON extract_date <= known_on
  QUALIFY row_number() OVER (PARTITION BY known_on, order_id ORDER BY updated_at DESC NULLS LAST, file_id DESC, line_no DESC) = 1),
figures AS (
  SELECT CAST(created_at AS DATE) AS dt, known_on, count(*) AS paid_orders,
         sum(CAST(round_even(amount * rate * 100, 0) / 100 AS DECIMAL(14,2))
             - CAST(round_even(discount * rate * 100, 0) / 100 AS DECIMAL(14,2))) AS net
  FROM (SELECT *, CASE currency WHEN 'EUR' THEN CAST(1.0 AS DOUBLE) WHEN 'PLN' THEN CAST(0.23 AS DOUBLE) END AS rate FROM newest)
  WHERE order_id IS NOT NULL AND customer_id IN (SELECT customer_id FROM cust) AND created_at IS NOT NULL
        AND updated_at IS NOT NULL AND status = 'paid' AND amount > 0 AND discount BETWEEN 0 AND amount AND rate IS NOT NULL
  GROUP BY 1, 2),
known AS (
  SELECT d.dt, x.known_on, coalesce(paid_orders, 0) AS paid_orders, coalesce(net, 0) AS net
  FROM (SELECT DISTINCT dt FROM figures) d CROSS JOIN dates x LEFT JOIN figures f ON f.dt = d.dt AND f.known_on = x.known_on)
SELECT dt, known_on, paid_orders, CAST(net AS DECIMAL(16,2)) AS net_revenue_eur,
       paid_orders - old_orders AS paid_orders_change, CAST(net - old_net AS DECIMAL(16,2)) AS net_revenue_change_eur
FROM (SELECT *, coalesce(lag(paid_orders) OVER w, 0) AS old_orders, coalesce(lag(net) OVER w, 0) AS old_net
      FROM known WINDOW w AS (PARTITION BY dt ORDER BY known_on))
WHERE paid_orders <> old_orders OR net <> old_net"""

REVENUE_BY_SOURCE_SQL = _with("""
SELECT CAST(date_trunc('month', o.created_at) AS DATE) AS month, e.source, count(*) AS paid_orders,
       CAST(coalesce(sum(o.net_amount_eur), 0) AS DECIMAL(18,2)) AS net_revenue_eur
FROM fct_o o LEFT JOIN (
  SELECT order_id, customer_id, source
  FROM (SELECT event_id, customer_id, event_ts, event_type, order_id, source FROM clean_e
        UNION ALL SELECT event_id, customer_id, event_ts AT TIME ZONE 'UTC', event_type, order_id, source FROM wh_event
        WHERE event_id NOT IN (SELECT event_id FROM clean_e))
  WHERE event_type = 'purchase'
  QUALIFY row_number() OVER (PARTITION BY order_id, customer_id ORDER BY event_ts DESC NULLS LAST, event_id) = 1) e
ON e.order_id = o.order_id AND e.customer_id = o.customer_id
WHERE o.status = 'paid' AND o.created_at IS NOT NULL GROUP BY 1, 2""", CLEANING_CTES, LOADED_CTES)

ABANDONED_CHECKOUTS_SQL = _with("""
SELECT e.event_id, e.customer_id, e.event_ts, e.source, c.email
FROM clean_e e LEFT JOIN dim_c c ON c.customer_id = e.customer_id
WHERE e.event_type = 'checkout_started' AND NOT EXISTS (
  SELECT 1 FROM clean_e p WHERE p.event_type = 'purchase' AND p.customer_id = e.customer_id
  AND p.event_ts >= e.event_ts AND p.event_ts <= e.event_ts + INTERVAL 24 HOUR)""", CLEANING_CTES, LOADED_CTES)

STREAM_CHECKOUT_OUTCOMES_SQL = _with("""
SELECT e.event_id, e.customer_id, e.event_ts, min(p.event_ts) AS purchased_at
FROM clean_e e LEFT JOIN clean_e p ON p.event_type = 'purchase' AND p.customer_id = e.customer_id
  AND p.event_ts BETWEEN e.event_ts AND e.event_ts + INTERVAL 24 HOUR
WHERE e.event_type = 'checkout_started' GROUP BY ALL""", CLEANING_CTES)

STREAM_ORDER_QUARANTINE_REPORT_SQL = f"""
WITH {CLEANING_CTES},
judged AS (
  SELECT CASE
    WHEN order_id IS NULL THEN 'invalid_order_id'
    WHEN customer_id IS NULL THEN 'invalid_customer_id'
    WHEN customer_id NOT IN (SELECT pid FROM parents) THEN 'orphan_customer_id'
    WHEN created_at IS NULL THEN 'invalid_created_at'
    WHEN updated_at IS NULL THEN 'invalid_updated_at'
    WHEN status IS NULL OR status NOT IN ('paid', 'shipped', 'cancelled', 'refunded') THEN 'invalid_status'
    WHEN amount IS NULL OR amount <= 0 THEN 'invalid_amount'
    WHEN discount IS NULL OR discount < 0 OR discount > amount THEN 'invalid_discount'
    WHEN currency IS NULL OR currency NOT IN ('EUR', 'PLN') THEN 'invalid_currency' END AS reject_reason
  FROM ({STAGE_ORDERS_SQL}))
SELECT reject_reason, count(*) AS quarantined_lines FROM judged WHERE reject_reason IS NOT NULL GROUP BY 1"""

NEW_BUYERS_DAILY_SQL = _with("""
SELECT d.dt, count(DISTINCT b.customer_id) FILTER (WHERE b.dt = f.first_day) AS first_time_buyers,
       count(DISTINCT b.customer_id) FILTER (WHERE b.dt > f.first_day) AS returning_buyers
FROM (SELECT DISTINCT CAST(created_at AS DATE) AS dt FROM fct_o WHERE status = 'paid' AND created_at IS NOT NULL) d
LEFT JOIN (SELECT DISTINCT customer_id, CAST(created_at AS DATE) AS dt FROM fct_o
           WHERE status = 'paid' AND customer_id IS NOT NULL) b ON b.dt = d.dt
LEFT JOIN (SELECT customer_id, min(CAST(created_at AS DATE)) AS first_day FROM fct_o
           WHERE status = 'paid' AND customer_id IS NOT NULL GROUP BY 1) f ON f.customer_id = b.customer_id
GROUP BY d.dt""", CLEANING_CTES, LOADED_CTES)

STALE_ORDER_UPDATES_SQL = _with("""
SELECT s.order_id, t.updated_at AS stored_updated_at, s.updated_at AS batch_updated_at,
       CASE WHEN t.updated_at IS NULL THEN 'stored_null_ignored' WHEN s.updated_at > t.updated_at THEN 'applied'
            WHEN s.updated_at = t.updated_at THEN 'equal_ignored' ELSE 'older_ignored' END AS outcome
FROM clean_o s JOIN tgt_o t ON s.order_id = t.order_id""", CLEANING_CTES, LOADED_CTES)

EVENT_FUNNEL_DAILY_SQL = _with("""
SELECT CAST(event_ts AS DATE) AS dt, count(*) AS events,
       count(DISTINCT customer_id) FILTER (WHERE event_type = 'view_product') AS viewers,
       count(DISTINCT customer_id) FILTER (WHERE event_type = 'add_to_cart') AS cart_adders,
       count(DISTINCT customer_id) FILTER (WHERE event_type = 'checkout_started') AS checkout_starters,
       count(DISTINCT customer_id) FILTER (WHERE event_type = 'purchase') AS purchasers
FROM clean_e GROUP BY 1""", CLEANING_CTES)

EVENT_COUNTS_BY_SOURCE_DAILY_SQL = _with("""
SELECT CAST(event_ts AS DATE) AS dt, source, event_type, count(*) AS events FROM clean_e GROUP BY 1, 2, 3""",
                                         CLEANING_CTES)

CUSTOMER_EVENT_SUMMARY_SQL = _with("""
SELECT customer_id, count(*) AS events, count(*) FILTER (WHERE event_type = 'view_product') AS views,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_adds,
       count(*) FILTER (WHERE event_type = 'checkout_started') AS checkouts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
       CAST(count(DISTINCT CAST(event_ts AS DATE)) AS INTEGER) AS active_days
FROM clean_e GROUP BY customer_id""", CLEANING_CTES)

PURCHASE_ORDER_MATCH_SQL = _with("""
SELECT e.event_id, e.order_id, e.customer_id,
       CASE WHEN e.order_id IS NULL THEN 'no_order_id' WHEN o.order_id IS NULL THEN 'order_missing'
            WHEN o.customer_id IS NULL OR o.customer_id <> e.customer_id THEN 'customer_mismatch' ELSE 'matched' END AS match,
       o.status AS order_status
FROM clean_e e LEFT JOIN fct_o o ON e.order_id = o.order_id WHERE e.event_type = 'purchase'""",
                                 CLEANING_CTES, LOADED_CTES)

EVENT_ORPHAN_CUSTOMERS_SQL = _with("""
SELECT customer_id, count(*) AS events, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM clean_e WHERE customer_id NOT IN (SELECT customer_id FROM dim_c) GROUP BY customer_id""",
                                   CLEANING_CTES, LOADED_CTES)

EVENT_ID_CONFLICTS_SQL = _with("""
SELECT event_id, count(*) AS valid_lines,
       count(DISTINCT struct_pack(customer_id, event_ts, event_type, order_id, source)) AS distinct_contents
FROM ev_t WHERE reject_reason IS NULL GROUP BY event_id HAVING distinct_contents >= 2""", CLEANING_CTES)

ORDER_VERSION_CONFLICTS_SQL = f"""
SELECT order_id, updated_at, count(*) AS lines,
       count(DISTINCT struct_pack(customer_id, created_at, status, amount, discount, currency)) AS distinct_versions
FROM (SELECT * FROM ({STAGE_ORDERS_SQL}) WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
      QUALIFY updated_at = max(updated_at) OVER (PARTITION BY order_id))
GROUP BY order_id, updated_at HAVING distinct_versions >= 2"""

ORDER_STATUS_TRANSITIONS_SQL = f"""
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders
FROM (SELECT order_id, lag(status) OVER (PARTITION BY order_id ORDER BY updated_at, file_id, line_no) AS from_status,
             status AS to_status
      FROM ({STAGE_ORDERS_SQL}) WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
        AND status IN ('paid', 'shipped', 'cancelled', 'refunded'))
WHERE from_status IS NOT NULL AND from_status <> to_status GROUP BY 1, 2"""

CUSTOMER_CHANGES_SQL = _with("""
SELECT customer_id, changed_columns, CAST(len(changed_columns) AS INTEGER) AS change_count
FROM (SELECT s.customer_id, list_filter([
        CASE WHEN s.signup_ts IS DISTINCT FROM t.signup_ts THEN 'signup_ts' END,
        CASE WHEN s.country IS DISTINCT FROM t.country THEN 'country' END,
        CASE WHEN s.email IS DISTINCT FROM t.email THEN 'email' END,
        CASE WHEN s.is_active IS DISTINCT FROM t.is_active THEN 'is_active' END], lambda x: x IS NOT NULL) AS changed_columns
      FROM clean_c s JOIN tgt_c t ON s.customer_id = t.customer_id)
WHERE len(changed_columns) > 0""", CLEANING_CTES, LOADED_CTES)

CUSTOMER_EMAIL_CONFLICTS_SQL = _with("""
SELECT email, count(DISTINCT customer_id) AS customers, list_sort(list(DISTINCT customer_id)) AS customer_ids
FROM dim_c WHERE email IS NOT NULL AND email <> '' GROUP BY email HAVING count(DISTINCT customer_id) >= 2""",
                                     CLEANING_CTES, LOADED_CTES)

LANDED = """
landed AS (
  SELECT 'customers' AS feed, file_id, count(DISTINCT line_no) AS distinct_lines, count(*) AS landed_rows FROM raw_customers GROUP BY file_id
  UNION ALL SELECT 'orders', file_id, count(DISTINCT line_no), count(*) FROM raw_orders GROUP BY file_id
  UNION ALL SELECT 'events', file_id, count(DISTINCT line_no), count(*) FROM raw_events GROUP BY file_id)"""

RECONCILE_CONTROL_TOTALS_SQL = _with("""
SELECT f.file_id, f.feed, f.extract_date, f.declared_rows, coalesce(l.distinct_lines, 0) AS landed_lines,
       coalesce(l.landed_rows, 0) - coalesce(l.distinct_lines, 0) AS retry_copies,
       CASE WHEN f.declared_rows IS NULL THEN 'missing_declaration'
            WHEN coalesce(l.distinct_lines, 0) = f.declared_rows THEN 'match'
            WHEN coalesce(l.distinct_lines, 0) < f.declared_rows THEN 'short' ELSE 'excess' END AS status
FROM feed_files f LEFT JOIN landed l ON f.file_id = l.file_id AND f.feed = l.feed""", LANDED)

LANDING_RETRY_DUPLICATES_SQL = _with("""
SELECT l.file_id, l.feed, l.distinct_lines, l.landed_rows, l.landed_rows - l.distinct_lines AS extra_rows, m.max_copies
FROM landed l JOIN (
  SELECT file_id, max(n) AS max_copies FROM (
    SELECT file_id, count(*) AS n FROM raw_customers GROUP BY file_id, line_no
    UNION ALL SELECT file_id, count(*) FROM raw_orders GROUP BY file_id, line_no
    UNION ALL SELECT file_id, count(*) FROM raw_events GROUP BY file_id, line_no) GROUP BY file_id) m
  ON l.file_id = m.file_id
WHERE m.max_copies > 1""", LANDED)

FEED_VOLUME_BY_EXTRACT_SQL = _with("""
SELECT f.feed, f.extract_date, count(*) AS files, coalesce(sum(f.declared_rows), 0) AS declared_rows,
       count(*) FILTER (WHERE f.declared_rows IS NULL) AS undeclared_files,
       coalesce(sum(l.distinct_lines), 0) AS landed_lines, max(f.delivered_at AT TIME ZONE 'UTC') AS last_delivered_at
FROM feed_files f LEFT JOIN landed l ON f.file_id = l.file_id AND f.feed = l.feed GROUP BY 1, 2""", LANDED)

EVENT_LATENESS_BY_EXTRACT_SQL = f"""
SELECT extract_date, count(*) AS lines, count(*) FILTER (WHERE lateness IS NULL) AS unparsed,
       count(*) FILTER (WHERE lateness < 0) AS ahead, count(*) FILTER (WHERE lateness BETWEEN 0 AND 1) AS on_time,
       count(*) FILTER (WHERE lateness BETWEEN 2 AND 7) AS late_2_7, count(*) FILTER (WHERE lateness >= 8) AS late_8_plus,
       CAST(max(lateness) AS INTEGER) AS max_lateness_days
FROM (SELECT f.extract_date, f.extract_date - CAST(e.event_ts AS DATE) AS lateness
      FROM ({STAGE_EVENTS_SQL}) e JOIN feed_files f ON e.file_id = f.file_id AND f.feed = 'events')
GROUP BY extract_date"""

REFERENCE_SQL = {
    "stage_customers": STAGE_CUSTOMERS_SQL,
    "stage_orders": STAGE_ORDERS_SQL,
    "stage_events": STAGE_EVENTS_SQL,
    "compact_order_versions": COMPACT_ORDER_VERSIONS_SQL,
    "clean_customers": CLEAN_CUSTOMERS_SQL,
    "clean_customers_rejects": CLEAN_CUSTOMERS_REJECTS_SQL,
    "clean_orders": CLEAN_ORDERS_SQL,
    "clean_orders_rejects": CLEAN_ORDERS_REJECTS_SQL,
    "clean_events": CLEAN_EVENTS_SQL,
    "clean_events_rejects": CLEAN_EVENTS_REJECTS_SQL,
    "sorted_order_export": SORTED_ORDER_EXPORT_SQL,
    "daily_sales": DAILY_SALES_SQL,
    "currency_conversion_summary": CURRENCY_CONVERSION_SUMMARY_SQL,
    "cleaning_report": CLEANING_REPORT_SQL,
    "reject_reason_counts": REJECT_REASON_COUNTS_SQL,
    "rejects_by_file": REJECTS_BY_FILE_SQL,
    "load_customers": LOAD_CUSTOMERS_SQL,
    "load_orders": LOAD_ORDERS_SQL,
    "load_events": LOAD_EVENTS_SQL,
    "clean_and_load": CLEAN_AND_LOAD_SQL,
    "refresh_daily_mart": REFRESH_DAILY_MART_SQL,
    "backfill_daily_mart": BACKFILL_DAILY_MART_SQL,
    "monthly_sales": MONTHLY_SALES_SQL,
    "orphan_orders": ORPHAN_ORDERS_SQL,
    "customer_order_summary": CUSTOMER_ORDER_SUMMARY_SQL,
    "daily_sales_by_country": DAILY_SALES_BY_COUNTRY_SQL,
    "new_buyers_daily": NEW_BUYERS_DAILY_SQL,
    "stale_order_updates": STALE_ORDER_UPDATES_SQL,
    "event_funnel_daily": EVENT_FUNNEL_DAILY_SQL,
    "event_counts_by_source_daily": EVENT_COUNTS_BY_SOURCE_DAILY_SQL,
    "customer_event_summary": CUSTOMER_EVENT_SUMMARY_SQL,
    "monthly_sales_by_country": MONTHLY_SALES_BY_COUNTRY_SQL,
    "customer_reactivation": CUSTOMER_REACTIVATION_SQL,
    "buyer_retention_monthly": BUYER_RETENTION_MONTHLY_SQL,
    "buyers_last_28_days": BUYERS_LAST_28_DAYS_SQL,
    "order_totals_cube": ORDER_TOTALS_CUBE_SQL,
    "median_order_value_by_country": MEDIAN_ORDER_VALUE_BY_COUNTRY_SQL,
    "retry_orphan_orders": RETRY_ORPHAN_ORDERS_SQL,
    "similar_customer_emails": SIMILAR_CUSTOMER_EMAILS_SQL,
    "customer_identity_groups": CUSTOMER_IDENTITY_GROUPS_SQL,
    "peak_sessions_hourly": PEAK_SESSIONS_HOURLY_SQL,
    "revenue_by_source": REVENUE_BY_SOURCE_SQL,
    "abandoned_checkouts": ABANDONED_CHECKOUTS_SQL,
    "stream_order_quarantine_report": STREAM_ORDER_QUARANTINE_REPORT_SQL,
    "sessionize_events": SESSIONIZE_EVENTS_SQL,
    "stream_customer_sessions": SESSIONIZE_EVENTS_SQL,
    "stream_checkout_outcomes": STREAM_CHECKOUT_OUTCOMES_SQL,
    "purchase_order_match": PURCHASE_ORDER_MATCH_SQL,
    "event_orphan_customers": EVENT_ORPHAN_CUSTOMERS_SQL,
    "event_id_conflicts": EVENT_ID_CONFLICTS_SQL,
    "order_version_conflicts": ORDER_VERSION_CONFLICTS_SQL,
    "order_status_transitions": ORDER_STATUS_TRANSITIONS_SQL,
    "customer_changes": CUSTOMER_CHANGES_SQL,
    "customer_email_conflicts": CUSTOMER_EMAIL_CONFLICTS_SQL,
    "reconcile_control_totals": RECONCILE_CONTROL_TOTALS_SQL,
    "landing_retry_duplicates": LANDING_RETRY_DUPLICATES_SQL,
    "feed_volume_by_extract": FEED_VOLUME_BY_EXTRACT_SQL,
    "event_lateness_by_extract": EVENT_LATENESS_BY_EXTRACT_SQL,
}
