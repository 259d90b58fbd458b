"""Reference SQL of the reports whose result plain SQL can state, keyed by report name.

Each statement runs in DuckDB over the landed tables registered as views under their names,
with the default parameters of :mod:`boxoffice.plans.defaults` written in as literals. The
tests compare each report with its statement.
"""

_TRIM = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _trim(x: str) -> str:
    return _TRIM.format(x=x)


#: Change-log rows of every changed order (exact repeats once), before any window.
CHANGE_ROWS_SQL = f"""
SELECT CASE WHEN regexp_full_match(event_date, '\\s*\\d{{4}}-\\d{{2}}-\\d{{2}}([T ].*)?')
            THEN try_cast(substr(ltrim(event_date), 1, 10) AS DATE) END AS event_date,
       CAST(event_id AS VARCHAR) AS event_id,
       coalesce(lower({_trim('city')}), '') AS city,
       CAST(id AS VARCHAR) AS order_id,
       tickets_count AS tickets_sold,
       CAST(total_amount - coalesce(refund_amount, 0) AS DECIMAL(18,2)) AS net_revenue,
       CASE WHEN currency IS NULL OR {_trim('currency')} = '' THEN 'RUB' ELSE currency END AS currency,
       CASE WHEN status = 'cancelled' AND coalesce(refund_amount, 0) > 0 THEN 'DELETE' ELSE 'UPSERT' END AS _op,
       epoch_ms(fetched_at) AS _ver,
       fetched_at AS _loaded_at,
       updated_at
FROM (SELECT DISTINCT * FROM order_changes)
"""

#: Live orders: newest change per key, DELETE winning ties, then the greatest net revenue.
LIVE_ORDERS_SQL = f"""
SELECT event_date, event_id, city, order_id, tickets_sold, net_revenue, currency, _ver, _loaded_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY event_date, city, event_id, order_id
                               ORDER BY _ver DESC, CASE WHEN _op = 'DELETE' THEN 1 ELSE 0 END DESC,
                                        net_revenue DESC) AS rn
  FROM ({CHANGE_ROWS_SQL}) WHERE event_date IS NOT NULL)
WHERE rn = 1 AND _op = 'UPSERT'
"""

RESOLVE_ORDER_CHANGES_SQL = f"""
SELECT event_date, event_id, city, order_id, tickets_sold, net_revenue, currency, _ver
FROM ({LIVE_ORDERS_SQL})
"""

#: Sales mart rows (kopecks) of live orders per event date, city and event.
SALES_MART_SQL = f"""
SELECT event_date, city, event_id, CAST(sum(tickets_sold) AS BIGINT) AS tickets_sold,
       CAST(sum(net_revenue) * 100 AS BIGINT) AS revenue, CAST(0 AS BIGINT) AS refunds_amount,
       CAST(sum(net_revenue) * 100 AS BIGINT) AS net_revenue, max(_ver) AS _ver
FROM ({LIVE_ORDERS_SQL})
GROUP BY event_date, city, event_id
"""

REBUILD_SALES_MART_SQL = f"""
SELECT * FROM ({SALES_MART_SQL}) WHERE event_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
"""

CAPTURE_ORDER_CHANGES_SQL = f"""
SELECT event_date, event_id, city, order_id, tickets_sold, net_revenue, currency, _op, _ver
FROM ({CHANGE_ROWS_SQL})
WHERE updated_at >= TIMESTAMP '2025-12-25 11:15:00' AND updated_at < TIMESTAMP '2025-12-28 11:15:00'
  AND event_date IS NOT NULL
"""

# Exact repeats stay, so the change rows are taken from the table as it is.
_ALL_CHANGE_ROWS_SQL = CHANGE_ROWS_SQL.replace("(SELECT DISTINCT * FROM order_changes)", "order_changes")

EXPIRE_STAGING_ROWS_SQL = f"""
SELECT event_date, event_id, city, order_id, tickets_sold, net_revenue, currency, _op, _ver
FROM ({_ALL_CHANGE_ROWS_SQL})
WHERE _loaded_at >= TIMESTAMP '2025-11-28 12:00:00' AND event_date IS NOT NULL
"""

SALES_BY_CITY_30D_SQL = f"""
SELECT city, CAST(sum(tickets_sold) AS BIGINT) AS tickets_sold,
       CAST(sum(net_revenue) AS DECIMAL(18,2)) AS net_revenue,
       avg(tickets_sold) AS avg_tickets, count(*) AS rows
FROM ({LIVE_ORDERS_SQL}) WHERE event_date >= DATE '2025-11-28'
GROUP BY city
"""

RECONCILE_LAYERS_SQL = f"""
SELECT 'staging' AS layer, count(*) AS rows, CAST(sum(tickets_sold) AS BIGINT) AS tickets_sold,
       CAST(sum(net_revenue) AS DECIMAL(18,2)) AS net_revenue FROM ({LIVE_ORDERS_SQL})
UNION ALL
SELECT 'mart', count(*), CAST(sum(tickets_sold) AS BIGINT), CAST(sum(net_revenue) / 100 AS DECIMAL(18,2))
FROM ({SALES_MART_SQL})
"""

APPLY_CITY_ALIASES_SQL = f"""
SELECT r.raw_city, coalesce(a.city, lower({_trim('r.raw_city')})) AS city
FROM (SELECT DISTINCT city AS raw_city FROM order_changes WHERE city IS NOT NULL) r
LEFT JOIN city_aliases a ON lower(a.alias) = lower({_trim('r.raw_city')})
"""

BI_SALES_DAILY_SQL = f"""
SELECT m.event_date, coalesce(a.city, lower({_trim('m.city')})) AS city, m.event_id,
       CAST(sum(m.tickets_sold) AS BIGINT) AS tickets_sold,
       CAST(sum(m.net_revenue) / 100 AS DECIMAL(18,2)) AS net_revenue, 'RUB' AS currency,
       max(m._ver) AS last_ver
FROM ({SALES_MART_SQL}) m LEFT JOIN city_aliases a ON lower(a.alias) = lower({_trim('m.city')})
GROUP BY 1, 2, 3
"""

LOAD_SALES_PLAN_SQL = f"""
SELECT sales_date, event_id, city, plan_tickets, plan_revenue, CAST(1 AS BIGINT) AS _ver FROM (
  SELECT CAST(try_strptime({_trim('sales_date')}, '%Y-%m-%d') AS DATE) AS sales_date,
         {_trim('event_id')} AS event_id, lower({_trim('city')}) AS city,
         CASE WHEN regexp_full_match({_trim('plan_tickets')}, '[+-]?[0-9]+')
              THEN CAST({_trim('plan_tickets')} AS BIGINT) ELSE 0 END AS plan_tickets,
         coalesce(CAST(try_cast({_trim('plan_revenue')} AS DECIMAL(38,6)) AS DECIMAL(18,2)), 0) AS plan_revenue,
         row_number() OVER (PARTITION BY CAST(try_strptime({_trim('sales_date')}, '%Y-%m-%d') AS DATE),
                            lower({_trim('city')}), {_trim('event_id')}
                            ORDER BY file_name DESC, line_no DESC) AS rn
  FROM plan_rows
  WHERE {_trim('sales_date')} <> ''
    AND regexp_full_match({_trim('sales_date')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND try_strptime({_trim('sales_date')}, '%Y-%m-%d') IS NOT NULL)
WHERE rn = 1
"""

_RECENT_RUNS = """
FROM job_runs WHERE started_at >= TIMESTAMP '2025-11-28 12:00:00' AND started_at <= TIMESTAMP '2025-12-28 12:00:00'
"""

JOB_STATUS_STATS_SQL = f"""
SELECT job, status, count(*) AS runs, max(started_at) AS last_started, avg(rows_processed) AS mean_rows,
       coalesce(list_sort(list_distinct(list(message) FILTER (WHERE trim(message) <> ''))), []) AS messages
{_RECENT_RUNS}
GROUP BY job, status
"""

JOB_SUCCESS_RATES_SQL = f"""
SELECT job, count(*) AS runs, count(*) FILTER (WHERE status IN ('ok', 'success')) AS successes,
       count(*) FILTER (WHERE status IN ('ok', 'success')) / count(*) AS success_rate,
       avg(d) AS mean_duration, max(d) AS max_duration
FROM (SELECT *, CASE WHEN json_valid(metrics)
                     THEN try_cast(json_extract_string(metrics, '$.duration') AS DOUBLE) END AS d
      {_RECENT_RUNS})
GROUP BY job
"""

JOB_HEALTH_SQL = """
SELECT job, run_id, started_at, finished_at, status AS run_status,
       CASE WHEN ok AND age <= CASE WHEN job = 'ticket_sheets' THEN 50 ELSE 60 END THEN 'ok'
            WHEN ok AND age <= CASE WHEN job = 'ticket_sheets' THEN 90 ELSE 360 END THEN 'warning'
            ELSE 'error' END AS health
FROM (
  SELECT *, status IN ('ok', 'success') AND finished_at IS NOT NULL
              AND finished_at <= TIMESTAMP '2025-12-28 12:00:00' AS ok,
         date_diff('second', finished_at, TIMESTAMP '2025-12-28 12:00:00') / 60.0 AS age,
         row_number() OVER (PARTITION BY job ORDER BY started_at DESC, run_id DESC) AS rn
  FROM job_runs WHERE started_at <= TIMESTAMP '2025-12-28 12:00:00')
WHERE rn = 1
"""

LOAD_FRESHNESS_SQL = """
WITH m AS (
  SELECT 'sales' AS mart, max(fetched_at) AS last_load, 2 AS g, 6 AS y FROM order_changes
  WHERE fetched_at <= TIMESTAMP '2025-12-28 12:00:00'
  UNION ALL
  SELECT 'ads', max(fetched_at), 3, 8 FROM ad_stats WHERE fetched_at <= TIMESTAMP '2025-12-28 12:00:00'),
h AS (
  SELECT mart, last_load,
         date_diff('hour', date_trunc('hour', last_load), TIMESTAMP '2025-12-28 12:00:00') AS hours, g, y FROM m),
s AS (
  SELECT mart, last_load, hours,
         CASE WHEN hours IS NULL THEN 'red' WHEN hours <= g THEN 'green' WHEN hours <= y THEN 'yellow'
              ELSE 'red' END AS status FROM h)
SELECT * FROM s
UNION ALL
SELECT 'overall', max(last_load), max(hours),
       CASE max(CASE status WHEN 'red' THEN 3 WHEN 'yellow' THEN 2 ELSE 1 END)
            WHEN 3 THEN 'red' WHEN 2 THEN 'yellow' ELSE 'green' END FROM s
"""

ORACLE_SQL: dict[str, str] = {
    "resolve_order_changes": RESOLVE_ORDER_CHANGES_SQL,
    "rebuild_sales_mart": REBUILD_SALES_MART_SQL,
    "sales_mart_total": SALES_MART_SQL,
    "capture_order_changes": CAPTURE_ORDER_CHANGES_SQL,
    "expire_staging_rows": EXPIRE_STAGING_ROWS_SQL,
    "sales_by_city_30d": SALES_BY_CITY_30D_SQL,
    "reconcile_layers": RECONCILE_LAYERS_SQL,
    "apply_city_aliases": APPLY_CITY_ALIASES_SQL,
    "bi_sales_daily": BI_SALES_DAILY_SQL,
    "load_sales_plan": LOAD_SALES_PLAN_SQL,
}


def _date_sql(x: str) -> str:
    """First of yyyy-MM-dd, d.M.yyyy, d/M/yyyy, M/d/yyyy that reads ``x`` (trimmed) as a real date."""
    t = _trim(x)
    return (f"CAST(coalesce("
            f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime({t}, '%Y-%m-%d') END, "
            f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}') THEN try_strptime({t}, '%d.%m.%Y') END, "
            f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({t}, '%d/%m/%Y') END, "
            f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({t}, '%m/%d/%Y') END) AS DATE)")


def _num_sql(x: str, integer: bool = False) -> str:
    """Spaces removed, comma as the point; blank or unreadable is 0; integers truncate."""
    v = (f"coalesce(try_cast(replace(regexp_replace({x}, '[\\s\\x{{00a0}}\\x{{202f}}]', '', 'g'), ',', '.') "
         f"AS DECIMAL(38,6)), 0)")
    return f"CAST(trunc({v}) AS BIGINT)" if integer else f"CAST({v} AS DECIMAL(18,2))"


def _cell(name: str) -> str:
    return f"CASE WHEN list_position(header, '{name}') > 0 THEN coalesce(cells[list_position(header, '{name}')], '') END"


#: Data rows of the sales sheets with their export's header, exports missing a required column refused.
_SHEET_SALES_ROWS = f"""
SELECT r.export_id, r.row_no, r.exported_at, r.cells, h.header
FROM sheet_rows r
JOIN (SELECT export_id, list_transform(cells, lambda c: lower({_trim('c')})) AS header
      FROM sheet_rows WHERE sheet = 'sales' AND row_no = 0) h USING (export_id)
WHERE r.sheet = 'sales' AND r.row_no > 0
  AND list_contains(h.header, 'date') AND list_contains(h.header, 'event_id') AND list_contains(h.header, 'city')
  AND list_contains(h.header, 'tickets_sold') AND list_contains(h.header, 'revenue')
"""

#: Typed sales-sheet rows before one row per key is kept.
TYPED_SHEET_SALES_SQL = f"""
SELECT * FROM (
  SELECT export_id, row_no, exported_at,
         {_date_sql(_cell('date'))} AS sales_date,
         {_trim(_cell('event_id'))} AS event_id,
         lower({_trim(_cell('city'))}) AS city,
         coalesce({_trim(_cell('event_name'))}, '') AS event_name,
         {_num_sql(_cell('tickets_sold'), True)} AS tickets_sold,
         {_num_sql(_cell('revenue'))} AS revenue,
         {_num_sql("coalesce(" + _cell('refunds') + ", '')")} AS refunds,
         CASE WHEN coalesce(upper({_trim(_cell('currency'))}), '') = '' THEN 'RUB'
              ELSE upper({_trim(_cell('currency'))}) END AS currency,
         sha256(concat_ws('|', {_cell('date')}, {_cell('event_id')}, {_cell('city')})) AS dedup_key
  FROM ({_SHEET_SALES_ROWS}))
WHERE coalesce(event_id, '') <> '' AND coalesce(city, '') <> '' AND sales_date IS NOT NULL
"""

#: Current reported sales: per date, event and city the newest export's row.
CURRENT_SHEET_SALES_SQL = f"""
SELECT sales_date, event_id, city, event_name, tickets_sold, revenue, refunds, currency, exported_at, dedup_key
FROM (SELECT *, row_number() OVER (PARTITION BY sales_date, event_id, city
                                   ORDER BY exported_at DESC, export_id DESC, row_no DESC) AS rn
      FROM ({TYPED_SHEET_SALES_SQL}))
WHERE rn = 1
"""

SALES_BREAKDOWN_SQL = f"""
SELECT sales_date, city, count(*) AS rows, CAST(sum(tickets_sold) AS BIGINT) AS tickets_sold,
       CAST(sum(revenue) AS DECIMAL(18,2)) AS gross_revenue,
       CAST(sum(revenue - refunds) AS DECIMAL(18,2)) AS net_revenue, count(DISTINCT event_id) AS events
FROM ({CURRENT_SHEET_SALES_SQL}) GROUP BY sales_date, city
"""

CHECK_RULES_SQL = f"""
UNPIVOT (
  SELECT count(*) FILTER (WHERE coalesce(event_id, '') = '' OR coalesce(city, '') = '') AS blank_key,
         count(*) FILTER (WHERE tickets_sold <= 0) AS nonpositive_tickets,
         count(*) FILTER (WHERE revenue <= 0) AS nonpositive_revenue,
         count(*) FILTER (WHERE sales_date = DATE '1970-01-01') AS epoch_date,
         count(*) FILTER (WHERE sales_date > DATE '2025-12-28') AS future_date,
         count(*) FILTER (WHERE tickets_sold > 10000) AS tickets_over_10000,
         count(*) FILTER (WHERE revenue > 1000000) AS revenue_over_1000000,
         count(*) FILTER (WHERE refunds > revenue) AS refunds_over_revenue
  FROM ({CURRENT_SHEET_SALES_SQL}))
ON COLUMNS(*) INTO NAME rule VALUE violations
"""

SALES_MART_FROM_REPORTS_SQL = f"""
SELECT sales_date, city, event_id, arg_max(event_name, (exported_at, event_name)) AS event_name,
       CAST(sum(tickets_sold) AS BIGINT) AS tickets_sold, CAST(sum(revenue) * 100 AS BIGINT) AS revenue,
       CAST(sum(refunds) * 100 AS BIGINT) AS refunds_amount,
       CAST(sum(revenue - refunds) * 100 AS BIGINT) AS net_revenue
FROM ({CURRENT_SHEET_SALES_SQL})
WHERE sales_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY sales_date, city, event_id
"""

INSERT_NEW_SHEET_ROWS_SQL = f"""
SELECT dedup_key, sales_date, event_id, city, tickets_sold, revenue, export_id, row_no
FROM (SELECT *, row_number() OVER (PARTITION BY dedup_key ORDER BY exported_at, export_id, row_no) AS rn
      FROM ({TYPED_SHEET_SALES_SQL}))
WHERE rn = 1
"""

TYPE_SALES_FEED_SQL = f"""
SELECT * FROM (
  SELECT export_id, row_no,
         CASE WHEN regexp_full_match({_cell('date')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime({_cell('date')}, '%Y-%m-%d') AS DATE) END AS event_date,
         {_trim(_cell('event_id'))} AS event_id,
         coalesce({_trim(_cell('event_name'))}, '') AS event_name,
         lower({_trim(_cell('city'))}) AS city,
         CASE WHEN regexp_full_match({_cell('tickets_sold')}, '-?[0-9]+') THEN try_cast({_cell('tickets_sold')} AS BIGINT) END AS tickets_sold,
         CASE WHEN regexp_full_match({_cell('revenue')}, '-?[0-9]+(\\.[0-9]+)?')
              THEN CAST(try_cast({_cell('revenue')} AS DECIMAL(38,6)) AS DECIMAL(18,2)) END AS revenue,
         CASE WHEN coalesce({_cell('refunds')}, '') = '' THEN CAST(0 AS DECIMAL(18,2))
              WHEN regexp_full_match({_cell('refunds')}, '-?[0-9]+(\\.[0-9]+)?')
              THEN CAST(try_cast({_cell('refunds')} AS DECIMAL(38,6)) AS DECIMAL(18,2)) END AS refunds,
         CASE WHEN coalesce({_trim(_cell('currency'))}, '') = '' THEN 'RUB' ELSE {_trim(_cell('currency'))} END AS currency
  FROM (SELECT r.export_id, r.row_no, r.cells, h.header FROM sheet_rows r
        JOIN (SELECT export_id, list_transform(cells, lambda c: lower({_trim('c')})) AS header
              FROM sheet_rows WHERE sheet = 'sales' AND row_no = 0) h USING (export_id)
        WHERE r.sheet = 'sales' AND r.row_no > 0))
WHERE event_date IS NOT NULL AND tickets_sold IS NOT NULL AND revenue IS NOT NULL AND refunds IS NOT NULL
"""

ORACLE_SQL.update({
    "ingest_sheet_sales": CURRENT_SHEET_SALES_SQL,
    "sales_breakdown": SALES_BREAKDOWN_SQL,
    "check_rules": CHECK_RULES_SQL,
    "sales_mart_from_reports": SALES_MART_FROM_REPORTS_SQL,
    "insert_new_sheet_rows": INSERT_NEW_SHEET_ROWS_SQL,
    "type_sales_feed": TYPE_SALES_FEED_SQL,
})


_UTM_CONTENT = "^([A-Za-zА-Яа-яЁё-]+)_([0-9]{2})_([0-9]{2})$"


def _decoded_city_sql(content: str) -> str:
    """Canonical city of a valid ``city_dd_mm`` tag ('' when invalid), via the alias table."""
    t = _trim(content)
    letters = f"regexp_extract({t}, '{_UTM_CONTENT}', 1)"
    clean = f"regexp_replace(lower({_trim(letters)}), '[^\\p{{L}}\\p{{Nd}}_-]', '', 'g')"
    day = f"try_cast(regexp_extract({t}, '{_UTM_CONTENT}', 2) AS INTEGER)"
    month = f"try_cast(regexp_extract({t}, '{_UTM_CONTENT}', 3) AS INTEGER)"
    valid = f"(regexp_matches({t}, '{_UTM_CONTENT}') AND {day} BETWEEN 1 AND 31 AND {month} BETWEEN 1 AND 12)"
    return (f"CASE WHEN {valid} THEN coalesce((SELECT a.city FROM city_aliases a WHERE lower(a.alias) = {clean}), {clean}) "
            f"ELSE '' END"), f"CASE WHEN {valid} THEN {day} ELSE 0 END", f"CASE WHEN {valid} THEN {month} ELSE 0 END"


_F = "string_split(regexp_replace(line, '[\\r\\n]+$', ''), '\t')"

_DIRECT_LINES = f"""
SELECT report_id, account, fetched_at, len(f) AS n,
       CASE WHEN regexp_full_match(trim(f[1]), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN CAST(try_strptime(trim(f[1]), '%Y-%m-%d') AS DATE) END AS stat_date,
       CASE WHEN regexp_full_match(trim(f[2]), '[0-9]+') THEN try_cast(trim(f[2]) AS BIGINT) END AS campaign_id,
       CASE WHEN regexp_full_match(trim(f[3]), '[0-9]+') THEN try_cast(trim(f[3]) AS BIGINT) END AS ad_group_id,
       CASE WHEN regexp_full_match(trim(f[4]), '[0-9]+') THEN try_cast(trim(f[4]) AS BIGINT) END AS ad_id,
       CASE WHEN regexp_full_match(trim(f[5]), '[0-9]+') THEN try_cast(trim(f[5]) AS BIGINT) END AS impressions,
       CASE WHEN regexp_full_match(trim(f[6]), '[0-9]+') THEN try_cast(trim(f[6]) AS BIGINT) END AS clicks,
       CASE WHEN regexp_full_match(trim(f[7]), '-?[0-9]+(\\.[0-9]+)?')
            THEN CAST(try_cast(trim(f[7]) AS DECIMAL(38,6)) AS DECIMAL(18,2)) END AS spend,
       coalesce(trim(f[8]), '') AS utm_source, coalesce(trim(f[9]), '') AS utm_medium,
       coalesce(trim(f[10]), '') AS utm_campaign, coalesce(trim(f[11]), '') AS utm_content,
       coalesce(trim(f[12]), '') AS utm_term
FROM (SELECT *, {_F} AS f FROM ad_report_lines WHERE line_no > 0)
"""

_DIRECT_PER_REPORT = f"""
SELECT stat_date, account, campaign_id, ad_group_id, ad_id, fetched_at, report_id,
       CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(sum(spend) AS DECIMAL(18,2)) AS spend, max(utm_source) AS utm_source, max(utm_medium) AS utm_medium,
       max(utm_campaign) AS utm_campaign, max(utm_content) AS utm_content, max(utm_term) AS utm_term
FROM ({_DIRECT_LINES})
WHERE n = 12 AND stat_date IS NOT NULL AND campaign_id IS NOT NULL AND ad_group_id IS NOT NULL
  AND ad_id IS NOT NULL AND impressions IS NOT NULL AND clicks IS NOT NULL AND spend IS NOT NULL
GROUP BY stat_date, account, campaign_id, ad_group_id, ad_id, fetched_at, report_id
"""

_CITY, _DAY, _MONTH = _decoded_city_sql("utm_content")

INGEST_DIRECT_REPORTS_SQL = f"""
SELECT stat_date, 'direct' AS network, account, campaign_id, ad_group_id, ad_id, impressions, clicks, spend,
       utm_source, utm_medium, utm_campaign, utm_content, utm_term,
       {_CITY} AS utm_city, {_DAY} AS utm_day, {_MONTH} AS utm_month
FROM (SELECT *, row_number() OVER (PARTITION BY stat_date, account, campaign_id, ad_group_id, ad_id
                                   ORDER BY fetched_at DESC, report_id DESC) AS rn
      FROM ({_DIRECT_PER_REPORT}))
WHERE rn = 1
"""

ORACLE_SQL["ingest_direct_reports"] = INGEST_DIRECT_REPORTS_SQL



def _link_tag_sql(url: str, tag: str) -> str:
    """First non-blank percent-decoded value of query parameter ``tag`` ('' when none)."""
    q = f"regexp_extract({url}, '^[^?#]*\\?([^#]*)', 1)"
    value = ("CASE WHEN strpos(p, '=') > 0 THEN " + _trim("url_decode(replace(substr(p, strpos(p, '=') + 1), '+', '%20'))")
             + " ELSE '' END")
    return (f"coalesce(list_filter(list_transform(list_filter(string_split({q}, '&'), lambda p: split_part(p, '=', 1) = '{tag}'), "
            f"lambda p: {value}), lambda v: v <> '')[1], '')")


_TAGS = ["utm_source", "utm_medium", "utm_campaign", "utm_content", "utm_term"]

#: The newest catalog row per ad (ties: greatest link) with its link tags.
LATEST_CATALOG_SQL = f"""
SELECT ad_id, campaign_id, campaign_name, name, link_url, {", ".join(f"{_link_tag_sql('link_url', t)} AS {t}" for t in _TAGS)}
FROM (SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY fetched_at DESC, link_url DESC NULLS LAST) AS rn
      FROM ad_catalog) WHERE rn = 1
"""

_VK_DAYS = f"""
SELECT ad_id, account, fetched_at,
       coalesce(CASE WHEN regexp_full_match({_trim('s.day')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     THEN CAST(try_strptime({_trim('s.day')}, '%Y-%m-%d') AS DATE) END,
                CASE WHEN regexp_full_match({_trim('s.day')}, '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{4}}')
                     THEN CAST(try_strptime({_trim('s.day')}, '%d.%m.%Y') AS DATE) END) AS stat_date,
       CASE WHEN coalesce({_trim('s.spent')}, '') = '' THEN CAST(0 AS DECIMAL(18,2))
            ELSE CAST(try_cast({_trim('s.spent')} AS DECIMAL(38,6)) AS DECIMAL(18,2)) END AS spend,
       coalesce(s.clicks, 0) AS clicks, coalesce(s.impressions, 0) AS impressions
FROM (SELECT ad_id, account, fetched_at, unnest(stats) AS s FROM ad_stats)
"""

_VK_DAY_ROWS = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY ad_id, stat_date
                               ORDER BY fetched_at DESC, spend DESC, clicks DESC, impressions DESC) AS rn
  FROM ({_VK_DAYS}) WHERE stat_date IS NOT NULL AND spend IS NOT NULL)
WHERE rn = 1
"""

_VK_CITY, _VK_DAY, _VK_MONTH = _decoded_city_sql("coalesce(c.utm_content, '')")

INGEST_VK_AD_STATS_SQL = f"""
SELECT d.stat_date, 'vk' AS network, d.account, coalesce(c.campaign_id, d.ad_id) AS campaign_id,
       d.ad_id AS ad_group_id, d.ad_id, coalesce(c.name, '') AS ad_name, coalesce(c.campaign_name, '') AS campaign_name,
       CAST(d.impressions AS BIGINT) AS impressions, CAST(d.clicks AS BIGINT) AS clicks, d.spend,
       {", ".join(f"coalesce(c.{t}, '') AS {t}" for t in _TAGS)},
       {_VK_CITY} AS utm_city, {_VK_DAY} AS utm_day, {_VK_MONTH} AS utm_month
FROM ({_VK_DAY_ROWS}) d LEFT JOIN ({LATEST_CATALOG_SQL}) c ON c.ad_id = d.ad_id
"""

_ALIAS_CITY = "coalesce((SELECT a.city FROM city_aliases a WHERE lower(a.alias) = lower({x})), lower({x}))"


def _alias_city(x: str) -> str:
    return _ALIAS_CITY.format(x=_trim(x))


_ADS_MART_ALL = f"""
SELECT stat_date, city, CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(sum(spend) * 100 AS BIGINT) AS spend
FROM (SELECT *, {_alias_city("CASE WHEN coalesce(" + _trim('utm_city') + ", '') = '' THEN 'unknown' ELSE utm_city END")} AS city
      FROM ({INGEST_VK_AD_STATS_SQL}))
GROUP BY stat_date, city
"""

ADS_MART_SQL = f"SELECT * FROM ({_ADS_MART_ALL}) WHERE stat_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'"

BI_ADS_DAILY_SQL = f"""
SELECT stat_date, lower({_trim('city')}) AS city, CAST(sum(impressions) AS BIGINT) AS impressions,
       CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(spend) / 100 AS DECIMAL(18,2)) AS spend
FROM ({_ADS_MART_ALL}) GROUP BY 1, 2
"""


def _div(n: str, d: str) -> str:
    return f"CASE WHEN {d} = 0 OR {d} IS NULL THEN NULL ELSE CAST({n} AS DOUBLE) / CAST({d} AS DOUBLE) END"


ROI_BY_CITY_SQL = f"""
SELECT s.d, s.city, s.net_revenue, s.tickets_sold, coalesce(a.spend, 0) AS spend, coalesce(a.clicks, 0) AS clicks,
       coalesce({_div('s.net_revenue', 'coalesce(a.spend, 0)')}, 0.0) AS roas,
       coalesce({_div('coalesce(a.spend, 0)', 'coalesce(a.clicks, 0)')}, 0.0) AS cpc,
       coalesce({_div('coalesce(a.spend, 0)', 's.tickets_sold')}, 0.0) AS cpt
FROM (SELECT event_date AS d, city, CAST(sum(net_revenue) AS BIGINT) AS net_revenue,
             CAST(sum(tickets_sold) AS BIGINT) AS tickets_sold FROM ({SALES_MART_SQL}) GROUP BY 1, 2) s
LEFT JOIN (SELECT stat_date AS d, city, CAST(sum(spend) AS BIGINT) AS spend, CAST(sum(clicks) AS BIGINT) AS clicks
           FROM ({_ADS_MART_ALL}) GROUP BY 1, 2) a ON a.d = s.d AND a.city = s.city
"""

ROI_DAILY_SQL = f"""
SELECT d, city, tickets_sold, net_revenue, impressions, clicks, spend,
       coalesce({_div('net_revenue', 'spend')}, 0.0) AS roas, {_div('spend', 'clicks')} AS cpc,
       {_div('spend', 'tickets_sold')} AS cpt, loaded_ver
FROM (
  SELECT coalesce(s.d, a.d) AS d, coalesce(s.city, a.city) AS city,
         coalesce(s.tickets_sold, 0) AS tickets_sold, coalesce(s.net_revenue, 0) AS net_revenue,
         coalesce(a.impressions, 0) AS impressions, coalesce(a.clicks, 0) AS clicks,
         coalesce(a.spend, 0) AS spend, s.loaded_ver
  FROM (SELECT event_date AS d, city, CAST(sum(tickets_sold) AS BIGINT) AS tickets_sold,
               CAST(sum(net_revenue) AS DECIMAL(18,2)) AS net_revenue, max(last_ver) AS loaded_ver
        FROM ({BI_SALES_DAILY_SQL}) GROUP BY 1, 2) s
  FULL OUTER JOIN (SELECT stat_date AS d, city, CAST(sum(impressions) AS BIGINT) AS impressions,
                          CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(spend) AS DECIMAL(18,2)) AS spend
                   FROM ({BI_ADS_DAILY_SQL}) GROUP BY 1, 2) a
  ON s.d = a.d AND s.city = a.city)
"""

KPI_SUMMARY_SQL = f"""
SELECT CAST(sum(tickets_sold) AS BIGINT) AS tickets_sold, CAST(sum(net_revenue) AS DECIMAL(18,2)) AS net_revenue,
       CAST(sum(spend) AS DECIMAL(18,2)) AS spend, CAST(sum(clicks) AS BIGINT) AS clicks,
       {_div('sum(net_revenue)', 'sum(spend)')} AS roas, {_div('sum(spend)', 'sum(clicks)')} AS cpc,
       {_div('sum(spend)', 'sum(tickets_sold)')} AS cpt, {_div('sum(net_revenue)', 'sum(tickets_sold)')} AS avg_ticket,
       count(DISTINCT city) AS cities
FROM ({ROI_DAILY_SQL})
"""

CITY_SCORECARD_SQL = f"""
SELECT city, CAST(sum(net_revenue) AS DECIMAL(18,2)) AS net_revenue, CAST(sum(spend) AS DECIMAL(18,2)) AS spend,
       CAST(sum(tickets_sold) AS BIGINT) AS tickets_sold, CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(sum(impressions) AS BIGINT) AS impressions, avg(roas) AS avg_roas, avg(cpc) AS avg_cpc, avg(cpt) AS avg_cpt
FROM ({ROI_DAILY_SQL}) GROUP BY city
"""

TOP_CITIES_BY_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY net_revenue DESC, city) AS INTEGER) AS rank, city, net_revenue
FROM ({CITY_SCORECARD_SQL}) ORDER BY rank LIMIT 20
"""

_CITY_ROAS = f"""
SELECT city, {_div('sum(net_revenue)', 'sum(spend)')} AS roas FROM ({ROI_DAILY_SQL})
GROUP BY city HAVING sum(spend) > 0
"""

BEST_ROAS_CITIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY roas DESC, city) AS INTEGER) AS rank, city, roas FROM ({_CITY_ROAS})
ORDER BY rank LIMIT 10
"""

WORST_ROAS_CITIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY roas, city) AS INTEGER) AS rank, city, roas FROM ({_CITY_ROAS})
ORDER BY rank LIMIT 10
"""

QUERY_ROI_DATASET_SQL = f"""
SELECT CAST(date_trunc('month', d) AS DATE) AS month, city, CAST(sum(tickets_sold) AS BIGINT) AS tickets_sold,
       CAST(sum(net_revenue) AS DECIMAL(18,2)) AS net_revenue, CAST(sum(impressions) AS BIGINT) AS impressions,
       CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(spend) AS DECIMAL(18,2)) AS spend,
       avg(roas) AS roas, avg(cpc) AS cpc, avg(cpt) AS cpt
FROM ({ROI_DAILY_SQL}) GROUP BY 1, 2
"""

DERIVED_METRICS_DAILY_SQL = f"""
SELECT d, city, tickets_sold, net_revenue, impressions, clicks, spend,
       {_div('net_revenue', 'tickets_sold')} AS avg_ticket, {_div('clicks * 100', 'impressions')} AS ctr_pct,
       {_div('spend', 'clicks')} AS cpc2, {_div('spend * 1000', 'impressions')} AS cpm,
       CAST(net_revenue - spend AS DECIMAL(18,2)) AS profit,
       {_div('(net_revenue - spend) * 100', 'net_revenue')} AS margin_pct,
       {_div('tickets_sold * 100', 'clicks')} AS conversion_pct
FROM ({ROI_DAILY_SQL})
"""

_FACTS = f"""
SELECT stat_date, network, utm_source, utm_medium, utm_campaign, utm_content, utm_term, spend, clicks, impressions
FROM ({INGEST_VK_AD_STATS_SQL})
UNION ALL
SELECT stat_date, network, utm_source, utm_medium, utm_campaign, utm_content, utm_term, spend, clicks, impressions
FROM ({INGEST_DIRECT_REPORTS_SQL})
"""

MARKETING_COSTS_SQL = f"""
SELECT stat_date, network, utm_source, utm_medium, utm_campaign, utm_content, utm_term,
       CAST(sum(spend) AS DECIMAL(18,2)) AS spend, CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(sum(impressions) AS BIGINT) AS impressions
FROM ({_FACTS}) GROUP BY ALL
"""

MARKETING_DAILY_SQL = f"""
SELECT d, net_revenue, vk_spend, direct_spend, CAST(vk_spend + direct_spend AS DECIMAL(18,2)) AS total_spend,
       CASE WHEN vk_spend + direct_spend > 0 THEN {_div('net_revenue', 'vk_spend + direct_spend')} END AS romi
FROM (
  SELECT s.d, s.net_revenue, coalesce(a.vk, 0) AS vk_spend, coalesce(a.direct, 0) AS direct_spend
  FROM (SELECT event_date AS d, CAST(sum(net_revenue) AS DECIMAL(18,2)) AS net_revenue FROM ({LIVE_ORDERS_SQL}) GROUP BY 1) s
  LEFT JOIN (SELECT stat_date AS d, CAST(sum(spend) FILTER (WHERE network = 'vk') AS DECIMAL(18,2)) AS vk,
                    CAST(sum(spend) FILTER (WHERE network = 'direct') AS DECIMAL(18,2)) AS direct
             FROM ({_FACTS}) GROUP BY 1) a ON a.d = s.d)
"""

ROMI_KPI_SQL = f"""
SELECT d, net_revenue, total_spend, romi,
       CASE WHEN romi > 1.5 THEN 'green' WHEN romi >= 1 THEN 'yellow' ELSE 'red' END AS status
FROM ({MARKETING_DAILY_SQL}) WHERE d >= DATE '2025-11-28'
"""

ORACLE_SQL.update({
    "ingest_vk_ad_stats": INGEST_VK_AD_STATS_SQL,
    "ads_mart": ADS_MART_SQL,
    "bi_ads_daily": BI_ADS_DAILY_SQL,
    "roi_by_city": ROI_BY_CITY_SQL,
    "roi_daily": ROI_DAILY_SQL,
    "kpi_summary": KPI_SUMMARY_SQL,
    "city_scorecard": CITY_SCORECARD_SQL,
    "top_cities_by_revenue": TOP_CITIES_BY_REVENUE_SQL,
    "best_roas_cities": BEST_ROAS_CITIES_SQL,
    "worst_roas_cities": WORST_ROAS_CITIES_SQL,
    "query_roi_dataset": QUERY_ROI_DATASET_SQL,
    "derived_metrics_daily": DERIVED_METRICS_DAILY_SQL,
    "marketing_costs": MARKETING_COSTS_SQL,
    "marketing_daily": MARKETING_DAILY_SQL,
    "romi_kpi": ROMI_KPI_SQL,
})


AD_LINK_UTM_TAGS_SQL = f"""
SELECT ad_id, fetched_at, link_url, {", ".join(f"{_link_tag_sql('link_url', t)} AS {t}" for t in _TAGS)}
FROM ad_catalog
"""

_DEC_CITY, _DEC_DAY, _DEC_MONTH = _decoded_city_sql("utm_content")

DECODE_UTM_CONTENT_SQL = f"""
SELECT utm_content, {_DEC_CITY} AS utm_city, {_DEC_DAY} AS utm_day, {_DEC_MONTH} AS utm_month,
       coalesce(regexp_matches({_trim('utm_content')}, '{_UTM_CONTENT}') AND {_DEC_DAY} > 0, false) AS valid
FROM (SELECT DISTINCT utm_content FROM ({AD_LINK_UTM_TAGS_SQL}) WHERE utm_content IS NOT NULL)
"""

CAPTURE_AD_CHANGES_SQL = f"""
SELECT d.stat_date,
       CASE WHEN coalesce(lower({_trim('c.utm_content')}), '') = '' THEN 'unknown' ELSE lower({_trim('c.utm_content')}) END AS city,
       coalesce(CAST(c.campaign_id AS VARCHAR), '') AS campaign_id, CAST(d.ad_id AS VARCHAR) AS ad_id,
       CAST(d.impressions AS BIGINT) AS impressions, CAST(d.clicks AS BIGINT) AS clicks, d.spend,
       'UPSERT' AS _op, epoch_ms(d.fetched_at) AS _ver
FROM ({_VK_DAY_ROWS}) d LEFT JOIN ({LATEST_CATALOG_SQL}) c ON c.ad_id = d.ad_id
WHERE d.stat_date BETWEEN DATE '2025-12-24' AND DATE '2025-12-27'
"""

ORACLE_SQL.update({
    "ad_link_utm_tags": AD_LINK_UTM_TAGS_SQL,
    "decode_utm_content": DECODE_UTM_CONTENT_SQL,
    "capture_ad_changes": CAPTURE_AD_CHANGES_SQL,
})


_ISO_T = "^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?(?:[.,][0-9]+)?\\s*(Z|z|[+-][0-9]{2}(?::?[0-9]{2})?)?$"
_DMY_HM_T = "^([0-9]{1,2})\\.([0-9]{1,2})\\.([0-9]{4})[ T]([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?$"
_DMY_T = "^([0-9]{1,2})\\.([0-9]{1,2})\\.([0-9]{4})$"
_YMD_T = "^([0-9]{4})-([0-9]{2})-([0-9]{2})$"


def _moscow_sql(x: str) -> str:
    """Wall-clock Moscow time of ISO (offset converted, none is UTC), dd.MM.yyyy[ HH:mm[:ss]] or yyyy-MM-dd text."""
    t = f"trim({x})"

    def g(p, i):
        return f"regexp_extract({t}, '{p}', {i})"

    def stamp(y, mo, d, h, mi, sec, off):
        text = (f"concat({y}, '-', lpad({mo}, 2, '0'), '-', lpad({d}, 2, '0'), ' ', lpad({h}, 2, '0'), ':', "
                f"{mi}, ':', CASE WHEN {sec} = '' THEN '00' ELSE {sec} END, {off})")
        return f"timezone('Europe/Moscow', try_strptime({text}, '%Y-%m-%d %H:%M:%S%z'))"

    off = g(_ISO_T, 7)
    off_norm = (f"CASE WHEN {off} IN ('', 'Z', 'z') THEN '+00:00' ELSE "
                f"regexp_replace(replace({off}, ':', ''), '^([+-][0-9]{{2}})([0-9]{{2}})?$', '\\1:\\2') END")
    off_fix = f"CASE WHEN length({off_norm}) = 4 THEN {off_norm} || '00' ELSE {off_norm} END"
    iso = stamp(g(_ISO_T, 1), g(_ISO_T, 2), g(_ISO_T, 3), g(_ISO_T, 4), g(_ISO_T, 5), g(_ISO_T, 6), off_fix)
    dmy_hm = stamp(g(_DMY_HM_T, 3), g(_DMY_HM_T, 2), g(_DMY_HM_T, 1), g(_DMY_HM_T, 4), g(_DMY_HM_T, 5),
                   g(_DMY_HM_T, 6), "'+00:00'")
    dmy = stamp(g(_DMY_T, 3), g(_DMY_T, 2), g(_DMY_T, 1), "'0'", "'00'", "''", "'+00:00'")
    ymd = stamp(g(_YMD_T, 1), g(_YMD_T, 2), g(_YMD_T, 3), "'0'", "'00'", "''", "'+00:00'")
    return (f"CASE WHEN regexp_matches({t}, '{_ISO_T}') THEN {iso} "
            f"WHEN regexp_matches({t}, '{_DMY_HM_T}') THEN {dmy_hm} "
            f"WHEN regexp_matches({t}, '{_DMY_T}') THEN {dmy} "
            f"WHEN regexp_matches({t}, '{_YMD_T}') THEN {ymd} END")


NORMALIZE_EVENTS_SQL = f"""
SELECT event_id, coalesce({_trim('name')}, '') AS event_name, coalesce(lower({_trim('city')}), '') AS city,
       CAST({_moscow_sql('start_date')} AS DATE) AS start_date, CAST({_moscow_sql('finish_date')} AS DATE) AS end_date,
       CASE WHEN regexp_full_match({_trim('tickets_total')}, '[+-]?[0-9]+') THEN try_cast({_trim('tickets_total')} AS BIGINT) END
         AS tickets_total
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY fetched_at DESC, name DESC NULLS LAST,
                                   city DESC NULLS LAST) AS rn
      FROM event_records WHERE event_id IS NOT NULL)
WHERE rn = 1
"""

_CANON = "regexp_replace(lower({x}), '[^\\p{{L}}\\p{{Nd}}_-]', '', 'g')"

EVENT_UTM_CONTENT_SQL = f"""
SELECT event_id,
       concat(coalesce((SELECT a.city FROM city_aliases a WHERE lower(a.alias) = {_CANON.format(x=_trim('e.city'))}),
                       {_CANON.format(x=_trim('e.city'))}),
              '_', lpad(CAST(day(start_date) AS VARCHAR), 2, '0'), '_', lpad(CAST(month(start_date) AS VARCHAR), 2, '0'))
         AS utm_content
FROM ({NORMALIZE_EVENTS_SQL}) e
WHERE start_date IS NOT NULL AND {_trim('city')} <> ''
"""

ORACLE_SQL.update({
    "normalize_events": NORMALIZE_EVENTS_SQL,
    "event_utm_content": EVENT_UTM_CONTENT_SQL,
})
