"""DuckDB SQL equivalents of the `shelfcast.queries.sales` queries."""

_NULL_TOKENS = (
    "('', 'NA', 'N/A', 'n/a', '#N/A', '<NA>', 'NULL', 'null', 'NaN', 'nan', 'None')"
)


def _parse_number_sql(column: str) -> str:
    return rf"""
        CASE WHEN regexp_full_match({column}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
              AND isfinite(TRY_CAST({column} AS DOUBLE))
             THEN TRY_CAST({column} AS DOUBLE) END"""


def _parsed_lines_sql(source: str) -> str:
    return rf"""
    SELECT *,
        CASE WHEN regexp_full_match(sale_date, ' *\d\d?-\d\d?-\d\d\d\d *')
              AND TRY_CAST(right(trim(sale_date), 4) AS INTEGER) BETWEEN 1678 AND 2261
             THEN try_strptime(trim(sale_date), '%d-%m-%Y')::DATE END AS sold_on,
        CASE WHEN item_code NOT IN {_NULL_TOKENS} THEN item_code END AS item,
        CASE WHEN route_code NOT IN {_NULL_TOKENS} THEN route_code END AS route,
        CASE WHEN customer_code NOT IN {_NULL_TOKENS} THEN customer_code END AS account,
        {_parse_number_sql("sales_quantity")} AS sales,
        {_parse_number_sql("stales_quantity")} AS stales
    FROM {source}"""


def clean_lines_sql(source: str, *passthrough_columns: str) -> str:
    """Build SQL that cleans any relation with the six raw sales columns.

    The `passthrough_columns` are selected first, unchanged.
    """
    return f"""
    SELECT {"".join(f"{name}, " for name in passthrough_columns)}
        sold_on AS sale_date, item AS item_code, route AS route_code, account AS customer_code,
        sales AS sales_qty, coalesce(stales, 0) AS stales_qty,
        greatest(sales - coalesce(stales, 0), 0) AS net_qty
    FROM ({_parsed_lines_sql(source)})
    WHERE sold_on IS NOT NULL AND item IS NOT NULL AND account IS NOT NULL AND sales IS NOT NULL"""


def sales_profile_sql(lines_query: str) -> str:
    """Build SQL for a single-row profile of the clean lines returned by `lines_query`."""
    return f"""
    SELECT min(sale_date) AS date_min, max(sale_date) AS date_max, count(*) AS n_rows,
        count(DISTINCT customer_code) AS n_customers, count(DISTINCT item_code) AS n_items,
        count(DISTINCT route_code) AS n_routes,
        coalesce(sum(sales_qty), 0) AS total_sales_qty,
        coalesce(sum(stales_qty), 0) AS total_stales_qty,
        coalesce(sum(net_qty), 0) AS total_net_qty
    FROM ({lines_query})"""


SALE_MONTH = "date_trunc('month', sale_date)::DATE"
STALE_RATE = "sum(stales_qty) / greatest(sum(sales_qty), 1)"

CLEAN_SALES_LINES = clean_lines_sql("route_sales")
CLEAN_FEED_LINES = clean_lines_sql(
    "(SELECT DISTINCT * FROM sales_feed)", "line_id", "uploaded_at"
)
EDA_SUMMARY = sales_profile_sql(CLEAN_SALES_LINES)

LOAD_MIXED_DATE_SALES = rf"""
WITH spelled AS (
    SELECT sold_on, greatest(sales - coalesce(stales, 0), 0) AS net,
        regexp_replace(trim(sale_date, ' '), ' ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?$', '') AS written,
        [TRY_CAST(part AS INTEGER) FOR part IN regexp_extract_all(written, '\d+')] AS parts,
        CASE WHEN regexp_full_match(written, '\d\d?-\d\d?-\d\d\d\d') THEN 'hyphen'
             WHEN regexp_full_match(written, '\d\d?/\d\d?/\d\d\d\d') THEN 'slash'
             WHEN regexp_full_match(written, '\d\d?\.\d\d?\.\d\d\d\d') THEN 'dot'
             WHEN regexp_full_match(written, '\d\d?-\d\d?-\d\d') THEN 'short_year'
             WHEN regexp_full_match(written, '\d\d\d\d-\d\d?-\d\d?') THEN 'iso' END AS date_format
    FROM ({_parsed_lines_sql("route_sales")})
    WHERE item IS NOT NULL AND account IS NOT NULL AND sales IS NOT NULL),
dated AS (
    SELECT *, TRY(CASE date_format
        WHEN 'iso' THEN make_date(parts[1], parts[2], parts[3])
        WHEN 'short_year' THEN make_date(2000 + parts[3], parts[2], parts[1])
        ELSE make_date(parts[3], parts[2], parts[1]) END) AS sale_date
    FROM spelled WHERE date_format IS NOT NULL)
SELECT date_format, sale_date, count(*) AS n_lines, sum(net) AS net_qty,
    count(*) - count(sold_on) AS n_recovered,
    coalesce(sum(net) FILTER (sold_on IS NULL), 0) AS recovered_qty
FROM dated WHERE year(sale_date) BETWEEN 1678 AND 2261 GROUP BY 1, 2"""

CODE_SPELLING_AUDIT = rf"""
WITH coded AS (
    SELECT *, unnest(['customer', 'item', 'route']) AS kind,
        unnest([customer_code, item_code, route_code]) AS code
    FROM ({CLEAN_SALES_LINES})),
codes AS (
    SELECT kind, code, count(*) AS n_lines, count(DISTINCT (customer_code, item_code)) AS n_series,
        sum(net_qty) AS net_qty,
        regexp_replace(lower(trim(code, ' ' || chr(9) || chr(160))), '^0+(\d+)$', '\1') AS folded
    FROM coded WHERE code IS NOT NULL GROUP BY kind, code)
SELECT kind, code, first(code) OVER (alike ORDER BY n_lines DESC, code) AS main_code,
    count(*) OVER alike AS n_spellings, n_lines, n_series, net_qty
FROM codes WINDOW alike AS (PARTITION BY kind, folded) QUALIFY n_spellings > 1"""

DROPPED_LINE_AUDIT = f"""
WITH judged AS (
    SELECT *, CASE WHEN sold_on IS NULL THEN 'sale_date'
                   WHEN item IS NULL THEN 'item_code'
                   WHEN account IS NULL THEN 'customer_code'
                   WHEN sales IS NULL THEN 'sales_quantity' END AS charged_to
    FROM ({_parsed_lines_sql("route_sales")})),
names(column_name) AS (
    VALUES ('sale_date'), ('item_code'), ('route_code'), ('customer_code'), ('sales_quantity'),
           ('stales_quantity')),
cells(column_name, cell, is_missing, charged_to) AS (
    SELECT 'sale_date', sale_date, sold_on IS NULL, charged_to FROM judged
    UNION ALL SELECT 'item_code', item_code, item IS NULL, charged_to FROM judged
    UNION ALL SELECT 'route_code', route_code, route IS NULL, charged_to FROM judged
    UNION ALL SELECT 'customer_code', customer_code, account IS NULL, charged_to FROM judged
    UNION ALL SELECT 'sales_quantity', sales_quantity, sales IS NULL, charged_to FROM judged
    UNION ALL SELECT 'stales_quantity', stales_quantity, stales IS NULL, charged_to FROM judged)
SELECT column_name,
    count(*) FILTER (is_missing AND coalesce(cell, '') IN {_NULL_TOKENS}) AS n_blank,
    count(*) FILTER (is_missing AND cell NOT IN {_NULL_TOKENS}) AS n_unreadable,
    count(*) FILTER (charged_to = column_name) AS n_dropped
FROM names LEFT JOIN cells USING (column_name)
GROUP BY column_name"""

QUANTITY_RECONCILIATION = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sale_date, item_code, route_code, customer_code,
                                              sales_qty, stales_qty) > 1 AS is_repeat
    FROM ({CLEAN_SALES_LINES}))
SELECT {SALE_MONTH} AS month_start, count(*) AS n_lines,
    sum(sales_qty) AS sales_qty, sum(stales_qty) AS stales_qty, sum(net_qty) AS net_qty,
    count(*) FILTER (stales_qty > sales_qty) AS n_floored,
    coalesce(sum(stales_qty - sales_qty) FILTER (stales_qty > sales_qty), 0) AS floored_qty,
    count(*) FILTER (least(sales_qty, stales_qty) < 0) AS n_negative,
    count(*) FILTER (is_repeat) AS n_repeats,
    coalesce(sum(net_qty) FILTER (is_repeat), 0) AS repeated_net_qty
FROM numbered GROUP BY 1"""

DAILY_DEMAND = f"""
SELECT customer_code, item_code, sale_date, sum(net_qty) AS net_qty
FROM ({CLEAN_SALES_LINES}) GROUP BY ALL"""

MONTHLY_DEMAND = f"""
SELECT customer_code, item_code, {SALE_MONTH} AS month_start, sum(net_qty) AS y
FROM ({CLEAN_SALES_LINES}) GROUP BY ALL"""

TOTAL_HISTORY = (
    f"SELECT month_start, sum(y) AS total_net FROM ({MONTHLY_DEMAND}) GROUP BY ALL"
)

SEASONALITY = f"""
SELECT month(month_start)::INTEGER AS month, count(*) AS n_years, avg(total_net) AS avg_total_net
FROM ({TOTAL_HISTORY}) GROUP BY ALL"""

CUSTOMER_PROFILE = f"""
WITH customers AS (
    SELECT customer_code, min(sale_date) AS first_date, max(sale_date) AS last_date,
        count(*) AS n_lines, count(DISTINCT sale_date) AS n_days,
        count(DISTINCT item_code) AS n_items, count(DISTINCT route_code) AS n_routes,
        sum(net_qty) AS net_qty, {STALE_RATE} AS stale_rate
    FROM ({CLEAN_SALES_LINES}) GROUP BY ALL)
SELECT *, net_qty / nullif(sum(net_qty) OVER (), 0) AS net_share,
    rank() OVER (ORDER BY round(net_qty, 6) DESC) AS net_rank
FROM customers"""

ROUTE_STALE_RATES = f"""
WITH lines AS ({CLEAN_SALES_LINES})
SELECT route_code, count(*) AS n_lines, count(DISTINCT customer_code) AS n_customers,
    sum(sales_qty) AS sales_qty, sum(stales_qty) AS stales_qty, {STALE_RATE} AS stale_rate,
    (SELECT {STALE_RATE} FROM lines) AS overall_rate,
    rank() OVER (ORDER BY round({STALE_RATE}, 9) DESC) AS stale_rank
FROM lines WHERE route_code IS NOT NULL GROUP BY route_code"""

ROUTE_WEEKDAY_STALES = f"""
WITH lines AS ({CLEAN_SALES_LINES}),
days AS (
    SELECT route_code, isodow(sale_date)::INTEGER AS weekday, count(*) AS n_lines,
        sum(sales_qty) AS sales_qty, sum(stales_qty) AS stales_qty, {STALE_RATE} AS stale_rate
    FROM lines GROUP BY ALL),
weeks AS (SELECT route_code, {STALE_RATE} AS route_rate FROM lines GROUP BY ALL)
SELECT *, stales_qty - route_rate * sales_qty AS excess_stales_qty
FROM days JOIN weeks USING (route_code)"""

ITEM_DEMAND_TREND = f"""
WITH months AS (
    SELECT item_code, {SALE_MONTH} AS month_start, sum(net_qty) AS net_qty,
        count(DISTINCT customer_code) AS n_customers
    FROM ({CLEAN_SALES_LINES}) GROUP BY ALL)
SELECT m.*, p.net_qty AS prior_year_qty, m.net_qty / nullif(p.net_qty, 0) AS year_ratio
FROM months m LEFT JOIN months p
    ON p.item_code = m.item_code AND p.month_start = m.month_start - INTERVAL 12 MONTH"""
