"""DuckDB batch SQL equivalents of the final results of `shelfcast.queries.streams`."""

from shelfcast.queries.forecasts_sql import LATEST_FORECASTS
from shelfcast.queries.loading_sql import (
    ACCEPTED_FILES,
    INGEST_SALES_FILES,
    MONTHLY_DEMAND_UPSERT,
)
from shelfcast.queries.sales_sql import (
    CLEAN_FEED_LINES,
    CLEAN_SALES_LINES,
    MONTHLY_DEMAND,
    SALE_MONTH,
    STALE_RATE,
    sales_profile_sql,
)

STREAM_CLEAN_LINES = f"""
SELECT * EXCLUDE (uploaded_at), (uploaded_at::DATE - sale_date)::INTEGER AS days_late
FROM ({CLEAN_FEED_LINES})"""

STREAM_DAILY_DEMAND = f"""
SELECT customer_code, item_code, sale_date, count(*) AS n_lines, sum(net_qty) AS net_qty,
    count(*) FILTER (uploaded_at::DATE > sale_date) AS n_late
FROM ({CLEAN_FEED_LINES}) GROUP BY ALL"""

STREAM_ROUTE_STALE_MONITOR = f"""
WITH placed AS (
    SELECT *, date_trunc('week', sale_date)::DATE - unnest([0, 7, 14, 21]) AS window_start
    FROM ({CLEAN_FEED_LINES}) WHERE route_code IS NOT NULL),
windows AS (
    SELECT route_code, window_start, count(*) AS n_lines, sum(sales_qty) AS sales_qty,
        sum(stales_qty) AS stales_qty, {STALE_RATE} AS stale_rate
    FROM placed GROUP BY ALL),
history AS (SELECT route_code, {STALE_RATE} AS history_rate FROM ({CLEAN_SALES_LINES}) GROUP BY ALL)
SELECT *, coalesce(stale_rate - history_rate > 1e-9, false) AS is_alert
FROM windows LEFT JOIN history USING (route_code)"""

STREAM_FORECAST_TRACKING = f"""
WITH uploaded AS (
    SELECT customer_code, item_code, {SALE_MONTH} AS month_start, sum(net_qty) AS feed_qty
    FROM ({CLEAN_FEED_LINES}) GROUP BY ALL)
SELECT uploaded.*, feed_qty + coalesce(y, 0) AS actual_qty, yhat_monthly,
    CASE WHEN yhat_monthly > 0 THEN actual_qty / yhat_monthly END AS attainment
FROM uploaded
LEFT JOIN ({MONTHLY_DEMAND}) USING (customer_code, item_code, month_start)
LEFT JOIN ({LATEST_FORECASTS}) USING (customer_code, item_code, month_start)"""

STREAM_SERIES_STATE = f"""
WITH series AS (
    SELECT customer_code, item_code, max(month_start) AS last_month, count(*) AS n_months,
        list(y ORDER BY month_start DESC) AS recent
    FROM ({MONTHLY_DEMAND_UPSERT}) GROUP BY ALL)
SELECT * EXCLUDE (recent), recent[1] AS lag_1, recent[2] AS lag_2, recent[3] AS lag_3,
    recent[6] AS lag_6, recent[12] AS lag_12,
    CASE WHEN n_months >= 3 THEN list_avg(recent[1:3]) END AS rolling_3,
    CASE WHEN n_months >= 6 THEN list_avg(recent[1:6]) END AS rolling_6
FROM series"""

STREAM_FILE_PROFILE = f"""
SELECT (SELECT count(*) FROM ({ACCEPTED_FILES})) AS n_accepted_files, *
FROM ({sales_profile_sql(INGEST_SALES_FILES)})"""
