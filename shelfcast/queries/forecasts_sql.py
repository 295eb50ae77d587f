"""DuckDB SQL reference queries for `shelfcast.queries.forecasts`."""

from shelfcast.queries.sales_sql import MONTHLY_DEMAND, TOTAL_HISTORY

QUARTER_LABEL = "year(month_start) || 'Q' || quarter(month_start)"
IS_LATEST_RUN = "run_id = (SELECT max(run_id) FROM forecast_runs)"

VALID_FORECASTS = "SELECT DISTINCT * FROM forecast_archive WHERE isfinite(yhat_monthly)"
LATEST_FORECASTS = f"{VALID_FORECASTS} AND {IS_LATEST_RUN}"
UPCOMING_FORECASTS = f"""{LATEST_FORECASTS}
    AND month_start > (SELECT last_month FROM forecast_runs WHERE {IS_LATEST_RUN})"""

FORECAST_QUARTERLY = f"""
SELECT run_id, customer_code, item_code, {QUARTER_LABEL} AS quarter,
    sum(yhat_monthly) AS yhat_quarterly, count(*) AS n_months
FROM ({VALID_FORECASTS}) GROUP BY ALL"""

FORECAST_YEARLY = f"""
SELECT run_id, customer_code, item_code, year(month_start)::INTEGER AS year,
    sum(yhat_monthly) AS yhat_yearly, count(*) AS n_months
FROM ({VALID_FORECASTS}) GROUP BY ALL"""

TOTAL_FORECAST = f"""
SELECT run_id, month_start, sum(yhat_monthly) AS total_forecast, count(*) AS n_series
FROM ({VALID_FORECASTS}) GROUP BY ALL"""

HISTORY_VS_FORECAST = f"""
SELECT 'history' AS kind, month_start, total_net AS total FROM ({TOTAL_HISTORY})
UNION ALL
SELECT 'forecast', month_start, total_forecast FROM ({TOTAL_FORECAST}) WHERE {IS_LATEST_RUN}"""

FORECAST_PREVIEWS = f"""
WITH periods(run_id, table_name, customer_code, item_code, period, yhat) AS (
    SELECT run_id, 'monthly', customer_code, item_code, month_start::VARCHAR, yhat_monthly
    FROM ({VALID_FORECASTS})
    UNION ALL
    SELECT run_id, 'quarterly', customer_code, item_code, quarter, yhat_quarterly
    FROM ({FORECAST_QUARTERLY})
    UNION ALL
    SELECT run_id, 'yearly', customer_code, item_code, year::VARCHAR, yhat_yearly
    FROM ({FORECAST_YEARLY}))
SELECT table_name, (row_number() OVER in_order)::INTEGER AS position, customer_code, item_code,
    period, yhat
FROM periods WHERE {IS_LATEST_RUN}
WINDOW in_order AS (PARTITION BY table_name ORDER BY customer_code, item_code, period)
QUALIFY position <= 10"""

TOP_FORECAST_SERIES = f"""
WITH totals AS (
    SELECT run_id, customer_code, item_code, sum(yhat_monthly) AS forecast_total
    FROM ({VALID_FORECASTS}) GROUP BY ALL)
SELECT run_id, (row_number() OVER largest_first)::INTEGER AS position, customer_code, item_code,
    forecast_total
FROM totals
WINDOW largest_first AS (
    PARTITION BY run_id ORDER BY round(forecast_total, 6) DESC, customer_code, item_code)
QUALIFY position <= 10"""

FORECAST_ACCURACY_BY_HORIZON = f"""
WITH panel AS ({MONTHLY_DEMAND}),
matched AS (
    SELECT run_id, date_diff('month', last_month, month_start)::INTEGER AS months_ahead,
        yhat_monthly, y, abs(yhat_monthly - coalesce(y, 0)) AS miss
    FROM ({VALID_FORECASTS}) JOIN forecast_runs USING (run_id)
    LEFT JOIN panel USING (customer_code, item_code, month_start)
    WHERE month_start <= (SELECT max(month_start) FROM panel))
SELECT run_id, months_ahead, count(*) AS n_forecasts, count(*) - count(y) AS n_unobserved,
    sum(yhat_monthly) AS forecast_total, coalesce(sum(y), 0) AS actual_total, avg(miss) AS mae,
    sum(miss) / nullif(sum(y), 0) AS wape
FROM matched WHERE months_ahead >= 1 GROUP BY ALL"""

FORECAST_REVISIONS = f"""
WITH usable AS ({VALID_FORECASTS}),
pairs AS (
    SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS previous_run_id
    FROM forecast_runs QUALIFY previous_run_id IS NOT NULL),
newer AS (
    SELECT pairs.*, customer_code, item_code, month_start, yhat_monthly AS is_now
    FROM pairs JOIN usable ON usable.run_id = pairs.run_id),
older AS (
    SELECT pairs.*, customer_code, item_code, month_start, yhat_monthly AS was
    FROM pairs JOIN usable ON usable.run_id = pairs.previous_run_id)
SELECT run_id, item_code, previous_run_id, count(is_now + was) AS n_common,
    count(*) FILTER (was IS NULL) AS n_added, count(*) FILTER (is_now IS NULL) AS n_removed,
    coalesce(sum(was) FILTER (is_now IS NOT NULL), 0) AS previous_total,
    coalesce(sum(is_now) FILTER (was IS NOT NULL), 0) AS current_total,
    coalesce(sum(abs(is_now - was)), 0) AS abs_change
FROM newer FULL JOIN older USING (run_id, previous_run_id, customer_code, item_code, month_start)
GROUP BY ALL"""

FORECAST_OUTPUT_AUDIT = f"""
WITH once AS (
    SELECT DISTINCT *, coalesce(isfinite(yhat_monthly), false) AS usable FROM forecast_archive),
series AS (
    SELECT run_id, customer_code, item_code, count(*) FILTER (usable) AS n,
        count(DISTINCT date_trunc('month', month_start)) FILTER (usable) AS n_months,
        date_diff('month', min(month_start) FILTER (usable), max(month_start) FILTER (usable))
            AS span
    FROM once GROUP BY ALL),
known AS (
    SELECT DISTINCT run_id, customer_code, item_code
    FROM forecast_runs JOIN ({MONTHLY_DEMAND}) ON month_start <= last_month),
missing AS (SELECT * FROM known ANTI JOIN series USING (run_id, customer_code, item_code))
SELECT run_id,
    (SELECT count(*) FROM forecast_archive WHERE run_id = r.run_id) AS n_rows,
    (SELECT count(*) FROM forecast_archive WHERE run_id = r.run_id)
        - (SELECT count(*) FROM once WHERE run_id = r.run_id) AS n_repeats,
    (SELECT count(*) FROM once WHERE run_id = r.run_id AND NOT usable) AS n_unusable,
    (SELECT count(*) FROM once WHERE run_id = r.run_id AND usable AND yhat_monthly < 0)
        AS n_negative,
    (SELECT count(*) FROM once WHERE run_id = r.run_id AND usable AND month_start <= last_month)
        AS n_past,
    (SELECT count(*) FROM series WHERE run_id = r.run_id) AS n_series,
    (SELECT count(*) FROM series
     WHERE run_id = r.run_id AND NOT (n = 12 AND n_months = 12 AND span = 11))
        AS n_incomplete_series,
    (SELECT count(*) FROM missing WHERE run_id = r.run_id) AS n_missing_series
FROM forecast_runs r"""
