"""DuckDB SQL equivalents of the `shelfcast.queries.planning` queries."""

from shelfcast.queries.forecasts_sql import (
    IS_LATEST_RUN,
    LATEST_FORECASTS,
    QUARTER_LABEL,
    UPCOMING_FORECASTS,
    VALID_FORECASTS,
)
from shelfcast.queries.sales_sql import (
    CLEAN_FEED_LINES,
    CLEAN_SALES_LINES,
    MONTHLY_DEMAND,
    SALE_MONTH,
    STALE_RATE,
)
from shelfcast.queries.scores_sql import R2_BY_SERIES, RUN_SUMMARY


def safety_factor_sql(r2_column: str) -> str:
    """Build the safety factor SQL expression; a `stale_rate` column must be in scope."""
    return (
        f"least(0.25, stale_rate + 0.5 * greatest(0.1, coalesce(1 - {r2_column}, 0)))"
    )


_LATEST_SCORES = (
    f"SELECT customer_code, item_code, r2 FROM ({R2_BY_SERIES}) WHERE {IS_LATEST_RUN}"
)

_SERIES_DELIVERY_STATS = f"""
SELECT customer_code, item_code, {STALE_RATE} AS rate,
    nullif(count(DISTINCT sale_date) FILTER (sales_qty > 0), 0) AS n_days,
    n_days / count(DISTINCT {SALE_MONTH}) FILTER (sales_qty > 0) AS days_per_month
FROM ({CLEAN_SALES_LINES}) GROUP BY customer_code, item_code"""

SAFETY_FACTOR = f"""
SELECT run_id, stale_rate, r2_overall, greatest(0.1, coalesce(1 - r2_overall, 0)) AS error_factor,
    least(0.25, stale_rate + 0.5 * error_factor) AS safety_factor
FROM (SELECT *, (SELECT coalesce({STALE_RATE}, 0) FROM ({CLEAN_SALES_LINES})) AS stale_rate
      FROM ({RUN_SUMMARY}))"""

SERIES_SAFETY_STOCK = f"""
WITH volumes AS (
    SELECT customer_code, item_code, sum(yhat_monthly) AS forecast_total,
        var_pop(yhat_monthly) AS forecast_variance
    FROM ({LATEST_FORECASTS}) GROUP BY ALL)
SELECT volumes.*, coalesce(rate, 0) AS stale_rate, r2,
    {safety_factor_sql("r2")} AS safety_factor,
    safety_factor * greatest(forecast_total, 0) AS safety_qty
FROM volumes
LEFT JOIN ({_SERIES_DELIVERY_STATS}) USING (customer_code, item_code)
LEFT JOIN ({_LATEST_SCORES}) USING (customer_code, item_code)"""

WEAK_SERIES = f"""
WITH records AS (
    SELECT customer_code, item_code, count(r2) AS n_scored_runs,
        count(*) FILTER (r2 < 0.5) AS n_weak_runs
    FROM ({R2_BY_SERIES}) GROUP BY ALL),
volumes AS (
    SELECT customer_code, item_code, sum(yhat_monthly) AS forecast_total
    FROM ({LATEST_FORECASTS}) GROUP BY ALL)
SELECT * FROM ({_LATEST_SCORES})
JOIN records USING (customer_code, item_code) LEFT JOIN volumes USING (customer_code, item_code)
WHERE r2 < 0.5"""

STALE_RATE_REESTIMATE = f"""
WITH uploads AS (
    SELECT *, first_day + ((uploaded_at::DATE - first_day) // 28 * 28)::INTEGER AS period_start
    FROM (SELECT *, (SELECT min(uploaded_at)::DATE FROM sales_feed) AS first_day
          FROM ({CLEAN_FEED_LINES}))),
periods AS (
    SELECT customer_code, item_code, period_start, count(*) AS n_new_lines
    FROM uploads GROUP BY ALL),
lines AS (
    SELECT customer_code, item_code, sales_qty, stales_qty, period_start AS known_from FROM uploads
    UNION ALL
    SELECT customer_code, item_code, sales_qty, stales_qty, '-infinity'::DATE
    FROM ({CLEAN_SALES_LINES}))
SELECT periods.*,
    sum(stales_qty) FILTER (known_from < period_start)
        / greatest(sum(sales_qty) FILTER (known_from < period_start), 1) AS previous_rate,
    {STALE_RATE} AS stale_rate
FROM periods JOIN lines USING (customer_code, item_code)
WHERE known_from <= period_start GROUP BY ALL"""

PRODUCTION_PLAN = f"""
WITH months AS (
    SELECT item_code, month_start, {QUARTER_LABEL} AS quarter, count(*) AS n_customers,
        sum(yhat_monthly) AS forecast_qty
    FROM ({UPCOMING_FORECASTS}) GROUP BY ALL),
planned AS (
    SELECT *, greatest(forecast_qty, 0)
        * (SELECT 1 + safety_factor FROM ({SAFETY_FACTOR}) WHERE {IS_LATEST_RUN}) AS planned_qty
    FROM months)
SELECT *, sum(planned_qty) OVER (PARTITION BY item_code, quarter) AS quarter_planned_qty
FROM planned"""

DISPATCH_SIZING = f"""
SELECT customer_code, item_code, month_start, yhat_monthly, days_per_month,
    greatest(yhat_monthly, 0) / days_per_month AS load_qty
FROM ({UPCOMING_FORECASTS}) LEFT JOIN ({_SERIES_DELIVERY_STATS}) USING (customer_code, item_code)"""

DISPATCH_ADJUSTMENT_ADVICE = f"""
WITH outlook AS (
    SELECT customer_code, item_code, avg(greatest(yhat_monthly, 0)) AS forecast_per_month
    FROM ({UPCOMING_FORECASTS}) GROUP BY ALL),
troughs AS (
    SELECT customer_code, item_code, min(y) AS quietest_month FROM ({MONTHLY_DEMAND}) GROUP BY ALL),
specs AS (
    SELECT item_code, nullif(greatest(shelf_life_days, 0), 0) AS shelf_life_days,
        nullif(greatest(case_size, 0), 0) AS case_size
    FROM item_specs QUALIFY spec_id = max(spec_id) OVER (PARTITION BY item_code)),
advised AS (
    SELECT customer_code, item_code, r2, rate AS stale_rate, days_per_month, forecast_per_month,
        shelf_life_days, case_size, forecast_per_month / days_per_month AS load_qty,
        least(0.25, 0.1 + greatest(rate, 0)) * (0.5 - r2) / (1.5 - r2) AS reduction,
        greatest(days_per_month * sqrt(1 - reduction), 1,
                 least(days_per_month, coalesce(30 / shelf_life_days, 0))) AS visits,
        forecast_per_month * (1 - reduction) / visits AS each_load,
        greatest(floor(least(quietest_month / visits, each_load)), 1)::BIGINT AS units
    FROM ({_LATEST_SCORES}) JOIN ({_SERIES_DELIVERY_STATS}) USING (customer_code, item_code)
    JOIN outlook USING (customer_code, item_code) JOIN troughs USING (customer_code, item_code)
    LEFT JOIN specs USING (item_code)
    WHERE r2 < 0.5 AND n_days > 0)
SELECT * EXCLUDE (visits, each_load, units), visits AS proposed_days_per_month,
    each_load AS proposed_load_qty,
    if(units >= case_size, units // case_size * case_size, units) AS proposed_min_order_qty,
    if(forecast_per_month > 0, 1 - reduction, NULL) AS coverage
FROM advised"""

SAFETY_STOCK_BACKTEST = f"""
WITH panel AS ({MONTHLY_DEMAND}),
known AS (SELECT * FROM forecast_runs JOIN ({CLEAN_SALES_LINES}) ON {SALE_MONTH} <= last_month),
due AS (
    SELECT run_id, customer_code, item_code, greatest(yhat_monthly, 0) AS forecast,
        coalesce(y, 0) AS actual
    FROM ({VALID_FORECASTS}) JOIN forecast_runs USING (run_id)
    LEFT JOIN panel USING (customer_code, item_code, month_start)
    WHERE month_start > last_month AND month_start <= (SELECT max(month_start) FROM panel)),
rated AS (
    SELECT due.*, 'overall' AS policy, coalesce(rate, 0) AS stale_rate, r2_overall AS r2
    FROM due JOIN ({RUN_SUMMARY}) USING (run_id)
    LEFT JOIN (SELECT run_id, {STALE_RATE} AS rate FROM known GROUP BY 1) USING (run_id)
    UNION ALL
    SELECT due.*, 'per_series', coalesce(rate, 0), r2
    FROM due LEFT JOIN ({R2_BY_SERIES}) USING (run_id, customer_code, item_code)
    LEFT JOIN (SELECT run_id, customer_code, item_code, {STALE_RATE} AS rate
               FROM known GROUP BY 1, 2, 3) USING (run_id, customer_code, item_code)),
stocked AS (
    SELECT run_id, policy, actual, forecast * (1 + {safety_factor_sql("r2")}) AS stock FROM rated
    UNION ALL SELECT run_id, 'none', actual, forecast FROM due)
SELECT run_id, policy, count(*) AS n_forecasts, count(*) FILTER (actual - stock > 1e-6) AS n_short,
    sum(stock) AS stock_qty, sum(greatest(actual - stock, 0)) AS short_qty,
    sum(greatest(stock - actual, 0)) AS surplus_qty,
    1 - short_qty / nullif(sum(actual), 0) AS fill_rate
FROM stocked GROUP BY run_id, policy"""

ROUTE_CAPACITY_PLAN = f"""
WITH shares AS (
    SELECT customer_code, item_code, route_code,
        sum(net_qty) / sum(sum(net_qty)) OVER (PARTITION BY customer_code, item_code) AS share
    FROM ({CLEAN_SALES_LINES}) WHERE route_code IS NOT NULL
    GROUP BY customer_code, item_code, route_code HAVING sum(net_qty) > 0)
SELECT coalesce(route_code, '') AS route_code, {QUARTER_LABEL} AS quarter,
    count(DISTINCT (customer_code, item_code)) AS n_series,
    sum(coalesce(share, 1) * yhat_monthly) AS forecast_qty
FROM ({UPCOMING_FORECASTS}) LEFT JOIN shares USING (customer_code, item_code)
GROUP BY 1, 2"""

CUSTOMER_BUDGET_SHARES = f"""
WITH customers AS (
    SELECT year(month_start)::INTEGER AS year, customer_code, count(DISTINCT item_code) AS n_items,
        sum(yhat_monthly) AS forecast_qty
    FROM ({UPCOMING_FORECASTS}) GROUP BY ALL)
SELECT *, row_number() OVER ranked AS position,
    forecast_qty / nullif(sum(forecast_qty) OVER whole_year, 0) AS share,
    sum(forecast_qty) OVER ranked / nullif(sum(forecast_qty) OVER whole_year, 0) AS cumulative_share
FROM customers
WINDOW whole_year AS (PARTITION BY year),
    ranked AS (PARTITION BY year ORDER BY round(forecast_qty, 6) DESC, customer_code)"""
