"""DuckDB SQL reference queries for `shelfcast.queries.features`."""

from shelfcast.queries.sales_sql import MONTHLY_DEMAND

CALENDAR = """year(month_start)::INTEGER AS year, month(month_start)::INTEGER AS month,
    quarter(month_start)::INTEGER AS quarter"""

_SERIES_WINDOW = "PARTITION BY customer_code, item_code ORDER BY month_start"
_LAGS = """lag(y, 1) OVER w AS lag_1, lag(y, 2) OVER w AS lag_2, lag(y, 3) OVER w AS lag_3,
    lag(y, 6) OVER w AS lag_6, lag(y, 12) OVER w AS lag_12"""


def _lag_rolling_sql(panel_sql: str, newest: int = 0) -> str:
    """Build SQL for lags and for rolling means that end `newest` rows before the current row."""

    def build_mean_sql(n: int) -> str:
        return f"({' + '.join(f'lag(y, {newest + k}) OVER w' for k in range(n))}) / {n}"

    return f"""
    SELECT *, {_LAGS}, {build_mean_sql(3)} AS rolling_3, {build_mean_sql(6)} AS rolling_6
    FROM ({panel_sql}) WINDOW w AS ({_SERIES_WINDOW})"""


def _feature_table_sql(newest: int) -> str:
    return f"""
    SELECT *, {CALENDAR},
        count(*) OVER (PARTITION BY customer_code) / count(*) OVER () AS customer_freq,
        count(*) OVER (PARTITION BY item_code) / count(*) OVER () AS item_freq
    FROM ({_lag_rolling_sql(MONTHLY_DEMAND, newest)}) WHERE lag_12 IS NOT NULL"""


LAG_ROLLING_FEATURES = f"SELECT *, {CALENDAR} FROM ({_lag_rolling_sql(MONTHLY_DEMAND)})"
FEATURE_TABLE = _feature_table_sql(newest=0)
FEATURE_TABLE_LEAK_FREE = _feature_table_sql(newest=1)
FEATURE_ROWS = f"SELECT * FROM ({MONTHLY_DEMAND}) QUALIFY row_number() OVER ({_SERIES_WINDOW}) > 12"

SERIES_COVERAGE = f"""
WITH spans AS (
    SELECT customer_code, item_code, min(month_start) AS first_month,
        max(month_start) AS last_month, count(*) AS n_months
    FROM ({MONTHLY_DEMAND}) GROUP BY ALL)
SELECT *, date_diff('month', first_month, last_month) + 1 - n_months AS n_gap_months,
    date_diff('month', last_month, max(last_month) OVER ())::INTEGER AS months_idle,
    greatest(0, n_months - 12) AS n_feature_rows,
    least(12, greatest(0, 24 - n_months))::INTEGER AS n_fallback_steps
FROM spans"""

CALENDAR_LAG_FEATURES = _lag_rolling_sql(f"""
SELECT customer_code, item_code, month_start, y IS NULL AS is_gap, coalesce(y, 0) AS y
FROM (SELECT customer_code, item_code,
          unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH))::DATE AS month_start
      FROM ({SERIES_COVERAGE}))
LEFT JOIN ({MONTHLY_DEMAND}) USING (customer_code, item_code, month_start)""")

CODE_FREQUENCIES = f"""
WITH numbered AS (SELECT *, row_number() OVER ({_SERIES_WINDOW}) AS nth FROM ({MONTHLY_DEMAND})),
counts AS (
    SELECT 'customer' AS kind, customer_code AS code, count(*) FILTER (nth > 12) AS n_feature_rows
    FROM numbered GROUP BY customer_code
    UNION ALL
    SELECT 'item', item_code, count(*) FILTER (nth > 12) FROM numbered GROUP BY item_code)
SELECT *, n_feature_rows / greatest(sum(n_feature_rows) OVER (PARTITION BY kind), 1) AS freq
FROM counts"""

TIME_SPLIT = f"""
SELECT *, (max(month_start) OVER () - INTERVAL 4 MONTH)::DATE AS cutoff,
    month_start >= cutoff AS is_valid
FROM ({FEATURE_ROWS})"""

SERIES_HOLDOUT_SPLIT = f"""
WITH dated AS (
    SELECT customer_code, item_code, month_start, is_valid,
        (max(month_start) OVER (PARTITION BY customer_code, item_code) - INTERVAL 4 MONTH)::DATE
            AS cutoff
    FROM ({TIME_SPLIT}))
SELECT customer_code, item_code, cutoff,
    count(*) FILTER (month_start < cutoff) AS n_before,
    count(*) FILTER (month_start >= cutoff) AS n_holdout,
    count(*) FILTER (month_start >= cutoff AND NOT is_valid) AS n_trained_on
FROM dated GROUP BY ALL HAVING n_before > 0"""

ITEM_SEASONAL_PROFILE = f"""
WITH means AS (
    SELECT item_code, month(month_start)::INTEGER AS month, count(*) AS n, avg(y) AS month_mean
    FROM ({MONTHLY_DEMAND}) GROUP BY ALL),
year_round AS (
    SELECT item_code, unnest(range(1, 13))::INTEGER AS month
    FROM (SELECT DISTINCT item_code FROM means))
SELECT item_code, month, coalesce(n, 0) AS n_rows, month_mean,
    avg(month_mean) OVER (PARTITION BY item_code) AS item_mean,
    coalesce(month_mean, item_mean) AS fallback
FROM year_round LEFT JOIN means USING (item_code, month)"""

FORECAST_SEED_HISTORY = f"""
SELECT customer_code, item_code, (row_number() OVER ({_SERIES_WINDOW} DESC))::INTEGER AS steps_back,
    month_start, y,
    least(12, count(*) OVER (PARTITION BY customer_code, item_code))::INTEGER AS seed_length
FROM ({FEATURE_ROWS}) QUALIFY steps_back <= 12"""

FORECAST_HORIZON = f"""
WITH steps AS (SELECT *, unnest(range(1, 13))::INTEGER AS step FROM ({SERIES_COVERAGE})),
dated AS (
    SELECT customer_code, item_code, step, (last_month + to_months(step))::DATE AS month_start,
        {CALENDAR}, step <= n_fallback_steps AS is_fallback
    FROM steps)
SELECT dated.*, CASE WHEN is_fallback THEN fallback END AS fallback
FROM dated JOIN ({ITEM_SEASONAL_PROFILE}) USING (item_code, month)"""

FIRST_STEP_FEATURES = f"""
WITH seeds AS (
    SELECT customer_code, item_code, list(y ORDER BY steps_back) AS seed
    FROM ({FORECAST_SEED_HISTORY}) GROUP BY ALL),
shares AS ({CODE_FREQUENCIES})
SELECT customer_code, item_code, month_start, is_fallback,
    coalesce(fallback, seed[1]) AS lag_1, coalesce(fallback, seed[2]) AS lag_2,
    coalesce(fallback, seed[3]) AS lag_3, coalesce(fallback, seed[6]) AS lag_6,
    coalesce(fallback, seed[12]) AS lag_12,
    coalesce(fallback, list_avg(seed[1:3])) AS rolling_3,
    coalesce(fallback, list_avg(seed[1:6])) AS rolling_6,
    year, month, quarter, c.freq AS customer_freq, i.freq AS item_freq
FROM ({FORECAST_HORIZON})
LEFT JOIN seeds USING (customer_code, item_code)
JOIN shares c ON c.kind = 'customer' AND c.code = customer_code
JOIN shares i ON i.kind = 'item' AND i.code = item_code
WHERE step = 1"""
