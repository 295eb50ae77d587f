"""DuckDB SQL equivalents of the exact (non-approximate) `shelfcast.queries.scores` queries."""

from shelfcast.queries.features_sql import FEATURE_ROWS
from shelfcast.queries.sales_sql import MONTHLY_DEMAND


def r2_sql(prediction: str) -> str:
    """Build the SQL aggregate for the R-squared of the `prediction` expression against `y`."""
    return f"""
        CASE WHEN count(*) < 2 THEN NULL
             WHEN min(y) = max(y) THEN bool_and(y = {prediction})::DOUBLE
             ELSE 1 - sum((y - ({prediction})) ^ 2) / (count(*) * var_pop(y)) END"""


_SCORED = f"""
SELECT * FROM (SELECT DISTINCT * FROM holdout_predictions WHERE isfinite(yhat_base))
JOIN ({MONTHLY_DEMAND}) USING (customer_code, item_code, month_start)"""

VALIDATION_METRICS = f"""
WITH scored AS ({_SCORED}),
base AS (SELECT run_id, {r2_sql("yhat_base")} AS r2 FROM scored GROUP BY run_id),
blended AS (
    SELECT run_id, {r2_sql("0.7 * yhat_base + 0.3 * yhat_ridge")} AS r2_blend
    FROM scored WHERE isfinite(yhat_ridge) GROUP BY run_id)
SELECT run_id, 'r2' AS metric, r2 AS value, model FROM forecast_runs LEFT JOIN base USING (run_id)
UNION ALL
SELECT run_id, 'r2_blend', r2_blend, model || '+ridge'
FROM forecast_runs JOIN base USING (run_id) LEFT JOIN blended USING (run_id) WHERE r2 < 0.5"""

RUN_SUMMARY = f"""
WITH seen AS (
    SELECT run_id,
        month_start >= max(month_start) OVER (PARTITION BY run_id) - INTERVAL 4 MONTH AS is_valid
    FROM forecast_runs JOIN ({FEATURE_ROWS}) ON month_start <= last_month),
best AS (SELECT run_id, max(value) AS r2_overall FROM ({VALIDATION_METRICS}) GROUP BY run_id)
SELECT run_id, r2_overall, model, count(*) FILTER (NOT is_valid) AS train_rows,
    count(*) FILTER (is_valid) AS valid_rows, count(is_valid) AS total_rows
FROM forecast_runs JOIN best USING (run_id) LEFT JOIN seen USING (run_id)
GROUP BY ALL"""

R2_BY_SERIES = f"""
SELECT run_id, customer_code, item_code, count(*) AS n_rows, {r2_sql("yhat_base")} AS r2
FROM ({_SCORED}) GROUP BY run_id, customer_code, item_code"""

R2_HISTOGRAM = f"""
WITH scores AS (SELECT run_id, r2 FROM ({R2_BY_SERIES}) WHERE r2 IS NOT NULL),
ranges AS (
    SELECT run_id, min(r2) - if(min(r2) = max(r2), 0.5, 0) AS lo,
        max(r2) + if(min(r2) = max(r2), 0.5, 0) AS hi, unnest(range(1, 41))::INTEGER AS bin
    FROM scores GROUP BY run_id),
bins AS (
    SELECT run_id, bin, lo + (bin - 1) * ((hi - lo) / 40) AS bin_start,
        if(bin = 40, hi, lo + bin * ((hi - lo) / 40)) AS bin_end
    FROM ranges)
SELECT bins.*, count(r2) AS n_series
FROM bins LEFT JOIN scores
    ON scores.run_id = bins.run_id AND r2 >= bin_start AND (r2 < bin_end OR bin = 40)
GROUP BY ALL"""

R2_DENSITY = f"""
WITH scores AS (SELECT run_id, r2 FROM ({R2_BY_SERIES}) WHERE r2 IS NOT NULL),
shapes AS (
    SELECT run_id, count(*) AS n, min(r2) AS lo, max(r2) AS hi,
        stddev_samp(r2) * pow(count(*), -0.2) AS h, unnest(range(1, 201))::INTEGER AS point
    FROM scores GROUP BY run_id HAVING lo < hi),
grid AS (SELECT *, if(point = 200, hi, lo + (point - 1) * ((hi - lo) / 199)) AS x FROM shapes),
curve AS (
    SELECT run_id, point, x, n * (hi - lo) / 40 AS scale,
        avg(exp(-pow((x - r2) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS estimate
    FROM grid JOIN scores USING (run_id) GROUP BY ALL)
SELECT run_id, point, x, if(estimate < 1e-100, 0, estimate) AS density,
    density * scale AS scaled_count
FROM curve"""

R2_SUMMARY = f"""
SELECT run_id, count(*) AS n_series, count(*) FILTER (r2 IS NULL) AS n_undefined,
    count(*) FILTER (r2 < 0) AS n_negative, count(*) FILTER (r2 >= 0.5) AS n_good,
    median(r2) AS median_r2
FROM ({R2_BY_SERIES}) GROUP BY run_id"""
