"""DuckDB SQL equivalents of the `shelfcast.queries.modelling` queries that need no fitted model."""

from shelfcast.queries.features_sql import FEATURE_TABLE_LEAK_FREE
from shelfcast.queries.scores_sql import r2_sql

_BASELINE_SCORES = " UNION ALL ".join(
    f"""SELECT '{name}' AS baseline, count(*) AS n_rows, avg(abs(y - {name})) AS mae,
            {r2_sql(name)} AS r2
        FROM holdout"""
    for name in ("lag_1", "lag_2", "lag_3", "lag_6", "lag_12", "rolling_3", "rolling_6")
)

BASELINE_VALIDATION = f"""
WITH holdout AS (
    SELECT * FROM ({FEATURE_TABLE_LEAK_FREE})
    QUALIFY month_start >= max(month_start) OVER () - INTERVAL 4 MONTH)
{_BASELINE_SCORES}"""
