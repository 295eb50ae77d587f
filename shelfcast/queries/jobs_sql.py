"""DuckDB SQL equivalents of the `shelfcast.queries.jobs` queries that need no fitted model."""

from shelfcast.queries import forecasts_sql, planning_sql, sales_sql, scores_sql
from shelfcast.queries.forecasts_sql import IS_LATEST_RUN, QUARTER_LABEL


def latest_run_sql(query: str, columns: str = "* EXCLUDE (run_id)") -> str:
    """Build SQL that filters `query` to the latest run and selects `columns`."""
    return f"SELECT {columns} FROM ({query}) WHERE {IS_LATEST_RUN}"


PUBLISHED_TABLES = {
    "eda_summary": sales_sql.EDA_SUMMARY,
    "validation_metrics": latest_run_sql(scores_sql.VALIDATION_METRICS),
    "validation_r2_by_series": latest_run_sql(
        scores_sql.R2_BY_SERIES, "* EXCLUDE (run_id, n_rows)"
    ),
    "run_summary": latest_run_sql(scores_sql.RUN_SUMMARY),
    "forecast_monthly": latest_run_sql(
        forecasts_sql.VALID_FORECASTS,
        f"* EXCLUDE (run_id), {QUARTER_LABEL} AS quarter, year(month_start) AS year",
    ),
    "forecast_quarterly": latest_run_sql(
        forecasts_sql.FORECAST_QUARTERLY, "* EXCLUDE (run_id, n_months)"
    ),
    "forecast_yearly": latest_run_sql(
        forecasts_sql.FORECAST_YEARLY, "* EXCLUDE (run_id, n_months)"
    ),
    "viz_total_history": sales_sql.TOTAL_HISTORY,
    "viz_total_forecast": latest_run_sql(
        forecasts_sql.TOTAL_FORECAST, "month_start, total_forecast"
    ),
}

_CONTROL_COLUMNS = {
    "eda_summary": "total_net_qty",
    "validation_metrics": "value",
    "validation_r2_by_series": "r2",
    "run_summary": "r2_overall",
    "forecast_monthly": "yhat_monthly",
    "forecast_quarterly": "yhat_quarterly",
    "forecast_yearly": "yhat_yearly",
    "viz_total_history": "total_net",
    "viz_total_forecast": "total_forecast",
}

PUBLISH_RUN_OUTPUTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS n_rows, sum({column}) AS value_sum
        FROM ({PUBLISHED_TABLES[name]})""" for name, column in _CONTROL_COLUMNS.items()
)

DEMAND_REPORT = f"""
SELECT profile.*, model, r2_overall, coalesce(n_negative, 0) AS n_negative,
    coalesce(n_good, 0) AS n_good, median_r2,
    total_stales_qty / greatest(total_sales_qty, 1) AS stale_rate,
    {planning_sql.safety_factor_sql("r2_overall")} AS safety_factor
FROM ({sales_sql.EDA_SUMMARY}) AS profile
POSITIONAL JOIN ({latest_run_sql(scores_sql.RUN_SUMMARY)})
POSITIONAL JOIN ({latest_run_sql(scores_sql.R2_SUMMARY)})"""
