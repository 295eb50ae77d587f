"""DuckDB SQL equivalents of the `shelfcast.queries.loading` queries."""

from shelfcast.queries.forecasts_sql import VALID_FORECASTS
from shelfcast.queries.sales_sql import (
    CLEAN_FEED_LINES,
    CLEAN_SALES_LINES,
    SALE_MONTH,
    clean_lines_sql,
)

_REQUIRED_HEADERS = "['Date', 'Item Code', 'Route Code', 'Customer Code', 'Sales Quantity', 'Stales Quantity']"

# Each token is a CSV field plus its trailing comma or newline. A running count of the
# newline-terminated tokens gives the record number.
_RECORDS = r"""
WITH token_lists AS (
    SELECT export_id, regexp_extract_all(regexp_replace(content, '^\x{FEFF}', '') || chr(10),
                                         '(?:"(?:[^"]|"")*(?:"|$))?[^,\n]*(?:,|\n|$)') AS found
    FROM sales_exports),
tokens AS (
    SELECT export_id, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM token_lists),
cells AS (
    SELECT export_id, place, regexp_replace(token, '(,|\r?\n)$', '') AS cell,
        count(*) FILTER (ends_with(token, chr(10))) OVER (
            PARTITION BY export_id ORDER BY place
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS record
    FROM tokens)
SELECT export_id, row_number() OVER (PARTITION BY export_id ORDER BY record) AS nth,
    string_split(string_agg(cell, ',' ORDER BY place), chr(10)) AS lines,
    bool_or(regexp_full_match(cell, '"([^"]|"")*')) OR len(lines) > 1000 AS is_unclosed,
    list(CASE WHEN starts_with(cell, '"')
              THEN replace(regexp_extract(cell, '^"((?:[^"]|"")*)', 1), '""', '"')
                   || regexp_replace(cell, '^"(?:[^"]|"")*"?', '')
              ELSE cell END ORDER BY place) AS cells
FROM cells GROUP BY export_id, record HAVING count(*) > 1 OR min(cell) <> ''"""

_HEADERS = rf"""
SELECT export_id, file_name, received_at,
    [lower(replace(regexp_replace(name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '_', ' '))
     FOR name IN coalesce(cells, [])] AS names,
    [wanted FOR wanted IN {_REQUIRED_HEADERS} IF NOT list_contains(names, lower(wanted))] AS missing
FROM sales_exports LEFT JOIN (SELECT * FROM ({_RECORDS}) WHERE nth = 1) USING (export_id)"""

ACCEPTED_FILES = f"SELECT * FROM ({_HEADERS}) WHERE missing = []"

SALES_FILE_HEADER_CHECK = f"""
SELECT export_id, file_name, len(names)::INTEGER AS n_columns,
    coalesce(array_to_string(missing, ','), '') AS missing_columns, missing = [] AS accepted
FROM ({_HEADERS})"""

_RAW_FILE_LINES = f"""(
SELECT export_id, cells[list_position(names, 'date')] AS sale_date,
    cells[list_position(names, 'item code')] AS item_code,
    cells[list_position(names, 'route code')] AS route_code,
    cells[list_position(names, 'customer code')] AS customer_code,
    cells[list_position(names, 'sales quantity')] AS sales_quantity,
    cells[list_position(names, 'stales quantity')] AS stales_quantity
FROM ({_RECORDS}) JOIN ({ACCEPTED_FILES}) USING (export_id)
WHERE nth > 1 AND len(cells) <= len(names) AND NOT is_unclosed)"""

INGEST_SALES_FILES = clean_lines_sql(_RAW_FILE_LINES, "export_id")

SALES_FILE_RECORD_AUDIT = f"""
WITH records AS (
    SELECT export_id, file_name, nth, len(cells) > len(names) OR is_unclosed AS is_malformed,
        len([line FOR line IN lines IF line NOT IN ('', chr(13))]) AS n_filled
    FROM ({_RECORDS}) JOIN ({ACCEPTED_FILES}) USING (export_id)),
sent AS (
    SELECT export_id, file_name, count(*) - 1 AS n_records,
        count(*) FILTER (nth > 1 AND is_malformed) AS n_malformed,
        sum(n_filled) FILTER (nth > 1 AND is_malformed) AS n_lost
    FROM records GROUP BY ALL),
loaded AS (SELECT export_id, count(*) AS n_lines FROM ({INGEST_SALES_FILES}) GROUP BY ALL)
SELECT export_id, file_name, n_records, coalesce(n_lines, 0) AS n_kept, n_malformed,
    n_records - n_kept - n_malformed AS n_incomplete,
    coalesce(n_lost, 0)::BIGINT AS n_malformed_lines
FROM sent LEFT JOIN loaded USING (export_id)"""

RESENT_FILE_UPSERT = f"""
WITH in_force AS (
    SELECT file_name, last(export_id ORDER BY received_at, export_id) AS export_id,
        count(*) AS n_versions
    FROM ({ACCEPTED_FILES}) GROUP BY file_name)
SELECT in_force.*, count(sale_date) AS n_lines, coalesce(sum(stales_qty), 0) AS stales_qty,
    coalesce(sum(net_qty), 0) AS net_qty
FROM in_force LEFT JOIN ({INGEST_SALES_FILES}) USING (export_id) GROUP BY ALL"""

MONTHLY_DEMAND_UPSERT = f"""
WITH lines AS (
    SELECT * FROM ({CLEAN_SALES_LINES}) UNION ALL BY NAME SELECT * FROM ({CLEAN_FEED_LINES}))
SELECT customer_code, item_code, {SALE_MONTH} AS month_start, sum(net_qty) AS y,
    count(*) AS n_lines,
    CASE count(line_id) WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated' END
        AS status
FROM lines GROUP BY 1, 2, 3"""

CURRENT_FORECAST_UPSERT = f"""
SELECT customer_code, item_code, month_start, max(run_id) AS run_id,
    arg_max(yhat_monthly, run_id) AS yhat_monthly, count(*) AS n_runs
FROM ({VALID_FORECASTS}) GROUP BY ALL"""
