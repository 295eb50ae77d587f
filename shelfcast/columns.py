"""Column names shared across operators."""

SERIES_KEY = ["customer_code", "item_code"]
SERIES_MONTH_KEY = [*SERIES_KEY, "month_start"]

# The six fields of a raw sales record, mapped to their CSV headers.
SALES_HEADERS = {
    "sale_date": "Date",
    "item_code": "Item Code",
    "route_code": "Route Code",
    "customer_code": "Customer Code",
    "sales_quantity": "Sales Quantity",
    "stales_quantity": "Stales Quantity",
}
RAW_COLUMNS = list(SALES_HEADERS)

CODE_COLUMNS = ["item_code", "route_code", "customer_code"]
QUANTITY_COLUMNS = ["sales_qty", "stales_qty", "net_qty"]
CLEAN_COLUMNS = ["sale_date", *CODE_COLUMNS, *QUANTITY_COLUMNS]

# Lag offsets and rolling mean window sizes, in months.
LAGS = (1, 2, 3, 6, 12)
ROLLING_SIZES = (3, 6)

# A series needs this many earlier months before all of its history features exist.
WARMUP_MONTHS = max(LAGS)

HISTORY_FEATURES = [
    *(f"lag_{k}" for k in LAGS),
    *(f"rolling_{n}" for n in ROLLING_SIZES),
]
CALENDAR_FEATURES = ["year", "month", "quarter"]
FREQUENCY_FEATURES = ["customer_freq", "item_freq"]
FEATURES = [*HISTORY_FEATURES, *CALENDAR_FEATURES, *FREQUENCY_FEATURES]
