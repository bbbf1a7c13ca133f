"""Column groups and table schemas. A schema maps column names, in order, to Spark SQL types."""

from collections.abc import Iterable, Mapping

from quintal.errors import InputError

Schema = Mapping[str, str]

MARKET_KEY = ("state", "district", "market")
SERIES_KEY = ("commodity", *MARKET_KEY)
SERIES_DAY = (*SERIES_KEY, "arrival_date")

TEXT_COLUMNS = (*MARKET_KEY, "commodity", "variety", "grade")
PRICE_COLUMNS = ("min_price", "max_price", "modal_price")
QUOTE_COLUMNS = (*TEXT_COLUMNS, "arrival_date", *PRICE_COLUMNS)
CALENDAR_COLUMNS = ("year", "month_number", "month", "year_month", "quarter", "season")
FLAG_COLUMNS = ("price_consistency_flag", "price_volatility_flag", "anomaly_flag")

# Sort keys for exports. QUOTE_ORDER adds tie-breakers to sort distinct quotes deterministically.
EXPORT_ORDER = ("arrival_date", *SERIES_KEY)
QUOTE_ORDER = (*EXPORT_ORDER, "variety", "grade", *PRICE_COLUMNS)

QUOTE_TEXT = dict.fromkeys(QUOTE_COLUMNS, "string")
QUOTE = QUOTE_TEXT | {"arrival_date": "date"} | dict.fromkeys(PRICE_COLUMNS, "double")

MASTER = QUOTE | {
    "price_consistency_flag": "int",
    "year": "int",
    "month_number": "int",
    "month": "string",
    "year_month": "string",
    "quarter": "string",
    "season": "string",
    "price_range": "double",
    "rolling_30d_avg": "double",
    "price_deviation_pct": "double",
    "price_volatility_flag": "int",
    "price_z_score": "double",
    "anomaly_flag": "int",
}

PRICE_RECORDS = {"price_record_id": "bigint"} | QUOTE | {"loaded_at": "timestamp_ntz"}
RAW_QUOTES = {"source_file": "string", "landed_at": "timestamp_ntz"} | QUOTE_TEXT
QUOTE_FILES = {
    "file_name": "string",
    "landed_at": "timestamp_ntz",
    "file_text": "string",
}
FETCH_RUNS = {
    "run_id": "bigint",
    "feed_id": "bigint",
    "started_at": "timestamp_ntz",
    "single_date": "date",
    "days_back": "int",
    "full_refresh": "boolean",
    "page_limit": "int",
    "watermark_file": "string",
}
API_RESPONSES = {
    "response_id": "bigint",
    "run_id": "bigint",
    "request_date": "date",
    "commodity": "string",
    "page_offset": "int",
    "attempt": "int",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "body": "string",
}
STATE_SHAPES = {"feature_id": "bigint", "st_nm": "string", "geometry_json": "string"}
REPORT_SLICERS = {
    "slicer_id": "bigint",
    "date_from": "date",
    "date_to": "date",
    "commodities": "array<string>",
    "states": "array<string>",
    "seasons": "array<string>",
    "varieties": "array<string>",
    "grades": "array<string>",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def require_columns(
    columns: Iterable[str], required: Iterable[str], table: str
) -> None:
    """Raise ``InputError`` listing any required columns missing from a table."""
    missing = sorted(set(required) - set(columns))
    if missing:
        raise InputError(f"{table} lacks required columns: {', '.join(missing)}.")
