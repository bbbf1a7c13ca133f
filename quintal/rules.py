"""Business rules: the names, aliases and thresholds shared by the jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Commodities to fetch and retain, and the subset that gets a national forecast.
TARGET_COMMODITIES = ("Onion", "Tomato", "Potato", "Wheat", "Rice")
FORECAST_COMMODITIES = ("Onion", "Tomato")

# Maps outdated or misspelled state names in quotes (after title casing) to canonical names.
STATE_ALIASES = {
    "Chattisgarh": "Chhattisgarh",
    "Gao": "Goa",
    "Jammu & Kashmir": "Jammu and Kashmir",
    "Jammu And Kashmir": "Jammu and Kashmir",
    "Orissa": "Odisha",
    "Tamilnadu": "Tamil Nadu",
    "Uttrakhand": "Uttarakhand",
}

# Maps state names in boundary data to the names used in quotes.
MAP_STATE_ALIASES = {
    "Andaman & Nicobar Island": "Andaman and Nicobar Islands",
    "Arunanchal Pradesh": "Arunachal Pradesh",
    "Jammu & Kashmir": "Jammu and Kashmir",
    "NCT of Delhi": "Delhi",
    "Orissa": "Odisha",
    "Uttaranchal": "Uttarakhand",
}

# Maps alternative CSV header names (in snake case) to the quote column names.
HEADER_ALIASES = {
    "district_name": "district",
    "market_name": "market",
    "price_date": "arrival_date",
    "date": "arrival_date",
    "minimum_price": "min_price",
    "maximum_price": "max_price",
    "mode_price": "modal_price",
}

# Strings that spreadsheets and export tools use for missing values.
NULL_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The crop seasons and their calendar months.
SEASON_MONTHS = {
    "Kharif": (7, 8, 9, 10),
    "Rabi": (11, 12, 1, 2, 3),
    "Zaid": (4, 5, 6),
}
SEASONS = tuple(SEASON_MONTHS)

UNKNOWN = "Unknown"  # placeholder for a missing variety or grade
LIVE_PREFIX = "live_"  # name prefix of fetched files, which use day-first dates
ALL = "(all)"  # label for subtotal rows

ROLLING_DAYS = 30  # rolling window size in calendar days, including the current day
ANOMALY_Z_THRESHOLD = 2.0  # absolute z-score above which a quote is an anomaly
VOLATILITY_PCT = (
    30.0  # percent deviation from the rolling average above which a quote is volatile
)
MIN_SUPPORT = 30  # minimum quote count for a group to appear in a finding
UNIT_CHANGE_SHARE = (
    0.25  # a price below this fraction of the median suggests a unit change
)

FETCH_ATTEMPTS = 4  # maximum attempts per page
FETCH_PAUSE_SECONDS = 0.5  # delay between pages
FIRST_RETRY_SECONDS = 2.0  # initial backoff; doubles with each further retry

FORECAST_DAYS = 90
MIN_TRAINING_DAYS = 90
HOLDOUT_FRACTION = 0.2
MIN_HOLDOUT_DAYS = 30
MAX_HOLDOUT_DAYS = 90
MIN_FORECAST_DAYS = MIN_TRAINING_DAYS + MIN_HOLDOUT_DAYS
YEAR_DAYS = 365


@dataclass(frozen=True)
class CleaningRules:
    """Filtering and parsing options for cleaning; pass a modified copy for a different source.

    In files whose names start with one of the ``day_first_prefixes``, ``05/06/2024`` is 5 June.
    Other files are parsed month-first, unless the first number is not a valid month.
    """

    commodities: tuple[str, ...] = TARGET_COMMODITIES
    state_aliases: Mapping[str, str] = field(default_factory=STATE_ALIASES.copy)
    null_tokens: tuple[str, ...] = NULL_TOKENS
    day_first_prefixes: tuple[str, ...] = ()


DEFAULT_RULES = CleaningRules()
