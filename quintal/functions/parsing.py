"""Expressions that parse dates, prices and JSON from strings, returning null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    when,
    xxhash64,
)

from quintal.functions.calendar import MONTH_NAMES

_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_PLAIN_DECIMAL = r"\d{1,15}+(?:\.\d++)?"
_YEAR = r"(20\d\d|167[89]|16[89]\d|1[7-9]\d\d|21\d\d|22[0-5]\d|226[01])"  # 1678 to 2261
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Numeric date formats, as (regex, order of the year, month and day capture groups).
_YEAR_FIRST = (rf"{_YEAR}[-/](\d\d?)[-/](\d\d?)(?:[ T]{_TIME})?", "ymd")
_COMPACT = (rf"{_YEAR}(\d\d)(\d\d)", "ymd")
_MONTH_FIRST = (rf"(0?[1-9]|1[0-2])/(\d\d?)/{_YEAR}", "mdy")
_DAY_FIRST = (rf"(\d\d?)/(\d\d?)/{_YEAR}", "dmy")
_NAMED_MONTH = rf"(\d\d?)[ -]([A-Za-z]{{3}})[ -]{_YEAR}"


def _anchor_with_padding(pattern: str) -> str:
    """Anchor a pattern to the whole string, allowing leading and trailing spaces and tabs."""
    return rf"\A[ \t]*+(?:{pattern})[ \t]*+\z"


def is_decimal(text: Column) -> Column:
    """Check whether the whole string is a decimal. A plain cast also accepts ``12d`` and ``NaN``."""
    return text.rlike(rf"\A{_DECIMAL}\z")


def parse_price(text: Column) -> Column:
    """Parse a finite decimal number, allowing zero and negative values."""
    value = text.try_cast("double")
    is_finite_decimal = text.rlike(_anchor_with_padding(_DECIMAL)) & (
        F.abs(value) < float("inf")
    )
    return when(text.rlike(rf"\A{_PLAIN_DECIMAL}\z") | is_finite_decimal, value)


def parse_date(text: Column, day_first: bool = False) -> Column:
    """Parse dates like ``2024-06-25``, ``2024/6/25``, ``20240625``, ``25 Jun 2024`` or ``6/25/2024``.

    The last format is parsed day-first if ``day_first`` is set or its first number exceeds 12.
    The string is normalized to year-month-day and cast once, which is far cheaper than trying
    each format in turn and catching parse errors.
    """
    formats = [
        _YEAR_FIRST,
        *([] if day_first else [_MONTH_FIRST]),
        _DAY_FIRST,
        _COMPACT,
    ]
    # Only the matching format's capture groups are populated; if none matches, all are empty.
    combined_pattern = _anchor_with_padding(
        "|".join(pattern for pattern, _ in formats) + "|(?s:.*)"
    )
    ymd_replacement = "-".join(
        "".join(
            f"${3 * i + order.index(part) + 1}" for i, (_, order) in enumerate(formats)
        )
        for part in "ymd"
    )
    named_month_pattern = _anchor_with_padding(_NAMED_MONTH)
    abbreviations = lit([name[:3].lower() for name in MONTH_NAMES])
    month = array_position(
        abbreviations, lower(regexp_extract(text, named_month_pattern, 2))
    )
    named_month_replacement = concat(lit("$3-"), month.cast("string"), lit("-$1"))
    return (
        when(
            text.rlike(named_month_pattern),
            regexp_replace(text, named_month_pattern, named_month_replacement),
        )
        .otherwise(regexp_replace(text, combined_pattern, ymd_replacement))
        .try_cast("date")
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in strict ``YYYY-MM-DD`` format."""
    return when(text.rlike(_ISO_DATE), text).try_cast("date")


def parse_json(text: Column, schema: str) -> Column:
    """Parse JSON with ``from_json``, rejecting the single quotes and ``NaN`` it normally allows."""
    return from_json(text, schema, _STRICT_JSON)


def is_json_object(text: Column) -> Column:
    """Check whether the string is exactly one well-formed JSON object; false for null.

    ``from_json`` returns partial results for malformed input and ignores anything after the first
    value. To detect both cases, a sentinel object is appended, which parses as the second element
    only if the input was one complete value. It holds the input's hash so it cannot be spoofed.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',{"end_of_text":"'), sentinel, lit('"}]'))
    values = parse_json(wrapped, "array<struct<end_of_text: string>>")
    is_complete = get(values, 1)["end_of_text"] == sentinel
    return coalesce(text.rlike(r"\A\s*\{") & is_complete, lit(False))


def quote_json_numbers(text: Column) -> Column:
    """Quote the numeric literals in a JSON string so that ``12.50`` is not parsed as ``12.5``."""
    prefix_pattern = r'(?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+'
    return regexp_replace(text, rf"\G({prefix_pattern})(-?\d[\d.eE+-]*+)", '$1"$2"')
