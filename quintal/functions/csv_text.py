"""Header parsing for RFC 4180 CSV text stored in a string column."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, regexp_extract_all

from quintal.functions.text import empty_to_null

# All quantifiers are possessive, so matching runs in linear time without growing the stack.
_FIELD = r'(?:"(?:[^"]++|"")*+"?+)?+[^,\n]*+'
_BLANK_LINES = r"(?:[ \t]*+\r?+(?:\n|\z))*+"
_FIRST_RECORD = rf"\A\x{{FEFF}}?+{_BLANK_LINES}({_FIELD}(?:,{_FIELD})*+)"


def extract_header_fields(text: Column) -> Column:
    """Return the fields of the first non-blank record with quotes preserved, or null if none."""
    header = empty_to_null(regexp_extract(text, _FIRST_RECORD, 1))
    return regexp_extract_all(concat(lit(","), header), lit(f",({_FIELD})"), 1)
