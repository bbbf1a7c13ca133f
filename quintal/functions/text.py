"""Expressions that standardize names."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    initcap,
    lit,
    lower,
    map_from_arrays,
    nullif,
    regexp_replace,
    replace,
    substring,
    trim,
    try_element_at,
    when,
)

# Every character with the Unicode White_Space property.
_WHITESPACE = " \t\n\v\f\r" + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)
_CASED_RUN = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]+"
# Capitalized ASCII words, digits and common punctuation, with single spaces between them.
_NORMALIZED_NAME_PATTERN = r"\A(?! )(?: ?+(?:[A-Z][a-z]*+(?![A-Z])|[!-@]))++\z"
# No tabs remain after collapsing whitespace, so this delimiter is safe to insert and remove.
_WORD_DELIMITER = "\t "


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def trimmed(text: Column) -> Column:
    """Trim leading and trailing whitespace, returning null if the result is empty.

    Trimming a character set is slow, so strings that start and end with visible ASCII skip it.
    """
    first = F.ascii(text)
    last = F.ascii(substring(text, -1, 1))
    has_visible_ends = first.between(0x21, 0x7E) & last.between(0x21, 0x7E)
    return when(has_visible_ends, text).otherwise(
        empty_to_null(btrim(text, lit(_WHITESPACE)))
    )


def place_name(text: Column) -> Column:
    """Normalize whitespace and convert to title case: ``d'kel(VEG)`` becomes ``D'Kel(Veg)``.

    ``initcap`` only treats spaces as word boundaries, so one is temporarily inserted before each
    run of letters. Most names are already normalized and take a fast path. Blanks become null.
    """
    collapsed = trim(regexp_replace(text, r"\p{IsWhite_Space}+", " "))
    delimited = regexp_replace(collapsed, _CASED_RUN, f"{_WORD_DELIMITER}$0")
    capitalized = replace(initcap(delimited), lit(_WORD_DELIMITER))
    return when(text.rlike(_NORMALIZED_NAME_PATTERN), text).when(
        text.rlike(r"\P{IsWhite_Space}"), capitalized
    )


def snake_case(text: Column) -> Column:
    """Lowercase runs of ASCII letters and digits and join them with single underscores."""
    return lower(btrim(regexp_replace(text, "[^A-Za-z0-9]+", "_"), lit("_")))


def look_up(key: Column, mapping: Mapping[str, str]) -> Column:
    """Return the mapped value for a key, or null if the key is missing."""
    keys = lit(list(mapping)).cast("array<string>")
    values = lit(list(mapping.values())).cast("array<string>")
    return try_element_at(map_from_arrays(keys, values), key)


def apply_aliases(name: Column, aliases: Mapping[str, str]) -> Column:
    """Replace aliases with their canonical names, leaving other names unchanged."""
    return coalesce(look_up(name, aliases), name)
