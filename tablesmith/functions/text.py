"""Text conversions and comparisons."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    java_method,
    length,
    lit,
    overlay,
    position,
    regexp_replace,
    translate,
    trim,
    when,
)


def parse_digits(text: Column, max_digits: int, data_type: str) -> Column:
    """Parse 1 to ``max_digits`` ASCII digits as ``data_type``; return null for signs, padding or any other text."""
    return when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast(data_type))


def contains_ignore_case(text: str | Column, substring: str) -> Column:
    """Check whether the text contains the literal ``substring``, ignoring case for ASCII letters only."""
    upper = string.ascii_uppercase
    lower = string.ascii_lowercase
    return translate(text, upper, lower).contains(
        substring.translate(str.maketrans(upper, lower))
    )


def remove_first(text: Column, substring: Column) -> Column:
    """Remove the first literal occurrence of ``substring`` from the text."""
    start = position(substring, text)
    return when(start > 0, overlay(text, lit(""), start, length(substring))).otherwise(
        text
    )


def normalize_name(name: str | Column) -> Column:
    """Normalise a name to lowercase words without accents or punctuation. Null becomes an empty string.

    Spark has no built-in Unicode normalisation, so this uses the Commons Lang library bundled with it.
    """
    java_class = lit("org.apache.commons.lang3.StringUtils")
    method = lit("stripAccents")
    unaccented = translate(
        java_method(java_class, method, coalesce(name, lit(""))), "'’", ""
    )
    return trim(
        regexp_replace(F.lower(F.upper(unaccented)), r"[^\p{L}\p{M}\p{N}]+", " ")
    )
