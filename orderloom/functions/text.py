"""Text comparison and conversion.

Codes, numbers, statuses and warehouses *match* when they are equal ignoring case and
trailing spaces. Join keys hold the *normalized* text, and their column names end in ``_key``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Replacements that convert form encoding to the percent-encoding of a URL path segment.
_FORM_TO_PATH_REPLACEMENTS = (("+", "%20"), ("*", "%2A"), ("%7E", "~"))


def fold(text: ColumnOrName) -> Column:
    """Normalize text by lowercasing it and trimming trailing spaces."""
    return F.lower(F.rtrim(text))


def normalize_or_empty(text: ColumnOrName) -> Column:
    """Normalize text for use as a grouping key, replacing null with an empty string."""
    return F.coalesce(fold(text), F.lit(""))


def matches(text: ColumnOrName, *values: str) -> Column:
    """Check whether the text equals any of the values after normalization; false for null."""
    return F.coalesce(
        fold(text).isin([value.rstrip(" ").lower() for value in values]), F.lit(False)
    )


def is_distinct_from(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Check whether two values differ, using a null-safe comparison."""
    return ~F.equal_null(left, right)


def cut(text: ColumnOrName, max_length: int) -> Column:
    """Truncate text to ``max_length`` characters."""
    return F.substring(text, 1, max_length)


def line_value(line_number: ColumnOrName) -> Column:
    """Parse a stored line number as an int (``007`` becomes 7), or null if not a plain integer."""
    is_number = F.regexp_like(line_number, F.lit(r"\A *-?[0-9]{1,9} *\z"))
    return F.when(is_number, F.trim(line_number).try_cast("int"))


def job_number(doc_number: ColumnOrName, line_number: ColumnOrName) -> Column:
    """Build the job number for an order line, such as ``SO1_2``, treating null parts as empty."""
    return F.concat_ws("", doc_number, F.lit("_"), line_number)


def percent_encode(text: ColumnOrName) -> Column:
    """Percent-encode text as a URL path segment, escaping all but unreserved characters."""
    encoded = F.url_encode(text)
    for form_encoded, path_encoded in _FORM_TO_PATH_REPLACEMENTS:
        encoded = F.replace(encoded, F.lit(form_encoded), F.lit(path_encoded))
    return encoded
