"""String cleaning helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: Column | str) -> Column:
    """Trim surrounding white space; an empty result becomes NULL."""
    return F.nullif(F.trim(col_of(c)), F.lit(""))


def blank_to_null(c: Column | str) -> Column:
    """NULL for NULL or an empty string; any other value is kept untouched."""
    c = col_of(c)
    return F.when(c != F.lit(""), c)


def is_all_digits(c: Column | str) -> Column:
    """True when the value is one or more ASCII digits."""
    return col_of(c).rlike("^[0-9]+$")


def digits_only(c: Column | str) -> Column:
    """Remove every non-digit character."""
    return F.regexp_replace(col_of(c), "[^0-9]", "")


def match_key(c: Column | str) -> Column:
    """Case-folded, trimmed key used to match names and addresses."""
    return F.upper(clean(c))
