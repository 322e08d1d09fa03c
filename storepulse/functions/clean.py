"""Column helpers for cleaning, ratios and rounding.

The feeds differ from SQL defaults in a few places; these helpers fix the
choice once:

* a ratio with a zero or null divisor is null, never an error or infinity
* rounding of reported rates is half-even (banker's rounding)
* names are compared trimmed and upper-cased where feeds spell them freely
* sums where "null adds nothing" are coalesced to 0
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def no_spaces(c) -> Column:
    """Remove every space character (counter ids carry stray spaces); a literal replace, no regex."""
    return F.replace(col_(c), F.lit(" "), F.lit(""))


def first_token(c, sep: str = "_") -> Column:
    """Text before the first ``sep`` (the whole text if there is none)."""
    return F.substring_index(col_(c), sep, 1)


def token(c, position: int, sep: str = "_") -> Column:
    """1-based ``position``-th token of ``c`` split on ``sep``; null if absent."""
    return F.get(F.split(col_(c), sep), position - 1)


def norm_name(c) -> Column:
    """Trimmed, upper-cased spelling used to match shop names across feeds."""
    return F.upper(F.trim(col_(c)))


def ratio(num, den) -> Column:
    """num / den, null when den is 0 or null."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def half_even(c, digits: int) -> Column:
    return F.bround(col_(c), digits)


def sum0(c) -> Column:
    """Sum where nulls add nothing and an all-null group gives 0."""
    return F.coalesce(F.sum(col_(c)), F.lit(0))


def nz(c, value=0) -> Column:
    """Null replaced by ``value``."""
    return F.coalesce(col_(c), F.lit(value))


def relative_change(cur, base, digits: int = 4) -> Column:
    """(cur - base) / base, half-even rounded; null when base is 0 or null."""
    return half_even(ratio(col_(cur) - col_(base), base), digits)


def trunc_long(c) -> Column:
    """Truncate toward zero to a whole number (as an int cast does)."""
    return col_(c).cast("long")
