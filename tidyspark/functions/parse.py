"""Parsing of dirty text into typed values.

Parsing never raises: a value that does not fit its format becomes NULL, and
the audit reports (``unparseable_values``, ``raw_quality_profile``) list the
texts that failed so they can be fixed at the source.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# month/day/year with one- or two-digit month and day and a four-digit year
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# an optional sign, digits with an optional fraction, padded by spaces only
DECIMAL_PATTERN = r"^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_mdy_date(c: Column | str) -> Column:
    """``M/d/yyyy`` text to DATE; anything else, impossible dates included, to NULL."""
    c = _col(c)
    return F.when(c.rlike(MDY_PATTERN), F.try_to_date(c, "M/d/yyyy"))


def parse_decimal(c: Column | str, precision: int = 5, scale: int = 4) -> Column:
    """Decimal text to ``DECIMAL(precision, scale)``, rounded half up.

    Surrounding spaces are ignored.  The text ``'NULL'``, ``''``, ``'15%'`` and
    values that do not fit the type become NULL.
    """
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), F.trim(c).try_cast(f"decimal({precision},{scale})"))
