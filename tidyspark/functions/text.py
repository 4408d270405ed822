"""Text expressions.

Names in the source data differ in case and accents (``Café`` / ``cafe``), so
every comparison of text values goes through a case- and accent-insensitive
Unicode collation (ICU primary strength).  Leading and trailing spaces still
count: ``' Acme'`` and ``'Acme'`` are different values until they are trimmed.

Values are never stored collated; the collation is applied only inside
comparisons, groupings and joins, and results carry plain strings.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Case- and accent-insensitive Unicode collation; spaces are significant.
CI_AI = "UNICODE_CI_AI"

# Accented Latin letters and the plain letter that the collation takes each for.
ACCENTED = {c: unicodedata.normalize("NFD", c)[0].lower() for c in map(chr, range(0xC0, 0x180))}
ACCENTED = {c: plain for c, plain in ACCENTED.items() if plain.isascii()} | {"Ø": "o", "ø": "o", "Ł": "l", "ł": "l"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ci(c: Column | str, collation: str | None = CI_AI) -> Column:
    """Comparison key of a text column; ``collation=None`` compares binary."""
    c = _col(c)
    return c if collation is None else F.collate(c, collation)


def folded(c: Column | str) -> Column:
    """Lower-case text without accents, far quicker to compare than under the collation."""
    c = _col(c)
    plain = F.translate(F.replace(F.replace(c, F.lit("ß"), F.lit("ss")), F.lit("ẞ"), F.lit("ss")), "".join(ACCENTED), "".join(ACCENTED.values()))
    return F.lower(F.when(F.octet_length(c) == F.char_length(c), c).otherwise(plain))


def special(c: Column | str) -> Column:
    """True for text that only the collator can compare; all other text is equal where ``folded`` is."""
    return F.coalesce(F.rlike(folded(c), F.lit(r"[^\t\n\r -~]")), F.lit(False))


def ci_startswith(c: Column | str, prefix: str, collation: str | None = CI_AI) -> Column:
    """True when the text starts with ``prefix`` under the collation."""
    found = F.startswith(ci(c, collation), F.lit(prefix))
    if collation != CI_AI or not (prefix.isascii() and prefix.isprintable()):
        return found
    # a search with the collator takes far longer than lower-casing
    return F.when(F.rlike(_col(c), F.lit("[^ -~]")), found).otherwise(F.startswith(F.lower(_col(c)), F.lit(prefix.lower())))


def strip_spaces(c: Column | str) -> Column:
    """Remove U+0020 spaces from both ends; tabs and other white space stay."""
    return F.trim(_col(c))


def strip_trailing(c: Column | str, char: str) -> Column:
    """Remove every trailing occurrence of one character."""
    if len(char) != 1:
        raise ValueError("strip_trailing takes exactly one character")
    return F.rtrim(_col(c), F.lit(char))


def blank_to_null(c: Column | str) -> Column:
    """Turn the empty string into NULL; a single space is left alone."""
    return F.nullif(_col(c), F.lit(""))


def canonical_prefix(
    c: Column | str, prefix: str, value: str | None = None, collation: str | None = CI_AI
) -> Column:
    """Rewrite every value starting with ``prefix`` to ``value`` (default: the prefix)."""
    c = _col(c)
    return F.when(ci_startswith(c, prefix, collation), F.lit(value or prefix)).otherwise(c)
