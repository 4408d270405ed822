"""Column expressions used by the operators and jobs."""
from tidyspark.functions.parse import (
    parse_decimal,
    parse_mdy_date,
)
from tidyspark.functions.text import (
    CI_AI,
    blank_to_null,
    canonical_prefix,
    ci,
    ci_startswith,
    strip_spaces,
    strip_trailing,
)

__all__ = [
    "CI_AI",
    "blank_to_null",
    "canonical_prefix",
    "ci",
    "ci_startswith",
    "parse_decimal",
    "parse_mdy_date",
    "strip_spaces",
    "strip_trailing",
]
