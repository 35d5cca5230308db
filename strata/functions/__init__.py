"""Column expressions shared by the cleansing rules, reports and checks.

Each helper takes and returns a ``Column`` built only from Spark's own
functions, so every rule stays inside whole-stage code generation.
"""

from strata.functions.dates import month_diff, parse_yyyymmdd, year_diff
from strata.functions.numbers import ratio_1dp, trunc_int
from strata.functions.text import (
    NOT_AVAILABLE,
    capitalize_first,
    decode,
    key_shape,
    resolve_gender,
    standardize,
    trim_spaces,
)

__all__ = [
    "NOT_AVAILABLE",
    "capitalize_first",
    "decode",
    "key_shape",
    "resolve_gender",
    "month_diff",
    "parse_yyyymmdd",
    "ratio_1dp",
    "standardize",
    "trim_spaces",
    "trunc_int",
    "year_diff",
]
